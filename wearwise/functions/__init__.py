"""Row-level expression builders. They take and return Spark SQL strings, so calls can be nested."""
