"""DataFrame-to-DataFrame transformations that are independent of paths and publish no output."""
