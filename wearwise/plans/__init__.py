"""Jobs and reports. Each is a function that takes a SparkSession and the input table directory.

Jobs that publish output also take an output directory, ``out``. Rerunning with the same ``out``
resumes the job or verifies its output. If ``out`` is omitted, the job uses a new directory under
``spark.checkpoint.dir``. A ``.sql`` file alongside a function contains the equivalent query in
plain DuckDB SQL.
"""
