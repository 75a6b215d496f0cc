"""Structured Streaming jobs that process Parquet files as they arrive in an input table.

Each job stores its checkpoint next to its output in ``out`` and writes every micro-batch to a
journal segment numbered by batch ID. A batch replayed after a restart skips segments that already
exist, which gives exactly-once semantics.
"""
