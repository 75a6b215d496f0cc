"""Helpers for adding computed columns and corpus-level results to DataFrames of any schema."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wearwise.operators.skew import broadcast_if_small

SLICE_BYTES = 2**20

BatchFunction = Callable[[pa.RecordBatch], Sequence]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode ``text_bytes`` values to strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_batch(
    batch: pa.RecordBatch, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices whose first-column lengths sum to about ``target_size``."""
    first_column = batch.column(0)
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(first_column.type)
        else pc.binary_length
    )
    lengths = length_fn(first_column).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff(np.cumsum(lengths) // target_size, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def apply_batch_udf(
    schema: str,
    batch_fn: BatchFunction,
    target_size: int = SLICE_BYTES,
    **inputs: Column,
) -> Column:
    """Apply ``batch_fn`` to each ``slice_batch`` slice of ``inputs`` and return a struct column."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(
                pa.RecordBatch.from_struct_array(batch), target_size
            ):
                columns = zip(batch_fn(batch_slice), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in a filter.
    batch_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return batch_udf(F.struct(*(column.alias(name) for name, column in inputs.items())))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def transform_columns(
    df: DataFrame,
    columns: Sequence[str],
    transform_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform ``columns`` and pass the rest through, preserving column names and order."""
    passthrough_cols = (
        f"`{name.replace('`', '``')}`" for name in df.columns if name not in columns
    )
    transformed_df = transform_fn(
        df.select(*columns, F.struct(*passthrough_cols).alias("others"))
    )
    output_cols = {name: col("others")[name] for name in df.columns}
    output_cols |= {name: col(name) for name in columns}
    return transformed_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def row_key(*columns: str) -> Column:
    """Build a 128-bit hash key from ``columns``, which may contain nulls and duplicates."""
    values = [part for name in columns for part in (col(name).isNull(), col(name))]
    return F.struct(
        xxhash64(*values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def document_key() -> Column:
    return row_key("doc_id", "text")


def join_by_row_key(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df``, which must be unique by ``row_key``, to ``df`` on ``join_key``.

    Returns the joined DataFrame and the name of its new struct column, which is null for unmatched
    rows. ``df`` is shuffled only if ``lookup_df`` is too large to broadcast.
    """
    result_col = unique_column_name(df, "verdict")
    key_col = unique_column_name(df, "row_key")
    payload = F.struct(*(column for column in lookup_df.columns if column != "row_key"))
    packed_df = lookup_df.select(
        col("row_key").alias(key_col), payload.alias(result_col)
    )
    joined_df = df.join(broadcast_if_small(packed_df), join_key == col(key_col), "left")
    return joined_df.drop(key_col), result_col
