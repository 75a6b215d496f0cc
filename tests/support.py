"""Test helpers for reading, writing and comparing small tables."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wearwise.sources.tables import SCHEMAS

MEASUREMENT_LIMITS = {
    "air_temperature_k": (295, 305),
    "process_temperature_k": (305, 315),
    "rotational_speed_rpm": (1000, 3000),
    "torque_nm": (0, 80),
    "tool_wear_min": (0, 260),
}


def arrow_schema(table: str) -> pa.Schema:
    columns_ddl = (
        SCHEMAS[table]
        .translate(str.maketrans("<>:", "() "))
        .replace("timestamp", "timestamptz")
    )
    with duckdb.connect() as connection:
        connection.execute(f"SET TimeZone = 'UTC'; CREATE TABLE shape ({columns_ddl})")
        return connection.table("shape").arrow().schema


def write_table(
    tables_dir: Path | str, table: str, rows: Iterable[Mapping], part: str | None = None
) -> str:
    """Write an input table, or add a part file if ``part`` is given, and return ``tables_dir``."""
    path = Path(tables_dir) / f"{table}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)
    return str(tables_dir)


def read_parquet_rows(*path_parts: Path | str) -> list[dict]:
    """Read a Parquet file or directory. Spark stores UTC timestamps without a zone, so add it."""
    table = pq.read_table(Path(*path_parts), partitioning=None)
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def read_input_rows(tables_dir: str, table: str) -> list[dict]:
    return read_parquet_rows(tables_dir, f"{table}.parquet")


def is_usable(row: Mapping) -> bool:
    in_range = all(
        row[name] is not None and low <= row[name] <= high
        for name, (low, high) in MEASUREMENT_LIMITS.items()
    )
    return (
        in_range
        and row["product_type"] in ("L", "M", "H")
        and row["machine_failure"] in (0, 1)
    )


def read_usable_rows(tables_dir: str, table: str = "training_rows") -> list[dict]:
    return [row for row in read_input_rows(tables_dir, table) if is_usable(row)]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(tables_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``tables_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if table in query:
                connection.execute(
                    f"CREATE TABLE {table} AS FROM '{tables_dir}/{table}.parquet'"
                )
        return pa.table(connection.sql(query)).to_pylist()


def get_file_states(directory: Path | str) -> dict[Path, tuple[int, bytes]]:
    """Return the mtime and content of every file under a directory, for idempotency checks."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def tamper_with_file(path: Path, text: str) -> None:
    """Overwrite a published file and delete the .crc checksum Hadoop keeps beside local files."""
    path.write_text(text)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def select_columns(rows: Iterable[Mapping], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def _row_sort_key(row: Mapping) -> tuple:
    values = [row[column] for column in sorted(row)]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return (
        non_float_keys,
        [
            (1, 0) if math.isnan(value) else (0, round(value, 9))
            for value in values
            if isinstance(value, float)
        ],
    )


def _is_same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_rows_equal(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_same(actual_row[column], expected_row[column])
            for column in expected_row
        ), f"{actual_row!r:.900} is not {expected_row!r:.900}"
    assert len(actual) == len(expected)
