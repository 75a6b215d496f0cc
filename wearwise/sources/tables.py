"""Input tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwise.protocol import FOLDS
from wearwise.readings import PARTITION_CONTRACT, SOURCE_FIELDS, USABLE, Field
from wearwise.session import get_task_slots
from wearwise.sources.storage import Location


def ddl(fields: Sequence[Field]) -> str:
    return ", ".join(f"{column.name} {column.sql_type}" for column in fields)


SCHEMAS = {
    "source_rows": f"row_id bigint, snapshot_id bigint, {ddl(SOURCE_FIELDS)}",
    "training_rows": f"""row_id bigint, snapshot_id bigint, {ddl(PARTITION_CONTRACT.fields)},
        fold int""",
    "holdout_rows": f"row_id bigint, snapshot_id bigint, {ddl(PARTITION_CONTRACT.fields)}",
    "candidate_scores": """row_id bigint, snapshot_id bigint, candidate string, fold int,
        machine_failure int, score double""",
    "holdout_scores": "row_id bigint, p_no_failure double, p_failure double",
    "predict_requests": """request_id bigint, received_at timestamp, caller string,
        request_body string""",
    "snapshots": """snapshot_id bigint, load_stage string, dataset_name string, source_url string,
        doi string, license_name string, expected_rows bigint,
        archive_filename string, archive_size_bytes bigint, archive_sha256 string,
        csv_filename string, csv_size_bytes bigint, csv_sha256 string""",
    "snapshot_files": "file_path string, snapshot_id bigint, file_name string, file_bytes binary",
    "split_manifests": "snapshot_id bigint, manifest_json string",
    "run_files": """file_path string, run_id string, file_name string, snapshot_id bigint,
        modified_at timestamp, file_text string""",
    "holdout_ledger": """holdout_sha256 string, run_id string, access_status string,
        final_receipt_sha256 string,
        selection_receipts struct<run_manifest_sha256: string, cv_results_sha256: string,
            threshold_selection_sha256: string, selection_report_sha256: string>""",
    "evaluation_attempts": """attempt_id bigint, requested_at timestamp, run_id string,
        holdout_sha256 string, gate_passed boolean, confirmed boolean""",
    "serving_runtimes": """runtime_id bigint, snapshot_id bigint,
        versions struct<runtime: string, frames: string, learner: string>""",
    "runtime_requests": """request_id bigint, received_at timestamp, runtime_id bigint,
        request_body string""",
}
SCHEMAS |= {
    "release_files": SCHEMAS["run_files"],
    "release_ledger": SCHEMAS["holdout_ledger"],
}

HAS_FOLD = f"(fold >= 0 AND fold < {FOLDS})"

# Spark's minimum input split size, regardless of the compute cost per byte.
_MIN_SPLIT_BYTES = 4 * 2**20


def table_location(spark: SparkSession, tables_dir: str, name: str) -> Location:
    return Location(spark, str(tables_dir)) / f"{name}.parquet"


def _parallelize_scan(df: DataFrame, location: Location) -> DataFrame:
    slots = get_task_slots(df.sparkSession)
    if location.size() < slots * _MIN_SPLIT_BYTES:
        return df.repartition(slots, df.columns[0])
    return df


def read_table(
    spark: SparkSession, tables_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` for jobs with a high cost per row. It repartitions a table that is too small to
    provide one split per core, and leaves larger tables unchanged.
    """
    location = table_location(spark, tables_dir, name)
    df = location.read_table(SCHEMAS[name])
    return _parallelize_scan(df, location) if spread else df


def read_as_stored(
    spark: SparkSession, tables_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its inferred schema, for jobs that validate or preserve its columns."""
    location = table_location(spark, tables_dir, name)
    return (
        _parallelize_scan(location.read_table(), location)
        if spread
        else location.read_table()
    )


def read_usable_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read training rows with a valid type and label and all measures within their guardrails."""
    return read_table(spark, tables_dir, "training_rows").where(USABLE)


def read_stream(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a Parquet file stream."""
    location = table_location(spark, tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so convert a single file's path to a glob.
    return reader.parquet(
        location.path
        if location.is_folder()
        else re.sub(r"(.)\Z", r"[\1]", location.path)
    )


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a local DataFrame from a few records, such as a receipt's. Reading it runs no task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    if not records:
        return create_local_df(spark, [{}], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
