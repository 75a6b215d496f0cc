"""Read raw files into DataFrames with the same schemas as the jobs' Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.errors import ContractError
from wearwise.functions import csv_text
from wearwise.functions.sql import to_named_columns
from wearwise.readings import SOURCE_CONTRACT, TableContract
from wearwise.sources.storage import Location


def _files(spark: SparkSession, pattern: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(pattern)
    path_columns = to_named_columns(
        folder="split_part(path, '/', -2)", file_name="split_part(path, '/', -1)"
    )
    return files_df.select("*", *path_columns).withColumnRenamed("path", "file_path")


def read_snapshot_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<snapshot_id>/<file>`` as ``snapshot_files``. Spark skips empty files."""
    return (
        _files(spark, f"{root}/*")
        .selectExpr(
            "file_path",
            "try_cast(folder AS bigint) AS snapshot_id",
            "file_name",
            "content AS file_bytes",
        )
        .filter("snapshot_id IS NOT NULL")
    )


def read_run_folders(spark: SparkSession, root: str, run_id: str = "*") -> DataFrame:
    """Read ``<root>/<run_id>/<file>`` as a ``run_files`` table so the files can be audited."""
    return _files(spark, f"{root}/{run_id}").selectExpr(
        "file_path",
        "folder AS run_id",
        "file_name",
        "bigint(NULL) AS snapshot_id",
        "modificationTime AS modified_at",
        "string(content) AS file_text",
    )


def read_csv(
    spark: SparkSession, path: str, contract: TableContract = SOURCE_CONTRACT
) -> DataFrame:
    """Read CSV files of any size using the contract's column names and types.

    Large files are split across tasks, so multiline values are not supported. A mismatched header
    or a record with the wrong field count fails the job. Values that cannot be cast become null
    and are left for contract validation to report.
    """
    location = Location(spark, path)
    if not location.exists() or location.size() == 0:
        raise ContractError(f"There is no CSV data at {path}.")
    string_schema = ", ".join(f"`{column.header}` string" for column in contract.fields)
    raw_df = spark.read.csv(
        path,
        string_schema,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )
    cast_exprs = {
        column.name: csv_text.cast_cell(
            csv_text.get_cell_or_null("cells", index), column
        )
        for index, column in enumerate(contract.fields)
    }
    return raw_df.selectExpr("array(*) AS cells").select(
        *to_named_columns(**cast_exprs)
    )


def write_csv(df: DataFrame, target: Location, contract: TableContract) -> None:
    """Atomically write CSV files with the contract's headers, sorted by ``row_id``."""
    output_columns = to_named_columns(
        **{column.header: column.name for column in contract.fields}
    )
    with target.publishing() as staging:
        df.orderBy("row_id").select(*output_columns).write.csv(
            staging.path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
