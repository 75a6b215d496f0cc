"""Jobs and reports over the snapshot catalog and the delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwise.errors import IntegrityError
from wearwise.functions.sql import explode_structs, literal, named_struct
from wearwise.operators import csv_files, deliveries
from wearwise.readings import SOURCE_CONTRACT
from wearwise.session import run_concurrently, materialize
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location, output_location
from wearwise.sources.tables import SCHEMAS, ddl, read_table

_READINGS_SCHEMA = f"""snapshot_id bigint, record_number bigint, {ddl(SOURCE_CONTRACT.fields)},
    unparsed_cells int"""
_NOW_IN_UTC = """date_format(convert_timezone('UTC', localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")"""


def _read_csv_files(
    spark: SparkSession, tables: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, tables, "snapshot_files", spread=spread).filter(
        "endswith(file_name, '.csv')"
    )


def file_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find files that are missing, differ from their pinned size or hash, or are not pinned.

    Returns one row per error, with the actual stored values and a ``problem`` of 'missing', 'size',
    'hash' or 'unpinned'. Valid files and provenance records are omitted.
    """
    catalog = read_table(spark, tables, "snapshots")
    files = read_table(spark, tables, "snapshot_files")
    return deliveries.find_integrity_errors(catalog, files)


def provenance_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each delivery's provenance record parses, has a timestamp and matches the catalog.

    ``outcome`` is 'ok' or the first error: 'missing', 'malformed', 'timestamp' for an invalid UTC
    timestamp, or 'mismatch' for any changed, missing or extra field.
    """
    delivered = read_table(spark, tables, "snapshots").filter(deliveries.IS_DELIVERED)
    return deliveries.validate_provenance(
        delivered, read_table(spark, tables, "snapshot_files")
    )


def csv_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing, extra, duplicate and out-of-order columns in each CSV header.

    Only the first non-empty line is checked. Names are not trimmed, since a CSV reader would not
    trim them either.
    """
    return csv_files.check_headers(_read_csv_files(spark, tables), SOURCE_CONTRACT)


def csv_type_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each CSV column's type from all of its values and compare it with the declared type.

    Returns one row per column of each readable file with a valid header. Types are 'empty',
    'integer', 'float' and 'string'. A float column containing only integers fails, as its values
    were probably truncated.
    """
    return csv_files.infer_types(
        _read_csv_files(spark, tables, spread=True), SOURCE_CONTRACT
    )


def _verify_extracted(extracted_files: DataFrame, catalog: DataFrame) -> None:
    entries = catalog.join(extracted_files, "snapshot_id", "left_semi")
    modified_csvs = deliveries.with_pinned_file(
        entries, extracted_files, "csv", "left"
    ).filter("NOT as_pinned")
    invalid_provenance = deliveries.validate_provenance(
        entries, extracted_files
    ).filter("outcome != 'ok'")
    if (
        mismatch := modified_csvs.select("snapshot_id")
        .union(invalid_provenance.select("snapshot_id"))
        .first()
    ):
        raise IntegrityError(
            f"What was extracted for snapshot {mismatch[0]} no longer fits the catalog."
        )


def snapshot_intake(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Extract the CSV from each delivered archive that passes integrity checks; return outcomes.

    The CSV and a provenance record are written together to the file table ``<out>/extracted``.
    Reruns verify existing files against the catalog, fail on a mismatch, and append only new
    snapshots.
    """
    catalog = read_table(spark, tables, "snapshots")
    files = read_table(spark, tables, "snapshot_files")
    outcomes = materialize(
        deliveries.extract_archives(catalog.filter(deliveries.IS_DELIVERED), files)
    )
    provenance_sql = f"binary({deliveries.provenance_record_sql(_NOW_IN_UTC)})"
    file_structs = [
        named_struct(file_name="csv_filename", file_bytes="csv_bytes"),
        named_struct(
            file_name=literal(deliveries.PROVENANCE_FILE), file_bytes=provenance_sql
        ),
    ]
    extracted = outcomes.filter("outcome = 'extracted'").select(
        "snapshot_id", explode_structs(file_structs)
    )
    journal = Journal(
        output_location(spark, out, "intake") / "extracted", extracted.schema
    )
    if journal.next_number() > 0:
        _verify_extracted(journal.read(), catalog)
    journal.insert_absent(extracted, ["snapshot_id"])
    return outcomes.select("snapshot_id", "outcome")


def _validate_deliveries(
    spark: SparkSession, tables: str, root: Location, catalog: DataFrame
) -> DataFrame:
    """Validate a catalog's deliveries, write the results and return them as stored."""
    results = deliveries.validate(catalog, read_table(spark, tables, "snapshot_files"))
    journal = Journal(root / "validation", results.schema)
    if journal.next_number() == 0:
        journal.append(results, 0)
        return journal.read()
    journal.upsert(results, ["snapshot_id"])
    delivered = catalog.filter(deliveries.IS_DELIVERED)
    return journal.latest(["snapshot_id"]).join(delivered, "snapshot_id", "left_semi")


def _find_unloaded_snapshots(
    spark: SparkSession, tables: str, loaded: DataFrame
) -> DataFrame:
    loaded_ids = loaded.select("snapshot_id").distinct()
    return read_table(spark, tables, "snapshots").join(
        loaded_ids, "snapshot_id", "left_anti"
    )


def validate_snapshots(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Validate each delivered snapshot against the full data contract and summarize the valid ones.

    ``outcome`` is 'valid' or the first stage that failed: 'integrity', 'unreadable', 'columns' or
    'values'. The latest results, including all violations, are stored in ``<out>/validation``.
    """
    root = output_location(spark, out, "validation")
    catalog = read_table(spark, tables, "snapshots")
    return _validate_deliveries(spark, tables, root, catalog).drop("violations")


def explain_failed_deliveries(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Report violation counts by rule and column for each failed delivery.

    Range violations include the column's min and max; domain and type violations include what was
    observed. The column is '*' for file-level violations. Validation results are stored in
    ``<out>/validation``.
    """
    root = output_location(spark, out, "validation")
    catalog = read_table(spark, tables, "snapshots")
    return deliveries.explode_violations(
        _validate_deliveries(spark, tables, root, catalog)
    )


def load_valid_snapshots(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Add the deliveries that pass validation to ``<out>/source_rows.parquet``; return that table.

    This is the way from files to the split job, which can take ``out`` as its folder of tables. A
    snapshot is loaded once, and the row ids that it got never change.
    """
    root = output_location(spark, out, "source")
    source = Journal(
        root / "source_rows.parquet", StructType.fromDDL(SCHEMAS["source_rows"])
    )
    batch_number = source.next_number()
    catalog = _find_unloaded_snapshots(spark, tables, source.read(batch_number))
    results = _validate_deliveries(spark, tables, root, catalog)
    files = read_table(spark, tables, "snapshot_files")
    if batch_number == 0 or not results.filter("outcome = 'valid'").isEmpty():
        source.append(
            deliveries.source_rows(results, catalog, files, source.read(batch_number)),
            batch_number,
        )
    return source.read()


def ingest_snapshot_csv(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Load the pinned CSV files into the typed table ``<out>/readings``, and return that table.

    Each snapshot is loaded only once. Files that are modified, unreadable or have an invalid header
    are listed with the reason in ``<out>/skipped``.
    """
    root = output_location(spark, out, "ingest")
    readings = Journal(root / "readings", StructType.fromDDL(_READINGS_SCHEMA))
    files = read_table(spark, tables, "snapshot_files", spread=True)
    read_results = materialize(
        deliveries.read_pinned_csvs(
            _find_unloaded_snapshots(spark, tables, readings.read()), files
        )
    )
    typed_records = csv_files.explode_typed_records(
        read_results, ["snapshot_id"], SOURCE_CONTRACT
    )
    skipped = read_results.filter("outcome != 'loaded'").selectExpr(
        "snapshot_id", "outcome AS reason"
    )
    run_concurrently(
        spark,
        lambda: readings.insert_absent(typed_records, ["snapshot_id"]),
        lambda: Journal(root / "skipped", skipped.schema).insert_absent(
            skipped, skipped.columns
        ),
    )
    return readings.read()
