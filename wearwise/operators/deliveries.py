"""Validation of delivered snapshot folders against the sizes and hashes pinned in the catalog.

Files are reduced to their size and hash before a join unless their content is needed downstream.
"""

from pyspark.sql import DataFrame

from wearwise.functions.archives import extract_single_member
from wearwise.functions.documents import Member, json_equals, with_parsed_json
from wearwise.functions.sql import (
    all_of,
    with_pushdown_barrier,
    explode_structs,
    first_matching_label,
    literal,
    matches_fully,
    to_named_columns,
    named_struct,
)
from wearwise.operators import csv_files, csv_rules, ordering
from wearwise.protocol import SCHEMA_VERSION
from wearwise.readings import SOURCE_CONTRACT
from wearwise.session import materialize, get_compute_partitions

PROVENANCE_FILE = "download_metadata.json"
IS_DELIVERED = "load_stage = 'delivered'"
PIN_KINDS = ("archive", "csv")

_FILE_TEXT = "try_validate_utf8(string(file_bytes))"
_UTC_TIMESTAMP_REGEX = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?Z"


def matches_pin(content: str, kind: str) -> str:
    """Build SQL that checks bytes against the pinned size and hash of the 'archive' or 'csv'."""
    return all_of(
        f"length({content}) = {kind}_size_bytes",
        f"sha2({content}, 256) = {kind}_sha256",
    )


def with_pinned_file(
    catalog_df: DataFrame, files_df: DataFrame, kind: str, how: str = "inner"
) -> DataFrame:
    """Add the ``file_bytes`` of each entry's pinned file and an ``as_pinned`` integrity flag."""
    candidates_df = files_df.selectExpr(
        "snapshot_id", f"file_name AS {kind}_filename", "file_bytes"
    )
    join_keys = ["snapshot_id", f"{kind}_filename"]
    if how != "inner":
        # Files compress so well that Spark's size estimate is unreliable for choosing a broadcast.
        # A small set of names can be broadcast, which filters out other files before the shuffle.
        candidates_df = candidates_df.join(
            catalog_df.select(*join_keys), join_keys, "left_semi"
        ).hint("merge")
    joined_df = catalog_df.join(candidates_df, join_keys, how)
    return with_pushdown_barrier(joined_df, as_pinned=matches_pin("file_bytes", kind))


def find_integrity_errors(catalog_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return pinned files that are missing or modified, and stored files that are not pinned."""
    pins = (
        named_struct(
            pin_kind=literal(k),
            file_name=f"{k}_filename",
            size=f"{k}_size_bytes",
            sha256=f"{k}_sha256",
        )
        for k in PIN_KINDS
    )
    actual_columns = to_named_columns(
        actual_size_bytes="bigint(length(file_bytes))",
        actual_sha256="sha2(file_bytes, 256)",
    )
    problem = first_matching_label(
        {
            "missing": "actual_sha256 IS NULL",
            "size": "actual_size_bytes != size",
            "hash": "actual_sha256 != sha256",
            "unpinned": f"pin_kind IS NULL AND file_name != {literal(PROVENANCE_FILE)}",
        }
    )
    join_keys = ["snapshot_id", "file_name"]
    return (
        catalog_df.filter(IS_DELIVERED)
        .select("snapshot_id", explode_structs(pins))
        .join(files_df.select(*join_keys, *actual_columns), join_keys, "full")
        .select(
            *join_keys,
            *to_named_columns(pin_kind="coalesce(pin_kind, 'none')", problem=problem),
            "actual_size_bytes",
            "actual_sha256",
        )
        .filter("problem IS NOT NULL")
    )


def provenance_record_sql(retrieved_at: str) -> str:
    """Build SQL for the JSON record of a catalog entry's source, files and retrieval time."""
    content = named_struct(
        schema_version=str(SCHEMA_VERSION),
        retrieved_at_utc=retrieved_at,
        dataset=named_struct(
            name="dataset_name",
            source_url="source_url",
            doi="doi",
            license=named_struct(name="license_name"),
        ),
        **{
            kind: named_struct(
                filename=f"{kind}_filename",
                size_bytes=f"{kind}_size_bytes",
                sha256=f"{kind}_sha256",
            )
            for kind in PIN_KINDS
        },
    )
    return f"to_json({content}, map('ignoreNullFields', 'false'))"


def _with_provenance_outcome(entries_df: DataFrame) -> DataFrame:
    """Validate each catalog entry's ``provenance.text`` and add ``provenance_outcome``."""
    document = Member("document")
    parsed_df = with_parsed_json(entries_df, "provenance.text", "document").select(
        *entries_df.columns,
        *to_named_columns(
            stated=document.json, retrieved_at=document["retrieved_at_utc"].string
        ),
    )
    has_valid_timestamp = all_of(
        matches_fully("retrieved_at", _UTC_TIMESTAMP_REGEX),
        "try_cast(left(retrieved_at, 10) AS date) IS NOT NULL",
    )
    error_conditions = {
        "missing": "provenance IS NULL",
        "malformed": "stated IS NULL",
        "timestamp": f"NOT {has_valid_timestamp}",
        "mismatch": f"NOT {json_equals('stated', 'expected')}",
    }
    expected = (
        f"to_json(parse_json({provenance_record_sql('retrieved_at')})) AS expected"
    )
    validated_df = with_pushdown_barrier(
        parsed_df.selectExpr("*", expected),
        provenance_outcome=first_matching_label(error_conditions, "ok"),
    )
    return validated_df.select(*entries_df.columns, "provenance_outcome")


def validate_provenance(entries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the first provenance error for each catalog entry, or 'ok' if there is none."""
    provenance_df = files_df.filter(f"file_name = {literal(PROVENANCE_FILE)}")
    provenance_df = provenance_df.select(
        "snapshot_id", *to_named_columns(provenance=named_struct(text=_FILE_TEXT))
    )
    validated_df = _with_provenance_outcome(
        entries_df.join(provenance_df, "snapshot_id", "left")
    )
    return validated_df.selectExpr("snapshot_id", "provenance_outcome AS outcome")


def extract_archives(entries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``outcome`` and, if it is 'extracted', the verified ``csv_bytes`` to catalog entries.

    An archive is opened only if its size and hash match the pinned values.
    """
    member = extract_single_member(
        "if(as_pinned, file_bytes, NULL)", "csv_filename", "csv_size_bytes"
    )
    outcome = first_matching_label(
        {
            "archive_missing": "file_bytes IS NULL",
            "archive_mismatch": "NOT as_pinned",
            "not_zip": "member.fault = 'not_zip'",
            "wrong_members": "member.fault = 'wrong_members'",
            "csv_mismatch": "NOT " + matches_pin("member.content", "csv"),
        },
        "extracted",
    )
    return (
        with_pinned_file(entries_df, files_df, "archive", "left")
        .withColumn("member", member)
        .select("*", *to_named_columns(outcome=outcome))
        .selectExpr(
            *entries_df.columns,
            "outcome",
            "if(outcome = 'extracted', member.content, NULL) AS csv_bytes",
        )
    )


def read_pinned_csvs(catalog_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each existing pinned CSV and, if it is 'loaded', its ``records``."""
    pinned_df = with_pinned_file(catalog_df, files_df, "csv").select(
        "snapshot_id", "as_pinned", "file_bytes"
    )
    return csv_files.read_files(
        pinned_df, SOURCE_CONTRACT, trusted="as_pinned"
    ).selectExpr(
        "snapshot_id",
        "if(as_pinned, coalesce(csv_fault, 'loaded'), 'mismatch') AS outcome",
        "records",
    )


def _join_file_metadata(entries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the size, hash and text of each entry's ``archive``, ``csv`` and ``provenance`` files.

    Files are hashed during the scan, so binary content such as an archive is never shuffled.
    """
    num_partitions = get_compute_partitions(files_df)
    content = named_struct(
        size="length(file_bytes)", sha256="sha2(file_bytes, 256)", text=_FILE_TEXT
    )
    metadata_df = files_df.select(
        "snapshot_id", "file_name", *to_named_columns(content=content)
    )
    metadata_df = metadata_df.repartition(num_partitions, "snapshot_id").hint("merge")
    file_names = {kind: f"{kind}_filename" for kind in PIN_KINDS} | {
        "provenance": literal(PROVENANCE_FILE)
    }
    pivot_exprs = {
        k: f"any_value(if(file_name = {name}, content, NULL), true)"
        for k, name in file_names.items()
    }
    joined_df = entries_df.repartition(num_partitions, "snapshot_id").join(
        metadata_df, "snapshot_id", "left"
    )
    return joined_df.groupBy(*entries_df.columns).agg(*to_named_columns(**pivot_exprs))


def _file_errors_sql() -> str:
    """Build SQL for a folder's errors: at most one per pinned file and one for its provenance."""
    pin_errors = (
        first_matching_label(
            {
                f"{kind}_missing": f"{kind} IS NULL",
                f"{kind}_size": f"{kind}.size != {kind}_size_bytes",
                f"{kind}_hash": f"{kind}.sha256 != {kind}_sha256",
            }
        )
        for kind in PIN_KINDS
    )
    provenance_error = "'provenance_' || nullif(provenance_outcome, 'ok')"
    return f"array_compact(array({', '.join(pin_errors)}, {provenance_error}))"


def validate(catalog_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each delivered snapshot's outcome, summary (if valid) and ``violations``.

    Validation runs in stages: files and provenance, readability, header, and values. A snapshot
    that fails a stage reports all violations from that stage and skips the remaining stages.
    Requires one scan and one shuffle.
    """
    folders_df = _with_provenance_outcome(
        _join_file_metadata(catalog_df.filter(IS_DELIVERED), files_df)
    )
    checked_df = with_pushdown_barrier(
        folders_df, file_faults=_file_errors_sql()
    ).selectExpr(
        "snapshot_id", "expected_rows", "file_faults", "binary(csv.text) AS file_bytes"
    )
    parsed_df = csv_files.read_files(
        checked_df, SOURCE_CONTRACT, trusted="size(file_faults) = 0"
    )
    result_columns = to_named_columns(
        outcome="""CASE WHEN size(file_faults) > 0 THEN 'integrity'
            WHEN csv_fault IS NOT NULL THEN csv_fault
            WHEN size(value_violations) > 0 THEN 'values' ELSE 'valid' END""",
        summary="if(size(value_violations) = 0, summary, NULL)",
        violations=f"""CASE
            WHEN size(file_faults) > 0
                THEN transform(file_faults, fault -> {csv_rules.violation_sql("fault")})
            WHEN csv_fault IS NOT NULL THEN array({csv_rules.violation_sql("csv_fault")})
            ELSE value_violations END""",
    )
    results_df = csv_rules.validate_values(parsed_df).select(
        "snapshot_id", *result_columns
    )
    return results_df.select("snapshot_id", "outcome", "summary.*", "violations")


def explode_violations(results_df: DataFrame) -> DataFrame:
    """Return one row per violated value rule and column, or one row for an earlier failed stage."""
    stage_violation = f"array({csv_rules.violation_sql('outcome')})"
    failed_df = results_df.filter("outcome != 'valid'")
    return failed_df.selectExpr(
        "snapshot_id", f"inline(if(outcome = 'values', violations, {stage_violation}))"
    )


def source_rows(
    results_df: DataFrame,
    catalog_df: DataFrame,
    files_df: DataFrame,
    loaded_df: DataFrame,
) -> DataFrame:
    """Return the records of valid snapshots not yet in ``loaded_df``, with the next row ids.

    Ids increase by snapshot and then in file order, offset by running totals of file row counts.
    """
    max_row_id = loaded_df.selectExpr("coalesce(max(row_id), 0)").first()[0]
    new_snapshots_df = materialize(
        results_df.filter("outcome = 'valid'")
        .join(loaded_df.select("snapshot_id").distinct(), "snapshot_id", "left_anti")
        .select("outcome", "snapshot_id", "row_count")
    )
    totals_df = ordering.accumulate(
        new_snapshots_df, ["outcome"], "snapshot_id", ["row_count"]
    )
    offsets_df = totals_df.selectExpr(
        "snapshot_id", f"{max_row_id}L + row_count_so_far - row_count AS start"
    )
    parsed_df = read_pinned_csvs(
        catalog_df.join(new_snapshots_df, "snapshot_id", "left_semi"), files_df
    )
    with_offsets_df = parsed_df.hint("merge").join(offsets_df, "snapshot_id")
    records_df = csv_files.explode_typed_records(
        with_offsets_df, ["snapshot_id", "start"], SOURCE_CONTRACT
    )
    return records_df.selectExpr(
        "start + record_number AS row_id", "snapshot_id", *SOURCE_CONTRACT.columns
    )
