"""Validate split manifests against the protocol, the catalog, the stored rows and the runs."""

from pyspark.sql import DataFrame

from wearwise.functions.cells import is_blank_text
from wearwise.functions.digests import SHA256_PATTERN
from wearwise.functions.documents import Member, json_equals, with_parsed_json
from wearwise.functions.sql import (
    all_of,
    explode_structs,
    first_matching_label,
    literal,
    matches_fully,
    to_named_columns,
    named_struct,
)
from wearwise.operators.runs import RUN_MANIFEST, parse_run_documents
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.protocol import HOLDOUT_FRACTION, SCHEMA_VERSION, SEED
from wearwise.readings import HEADERS, LABEL, MODELLING_COLUMNS, TYPE, TYPES, USABLE

SECTIONS = ("source", "split", "training", "holdout")
# The filename that a stored manifest must declare for each partition.
PARTITION_FILES = {"training": "train.csv", "holdout": "holdout.csv"}

_MANIFEST = Member("manifest")


def _parse_manifests(manifests: DataFrame) -> DataFrame:
    return with_parsed_json(manifests, "manifest_json", "manifest")


def _file_and_columns_match_sql(partition: str) -> str:
    return all_of(
        f"{_MANIFEST[partition]['filename'].string} = {literal(PARTITION_FILES[partition])}",
        f"{_MANIFEST[partition]['columns'].strings} = "
        f"{literal([HEADERS[c] for c in MODELLING_COLUMNS])}",
    )


def audit(manifests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check each manifest section against the split protocol and the snapshot's catalog entry."""
    source = _MANIFEST["source"]
    split = _MANIFEST["split"]
    versions = _MANIFEST["versions"].members
    holdout_rows = f"ceil({source['rows'].number} / {literal(1 / HOLDOUT_FRACTION)})"

    def partition_check_sql(name: str, expected_rows: str) -> str:
        return all_of(
            _file_and_columns_match_sql(name),
            f"{_MANIFEST[name]['rows'].number} = {expected_rows}",
            matches_fully(_MANIFEST[name]["sha256"].string, SHA256_PATTERN),
        )

    expected_keys = sorted(["schema_version", *SECTIONS, "versions"])
    checks = to_named_columns(
        keys_ok=all_of(
            f"sort_array(map_keys({_MANIFEST.members})) = {literal(expected_keys)}",
            f"{_MANIFEST['schema_version'].number} = {SCHEMA_VERSION}",
        ),
        source_ok=all_of(
            f"{source['filename'].string} = csv_filename",
            f"{source['sha256'].string} = csv_sha256",
            f"expected_rows IS NULL OR {source['rows'].number} = expected_rows",
        ),
        split_ok=all_of(
            f"{split['random_state'].number} = {SEED}",
            f"{split['holdout_fraction'].number} = {literal(HOLDOUT_FRACTION)}",
            f"{split['stratified_by'].string} = {literal(HEADERS[LABEL])}",
            split["rows_sorted_within_partitions"].boolean,
        ),
        training_ok=partition_check_sql(
            "training", f"{source['rows'].number} - {holdout_rows}"
        ),
        holdout_ok=partition_check_sql("holdout", holdout_rows),
        versions_ok=all_of(
            f"size({versions}) > 0",
            f"forall(map_values({versions}), item -> NOT {is_blank_text(Member('item').string)})",
        ),
    )
    return (
        _parse_manifests(manifests)
        .join(catalog, "snapshot_id", "left")
        .select("snapshot_id", *checks)
    )


def validate_training_load(training: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each snapshot's outcome: 'loaded' or the reason its training rows are rejected.

    Use ``salts`` to join the result back to the training rows.
    """
    declared_rows = _MANIFEST["training"]["rows"].integer
    manifest_counts = _parse_manifests(manifests).select(
        "snapshot_id",
        *to_named_columns(
            has_manifest="true",
            stated_rows=f"if({_file_and_columns_match_sql('training')}, {declared_rows}, NULL)",
        ),
    )
    coverage_conditions = [
        *(f"{TYPE} = {literal(type_name)}" for type_name in TYPES),
        f"{LABEL} = 0",
        f"{LABEL} = 1",
    ]
    training_stats = training.groupBy("snapshot_id").agg(
        *to_named_columns(
            row_count="count(*)",
            unusable_rows=f"count_if(NOT {all_of(USABLE)})",
            is_complete=all_of(
                *(f"bool_or({condition})" for condition in coverage_conditions)
            ),
            salts=salt_bitmask(),
        )
    )
    rejection_rules = {
        "no_manifest": "has_manifest IS NULL",
        "bad_manifest": "stated_rows IS NULL",
        "no_rows": "row_count = 0",
        "row_count": "row_count != stated_rows",
        "contract": "unusable_rows > 0 OR NOT is_complete",
    }
    return (
        training_stats.join(manifest_counts, "snapshot_id", "full")
        .fillna(0, ["row_count", "unusable_rows"])
        .select(
            "snapshot_id",
            "row_count",
            "unusable_rows",
            *to_named_columns(outcome=first_matching_label(rejection_rules, "loaded")),
            "salts",
        )
    )


def find_run_split_mismatches(run_files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the fields that differ between a run's recorded split and its snapshot's manifest."""
    runs = parse_run_documents(run_files, RUN_MANIFEST).filter("document IS NOT NULL")
    snapshot_salts = run_files.groupBy("snapshot_id").agg(
        *to_named_columns(salts=salt_bitmask("run_id"))
    )
    current_manifests = _parse_manifests(
        manifests.join(snapshot_salts, "snapshot_id")
    ).filter("manifest IS NOT NULL")

    def field_map_sql(section: Member) -> str:
        return f"coalesce(transform_values({section.members}, (key, item) -> to_json(item)), map())"

    split_columns = to_named_columns(
        **{f"current_{name}": field_map_sql(_MANIFEST[name]) for name in SECTIONS}
    )
    split_lookup = Lookup.of(
        current_manifests.select("snapshot_id", "salts", *split_columns),
        row_key="run_id",
    )
    raw_run_manifests = run_files.filter(f"file_name = {literal(RUN_MANIFEST.name)}")
    sections = (
        named_struct(
            section_name=literal(name),
            in_run=field_map_sql(Member("document")[name]),
            in_split=f"current_{name}",
        )
        for name in SECTIONS
    )
    run_value = "try_element_at(in_run, field_name)"
    split_value = "try_element_at(in_split, field_name)"
    difference = first_matching_label(
        {
            "only_run": f"{split_value} IS NULL",
            "only_split": f"{run_value} IS NULL",
            "changed": f"NOT {json_equals(run_value, split_value)}",
        }
    )
    return (
        split_lookup.join(runs, ["snapshot_id"], same_keys=raw_run_manifests)
        .select("run_id", explode_structs(sections))
        .selectExpr(
            "*",
            "explode(array_union(map_keys(in_run), map_keys(in_split))) AS field_name",
        )
        .select(
            "run_id",
            "section_name",
            "field_name",
            *to_named_columns(difference=difference),
        )
        .filter("difference IS NOT NULL")
    )
