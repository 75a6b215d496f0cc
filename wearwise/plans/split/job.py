"""Publishing the training and holdout partitions, and reading them back verified."""

from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, Row

from wearwise.errors import ContractError, IntegrityError
from wearwise.functions.digests import fingerprint
from wearwise.functions.json_text import to_canonical_json
from wearwise.functions.sql import to_named_columns
from wearwise.models.bundle import versions
from wearwise.operators import splitting, validation
from wearwise.operators.manifests import PARTITION_FILES
from wearwise.plans.workspace import Workspace
from wearwise.protocol import FOLDS, HOLDOUT_FRACTION, SCHEMA_VERSION, SEED
from wearwise.readings import (
    HEADERS,
    LABEL,
    MODELLING_COLUMNS,
    PARTITION_CONTRACT,
    SOURCE_CONTRACT,
)
from wearwise.session import run_concurrently
from wearwise.sources import folders
from wearwise.sources.storage import Location, scratch_folder
from wearwise.sources.tables import ddl

PARTITIONS = ("training", "holdout")
PARTITION_COLUMNS = ("row_id", *MODELLING_COLUMNS)
# Aggregates that identify a partition in the manifest.
PARTITION_IDENTITY = {"rows": "count(*)", "sha256": fingerprint(PARTITION_COLUMNS)}
FOLD_PLAN_COLUMNS = ("row_id", LABEL, "fold")

_SOURCE_IDENTITY = {
    "rows": "count(*)",
    "sha256": fingerprint(["row_id", "snapshot_id", *SOURCE_CONTRACT.columns]),
}
_SCHEMA = f"row_id bigint, {ddl(PARTITION_CONTRACT.fields)}"
_MANIFEST = "manifest.json"


def _describe(rows: DataFrame) -> dict[str | None, Row]:
    """Return row count, fingerprint and failure count per partition, with totals keyed by None."""
    agg_columns = to_named_columns(
        **PARTITION_IDENTITY, failures=f"count_if({LABEL} = 1)"
    )
    return {
        row.split_name: row
        for row in rows.rollup("split_name").agg(*agg_columns).collect()
    }


def _read_stored_partitions(folder: Location) -> DataFrame:
    return (folder / "partitions").read_table(f"{_SCHEMA}, split_name string")


def _compute_source_identity(flagged_df: DataFrame) -> dict:
    kept_aggs = to_named_columns(
        kept_rows="count_if(is_kept)",
        kept_sha256=fingerprint(PARTITION_COLUMNS, "is_kept"),
    )
    identity = flagged_df.select(
        *to_named_columns(**_SOURCE_IDENTITY), *kept_aggs
    ).first()
    if identity.kept_rows < len(PARTITIONS):
        raise ContractError(
            f"Only {identity.kept_rows} of {identity.rows} source rows are fit for a split."
        )
    return identity.asDict()


def _build_manifest(source: Mapping, partition_stats: Mapping[str | None, Row]) -> dict:
    """Build the split manifest, omitting software versions and holdout label statistics."""
    # Row ids are unique, so equal multisets mean that every kept row is in exactly one partition.
    if partition_stats[None].sha256 != source["kept_sha256"]:
        raise IntegrityError(
            "Training and holdout are not a disjoint and complete cover of the kept rows."
        )
    training, holdout = (
        {
            "filename": f"partitions/split_name={name}",
            "rows": partition_stats[name].rows,
            "sha256": partition_stats[name].sha256,
            "columns": list(PARTITION_COLUMNS),
        }
        for name in PARTITIONS
    )
    return {
        "schema_version": SCHEMA_VERSION,
        "source": source,
        "split": {
            "method": "stratified_by_hash_order",
            "random_state": SEED,
            "holdout_fraction": HOLDOUT_FRACTION,
            "stratified_by": HEADERS[LABEL],
            "rows_sorted_within_partitions": True,
        },
        "training": {**training, "failures": partition_stats["training"].failures},
        "holdout": {
            **holdout,
            "access_policy": "sealed until the one final evaluation",
        },
    }


def _verify_split(flagged_df: DataFrame, kept: DataFrame, workspace: Workspace) -> dict:
    manifest = read_manifest(workspace)
    identity = _compute_source_identity(flagged_df)
    expected = _describe(splitting.with_holdout(kept))
    # Versions are informational: a version change is fine as long as the split is identical.
    manifest_matches = {
        **_build_manifest(identity, expected),
        "versions": manifest.get("versions"),
    } == manifest
    if (
        not manifest_matches
        or _describe(_read_stored_partitions(workspace.split)) != expected
    ):
        raise IntegrityError(
            f"The split in {workspace.split.path} differs from this one and is not replaced."
        )
    return manifest


def _write_split(flagged_df: DataFrame, kept: DataFrame, staging: Location) -> dict:
    def write_partitions() -> dict:
        split_df = splitting.with_holdout(kept).repartitionByRange("row_id")
        sorted_df = split_df.sortWithinPartitions("split_name", "row_id")
        sorted_df.write.partitionBy("split_name").parquet((staging / "partitions").path)
        return _describe(_read_stored_partitions(staging))

    identity, partition_stats, _ = run_concurrently(
        staging.spark,
        lambda: _compute_source_identity(flagged_df),
        write_partitions,
        lambda: staging.write_tables(
            {"quarantine": flagged_df.filter("NOT is_kept").drop("is_kept")}
        ),
    )
    manifest = _build_manifest(identity, partition_stats) | {
        "versions": versions(staging.spark)
    }
    (staging / _MANIFEST).write_text(to_canonical_json(manifest))
    return manifest


def publish_split(source: DataFrame, workspace: Workspace) -> dict:
    """Publish the split, or verify an existing one by recomputing it, and return the manifest.

    The source is scanned twice: to find duplicate ids and to flag invalid rows. The temporary
    flagged copy contains holdout labels, so it is deleted even if the job fails.
    """
    validation.require_columns(source, SOURCE_CONTRACT)
    with scratch_folder(workspace.spark) as scratch:
        flagged_df = splitting.with_exclusion_reasons(source)
        flagged_df.write.parquet(scratch.path)
        flagged_df = scratch.read_table(flagged_df.schema)
        valid_df = flagged_df.filter("is_kept").select(*PARTITION_COLUMNS)
        if workspace.split.exists():
            return _verify_split(flagged_df, valid_df, workspace)
        with workspace.split.publishing() as staging:
            return _write_split(flagged_df, valid_df, staging)


def read_manifest(workspace: Workspace) -> dict:
    return (workspace.split / _MANIFEST).read_json()


def resume_split(source: DataFrame, workspace: Workspace) -> dict:
    """Publish the split if it is missing; otherwise only verify that it came from ``source``."""
    if not workspace.split.exists():
        return publish_split(source, workspace)
    manifest = read_manifest(workspace)
    expected = manifest["source"]
    if source.select(*to_named_columns(**_SOURCE_IDENTITY)).first() != (
        expected["rows"],
        expected["sha256"],
    ):
        raise IntegrityError(
            f"The split in {workspace.split.path} was cut from other source rows."
        )
    return manifest


def read_partition(workspace: Workspace, name: str) -> DataFrame:
    """Read one partition's directory without listing the other partition's files."""
    return (workspace.split / "partitions" / f"split_name={name}").read_table(_SCHEMA)


def compute_partition_identity(rows: DataFrame, stated: Mapping | None = None) -> dict:
    """Return the row count and fingerprint, verified against a manifest section if one is given."""
    actual = rows.select(*to_named_columns(**PARTITION_IDENTITY)).first().asDict()
    if stated is not None and any(
        stated.get(key) != value for key, value in actual.items()
    ):
        raise IntegrityError(
            f"The rows in {stated.get('filename')} are not those that its manifest describes."
        )
    return actual


def verified_training(workspace: Workspace) -> DataFrame:
    """Read the published training partition and verify it against the manifest."""
    expected = read_manifest(workspace)["training"]
    training_df = read_partition(workspace, "training")
    compute_partition_identity(training_df, expected)
    return training_df


def export_csv(workspace: Workspace) -> dict[str, dict]:
    """Publish both partitions as CSV and return their row counts and fingerprints as read back."""
    manifest = read_manifest(workspace)
    target = workspace.root / "split_csv"
    agg_columns = to_named_columns(
        row_count="count(*)", fingerprint=fingerprint(MODELLING_COLUMNS)
    )

    def export_partition(folder: Location, name: str) -> dict:
        partition_df = read_partition(workspace, name)
        csv_folder = folder / PARTITION_FILES[name]
        compute_partition_identity(partition_df, manifest[name])
        if folder != target:
            folders.write_csv(partition_df, csv_folder, PARTITION_CONTRACT)
        actual = (
            folders.read_csv(workspace.spark, csv_folder.path, PARTITION_CONTRACT)
            .select(*agg_columns)
            .first()
        )
        if actual != partition_df.select(*agg_columns).first():
            raise IntegrityError(
                f"{csv_folder.path} does not hold the rows of the {name} partition."
            )
        return actual.asDict()

    with nullcontext(target) if target.exists() else target.publishing() as folder:
        export_tasks = (partial(export_partition, folder, name) for name in PARTITIONS)
        return dict(zip(PARTITIONS, run_concurrently(workspace.spark, *export_tasks)))


def publish_fold_plan(folds_df: DataFrame, root: Location) -> tuple[str, DataFrame]:
    """Store fold assignments under their fingerprint; return the fingerprint and stored rows.

    An existing plan is verified against that fingerprint.
    """
    plan_df = folds_df.select(*FOLD_PLAN_COLUMNS)
    row_count, digest = plan_df.selectExpr(
        "count(*)", fingerprint(FOLD_PLAN_COLUMNS)
    ).first()
    folder = root / "fold_plans" / digest
    if not folder.exists():
        with folder.publishing() as staging:
            staging.write_tables({"rows": plan_df})
            (staging / _MANIFEST).write_text(
                to_canonical_json(
                    {"folds": FOLDS, "seed": SEED, "rows": row_count, "sha256": digest}
                )
            )
        return digest, (folder / "rows").read_table(plan_df.schema)
    stored_df = (folder / "rows").read_table(plan_df.schema)
    if stored_df.selectExpr(fingerprint(FOLD_PLAN_COLUMNS)).first()[0] != digest:
        raise IntegrityError(f"The fold plan in {folder.path} has been altered.")
    return digest, stored_df
