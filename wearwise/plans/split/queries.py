"""Queries that create and audit training/holdout splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.errors import IntegrityError
from wearwise.functions.digests import fingerprint
from wearwise.functions.sql import to_named_columns
from wearwise.operators import manifests, partitions, splitting, validation
from wearwise.operators.skew import Lookup
from wearwise.plans.split import job
from wearwise.plans.workspace import Workspace
from wearwise.readings import LABEL, MODELLING_COLUMNS, PARTITION_CONTRACT, USABLE
from wearwise.session import materialize
from wearwise.sources.journal import Journal
from wearwise.sources.storage import output_location
from wearwise.sources.tables import (
    read_as_stored,
    read_table,
    create_local_df,
    read_usable_training_rows,
)


def materialize_split(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Publish a stratified 80/20 split of the source to ``<out>/split`` and summarize it.

    Identifiers and failure modes are dropped, and invalid rows are quarantined. The holdout's
    failure count is not reported. Reruns are idempotent and fail if they would produce a
    different split.
    """
    workspace = Workspace(output_location(spark, out, "split"))
    manifest = job.publish_split(
        read_as_stored(spark, tables, "source_rows"), workspace
    )
    summaries = [
        {
            "split_name": name,
            "row_count": manifest[name]["rows"],
            "failures": manifest[name].get("failures"),
            "fingerprint": manifest[name]["sha256"],
        }
        for name in job.PARTITIONS
    ]
    return create_local_df(
        spark,
        summaries,
        "split_name string, row_count bigint, failures bigint, fingerprint string",
    )


def export_split_csv(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the split's partitions to ``<out>/split_csv``, for tools that only read CSV.

    The split is created first if ``out`` has none. The files keep the source headers and row
    order, and are published only if every value round-trips. Returns each partition's row count
    and fingerprint as read back.
    """
    workspace = Workspace(output_location(spark, out, "split"))
    job.resume_split(read_as_stored(spark, tables, "source_rows"), workspace)
    summaries = [
        {"split_name": name, **stats}
        for name, stats in job.export_csv(workspace).items()
    ]
    return create_local_df(
        spark, summaries, "split_name string, row_count bigint, fingerprint string"
    )


def stratified_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each usable source row to the training or holdout partition.

    The holdout gets exactly 20% of the rows, rounded up, and a proportional share of the
    failures. The assignment is deterministic, based on the seed and row ids.
    """
    return splitting.with_holdout(
        read_table(spark, tables, "source_rows").filter(USABLE).select("row_id", LABEL)
    )


def stratified_holdout_per_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a stratified holdout of exactly 20% within each snapshot.

    A snapshot is ``splittable`` if it has at least two usable rows per class. Rows in other
    snapshots get a null ``split_name``.
    """
    usable_df = read_table(spark, tables, "source_rows").filter(USABLE)
    return splitting.with_holdout_per_group(
        usable_df.select("row_id", "snapshot_id", LABEL), "snapshot_id"
    )


def stratified_folds(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Assign usable training rows to new stratified folds, stored in ``<out>/fold_plans``.

    The five folds differ in size by at most one row, overall and per class. The job fails if a
    class has fewer than five rows.
    """
    folds_df = materialize(
        splitting.with_folds(
            read_usable_training_rows(spark, tables).select("row_id", LABEL)
        )
    )
    _, stored_df = job.publish_fold_plan(folds_df, output_location(spark, out, "folds"))
    return stored_df.withColumnRenamed("fold", "new_fold")


def stratified_folds_per_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Assign new stratified folds per snapshot, to replace plans that fail ``fold_plan_audit``.

    ``new_fold`` is null in a snapshot with fewer than five usable rows of a class.
    """
    usable_df = read_usable_training_rows(spark, tables).select(
        "row_id", "snapshot_id", LABEL
    )
    folds_df = splitting.with_folds_per_group(usable_df, "snapshot_id")
    return folds_df.withColumnRenamed("fold", "new_fold")


def split_coverage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the stored partitions with the source and return the mismatched rows.

    ``problem`` is 'unknown' (not in the source), 'overlap' (in both partitions), 'uncovered' (in
    neither) or 'altered'. The result is empty for a valid split.
    """
    table_names = ("source_rows", "training_rows", "holdout_rows")
    return partitions.find_coverage_violations(
        *(read_table(spark, tables, name) for name in table_names)
    )


def partition_contract_check(spark: SparkSession, tables: str) -> DataFrame:
    """Validate both stored partitions against the modelling contract.

    Returns one row per partition and rule, including rules with no violations. Schema mismatches,
    especially columns that leak the label, fail the job before any row is read.
    """
    partition_dfs = {
        name: read_as_stored(spark, tables, f"{name}_rows") for name in job.PARTITIONS
    }
    return validation.validate_partitions(partition_dfs, PARTITION_CONTRACT)


def fold_plan_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each snapshot's stored folds are complete and stratified.

    ``plan_ok`` requires a fold and a label for every row, and both classes in every fold.
    ``stratified`` requires each class to be distributed evenly, to within one row.
    """
    return partitions.validate_fold_plan(read_table(spark, tables, "training_rows"))


def fold_plan_hashes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the SHA-256 of each snapshot's stored folds, to compare with a run's recorded hash.

    Folds are hashed in ``row_id`` order as 16-bit little-endian integers, with -1 for a row that
    has no valid fold.
    """
    return partitions.hash_fold_sequences(read_table(spark, tables, "training_rows"))


def split_manifest_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each split manifest against the protocol and the snapshot catalog.

    Returns one row per manifest with one flag per section. Missing values, wrong types or invalid
    JSON make the flag false.
    """
    return manifests.audit(
        read_table(spark, tables, "split_manifests"),
        read_table(spark, tables, "snapshots"),
    )


def split_identity_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fields that differ between a run's split and its snapshot's current split.

    ``difference`` is 'only_run', 'only_split' or 'changed'. Such a run must not be evaluated on the
    current holdout, which it may have been trained on.
    """
    run_files_df = read_table(spark, tables, "run_files")
    return manifests.find_run_split_mismatches(
        run_files_df, read_table(spark, tables, "split_manifests")
    )


def _append_snapshots(rows: DataFrame, chosen: DataFrame, journal: Journal) -> None:
    """Append all rows of the snapshots in ``chosen`` that are not yet in the journal."""
    batch_number = journal.next_number()
    existing_ids_df = journal.read(batch_number).select("snapshot_id").distinct()
    new_snapshots = Lookup.of(
        chosen.select("snapshot_id", "salts").join(
            existing_ids_df, "snapshot_id", "left_anti"
        )
    )
    if batch_number == 0 or new_snapshots.size_bytes:
        journal.append(
            new_snapshots.join(rows, ["snapshot_id"], "left_semi"), batch_number
        )


def _require_unchanged_snapshots(
    stored_df: DataFrame, rows: DataFrame, loaded_df: DataFrame
) -> None:
    """Raise if a stored snapshot no longer qualifies for loading or its rows have changed."""
    agg_columns = to_named_columns(content=fingerprint(rows.columns))
    expected_df = (
        rows.groupBy("snapshot_id")
        .agg(*agg_columns)
        .join(loaded_df, "snapshot_id", "left_semi")
    )
    if (
        stale := stored_df.groupBy("snapshot_id")
        .agg(*agg_columns)
        .subtract(expected_df)
        .first()
    ):
        raise IntegrityError(
            f"Snapshot {stale.snapshot_id} was loaded earlier, but its rows or manifest changed."
        )


def verified_training_load(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Copy snapshots that match their manifest and the contract to ``<out>/verified_training``.

    Returns each snapshot's outcome. The holdout is not read. Reruns append new snapshots and fail
    if a stored snapshot has changed or no longer passes validation.
    """
    training_df = read_table(spark, tables, "training_rows")
    outcomes_df = materialize(
        manifests.validate_training_load(
            training_df, read_table(spark, tables, "split_manifests")
        )
    )
    journal = Journal(
        output_location(spark, out, "load") / "verified_training", training_df.schema
    )
    loaded_df = outcomes_df.filter("outcome = 'loaded'")
    if journal.next_number() > 0:
        _require_unchanged_snapshots(journal.read(), training_df, loaded_df)
    _append_snapshots(training_df, loaded_df, journal)
    return outcomes_df.drop("salts")


def rebuild_training_partitions(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Rebuild each training partition from the source and compare it with the stored one.

    Only missing partitions are written to ``<out>/rebuilt_training``. A partition that has
    drifted is reported but not overwritten, because a run may have been trained on it.
    """
    source_df = read_table(spark, tables, "source_rows").select(
        "row_id", "snapshot_id", *MODELLING_COLUMNS
    )
    rebuilt_df = source_df.join(
        read_table(spark, tables, "holdout_rows"), "row_id", "left_anti"
    )
    outcomes_df = materialize(
        partitions.compare_partitions(
            rebuilt_df, read_table(spark, tables, "training_rows")
        )
    )
    journal = Journal(
        output_location(spark, out, "rebuild") / "rebuilt_training", rebuilt_df.schema
    )
    _append_snapshots(rebuilt_df, outcomes_df.filter("outcome = 'written'"), journal)
    return outcomes_df.drop("salts")
