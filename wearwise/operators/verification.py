"""Verify the hash chain from ledger to run files and check whether a run is eligible for use."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wearwise.functions import rates
from wearwise.functions.sql import (
    all_matching_labels,
    any_of,
    explode_structs,
    first_matching_label,
    literal,
    to_named_columns,
    named_struct,
)
from wearwise.operators import receipts, runs
from wearwise.operators.ledger import IS_COMPLETE
from wearwise.operators.metrics import CONFUSION_COLUMNS, RANKING_METRICS, TRIALS

_MANIFEST = runs.RUN_MANIFEST.document
_FINAL = runs.FINAL_EVALUATION.document
_LEDGER_FILES = (*runs.FROZEN_FILES, runs.FINAL_EVALUATION)
_HASH_CHAIN_FILES = (*_LEDGER_FILES, runs.FINAL_REPORT)
MODEL_COLUMNS = ("selected_model", "threshold", runs.MODEL.sha256)
_HASH_FAILURE_CONDITIONS = {
    "file_missing": "link.declared.least IS NOT NULL AND link.actual IS NULL",
    "hash_missing": "link.declared.is_omitted AND link.actual IS NOT NULL",
    "differs": "link.declared.least != link.actual OR link.declared.greatest != link.actual",
}


def _hash_link_expr(declared_in: str, file: runs.RunFile, declared_hashes: str) -> str:
    """Build a struct pairing a file's ``actual`` hash with its ``_declared_hashes_expr``."""
    location_fields = {
        "declared_in": literal(declared_in),
        "file_name": literal(file.name),
    }
    return named_struct(**location_fields, actual=file.sha256, declared=declared_hashes)


def _declared_hashes_expr(least: str, greatest: str, is_omitted: str) -> str:
    """Build a struct of a file's min and max declared hashes and whether any was omitted."""
    return named_struct(least=least, greatest=greatest, is_omitted=is_omitted)


def _with_hash_links(runs_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add a ``links`` column containing every link in the run's hash chain.

    A run can have multiple ledger entries, so they are aggregated before the join: all declared
    hashes match the actual hash if and only if both their min and max do.
    """

    def ledger_hashes_expr(file: runs.RunFile) -> str:
        declared_hash = f"selection_receipts.{file.sha256}"
        condition = "true"
        if file == runs.FINAL_EVALUATION:
            declared_hash = "final_receipt_sha256"
            condition = IS_COMPLETE
        return _declared_hashes_expr(
            least=f"min(if({condition}, {declared_hash}, NULL))",
            greatest=f"max(if({condition}, {declared_hash}, NULL))",
            is_omitted=f"bool_or({condition} AND {declared_hash} IS NULL)",
        )

    ledger_hashes_df = ledger_df.groupBy("run_id").agg(
        *to_named_columns(
            **{
                f"ledger_{file.stem}": ledger_hashes_expr(file)
                for file in _LEDGER_FILES
            }
        )
    )
    links = [
        _hash_link_expr("ledger", file, f"ledger_{file.stem}") for file in _LEDGER_FILES
    ]
    document_hashes = [
        *(
            ("manifest", file, _MANIFEST["selection_receipts"][file.sha256])
            for file in runs.SELECTION_FILES
        ),
        *(
            ("final", file, _FINAL["selection_receipts"][file.sha256])
            for file in runs.FROZEN_FILES
        ),
        ("final", runs.FINAL_REPORT, _FINAL["outputs"]["report_sha256"]),
    ]
    hash_exprs = {}
    for declared_in, file, field in document_hashes:
        name = f"declared_in_{declared_in}_for_{file.stem}"
        hash_exprs[name] = field.string
        is_omitted = f"{field.column} IS NOT NULL AND {name} IS NULL"
        links.append(
            _hash_link_expr(
                declared_in, file, _declared_hashes_expr(name, name, is_omitted)
            )
        )
    return (
        runs_df.join(ledger_hashes_df, "run_id", "left")
        .select("*", *to_named_columns(**hash_exprs))
        .select(
            *runs_df.columns,
            explode_structs([named_struct(links=f"array({', '.join(links)})")]),
        )
    )


def broken_links(run_files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return one row per missing file, missing hash or hash mismatch in the hash chain."""
    # Treat a run that appears only in the ledger as an empty run directory.
    ledger_runs_df = ledger_df.select("run_id").filter("run_id IS NOT NULL")
    union_df = run_files_df.unionByName(ledger_runs_df, allowMissingColumns=True)
    runs_df = runs.pivot_run_files(
        union_df, [runs.RUN_MANIFEST, runs.FINAL_EVALUATION], _HASH_CHAIN_FILES
    )
    return (
        _with_hash_links(runs_df, ledger_df)
        .selectExpr("run_id", "explode(links) AS link")
        .select(
            "run_id",
            "link.declared_in",
            "link.file_name",
            *to_named_columns(
                problem=f"explode({all_matching_labels(_HASH_FAILURE_CONDITIONS)})"
            ),
        )
    )


def _run_audits(
    run_files_df: DataFrame,
    ledger_df: DataFrame,
    audits: Mapping[str, receipts.AuditSpec],
) -> DataFrame:
    """Return one row per run with ``passed_<name>`` for each audit, plus ``passed_hashes``."""
    files_to_parse = sorted(
        {
            runs.RUN_MANIFEST,
            runs.FINAL_EVALUATION,
            *(audit.file for audit in audits.values()),
        }
    )
    runs_df = runs.pivot_run_files(
        run_files_df, files_to_parse, [*_HASH_CHAIN_FILES, runs.MODEL]
    )
    for name, audit in audits.items():
        runs_df = audit.with_result(runs_df, f"passed_{name}")
    has_broken_link = (
        f"exists(links, link -> {any_of(*_HASH_FAILURE_CONDITIONS.values())})"
    )
    return _with_hash_links(runs_df, ledger_df).selectExpr(
        "*", f"NOT {has_broken_link} AS passed_hashes"
    )


def find_selection_failures(run_files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each run's ``faults``: the failed model selection audits that block evaluation."""
    audits = {
        "identity": receipts.IDENTITY_AUDIT,
        "bundle": receipts.BUNDLE_AUDIT,
        "cross_validation": receipts.CROSS_VALIDATION_AUDIT,
        "threshold": receipts.THRESHOLD_AUDIT,
    }
    failed_audits = all_matching_labels(
        {name: f"NOT passed_{name}" for name in (*audits, "hashes")}
    )
    return _run_audits(run_files_df, ledger_df, audits).select(
        "run_id", *to_named_columns(faults=failed_audits)
    )


def check_serving_eligibility(
    run_files_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return a ``verdict`` per run: 'servable', or the name of the first failed check.

    A servable run passes the integrity checks, has been evaluated and is recorded in the ledger.
    Rows also include the model name, threshold, model hash, reported ``evaluation`` and
    ``run_versions``.
    """
    audits = {
        "identity": receipts.IDENTITY_AUDIT,
        "bundle": receipts.BUNDLE_AUDIT,
        "receipt": receipts.FINAL_METRICS_AUDIT,
    }
    join_keys = ["run_id", "holdout_sha256", "final_receipt_sha256"]
    reported_columns = ["evaluation", "run_versions"]
    versions = _MANIFEST["versions"]
    has_expected_keys = (
        f"sort_array(map_keys({versions.members})) = {literal(sorted(runs.SOFTWARE))}"
    )
    versions_struct = named_struct(
        **{key: versions[key].string for key in runs.SOFTWARE}
    )
    metadata_columns = to_named_columns(
        run_versions=f"if({has_expected_keys}, {versions_struct}, NULL)",
        holdout_sha256=_MANIFEST["holdout"]["sha256"].string,
        final_receipt_sha256=runs.FINAL_EVALUATION.sha256,
        selected_model=_MANIFEST["selected_model"].string,
        threshold=_MANIFEST["threshold"].number,
        evaluation=named_struct(
            **{
                n: f"try_cast({_FINAL['metrics'][n].integer} AS bigint)"
                for n in CONFUSION_COLUMNS
            },
            **{name: _FINAL["metrics"][name].number for name in RANKING_METRICS},
        ),
    )
    verdict = first_matching_label(
        {
            "identity": "NOT passed_identity",
            "bundle": "NOT passed_bundle",
            "not_evaluated": "final_receipt_sha256 IS NULL",
            "receipt": "NOT passed_receipt",
            "ledger": "on_ledger IS NULL",
            "hashes": "NOT passed_hashes",
        },
        "servable",
    )
    return (
        _run_audits(run_files_df, ledger_df, audits)
        .select("*", *metadata_columns)
        .join(
            ledger_df.filter(IS_COMPLETE).selectExpr(*join_keys, "true AS on_ledger"),
            join_keys,
            "left",
        )
        .select(
            "run_id",
            "snapshot_id",
            *to_named_columns(verdict=verdict),
            *MODEL_COLUMNS,
            *reported_columns,
        )
    )


def active_models(run_files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each snapshot's active run and status, with its model and metrics if servable."""
    registered_df = runs.build_registrations(run_files_df).filter("refusal IS NULL")
    active_df = runs.get_active_runs(registered_df).withColumnRenamed(
        "active_run_id", "run_id"
    )
    servable_exprs = {
        name: f"if(verdict = 'servable', {name}, NULL)"
        for name in (*MODEL_COLUMNS, "evaluation")
    }
    metric_exprs = {"holdout_rows": "tn + fp + fn + tp"}
    metric_exprs |= {
        name: f"if(tp IS NULL, NULL, {rate})"
        for name, rate in rates.DECISION_RATES.items()
    }
    for name, trials in TRIALS.items():
        bounds = rates.wilson_bounds("tp", trials, rates.EXACT_Z)
        metric_exprs |= {f"{name}_{suffix}": bound for suffix, bound in bounds.items()}
    status = "if(gate_passed, verdict, 'gate_closed')"
    return (
        active_df.join(
            check_serving_eligibility(run_files_df, ledger_df).drop("snapshot_id"),
            "run_id",
        )
        .select(
            "snapshot_id", "run_id", *to_named_columns(status=status, **servable_exprs)
        )
        .selectExpr("* EXCEPT (evaluation)", "evaluation.*")
        .select("*", *to_named_columns(**metric_exprs))
    )
