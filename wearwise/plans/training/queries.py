"""Queries that fit candidates on ``training_rows``, from single steps to the full training job."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.functions import rates
from wearwise.functions.digests import fingerprint
from wearwise.functions.sql import literal, to_named_columns
from wearwise.models import bundle, cross_validation, encoding, logistic
from wearwise.operators import runs
from wearwise.operators.metrics import CONFUSION_COLUMNS
from wearwise.plans.split.job import FOLD_PLAN_COLUMNS, compute_partition_identity
from wearwise.plans.training import job, receipts
from wearwise.plans.workspace import Workspace
from wearwise.protocol import BASELINE, FOREST, LOGISTIC
from wearwise.readings import LABEL, USABLE
from wearwise.session import run_concurrently, materialize, ensure_parallelism
from wearwise.sources.storage import output_location
from wearwise.sources.tables import (
    HAS_FOLD,
    read_as_stored,
    read_table,
    create_local_df,
    read_usable_training_rows,
)

_SELECTION_SCHEMA = """candidate string, row_count bigint, mean_ap double, std_ap double,
    mean_roc_auc double, selected boolean, threshold double,
    tn bigint, fp bigint, fn bigint, tp bigint, run_id string"""
_CURVE_SCHEMA = """run_id string, selected_model string, threshold double, tp bigint, fp bigint,
    precision_rate double, recall_rate double, f1 double, chosen boolean, prevalence double"""


def _read_rows_with_folds(spark: SparkSession, tables: str) -> DataFrame:
    return read_usable_training_rows(spark, tables).filter(HAS_FOLD)


def _prepare_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(_read_rows_with_folds(spark, tables), "row_id")


def _score_out_of_fold(rows: DataFrame, candidate: str) -> DataFrame:
    scores_df = cross_validation.cross_validate(rows, [candidate]).scores
    return scores_df.withColumnRenamed(candidate, "score")


def train_and_select(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Compare the three candidates on new folds and publish the run to ``<out>/runs``.

    Returns one row per candidate. If the best model beats the baseline, it is fitted on all usable
    rows and uses the threshold that maximizes out-of-fold F1.
    """
    workspace = Workspace(output_location(spark, out, "training"))
    run_id = job.train(read_as_stored(spark, tables, "training_rows"), workspace)
    folder = workspace.run_folder(run_id)
    manifest = workspace.active_manifest()
    summaries = {
        name: {
            "candidate": name,
            "row_count": manifest["training"]["rows"],
            "mean_ap": stats["average_precision_mean"],
            "std_ap": stats["average_precision_std"],
            "mean_roc_auc": stats["roc_auc_mean"],
            "selected": name == manifest["selected_model"],
            "run_id": run_id,
        }
        for name, stats in (folder / runs.CV_RESULTS.name)
        .read_json()["candidates"]
        .items()
    }
    if selected_model := manifest["selected_model"]:
        oof_metrics = (folder / runs.THRESHOLD_SELECTION.name).read_json()[
            "oof_metrics"
        ]
        summaries[selected_model] |= {
            "threshold": manifest["threshold"],
            **{name: oof_metrics[name] for name in CONFUSION_COLUMNS},
        }
    return create_local_df(spark, list(summaries.values()), _SELECTION_SCHEMA)


def publish_run_curve(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return the out-of-fold precision-recall curve, flagging the run's threshold as ``chosen``.

    The run is trained unless it already exists in ``out``. The curve is stored in the run's folder
    and verified against the manifest's fingerprint and threshold. The result is empty if no model
    beat the baseline.
    """
    workspace = Workspace(output_location(spark, out, "training"))
    manifest = job.get_or_train_run(
        read_as_stored(spark, tables, "training_rows"), workspace
    )
    if not manifest["baseline_gate_passed"]:
        return create_local_df(spark, [], _CURVE_SCHEMA)
    run_columns = to_named_columns(
        **{key: literal(manifest[key]) for key in ("run_id", "selected_model")}
    )
    derived_columns = to_named_columns(
        chosen=f"threshold = {literal(manifest['threshold'])}",
        prevalence="(fn + tp) / (tn + fp + fn + tp)",
    )
    points_df = job.read_verified_curve(workspace.run_folder(manifest["run_id"]))
    return points_df.select(
        *run_columns, "threshold", "tp", "fp", *rates.DECISION_RATES, *derived_columns
    )


def encode_features(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Encode usable rows as one-hot types, standardized numeric features and a class weight.

    The fitted means and standard deviations are saved to ``<out>/encoding.json`` for reuse.
    """
    training_df = read_usable_training_rows(spark, tables)
    encoder = encoding.Encoding(
        **encoding.compute_encoding_statistics(training_df).first().asDict()
    )
    file = output_location(spark, out, "encoding") / "encoding.json"
    if file.exists() and encoder.is_close_to(
        stored_encoder := encoding.Encoding(**file.read_json())
    ):
        encoder = stored_encoder
    file.publish_json(encoder._asdict())
    return encoder.encode(training_df)


def fold_fitted_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute scaling statistics and class weights for each stored fold from the other folds.

    Returns one row per fold and numeric feature. A fold's own rows are excluded to avoid leakage.
    """
    return encoding.compute_fold_statistics(_read_rows_with_folds(spark, tables))


def prior_baseline_scores(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Evaluate the class-prior baseline, which predicts the failure rate, on each stored fold.

    Row-level scores are published to ``<out>/baseline/scores``.
    """
    scores_df = _score_out_of_fold(_read_rows_with_folds(spark, tables), BASELINE)
    folder = output_location(spark, out, "baseline") / "baseline"
    stored_df = folder.publish_tables(scores=scores_df)["scores"]
    is_defined = "score IS NOT NULL AND failures > 0 AND failures < row_count"
    return (
        stored_df.groupBy("fold")
        .agg(
            *to_named_columns(
                row_count="count(*)",
                failures=f"count_if({LABEL} = 1)",
                score="max(score)",
            )
        )
        .select(
            "*",
            *to_named_columns(
                average_precision=f"if({is_defined}, failures / row_count, NULL)",
                roc_auc=f"if({is_defined}, 0.5D, NULL)",
            ),
        )
    )


def logistic_fit(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Fit a class-balanced logistic regression on all usable rows and return its nine coefficients.

    The model and its scaling statistics are stored in ``<out>/logistic``. The result is empty if a
    class is missing.
    """
    training_df = read_usable_training_rows(spark, tables)
    coefficient_rows = []
    if model := cross_validation.fit_final_model(training_df, LOGISTIC):
        identity = bundle.build_run_identity(
            spark,
            compute_partition_identity(training_df)["sha256"],
            fold_plan_sha256=None,
        )
        folder = output_location(spark, out, "logistic") / "logistic"
        folder.publish_texts(
            bundle.serialize_bundle(model, identity, job.NEUTRAL_THRESHOLD)
        )
        fit_stats = {
            "row_count": model.encoding.row_count,
            "objective": model.objective,
        }
        coefficient_rows = [
            {"term": term, "coefficient": coefficient, **fit_stats}
            for term, coefficient in zip(logistic.TERMS, model.coefficients)
        ]
    return create_local_df(
        spark,
        coefficient_rows,
        "term string, coefficient double, row_count bigint, objective double",
    )


def logistic_out_of_fold_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each row with a logistic regression fitted on the other stored folds.

    The score is null if those folds lack a class.
    """
    return _score_out_of_fold(_read_rows_with_folds(spark, tables), LOGISTIC)


def logistic_per_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a separate logistic regression for each snapshot with at least five rows per class.

    ``coefficients`` covers the three types, the five standardized features and the intercept.
    """
    return logistic.fit_per_snapshot(read_usable_training_rows(spark, tables))


def forest_out_of_fold_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each row with a random forest fitted on the other stored folds."""
    return _score_out_of_fold(_prepare_training_rows(spark, tables), FOREST)


def forest_store_and_score(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Fit a random forest on all usable rows, store it in ``<out>/forest`` and score the holdout.

    Scores come from the reloaded and verified model. Holdout rows that also appear in the
    training set are excluded.
    """
    folder = output_location(spark, out, "forest") / "forest"
    model = job.store_forest(read_usable_training_rows(spark, tables), folder)
    holdout_df = read_table(spark, tables, "holdout_rows", spread=True).filter(USABLE)
    unseen_df = holdout_df.join(
        read_table(spark, tables, "training_rows"), "row_id", "left_anti"
    )
    return model.score(unseen_df).select("row_id", LABEL, "p_no_failure", "p_failure")


def cross_validate_candidates(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Compute average precision and ROC-AUC for the three candidates on each stored fold.

    ``ap_gain`` is the improvement over the baseline on the same fold. The receipt is written to
    ``<out>/cv_results.json``.
    """
    cv_result = cross_validation.cross_validate(_prepare_training_rows(spark, tables))
    fold_metrics_df, (fold_plan_sha256,) = run_concurrently(
        spark,
        lambda: materialize(cv_result.compare()),
        cv_result.scores.selectExpr(fingerprint(FOLD_PLAN_COLUMNS)).first,
    )
    receipt = receipts.build_cross_validation_receipt(
        fold_metrics_df.collect(), fold_plan_sha256
    )
    (
        output_location(spark, out, "cross-validation") / runs.CV_RESULTS.name
    ).publish_json(receipt)
    return fold_metrics_df
