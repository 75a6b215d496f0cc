"""Validate and score the raw requests in ``predict_requests`` and ``runtime_requests``."""

from pyspark.sql import DataFrame, SparkSession

from wearwise.operators import requests, runtimes
from wearwise.plans.serving import job
from wearwise.readings import FEATURES
from wearwise.session import run_concurrently, materialize
from wearwise.sources.storage import output_location
from wearwise.sources.tables import (
    read_table,
    create_local_df,
    read_usable_training_rows,
)


def _read_raw_requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "predict_requests", spread=True)


def score_requests_batch(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    use_active_run: bool = False,
) -> DataFrame:
    """Reject, abstain on or score each request, using the forest stored in ``<out>/forest``.

    Only valid requests within the training envelope are scored. Training rows are read only if the
    forest has not been fitted yet. Set ``use_active_run`` to use the evaluated active run in
    ``out`` instead. Decisions and rejections are stored separately under ``<out>/scoring``; reruns
    append only new requests.
    """
    root = output_location(spark, out, "scoring")
    model = job.model_for_scoring(tables, root, use_active_run)
    return job.score_requests(_read_raw_requests(spark, tables), model, root)


def score_by_active_run(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Score each of the ``runtime_requests`` with the active release of its runtime's snapshot.

    Runtimes fail closed with no fallback to another run: ``outcome`` is then 'no_run',
    'unverified', 'incompatible' or 'unloadable'. Otherwise a request is 'rejected', flagged as
    outside the envelope, or scored. ``<out>/runtime_scoring`` stores the ``decisions`` with their
    warnings, and the ``undecided`` requests with their reason.
    """
    raw_requests = read_table(spark, tables, "runtime_requests", spread=True)
    fleet, parsed = run_concurrently(
        spark,
        lambda: job.load_serving_runtimes(spark, tables),
        lambda: job.parse_and_deduplicate(raw_requests),
    )
    outcomes = materialize(fleet.decide(parsed))
    root = output_location(spark, out, "scoring") / "runtime_scoring"
    job.append_new_requests(
        root, ["request_id", "run_id", "outcome"], **runtimes.split_outcomes(outcomes)
    )
    return outcomes.drop("received_at", "warnings", "reason")


def parse_requests(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Parse each request into a typed observation or a rejection reason.

    ``outcome`` is 'accepted', 'too_large', 'malformed', 'duplicate_key' or 'invalid'. No type
    coercion is applied. Accepted requests are also appended to ``<out>/observations``, and the rest
    to ``<out>/rejected``.
    """
    parsed = job.parse_and_deduplicate(_read_raw_requests(spark, tables))
    observations = parsed.filter(requests.IS_ACCEPTED).drop("outcome")
    job.append_new_requests(
        output_location(spark, out, "requests"),
        observations=observations,
        rejected=requests.filter_rejected(parsed),
    )
    return parsed.select("request_id", "outcome", *FEATURES)


def request_field_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return all field-level errors for each invalid request, omitting the field values.

    ``error_kind`` is 'extra', 'missing', 'wrong_type', 'bad_category', 'not_finite' or 'too_small'.
    """
    return requests.find_field_errors(_read_raw_requests(spark, tables))


def envelope_abstention(spark: SparkSession, tables: str) -> DataFrame:
    """Return a warning for each field of a valid request that is outside the training envelope."""
    return requests.explode_envelope_warnings(
        requests.parse(_read_raw_requests(spark, tables))
    )


def envelope_provenance(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Check that the pinned scoring envelope matches the training range of each measure.

    The training ranges are written to ``<out>/envelope.json``. The holdout is not read.
    """
    comparison = requests.compute_training_envelope(
        read_usable_training_rows(spark, tables)
    )
    measure_ranges = [row.asDict() for row in comparison.collect()]
    training_envelope = {
        "scope": "training_only",
        "rows": measure_ranges[0]["row_count"],
        "envelope": {
            row["feature"]: [row["training_min"], row["training_max"]]
            for row in measure_ranges
        },
    }
    (output_location(spark, out, "envelope") / "envelope.json").publish_json(
        training_envelope
    )
    return create_local_df(spark, measure_ranges, comparison.drop("row_count").schema)
