"""Check which runs each serving runtime can load, and score its requests with the active run."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wearwise.functions.sql import (
    all_matching_labels,
    all_of,
    first_matching_label,
    is_in,
    literal,
    to_named_columns,
)
from wearwise.models import portable
from wearwise.models.bundle import INTERPRETER_VERSION_PARTS
from wearwise.operators import requests, runs, verification
from wearwise.operators.requests import OUTSIDE_ENVELOPE, WITHIN_ENVELOPE
from wearwise.operators.skew import Lookup, broadcast_if_small, salt_bitmask
from wearwise.readings import FEATURES, MEASURE_NAMES, TYPE
from wearwise.session import materialize, get_rows_per_task

UNSERVED_OUTCOMES = ("no_run", "unverified", "incompatible", "unloadable")
IS_DECIDED = is_in("outcome", [WITHIN_ENVELOPE, OUTSIDE_ENVELOPE])

_SCORED_SCHEMA = """request_id bigint, received_micros bigint, runtime_id bigint, run_id string,
    threshold double, risk_score double"""
# Cost of scoring a row with a forest model, relative to processing a typical row.
_SCORING_COST_FACTOR = 8


def _version_mismatches_sql() -> str:
    """Build SQL listing the components whose ``versions`` differ between a runtime and a run."""

    def comparable_version_sql(versions_col: str, key: str) -> str:
        if key == runs.INTERPRETER:
            return f"substring_index({versions_col}.{key}, '.', {INTERPRETER_VERSION_PARTS})"
        return f"{versions_col}.{key}"

    mismatch_conditions = {
        key: "NOT "
        + all_of(
            f"{comparable_version_sql('versions', key)} = {comparable_version_sql('run_versions', key)}"
        )
        for key in runs.SOFTWARE
    }
    return f"if(run_versions IS NULL, array('manifest'), {all_matching_labels(mismatch_conditions)})"


def check_compatibility(
    runtimes: DataFrame, run_files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Join each runtime to every run of its snapshot and flag whether it may load that run."""
    snapshot_salts = run_files.groupBy("snapshot_id").agg(
        *to_named_columns(salts=salt_bitmask("run_id"))
    )
    eligibility_df = verification.check_serving_eligibility(
        run_files, ledger
    ).withColumn("row_id", col("run_id"))
    compatibility_cols = to_named_columns(
        mismatches=_version_mismatches_sql(),
        compatible="size(mismatches) = 0",
        may_load="compatible AND verdict = 'servable'",
    )
    runtime_run_pairs = Lookup.of(runtimes.join(snapshot_salts, "snapshot_id")).join(
        eligibility_df, ["snapshot_id"]
    )
    return runtime_run_pairs.select(
        "runtime_id", "run_id", "snapshot_id", *compatibility_cols
    )


def _parse_model(text_col: str, model_type_col: str) -> Column:
    schema = DataType.fromDDL(portable.SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def load(texts: pa.Array, model_types: pa.Array) -> pa.Array:
        models = map(portable.load, texts.to_pylist(), model_types.to_pylist())
        return pa.array(
            [m and tuple(field.tolist() for field in m) for m in models], arrow_type
        )

    return load(text_col, model_type_col)


def _score_bucket(asked: pa.Table, copies: pa.Table) -> pa.Table:
    model = portable.PortableModel(
        *(field.values.to_numpy() for field in copies["model"][0].values())
    )
    measures = np.array([asked[name].to_numpy() for name in MEASURE_NAMES], float)
    risk_scores = pa.array(
        model.score(asked[TYPE].to_numpy(), measures), from_pandas=True
    )
    return asked.drop_columns([*FEATURES, "lane"]).append_column(
        "risk_score", risk_scores
    )


@dataclass(frozen=True)
class Fleet:
    """Materialized tables of runtime states and of the models loaded by at least one runtime.

    Each state has the active run, its threshold, and ``refusal``: why it cannot be served, or null.
    """

    states: DataFrame
    models: DataFrame

    @classmethod
    def load(
        cls, runtimes: DataFrame, run_files: DataFrame, ledger: DataFrame
    ) -> "Fleet":
        """Load each active run's model only after its receipt, hash and version checks pass."""
        active_runs = runs.get_active_runs(
            runs.build_registrations(run_files).where("refusal IS NULL")
        )
        active_run_ids = active_runs.selectExpr(
            "snapshot_id", "active_run_id AS run_id"
        )
        runtime_runs = materialize(
            runtimes.join(materialize(active_run_ids), "snapshot_id", "left")
        )
        required_run_ids = broadcast_if_small(runtime_runs.select("run_id").distinct())
        required_files = run_files.join(required_run_ids, "run_id", "left_semi")
        refusal_conditions = {
            "no_run": "run_id IS NULL",
            "unverified": "verdict != 'servable'",
            "incompatible": f"size({_version_mismatches_sql()}) > 0",
        }
        eligibility_df = runtime_runs.join(
            verification.check_serving_eligibility(required_files, ledger),
            "run_id",
            "left",
        )
        run_cols = ["run_id", "selected_model", runs.MODEL.sha256]
        checked_runtimes = materialize(
            eligibility_df.select(
                "runtime_id",
                *run_cols,
                "threshold",
                *to_named_columns(refusal=first_matching_label(refusal_conditions)),
            )
        )
        eligible_runs = broadcast_if_small(
            checked_runtimes.where("refusal IS NULL").select(*run_cols).distinct()
        )
        model_files = run_files.where(f"file_name = {literal(runs.MODEL.name)}").join(
            eligible_runs, "run_id"
        )
        verified_files = model_files.where(
            f"sha2(file_text, 256) = {runs.MODEL.sha256}"
        )
        models = verified_files.select(
            "run_id", _parse_model("file_text", "selected_model").alias("model")
        )
        models = materialize(models).where("model IS NOT NULL")
        states = checked_runtimes.join(
            models.selectExpr("run_id", "true AS is_loaded"), "run_id", "left"
        )
        state_cols = to_named_columns(
            threshold="if(refusal IS NULL AND is_loaded, threshold, NULL)",
            refusal="coalesce(refusal, if(is_loaded, NULL, 'unloadable'))",
        )
        return cls(
            materialize(states.select("runtime_id", "run_id", *state_cols)), models
        )

    def _scores(self, scorable_requests: DataFrame) -> DataFrame:
        """Score requests cogrouped with their models. A hot run's model is replicated per bucket."""
        rows_per_bucket = max(
            1, get_rows_per_task(scorable_requests.sparkSession) // _SCORING_COST_FACTOR
        )
        agg_cols = to_named_columns(
            lanes=f"ceil(count(*) / {rows_per_bucket})", salts=salt_bitmask()
        )
        bucket_lookup = Lookup.of(scorable_requests.groupBy("run_id").agg(*agg_cols))
        bucketed_requests = bucket_lookup.join(
            scorable_requests, ["run_id"]
        ).selectExpr(
            "request_id",
            "unix_micros(received_at) AS received_micros",
            "runtime_id",
            "run_id",
            "threshold",
            *FEATURES,
            "pmod(xxhash64(request_id), lanes) AS lane",
        )
        # Re-alias the key because the two sides of a cogroup cannot share a column reference.
        run_buckets = bucket_lookup.groups.selectExpr(
            "run_id AS run_id", "explode(sequence(0L, lanes - 1)) AS lane"
        )
        replicated_models = run_buckets.join(self.models, "run_id")
        cogrouped = bucketed_requests.groupBy("run_id", "lane").cogroup(
            replicated_models.groupBy("run_id", "lane")
        )
        return cogrouped.applyInArrow(_score_bucket, _SCORED_SCHEMA).selectExpr(
            "*",
            "timestamp_micros(received_micros) AS received_at",
            f"'{WITHIN_ENVELOPE}' AS outcome",
        )

    def decide(self, parsed_requests: DataFrame) -> DataFrame:
        """Return the outcome of each parsed request. Only those within the envelope are scored."""
        parsed_requests = parsed_requests.withColumn("row_id", col("request_id"))
        runtime_salts = parsed_requests.groupBy("runtime_id").agg(
            *to_named_columns(salts=salt_bitmask())
        )
        state_lookup = Lookup.of(self.states.join(runtime_salts, "runtime_id"))
        outcome_conditions = {
            "no_run": "run_id IS NULL",
            "rejected": f"NOT {requests.IS_ACCEPTED}",
            OUTSIDE_ENVELOPE: "size(outside_fields) > 0",
        }
        outcome = expr(
            f"coalesce(refusal, {first_matching_label(outcome_conditions, WITHIN_ENVELOPE)})"
        )
        classified_df = state_lookup.join(parsed_requests, ["runtime_id"], "left")
        classified_df = classified_df.withColumns(
            {"fault": col("outcome"), "outcome": outcome}
        )
        is_scorable = col("outcome") == WITHIN_ENVELOPE
        scored_df = self._scores(classified_df.where(is_scorable))
        decision_cols = to_named_columns(
            predicted_failure="risk_score >= threshold",
            warnings=f"if(outcome = '{OUTSIDE_ENVELOPE}', {requests.WARNINGS}, array())",
            reason="if(outcome = 'rejected', fault, outcome)",
        )
        request_cols = ["request_id", "received_at", "runtime_id", "run_id"]
        combined_df = scored_df.unionByName(
            classified_df.where(~is_scorable), allowMissingColumns=True
        )
        return combined_df.select(
            *request_cols, "outcome", "threshold", "risk_score", *decision_cols
        )


def split_outcomes(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Separate scores and abstentions from rejected or unserved requests."""
    undecided_df = outcomes.where(f"NOT {IS_DECIDED}")
    return {
        "decisions": outcomes.where(IS_DECIDED).drop("reason"),
        "undecided": undecided_df.drop(
            "threshold", "risk_score", "predicted_failure", "warnings"
        ),
    }


def aggregate_totals(outcomes: DataFrame) -> DataFrame:
    """Aggregate counters per runtime. Decimal score sums keep totals independent of batch order."""
    counters = to_named_columns(
        requests="count(*)",
        unserved=f"count_if({is_in('outcome', UNSERVED_OUTCOMES)})",
        rejected="count_if(outcome = 'rejected')",
        abstained=f"count_if(outcome = '{OUTSIDE_ENVELOPE}')",
        scored=f"count_if(outcome = '{WITHIN_ENVELOPE}')",
        flagged="count_if(predicted_failure)",
        score_sum="sum(CAST(risk_score AS DECIMAL(38, 22)))",
    )
    return outcomes.where("runtime_id IS NOT NULL").groupBy("runtime_id").agg(*counters)
