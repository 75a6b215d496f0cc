"""Holdout access ledger, which ensures each holdout is scored only once, by a single run."""

from pyspark.sql import DataFrame

from wearwise.functions.sql import (
    all_of,
    first_matching_label,
    literal,
    to_named_columns,
    named_struct,
)
from wearwise.operators import runs
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.protocol import ACCESS_COMPLETE, ACCESS_STARTED

IS_ELIGIBLE = "gate_passed AND confirmed"
IS_COMPLETE = f"access_status <=> {literal(ACCESS_COMPLETE)}"
IS_STARTED = f"access_status <=> {literal(ACCESS_STARTED)}"
_ATTEMPT_SORT_KEY = "struct(requested_at, attempt_id, run_id)"


def decide_access(attempts_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return an access decision for each attempt, as if processed in chronological order.

    No sequential replay is needed. A holdout's entry changes at most once, at its first eligible
    attempt, so one aggregate per holdout determines the ledger state for every attempt.
    """
    attempts_df = attempts_df.distinct()
    first_eligible_df = attempts_df.groupBy("holdout_sha256").agg(
        *to_named_columns(
            first=f"min(if({IS_ELIGIBLE}, {_ATTEMPT_SORT_KEY}, NULL))",
            salts=salt_bitmask("attempt_id"),
        )
    )
    existing_entry = to_named_columns(
        listed=named_struct(run_id="run_id", complete=IS_COMPLETE)
    )
    holdouts_df = first_eligible_df.join(
        ledger_df.select("holdout_sha256", *existing_entry), "holdout_sha256", "left"
    )
    granted_entry = named_struct(run_id="first.run_id", complete="true")
    decision = first_matching_label(
        {
            "gate_closed": "gate_passed IS NOT TRUE",
            "refused": "entry IS NOT NULL AND NOT entry.run_id <=> run_id",
            "reused": "entry.complete",
            "blocked": "entry IS NOT NULL",
            "unconfirmed": "confirmed IS NOT TRUE",
        },
        "granted",
    )
    return (
        Lookup.of(holdouts_df, row_key="attempt_id")
        .join(attempts_df, ["holdout_sha256"])
        .select(
            "*",
            *to_named_columns(
                entry=f"coalesce(listed, if(first < {_ATTEMPT_SORT_KEY}, {granted_entry}, NULL))"
            ),
        )
        .select("*", *to_named_columns(decision=decision))
        .selectExpr(
            "attempt_id",
            "holdout_sha256",
            "decision",
            "if(decision = 'granted', run_id, entry.run_id) AS owner_run_id",
        )
    )


def reserve_earliest_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return a reservation in the started state for each holdout's earliest attempt."""
    return (
        attempts_df.groupBy("holdout_sha256")
        .agg(*to_named_columns(first=f"min({_ATTEMPT_SORT_KEY})"))
        .selectExpr(
            "holdout_sha256", "first.*", f"{literal(ACCESS_STARTED)} AS access_status"
        )
    )


def recover(ledger_df: DataFrame, run_files_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each ledger entry and complete started entries with a valid receipt.

    A receipt is valid if it matches the entry's run, holdout and selection, and its report passes
    the checksum check. Entries are never dropped or released.
    """
    receipt = runs.FINAL_EVALUATION.document
    pinned_hashes = {
        file.sha256: receipt["selection_receipts"][file.sha256].string
        for file in runs.FROZEN_FILES
    }
    is_intact = all_of(
        f"{receipt['run_id'].string} = run_id",
        f"{receipt['outputs']['report_sha256'].string} = {runs.FINAL_REPORT.sha256}",
    )
    receipts_df = runs.pivot_run_files(
        run_files_df, [runs.FINAL_EVALUATION], [runs.FINAL_REPORT]
    ).select(
        "run_id",
        *to_named_columns(
            holdout_sha256=receipt["holdout"]["sha256"].string,
            receipt_sha256=runs.FINAL_EVALUATION.sha256,
            pinned=named_struct(**pinned_hashes),
            is_intact=is_intact,
        ),
    )
    has_valid_receipt = all_of(
        "is_intact",
        *(f"pinned.{key} = selection_receipts.{key}" for key in pinned_hashes),
    )
    outcome = first_matching_label(
        {
            "recovered": f"{IS_STARTED} AND {has_valid_receipt}",
            "manual_review": IS_STARTED,
            "unchanged": f"{IS_COMPLETE} AND {has_valid_receipt} AND final_receipt_sha256 = receipt_sha256",
        },
        "inconsistent",
    )
    updated_columns = to_named_columns(
        access_status=f"if(outcome = 'recovered', {literal(ACCESS_COMPLETE)}, access_status)",
        final_receipt_sha256="if(outcome = 'recovered', receipt_sha256, final_receipt_sha256)",
    )
    join_keys = ["holdout_sha256", "run_id"]
    return (
        ledger_df.join(receipts_df, join_keys, "left")
        .select("*", *to_named_columns(outcome=outcome))
        .select(*join_keys, "outcome", *updated_columns, "selection_receipts")
    )
