"""Stratified holdouts and folds with exact class counts.

``sampleBy`` and ``randomSplit`` meet their fractions only on average and depend on how rows are
partitioned. Here each row gets a sort key (``ticket``), a seeded hash of its ``row_id``, and each
class is split in that order. The result is deterministic across clusters and input row orders. For
a given seed the hash is one-to-one on 64-bit IDs, so sort keys never collide.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from wearwise.errors import ContractError
from wearwise.functions.sql import (
    all_matching_labels,
    all_of,
    count_true,
    is_in,
    literal,
    to_named_columns,
)
from wearwise.operators import ordering
from wearwise.operators.skew import find_duplicate_keys, with_duplicate_flag
from wearwise.protocol import FOLDS, HOLDOUT_FRACTION, SEED
from wearwise.readings import KNOWN_LABEL, KNOWN_TYPE, LABEL, USABLE, WITHIN_GUARDRAILS
from wearwise.session import get_shuffle_partitions


def _ticket(namespace: str, seed: int) -> str:
    return f"xxhash64({literal(namespace)}, {seed}L, row_id)"


class _StratifiedSplitter:
    """Divide each class into splits of exact sizes without sorting or shuffling the full table.

    Sort keys are uniformly distributed, so their high bits give balanced buckets. One scan counts
    rows per bucket to locate each split boundary. A second sorts only the boundary buckets to find
    the last sort key of each split. Rows are then assigned by comparison with those keys.
    """

    def __init__(self, rows: DataFrame, ticket: str) -> None:
        bucket_bits = (32 * get_shuffle_partitions(rows.sparkSession)).bit_length()
        bucket_expr = f"({LABEL} * {2**bucket_bits}L + shiftright({ticket}, {64 - bucket_bits}) + {2 ** (bucket_bits - 1)})"
        self._ticket = ticket
        self._tickets = rows.select(
            *to_named_columns(ticket=ticket, bucket=bucket_expr)
        )
        self._counts = np.zeros(2 * 2**bucket_bits, np.int64)
        for bucket_id, count in self._tickets.groupBy("bucket").count().collect():
            self._counts[bucket_id] = count
        self.class_sizes: list[int] = self._counts.reshape(2, -1).sum(axis=1).tolist()

    def _tickets_at(self, ranks: Sequence[int]) -> dict[int, int]:
        """Return the sort key at each 1-based rank, with non-failures ranked before failures."""
        cumulative_counts = self._counts.cumsum()
        buckets = sorted(set(np.searchsorted(cumulative_counts, ranks).tolist()))
        bucket_offsets = ", ".join(
            f"{b}L, {cumulative_counts[b] - self._counts[b]}L" for b in buckets
        )
        rank_expr = f"map({bucket_offsets})[bucket] + row_number() OVER (PARTITION BY bucket ORDER BY ticket)"
        ranked_df = self._tickets.filter(is_in("bucket", buckets)).select(
            *to_named_columns(place=rank_expr), "ticket"
        )
        return dict(ranked_df.filter(is_in("place", ranks)).collect())

    def part(self, split_sizes: Sequence[Sequence[int]]) -> str:
        """Build SQL for a row's 0-based split index, given all but the last split size per class."""
        class_offsets = (0, self.class_sizes[0])
        split_ends = [
            [offset + end for end in accumulate(sizes)]
            for offset, sizes in zip(class_offsets, split_sizes)
        ]
        boundary_ranks = [
            end
            for offset, ends in zip(class_offsets, split_ends)
            for end in ends
            if end > offset
        ]
        boundary_keys = self._tickets_at(boundary_ranks) if boundary_ranks else {}
        non_failure_split, failure_split = (
            count_true(
                f"{self._ticket} > {boundary_keys[end]}L" if end > offset else "true"
                for end in ends
            )
            for offset, ends in zip(class_offsets, split_ends)
        )
        return f"if({LABEL} = 1, {failure_split}, {non_failure_split})"


def _to_fraction(fraction: float) -> Fraction:
    if not 0 < fraction < 1:
        raise ValueError("The holdout fraction has to lie strictly between 0 and 1.")
    return Fraction(fraction).limit_denominator(10**6)


def with_holdout(
    rows: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` ('training' or 'holdout') to rows whose label is 0 or 1.

    The holdout size is rounded up. Its failure count is rounded to the nearest integer, ties down.
    """
    splitter = _StratifiedSplitter(rows, _ticket("holdout", seed))
    row_count = sum(splitter.class_sizes)
    failures = splitter.class_sizes[1]
    holdout_size = math.ceil(row_count * _to_fraction(fraction))
    holdout_failures = math.ceil(
        Fraction(holdout_size * failures, row_count or 1) - Fraction(1, 2)
    )
    split_index = splitter.part([[holdout_size - holdout_failures], [holdout_failures]])
    return rows.select(
        "*",
        *to_named_columns(split_name=f"if({split_index} = 0, 'holdout', 'training')"),
    )


def _with_running_class_counts(
    rows: DataFrame, group_col: str, ticket: str
) -> DataFrame:
    """Add running counts of non-failures (``good``) and failures (``bad``) within each group."""
    keyed_df = rows.select(
        "*", *to_named_columns(ticket=ticket, bad=LABEL, good=f"1 - {LABEL}")
    )
    return ordering.accumulate(keyed_df, [group_col], "ticket", ["good", "bad"])


def with_holdout_per_group(
    rows: DataFrame,
    group_col: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Like ``with_holdout``, but per group. ``splittable`` requires at least two rows per class."""
    numerator, denominator = _to_fraction(fraction).as_integer_ratio()
    group_size = "(good_total + bad_total)"
    holdout_size = (
        f"(({group_size} * {numerator} + {denominator - 1}) div {denominator})"
    )
    # Cast to decimal because the product of two row counts can overflow 64 bits.
    failure_numerator = f"CAST(2 * {holdout_size} AS DECIMAL(19, 0)) * bad_total"
    holdout_failures = (
        f"(({failure_numerator} + {group_size} - 1) div (2 * {group_size}))"
    )
    is_holdout = f"if(bad = 1, bad_so_far <= {holdout_failures}, good_so_far <= {holdout_size} - {holdout_failures})"
    split_cols = to_named_columns(
        splittable="least(good_total, bad_total) >= 2",
        split_name=f"if(splittable, if({is_holdout}, 'holdout', 'training'), NULL)",
    )
    return _with_running_class_counts(rows, group_col, _ticket("holdout", seed)).select(
        *rows.columns, *split_cols
    )


def with_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a stratified ``fold`` column. Raise ``ContractError`` if a class cannot cover every fold.

    Fold sizes match a round-robin assignment of the non-failures followed by the failures.
    """
    splitter = _StratifiedSplitter(rows, _ticket("folds", seed))
    non_failures, failures = splitter.class_sizes
    if min(non_failures, failures) < folds:
        raise ContractError(
            f"{folds} stratified folds need {folds} rows of each class; "
            f"there are {failures} failures and {non_failures} non-failures."
        )
    non_failures_per_fold = [
        len(range(fold, non_failures, folds)) for fold in range(folds - 1)
    ]
    failures_per_fold = [
        len(range(fold, non_failures + failures, folds)) - non_failures_per_fold[fold]
        for fold in range(folds - 1)
    ]
    return rows.select(
        "*",
        *to_named_columns(
            fold=splitter.part([non_failures_per_fold, failures_per_fold])
        ),
    )


def with_folds_per_group(
    rows: DataFrame, group_col: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Like ``with_folds``, but per group. ``fold`` is null for groups where a class is too small."""
    row_index = "if(bad = 1, good_total + bad_so_far, good_so_far) - 1"
    fold_expr = f"if(least(good_total, bad_total) >= {folds}, int(({row_index}) % {folds}), NULL)"
    ranked_df = _with_running_class_counts(rows, group_col, _ticket("folds", seed))
    return ranked_df.select(*rows.columns, *to_named_columns(fold=fold_expr))


def with_exclusion_reasons(rows: DataFrame) -> DataFrame:
    """Flag source rows included in a split with ``is_kept`` and add exclusion ``reasons``.

    Keeps usable rows with a positive ``udi``, deduplicated by ``udi`` within each snapshot.
    """
    dedup_keys = ["snapshot_id", "udi"]
    is_valid = f"{USABLE} AND udi > 0"
    flagged_df = with_duplicate_flag(
        rows,
        find_duplicate_keys(rows.filter(is_valid), dedup_keys),
        dedup_keys,
        "repeated",
    )
    validation_rules = {
        "type": KNOWN_TYPE,
        "label": KNOWN_LABEL,
        "measure": WITHIN_GUARDRAILS,
        "udi": "udi > 0",
    }
    reasons = {
        name: f"NOT {all_of(condition)}" for name, condition in validation_rules.items()
    }
    reasons["repeated_udi"] = f"repeated AND {is_valid}"
    is_kept = all_of(is_valid, "NOT repeated")
    return flagged_df.select(
        *rows.columns,
        *to_named_columns(is_kept=is_kept, reasons=all_matching_labels(reasons)),
    )
