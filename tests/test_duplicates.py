"""Tests for duplicate row detection. All readings are synthetic."""

import math

import pytest

from wearwise.operators import duplicates
from wearwise.operators.skew import Lookup
from wearwise.readings import SOURCE_CONTRACT
from wearwise.sources.tables import SCHEMAS, create_local_df


@pytest.fixture(params=["broadcast", "salted"])
def any_join(request):
    if request.param == "salted":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def joins(monkeypatch):
    """Record the row count passed to ``Lookup.join``, keyed by the first join key."""
    original_join, row_counts = Lookup.join, {}

    def spy_join(lookup, df, join_keys, *args):
        row_counts[join_keys[0]] = df.count()
        return original_join(lookup, df, join_keys, *args)

    monkeypatch.setattr(Lookup, "join", spy_join)
    return row_counts


def collect_duplicates(spark, readings):
    """Return the sorted duplicates. IDs a reading omits are derived from its index."""
    rows = [
        {"row_id": n, "snapshot_id": 100 + n} | reading
        for n, reading in enumerate(readings)
    ]
    source_df = create_local_df(spark, rows, SCHEMAS["source_rows"])
    return sorted(duplicates.find_duplicate_rows(source_df, SOURCE_CONTRACT).collect())


def test_unique_rows_skip_full_comparison(spark, any_join, joins):
    actual = collect_duplicates(
        spark, [{"udi": udi} for udi in [*range(1000), 7, 7, 9]]
    )
    assert actual == [
        (1000, 1100, 7, 107, 3),
        (1001, 1101, 7, 107, 3),
        (1002, 1102, 9, 109, 2),
    ]
    assert joins["content"] == 5


def test_skips_prefilter_when_most_rows_are_duplicates(spark, tight_limits, joins):
    actual = collect_duplicates(spark, [{"udi": n % 150} for n in range(280)])
    assert actual == [(n + 150, n + 250, n, n + 100, 2) for n in range(130)]
    assert joins == {"content": 280}


def test_finds_duplicates_across_sparse_row_ids(spark, any_join):
    readings = [{"row_id": n * 5000, "udi": n if n % 5 else 0} for n in range(3000)]
    expected = [(n * 5000, n + 100, 0, 100, 600) for n in range(5, 3000, 5)]
    assert collect_duplicates(spark, readings) == expected


def test_equality_uses_column_values_not_hashes(spark, any_join):
    # The hash function skips nulls, so these two rows collide.
    readings = [{"twf": 1}, {"hdf": 1}]
    readings += [
        {"torque_nm": value} for value in (None, None, math.nan, -math.nan, 0.0, -0.0)
    ]
    readings += [{"product_id": text} for text in ("", " ", "L1", "l1")]
    assert collect_duplicates(spark, readings) == [
        (n + 1, n + 101, n, n + 100, 2) for n in (2, 4, 6)
    ]


def test_duplicate_count_includes_null_and_repeated_ids(spark, any_join):
    readings = [
        {"row_id": row_id, "snapshot_id": None, "udi": 1}
        for row_id in (None, 1, 1, 2, 2)
    ]
    assert collect_duplicates(spark, readings) == [(2, None, 1, None, 5)] * 2


@pytest.mark.parametrize("size", [0, 3])
def test_returns_no_rows_without_duplicates(spark, size):
    assert collect_duplicates(spark, [{"udi": udi} for udi in range(size)]) == []
