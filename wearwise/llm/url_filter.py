"""Point-in-time matching of captured URLs against blocklist and allowlist rules.

A list is a changelog of entries with ``list_name``, ``pattern``, ``action``, ``effective_at`` and
``expires_at``. A pattern is a host, which also matches its subdomains, with an optional path, which
also matches its subpaths. The action is 'block', 'allow', or 'remove' to delete the pattern from
the list.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    struct,
    unix_seconds,
)

from wearwise.llm.frames import row_key, with_struct_fields, join_by_row_key
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.session import materialize

# In ascending priority. Breaks ties between entries with the same timestamp or specificity.
_ACTIONS = ["remove", "allow", "block"]
# Optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_REGEX = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_RULE_KEY = ["list_name", "pattern"]

TIME_BUCKET_SIZE = timedelta(days=30)


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    host, path = (regexp_extract(lower(url_col), _URL_REGEX, group) for group in (1, 2))
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _time_bucket(timestamp_col: str, bucket_size: timedelta) -> Column:
    return floor(unix_seconds(col(timestamp_col)) / bucket_size.total_seconds())


def _action_priority() -> Column:
    return array_position(lit(_ACTIONS), col("action"))


def build_validity_intervals(
    entries_df: DataFrame, bucket_size: timedelta = TIME_BUCKET_SIZE
) -> DataFrame:
    """Convert changelog entries to intervals: list_name, pattern, action, valid_from and valid_to.

    An entry is valid from its effective time until its expiry or the next entry for that list and
    pattern (exclusive); valid_to is null if there is neither. Timestamp ties are broken by action
    priority, then latest expiry. Entries without a host, effective time or known action are ignored.
    """
    labels, segments = _split_url("pattern")
    is_valid = (
        (size(labels) > 0) & (_action_priority() > 0) & col("effective_at").isNotNull()
    )
    expiry = col("expires_at").cast("timestamp")
    ranked_entry = struct(
        _action_priority(), expiry.isNull(), expiry.alias("expires_at"), "action"
    )
    changes_df = entries_df.filter(is_valid).select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_pattern(labels, segments).alias("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        ranked_entry.alias("entry"),
    )
    changes_df = changes_df.groupBy(*_RULE_KEY, "valid_from").agg(
        F.max("entry").alias("entry")
    )
    changes_df = materialize(
        changes_df.withColumn("period", _time_bucket("valid_from", bucket_size))
    )

    # Sort long histories per time bucket; a bucket's last entry links to the next bucket's first.
    bucket_starts_df = changes_df.groupBy(*_RULE_KEY, "period").agg(
        F.min("valid_from").alias("opening")
    )
    next_bucket_start = lead("opening").over(
        Window.partitionBy(*_RULE_KEY).orderBy("period")
    )
    next_in_bucket = lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "period").orderBy("valid_from")
    )
    joined_df = changes_df.join(
        bucket_starts_df.withColumn("following", next_bucket_start),
        [*_RULE_KEY, "period"],
    )
    valid_to = least(coalesce(next_in_bucket, "following"), "entry.expires_at").alias(
        "valid_to"
    )
    intervals_df = joined_df.select(*_RULE_KEY, "entry.action", "valid_from", valid_to)
    return intervals_df.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def _explode_candidate_patterns(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Explode each capture into its matching patterns, up to the deepest listed host and path."""
    depths = intervals_df.select(
        *(F.max(size(part)) for part in _split_url("pattern"))
    ).first()
    max_labels, max_segments = (depth or 0 for depth in depths)
    columns = (
        row_key("url", "fetched_at"),
        col("fetched_at").cast("timestamp"),
        *_split_url("url"),
    )
    df = captures_df.select(*columns).toDF(
        "row_key", "fetched_at", "labels", "segments"
    )
    df = df.filter("size(labels) > 0 AND fetched_at IS NOT NULL")
    host_depths = (
        f"explode(sequence(1, least(size(labels), {max(max_labels, 1)}))) AS n_labels"
    )
    path_depths = (
        f"explode(sequence(0, least(size(segments), {max_segments}))) AS n_segments"
    )
    host = expr("slice(labels, -n_labels, n_labels)")
    path = expr("slice(segments, 1, n_segments)")
    df = df.selectExpr("*", host_depths).selectExpr(
        "*", path_depths, "row_key.low AS row_id"
    )
    return df.withColumn("pattern", _build_pattern(host, path)).drop(
        "labels", "segments"
    )


def flag_blocked_captures(
    captures_df: DataFrame,
    entries_df: DataFrame,
    bucket_size: timedelta = TIME_BUCKET_SIZE,
) -> DataFrame:
    """Add ``blocked`` and the matched rule to every capture (``url``, ``fetched_at``).

    The rule columns are action, list_name, pattern, valid_from and valid_to. Rules active at fetch
    time are ranked by longest host, then longest path, then 'block' over 'allow', then the list name
    that sorts last. Scheme, user, port, query, fragment and case are ignored. A capture without a
    matching rule, host or timestamp is not blocked and has null rule columns. Duplicate captures
    get the same result.

    The join key is pattern and time bucket, salted for large groups, so a capture is only compared
    with rules in its own bucket and hot hosts are spread across partitions. ``bucket_size`` does not
    affect the result.
    """
    intervals_df = materialize(build_validity_intervals(entries_df, bucket_size))
    candidates_df = _explode_candidate_patterns(captures_df, intervals_df)
    candidates_df = candidates_df.withColumn(
        "period", _time_bucket("fetched_at", bucket_size)
    )
    join_keys_df = candidates_df.groupBy("pattern", "period").agg(
        expr(salt_bitmask()).alias("salts")
    )
    last_bucket = coalesce(_time_bucket("valid_to", bucket_size), col("period"))
    overlaps = col("period").between(
        _time_bucket("valid_from", bucket_size), last_bucket
    )
    rule_lookup = Lookup.of(join_keys_df.join(intervals_df, "pattern").filter(overlaps))
    matches_df = rule_lookup.join(candidates_df, ["pattern", "period"]).filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    entry = struct("action", *_RULE_KEY, "valid_from", "valid_to").alias("entry")
    best_match = F.max(
        struct("n_labels", "n_segments", _action_priority(), entry)
    ).alias("best")
    best_matches_df = (
        matches_df.groupBy("row_key").agg(best_match).select("row_key", "best.entry.*")
    )
    joined_df, rule_col = join_by_row_key(
        captures_df, row_key("url", "fetched_at"), best_matches_df
    )
    joined_df = with_struct_fields(joined_df, col(rule_col)).drop(rule_col)
    return joined_df.withColumn("blocked", col("action").eqNullSafe("block"))
