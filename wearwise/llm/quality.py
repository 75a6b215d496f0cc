"""Quality rules using built-in Spark functions: text statistics and per-host boilerplate removal.

Lines shared by many documents from the same host are removed as boilerplate, and documents with too
little remaining text are rejected. Only line hashes are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from wearwise.llm.frames import row_key, with_struct_fields, join_by_row_key
from wearwise.operators.skew import Lookup, salt_bitmask
from wearwise.session import materialize

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_IRREGULAR_SPACE = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in
    repeated trigrams. A line is boilerplate if it occurs in more than ``max_line_documents`` and
    more than ``max_line_share`` of a host's documents. A document is ``depleted`` if removing those
    lines leaves fewer than ``min_words`` words or less than ``min_kept_share`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_kept_share: float = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than on every loop iteration."""
    return transform(array(value), body)[0]


def _text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _words(text: Column) -> Column:
    return array_remove(split(text, _SPACE), "")


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items with a non-unique key. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _let(sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are first sorted as longs that pack their hash and start index. Only those that share a
    hash are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1)
        return F.struct(
            concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _items_with_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["phrase"]
    )
    word_indices = transform(
        repeated, lambda trigram: array(*(trigram["start"] + n for n in range(3)))
    )
    return when(size(words) > 3, size(array_distinct(flatten(word_indices)))).otherwise(
        0
    )


def _compute_text_statistics(words: Column) -> Column:
    nonblank_lines = F.filter(
        split(_text_or_empty(), "\n"), lambda line: line.rlike(_NOT_SPACE)
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(_text_or_empty(), lit(_SYMBOL)),
        "n_dup_lines": _let(
            nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _pushdown_barrier(struct: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it in filters."""
    return explode_outer(array(struct))


def with_text_statistics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add per-document text statistics, and ``base_failed`` for texts that violate the thresholds.

    The statistics are n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank
    lines that duplicate an earlier one) and n_repeat_words. A null text gets all zeros and fails.
    """
    docs_with_stats = with_struct_fields(
        docs,
        _pushdown_barrier(_let(_words(_text_or_empty()), _compute_text_statistics)),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return docs_with_stats.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def _find_boilerplate_lines(
    docs: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    """Return the boilerplate line numbers of each document that has any."""
    lines = split(regexp_replace(lower(_text_or_empty()), _IRREGULAR_SPACE, " "), "\n")
    line_hashes = transform(
        lines, lambda line: when(trim(line) != "", xxhash64(trim(line)))
    )
    columns = (
        row_key("doc_id", "text", host),
        xxhash64(host),
        xxhash64(_text_or_empty()),
        line_hashes,
    )
    hashed_docs = materialize(
        docs.select(*columns).toDF("row_key", "host", "content", "lines")
    )
    occurrences = hashed_docs.selectExpr(
        "row_key",
        "row_key.low AS row_id",
        "host",
        "content",
        "posexplode(lines) AS (number, line)",
    ).filter("line IS NOT NULL")

    doc_count = count_distinct("content")
    line_counts = occurrences.groupBy("host", "line").agg(
        doc_count.alias("documents"), expr(salt_bitmask()).alias("salts")
    )
    # Materialize so that both join sides are shuffled and a skewed host's partition can be split.
    repeated_lines = materialize(
        line_counts.filter(col("documents") > rules.max_line_documents)
    )
    host_thresholds = hashed_docs.groupBy("host").agg(
        (doc_count * rules.max_line_share).alias("allowed")
    )
    frequent_lines = repeated_lines.join(materialize(host_thresholds), "host").filter(
        "documents > allowed"
    )
    boilerplate = Lookup.of(frequent_lines.select("host", "line", "salts"))
    lines_to_remove = boilerplate.join(occurrences, ["host", "line"])
    return lines_to_remove.groupBy("row_key").agg(
        collect_set("number").alias("numbers")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def build_result(text: Column, n_removed_lines: Column, words: Column) -> Column:
        return F.struct(
            text.alias("text"),
            n_removed_lines.alias("n_removed_lines"),
            words.alias("n_removed_words"),
        )

    def drop_lines(lines: Column) -> Column:
        def join_lines(indices: Column) -> Column:
            return array_join(transform(indices, lambda index: lines[index]), "\n")

        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return build_result(
            join_lines(retained_indices),
            size(line_numbers),
            size(_words(join_lines(line_numbers))),
        )

    unchanged = build_result(col("text"), lit(0), lit(0))
    return when(line_numbers.isNull(), unchanged).otherwise(
        _let(split("text", "\n"), drop_lines)
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate from ``text`` and flag passing documents as ``kept``.

    Also adds the statistics of the original text, n_removed_lines, n_removed_words and
    ``depleted``. A document is kept unless it is ``base_failed`` or ``depleted``.

    Lines are compared case-insensitively with normalized whitespace; blank lines are never removed.
    Documents with identical text count once, so duplicates never turn each other into boilerplate
    and are left to deduplication. Null hosts form one group. A null text stays null and is not kept.
    """
    join_key = row_key("doc_id", "text", host)
    result, boilerplate_col = join_by_row_key(
        docs, join_key, _find_boilerplate_lines(docs, host, rules)
    )
    result = with_text_statistics(result, rules)
    result = with_struct_fields(
        result, _pushdown_barrier(_remove_lines(col(boilerplate_col)["numbers"]))
    ).drop(boilerplate_col)
    n_remaining_words = col("n_words") - col("n_removed_words")
    is_too_short = (n_remaining_words < rules.min_words) | (
        n_remaining_words < rules.min_kept_share * col("n_words")
    )
    result = result.withColumn("depleted", (col("n_removed_lines") > 0) & is_too_short)
    return result.withColumn("kept", ~col("base_failed") & ~col("depleted"))
