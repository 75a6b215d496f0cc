"""Run the corpus operators on full stored tables, with production settings and output digests."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from wearwise.llm import (
    byte_bpe,
    decontamination,
    line_dedup,
    quality,
    simhash,
    toxicity,
)
from wearwise.llm.frames import text_bytes
from wearwise.llm.sharding import assign_shards
from wearwise.llm.substring_dedup import remove_repeated_substrings
from wearwise.llm.token_counts import total_tokens, with_prefix_counts
from wearwise.session import materialize
from wearwise.sources.tables import read_as_stored

NUM_SHARDS = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.7


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_as_stored(spark, tables, "documents", spread=True)


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a shard and slot. Row counts of the 16 shards differ by at most one."""
    size = (length(text_bytes()) + 1).cast("long")
    crc = crc32(text_bytes())
    docs = read_as_stored(spark, tables, "documents")
    digests = materialize(
        docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"))
    )
    return assign_shards(digests, NUM_SHARDS, ties=["text_crc32", "size"]).selectExpr(
        *digests.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard"
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and remaining-text digest.

    Long lines that occur in five or more documents are kept only in the last one.
    """
    docs = _read_documents(spark, tables)
    deduplicated = line_dedup.drop_duplicate_lines(
        docs, line_dedup.build_line_index(docs)
    )
    text_digest = sha2(text_bytes(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_digest)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(_get_tokenizer_path(RANK_FILE, tokenizer_dir))
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests for verifying that each document's byte-level BPE ids decode to its text."""
    return tokenize_documents(_read_documents(spark, tables), tokenizer_dir).drop(
        "token_ids"
    )


def token_totals(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents over the 2,048-token context limit."""
    tokenizer_path = _get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return with_prefix_counts(_read_documents(spark, tables), tokenizer_path).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Match documents to benchmark items when they contain 80% or more of an item's word 5-grams."""
    benchmark_items = read_as_stored(spark, tables, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, tables), benchmark_items)


def simhash_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking hashes within Hamming distance two."""
    clusters = simhash.find_near_duplicate_clusters(_read_documents(spark, tables))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    docs = _read_documents(spark, tables)
    is_holdout = crc32(col("doc_id").cast("string")) % 3 == 1
    train_labels = read_as_stored(spark, tables, "labels").filter(~is_holdout)
    model = toxicity.train(toxicity.sample_labelled_texts(docs, train_labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_docs = toxicity.with_toxicity(docs, model)
    return scored_docs.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )


def deduplicated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return counts and text digests."""
    return remove_repeated_substrings(_read_documents(spark, tables)).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        (length(text_bytes()) - length("kept_bytes")).cast("long").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's text statistics and its quality and boilerplate check results."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = [
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    ]
    evaluated_docs = quality.apply_quality_rules(_read_documents(spark, tables))
    return evaluated_docs.select("doc_id", *stat_cols, *result_cols)
