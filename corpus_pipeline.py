"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wearwise.llm.decontamination import drop_contaminated
from wearwise.llm.frames import transform_columns
from wearwise.llm.line_dedup import build_line_index, drop_duplicate_lines
from wearwise.llm.quality import apply_quality_rules
from wearwise.llm.queries import tokenize_documents
from wearwise.llm.simhash import drop_near_duplicates
from wearwise.session import build_session
from wearwise.sources.storage import output_location
from wearwise.sources.tables import read_as_stored


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate and drop documents that fail a quality rule or have null text."""
    columns = ["doc_id", "text", "source"]
    filtered_df = transform_columns(
        docs, columns, lambda df: apply_quality_rules(df).filter("kept")
    )
    return _refresh_n_chars(filtered_df)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents.

    Each such line is kept only in the last document containing it. No documents are dropped.
    """
    line_index = build_line_index(docs)
    deduped_df = transform_columns(
        docs, ["doc_id", "text"], lambda df: drop_duplicate_lines(df, line_index)
    )
    return _refresh_n_chars(deduped_df)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster: the smallest doc_id, even if that row is duplicated."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_as_stored(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip digests for each document. Null text yields no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as Parquet under ``output_dir`` (by default a new location in the
    cluster's shared directory) and read back by the next stage. Writes are atomic, so an
    interrupted run resumes after its last completed stage when called with the same
    ``output_dir`` and input.
    """
    output_root = output_location(spark, output_dir, "corpus")
    docs = read_as_stored(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        if not (output_root / name).exists():
            with (output_root / name).publishing() as staging:
                stage(spark, docs, sf_dir).write.parquet(staging.path)
        docs = (output_root / name).read_table()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder to publish in and resume from"
    )
    args = parser.parse_args()
    print(
        f"{run(build_session(), args.tables, args.out).count()} documents are encoded."
    )


if __name__ == "__main__":
    main()
