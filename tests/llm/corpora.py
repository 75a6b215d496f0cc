"""Synthetic documents and helpers for the corpus tests."""

import hashlib
import random
import shutil
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearwise.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "two WORDS",
    "a a a a",
    "x\ny\nx\n x\n\n\nx\r\ny",
    "no\N{NO-BREAK SPACE}break\x1cseparator\x85next line\x00null",
    "İSTANBUL ΟΔΟΣ ÉCOLE école 한국어 한 漢字、かな。😀👍🏽",
    "it's I'LL we've ?'s 'l 12345 ½ <|endoftext|>x<|startoftext|> #*$%&|<>",
]

# Names that operators use for their own intermediate columns.
CONFLICTING_COLUMNS = [
    "row_key",
    "Verdict",
    "fields",
    "cell",
    "number",
    "line",
    "count",
    "a.b",
    "others",
]


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(str(seed))
    letters = "abcdefghiklmnoprstuvwéü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows.

    Extra columns are added to test for name collisions with operators' intermediate columns.
    """
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    df = create_local_df(
        spark, records, "doc_id long, text string, source string"
    ).coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Assert that the extra columns passed through unchanged and return the rows without them."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns) and set(CONFLICTING_COLUMNS) <= set(
        df.columns
    )
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def write_corpus(
    output_dir: Path, source_dir: Path, extra_texts: Sequence[str | None]
) -> str:
    for name in ("benchmark", "labels"):
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    docs = pq.read_table(source_dir / "documents.parquet")
    extra_rows = [
        {"doc_id": 10**6 + index, "text": text}
        for index, text in enumerate(extra_texts)
    ]
    combined_docs = pa.concat_tables(
        [docs, pa.Table.from_pylist(extra_rows, docs.schema)]
    )
    pq.write_table(combined_docs, output_dir / "documents.parquet")
    return str(output_dir)


def read_corpus_texts(corpus: str) -> dict[int, str]:
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def query_documents(corpus: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE documents AS FROM '{corpus}/documents.parquet'"
        )
        return pa.table(connection.sql(query)).to_pylist()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
