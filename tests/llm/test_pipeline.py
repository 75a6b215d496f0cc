from pathlib import Path

import pytest
from pyspark.sql.functions import lit, upper

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    query_documents,
    sha256,
    collect_and_check_passthrough,
)
from tests.support import (
    assert_rows_equal,
    get_file_states,
    read_input_rows,
    collect_rows,
    read_parquet_rows,
)
from wearwise.catalog import load_reference_sql
from wearwise.llm.frames import transform_columns
from wearwise.llm.queries import (
    deduplicated_substrings,
    quality_verdicts,
    simhash_classes,
)
from wearwise.session import materialize


def test_each_stage_processes_previous_stage_output(spark, corpus, out):
    result_rows = collect_rows(corpus_pipeline.run(spark, corpus, out))
    stage_outputs = [
        read_parquet_rows(Path(out, name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for rows in stage_outputs:
        assert list(rows[0]) == list(read_input_rows(corpus, "documents")[0])
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
    quality_filtered, line_deduped, near_deduped, decontaminated = (
        {r["doc_id"]: r["text"] for r in rows} for rows in stage_outputs
    )

    quality_results = query_documents(corpus, load_reference_sql(quality_verdicts))
    expected_word_counts = {
        r["doc_id"]: r["n_words"] - r["n_removed_words"]
        for r in quality_results
        if r["kept"]
    }
    assert {
        doc_id: len(text.encode().split()) for doc_id, text in quality_filtered.items()
    } == expected_word_counts
    expected_lines = brute_force.deduplicate_lines(list(quality_filtered.items()))
    assert (
        line_deduped
        == dict(zip(quality_filtered, map("\n".join, expected_lines)))
        != quality_filtered
    )
    representative_ids = set(brute_force.compute_component_ids(line_deduped).values())
    assert (
        near_deduped
        == {doc_id: line_deduped[doc_id] for doc_id in representative_ids}
        != line_deduped
    )
    items = [
        (row["item_id"], row["text"]) for row in read_input_rows(corpus, "benchmark")
    ]
    contaminated_ids = {
        leak["doc_id"] for leak in brute_force.leaks(list(near_deduped.items()), items)
    }
    assert contaminated_ids and decontaminated == {
        doc_id: near_deduped[doc_id]
        for doc_id in near_deduped.keys() - contaminated_ids
    }
    digests = {row["doc_id"]: row["decoded_sha256"] for row in result_rows}
    assert digests == {
        doc_id: sha256(text.encode()) for doc_id, text in decontaminated.items()
    }

    initial_file_states = get_file_states(out)
    assert corpus_pipeline.run(spark, corpus, out).count() == len(result_rows)
    assert get_file_states(out) == initial_file_states


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(spark, corpus):
    valid_rows = [
        (None, make_random_text(1, 60)),
        (1, make_random_text(2, 30_000)),
        (2, make_random_text(3, 60)),
    ]
    docs_df = make_documents_df(
        spark, [*valid_rows, valid_rows[2], *enumerate(EDGE_CASE_TEXTS, 10)]
    )
    docs_df = docs_df.withColumns({"kept": lit("mine"), "n_lines": lit("mine")})
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    filtered_df = docs_df
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, filtered_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
    actual = [
        (r["doc_id"], r["text"], r["kept"], r["n_lines"])
        for r in collect_and_check_passthrough(filtered_df)
    ]
    assert sorted(actual, key=repr) == sorted(
        ((*row, "mine", "mine") for row in valid_rows), key=repr
    )
    assert len(collect_rows(final_stage(spark, docs_df, corpus))) == docs_df.count()


@pytest.mark.parametrize("extra", [{}, {"odd`name.": 7}])
def test_transform_columns_does_not_duplicate_text(spark, extra):
    def uppercase_text(df):
        assert repr(collect_rows(df)).count("some words") == 1
        return df.withColumn("text", upper("text"))

    row = {"doc_id": 1, **extra, "text": "some words"}
    docs_df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in row.items())
    )
    result_df = transform_columns(docs_df, ["doc_id", "text"], uppercase_text)
    assert result_df.columns == list(row) and collect_rows(result_df) == [
        row | {"text": "SOME WORDS"}
    ]


def test_stages_accept_input_with_only_required_columns(spark, corpus):
    docs_df = make_documents_df(spark, [(1, make_random_text(1, 60), "host")])
    filtered_df = corpus_pipeline.quality_rules(
        spark, docs_df.select("doc_id", "text", "source"), corpus
    )
    deduped_df = corpus_pipeline.line_dedup(
        spark, materialize(filtered_df).drop("source"), corpus
    )
    assert collect_rows(deduped_df) == [{"doc_id": 1, "text": make_random_text(1, 60)}]


def test_stages_handle_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert collect_rows(stage(spark, make_documents_df(spark, []), corpus)) == []


@pytest.mark.parametrize("query", [simhash_classes, deduplicated_substrings])
def test_result_is_recoverable_after_cache_and_shuffle_loss(spark, corpus, query):
    result_df = query(spark, corpus)
    expected = collect_rows(result_df)
    java_context = spark.sparkContext._jsc
    for cached_rdd in list(java_context.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, expected)
