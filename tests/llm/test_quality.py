import re

from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_documents_df,
    make_random_text,
    query_documents,
    collect_and_check_passthrough,
)
from tests.support import assert_rows_equal
from wearwise.catalog import load_reference_sql
from wearwise.llm.quality import QualityRules, apply_quality_rules, with_text_statistics
from wearwise.llm.queries import quality_verdicts

MENU = "Home | About | Contact"
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_text_statistics_match_known_values(spark):
    half_repeated = (
        f"{make_random_text(1, 13)} {make_random_text(2, 26)} {make_random_text(1, 13)}"
    )
    cases = {
        None: [0, 0, 0, 0, 0, True],
        "a b c": [3, 3, 0, 0, 0, True],
        "a a a a": [4, 4, 0, 0, 4, True],
        "a b c x\na b c A b c": [10, 10, 0, 0, 6, True],
        "é#\n\n \né#\n é#\n \né#": [4, 8, 4, 2, 4, True],
        half_repeated: [52, len(half_repeated) - 51, 0, 0, 26, False],
        "ab " * 100_000: [100_000, 200_000, 0, 0, 100_000, True],
    }
    rows = collect_and_check_passthrough(
        with_text_statistics(make_documents_df(spark, enumerate(cases)))
    )
    assert {row["text"]: [row[name] for name in STATISTICS] for row in rows} == cases


def test_removes_boilerplate_per_host_and_rejects_low_content_documents(
    spark, any_limits
):
    boilerplate = make_random_text(-1, 70)
    duplicate_text = make_random_text(-2, 60)
    cases = [
        *(
            (
                (i, f"{MENU}\n\n{make_random_text(i, 50)}", "hot"),
                f"\n{make_random_text(i, 50)}",
                True,
            )
            for i in range(200)
        ),
        (
            (
                None,
                f"{make_random_text(1, 60)}\n HOME\t| about  | contact\r\n{MENU}",
                "hot",
            ),
            make_random_text(1, 60),
            True,
        ),
        (
            (201, f"{MENU}\n{make_random_text(2, 49)}", "hot"),
            make_random_text(2, 49),
            False,
        ),
        *(
            ((i, f"{MENU}\n{make_random_text(i, 50)}", "few"), None, True)
            for i in range(300, 305)
        ),
        *(
            (
                (i, f"{boilerplate}\n{make_random_text(i, 69)}", None),
                make_random_text(i, 69),
                False,
            )
            for i in range(400, 405)
        ),
        (
            (405, f"{boilerplate}\n{make_random_text(405, 70)}", None),
            make_random_text(405, 70),
            True,
        ),
        *(((i // 2, duplicate_text, "copies"), None, True) for i in range(1000, 1020)),
        ((600, None, "hot"), None, False),
    ]
    docs_df = make_documents_df(spark, [row for row, _, _ in cases]).withColumn(
        "kept", lit("old")
    )
    actual = [
        (row["doc_id"], row["text"], row["kept"])
        for row in collect_and_check_passthrough(apply_quality_rules(docs_df))
    ]
    expected = [
        (doc_id, cleaned_text or text, is_kept)
        for (doc_id, text, _), cleaned_text, is_kept in cases
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_boilerplate_line_must_exceed_max_line_share(spark):
    rows = [
        (i, f"{MENU if i < 10 else ''}\n{make_random_text(i, 50)}", "host")
        for i in range(40)
    ]
    for share, expected_count in [(0.25, 0), (0.24, 10)]:
        result_df = apply_quality_rules(
            make_documents_df(spark, rows), QualityRules(max_line_share=share)
        )
        assert result_df.where("n_removed_lines > 0").count() == expected_count


def test_handles_empty_input(spark):
    assert (
        collect_and_check_passthrough(apply_quality_rules(make_documents_df(spark, [])))
        == []
    )


def test_corpus_matches_reference_sql_without_python_udfs(spark, corpus, plan_of):
    result_df = quality_verdicts(spark, corpus)
    assert not re.search("Python|Arrow|Pandas", plan_of(result_df))
    assert_rows_equal(
        result_df, query_documents(corpus, load_reference_sql(quality_verdicts))
    )
