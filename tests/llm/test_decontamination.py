import re
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_corpus_texts,
    collect_and_check_passthrough,
)
from tests.support import assert_rows_equal, read_input_rows
from wearwise.llm import decontamination
from wearwise.llm.decontamination import ContainmentRule, drop_contaminated, find_leaks
from wearwise.llm.queries import benchmark_leaks


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_leaks_match_brute_force_across_item_sizes(spark, any_limits):
    items = [
        (size, make_random_text(-size, size)) for size in [*range(1, 40), 54, 130, 700]
    ]
    items += [(None, make_random_text(-999, 20)), (800, None), (801, "?!"), items[20]]
    words = make_random_text(-54, 54).split()
    texts = [
        f"{make_random_text(5000 + n, 300)} {text} {make_random_text(6000 + n, 90)}"
        for n, (_, text) in enumerate(items)
    ]
    texts += [
        " ".join(words[:44]),
        " ".join(words[:43]),
        ",\n".join(words).upper(),
        f"{' '.join(words[:27])} {make_random_text(7000, 60_000)} {' '.join(words[27:])}",
        make_random_text(-3, 3),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[30]), (30, texts[30])]
    expected = brute_force.leaks(rows, items)
    assert {0.8, 0.92, 1.0} <= {leak["containment"] for leak in expected}
    assert_rows_equal(
        find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, items)),
        expected,
    )


def test_word_tokenization_matches_unicode_regex():
    characters = [
        chr(code_point) for code_point in [*range(0xD800), *range(0xE000, 0x110000)]
    ]
    for text in (
        "A".join(characters[:128]),
        "A".join(characters),
        *EDGE_CASE_TEXTS[1:],
    ):
        expected = [word.encode() for word in re.findall(r"\w+", text.lower())]
        assert decontamination._words(text) == expected
        hashes, lengths = decontamination._hash_words([text])
        assert hashes.tolist() == list(map(xxhash.xxh3_64_intdigest, expected))
        assert lengths.tolist() == [len(expected)]


def test_repeated_word_is_hashed_once(monkeypatch):
    original_digest = xxhash.xxh3_64_intdigest
    hashed_words = []
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: hashed_words.append(word) or original_digest(word),
    )
    ContainmentRule().hashes(["one two, ONE two " * 50, "Two one."])
    assert sorted(hashed_words) == [b"one", b"two"]


@pytest.mark.parametrize("shingle_words", [1, 2, 5, 40])
def test_shingle_hashes_are_independent_of_batching(shingle_words):
    rule = ContainmentRule(shingle_words)
    texts = [*EDGE_CASE_TEXTS[1:], make_random_text(1, 30), "?!", "last"]
    hashes, sizes = rule.hashes(texts)
    per_text_hashes = [rule.hashes([text])[0].tolist() for text in texts]
    assert hashes.tolist() == sum(per_text_hashes, []) and sizes.tolist() == list(
        map(len, per_text_hashes)
    )


def make_searcher(spark, texts):
    items_df = make_benchmark_df(spark, list(enumerate(texts)))
    signatures = (
        decontamination._compute_item_signatures(items_df, ContainmentRule())
        .toArrow()
        .sort_by("item_id")
    )
    return decontamination._LeakSearcher(
        SimpleNamespace(value=signatures), ContainmentRule()
    )


def test_skips_lookup_for_windows_that_cannot_match(spark, monkeypatch):
    searcher = make_searcher(spark, [make_random_text(1, 20)])
    original_find = decontamination._SizePartition.find
    lookup_sizes = []

    def spy_find(partition, minhashes):
        lookup_sizes.append(len(minhashes))
        return original_find(partition, minhashes)

    monkeypatch.setattr(decontamination._SizePartition, "find", spy_find)
    assert (
        searcher._candidates([make_random_text(2, 5000), ""]) == set()
        and not lookup_sizes
    )
    assert searcher._candidates(
        ["", f"{make_random_text(2, 5000)} {make_random_text(1, 20)}"]
    ) == {(1, 0)}
    assert sum(lookup_sizes) <= 2 * len(searcher.rule.multipliers)


def test_candidates_match_brute_force_window_minhashes(spark):
    items = [make_random_text(size, size) for size in (3, 7, 20, 21, 70, 150, 20)]
    searcher = make_searcher(spark, items)
    texts = ["", items[0], "?!"]
    for n in range(200):
        excerpt = " ".join(items[n % 7].split()[n % 11 :][: 5 + n % 3])
        texts.append(
            f"{make_random_text(-n, 2 * n)} {excerpt} {make_random_text(1000 + n, n % 4 * 30)}"
        )

    def compute_minhashes(text, width):
        hashes = searcher.rule.hashes([text])[0]
        windows = (
            hashes[start : start + width] for start in range(0, len(hashes), width)
        )
        return {
            minhash
            for window in windows
            for minhash in np.outer(window, searcher.rule.multipliers).min(0)
        }

    expected = {
        (row_index, item_index)
        for item_index, width in enumerate(searcher.block.value["width"].to_pylist())
        for row_index, text in enumerate(texts)
        if compute_minhashes(text, width) & compute_minhashes(items[item_index], width)
    }
    assert 50 < len(expected) < 200 and searcher._candidates(texts) == expected


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    leaked_text = make_random_text(1, 20)
    clean_text = make_random_text(2, 20)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, clean_text),
        (None, leaked_text),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    clean_rows = collect_and_check_passthrough(
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [(0, leaked_text)])
        )
    )
    assert [(row["doc_id"], row["text"]) for row in clean_rows] == [rows[2], *rows[4:]]


def test_handles_empty_inputs_and_rejects_invalid_threshold(spark):
    rows = [(1, make_random_text(1, 20))]
    assert find_leaks(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert (
        len(
            collect_and_check_passthrough(
                drop_contaminated(
                    make_documents_df(spark, rows), make_benchmark_df(spark, [])
                )
            )
        )
        == 1
    )
    with pytest.raises(ValueError):
        ContainmentRule(threshold=0)


def test_corpus_leaks_match_brute_force(spark, corpus):
    items = [
        (row["item_id"], row["text"]) for row in read_input_rows(corpus, "benchmark")
    ]
    expected = brute_force.leaks(list(read_corpus_texts(corpus).items()), items)
    assert expected
    assert_rows_equal(benchmark_leaks(spark, corpus), expected)
