import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    collect_and_check_passthrough,
    write_corpus,
)
from tests.support import assert_rows_equal, read_input_rows, collect_rows
from wearwise.llm.queries import toxicity_scores
from wearwise.llm.string_kernel import KernelSVM, compute_kernel_matrix
from wearwise.llm.toxicity import (
    ToxicityModel,
    Training,
    sample_labelled_texts,
    train,
    with_toxicity,
    words_of,
)
from wearwise.sources.tables import create_local_df

# These insults and their obfuscated spellings below are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "scoundrel", "dimwit"]


def make_labelled_df(spark, rows):
    return create_local_df(
        spark,
        [{"text": text, "toxic": label} for text, label in rows],
        "text string, toxic int",
    )


def scores(spark, model, texts):
    rows = collect_and_check_passthrough(
        with_toxicity(make_documents_df(spark, enumerate(texts)), model)
    )
    return [row["score"] for row in sorted(rows, key=lambda row: row["doc_id"])]


@pytest.fixture(scope="module")
def sentences():
    toxic_rows = [
        (
            f"{make_random_text(n, 5)} {INSULTS[n % 4]} {make_random_text(9000 + n, 4)}",
            1,
        )
        for n in range(120)
    ]
    clean_rows = [(make_random_text(n, 10), 0) for n in range(200, 500)]
    return [
        *toxic_rows,
        *clean_rows,
        clean_rows[0],
        (None, 0),
        ("", 1),
        ("unlabelled", None),
        ("other", 7),
    ]


@pytest.fixture(scope="module")
def model(spark, sentences):
    return train(make_labelled_df(spark, sentences), Training(landmarks=128))


def test_kernel_matches_sum_over_gapped_subsequences():
    def compute_features(word):
        weights = Counter()
        for subsequence in combinations(enumerate(f" {word} "), 3):
            weights["".join(letter for _, letter in subsequence)] += 0.6 ** (
                subsequence[2][0] - subsequence[0][0] - 2
            )
        return {
            key: value / np.linalg.norm(list(weights.values()))
            for key, value in weights.items()
        }

    words = ["a", "aaaa", "cat", "cart", "tact", "größe", "catamaran"]
    vectors = list(map(compute_features, words))
    expected = np.array(
        [[sum(a[k] * b.get(k, 0) for k in a) for b in vectors[2:]] for a in vectors]
    )
    assert compute_kernel_matrix(words, words[2:], 0.6) == pytest.approx(
        expected, abs=1e-6
    )
    svm = KernelSVM(words[2:], [1, -2, 3, 0.5, -1], 0.25, 0.6)
    assert svm.margins(words) == pytest.approx(
        expected @ svm.coefficients + 0.25, abs=1e-5
    )


def test_tokenization_removes_obfuscation_and_preserves_letters():
    assert words_of("You d.i.m-w1it, D I M W I T!") == ["you", "dimwit", "dimwit"]
    assert words_of("abcdefghijklmnopqrstuvwxyz") == [
        "abcdefghijklmnopqrst",
        "klmnopqrstuvwxyz",
    ]


def test_detects_unseen_obfuscations_without_false_positives(spark, model):
    obfuscated_words = [
        "blockxhead",
        "ninncompooop",
        "s c o u n d r e l",
        "d*i*m*w*i*t",
        "scouundrell",
    ]
    toxic_texts = [
        f"{make_random_text(700 + n, 6)} {word} {make_random_text(800 + n, 3)}"
        for n, word in enumerate(obfuscated_words)
    ]
    assert min(scores(spark, model, toxic_texts)) > 0.7
    assert (
        max(scores(spark, model, [make_random_text(n, 10) for n in range(1000, 1200)]))
        < 0.7
    )


def test_scores_edge_case_and_long_texts(spark, model):
    long_text = make_random_text(300, 10) * 20_000
    *edge_case_scores, clean_score, toxic_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, long_text, f"{long_text} dimwit"]
    )
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and 0 <= min(edge_case_scores)
        and max(edge_case_scores) < 0.7
    )
    assert clean_score < 0.7 < toxic_score <= 1
    assert scores(spark, model, []) == []


def test_model_round_trips_through_json_and_ignores_row_order(spark, model, sentences):
    shuffled_df = make_labelled_df(
        spark, random.Random(1).sample(sentences, len(sentences))
    ).repartition(5)
    assert ToxicityModel.from_json(model.to_json()) == train(
        shuffled_df, Training(landmarks=128)
    )


@pytest.mark.parametrize(
    ("rows", "share"), [([], 0.5), ([("a", 0), ("b", 0), ("c", 0)], 0.2)]
)
def test_falls_back_to_prior_when_class_is_missing(spark, rows, share):
    assert scores(spark, train(make_labelled_df(spark, rows)), ["dimwit", None]) == [
        share,
        share,
    ]


def test_sampling_limits_rows_per_label(spark):
    docs_df = make_documents_df(
        spark, [*((doc_id, str(doc_id)) for doc_id in range(40)), (None, "unnamed")]
    )
    labels_df = spark.range(40).selectExpr(
        "id AS doc_id", "int(id < 3) AS toxic", "'other' AS text"
    )
    sampled_rows = sample_labelled_texts(
        docs_df, labels_df.union(labels_df), rows_per_label=5
    ).collect()
    assert Counter((int(text) < 3, toxic) for text, toxic in sampled_rows) == {
        (1, 1): 3,
        (0, 0): 5,
    }


def test_holdout_recall_and_specificity_meet_thresholds(spark, data_folder):
    input_dir = str(data_folder / "sf0.01")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(input_dir, "labels")
    }
    rows = collect_rows(toxicity_scores(spark, input_dir))
    assert len(rows) == len(read_input_rows(input_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    confusion_matrix = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_holdout_labels_do_not_affect_scores(spark, corpus, data_folder, tmp_path):
    flipped_corpus = write_corpus(tmp_path, data_folder / "sf0.001", EDGE_CASE_TEXTS)
    labels = read_input_rows(corpus, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert_rows_equal(
        toxicity_scores(spark, flipped_corpus),
        collect_rows(toxicity_scores(spark, corpus)),
    )
