import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_random_text,
    read_corpus_texts,
    collect_and_check_passthrough,
)
from tests.support import assert_rows_equal
from wearwise.llm.components import find_component_roots
from wearwise.llm.queries import simhash_classes
from wearwise.llm.simhash import (
    SimHashRule,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    find_near_duplicate_edges,
)
from wearwise.sources.tables import create_local_df


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                members := components[left] | components[right], members
            )
    return components


@pytest.mark.parametrize(
    "rule",
    [
        SimHashRule(),
        SimHashRule(bucket_rows=2),
        SimHashRule(max_bits=3, bucket_rows=12),
        SimHashRule(max_bits=4, segments=3),
        SimHashRule(max_bits=1, segments=4, bucket_rows=9),
    ],
    ids=str,
)
def test_edges_match_brute_force_hamming_clusters(spark, rule):
    rng, fingerprints = random.Random(1), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))]:
        for _ in range(rng.choice([4, 60])):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 4))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_local_df(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, rule).collect()
    assert all(
        ((left ^ right) % 2**64).bit_count() <= rule.max_bits for left, right in edges
    )
    assert find_connected_components(
        fingerprints, edges
    ) == brute_force.cluster_by_hamming_distance(fingerprints, rule.max_bits)


def test_finds_component_roots_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (77, 77),
    ]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges * 2], "a long, b long"
    )
    expected = dict.fromkeys(range(-29, 30), -30) | dict.fromkeys(
        [*range(1001, 1500), 5000], 1000
    )
    assert sorted(find_component_roots(edges_df).collect()) == sorted(expected.items())


def test_keeps_one_row_per_cluster(spark, any_limits):
    long_text = make_random_text(1, 70_000)
    frequent_text = make_random_text(2, 50)
    null_id_text = make_random_text(3, 50)
    duplicate_text = make_random_text(4, 50)
    rows = [
        (5, long_text),
        (4, f"{long_text} more"),
        (None, long_text),
        (9, None),
        (8, ""),
        (8, make_random_text(5, 9)),
    ]
    rows += [(i, frequent_text) for i in range(100, 400)] + [
        (None, null_id_text),
        (7, duplicate_text),
    ] * 2
    docs_df = make_documents_df(spark, rows)
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(drop_near_duplicates(docs_df))
    ]
    expected = [
        rows[1],
        rows[4],
        rows[5],
        (100, frequent_text),
        (None, null_id_text),
        (7, duplicate_text),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_null_ids_are_clustered_but_ignored_for_component_id(spark):
    clusters_df = find_near_duplicate_clusters(
        make_documents_df(spark, [(None, "a b"), (3, "A  B"), (None, "c d")])
    )
    assert {(row.doc_id, row.component_id) for row in clusters_df.collect()} == {
        (None, 3),
        (3, 3),
        (None, None),
    }


def test_handles_empty_input(spark):
    assert (
        collect_and_check_passthrough(
            drop_near_duplicates(make_documents_df(spark, []))
        )
        == []
    )


def test_corpus_clusters_match_brute_force(spark, corpus):
    texts = read_corpus_texts(corpus)
    expected = [
        {
            "doc_id": i,
            "fingerprint": f"{brute_force.simhash(texts[i]):016x}",
            "component_id": component_id,
        }
        for i, component_id in brute_force.compute_component_ids(texts).items()
    ]
    assert_rows_equal(simhash_classes(spark, corpus), expected)
