import json
import platform
import random
import tracemalloc
from contextlib import nullcontext
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr, when

from tests.awkward.readings import make_reading
from tests.plain.documents import sha256
from tests.plain.learning import compute_ranking_metrics
from tests.support import (
    assert_rows_equal,
    read_input_rows,
    select_columns,
    collect_rows,
    tamper_with_file,
    read_usable_rows,
    write_table,
)
from wearwise.errors import ContractError, IntegrityError
from wearwise.models import bundle, forest, growth, trees
from wearwise.models.encoding import fit_encodings
from wearwise.plans.training import queries
from wearwise.readings import FEATURES
from wearwise.session import TASK_ROWS, get_task_slots
from wearwise.sources.storage import Location
from wearwise.sources.tables import HAS_FOLD, read_usable_training_rows


@pytest.fixture(scope="module")
def rows(spark, small_tables):
    return read_usable_training_rows(spark, small_tables).filter(HAS_FOLD)


@pytest.fixture(scope="module")
def few_trees(rows):
    return fit(rows)


def fit(rows, num_trees=6, **options):
    return forest.fit_without_folds(
        rows, fit_encodings(rows, [0, 1]), num_trees, **options
    )


def compute_lift_and_auc(scored_rows, score_col):
    labels = [row["machine_failure"] for row in scored_rows]
    average_precision, roc_auc = compute_ranking_metrics(
        labels, [row[score_col] for row in scored_rows]
    )
    return average_precision / np.mean(labels), roc_auc


@pytest.mark.parametrize(("tree", "weights"), [(0, [0.6, 3.0]), (1, [1.0, 1.0])])
def test_splits_match_exhaustive_search(tree, weights):
    rng = np.random.default_rng(5)
    settings = trees.TreeSettings(depth=5)
    bins = rng.integers(0, 52, (1200, 6)) * 5
    row_hashes = rng.integers(2**63, size=1200)
    labels = (bins[:, 1] + bins[:, 4] + rng.normal(0, 65, 1200) > 370).astype(int)
    codes = trees.encode(bins.T, [range(255)] * 6, labels)
    blocks = [
        trees.Block(codes[chunk], row_hashes[chunk])
        for chunk in np.array_split(range(1200), 11)
    ]
    keys = trees.generate_bootstrap_keys(1, 2)
    grove = trees.Grove.of_roots(0, keys, settings, weights, 0.5)
    bootstrap_weights = trees.compute_bootstrap_weights(row_hashes, keys[tree])

    def weighted_counts(mask):
        return np.bincount(labels[mask], bootstrap_weights[mask], 2) * weights

    def node_impurity(mask):
        return (
            weighted_counts(mask).sum()
            - (weighted_counts(mask) ** 2).sum() / weighted_counts(mask).sum()
        )

    def split_impurity(node_mask, feature, threshold):
        child_masks = [
            node_mask & (bins[:, feature] <= threshold),
            node_mask & (bins[:, feature] > threshold),
        ]
        if (
            min(np.count_nonzero(bootstrap_weights[mask]) for mask in child_masks)
            < settings.min_leaf_rows
        ):
            return np.inf
        return sum(map(node_impurity, child_masks))

    nodes = np.zeros(len(codes), np.int64)
    for width in (2**depth for depth in range(settings.depth)):
        candidate_features = grove.offers()[tree]
        grove = grove.split(grove.histogram(blocks))
        features, thresholds = np.divmod(grove.tests[tree, width - 1 :], trees.MAX_BINS)
        for node in np.unique(nodes):
            node_mask = nodes == node
            best = min(
                split_impurity(node_mask, *split)
                for split in product(candidate_features[:, node], range(255))
            )
            if thresholds[node] == trees.NO_SPLIT:
                assert best >= node_impurity(node_mask) - 1e-9
            else:
                assert split_impurity(
                    node_mask, features[node], thresholds[node]
                ) == pytest.approx(best)
        nodes += width * (
            bins[np.arange(len(nodes)), features[nodes]] > thresholds[nodes]
        )
        assert (list(trees.Block(codes).nodes(grove.tests))[tree] == nodes).all()

    for leaf in np.unique(nodes):
        negative_weight, positive_weight = weighted_counts(nodes == leaf)
        assert (
            np.count_nonzero(bootstrap_weights[nodes == leaf]) >= settings.min_leaf_rows
        )
        assert grove.risks[tree, leaf] == pytest.approx(
            positive_weight / (negative_weight + positive_weight)
        )


def make_rare_failure_data(num_rows):
    """Return encoded synthetic rows and their bootstrap hashes; any extreme feature means failure."""
    rng = np.random.default_rng(3)
    bins = rng.integers(256, size=(6, num_rows))
    row_hashes = rng.integers(2**63, size=num_rows)
    return (
        trees.encode(bins, [range(255)] * 6, (bins > 250).any(axis=0).astype(int)),
        row_hashes,
    )


def roots(num_trees):
    keys = trees.generate_bootstrap_keys(1, num_trees)
    return trees.Grove.of_roots(0, keys, trees.TreeSettings(), [1.0, 1.0], 0.5)


def test_histogram_counts_only_smaller_child():
    blocks = [trees.Block(*make_rare_failure_data(20_000))]
    grove = roots(3)
    counted_rows = []
    for _ in range(4):
        histogram = grove.histogram(blocks)
        counted_rows.append(histogram.counts[:2].sum())
        grove = grove.split(histogram)
    assert 0 < max(counted_rows[1:]) < counted_rows[0] / 2


def test_large_histogram_counts_stay_exact():
    grove, row_hashes = roots(1), np.arange(10**6)
    row_hash = row_hashes[
        trees.compute_bootstrap_weights(row_hashes, grove.keys[0]).argmax()
    ]
    block = trees.Block(np.zeros(2**15, np.int64), np.full(2**15, row_hash))
    bootstrap_weight = int(
        trees.compute_bootstrap_weights(block.tickets, grove.keys[0])[0]
    )
    unpacked = growth._unpack_counts(growth._pack_counts(grove.histogram([block] * 70)))
    assert unpacked.counts.T.tolist() == [
        [70 * 2**15 * bootstrap_weight, 0, 70 * 2**15]
    ] * len(FEATURES)


def test_z_order_clusters_similar_rows(spark):
    feature_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 2)) AS {name}" for name in FEATURES
    )
    df = spark.range(0, 2000, 1, 1).selectExpr("xxhash64(id) AS ticket", *feature_exprs)
    ordered = growth._sort_by_z_order(df, [[0.0]] * len(FEATURES)).collect()
    assert sorted(ordered) == sorted(df.collect())
    assert (
        sum(a[1:] != b[1:] for a, b in zip(ordered, ordered[1:]))
        == 2 ** len(FEATURES) - 1
    )


def test_z_order_clusters_similar_rows_across_partitions(spark):
    feature_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 2)) AS {name}" for name in FEATURES
    )
    df = spark.range(0, 2000, 1, 4).selectExpr("xxhash64(id) AS ticket", *feature_exprs)
    ordered = growth._sort_by_z_order(df, [[0.0]] * len(FEATURES)).collect()
    assert (
        sum(a[1:] != b[1:] for a, b in zip(ordered, ordered[1:]))
        == 2 ** len(FEATURES) - 1
    )


@pytest.mark.parametrize("large_share", [0, 0.25, 1])
@pytest.mark.parametrize("block_count", [1, 7])
def test_histogram_strategies_match_reference_counts(
    large_share, block_count, monkeypatch
):
    monkeypatch.setattr(trees, "_LARGE_SHARE", large_share)
    (codes, row_hashes), grove = make_rare_failure_data(3001), roots(3)
    codes &= ~0xFE
    chunks = np.array_split(codes.argsort(), block_count)
    blocks = [trees.Block(codes[chunk], row_hashes[chunk]) for chunk in chunks]
    *bins, labels, _ = codes.view(np.uint8).reshape(-1, 8).T
    for _ in range(trees.TreeSettings().depth):
        expected = np.zeros((3, *grove.tally_shape), np.int64)
        for tree, (key, splits) in enumerate(zip(grove.keys, grove.tests)):
            nodes = np.zeros(len(codes), np.int64)
            for width in (2**depth for depth in range(len(splits).bit_length())):
                features, thresholds = np.divmod(
                    splits[width - 1 + nodes], trees.MAX_BINS
                )
                nodes += width * (np.choose(features, bins) > thresholds)
            bootstrap_weights = (
                trees.compute_bootstrap_weights(row_hashes, key)
                * grove.is_counted[tree, nodes]
            )
            for feature, feature_bins in enumerate(bins):
                cell = nodes % grove.tally_shape[0], tree, feature, feature_bins
                np.add.at(expected, (labels, *cell), bootstrap_weights)
                np.add.at(expected, (2, *cell), bootstrap_weights > 0)
        expected = (expected * grove.needed_features()[..., None]).reshape(3, -1)
        actual = grove.histogram(blocks)
        assert np.array_equal(actual.cells, np.flatnonzero(expected[2]))
        assert np.array_equal(actual.counts, expected[:, actual.cells])
        grove = grove.split(actual)


@pytest.mark.parametrize("large_share", [0, 0.25, 1])
@pytest.mark.parametrize("distinct_values", [40, 10**6])
def test_batched_histograms_match_per_forest_histograms(
    large_share, distinct_values, monkeypatch
):
    monkeypatch.setattr(trees, "_LARGE_SHARE", large_share)
    rng = np.random.default_rng(4)
    folds = np.arange(4001) % 5
    values = rng.integers(distinct_values, size=(6, len(folds))) / distinct_values
    labels = values[1] + values[4] + rng.normal(0, 0.2, len(folds)) > 1.4
    row_hashes = rng.integers(2**63, size=len(folds))
    edges = {
        fold: [np.unique(np.sort(column[folds != fold])[::13]) for column in values]
        for fold in range(4)
    }
    grid = trees.Grid.of(edges)
    groves = {fold: roots(3)._replace(forest=fold) for fold in edges}

    def encode_chunk(bin_edges, mask):
        return np.column_stack([trees.encode(values, bin_edges, labels), row_hashes])[
            mask
        ]

    def build_single_histogram(fold, mask):
        return growth._build_forest_histograms(
            {fold: groves[fold]}, [encode_chunk(edges[fold], mask)]
        )[fold]

    chunks = [
        encode_chunk(grid.edges, (folds == 4) & (values[1] // 0.25 == n))
        for n in range(4)
    ]
    for _ in range(trees.TreeSettings().depth):
        batched = growth._build_forest_histograms(groves, chunks, grid)
        for fold, grove in groves.items():
            actual, expected = map(
                growth._unpack_counts,
                (batched[fold], build_single_histogram(fold, folds == 4)),
            )
            assert all(map(np.array_equal, actual, expected))
            groves[fold] = grove.split(
                growth._unpack_counts(build_single_histogram(fold, folds != fold))
            )


def test_identical_nodes_share_bootstrap_sampling_across_forests(monkeypatch):
    blocks, grove, original_sampler, sample_counts = (
        [trees.Block(*make_rare_failure_data(5000))],
        roots(3),
        trees._lots,
        [],
    )
    for _ in range(3):
        grove = grove.split(grove.histogram(blocks))

    def sampler_spy(row_hashes, keys):
        sample_counts[-1] += np.broadcast(row_hashes, keys).size
        return original_sampler(row_hashes, keys)

    monkeypatch.setattr(trees, "_lots", sampler_spy)
    for num_forests in (1, 5):
        sample_counts.append(0)
        trees.histograms(
            [grove._replace(forest=forest_id) for forest_id in range(num_forests)],
            blocks,
        )
    assert sample_counts[0] == sample_counts[1] > 0


@pytest.mark.parametrize("left_out", [[0, 1], [0, 1, 2, 3, 4, -1]])
def test_partitioning_by_fold_does_not_change_forests(spark, left_out, monkeypatch):
    measure_exprs = (
        f"pmod(xxhash64(id, '{name}'), 9973) / 9973 AS {name}" for name in FEATURES[1:]
    )
    synthetic_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS row_id",
        "int(id % 5) AS fold",
        "substr('LMH', 1 + id % 3, 1) AS product_type",
        *measure_exprs,
        "int(torque_nm + tool_wear_min > 1.5 OR id % 41 = 0) AS machine_failure",
    )
    fit_args = fit_encodings(synthetic_df, left_out), 16, trees.TreeSettings(depth=3)
    expected = forest.fit_without_folds(synthetic_df, *fit_args)
    monkeypatch.setattr(growth, "_SHARING_ROWS", 0)
    monkeypatch.setattr(growth, "_TALLY_CELLS", 1)
    actual = forest.fit_without_folds(synthetic_df, *fit_args, fan_in=4)
    assert all(
        actual[fold].parameters() == expected[fold].parameters() for fold in left_out
    )


def test_histogram_memory_does_not_grow_with_row_count():
    def measure_peak_memory(num_rows):
        chunk = np.column_stack(make_rare_failure_data(num_rows))
        tracemalloc.start()
        try:
            growth._build_forest_histograms({0: roots(2)}, [chunk])
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(20 * trees.BLOCK_ROWS) < 1.2 * measure_peak_memory(
        2 * trees.BLOCK_ROWS
    )


def test_scoring_one_fold_of_a_batch_uses_under_3_mb():
    rng = np.random.default_rng(2)
    splits = rng.integers(6 * trees.MAX_BINS, size=(forest.NUM_TREES, 255)).astype(
        np.int16
    )
    leaf_scores = np.full((forest.NUM_TREES, 256), forest.RISK_SCALE // 2, np.int32)
    model = forest.ForestModel([list(range(255))] * 6, splits, leaf_scores)
    features = rng.integers(256, size=(6, 2000))
    tracemalloc.start()
    try:
        assert (model.predict(features) == 0.5).all()
        assert tracemalloc.get_traced_memory()[1] < 3e6
    finally:
        tracemalloc.stop()


def test_every_leaf_has_at_least_five_distinct_in_bag_rows(rows, few_trees):
    train_df = rows.filter("fold != 0").selectExpr(
        "xxhash64('bootstrap', 42, row_id)", "instr('LMH', product_type)", *FEATURES[1:]
    )
    row_hashes, *features = (column.to_numpy() for column in train_df.toArrow().columns)
    leaves = trees.Block(trees.encode(features, few_trees[0].edges)).nodes(
        few_trees[0].tests
    )
    for key, leaf_ids in zip(trees.generate_bootstrap_keys(42, 6), leaves, strict=True):
        _, sizes = np.unique(
            leaf_ids[trees.compute_bootstrap_weights(row_hashes, key) > 0],
            return_counts=True,
        )
        assert len(sizes) > 4 and sizes.min() >= 5


def test_bin_edges_are_quantiles_of_training_folds(rows):
    squares_df = rows.sparkSession.range(16).selectExpr(
        "int(id div 8) AS fold", *(f"id * id AS {name}" for name in FEATURES[1:])
    )
    edges = forest.bin_edges(squares_df, [0, 1, -1], bins=4)
    assert {fold: fold_edges[4] for fold, fold_edges in edges.items()} == {
        0: [81, 121, 169],
        1: [1, 9, 25],
        -1: [9, 49, 121],
    }


def test_learns_decision_boundary_in_narrow_feature_range(rows):
    narrow_range_df = rows.withColumn("torque_nm", expr("40.01D + row_id % 100 / 1000"))
    narrow_range_df = narrow_range_df.withColumn(
        "machine_failure", expr("int(torque_nm > 40.0805D)")
    )
    scored_df = narrow_range_df.filter("fold = 0").withColumn(
        "score", fit(narrow_range_df, 30)[0].risk()
    )
    assert compute_lift_and_auc(collect_rows(scored_df), "score")[1] > 0.99


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_forest_predicts_that_class(rows, label):
    single_class_df = rows.withColumn(
        "machine_failure", expr(f"int(fold = 0) ^ {label}")
    )
    scores = single_class_df.select(fit(single_class_df)[0].risk()).distinct().collect()
    assert scores == [(label,)]


def test_bootstrap_weights_are_poisson_and_independent_across_trees():
    row_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    first, second = (
        trees.compute_bootstrap_weights(row_hashes, key)
        for key in trees.generate_bootstrap_keys(42, 2)
    )
    assert (first.mean(), first.var(), np.mean(first == 0)) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_forest_is_independent_of_partitioning(rows, few_trees, tight_limits):
    repartitioned_models = fit(rows.repartition(5), fan_in=3)
    assert [model.parameters() for model in repartitioned_models.values()] == [
        model.parameters() for model in few_trees.values()
    ]


def test_task_emits_one_histogram_for_all_its_chunks(
    spark, rows, few_trees, tight_limits, monkeypatch
):
    original_split = growth._split_groves
    histogram_counts = []

    def split_spy(histograms_df, groves):
        if not histogram_counts:
            histogram_counts.extend(
                row["count"] for row in histograms_df.groupBy("grove").count().collect()
            )
        return original_split(histograms_df, groves)

    monkeypatch.setattr(growth, "_split_groves", split_spy)
    # Target about five chunks per core.
    spark.conf.set(TASK_ROWS, max(1, rows.count() // (20 * get_task_slots(spark))))
    chunked_models = fit(rows)
    assert max(histogram_counts) <= max(2, get_task_slots(spark))
    assert all(
        chunked_models[fold].parameters() == few_trees[fold].parameters()
        for fold in few_trees
    )


def test_task_slots_are_divided_among_forests(spark, rows, tight_limits, monkeypatch):
    original_split = growth._split_groves
    histogram_counts = []

    def split_spy(histograms_df, groves):
        histogram_counts.append(histograms_df.count())
        return original_split(histograms_df, groves)

    monkeypatch.setattr(growth, "_split_groves", split_spy)
    spark.conf.set(TASK_ROWS, max(1, rows.count() // (20 * get_task_slots(spark))))
    forests = fit(rows, settings=trees.TreeSettings(depth=1))
    assert len(forests) <= histogram_counts[0] < get_task_slots(spark) + len(forests)


@pytest.mark.parametrize("millions", [10, 75, 1000])
def test_task_load_is_balanced_for_unequal_forest_sizes(millions):
    row_counts = [800_000 * millions] * 5 + [1_000_000 * millions]
    layout = growth._Layout.of(row_counts, slots=12, rows_per_task=250_000)
    loads = np.zeros(layout.tasks)
    chunks_per_range = 100 * millions // layout.ranges
    for forest_id, *chunk_position in product(
        range(6), range(layout.ranges), range(chunks_per_range)
    ):
        task, shard = layout.place(forest_id, *chunk_position)
        loads[task] += row_counts[forest_id]
        assert 0 <= shard < layout.most_shards
    assert loads.max() < 1.05 * loads.min()


def test_held_out_fold_does_not_leak_into_its_forest(rows, few_trees):
    changes = {"machine_failure": "1 - machine_failure", "torque_nm": "torque_nm / 3"}
    perturbed_models = fit(
        rows.withColumns(
            {c: expr(f"if(fold = 0, {sql}, {c})") for c, sql in changes.items()}
        )
    )
    assert perturbed_models[0].parameters() == few_trees[0].parameters()
    assert perturbed_models[1].parameters() != few_trees[1].parameters()


def test_held_out_ranking_metrics_are_comparable_to_mllib(spark, data_folder):
    df = read_usable_training_rows(spark, str(data_folder / "sf0.01")).filter(HAS_FOLD)
    negative_weight, positive_weight = fit_encodings(df, [0])[0].class_weights
    features_df = (
        RFormula(formula="machine_failure ~ " + " + ".join(FEATURES))
        .fit(df)
        .transform(df)
    )
    features_df = features_df.withColumn(
        "weight", when(col("label") == 1, positive_weight).otherwise(negative_weight)
    )
    mllib_classifier = RandomForestClassifier(
        numTrees=40, maxDepth=8, minInstancesPerNode=5, weightCol="weight", seed=42
    )
    held_out_df = mllib_classifier.fit(features_df.filter("fold != 0")).transform(
        features_df.filter("fold = 0")
    )
    forest_score = fit(df, forest.NUM_TREES)[0].risk()
    scored_rows = collect_rows(
        held_out_df.select(
            "machine_failure",
            vector_to_array("probability")[1].alias("theirs"),
            forest_score.alias("ours"),
        )
    )
    assert all(
        actual > 0.98 * baseline
        for actual, baseline in zip(
            compute_lift_and_auc(scored_rows, "ours"),
            compute_lift_and_auc(scored_rows, "theirs"),
        )
    )


def test_out_of_fold_scores_are_complete_and_rank_well(spark, small_tables):
    scored_rows = collect_rows(queries.forest_out_of_fold_scores(spark, small_tables))
    expected = [
        row for row in read_usable_rows(small_tables) if row["fold"] in range(5)
    ]
    columns = ("row_id", "fold", "machine_failure")
    assert_rows_equal(
        select_columns(scored_rows, *columns), select_columns(expected, *columns)
    )
    lift, roc_auc = compute_lift_and_auc(scored_rows, "score")
    assert lift >= 5 and roc_auc >= 0.85


def test_stored_forest_scores_unseen_rows_and_is_not_overwritten(
    spark, small_tables, tmp_path, out, monkeypatch
):
    scored_rows = collect_rows(queries.forest_store_and_score(spark, small_tables, out))
    training_ids = {
        row["row_id"] for row in read_input_rows(small_tables, "training_rows")
    }
    unseen_rows = [
        row
        for row in read_usable_rows(small_tables, "holdout_rows")
        if row["row_id"] not in training_ids
    ]
    assert_rows_equal(
        select_columns(scored_rows, "row_id", "machine_failure"),
        select_columns(unseen_rows, "row_id", "machine_failure"),
    )
    assert all(
        abs(row["p_failure"] + row["p_no_failure"] - 1) <= 1e-12 for row in scored_rows
    )
    lift, roc_auc = compute_lift_and_auc(scored_rows, "p_failure")
    assert lift >= 4 and roc_auc >= 0.75

    patched_version = "{}.{}.99".format(*platform.python_version_tuple())
    monkeypatch.setattr(platform, "python_version", lambda: patched_version)
    assert_rows_equal(
        queries.forest_store_and_score(spark, small_tables, out), scored_rows
    )

    other_tables = write_table(
        tmp_path,
        "training_rows",
        [make_reading(row_id, 1, random.Random(row_id)) for row_id in range(30)],
    )
    with pytest.raises(IntegrityError, match="wrong identity"):
        queries.forest_store_and_score(spark, other_tables, out)


@pytest.fixture
def stored_bundle(spark, few_trees, out):
    bundle_dir = Location(spark, out)
    bundle_dir.publish_texts(
        bundle.serialize_bundle(
            few_trees[0], bundle.build_run_identity(spark, "rows", None), 0.5
        )
    )
    return bundle_dir


def test_loaded_forest_scores_match_fitted_forest(rows, few_trees, stored_bundle):
    scored_df = bundle.load_bundle(stored_bundle).score(
        rows.withColumn("before", few_trees[0].risk())
    )
    assert scored_df.filter("NOT p_failure <=> before").isEmpty()


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({}, "wrong hash"),
        ({"classes": [1, 0]}, "wrong classes"),
        ({"features": FEATURES[::-1]}, "wrong feature order"),
        ({"kind": "logistic_regression"}, "wrong model kind"),
        ({"parameters": {}}, "incomplete"),
    ],
)
def test_load_rejects_tampered_model(stored_bundle, out, change, complaint):
    model_path = Path(out, "model.txt")
    manifest_path = Path(out, "artifact_manifest.json")
    tamper_with_file(
        model_path, json.dumps(json.loads(model_path.read_text()) | change)
    )
    if change:
        tamper_with_file(
            manifest_path,
            json.dumps(
                json.loads(manifest_path.read_text())
                | {"model_sha256": sha256(model_path.read_text())}
            ),
        )
    with pytest.raises(IntegrityError, match=complaint):
        bundle.load_bundle(stored_bundle)


@pytest.mark.parametrize(
    ("key", "version", "loads"),
    [
        ("python", "{0}.{1}.99rc1", True),
        ("python", "{0}.{1}0.{2}", False),
        ("numpy", "{0}.{1}", False),
    ],
)
def test_load_allows_only_python_patch_version_mismatch(
    spark, stored_bundle, monkeypatch, key, version, loads
):
    runtime_versions = bundle.versions(spark)
    runtime_versions[key] = version.format(*runtime_versions[key].split("."))
    monkeypatch.setattr(bundle, "versions", lambda _: runtime_versions)
    with (
        nullcontext()
        if loads
        else pytest.raises(IntegrityError, match=f"another {key}")
    ):
        bundle.load_bundle(stored_bundle)


def test_probe_rejects_invalid_probabilities(rows, few_trees):
    invalid_model = replace(
        few_trees[0], risks=few_trees[0].risks + 1.5 * forest.RISK_SCALE
    )
    with pytest.raises(PySparkException, match="out_of_range"):
        bundle.ScoringModel("run", 0.5, invalid_model).probe(rows)


def test_storing_forest_requires_both_classes(spark, tmp_path, out):
    negative_rows = [
        make_reading(row_id, 1, random.Random(row_id), machine_failure=0)
        for row_id in range(30)
    ]
    with pytest.raises(ContractError, match="both classes"):
        queries.forest_store_and_score(
            spark, write_table(tmp_path, "training_rows", negative_rows), out
        )
    assert not Path(out).exists()
