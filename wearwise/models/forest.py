"""Class-balanced random forests, trained for all folds in shared passes over the data.

This differs from MLlib's random forest in two ways; reproducible receipts require the first:

* Bootstrap weights are derived from ``row_id``, bin edges are exact quantiles, and all counts are
  integers. The forest is therefore bit-for-bit identical under any partitioning or task retry.
* The per-fold forests and the final forest are trained in the same passes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wearwise.functions.sql import any_of, literal, to_named_columns
from wearwise.models import growth, trees
from wearwise.models.encoding import UNKNOWN_TYPE_ERROR, Encoding
from wearwise.models.trees import Block, Grove, TreeSettings
from wearwise.operators.ordering import running_totals
from wearwise.protocol import FOREST, SEED
from wearwise.readings import KNOWN_TYPE, LABEL, MEASURE_NAMES, TYPE, TYPES

NUM_TREES = 300
# Leaf risks are stored as fixed-point integers at this scale, so votes sum exactly in any order.
RISK_SCALE = 2**16

_BOOTSTRAP_HASH = f"xxhash64('bootstrap', {SEED}, row_id)"
# A tree's histogram takes at most half a megabyte.
_TREES_PER_GROUP = 15


def _feature_columns() -> list[Column]:
    """Return the six features as doubles. Types are ordinal-encoded; unknown ones fail the job."""
    ordinal = f"if({KNOWN_TYPE}, array_position({literal(TYPES)}, {TYPE}), {UNKNOWN_TYPE_ERROR})"
    return to_named_columns(
        **{TYPE: f"double({ordinal})"},
        **{name: f"double({name})" for name in MEASURE_NAMES},
    )


def _to_feature_matrix(features: Sequence[pa.Array]) -> np.ndarray:
    return np.array([values.to_numpy(zero_copy_only=False) for values in features])


def bin_edges(
    rows: DataFrame, left_out: Sequence[int], bins: int
) -> dict[int, list[list[float]]]:
    """Compute equal-frequency bin edges per held-out fold and feature from the remaining folds.

    Equal values share a bin, so a low-cardinality measure has fewer bins.
    """
    if not 2 <= bins <= trees.MAX_BINS:
        raise ValueError(f"A measure takes from 2 to {trees.MAX_BINS} bins.")
    values = ", ".join(f"double({name})" for name in MEASURE_NAMES)
    unpivoted_df = rows.selectExpr(
        "fold", f"posexplode(array({values})) AS (measure, value)"
    )
    weights = {
        f"fitted_{index}": f"count_if(fold != {fold})"
        for index, fold in enumerate(left_out)
    }
    is_edge_exprs = {
        w: f"""if({w}_so_far < {w}_total,
            {w}_so_far * {bins} div {w}_total > ({w}_so_far - {w}) * {bins} div {w}_total, false)"""
        for w in weights
    }
    totals_df = running_totals(unpivoted_df, ["measure"], "value", weights)
    edges_df = totals_df.select(
        "measure", "value", *to_named_columns(**is_edge_exprs)
    ).where(any_of(*weights))
    type_edges = [float(ordinal) for ordinal in range(1, len(TYPES))]
    edges = {fold: [type_edges, *([] for _ in MEASURE_NAMES)] for fold in left_out}
    for measure, value, *is_edge in sorted(edges_df.collect()):
        for fold in np.compress(is_edge, left_out):
            edges[fold][1 + measure].append(value)
    return edges


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A fitted forest: bin edges and arrays with one row per tree. The settings cap it at 0.5 MB."""

    kind: ClassVar[str] = FOREST

    edges: list[list[float]]
    tests: np.ndarray
    risks: np.ndarray

    def _votes(self, features: np.ndarray) -> Iterator[np.ndarray]:
        leaves = Block(trees.encode(features, self.edges)).nodes(self.tests)
        return (
            risks.take(leaf_ids, mode="wrap")
            for risks, leaf_ids in zip(self.risks, leaves)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the mean vote of all trees. ``features`` has shape (n_features, n_samples)."""
        return sum(self._votes(features)) / (len(self.tests) * RISK_SCALE)

    def risk(self) -> Column:
        """Return each row's failure probability, predicted from the six feature columns."""
        return _predict_risk_by_key({0: self}, "0")

    def out_of_bag_risk(self) -> Column:
        """Return each training row's risk from the trees that did not sample it (about a third)."""

        @arrow_udf("double")
        def predict_oob_risk(row_hashes: pa.Array, *features: pa.Array) -> pa.Array:
            vote_sum, n_votes = np.zeros((2, len(row_hashes)), np.int32)
            keys = trees.generate_bootstrap_keys(SEED, len(self.tests))
            row_hashes = row_hashes.to_numpy()
            for key, votes in zip(keys, self._votes(_to_feature_matrix(features))):
                is_oob = trees.compute_bootstrap_weights(row_hashes, key) == 0
                vote_sum += votes * is_oob
                n_votes += is_oob
            return pa.array(
                vote_sum / (n_votes.clip(1) * RISK_SCALE), mask=n_votes == 0
            )

        return predict_oob_risk(expr(_BOOTSTRAP_HASH), *_feature_columns())

    def parameters(self) -> dict:
        return {
            "edges": self.edges,
            "tests": self.tests.tolist(),
            "risks": self.risks.tolist(),
        }

    @classmethod
    def from_parameters(cls, params: Mapping) -> "ForestModel":
        splits = np.array(params["tests"], np.int16)
        risks = np.array(params["risks"], np.int32)
        return cls(params["edges"], splits, risks)


def _predict_risk_by_key(forests: Mapping[int, ForestModel], key: str) -> Column:
    @arrow_udf("double")
    def forest_risk(keys: pa.Array, *features: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        values = _to_feature_matrix(features)
        risks = np.full(len(keys), np.nan)
        is_complete = ~np.isnan(values).any(axis=0)
        for forest_key, forest in forests.items():
            if (mask := is_complete & (keys == forest_key)).any():
                risks[mask] = forest.predict(values[:, mask])
        return pa.array(risks, from_pandas=True)

    return forest_risk(expr(key), *_feature_columns())


def out_of_fold_risk(forests: Mapping[int, ForestModel]) -> Column:
    """Return each row's risk from the forest trained with its fold held out."""
    return _predict_risk_by_key(forests, "fold")


def _balanced_prior(encoding: Encoding) -> float:
    return (1 + (encoding.failures > 0) - (encoding.non_failures > 0)) / 2


def fit_without_folds(
    rows: DataFrame,
    encodings: Mapping[int, Encoding],
    tree_count: int = NUM_TREES,
    settings: TreeSettings = TreeSettings(),
    fan_in: int = growth.FAN_IN,
) -> dict[int, ForestModel]:
    """For each fold from ``fit_encodings``, fit a forest and its bin edges on the other folds."""
    edges = bin_edges(rows, list(encodings), settings.bins)
    keys = trees.generate_bootstrap_keys(SEED, tree_count)
    roots = [
        Grove.of_roots(
            forest_id, group_keys, settings, enc.class_weights, _balanced_prior(enc)
        )
        for forest_id, enc in enumerate(encodings.values())
        for group_keys in np.array_split(keys, math.ceil(tree_count / _TREES_PER_GROUP))
    ]
    training_df = rows.select(
        "fold", LABEL, *to_named_columns(ticket=_BOOTSTRAP_HASH), *_feature_columns()
    )
    row_counts = [enc.row_count for enc in encodings.values()]
    tree_groups = growth.grow_trees(
        training_df, edges, row_counts, roots, settings.depth, fan_in
    )
    forests = {}
    for forest_id, fold in enumerate(encodings):
        splits, risks = zip(
            *(
                (group.tests, group.risks)
                for group in tree_groups
                if group.forest == forest_id
            )
        )
        votes = np.rint(np.concatenate(risks) * RISK_SCALE).astype(np.int32)
        forests[fold] = ForestModel(edges[fold], np.concatenate(splits), votes)
    return forests
