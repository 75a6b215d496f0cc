"""Load and score models in the portable JSON format that releases ship to serving runtimes.

Each reading is encoded as eight inputs: the one-hot encoded type, then the standardized measures.
A model stores the ``means`` and ``scales`` for standardization, plus either nine ``coefficients``
or ``trees``. A tree is a list of nodes. Leaf nodes have a probability ``p``. Split nodes have an
``input`` index, a ``cut`` threshold, and ``left`` and ``right`` indices that point to later nodes.
"""

import math
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np

from wearwise.functions.json_text import JsonNumber, parse_strict_json
from wearwise.models.bundle import CLASSES, SMOKE_TEST_READING
from wearwise.protocol import LOGISTIC, MODELS
from wearwise.readings import FEATURES, HEADERS, MEASURE_NAMES, TYPE, TYPES

SCHEMA = """struct<means: array<double>, scales: array<double>, coefficients: array<double>,
    roots: array<int>, inputs: array<int>, values: array<double>, children: array<int>>"""

_NUM_INPUTS = len(TYPES) + len(MEASURE_NAMES)
_TRAVERSAL_BATCH_SIZE = 2**16


class PortableModel(NamedTuple):
    """An array-backed model, with the nodes of all trees flattened into one list.

    ``values`` holds each split's threshold or each leaf's failure probability. ``children`` has two
    entries per node; for a leaf, both point to the leaf itself.
    """

    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    roots: np.ndarray
    inputs: np.ndarray
    values: np.ndarray
    children: np.ndarray

    def _votes(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        row_indices = np.arange(inputs.shape[1])
        trees_per_batch = 1 + _TRAVERSAL_BATCH_SIZE // (inputs.shape[1] + 1)
        for start in range(0, len(self.roots), trees_per_batch):
            prev_nodes = None
            nodes = self.roots[start : start + trees_per_batch, None].repeat(
                len(row_indices), axis=1
            )
            while not np.array_equal(prev_nodes, nodes):
                goes_right = (
                    inputs[self.inputs[nodes], row_indices] > self.values[nodes]
                )
                prev_nodes = nodes
                nodes = self.children[2 * nodes + goes_right]
            yield from self.values[nodes]

    def score(self, types: np.ndarray, measures: np.ndarray) -> np.ndarray:
        """Return each reading's failure probability. Batch size does not affect summation order."""
        with np.errstate(all="ignore"):
            standardized = (measures - self.means[:, None]) / self.scales[:, None]
            inputs = np.vstack(
                [*(types == type_name for type_name in TYPES), standardized]
            )
            if len(self.roots):
                return sum(self._votes(inputs)) / len(self.roots)
            logit = sum(inputs * self.coefficients[:-1, None]) + self.coefficients[-1]
            return 1 / (1 + np.exp(-logit))


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("The model is not loadable.")


def _require_number(value: Any) -> float:
    _require(isinstance(value, JsonNumber) and math.isfinite(float(value)))
    return float(value)


def _numbers(values: Any, expected_length: int) -> list[float]:
    _require(isinstance(values, list) and len(values) == expected_length)
    return list(map(_require_number, values))


def _require_integer(value: Any, valid_range: range) -> int:
    _require(isinstance(value, JsonNumber) and int(value) in valid_range)
    return int(value)


def _require_non_empty_list(values: Any) -> list:
    _require(isinstance(values, list) and len(values) > 0)
    return values


def _flatten_trees(trees: Any) -> tuple[list, list, list, list]:
    roots, inputs, values, children = [], [], [], []
    for tree in map(_require_non_empty_list, _require_non_empty_list(trees)):
        roots.append(root := len(values))
        for node_index, node in enumerate(tree):
            if "p" in node:
                input_index, value, child_indices = (
                    0,
                    _require_number(node["p"]),
                    [node_index, node_index],
                )
                _require(0 <= value <= 1)
            else:
                input_index = _require_integer(node["input"], range(_NUM_INPUTS))
                value = _require_number(node["cut"])
                child_range = range(node_index + 1, len(tree))
                child_indices = [
                    _require_integer(node[side], child_range)
                    for side in ("left", "right")
                ]
            inputs.append(input_index)
            values.append(value)
            children += [root + child for child in child_indices]
    return roots, inputs, values, children


def load(text: str, kind: str) -> PortableModel | None:
    """Parse a JSON model. Return None if it is malformed, the wrong kind or fails a smoke test."""
    try:
        payload = parse_strict_json(text)
        _require(payload["kind"] == kind and kind in MODELS)
        _require(_numbers(payload["classes"], len(CLASSES)) == CLASSES)
        _require(payload["features"] == [HEADERS[name] for name in FEATURES])
        means, scales = (
            _numbers(payload[key], len(MEASURE_NAMES)) for key in ("means", "scales")
        )
        _require(min(scales) > 0)
        if kind == LOGISTIC:
            params = _numbers(payload["coefficients"], _NUM_INPUTS + 1), [], [], [], []
        else:
            params = [], *_flatten_trees(payload["trees"])
    except (ValueError, LookupError, TypeError):
        return None
    model = PortableModel(*map(np.array, (means, scales, *params)))
    measures = np.array([[SMOKE_TEST_READING[name]] for name in MEASURE_NAMES])
    return (
        model
        if 0 <= model.score(np.array([SMOKE_TEST_READING[TYPE]]), measures)[0] <= 1
        else None
    )
