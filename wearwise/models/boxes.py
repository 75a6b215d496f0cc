"""Tree nodes as bounding boxes in bin space, and their overlaps across the per-fold forests.

These forests use the same bootstrap samples and candidate features, so their nodes overlap more as
the dataset grows. Rows in an overlap are counted once. This optimization does not affect results.

A box is a column of bounds: the number of bins each feature's upper bound admits, followed by the
number each lower bound admits. The intersection of two boxes is their element-wise minimum, and
all zeros means no box.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np


def extents(boxes: np.ndarray, width: int) -> np.ndarray:
    """Return how many of each feature's ``width`` bins lie in each box."""
    from_below, from_above = np.split(boxes, 2)
    return np.maximum(from_below - width + from_above, 0)


class Pieces(NamedTuple):
    """A decomposition of each node into disjoint pieces, each a box minus an inner box (its hole).

    Node ``users[i]`` contains piece ``used[i]``. Both arrays are ordered by node.
    """

    boxes: np.ndarray
    holes: np.ndarray
    users: np.ndarray
    used: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, group_ids: np.ndarray, width: int) -> "Pieces":
        """Greedily factor out the largest pairwise overlap in each node group until none remain."""
        order = group_ids.argsort(kind="stable")
        _, group_starts, group = np.unique(
            group_ids[order], return_index=True, return_inverse=True
        )
        slot = np.arange(len(order)) - group_starts[group]
        n_slots = slot.max(initial=0) + 1
        node_by_slot = np.zeros((len(group_starts), n_slots), np.intp)
        boxes = np.zeros((len(nodes), *node_by_slot.shape), nodes.dtype)
        membership = np.zeros((*node_by_slot.shape, n_slots), bool)
        node_by_slot[group, slot], boxes[:, group, slot] = order, nodes[:, order]
        membership[group, slot, slot] = True

        pieces = []
        pairs = np.array(list(combinations(range(n_slots), 2)))
        for _ in range(n_slots - 1):
            overlaps = (
                np.minimum(boxes[..., left], boxes[..., right]) for left, right in pairs
            )
            volumes = np.stack(
                [extents(box, width).prod(axis=0, dtype=float) for box in overlaps]
            )
            group = np.flatnonzero(volumes.any(axis=0))
            left, right = pairs[volumes.argmax(axis=0)[group]].T
            overlap = np.minimum(boxes[:, group, left], boxes[:, group, right])
            for slot in (left, right):
                pieces.append(
                    (boxes[:, group, slot], overlap, group, membership[group, slot].T)
                )
            boxes[:, group, left], boxes[:, group, right] = overlap, 0
            membership[group, left] |= membership[group, right]
        group, slot = np.nonzero(boxes.any(axis=0))
        remaining = boxes[:, group, slot]
        pieces.append(
            (remaining, np.zeros_like(remaining), group, membership[group, slot].T)
        )

        columns = [np.hstack(arrays) for arrays in zip(*pieces)]
        non_empty = np.flatnonzero((columns[0] > columns[1]).any(axis=0))
        boxes, holes, group, membership = (
            column.take(non_empty, axis=-1) for column in columns
        )
        slot, piece_ids = np.nonzero(membership)
        node_ids = node_by_slot[group[piece_ids], slot]
        order = node_ids.argsort(kind="stable")
        return cls(boxes, holes, node_ids[order], piece_ids[order])
