"""Boosted-tree model representations: in-memory arrays for inference and a node table for storage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "yes_node": pa.int32(),
        "no_node": pa.int32(),
        "missing_node": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.float64(),
    }
)

# The model is sent to every task, so its size is capped. The limit fits 800 full trees of depth 10.
MAX_NODES = 2_000_000

# Trees share split conditions, so a task evaluates about this many at once per row batch and reuses the results.
_ANSWERS_KEPT = 4_096


class SplitCondition(NamedTuple):
    """A split predicate that tests whether a feature is below a threshold."""

    feature: int
    threshold: float
    missing_is_no: bool

    def is_no(self, features: np.ndarray) -> np.ndarray:
        values = features[self.feature]
        return (
            ~(values < self.threshold)
            if self.missing_is_no
            else values >= self.threshold
        )


@dataclass(frozen=True)
class Tree:
    """A tree stored as parallel node arrays, root first. `children` holds (yes, no) pairs. Leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    missing_is_no: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @cached_property
    def questions(self) -> dict[int, SplitCondition]:
        """The split condition of each internal node, in node order."""
        nodes = np.flatnonzero(self.feature >= 0)
        fields = (
            field[nodes].tolist()
            for field in (self.feature, self.threshold, self.missing_is_no)
        )
        return dict(zip(nodes.tolist(), map(SplitCondition, *fields)))

    @cached_property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.feature < 0)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The internal nodes at each level, from the root down."""
        levels, nodes = [], np.array([0])
        while len(nodes := nodes[self.feature[nodes] >= 0]):
            levels.append(nodes)
            nodes = self.children[nodes].ravel()
        return levels

    def predict(
        self, no_bitmaps: np.ndarray, split_indices: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each row's leaf value, routing rows by the `no_bitmaps` that `split_indices` selects at each level."""
        row_masks = np.empty((len(self.feature), no_bitmaps.shape[1]), np.int64)
        row_masks[0] = -1
        for (nodes, yes_child, no_child), indices in zip(self._branches, split_indices):
            node_masks = row_masks.take(nodes, 0)
            no_masks = no_bitmaps.take(indices, 0)
            no_masks &= node_masks
            node_masks ^= no_masks
            row_masks[yes_child], row_masks[no_child] = node_masks, no_masks

        # The upper half of the leaves sets the top bit of the leaf index. OR it into the lower half to decode the rest.
        row_masks = row_masks.take(self.leaves, 0)
        leaf_index = np.zeros(
            64 * row_masks.shape[1], np.min_scalar_type(len(row_masks) - 1)
        )
        for bit in reversed(range((len(row_masks) - 1).bit_length())):
            row_masks, upper_masks = row_masks[: 2**bit], row_masks[2**bit :]
            row_masks[: len(upper_masks)] |= upper_masks
            leaf_index += leaf_index
            leaf_index += np.unpackbits(
                np.bitwise_or.reduce(upper_masks).view(np.uint8)
            )
        return self.value[self.leaves].take(leaf_index.astype(np.intp), mode="wrap")

    @cached_property
    def _branches(self) -> list[np.ndarray]:
        """The internal nodes at each level, stacked with their "yes" and "no" children."""
        return [np.vstack([nodes, self.children[nodes].T]) for nodes in self.levels]


class _TreeBatch(NamedTuple):
    """Consecutive `trees`, each with per-level indices into their deduplicated split conditions (`questions`)."""

    questions: dict[SplitCondition, int]
    trees: list[tuple[Tree, list[np.ndarray]]]

    def add(self, tree: Tree) -> None:
        split_indices = np.zeros(len(tree.feature), np.intp)
        for node, condition in tree.questions.items():
            split_indices[node] = self.questions.setdefault(
                condition, len(self.questions)
            )
        self.trees.append((tree, [split_indices[nodes] for nodes in tree.levels]))

    def says_no(self, features: np.ndarray) -> np.ndarray:
        """Return one bitmap per split condition, marking the rows that take the "no" branch."""
        bitmaps = np.empty((len(self.questions), features.shape[1] // 64), np.int64)
        for condition, index in self.questions.items():
            bitmaps[index] = np.packbits(condition.is_no(features)).view(np.int64)
        return bitmaps


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that predicts `base_score` plus the value of the leaf reached in each tree.

    Input is a matrix of shape (features, rows), ordered as in `features`, with NaN for missing values.
    """

    base_score: float
    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_nodes(
        cls, base_score: float, nodes: pa.Table, leading_features: Sequence[str] = ()
    ) -> Forest:
        """Build a forest from a `NODE_SCHEMA` table. `features` lists `leading_features`, then any others in use."""
        if nodes.num_rows > MAX_NODES:
            raise ValueError(
                f"The model has {nodes.num_rows} nodes; at most {MAX_NODES} can be applied."
            )
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        used_features = sorted(nodes["feature"].drop_null().unique().to_pylist())
        features = tuple(dict.fromkeys([*leading_features, *used_features]))
        feature_indices = pc.index_in(
            nodes["feature"], pa.array(features, nodes["feature"].type)
        ).fill_null(-1)
        columns = {
            name: nodes[name].to_numpy()
            for name in NODE_SCHEMA.names
            if name != "feature"
        }
        columns["feature"] = feature_indices.to_numpy().astype(np.intp)
        bounds = [*np.unique(columns["tree_id"], return_index=True)[1], nodes.num_rows]
        trees = (
            _read_tree({name: column[start:end] for name, column in columns.items()})
            for start, end in pairwise(bounds)
        )
        return cls(base_score, features, tuple(trees))

    def stages(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield staged predictions before the first tree and after each tree, updating the same array in place."""
        num_rows = features.shape[1]
        padded = np.pad(features, [(0, 0), (0, -num_rows % 64)])
        predictions = np.full(num_rows, self.base_score)
        yield predictions
        for batch in self._stands:
            no_bitmaps = batch.says_no(padded)
            for tree, split_indices in batch.trees:
                predictions += tree.predict(no_bitmaps, split_indices)[:num_rows]
                yield predictions

    def predict(self, features: np.ndarray) -> np.ndarray:
        *_, predictions = self.stages(features)
        return predictions

    @cached_property
    def _stands(self) -> list[_TreeBatch]:
        batches: list[_TreeBatch] = []
        for tree in self.trees:
            if not batches or len(batches[-1].questions) >= _ANSWERS_KEPT:
                batches.append(_TreeBatch({}, []))
            batches[-1].add(tree)
        return batches


def _read_tree(nodes: dict[str, np.ndarray]) -> Tree:
    is_leaf = nodes["feature"] < 0
    child_ids = [
        np.where(is_leaf, nodes["node_id"], nodes[name])
        for name in ("yes_node", "no_node")
    ]
    return Tree(
        feature=nodes["feature"],
        threshold=nodes["threshold"],
        children=np.searchsorted(nodes["node_id"], np.stack(child_ids, axis=1)),
        missing_is_no=nodes["missing_node"] == nodes["no_node"],
        value=nodes["leaf_value"],
        cover=nodes["cover"],
    )
