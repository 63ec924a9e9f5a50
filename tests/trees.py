"""Random tree models and a row-by-row reference implementation of prediction."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa

from moundworks.models.forest import NODE_SCHEMA
from moundworks.models.model import TreeModel
from moundworks.models.registry import AliasedModel
from moundworks.schema import MODEL_INPUTS

FEATURES = ("release_speed", "spin_rate", "vaa", "p_throws_L", "stand_R")


def random_model(depths: Sequence[int] = (0, 1, 3, 4, 7), seed: int = 0) -> TreeModel:
    """Build one random tree per maximum depth. Features repeat along paths, IDs have gaps and nodes are shuffled."""
    rng, nodes = np.random.default_rng(seed), []

    def add_node(tree_id: int, node_id: int, remaining_depth: int) -> float:
        node = {"tree_id": tree_id, "node_id": node_id}
        if not remaining_depth or node_id > 2 and rng.random() < 0.15:
            node |= {
                "leaf_value": rng.normal() / 100,
                "cover": float(rng.integers(1, 50)),
            }
        else:
            yes_id, no_id = rng.permutation([3 * node_id + 1, 3 * node_id + 2]).tolist()
            feature = str(rng.choice(FEATURES))
            node |= {
                "feature": feature,
                "threshold": round(rng.normal(), 1) if feature in MODEL_INPUTS else 0.5,
            }
            node |= {
                "yes_node": yes_id,
                "no_node": no_id,
                "missing_node": int(rng.choice([yes_id, no_id])),
            }
            node["cover"] = add_node(tree_id, yes_id, remaining_depth - 1) + add_node(
                tree_id, no_id, remaining_depth - 1
            )
        nodes.append(node)
        return node["cover"]

    for tree_id, depth in enumerate(depths):
        add_node(2 * tree_id, 0, depth)
    rng.shuffle(nodes)
    return TreeModel(MODEL_INPUTS, 0.01, pa.Table.from_pylist(nodes, NODE_SCHEMA))


def as_champion(model: TreeModel, version: int = 3) -> AliasedModel:
    return AliasedModel("champion", "model", version, model)


class ReferenceTreeModel:
    """Reference implementation that predicts by traversing a model's node table."""

    def __init__(self, model: TreeModel):
        self.base_score = model.base_score
        self.nodes = {
            (node["tree_id"], node["node_id"]): node for node in model.nodes.to_pylist()
        }
        self.roots = [
            node for (_, node_id), node in sorted(self.nodes.items()) if node_id == 0
        ]

    def predict(
        self, row: Mapping, known_features: Collection[str] | None = None
    ) -> float:
        """Score one row. If `known_features` is given, splits on other features use a cover-weighted average."""
        return self.base_score + sum(
            self._value(root, row, known_features) for root in self.roots
        )

    def children(self, node: Mapping) -> list[dict]:
        branches = ("yes_node", "no_node") if node["feature"] else ()
        return [self.nodes[node["tree_id"], node[branch]] for branch in branches]

    def _value(
        self, node: Mapping, row: Mapping, known_features: Collection[str] | None
    ) -> float:
        feature = node["feature"]
        if feature is None:
            return node["leaf_value"]
        if known_features is not None and feature not in known_features:
            return (
                sum(
                    child["cover"] * self._value(child, row, known_features)
                    for child in self.children(node)
                )
                / node["cover"]
            )
        column_name, _, category = feature.rpartition("_")
        value = row[feature] if feature in row else float(row[column_name] == category)
        if value is None or math.isnan(value):
            branch = "missing_node"
        else:
            branch = "yes_node" if value < node["threshold"] else "no_node"
        return self._value(
            self.nodes[node["tree_id"], node[branch]], row, known_features
        )
