"""Tests for batch prediction with tree ensembles."""

from __future__ import annotations

import numpy as np
import pytest

from moundworks.models import forest
from tests.trees import ReferenceTreeModel, random_model

MODEL = random_model(depths=(0, 1, 3, 11, 2, 7))


def random_feature_matrix(features, num_samples):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(len(features), num_samples)).round(1)
    return np.where(rng.random(values.shape) < 0.1, np.nan, values)


@pytest.mark.parametrize("count", [0, 64, 201])
@pytest.mark.parametrize("answers_kept", [1, 4_096])
def test_batch_predictions_match_row_by_row_reference(monkeypatch, count, answers_kept):
    monkeypatch.setattr(forest, "_ANSWERS_KEPT", answers_kept)
    ensemble = forest.Forest.from_nodes(MODEL.base_score, MODEL.nodes)
    reference = ReferenceTreeModel(MODEL)
    feature_matrix = random_feature_matrix(ensemble.features, count)
    expected = [
        reference.predict(dict(zip(ensemble.features, row))) for row in feature_matrix.T
    ]
    np.testing.assert_allclose(
        ensemble.predict(feature_matrix), expected, rtol=0, atol=1e-15
    )


def test_subsequent_batches_skip_split_condition_lookups(monkeypatch):
    ensemble = forest.Forest.from_nodes(MODEL.base_score, MODEL.nodes)
    feature_matrix = random_feature_matrix(ensemble.features, 100)
    expected = ensemble.predict(feature_matrix)
    monkeypatch.setattr(
        forest.SplitCondition,
        "__hash__",
        lambda _: pytest.fail("A question was looked up again."),
    )
    np.testing.assert_array_equal(ensemble.predict(feature_matrix), expected)
