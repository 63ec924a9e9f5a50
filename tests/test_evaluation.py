"""Tests for regression metrics, exact order statistics and calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from moundworks.operators.evaluation import prediction_grid, regression_metrics
from tests.rows import (
    NAN,
    column,
    prediction,
    make_predictions_df,
    collect_sorted_tuples,
)


def make_predictions_by_version(spark, pairs):
    return make_predictions_df(
        spark,
        [
            prediction(*pair, model_version=version)
            for version in pairs
            for pair in pairs[version]
        ],
    )


def test_regression_metrics_for_small_and_degenerate_groups(spark):
    pairs = {
        "constant and off": [(0.0, 0.1), (0.2, 0.1)],
        "constant and right": [(0.1, 0.1)] * 3,
        "single": [(1.0, 3.0), (NAN, 1.0)],
        "unlabelled": [(1.0, None), (None, 1.0)],
        "worse than the mean": [(1.0, -1.0), (-1.0, 1.0)],
    }
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            regression_metrics(
                make_predictions_by_version(spark, pairs), ["model_version"]
            )
        )
    ] == [
        pytest.approx((2, 2, 0.1, 0.1, 0.0)),
        (3, 3, 0.0, 0.0, 1.0),
        (2, 1, 2.0, 2.0, None),
        (2, 0, None, None, None),
        (2, 2, 2.0, 2.0, -3.0),
    ]


def test_grid_cells_round_down(spark):
    grid_df = prediction_grid(
        make_predictions_by_version(
            spark, {"1": [(-0.0004, 0.0), (0.0004, 0.0), (0.0006, -0.0), (NAN, 0.0)]}
        )
    )
    assert collect_sorted_tuples(grid_df, "prediction_cell", "pitches") == [
        (-1, 1),
        (0, 2),
    ]
