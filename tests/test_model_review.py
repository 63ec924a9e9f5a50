"""Tests for promotion evidence, rating carryover and drift between seasons, using hand-computed expected values."""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow as pa
import pytest

from moundworks.models.forest import NODE_SCHEMA
from moundworks.models.model import TreeModel
from moundworks.models.registry import Registry
from moundworks.queries import evaluation, monitoring
from moundworks.sources.namespace import Namespace
from tests.rows import make_history_df, make_pitch, collect_sorted_tuples


def make_speed_lookup_model(*values):
    """Build a model that predicts `values[i]` for a release speed of `i`."""
    nodes = []
    for tree_id, (below, above) in enumerate(zip(values, values[1:])):
        links = {"yes_node": 1, "no_node": 2, "missing_node": 1}
        nodes.append(
            {
                "tree_id": tree_id,
                "node_id": 0,
                "feature": "release_speed",
                "threshold": tree_id + 0.5,
                **links,
            }
        )
        nodes += [
            {"tree_id": tree_id, "node_id": node_id, "leaf_value": delta}
            for node_id, delta in [(1, 0), (2, above - below)]
        ]
    return TreeModel(
        ("release_speed",), values[0], pa.Table.from_pylist(nodes, NODE_SCHEMA)
    )


@pytest.fixture(scope="module")
def folder_with(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    registry = Registry(Namespace.fresh(spark, "test"))
    for alias, model in {
        "champion": make_speed_lookup_model(0.0, 0.1, 0.2),
        "challenger": make_speed_lookup_model(0.1, 0.1),
    }.items():
        registry.move_alias(alias, registry.register(model))
    registry.versions().write.parquet(str(path / "model_versions.parquet"))
    registry.aliases().write.parquet(str(path / "model_aliases.parquet"))

    def write_history(pitches):
        make_history_df(spark, pitches).write.parquet(
            str(path / "pitch_history.parquet"), mode="overwrite"
        )
        return str(path)

    return write_history


def test_challenger_gain_standard_error_is_clustered_by_game(spark, folder_with):
    # Predicting 0.1 instead of 0 gains 0.2 * outcome - 0.01: 0.01 for each pitch in game 1 and 0.04 in game 2.
    # Residuals from the mean of 0.02 sum to -0.02 and 0.02 by game, so the standard error is sqrt(2 * 0.0008) / 3.
    outcomes = [(1, "0.100"), (1, "0.100"), (2, "0.250")]
    data_dir = folder_with(
        [
            make_pitch(game_pk=game_pk, pitch_rv=Decimal(outcome))
            for game_pk, outcome in outcomes
        ]
    )
    (evidence,) = collect_sorted_tuples(evaluation.promotion_evidence(spark, data_dir))
    assert evidence == (
        "challenger",
        2,
        3,
        pytest.approx(0.02),
        pytest.approx(0.04 / 3),
        "undecided",
    )


def test_carryover_correlates_ratings_and_results_for_qualified_pitchers(
    spark, folder_with
):
    # Speeds, and therefore ratings, rank 0 1 2 in 2024 and 0 2 1 in 2025. Results rank 2 1 0 and then 0 1 2.
    seasons = {
        2024: [(0, "0.2"), (1, "0.1"), (2, "0")],
        2025: [(0, "0"), (2, "0.1"), (1, "0.2")],
    }
    qualified_pitches = [
        make_pitch(
            season=season,
            pitcher_id=pitcher_id,
            release_speed=float(speed),
            pitch_rv=Decimal(run_value),
        )
        for season, pitchers in seasons.items()
        for pitcher_id, (speed, run_value) in enumerate(pitchers)
    ]
    data_dir = folder_with(
        qualified_pitches * 25
        + [make_pitch(season=season, pitcher_id=9) for season in seasons] * 24
    )
    assert collect_sorted_tuples(
        evaluation.pitcher_rating_carryover(spark, data_dir)
    ) == [pytest.approx((25, 3, 0.5, 1, -1))]


def test_computes_input_drift_between_seasons(spark, folder_with):
    # The baseline deciles are 1 and 2. Bin proportions change from (1/2, 1/2, 0) to (1/4, 1/4, 1/2).
    speeds = {2024: [1.0, 2.0], 2025: [1.0, 2.0, 3.0, 4.0, None]}
    data_dir = folder_with(
        [
            make_pitch(season=season, release_speed=speed)
            for season in speeds
            for speed in speeds[season]
        ]
    )
    drift_df = monitoring.season_input_drift(spark, data_dir).filter(
        "slice_name = 'all' AND column_name = 'release_speed'"
    )
    expected_psi = 2 * 0.25 * math.log(2) + (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    metric_columns = ("n_values", "n_previous", "delta_mean", "ks", "n_bins", "psi")
    assert collect_sorted_tuples(drift_df, *metric_columns) == [
        pytest.approx((4, 2, 1.0, 0.5, 3, expected_psi))
    ]
