"""Tests for silver data quality checks and derived pitch features."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from moundworks.cluster import create_small_df
from moundworks.errors import MissingColumnsError
from moundworks.operators.feeds import FEED_FIELDS
from moundworks.operators.silver import (
    summarize_rejections,
    filter_valid_pitches,
    summarize_rule_usage,
    to_silver,
    with_features,
)
from moundworks.schema import SILVER_COLUMNS
from tests.rows import column, collect_sorted_tuples

EVENT_SCHEMA = ", ".join(
    f"{field.column} {field.data_type}" for field in FEED_FIELDS.values()
)
VALID_EVENT = {
    **{
        "is_pitch": True,
        "season": 2025,
        "pitch_type": "FF",
        "p_throws": "R",
        "stand": "L",
    },
    **dict.fromkeys(["release_speed", "spin_rate", "pfx_x", "pfx_z", "extension"], 1.0),
}


def make_events_df(spark, *row_overrides):
    schema = f"{EVENT_SCHEMA}, file_path string, file_batch_time timestamp"
    return create_small_df(
        spark, (VALID_EVENT | overrides for overrides in row_overrides), schema
    )


def test_run_value_uses_first_matching_rule(spark):
    cases = [
        ({"play_event_type": "home_run", "call_description": "Called Strike"}, "0.140"),
        ({"play_event": "Home Run"}, "0.140"),
        ({"play_event_type": "triple_play"}, "0.100"),
        ({"play_event_type": "grounded_into_double_play"}, "0.075"),
        ({"play_event_type": "SINGLE"}, "0.050"),
        (
            {
                "play_event_type": "",
                "play_event": "Single",
                "call_description": "Hit By Pitch",
            },
            "0.045",
        ),
        ({"pitch_description": "Foul Ball"}, "0.025"),
        ({"call_description": "Foul Tip", "pitch_description": "Ball"}, "-0.005"),
        ({"call_description": "Called Strike", "is_strike": True}, "-0.025"),
        ({"call_description": "Swinging Strike (Blocked)"}, "-0.040"),
        ({"is_in_play": True, "is_strike": True}, "0.015"),
        ({"call_description": "Swinging  Strike", "is_strike": True}, "-0.018"),
        ({"play_event_type": "homerun"}, "0.000"),
    ]
    features_df = with_features(
        make_events_df(spark, *(overrides for overrides, _ in cases))
    )
    assert column(features_df, "pitch_rv") == [Decimal(value) for _, value in cases]
    assert column(features_df, "is_whiff") == [
        int(value == "-0.040") for _, value in cases
    ]
    assert dict(features_df.dtypes)["pitch_rv"] == "decimal(3,3)"


def test_mirrors_only_left_handed_pitchers(spark):
    features_df = with_features(
        make_events_df(spark, *({"p_throws": hand} for hand in ("L", "R", "l", None)))
    )
    assert column(features_df, "pfx_x_hnorm") == [-1.0, 1.0, 1.0, 1.0]
    assert column(features_df, "release_x_hnorm") == [None] * 4


def test_approach_angle_matches_trajectory_slope_at_plate(spark):
    trajectory = {"vy0": -130.0, "ay": 28.0, "vz0": -5.0, "az": -16.0}
    invalid_cases = [{"ay": 0.0}, {"ay": 300.0}, {"vy0": None}, {"az": None}]
    angle, *invalid_angles = column(
        with_features(
            make_events_df(
                spark,
                trajectory,
                *(trajectory | overrides for overrides in invalid_cases),
            )
        ),
        "vaa",
    )

    time_to_plate = min(
        (step / 100_000 for step in range(50_000)),
        key=lambda t: abs(130 * t - 14 * t * t - 48.583333),
    )
    assert angle == pytest.approx(
        math.degrees(math.atan2(-5 - 16 * time_to_plate, 130 - 28 * time_to_plate)),
        abs=1e-3,
    )
    assert invalid_angles == [None] * 4


def test_quality_filter_matches_rejection_report(spark):
    valid_cases = [{}, {}, {"pitch_type": "", "release_speed": 999.0}]
    invalid_cases = [
        {"stand": "S"},
        {"stand": None, "spin_rate": None},
        {"p_throws": "R "},
    ]
    events_df = make_events_df(
        spark, *valid_cases, *invalid_cases, {"is_pitch": None}, {"is_pitch": False}
    )
    assert filter_valid_pitches(filter_valid_pitches(events_df)).count() == len(
        valid_cases
    )
    report_df = summarize_rejections(events_df)
    assert set(collect_sorted_tuples(report_df, "pitches", "passed")) == {(6, 3)}
    assert collect_sorted_tuples(
        report_df.filter("failed > 0"), "rule_name", "failed", "failed_alone"
    ) == [
        ("p_throws", 1, 1),
        ("spin_rate", 1, 0),
        ("stand", 2, 1),
    ]


def test_rule_usage_shows_double_play_valued_as_double(spark):
    events_df = make_events_df(
        spark,
        {"play_event_type": "double_play", "is_strike": True},
        {"play_event_type": "double_play"},
        {},
    )
    assert collect_sorted_tuples(summarize_rule_usage(events_df)) == [
        ("", 12, Decimal(0), 1, 0),
        ("double_play", 3, Decimal("0.075"), 2, 1),
    ]


def test_to_silver_returns_expected_columns_or_reports_missing_inputs(spark):
    assert tuple(to_silver(make_events_df(spark)).columns) == SILVER_COLUMNS
    with pytest.raises(MissingColumnsError, match="ay, stand"):
        to_silver(make_events_df(spark).drop("stand", "ay"))
