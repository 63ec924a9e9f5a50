"""Tests for pitch history summaries and for splitting and sampling the modelling population."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit, when
from moundworks.operators import sampling, summaries
from moundworks.schema import PITCH_KEY
from tests.rows import (
    NAN,
    column,
    make_history_df,
    make_pitch,
    prediction,
    make_predictions_df,
    random_pitches,
    collect_sorted_tuples,
)

KEYS = 3_000


@pytest.fixture(scope="module")
def repeated(spark):
    """Return 2024 pitches in which the first 1,000 keys are duplicated with different values."""
    duplicates = random_pitches(1_000, season=2024, release_speed=1.0)
    return make_history_df(spark, random_pitches(KEYS, season=2024) + duplicates)


def count_keys_by_split(split):
    assignments = set(collect_sorted_tuples(split.rows, *PITCH_KEY, "side"))
    assert len(assignments) == len({row[:-1] for row in assignments})
    return Counter(row[-1] for row in assignments)


def assert_proportion(count, total, expected_fraction):
    assert abs(count - expected_fraction * total) <= 2 * math.sqrt(total) + 1


@pytest.mark.parametrize("size", [0, 1, 5, 6, 3_001])
def test_holdout_size_is_exact_with_duplicate_rows(spark, size, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 100)
    df = spark.range(size).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    split_rows = collect_sorted_tuples(sampling.split_exact_holdout(df))
    expected_size = math.ceil(size / 5)
    assert [row[:1] for row in split_rows] == collect_sorted_tuples(df)
    assert sum(side == "test" for _, side, _ in split_rows) == expected_size
    assert all(test_size == expected_size for *_, test_size in split_rows)
    assert_proportion(
        split_rows.count((None, "test", expected_size)), math.ceil(size / 3), 0.2
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(9_000).select(greatest("id", lit(3_000)).alias("id"))
    sample = sorted(column(sampling.sample_up_to(df), "id"))
    assert sample == sorted(column(sampling.sample_up_to(df.repartition(3)), "id"))
    assert len(sample) == 2_000 == sample.count(3_000) + len(set(sample)) - 1
    for bound in (3_000, 6_000):
        assert_proportion(sum(value <= bound for value in sample), 2_000, bound / 9_000)
    assert column(sampling.sample_up_to(df.limit(5)), "id") == [3_000] * 5


def test_estimated_coverage_is_within_five_percent(spark):
    pitches_df = spark.range(200_000).selectExpr(
        "if(id < 3, NULL, 2024) AS season",
        "if(id < 3, NULL, id % 30000) AS pitcher_id",
        "id % 70000 AS game_pk",
        "int(id % 140000 >= 70000) AS at_bat_index",
        "1 AS pitch_number",
    )
    null_season, known_season = collect_sorted_tuples(
        summaries.estimate_coverage(pitches_df)
    )
    assert null_season == (None, 3, 0, 3, 3)
    assert known_season[:2] == (2024, 199_997)
    assert known_season[2:] == pytest.approx((30_000, 70_000, 140_000), rel=0.05)


def test_rankings_require_min_fastballs_and_break_ties_by_pitcher_id(spark):
    scores = {
        1: [1.0, 2.0, 9.0, NAN],
        2: [4.0] * 3,
        None: [4.0] * 3,
        3: [None] * 3,
        4: [0.0] * 2,
    }
    df = make_predictions_df(
        spark,
        [
            prediction(value, pitcher_id=pitcher_id)
            for pitcher_id in scores
            for value in scores[pitcher_id]
        ],
    )
    assert collect_sorted_tuples(
        summaries.build_leaderboard(df, 3),
        "pitcher_id",
        "fastballs",
        "mean_predicted",
        "median_predicted",
    ) == [
        (None, 3, 4.0, 4.0),
        (1, 4, 4.0, 2.0),
        (2, 3, 4.0, 4.0),
        (3, 3, None, None),
    ]
    assert collect_sorted_tuples(
        summaries.top_pitchers(df, 3, 3), "place", "pitcher_id"
    ) == [(1, 1), (2, 2), (3, None)]
