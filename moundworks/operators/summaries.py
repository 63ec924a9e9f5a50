"""Aggregate reports on pitches and predictions. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    stddev_samp,
    when,
    xxhash64,
)

from moundworks.functions.values import safe_corr, nan_to_null
from moundworks.schema import ACTUAL, PITCH_KEY, PREDICTED, TARGET

PITCHER_KEY = ("season", "pitcher_id", "pitcher_name")

# Minimum fastball count for a pitcher to be ranked, and the number of top pitchers to return.
MIN_FASTBALLS = 250
TOP_PITCHERS = 20


def summarize_by_season_and_type(pitches: DataFrame) -> DataFrame:
    """Compute the pitch count and mean run value by season and pitch type."""
    return pitches.groupBy("season", "pitch_type").agg(_pitch_count(), _mean(TARGET, 4))


def summarize_features(pitches: DataFrame) -> DataFrame:
    """Compute the pitch count and mean run value, speed and spin by season and pitch type."""
    return pitches.groupBy("season", "pitch_type").agg(
        _pitch_count(),
        _mean(TARGET, 5),
        _mean("release_speed", 2),
        _mean("spin_rate", 0),
    )


def summarize_arsenals(silver: DataFrame) -> DataFrame:
    """Build a scouting table of pitch characteristics and outcomes by season, pitcher and pitch type."""
    return silver.groupBy("season", "pitcher_id", "pitch_type").agg(
        _pitch_count(),
        F.sum("is_whiff").alias("whiffs"),
        *(_mean(name) for name in ("release_speed", "pfx_x_hnorm", "vaa", TARGET)),
    )


def compute_coverage(pitches: DataFrame) -> DataFrame:
    """Count pitches and distinct pitchers by season."""
    return pitches.groupBy("season").agg(
        _pitch_count(), count_distinct("pitcher_id").alias("pitchers")
    )


def estimate_coverage(pitches: DataFrame) -> DataFrame:
    """Count pitches by season, with HLL estimates of distinct pitchers, games and pitch keys (about 1% error)."""

    def approx_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, 14))

    return pitches.groupBy("season").agg(
        _pitch_count(),
        approx_distinct(col("pitcher_id")).alias("pitchers"),
        approx_distinct(col("game_pk")).alias("games"),
        approx_distinct(xxhash64(*PITCH_KEY)).alias("distinct_pitches"),
    )


def compute_target_stats(features: DataFrame) -> DataFrame:
    """Compute the row count and the label's mean and sample standard deviation for each non-null season."""
    return (
        features.filter(col("season").isNotNull())
        .groupBy("season")
        .agg(
            count("*").alias("n_rows"),
            avg(TARGET).alias("mean_rv"),
            stddev_samp(TARGET).alias("std_rv"),
        )
    )


def aggregate_by_pitcher(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the fastball count and mean prediction per season and pitcher. Supports streaming DataFrames."""
    return predictions.groupBy(*PITCHER_KEY).agg(
        count("*").alias("fastballs"),
        avg(nan_to_null(PREDICTED)).alias("mean_predicted"),
        *extra_aggs,
    )


def build_leaderboard(
    predictions: DataFrame, min_fastballs: int = MIN_FASTBALLS
) -> DataFrame:
    """Return `aggregate_by_pitcher` plus an approximate median, for pitchers with at least `min_fastballs`."""
    median = percentile_approx(nan_to_null(PREDICTED), 0.5).alias("median_predicted")
    return aggregate_by_pitcher(predictions, median).filter(
        col("fastballs") >= min_fastballs
    )


def top_pitchers(
    predictions: DataFrame,
    top_n: int = TOP_PITCHERS,
    min_fastballs: int = MIN_FASTBALLS,
) -> DataFrame:
    """Return the `top_n` pitchers with the lowest mean prediction, ranked from 1. Expects a single season."""
    sort_order = [
        asc_nulls_last(name)
        for name in ("mean_predicted", "pitcher_id", "pitcher_name")
    ]
    leaders = (
        build_leaderboard(predictions, min_fastballs).orderBy(*sort_order).limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_order))
    return leaders.select(
        rank.alias("place"), "pitcher_id", "pitcher_name", "fastballs", "mean_predicted"
    )


def compute_rating_correlations(
    predictions: DataFrame,
    earlier_season: int,
    later_season: int,
    thresholds: Sequence[int] = (25, 100, MIN_FASTBALLS),
) -> DataFrame:
    """Compute season-to-season correlations over pitchers who meet each fastball threshold in both seasons.

    A pitcher's rating is their mean prediction, and their result is their mean actual value. Ratings
    are useful when they predict later results better than earlier results do.
    """

    def build_season_aggs(season: int, prefix: str) -> list[Column]:
        predicted, actual = (
            when(col("season") == season, col(name)) for name in (PREDICTED, ACTUAL)
        )
        measures = {
            "n": count(predicted),
            "rating": avg(predicted),
            "result": avg(actual),
        }
        return [measure.alias(f"{prefix}_{name}") for name, measure in measures.items()]

    measure_pairs = [("rating", "rating"), ("rating", "result"), ("result", "result")]
    return (
        predictions.filter(
            col("season").isin(earlier_season, later_season) & isnotnull("pitcher_id")
        )
        .groupBy("pitcher_id")
        .agg(
            *build_season_aggs(earlier_season, "earlier"),
            *build_season_aggs(later_season, "later"),
        )
        .withColumn("min_fastballs", explode(lit(list(thresholds))))
        .filter(least("earlier_n", "later_n") >= col("min_fastballs"))
        .groupBy("min_fastballs")
        .agg(
            count("*").alias("pitchers"),
            *(
                safe_corr(f"earlier_{x}", f"later_{y}").alias(f"{x}_to_{y}")
                for x, y in measure_pairs
            ),
        )
    )


def _pitch_count() -> Column:
    return count("*").alias("pitches")


def _mean(name: str, decimals: int | None = None) -> Column:
    mean = avg(nan_to_null(name))
    return (mean if decimals is None else F.round(mean, decimals)).alias(f"avg_{name}")
