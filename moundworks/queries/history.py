"""Pitch history queries: summaries, training features, dataset splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moundworks.cluster import new_scratch_path
from moundworks.models.encoding import OneHotEncoding
from moundworks.operators import splits, summaries
from moundworks.operators.population import (
    filter_fastballs,
    build_training_features,
    count_incomplete_inputs,
    require_rows,
)
from moundworks.operators.sampling import sample_up_to, split_exact_holdout
from moundworks.queries.tables import read_pitch_history
from moundworks.schema import (
    HAND_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    PITCH_KEY,
    SCORING_SEASON,
    TARGET,
    TRAIN_SEASON,
)


def season_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitch counts and mean run value by season and pitch type."""
    return summaries.summarize_by_season_and_type(read_pitch_history(spark, data_dir))


def fastball_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fastball count, run value, speed and spin by season and pitch type."""
    return summaries.summarize_features(
        filter_fastballs(read_pitch_history(spark, data_dir))
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact pitch and pitcher counts by season."""
    return summaries.compute_coverage(read_pitch_history(spark, data_dir))


def season_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of pitchers, games and pitches by season."""
    return summaries.estimate_coverage(read_pitch_history(spark, data_dir))


def target_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target statistics by season over rows usable by models without handedness inputs."""
    return summaries.compute_target_stats(
        build_training_features(
            read_pitch_history(spark, data_dir), inputs=NUMERIC_INPUTS
        )
    )


def fastball_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modeling dataset: complete fastball rows with inputs in model order and a numeric target."""
    features_df = require_rows(
        build_training_features(read_pitch_history(spark, data_dir)),
        "complete fastballs",
    )
    return features_df.select(*PITCH_KEY, "season", "pitch_type", *MODEL_INPUTS, TARGET)


def incomplete_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing model inputs for fastballs by season."""
    return count_incomplete_inputs(read_pitch_history(spark, data_dir))


def one_hot_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode handedness for scoring-season fastballs using categories saved from the training season."""
    history_df = read_pitch_history(spark, data_dir)
    encoding_path = new_scratch_path(spark, "encoding") + ".json"
    OneHotEncoding.learn(
        build_training_features(history_df, TRAIN_SEASON), HAND_INPUTS
    ).save(spark, encoding_path)
    one_hot_columns = OneHotEncoding.load(spark, encoding_path).flags()
    return filter_fastballs(history_df, SCORING_SEASON).select(
        *PITCH_KEY, *one_hot_columns, *NUMERIC_INPUTS
    )


def season_split(
    spark: SparkSession, data_dir: str, test_season: int = SCORING_SEASON
) -> DataFrame:
    """Return the development split: train and validate on the training season, test on `test_season`."""
    split = splits.season_split(
        build_training_features(read_pitch_history(spark, data_dir)),
        TRAIN_SEASON,
        test_season,
    )
    is_test = (col("side") == splits.TEST).alias("is_test")
    return split.rows.select(
        *PITCH_KEY,
        "season",
        "side",
        is_test,
        lit(split.strategy).alias("split_strategy"),
    )


def season_split_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback random split by requesting a test season with no rows (1900)."""
    return season_split(spark, data_dir, test_season=1900).drop("is_test")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production train/validation/test split of the training season."""
    split = splits.three_way_split(
        build_training_features(read_pitch_history(spark, data_dir), TRAIN_SEASON)
    )
    return split.rows.select(*PITCH_KEY, "pitch_type", "side")


def holdout_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 20% of the training season's rows to a holdout set."""
    features_df = build_training_features(
        read_pitch_history(spark, data_dir), TRAIN_SEASON
    )
    return split_exact_holdout(features_df.select(*PITCH_KEY, "game_date"))


def attribution_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 2,000 test rows for feature attribution plots."""
    features_df = build_training_features(
        read_pitch_history(spark, data_dir), SCORING_SEASON
    )
    return sample_up_to(features_df.select(*PITCH_KEY, "game_date", *MODEL_INPUTS))
