"""Queries that score pitches with registered models and build prediction tables and pitcher rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moundworks.models.registry import CHAMPION, resolve_alias
from moundworks.operators import changes, scoring, summaries
from moundworks.operators.feeds import build_silver_pitches
from moundworks.operators.population import filter_fastballs
from moundworks.plans.scoring import replay_scorings, score_backlog, score_season
from moundworks.queries.tables import (
    load_aliased_models,
    stream_game_feeds,
    load_champion,
    read_pitch_history,
    prediction_log,
    read_registry_tables,
)
from moundworks.schema import (
    ACTUAL,
    PITCH_KEY,
    PREDICTED,
    PREDICTIONS_TABLE,
    SCORING_SEASON,
)
from moundworks.sources.namespace import Namespace
from moundworks.sources.parquet import read_table, stream_table
from moundworks.streaming.ingest import to_bronze
from moundworks.streaming.predictions import (
    upsert_latest_predictions,
    score_new_pitches,
    update_standings,
)


def model_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model version's signature against the pitch table and count rows with complete inputs."""
    return scoring.report_signature_coverage(
        _load_scoring_fastballs(spark, data_dir),
        read_table(spark, data_dir, "model_versions"),
    )


def score_season_batch(
    spark: SparkSession,
    data_dir: str,
    alias: str = CHAMPION,
    season: int = SCORING_SEASON,
) -> DataFrame:
    """Score a season's fastballs with the version that `alias` points to and return the predictions table."""
    namespace = Namespace.fresh(spark, "scoring")
    aliased_model = resolve_alias(*read_registry_tables(spark, data_dir), alias)
    score_season(namespace, read_pitch_history(spark, data_dir), aliased_model, season)
    return namespace.read(PREDICTIONS_TABLE)


def score_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the season's fastballs with each aliased model version, using the inputs in its signature."""
    return scoring.score_with_models(
        _load_scoring_fastballs(spark, data_dir), load_aliased_models(spark, data_dir)
    )


def score_unscored_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a predictions table from the prediction log, score the backlog, and return the new rows."""
    namespace = Namespace.fresh(spark, "catch_up")
    namespace.write(prediction_log(spark, data_dir), PREDICTIONS_TABLE)
    return score_backlog(
        namespace, read_pitch_history(spark, data_dir), load_champion(spark, data_dir)
    )


def prediction_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into a predictions table and return the rows inserted and deleted by each write."""
    namespace = Namespace.fresh(spark, "replay")
    replay_scorings(namespace, prediction_log(spark, data_dir))
    changes_df = namespace.published(PREDICTIONS_TABLE).changes()
    prediction_columns = (*PITCH_KEY, "model_version", "scored_at", PREDICTED, ACTUAL)
    return changes_df.select(
        "write_number", "write_mode", "change_type", *prediction_columns
    )


def stale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged pitches whose inputs were updated or deleted by a later load of the same game."""
    return changes.find_stale_predictions(
        read_pitch_history(spark, data_dir), prediction_log(spark, data_dir)
    )


def score_new_pitches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pitch history as a stream and return the predictions table."""
    stream_df = stream_table(spark, data_dir, "pitch_history")
    return score_new_pitches(
        Namespace.fresh(spark, "new_pitches"), stream_df, load_champion(spark, data_dir)
    )


def score_raw_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw game feeds in a single stream: flatten, validate, derive features and predict."""
    stream_df = build_silver_pitches(to_bronze(stream_game_feeds(spark, data_dir)))
    namespace = Namespace.fresh(spark, "raw_scoring")
    scored_df = score_new_pitches(
        namespace, stream_df, load_champion(spark, data_dir), keep=["file_path"]
    )
    return scored_df.select(
        "file_path",
        *PITCH_KEY,
        "pitcher_id",
        "pitch_type",
        PREDICTED,
        ACTUAL,
        "model_version",
    )


def latest_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and upsert the latest prediction for each pitch."""
    return upsert_latest_predictions(
        Namespace.fresh(spark, "latest"),
        stream_table(spark, data_dir, "prediction_log"),
    )


def top_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 pitchers whose fastballs the champion rates best in the scoring season."""
    scored_df = scoring.with_prediction(
        _load_scoring_fastballs(spark, data_dir), load_champion(spark, data_dir).model
    )
    return summaries.top_pitchers(scored_df)


def pitcher_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and median of the season's logged predictions for pitchers meeting the minimum count."""
    return summaries.build_leaderboard(
        prediction_log(spark, data_dir).filter(col("season") == SCORING_SEASON)
    )


def leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and incrementally update the standings for all pitchers."""
    stream_df = stream_table(spark, data_dir, "prediction_log")
    return update_standings(Namespace.fresh(spark, "standings"), stream_df)


def _load_scoring_fastballs(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_fastballs(read_pitch_history(spark, data_dir), SCORING_SEASON)
