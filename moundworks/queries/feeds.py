"""Queries over schedules and raw game feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundworks.operators import feeds
from moundworks.operators.schedule import find_pending_games, extract_scheduled_games
from moundworks.queries.tables import read_game_feeds
from moundworks.schema import SCORING_SEASON, TRAIN_SEASON
from moundworks.sources.parquet import read_table


def schedule_game_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the games from each schedule response in their listed order."""
    return extract_scheduled_games(read_table(spark, data_dir, "schedule_feeds"))


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games in the training and scoring seasons whose raw files have not been fetched yet."""
    games_df = extract_scheduled_games(
        read_table(spark, data_dir, "schedule_feeds"), (TRAIN_SEASON, SCORING_SEASON)
    )
    return find_pending_games(games_df, read_table(spark, data_dir, "game_feeds"))


def explode_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per plate appearance, with its matchup and result."""
    return feeds.explode_plays(_read_parsed_feeds(spark, data_dir))


def flatten_pitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per pitch, without applying data quality filters."""
    return feeds.flatten_pitches(_read_parsed_feeds(spark, data_dir))


def feed_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed documents and unparseable values that would fail a strict load."""
    return feeds.find_value_errors(_read_parsed_feeds(spark, data_dir))


def feed_yield_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays, events, pitches and resulting silver rows for each raw file."""
    return feeds.audit_record_counts(_read_parsed_feeds(spark, data_dir))


def _read_parsed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_feeds(read_game_feeds(spark, data_dir))
