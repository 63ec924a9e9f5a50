"""Data quality and derived feature queries over the flattened events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundworks.operators import silver
from moundworks.operators.summaries import summarize_arsenals
from moundworks.schema import SILVER_TABLE, TARGET
from moundworks.sources.namespace import Namespace
from moundworks.sources.parquet import read_table
from moundworks.streaming.ingest import SILVER_DESCRIPTION

_EVENT_KEY = ("file_path", "game_pk", "at_bat_index", "pitch_index")


def pitch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitches that have the measurements and handedness values required for silver."""
    return silver.filter_valid_pitches(_read_events(spark, data_dir)).select(
        *_EVENT_KEY, *silver.VALIDATED_COLUMNS
    )


def gate_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected pitches by season and validation rule."""
    return silver.summarize_rejections(_read_events(spark, data_dir))


def silver_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from flattened events in a single batch."""
    namespace = Namespace.fresh(spark, "rebuild")
    namespace.write(
        silver.to_silver(_read_events(spark, data_dir)),
        SILVER_TABLE,
        description=SILVER_DESCRIPTION,
    )
    return namespace.read(SILVER_TABLE)


def mirror_by_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's horizontal movement and release point, normalized to a right-handed pitcher."""
    return _select_derived_columns(
        spark, data_dir, "p_throws", "pfx_x_hnorm", "release_x_hnorm"
    )


def outcome_text_whiff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's call text, play text and whiff (swing and miss) flag."""
    return _select_derived_columns(
        spark, data_dir, "call_text", "play_text", "is_whiff"
    )


def vertical_approach_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertical angle at which each pitch crosses the plate."""
    return _select_derived_columns(spark, data_dir, "vaa")


def pitch_run_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's rule-based run value, which is the training target."""
    return _select_derived_columns(spark, data_dir, TARGET)


def run_value_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run value rule is applied to each play result."""
    return silver.summarize_rule_usage(_read_events(spark, data_dir))


def pitcher_arsenal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flattened events into a scouting summary by season, pitcher and pitch type."""
    return summarize_arsenals(silver.to_silver(_read_events(spark, data_dir)))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitch_events")


def _select_derived_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return silver.with_features(
        silver.filter_pitch_events(_read_events(spark, data_dir))
    ).select(*_EVENT_KEY, *columns)
