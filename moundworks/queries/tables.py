"""Readers for the data directory tables shared by several query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundworks.cluster import repartition_small_scan
from moundworks.models.registry import AliasedModel, resolve_alias, resolve_aliases
from moundworks.sources.parquet import read_table, stream_table


def read_game_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the game feeds, one row per raw file.

    JSON compresses so well that even a small table is worth repartitioning across all cores.
    """
    return repartition_small_scan(read_table(spark, data_dir, "game_feeds"))


def stream_game_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the game feeds as a stream, repartitioned as in `read_game_feeds`."""
    return repartition_small_scan(
        stream_table(spark, data_dir, "game_feeds"),
        read_table(spark, data_dir, "game_feeds"),
    )


def read_pitch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pitch history used for training and scoring, one row per pitch per load."""
    return read_table(spark, data_dir, "pitch_history")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log used for monitoring, one row for each time a pitch was scored."""
    return read_table(spark, data_dir, "prediction_log")


def read_registry_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the model versions and model aliases tables."""
    return read_table(spark, data_dir, "model_versions"), read_table(
        spark, data_dir, "model_aliases"
    )


def load_champion(spark: SparkSession, data_dir: str) -> AliasedModel:
    return resolve_alias(*read_registry_tables(spark, data_dir))


def load_aliased_models(spark: SparkSession, data_dir: str) -> list[AliasedModel]:
    return resolve_aliases(*read_registry_tables(spark, data_dir))
