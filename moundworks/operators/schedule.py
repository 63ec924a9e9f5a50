"""Parse schedule responses and find the games that still need to be fetched."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    flatten,
    posexplode,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

from moundworks.functions.documents import parse_json_object
from moundworks.sources.raw_files import game_file_path

_DATES_SCHEMA = "array<struct<games:array<struct<gamePk:variant>>>>"


def extract_scheduled_games(
    responses: DataFrame,
    seasons: Sequence[int] | None = None,
    team_id: int | None = None,
    max_games: int = 0,
) -> DataFrame:
    """Extract the games in each schedule response, numbered from 1 in document order, without a shuffle.

    `seasons` and `team_id` filter responses by their request parameters. A positive `max_games`
    limits each response to its first `max_games` games.
    """
    if seasons is not None:
        responses = responses.filter(col("season").isin(list(seasons)))
    if team_id is not None:
        responses = responses.filter(col("team_id") == team_id)

    dates = try_variant_get(
        parse_json_object(responses.sparkSession, col("body")), "$.dates", _DATES_SCHEMA
    )
    games = flatten(array_compact(col("dates.games")))
    game_ids = F.filter(
        transform(games, lambda game: _parse_game_id(game["gamePk"])),
        lambda pk: pk != 0,
    )
    if max_games > 0:
        game_ids = F.slice(game_ids, 1, max_games)
    return (
        responses.select("request_id", "season", dates.alias("dates"))
        .select(
            "request_id", "season", posexplode(game_ids).alias("position", "game_pk")
        )
        .select(
            "request_id",
            "season",
            (col("position") + 1).alias("list_position"),
            "game_pk",
        )
    )


def find_pending_games(
    games: DataFrame, landed_files: DataFrame, refresh: bool = False
) -> DataFrame:
    """Return scheduled games whose expected `file_path` is not in `landed_files`, or all games on `refresh`."""
    expected_files = (
        games.groupBy("season", "game_pk")
        .agg(count("*").alias("listings"))
        .withColumn("file_path", game_file_path(col("season"), col("game_pk")))
    )
    if not refresh:
        expected_files = expected_files.join(
            landed_files.select("file_path"), "file_path", "left_anti"
        )
    return expected_files.select("season", "game_pk", "file_path", "listings")


def _parse_game_id(value: Column) -> Column:
    """Cast a JSON integer or digit string to bigint; return null for anything else."""
    variant_type = schema_of_variant(value)
    text = value.cast("string")
    is_valid_id = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"\A\d+\z")
    )
    return when(is_valid_id, text.try_cast("bigint"))
