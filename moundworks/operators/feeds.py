"""Flatten game documents into plays and pitches, and audit their contents.

A game contains plays (plate appearances) and a play contains events, most of which are pitches. These
transformations expect `file_path` and `document` columns, as provided by `parse_feeds` and the bronze table.
Flattening needs no shuffle and works the same on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    struct,
    transform,
    trim,
    try_variant_get,
    when,
    zeroifnull,
)

from moundworks.functions.documents import (
    has_cast_error,
    parse_json_object,
    raw_type,
    cast_json_value,
    build_struct_type,
)
from moundworks.functions.values import count_where
from moundworks.operators.silver import (
    VALIDATED_COLUMNS,
    SOURCE_COLUMNS,
    passes_quality_gate,
    to_silver,
)

WHOLE_DOCUMENT = ":document"

_PLAYS = "liveData.plays.allPlays"
_EVENTS = "playEvents"


class FeedField(NamedTuple):
    """A mapping from an output column to its source `path` in the game, play or event struct."""

    column: str
    data_type: str
    level: str
    path: str

    def value(self, holder: Column) -> Column:
        """Extract the field from a game, play or event struct and cast it to its data type."""
        return cast_json_value(
            _get_nested_field(holder, self.path), self.data_type
        ).alias(self.column)

    def fault(self, holder: Column) -> Column:
        """Return the column name if its value cannot be cast, otherwise null."""
        return when(
            has_cast_error(_get_nested_field(holder, self.path), self.data_type),
            self.column,
        )


# Field mappings for a game feed, in the column order of the flattened pitch table.
_LAYOUT = """
    season                  int      game   gameData.game.season
    game_date               date     game   gameData.datetime.officialDate
    game_pk                 bigint   game   gamePk
    away_team_id            bigint   game   gameData.teams.away.id
    away_team_name          string   game   gameData.teams.away.name
    home_team_id            bigint   game   gameData.teams.home.id
    home_team_name          string   game   gameData.teams.home.name
    at_bat_index            int      play   about.atBatIndex
    inning                  int      play   about.inning
    pitch_index             int      event  index
    pitch_number            int      event  pitchNumber
    is_pitch                boolean  event  isPitch
    call_code               string   event  details.call.code
    call_description        string   event  details.call.description
    pitch_description       string   event  details.description
    pitch_code              string   event  details.code
    pitch_type              string   event  details.type.code
    pitch_type_description  string   event  details.type.description
    is_in_play              boolean  event  details.isInPlay
    is_strike               boolean  event  details.isStrike
    is_ball                 boolean  event  details.isBall
    balls_count             int      event  count.balls
    strikes_count           int      event  count.strikes
    pre_balls_count         int      event  preCount.balls
    pre_strikes_count       int      event  preCount.strikes
    release_speed           double   event  pitchData.startSpeed
    end_speed               double   event  pitchData.endSpeed
    pfx_x                   double   event  pitchData.coordinates.pfxX
    pfx_z                   double   event  pitchData.coordinates.pfxZ
    plate_x                 double   event  pitchData.coordinates.pX
    plate_z                 double   event  pitchData.coordinates.pZ
    vx0                     double   event  pitchData.coordinates.vX0
    vy0                     double   event  pitchData.coordinates.vY0
    vz0                     double   event  pitchData.coordinates.vZ0
    ax                      double   event  pitchData.coordinates.aX
    ay                      double   event  pitchData.coordinates.aY
    az                      double   event  pitchData.coordinates.aZ
    release_x               double   event  pitchData.coordinates.x0
    release_z               double   event  pitchData.coordinates.z0
    spin_rate               double   event  pitchData.breaks.spinRate
    spin_direction          double   event  pitchData.breaks.spinDirection
    induced_vertical_break  double   event  pitchData.breaks.breakVerticalInduced
    horizontal_break        double   event  pitchData.breaks.breakHorizontal
    extension               double   event  pitchData.extension
    play_event              string   play   result.event
    play_event_type         string   play   result.eventType
    pitcher_id              bigint   play   matchup.pitcher.id
    pitcher_name            string   play   matchup.pitcher.fullName
    p_throws                string   play   matchup.pitchHand.code
    batter_id               bigint   play   matchup.batter.id
    batter_name             string   play   matchup.batter.fullName
    stand                   string   play   matchup.batSide.code
"""
FEED_FIELDS = {
    cells[0]: FeedField(*cells)
    for cells in map(str.split, _LAYOUT.strip().splitlines())
}

PLAY_COLUMNS = (
    "game_pk",
    "at_bat_index",
    "inning",
    "pitcher_id",
    "batter_id",
    "play_event",
    "play_event_type",
)

_IS_PITCH = FEED_FIELDS["is_pitch"]

# Builds columns from fields of a game, play or event. Takes the level name, the struct and the fields.
_FieldReader = Callable[[str, Column, Sequence[FeedField]], list[Column]]


def parse_feeds(files: DataFrame) -> DataFrame:
    """Replace each file's `body` with a parsed `document`, null unless the body is one complete JSON object."""
    return files.withColumn(
        "document", parse_json_object(files.sparkSession, col("body"))
    ).drop("body")


def game_value(column: str) -> Column:
    """Extract one game-level column from `document`."""
    field = FEED_FIELDS[column]
    return cast_json_value(
        try_variant_get("document", f"$.{field.path}", raw_type(field.data_type)),
        field.data_type,
    )


def explode_plays(
    documents: DataFrame, columns: Sequence[str] = PLAY_COLUMNS
) -> DataFrame:
    """Return one row per play with the game and play `columns`, its array position and its event count."""
    plays = _unnest_plays(documents, columns, [_read_values]).filter(
        col("play_position").isNotNull()
    )
    return plays.select(
        "file_path",
        "play_position",
        *columns,
        zeroifnull(array_size("events")).alias("n_events"),
    )


def flatten_pitches(
    documents: DataFrame,
    columns: Sequence[str] = tuple(FEED_FIELDS),
    passthrough: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return one typed row per pitch with the feed `columns`, `file_path` and the `passthrough` columns.

    Malformed documents produce no rows and values that cannot be cast become null. In `strict` mode,
    either case fails the job with an error naming the file and columns.
    """
    if not strict:
        return (
            _unnest_events(documents, columns, [_read_values], passthrough)
            .filter("is_pitch")
            .select(*columns, "file_path", *passthrough)
        )
    events = _unnest_events(
        documents, FEED_FIELDS, [_read_values, _read_errors], passthrough
    ).withColumn("faults", _concat_errors())
    failure = raise_error(format_string("Cannot read %s in %s", "faults", "file_path"))
    # Derive the columns from the validation expression so predicate pushdown cannot drop a row before it is checked.
    validated = when(col("faults") != "", failure).when(
        col("is_pitch"), array(struct(*columns))
    )
    return events.select(inline(validated), "file_path", *passthrough)


def build_silver_pitches(documents: DataFrame, strict: bool = False) -> DataFrame:
    """Build silver pitch rows from documents that have a `file_batch_time` column."""
    columns = [name for name in FEED_FIELDS if name in SOURCE_COLUMNS]
    return to_silver(flatten_pitches(documents, columns, ["file_batch_time"], strict))


def find_value_errors(documents: DataFrame, strict: bool = False) -> DataFrame:
    """Count pitches with cast errors per file and column. Malformed files are reported as `:document`.

    In `strict` mode, raise on the first error instead.
    """
    errors = (
        _unnest_events(documents, FEED_FIELDS, [_read_errors])
        .select(
            "file_path",
            explode(regexp_extract_all(_concat_errors(), lit(r"\S+"), 0)).alias(
                "column_name"
            ),
        )
        .groupBy("file_path", "column_name")
        .agg(count("*").alias("n_bad"))
    )
    if strict and (first_error := errors.orderBy("file_path", "column_name").first()):
        raise ValueError(
            f"Cannot read {first_error.column_name} in {first_error.file_path}"
        )
    return errors


def audit_record_counts(documents: DataFrame) -> DataFrame:
    """Count the plays, events and pitches in each file, and the pitches that pass the silver quality checks."""
    is_play_start = col("play_position").isNotNull() & (
        coalesce("event_position", lit(0)) == 0
    )
    return (
        _unnest_events(documents, VALIDATED_COLUMNS, [_read_values])
        .groupBy("file_path", "is_valid")
        .agg(
            count_where(is_play_start).alias("plays"),
            count("event_position").alias("events"),
            count_where(col("is_pitch")).alias("pitches"),
            count_where(col("is_pitch") & passes_quality_gate()).alias("silver_rows"),
        )
    )


def _get_nested_field(holder: Column, path: str) -> Column:
    return reduce(getitem, path.split("."), holder)


def _read_values(
    level: str, holder: Column, fields: Sequence[FeedField]
) -> list[Column]:
    return [field.value(holder) for field in fields]


def _read_errors(
    level: str, holder: Column, fields: Sequence[FeedField]
) -> list[Column]:
    return [
        concat_ws(" ", *(field.fault(holder) for field in fields)).alias(
            f"{level}_faults"
        )
    ]


def _concat_errors() -> Column:
    """Return a pitch's space-separated errors from `_read_errors`, or `:document` for a malformed file."""
    invalid_columns = trim(concat_ws(" ", "game_faults", "play_faults", "event_faults"))
    return when(~col("is_valid"), WHOLE_DOCUMENT).when(col("is_pitch"), invalid_columns)


def _fields_at_level(columns: Collection[str], level: str) -> list[FeedField]:
    return [
        FEED_FIELDS[column] for column in columns if FEED_FIELDS[column].level == level
    ]


def _apply_readers(
    level: str,
    holder: Column,
    columns: Collection[str],
    readers: Sequence[_FieldReader],
) -> list[Column]:
    return [
        expr
        for reader in readers
        for expr in reader(level, holder, _fields_at_level(columns, level))
    ]


def _unnest_plays(
    documents: DataFrame,
    columns: Collection[str],
    readers: Sequence[_FieldReader],
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Return one row per play with its raw `events`. A file without plays keeps a row with a null `play_position`.

    Values are extracted inside each array before it is exploded. Game fields are therefore read once rather than
    once per pitch, and predicate pushdown cannot cause the document to be traversed a second time.
    """

    def get_leaf_types(level: str) -> dict[str, str]:
        return {
            field.path: raw_type(field.data_type)
            for field in _fields_at_level(columns, level)
        }

    def project_game(game: Column) -> Column:
        values = _apply_readers("game", game, columns, readers)
        return struct(
            isnotnull(game).alias("is_valid"),
            *values,
            _get_nested_field(game, _PLAYS).alias("plays"),
        )

    def project_play(play: Column) -> Column:
        return struct(
            *_apply_readers("play", play, columns, readers),
            play[_EVENTS].alias("events"),
        )

    play_type = build_struct_type(
        {
            **get_leaf_types("play"),
            _EVENTS: f"array<{build_struct_type(get_leaf_types('event'))}>",
        }
    )
    game = try_variant_get(
        "document",
        "$",
        build_struct_type({**get_leaf_types("game"), _PLAYS: f"array<{play_type}>"}),
    )
    return (
        documents.select(
            "file_path", *passthrough, inline(transform(array(game), project_game))
        )
        .select(
            "*",
            posexplode_outer(transform("plays", project_play)).alias(
                "play_position", "play"
            ),
        )
        .select("*", "play.*")
        .drop("plays", "play")
    )


def _unnest_events(
    documents: DataFrame,
    columns: Collection[str],
    readers: Sequence[_FieldReader],
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Return one row per event with `is_pitch`. A play without events keeps a row with a null `event_position`."""
    event = col("event")
    other_columns = [column for column in columns if column != _IS_PITCH.column]
    return (
        _unnest_plays(
            documents, [*other_columns, _IS_PITCH.column], readers, passthrough
        )
        .select("*", posexplode_outer("events").alias("event_position", "event"))
        .select(
            "*",
            _IS_PITCH.value(event),
            *_apply_readers("event", event, other_columns, readers),
        )
        .drop("events", "event")
    )
