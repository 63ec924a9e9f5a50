"""Builders for small test inputs. All players, games and measurements are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from moundworks.cluster import create_small_df
from moundworks.schema import (
    IDENTITY_COLUMNS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    PITCH_TABLE_TYPES,
)

NAN = float("nan")
NOON = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)

HISTORY_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PITCH_TABLE_TYPES.items()
)
PREDICTION_SCHEMA = ", ".join(
    f"{name} {PITCH_TABLE_TYPES[name]}" for name in (*IDENTITY_COLUMNS, *MODEL_INPUTS)
) + (
    ", predicted_run_value double, actual_run_value double, model_name string, model_version string"
    ", model_alias string, scored_at timestamp"
)


def day(offset: float) -> datetime:
    return NOON + timedelta(days=offset)


def make_pitch(**changes: object) -> dict:
    """Build a complete 2025 fastball record with optional field overrides."""
    return {
        **{
            "game_pk": 1,
            "at_bat_index": 0,
            "pitch_number": 1,
            "season": 2025,
            "game_date": date(2025, 6, 1),
        },
        **{
            "pitcher_id": 7,
            "pitcher_name": "Ada Vex",
            "pitch_type": "FF",
            "p_throws": "R",
            "stand": "L",
        },
        **dict.fromkeys(NUMERIC_INPUTS, 0.0),
        **{
            "pitch_rv": Decimal("0.025"),
            "file_path": "a.json",
            "file_batch_time": NOON,
        },
        **changes,
    }


def random_pitches(count: int, seed: int = 0, **changes: object) -> list[dict]:
    """Generate fastballs with unique keys whose run value depends mainly on speed, plus spin and handedness."""
    rng, pitches = np.random.default_rng(seed), []
    for i in range(count):
        features = dict(
            zip(NUMERIC_INPUTS, rng.normal(size=len(NUMERIC_INPUTS)).round(2).tolist())
        )
        pitch_hand, bat_side = rng.choice(["L", "R"], 2).tolist()
        signal = -3 * np.tanh(features["release_speed"]) + (
            features["spin_rate"] > 0
        ) * (3 if pitch_hand == "L" else -1)
        label = Decimal(f"{(signal + rng.normal()) / 100:.3f}")
        key = {
            "game_pk": 10_000 * seed + i // 50,
            "at_bat_index": i % 50,
            "pitcher_id": i % 3,
        }
        pitches.append(
            make_pitch(
                **{
                    **key,
                    **features,
                    "p_throws": pitch_hand,
                    "stand": bat_side,
                    "pitch_rv": label,
                    **changes,
                }
            )
        )
    return pitches


def make_history_df(spark: SparkSession, pitches: Iterable[Mapping]) -> DataFrame:
    return create_small_df(spark, pitches, HISTORY_SCHEMA)


def prediction(
    predicted: float | None = 0.01, actual: float | None = 0.02, **changes: object
) -> dict:
    provenance = {
        "model_name": "model",
        "model_version": "1",
        "model_alias": "champion",
        "scored_at": NOON,
    }
    return make_pitch(
        **{
            "predicted_run_value": predicted,
            "actual_run_value": actual,
            **provenance,
            **changes,
        }
    )


def random_predictions(
    count: int, day_offsets: Sequence[int], seed: int = 0
) -> list[dict]:
    """Generate predictions for two model versions with ties, nulls, NaN and a value that fills a third of a column."""
    rng = np.random.default_rng(seed)

    def choose(*values: object) -> object:
        return values[rng.integers(len(values))]

    return [
        prediction(
            choose(None, NAN, *rng.normal(size=10).tolist()),
            choose(None, -0.04, 0.0, 0.025, 0.14),
            **pitch
            | {
                "scored_at": day(choose(*day_offsets)),
                "model_version": choose("9", "10"),
                "pitch_type": choose("FF", "FF", "SI"),
                "spin_rate": choose(2300.0, pitch["spin_rate"], pitch["pfx_z"]),
                "pfx_z": choose(0.0, -0.0, NAN),
                "vaa": None,
                "stand": choose("L", "R", "", None),
            },
        )
        for pitch in random_pitches(count, seed)
    ]


def make_predictions_df(
    spark: SparkSession, predictions: Iterable[Mapping]
) -> DataFrame:
    return create_small_df(spark, predictions, PREDICTION_SCHEMA)


def event(speed: object = 95.0, call: str = "Ball", **changes: object) -> dict:
    """Build a fastball event with tracking data in the game feed format."""
    trajectory = {
        "pfxX": -6.0,
        "pfxZ": 9.0,
        "x0": -2.0,
        "z0": 6.0,
        "vY0": -138.0,
        "vZ0": -6.0,
        "aY": 30.0,
        "aZ": -15.0,
    }
    return {
        "isPitch": True,
        "pitchNumber": 1,
        "details": {"call": {"description": call}, "type": {"code": "FF"}},
        "pitchData": {
            "startSpeed": speed,
            "extension": 6.5,
            "coordinates": trajectory,
            "breaks": {"spinRate": 2300, "spinDirection": 210},
        },
        **changes,
    }


def make_play(*events: object, **changes: object) -> dict:
    matchup = {
        "pitcher": {"id": 7, "fullName": "Ada Vex"},
        "pitchHand": {"code": "R"},
        "batSide": {"code": "L"},
    }
    return {
        "about": {"atBatIndex": 0},
        "matchup": matchup,
        "playEvents": list(events),
        **changes,
    }


def make_game_json(
    *plays: object,
    game_pk: object = 1,
    season: object = "2025",
    played: object = "2025-06-01",
) -> str:
    game_data = {"game": {"season": season}, "datetime": {"officialDate": played}}
    return json.dumps(
        {
            "gamePk": game_pk,
            "gameData": game_data,
            "liveData": {"plays": {"allPlays": list(plays)}},
        }
    )


def make_feed_files_df(
    spark: SparkSession, bodies: Mapping[str, str], modified_at: datetime = NOON
) -> DataFrame:
    """Build a DataFrame of raw files in the 2025 partition from bodies keyed by file name without extension."""
    files = (
        {
            "file_path": f"season=2025/{name}.json",
            "file_modification_time": modified_at,
            "body": body,
        }
        for name, body in bodies.items()
    )
    return create_small_df(
        spark, files, "file_path string, file_modification_time timestamp, body string"
    )


def column(df: DataFrame, name: str) -> list:
    return df.select(name).toArrow()[0].to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]
