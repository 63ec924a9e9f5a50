"""Change data capture between loads of a game in the pitch table, and stale prediction detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    when,
    xxhash64,
)

from moundworks.cluster import broadcast_if_small
from moundworks.schema import MODEL_INPUTS, PITCH_KEY

LOADED_AT = "file_batch_time"
_LINEAGE_COLUMNS = ("file_path", LOADED_AT)


def detect_pitch_changes(pitches: DataFrame) -> DataFrame:
    """Return one row per load and pitch key that the load inserted, updated or deleted.

    A load is a snapshot of one game at one `file_batch_time` and replaces the game's previous load.
    A key is updated if its set of distinct rows differs, ignoring lineage columns. Rows are shuffled as 128-bit
    hashes and only ever aggregated, so wide rows and skewed games or keys do not overload a partition.
    """
    compare_columns = [
        name for name in pitches.columns if name not in (*PITCH_KEY, *_LINEAGE_COLUMNS)
    ]
    row_hashes = pitches.select(*PITCH_KEY, LOADED_AT, *_fingerprint(compare_columns))

    load_window = Window.partitionBy("game_pk").orderBy(LOADED_AT)
    replaced_loads = (
        pitches.select("game_pk", LOADED_AT)
        .distinct()
        .withColumn("replaced_at", lead(LOADED_AT).over(load_window))
        .filter(col("replaced_at").isNotNull())
    )
    # Flag each row as new in its own load and as old in the load that replaces it.
    presence_flags = (
        row_hashes.join(
            broadcast_if_small(replaced_loads, "loads"), ["game_pk", LOADED_AT], "left"
        )
        .select(
            *PITCH_KEY,
            "high",
            "low",
            posexplode(array(LOADED_AT, "replaced_at")).alias("age", "load"),
        )
        .filter(col("load").isNotNull())
        .groupBy(*PITCH_KEY, "load", "high", "low")
        .agg(
            bool_or(col("age") == 0).alias("is_new"),
            bool_or(col("age") == 1).alias("is_old"),
        )
    )
    change_type = (
        when(~bool_or("is_old"), "insert")
        .when(~bool_or("is_new"), "delete")
        .when(bool_or(col("is_new") != col("is_old")), "update")
    )
    return (
        presence_flags.groupBy(*PITCH_KEY, col("load").alias(LOADED_AT))
        .agg(change_type.alias("change_type"))
        .filter(col("change_type").isNotNull())
    )


def find_stale_predictions(pitches: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return scored pitches that have no prediction matching the inputs in their game's latest load.

    The `reason` is 'corrected' if that load has the pitch with different inputs, so it needs
    rescoring, and 'withdrawn' if the pitch is missing from that load.
    """
    latest_loads = broadcast_if_small(
        pitches.groupBy("game_pk").agg(F.max(LOADED_AT).alias(LOADED_AT)), "loads"
    )
    current_pitches = pitches.join(latest_loads, ["game_pk", LOADED_AT], "left_semi")
    input_hashes = _fingerprint(MODEL_INPUTS)
    return (
        current_pitches.select(*PITCH_KEY, *input_hashes, LOADED_AT)
        .unionByName(
            predictions.select(*PITCH_KEY, *input_hashes, "scored_at"),
            allowMissingColumns=True,
        )
        .groupBy(*PITCH_KEY, "high", "low")
        .agg(
            F.max("scored_at").alias("scored_at"),
            (count(LOADED_AT) > 0).alias("is_current"),
        )
        .groupBy(*PITCH_KEY)
        .agg(
            F.max("scored_at").alias("last_scored_at"),
            when(bool_or("is_current"), "corrected")
            .otherwise("withdrawn")
            .alias("reason"),
            bool_or(col("is_current") & isnotnull("scored_at")).alias("is_fresh"),
        )
        .filter(isnotnull("last_scored_at") & ~col("is_fresh"))
        .drop("is_fresh")
    )


def _fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two independent hashes, `high` and `low`. Null flags are included because `xxhash64` skips nulls."""
    hash_inputs = [*columns, *(isnull(name) for name in columns)]
    return [xxhash64(lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low")]
