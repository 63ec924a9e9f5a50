"""A persistent feed of pitch changes that each downstream consumer reads from its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from moundworks.cluster import broadcast_if_small
from moundworks.operators.changes import LOADED_AT, detect_pitch_changes
from moundworks.sources.namespace import Namespace

CHANGES_TABLE = "pitch_changes"


def publish_changes(namespace: Namespace, pitches: DataFrame) -> DataFrame:
    """Append the changes from loads not yet in the feed, and return all changes that have not been retracted.

    Only games with such loads are compared. A late-arriving load also affects the changes computed for the
    following load. Records that are no longer valid are then republished with `retracted` set.
    """
    if not namespace.exists(CHANGES_TABLE):
        namespace.write(
            detect_pitch_changes(pitches).withColumn("retracted", lit(False)),
            CHANGES_TABLE,
        )
        return namespace.read(CHANGES_TABLE).drop("retracted")

    feed = namespace.read(CHANGES_TABLE)
    load_keys = ["game_pk", LOADED_AT]
    new_loads = (
        pitches.select(load_keys)
        .distinct()
        .join(feed.select(load_keys).distinct(), load_keys, "left_anti")
    )
    games = broadcast_if_small(new_loads.select("game_pk").distinct(), "games")
    recomputed = detect_pitch_changes(
        pitches.join(games, "game_pk", "left_semi")
    ).withColumn("retracted", lit(False))
    reversals = feed.join(games, "game_pk", "left_semi").withColumn(
        "retracted", ~col("retracted")
    )
    namespace.append(
        _apply_retractions(recomputed.unionByName(reversals)), CHANGES_TABLE
    )
    return _apply_retractions(namespace.read(CHANGES_TABLE)).drop("retracted")


def _apply_retractions(changes: DataFrame) -> DataFrame:
    """Return the net changes after cancelling each retraction against its matching record."""
    net_count = F.sum(when(col("retracted"), -1).otherwise(1)).alias("balance")
    net_changes = (
        changes.groupBy(*changes.drop("retracted").columns)
        .agg(net_count)
        .filter(col("balance") != 0)
    )
    return net_changes.withColumn("retracted", col("balance") < 0).drop("balance")


def fetch_changes(
    namespace: Namespace, consumer: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call `handler` with the changes published since the consumer's last checkpoint.

    Delivery is at-least-once: the checkpoint advances only after `handler` returns, so failed batches are replayed.
    """
    namespace.for_each_batch(
        namespace.stream(CHANGES_TABLE), f"{CHANGES_TABLE}-{consumer}", handler
    )
