"""Joins on skewed keys, such as a large duplicate group, a common line or the hub of a connected component.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no later step
needs their partitioning. Joining an aggregate back to its source rows breaks the first condition, so these joins
are salted instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from moundworks.cluster import materialize, materialize_and_check_size

# A lane is a salt bucket, and a key is hot if it has more rows than fit in one. The broadcast list of hot keys
# therefore has fewer than this many entries per shuffle partition.
LANES_PER_PARTITION = 4
LEAST_ROWS_PER_LANE = 32

# Number of narrow rows that a task can sort without spilling.
ROWS_PER_SORT = 2**21


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `rows` with `table`, spreading each hot key across salt buckets.

    The salt is derived from a hash of the whole row, and `table`'s rows for that key are replicated to every bucket.
    `rows` is also counted, so it should be materialized. Neither side may have a `key_hash`, `lanes` or `lane` column.
    """
    if how not in ("inner", "left"):
        raise ValueError("Only inner and left joins can be salted.")
    key_counts = rows.groupBy(_key_hash(rows, keys)).count()
    salted_df, replicated_df = _salt_join_sides(
        rows, table, keys, rows.count(), key_counts
    )
    return salted_df.join(replicated_df, [*keys, "lane"], how).drop("lane")


def filter_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once, with the key's `count`. `rows` should be narrow.

    The counts are reused to detect hot keys, and the join uses enough partitions to keep its sorts in memory.
    """
    total, salted_keys = rows.count(), [*keys, "lane"]
    duplicate_keys = materialize(
        rows.groupBy(*keys).count().filter(col("count") > 1), "repeated-keys"
    )
    sides = _salt_join_sides(
        rows,
        duplicate_keys,
        keys,
        total,
        duplicate_keys.select(_key_hash(rows, keys), "count"),
    )
    num_partitions = max(_shuffle_partitions(rows), math.ceil(total / ROWS_PER_SORT))
    salted_df, replicated_df = (
        side.repartition(num_partitions, *salted_keys) for side in sides
    )
    return salted_df.join(replicated_df.hint("merge"), salted_keys).drop("lane")


def _salt_join_sides(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    total: int,
    key_counts: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `lane` to both sides, given the `total` size of `rows` and its `count` per `key_hash`."""
    bucket_size = max(
        total // (_shuffle_partitions(rows) * LANES_PER_PARTITION), LEAST_ROWS_PER_LANE
    )
    hot_counts = key_counts.filter(col("count") > bucket_size)
    hot_keys = broadcast(
        hot_counts.select("key_hash", ceil(col("count") / bucket_size).alias("lanes"))
    )
    key_hash = _key_hash(rows, keys)
    num_buckets = coalesce("lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "key_hash", "left")
            .select(*df.columns, salt.alias("lane"))
        )

    salted_df = add_salt(rows, pmod(xxhash64(*rows.columns), num_buckets))
    return salted_df, add_salt(table, explode(sequence(lit(0), num_buckets - 1)))


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys)).alias(
        "key_hash"
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class Lookup:
    """A materialized lookup table with one row per key. Uses a broadcast join if small, a salted join otherwise."""

    def __init__(self, table: DataFrame, keys: Sequence[str], label: str):
        self._keys = list(keys)
        materialized_df, self._is_small = materialize_and_check_size(table, label)
        self.table = broadcast(materialized_df) if self._is_small else materialized_df

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` with the lookup table, adding its non-key columns."""
        if self._is_small:
            return rows.join(self.table, self._keys, how)
        return salted_join(rows, self.table, self._keys, how)
