"""A suffix array with longest common prefixes (LCP), built by prefix doubling on DataFrames.

Once suffixes are ranked by their first h symbols, the ranks at positions p and p + h rank them by their
first 2h (Manber and Myers, 1993). Two refinements from Dementiev et al. (2008) save shuffles: a round can
double more than once, and sequences shorter than the current prefix width skip later rounds. Only distinct
rank tuples are sorted, so a suffix that occurs a million times contributes one row to the sort.

Each round produces a table mapping its ranks to their rank tuples. Tracing two ranks back through these
tables gives their LCP in one step per round, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
    zip_with,
)

from moundworks.cluster import materialize
from moundworks.llm.hot_keys import Lookup

# Sentinel rank for positions past the end of a sequence. Sorts before every symbol.
_END = -1


def suffix_array(
    symbols: DataFrame, aggregations: Sequence[Column], doublings_per_round: int = 2
) -> DataFrame:
    """Return one row per distinct suffix, with `aggregations` computed over the rows where it starts.

    `symbols` is a materialized table with one row per symbol: its `sequence`, that sequence's `length`, its
    zero-based `position`, and the `symbol`, a non-negative long. In the result, `place` increases in
    lexicographic order but is not consecutive; `block` identifies range partitions of roughly equal size; and
    `lcp` is the length of the prefix shared with the previous suffix.
    """
    if doublings_per_round < 1:
        raise ValueError("A round must double at least once.")
    arity = 2**doublings_per_round
    suffixes, rank_tables = _rank_suffixes(symbols, arity)
    sorted_suffixes = (
        suffixes.groupBy("ranks").agg(*aggregations).sort(col("ranks")[0], "ranks")
    )
    indexed = sorted_suffixes.withColumns(
        {"place": monotonically_increasing_id(), "block": spark_partition_id()}
    )
    neighbours = with_previous_non_null(
        materialize(indexed, "suffixes"), "ranks_before", col("ranks")
    )
    return materialize(
        _with_common_prefixes(neighbours, rank_tables, arity), "suffix-array"
    )


def with_previous_non_null(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column `name` with the last non-null `value` at an earlier `place`, equivalent to a global window.

    Each block is scanned independently. Values carried over from earlier blocks come from a table with one row per block.
    """

    def previous_non_null(column: str, window: Window) -> Column:
        return last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    with_value = df.withColumn(name, value)
    last_per_block = with_value.groupBy("block").agg(
        max_by(name, when(col(name).isNotNull(), col("place"))).alias("final")
    )
    carryover = last_per_block.select(
        "block", previous_non_null("final", Window.orderBy("block")).alias("inherited")
    )
    scanned = with_value.withColumn(
        name, previous_non_null(name, Window.partitionBy("block").orderBy("place"))
    )
    joined = scanned.join(broadcast(carryover), "block")
    return joined.withColumn(name, coalesce(name, "inherited")).drop("inherited")


def _rank_suffixes(symbols: DataFrame, arity: int) -> tuple[DataFrame, list[DataFrame]]:
    """Add `ranks`: each suffix's rank per round until it is fully covered. These arrays sort in suffix order."""
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    part_cols = [f"part_{step}" for step in range(arity)]
    window = Window.partitionBy("sequence").orderBy("position")

    active = symbols.withColumns({"rank": col("symbol"), "ranks": array("symbol")})
    finished, rank_tables, width = [], [], 1
    while width < max_length:
        finished.append(active.filter(col("length") <= width))
        lead_ranks = {
            name: lead("rank", step * width, _END).over(window)
            for step, name in enumerate(part_cols)
            if step
        }
        tuples = (
            active.filter(col("length") > width)
            .withColumns(lead_ranks)
            .withColumnRenamed("rank", part_cols[0])
        )
        tuples = materialize(tuples, "rank-tuples")
        sorted_tuples = tuples.select(*part_cols).distinct().sort(*part_cols)
        rank_lookup = Lookup(
            sorted_tuples.withColumn("rank", monotonically_increasing_id()),
            part_cols,
            "ranks",
        )
        rank_tables.append(
            rank_lookup.table.select("rank", array(*part_cols).alias("parts"))
        )

        was_covered = col("length") - col("position") <= width
        ranks = when(was_covered, col("ranks")).otherwise(
            array_append("ranks", col("rank"))
        )
        active = rank_lookup.join(tuples).drop(*part_cols).withColumn("ranks", ranks)
        width *= arity
    return reduce(DataFrame.unionByName, finished, active), rank_tables


def _with_common_prefixes(
    neighbours: DataFrame, rank_tables: list[DataFrame], arity: int
) -> DataFrame:
    """Add the `lcp` of adjacent suffixes by backtracking from the first round in which their ranks differ."""
    level = _common_prefix_length("ranks", "ranks_before")
    # The previous suffix ends exactly at a round's width and is a prefix of the current one.
    is_prefix = col("level") == size("ranks_before")
    pairs = (
        neighbours.withColumn("level", coalesce(level, lit(0)))
        .withColumns(
            {
                "own": get("ranks", "level"),
                "other": get("ranks_before", "level"),
                "lcp": when(is_prefix, F.pow(lit(arity), col("level") - 1))
                .otherwise(0)
                .cast("long"),
                "level": when(is_prefix, 0).otherwise(col("level")),
            }
        )
        .drop("ranks", "ranks_before")
    )
    pairs = materialize(pairs, "neighbours")

    active = pairs.filter(col("level") == len(rank_tables))
    for lower_level, rank_table in reversed(list(enumerate(rank_tables))):
        expanded = active.join(rank_table.toDF("own", "own_parts"), "own", "left")
        expanded = expanded.join(
            rank_table.toDF("other", "other_parts"), "other", "left"
        )
        num_shared = _common_prefix_length("own_parts", "other_parts")
        updated = expanded.withColumns(
            {
                "lcp": col("lcp")
                + coalesce(num_shared, lit(0)).cast("long") * arity**lower_level,
                "own": get("own_parts", num_shared),
                "other": get("other_parts", num_shared),
            }
        )
        active = updated.drop("own_parts", "other_parts").unionByName(
            pairs.filter(col("level") == lower_level)
        )
    return active.drop("level", "own", "other")


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the common prefix length of two unequal arrays, or null if either is null."""
    return (
        array_position(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False) - 1
    ).cast("int")
