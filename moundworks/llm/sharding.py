"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the shards' virtual nodes hash to cells on a ring. A key is assigned to the next node clockwise,
skipping nodes whose shard is full. All keys in an arc (the range between two nodes) share a probe sequence,
so overflow is resolved from one count per arc, and a row's rank within its arc determines its shard.
Rows are ranked per cell, never per shard, and hot cells are split into salt buckets (the `lane` column).
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from moundworks.cluster import materialize

# Limits the size of the broadcast tables, which have one row per cell or per node.
MAX_CELLS = 2**20

# The target salt bucket size is the larger of this value and four times the mean rows per cell.
LEAST_ROWS_PER_LANE = 1_000


@dataclass(frozen=True)
class Ring:
    """A hash ring with `cells` positions and `shards` shards of `virtual_nodes` nodes each.

    A shard holds at most (1 + `slack`) times the mean row count, rounded up. With zero slack, row counts
    differ by at most one. More slack means fewer rows are reassigned when shards or rows are added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    cells: int = 2**16

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node per shard and a slack of zero or more."
            )
        if not 2 * self.shards * self.virtual_nodes <= self.cells <= MAX_CELLS:
            raise ValueError(
                f"A ring needs two cells per virtual node, and may have {MAX_CELLS} cells."
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """The (cell, shard) of each virtual node, in clockwise order. Adding a shard does not move existing nodes."""
        shard_by_cell: dict[int, int] = {}
        for shard in range(self.shards):
            for node in range(self.virtual_nodes):
                cell = (
                    int(hashlib.sha256(f"{shard}/{node}".encode()).hexdigest(), 16)
                    % self.cells
                )
                while cell in shard_by_cell:
                    cell = (cell + 1) % self.cells
                shard_by_cell[cell] = shard
        return sorted(shard_by_cell.items())

    def capacities(self, rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * rows / self.shards)] * self.shards
        return [
            rows // self.shards + (shard < rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(
    rows: DataFrame, ring: Ring, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the zero-based row index within the shard.

    The result is independent of partitioning. Null is a valid key, and text gets no special handling.
    Rows with duplicate keys, including identical rows, each get their own slot and overflow like any other
    row, so the load bound holds even for a heavily skewed key. Empty input yields empty output.
    """
    spark = rows.sparkSession
    hashed = rows.select(struct("*").alias("row"), xxhash64(*keys).alias("key"))
    hashed = _salt_hot_cells(
        hashed.withColumn("cell", pmod("key", lit(ring.cells))), ring
    )

    arc_window = Window.partitionBy("arc").orderBy("distance", "lane")
    cells = (
        hashed.groupBy("cell", "lane")
        .count()
        .join(broadcast(_map_cells_to_arcs(spark, ring)), "cell")
    )
    cells = materialize(
        cells.withColumn("ahead", F.sum("count").over(arc_window) - col("count")),
        "ring-cells",
    )
    arc_sizes = dict(cells.groupBy("arc").sum("count").collect())
    allocations = _literal_table(
        spark,
        _allocate_arc_ranges(ring, arc_sizes),
        "arc int, first_rank long, taken long, shard int, first_slot long",
    )

    rank_in_bucket = (
        row_number().over(Window.partitionBy("cell", "lane").orderBy("key", "salt")) - 1
    )
    range_offset = col("ahead") + col("in_lane") - col("first_rank")
    assigned = (
        hashed.withColumn("in_lane", rank_in_bucket)
        .join(broadcast(cells), ["cell", "lane"])
        .join(broadcast(allocations), "arc")
        .filter((range_offset >= 0) & (range_offset < col("taken")))
    )
    result = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("first_slot") + range_offset)
    )
    return assigned.select(result.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Each file holds a sorted range of slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _salt_hot_cells(hashed: DataFrame, ring: Ring) -> DataFrame:
    """Add a full-row hash, `salt`, that breaks ties within a key and splits hot cells into buckets (`lane`)."""
    salted = hashed.withColumn("salt", xxhash64(col("row").cast("string")))
    cell_counts = hashed.groupBy("cell").count()
    n_rows, max_cell_rows = cell_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    rows_per_bucket = max(4 * n_rows // ring.cells, LEAST_ROWS_PER_LANE)
    if max_cell_rows <= rows_per_bucket:
        # With a constant `lane`, counting rows per bucket only needs to read the key columns.
        return salted.withColumn("lane", lit(0))
    salt_bucket = pmod("salt", ceil(col("count") / rows_per_bucket))
    return (
        salted.join(broadcast(cell_counts), "cell")
        .withColumn("lane", salt_bucket)
        .drop("count")
    )


def _allocate_arc_ranges(ring: Ring, arc_sizes: Mapping[int, int]) -> list[dict]:
    """Allocate each arc's rank ranges to shards. All arcs probe their own node before any overflows to the next."""
    capacities = ring.capacities(sum(arc_sizes.values()))
    loads = [0] * ring.shards
    pending = dict(sorted(arc_sizes.items()))
    allocations, hops = [], 0
    while pending:
        for arc, remaining in pending.items():
            _, shard = ring.nodes[(arc + hops) % len(ring.nodes)]
            if n_allocated := min(remaining, capacities[shard] - loads[shard]):
                rank = arc_sizes[arc] - remaining
                allocations.append(
                    dict(
                        arc=arc,
                        first_rank=rank,
                        taken=n_allocated,
                        shard=shard,
                        first_slot=loads[shard],
                    )
                )
                loads[shard] += n_allocated
                pending[arc] -= n_allocated
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
        hops += 1
    return allocations


def _map_cells_to_arcs(spark: SparkSession, ring: Ring) -> DataFrame:
    """Return each cell with its arc and its distance from the arc's end node."""
    ends = [cell for cell, _ in ring.nodes]
    arcs = [
        dict(arc=arc, end=end, reach=(end - ends[arc - 1] - 1) % ring.cells)
        for arc, end in enumerate(ends)
    ]
    return (
        _literal_table(spark, arcs, "arc int, end long, reach int")
        .select("arc", "end", explode(sequence(lit(0), "reach")).alias("distance"))
        .select(
            "arc",
            "distance",
            pmod(col("end") - col("distance"), lit(ring.cells)).alias("cell"),
        )
    )


def _literal_table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>"))
    )
