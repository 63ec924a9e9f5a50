"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, and no step increases the edge count. Each node's
minimum neighbor is computed with partial aggregation and joined back with a salted join, so no single task
collects all neighbors of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from moundworks.cluster import materialize
from moundworks.llm.hot_keys import salted_join


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `raw_edges` has two node columns. Direction, duplicate edges and self-loops are ignored. Every step is
    materialized in the shared directory, so losing an executor recomputes at most part of one step.
    """
    src_col, dst_col = raw_edges.columns
    edges = raw_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_df = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return salted_join(edges, min_df, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_df = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = salted_join(edges, min_df, ["node"])
    return joined_df.select(
        relinked_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return degrees.filter((col("hangs") == 1) & (col("links") > 1)).isEmpty()
