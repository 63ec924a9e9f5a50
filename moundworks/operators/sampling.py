"""Reproducible, exact-size random sampling that treats duplicate rows as separate records."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from moundworks.cluster import materialize, create_small_df
from moundworks.functions.values import seeded_hash
from moundworks.operators.splits import HOLDOUT_SHARE, TEST, TRAIN
from moundworks.schema import SEED

# Sample size for model explanation plots.
PLOT_SAMPLE_ROWS = 2_000

COPIES_PER_RUN = 10_000
_SAMPLE_BUCKETS = 2**18
_BITS_PER_STEP = 16


def with_random_draw(rows: DataFrame, salt: str, seed: int = SEED) -> DataFrame:
    """Add an independent pseudorandom `draw` to each row, regardless of input order or partitioning.

    Duplicate rows are counted and then exploded with a copy index that is included in the hash.
    Heavily duplicated rows are exploded in chunks distributed across the cluster to avoid skew.
    """
    copies = col("copies")
    chunk_start = col("first_copy")
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    unskewed = row_counts.filter(copies <= COPIES_PER_RUN).withColumn(
        "first_copy", lit(0)
    )
    skewed = (
        row_counts.filter(copies > COPIES_PER_RUN)
        .withColumn(
            "first_copy", explode(sequence(lit(0), copies - 1, lit(COPIES_PER_RUN)))
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, chunk_start, copies
        )
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + COPIES_PER_RUN, copies) - 1
    )
    return (
        unskewed.unionByName(skewed)
        .select(*rows.columns, explode(copy_indices).alias("copy"))
        .select(
            *rows.columns, seeded_hash(salt, seed, *rows.columns, "copy").alias("draw")
        )
    )


def with_row_number(rows: DataFrame, salt: str, seed: int = SEED) -> DataFrame:
    """Add a zero-based `row_number` in a random order determined only by the data, salt and seed.

    Rows are numbered within ranges of `draw`. The broadcast table of range offsets has at most 65,536 rows.
    """
    randomized = materialize(with_random_draw(rows, salt, seed), salt)
    bucketed = randomized.withColumn("range", shiftright("draw", 64 - _BITS_PER_STEP))
    offsets = (
        bucketed.groupBy("range")
        .count()
        .select("range", F.sum("count").over(Window.orderBy("range")).alias("end"))
    )
    rank_in_range = F.row_number().over(Window.partitionBy("range").orderBy("draw"))
    row_number = (col("end") - rank_in_range).alias("row_number")
    return bucketed.join(broadcast(offsets), "range").select(*rows.columns, row_number)


def sample_up_to(
    rows: DataFrame, size: int = PLOT_SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer.

    Rows are counted per hash bucket, and a sample of global row indices sets each bucket's quota.
    Only the selected buckets, under 1% of a large table, are then shuffled. The added
    `population_rows` column holds the input row count.
    """
    bucketed = rows.withColumn(
        "bucket", pmod(seeded_hash("bucket", seed, *rows.columns), lit(_SAMPLE_BUCKETS))
    )
    buckets, counts = _sorted_counts(bucketed, col("bucket"))
    population_size = int(counts.sum())
    sample_indices = np.random.default_rng(seed).choice(
        population_size, min(size, population_size), replace=False
    )
    quotas = Counter(
        buckets[np.searchsorted(counts.cumsum(), sample_indices, "right")].tolist()
    )

    quota_rows = (
        {"bucket": bucket, "quota": quota} for bucket, quota in quotas.items()
    )
    candidates = bucketed.join(
        broadcast(
            create_small_df(rows.sparkSession, quota_rows, "bucket bigint, quota int")
        ),
        "bucket",
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("bucket").orderBy("draw"))
    return (
        with_random_draw(candidates, "sample", seed)
        .withColumn("place", rank_in_bucket)
        # The constant bound lets each task drop rows before the shuffle, regardless of bucket size.
        .filter(
            (col("place") <= max(quotas.values(), default=0))
            & (col("place") <= col("quota"))
        )
        .select(
            *rows.columns, lit(population_size).cast("bigint").alias("population_rows")
        )
    )


def split_exact_holdout(
    rows: DataFrame, test_fraction: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a `side` column that is 'test' for exactly `test_rows` rows: `test_fraction` of the input, rounded up."""
    randomized = materialize(with_random_draw(rows, "holdout", seed), "holdout")
    test_size = math.ceil(Fraction(str(test_fraction)) * randomized.count())
    is_test = (
        col("draw") <= _find_draw_threshold(randomized, test_size)
        if test_size
        else lit(False)
    )
    return randomized.select(
        *rows.columns,
        when(is_test, TEST).otherwise(TRAIN).alias("side"),
        lit(test_size).cast("bigint").alias("test_rows"),
    )


def _find_draw_threshold(randomized: DataFrame, wanted: int) -> int:
    """Find a threshold with exactly `wanted` draws at or below it, without sorting the draws.

    Uses radix selection: each pass counts draws by their next 16 bits and narrows to the bucket where
    the cumulative count reaches `wanted`. A trillion rows take three scans of the `draw` column.
    """
    candidates = randomized
    for shift in range(64 - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        leading_bits = shiftright("draw", shift)
        prefixes, counts = _sorted_counts(candidates, leading_bits)
        boundary_index = np.searchsorted(counts.cumsum(), wanted)
        prefix = int(prefixes[boundary_index])
        wanted = wanted - counts[:boundary_index].sum()
        if counts[boundary_index] == wanted:
            return ((prefix + 1) << shift) - 1
        candidates = randomized.filter(leading_bits == prefix)
    raise RuntimeError(
        "Two rows at the edge of the holdout drew the same number; use another seed."
    )


def _sorted_counts(rows: DataFrame, hash_bits: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of `hash_bits` in ascending order, and the row count for each."""
    counts = rows.groupBy(hash_bits.alias("bits")).count().toArrow().sort_by("bits")
    return counts["bits"].to_numpy(), counts["count"].to_numpy()
