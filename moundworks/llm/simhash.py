"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle Hamming search.

Two fingerprints differ in at most 2r bits if and only if some value is within r bits of both. Each distinct
fingerprint is therefore exploded into its Hamming ball of half the radius, and shuffling on those variants
co-locates all matching pairs. Exact duplicates share a fingerprint, so the ball size bounds the rows per variant.
"""

from __future__ import annotations

import string
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from moundworks.cluster import broadcast_if_small, materialize
from moundworks.llm.columns import (
    document_key,
    index_range,
    text_or_empty,
    extract_words,
)
from moundworks.llm.components import connected_components
from moundworks.llm.hot_keys import Lookup

# A radius of half this distance yields 2,081 variants per fingerprint; one more bit would yield 43,745.
MAX_DISTANCE = 4

_BITS = 64
_LANE_BITS = _BITS // 2


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `document` key, `fingerprint` and row count (`rows`) for each distinct id and text.

    Shingles are `shingle_words` consecutive words, ASCII-lowercased and joined by spaces, including repeats.
    A fingerprint bit is set if it is set in the XXH64 hash of more than half the shingles. A text with fewer
    words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words, start = col("words"), col("start")
    num_shingles = greatest(
        F.size(words) - (shingle_words - 1), least(F.size(words), lit(1))
    )
    shingle = concat_ws(
        " ", *(get(words, start + offset) for offset in range(shingle_words))
    )
    hashes = (
        docs.select(
            "doc_id",
            document_key().alias("document"),
            extract_words(lowercase_text).alias("words"),
        )
        .select(
            "doc_id",
            "document.*",
            "words",
            explode_outer(index_range(num_shingles)).alias("start"),
        )
        .withColumn("hash", when(start.isNotNull(), xxhash64(shingle)).otherwise(0))
    )
    # Pack two bit counters into each sum, one per 32-bit lane of the long.
    lane_mask = 1 << _LANE_BITS | 1
    votes = [
        F.sum(shiftright("hash", bit).bitwiseAND(lane_mask)).alias(f"votes_{bit}")
        for bit in range(_LANE_BITS)
    ]
    bit_counts = hashes.groupBy("doc_id", "id", "version").agg(
        count(start).alias("shingles"),
        count_if(coalesce(start, lit(0)) == 0).alias("rows"),
        *votes,
    )
    fingerprint = reduce(Column.bitwiseOR, map(_majority_bit, range(_BITS)))
    document = struct("id", "version").alias("document")
    return bit_counts.select(
        "doc_id", document, fingerprint.alias("fingerprint"), "rows"
    )


def _majority_bit(bit: int) -> Column:
    lane, offset = divmod(bit, _LANE_BITS)
    votes = shiftright(f"votes_{offset}", lane * _LANE_BITS).bitwiseAND(
        2**_LANE_BITS - 1
    )
    return shiftleft((2 * votes > col("shingles")).cast("long"), bit)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return enough (`fingerprint`, `partner`) edges within `max_distance` bits to preserve connectivity.

    `fingerprints` must be unique on `fingerprint`. Fingerprints that share a variant are paired only with the
    one nearest to it. This is sufficient: if the variant is midway between two of them, the nearest matches both.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    variants = fingerprints.select(
        "fingerprint",
        explode(_hamming_ball_masks((max_distance + 1) // 2)).alias("flips"),
    )
    variants = variants.select(
        col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips"
    )
    nearest_first = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    nearest = first("flips").over(
        nearest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pairs = variants.select(
        col("variant").bitwiseXOR(col("flips")).alias("fingerprint"),
        col("variant").bitwiseXOR(nearest).alias("partner"),
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("partner")))
    return pairs.filter(distance.between(1, max_distance)).distinct()


def _hamming_ball_masks(radius: int) -> Column:
    """Return all bit masks with at most `radius` bits set, as signed longs."""
    weights = [*(2**bit for bit in range(_BITS - 1)), -(2 ** (_BITS - 1))]
    masks = [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(weights, size)
    ]
    return lit(masks).cast("array<long>")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Documents match when their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component. Texts are never truncated. Null texts and texts without words
    have fingerprint 0 and match as usual. Duplicate rows are preserved. Rows with a null id also match, but
    never supply the component id. Empty input gives empty output, and other columns are ignored.
    """
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance)
    exploded = clustered.withColumn("copy", explode(sequence(lit(1), "rows")))
    return exploded.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance)
    is_leader = col("document") == col("leader")
    duplicates = clustered.filter(~is_leader | (col("rows") > 1)).select(
        "document", is_leader.alias("leads")
    )
    duplicates = broadcast_if_small(duplicates, "copies")
    keyed = docs.select(struct("*").alias("row"), document_key().alias("document"))
    deduped = keyed.join(duplicates, "document", "left_anti")
    repeated_leaders = duplicates.filter("leads")
    if not repeated_leaders.isEmpty():
        deduped = deduped.unionByName(
            keyed.join(repeated_leaders, "document", "left_semi").dropDuplicates(
                ["document"]
            )
        )
    return deduped.select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute fingerprints and add each group's smallest id (`component_id`) and document key (`leader`)."""
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    # Set the partition count explicitly: AQE would size partitions without accounting for the Hamming ball explode.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_fingerprints = (
        fingerprints.select("fingerprint").distinct().repartition(num_partitions)
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    )
    labeled = Lookup(
        roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "roots"
    ).join(fingerprints, "left")
    labeled = labeled.withColumn("root", coalesce("root", "fingerprint"))
    groups = labeled.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.min("document").alias("leader"),
        count("*").alias("members"),
    )
    duplicate_groups = Lookup(groups.filter(col("members") > 1), ["root"], "groups")
    return duplicate_groups.join(labeled, "left").withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "leader": coalesce("leader", "document"),
        }
    )
