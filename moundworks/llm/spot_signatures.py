"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stop words are common in prose and rare in boilerplate such as menus and banners. A signature is a stop word
(the anchor) plus a chain of the content words that follow it, and a document's fingerprint is its set of
signatures. Sets are compared by Jaccard similarity. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from moundworks.cluster import materialize
from moundworks.llm.columns import as_hex, bind, index_range
from moundworks.llm.components import connected_components
from moundworks.llm.hot_keys import Lookup, salted_join, filter_duplicate_keys

# Articles and the most common prepositions, conjunctions and forms of "to be".
ANCHOR_WORDS = {
    "en": "a an and are as at be by for from in is it of on that the this to was were with",
    "de": "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pour que qui sur un une",
    "es": "al con de del el en es la las los no para por que se un una y",
}

_WORD = r"[\p{L}\p{M}\p{N}]+"
_BUCKET_KEY = ["signature", "partition"]

# Anchored chains are used only if they cover all of a text's content words, or at least this fraction and this
# number of them. In typical prose they cover about half.
_MIN_FRACTION = 0.25
_MIN_WORDS = 8

# Once no pivot matches more sets than this, the remaining candidates are compared directly. Does not affect results.
_SMALL_GROUP_SIZE = 64


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Extracts signatures from every `spacing`-th content word after an anchor, up to `chain_words` words."""

    anchors: frozenset[str] = frozenset(" ".join(ANCHOR_WORDS.values()).split())
    chain_words: int = 2
    spacing: int = 1

    def __post_init__(self) -> None:
        if self.chain_words < 1 or self.spacing < 1:
            raise ValueError(
                "A chain needs at least one word and a spacing of at least one."
            )

    def signatures(self, text: Column) -> Column:
        """Return the full text's sorted, distinct signatures as 64-bit hashes, ignoring case and punctuation.

        If anchored chains cover too little of the text, as in very short texts, lists or unsupported
        languages, every word starts a chain, so that a shared footer alone does not make two texts equal.
        A text without words is hashed as a single signature. A null or empty text has no signatures.
        """

        def chain_indices(start: Column) -> list[Column]:
            return [
                start + (step * self.spacing - 1)
                for step in range(1, self.chain_words + 1)
            ]

        def hash_chain(anchor: Column, words: Column, start: Column) -> Column:
            return xxhash64(anchor, *(get(words, pos) for pos in chain_indices(start)))

        def extract_signatures(words: Column) -> Column:
            positions = index_range(size(words))

            def build_chains(anchor_positions: Column) -> Column:
                def hash_anchored(content: Column) -> Column:
                    # Anchor n is preceded by n anchors, so pos - n is the index of the next content word.
                    return transform(
                        anchor_positions,
                        lambda pos, n: hash_chain(words[pos], content, pos - n),
                    )

                anchored = bind(
                    transform(
                        array_except(positions, anchor_positions),
                        lambda pos: words[pos],
                    ),
                    hash_anchored,
                )
                unanchored = transform(
                    words, lambda word, pos: hash_chain(word, words, pos + 1)
                )
                num_content = size(words) - size(anchor_positions)
                covered = flatten(
                    transform(
                        anchor_positions, lambda pos, n: array(*chain_indices(pos - n))
                    )
                )
                num_covered = size(
                    array_distinct(F.filter(covered, lambda pos: pos < num_content))
                )
                min_covered = least(
                    num_content, greatest(num_content * _MIN_FRACTION, lit(_MIN_WORDS))
                )
                return when(
                    (num_content > 0) & (num_covered >= min_covered), anchored
                ).otherwise(unanchored)

            anchor_positions = F.filter(
                positions, lambda pos: words[pos].isin(*sorted(self.anchors))
            )
            return when(
                size(words) > 0, bind(anchor_positions, build_chains)
            ).otherwise(array(xxhash64(text)))

        hashes = bind(
            regexp_extract_all(lower(text), lit(_WORD), 0), extract_signatures
        )
        return when(text != "", sort_array(array_distinct(hashes))).otherwise(
            array().cast("array<long>")
        )


def hash_signatures(signatures: Column) -> Column:
    """Hash a signature set to a 32-character hex digest."""
    return concat(as_hex(xxhash64(signatures)), as_hex(xxhash64(lit(1), signatures)))


def jaccard_similarity(one: Column, other: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Returns 0 without comparing the sets if their sizes alone put the similarity below `at_least`.
    """
    min_size = least(size(one), size(other))
    max_size = greatest(size(one), size(other))
    jaccard = bind(
        size(array_intersect(one, other)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        when(max_size == 0, 1.0)
        .when(min_size / max_size >= at_least, jaccard)
        .otherwise(0.0)
    )


def fingerprint_documents(
    docs: DataFrame, extractor: SpotSignatureExtractor = SpotSignatureExtractor()
) -> DataFrame:
    """Return `doc_id`, `signatures` and their digest (`fingerprint`) for each row of `docs`.

    Equal texts have equal fingerprints, and null text is treated as empty. Rows are processed independently, so
    null ids and duplicate rows pass through and empty input gives empty output. Other columns are ignored.
    """
    doc_signatures = docs.select(
        "doc_id", extractor.signatures(col("text")).alias("signatures")
    )
    return doc_signatures.withColumn("fingerprint", hash_signatures(col("signatures")))


def find_near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    extractor: SpotSignatureExtractor = SpotSignatureExtractor(),
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `class_id` (the connected component's smallest id) for each row of `docs`.

    Documents match when their `jaccard_similarity` is at least `threshold`, with no false negatives. Exact
    duplicates are matched as one set. Candidates in each bucket are first compared with a pivot, which merges
    a group of near duplicates in linear time. Only sets still in different clusters are then compared pairwise.
    Edge cases are handled as in `fingerprint_documents`; a null id never supplies the `class_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    fingerprints = materialize(
        fingerprint_documents(docs, extractor), "spot-signatures"
    )
    distinct_sets = fingerprints.select("fingerprint", "signatures").dropDuplicates(
        ["fingerprint"]
    )
    # A numeric id is a quarter of a fingerprint's size. Ids are materialized immediately and do not affect results.
    sets = materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "spot-sets"
    )
    postings = materialize(
        _build_postings(sets, Fraction(threshold).limit_denominator(10**6)),
        "spot-postings",
    )
    # Most sets have too many unique signatures to match any other set and are pruned here.
    matchable = materialize(
        sets.join(postings.select("node").distinct(), "node", "left_semi"),
        "spot-matchable",
    )
    signatures = matchable.select("node", "signatures")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = materialize(
            pairs.toDF("one", "other").distinct(), "spot-candidates"
        )
        joined = salted_join(candidates, signatures.toDF("other", "b"), ["other"]).join(
            signatures.toDF("one", "a"), "one"
        )
        matches = joined.filter(
            jaccard_similarity(col("a"), col("b"), threshold) >= threshold
        )
        return materialize(matches.select("one", "other"), "spot-links")

    roots = sets.select("node", col("node").alias("root")).limit(0)
    for seed in count():
        labeled_postings = _with_roots(postings, roots)
        edges = verify_pairs(_pivot_pairs(labeled_postings, seed))
        if (
            edges.groupBy("other")
            .count()
            .filter(col("count") > _SMALL_GROUP_SIZE)
            .isEmpty()
        ):
            break
        roots = connected_components(roots.union(edges))
    roots = connected_components(
        roots.union(verify_pairs(_find_cross_cluster_pairs(labeled_postings)))
    )

    set_roots = _with_roots(sets.select("fingerprint", "node"), roots).select(
        "fingerprint", "root"
    )
    members = Lookup(set_roots, ["fingerprint"], "spot-set-roots").join(
        fingerprints.select("doc_id", "fingerprint")
    )
    members = materialize(members, "spot-members")
    clusters = Lookup(
        members.groupBy("root").agg(F.min("doc_id").alias("class_id")),
        ["root"],
        "spot-classes",
    )
    return clusters.join(members).select("doc_id", "fingerprint", "class_id")


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the (signature, length partition) buckets that may contain its matches.

    Uses prefix filtering: with signatures ordered from rare to common, similar sets share one in their prefixes.
    `reach` is the maximum size of a set that can match through a given signature. Partition bounds grow by the
    maximum size ratio of similar sets, so each set probes only its own partition and the next.
    """
    exploded = sets.select(
        "node",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    max_overlap = row_number().over(frequency_window).cast("long")
    max_total_size = floor(
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    )
    ranked = filter_duplicate_keys(exploded, ["signature"]).withColumn(
        "reach", max_total_size - col("size")
    )
    prefixes = ranked.filter(
        col("reach") * threshold.denominator
        >= col("size").cast("long") * threshold.numerator
    )

    # Widen partitions slightly so that rounding cannot put similar sets two partitions apart.
    base_partition = floor(log("size") / (math.log(1 / threshold) + 1e-6))
    partition = explode(array(base_partition, base_partition + 1)).alias("partition")
    return prefixes.select("node", "size", "reach", "signature", partition)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = Lookup(roots, ["node"], "spot-roots").join(rows, "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _pivot_pairs(classed: DataFrame, seed: int) -> DataFrame:
    """Pair each set with a random pivot per bucket, if their sizes are compatible and their clusters differ."""
    pivot_key = struct(
        xxhash64("node", lit(seed)).alias("lot"), "node", "root", "size", "reach"
    )
    joined = salted_join(
        classed,
        classed.groupBy(*_BUCKET_KEY).agg(F.min(pivot_key).alias("pivot")),
        _BUCKET_KEY,
    )
    size_filter = (col("pivot.size") <= col("reach")) & (
        col("size") <= col("pivot.reach")
    )
    return joined.filter(size_filter & (col("root") != col("pivot.root"))).select(
        "node", "pivot.node"
    )


def _find_cross_cluster_pairs(classed: DataFrame) -> DataFrame:
    """Return all remaining candidates, joining a set to another cluster's smaller sets only if any could match."""
    targets = classed.filter(col("reach") >= col("size"))
    targets = targets.withColumnsRenamed(
        {name: f"host_{name}" for name in ("node", "root", "size", "reach")}
    )
    cluster_bounds = targets.groupBy(*_BUCKET_KEY, "host_root").agg(
        F.min("host_size").alias("host_size"), F.max("host_reach").alias("host_reach")
    )
    size_filter = (col("host_size") <= least("size", "reach")) & (
        col("size") <= col("host_reach")
    )
    probes = salted_join(classed, cluster_bounds, _BUCKET_KEY).filter(
        size_filter & (col("root") != col("host_root"))
    )
    joined = probes.drop("host_size", "host_reach").join(
        targets, [*_BUCKET_KEY, "host_root"]
    )
    return joined.filter(size_filter).select("node", "host_node")
