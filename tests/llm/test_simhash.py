from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from moundworks.llm import queries
from moundworks.llm.components import connected_components
from moundworks.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    make_documents_df,
    generate_prose,
    rows,
    find_connected_components,
    with_conflicting_columns,
)

LONG_TEXT = generate_prose("original", 3000)
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, LONG_TEXT + f" ending{doc_id}") for doc_id in range(20, 26)),
    *(
        (
            doc_id,
            (
                generate_prose("copied").upper()
                if doc_id % 2
                else generate_prose("copied")
            ),
        )
        for doc_id in range(30, 50)
    ),
    *enumerate(["a", "a b", "a b c", "a b c d", "A\tB\nc  D"], 60),
]


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_brute_force(
    documents: list[Document],
) -> list[tuple[int | None, int, int | None]]:
    fingerprints = [simhash(text) for _, text in documents]
    similar_pairs = [
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if (left ^ right).bit_count() <= 2
    ]
    roots = find_connected_components(fingerprints, similar_pairs)
    docs_with_ids = sorted(
        (
            (doc_id, fp)
            for (doc_id, _), fp in zip(documents, fingerprints)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_root = {roots[fp]: doc_id for doc_id, fp in docs_with_ids}
    return [
        (doc_id, fp, min_id_by_root.get(roots[fp]))
        for (doc_id, _), fp in zip(documents, fingerprints)
    ]


def test_groups_match_brute_force_with_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, DOCUMENTS),
        "fingerprint words start hash document id rows root",
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs_df).collect()
    ]
    assert Counter(actual) == Counter(group_by_brute_force(DOCUMENTS))
    assert {
        component for doc_id, _, component in actual if doc_id in range(20, 50)
    } == {20, 30}


@pytest.mark.usefixtures("small_lanes", "shuffled_joins")
def test_salting_does_not_split_duplicate_groups(spark):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, DOCUMENTS))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    assert Counter(actual) == Counter(group_by_brute_force(DOCUMENTS))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    bit_values = [-(2**63), *(2**bit for bit in range(0, 63, 4))]
    fingerprints = {sum(rng.sample(bit_values, rng.randint(4, 7))) for _ in range(250)}
    similar_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    }
    edges = find_near_duplicate_edges(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long"),
        distance,
    ).collect()
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    edges = [
        *chain_edges,
        *star_edges,
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(170)),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows(
        connected_components(spark.createDataFrame(edges, "one long, other long"))
    )
    assert actual == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, DOCUMENTS), "row document leads"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        -7,
        20,
        30,
        60,
        61,
        62,
        63,
        9001,
        9004,
        9005,
        9006,
        9007,
        9007,
        9008,
        2**62,
        None,
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_empty_output(spark):
    assert (
        find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
        and drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    )


def test_query_matches_brute_force(spark, data_dir):
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in group_by_brute_force(documents)
    )
    assert rows(queries.simhash_groups(spark, data_dir)) == expected
