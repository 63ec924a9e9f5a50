from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col

from moundworks import cluster
from moundworks.llm import queries, spot_signatures
from moundworks.llm.spot_signatures import (
    SpotSignatureExtractor,
    fingerprint_documents,
    jaccard_similarity,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    assert_runs_in_the_jvm,
    make_documents_df,
    generate_prose,
    rows,
    find_connected_components,
    with_conflicting_columns,
)


def extract_spot_signatures(
    text: str | None, extractor: SpotSignatureExtractor = SpotSignatureExtractor()
) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(start: int, following: Sequence[int]) -> tuple[int, ...]:
        return (
            start,
            *following[extractor.spacing - 1 :: extractor.spacing][
                : extractor.chain_words
            ],
        )

    positions = range(len(words))
    content_positions = {
        pos for pos in positions if words[pos] not in extractor.anchors
    }
    chains = [
        build_chain(
            pos,
            [
                next_pos
                for next_pos in positions[pos + 1 : pos + 99]
                if next_pos in content_positions
            ],
        )
        for pos in positions
        if pos not in content_positions
    ]
    covered = {pos for chain in chains for pos in chain[1:]}
    if (
        not covered
        or covered != content_positions
        and len(covered) < max(8, len(content_positions) / 4)
    ):
        chains = [build_chain(pos, positions[pos + 1 :]) for pos in positions]
    return {tuple(words[pos] for pos in chain) for chain in chains} or (
        {text} if text else set()
    )


def jaccard(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0


def cluster_by_brute_force(documents: list[Document], threshold: float) -> Counter:
    signatures = [extract_spot_signatures(text) for _, text in documents]
    indices = range(len(documents))
    similar_pairs = [
        (i, j)
        for i, j in combinations(indices, 2)
        if jaccard(signatures[i], signatures[j]) >= threshold
    ]
    roots = find_connected_components(indices, similar_pairs)
    docs_with_ids = sorted(
        (doc_id, i) for i, (doc_id, _) in enumerate(documents) if doc_id is not None
    )[::-1]
    min_id_by_root = {roots[i]: doc_id for doc_id, i in docs_with_ids}
    return Counter(
        (doc_id, min_id_by_root.get(roots[i]))
        for i, (doc_id, _) in enumerate(documents)
    )


def make_overlapping_documents() -> list[Document]:
    """Build edge cases, a large near-duplicate group and many short documents, some right at the similarity threshold."""
    rng = random.Random(8)
    short_texts = [
        " ".join(f"the a{n} b{n}" for n in rng.sample(range(16), rng.randint(3, 11)))
        for _ in range(220)
    ]
    near_duplicates = [
        generate_prose("shared", 200) + f" the own ending{i}" for i in range(110)
    ]
    return [*EDGE_CASE_DOCUMENTS, *enumerate([*short_texts, *near_duplicates])]


@pytest.mark.parametrize(
    "spotter",
    [
        SpotSignatureExtractor(),
        SpotSignatureExtractor(frozenset(["the"]), chain_words=3, spacing=2),
    ],
)
def test_signature_jaccard_similarity_matches_reference(spark, spotter):
    rng = random.Random(7)
    texts = [
        " ".join(rng.choices(["the", "Of", "x", "y,", "É"], k=size % 14))
        for size in range(200)
    ]
    texts += [
        " ".join(rng.choices(["the", "Of", "x", "y,", "É"], [3, 1, 8, 8, 8], k=size))
        for size in range(200)
    ]
    texts += [
        None,
        "",
        "?!",
        "?!",
        "...",
        generate_prose(1, 300),
        generate_prose(1, 200),
    ]
    pairs_df = spark.createDataFrame(
        list(zip(texts, texts[1:])), "one string, other string"
    )
    signature_cols = [spotter.signatures(col(name)) for name in pairs_df.columns]
    for left, right, exact, pruned in pairs_df.select(
        "*",
        jaccard_similarity(*signature_cols),
        jaccard_similarity(*signature_cols, at_least=0.5),
    ).collect():
        assert exact == jaccard(
            extract_spot_signatures(left, spotter),
            extract_spot_signatures(right, spotter),
        )
        assert pruned == exact or pruned == 0 and exact < 0.5


def test_edge_case_fingerprints_match_iff_signatures_match(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_prose("twice").upper()),
        (2, "Home | Login\n" + generate_prose("twice")),
    ]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(
            make_documents_df(spark, documents), "signatures fingerprint"
        )
    )
    assert_runs_in_the_jvm(fingerprints_df)
    results = list(
        zip(
            fingerprints_df.collect(),
            (extract_spot_signatures(text) for _, text in documents),
            strict=True,
        )
    )
    assert all(len(row.signatures) == len(expected) for row, expected in results)
    assert all(
        (a.fingerprint == b.fingerprint) == (expected_a == expected_b)
        for (a, expected_a), (b, expected_b) in combinations(results, 2)
    )


@pytest.mark.parametrize("own_words, footer_words", [(4, 8), (200, 8), (200, 60)])
def test_texts_with_anchors_only_in_shared_footer_remain_distinct(
    spark, own_words, footer_words
):
    # The words and the footer are synthetic test data.
    footer = " ".join(
        f"small{pos}" if pos % 4 else "the" for pos in range(footer_words)
    )
    texts = [
        " ".join(f"{stem}{pos}" for pos in range(own_words)) + f"\n{footer}"
        for stem in ("kala", "talo")
    ]
    left, right = fingerprint_documents(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert left.fingerprint != right.fingerprint
    assert jaccard(set(left.signatures), set(right.signatures)) == footer_words / (
        footer_words + 2 * own_words
    )


def test_navigation_menu_does_not_change_prose_fingerprint(spark):
    texts = [
        generate_prose("page"),
        "Home | Login | Contact\n" + generate_prose("page"),
    ]
    without_menu, with_menu = fingerprint_documents(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert without_menu.fingerprint == with_menu.fingerprint


@pytest.mark.usefixtures("small_lanes")
def test_clusters_match_brute_force_with_salted_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", -1)
    documents = make_overlapping_documents()
    clusters_df = find_near_duplicate_clusters(
        with_conflicting_columns(
            make_documents_df(spark, documents), "root class_id size"
        )
    )
    assert rows(clusters_df.select("doc_id", "class_id")) == cluster_by_brute_force(
        documents, 0.8
    )


def test_final_pass_finds_all_edges_without_pivot_pairs(spark, monkeypatch):
    original_pivot_pairs = spot_signatures._pivot_pairs
    monkeypatch.setattr(
        spot_signatures,
        "_pivot_pairs",
        lambda *args: original_pivot_pairs(*args).limit(0),
    )
    documents = make_overlapping_documents()
    clusters_df = find_near_duplicate_clusters(
        make_documents_df(spark, documents), threshold=0.75
    )
    assert rows(clusters_df.select("doc_id", "class_id")) == cluster_by_brute_force(
        documents, 0.75
    )


def test_only_candidate_signature_sets_are_shuffled(spark, monkeypatch):
    joined_set_counts = []
    original_join = spot_signatures.salted_join

    def count_sets_and_join(left_df, right_df, *args):
        if "array<bigint>" in dict(right_df.dtypes).values():
            joined_set_counts.append(right_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(spot_signatures, "salted_join", count_sets_and_join)
    # The words are synthetic test data.
    texts = [" ".join(f"the a{i}x{pos} b{pos}" for pos in range(20)) for i in range(40)]
    documents = list(
        enumerate(
            f"{text} the shared footer"
            for text in [*texts, f"{texts[0]} the own ending"]
        )
    )
    clusters_df = find_near_duplicate_clusters(make_documents_df(spark, documents))
    assert rows(clusters_df.select("doc_id", "class_id")) == cluster_by_brute_force(
        documents, 0.8
    )
    assert set(joined_set_counts) == {2}


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    clusters_df = queries.spot_signature_classes(spark, data_dir)
    assert rows(clusters_df.select("doc_id", "class_id")) == cluster_by_brute_force(
        documents, 0.8
    )
