from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
import xxhash

from moundworks.llm import queries, sharding
from moundworks.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_runs_in_the_jvm,
    make_documents_df,
    rows,
    with_conflicting_columns,
)


def assign_shards_sequentially(
    doc_ids: range, ring: Ring
) -> dict[int, tuple[int, int]]:
    cells = [cell for cell, _ in ring.nodes]

    def locate_on_ring(doc_id: int) -> tuple[int, int, int]:
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), seed=42)
        key = int.from_bytes(digest, signed=True)
        node = bisect_left(cells, key % ring.cells) % len(cells)
        return node, (cells[node] - key) % ring.cells, key

    assignments, shard_sizes, hops = {}, Counter(), 0
    capacities = ring.capacities(len(doc_ids))
    while unassigned := sorted(set(doc_ids) - set(assignments), key=locate_on_ring):
        for doc_id in unassigned:
            _, shard = ring.nodes[(locate_on_ring(doc_id)[0] + hops) % len(cells)]
            if shard_sizes[shard] < capacities[shard]:
                assignments[doc_id] = (shard, shard_sizes[shard])
                shard_sizes[shard] += 1
        hops += 1
    return assignments


def collect_shard_assignments(
    spark, num_docs: int, ring: Ring, partitions: int = 3
) -> dict[int, tuple[int, int]]:
    assigned_df = assign_shards(
        spark.range(num_docs, numPartitions=partitions).toDF("doc_id"), ring
    )
    return {row.doc_id: (row.shard, row.slot) for row in assigned_df.collect()}


@pytest.mark.parametrize(
    "ring", [Ring(8), Ring(5, virtual_nodes=2, slack=0.1, cells=32), Ring(1, 1)]
)
def test_shard_assignments_match_sequential_reference(spark, ring):
    assignments = collect_shard_assignments(spark, 1003, ring)
    assert assignments == assign_shards_sequentially(range(1003), ring)
    shard_sizes = Counter(shard for shard, _ in assignments.values()).values()
    assert max(shard_sizes) <= math.ceil((1 + ring.slack) * 1003 / ring.shards)
    assert ring.slack or max(shard_sizes) - min(shard_sizes) <= 1


def test_adding_a_shard_reassigns_few_rows(spark):
    before = collect_shard_assignments(spark, 20_000, Ring(8))
    after = collect_shard_assignments(spark, 20_000, Ring(9), partitions=7)
    assert sum(before[doc_id][0] != after[doc_id][0] for doc_id in before) < 0.2 * len(
        before
    )


def test_load_bound_holds_with_skewed_key_edge_cases_and_conflicting_columns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "LEAST_ROWS_PER_LANE", 5)
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((5, f"hot {n % 30}") for n in range(40)),
        *((n, "cold") for n in range(100, 166)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents), "shard row key cell arc count"
    )
    write_shards(assign_shards(docs_df, Ring(4)), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df.select("doc_id", "text")) == Counter(documents)
    assert set(rows(written_df.select("shard", "slot"))) == {
        (shard, slot) for shard in range(4) for slot in range(30)
    }
    assert set(rows(written_df.select("row", "cell", "`odd.name`"))) == {("mine",) * 3}
    assert assign_shards(docs_df.limit(0), Ring(4)).isEmpty()


def test_query_returns_size_checksum_and_shard_for_every_document(spark, data_dir):
    shards_df = queries.document_shards(spark, data_dir)
    assert_runs_in_the_jvm(shards_df)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    texts = {row.doc_id: (row.text or "").encode() for row in documents}
    assignments = shards_df.collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
