"""Packing of documents into training sequences using online sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled bins (context windows) at each fill level. Each document is assigned
to the level that minimizes the sum of the squared counts. This keeps gaps of all sizes available, so later
documents tend to find an exact fit. Each task packs its own documents as it reads them: tokens are
never shuffled, and a task's only state is its open bins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from moundworks.batches import settle_worker
from moundworks.llm.buffers import (
    from_bytes,
    counts_to_offsets,
    prepare_workers,
    text_chunks,
)
from moundworks.llm.tokenizing import TextEncoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_TOKEN_DTYPE = np.dtype("<u4")
_WINDOWS_PER_TASK = 2**32


class SumOfSquaresPacker:
    """Online packer for bins of size `capacity`. Bin ids start at `first_bin_id`."""

    def __init__(self, capacity: int, first_bin_id: int = 0):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1)
        self._open: dict[int, list[int]] = defaultdict(list)
        self._numbers = count(first_bin_id)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset in it. Ties go to the fullest bin."""
        counts = self._counts
        max_level = self._capacity - size
        decrement_cost = np.where(
            counts[: max_level + 1] > 0, 1 - 2 * counts[: max_level + 1], np.inf
        )
        increment_cost = 2 * counts[size:] + 1
        # Empty and full bins are excluded from the sum.
        decrement_cost[0] = increment_cost[-1] = 0
        level = max_level - int(np.argmin((decrement_cost + increment_cost)[::-1]))

        if level:
            bin_id = self._open[level].pop()
            counts[level] -= 1
        else:
            bin_id = next(self._numbers)
        if level < max_level:
            self._open[level + size].append(bin_id)
            counts[level + size] += 1
        return bin_id, level


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Tokenize the documents, append `eos_id` to each, and pack them into sequences. Return one row per piece.

    Only documents longer than a sequence are split, into full sequences and a remainder. A piece covers
    `length` of its document's `doc_tokens` tokens, beginning at `start`. It is placed at `offset` in `sequence_id`,
    and `ids` holds its tokens as little-endian unsigned 32-bit integers. Sequence ids are unique, not consecutive.

    A null or empty text yields only `eos_id`. Every row is packed, including duplicates and rows with a
    null id. Each partition is sorted by id and text, so packing is deterministic across task retries.
    Empty input gives empty output, and other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence needs room for a token.")
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        packer = None
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                packer = packer or SumOfSquaresPacker(
                    sequence_tokens, batch["task"][0].as_py() * _WINDOWS_PER_TASK
                )
                token_ids, offsets = encoder.value.ids_of(batch["text"][chunk])
                ids_with_eos = np.insert(
                    token_ids.astype(_TOKEN_DTYPE), offsets[1:], eos_id
                )
                yield _pack_batch(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    packer,
                    sequence_tokens,
                )

    sorted_docs = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def _pack_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    packer: SumOfSquaresPacker,
    capacity: int,
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - counts_to_offsets(piece_counts)[doc_indices]
    ) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    sequence_ids, offsets = zip(*map(packer.place, lengths.tolist()))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": from_bytes(
                token_ids, counts_to_offsets(lengths) * _TOKEN_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its pieces' `doc_ids` and `lengths` in order, and padded `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padding = lit(np.array(pad_id, _TOKEN_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(
                concatenated_ids, sequence_tokens * _TOKEN_DTYPE.itemsize, padding
            ).alias("ids"),
        )
    )
