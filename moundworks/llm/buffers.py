"""Flat text buffers for vectorized processing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from moundworks.cluster import ship_package

CHUNK_BYTES = 4 * 2**20
CHUNK_ROWS = 2**16

# For steps that use tens of bytes of memory per byte of text.
SMALL_CHUNK_BYTES = 2**20

TOKEN_LIST_TYPE = pa.list_(pa.int32())

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package and cap Arrow batches at just under `CHUNK_BYTES`, unless the user has set a limit.

    Spark's default is sixteen times larger, and the JVM and the worker each hold several copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES * 15 // 16)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from `data` and byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_slices(
    offsets: np.ndarray, max_size: int, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield row slices of at most `max_size` elements and `max_rows` rows. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Return slices of whole texts that bound memory usage regardless of Spark's batch size."""
    return chunk_slices(get_text_buffers(texts)[1], max_bytes, max_rows)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


class DictionaryEncodedWords(NamedTuple):
    """Flattened words of a batch of texts. `codes` index into `distinct`, and `offsets` mark text boundaries."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> DictionaryEncodedWords:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.large_binary()),
            encoded.indices.to_numpy(),
            offsets,
        )


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(split.values).to_numpy() > 0
    return DictionaryEncodedWords.of(
        split.values.filter(is_word),
        counts_to_offsets(is_word)[split.offsets.to_numpy()],
    )


class WordCache:
    """Encodes texts word by word, caching the results in up to `max_bytes` of memory.

    Most words in a corpus appear early and often, so cache misses are rare. Misses go to `encode`, which
    maps an array of words to their lists of token ids.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 32 * 2**20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_LIST_TYPE)

    def ids_of(self, words: DictionaryEncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        codes = pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(codes >= 0)
        new_codes = np.setdiff1d(
            np.arange(len(words.distinct)), codes[hit_indices], assume_unique=True
        )
        new_words = words.distinct.take(new_codes)
        new_ids = [self._encode(new_words[chunk]) for chunk in text_chunks(new_words)]

        code_to_index = np.argsort(np.concatenate([codes[hit_indices], new_codes]))
        ids = pa.concat_arrays([self._ids.take(hit_indices), *new_ids]).take(
            code_to_index[words.codes]
        )
        if (
            sum(array.nbytes for array in (self._words, self._ids, new_words, *new_ids))
            <= self._max_bytes
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )
