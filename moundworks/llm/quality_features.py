"""Feature extraction for the quality classifier: the fractions of a text's words with given properties.

All features are between 0 and 1 and none requires a word list, so they are language-independent.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from moundworks.batches import settle_worker
from moundworks.llm.buffers import (
    SMALL_CHUNK_BYTES,
    get_text_buffers,
    prepare_workers,
    split_words,
    text_chunks,
)

# A word's shape is a bitmask of the byte classes it contains.
_LOWER, _UPPER, _NON_ASCII, _DIGIT, _FULL_STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = (
    _KINDS
) = 1 << np.arange(8)
_CHARACTER_CLASSES = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _FULL_STOP: ".",
    _EXCLAMATION: "!?",
    _PUNCTUATION: ",;:'\"()-",
}

_LENGTH_LIMITS = (1, 3, 7, 15, 31)
_WORD_BUCKETS = 24
_REPEATED_PHRASE_WORDS = (2, 3, 5)

# Added to the word count so that very short texts cannot produce extreme ratios.
_SMOOTHING_WORDS = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DOC_INDEX_BITS = 12


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.where(np.arange(256) < 128, _SYMBOL, _NON_ASCII).astype(np.uint8)
    for flag, characters in _CHARACTER_CLASSES.items():
        byte_classes[list(characters.encode())] = flag
    return byte_classes


def _build_shape_features() -> np.ndarray:
    shapes = np.arange(256)
    no_letters = shapes & (_LOWER | _UPPER | _NON_ASCII) == 0
    no_alphanumerics = no_letters & (shapes & _DIGIT == 0)
    all_uppercase = shapes & (_LOWER | _UPPER) == _UPPER
    indicators = [
        *(shapes & flag > 0 for flag in _KINDS),
        no_letters,
        no_alphanumerics,
        all_uppercase,
    ]
    return np.column_stack(indicators).astype(float)


_BYTE_CLASSES = _build_byte_classes()
_SHAPE_FEATURES = _build_shape_features()

# The first feature is 1 if the text has any words. Otherwise all features are 0.
FEATURE_COUNT = (
    3
    + _SHAPE_FEATURES.shape[1]
    + len(_LENGTH_LIMITS)
    + 1
    + _WORD_BUCKETS
    + len(_REPEATED_PHRASE_WORDS)
)


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    return np.vstack(
        [
            _chunk_features(texts[chunk])
            for chunk in text_chunks(texts, SMALL_CHUNK_BYTES, 2**_DOC_INDEX_BITS)
        ]
    )


def _chunk_features(texts: pa.Array) -> np.ndarray:
    distinct_words, codes, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    doc_indices = np.repeat(np.arange(len(texts)), word_counts)

    def count_by_class(classes: np.ndarray, n_classes: int) -> np.ndarray:
        return np.bincount(
            doc_indices * n_classes + classes[codes], minlength=len(texts) * n_classes
        ).reshape(-1, n_classes)

    word_bytes, bounds = get_text_buffers(distinct_words)
    shapes = np.bitwise_or.reduceat(_BYTE_CLASSES[word_bytes], bounds[:-1])
    hashes = (
        np.add.reduceat(word_bytes.astype(np.uint64) ** 3, bounds[:-1])
        * _HASH_MULTIPLIER
        >> 32
    )
    is_adjacent_duplicate = (codes[1:] == codes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    counts = [
        np.sqrt(word_counts),
        count_by_class(shapes, 256) @ _SHAPE_FEATURES,
        count_by_class(
            np.searchsorted(_LENGTH_LIMITS, np.diff(bounds)), len(_LENGTH_LIMITS) + 1
        ),
        count_by_class((hashes % _WORD_BUCKETS).astype(np.uint8), _WORD_BUCKETS),
        np.bincount(doc_indices[1:][is_adjacent_duplicate], minlength=len(texts)),
        *(
            _count_repeated_phrases(codes, doc_indices, ngram_size, len(texts))
            for ngram_size in _REPEATED_PHRASE_WORDS
        ),
    ]
    ratios = np.column_stack(counts) / (word_counts[:, None] + _SMOOTHING_WORDS)
    return np.column_stack([word_counts > 0, ratios]).astype(np.float32)


def _count_repeated_phrases(
    codes: np.ndarray, doc_indices: np.ndarray, ngram_size: int, n_docs: int
) -> np.ndarray:
    """Count the word n-grams in each document that already occurred earlier in that document."""
    n_ngrams = max(len(codes) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes = (
            hashes + codes[offset : offset + n_ngrams].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    keys = (
        doc_indices[:n_ngrams].astype(np.uint64) << 64 - _DOC_INDEX_BITS
        | hashes >> _DOC_INDEX_BITS
    )
    keys = np.sort(keys[doc_indices[:n_ngrams] == doc_indices[ngram_size - 1 :]])
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicate_keys >> 64 - _DOC_INDEX_BITS).astype(np.intp), minlength=n_docs
    )


def text_features(docs: DataFrame) -> Column:
    """Return an array column of features computed from the `text` column of `docs`."""

    @arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        settle_worker()
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * FEATURE_COUNT
        return pa.ListArray.from_arrays(offsets, feature_matrix(texts).ravel())

    prepare_workers(docs.sparkSession)
    return features("text")
