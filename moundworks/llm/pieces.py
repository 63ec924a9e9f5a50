"""SentencePiece encoding and decoding for unigram and BPE models.

The `sentencepiece` library loads the model and normalises text. `piece_lattice` segments each
distinct word once per worker and produces the same token ids as the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from moundworks.batches import settle_worker
from moundworks.llm.buffers import (
    WordCache,
    DictionaryEncodedWords,
    get_text_buffers,
    chunk_slices,
    from_bytes,
    counts_to_offsets,
    prepare_workers,
    text_chunks,
)
from moundworks.llm.piece_lattice import MergeSegmenter, Segmenter, UnigramSegmenter
from moundworks.llm.tokenizing import read_vocabulary

# SentencePiece's whitespace marker, and the penalty subtracted from the minimum score for unknown characters.
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_IDS_PER_CHUNK = 2**21


class PieceModel:
    """A broadcastable SentencePiece model. User-defined symbols are not supported."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._unknown_id = processor.unk_id()
        piece_ids = range(processor.get_piece_size())
        vocab = [processor.id_to_piece(piece_id) for piece_id in piece_ids]
        byte_values = {
            piece_id: int(vocab[piece_id][1:-1], 16)
            for piece_id in piece_ids
            if processor.is_byte(piece_id)
        }
        self._byte_ids = np.array(sorted(byte_values, key=byte_values.get), np.int32)
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in piece_ids]
        )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            vocab[i]: i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self._segmenter = self._build_segmenter(
            pieces, np.array([processor.get_score(i) for i in piece_ids])
        )
        self._stays_within_words = not any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces
        )

        # Decode table: each id's mid-text form, then its start-of-text form, which omits the dummy prefix space.
        mid_text_forms = [piece.replace(SPACE, " ") for piece in vocab]
        mid_text_forms[self._unknown_id] = processor.decode([self._unknown_id])
        decode_table = [
            text.encode()
            for text in (*mid_text_forms, *(processor.decode([i]) for i in piece_ids))
        ]
        for piece_id, value in byte_values.items():
            decode_table[piece_id] = decode_table[len(vocab) + piece_id] = bytes(
                [value]
            )
        self._spellings = pa.array(decode_table, pa.large_binary())

    def _build_segmenter(self, pieces: dict[str, int], scores: np.ndarray) -> Segmenter:
        try:
            # The library does not expose the model type, but only unigram models support n-best encoding.
            self._processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            bpe_segmenter = MergeSegmenter(pieces, scores, self._unknown_id)
            if any(
                pieces[piece] in self._processor.encode(piece)
                for piece in bpe_segmenter.unreachable
            ):
                raise ValueError(
                    "Models with user-defined symbols are not supported."
                ) from None
            return bpe_segmenter
        scores[self._unknown_id] = (
            scores[list(pieces.values())].min() - _UNKNOWN_PENALTY
        )
        return UnigramSegmenter(pieces, scores, self._unknown_id)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data, offsets = get_text_buffers(
            pa.array(
                [self._processor.normalize(text) for text in raw], pa.large_binary()
            )
        )
        bounds = np.unique(
            np.concatenate([offsets, self._word_starts(data)]), return_counts=True
        )[0]
        ids, id_offsets = self._cache.ids_of(
            DictionaryEncodedWords.of(
                from_bytes(data, bounds), np.searchsorted(bounds, offsets)
            )
        )
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each run of spaces, or no offsets if a piece can span a word boundary."""
        first, second, third = marker = SPACE.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return spaces[
            (np.diff(spaces, prepend=0) != len(marker)) & self._stays_within_words
        ]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Unknown characters use byte fallback if available; otherwise each run maps to one id."""
        ids, offsets, unknown_chars = self._segmenter.segment(
            words.cast(pa.large_string()).to_pylist()
        )
        repeats = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            repeats[ids == self._unknown_id] = [
                len(character.encode()) for character in unknown_chars
            ]
            ids = np.repeat(ids, repeats)
            ids[ids == self._unknown_id] = self._byte_ids[
                np.frombuffer(unknown_chars.encode(), np.uint8)
            ]
        else:
            repeats[1:] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
            repeats[offsets[:-1]] = 1
            ids = np.repeat(ids, repeats)
        return pa.ListArray.from_arrays(
            counts_to_offsets(repeats)[offsets].astype(np.int32), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._is_control)), ids, self._unknown_id
        )
        has_text = ~self._is_control[ids]
        ids = ids[has_text]
        offsets = counts_to_offsets(has_text)[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._is_control)
        data, bounds = get_text_buffers(self._spellings.take(ids))
        texts = [
            text.decode(errors="replace")
            for text in from_bytes(data, bounds[offsets]).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Encode the full text of each row, returning `doc_id` and token `ids` without BOS or EOS tokens.

    With `verify`, `round_trips` indicates whether the ids decode to the original text. It is false when the
    model's normalisation changes the text, e.g. U+2581 decodes to a space. Null text yields null ids and
    counts as round-tripping; empty text yields no ids. Rows are encoded independently without a shuffle, so
    null document ids and duplicate rows are preserved and empty input yields empty output. Other columns are ignored.
    """
    model_bc = _broadcast_model(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                texts = batch["text"][chunk]
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "ids": model_bc.value.encode(texts),
                }
                if verify:
                    columns["round_trips"] = pc.equal(
                        model_bc.value.decode(columns["ids"]), texts
                    ).fill_null(True)
                yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", round_trips boolean" if verify else "")
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the token `ids` of each row, returning `doc_id` and `text`.

    A null `ids` array yields null text. Control tokens are skipped. Null or out-of-vocabulary ids
    decode as the unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bc = _broadcast_model(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            doc_ids, ids = batch.columns
            for chunk in chunk_slices(ids.offsets.to_numpy(), _IDS_PER_CHUNK):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "text": model_bc.value.decode(ids[chunk]),
                    }
                )

    return encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, text string"
    )


_load_cached_model = lru_cache(maxsize=2)(PieceModel)


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast[PieceModel]:
    prepare_workers(spark)
    return spark.sparkContext.broadcast(_load_cached_model(read_vocabulary(model_path)))
