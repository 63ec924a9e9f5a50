from __future__ import annotations

import base64
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from moundworks.llm import queries
from moundworks.llm.piece_lattice import MergeSegmenter, argsort_suffixes
from moundworks.llm.pieces import PieceModel, decode_pieces, encode_pieces
from moundworks.llm.tokenizing import read_vocabulary, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    rows,
    with_conflicting_columns,
)

# Enum values for model types and piece types in the SentencePiece protobuf format.
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


@pytest.fixture(scope="module")
def model_path(vocabularies) -> str:
    return vocabulary_path(queries.PIECE_MODEL)


def make_random_model(
    model_type: int, seed: int, *extra_pieces: tuple[str, float, int]
) -> bytes:
    """Serialize a model with random pieces and scores and no byte fallback. Merge priorities are arbitrary and may tie."""
    rng = random.Random(seed)
    pieces = sorted(
        {
            *"abc▁",
            *("".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(200)),
        }
    )
    scores = [
        (
            -rng.randint(1, 12)
            if model_type == BYTE_PAIR
            else -rng.randint(2**10, 2**14) / 2**10
        )
        for _ in pieces
    ]

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    vocab = [
        ("<unk>", 0, UNKNOWN),
        *extra_pieces,
        *((piece, score, NORMAL) for piece, score in zip(pieces, scores)),
    ]
    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in vocab
    )
    piece_fields = (encode_field(1, entry) for entry in entries)
    return (
        b"".join(piece_fields)
        + encode_field(2, bytes([24, model_type]))
        + encode_field(3, encode_field(1, b"identity") + bytes([32, 0]))
    )


def test_argsort_suffixes_sorts_to_requested_depth():
    symbols = np.random.default_rng(1).choice([1, 2, 70_000], 3000, p=[0.9, 0.05, 0.05])
    prefixes = [
        symbols[start : start + 40].tolist() for start in argsort_suffixes(symbols, 40)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("kind", [UNIGRAM, BYTE_PAIR])
def test_random_model_segmentation_matches_sentencepiece(kind, seed):
    model_proto = make_random_model(kind, seed)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aabbc ?", k=size % 40)) for size in range(400)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    actual = PieceModel(model_proto).encode(pa.array(texts))
    # Unigram paths tie when they contain the same pieces in a different order, so ignore order.
    normalize = sorted if kind == UNIGRAM else list
    assert list(map(normalize, actual.to_pylist())) == list(
        map(normalize, reference.encode(texts))
    )


def test_rejects_user_defined_symbols():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(make_random_model(BYTE_PAIR, 0, ("<mask>", 0, USER_DEFINED)))


def test_encode_and_decode_match_sentencepiece_on_random_piece_sequences(model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    model = PieceModel(read_vocabulary(model_path))
    rng = random.Random(2)
    id_sequences = [
        rng.choices(range(259, rng.choice([400, 3000, 32_000])), k=size % 12)
        for size in range(6000)
    ]
    texts = [
        *reference.decode(id_sequences),
        *(" " * size + "=" * size for size in range(40)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    id_sequences += [[1, 264, 2, 264], [0, 264], [35, 264], [200, 264]]
    assert model.decode(pa.array(id_sequences)).to_pylist() == reference.decode(
        id_sequences
    )


def test_long_texts_without_spaces_need_few_relaxation_steps(model_path, monkeypatch):
    original_relax = MergeSegmenter._relax
    step_counts = []

    def relax_spy(segmenter, levels, last_piece):
        step_counts.append(len(levels := list(levels)))
        original_relax(segmenter, levels, last_piece)

    monkeypatch.setattr(MergeSegmenter, "_relax", relax_spy)
    rng = random.Random(3)
    cjk_text = "".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=100_000)))
    texts = [cjk_text, base64.b64encode(rng.randbytes(100_000)).decode()]
    actual = PieceModel(read_vocabulary(model_path)).encode(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_file=model_path).encode(
        texts
    )
    assert sum(step_counts) < 100


def test_edge_cases_with_conflicting_columns_round_trip(spark, model_path):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "ids round_trips"
    )
    encoded_df = encode_pieces(docs_df, model_path).cache()
    reference = SentencePieceProcessor(model_file=model_path)
    expected = Counter(
        (doc_id, text is not None and tuple(reference.encode(text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(
            (row.doc_id, row.ids is not None and tuple(row.ids))
            for row in encoded_df.collect()
        )
        == expected
    )
    assert rows(decode_pieces(encoded_df, model_path)) == Counter(EDGE_CASE_DOCUMENTS)
    assert decode_pieces(
        encode_pieces(docs_df.limit(0), model_path), model_path
    ).isEmpty()
    encoded_df.unpersist()


def test_flags_lossy_text_and_decodes_invalid_ids_to_placeholders(spark, model_path):
    assert (
        not encode_pieces(
            make_documents_df(spark, [(1, "a▁b")]), model_path, verify=True
        )
        .first()
        .round_trips
    )
    invalid_ids_df = spark.createDataFrame(
        [(1, [264, None, -1, 10**6, 258])], "doc_id long, ids array<int>"
    )
    assert (
        decode_pieces(invalid_ids_df, model_path).first().text == "a" + " ⁇ " * 3 + "�"
    )


def test_piece_ids_query_matches_sentencepiece_without_shuffle(
    spark, data_dir, model_path
):
    encoded_df = queries.piece_ids(spark, data_dir)
    reference = SentencePieceProcessor(model_file=model_path)
    assert "Exchange" not in get_executed_plan(encoded_df)
    rows_by_id = {row.doc_id: row for row in encoded_df.collect()}
    for doc_id, text in (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        assert rows_by_id[doc_id].round_trips and rows_by_id[doc_id].ids == (
            None if text is None else reference.encode(text)
        )
