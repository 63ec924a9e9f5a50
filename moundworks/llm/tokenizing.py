"""Token ids from a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moundworks.llm.buffers import TOKEN_LIST_TYPE, WordCache, split_words, text_chunks

# Vocabularies are broadcast. Larger files are refused.
MAX_VOCABULARY_BYTES = 64 * 2**20

_PROBE_TEXT = " It's  a\tProbe:\r\n\x0b\x0c12 3.5% of Été, UNHEARDOF!! <b> 's dogs' J\u030c \u0301 x\u00a0y "
_LATIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ɏ]+[[:punct:]]*$"

# Less than the stems get, since a word that is not remembered costs only a look at its stem.
_WORD_CACHE_BYTES = 12 * 2**20

# The library keeps about a hundred bytes for each token of a call.
_BYTES_PER_CALL = 2**14


def vocabulary_path(name: str) -> str:
    """The file of that name in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file where the job was submitted. Executors need no copy of it."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes, too large to broadcast."
        )
    return Path(path).read_bytes()


class TextEncoder:
    """A tokenizer to be broadcast. Each worker loads it once, and it never truncates, pads or adds special tokens."""

    def __init__(self, path: str):
        self._definition = read_vocabulary(path)

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets that divide them. A null text has none."""
        if self._word_cache:
            return self._word_cache.ids_of(split_words(texts))
        ids = self._encode(texts.cast(pa.large_binary()).fill_null(b""))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> WordCache | None:
        """A shortcut for tokenizers that drop white space and case and split off punctuation, as a probe shows."""
        stems = WordCache(self._encode_stems)

        def encode_words(words: pa.LargeBinaryArray) -> pa.ListArray:
            words = words.view(pa.large_string())
            simplified = pc.replace_substring_regex(
                pc.ascii_lower(words), "[[:punct:]]+", r" \0"
            )
            is_simple = pc.match_substring_regex(words, _LATIN_WORD)
            ids, offsets = stems.ids_of(
                split_words(pc.if_else(is_simple, simplified, words))
            )
            return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

        cache = WordCache(encode_words, _WORD_CACHE_BYTES)
        by_word, _ = cache.ids_of(split_words(pa.array([_PROBE_TEXT])))
        return (
            cache
            if by_word.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
            else None
        )

    def _encode_stems(self, stems: pa.LargeBinaryArray) -> pa.ListArray:
        """A stem of the letters a to z needs neither normalising nor splitting, which take most of the time."""
        listed = stems.to_pylist()
        tokenize = self._tokenizer.model.tokenize
        is_plain = np.array([stem.isalpha() and stem.islower() for stem in listed])
        plain = [
            [token.id for token in tokenize(stem.decode())]
            for stem in compress(listed, is_plain)
        ]
        plain_first = pa.concat_arrays(
            [pa.array(plain, TOKEN_LIST_TYPE), self._encode(stems.filter(~is_plain))]
        )
        return plain_first.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        encoded = [pa.array([], TOKEN_LIST_TYPE)]
        for chunk in text_chunks(texts, _BYTES_PER_CALL):
            strings = [
                text.decode(errors="replace") for text in texts[chunk].to_pylist()
            ]
            results = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(
                pa.array([result.ids for result in results], TOKEN_LIST_TYPE)
            )
        return pa.concat_arrays(encoded)
