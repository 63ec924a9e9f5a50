"""Batch segmentation of words into vocabulary pieces using a suffix array.

The words are concatenated and their suffixes sorted. All occurrences of a piece then form one range of
the suffix array, found by binary search. Each occurrence is a lattice edge between two positions. The edges are
sorted by position and relaxed from left to right. A position that no edge crosses lies on every path, so the
*spans* between such positions are relaxed in parallel. This keeps the step count low even for text without spaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from moundworks.llm.buffers import counts_to_offsets

# Characters are stored as their code point plus one, which reserves 0 as the end-of-word marker.
_WORD_END = 0
_NO_PIECE = -1
_CACHE_SLOTS = 2_097_143


class Edges(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


def words_to_symbols(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the words as a flat symbol array, each followed by an end marker, and the word boundary offsets."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
    return np.insert(code_points + 1, np.cumsum(lengths), _WORD_END), counts_to_offsets(
        lengths + 1
    )


def argsort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first `depth` symbols. Each round packs as many ranks as fit in a key."""
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = np.zeros(len(symbols), np.int64)
        for step in range(ranks_per_key):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        suffix_array = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=-1) > 0)


def _index_spans(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's preceding lattice node and its offset within its span. Spans never share a node."""
    crossings = np.cumsum(
        np.bincount(starts + 1, minlength=size) - np.bincount(ends, minlength=size)
    )
    is_span_start = crossings == 0
    positions = np.arange(size, dtype=np.int32)
    span_ids = np.cumsum(is_span_start, dtype=np.int32) - 1
    offset_in_span = positions - positions[is_span_start][span_ids]
    return positions + span_ids, offset_in_span.astype(
        np.min_scalar_type(offset_in_span.max())
    )


def _group_by_position(edges: Edges, positions: np.ndarray) -> Iterator[Edges]:
    """Yield the edges at position 0, 1, ..., preserving input order within each group."""
    sort_idx = np.argsort(positions, kind="stable")
    for start, stop in pairwise(counts_to_offsets(np.bincount(positions))):
        indices = sort_idx[start:stop]
        yield Edges(edges.starts[indices], edges.ends[indices], edges.pieces[indices])


class Segmenter:
    """Builds the lattice for `pieces` (text to id). Subclasses select the best edge at each position."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray, unknown_id: int):
        pieces_by_length = sorted(pieces, key=len)
        self._ids = np.array([pieces[piece] for piece in pieces_by_length], np.int32)
        self._spelling, self._spelling_offsets = words_to_symbols(pieces_by_length)
        self._lengths = np.ones(len(scores), np.int32)
        self._lengths[self._ids] = np.diff(self._spelling_offsets) - 1
        self._scores = scores
        self._unknown_id = unknown_id

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, str]:
        """Return the flattened piece ids of all words, the word boundary offsets, and the unknown characters."""
        symbols, offsets = words_to_symbols(words)
        starts, ends, pieces = self._edges(symbols)
        nodes, offset_in_span = _index_spans(starts, ends, len(symbols))
        lattice = Edges(nodes[starts], nodes[ends - 1] + 1, pieces)
        last_piece = np.full(nodes[-1], _NO_PIECE, np.int32)
        self._relax(_group_by_position(lattice, offset_in_span[ends - 1]), last_piece)

        on_path = np.zeros(len(last_piece), bool)
        frontier = nodes[offset_in_span == 0][1:] - 1
        while len(frontier := frontier[last_piece[frontier] != _NO_PIECE]):
            on_path[frontier] = True
            frontier = frontier - self._lengths[last_piece[frontier]]
        path = last_piece[on_path]
        last_symbol_idx = np.searchsorted(nodes, np.flatnonzero(on_path)) - 1
        unknown = symbols[last_symbol_idx[path == self._unknown_id]] - 1
        return (
            path,
            np.searchsorted(last_symbol_idx, offsets),
            unknown.astype("<i4").tobytes().decode("utf-32-le"),
        )

    def _relax(self, edge_groups: Iterator[Edges], last_piece: np.ndarray) -> None:
        """Store at each node the last piece of the best path that ends there."""
        raise NotImplementedError

    def _edges(self, symbols: np.ndarray) -> Edges:
        """Return one edge per piece occurrence, shortest first. Out-of-vocabulary characters get the unknown id."""
        suffix_array = argsort_suffixes(symbols, int(self._lengths.max())).astype(
            np.int32
        )
        low, high = self._occurrence_ranges(symbols, suffix_array)
        edge_offsets = counts_to_offsets(high - low)
        starts = suffix_array[
            np.arange(edge_offsets[-1]) + np.repeat(low - edge_offsets[:-1], high - low)
        ]
        pieces = np.repeat(self._ids, high - low)

        is_unknown = symbols != _WORD_END
        is_unknown[starts[self._lengths[pieces] == 1]] = False
        starts = np.concatenate([np.flatnonzero(is_unknown), starts], dtype=np.int32)
        pieces = np.concatenate(
            [np.full(is_unknown.sum(), self._unknown_id), pieces], dtype=np.int32
        )
        return Edges(starts, starts + self._lengths[pieces], pieces)

    def _occurrence_ranges(
        self, symbols: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the range of sorted suffixes that start with each piece, narrowing it one character at a time."""

        def bisect(
            low: np.ndarray, high: np.ndarray, targets: np.ndarray, depth: int
        ) -> np.ndarray:
            while len(pending := np.flatnonzero(low < high)):
                middle = (low[pending] + high[pending]) // 2
                is_below = symbols[suffix_array[middle] + depth] < targets[pending]
                low[pending[is_below]], high[pending[~is_below]] = (
                    middle[is_below] + 1,
                    middle[~is_below],
                )
            return low

        lengths = self._lengths[self._ids]
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(suffix_array))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > depth) & (low < high))
            targets = self._spelling[self._spelling_offsets[active] + depth]
            low[active] = bisect(low[active], high[active], targets, depth)
            high[active] = bisect(low[active], high[active], targets + 1, depth)
        return low, high


class UnigramSegmenter(Segmenter):
    """Selects the path with the highest total score (Viterbi decoding). Ties go to the longer last piece."""

    def _relax(self, edge_groups: Iterator[Edges], last_piece: np.ndarray) -> None:
        best_scores = np.zeros(len(last_piece))
        for starts, ends, pieces in edge_groups:
            path_scores = best_scores[starts] + self._scores[pieces]
            best_scores[ends] = -np.inf
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            last_piece[ends[is_best]] = pieces[is_best]


class MergeSegmenter(Segmenter):
    """Selects the path that byte-pair encoding (BPE) would produce by merging pairs in score order.

    BPE scores are ranks, so they are not additive. However, the BPE path is the only one on which every adjacent
    pair is *compatible*: encoding the pair on its own yields the same two pieces (Berglund and van der Merwe, 2023).
    An edge is therefore selected if it is compatible with the piece selected at its start node.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray, unknown_id: int):
        max_steps = max(map(len, pieces), default=1)
        # For each piece and merge step: the score of the next merge, and the current first and last parts.
        self._next_score = np.full((len(scores), max_steps), -np.inf, np.float32)
        self._first_part, self._last_part = np.full(
            (2, len(scores), max_steps), unknown_id, np.int32
        )
        piece_scores = dict(zip(pieces, scores[list(pieces.values())].tolist()))
        reachable, final_merges = {}, {_NO_PIECE: -np.inf}
        for piece, piece_id in pieces.items():
            parts = list(piece)
            for step in range(len(piece)):
                first_id = pieces.get(parts[0], unknown_id)
                last_id = pieces.get(parts[-1], unknown_id)
                self._first_part[piece_id, step], self._last_part[piece_id, step] = (
                    first_id,
                    last_id,
                )
                pair_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_score[piece_id, step], merge_idx = (
                    best_score,
                    pair_scores.index(best_score),
                )
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
                if len(parts) == 1:
                    final_merges[first_id * len(scores) + last_id] = best_score
            if len(parts) == 1:
                reachable[piece] = piece_id
        super().__init__(reachable, scores, unknown_id)
        self.unreachable = sorted(pieces.keys() - reachable.keys())
        self._merge_pairs, self._merge_scores = map(
            np.array, zip(*sorted(final_merges.items()))
        )

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of recent pairs. Each entry is `2 * pair_key + is_compatible`."""
        return np.full(_CACHE_SLOTS, _NO_PIECE, np.int64)

    def _relax(self, edge_groups: Iterator[Edges], last_piece: np.ndarray) -> None:
        for starts, ends, pieces in edge_groups:
            # Treat the start of a word as an unknown character, since nothing merges with either.
            prev_pieces = np.where(
                last_piece[starts] == _NO_PIECE, self._unknown_id, last_piece[starts]
            )
            pair_keys = prev_pieces.astype(np.int64) * len(self._scores) + pieces
            entries = self._memo[pair_keys % _CACHE_SLOTS]
            if (is_cache_miss := entries >> 1 != pair_keys).any():
                keys, inverse = np.unique(pair_keys[is_cache_miss], return_inverse=True)
                self._memo[keys % _CACHE_SLOTS] = values = 2 * keys + self._stay_apart(
                    *divmod(keys, len(self._scores))
                )
                entries[is_cache_miss] = values[inverse]
            is_compatible = entries & 1 == 1
            last_piece[ends[is_compatible]] = pieces[is_compatible]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pair compatibility by replaying both pieces' merges: no cross-boundary merge may take priority."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.intp)
        while len(pending):
            l_score = self._next_score[left, left_step]
            r_score = self._next_score[right, right_step]
            boundary_key = self._last_part[left, left_step].astype(np.int64) * len(
                self._scores
            )
            boundary_key += self._first_part[right, right_step]
            merge_idx = np.searchsorted(self._merge_pairs, boundary_key, "right") - 1
            cross_score = np.where(
                self._merge_pairs[merge_idx] == boundary_key,
                self._merge_scores[merge_idx],
                -np.inf,
            )
            # Ties go to the leftmost merge.
            merges_across = (cross_score > l_score) & (cross_score >= r_score)
            is_compatible[pending[merges_across]] = False
            is_pending = ~merges_across & (np.maximum(l_score, r_score) > -np.inf)
            state = (
                pending,
                left,
                right,
                left_step + (l_score >= r_score),
                right_step + (l_score < r_score),
            )
            pending, left, right, left_step, right_step = (
                arr[is_pending] for arr in state
            )
        return is_compatible
