"""Vectorized BPE tokenization of word batches, using longest-match search with backtracking.

BPE produces the unique sequence of pieces in which every adjacent pair is *compatible*: encoding
their concatenated text yields the same two pieces. The search therefore never runs merges over a
whole text. At each position it takes the longest piece compatible with the previous one. If there
is none, it backtracks and marks the position so it is never retried. This runs in linear time.

The search works on *symbols*: the pieces, their characters and all single bytes. Symbol 0 is empty.
"""

import math
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pandas as pd

_NO_MERGE_SCORE = -math.inf
# A prime, so that pairs are distributed evenly across the cache slots.
_MAX_CACHED_PAIRS = (1 << 19) - 1
# Vectorized steps have a fixed overhead, so the last few (possibly long) words run one at a time.
_SMALL_BATCH_WORDS = 512


def _merge_steps(text: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Apply BPE merges to a text, highest score first, breaking ties by leftmost position.

    Return (next merge score, first symbol, last symbol) for each state.
    """
    get_score = scores.get
    symbols = list(text) or [""]
    steps = []
    pair_scores = [
        get_score(first + second, _NO_MERGE_SCORE)
        for first, second in pairwise(symbols)
    ]
    while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE_SCORE:
        steps.append((best_score, symbols[0], symbols[-1]))
        pos = pair_scores.index(best_score)
        symbols[pos] += symbols.pop(pos + 1)
        del pair_scores[pos]
        if pos:
            pair_scores[pos - 1] = get_score(
                symbols[pos - 1] + symbols[pos], _NO_MERGE_SCORE
            )
        if pos < len(pair_scores):
            pair_scores[pos] = get_score(
                symbols[pos] + symbols[pos + 1], _NO_MERGE_SCORE
            )
    return [*steps, (_NO_MERGE_SCORE, symbols[0], symbols[-1])]


class PieceSearch:
    """An array-backed vocabulary index. ``spellings`` holds the bytes of each symbol."""

    def __init__(self, scores: dict[str, float]) -> None:
        all_bytes = bytes(range(256)).decode("ascii", "surrogateescape")
        texts = list(dict.fromkeys(["", *all_bytes, *scores, *"".join(scores)]))
        symbol_ids = {text: symbol for symbol, text in enumerate(texts)}
        self._scores, self._texts = scores, texts
        self.spellings = [text.encode("utf-8", "surrogateescape") for text in texts]
        self._lengths = np.array(list(map(len, self.spellings)), np.int32)

        self._shorter = np.zeros(len(texts), np.int32)
        merge_scores = {}
        for symbol, text in enumerate(texts):
            for split_pos in range(1, len(text)):
                if prefix_id := symbol_ids.get(text[:split_pos]):
                    self._shorter[symbol] = prefix_id
                    if suffix_id := symbol_ids.get(text[split_pos:]):
                        merge_scores[prefix_id * len(texts) + suffix_id] = scores[text]
        self._joins = pd.Index(list(merge_scores), np.int64)
        self._join_gains = np.array([*merge_scores.values(), _NO_MERGE_SCORE])

        merge_histories = [_merge_steps(text, scores) for text in texts]
        step_scores, *boundary_texts = zip(
            *chain.from_iterable(merge_histories), strict=True
        )
        self._first_step = np.cumsum([0, *map(len, merge_histories)])
        self._gains = np.array(step_scores)
        self._firsts, self._lasts = (
            np.array([symbol_ids[t] for t in side], np.int32) for side in boundary_texts
        )

        # Build a trie whose first nodes are the symbols. Edge n, a (parent, byte) key, leads to node n.
        prefixes = (
            encoded[:length]
            for encoded in self.spellings
            for length in range(2, len(encoded))
        )
        nodes = {
            path: n
            for n, path in enumerate(dict.fromkeys([*self.spellings, *prefixes]))
        }
        self._edges = pd.Index(
            [nodes[path[:-1]] << 8 | path[-1] if path else -1 for path in nodes]
        )
        self._apart = np.ones(1 << 16, bool)
        self._apart[[int.from_bytes(path[-2:]) for path in nodes if len(path) > 1]] = (
            False
        )

    def gaps(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any symbol."""
        return self._apart[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _longest(self, data: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Return the longest symbol starting at each byte that does not cross a word boundary."""
        longest = data.astype(np.int32) + 1
        positions = np.flatnonzero(~is_end)
        node = longest[positions].astype(np.int64)
        depth = 1
        while len(positions):
            node = self._edges.get_indexer(node << 8 | data[depth:][positions])
            active = np.flatnonzero((node > 0) & ~is_end[depth:][positions])
            positions = positions[active]
            node = node[active]
            depth = depth + 1
            matches = np.flatnonzero(node < len(self._texts))
            longest[positions[matches]] = node[matches]
        return longest

    def _merge_back(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both sides and check that no cross-boundary merge takes priority."""
        is_compatible = np.zeros(len(left), bool)
        rows = np.arange(len(left))
        i = self._first_step[left]
        j = self._first_step[right]
        while len(rows):
            boundary_key = self._lasts[i] * np.int64(len(self._texts)) + self._firsts[j]
            boundary_score = self._join_gains[self._joins.get_indexer(boundary_key)]
            left_score = self._gains[i]
            right_score = self._gains[j]
            is_separate = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            is_finished = np.maximum(left_score, right_score) == _NO_MERGE_SCORE
            is_compatible[rows] = (
                is_separate & is_finished & (self._lasts[j] == right[rows])
            )
            active = np.flatnonzero(is_separate & ~is_finished)
            advance_left = left_score >= right_score
            rows = rows[active]
            i = (i + advance_left)[active]
            j = (j + ~advance_left)[active]
        return is_compatible

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Direct-mapped cache: each slot holds its latest pair key, with the result in the low bit."""
        return np.full(_MAX_CACHED_PAIRS, -1, np.int64)

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * np.int64(len(self._texts)) + right
        slots = pair_keys % _MAX_CACHED_PAIRS
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = pair_keys[misses] << 1 | self._merge_back(
            left[misses], right[misses]
        )
        self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _pair_fits(self, left: int, right: int) -> bool:
        """Scalar version of ``_compatible``; for one pair, re-merging is faster than replaying."""
        texts = self._texts
        pair_key = left * len(self._texts) + right
        entry = self._verdicts.item(pair_key % _MAX_CACHED_PAIRS)
        if entry >> 1 != pair_key:
            _, _, last_symbol = _merge_steps(texts[left] + texts[right], self._scores)[
                -1
            ]
            entry = self._verdicts[pair_key % _MAX_CACHED_PAIRS] = pair_key << 1 | (
                last_symbol == texts[right]
            )
        return entry & 1 == 1

    def _finish(
        self,
        pos: int,
        candidates: memoryview,
        predecessors: memoryview,
        is_end: memoryview,
    ) -> None:
        """Finish the search for a single word without vectorization."""
        lengths = self._lengths.data
        longest_prefix = self._shorter.data
        is_compatible = self._pair_fits
        while not is_end[pos]:
            previous = predecessors[pos]
            symbol = candidates[pos]
            end = pos + lengths[symbol]
            if candidates[end] and is_compatible(previous, symbol):
                pos, predecessors[end] = end, symbol
            else:
                pos -= 0 if symbol else lengths[previous]
                candidates[pos] = longest_prefix[candidates[pos]]

    def symbols_of(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words delimited by ``word_offsets``; return symbols and word offsets into them.

        All words advance in lockstep. Each position tracks its current candidate symbol (0 once all
        have failed) and the preceding symbol. A sentinel position follows each word.
        """
        starts = word_offsets + np.arange(len(word_offsets))
        is_end = np.insert(np.zeros(len(data), bool), word_offsets[1:], True)
        candidates = self._longest(np.insert(data, word_offsets[1:], 0), is_end)
        predecessors = np.zeros_like(candidates)
        positions = starts[:-1]
        while len(positions) > _SMALL_BATCH_WORDS:
            previous = predecessors[positions]
            symbol = candidates[positions]
            end = positions + self._lengths.take(symbol)
            can_advance = (candidates[end] > 0) & self._compatible(previous, symbol)
            accepted = np.flatnonzero(can_advance)
            predecessors[end[accepted]] = symbol[accepted]
            positions = np.where(
                can_advance,
                end,
                positions - self._lengths.take(previous) * (symbol == 0),
            )
            retry_positions = positions.compress(~can_advance)
            candidates[retry_positions] = self._shorter.take(
                candidates[retry_positions]
            )
            positions = positions.compress(~is_end[positions])
        for pos in positions.tolist():
            self._finish(pos, candidates.data, predecessors.data, is_end.data)
        symbol_ends = np.flatnonzero((predecessors > 0) & (candidates > 0))
        return predecessors[symbol_ends], np.searchsorted(symbol_ends, starts)
