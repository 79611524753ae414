"""Apply BPE merge rules and combine separately encoded segments into the encoding of the full sequence.

Outside numpy, a token id sequence is represented as a string whose code points are the ids, which makes it cheap
to slice, compare and cache.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from ringside.llm.tasks import concat_ranges

# Sentinel placed after each pre-tokenized word. It never merges and is excluded from the final encoding.
BREAK = 0x10FFFF
LEAF_SYMBOLS = 32

_NO_RANK = np.iinfo(np.int32).max
_WORD_BATCH_SIZE = 16_384
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def packed(tokens: str) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return tokens.encode("utf-32-le", "surrogatepass")


def unpacked(ids: bytes) -> str:
    return ids.decode("utf-32-le", "surrogatepass")


def split_into_leaves(symbols: str, max_length: int) -> Iterator[str]:
    """Recursively split `symbols` in half, yielding segments of at most `max_length` symbols."""
    if len(symbols) <= max_length:
        yield symbols
    else:
        yield from split_into_leaves(symbols[: len(symbols) // 2], max_length)
        yield from split_into_leaves(symbols[len(symbols) // 2 :], max_length)


class Merges:
    """BPE merge table built from `rules`, a sequence of (left id, right id, merged id) ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rank = {
            chr(left) + chr(right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._result = np.array([merged for _, _, merged in rules], np.uint32)
        self._halves = {merged: chr(left) + chr(right) for left, right, merged in rules}

        # Also store the ranks in a sparse hash table with linear probing, for vectorized lookups in numpy.
        self._slot_bits = len(rules).bit_length() + 3
        self._slot_pair = np.zeros(2**self._slot_bits + len(rules), np.uint64)
        self._slot_rank = np.full(len(self._slot_pair), _NO_RANK, np.int32)
        pairs, slots = self._pairs_and_slots(
            *np.array(rules, np.uint32).reshape(-1, 3).T[:2]
        )
        for rank, slot in reversed(list(enumerate(slots.tolist()))):
            while self._slot_rank[slot] != _NO_RANK:
                slot += 1
            self._slot_pair[slot], self._slot_rank[slot] = pairs[rank], rank

    def concatenate(self, parts: Sequence[str]) -> str:
        """Combine adjacent, separately encoded segments into one encoding using a pairwise tree reduction."""
        # Cache joins: in a long run of one symbol every window grows to full width, but joins repeat within a level.
        cached_join = lru_cache(maxsize=64)(self.join)
        while len(parts) > 1:
            parts = [
                *map(cached_join, parts[::2], parts[1::2]),
                *parts[len(parts) // 2 * 2 :],
            ]
        return parts[0]

    def join(self, left: str, right: str) -> str:
        """Combine two adjacent, separately encoded segments into one encoding.

        Re-encodes a window around the boundary, doubling it until its first and last tokens are unchanged.
        The result is exact: a sequence is a valid BPE encoding if every adjacent pair in it is, and
        each adjacent pair in the result also occurs in `left`, in the window or in `right`.
        (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023.)
        """
        radius = 1
        while True:
            left_tail = left[-radius:]
            right_head = right[:radius]
            window = self._merge_window(self._unmerged(left_tail + right_head))
            left_stable = len(left_tail) == len(left) or window[0] == left_tail[0]
            right_stable = len(right_head) == len(right) or window[-1] == right_head[-1]
            if left_stable and right_stable:
                return left[:-radius] + window + right[radius:]
            radius *= 2

    def merge_leaves(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply vectorized merges to segments of `symbols` with the given `lengths`, each at most `LEAF_SYMBOLS`.

        Returns the token id at each position and a mask of the positions where a token starts.
        """
        tokens = np.append(symbols, np.uint32(BREAK))
        is_start = np.ones(len(symbols), bool)
        sentinel_pos = len(symbols)
        ends = np.cumsum(lengths)
        next_pos = np.arange(1, sentinel_pos + 2, dtype=np.int32)
        prev_pos = np.arange(-1, sentinel_pos, dtype=np.int32)
        next_pos[ends - 1] = prev_pos[ends - lengths] = sentinel_pos
        for offset in range(0, len(lengths), _WORD_BATCH_SIZE):
            sizes = lengths[offset : offset + _WORD_BATCH_SIZE]
            starts, rows = ends[offset : offset + _WORD_BATCH_SIZE] - sizes, np.arange(
                len(sizes)
            )
            span = slice(starts[0], starts[-1] + sizes[-1])
            ranks = np.full((len(sizes), LEAF_SYMBOLS), _NO_RANK, np.int32)
            ranks.ravel()[concat_ranges(rows * LEAF_SYMBOLS, sizes)] = self._ranks(
                tokens[span], tokens[next_pos[span]]
            )
            while len(rows):
                columns = ranks.take(rows, axis=0).argmin(axis=1)
                min_ranks = ranks[rows, columns]
                rows, columns, min_ranks = (
                    values[min_ranks != _NO_RANK]
                    for values in (rows, columns, min_ranks)
                )
                pos = starts[rows] + columns
                right_pos, before = next_pos[pos], prev_pos[pos]
                after = next_pos[right_pos]
                merged = self._result[min_ranks]
                tokens[pos], is_start[right_pos], next_pos[pos], prev_pos[after] = (
                    merged,
                    False,
                    after,
                    pos,
                )
                ranks[rows, columns + right_pos - pos] = _NO_RANK
                ranks[rows, np.minimum(columns + before - pos, columns)] = self._ranks(
                    tokens[before], merged
                )
                ranks[rows, columns] = self._ranks(merged, tokens[after])
        return tokens[:-1], is_start

    def _pairs_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = left.astype(np.uint64) << 32 | right
        return pairs, (pairs * _GOLDEN_RATIO >> 64 - self._slot_bits).view(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, slots = self._pairs_and_slots(left, right)
        ranks = self._slot_rank[slots]
        probing = np.flatnonzero(ranks != _NO_RANK)
        while len(
            probing := probing[self._slot_pair[slots[probing]] != pairs[probing]]
        ):
            slots[probing] += 1
            ranks[probing] = self._slot_rank[slots[probing]]
            probing = probing[ranks[probing] != _NO_RANK]
        return ranks

    def _unmerged(self, tokens: str) -> str:
        while (expanded := tokens.translate(self._halves)) != tokens:
            tokens = expanded
        return tokens

    def _merge_window(self, symbols: str) -> str:
        """Merge the lowest-ranked pair (leftmost on ties) until no rule applies. Accepts input of any length."""
        get_rank, length = self._rank.get, len(symbols)
        heap = [
            (rank, pos)
            for pos in range(length - 1)
            if (rank := get_rank(symbols[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        # Doubly linked list with an empty trailing token as the sentinel for both ends.
        tokens = [*symbols, ""]
        next_pos = [*range(1, length + 1), 0]
        prev_pos = list(range(-1, length))
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] + tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = chr(self._result[rank]), ""
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for start in (prev_pos[pos], pos):
                if (
                    rank := get_rank(tokens[start] + tokens[next_pos[start]])
                ) is not None:
                    heapq.heappush(heap, (rank, start))
        return "".join(tokens)
