"""Word-level suffix array over a training shard, queried with every suffix of the benchmark items."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiretally.llm.ragged import (
    Ragged,
    from_binary,
    iter_batch_slices,
    split_words,
    spread,
)

# Word id 0 terminates every text and replaces training words outside the benchmark vocabulary. It never matches.
_SEPARATOR_ID = 0
_WORD_BYTE_MASK = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MATCH_BATCH_SIZE = 1 << 19


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lowercased = from_binary(pc.ascii_lower(texts))
    words = split_words(lowercased, _WORD_BYTE_MASK.take(lowercased.values))
    return words.spellings.to_binary(), words.offsets


def _encode_words(words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array) -> Ragged:
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
    return Ragged(
        np.insert(word_ids, offsets[1:], _SEPARATOR_ID),
        offsets + np.arange(len(offsets)),
    )


def build_suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, comparing suffixes up to the next separator.

    Each pass sorts only the suffixes that are still tied and have not reached a separator.
    """
    positions = np.flatnonzero(word_ids)
    separators = np.flatnonzero(word_ids == _SEPARATOR_ID)
    suffix_lengths = np.repeat(separators, np.diff(separators, prepend=-1)) - np.arange(
        len(word_ids)
    )
    rank = np.zeros(len(word_ids), np.int64)
    tied, depth = np.arange(len(positions)), 2
    sort_keys = word_ids[positions].astype(np.int64) << 32 | word_ids[positions + 1]
    while len(tied):
        order = np.argsort(sort_keys)
        positions[tied] = tied_positions = positions[tied[order]]
        is_group_start = np.diff(sort_keys[order], prepend=-1) != 0
        rank[tied_positions] = np.maximum.accumulate(tied * is_group_start) + 1
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
            & (suffix_lengths[tied_positions] >= depth)
        )
        tied = tied[unresolved]
        tied_positions = tied_positions[unresolved]
        sort_keys = rank[tied_positions] << 32 | rank[tied_positions + depth]
        depth *= 2
    return positions


class BenchmarkItems:
    """Benchmark items encoded as word ids. A match must span `window` words, or the whole item if it is shorter."""

    def __init__(self, texts: pa.Array, window: int):
        words, offsets = _words(texts)
        self.vocabulary = pc.unique(words)
        self.words = _encode_words(words, offsets, self.vocabulary)
        lengths = np.diff(offsets)
        min_lengths = np.clip(lengths, 1, window)
        self.suffixes = spread(self.words.offsets[:-1], lengths - min_lengths + 1)
        self.needed = np.repeat(min_lengths, lengths - min_lengths + 1)


class Matches(NamedTuple):
    """Start offsets of exact matches in the benchmark items and in the shard, and their lengths in words."""

    in_items: np.ndarray
    in_shard: np.ndarray
    lengths: np.ndarray


class CorpusShard:
    """A shard of training texts indexed by a suffix array."""

    def __init__(self, texts: pa.Array, items: BenchmarkItems):
        self.items = items
        self.words = _encode_words(*_words(texts), items.vocabulary)
        self.suffixes = build_suffix_array(self.words.values)

    def matches(self) -> Iterator[Matches]:
        """Yield every match of a benchmark suffix that meets the minimum length, with its full length.

        All queries narrow their suffix array ranges in lockstep, one word per iteration. A suffix that
        drops out of a range at a given `depth` has matched exactly `depth` words.
        """
        queries = self.items.suffixes
        min_lengths = self.items.needed
        depth = 0
        low = np.zeros_like(queries)
        high = np.full_like(queries, len(self.suffixes))
        while len(queries):
            word_ids = self.items.words.values[queries + depth]
            next_low = self._first_at_least(word_ids, depth, low, high)
            next_high = self._first_at_least(
                word_ids + (word_ids != _SEPARATOR_ID), depth, next_low, high
            )
            long_enough = depth >= min_lengths
            for start, end in ((low, next_low), (next_high, high)):
                yield from self._places(
                    queries[long_enough],
                    start[long_enough],
                    (end - start)[long_enough],
                    depth,
                )
            active = next_low < next_high
            queries = queries[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            depth += 1

    def _first_at_least(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run a lower-bound binary search in each range of suffixes that share their first `depth` words."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = (
                self.words.values[self.suffixes[middle] + depth] < word_ids[active]
            )
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _places(
        self,
        queries: np.ndarray,
        start_ranks: np.ndarray,
        counts: np.ndarray,
        length: int,
    ) -> Iterator[Matches]:
        for batch_slice in iter_batch_slices(counts, _MATCH_BATCH_SIZE):
            positions = self.suffixes[
                spread(start_ranks[batch_slice], counts[batch_slice])
            ]
            if len(positions):
                yield Matches(
                    np.repeat(queries[batch_slice], counts[batch_slice]),
                    positions,
                    np.full_like(positions, length),
                )
