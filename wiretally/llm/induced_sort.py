"""External-memory induced suffix sorting with longest common prefix (LCP) lengths.

Implements Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013), vectorized with NumPy over blocks of suffixes.

An LMS (leftmost S-type, or S*) position is one where the symbols stop decreasing and will next
increase. Once the LMS suffixes are sorted, an ascending pass over a priority queue sorts the L-type
suffixes, each induced from the suffix one symbol to its right, and a descending pass sorts the
S-type suffixes. The LMS suffixes are sorted by assigning lexicographic names to the LMS substrings
and recursing on the reduced text.

Queue entries are `(key, position, lcp)` tuples. The key is twice the first symbol, negated in a
descending pass, plus one for the suffixes that seed the pass. `lcp` is the LCP length with the
previously popped tuple. Queue I/O is sequential. Texts and names are stored in memory-mapped files,
so a task holds only a few blocks in memory per recursion level.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from wiretally.llm.external import DiskQueue, ScratchSpace, stable_argsort

SEPARATOR = 0
_RISING, _FALLING = 2, -2

Suffixes = tuple[np.ndarray, np.ndarray]


def sorted_suffixes(
    text: np.ndarray, depth: int, scratch: ScratchSpace
) -> Iterator[Suffixes]:
    """Yield the generalized suffix array in descending order, as blocks of `(position, lcp)`.

    Every string in `text` must end with `SEPARATOR`, and all other symbols must be positive. `lcp`
    is the LCP length with the previous suffix, capped at `depth`. The sort is stable.
    """
    return _RecursionLevel(text, scratch).sorted_suffixes(depth)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    levels = np.frexp((ends - starts).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    ).astype(values.dtype)


class _RecursionLevel:
    """Suffix sorter for the text at one recursion level."""

    def __init__(self, text: np.ndarray, scratch: ScratchSpace):
        self.text = text
        self.scratch = scratch
        self.integer = np.int32 if len(text) < 1 << 30 else np.int64

    def sorted_suffixes(self, depth: int) -> Iterator[Suffixes]:
        lms_positions = self.scratch.joined(self._valleys(), self.integer)
        if len(lms_positions):
            for _, position, lcp in self._induce(
                self._sorted_valleys(lms_positions, depth), depth
            ):
                yield position, lcp

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield all LMS positions in text order, including the separator after each string."""
        pending = np.empty(0, np.int64)
        for chunk in self.scratch.blocks(len(self.text) - 1):
            left = self.text[chunk]
            right = self.text[chunk.start + 1 : chunk.stop + 1]
            changes = np.flatnonzero(left != right)
            is_descent = np.concatenate(
                [np.ones(len(pending), bool), (left > right)[changes]]
            )
            run_starts = np.concatenate([pending, changes + (chunk.start + 1)])
            yield run_starts.take(np.flatnonzero(is_descent[:-1] & ~is_descent[1:]))
            pending = run_starts[-1:][is_descent[-1:]]
        yield pending

    def _names(self, lms_positions: np.ndarray) -> np.ndarray:
        """Build the reduced text by assigning each LMS substring an order-preserving integer name."""
        # LMS positions are never adjacent, so each gets its own slot. It holds the substring length, then the name.
        slots = self.scratch.zeros(len(self.text) // 2 + 1, self.integer)
        for chunk in self.scratch.blocks(len(lms_positions) - 1):
            slots[lms_positions[chunk] >> 1] = (
                np.diff(lms_positions[chunk.start : chunk.stop + 1]) + 1
            )
        chunks = [
            lms_positions[chunk] for chunk in self.scratch.blocks(len(lms_positions))
        ]
        prev_name = len(lms_positions) + 1
        prev_position = 0
        prev_length = 0
        for key, position, _ in self._induce(
            ((chunk, np.zeros_like(chunk)) for chunk in chunks), depth=0
        ):
            induced = np.flatnonzero(key & 1 == 0)
            position = position[induced]
            position = position[self._keys(position - 1, _FALLING) < key[induced]]
            if len(position):
                length = slots.take(position >> 1)
                limit = length * (length == np.append(prev_length, length[:-1]))
                lcp = self._extend(
                    position,
                    np.append(prev_position, position[:-1]),
                    np.zeros_like(length),
                    limit,
                )
                names = prev_name - np.cumsum(lcp < length)
                slots[position >> 1] = names
                prev_name = names[-1]
                prev_position = position[-1]
                prev_length = length[-1]
        name_chunks = (
            slots.take(chunk >> 1) * (self.text.take(chunk) != SEPARATOR)
            for chunk in chunks
        )
        return self.scratch.joined(name_chunks, self.integer)

    def _sorted_valleys(
        self, lms_positions: np.ndarray, depth: int
    ) -> Iterator[Suffixes]:
        """Yield LMS suffixes in descending order, converting reduced-text LCPs to LCPs in this text."""
        prev_position = len(self.text) - 1
        for lms_index, reduced_lcp in sorted_suffixes(
            self._names(lms_positions), depth, self.scratch
        ):
            position = lms_positions.take(lms_index)
            known_lcp = lms_positions.take(lms_index + reduced_lcp) - position
            yield position, self._extend(
                position, np.append(prev_position, position[:-1]), known_lcp, depth
            )
            prev_position = position[-1]
        for chunk in self.scratch.blocks(len(lms_positions)):
            separators = lms_positions[chunk][
                self.text.take(lms_positions[chunk]) == SEPARATOR
            ]
            yield separators, np.zeros_like(separators)

    def _induce(
        self, lms_suffixes: Iterable[Suffixes], depth: int
    ) -> Iterator[np.ndarray]:
        """Run both induction passes. A `depth` of 0 sorts without computing LCPs."""
        seeds = (
            np.stack([self._keys(position, _FALLING), position, lcp])
            for position, lcp in lms_suffixes
        )
        ascending = self._sweep(self._turned(seeds), _RISING, depth)
        l_suffixes = (
            block.take(np.flatnonzero(block[0] & 1 == 0), axis=1) for block in ascending
        )
        return self._sweep(self._turned(l_suffixes), _FALLING, depth)

    def _turned(self, blocks: Iterable[np.ndarray]) -> DiskQueue:
        """Build a queue that pops the tuples in reverse order, to seed a pass in the opposite direction."""
        queue = DiskQueue(self.scratch)
        for key, position, lcp in blocks:
            next_lcp = np.zeros_like(lcp)
            next_lcp[:-1] = lcp[1:]
            queue.push(
                np.stack([1 - key[::-1], position[::-1], next_lcp[::-1]]), ahead=True
            )
        return queue

    def _sweep(
        self, queue: DiskQueue, direction: int, depth: int
    ) -> Iterator[np.ndarray]:
        """Drain the queue, pushing each suffix's left neighbour if it sorts later in this pass."""
        prev_position = len(self.text) - 1
        while queue:
            block, left_key = self._next_block(queue, direction)
            key, position, lcp = block
            sources = np.flatnonzero((left_key >= key[-1]) & (left_key != SEPARATOR))
            sources = sources[stable_argsort(left_key[sources])]
            induced = np.zeros((3, len(sources)), self.integer)
            induced[0], induced[1] = left_key[sources], position[sources] - 1
            if depth:
                # LCPs are not propagated across run boundaries, so compute them from the text.
                boundaries = np.flatnonzero(
                    (lcp == 0) & np.append(True, key[1:] >> 1 == key[:-1] >> 1)
                )
                predecessors = np.where(
                    boundaries > 0, position[boundaries - 1], prev_position
                )
                lcp[boundaries] = self._extend(
                    position[boundaries], predecessors, lcp[boundaries], depth
                )
                pairs = np.flatnonzero(induced[0, 1:] == induced[0, :-1])
                source_lcp = _range_minima(
                    lcp, sources[pairs] + 1, sources[1:][pairs] + 1
                )
                induced[2, 1:][pairs] = np.minimum(source_lcp + 1, depth)
            queue.push(induced)
            prev_position = position[-1]
            yield block

    def _next_block(
        self, queue: DiskQueue, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next block of sorted suffixes and the keys of their left neighbours."""
        block = queue.pop()
        while (expanded := self._with_inner_suffixes(block, direction)) is None:
            block, remainder = np.array_split(block, 2, axis=1)
            queue.push(remainder, ahead=True)
        return expanded

    def _with_inner_suffixes(
        self, block: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Merge in the induced suffixes that sort within `block`, or return None if they exceed the block size."""
        generations = [block]
        left_keys = []
        sources = []
        size = 0
        while generations[-1].size:
            key, position, _ = generations[-1]
            left_key = self._keys(position - 1, direction)
            in_block = np.flatnonzero((left_key >= key) & (left_key < block[0, -1]))
            generations.append(
                np.stack(
                    [
                        left_key[in_block],
                        position[in_block] - 1,
                        np.zeros_like(key[in_block]),
                    ]
                )
            )
            left_keys.append(left_key)
            sources.append(size + in_block)
            size += len(key)
            if size - block.shape[1] > self.scratch.block_size:
                return None
        if len(left_keys) == 1:
            return block, left_keys[0]

        tuples = np.concatenate(generations, axis=1)
        source = np.concatenate(sources)
        n_popped = block.shape[1]
        order = stable_argsort(tuples[0])
        rank = np.empty_like(order)
        rank[order] = np.arange(size)
        induced_ranks = np.flatnonzero(order >= n_popped)
        # Break key ties by source rank. Each iteration resolves one more generation.
        for _ in left_keys[1:]:
            order[induced_ranks] = n_popped + np.argsort(
                tuples[0, n_popped:].astype(np.int64) * size + rank[source]
            )
            rank[order[induced_ranks]] = induced_ranks
        return tuples.take(order, axis=1), np.concatenate(left_keys)[order]

    def _keys(self, position: np.ndarray, direction: int) -> np.ndarray:
        return self.text.take(position).astype(self.integer) * direction

    def _extend(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray, limit
    ) -> np.ndarray:
        """Return the LCP length of each suffix pair, capped at `limit`, given that `known_lcp` symbols match."""
        lcp = np.minimum(known_lcp, limit)
        remaining = limit - lcp
        active = np.flatnonzero(remaining)
        left = (left + lcp)[active]
        right = (right + lcp)[active]
        remaining = remaining[active]
        while len(active):
            symbol = self.text.take(left)
            matches = (symbol == self.text.take(right)) & (symbol != SEPARATOR)
            lcp[active] += matches
            keep = np.flatnonzero(matches & (remaining > 1))
            active = active[keep]
            left = left[keep] + 1
            right = right[keep] + 1
            remaining = remaining[keep] - 1
        return lcp
