"""Disk-backed arrays and a priority queue for external sorting of shards that exceed task memory."""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

_MAX_RUNS = 128


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of integers. Packing the index into the low bits lets NumPy use its fastest sort."""
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def _sort_by_key(tuples: np.ndarray) -> np.ndarray:
    keys = tuples[0]
    return (
        tuples
        if (keys[1:] >= keys[:-1]).all()
        else tuples.take(stable_argsort(keys), axis=1)
    )


class ScratchSpace:
    """A task's temporary disk storage, processed `block_size` items at a time.

    Files are anonymous and are freed when the last array using them is released or the process exits,
    so a failed task leaves no files behind and retries do not depend on earlier attempts.
    """

    def __init__(self, folder: str, block_size: int):
        self.folder = folder
        self.block_size = block_size

    def file(self) -> BinaryIO:
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def blocks(self, length: int) -> Iterator[slice]:
        starts = range(0, length, self.block_size)
        return (slice(start, min(start + self.block_size, length)) for start in starts)

    def joined(self, blocks: Iterable[np.ndarray], dtype) -> np.ndarray:
        """Concatenate the blocks into a temporary file and return it as a memory-mapped array."""
        with self.file() as file:
            for block in blocks:
                file.write(np.ascontiguousarray(block, dtype))
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0) if file.tell() else b"", dtype
            )

    def zeros(self, length: int, dtype) -> np.ndarray:
        return self.joined(
            (
                np.zeros(block.stop - block.start, dtype)
                for block in self.blocks(length)
            ),
            dtype,
        )


class DiskQueue:
    """A priority queue of integer tuples, stored as sorted runs on disk, with batched push and pop.

    Tuples are the columns of a 2D array whose first row holds the keys. They are popped in
    ascending key order, with ties in insertion order.
    """

    def __init__(self, scratch: ScratchSpace, runs: Iterable[np.ndarray] = ()):
        self._scratch = scratch
        self._runs = list(runs)

    def __len__(self) -> int:
        return sum(run.shape[1] for run in self._runs)

    def push(self, tuples: np.ndarray, ahead: bool = False) -> None:
        """Insert tuples after existing ones with equal keys, or before them if `ahead` is true."""
        if not tuples.size:
            return
        run = self._scratch.joined(_sort_by_key(tuples), tuples.dtype).reshape(
            tuples.shape
        )
        self._runs.insert(0 if ahead else len(self._runs), run)
        if len(self._runs) > _MAX_RUNS:
            self._merge_smallest_neighbours(_MAX_RUNS // 4)

    def pop(self) -> np.ndarray:
        """Remove and return roughly one block of the tuples with the smallest keys, in sorted order."""
        counts = self._head_lengths()
        heads = [run[:, :count] for run, count in zip(self._runs, counts)]
        self._runs = [
            run[:, count:]
            for run, count in zip(self._runs, counts)
            if count < run.shape[1]
        ]
        return _sort_by_key(np.concatenate(heads, axis=1))

    def _head_lengths(self) -> list[int]:
        """Return how many tuples each run contributes to the next block, based on evenly spaced key samples."""
        block_size = self._scratch.block_size
        stride = max(1, block_size // len(self._runs))
        sampled_keys = np.concatenate(
            [run[0, stride - 1 : block_size : stride] for run in self._runs]
        )
        pivot_rank = block_size // stride - 1
        if len(sampled_keys) <= pivot_rank:
            return [run.shape[1] for run in self._runs]
        pivot = np.partition(sampled_keys, pivot_rank)[pivot_rank]
        counts = [int(run[0].searchsorted(pivot)) for run in self._runs]
        remaining_capacity = block_size - sum(counts)
        for i, run in enumerate(self._runs):
            if remaining_capacity > 0:
                n_ties = min(
                    remaining_capacity,
                    int(run[0].searchsorted(pivot, "right")) - counts[i],
                )
                counts[i] += n_ties
                remaining_capacity -= n_ties
        return counts

    def _merge_smallest_neighbours(self, fan_in: int) -> None:
        merge_sizes = np.convolve(
            [run.shape[1] for run in self._runs], np.ones(fan_in, np.int64), "valid"
        )
        start = int(merge_sizes.argmin())
        input_runs = self._runs[start : start + fan_in]
        source = DiskQueue(self._scratch, input_runs)
        n_fields = len(input_runs[0])
        merged = self._scratch.zeros(
            n_fields * len(source), input_runs[0].dtype
        ).reshape(n_fields, -1)
        while remaining := len(source):
            block = source.pop()
            merged[:, -remaining:][:, : block.shape[1]] = block
        self._runs[start : start + fan_in] = [merged]
