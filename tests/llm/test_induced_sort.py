"""Tests for the external suffix sort and its disk queue, checked against in-memory sorting."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wiretally.llm.external import DiskQueue, ScratchSpace
from wiretally.llm.induced_sort import sorted_suffixes


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("spill"))


def naive_suffix_sort(strings: list[list[int]], depth: int) -> list[tuple[int, int]]:
    suffixes, start = [], 0
    for string in strings:
        suffixes += [(string[offset:], start + offset) for offset in range(len(string))]
        start += len(string) + 1
    suffixes.sort(key=lambda suffix: suffix[0], reverse=True)
    previous_suffixes = [[], *(symbols for symbols, _ in suffixes)]
    return [
        (position, min(depth, len(os.path.commonprefix([previous, symbols]))))
        for previous, (symbols, position) in zip(previous_suffixes, suffixes)
    ]


@settings(max_examples=120, deadline=None)
@given(
    strings=st.lists(st.lists(st.integers(1, 3), max_size=40), max_size=6),
    depth=st.sampled_from([1, 4, 100]),
    block_size=st.sampled_from([2, 7, 1000]),
)
def test_suffix_order_and_lcp_are_exact_for_any_block_size(
    folder, strings, depth, block_size
):
    strings = strings + strings[:1]
    text = np.array(
        [symbol for string in strings for symbol in (*string, 0)], np.uint16
    )
    blocks = sorted_suffixes(text, depth, ScratchSpace(folder, block_size))
    assert [pair for block in blocks for pair in zip(*block)] == naive_suffix_sort(
        strings, depth
    )


def test_handles_deep_recursion_on_fibonacci_word(folder):
    previous_word, word = [1], [1, 2]
    while len(word) < 900:
        previous_word, word = word, word + previous_word
    blocks = sorted_suffixes(
        np.array([*word, 0], np.uint16), 1000, ScratchSpace(folder, 64)
    )
    assert [pair for block in blocks for pair in zip(*block)] == naive_suffix_sort(
        [word], 1000
    )


def test_peak_memory_is_far_below_suffix_array_size_and_no_spill_files_remain(folder):
    scratch = ScratchSpace(folder, 4096)
    symbols = np.random.default_rng(0).integers(1, 20, 1_000_000)
    symbols[99::100] = 0
    text = scratch.joined([symbols], np.uint16)
    tracemalloc.start()
    n_suffixes = sum(
        len(positions) for positions, _ in sorted_suffixes(text, 50, scratch)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_suffixes == 990_000
    assert peak_bytes < 12 * n_suffixes / 5
    assert not os.listdir(folder)


def test_disk_queue_is_stable_when_merging_runs(folder):
    keys = np.random.default_rng(0).integers(-5, 5, 3000)
    records = np.stack([keys, np.arange(3000)])
    queue = DiskQueue(ScratchSpace(folder, 50))
    for batch in np.array_split(records, 300, axis=1):
        queue.push(batch)
    popped = []
    while queue:
        popped += queue.pop()[1].tolist()
    assert popped == np.argsort(keys, kind="stable").tolist()
