"""Tests for benchmark decontamination, checked against a brute-force word comparison."""

import os
import random
import re

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.building import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from wiretally.llm.decontamination import drop_contaminated, find_contamination
from wiretally.llm.queries import benchmark_contamination
from wiretally.llm.queries_sql import BENCHMARK_CONTAMINATION

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def naive_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matches = []
    for item_id, item in sorted(
        {(item_id, tuple(split_words(item))) for item_id, item in items}
    ):
        pairs = ((i, j) for i in range(len(words)) for j in range(len(item)))
        candidates = [
            (len(os.path.commonprefix([words[i:], list(item[j:])])), i, j)
            for i, j in pairs
        ]
        if item_matches := [
            match for match in candidates if match[0] >= min(window, len(item))
        ]:
            matched_positions.update(
                pos
                for length, start, _ in item_matches
                for pos in range(start, start + length)
            )
            matches.append((item_id, *max(item_matches, key=lambda match: match[0])))
    return len(words), len(matched_positions), matches


@pytest.mark.parametrize("block_bytes", [10**6, 250])
def test_finds_longest_matches_and_offsets_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)

    def random_text(max_words: int) -> str:
        return "".join(
            rng.choices(
                ["a ", "A, ", "b\n", "é-", "É ", "7_"], k=rng.randint(2, max_words)
            )
        )

    items = [
        *((n, random_text(25)) for n in range(12)),
        (20, None),
        (21, "..."),
        (22, "a " * 9),
        (22, "a " * 9),
    ]
    rows = [
        *((n, random_text(80)) for n in range(60)),
        (None, "a " * 30),
        (None, "a " * 30),
        (70, None),
        (71, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = find_contamination(
        docs_df, spark.createDataFrame(items, BENCHMARK_SCHEMA), 4, block_bytes
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.matches)))
        for row in actual
    ) == (
        to_sorted_tuples(
            (doc_id, *naive_overlap(text, items, 4)) for doc_id, text in rows
        )
    )
    assert {row.overlap for row in actual} == {"extra"}


def test_drops_long_document_ending_in_benchmark_match(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs_df = documents(
        spark,
        [(1, f"{generate_text(1, 900_000)} {item[4:]}"), (2, item[8:]), (3, None)],
    )
    benchmark_df = spark.createDataFrame([(None, item)], BENCHMARK_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df).collect() == [
        (2, item[8:]),
        (3, None),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_contamination_report_matches_sql(spark, recorded_tables):
    assert assert_matches_sql(
        benchmark_contamination(spark, recorded_tables),
        BENCHMARK_CONTAMINATION,
        recorded_tables,
    )
