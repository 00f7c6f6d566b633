"""Tests for substring deduplication, checked against a reference that tracks every window in a set."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.building import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from wiretally.llm.corpus import document_key, read_corpus_table
from wiretally.llm.fragments import find_hot_anchors, fragments
from wiretally.llm.repeats import decode_kept_text, remove_duplicate_substrings


def naive_remove_repeats(rows, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                is_duplicate[start : start + window] = True
            seen.add(substring)
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                doc_id,
                list(zip(bounds[::2], bounds[1::2])),
                np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return results


def removed(docs_df, **options) -> list[tuple]:
    rows = (
        remove_duplicate_substrings(docs_df, **options)
        .select("doc_id", "removed", "kept")
        .orderBy("doc_id")
        .collect()
    )
    return [
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    ]


@pytest.mark.parametrize("window", [2, 12])
def test_removes_dense_duplicates_when_shards_exceed_memory_budget(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aaabé\0", k=rng.randrange(120))) for _ in range(50)]
    rows = list(
        enumerate([*texts, *texts[:5], "ab" * 90, "x" * 12, "y" * 13, None, ""])
    )
    rng.shuffle(rows)
    assert removed(
        documents(spark, rows), window=window, block_size=64, crowd=8
    ) == naive_remove_repeats(rows, window)


def test_matches_reference_on_recorded_and_long_documents(spark, recorded_tables):
    rows = (
        read_corpus_table(spark, recorded_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = [
        *map(tuple, rows),
        (-1, generate_text(1, 30_000) + generate_text(1, 20_000) + "-" * 3000),
    ]
    assert removed(documents(spark, rows)) == naive_remove_repeats(rows, 100)


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, "abcdefgh"),
        (1, "abcdefgh!"),
        (2, "12345678é"),
        (2, "12345678é"),
        (2, "other"),
        (3, "12345678è"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = remove_duplicate_substrings(docs_df, window=8).select(
        "doc_id", decode_kept_text(), "found"
    )
    expected = [
        (None, "abcdefgh"),
        (1, "!"),
        (2, "12345678é"),
        (2, "12345678é"),
        (2, "other"),
        (3, "\ufffd"),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (*row, "extra") for row in expected
    )
    assert remove_duplicate_substrings(docs_df.limit(0)).isEmpty()


def test_hot_anchor_detection_prevents_skew_from_common_line(spark):
    line = generate_text(0, 30)[:90]
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 30)}\n{line}\n{generate_text(n + 500, 30)}")
            for n in range(1, 401)
        ],
    )
    texts_df = docs_df.select(document_key(), lit(0), col("text").cast("binary")).toDF(
        "document", "start", "bytes"
    )

    def get_max_group_size(hot_anchors: np.ndarray) -> int:
        return (
            fragments(texts_df, 100, hot_anchors, False)
            .groupBy("anchor")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_group_size(np.empty(0, np.int64)) > 100
    assert get_max_group_size(find_hot_anchors(texts_df, 100, crowd=8)) < 8
