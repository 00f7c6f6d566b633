"""Tests for the additive multiset fingerprint, checked against a reference implementation."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.building import documents, generate_text, uses_python_udf
from wiretally.llm.multiset_hash import (
    subtract_fingerprint,
    compute_fingerprint,
    add_fingerprint,
    estimate_similarity,
    with_fingerprints,
)


def naive_fingerprint(text: str | None) -> str:
    total = np.zeros(128, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        total += [
            2 * int(digit, 16) - 15
            for digit in hashlib.sha512(paragraph.encode()).hexdigest()
        ]
    return "".join(f"{lane % 65536:04x}" for lane in total)


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a",
        "a\na",
        "é😀\r\nb",
        "same\n" * 5000,
        generate_text(1, 200_000),
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "fingerprint", lit(1)
    )
    result_df = with_fingerprints(docs_df)
    assert [row.fingerprint for row in result_df.collect()] == [
        naive_fingerprint(text) for text in texts
    ]
    assert with_fingerprints(docs_df.limit(0)).isEmpty()
    assert not uses_python_udf(result_df)


def test_fingerprints_ignore_order_and_support_incremental_updates(spark):
    texts = {
        "whole": "a\nb\nb\nc",
        "shuffled": "b\nc\na\nb",
        "part": "b\na",
        "rest": "c\nb",
        "once": "a\nb\nc",
    }
    fingerprints_df = spark.createDataFrame([texts]).select(
        *(compute_fingerprint(name).alias(name) for name in texts)
    )
    added = add_fingerprint(col("part"), col("rest"))
    removed = subtract_fingerprint(col("whole"), col("rest"))
    row = fingerprints_df.withColumns({"added": added, "removed": removed}).first()
    assert row.whole == row.shuffled == row.added != row.once
    assert row.removed == row.part


def test_similarity_estimates_paragraph_jaccard_index(spark):
    def generate_paragraphs(start_seed: int) -> str:
        return "\n".join(
            generate_text(seed, 9) for seed in range(start_seed, start_seed + 30)
        )

    pairs = [
        (generate_paragraphs(0), generate_paragraphs(shift)) for shift in (0, 1, 10, 30)
    ] + [("", None), ("", "a")]
    similarity = estimate_similarity(
        compute_fingerprint("one"), compute_fingerprint("other")
    )
    actual = [
        row[0]
        for row in spark.createDataFrame(pairs, "one string, other string")
        .select(similarity)
        .collect()
    ]
    assert actual == pytest.approx([1, 29 / 31, 0.5, 0, 1, 0], abs=0.12)
    assert actual[0] == 1 > actual[1]
