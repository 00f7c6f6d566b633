"""Round-trip tests for tokenization and sequence packing, checked against the tokenizer's own IDs."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.building import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from wiretally.llm.corpus import read_corpus_table
from wiretally.llm.packing import (
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from wiretally.llm.queries import packing_manifest
from wiretally.llm.tokenizing import Encoder, default_tokenizer_file

requires_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def naive_token_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    return to_sorted_tuples(chunks)


def sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
def test_packing_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * copies for length, copies in pattern.parts)
            <= 32
        )
        packed_counts.update(
            {length: copies * pattern.count for length, copies in pattern.parts}
        )
    assert packed_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_assigns_each_length_to_shortest_pack():
    patterns = shortest_pack_first({7: 1, 6: 2, 2: 1}, 10)
    assert patterns == [(8, ((6, 1), (2, 1)), 1), (7, ((7, 1),), 1), (6, ((6, 1),), 1)]
    assert shortest_pack_first({3: 7}, 10) == [(9, ((3, 3),), 2), (3, ((3, 1),), 1)]


@requires_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    texts = ["", " \n", "It's 42. 's ΟΔΟΣ İ", "a \u0301e\u0301\xa0b\x1fc\x0bd\0"]
    texts += ["<|endoftext|>x <|ENDOFTEXT|> 😀 中文"]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts[:1], texts[2:], texts):
        ids = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])
        ] == expected


@requires_tokenizers
def test_packing_round_trips_edge_cases_and_skewed_lengths(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, generate_text(4, 9000)),
        *[(5, "same text")] * 300,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "length", lit(0)
    )
    packed_df = pack_documents(docs_df, capacity=64, shares=4)
    chunks = packed_df.collect()
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == naive_token_pieces(
        rows, 64
    )
    assert max(sequence_lengths(chunks)) == 64
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64}
    for chunk in chunks:
        assert (
            zlib.crc32(sequences[chunk.sequence_id][chunk.offset :][: chunk.length])
            == chunk.ids_crc32
        )
    assert pack_documents(docs_df.limit(0)).isEmpty()


@requires_tokenizers
def test_packs_recorded_documents_with_little_padding(spark, recorded_tables):
    rows = (
        read_corpus_table(spark, recorded_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = packing_manifest(spark, recorded_tables).collect()
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == naive_token_pieces(
        rows, 4096
    )
    assert (
        0.98 * 4096
        < np.mean(sequence_lengths(chunks))
        <= max(sequence_lengths(chunks))
        <= 4096
    )
