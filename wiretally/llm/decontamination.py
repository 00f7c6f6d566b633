"""Detect and remove benchmark contamination using suffix arrays over the training data.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item. The corpus is not shuffled, so
common passages and large groups of duplicates cannot cause partition skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wiretally.functions.evaluation import once
from wiretally.llm.batches import (
    to_list_array,
    apply_text_udf,
    sanitize_utf8,
    to_struct_array,
)
from wiretally.llm.corpus import (
    document_key,
    join_document_results,
    saved,
    unique_column_name,
    with_struct_fields,
)
from wiretally.llm.word_suffixes import BenchmarkItems, Matches, CorpusShard

BLOCK_BYTES = 4 << 20


def _longest_match_per_pair(matches: Matches, pair_keys: np.ndarray) -> Matches:
    order = np.lexsort(
        (matches.in_items, matches.in_shard, -matches.lengths, pair_keys)
    )
    best_indices = order[np.diff(pair_keys[order], prepend=-1) != 0]
    return Matches(*(column[best_indices] for column in matches))


def _search_benchmark_items(
    texts: pa.Array, items: BenchmarkItems, item_ids: pa.Array
) -> list:
    """Return each text's word count, matched word positions and longest match per benchmark item."""
    shard = CorpusShard(texts, items)
    positions = np.arange(len(shard.words.values))
    match_ends = np.zeros_like(positions)
    longest = Matches(positions[:0], positions[:0], positions[:0])
    for matches in shard.matches():
        np.maximum.at(match_ends, matches.in_shard, matches.in_shard + matches.lengths)
        candidates = Matches(*map(np.concatenate, zip(longest, matches)))
        pair_keys = shard.words.row_at(candidates.in_shard) * len(
            item_ids
        ) + items.words.row_at(candidates.in_items)
        longest = _longest_match_per_pair(candidates, pair_keys)

    hit_positions = np.flatnonzero(np.maximum.accumulate(match_ends) > positions)
    hit_rows = shard.words.row_at(hit_positions)
    match_rows = shard.words.row_at(longest.in_shard)
    item_rows = items.words.row_at(longest.in_items)
    match_structs = to_struct_array(
        item_id=item_ids.take(item_rows),
        length=longest.lengths,
        word=longest.in_shard - shard.words.offsets[match_rows],
        item_word=longest.in_items - items.words.offsets[item_rows],
    )
    return [
        shard.words.lengths - 1,
        to_list_array(
            hit_rows, len(texts), hit_positions - shard.words.offsets[hit_rows]
        ),
        to_list_array(match_rows, len(texts), match_structs),
    ]


def _compute_block_overlap(block_df: DataFrame, window: int) -> Column:
    """Compute `n_words, hit_words, matches` for `text` against a benchmark block shipped in the UDF closure."""
    table = block_df.toArrow()
    table = table.take(pc.sort_indices(table["text"]))
    texts = table["text"].combine_chunks()
    item_ids = table["item_id"].combine_chunks()

    def create_worker():
        items = BenchmarkItems(texts, window)
        return lambda documents: _search_benchmark_items(documents, items, item_ids)

    id_type = block_df.schema["item_id"].dataType.simpleString()
    match_type = f"struct<item_id: {id_type}, length: int, word: int, item_word: int>"
    return apply_text_udf(
        "text",
        f"n_words bigint, hit_words array<int>, matches array<{match_type}>",
        create_worker,
        4 << 20,
    )


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark items into deduplicated blocks of up to roughly `block_bytes`."""
    items_df = benchmark_df.select("item_id", sanitize_utf8("text").alias("text"))
    total_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items_df.where(block_id == i).distinct() for i in range(n_blocks)]


def _with_overlap(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of each document's overlap with all blocks. Return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("a window has at least one word")
    first_block_df, *remaining_blocks = _split_benchmark(benchmark_df, block_bytes)
    overlap_col = unique_column_name(documents_df, "overlap")
    overlap_df = documents_df.withColumn(
        overlap_col, once(_compute_block_overlap(first_block_df, window))
    )
    if not remaining_blocks:
        return overlap_df, overlap_col

    all_matches_df = None
    for block_df in remaining_blocks:
        matches_df = documents_df.select(
            document_key().alias("document"),
            inline(array(_compute_block_overlap(block_df, window))),
        )
        matches_df = saved(
            matches_df.where(size("matches") > 0).dropDuplicates(["document"]),
            "benchmark_matches",
        )
        all_matches_df = (
            matches_df if all_matches_df is None else all_matches_df.union(matches_df)
        )
    array_fields = ("hit_words", "matches")
    aggregated_df = all_matches_df.groupBy("document").agg(
        *(flatten(collect_list(field)).alias(field) for field in array_fields)
    )
    overlap_df, remaining_col = join_document_results(overlap_df, aggregated_df)
    merged = first_overlap = col(overlap_col)
    for field in array_fields:
        merged = merged.withField(
            field,
            coalesce(
                array_union(first_overlap[field], col(remaining_col)[field]),
                first_overlap[field],
            ),
        )
    return overlap_df.withColumn(overlap_col, merged).drop(remaining_col), overlap_col


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` and `matches`, describing each document's verbatim overlap with `benchmark_df`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match spans
    at least `window` words, or the whole item if it is shorter, and `n_hit` counts the words covered by
    any match. `matches` holds the longest match per item (leftmost on ties): `item_id`, `length`, and
    the zero-based start offsets in the document (`word`) and in the item (`item_word`).

    Null texts have no words and never match. Items are deduplicated, and a null `item_id` is treated like
    any other ID. Each document row is evaluated independently. Either input may be empty. A benchmark larger
    than `block_bytes` is searched in blocks, with one pass over the documents per block and the same result.
    """
    overlap_df, overlap_col = _with_overlap(
        documents_df, benchmark_df, window, block_bytes
    )
    overlap = col(overlap_col)
    summary = struct(
        overlap["n_words"].alias("n_words"),
        size(overlap["hit_words"]).cast("bigint").alias("n_hit"),
        sort_array(overlap["matches"]).alias("matches"),
    )
    return with_struct_fields(overlap_df, summary).drop(overlap_col)


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, unchanged."""
    overlap_df, overlap_col = _with_overlap(
        documents_df, benchmark_df, window, block_bytes
    )
    return overlap_df.where(size(col(overlap_col)["matches"]) == 0).drop(overlap_col)
