"""Packing token chunks into training sequences with shortest-pack-first histogram packing.

The packing plan is computed from the chunk length histogram alone (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021), whose size depends on the sequence length rather than the
corpus size. The plan gives the number of sequences for each pattern of lengths. Each chunk is then
assigned a slot based on its rank among chunks of the same length.
"""

import heapq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    crc32,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from wiretally.llm.corpus import saved
from wiretally.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    default_tokenizer_file,
    token_pieces,
)

SEQUENCE_LENGTH = 4096
END_ID = 2
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


class Pattern(NamedTuple):
    """A layout shared by `count` sequences of `used` tokens each. `parts` holds its `(length, copies)` pairs."""

    used: int
    parts: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int, copies: int = 1) -> "Pattern":
        parts = dict(self.parts)
        parts[length] = parts.get(length, 0) + copies
        return Pattern(self.used + length * copies, tuple(parts.items()), count)


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Assign chunk lengths, in descending order, to the currently shortest sequences.

    New sequences are created only when a length fits in no existing one, and hold as many copies as fit. Each
    length splits one pattern or creates up to two, so there are at most twice as many patterns as lengths.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        n_full, remainder = divmod(remaining, capacity // length)
        for count, copies in ((n_full, capacity // length), (1, remainder)):
            if count and copies:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).extended(length, count, copies)
                )
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table from chunk length and rank range to sequence ids and offsets.

    A pattern has fewer than `sqrt(2 * capacity)` distinct lengths, which bounds the table size:
    under 750,000 rows for 4,096-token sequences, regardless of corpus size.
    """
    rows, next_rank, first_sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.parts:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * pattern.count
            slot = (
                length,
                first_rank,
                next_rank[length],
                first_sequence,
                offset,
                copies,
            )
            rows.append(dict(zip(_SLOT_COLUMNS, slot)))
            offset += length * copies
        first_sequence += pattern.count
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )


def _rank_within_length(chunks: DataFrame, shares: int) -> DataFrame:
    """Add a zero-based `rank` per length, salting into `shares` buckets to avoid skew on common lengths."""
    keys = ["length", "share"]
    salted_df = chunks.withColumn(
        "share", pmod(xxhash64("doc_id", "start", "ids_crc32"), lit(shares))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    offsets_df = (
        salted_df.groupBy(*keys)
        .count()
        .select(*keys, (running_count - col("count")).alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*keys).orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    )
    numbered_df = salted_df.withColumn("number", rank_in_bucket).join(offsets_df, keys)
    return numbered_df.withColumn("rank", col("before") + col("number") - 1)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
    with_ids: bool = True,
    shares: int = 1024,
) -> DataFrame:
    """Tokenize documents and pack all tokens into sequences of at most `capacity` tokens.

    Returns one row per chunk from `token_pieces`: `doc_id, start, length, ids_crc32, doc_tokens`, its
    `sequence_id` and `offset` (both contiguous from 0), and its `ids`. If `with_ids` is false, only a manifest
    is returned and no tokens are stored or shuffled. Documents are split only when they exceed `capacity`.

    Null or empty text still produces an `eos_id` token. Duplicate rows are packed once per occurrence, null
    ids are kept, ties are broken by hash, and other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    payload_cols = ["ids"] if with_ids else []
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    chunks_df = token_pieces(
        documents, tokenizer_file or default_tokenizer_file(), eos_id, capacity
    )
    chunks_df = saved(
        chunks_df.withColumn("ids_crc32", crc32("ids")).select(
            *metadata_cols, *payload_cols
        ),
        "token_pieces",
    )

    histogram = dict(chunks_df.groupBy("length").count().collect())
    slots_df = documents.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )
    joined_df = _rank_within_length(chunks_df, shares).join(
        broadcast(slots_df), "length"
    )
    return joined_df.where("first_rank <= rank AND rank < end_rank").selectExpr(
        *metadata_cols,
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
        *payload_cols,
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into sequences padded to `capacity`.

    Returns `sequence_id, ids, doc_ids, lengths`, where `lengths` gives the boundaries for an attention mask.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    parts = col("parts")
    token_bytes = array_join(parts["ids"].cast("array<string>"), "").cast("binary")
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_bytes, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["length"].alias("lengths"),
        )
    )
