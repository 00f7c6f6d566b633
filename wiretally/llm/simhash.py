"""Near-duplicate clustering with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, at least one
segment differs by at most one bit. They therefore share a variant of that segment with a single bit
masked out (Zhang et al., "HmSearch", 2013). Each distinct fingerprint gets its 64 variants as signatures,
a self-join on the signature produces candidate pairs, and their distance is then verified. For `k = 2`
the join keys have 31 bits, compared with 21 for three exact-match segments. Every table here grows with
the corpus, so none is broadcast.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    row_number,
    split,
    struct,
    to_json,
    xxhash64,
)

from wiretally.llm.batches import apply_text_udf
from wiretally.llm.corpus import document_key, saved, unique_column_name
from wiretally.operators.components import least_connected
from wiretally.operators.skew import join_summary, disable_broadcast

FINGERPRINT_BITS = 64
HASH_SEED = 42
_VOTE_BATCH_SIZE = (1 << 16) - 1


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a `bigint`.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split on
    ASCII whitespace and only A to Z are lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return apply_text_udf(text, "fingerprint bigint", lambda: compute_fingerprints)[
        "fingerprint"
    ]


def _build_bitmask(bits) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _mask_array_literal(masks: list[int]) -> Column:
    return split(lit(",".join(map(str, masks))), ",").cast("array<bigint>")


def _build_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `fingerprint, wildcard, variant` per bit, where `variant` is its segment with that bit masked out."""
    segments = [
        segment.tolist()
        for segment in np.array_split(
            np.arange(FINGERPRINT_BITS), max_distance // 2 + 1
        )
    ]
    masks = [
        _build_bitmask(set(segment) - {wildcard})
        for segment in segments
        for wildcard in segment
    ]
    exploded = fingerprints.select(
        "fingerprint", posexplode(_mask_array_literal(masks)).alias("wildcard", "mask")
    )
    return exploded.select(
        "fingerprint",
        "wildcard",
        col("fingerprint").bitwiseAND(col("mask")).alias("variant"),
    )


def _link_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that connect exactly the fingerprints within `max_distance`, without pairwise comparison.

    Two fingerprints are in range if and only if some midpoint lies within half that distance of both.
    Every fingerprint that reaches a midpoint is linked to the smallest fingerprint near it. The triangle
    inequality keeps each edge within `max_distance`.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_masks = [
            _build_bitmask(bits)
            for count in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), count)
        ]
        exploded = fingerprints.select(
            "fingerprint", explode(_mask_array_literal(flip_masks)).alias("flip")
        )
        return exploded.select(
            "fingerprint", col("fingerprint").bitwiseXOR(col("flip")).alias("halfway")
        )

    min_by_midpoint = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("halfway")
        .agg(F.min("fingerprint").alias("other"))
    )
    return (
        expand_hamming_ball((max_distance + 1) // 2)
        .join(disable_broadcast(min_by_midpoint), "halfway")
        .select("fingerprint", "other")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 16
) -> DataFrame:
    """Return `fingerprint, other` edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be distinct. Signatures shared by more than `max_bucket_size` fingerprints skip
    the quadratic self-join. Their members are linked in linear time instead, with no loss of connectivity.
    """
    join_keys = ["wildcard", "variant"]
    signatures = _build_signatures(fingerprints, max_distance)
    bucket_sizes = signatures.groupBy(*join_keys).count().where(col("count") > 1)
    shared_signatures = saved(
        join_summary(disable_broadcast(signatures), bucket_sizes, join_keys),
        "shared_signatures",
    )

    small_buckets = shared_signatures.where(col("count") <= max_bucket_size).drop(
        "count"
    )
    left, right = col("fingerprint"), col("other")
    candidates = disable_broadcast(small_buckets).join(
        small_buckets.withColumnRenamed("fingerprint", "other"), join_keys
    )
    verified = candidates.where(
        (left < right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
    )
    skewed_fingerprints = (
        shared_signatures.where(col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return verified.select(left, right).union(
        _link_by_midpoints(skewed_fingerprints, max_distance)
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return `document, fingerprint` per row and `fingerprint, keeper` per distinct fingerprint.

    `keeper` is the cluster's representative: its smallest document key, with null ids ordered last.
    """
    fingerprinted = documents.select(
        document_key().alias("document"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprinted = saved(fingerprinted, "simhashes")
    sort_key = struct(col("document.doc_id").isNull().alias("lacks_id"), "document")
    distinct_fingerprints = saved(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct_simhashes",
    )
    components = least_connected(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    clustered = distinct_fingerprints.join(
        disable_broadcast(components), "fingerprint", "left"
    )
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    representatives = clustered.groupBy("root").agg(
        F.min("rank")["document"].alias("keeper")
    )
    return fingerprinted, join_summary(
        clustered, disable_broadcast(representatives), ["root"]
    ).select("fingerprint", "keeper")


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign every row to a near-duplicate cluster, returning `doc_id, fingerprint, component_id`.

    Fingerprints are linked if at most `max_distance` bits differ, and `component_id` is the smallest id
    in the connected component. Texts without words have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved. Rows with a null id are clustered too, but `component_id` is null only
    if every id in the cluster is null. Other columns are ignored.
    """
    fingerprinted, representatives = _cluster_documents(
        documents, shingle_words, max_distance
    )
    return join_summary(
        fingerprinted, disable_broadcast(representatives), ["fingerprint"]
    ).select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, even if rows or ids are duplicated."""
    _, representatives = _cluster_documents(documents, shingle_words, max_distance)
    key_col = unique_column_name(documents, "document")
    representative_keys = representatives.select("keeper").distinct().toDF(key_col)
    matched = documents.withColumn(key_col, document_key()).join(
        disable_broadcast(representative_keys), key_col, "semi"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct("*").dropFields("text")))
    )
    return (
        matched.withColumn(key_col, row_number().over(dedup_window))
        .where(col(key_col) == 1)
        .drop(key_col)
    )
