"""Split texts into overlapping fragments so that identical windows can be routed to the same shard.

A *window* is a fixed-length byte string. Its *anchor* is its minimizer, the minimum hash of its
k-grams, so identical windows have the same anchor regardless of position. Consecutive windows
usually share a minimizer position, and those that do form one *fragment*. Every window belongs to
exactly one fragment, and no fragment contains duplicate windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from wiretally.llm.batches import iter_slices
from wiretally.llm.corpus import saved
from wiretally.llm.ragged import (
    Ragged,
    from_binary,
    iter_batch_slices,
    hash_spans,
    spread,
)

_SLICE_BYTES = 1 << 16
_HOT_ANCHOR_SAMPLE_COUNT = 8
_MAX_HOT_ANCHORS = 1 << 19
_NO_ANCHORS = np.empty(0, np.int64)


def _anchor_lengths(window: int) -> list[int]:
    """Return the anchor k-gram lengths: the default, then two successively longer fallbacks for hot anchors."""
    return [max(1, window * thirds // 3) for thirds in (1, 2, 3)]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_into_fragments(
    texts: Ragged, window: int, anchor_lengths: list[int], hot_anchors: np.ndarray
) -> np.ndarray:
    """Return a three-row array with the start offset, window count and anchor of each fragment."""
    hashes = hash_spans(
        texts.values, slice(-anchor_lengths[0]), slice(anchor_lengths[0], None)
    ).view(np.int64)
    anchors = _sliding_minima(hashes, window - anchor_lengths[0] + 1)
    is_start = np.ones(len(anchors), bool)
    is_start[1:] = (anchors[1:] != anchors[:-1]) | (
        anchors[:-1] == hashes[: len(anchors) - 1]
    )
    is_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    limits = texts.offsets[texts.row_at(starts) + 1] - (window - 1)
    counts = np.minimum(np.append(starts[1:], len(anchors)), limits) - starts
    spans = np.stack([starts, counts, anchors[starts]])[:, counts > 0]
    if len(anchor_lengths) == 1 or not len(hot_anchors):
        return spans

    is_hot = (
        hot_anchors.take(hot_anchors.searchsorted(spans[2]), mode="clip") == spans[2]
    )
    if not is_hot.any():
        return spans
    starts, counts, _ = spans[:, is_hot]
    hot_texts = texts.cut(starts, counts + (window - 1))
    subspans = _split_into_fragments(hot_texts, window, anchor_lengths[1:], hot_anchors)
    subspans[0] += (starts - hot_texts.offsets[:-1])[hot_texts.row_at(subspans[0])]
    return np.concatenate([spans[:, ~is_hot], subspans], axis=1)


def fragments(
    segments_df: DataFrame, window: int, hot_anchors: np.ndarray, with_bytes: bool
) -> DataFrame:
    """Return `document, start, end, anchor` for each fragment, plus `bytes` if `with_bytes` is true.

    `segments_df` has `document, start, bytes`, and each row must contain at least one window. A
    fragment's windows start at offsets in the half-open range `[start, end)`.
    """
    schema = f"document {segments_df.schema['document'].dataType.simpleString()}, start int, end int, anchor bigint"

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_slices(batch["bytes"], _SLICE_BYTES)
        ):
            texts = from_binary(batch["bytes"])
            spans = _split_into_fragments(
                texts, window, _anchor_lengths(window), hot_anchors
            )
            for chunk in iter_batch_slices(spans[1] + window, 16 * _SLICE_BYTES):
                starts, counts, anchors = spans[:, chunk]
                row_indices = texts.row_at(starts)
                doc_offsets = (
                    starts
                    + (batch["start"].to_numpy() - texts.offsets[:-1])[row_indices]
                )
                columns = {
                    "document": batch["document"].take(row_indices),
                    "start": doc_offsets.astype(np.int32),
                    "end": (doc_offsets + counts).astype(np.int32),
                    "anchor": anchors,
                }
                if with_bytes:
                    columns["bytes"] = (
                        texts.cut(starts, counts + (window - 1))
                        .to_binary()
                        .cast(pa.binary())
                    )
                yield pa.record_batch(columns)

    return segments_df.mapInArrow(
        split_batches, schema + (", bytes binary" if with_bytes else "")
    )


def find_hot_anchors(segments_df: DataFrame, window: int, crowd: int) -> np.ndarray:
    """Return the sorted anchors shared by more than roughly `crowd` distinct fragments, capped at 8 MB.

    Windows with a hot anchor are re-anchored on a longer k-gram. Otherwise, a common short line would
    cause skew by sending all fragments around it to one shard. The list only affects load balancing,
    never results, so it is estimated from a sample, like range partition bounds.
    """
    is_sampled = (
        pmod(xxhash64("document", "start"), lit(crowd)) < _HOT_ANCHOR_SAMPLE_COUNT
    )
    sample_df = saved(segments_df.where(is_sampled), "anchor_sample")
    hot_anchors = _NO_ANCHORS
    for _ in _anchor_lengths(window)[1:]:
        hashes_df = fragments(sample_df, window, hot_anchors, with_bytes=True).select(
            "anchor", xxhash64("bytes")
        )
        counts_df = (
            hashes_df.distinct()
            .groupBy("anchor")
            .count()
            .where(col("count") >= _HOT_ANCHOR_SAMPLE_COUNT)
        )
        top_anchors = (
            counts_df.orderBy(desc("count"), "anchor").limit(_MAX_HOT_ANCHORS).toArrow()
        )
        if not len(top_anchors):
            break
        hot_anchors = np.union1d(hot_anchors, top_anchors["anchor"].to_numpy())
    return hot_anchors
