"""Exact substring deduplication using external-memory suffix arrays.

1. Split texts into fragments so that identical windows share an anchor (`fragments`). A fragment
   with a unique anchor shares no window with any other, so its bytes are never shuffled.
2. Partition the remaining fragments into shards by anchor. Identical fragments are deduplicated during
   the shuffle, keeping the earliest, so even a passage in a third of all documents is sorted only once.
3. Build each shard's suffix array by induced sorting (`induced_sort`). Adjacent suffixes whose common
   prefix covers a full window form a group, whose earliest member is that window's first occurrence.
4. Remove every window that is not a first occurrence from its document.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from wiretally.functions.evaluation import once
from wiretally.llm.corpus import (
    document_key,
    join_document_results,
    null_to_empty,
    saved,
    with_struct_fields,
)
from wiretally.llm.external import ScratchSpace
from wiretally.llm.fragments import find_hot_anchors, fragments
from wiretally.llm.induced_sort import SEPARATOR, sorted_suffixes
from wiretally.llm.ragged import Ragged, from_binary, lengths_to_offsets, spread
from wiretally.storage.workspace import get_shared_folder

SPILL_DIR_CONF = "spark.wiretally.spill.dir"
_MAX_WINDOWS_PER_CHUNK = 1 << 16


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 100,
    block_size: int = 1 << 16,
    crowd: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings are matched against the original
    input, may overlap, and never span documents. Adds `removed`, the maximal removed byte ranges
    `(start, end)` of the UTF-8 text, and `kept`, the remaining bytes. A range boundary may split a
    multi-byte character; use `decode_kept_text` to get a valid string.

    Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort first.
    Different texts with the same id are ordered by text hash. Rows with the same id and text count as
    one document and get the same result. Empty input produces empty output.

    A shard is a shuffle partition and may be far larger than memory: each task processes `block_size`
    suffixes at a time and spills the rest to disk (see `get_spill_dir`). Hot anchors with more than about
    `crowd` distinct fragments are split to limit skew. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    scratch = ScratchSpace(get_spill_dir(documents.sparkSession), block_size)
    texts_df = documents.select(
        document_key().alias("document"), _text_as_bytes().alias("bytes")
    )
    chunks_df = _chunk_uncovered_windows(texts_df, lit(None), lit(None), window)
    hot_anchors = find_hot_anchors(chunks_df, window, crowd)

    unique_df = saved(
        _merge_ranges_by_document(
            _filter_unique_anchors(
                fragments(chunks_df, window, hot_anchors, with_bytes=False)
            )
        ),
        "lone_windows",
    )
    candidates_df = _chunk_uncovered_windows(
        texts_df.join(unique_df, "document", "left"), col("starts"), col("ends"), window
    )
    deduped_df = saved(
        _deduplicate_fragments(
            fragments(candidates_df, window, hot_anchors, with_bytes=True)
        ),
        "fragments",
    )
    unique_ranges_df = unique_df.select(
        "document", inline(arrays_zip("starts", "ends"))
    )
    first_seen_df = saved(
        _merge_ranges_by_document(
            _find_first_seen_windows(deduped_df, window, scratch).union(
                unique_ranges_df
            )
        ),
        "first_windows",
    )
    return _remove_duplicate_windows(documents, first_seen_df, window)


def decode_kept_text(kept_col: Column | str = "kept") -> Column:
    """Decode the kept bytes as UTF-8, replacing partially removed characters with U+FFFD."""
    return make_valid_utf8(
        (col(kept_col) if isinstance(kept_col, str) else kept_col).cast("string")
    )


def get_spill_dir(spark: SparkSession) -> str:
    """Return the directory where tasks spill their queues: `spark.wiretally.spill.dir`, or the shared folder if unset.

    Spill files are memory-mapped, so it must be mounted on the executors and cannot be an object store.
    """
    location = urlparse(
        spark.conf.get(SPILL_DIR_CONF, None) or get_shared_folder(spark)
    )
    if location.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {SPILL_DIR_CONF} to a folder that is mounted on all executors"
        )
    return location.path


def _text_as_bytes() -> Column:
    return null_to_empty("text").cast("binary")


def _complement_window_ranges(
    starts: Column, ends: Column, text: Column, window: int
) -> Column:
    """Return the sorted `(start, end)` ranges of a text's windows not covered by the given disjoint ranges."""
    empty_array = array().cast("array<int>")
    gap_starts = array_append(coalesce(ends, empty_array), 0)
    gap_ends = array_append(
        coalesce(starts, empty_array), greatest(octet_length(text) - window + 1, lit(0))
    )
    return arrays_zip(
        sort_array(array_except(gap_starts, gap_ends)),
        sort_array(array_except(gap_ends, gap_starts)),
    ).cast("array<struct<start: int, end: int>>")


def _chunk_uncovered_windows(
    texts: DataFrame, starts: Column, ends: Column, window: int
) -> DataFrame:
    """Split the windows outside the given ranges into bounded-size chunks, as `document, start, bytes` rows."""
    gaps_df = texts.select(
        "document",
        "bytes",
        inline(_complement_window_ranges(starts, ends, col("bytes"), window)),
    )
    chunks_df = gaps_df.withColumn(
        "start", explode(sequence("start", col("end") - 1, lit(_MAX_WINDOWS_PER_CHUNK)))
    )
    length = least(col("end") - col("start"), lit(_MAX_WINDOWS_PER_CHUNK)) + (
        window - 1
    )
    return chunks_df.select(
        "document", "start", substring("bytes", col("start") + 1, length).alias("bytes")
    )


def _filter_unique_anchors(fragments_df: DataFrame) -> DataFrame:
    """Keep fragments whose anchor occurs exactly once. Struct fields are flattened so Spark uses hash aggregation."""
    first_values = [
        F.first(name) for name in ("document.doc_id", "document.digest", "start", "end")
    ]
    counts_df = (
        fragments_df.groupBy("anchor")
        .agg(count("*"), *first_values)
        .toDF("anchor", "n", "doc_id", "digest", "start", "end")
    )
    return counts_df.where(col("n") == 1).select(
        struct("doc_id", "digest").alias("document"), "start", "end"
    )


def _deduplicate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct fragment."""
    earliest = F.min(struct("document", "start")).alias("earliest")
    return (
        fragments_df.groupBy("anchor", "bytes")
        .agg(earliest)
        .select("anchor", "earliest.*", "bytes")
    )


def _find_first_seen_windows(
    deduped_df: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Return `document, start, end` ranges of first-occurrence windows in the deduplicated fragments.

    A fragment that shared its anchor only with its own duplicates skips the suffix sort, as nothing is left to compare.
    """
    shards_df = deduped_df.withColumn(
        "contested", count("*").over(Window.partitionBy("anchor")) > 1
    )
    end = col("start") + octet_length("bytes") - (window - 1)
    unique_anchor_df = shards_df.where(~col("contested")).select(
        "document", "start", end.alias("end")
    )
    shared_anchor_df = (
        shards_df.where("contested")
        .select("document", "start", "bytes")
        .sortWithinPartitions("document", "start")
    )
    find_ranges = partial(_iter_first_seen_ranges, window=window, scratch=scratch)
    return shared_anchor_df.mapInArrow(find_ranges, unique_anchor_df.schema).union(
        unique_anchor_df
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge adjacent ranges within each document, returning `document, starts, ends`."""
    starts = collect_list("start")
    ends = collect_list("end")
    return (
        ranges.repartition("document")
        .groupBy("document")
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )


def _duplicate_window_mask(
    text: np.ndarray, window: int, scratch: ScratchSpace
) -> np.ndarray:
    """Return a boolean mask of the shard positions whose window also occurs at an earlier position."""
    is_duplicate = scratch.zeros(len(text), bool)
    prev_earliest = len(text) - 1
    for positions, lcp in sorted_suffixes(text, window, scratch):
        # A group may span blocks, so carry over the earliest position of the previous block's last group.
        positions = np.append(prev_earliest, positions)
        is_group_start = np.append(True, lcp < window)
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        is_duplicate[
            positions[positions != earliest[np.cumsum(is_group_start) - 1]]
        ] = True
        prev_earliest = earliest[-1]
    return is_duplicate


def _iter_first_seen_ranges(
    shard: Iterator[pa.RecordBatch], window: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of first-occurrence windows in a shard. Its fragments must be in corpus order."""
    with scratch.file() as metadata_file:

        def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
            strings = from_binary(batch["bytes"])
            pickle.dump(
                (batch["document"], batch["start"].to_numpy(), strings.lengths),
                metadata_file,
            )
            return np.insert(
                strings.values.astype(np.uint16) + 1, strings.offsets[1:], SEPARATOR
            )

        is_duplicate = _duplicate_window_mask(
            scratch.joined(map(encode_batch, shard), np.uint16), window, scratch
        )
        metadata_file.seek(0)
        while len(is_duplicate):
            documents, fragment_starts, lengths = pickle.load(metadata_file)
            offsets = lengths_to_offsets(lengths + 1)
            batch_mask, is_duplicate = (
                Ragged(is_duplicate[: offsets[-1]], offsets),
                is_duplicate[offsets[-1] :],
            )
            is_window_start = np.zeros(offsets[-1], bool)
            is_window_start[spread(offsets[:-1], lengths - (window - 1))] = True
            starts, ends = batch_mask.runs(is_window_start & ~batch_mask.values)
            rows = batch_mask.row_at(starts)
            shift = (fragment_starts - offsets[:-1])[rows]
            columns = [
                documents.take(rows),
                (starts + shift).astype(np.int32),
                (ends + shift).astype(np.int32),
            ]
            yield pa.record_batch(columns, ["document", "start", "end"])


def _windows_to_byte_ranges(window_ranges: Column, window: int) -> Column:
    """Convert sorted window ranges to the byte ranges they cover, merging any that overlap or are adjacent."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] + (window - 1) < right["start"], lit(True))

    first_ranges = F.filter(
        window_ranges, lambda current, i: has_gap(get(window_ranges, i - 1), current)
    )
    last_ranges = F.filter(
        window_ranges, lambda current, i: has_gap(current, get(window_ranges, i + 1))
    )
    return zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: struct(
            first["start"].alias("start"), (last["end"] + (window - 1)).alias("end")
        ),
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    kept_segments = zip_with(
        array_prepend(ranges["end"], 0),
        array_append(ranges["start"], octet_length(text)),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(kept_segments, "").cast("binary")


def _remove_duplicate_windows(
    documents: DataFrame, first_seen_df: DataFrame, window: int
) -> DataFrame:
    df, temp_name = join_document_results(documents, first_seen_df)
    ranges = col(temp_name)
    df = df.withColumn(
        temp_name,
        once(
            _complement_window_ranges(
                ranges["starts"], ranges["ends"], null_to_empty("text"), window
            )
        ),
    )
    df = df.withColumn(temp_name, once(_windows_to_byte_ranges(ranges, window)))
    kept_bytes = transform(
        array(_text_as_bytes()), lambda text: _remove_byte_ranges(text, ranges)
    )[0]
    return with_struct_fields(
        df, struct(ranges.alias("removed"), kept_bytes.alias("kept"))
    ).drop(temp_name)
