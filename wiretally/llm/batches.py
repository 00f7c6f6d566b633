"""Helpers for applying NumPy or Python code to a text column in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wiretally.llm.corpus import null_to_empty
from wiretally.llm.ragged import iter_batch_slices

SLICE_BYTES = 2 << 20

TextWorker = Callable[[pa.Array], Sequence]


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts, about `slice_bytes` each. A single text is never split."""
    return iter_batch_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def apply_text_udf(
    text: Column | str,
    schema: str,
    worker_factory: Callable[[], TextWorker],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct from each full text with an Arrow UDF, without a shuffle.

    Each task calls `worker_factory` once. The worker receives slices of texts cleaned by `sanitize_utf8`
    and returns one list or array per field of `schema`.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def build_struct(columns: Sequence) -> pa.Array:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = worker_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    build_struct(worker(texts[chunk]))
                    for chunk in iter_slices(texts, slice_bytes)
                ]
            )

    return process_batches(sanitize_utf8(text))


def aggregate_counts(
    df: DataFrame, n_counters: int, count_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum `n_counters` counters over all rows. `count_fn` returns the counts for a batch with a `text` column.

    Each task pre-aggregates its partition and emits only nonzero counters, so neither the per-task
    shuffle output nor the result collected to the driver grows with the corpus.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_counters, np.int64)
        for batch in (
            batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
        ):
            totals += count_fn(batch)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"counter": nonzero_indices, "n": totals[nonzero_indices]}
        )

    aggregated = (
        df.mapInArrow(count_partition, "counter bigint, n bigint")
        .groupBy("counter")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(n_counters, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return totals


def to_list_array(
    row_indices: np.ndarray, n_rows: int, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group `values` into `n_rows` lists by `row_indices`, which must be sorted in ascending order."""
    return pa.LargeListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
