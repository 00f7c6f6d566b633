"""Ragged arrays that store text batches in flat NumPy buffers, avoiding Python loops over words or characters."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Odd 64-bit multipliers: the polynomial hash base and the final mixing constant.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def iter_batch_slices(sizes, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class Ragged(NamedTuple):
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Gather the given ranges of `values` into a new ragged array, one row per range."""
        return Ragged(self.values[spread(starts, lengths)], lengths_to_offsets(lengths))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of True in `mask`, split at row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def from_binary(rows: pa.Array, dtype=np.uint8) -> Ragged:
    """Return a zero-copy ragged view of an Arrow string or binary array."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def to_code_points(texts: pa.Array) -> Ragged:
    utf32_bytes = str(from_binary(texts).values, "utf-8").encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32_bytes, np.uint32),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def build_char_class_mask(pattern: str) -> np.ndarray:
    """Build a boolean mask, indexed by code point, for a `regex` character class such as `\\p{L}`."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(characters), bool)
    for match in regex.finditer(f"{pattern}+", characters):
        mask[match.start() : match.end()] = True
    return mask


def factorize_rows(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    encoded = rows.to_binary().dictionary_encode()
    return (
        from_binary(encoded.dictionary, rows.values.dtype),
        encoded.indices.to_numpy(),
    )


class TokenizedBatch(NamedTuple):
    """The words in a batch, their start offsets within it, and the index of each text's first word."""

    spellings: Ragged
    starts: np.ndarray
    offsets: np.ndarray


def split_words(texts: Ragged, is_word_char: np.ndarray) -> TokenizedBatch:
    """Split texts into words using a boolean mask of word characters."""
    starts, ends = texts.runs(is_word_char)
    words = Ragged(texts.values[is_word_char], lengths_to_offsets(ends - starts))
    return TokenizedBatch(words, starts, np.searchsorted(starts, texts.offsets))


def hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each range of `values`. The high bits are the best mixed."""
    powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
    powers *= values
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers, out=prefix_sums[1:])
    inverse_factors = np.full(len(values) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    inverse_factors[0] = _HASH_MIX_MULTIPLIER
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_factors.cumprod()[starts]
