"""Tokenize documents and split the token ids into chunks."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wiretally.llm.batches import sanitize_utf8, iter_slices
from wiretally.llm.ragged import (
    Ragged,
    from_binary,
    lengths_to_offsets,
    split_words,
    spread,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
_MAX_CACHE_BYTES = 64 << 20
_ENCODE_BATCH_BYTES = 1 << 16


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encode texts with a `tokenizers` JSON definition, without adding special tokens.

    A vocabulary with an end-of-word suffix drops whitespace and encodes each word independently. In that
    case ids are cached per word and only cache misses are tokenized, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = bool(json.loads(definition)["model"].get("end_of_word_suffix"))
        self._forget_words()

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_word:
            return self._encode_each(texts)
        utf8 = from_binary(texts)
        words = split_words(utf8, _NON_WHITESPACE_MASK.take(utf8.values))
        dict_encoded = words.spellings.to_binary().dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        ids = ids_by_word.cut(
            ids_by_word.offsets.take(word_indices),
            ids_by_word.lengths.take(word_indices),
        )
        return Ragged(ids.values, ids.offsets[words.offsets])

    def _encode_each(self, texts: pa.Array) -> Ragged:
        encoded = [pa.array([], pa.large_list(pa.uint32()))]
        for batch_slice in iter_slices(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], encoded[0].type)
            )
        id_lists = pa.concat_arrays(encoded)
        return Ragged(
            id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE),
            id_lists.offsets.to_numpy(),
        )

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the token ids of `words`, encoding and caching any misses. `words` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget_words()
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))
        uncached_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_each(uncached_words.cast(pa.large_string())).to_binary(),
            ]
        )
        return from_binary(self._ids.take(cache_indices[:-1]), TOKEN_ID_DTYPE)

    def _forget_words(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())


def token_pieces(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_token_id`, and split into chunks of at most `max_length` tokens.

    Returns `doc_id, start, length, doc_tokens, ids` per chunk, where `start` is the token offset within
    the document and `ids` holds little-endian uint32 values. A null or empty text yields one chunk
    containing only `eos_token_id`. The tokenizer file is read on the driver and broadcast.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(worker_state.value["definition"])
        encoder = worker_state.value["encoder"]
        for batch in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_slices(batch["text"])
        ):
            encoded = encoder.encode(batch["text"])
            doc_lengths = encoded.lengths + 1
            chunk_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = spread(np.zeros_like(chunk_counts), chunk_counts) * max_length
            lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
            ids = Ragged(
                np.insert(encoded.values, encoded.offsets[1:], eos_token_id),
                lengths_to_offsets(lengths),
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_lengths[doc_indices],
                ids.to_binary().cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return documents.select("doc_id", sanitize_utf8("text").alias("text")).mapInArrow(
        tokenize_batches, schema
    )
