"""Span-level language identification.

Each word's script determines its candidate languages, which are scored with naive Bayes over hashed
character n-grams. Viterbi decoding then selects the highest-scoring language sequence. Every
language switch is penalized, so a sentence in another language starts a new span but a single
outlier word does not.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretally.llm.batches import (
    to_list_array,
    apply_text_udf,
    sanitize_utf8,
    to_struct_array,
    aggregate_counts,
)
from wiretally.llm.corpus import with_struct_fields
from wiretally.llm.ragged import (
    Ragged,
    TokenizedBatch,
    build_char_class_mask,
    to_code_points,
    factorize_rows,
    lengths_to_offsets,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode scripts the model distinguishes. Letters from all other scripts share one extra class.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew "
    "Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Sinhala Tamil Telugu Thai Tibetan"
).split()
_OUTSIDE, _MARK, _OTHER_SCRIPT = range(3)
_N_CLASSES = _OTHER_SCRIPT + 1 + len(SCRIPTS)
_MIN_SCRIPT_SHARE = 0.02

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
# Maximum per-word penalty for a language that uses the word's script, and for one that does not.
_WORD_LIMIT, _RULED_OUT = 6.0, 1e4


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class: a letter's script, `_MARK` or `_OUTSIDE`."""
    is_letter = build_char_class_mask(r"\p{L}")
    class_table = (
        is_letter * _OTHER_SCRIPT + build_char_class_mask(r"\p{M}") * _MARK
    ).astype(np.uint8)
    for class_id, script in enumerate(SCRIPTS, _OTHER_SCRIPT + 1):
        class_table[is_letter & build_char_class_mask(rf"\p{{Script={script}}}")] = (
            class_id
        )
    return class_table


def _words(texts: pa.Array, class_table: np.ndarray) -> tuple[TokenizedBatch, Ragged]:
    """Tokenize into words that start with a letter, and return them with the lowercased texts."""
    lowered = to_code_points(pc.utf8_lower(texts))
    char_classes = class_table.take(lowered.values)
    in_word = char_classes != _OUTSIDE
    for start, end in zip(*lowered.runs(char_classes == _MARK)):
        if (
            char_classes[start - 1] == _OUTSIDE
            or start == lowered.offsets[lowered.row_at(start)]
        ):
            in_word[start:end] = False
    return split_words(lowered, in_word), lowered


def _ngram_buckets(words: Ragged) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets for each n-gram order, and each word's offset into them.

    One n-gram ends at each character, and one more at the end-of-word marker.
    """
    symbols = np.insert(words.values, words.offsets[1:], 0)
    multiplier = np.uint32(0x9E3779B1)
    in_word = symbols[:-1] != 0
    prefix_hashes = np.zeros_like(symbols)
    buckets = []
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        hashes = (prefix_hashes + symbols + np.uint32(order << 24)) * multiplier
        buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
        prefix_hashes[1:] = (hashes ^ buckets[-1])[:-1] * in_word
    return buckets, words.offsets + np.arange(len(words.offsets))


class LanguageModel(NamedTuple):
    """N-gram log-probabilities by bucket and language, and the candidate languages for each script."""

    languages: list[str]
    classes: np.ndarray
    gram_scores: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: Ragged) -> np.ndarray:
        """Return each word's per-language scores, relative to its best-scoring candidate language."""
        buckets, offsets = _ngram_buckets(words)
        char_scores = sum(self.gram_scores.take(bucket, axis=0) for bucket in buckets)
        # All n-gram orders cover the same characters, so average them to avoid overcounting.
        scores = np.add.reduceat(char_scores, offsets[:-1]) / _MAX_NGRAM_ORDER
        is_candidate = self.candidates[self.classes[words.values[words.offsets[:-1]]]]
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(
            is_candidate, np.maximum(scores, -_WORD_LIMIT), np.float32(-_RULED_OUT)
        )


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Fit a model from script and n-gram counts over the full `text` of rows with a non-null `lang`.

    With no labelled rows, the model contains only `und`. Raises ValueError if there are more than
    `MAX_LANGUAGES` distinct labels.
    """
    labelled_df = documents.where(col("lang").isNotNull()).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    languages = [
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages, class_table, width = (
        languages or [UNDETERMINED],
        _build_char_class_table(),
        _N_BUCKETS + _N_CLASSES,
    )

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((len(languages), width), np.int64)
        for lang in pc.unique(batch["lang"]).to_pylist():
            words, _ = _words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), class_table
            )
            vocab, word_ids = factorize_rows(words.spellings)
            word_counts = np.bincount(word_ids)
            row = counts[languages.index(lang)]
            weights = np.repeat(word_counts, vocab.lengths + 1)
            row[:_N_BUCKETS] = sum(
                np.bincount(bucket, weights, _N_BUCKETS)
                for bucket in _ngram_buckets(vocab)[0]
            )
            row[_N_BUCKETS:] = np.bincount(
                class_table[vocab.values],
                np.repeat(word_counts, vocab.lengths),
                _N_CLASSES,
            )
        return counts.ravel()

    ngram_counts, script_counts = np.split(
        aggregate_counts(labelled_df, len(languages) * width, count_features)
        .reshape(-1, width)
        .T,
        [_N_BUCKETS],
    )
    # Smooth all languages by the same probability so that unseen n-grams do not favour those with little data.
    gram_scores = np.log(
        ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1) + 0.01 / _N_BUCKETS
    )
    candidates = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        languages,
        class_table,
        np.ascontiguousarray(gram_scores, np.float32),
        candidates,
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best label for every word in a batch of texts. `offsets` gives each text's first row in `scores`."""
    lengths = np.diff(offsets)
    # Use a time-major layout with the longest text first, so the active texts at each step form a prefix.
    batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[
        np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    ] + np.repeat(ranks, lengths)
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, packed_indices] = scores.T
    prev_scores = np.zeros((len(path_scores), len(lengths)), scores.dtype)
    for start, end in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
        step_scores = path_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -switch_penalty)

    # Backtrack, keeping each label until a word where the best label beats it by more than the switch penalty.
    path_scores = path_scores.take(packed_indices, axis=1)
    switch_points = np.append(-1, np.flatnonzero(path_scores < -switch_penalty))
    labels = np.zeros(len(scores), np.int64)
    span_starts = np.zeros(len(scores), np.int64)
    first_words = offsets[:-1][lengths > 0]
    last_words = offsets[1:][lengths > 0] - 1
    while len(last_words):
        label = path_scores[:, last_words].argmax(axis=0)
        row_start = label * len(scores)
        starts = np.maximum(
            first_words,
            switch_points[switch_points.searchsorted(row_start + last_words) - 1]
            - row_start
            + 1,
        )
        labels[starts], span_starts[starts] = label, starts
        first_words, last_words = (
            first_words[starts > first_words],
            starts[starts > first_words] - 1,
        )
    return labels[np.maximum.accumulate(span_starts)]


def _label_texts(texts: pa.Array, model: LanguageModel, switch_penalty: float) -> list:
    words, lowered = _words(texts, model.classes)
    vocab, word_ids = factorize_rows(words.spellings)
    scores = model.word_scores(vocab).take(word_ids, axis=0)
    labels = viterbi(scores, words.offsets, switch_penalty)

    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    rows = lowered.row_at(words.starts[first_words])
    span_labels = labels[first_words]
    span_scores = np.add.reduceat(scores, first_words).astype(np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[
        np.arange(len(likelihoods)), span_labels
    ] / likelihoods.sum(axis=1)
    letter_counts = np.diff(words.spellings.offsets[boundaries])
    weighted_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(weighted_counts, (rows, span_labels), letter_counts * confidence)

    total_letters = np.bincount(rows, letter_counts, len(texts))
    languages = pa.array([*model.languages, UNDETERMINED])
    spans = to_struct_array(
        lang=languages.take(span_labels),
        start=words.starts[first_words] - lowered.offsets[rows],
        end=words.starts[last_words]
        + words.spellings.lengths[last_words]
        - lowered.offsets[rows],
    )
    return [
        languages.take(
            np.where(
                total_letters > 0, weighted_counts.argmax(axis=1), len(model.languages)
            )
        ),
        weighted_counts.max(axis=1) / np.maximum(total_letters, 1),
        to_list_array(rows, len(texts), spans),
    ]


def label_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add the dominant language `lang_pred`, its `score`, and `spans` of `lang, start, end` in code points.

    The score is the fraction of letters in spans of that language, with each span weighted by its
    confidence. Ties are broken alphabetically. Text that is null or has no letters is labelled `und`, with
    a score of 0 and no spans. If no language uses a script, all languages are candidates for it. Only the
    `text` column is read.
    """
    schema = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"
    # Limit memory use: a slice holds a few scores per letter per language.
    slice_bytes = (8 << 20) // max(4, len(model.languages))
    return with_struct_fields(
        documents,
        apply_text_udf(
            "text",
            schema,
            lambda: lambda texts: _label_texts(texts, model, switch_penalty),
            slice_bytes,
        ),
    )
