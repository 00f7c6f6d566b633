"""Score documents for toxicity after deobfuscating their text.

The classifier first learns a lexicon of cues (words and character n-grams), each weighted by how much
more often it occurs in toxic texts. A logistic regression then scores a text by its highest-weighted
passage, so a toxic paragraph counts the same in a book as on its own, and repeating a line adds no
weight. The labels determine how much weight indicates toxicity, and the model can be interpreted as a
weighted word list.
"""

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    split,
    xxhash64,
)

from wiretally.llm.batches import apply_text_udf
from wiretally.llm.corpus import null_to_empty, saved, with_struct_fields
from wiretally.llm.deobfuscation import CharacterModel, Deobfuscator
from wiretally.llm.ragged import to_code_points

THRESHOLD = 0.7
_CUE_LENGTHS = (5, 6)
_MIN_EVIDENCE = 14.0
_PASSAGE_CHARACTERS = 3000
_PHRASE_CHARACTERS = 100
_TYPICAL_WEIGHT = 4.0
_MAX_NEWTON_ITERATIONS = 50
_L2_PENALTY = 0.05


class Lexicon(NamedTuple):
    """Cues, their counts in clean and toxic texts (`uses`), and the ratio of clean to toxic word counts."""

    cues: list[str]
    uses: np.ndarray
    clean_to_toxic: float

    def weights(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.log((counts[:, 1] * self.clean_to_toxic + 1) / (counts[:, 0] + 1)), 0
        )


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray


class _TextNormalizer:
    """Deobfuscate texts, replace non-word characters with spaces, and pad both ends with a space."""

    def __init__(self, char_model: CharacterModel):
        self._restorer = Deobfuscator(char_model)
        self._in_word = char_model.symbols > 0

    def plain(self, texts: pa.Array) -> list[str]:
        deobfuscated = to_code_points(self._restorer.restore(texts))
        masked = np.where(
            self._in_word.take(deobfuscated.values),
            deobfuscated.values,
            np.uint32(ord(" ")),
        )
        joined = str(masked, "utf-32-le")
        offsets = deobfuscated.offsets.tolist()
        return [f" {joined[start:end]} " for start, end in zip(offsets, offsets[1:])]


def _deduplicate_matches(
    text: str, matches: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Drop matches whose word was already counted with the same two neighbours within one passage."""
    last_counted, unique_matches = {}, []
    for position, cue_id in matches:
        left_context = text[max(0, position - _PHRASE_CHARACTERS) : position].split()
        trigram = (
            *left_context[-2:],
            *text[position : position + _PHRASE_CHARACTERS].split()[:1],
        )
        if (
            trigram not in last_counted
            or position - last_counted[trigram] >= _PASSAGE_CHARACTERS
        ):
            last_counted[trigram] = position
            unique_matches.append((position, cue_id))
    return unique_matches


class _CueMatcher:
    """Find all cues in a normalized text in a single Aho-Corasick pass."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        for cue_id, weight in enumerate(lexicon.weights(lexicon.uses)):
            self._automaton.add_word(lexicon.cues[cue_id], (weight, cue_id))
        self._automaton.make_automaton()

    def features(self, text: str, training_label: int | None = None) -> list[float]:
        """Compute the regression features. Training texts use leave-one-out cue weights."""
        matches = _deduplicate_matches(text, self._heaviest_of_each_word(text))
        positions, cue_ids = np.array(matches, np.int64).reshape(-1, 2).T
        counts = self._lexicon.uses[cue_ids]
        if training_label is not None:
            counts[:, training_label] = np.maximum(
                counts[:, training_label] - np.bincount(cue_ids)[cue_ids], 0
            )
        # Cube the weights so that one strong cue outweighs several weak ones.
        prefix_sums = np.append(
            0, np.cumsum((self._lexicon.weights(counts) / _TYPICAL_WEIGHT) ** 3)
        )
        passage_scores = (
            prefix_sums[positions.searchsorted(positions + _PASSAGE_CHARACTERS)]
            - prefix_sums[:-1]
        )
        return [
            1.0,
            np.log1p(passage_scores.max(initial=0)),
            np.log(min(len(text) / _PASSAGE_CHARACTERS, 1)),
        ]

    def _heaviest_of_each_word(self, text: str) -> list[tuple[int, int]]:
        """Return the end offset of each matched word and the id of its highest-weighted cue."""
        best_cues, word_end = {}, -1
        for match_end, cue in self._automaton.iter(text) if self._lexicon.cues else ():
            if match_end > word_end:
                word_end = text.index(" ", match_end)
            best_cues[word_end] = max(cue, best_cues.get(word_end, cue))
        return [(position, cue_id) for position, (_, cue_id) in best_cues.items()]


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    char_model: CharacterModel,
    sample_size: int,
) -> DataFrame:
    """Return `toxic, plain` (label and normalized text) for the `sample_size` labelled ids with the smallest hashes."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    labelled = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def init_worker():
        normalizer = _TextNormalizer(char_model)
        return lambda texts: [normalizer.plain(texts)]

    normalized_text = apply_text_udf("text", "plain string", init_worker)["plain"]
    return saved(
        deduplicated.select("toxic", normalized_text.alias("plain")), "toxicity_sample"
    )


def _lexicon(sample: DataFrame, max_cues: int) -> Lexicon:
    """Build a lexicon of words and character n-grams that are significantly overrepresented in toxic texts.

    A word is counted once per distinct pair of neighbours, so duplicate texts do not inflate the counts.
    Cues are ranked by log-likelihood ratio against the toxic/clean distribution of all words.
    """
    words = col("words")
    tokenized = sample.select(
        "toxic", explode(array(array_remove(split("plain", " "), ""))).alias("words")
    )
    exploded = tokenized.select(
        "toxic", "words", posexplode(words).alias("place", "word")
    )
    context_hash = F.hash(get(words, col("place") - 1), get(words, col("place") + 1))
    word_counts = (
        exploded.select("word", "toxic", context_hash).distinct().groupBy("word")
    )
    word_counts = saved(
        word_counts.agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean")
        ),
        "word_uses",
    )
    sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    total_toxic, total_clean = word_counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return Lexicon([], np.zeros((0, 2)), 1.0)

    padded = concat(lit(" "), "word", lit(" "))
    ngrams = [
        regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))."), 1)
        for length in _CUE_LENGTHS
    ]
    cues = word_counts.select(
        explode(array_distinct(concat(array(padded), *ngrams))).alias("cue"),
        "toxic",
        "clean",
    )
    toxic = col("toxic")
    clean = col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * log(toxic_rate / base_rate) + coalesce(
        clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    candidates = (
        cues.groupBy("cue")
        .agg(*sum_exprs)
        .where((toxic_rate > (1 + base_rate) / 2) & (llr >= _MIN_EVIDENCE))
    )
    top_cues = candidates.orderBy(llr.desc(), "cue").take(max_cues)
    counts = np.array([(row.clean, row.toxic) for row in top_cues]).reshape(-1, 2)
    return Lexicon([row.cue for row in top_cues], counts, total_clean / total_toxic)


def _predict_proba(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * coefficients).sum(axis=1) / 2)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method.

    Toxic labels that no cue explains are modelled as label noise, as they would otherwise flatten the sigmoid.
    """
    coefficients = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    noise_rate = 0.001
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = _predict_proba(features, coefficients)
        soft_labels = (
            labels * probabilities / (probabilities + noise_rate * (1 - probabilities))
        )
        noise_rate = ((labels - soft_labels).sum() + 0.1) / (len(labels) + 1)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - soft_labels) + ridge @ coefficients
        )
    return coefficients


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    max_cues: int = 2000,
) -> ToxicityModel:
    """Fit the character model on all `documents` and the classifier on at most `max_labelled` labelled ones.

    `labels` has columns `doc_id, toxic`. Labels other than 0 and 1 are ignored, and an id with conflicting
    labels is treated as toxic. If an id has several texts, only one is used. No cues are learned unless
    both classes are present. `max_cues` caps the lexicon size, keeping the cues with the highest
    log-likelihood ratio.
    """
    char_model = CharacterModel.fit(documents)
    sample = _sample_training_data(documents, labels, char_model, max_labelled)
    lexicon = _lexicon(sample, max_cues)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _CueMatcher(lexicon)
        for batch in batches:
            rows = zip(batch["toxic"].to_pylist(), batch["plain"])
            yield pa.record_batch(
                {
                    "row": [
                        [label, *matcher.features(text.as_py(), label)]
                        for label, text in rows
                    ]
                }
            )

    rows = np.array(
        sorted(
            row
            for (row,) in sample.mapInArrow(
                extract_features, "row array<double>"
            ).collect()
        )
    ).reshape(-1, 4)
    return ToxicityModel(
        char_model, lexicon, _fit_logistic_regression(rows[:, 1:], rows[:, 0])
    )


def _build_score_column(model: ToxicityModel) -> Column:
    def init_worker():
        normalizer = _TextNormalizer(model.characters)
        matcher = _CueMatcher(model.lexicon)
        return lambda texts: [
            _predict_proba(
                np.array([*map(matcher.features, normalizer.plain(texts))]),
                model.coefficients,
            )
        ]

    return apply_text_udf("text", "score double", init_worker)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the full `text` is toxic. No other column is read.

    A null text is treated as empty and scores like any short text without cues. Identical texts get
    identical scores.
    """
    return with_struct_fields(documents, _build_score_column(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    return documents.where(_build_score_column(model)["score"] < threshold)
