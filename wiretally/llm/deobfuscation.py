"""Restore obfuscated words with a noisy-channel model.

Writers evade filters by substituting homoglyphs (`l0s3r`), inserting separators (`l o s e r`) or
repeating letters (`loooser`). Each run of identical characters in such a word is one lattice step, with
an arc for each candidate replacement. Viterbi decoding finds the path that minimizes the sum of the
channel cost and the character language model cost. All costs are negative natural log probabilities.
"""

import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wiretally.llm.batches import sanitize_utf8, aggregate_counts
from wiretally.llm.ragged import build_char_class_mask, to_code_points

# The model has 32 symbols: a word boundary, a-z, and five buckets shared by all other letters.
_BOUNDARY, _SYMBOL_BITS, _ORDER = 0, 5, 4
_N_SYMBOLS = 1 << _SYMBOL_BITS
_N_CONTEXTS = _N_SYMBOLS ** (_ORDER - 1)
# Approximate number of transitions per step at which vectorized code becomes faster than a loop.
_TRANSITION_THRESHOLD = 2000

Step = list[tuple[str, float]]
# Maps each context to its minimum cost and backpointer (a linked list of arcs, most recent first).
Paths = dict[int, tuple[float, tuple]]

# Maps each character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": string.ascii_lowercase,
}
_SEPARATORS = " ._*-"
# Channel model costs.
_SWAPPED, _LITERAL = 1.0, 9.0
_SPACED_OUT, _SPACER_KEPT = 0.3, 2.0
_DRAWN_OUT, _DOUBLED_UP = 1.0, 3.0

_GLYPH = r"\pL0-9@$!|+"
_DOUBLED = "(?:" + "|".join(letter * 2 for letter in string.ascii_lowercase) + ")"
_TRIPLED = "|".join(chr(code) * 3 for code in range(0x100) if chr(code).islower())
# Detects possible obfuscation. Arrow matches it against lines and words, so it must use RE2 syntax.
_OBFUSCATION_PATTERN = (
    rf"(?i)[0-9@$!|+]\pL|\pL[0-9@+|]|\pL\$\$?(?:[^$]|$)|\pL(?:[._-]|\*\*?)\pL|{_TRIPLED}|{_DOUBLED}{{3}}|ii|uu|yy"
    rf"|(?:^|[^{_GLYPH}])[\pL0-9@$](?: [\pL0-9@$!]){{2}}(?:[^{_GLYPH}]|$)"
)
_WORD = rf"[{_GLYPH}](?: [{_GLYPH}](?![\pL0-9@$])){{2,}}|[{_GLYPH}]+(?:(?:[._-]|\*\*?)[{_GLYPH}]+)*"


def _build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to model symbol, for lowercased text."""
    is_letter = build_char_class_mask(r"[\p{L}\p{M}]")
    symbols = (is_letter * (27 + np.arange(len(is_letter)) % 5)).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols


class CharacterModel:
    """Character 4-gram language model with Witten-Bell interpolation."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape((_N_SYMBOLS,) * _ORDER)
        probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for n_marginalized in reversed(range(_ORDER)):
            # Square-root damping keeps frequent words from dominating the rare ones that get obfuscated.
            damped_counts = np.sqrt(counts.sum(axis=tuple(range(n_marginalized))))
            backoff_weight = np.count_nonzero(damped_counts, axis=-1, keepdims=True) + 1
            probs = (damped_counts + backoff_weight * probs) / (
                damped_counts.sum(axis=-1, keepdims=True) + backoff_weight
            )
        self.costs = -np.log(probs).astype(np.float32).ravel()
        self.symbols = _build_symbol_table()

    @classmethod
    def fit(cls, documents_df: DataFrame) -> "CharacterModel":
        """Fit the model on n-gram counts from each full `text`. The context resets at word boundaries."""
        symbol_table = _build_symbol_table()

        def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
            texts = to_code_points(pc.utf8_lower(batch["text"]))
            symbols = np.insert(
                symbol_table.take(texts.values), texts.offsets[1:], _BOUNDARY
            )
            in_word = symbols[:-1] != _BOUNDARY
            ngrams = symbols.astype(np.int32)
            for _ in range(_ORDER - 1):
                ngrams[1:] = (ngrams[:-1] * in_word) << _SYMBOL_BITS | symbols[1:]
            return np.bincount(ngrams, minlength=_N_SYMBOLS**_ORDER)

        return cls(
            aggregate_counts(
                documents_df.select(sanitize_utf8("text").alias("text")),
                _N_SYMBOLS**_ORDER,
                count_ngrams,
            )
        )


def _repetition_cost(n_intended: int, n_observed: int) -> float:
    """Return the channel cost of a run. Doubles are usually intended; longer runs usually mean one or two letters."""
    return (
        0.0
        if n_intended == n_observed <= 2
        else _DOUBLED_UP if n_observed == 2 else _DRAWN_OUT
    )


def candidate_arcs(char: str, run_length: int) -> Step:
    """Return the candidate replacements for a run of one character, each with its channel cost."""
    if char.isalpha():
        return [
            (char * n, _repetition_cost(n, run_length))
            for n in sorted({1, min(run_length, 2), run_length})
        ]
    letters = HOMOGLYPHS.get(char, "")
    arcs = [
        (letter * n, _SWAPPED + 2 * _repetition_cost(n, run_length))
        for letter in letters
        for n in range(1, min(run_length, 2) + 1)
    ]
    if char in _SEPARATORS:
        return [*arcs, ("", _SPACED_OUT), (char * run_length, _SPACER_KEPT)]
    return [*arcs, (char * run_length, _LITERAL)]


def build_lattice(word: str) -> Iterator[Step]:
    """Yield the arcs of each lattice step. Each asterisk gets its own step, as each may mask a different letter."""
    for char, run in groupby(word):
        run_length = len(list(run))
        yield from (
            [candidate_arcs("*", 1)] * run_length
            if char == "*"
            else [candidate_arcs(char, run_length)]
        )


def _transform_and_join(
    lists: pa.Array,
    mask: pa.Array,
    transform: Callable[[list[str]], pa.Array],
    separator: str,
) -> pa.Array:
    """Apply `transform` to the flattened strings selected by `mask`, then join each list with `separator`."""
    strings = pc.replace_with_mask(
        lists.values, mask, transform(lists.values.filter(mask).to_pylist())
    )
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, strings), separator)


class Deobfuscator:
    """Decodes words that look obfuscated and passes all others through."""

    def __init__(self, model: CharacterModel):
        self._costs = memoryview(model.costs)
        self._symbols = memoryview(model.symbols)
        self._words = regex.compile(f"({_WORD})")
        self._restored_word = lru_cache(maxsize=1 << 18)(self._restore_word)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode their obfuscated words."""
        lines = pc.split_pattern(pc.utf8_lower(texts).cast(pa.string()), "\n")
        return _transform_and_join(
            lines,
            pc.match_substring_regex(lines.values, _OBFUSCATION_PATTERN),
            self._restore_lines,
            "\n",
        )

    def extend(self, context: int | np.ndarray, letters: str) -> tuple:
        """Return the context after `letters` and their language model cost, as arrays if `context` is an array."""
        ngram_costs = self._costs if isinstance(context, int) else self._costs.obj
        cost = context * 0.0
        for letter in letters:
            symbol = self._symbols[ord(letter)]
            ngram = context << _SYMBOL_BITS | symbol
            cost += ngram_costs[ngram]
            context = ngram % _N_CONTEXTS * (symbol != _BOUNDARY)
        return context, cost

    def decode(self, word: str) -> str:
        """Return the lowest-cost decoding of a word. A path is pruned only for a cheaper one ending in the same context."""
        paths: Paths = {_BOUNDARY: (0.0, ())}
        for step in build_lattice(word):
            advance = (
                self._advance
                if len(paths) * len(step) < _TRANSITION_THRESHOLD
                else self._advance_as_arrays
            )
            paths = advance(paths, step)
        _, backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self.extend(context, " ")[1],
            )
        ]
        decoded_parts = []
        while backpointer:
            letters, backpointer = backpointer
            decoded_parts.append(letters)
        return "".join(reversed(decoded_parts))

    def _advance(self, paths: Paths, step: Step) -> Paths:
        next_paths: Paths = {}
        for context, (path_cost, backpointer) in paths.items():
            for letters, channel_cost in step:
                next_context, cost = self.extend(context, letters)
                cost += path_cost + channel_cost
                if next_context not in next_paths or cost < next_paths[next_context][0]:
                    next_paths[next_context] = (cost, (letters, backpointer))
        return next_paths

    def _advance_as_arrays(self, paths: Paths, step: Step) -> Paths:
        """Vectorized `_advance`, for the hundreds of contexts that are active after two asterisks."""
        (path_costs, backpointers), (candidates, channel_costs) = zip(
            *paths.values()
        ), zip(*step)
        contexts = np.array(list(paths))
        next_contexts, costs = map(
            np.column_stack,
            zip(*(self.extend(contexts, letters) for letters in candidates)),
        )
        next_contexts, costs = (
            next_contexts.ravel(),
            (costs + np.add.outer(path_costs, channel_costs)).ravel(),
        )
        min_costs = np.full(_N_CONTEXTS, np.inf)
        np.minimum.at(min_costs, next_contexts, costs)
        best_indices = np.flatnonzero(costs == min_costs[next_contexts])
        return {
            context: (
                cost,
                (
                    candidates[transition % len(step)],
                    backpointers[transition // len(step)],
                ),
            )
            for transition, context, cost in zip(
                best_indices.tolist(),
                next_contexts[best_indices].tolist(),
                costs[best_indices].tolist(),
            )
        }

    def _restore_lines(self, lines: list[str]) -> pa.Array:
        """Decode the obfuscated words in each line. Text between words has no letters or homoglyphs, so it never matches."""
        tokens = pa.array(map(self._words.split, lines), pa.list_(pa.string()))
        is_obfuscated = pc.match_substring_regex(
            pc.utf8_rtrim(tokens.values, "!"), _OBFUSCATION_PATTERN
        )
        return _transform_and_join(
            tokens,
            is_obfuscated,
            lambda words: pa.array(map(self._restored_word, words), pa.string()),
            "",
        )

    def _restore_word(self, word: str) -> str:
        stripped = word.rstrip("!")
        return self.decode(stripped) + word[len(stripped) :]
