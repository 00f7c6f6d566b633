"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII types: at-signs, digits, plus signs, URL
schemes and context keywords. Parsers (`anchor_parsers`) run only around anchors, to determine span
boundaries and validate the value. Rows are processed independently, without a shuffle.
"""

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wiretally.functions.evaluation import once
from wiretally.llm.anchor_parsers import PII_TYPES
from wiretally.llm.batches import apply_text_udf
from wiretally.llm.corpus import with_struct_fields

Span = tuple[str, int, int]


class PiiScanner:
    """Scans text with an Aho-Corasick automaton that maps each anchor to its candidate PII types."""

    def __init__(self):
        type_ids_by_anchor = defaultdict(list)
        for type_id, pii_type in enumerate(PII_TYPES):
            for anchor in pii_type.anchors:
                type_ids_by_anchor[anchor].append(type_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, type_ids in type_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), type_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        cursors, matches = [0] * len(PII_TYPES), []
        for anchor_last, (length, type_ids) in self._anchors.iter(text):
            anchor_start = anchor_last + 1 - length
            for type_id in type_ids:
                if anchor_start >= cursors[type_id]:
                    start, end, is_valid = PII_TYPES[type_id].parse(
                        text, anchor_start, anchor_last + 1, cursors[type_id]
                    )
                    cursors[type_id] = end
                    if is_valid:
                        matches.append((start, type_id, end))
        return [
            (PII_TYPES[type_id].name, start, end)
            for start, type_id, end in sorted(matches)
        ]

    def masked(self, text: str) -> str | None:
        """Replace each group of overlapping spans with a placeholder such as `[EMAIL]`. Return None if there is no PII."""
        parts, cursor = [], 0
        for type_name, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{type_name.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else None


def _make_scanner_worker_factory(method):
    def create_worker():
        scanner = PiiScanner()

        def scan(texts: pa.Array) -> list[list]:
            return [[method(scanner, text) for text in texts.to_pylist()]]

        return scan

    return create_worker


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind, start, end` of every PII match in the full `text`.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by `PII_TYPES` order.
    Each type yields its leftmost non-overlapping matches, and candidates that fail validation are dropped
    entirely. Spans of different types may overlap. Null or empty text has no spans. Only `text` is read.
    """
    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return with_struct_fields(
        documents,
        apply_text_udf("text", schema, _make_scanner_worker_factory(PiiScanner.spans)),
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII spans in `text` with placeholders. Texts without PII, including nulls, are left unchanged."""
    masked = apply_text_udf(
        "text", "masked string", _make_scanner_worker_factory(PiiScanner.masked)
    )["masked"]
    return documents.withColumn("text", once(coalesce(masked, "text")))
