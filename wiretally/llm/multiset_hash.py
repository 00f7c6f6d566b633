"""Document fingerprints that add up, in built-in expressions only.

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the sum of those vectors
modulo 2^16, as in the lattice hash of Bellare and Micciancio (1997). It ignores the order of the
paragraphs but not their number, and an edit is applied by adding and subtracting the paragraphs that
changed, without reading the others.

A lane of one paragraph is an odd number from -15 to 15, taken from one hex digit of its SHA-512.
With summands so small the sum is also a random projection of the paragraph counts, which is what
lets two fingerprints tell how alike their documents are. Accidental collisions are negligible; the
fingerprint is not meant to withstand someone who constructs them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    conv,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    shiftright,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from wiretally.llm.corpus import null_to_empty

LANES = 128
_LANE_DIGITS = 4
_MODULUS = 16**_LANE_DIGITS
_WORD_DIGITS = 8


def _hex_to_long(hex_digits: Column) -> Column:
    return conv(hex_digits, 16, 10).cast("bigint")


def _evaluate_once(value: Column, expression) -> Column:
    """`expression(value)`, with `value` computed once."""
    return transform(array(value), expression)[0]


def _parse_hex_fields(hex_digits: Column, width: int) -> Column:
    """The `LANES` numbers of `width` digits each in a hex string, parsed a machine word at a time."""
    starts = sequence(lit(1), lit(LANES * width), lit(_WORD_DIGITS))
    shifts = range(4 * (_WORD_DIGITS - width), -1, -4 * width)

    def words(digits: Column) -> Column:
        return transform(
            starts,
            lambda start: _hex_to_long(
                substring(digits, start, _WORD_DIGITS).cast("string")
            ),
        )

    def split(word: Column) -> Column:
        return array(
            *(shiftright(word, shift).bitwiseAND(16**width - 1) for shift in shifts)
        )

    return flatten(transform(_evaluate_once(hex_digits.cast("binary"), words), split))


def _encode_lanes(lanes: Column) -> Column:
    digits = transform(
        lanes,
        lambda lane: lpad(F.hex(lane.bitwiseAND(_MODULUS - 1)), _LANE_DIGITS, "0"),
    )
    return lower(array_join(digits, ""))


def _decode_lanes(fingerprint: Column) -> Column:
    """The lanes as signed numbers."""
    half = _MODULUS // 2
    return transform(
        _parse_hex_fields(fingerprint, _LANE_DIGITS),
        lambda lane: lane.bitwiseXOR(half) - half,
    )


def compute_fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """512 hex digits for the multiset of a text's non-empty paragraphs. `separator` is a regular expression.

    A null or empty text has the fingerprint of all zeros.
    """

    def summed(paragraphs: Column) -> Column:
        digit_sums = aggregate(
            paragraphs,
            array_repeat(lit(0).cast("bigint"), LANES),
            lambda sums, paragraph: zip_with(
                sums, _parse_hex_fields(sha2(paragraph, 512), 1), lambda a, b: a + b
            ),
        )
        return _encode_lanes(
            transform(
                digit_sums,
                lambda total: 2 * total - 15 * size(paragraphs).cast("bigint"),
            )
        )

    return _evaluate_once(
        array_remove(F.split(null_to_empty(text), separator), ""), summed
    )


def add_fingerprint(fingerprint: Column, addition: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint `addition` were put in anywhere."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(fingerprint), _decode_lanes(addition), lambda a, b: a + b
        )
    )


def subtract_fingerprint(fingerprint: Column, removal: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint `removal` were taken out."""
    return _encode_lanes(
        zip_with(_decode_lanes(fingerprint), _decode_lanes(removal), lambda a, b: a - b)
    )


def estimate_similarity(one: Column, other: Column) -> Column:
    """An estimate of the share of paragraphs that two documents have in common, good to about 0.05.

    It is the Tanimoto coefficient of the two vectors, not below 0, and exactly 1 for equal fingerprints
    only. Lanes wrap once a paragraph is repeated some 2,000 times, which spoils the estimate but not equality.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a * b)
        return aggregate(
            products, lit(0).cast("bigint"), lambda total, product: total + product
        )

    def tanimoto(pair: Column) -> Column:
        sizes = dot(pair[0], pair[0]) + dot(pair[1], pair[1])
        return _evaluate_once(
            dot(pair[0], pair[1]),
            lambda shared: greatest(shared, lit(0)) / (sizes - shared),
        )

    return when(one == other, 1.0).otherwise(
        _evaluate_once(array(_decode_lanes(one), _decode_lanes(other)), tanimoto)
    )


def with_fingerprints(
    documents: DataFrame, text: str = "text", into: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each whole text. Rows are independent, so repeats and null ids need no care."""
    return documents.withColumn(into, compute_fingerprint(text))
