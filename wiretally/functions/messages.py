"""Format and parse alert messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    instr,
    lit,
    md5,
    regexp_replace,
    size,
    split,
    substr,
    substring_index,
    try_element_at,
    when,
)

from wiretally.functions.limits import LIMIT, THRESHOLD

# Consumers of the alerts topic expect an ID, a space, then a body in this format.
BODY_FORMAT = "%s for %s %s ms FactValue=%s, ThresholdValue=%s, Period = %s"
THRESHOLD_WORD, LIMIT_WORD = "Threshold", "Limit"
BREACH_WORD, RECOVERY_WORD = "Exceeded", "Norm"

_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_LABEL = f"(?:{THRESHOLD_WORD}|{LIMIT_WORD})(?:{BREACH_WORD}|{RECOVERY_WORD})"
_INTEGER = "-?[0-9]{1,13}"
_DECIMAL = r"-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?"
_BODY = BODY_FORMAT % (_LABEL, "[^ ]+", _INTEGER, _INTEGER, _DECIMAL, _INTEGER)
_WORDS_BEFORE_HOST, _WORDS_AFTER_HOST = 3, 7


def alert_label() -> Column:
    """Build a label such as `ThresholdExceeded` or `LimitNorm` from `limit_type` and `breached`."""
    return concat(
        when(col("limit_type") == THRESHOLD, THRESHOLD_WORD).otherwise(LIMIT_WORD),
        when(col("breached"), BREACH_WORD).otherwise(RECOVERY_WORD),
    )


def alert_id() -> Column:
    """Build a deterministic, name-based UUID from the rule and tick, so redelivered alerts keep their ID."""
    digest = md5(concat_ws("|", "limit_type", "tick_ms", "host_ip"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def alert_message() -> Column:
    """Format the message published for an alert or recovery."""
    fields = ("host_ip", "tick_ms", "fact_value", "limit_value", "period_s")
    return format_string(f"%s {BODY_FORMAT}", alert_id(), alert_label(), *fields)


def is_well_formed(message: Column) -> Column:
    """Return whether an untrusted message exactly matches the expected format. Never null."""
    return coalesce(message.rlike(rf"\A{_UUID} {_BODY}\z"), lit(False))


def message_fields(message: Column) -> list[Column]:
    """Parse a message into typed columns.

    Tokens are indexed from both ends, so an address containing spaces is preserved.
    """
    tokens = split(message, " ")
    label = get(tokens, 1)
    host_token_count = greatest(
        size(tokens) - _WORDS_BEFORE_HOST - _WORDS_AFTER_HOST, lit(0)
    )

    def parse_number(position_from_end: int, data_type: str) -> Column:
        token = try_element_at(tokens, lit(-position_from_end))
        return substring_index(substring_index(token, "=", -1), ",", 1).try_cast(
            data_type
        )

    return [
        array_join(
            F.slice(tokens, _WORDS_BEFORE_HOST + 1, host_token_count), " "
        ).alias("host_ip"),
        when(label.startswith(THRESHOLD_WORD), THRESHOLD)
        .otherwise(LIMIT)
        .alias("limit_type"),
        parse_number(7, "bigint").alias("tick_ms"),
        label.endswith(BREACH_WORD).alias("breached"),
        get(tokens, 0).alias("alert_id"),
        parse_number(5, "bigint").alias("fact_value"),
        parse_number(4, "double").alias("limit_value"),
        parse_number(1, "bigint").alias("period_s"),
    ]


def message_body(message: Column) -> Column:
    """Strip the leading ID from a message."""
    return substr(message, instr(message, " ") + 1)
