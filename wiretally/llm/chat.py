"""Chat formatting by prefix-target expansion, in built-in expressions only.

A turn is written as `<|im_start|>role`, a line end, its text, `<|im_end|>` and a line end. Inside roles
and texts, one more backslash is put between every `<` and the `|` that follows it after any
backslashes. So no text can forge a control string, and all other text is left as it is.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from wiretally.llm.corpus import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _encode_role(role: Column) -> Column:
    """A role ends with its line, so its own line ends are written as in a URL."""
    return regexp_replace(
        regexp_replace(escape_special_tokens(role), "%", "%25"), "\n", "%0A"
    )


def _decode_role(line: Column) -> Column:
    return unescape_special_tokens(
        regexp_replace(regexp_replace(line, "%0A", "\n"), "%25", "%")
    )


def prefix_target_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """One training example for each reply: all turns up to it, of which only its text is trainable.

    `turns` has `conv_id, turn, role, text`; other columns are ignored. Returns `conv_id`, `n_turns` (which
    also numbers a conversation's examples), the formatted `text`, and its loss mask `loss_start, loss_end`
    in code points from 0, end exclusive. With `keep_unanswered`, a conversation that does not end in a
    reply gets one more example, which holds all its turns and has an empty mask.

    A null role or text is empty. Null turn numbers come last, ties are ordered by role and text, and
    repeated rows are all kept. Rows with a null `conv_id` are one conversation. No rows give no rows.
    A conversation is gathered in one task, since its last example holds all of it; it may have 2 GB.
    """
    filled = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    body = escape_special_tokens(col("text"))
    formatted = concat(
        lit(TURN_START), _encode_role(col("role")), lit("\n"), body, lit(TURN_END)
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    placed = filled.select(
        "conv_id",
        struct(
            row_number().over(in_order).cast("bigint").alias("n_turns"),
            F.sum(length(formatted))
            .over(in_order.rowsBetween(Window.unboundedPreceding, 0))
            .alias("end"),
            when(col("role") == target_role, length(body)).alias("reply_length"),
            formatted.alias("formatted"),
        ).alias("turn"),
    )
    conversations = placed.groupBy("conv_id").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    candidates = conversations.select(
        "conv_id", col("turns.formatted").alias("all_turns"), inline("turns")
    )
    is_wanted = col("reply_length").isNotNull() | (
        (col("n_turns") == size("all_turns")) & keep_unanswered
    )
    loss_end = col("end") - len(TURN_END)
    return candidates.where(is_wanted).select(
        "conv_id",
        "n_turns",
        array_join(F.slice("all_turns", 1, col("n_turns").cast("int")), "").alias(
            "text"
        ),
        (loss_end - coalesce("reply_length", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(text: Column) -> Column:
    """The original turns of a formatted text, as an array of `role, text`."""

    def parsed(turn: Column) -> Column:
        line = substring_index(turn, "\n", 1)
        body = substring(
            turn, length(line) + 2, length(turn) - length(line) - (1 + len(TURN_END))
        )
        return struct(
            _decode_role(line).alias("role"),
            unescape_special_tokens(body).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_START)), ""), parsed)


def trainable_text() -> Column:
    """The original text under an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return unescape_special_tokens(substring("text", start + 1, end - start))
