"""Readers for manually edited settings in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    posexplode,
    schema_of_variant,
    split,
    struct,
    to_json,
    when,
)

from wiretally.functions.evaluation import once
from wiretally.sources.tables import SCHEMAS

# Schema of a settings line. The address is read as a variant because a string field
# would also accept numbers and objects.
LINE_SCHEMA = "hostIp variant, limitType int, value double, period bigint"

TABLE_PREFIX = "table:"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_json_line(line: Column) -> Column:
    """Parse a line, wrapping it in an outer object so that trailing text is not silently ignored."""
    wrapped_json = concat(lit('{"setting":'), line, lit("}"))
    return from_json(
        wrapped_json,
        f"setting struct<{LINE_SCHEMA}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_line(line: Column, parsed: Column) -> Column:
    is_single_value = json_array_length(concat(lit("["), line, lit("]"))).eqNullSafe(1)
    address_type = coalesce(schema_of_variant(parsed["setting"]["hostIp"]), lit("VOID"))
    return (
        parsed["unreadable"].isNull()
        & parsed["setting"].isNotNull()
        & address_type.isin("STRING", "VOID")
        & is_single_value
    )


def parse_settings_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-blank line of `file_text` into a typed row.

    `good` is true if the line is a single JSON object whose known fields are correctly typed or
    null. Invalid lines have null settings fields. `line_no` includes blank lines.
    Lines are rebalanced across partitions before parsing to avoid skew from large files.
    """
    line = col("line")
    parsed = col("parsed")
    is_valid = col("good")
    setting = parsed["setting"]
    return (
        files_df.select(
            "file_id", posexplode(split("file_text", r"\r?\n")).alias("index", "line")
        )
        .where(line.rlike(r"[^ \t]"))
        .hint("rebalance")
        .withColumn("parsed", once(_parse_json_line(line)))
        .withColumn("good", once(_is_valid_line(line, parsed)))
        .select(
            "file_id",
            (col("index") + 1).alias("line_no"),
            "good",
            when(is_valid, setting["hostIp"].try_cast("string")).alias("host_ip"),
            when(is_valid, setting["limitType"]).alias("limit_type"),
            when(is_valid, setting["value"]).alias("limit_value"),
            when(is_valid, setting["period"]).alias("period_s"),
        )
    )


def serialize_settings_row(*extra_keys: str) -> Column:
    """Serialize a settings row as a JSON line. Monitors ignore `extra_keys`."""
    setting = struct(
        col("host_ip").alias("hostIp"),
        col("limit_type").alias("limitType"),
        col("limit_value").alias("value"),
        col("period_s").alias("period"),
        *extra_keys,
    )
    return to_json(setting, {"ignoreNullFields": "false"})


def read_json_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read settings from a JSON Lines file. Malformed lines produce rows with null settings fields.

    `path` may also be a folder of such files, provided no two files define the same rule.
    """
    files_df = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_id"), col("value").alias("file_text")
    )
    return parse_settings_lines(files_df).select(
        col("line_no").cast("bigint").alias("setting_id"),
        "host_ip",
        "limit_type",
        "limit_value",
        "period_s",
    )


def load_settings(spark: SparkSession, location: str) -> DataFrame:
    """Load settings from a catalog table (`table:NAME`), a `.parquet` path or JSON Lines."""
    if location.startswith(TABLE_PREFIX):
        return spark.table(location.removeprefix(TABLE_PREFIX))
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["host_settings"]).parquet(location)
    return read_json_settings(spark, location)
