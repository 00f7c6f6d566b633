"""Corpus table schemas and DataFrame helpers shared by all operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    struct,
    xxhash64,
)

from wiretally.sources.tables import get_table_path
from wiretally.storage.workspace import create_workspace, materialize_to_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from `data_dir`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def document_key() -> Column:
    """Return the document join key. A text hash distinguishes different texts with duplicate or null IDs."""
    return struct("doc_id", xxhash64(null_to_empty("text")).alias("digest"))


def is_held_out() -> Column:
    """Return whether a row is in the holdout split, the third of IDs never used in training. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `rows` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in excluded
    ]


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing = {name.lower() for name in rows.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The `inline` generator ensures the struct is evaluated only once."""
    field_names = rows.select(struct_col).schema[0].dataType.names
    return rows.select(*columns_except(rows, field_names), inline(array(struct_col)))


def join_document_results(
    documents_df: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `results_df` on its `document` key, adding each result as a struct (null if unmatched).

    Returns the joined DataFrame and the name of the new column.
    """
    result_col = unique_column_name(documents_df, "found")
    packed_df = results_df.select(struct("*").alias(result_col))
    return (
        documents_df.join(
            packed_df, document_key() == col(result_col)["document"], "left"
        ),
        result_col,
    )


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared workspace.

    Upstream shuffle files are not needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_to_parquet(rows, create_workspace(spark, purpose))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
