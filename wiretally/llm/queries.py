"""Predefined corpus reports. Each applies one operator to a full table in a data directory.

When an operator returns text or arrays, the report includes their SHA-256 digest, so that two runs
can be compared without transferring the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from wiretally.llm.anchor_parsers import CORE_PII_TYPES
from wiretally.llm.corpus import is_held_out, read_corpus_table
from wiretally.llm.decontamination import find_contamination
from wiretally.llm.languages import fit_languages, label_languages
from wiretally.llm.main_text import extract_main_text, fit_block_labeller
from wiretally.llm.packing import pack_documents
from wiretally.llm.personal_data import find_personal_data
from wiretally.llm.repeats import remove_duplicate_substrings
from wiretally.llm.simhash import cluster_near_duplicates
from wiretally.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the training split, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word count and matched items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(array_distinct(col("matches.item_id").cast("array<string>")))
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 100-byte substring deduplication removes from each document, and a digest of the rest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone number counts, along with all its PII spans."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    core_types = [pii_type.name for pii_type in CORE_PII_TYPES]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in core_types
        ),
        sha2(serialize_spans(filter_spans(*core_types)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document chunk when packed into 4,096-token sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary language and span count, using a model trained without held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return label_languages(
        documents, fit_languages(documents.where(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("bigint").alias("n_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster, linking pairs within Hamming distance 2."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
