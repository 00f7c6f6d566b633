"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first so that a toxic document cannot be kept as the representative of a
near-duplicate cluster. PII is masked only after all matching stages, which need the original text.
Each stage's output is written to Parquet and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wiretally.llm.corpus import read_corpus_table, saved
from wiretally.llm.decontamination import drop_contaminated
from wiretally.llm.packing import pack_documents
from wiretally.llm.personal_data import mask_personal_data
from wiretally.llm.queries import training_labels
from wiretally.llm.simhash import drop_near_duplicates
from wiretally.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on `docs` and their labels, then drop flagged rows. Null text is treated as empty."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, also dropping exact duplicates. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute `n_chars` without dropping any rows. Null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with a sequence ID and offset. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_quotations),
    ("pii", with_personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
