"""The stages in a row, on recorded documents and on some odd ones that are made up for the test."""

from pyspark.sql.functions import coalesce, desc, lit

import corpus_pipeline
from tests.llm.building import generate_text, with_conflicting_columns
from tests.llm.test_packing import requires_tokenizers
from wiretally.llm.corpus import SCHEMAS, read_corpus_table, saved

pytestmark = requires_tokenizers


def test_each_stage_affects_only_its_target_rows(spark, recorded_tables):
    benchmark_text = read_corpus_table(spark, recorded_tables, "benchmark").first().text
    texts = {
        -1: generate_text(1, 40) + " you 1d10t, you s t u p i d l0ser",
        -2: generate_text(2, 60_000) + " more",
        -3: generate_text(2, 60_000),
        -4: f"{generate_text(4, 80)} {benchmark_text}",
        -5: "write to jo@example.org",
        -6: None,
        None: generate_text(7, 40),
    }
    edge_cases_df = spark.createDataFrame(
        [(*row, None, None, None) for row in texts.items()] * 2, SCHEMAS["documents"]
    )
    docs_df = read_corpus_table(spark, recorded_tables, "documents").union(
        edge_cases_df
    )
    docs_df = with_conflicting_columns(docs_df)
    rows_by_stage = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = saved(stage(spark, docs_df, recorded_tables), name)
        rows_by_stage[name] = (
            docs_df.where(coalesce("doc_id", lit(-1)) < 0)
            .orderBy(desc("doc_id"))
            .collect()
        )

    assert [[row.doc_id for row in rows] for rows in rows_by_stage.values()] == [
        [-2, -2, -3, -3, -4, -4, -5, -5, -6, -6, None, None],
        [-3, -4, -5, -6, None],
        *[[-3, -5, -6, None]] * 2,
        [*[-3] * -(-rows_by_stage["packing"][0].doc_tokens // 4096), -5, -6, None],
    ]
    assert [(row.text, row.n_chars) for row in rows_by_stage["pii"][1:3]] == [
        ("write to [EMAIL]", 16),
        (None, None),
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
