"""Language spans. The languages are made up for the test, from a few syllables each."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.building import documents, generate_text, with_conflicting_columns
from wiretally.llm.corpus import read_corpus_table
from wiretally.llm.languages import fit_languages, label_languages, viterbi
from wiretally.llm.queries import document_languages

SYLLABLES = {"aa": "ba ne ti or an", "bb": "sch ung ei ne ö", "cc": "да не то ра"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 50, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    return fit_languages(
        spark.createDataFrame(
            [*rows, (None, "zzz"), ("aa", None)], "lang string, text string"
        )
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 0, 5, 1, 0, 6, 2, 6, 0])
    for _ in range(10):
        scores = rng.normal(0, 2, (offsets[-1], 3))
        labels = viterbi(scores, offsets, 1.5)
        for doc_scores, doc_labels in zip(
            np.split(scores, offsets), np.split(labels, offsets)
        ):
            paths = product(range(3), repeat=len(doc_scores))
            best = max(
                paths,
                key=lambda path: sum(map(np.take, doc_scores, path))
                - 1.5 * np.count_nonzero(np.diff(path)),
            )
            assert tuple(doc_labels) == best


def test_foreign_sentence_or_script_starts_span_but_single_word_does_not(spark, model):
    first = f"{generate_text(90, 20, SYLLABLES['aa'])} schung {generate_text(91, 20, SYLLABLES['aa'])} bati"
    second = "Schungö eiung öschei"
    (row,) = label_languages(
        documents(spark, [(1, f"😀 {first}. {second}, дане!")]), model
    ).collect()
    spans = [(lang, row.text[start:end]) for lang, start, end in row.spans]
    assert spans == [("aa", first), ("bb", second), ("cc", "дане")]
    assert row.lang_pred == "aa"
    assert 0.7 < row.score < 0.95


def test_handles_edge_cases_and_empty_input(spark, model):
    texts = [
        None,
        "",
        "12 !?",
        "\u0301",
        "中文",
        "öschei",
        "öschei",
        generate_text(5, 100_000, SYLLABLES["cc"]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    predictions = label_languages(docs_df, model).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in predictions[:4]] == [
        ("und", 0, [])
    ] * 4
    assert predictions[4].lang_pred in SYLLABLES
    assert [row.lang_pred for row in predictions[5:]] == ["bb", "bb", "cc"]
    assert label_languages(docs_df.limit(0), model).isEmpty()
    untrained_model = fit_languages(docs_df.withColumn("lang", lit("aa")).limit(0))
    assert {
        row.lang_pred
        for row in label_languages(docs_df.limit(7), untrained_model).collect()
    } == {"und"}


def test_held_out_accuracy_on_recorded_documents(spark, recorded_tables):
    labeled_df = read_corpus_table(spark, recorded_tables, "documents")
    predictions_df = (
        document_languages(spark, recorded_tables)
        .where("held_out")
        .join(labeled_df, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[
            0
        ]
        >= 0.98
    )
