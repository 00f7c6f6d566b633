"""Deobfuscation and scoring. The insults and their disguises are made up for the test."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tests.llm.building import documents, generate_text, with_conflicting_columns
from wiretally.llm.corpus import read_corpus_table
from wiretally.llm.deobfuscation import Deobfuscator, build_lattice
from wiretally.llm.queries import toxicity_scores
from wiretally.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity

INSULTS = ("idiot", "loser", "stupid", "worthless")
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "L0S3R!": "loser!",
    "you 1oser": "you loser",
    "$tup!d": "stupid",
    "worthle$$": "worthless",
    "bane s t u p i d bane": "bane stupid bane",
    "i.d.i.o.t": "idiot",
    "l-0-s-e-r": "loser",
    "stuuuupiid": "stupid",
    "iiddiioott": "idiot",
    "st*pid": "stupid",
    "w**t*less": "worthless",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        """Generate text with an insult in every fifth document. One insult is enough for a toxic label."""
        return f"{generate_text(doc_id, 20)} {rng.choice(INSULTS) * (doc_id % 5 == 0)} {generate_text(doc_id + 1000, 25)}"

    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    docs_df = documents(
        spark, [*((n, make_text(n)) for n in range(400)), (3, None), (None, "ba")]
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_texts = [
        "",
        "\n\n",
        "bane tior, 2024 or 3.14!",
        "anel$$$ mura*** | raen!!! see",
    ]
    restored = Deobfuscator(model.characters).restore(
        pa.array([*OBFUSCATION_CASES, *plain_texts])
    )
    assert restored.to_pylist() == [*OBFUSCATION_CASES.values(), *plain_texts]


def test_decoding_finds_minimum_cost_path(model):
    deobfuscator = Deobfuscator(model.characters)
    rng = random.Random(0)

    def compute_cost(path) -> float:
        return (
            sum(arc[1] for arc in path)
            + deobfuscator.extend(0, "".join(arc[0] for arc in path) + " ")[1]
        )

    unmasked_words = ["".join(rng.choices("ddoot1!0 .", k=6)) for _ in range(200)]
    masked_words = ["{}**{}{}".format(*rng.choices("dilopst", k=3)) for _ in range(40)]
    for word in [*unmasked_words, *masked_words, "w**th*ess", "s**p*d", "x**q*z"]:
        paths = list(product(*build_lattice(word)))
        decoded = deobfuscator.decode(word)
        matching_paths = [
            path for path in paths if "".join(arc[0] for arc in path) == decoded
        ]
        assert min(map(compute_cost, matching_paths)) == pytest.approx(
            min(map(compute_cost, paths))
        )


def test_single_obfuscated_insult_flags_text_of_any_length(spark, model):
    toxic = [
        *(f"{generate_text(7, 30)} {word}" for word in OBFUSCATION_CASES),
        generate_text(8, 500_000) + " 1d10t",
    ]
    clean = [None, "", "", generate_text(9, 500_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in toxic + clean])
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert (
        0 <= min(scores)
        and max(scores[len(toxic) :]) < THRESHOLD <= min(scores[: len(toxic)])
        and max(scores) <= 1
    )
    assert [row.text for row in drop_toxic(docs_df, model).collect()] == clean


def test_score_ignores_duplicate_lines_but_increases_with_distinct_toxic_lines(
    spark, model
):
    line = "bane idiot tior\n"
    other_line = "mura idiot anel\n"
    texts = [
        lines + generate_text(3, 1000) for lines in (line, line * 30, line + other_line)
    ]
    single, repeated, distinct = (
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert single == repeated < distinct


def test_model_fitted_on_empty_input_drops_nothing(spark):
    docs_df = documents(spark, [(1, "idiot")])
    model = fit_toxicity(
        docs_df.limit(0), spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert drop_toxic(docs_df, model).count() == 1
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_held_out_accuracy_on_recorded_documents(spark, recorded_tables):
    scored_df = toxicity_scores(spark, recorded_tables).join(
        read_corpus_table(spark, recorded_tables, "labels"), "doc_id"
    )
    rejection_rates = dict(
        scored_df.where("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert rejection_rates[1] >= 0.8
    assert rejection_rates[0] <= 0.02
