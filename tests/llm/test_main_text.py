"""Block cutting, the recurrent labeller and its results. The pages are made up for the test."""

import html
import re

import numpy as np
import pytest

from tests.llm.building import generate_text
from wiretally.llm.corpus import read_corpus_table
from wiretally.llm.html_blocks import vectorize_blocks, extract_leaf_blocks
from wiretally.llm.layouts import generate_synthetic_page
from wiretally.llm.lstm import BiLstm
from wiretally.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)

TITLE, *PARAGRAPHS = ARTICLE = [
    "A title",
    *(generate_text(seed, 60) + "." for seed in range(4)),
]
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(
    f"<p>{paragraph}" for paragraph in PARAGRAPHS
)
MENU_HTML = "<ul>" + '<li><a href="/">Section</a>' * 5 + "</ul>"
COMMENT_HTML = f"<p>{generate_text(9, 50)}.</p>"
PAGES = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article>{COMMENT_HTML}</article></section><form>{COMMENT_HTML}</form></main>'
    f"<aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>",
    "named": f'<div class="cookieBar">{COMMENT_HTML}</div><div class="page has-sidebar"><div class="sidebar">{COMMENT_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}<div class="ad">{COMMENT_HTML}</div></div></div><div id="footer">Imprint</div>',
    "unmarked": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div>"
    '<div>&copy; <a href="/">Site</a></div>',
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_block_labeller(
        spark.createDataFrame(
            [(f"<p>{generate_text(1, 400)}",), (None,)], "html string"
        )
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><p>a\n <b>b</b>c &amp;lt; &#233;<p>d<br>e<br> <br>f",
            ["a bc &lt; é", "d e", "f"],
        ),
        (
            '<script>"</p>"</script><!-- <p>x --><style>p{}</style>1 < 2<![if]>',
            ["1 < 2"],
        ),
        (
            '<div hidden><div>x</div>y</div><p style="display: none">z</p></span></div>a',
            ["a"],
        ),
        (
            "<div><button>unclosed</div><table><tr><td>a<td>b<tr><td>c</table>",
            ["a", "b", "c"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["text", "code", "hidden", "unclosed", "deep"],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    network = BiLstm(3, 2, rng)
    features = rng.normal(size=(7, 3))
    labels = rng.random(7) < 0.5
    network.weights = {
        name: rng.normal(size=value.shape) for name, value in network.weights.items()
    }

    def compute_loss() -> float:
        return np.logaddexp(
            0, network.logits(features, lengths) * np.where(labels, -1, 1)
        ).mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_handwritten_layouts(model, name):
    assert predict_main_texts([PAGES[name]], model) == ["\n".join(ARTICLE)]


def test_held_out_accuracy_on_new_layouts(model):
    pages, labels = zip(
        *(
            generate_synthetic_page(generate_text(2, 300, "ko su li pe").split(), seed)
            for seed in range(200)
        )
    )
    predictions = (
        model.logits(vectorize_blocks(pages), np.array([len(page) for page in pages]))
        > 0
    )
    assert np.mean(predictions == np.concatenate(labels)) > 0.98


def test_handles_edge_cases_and_empty_input(spark, model):
    long_page = (
        f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}{COMMENT_HTML * 5000}</article>"
    )
    rows = [
        (None, "x"),
        ("", None),
        ("<", "x"),
        (MENU_HTML, "x"),
        (MENU_HTML, "x"),
        (long_page, "x"),
    ]
    pages_df = spark.createDataFrame(rows, "html string, text string")
    texts = [row.text for row in extract_main_text(pages_df, model).collect()]
    assert texts[:2] + texts[3:5] == [""] * 4
    assert texts[5].count("\n") == 5004
    assert extract_main_text(
        pages_df.limit(0), fit_block_labeller(pages_df.limit(0))
    ).isEmpty()


def test_extracts_article_from_unseen_recorded_pages(spark, recorded_tables):
    pages_df = read_corpus_table(spark, recorded_tables, "pages")
    for row in extract_main_text(
        pages_df, fit_block_labeller(pages_df, max_pages=50)
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        assert row.text == "\n".join(" ".join(words) for words in blocks if words)
