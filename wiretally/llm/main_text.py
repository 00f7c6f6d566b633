"""Main text extraction from web pages with a BiLSTM block classifier.

Each page is represented as a sequence of leaf blocks, with tag paths and hashed words as features. A
bidirectional LSTM labels every block in the sequence as main text or boilerplate, following
Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from wiretally.llm.batches import apply_text_udf, sanitize_utf8
from wiretally.llm.corpus import with_struct_fields
from wiretally.llm.html_blocks import (
    CALLED_BOILERPLATE,
    N_FEATURES,
    Block,
    vectorize_blocks,
    extract_leaf_blocks,
    tag_bits,
)
from wiretally.llm.layouts import generate_synthetic_page
from wiretally.llm.lstm import BiLstm
from wiretally.llm.ragged import from_binary

_HIDDEN_UNITS = 24
_BATCH_PAGES = 32
_MAX_TRAINING_BLOCKS = 200
_FALLBACK_WORDS = (
    "the of and to in that it was for on are with they this from have".split()
)
_OUTSIDE_ARTICLE = tag_bits("nav aside footer form") | CALLED_BOILERPLATE


def _labels_from_markup(page: list[Block]) -> list[bool]:
    """Label blocks as main text if they are inside an `article` and not marked up as boilerplate."""
    article_bit = tag_bits("article")
    return [
        block.element.path & (article_bit | _OUTSIDE_ARTICLE) == article_bit
        for block in page
    ]


def _generate_examples(
    html: str, seed: int, n_layouts: int
) -> Iterator[tuple[list[Block], list[bool]]]:
    page = extract_leaf_blocks(html)
    labels = _labels_from_markup(page)
    if any(labels) and len(page) <= _MAX_TRAINING_BLOCKS:
        yield page, labels
    words = [
        word for block in page for word in block.text.split() if len(word) < 40
    ] or _FALLBACK_WORDS
    for i in range(n_layouts):
        yield generate_synthetic_page(words, seed + i)


def _build_training_set(pages: DataFrame, max_pages: int, n_layouts: int) -> pa.Table:
    """Compute feature vectors and labels on the executors and collect them in a deterministic order."""
    html_df = pages.select(sanitize_utf8("html").alias("html")).withColumn(
        "seed", xxhash64("html")
    )
    seeds = [
        row.seed
        for row in html_df.select("seed").distinct().orderBy("seed").take(max_pages)
    ]
    layouts_per_page = -(-n_layouts // max(1, len(seeds)))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            examples = list(
                _generate_examples(row["html"], row["seed"], layouts_per_page)
            )
            vectors = (
                vectorize_blocks([page for page, _ in examples])
                .astype(np.float16)
                .tobytes()
            )
            yield pa.record_batch(
                {
                    "seed": [row["seed"]],
                    "vectors": [vectors],
                    "labels": [[y for _, y in examples]],
                }
            )

    seeds_df = pages.sparkSession.createDataFrame(
        pa.table({"seed": pa.array(seeds, pa.int64())})
    )
    n_partitions = min(pages.sparkSession.sparkContext.defaultParallelism, max_pages)
    sample_df = (
        html_df.join(broadcast(seeds_df), "seed")
        .dropDuplicates(["seed"])
        .repartition(n_partitions)
    )
    examples_df = sample_df.mapInArrow(
        featurize, "seed bigint, vectors binary, labels array<array<boolean>>"
    )
    return examples_df.toArrow().sort_by("seed")


def fit_block_labeller(
    pages: DataFrame, max_pages: int = 400, n_layouts: int = 2000, epochs: int = 5
) -> BiLstm:
    """Train the block classifier on the `max_pages` distinct pages with the smallest `html` hashes.

    A sampled page is used as a training example if it has at most 200 blocks and its markup identifies an
    article. Words from all sampled pages also populate about `n_layouts` synthetic pages (see `layouts`). Only
    the vectorized examples are collected to the driver. The result is independent of row order and partitioning.
    """
    examples = _build_training_set(pages, max_pages, n_layouts)
    rng = np.random.default_rng(0)
    model = BiLstm(N_FEATURES, _HIDDEN_UNITS, rng)
    if not len(examples):
        return model
    vectors = from_binary(
        examples["vectors"].combine_chunks(), np.float16
    ).values.astype(np.float32)
    labels = examples["labels"].combine_chunks().flatten()
    lengths = labels.value_lengths().to_numpy()

    def iter_batches() -> Iterator[np.ndarray]:
        """Bucket pages by length, because a batch takes as many time steps as its longest page."""
        for _ in range(epochs):
            by_length = np.argsort(lengths * rng.uniform(0.7, 1.4, len(lengths)))
            batches = np.array_split(by_length, -(-len(lengths) // _BATCH_PAGES))
            yield from (batches[i] for i in rng.permutation(len(batches)))

    model.train(
        vectors.reshape(-1, N_FEATURES),
        lengths,
        labels.flatten().to_numpy(zero_copy_only=False),
        iter_batches(),
    )
    return model


def predict_main_texts(htmls: list[str], model: BiLstm) -> list[str]:
    pages = [extract_leaf_blocks(html) for html in htmls]
    is_main = iter(
        (
            model.logits(
                vectorize_blocks(pages), np.array([len(page) for page in pages])
            )
            > 0
        ).tolist()
    )
    return [
        "\n".join([block.text for block in page if next(is_main)]) for page in pages
    ]


def extract_main_text(pages: DataFrame, model: BiLstm) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` that are classified as main text, one per line.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles and hidden
    elements are always excluded. Malformed HTML is parsed on a best-effort basis. Null or empty pages, and pages
    without main text, produce an empty string. Rows are processed independently, and only `html` is read.
    """

    def extract(htmls: pa.Array) -> list[list[str]]:
        return [predict_main_texts(htmls.to_pylist(), model)]

    return with_struct_fields(
        pages, apply_text_udf("html", "text string", lambda: extract, 1 << 20)
    )
