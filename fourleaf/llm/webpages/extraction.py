"""Extract the main content of web pages, removing boilerplate such as menus, ads, notices and comments.

Each page is parsed into a sequence of leaf blocks. A bidirectional LSTM classifies every block from its tag path and
hashed words, using the whole page as context. (Based on Leonhardt et al., "Boilerplate removal using a neural
sequence labeling model", 2020.) The model has about 22,000 parameters and is trained on a bounded sample. Extraction
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.frames import bounded_sample, sanitize_text
from fourleaf.llm.texts import lengths_to_offsets, with_text_columns
from fourleaf.llm.webpages.blocks import joined_text, parse_leaf_blocks
from fourleaf.llm.webpages.features import build_block_features
from fourleaf.llm.webpages.network import Weights, logits, train
from fourleaf.llm.webpages.supervision import (
    LabelledPage,
    label_by_markup,
    generate_synthetic_pages,
)

SAMPLE_PAGES = 300
SAMPLE_PAGE_BYTES = 200_000
SYNTHETIC_PAGES = 1500


def train_block_classifier(
    sample: Iterable[str],
    labelled_pages: Iterable[LabelledPage] = (),
    num_synthetic_pages: int = SYNTHETIC_PAGES,
) -> Weights:
    """Train on weakly labelled pages from `sample`, synthetic pages built from its text, and `labelled_pages`."""
    parsed_pages = [parse_leaf_blocks(page) for page in sample]
    prose_texts = [
        block.text for blocks in parsed_pages for block in blocks if block.linked < 0.5
    ]
    pages = [
        *labelled_pages,
        *filter(None, map(label_by_markup, parsed_pages)),
        *generate_synthetic_pages(prose_texts, num_synthetic_pages),
    ]
    blocks, labels = zip(*(page for page in pages if page.blocks))
    sequences = np.split(
        build_block_features(blocks), lengths_to_offsets(list(map(len, blocks)))[1:-1]
    )
    return train(sequences, list(map(np.array, labels)))


def fit_block_classifier(
    pages_df: DataFrame,
    html_col: str = "html",
    id_col: str = "page_id",
    labelled_pages: Iterable[LabelledPage] = (),
    max_pages: int = SAMPLE_PAGES,
    max_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> Weights:
    """Train on up to `max_pages` sampled pages of at most `max_page_bytes` each, plus any hand-labelled pages.

    If no page is usable, the model is trained on synthetic layouts only.
    """
    sample_df = bounded_sample(
        pages_df.select(
            F.col(id_col).alias("id"), sanitize_text(html_col).alias("html")
        ),
        max_pages,
        "id",
    )
    sample_table = sample_df.filter(F.octet_length("html") <= max_page_bytes).toArrow()
    return train_block_classifier(
        sorted(sample_table["html"].to_pylist()), labelled_pages
    )


def predict_main_texts(pages: Sequence[str], weights: Weights) -> list[str]:
    """Return the text of the blocks classified as main content for each page, one block per line."""
    parsed_pages = [parse_leaf_blocks(page) for page in pages]
    offsets = lengths_to_offsets(list(map(len, parsed_pages)))
    is_main = (
        logits(weights, build_block_features(parsed_pages), offsets) > 0
        if offsets[-1]
        else np.zeros(0, bool)
    )
    return list(map(joined_text, parsed_pages, np.split(is_main, offsets[1:-1])))


def extract_main_text(
    pages_df: DataFrame,
    weights: Weights,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add `text_col` with each page's main content blocks in document order, one per line.

    Whitespace is collapsed and character references are decoded. Null or empty pages, and pages without main content,
    yield an empty string. Malformed or truncated markup and any number of blocks are supported. Duplicate rows yield
    identical text, and an empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> dict:
        return {text_col: predict_main_texts(batch.to_pylist(), weights)}

    return with_text_columns(
        pages_df, html_col, f"`{text_col}` string", lambda: extract_batch
    )
