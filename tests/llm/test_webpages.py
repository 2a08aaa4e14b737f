"""Tests for HTML block parsing, the BiLSTM and main-text extraction. Pages are synthetic, some deliberately malformed."""

import html
import re

import numpy as np
import pytest

from fourleaf.llm import jobs
from fourleaf.llm.webpages import network
from fourleaf.llm.webpages.blocks import joined_text, parse_leaf_blocks
from fourleaf.llm.webpages.extraction import (
    extract_main_text,
    fit_block_classifier,
    predict_main_texts,
    train_block_classifier,
)
from fourleaf.llm.webpages.supervision import label_by_markup
from fourleaf.sources.tables import create_small_table
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    generate_text,
    stored,
    add_conflicting_columns,
)

HEADLINE, *PARAGRAPHS = (
    generate_text(0, 6),
    generate_text(1, 90) + ".",
    generate_text(2, 3) + ".",
    generate_text(3, 60) + ".",
)
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(5))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(9, 70) + "."

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article><header><h1>{HEADLINE}</h1></header>
        {ARTICLE_HTML}<aside><p>{BOILERPLATE_TEXT}</p></aside></article><section id="comments"><h2>Replies</h2>
        <article><p>{BOILERPLATE_TEXT}</p></article><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <footer>{BOILERPLATE_TEXT}</footer>""",
    "names": f"""<body class="has-sidebar"><div class="cookieNotice"><p>{BOILERPLATE_TEXT}</p><button>OK</button></div>
        <div id="top-menu">{LINKS_HTML}</div><div class="wrap with-sidebar"><div class="post-body"><h1>{HEADLINE}</h1>
        <div class="ad-slot">{BOILERPLATE_TEXT}</div>{ARTICLE_HTML}</div><div class="comment-list"><p>{BOILERPLATE_TEXT}</p></div>
        <form><p>Leave a reply.</p><label>Name</label><input></form></div><div role="contentinfo">Imprint</div>""",
    "no hints": f"""<div>{LINKS_HTML}</div><div class='x1'><h1>{HEADLINE}</h1>{ARTICLE_HTML}</div>
        <div>{LINKS_HTML}</div><div>All rights</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>{HEADLINE}</h1>{ARTICLE_HTML}<tr><td><a>Imprint</a> | <a>Contact</a></table>",
    "flat": f"<body>{LINKS_HTML}<h1>{HEADLINE}</h1>{ARTICLE_HTML}<hr>{LINKS_HTML}<div>All rights reserved</div>",
    "article alone": f"<h1>{HEADLINE}</h1>{ARTICLE_HTML}",
    "advert inside a paragraph": f"""<nav>{LINKS_HTML}</nav><article><h1>{HEADLINE}</h1>
        {ARTICLE_HTML.replace(" ", ' <span class="advert">Buy <b>shoes</b> now</span> ', 1)}</article>""",
    "adverts beside paragraphs": f"""<article><h1>{HEADLINE}</h1><ins class="ad">{BOILERPLATE_TEXT}</ins>
        {ARTICLE_HTML.replace("</p>", "<a class=sponsored>Great offers</a></p>")}</article>""",
    "unnamed comments": f"""<nav>{LINKS_HTML}</nav><main><article><h1>{HEADLINE}</h1>{ARTICLE_HTML}</article>
        <section><h2>Comments</h2><p>{BOILERPLATE_TEXT}</p><p>Nice post!</p></section></main>""",
    "comments under any title": f"""<main><article><h1>{HEADLINE}</h1>{ARTICLE_HTML}</article>
        <section><h2>Your views</h2><article><p>{BOILERPLATE_TEXT}</p></article><div><p>{BOILERPLATE_TEXT}</p></div></section></main>""",
    "comments inside the article": f"""<article><h1>{HEADLINE}</h1>{ARTICLE_HTML}
        <section><h3>2 Kommentare</h3><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></section></article>""",
    "headline before the article": f"<main><h1>{HEADLINE}</h1><article>{ARTICLE_HTML}</article></main><footer>End</footer>",
}


@pytest.fixture(scope="module")
def labeller(tiny_dir):
    return train_block_classifier(stored(tiny_dir, "pages").html)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "﻿<!DOCTYPE html><title>t</title><P>a<b>b</B> \n&nbsp;c<p>d<br>e",
            ["ab c", "d", "e"],
        ),
        (
            "<script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>no</p> -->a<svg><text>no</text></svg>b<svg/>c",
            ["abc"],
        ),
        (
            "<p title='a>b'>1 < 2 &amp;lt; &#x1F642; &copy &unknown;",
            ["1 < 2 &lt; 🙂 © &unknown;"],
        ),
        (
            "<p hidden>no<p class=hidden-gem>a<span style='display: none'>no</span></i>b</div>",
            ["ab"],
        ),
        (
            "<p>a <i class=ad>b</i> c<pre>d <span class=comment># e</span>",
            ["a", "b", "c", "d # e"],
        ),
        ("<p>a<!-- cut off", ["a"]),
        ("<p>a<a href='cut off", ["a"]),
        pytest.param(
            "<div><b>" * 50_000 + "a</i>" + "&#" + "9" * 5000, ["a�"], id="deep"
        ),
    ],
)
def test_parse_leaf_blocks_handles_markup_edge_cases(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


def test_dropping_inline_block_joins_surrounding_text():
    blocks = parse_leaf_blocks(
        "<p>a<i class=ad>1</i>b <i class=ad>2</i>c<i class=ad>3</i><p><i class=ad>4</i> d"
    )
    assert joined_text(blocks, [True] * 8) == "a1b 2c3\n4 d"
    assert joined_text(blocks, [block.text.isalpha() for block in blocks]) == "ab c\nd"


def test_label_by_markup_never_labels_comments_as_main_text():
    blocks, is_main = label_by_markup(parse_leaf_blocks(LAYOUTS["unnamed comments"]))
    assert joined_text(blocks, is_main) == "\n".join([HEADLINE, *PARAGRAPHS])
    assert (
        label_by_markup(parse_leaf_blocks(LAYOUTS["comments under any title"])) is None
    )


def reference_logits(weights, sequence):
    logits = sequence @ weights.direct
    for direction, steps in enumerate(
        [range(len(sequence)), range(len(sequence))[::-1]]
    ):
        w_input, w_recurrent, biases, w_output = (
            param[direction] for param in weights[:4]
        )
        hidden = cell = np.zeros(len(w_recurrent))
        for step in steps:
            *gates, candidate = np.split(
                sequence[step] @ w_input + hidden @ w_recurrent + biases[0], 4
            )
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            logits[step] += hidden @ w_output[:, 0]
    return logits


def test_batched_logits_match_sequential_reference():
    rng = np.random.default_rng(2)
    weights = network.Weights(
        *(param.astype(float) * 5 for param in network.init_weights(4, 3, rng))
    )
    vectors = rng.normal(size=(20, 4))
    offsets = np.array([0, 3, 3, 12, 13, 20])
    expected = [
        reference_logits(weights, sequence)
        for sequence in np.split(vectors, offsets[1:-1])
    ]
    assert np.allclose(
        network.logits(weights, vectors, offsets), np.concatenate(expected)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.Weights(
        *(param.astype(float) * 5 for param in network.init_weights(3, 2, rng))
    )
    vectors = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(0, 2, 9)

    def compute_loss():
        logits = network.logits(weights, vectors, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, gradient in zip(
        weights, network.compute_gradients(weights, vectors, offsets, labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_network_learns_bidirectional_dependencies():
    rng = np.random.default_rng(1)
    sequences = [
        np.eye(length, 2, dtype=np.float32)[rng.permutation(length)]
        for length in rng.integers(5, 15, 900)
    ]
    labels = [
        (sequence[:, 0].cumsum() > 0) & (sequence[::-1, 1].cumsum()[::-1] > 0)
        for sequence in sequences
    ]
    weights = network.train(sequences[100:], labels[100:])
    for sequence, expected in zip(sequences[:100], labels):
        assert (
            (network.logits(weights, sequence, np.array([0, len(sequence)])) > 0)
            == expected
        ).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_classifier_generalizes_to_unseen_layouts(labeller, layout):
    assert predict_main_texts([LAYOUTS[layout]], labeller) == [
        "\n".join([HEADLINE, *PARAGRAPHS])
    ]


def test_extract_main_text_handles_edge_case_pages(spark, labeller):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer>": "",
        BOILERPLATE_TEXT: BOILERPLATE_TEXT,
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML * 3000}</article><footer>Imprint": "\n".join(
            PARAGRAPHS * 3000
        ),
    }
    pages_df = add_conflicting_columns(
        create_small_table(
            spark,
            [(None, page) for page in expected] * 2,
            "page_id bigint, html string",
        )
    )
    rows = extract_main_text(pages_df, labeller).collect()
    assert [row.text for row in rows] == list(expected.values()) * 2
    assert_preserves_conflicting_columns(rows)


def test_fitting_on_empty_table_returns_usable_classifier(spark):
    pages_df = create_small_table(spark, [], "page_id bigint, html string")
    classifier = fit_block_classifier(pages_df)
    assert extract_main_text(pages_df, classifier).collect() == []
    assert predict_main_texts([LAYOUTS["names"]], classifier) == [
        "\n".join([HEADLINE, *PARAGRAPHS])
    ]


def test_page_texts_job_extracts_articles_beyond_training_sample(spark, large_dir):
    for row in (
        stored(large_dir, "pages")
        .merge(jobs.page_texts(spark, large_dir).toPandas(), "left")
        .itertuples()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        assert row.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert row.n_chars == len(row.text)
