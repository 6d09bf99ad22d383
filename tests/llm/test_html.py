"""Tests for main-text extraction from unseen HTML layouts. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from reelmill.llm import html
from reelmill.llm.html import boosting, dom, supervision
from reelmill.llm.html.extraction import select_best_subtree
from reelmill.llm.html.features import extract_node_features
from tests.helpers import assert_same_rows, get_physical_plan, table
from tests.llm.corpus import generate_text, with_clashing_columns

TITLE = "A day at the harbour"
SHORT = "It rained."
FIRST, SECOND, OTHER = (
    f"{generate_text(seed, 45)}, {generate_text(-seed, 20)}." for seed in (1, 2, 3)
)
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{SECOND}</p>"
ARTICLE = "\n".join([TITLE, FIRST, SHORT, SECOND])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About us")
)
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{TITLE}</title></head><body>
        <header><a href="/">The Gazette</a><nav><ul>{LINKS}</ul></nav></header>
        <main><article><h1>{TITLE}</h1>{BODY}</article>
        <section id="comments"><h2>2 comments</h2><article><p>{OTHER}</p></article>
        <article><p>{OTHER} {OTHER}</p></article></section></main>
        <aside><h3>About</h3><p>{OTHER}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "named": f"""<body class="has-sidebar">
        <div id="cookieNotice">We use cookies. <a>Accept</a></div>
        <div class="site-menu"><ul>{LINKS}</ul></div><div class="wrap"><div class="post">
        <h1>{TITLE}</h1><div class="post-body">{BODY}</div></div>
        <div class="sidebar"><p>{OTHER}</p></div></div>
        <div class="comments"><div class="comment"><b>Ann</b><p>{OTHER}</p></div></div>
        <div class="footer">Copyright The Gazette</div>""",
    "nameless": f"""<div class="c1"><ul>{LINKS}</ul></div>
        <div class="c2"><div class="c3"><h1>{TITLE}</h1>{BODY}</div>
        <div class="c4"><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div class="c5">Copyright The Gazette. <a href="/terms">Terms</a></div>""",
    "tabular": f"""<table><tr><td colspan=2><a href="/">The Gazette</a><tr><td><ul>{LINKS}</ul>
        <td><h1>{TITLE}</h1>{BODY}<tr><td>Copyright The Gazette</table>""",
    "interrupted": f"""<nav><ul>{LINKS}</ul></nav><article><header><h1>{TITLE}</h1></header>
        <p>{FIRST}</p><div class="ad">Buy two, get one free.</div><p>{SHORT}</p>
        <aside><ul>{LINKS}</ul></aside><p style="display: none">Unseen.</p><p>{SECOND}</p>
        <form><label>Your address</label><input><button>Subscribe</button></form></article>""",
}


def make_pages(spark, pages):
    return table(spark, "page_id bigint, html string", enumerate(pages)).coalesce(2)


def extract_node_texts(page):
    return [node.text for node in dom.parse(page) if node.text]


@pytest.fixture(scope="module")
def model(spark):
    """Train an extractor on pages with no article markup and none of the test layouts."""
    return html.fit_extractor(
        make_pages(spark, [f"<p>{generate_text(seed, 12)}." for seed in range(99)])
    )


def test_parser_matches_browser_behaviour():
    page = """<P title='a > b'>One &amp; <B>t</b>wo&#33;\n &lt;p&gt; 1 < 2<!-- <p>no --><br>Three
        <script>let t = "</p>";</script><style>p {}</style><p>Four</div></i><li>5<li>&bogus; <a"""
    assert extract_node_texts(page) == [
        "One & two! <p> 1 < 2",
        "Three",
        "Four",
        "5",
        "&bogus;",
    ]


@pytest.mark.parametrize(
    "piece", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<script>", "&#1"]
)
def test_parses_malformed_html_in_linear_time(piece):
    nodes = dom.parse("text" + piece * 100_000 + "1" * 5_000)
    assert extract_node_features([nodes]).shape[1] == len(nodes)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(4, 3000)).astype(np.float32)
    labels = (features[0] > 4) ^ (features[2] > 6)
    ensemble = boosting.fit_trees(features[:, :2000], labels[:2000], trees=30, depth=3)
    assert np.array_equal(ensemble.margins(features[:, 2000:]) > 0, labels[2000:])


def test_selects_highest_scoring_rooted_subtree():
    rng = random.Random(0)
    for _ in range(50):
        parents = [rng.randrange(max(node, 1)) for node in range(9)]
        margins = [rng.gauss(0, 1) for _ in parents]
        masks = ([True, *rest] for rest in product([False, True], repeat=8))
        subtrees = (
            m
            for m in masks
            if all(m[p] or not selected for p, selected in zip(parents, m))
        )
        assert select_best_subtree(parents, margins) == max(
            subtrees, key=lambda m: np.dot(m, margins)
        )


def test_held_out_layouts_have_low_error_rate(model):
    errors = total = 0
    for seed in range(10**6, 10**6 + 200):
        nodes, labels = supervision.generate_synthetic_example(OTHER.split(), seed)
        predicted = select_best_subtree(
            [n.parent for n in nodes], model.margins(extract_node_features([nodes]))
        )
        char_counts = np.array([len(node.text) for node in nodes])
        errors = errors + char_counts[predicted != labels].sum()
        total = total + char_counts.sum()
    assert errors < 0.02 * total


def test_extracts_exact_article_from_handwritten_layouts(spark, model):
    result = html.extract_main_text(make_pages(spark, LAYOUTS.values()), model).orderBy(
        "page_id"
    )
    texts = [row.text for row in result.collect()]
    assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(LAYOUTS, ARTICLE)


def test_extracts_text_from_edge_case_pages_without_shuffle(spark, model):
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{LINKS}</ul></nav><footer>Copyright</footer>", ""),
        ("<article><p>caf&eacute; 😀</p></article>", "café 😀"),
        ("<article><p>caf&eacute; 😀</p></article>", "café 😀"),
        (FIRST, FIRST),
        (
            f"<article><h1>{TITLE}</h1>{f'<p>{FIRST}' * 5000}",
            TITLE + f"\n{FIRST}" * 5000,
        ),
    ]
    pages = with_clashing_columns(
        make_pages(spark, [page for page, _ in expected]), "text", "n_chars"
    )
    result = html.extract_main_text(pages, model)
    assert_same_rows(
        result.drop("page_id"), [(page, text, len(text)) for page, text in expected]
    )
    assert "Exchange" not in get_physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages(spark, [])
    assert (
        html.extract_main_text(
            empty_df, html.fit_extractor(empty_df, layouts=20)
        ).collect()
        == []
    )
