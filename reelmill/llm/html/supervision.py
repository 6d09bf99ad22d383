"""Training data for the node classifier, generated without manual labelling.

Pages whose semantic markup identifies the article provide weak labels. So that the model also
generalizes to pages without such markup, random synthetic layouts are filled with words from the
corpus; their labels are known by construction.
"""

import random
from collections.abc import Sequence
from html import escape

import numpy as np

from reelmill.llm.html.dom import FLAG_BITS, TAG_FLAGS, KEYWORD_FLAGS, Node, parse
from reelmill.llm.html.features import BOILERPLATE_MASK

Example = tuple[list[Node], np.ndarray]
"""A page's nodes and their boolean labels, true where a node contains any article text."""

# Sentinel appended to every article text node in a synthetic page.
_ARTICLE_MARKER = "\N{OBJECT REPLACEMENT CHARACTER}"
_MISLEADING_NAMES = (
    "has-sidebar",
    "content-sidebar-wrap",
    "comments-open",
    "no-ads",
    "nav-fixed",
)


def _propagate_labels_to_ancestors(
    nodes: list[Node], is_article: Sequence[bool]
) -> Example:
    labels = np.array(is_article, bool)
    for idx in range(len(nodes) - 1, 0, -1):
        labels[nodes[idx].parent] |= labels[idx]
    return nodes, labels


def self_labelled(nodes: list[Node]) -> Example | None:
    """Label a page from its ``article`` element, excluding nested nodes flagged as boilerplate.

    Returns ``None`` unless exactly one ``article`` element contains a title.
    """
    articles = [
        idx
        for idx, node in enumerate(nodes)
        if node.marks & FLAG_BITS["article"] and node.marks_below & FLAG_BITS["title"]
    ]
    if len(articles) != 1:
        return None
    is_inside = [idx == articles[0] for idx in range(len(nodes))]
    for idx, node in enumerate(nodes):
        is_inside[idx] |= is_inside[node.parent] and not node.marks & BOILERPLATE_MASK
    is_article = [inside and bool(node.text) for inside, node in zip(is_inside, nodes)]
    return _propagate_labels_to_ancestors(nodes, is_article)


class _SyntheticLayout:
    """A synthetic page generator with randomized tag, class name and nesting conventions."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._tagged, self._named = (
            self._random.choice([0, 0.5, 1, 1]) for _ in range(2)
        )
        self._plain_tag = self._random.choice([*["div"] * 6, "section", "table"])
        self._paragraph = self._random.choice([*["p"] * 6, "div", "br"])

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        indices = (start + offset for offset in self._times(min_words, max_words))
        return escape(" ".join(self._words[idx % len(self._words)] for idx in indices))

    def _box(self, flag: str, inner: str) -> str:
        tags = (
            "article main"
            if flag == "content"
            else TAG_FLAGS.get(flag, "div").split()[0]
        )
        tag = (
            self._random.choice(tags.split())
            if self._happens(self._tagged)
            else self._plain_tag
        )
        css_class = (
            self._random.choice(KEYWORD_FLAGS[flag].split())
            if self._happens(self._named)
            else "x"
        )
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        while self._happens(0.3):
            css_class = self._random.choice(
                [*_MISLEADING_NAMES, "main", "content", *["row"] * 12]
            )
            inner = f'<div class="{css_class}">{inner}</div>'
        return inner

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._text(1, max_words)}</a>" for _ in self._times(2, 6)]
        if self._happens(0.4):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _note(self) -> str:
        text = self._text(3, 35) + (
            f" <a>{self._text(1, 3)}</a>" if self._happens(0.4) else ""
        )
        return f"<p>{text}</p>" if self._happens(0.5) else text

    def _comment(self) -> str:
        author_template = self._random.choice(
            ["<b>{}</b>", "<div><a>{}</a></div>", "<h4>{}</h4>", ""]
        )
        body = "".join(f"<p>{self._text(3, 90)}</p>" for _ in self._times(1, 2))
        body = (
            self._box("content", body).replace("main", "div")
            if self._happens(0.3)
            else body
        )
        return self._box("comments", author_template.format(self._text(1, 3)) + body)

    def _boilerplate(self, flag: str) -> str:
        heading = f"<h3>{self._text(1, 4)}</h3>" if self._happens(0.5) else ""
        if flag in ("menu", "extras"):
            inner = self._links(2)
        elif flag == "comments":
            inner = heading + "".join(self._comment() for _ in self._times(1, 5))
        elif flag == "sidebar":
            inner = heading + self._links(9) * self._happens(0.8)
            inner += self._note() * self._happens(0.5)
        elif flag == "header":
            template = self._random.choice(
                ["<h1><a>{}</a></h1>", "<h1>{}</h1>", *["<a>{}</a>"] * 4]
            )
            inner = template.format(self._text(1, 3)) + self._note() * self._happens(
                0.3
            )
            inner += self._some(menu=0.7, form=0.2)
        elif flag in ("form", "notice"):
            inner = (
                self._note()
                + f"<button>{self._text(1, 2)}</button>" * self._happens(0.7)
            )
        else:
            inner = self._note() + (self._links(2) if self._happens(0.2) else "")
        return self._box(flag, inner)

    def _some(self, **probabilities: float) -> str:
        parts = [
            self._boilerplate(flag)
            for flag in probabilities
            if self._happens(probabilities[flag])
        ]
        if self._happens(0.3):
            self._random.shuffle(parts)
        return "".join(parts)

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        link = (
            f" <a>{self._text(1, 4)}</a> {self._text(1, max_words)}"
            if self._happens(0.15)
            else ""
        )
        bold_spans = self._times(1, 4) if self._happens(0.2) else ()
        bold_html = "".join(f" <b>{self._text(1, 3)}</b>" for _ in bold_spans)
        return f"<{tag}>{self._text(min_words, max_words)}{link}{bold_html}{_ARTICLE_MARKER}</{tag}>"

    def _article_block(self) -> str:
        rand = self._random.random()
        if rand < 0.08:
            return self._kept("h2", 1, 8) + self._kept(self._paragraph, 10, 90)
        if rand < 0.13:
            return f"<ul>{''.join(self._kept('li', 1, 20) for _ in self._times(2, 5))}</ul>"
        if rand < 0.16:
            rows = (
                self._kept("td", 1, 4) + self._kept("td", 1, 6)
                for _ in self._times(1, 3)
            )
            return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        if rand < 0.21:
            return self._kept(self._random.choice(["blockquote", "pre"]), 3, 50)
        if rand < 0.22:
            return f"<div hidden>{self._note()}</div>"
        if rand < 0.32 and self._named == 1:
            return self._some(advert=0.6, sidebar=0.25, form=0.15, notice=0.1)
        return self._kept(self._paragraph, 1, self._random.choice([6, 40, 150]))

    def _article(self) -> str:
        title_tag = "h1" if self._happens(0.9) else "h2"
        title = self._kept(title_tag, 1, 12) if self._happens(0.9) else ""
        title = self._box("header", title) if self._happens(0.15) else title
        blocks = [self._kept(self._paragraph, 3, 120)]
        blocks += [
            self._article_block()
            for _ in self._times(0, self._random.choice([2, 8, 16]))
        ]
        if self._happens(0.15):
            sections = (blocks[start : start + 3] for start in range(0, len(blocks), 3))
            blocks = [f"<div>{''.join(section)}</div>" for section in sections]
        body = "".join(blocks)
        body = (
            f'<div class="entry-content">{body}</div>' if self._happens(0.25) else body
        )
        boilerplate = (
            self._some(extras=0.3, footer=0.1, comments=0.2) if self._named == 1 else ""
        )
        return self._box("content", title + body + boilerplate)

    def page(self) -> str:
        """Generate a page's HTML. Some pages contain only article text, and some little or none."""
        if self._happens(0.08):
            return self._fragment()
        if self._happens(0.15):
            return self._stub()
        article = self._wrapped(self._article())
        column = self._some(menu=0.15, advert=0.15) + article
        column += self._some(sidebar=0.2, comments=0.5)
        column = f"<main>{column}</main>" if self._happens(self._tagged / 3) else column
        middle = (
            self._some(sidebar=0.2) + self._wrapped(column) + self._some(sidebar=0.4)
        )
        top = self._some(notice=0.3, header=0.6, menu=0.6, advert=0.3)
        bottom = self._some(advert=0.2, form=0.25, footer=0.9, notice=0.2)
        css_class = self._random.choice(_MISLEADING_NAMES) if self._happens(0.1) else ""
        inner = self._wrapped(top + self._wrapped(middle) + bottom)
        inner = f"<form>{inner}</form>" if self._happens(0.02) else inner
        return (
            f'<html><body class="{css_class}">{inner}' if self._happens(0.9) else inner
        )

    def _stub(self) -> str:
        """Generate a page with full semantic markup and a missing, empty or very short article."""
        self._tagged = self._named = 1
        blocks = "".join(
            self._kept(tag, 1, 6) for tag in ("h1", "p") if self._happens(0.5)
        )
        article = self._box("content", blocks) if self._happens(0.7) else ""
        top = self._some(header=0.3, menu=0.7, notice=0.2, advert=0.4)
        opening_tags = self._random.choice(["", "<html><body>"])
        return (
            opening_tags
            + top
            + article
            + self._some(sidebar=0.2, comments=0.2, footer=0.7)
        )

    def _fragment(self) -> str:
        """Generate a page with article text and no boilerplate."""
        tag = self._random.choice(["p", "p", "div", "span"])
        lengths = (self._random.choice([3, 60]) for _ in self._times(1, 3))
        blocks = "".join(self._kept(tag, 1, max_words) for max_words in lengths)
        return self._random.choice(["", "<body>", "<html><body>", "<article>"]) + blocks


def generate_synthetic_example(words: Sequence[str], seed: int) -> Example:
    """Fill a random layout with sequences from ``words`` and return its nodes and labels."""
    nodes = parse(_SyntheticLayout(words, seed).page())
    is_article = [node.text.endswith(_ARTICLE_MARKER) for node in nodes]
    for node in nodes:
        node.text = node.text.replace(_ARTICLE_MARKER, "")
    return _propagate_labels_to_ancestors(nodes, is_article)
