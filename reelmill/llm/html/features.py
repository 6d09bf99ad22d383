"""Vectorized feature extraction for the DOM nodes of a batch of pages."""

from collections.abc import Sequence
from operator import attrgetter

import numpy as np

from reelmill.llm.html.dom import FLAG_BITS, Node
from reelmill.llm.tasks import lengths_to_offsets

BOILERPLATE_FLAGS = (
    "footer",
    "menu",
    "sidebar",
    "notice",
    "advert",
    "form",
    "comments",
    "extras",
)
BOILERPLATE_MASK = sum(FLAG_BITS[name] for name in (*BOILERPLATE_FLAGS, "hidden"))

_ARTICLE_MASK = FLAG_BITS["article"] | FLAG_BITS["main"] | FLAG_BITS["content"]
_FIELDS = attrgetter(
    "parent",
    "end",
    "depth",
    "marks",
    "marks_above",
    "marks_below",
    "link_chars",
    "inline_tags",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _find_nearest_flagged(parent: np.ndarray, is_flagged: np.ndarray) -> np.ndarray:
    """Return the index of each node's nearest flagged ancestor-or-self, or its page root if none."""
    nearest = np.where(is_flagged, np.arange(len(parent)), parent)
    while not np.array_equal(updated := nearest[nearest], nearest):
        nearest = updated
    return nearest


def extract_node_features(pages: Sequence[list[Node]]) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node, across all pages in order."""
    nodes = [node for page in pages for node in page]
    sizes = [len(page) for page in pages]
    idx = np.arange(len(nodes))
    root = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parent, end, depth, flags, flags_above, flags_below, own_link_chars, inline_tags = (
        np.array([*map(_FIELDS, nodes)]).T
    )
    parent, end = parent + root, end + root

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[end] - prefix_sums[idx]

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[idx] - prefix_sums[root]

    own_chars = np.array([len(node.text) for node in nodes])
    chars = sum_subtree(own_chars)
    link_chars = sum_subtree(own_link_chars)
    num_text_nodes = sum_subtree(own_chars > 0)
    punctuation_chars = sum_subtree(
        [node.text.count(".") + node.text.count(",") for node in nodes]
    )
    paragraph_chars = sum_subtree(
        own_chars * (flags[parent] & FLAG_BITS["paragraph"] != 0)
    )
    content_chars = sum_subtree(
        (own_chars - own_link_chars) * (flags_above & BOILERPLATE_MASK == 0)
    )
    link_density = _safe_ratio(link_chars, chars)
    page_share = _safe_ratio(chars, chars[root])
    density_features = [
        chars,
        num_text_nodes,
        link_density,
        page_share,
        _safe_ratio(chars, sum_subtree(inline_tags + 1)),
        _safe_ratio(chars, num_text_nodes),
        _safe_ratio(punctuation_chars, chars),
        _safe_ratio(paragraph_chars, chars),
        _safe_ratio(paragraph_chars, paragraph_chars[root]),
        _safe_ratio(content_chars, content_chars[root]),
    ]

    is_child = idx != root
    next_sibling = np.where(end < end[parent], end, idx)
    prev_sibling = idx.copy()
    prev_sibling[next_sibling[next_sibling != idx]] = idx[next_sibling != idx]
    max_child_chars = np.zeros_like(chars)
    np.maximum.at(max_child_chars, parent, chars * is_child)
    num_paragraphs = np.bincount(parent, flags & FLAG_BITS["paragraph"] != 0)
    sibling_features = [
        np.bincount(parent, is_child)[parent],
        num_paragraphs[parent],
        _safe_ratio(chars, max_child_chars[parent]),
        _safe_ratio(chars, chars[parent]),
        link_density[parent],
        page_share[parent],
        *(
            np.where(sibling == idx, -1, chars[sibling])
            for sibling in (prev_sibling, next_sibling)
        ),
        *(
            np.where(sibling == idx, -1, link_density[sibling])
            for sibling in (prev_sibling, next_sibling)
        ),
    ]

    # Compare each node's nearest boilerplate, article and title-containing ancestors by depth.
    boilerplate = _find_nearest_flagged(parent, flags & BOILERPLATE_MASK != 0)
    article = _find_nearest_flagged(parent, flags & _ARTICLE_MASK != 0)
    has_title = (flags | flags_below) & FLAG_BITS["title"] != 0
    title_container = _find_nearest_flagged(parent, has_title)
    position_features = [
        depth,
        depth[boilerplate] - depth[article],
        depth[boilerplate] - depth[title_container],
        depth - depth[title_container],
        (flags[boilerplate] & BOILERPLATE_MASK != 0) * (1 - page_share[boilerplate]),
        np.bincount(parent, flags & FLAG_BITS["title"] != 0, len(nodes))[
            title_container
        ],
        page_share[title_container],
        has_title[article],
        sum_preceding(flags & FLAG_BITS["title"] != 0),
        _safe_ratio(sum_preceding(own_chars), chars[root]),
        *(
            flags_below[root] & FLAG_BITS[name] != 0
            for name in ("article", "main", "title")
        ),
    ]

    masks = (*FLAG_BITS.values(), BOILERPLATE_MASK)
    flag_features = [
        bits & mask != 0 for bits in (flags, flags_above, flags_below) for mask in masks
    ]
    return np.array(
        [*density_features, *sibling_features, *position_features, *flag_features],
        np.float32,
    )
