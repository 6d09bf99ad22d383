"""Train the node classifier on a sample of a crawl and apply it to every page.

Boosted trees predict the log-odds that each node contains article text. Thresholding these
predictions independently could keep a paragraph inside a dropped sidebar. The decoder instead finds
the most likely labelling of the whole page in which every kept node's parent is also kept.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length, octet_length, xxhash64

from reelmill.llm.html.boosting import BoostedTrees, fit_trees
from reelmill.llm.html.dom import Node, parse
from reelmill.llm.html.features import extract_node_features
from reelmill.llm.html.supervision import generate_synthetic_example, self_labelled
from reelmill.llm.tasks import (
    lengths_to_offsets,
    make_sliced_udf,
    text_or_empty,
    to_strings,
)

_SLICE_BYTES = 2**20
# The length cap splits languages written without spaces into roughly word-sized tokens.
_WORD = re.compile(r"\S{1,24}")
# Fallback text for synthetic layouts when the sample contains no words.
_FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split()


def select_best_subtree(parents: Sequence[int], margins: Sequence[float]) -> list[bool]:
    """Select the nodes that maximize total log-odds, requiring each one's parent to be selected.

    Node 0 is the root and is always selected; every other node must come after its parent.
    """
    gains = list(margins)
    for node in range(len(gains) - 1, 0, -1):
        if gains[node] > 0:
            gains[parents[node]] += gains[node]
    selected = [True]
    for parent, gain in zip(parents[1:], gains[1:]):
        selected.append(gain > 0 and selected[parent])
    return selected


def _extract_page_text(nodes: list[Node], margins: np.ndarray) -> str:
    selected = select_best_subtree([node.parent for node in nodes], margins.tolist())
    return "\n".join(
        node.text
        for node, is_selected in zip(nodes, selected)
        if is_selected and node.text
    )


def _extract_text_batch(html_batch: pa.Array, model: BoostedTrees) -> pa.Array:
    pages = [parse(html) for html in to_strings(html_batch)]
    offsets = lengths_to_offsets([len(page) for page in pages])
    margins = np.split(model.margins(extract_node_features(pages)), offsets[1:-1])
    return pa.array(map(_extract_page_text, pages, margins), pa.string())


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 200,
    sample_page_bytes: int = 2**18,
    layouts: int = 2_500,
) -> BoostedTrees:
    """Train a classifier for article nodes, using labels derived from markup instead of annotations.

    Samples up to ``sample_pages`` distinct pages of at most ``sample_page_bytes`` each. Their words
    are also used to generate ``layouts`` synthetic pages (see ``supervision``). If the input is
    empty or has no article markup, the model is trained on the synthetic pages alone.
    """
    eligible = pages.select(text_or_empty("html").alias("html"))
    eligible = eligible.filter(octet_length("html").between(1, sample_page_bytes))
    eligible = eligible.withColumn("draw", xxhash64("html"))
    sample_hashes = (
        eligible.select("draw").distinct().orderBy("draw").limit(sample_pages)
    )
    sample = eligible.join(broadcast(sample_hashes), "draw").distinct().collect()

    parsed_pages = [parse(html) for _, html in sorted(sample)]
    words = (
        _WORD.findall(" ".join(node.text for page in parsed_pages for node in page))
        or _FILLER
    )
    examples = [*filter(None, map(self_labelled, parsed_pages))]
    examples += [generate_synthetic_example(words, seed) for seed in range(layouts)]
    nodes, labels = zip(*examples)
    return fit_trees(extract_node_features(nodes), np.concatenate(labels))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``text``, extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines; ``<br>`` ends a block. Null, empty and boilerplate-only pages
    yield an empty string. Returns one row per input row without a shuffle; empty input gives an
    empty result.
    """
    spark = pages.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    extract_udf = make_sliced_udf(
        spark,
        lambda batch: _extract_text_batch(batch, broadcast_model.value),
        "string",
        _SLICE_BYTES,
    )
    extracted = pages.withColumn("text", extract_udf(text_or_empty("html")))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
