"""Tests that the Jaccard join matches brute force across block sizes and prunes its trees."""

import random
from fractions import Fraction

import pytest

from reelmill.llm import jaccard
from reelmill.llm.signature_tree import ShingleSet, TileJoin
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    generate_text,
    documents_from_rows,
    with_clashing_columns,
)


def make_overlapping_texts():
    """Build near-threshold variants, shared boilerplate, a chain, duplicates and short texts."""
    base = generate_text(1, 80)
    boilerplate = generate_text(2, 60)
    words = generate_text(3, 400).split()
    return [
        *(replace_words(base, seed, seed % 4) for seed in range(60)),
        *(
            f"{boilerplate} {generate_text(seed, seed - 100)}"
            for seed in range(100, 140)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 12)),
        *(" ".join(f"w{n}" for n in range(length)) for length in (7, 8, 10)),
        *(
            "Short TEXT",
            "\x0bshort\ttext\n",
            "text short",
            "É",
            "é",
            "a\u00a0b",
            "a b",
            "x " * 9,
        ),
    ]


def member(node, tokens):
    return ShingleSet(node, node, len(tokens), list(tokens), [1] * len(tokens))


def test_tile_join_finds_all_similar_pairs():
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    members = [member(*entry) for entry in enumerate(sets)]
    expected = set(brute_force.similar_pairs(sets, 0.75))

    def find_pairs(*sides):
        edges = TileJoin(Fraction(3, 4), spanning=False).links(*sides)
        return sorted((*sorted((a.node, b.node)), overlap) for a, b, overlap in edges)

    assert find_pairs(members) == sorted(expected)
    assert find_pairs(members[:40], members[40:]) == sorted(
        p for p in expected if p[0] < 40 <= p[1]
    )


def test_prunes_dissimilar_subtrees():
    members = [member(n, range(n // 2 * 10, n // 2 * 10 + 10)) for n in range(512)]
    join = TileJoin(Fraction(3, 4), spanning=False)
    assert len(list(join.links(members))) == 256
    assert join.visited < 4 * 512


def test_spanning_join_avoids_all_pairs_comparison_within_cluster():
    members = [member(n, [*range(30), 100 + n]) for n in range(512)]
    join = TileJoin(Fraction(3, 4), spanning=True)
    assert len(list(join.links(members))) == 511
    assert join.visited < 10 * 512


@pytest.mark.parametrize("threshold, width, block_size", [(0.75, 5, 256), (0.8, 3, 3)])
def test_clusters_match_brute_force(spark, threshold, width, block_size):
    rows = [
        *enumerate(make_overlapping_texts(), 10),
        *EDGE_CASE_ROWS,
        (8, "No id at ALL"),
    ]
    docs = with_clashing_columns(
        documents_from_rows(spark, rows), "key", "size", "component_id"
    )
    clusters = jaccard.cluster_near_duplicates(docs, threshold, width, block_size)
    assert_same_rows(
        clusters, brute_force.near_duplicate_classes(rows, threshold, width)
    )


def test_skewed_shingles_and_clusters_match_brute_force(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr("reelmill.llm.shared_shingles._HOT_SHARE_OF_BUCKET", 0)
    monkeypatch.setattr("reelmill.llm.shared_shingles._LEAST_HOT_PROBES", 1)
    texts = [
        replace_words(generate_text(1, 70), seed, 1 + seed % 3) for seed in range(240)
    ]
    rows = list(
        enumerate([*texts, *[generate_text(9, 30)] * 200, *make_overlapping_texts()])
    )
    clusters = jaccard.cluster_near_duplicates(
        documents_from_rows(spark, rows), block_size=32
    )
    assert_same_rows(clusters, brute_force.near_duplicate_classes(rows))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_overlapping_texts()
    sets = [brute_force.shingle_set(text) for text in texts]
    canonical_ids = [sets.index(shingles) for shingles in sets]
    expected = {
        (
            *sorted((canonical_ids[a], canonical_ids[b])),
            overlap,
            overlap / len(sets[a] | sets[b]),
        )
        for a, b, overlap in brute_force.similar_pairs(sets, 0.75)
        if canonical_ids[a] != canonical_ids[b]
    }
    pairs, membership = jaccard.find_similar_pairs(
        make_documents(spark, texts), block_size=8
    )
    assert_same_rows(pairs, expected)
    assert_same_rows(membership, enumerate(canonical_ids))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (None, text),
        (9, replace_words(text, 0, 1)),
        (2, text),
        (2, text),
        (2, "other"),
        (1, None),
    ]
    rows += [(1, None), (0, "")]
    docs = with_clashing_columns(
        documents_from_rows(spark, rows), "row", "place", "first"
    )
    expected = [(0, ""), (1, None), (2, text), (2, "other")]
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert_same_rows(deduplicated, [(*row, *["mine"] * 3) for row in expected])


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(make_documents(spark, [])).collect() == []
