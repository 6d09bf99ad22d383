"""Tests for sharded nearest-neighbour search: recall against brute force and exact scores."""

import numpy as np
import pytest

from reelmill.llm import neighbours
from reelmill.llm.hnsw import Graph
from tests.helpers import assert_same_rows, table
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns


def make_embeddings(spark, rows):
    return table(spark, "vec_id bigint, embedding array<double>", rows)


@pytest.mark.parametrize("spread", [0.02, 5.0])
def test_hnsw_has_high_recall_on_clustered_and_noisy_data(spread):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 32))[rng.integers(30, size=2100)]
    points += rng.normal(0, spread, points.shape)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    queries, vectors = points[:100], points[100:]

    graph = Graph.build(vectors, links=8, beam=40)
    result = Graph(vectors, 8, graph.neighbours.copy()).search(queries, beam=64)[:, :5]

    assert [layer.shape for layer in graph.layers] == [
        (2000, 16),
        (250, 8),
        (31, 8),
        (3, 8),
    ]
    expected = np.argsort(-queries @ vectors.T)[:, :5]
    assert np.mean([np.isin(a, b) for a, b in zip(expected, result)]) > 0.95


def test_merges_shards_and_query_blocks_with_exact_scores(spark):
    points = (
        np.random.default_rng(1).normal(size=(3000, 48)) * np.arange(1, 3001)[:, None]
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_embeddings(spark, vectors.items())
    index = neighbours.build_index(embeddings, neighbours.IndexOptions(shard_size=800))
    result = neighbours.search_index(
        index, embeddings.filter("vec_id % 50 = 0"), block_size=25
    ).collect()

    sizes = [size for (size,) in index.selectExpr("size(vec_ids)").collect()]
    assert sum(sizes) == 3000 and max(sizes) < 850
    expected = list(brute_force.nearest_neighbours(vectors, range(0, 3000, 50)))
    cosines = {(query_id, vec_id): cosine for query_id, _, vec_id, cosine in expected}
    hits = [row for row in result if (row.query_id, row.vec_id) in cosines]
    assert len(result) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(
        r.score == pytest.approx(cosines[r.query_id, r.vec_id], abs=1e-14) for r in hits
    )
    assert sorted(r[1:3] for r in result if r.query_id == 0) == [
        *enumerate([3, 6, 9, 12, 15], 1)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0])]
    rows += [
        (1, [0.0, 1.0]),
        (1, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
        (50, [1.0, 0.0, 0.0]),
    ]
    rows += enumerate(invalid, 100)
    embeddings = with_clashing_columns(
        make_embeddings(spark, rows), "vector", "shard", "score", "rank"
    )
    queries = embeddings.filter("vec_id = 0 OR vec_id >= 50")
    result = neighbours.search_index(neighbours.build_index(embeddings), queries)
    assert_same_rows(result, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 0.0)])


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(0, [1.0])])
    assert (
        neighbours.search_index(
            neighbours.build_index(empty_df), single_row_df
        ).collect()
        == []
    )
    assert (
        neighbours.search_index(
            neighbours.build_index(single_row_df), empty_df
        ).collect()
        == []
    )
