"""Approximate nearest neighbour search by cosine similarity, merging per-shard HNSW results.

An index is a table with one row per shard that can be persisted and searched repeatedly. Each row
holds flat arrays: the shard's distinct ``vectors``, their graph's ``neighbours`` (see ``hnsw``),
and each vector's ``vec_ids``, delimited by the offsets in ``id_bounds``. Rows are hash-partitioned
into shards, so duplicate vectors neither skew a shard nor fill each other's neighbour lists.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from reelmill.llm.hnsw import Graph
from reelmill.llm.tasks import (
    lengths_to_offsets,
    to_single_list_array,
    distribute_package,
)
from reelmill.operators.ordering import top_per_group
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.workspace import materialize

_SHARD_SCHEMA = (
    "shard int, dimension int, links int, vectors array<double>, neighbours array<int>, "
    "vec_ids array<bigint>, id_bounds array<bigint>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# The graph uses single precision, so fetch extra candidates and rerank them by exact score.
_EXTRA_CANDIDATES = 10


@dataclass(frozen=True)
class IndexOptions:
    """Index build options: rows per shard, links per node, and beam width for choosing links."""

    shard_size: int = 8_192
    links: int = 16
    beam: int = 64


def _usable(embeddings: DataFrame) -> DataFrame:
    """Materialize the distinct rows with a non-null id and a finite, non-zero vector."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: (F.abs(x) < float("inf")).eqNullSafe(True))
    valid_rows = embeddings.filter(is_finite & exists(vector, lambda x: x != 0))
    valid_rows = valid_rows.select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    ).dropna()
    return materialize(valid_rows.distinct().withColumn("dimension", size("vector")))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(num_partitions)).cast("int")


def _to_matrix(lists: pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, dimension)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two, which is exact, so that their squares cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _build_shard(rows: pa.Table, options: IndexOptions) -> pa.Table:
    rows = rows.sort_by("vec_id")
    scaled = _rescale_vectors(_to_matrix(rows["vector"], rows["dimension"][0].as_py()))
    vectors, inverse = np.unique(scaled, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    node_ids = np.argsort(permutation)[inverse.ravel()]
    graph = Graph.build(_normalise_vectors(vectors), options.links, options.beam)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dimension": rows["dimension"][:1],
            "links": pa.array([options.links], pa.int32()),
            "vectors": to_single_list_array(vectors.ravel()),
            "neighbours": to_single_list_array(graph.neighbours),
            "vec_ids": to_single_list_array(
                rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
            ),
            "id_bounds": to_single_list_array(
                lengths_to_offsets(np.bincount(node_ids))
            ),
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, top_k: int, beam_width: int
) -> pa.Table:
    if not shard.num_rows or not query_block.num_rows:
        return _RESULT_SCHEMA.empty_table()
    dimension = shard["dimension"][0].as_py()
    links = shard["links"][0].as_py()
    vectors = _to_matrix(shard["vectors"], dimension)
    queries = _rescale_vectors(_to_matrix(query_block["vector"], dimension))
    neighbours, vec_ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("neighbours", "vec_ids", "id_bounds")
    )
    graph = Graph(_normalise_vectors(vectors), links, neighbours)
    candidates = graph.search(
        _normalise_vectors(queries), max(beam_width, top_k + _EXTRA_CANDIDATES)
    )

    results = []
    for query_id, query, nodes in zip(
        query_block["vec_id"].to_pylist(), queries, candidates
    ):
        nodes = nodes[nodes >= 0][: top_k + _EXTRA_CANDIDATES]
        cosines = (vectors[nodes] * query).sum(axis=1) / (
            _norms(vectors[nodes]) * _norms(query)
        )
        best_scores: dict[int, float] = {}
        for cosine, node in sorted(zip(cosines.tolist(), nodes.tolist())):
            node_vec_ids = vec_ids[id_offsets[node] : id_offsets[node + 1]][: top_k + 1]
            best_scores.update(dict.fromkeys(node_vec_ids.tolist(), cosine))
        best_scores.pop(query_id, None)
        ranked = sorted(best_scores.items(), key=lambda entry: (-entry[1], entry[0]))[
            :top_k
        ]
        results += [
            dict(zip(_RESULT_SCHEMA.names, (query_id, *entry))) for entry in ranked
        ]
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)


def build_index(
    embeddings: DataFrame, options: IndexOptions = IndexOptions()
) -> DataFrame:
    """Build an index from the ``vec_id`` and ``embedding`` columns, with one task per shard.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated, and other columns are ignored. Vectors of
    different dimensions get separate graphs. Empty input produces an empty index.
    """
    distribute_package(embeddings.sparkSession)
    valid_rows = _usable(embeddings)
    num_shards = max(ceil(valid_rows.count() / options.shard_size), 1)
    sharded = valid_rows.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).repartitionById(num_shards, "shard")
    grouped = sharded.groupBy("shard", "dimension")
    return materialize(
        grouped.applyInArrow(lambda rows: _build_shard(rows, options), _SHARD_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    top_k: int = 5,
    beam_width: int = 160,
    block_size: int = 8_192,
) -> DataFrame:
    """Return approximate ``top_k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same schema and validation rules as the input to ``build_index``. Each block
    of about ``block_size`` queries is run against each shard in one task. A larger ``beam_width``
    improves recall but is slower. The score is the exact cosine similarity in double precision, and
    ties go to the smaller id. Results exclude the query's own id and vectors of other dimensions.
    An id with multiple vectors is ranked by its highest score.
    """
    distribute_package(index.sparkSession)
    valid_queries = _usable(queries)
    num_blocks = max(ceil(valid_queries.count() / block_size), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_tasks = min(num_blocks * num_shards, get_shuffle_partitions(valid_queries))
    task_id = pmod(
        col("block").cast("bigint") * num_shards + col("shard"), num_tasks
    ).cast("int")

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        partitioned = replicated.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        return partitioned.groupBy("task", "block", "shard", "dimension")

    shard_results = (
        replicate_and_group(index, "block", num_blocks)
        .cogroup(
            replicate_and_group(
                valid_queries.withColumn("block", _hash_partition_id(num_blocks)),
                "shard",
                num_shards,
            )
        )
        .applyInArrow(
            lambda shard, query_block: _search_shard(
                shard, query_block, top_k, beam_width
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    merged = shard_results.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    nearest = top_per_group(merged, "query_id", [desc("score"), "vec_id"], top_k)
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")
