"""Connected components by iterative graph contraction."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, nvl

from reelmill.operators.kernels import local_stars
from reelmill.operators.skew import skew_join
from reelmill.workspace import materialize

_EDGES_PER_TASK = 250_000


def _build_local_stars(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    build_stars = partial(local_stars, seed=seed, edges_per_forest=edges_per_task)
    return materialize(
        edges.mapInArrow(build_stars, "node bigint, root bigint, rank bigint")
    )


def _contract_stars(stars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract nodes into leaders; return the node-to-leader mapping and edges between leaders."""
    leaders = materialize(
        stars.groupBy("node").agg(min_by("root", "rank").alias("leader"))
    )
    joined = skew_join(stars, leaders.toDF("node", "left"), "node")
    joined = skew_join(joined, leaders.toDF("root", "right"), "root", key_source=stars)
    leader_edges = (
        joined.select("left", "right").filter(col("left") != col("right")).distinct()
    )
    return leaders, materialize(leader_edges)


def find_component_leaders(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its component's ``leader``, an arbitrary representative node.

    ``edges`` has two integer columns; rows with a null are ignored. In each iteration, tasks find
    the components of their local edges, and every node then merges into its lowest-ranked root.
    Ranks are re-randomised per iteration, so the graph shrinks by a constant factor regardless of
    topology: a chain of n nodes takes about log n iterations. Each task holds about
    ``edges_per_task`` edges, which does not affect the result, and iteration stops once the
    remaining edges fit in one task.
    """
    typed_edges = edges.select(*(col(name).cast("bigint") for name in edges.columns))
    remaining = materialize(typed_edges.toDF("left", "right").dropna())
    mappings = []
    while (num_tasks := ceil(remaining.count() / edges_per_task)) > 1:
        # Only the input edges can contain duplicates; process them without a shuffle.
        partitioned = (
            remaining.repartition(num_tasks, "left", "right") if mappings else remaining
        )
        leaders, remaining = _contract_stars(
            _build_local_stars(partitioned, len(mappings), edges_per_task)
        )
        mappings.append(leaders)

    labels = _build_local_stars(remaining.coalesce(1), len(mappings), edges_per_task)
    labels = labels.select("node", col("root").alias("leader"))
    for leaders in reversed(mappings):
        joined = skew_join(leaders, labels.toDF("leader", "last"), "leader", "left")
        labels = materialize(
            joined.select("node", nvl("last", "leader").alias("leader"))
        )
    return labels


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node ID) and component ``size``."""
    labels = find_component_leaders(edges, edges_per_task)
    component_stats = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(labels, component_stats, "leader").drop("leader")
