"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Identical sets are deduplicated, and each set is reduced to the shingle bundles it shares with
   other sets (``shared_shingles``).
2. Prefix filtering: two similar sets must share one of their rarest bundles. Those bundles are the
   keys of the candidate groups, so common boilerplate generates no candidate pairs.
3. Groups are split into tiles of bounded size, and each tile is joined by dual traversal of its
   signature trees (``signature_tree``).

For clustering, a first pass over a few groups per set connects most of each near-duplicate cluster.
The full pass then compares only sets that are not yet connected, which avoids all-pairs comparison
within large clusters. Nothing is capped or sampled; shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelmill.functions.names import named
from reelmill.llm.rows import row_key, unique_column_name
from reelmill.llm.shared_shingles import find_shared_bundles, summarise_sets
from reelmill.llm.signature_tree import ShingleSet, TileJoin
from reelmill.operators.components import find_component_leaders, connected_components
from reelmill.operators.skew import skew_join
from reelmill.workspace import materialize, materialize_and_release

SETS_PER_BLOCK = 256

# A set with this many shingles counts as two small sets towards the block size.
_SHINGLES_PER_SLOT = 2_000
_FIRST_PASS_GROUPS = 3
_PAIRS_PER_BATCH = 50_000
_TILE_KEYS = ("group", "left_block", "right_block")


def _iter_tile_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, ShingleSet]]:
    for batch in batches:
        names = (*_TILE_KEYS, "is_right", *ShingleSet._fields)
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist() for name in names
        )
        for *tile_key, is_right, node, label, size, bundles, weights in zip(*columns):
            yield tile_key, is_right, ShingleSet(
                node, label, size, bundles.tolist(), weights.tolist()
            )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[ShingleSet, ShingleSet, int]]:
        for (_, left_block, right_block), rows in groupby(
            _iter_tile_rows(batches), itemgetter(0)
        ):
            left, right = sides = [], []
            for _, is_right, shingle_set in rows:
                sides[is_right].append(shingle_set)
            if left_block == right_block:
                yield from TileJoin(threshold, spanning).links(left)
            elif left and right:
                yield from TileJoin(threshold, spanning).links(left, right)

    edges = (
        (min(a.node, b.node), max(a.node, b.node), overlap)
        for a, b, overlap in iter_edges()
    )
    while chunk := list(islice(edges, _PAIRS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), ["left", "right", "overlap"]
        )


class _SimilarityJoin:
    """Materialized stages of a self-join. A ``node`` is a distinct set that may have a match."""

    def __init__(self, docs: DataFrame, threshold: float, width: int, block_size: int):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                f"cannot join shingles of {width} words at similarity {threshold}"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.block_size = block_size
        self.summaries = summarise_sets(docs, width)
        sets = find_shared_bundles(docs, self.summaries, width).filter(
            self._suffices(col("shared"))
        )
        distinct_sets = sets.drop("shared").dropDuplicates(["key"])
        nodes = distinct_sets.withColumn("node", monotonically_increasing_id())
        self.nodes = materialize_and_release(nodes)
        self.members = materialize(self._members())

    def _suffices(self, overlap: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= col("size") * self.threshold.numerator
        )

    def _members(self) -> DataFrame:
        """Assign each node to the ``group`` of every bundle that could be the rarest in a match.

        The overlap of such a match is limited to that bundle and more frequent ones, which gives
        an upper bound on the size of the other set (``largest_partner``).
        """
        exploded = self.nodes.select(
            "node", "size", posexplode(arrays_zip("bundles", "weights"))
        )
        suffix_weight = F.sum("col.weights").over(
            Window.partitionBy("node").orderBy(desc("pos"))
        )
        num, denom = self.threshold.as_integer_ratio()
        max_size = expr(f"rest * {num + denom} div {num} - size").alias(
            "largest_partner"
        )
        prefixes = exploded.withColumn("rest", suffix_weight).filter(
            self._suffices(col("rest"))
        )
        return prefixes.select(
            col("col.bundles").alias("group"), "node", "size", max_size
        )

    def _in_blocks(self, members: DataFrame, block_size: float) -> DataFrame:
        """Hash each group member to a ``block``, numbering the non-``is_main`` blocks first."""
        block_fraction = (1 + col("size") / _SHINGLES_PER_SLOT) / block_size
        is_main = col("is_main")
        member_hash = xxhash64("group", "node")
        group_stats = members.groupBy("group").agg(
            ceil(F.sum(when(is_main, 0).otherwise(block_fraction))).alias(
                "open_blocks"
            ),
            ceil(F.sum(when(is_main, block_fraction).otherwise(0))).alias(
                "main_blocks"
            ),
            count("*").alias("members"),
        )
        group_stats = materialize(group_stats.filter("open_blocks > 0 AND members > 1"))
        block = when(
            is_main, col("open_blocks") + pmod(member_hash, col("main_blocks"))
        )
        block = block.otherwise(pmod(member_hash, col("open_blocks")))
        return skew_join(members, group_stats, "group").withColumn("block", block)

    def _links(
        self, block_members: DataFrame, partner_block: Column, spanning: bool
    ) -> DataFrame:
        """Partition members by tile (own block and partner block) and join within each tile."""
        sets = block_members.join(
            self.nodes.select("node", "bundles", "weights"), "node"
        )
        tiles = sets.withColumn("partner", partner_block).select(
            "group",
            least("block", "partner").alias("left_block"),
            greatest("block", "partner").alias("right_block"),
            (col("block") > col("partner")).alias("is_right"),
            *ShingleSet._fields,
        )
        join_fn = partial(_join_tiles, threshold=self.threshold, spanning=spanning)
        partitioned = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
        return partitioned.mapInArrow(
            join_fn, "left bigint, right bigint, overlap bigint"
        )

    def first_sweep(self) -> DataFrame:
        """Match each node within one block of a few of its groups.

        Groups are chosen by MinHash, so near-duplicates tend to select the same ones.
        """
        minhashes = (
            F.min(xxhash64("group", lit(seed))) for seed in range(_FIRST_PASS_GROUPS)
        )
        selected = self.members.groupBy("node", "size").agg(
            array(*minhashes).alias("group")
        )
        selected = materialize(selected.withColumn("group", explode("group")))
        singletons = selected.withColumns({"label": col("node"), "is_main": lit(False)})
        # With no cross-block comparisons, small blocks add no cost and spread a cluster evenly.
        block_members = self._in_blocks(singletons, self.block_size / 8)
        return self._links(block_members, col("block"), spanning=True)

    def full_sweep(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Compare all pairs in each group, except where both have its most frequent ``label``.

        A near-duplicate cluster dominates dozens of groups and would be shuffled to each of them
        just to be compared with a few other sets. To avoid this, groups are merged when most of
        their members come from the same cluster and make up at least a quarter of it.
        """
        label_stats = members.groupBy("group", "label", "label_size").agg(
            count("*").alias("count"), F.min("size").alias("smallest")
        )
        group_stats = label_stats.groupBy("group").agg(
            F.max(struct("count", "label", "label_size")).alias("main"),
            F.sum("count").alias("total"),
            F.min("smallest").alias("smallest"),
        )
        candidates = skew_join(
            members, materialize(group_stats.filter("main.count < total")), "group"
        )
        should_merge = expr(
            "2 * main.count > total AND 4 * main.count >= main.label_size"
        )
        merged = candidates.filter("largest_partner >= smallest").select(
            when(should_merge, xxhash64("main.label"))
            .otherwise(col("group"))
            .alias("group"),
            (col("label") == col("main.label")).alias("is_main"),
            "node",
            "label",
            "size",
        )
        num_blocks = col("open_blocks") + when(col("is_main"), 0).otherwise(
            col("main_blocks")
        )
        partner_block = explode(sequence(lit(0), num_blocks - 1))
        block_members = self._in_blocks(materialize(merged.distinct()), self.block_size)
        return self._links(block_members, partner_block, spanning)

    def classes(self) -> DataFrame:
        """Return each document's ``row`` key and set ``size``, and its cluster's ``first`` row."""
        components = connected_components(self.first_sweep().drop("overlap"))
        components = materialize(
            components.withColumnsRenamed({"component": "label", "size": "label_size"})
        )
        labelled = self.members.join(components, "node", "left").withColumns(
            {
                "label": coalesce("label", "node"),
                "label_size": coalesce("label_size", lit(1)),
            }
        )
        edges = self.full_sweep(materialize(labelled), spanning=True).drop("overlap")
        leaders = find_component_leaders(
            edges.union(components.select("node", "label"))
        )
        set_leaders = materialize(
            self.nodes.join(leaders, "node").select("key", "leader")
        )

        # Cluster by component, falling back to the set key, or to the row key if there are no words.
        cluster_key = struct(
            "leader",
            when(col("leader").isNull(), col("key")).alias("key"),
            when(col("size") == 0, col("row")).alias("row"),
        )
        rows = skew_join(self.summaries.drop("probes"), set_leaders, "key", "left")
        rows = materialize(rows.select("row", "size", cluster_key.alias("family")))
        nulls_last = struct(col("row.id").isNull(), "row")
        first_rows = rows.groupBy("family").agg(F.min(nulls_last)["row"].alias("first"))
        return skew_join(rows, materialize(first_rows), "family").drop("family")


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents and return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Two documents match if the Jaccard similarity of their shingle sets (see ``shingle_sets``) is at
    least ``threshold``. Each connected component is identified by its smallest id. Texts that are
    null or have no words never match. Duplicate rows are all returned, and rows that share only an
    id are handled independently. Rows with a null id match normally, but are ignored when choosing
    the component id. Other columns are ignored, and empty input returns no rows. ``block_size``
    limits the number of sets on each side of a tile and does not affect the result.
    """
    clusters = _SimilarityJoin(docs, threshold, width, block_size).classes()
    return clusters.select(
        col("row.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep the full row with the smallest id in each ``cluster_near_duplicates`` cluster.

    Ties between rows with the same id and text are broken by sorting on the other columns.
    """
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "place")
    clusters = _SimilarityJoin(docs, threshold, width, block_size).classes()
    keys_to_keep = materialize(
        clusters.filter("row = first").select(col("row").alias(key_col)).distinct()
    )
    tiebreaker = to_json(
        struct(*(named(name) for name in docs.columns if name != "text"))
    )
    ranked = docs.withColumn(key_col, row_key()).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_size: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a document-to-set mapping.

    Each set is represented by its smallest document id. Pairs have ``left_id``, ``right_id``,
    ``overlap`` and ``similarity``; the mapping has ``doc_id`` and ``representative_id`` for each
    row that contains words. Edge cases are handled as in ``cluster_near_duplicates``.
    """
    join = _SimilarityJoin(docs, threshold, width, block_size)
    doc_keys = join.summaries.filter("size > 0").select(
        col("row.id").alias("doc_id"), "key"
    )
    representatives = materialize(
        doc_keys.groupBy("key").agg(F.min("doc_id").alias("representative_id"))
    )
    node_info = materialize(
        join.nodes.join(representatives, "key").select(
            "node", "representative_id", "size"
        )
    )

    members = join.members.withColumns({"label": col("node"), "label_size": lit(1)})
    edges = raw_edges = materialize(join.full_sweep(members, spanning=False).distinct())
    for side in ("left", "right"):
        lookup = node_info.toDF(side, f"{side}_id", f"{side}_size")
        edges = skew_join(edges, lookup, side, key_source=raw_edges)
    sorted_ids = array_sort(array("left_id", "right_id"))
    union_size = col("left_size") + col("right_size") - col("overlap")
    pairs = edges.select(
        sorted_ids[0].alias("left_id"),
        sorted_ids[1].alias("right_id"),
        "overlap",
        (col("overlap") / union_size).alias("similarity"),
    )
    return pairs, skew_join(doc_keys, representatives, "key").drop("key")
