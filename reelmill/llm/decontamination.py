"""Benchmark contamination detection using size-partitioned MinHash containment search.

A document contains an item if it has at least a given fraction of the item's word shingles. Their
Jaccard similarity can still be close to zero, so fixed-length signatures would miss short items in
long documents. Instead:

1. Items are partitioned by size, in powers of two. A partition's upper bound sets the length of
   its items' bottom-k MinHash signatures, which exceeds the number of missing shingles allowed.
2. The largest hash in a partition's signatures is its cutoff. A document's signature is all of its
   hashes up to the highest cutoff among the partitions whose items it is large enough to contain.
3. Signatures are joined on hash value. A pair is a candidate unless more signature values are
   missing than are allowed for the whole item, so there are no false negatives.
4. Candidates are verified against the actual shingles.

All steps use native Spark expressions, and only candidate documents are shingled a second time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from reelmill.functions.reuse import evaluate_once
from reelmill.llm.rows import join_on_row_key, row_key
from reelmill.llm.tasks import text_or_empty
from reelmill.operators.aggregates import frequencies
from reelmill.operators.skew import skew_join
from reelmill.workspace import materialize

_WORD = r"[\p{L}\p{N}]+"
# Minimum number of matching signature values for a candidate pair, where the threshold allows.
_MIN_SIGNATURE_HITS = 2


def _map_shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each ``width``-word shingle of ``text``. Shorter texts yield one shingle."""

    def map_windows(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
        shingles = transform(
            starts, lambda i: combine(*(get(words, i + k) for k in range(width)))
        )
        return when(F.size(words) > 0, shingles)

    return evaluate_once(
        regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0), map_windows
    )


def _shingles(width: int) -> Column:
    return _map_shingles(width, lambda *words: concat_ws(" ", *words))


def _hashes(width: int) -> Column:
    return _map_shingles(width, xxhash64)


def _required_overlap(size: Column, threshold: float) -> Column:
    """Return the number of shingles that must match, using decimals to avoid rounding errors."""
    return ceil(size * lit(str(threshold)).cast("decimal(10, 9)")).cast("int")


def _item_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per signature ``hash`` of each ``item``, with its size ``partition``.

    ``required`` is the minimum shingle overlap and ``needed`` the minimum number of signature hits.
    """
    size = F.size("shingles")
    partition = length(F.bin(size)) - 1
    upper_bound = F.pow(lit(2), partition + 1).cast("int") - 1
    signature_length = (
        upper_bound - _required_overlap(upper_bound, threshold) + _MIN_SIGNATURE_HITS
    )
    signature = F.slice(sort_array(array_distinct("hashes")), 1, signature_length)
    max_missing = size - _required_overlap(size, threshold)
    signatures = items.select(
        "item",
        partition.alias("partition"),
        _required_overlap(size, threshold).alias("required"),
        (F.size(signature) - max_missing).alias("needed"),
        signature.alias("hash"),
    )
    return materialize(signatures.withColumn("hash", explode("hash")))


def _document_signatures(
    docs: DataFrame, item_signatures: DataFrame, width: int
) -> DataFrame:
    """Return one row per signature value of each document, with columns ``row`` and ``hash``."""
    # Collects at most 31 rows, since sizes double from one partition to the next.
    partitions = (
        item_signatures.groupBy("partition")
        .agg(F.min("required"), F.max("hash"))
        .collect()
    )

    def build_signature(hashes: Column) -> Column:
        cutoffs = [
            when(F.size(hashes) >= min_size, lit(bound))
            for _, min_size, bound in partitions
        ]
        cutoff = array_max(array(*cutoffs).cast("array<bigint>"))
        return evaluate_once(
            cutoff, lambda bound: array_distinct(F.filter(hashes, lambda h: h <= bound))
        )

    signatures = docs.select(
        row_key().alias("row"),
        evaluate_once(_hashes(width), build_signature).alias("hashes"),
    )
    # Use explode_outer: explode makes Spark evaluate the array again to check whether it is empty.
    return signatures.select("row", explode_outer("hashes").alias("hash"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    width: int = 5,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return document-item pairs where the document has at least ``threshold`` of the item's shingles.

    Columns: ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles``, ``containment``.
    Words are lowercased sequences of letters and digits. An item with fewer than ``width`` words
    only matches a document consisting of exactly those words. Text that is null or has no words
    never matches. In both inputs, duplicate rows count once, null ids are reported as null, and
    other columns are ignored. The result is empty if either input is empty.

    The benchmark is broadcast if its shingles total at most ``broadcast_bytes``. Otherwise a
    shuffle join is used, with frequent shingles salted; the result is the same.
    """
    matches = _find_matches(docs, benchmark, threshold, width, broadcast_bytes)
    return matches.select(
        col("row.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        "shared_shingles",
        "item_shingles",
        (col("shared_shingles") / col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    width: int = 5,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches to an item, leaving the rest unchanged."""
    matches = _find_matches(docs, benchmark, threshold, width, broadcast_bytes)
    return join_on_row_key(
        docs, materialize(matches.select("row").distinct()), "left_anti"
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    width: int,
    broadcast_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            f"cannot search for {threshold} of the shingles of {width} words"
        )
    docs = docs.select("doc_id", "text")
    item_texts = benchmark.select(row_key("item_id").alias("item"), "text").distinct()
    items = item_texts.select(
        "item",
        array_distinct(_shingles(width)).alias("shingles"),
        _hashes(width).alias("hashes"),
    )
    items = materialize(items).filter(col("shingles").isNotNull())
    item_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "shingles")))).first()[0] or 0
    )

    def join_benchmark(
        left: DataFrame, right: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        if item_bytes <= broadcast_bytes:
            return left.join(broadcast(right), on, how)
        return skew_join(left, right, on, how)

    signatures = _item_signatures(items, threshold)
    hits = join_benchmark(
        _document_signatures(docs, signatures, width), signatures, "hash"
    )
    hit_counts = hits.groupBy("row", "item", "needed").count()
    candidates = materialize(hit_counts.filter("count >= needed").select("row", "item"))

    item_shingles = items.select(
        "item",
        F.size("shingles").cast("bigint").alias("item_shingles"),
        explode("shingles").alias("shingle"),
    )
    candidate_docs = join_on_row_key(docs, candidates.select("row"), "left_semi")
    doc_shingles = candidate_docs.select(
        row_key().alias("row"), _shingles(width).alias("shingles")
    )
    doc_shingles = doc_shingles.select(
        "row", explode_outer("shingles").alias("shingle")
    )
    doc_shingles = join_benchmark(
        doc_shingles, item_shingles.select("shingle"), "shingle", "left_semi"
    )
    expected_shingles = join_benchmark(candidates, item_shingles, "item")
    matched_shingles = expected_shingles.join(
        doc_shingles.distinct(), ["row", "shingle"], "left_semi"
    )
    overlaps = frequencies(
        matched_shingles, ["row", "item", "item_shingles"], "shared_shingles"
    )
    return overlaps.filter(
        col("shared_shingles") >= _required_overlap(col("item_shingles"), threshold)
    )
