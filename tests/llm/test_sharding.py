"""Tests that the shard lookup table is balanced and stable, and that assignments follow it."""

from collections import Counter

import pytest

from reelmill.llm import sharding
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    documents_from_rows,
    with_clashing_columns,
)


def test_fills_slots_round_robin_in_preference_order():
    preferences = {
        shard: list(sharding._iter_slot_permutation(shard, 13)) for shard in (0, 1, 2)
    }
    assert all(sorted(slots) == list(range(13)) for slots in preferences.values())
    slot_to_shard = [None] * 13
    for i in range(13):
        slot_to_shard[
            [slot for slot in preferences[i % 3] if slot_to_shard[slot] is None][0]
        ] = (i % 3)
    assert sharding.fill_slots(3, 13) == slot_to_shard


def test_slot_counts_differ_by_at_most_one():
    assert set(Counter(sharding.fill_slots(64)).values()) == {1024, 1025}


def test_shard_removal_reassigns_few_slots_among_remaining_shards():
    before = sharding.fill_slots(64)
    after = sharding.fill_slots(set(range(64)) - {17})
    assert 17 not in after
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [(0, 13), (14, 13), (2, 15), (2, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        sharding.fill_slots(shards, size)


def test_assigns_edge_case_rows_by_lookup_table_without_shuffle(spark):
    docs = with_clashing_columns(
        documents_from_rows(spark, EDGE_CASE_ROWS), "slot", "SHARD", "a.b"
    )
    sharded = sharding.assign_shards(docs, 5, table_size=101)
    rows = sharded.collect()
    slot_to_shard = sharding.fill_slots(5, 101)

    assert sharded.columns == ["doc_id", "text", "slot", "a.b", "shard"]
    assert_same_rows([row[:2] for row in rows], EDGE_CASE_ROWS)
    assert all(row.shard == slot_to_shard[row.slot] for row in rows)
    assert len({row.slot for row in rows if row.doc_id == 5}) == 1
    assert "hashpartitioning" not in get_physical_plan(sharded)
    assert sharding.assign_shards(make_documents(spark, []), 5).isEmpty()


def test_written_shards_are_balanced_and_complete(spark, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(
        sharding.assign_shards(spark.range(8000).toDF("doc_id"), 4), path
    )
    sizes = dict(spark.read.parquet(path).groupBy("shard").count().collect())
    assert sum(sizes.values()) == 8000 and all(
        1850 < sizes[shard] < 2150 for shard in range(4)
    )
