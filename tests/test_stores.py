"""Tests that merging batches into stored tables is idempotent."""

from datetime import date

import pytest

from reelmill.plans.stores import CatalogueStore, CurrentRatingStore, RatingCountStore
from reelmill.sources.datasets import SCHEMAS
from tests.helpers import SPARK_FAILURES, inject_failure, to_sorted_rows, table

MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)


def _make_export(spark, *rows):
    records = [dict(zip(("row_no", "id", "adult", "title"), row)) for row in rows]
    return table(spark, SCHEMAS["movie_metadata"], records)


def test_catalogue_merge_is_atomic_and_idempotent(spark, tmp_path):
    store = CatalogueStore(spark, str(tmp_path))
    store.start(_make_export(spark, *((n, str(n), "False", "old") for n in (1, 2, 3))))
    updates = _make_export(
        spark,
        (1, "2", "False", None),
        (2, "3", "False", "overruled"),
        (3, "3", None, "removed"),
        (4, " 4", "False", "new"),
        (5, "5x", "False", "ignored"),
    )

    def read_titles():
        return dict(store.read().select("kaggle_id", "title").collect())

    with pytest.raises(SPARK_FAILURES):
        store.merge(inject_failure(updates.repartition(2), "title", "row_no = 4"))
    assert read_titles() == {1: "old", 2: "old", 3: "old"}
    for _ in range(2):
        store.merge(updates)
        assert read_titles() == {1: "old", 2: None, 4: "new"}


def test_current_ratings_are_independent_of_batch_order(spark, tmp_path):
    newer = [(1, 1, 2.0, 30), (2, 1, 1.0, None)]
    older = [(1, 1, 5.0, 20), (1, 1, None, 99)]
    store = CurrentRatingStore(spark, str(tmp_path))
    unchanged = (3, 1, 4.0, 10)
    store.start(
        table(
            spark, SCHEMAS["ratings"], [(1, 1, 3.0, 10), (None, 1, 3.0, 10), unchanged]
        )
    )
    for batch in (newer, older, newer):
        store.merge(table(spark, SCHEMAS["ratings"], batch))
    assert to_sorted_rows(store.read()) == [*newer, unchanged]


def test_each_daily_batch_is_counted_once(spark, tmp_path):
    monday = [(MONDAY, 1, 1, 0.5, 0)] * 2
    tuesday = [(TUESDAY, 1, 2, 5.0, 0), (TUESDAY, 1, 3, 5.5, 0)]
    store = RatingCountStore(spark, str(tmp_path))
    for batch in (monday, monday + tuesday, tuesday):
        store.start(
            table(spark, SCHEMAS["ratings"], [(1, 1, 0.5, 0), (None, 4, 0.5, 0)])
        )
        store.merge(table(spark, SCHEMAS["rating_batches"], batch))

    counts = store.read().select("movie_id", "rating_0_5", "rating_5_0")
    assert to_sorted_rows(counts) == [(1, 3, 0), (2, 0, 1)]
    assert to_sorted_rows(store.applied_days()) == [(MONDAY,), (TUESDAY,)]
