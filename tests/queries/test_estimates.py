"""Check that sketches meet their error bounds and models beat a baseline on held-out rows."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

from reelmill import queries
from reelmill.queries.sql import equivalent_sql
from tests.helpers import assert_same_rows, read_rows, run_sql


def _rmse(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def _typed_metadata(data_dir):
    return run_sql(equivalent_sql("clean_metadata"), data_dir).to_pylist()


def _catalogue(data_dir):
    rows_desc = sorted(_typed_metadata(data_dir), key=lambda row: -row["row_no"])
    return {row["id"]: row for row in rows_desc if row["id"] is not None}


def _split_ratings(data_dir):
    """Return the training rating values and the held-out (user_id, film_id, rating) tuples."""
    rows = [tuple(row.values()) for row in read_rows(data_dir, "ratings")]
    latest = defaultdict(dict)
    for user_id, film_id, rating, epoch in (row for row in rows if None not in row):
        if 0.5 <= rating <= 5:
            latest[user_id][film_id] = max(
                latest[user_id].get(film_id, ()), (epoch, film_id, rating)
            )
    training, held_out = [], []
    for user_id, ratings_by_film in latest.items():
        history = sorted(ratings_by_film.values())
        if len(history) >= 5:
            held_out.append((user_id, *history.pop()[1:]))
        training += [rating for _, _, rating in history]
    return training, held_out


def test_approx_numeric_quartiles(spark, data_dir):
    ratings = read_rows(data_dir, "ratings")
    metadata = _typed_metadata(data_dir)
    results = queries.approx_numeric_quartiles(spark, data_dir).collect()

    assert len({row.column_name for row in results}) == 8
    for name, count, *quartiles in results:
        source = ratings if name in ("rating", "rated_epoch") else metadata
        values = sorted(float(row[name]) for row in source if row[name] is not None)
        assert count == len(values)
        if not values:
            assert quartiles == [None] * 3
            continue
        assert quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.001) * count - 1


def test_approx_distinct_raters(spark, data_dir):
    raters = defaultdict(list)
    for row in read_rows(data_dir, "ratings") + read_rows(data_dir, "rating_batches"):
        if row["user_id"] is not None and row["movie_id"] is not None:
            raters[row["movie_id"]].append(row["user_id"])

    results = queries.approx_distinct_raters(spark, data_dir).collect()

    assert_same_rows(
        [row[:2] for row in results],
        [(f, len(user_ids)) for f, user_ids in raters.items()],
    )
    pairs = [(row.rater_estimate, len(set(raters[row.movie_id]))) for row in results]
    assert all(
        approx >= 1 and abs(approx - exact) <= max(3, 0.15 * exact)
        for approx, exact in pairs
    )
    assert sum(
        abs(approx - exact) <= max(1, 0.05 * exact) for approx, exact in pairs
    ) >= 0.95 * len(pairs)


def test_approx_frequent_credits(spark, data_dir):
    mentions = Counter()
    for row in read_rows(data_dir, "wiki_records"):
        cast = json.loads(row["record_json"]).get("Starring") or []
        mentions.update(
            name.strip(" ") for name in ([cast] if isinstance(cast, str) else cast)
        )
    del mentions[""]
    total = mentions.total()

    estimates = dict(queries.approx_frequent_credits(spark, data_dir).collect())

    assert {name for name, count in mentions.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for name, estimate in estimates.items():
        assert mentions[name] >= 0.0005 * total
        assert abs(estimate - mentions[name]) <= 0.0005 * total
