"""Tests that the benchmark containment search matches the brute-force reference."""

import pytest

from reelmill.llm import decontamination
from tests.helpers import assert_same_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    generate_text,
    documents_from_rows,
    with_clashing_columns,
)

ITEMS = [
    (length, generate_text(f"item{length}", length))
    for length in (5, 6, 8, 14, 19, 20, 36, 70, 300)
]
EDGE_CASE_ITEMS = [
    (None, generate_text("nameless", 12)),
    (1, None),
    (2, "?!"),
    (3, "The same row"),
    ITEMS[3],
]


def make_benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items)


def contaminated_texts():
    for seed, (_, item) in enumerate([*ITEMS, EDGE_CASE_ITEMS[0]]):
        words = item.split()
        prefixes = (
            " ".join(words[: len(words) * tenths // 10]) for tenths in range(3, 11)
        )
        for variant in (
            *prefixes,
            replace_words(item, seed, 1),
            "!! ".join(words).upper(),
        ):
            yield f"{generate_text(seed, 40)}\n{variant} {generate_text(-seed, 5)}"
    yield f"{generate_text('before', 20_000)} {ITEMS[3][1]} {ITEMS[3][1]} {generate_text('after', 20_000)}"
    yield "it is the same row, in a longer text"


@pytest.mark.parametrize(
    "threshold, broadcast_bytes", [(0.5, 2**20), (0.7, 0), (1, 2**20)]
)
def test_contamination_matches_brute_force(
    spark, without_broadcast, threshold, broadcast_bytes
):
    rows = [*enumerate(contaminated_texts(), 10), *EDGE_CASE_ROWS]
    items = ITEMS + EDGE_CASE_ITEMS
    docs = with_clashing_columns(
        documents_from_rows(spark, rows), "item_id", "hash", "row"
    )
    benchmark = with_clashing_columns(
        make_benchmark(spark, items), "doc_id", "shingles", "item"
    )
    result = decontamination.find_contamination(
        docs, benchmark, threshold, 5, broadcast_bytes
    )
    assert_same_rows(result, brute_force.contamination(rows, items, threshold))


def test_drops_only_contaminated_rows(spark):
    contaminated = [
        (5, f"first {ITEMS[4][1]}"),
        (None, ITEMS[4][1]),
        (None, ITEMS[4][1]),
    ]
    docs = with_clashing_columns(
        documents_from_rows(spark, EDGE_CASE_ROWS + contaminated), "row"
    )
    result = decontamination.drop_contaminated(docs, make_benchmark(spark, ITEMS))
    assert_same_rows(result, [(*row, "mine") for row in EDGE_CASE_ROWS])


def test_handles_empty_documents_or_benchmark(spark):
    find = decontamination.find_contamination
    assert find(make_documents(spark, []), make_benchmark(spark, ITEMS)).collect() == []
    assert (
        find(make_documents(spark, ["a text"]), make_benchmark(spark, [])).collect()
        == []
    )
