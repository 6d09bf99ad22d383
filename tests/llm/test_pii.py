"""Tests for pattern-based PII detection, context-based bootstrapping and redaction.

All addresses and numbers in these tests are synthetic.
"""

import random

from reelmill.llm import pii
from tests.helpers import assert_same_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    documents_from_rows,
    with_clashing_columns,
)

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *" .-+@_()\né😀a019",
    "255",
    "256",
    "007",
    "a@b.c",
    "1.2.3.4",
    "+1 555 010 9999",
    CARD,
]


def find_discovered_pii(spark, texts, **options):
    rows = pii.detect_pii(make_documents(spark, texts), **options).collect()
    spans = ((row.text, span) for row in rows for span in row.spans)
    return sorted(
        text[s.start : s.end] for text, s in spans if s.kind == pii.DISCOVERED_KIND
    )


def test_base_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@5.6.7.8",
        f"+{CARD[:-2]}",
        f"{CARD}0",
        "1.2.3.256.1.1.1",
    ]
    texts += [
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "é 10.0.0.1 " * 3_000,
        "0" * 30 + ".1.1.1",
    ]
    rows = [
        *enumerate(texts, 10),
        *EDGE_CASE_ROWS,
        (None, "a@b.c"),
        (5, "a@b.c"),
        (5, "a@b.c"),
    ]
    docs = with_clashing_columns(
        documents_from_rows(spark, rows), "spans", "row", "value"
    )

    result = pii.detect_pii(docs, rules=pii.BootstrapOptions(rounds=0)).collect()

    actual = [
        (r.doc_id, r.row, [(s.kind, s.start, s.end) for s in r.spans]) for r in result
    ]
    assert_same_rows(
        actual, [(i, "mine", brute_force.base_spans(text)) for i, text in rows]
    )


def test_scans_long_near_matches_in_linear_time(spark):
    texts = ["a" * 10**6 + "@", "1" * 10**6, "+1" + " " * 10**6, "a." * 500_000 + " 1"]
    assert all(
        not row.spans for row in pii.detect_pii(make_documents(spark, texts)).collect()
    )


def test_discovered_identifiers_seed_next_bootstrap_round(spark, without_broadcast):
    international = [f"+44 20 7946 0{number}" for number in range(100, 160)]
    local = [f"020 7946 0{number}" for number in range(200, 212)]
    texts = [
        f"{generate_text(n, 3)}. Call me on {n} {generate_text(n, 1)}"
        for n in international + local
    ]
    texts += [
        f"{generate_text(number, 3)}, Tel: {number}" for number in [*local, "ext-4471"]
    ]
    texts += [
        "order 88812345 has shipped",
        "call me on Tuesday",
        "unrelated ext-4471 here",
    ]

    assert find_discovered_pii(
        spark, texts, rules=pii.BootstrapOptions(rounds=1)
    ) == sorted(local * 2)
    assert find_discovered_pii(spark, texts) == sorted([*local, "ext-4471"] * 2)


def test_bootstrap_ignores_duplicates_and_ambiguous_contexts(spark):
    texts = ["write to ann@example.org"] * 50 + ["write to room_101"]
    texts += [
        f"see {n}.0.0.1 or see u{n}@example.org or see fig-00{n}" for n in range(20)
    ]
    assert find_discovered_pii(spark, texts) == []


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    accounts = [f"ACC-{number}" for number in range(1000, 1012)]
    seeds = table(
        spark,
        "value string, kind string",
        [(account, "account") for account in accounts[:9]],
    )
    assert (
        find_discovered_pii(
            spark, [f"account no. {account}" for account in accounts], seeds=seeds
        )
        == accounts
    )


def test_redaction_replaces_only_pii_spans(spark):
    redactions = {
        "\ufeff😀 ann@example.org,\ufeffé 10.0.0.1": "\ufeff😀 [EMAIL],\ufeffé [IP]",
        f"{CARD} x 1.2.3.4@5.6.7.8 +1 (555) 010-9999.": "[CARD] x [EMAIL] [PHONE].",
        "é 10.0.0.1 " * 3_000: "é [IP] " * 3_000,
    }
    rows = [*EDGE_CASE_ROWS, *((5, text) for text in redactions)]
    docs = with_clashing_columns(documents_from_rows(spark, rows), "spans", "row")
    redacted = pii.redact_pii(docs.selectExpr("*", "-1L AS n_chars"))
    expected = [(*row, "mine", "mine", -1) for row in EDGE_CASE_ROWS]
    expected += [(5, text, "mine", "mine", len(text)) for text in redactions.values()]
    assert_same_rows(redacted, expected)


def test_empty_input_returns_no_rows(spark):
    assert pii.redact_pii(make_documents(spark, [])).collect() == []
