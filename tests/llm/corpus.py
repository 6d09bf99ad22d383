"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from itertools import product

from tests.helpers import table

VOCABULARY = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", "lmnrs", ["", "a", "en"])
]


def generate_text(seed, num_words):
    """Generate deterministic text from the synthetic vocabulary."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_words(text, seed, num_edits):
    """Replace randomly chosen words with unique out-of-vocabulary words."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs from 0, in at most three partitions."""
    return documents_from_rows(spark, enumerate(texts))


def documents_from_rows(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (4, " \t\n"),
    (None, "no id at all"),
    (None, None),
    (5, "the same row"),
    (5, "the same row"),
    (5, "the same id"),
    (-(2**63), "ünï çödé 漢字 😀\u00a0\u2003 x"),
    (2**63 - 1, generate_text("long", 60_000)),
]
