"""PII detection and redaction: four rule-based kinds, plus identifiers bootstrapped from context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by rule and serve as seeds.
The words around each mention form its context patterns, such as "call me on _". Patterns and the
distinct values they surround form a graph that is scored iteratively: a pattern is trusted if most
of its values are known to be of one kind, and its other identifier-like values are then added to
the known values. A discovered value is flagged wherever it occurs.

All logic uses native Spark expressions. Texts are scanned once; iterations use only the mentions.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    encode,
    explode,
    get,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from reelmill.functions.reuse import evaluate_once
from reelmill.llm.rows import join_on_row_key, row_key, unique_column_name
from reelmill.operators.skew import skew_join
from reelmill.workspace import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Lookbehinds and possessive quantifiers do not change what matches; they keep matching linear
# and prevent stack overflows on long inputs.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A token containing a digit, underscore or at sign. Spaces or parentheses may separate digit groups.
_IDENTIFIER = (
    r"(?<![\p{L}0-9_@./-])[\p{L}./-]*+[0-9_@]"
    r"(?:[./-]?[\p{L}0-9_@]|(?<=[0-9])[\x20()]{1,2}[0-9])*+"
)
_MENTION_PREFILTER = "[0-9_@]"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 48
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, confidence: double>>"


@dataclass(frozen=True)
class BootstrapOptions:
    """Bootstrapping settings that determine when a context pattern is trusted.

    A pattern's confidence is the total score of its known values of one kind, divided by the sum
    of its value count and the smoothing term ``doubt``. A trusted pattern needs a confidence of at
    least ``min_confidence`` and at least ``min_support`` known values.
    """

    rounds: int = 3
    min_confidence: float = 0.6
    min_support: int = 5
    doubt: float = 2.0


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return length(_extract_digits(value)).between(14, 19) & passes_luhn


_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL, lambda value: lit(True)),
    "ip": (_IP, lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, lambda value: length(_extract_digits(value)).between(10, 15)),
    DISCOVERED_KIND: (
        _IDENTIFIER,
        lambda value: length(value) >= _MIN_IDENTIFIER_LENGTH,
    ),
}


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers in log n doubling steps."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - stride)))
        )

    def scan(array: Column) -> Column:
        return aggregate(sequence(lit(0), length(F.bin(size(array))) - 1), array, step)

    return evaluate_once(values.cast("array<int>"), scan)


def _extract_mentions(kind: str) -> Column:
    """Extract the leftmost matches in ``text`` that pass validation, with offsets and context."""
    pattern, is_valid = _RULES[kind]

    def build_mentions(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            _prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def get_valid_mentions(matches: Column) -> Column:
        mentions = evaluate_once(
            split("text", pattern), lambda gaps: build_mentions(matches, gaps)
        )
        valid_mentions = F.filter(mentions, lambda mention: is_valid(mention["value"]))
        return when(size(matches) > 0, valid_mentions).otherwise(F.array())

    return evaluate_once(
        regexp_extract_all("text", lit(pattern), 0), get_valid_mentions
    )


def _context_patterns() -> Column:
    """Build a mention's patterns: the previous word, the previous two, and one on each side."""
    before, after = (
        regexp_replace(lower(side), r"\s+", " ") for side in ("before", "after")
    )
    word, sep = r"\p{L}++", r"[^\p{L}\p{N}]*+"
    prev_word = regexp_substr(before, lit(f"{word}{sep}$"))
    prev_bigram = regexp_substr(before, lit(f"{word}{sep}{word}{sep}$"))
    next_word = regexp_substr(after, lit(f"^{sep}{word}"))
    slot = lit("_")
    patterns = F.array(
        concat(prev_word, slot),
        concat(prev_bigram, slot),
        concat(prev_word, slot, next_word),
    )
    return array_compact(patterns)


def _materialize_mentions(docs: DataFrame) -> DataFrame:
    """Materialize base-kind matches and the candidate identifiers that do not overlap them."""
    texts = docs.select(row_key().alias("row"), col("text").cast("string"))
    exploded = texts.filter(col("text").rlike(_MENTION_PREFILTER)).select(
        "row", inline_outer(concat(*map(_extract_mentions, _RULES)))
    )
    mentions = exploded.filter(col("kind").isNotNull()).select(
        *("row", "start", "end", "kind"),
        lower("value").alias("value"),
        _context_patterns().alias("patterns"),
    )
    is_base = col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy("row")
    last_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (last_end > col("start")) | (next_start < col("end"))
    flagged = mentions.distinct().withColumn(
        "is_clear", is_base | ~overlaps.eqNullSafe(True)
    )
    return materialize(flagged.filter("is_clear").drop("is_clear"))


def _select_best_kind(scored: DataFrame, key_col: str) -> DataFrame:
    best = scored.groupBy(key_col).agg(F.max(struct("score", "kind")).alias("best"))
    return materialize(best.select(key_col, "best.kind", "best.score"))


def _score_known_values(
    mentions: DataFrame, seeds: DataFrame | None, rules: BootstrapOptions
) -> DataFrame:
    """Score the pattern-value graph and return each known ``value`` with its ``score``."""
    seed_values = mentions.filter(col("kind") != DISCOVERED_KIND).select(
        "value", "kind"
    )
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(lower("value"), "kind").dropna())
    known_values = _select_best_kind(seed_values.withColumn("score", lit(1.0)), "value")
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )

    for _ in range(rules.rounds):
        votes = skew_join(edges, known_values, "value", "left").groupBy(
            "pattern", "kind"
        )
        votes = votes.agg(F.sum("score").alias("evidence"), count("*").alias("support"))
        # Each window partition has one row per kind, plus one for the unknown values.
        value_count = F.sum("support").over(Window.partitionBy("pattern"))
        scored = votes.withColumn(
            "score", col("evidence") / (value_count + rules.doubt)
        )
        is_trusted = (scored.score >= rules.min_confidence) & (
            scored.support >= rules.min_support
        )
        trusted_patterns = _select_best_kind(scored.filter(is_trusted), "pattern")
        if trusted_patterns.isEmpty():
            break
        extracted_values = skew_join(edges, trusted_patterns, "pattern").drop("pattern")
        known_values = _select_best_kind(
            known_values.unionByName(extracted_values), "value"
        )
    return known_values


def _with_spans(
    docs: DataFrame, spans_col: str, seeds: DataFrame | None, rules: BootstrapOptions
) -> DataFrame:
    mentions = _materialize_mentions(docs)
    scores = _score_known_values(mentions, seeds, rules).select("value", "score")
    kind_order = array_position(lit(list(_RULES)), col("kind"))
    sorted_spans = sort_array(
        collect_list(struct("start", kind_order, "end", "kind", "score"))
    )
    spans = transform(
        sorted_spans, lambda s: struct(s["start"], s["end"], s["kind"], s["score"])
    )
    spans_by_row = (
        skew_join(mentions, scores, "value")
        .groupBy("row")
        .agg(spans.cast(_SPANS_TYPE).alias(spans_col))
    )
    joined = join_on_row_key(docs.drop(spans_col), materialize(spans_by_row), "left")
    return joined.withColumn(
        spans_col, coalesce(spans_col, F.array().cast(_SPANS_TYPE))
    )


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end``, ``kind`` and ``confidence`` of PII found.

    Offsets are zero-based code point positions in the full text, with an exclusive end. Spans are
    sorted by start, then by kind in ``BASE_KINDS`` order. Spans of different base kinds may overlap;
    discovered spans (kind ``identifier``) never overlap another span. ``seeds`` can supply extra
    known entities, such as a few account numbers, in ``value`` and ``kind`` columns.

    Each input row is returned once regardless of its id, and empty input returns no rows. Null or
    empty texts have no spans. Duplicate rows get identical spans and add no evidence for a pattern.
    """
    return _with_spans(docs, "spans", seeds, rules)


def _mask_spans(spans: Column) -> Column:
    """Replace each span of ``text`` with its kind, merging overlapping spans into the earliest."""

    # Fixed-width UTF-32 allows constant-time indexing, whereas UTF-8 is scanned from the start.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        chunk = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
        return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

    def mask_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            is_disjoint = span["start"] >= prev_end
            return when(
                is_disjoint,
                concat(slice_text(utf32, prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(utf32, array_max(max_ends), length("text"))
        return concat_ws("", transform(spans, build_segment), suffix)

    running_max_ends = _prefix_scan(spans["end"], greatest)
    return evaluate_once(
        encode("text", "UTF-32"),
        lambda utf32: evaluate_once(running_max_ends, lambda e: mask_text(utf32, e)),
    )


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Replace the spans found by ``detect_pii`` with placeholders such as ``[EMAIL]``.

    All rows and columns are preserved. Rows without spans, including those with null text, are
    unchanged. In redacted rows, the ``n_chars`` column, if present, is set to the new text length.
    """
    spans_col = unique_column_name(docs, "spans")
    redacted = _with_spans(docs, spans_col, seeds, rules)
    for column, value in (
        ("text", _mask_spans(col(spans_col))),
        ("n_chars", length("text")),
    ):
        if column in docs.columns:
            updated = when(
                size(spans_col) > 0, value.cast(docs.schema[column].dataType)
            )
            redacted = redacted.withColumn(column, updated.otherwise(col(column)))
    return redacted.drop(spans_col)
