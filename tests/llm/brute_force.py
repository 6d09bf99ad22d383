"""Brute-force Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import regex


def _shingles(words, width):
    starts = range(max(len(words) - width, 0) + 1)
    return frozenset(tuple(words[i : i + width]) for i in starts if words)


def shingle_set(text, width=5):
    return _shingles((text or "").encode().lower().split(), width)


def similar_pairs(sets, threshold):
    """Yield both indices and the intersection size of each pair meeting the Jaccard threshold."""
    postings = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            postings[shingle].append(i)
    overlaps = Counter(
        pair for indices in postings.values() for pair in combinations(indices, 2)
    )
    for (a, b), overlap in overlaps.items():
        if overlap >= Fraction(str(threshold)) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            yield a, b, overlap


def near_duplicate_classes(rows, threshold=0.75, width=5):
    sets = [shingle_set(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b, _ in similar_pairs(sets, threshold):
        if clusters[a] is not clusters[b]:
            for i in (merged := clusters[a] | clusters[b]):
                clusters[i] = merged
    doc_ids = ({rows[i][0] for i in cluster} - {None} for cluster in clusters)
    return [
        (row[0], len(s), min(ids, default=None))
        for row, s, ids in zip(rows, sets, doc_ids)
    ]


def contamination(rows, items, threshold=0.5, width=5):
    def extract_shingles(text):
        return _shingles(regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()), width)

    item_shingles = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    for doc_id, text in set(rows):
        doc_shingles = extract_shingles(text)
        for item_id, item in item_shingles:
            if item and (overlap := len(doc_shingles & item)) >= Fraction(
                str(threshold)
            ) * len(item):
                yield doc_id, item_id, overlap, len(item), overlap / len(item)


def _digits(text):
    return [int(character) for character in text if character.isdigit()]


def _is_card(text):
    digits = _digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_ip(text):
    return all(float(octet) <= 255 for octet in text.split("."))


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(_digits(text)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def nearest_neighbours(vectors, query_ids, top_k=5):
    """Yield (query ID, rank, neighbour ID, cosine similarity) from an ID-to-vector mapping."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        query = np.array(vectors[query_id], np.float64)
        norms = np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
        cosines = (matrix * query).sum(axis=1) / norms
        nearest = [
            i for i in np.lexsort((ids, -cosines))[: top_k + 1] if ids[i] != query_id
        ]
        for rank, i in enumerate(nearest[:top_k], 1):
            yield query_id, rank, int(ids[i]), float(cosines[i])
