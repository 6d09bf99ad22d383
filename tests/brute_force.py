"""Brute-force Python reference implementations of computations that SQL cannot express."""

import csv
import io
import json
import re
from collections import defaultdict
from itertools import permutations

from reelmill.sources.metadata_csv import METADATA_COLUMNS, NULL_MARKERS


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def nearest_by_overlap(memberships, top_k, min_overlap):
    members_by_item = defaultdict(set)
    for item, member in memberships:
        if item is not None and member is not None:
            members_by_item[item].add(member)
    neighbors = defaultdict(list)
    for item, other in permutations(members_by_item, 2):
        overlap = len(members_by_item[item] & members_by_item[other])
        if overlap >= min_overlap:
            jaccard = overlap / len(members_by_item[item] | members_by_item[other])
            neighbors[item].append((-jaccard, other, overlap))
    return [
        (item, rank, other, overlap, -neg_jaccard)
        for item, candidates in neighbors.items()
        for rank, (neg_jaccard, other, overlap) in enumerate(
            sorted(candidates)[:top_k], start=1
        )
    ]


def connected_components(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def bias_scores(ratings, num_iterations, damping):
    mean = sum(rating for _, _, rating in ratings) / max(len(ratings), 1)
    by_film = defaultdict(list)
    by_user = defaultdict(list)
    for user, film, rating in ratings:
        by_film[film].append((user, rating))
        by_user[user].append((film, rating))

    def compute_biases(groups, other_biases):
        return {
            key: sum(value - mean - other_biases[other] for other, value in rows)
            / (len(rows) + damping)
            for key, rows in groups.items()
        }

    user_biases = dict.fromkeys(by_user, 0.0)
    for _ in range(num_iterations):
        film_biases = compute_biases(by_film, user_biases)
        user_biases = compute_biases(by_user, film_biases)
    return [
        (
            film,
            len(rows),
            sum(rating for _, rating in rows) / len(rows),
            mean + film_biases[film],
        )
        for film, rows in by_film.items()
    ]


def parse_csv_records(text):
    """Parse one metadata file into rows of 21 nullable string fields."""
    num_columns = len(METADATA_COLUMNS)
    rows = list(csv.reader(io.StringIO(text, newline="\n")))[1:]
    padded_rows = ((row + [""] * num_columns)[:num_columns] for row in rows if row)
    return [
        [None if field in NULL_MARKERS else field for field in row]
        for row in padded_rows
    ]


def parse_json_records(text):
    """Parse one wiki file, returning None unless it is a JSON array of objects."""
    try:
        parsed = json.loads(text)
    except json.JSONDecodeError:
        return None
    is_valid = isinstance(parsed, list) and all(
        isinstance(record, dict) for record in parsed
    )
    return parsed if is_valid else None


def normalize_title(title):
    return re.sub(r" *\([^()]*\)\Z", "", (title or "").strip(" ")).lower()
