"""Generate a small dataset that covers the edge cases of each input format.

All data is synthetic, including the deliberately malformed files and values. Keys are skewed: one
title ID, one film ID and one user each account for about a third of their table.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from reelmill.plans import wiki_rules
from reelmill.sources.metadata_csv import METADATA_COLUMNS, NULL_MARKERS
from reelmill.sources.ratings_csv import HEADER

MONEY_PIECES = (
    ["$", "$", "US$", "$ ", "$\u00a0", "£"],
    [
        "5",
        "12.5",
        "0",
        "7.",
        "1,234",
        "1,234,567",
        "1.234",
        "1.234.567",
        "1,2345",
        "٣",
        "20[1]",
    ],
    ["", "", "", "–20", "-$30", " — 2.5", "–"],
    [" million", "\u2009billion", " MILLION", "millon", "  million", "", ""],
    [
        "",
        "",
        "[3] ",
        " (1990–91)",
        " (re-release)",
        "\n(1990-91)",
        "\r-9",
        " $2,000",
        "[[1]2]",
    ],
)
DATE_PIECES = (
    [
        "",
        "",
        "11 ",
        "July ",
        "May\u00a0",
        "February ",
        "july ",
        "March 4, ",
        "February 30, ",
    ],
    ["", "", "", "15, ", "29,\u00a0"],
    ["1990", "2000", "1996", "1960", "2013", "0000", "0001", "199"],
    [
        "",
        "",
        "-07-11",
        "/02/30",
        "-07-04",
        "–12–31",
        "\n07-11",
        "\r07\r11",
        "🎬01🎬15",
        "101115",
    ],
)
DURATION_PIECES = (
    ["", "", "about ", "95–", "1."],
    ["1", "2", "102", "0", "", "٩"],
    ["", " ", "\u00a0"],
    [
        "minutes",
        "min",
        "Minutes",
        "h",
        "hours",
        "hr 42 m",
        "h42",
        "hour, 30 minutes",
        "minutes\n",
    ],
)
NAMES = [
    "Ana Ek",
    " Ana Ek ",
    "ana ek",
    "Bo Li",
    "Émile Ö",
    "",
    " ",
    "李",
    '["Bo Li"]',
    "null",
    "7",
]
TITLES = [
    "Heat",
    "heat (film)",
    "Heats",
    " Hëat ",
    "Up",
    "It",
    "(film)",
    "",
    " ",
    "🎬 Night",
    None,
]
EDGE_CASE_KEYS = ["Title", "title ", "seq", "Seq", "a.b", "a`b", ""]
EDGE_CASE_KEYS += ["imdb_id", "alt_titles", "Box Office", "directed by", "名", "'\""]

INTEGERS = ["0", "0", " 12 ", "+5", "-3", "25000000"]
INTEGERS += ["1,500", "12.5", "", "٣", "7\n", "9" * 19, None]
DECIMALS = ["0", "0.0", "-0", " 1.5", "2e3", ".5", "95."]
DECIMALS += ["1e999", "NaN", "inf", "1d", "", "8e8", None]
DAYS = ["1960-05-05", "1964-12-31", " 2000-02-29 "]
DAYS += ["2001-02-29", "2000-1-1", "0000-01-01", "", None]
TEXTS = ["plain", "a, b", 'say "hi"', '"', "two\nlines", "\n"]
TEXTS += ["back\\", " pad ", "a\rb", "#1", "🎬", None]


def _join_random_pieces(rng, pieces):
    return "".join(map(rng.choice, pieces))


def _random_cell(rng, make_text):
    """Return a string, a list or null."""
    return rng.choice(
        [
            make_text(),
            make_text(),
            make_text(),
            [make_text() for _ in range(rng.randrange(4))],
            None,
        ]
    )


def _random_title_id(rng):
    return f"tt{rng.choice([1, rng.randrange(150), rng.randrange(150)]):07d}"


def _random_page(rng):
    link = f"https://titles.example/{_random_title_id(rng)}{rng.choice(['/', '9/'])}"
    page = {
        "url": rng.choice(
            [f"https://pages.example/{rng.randrange(900)}"] * 5 + ["", None]
        ),
        "title": rng.choice(TITLES),
        "year": rng.choice([1999, 2000, 2001, 2002, 1960, None]),
        "imdb_link": rng.choice([link] * 9 + ["tt123456", "TT0000001", None]),
        "Directed by": _random_cell(rng, lambda: rng.choice(NAMES)),
    }
    page = {key: value for key, value in page.items() if rng.random() < 0.9}
    pieces = {"Box office": MONEY_PIECES, "Budget": MONEY_PIECES}
    pieces |= {"Release date": DATE_PIECES, "Running time": DURATION_PIECES}
    for canonical_key in (wiki_rules.PARSED_COLUMNS | wiki_rules.LIST_COLUMNS).values():
        keys, parts = wiki_rules.get_key_variants(canonical_key), pieces.get(
            canonical_key, [NAMES]
        )
        for key in keys:
            if rng.random() < 0.9 / len(keys):
                page[key] = _random_cell(
                    rng, lambda parts=parts: _join_random_pieces(rng, parts)
                )
    rare_keys = [
        *wiki_rules.ALT_TITLE_KEYS,
        *EDGE_CASE_KEYS,
        "No. of episodes",
        *["Narrated by"] * 8,
    ]
    for key in rng.sample(rare_keys, rng.randrange(4)):
        page[key] = _random_cell(rng, lambda: rng.choice(NAMES))
    return page if rng.random() < 0.98 else {}


def _random_export_row(rng):
    film_id = str(rng.choice([1, rng.randrange(90), rng.randrange(90)]))
    genres = (
        "[{'id': 1, 'name': 'Drama'}, {'name': 'War'}, {'name': 'Drama'}, {'name': ''}]"
    )
    row = {
        name: rng.choice(TEXTS + list(NULL_MARKERS[:3])) for name in METADATA_COLUMNS
    }
    row |= {name: rng.choice(INTEGERS) for name in ("budget", "vote_count")}
    row |= {
        n: rng.choice(DECIMALS)
        for n in ("popularity", "revenue", "runtime", "vote_average")
    }
    return row | {
        "adult": rng.choice(["False"] * 15 + ["True", "false", " False", "", None]),
        "video": rng.choice(["False", "True", "true", "é", "🎬", "￮", None]),
        "id": rng.choice([film_id] * 9 + [f" +0{film_id} ", f"{film_id}a", None]),
        "imdb_id": rng.choice(
            [_random_title_id(rng)] * 12 + [" tt0000001", "tt0000001\n", "", None]
        ),
        "title": rng.choice(TITLES),
        "release_date": rng.choice(
            DAYS + ["2000-07-11", "2001-01-01", "1990-01-01"] * 2
        ),
        "genres": rng.choice([genres, genres, "[]", None]),
        "spoken_languages": "[]",
        "production_countries": None,
    }


def _random_rating(rng, epochs):
    user_id, film_id = (
        rng.choice([1, rng.randrange(size), rng.randrange(size)]) for size in (60, 100)
    )
    rating = rng.choice(
        [step / 2 for step in range(1, 11)] * 3 + [0.0, 3.75, 5.5, -1.0]
    )
    row = [user_id, film_id, rating, rng.choice(epochs)]
    return tuple(None if rng.random() < 0.03 else field for field in row)


def _random_rating_batches(rng):
    rows = []
    for day in range(12):
        midnight = 1_577_836_800 + day * 86_400
        offsets = [0, 86_399, 86_400, -7 * 86_400, -7 * 86_400 - 1, -3 * 86_400, 10**12]
        new_rows = [
            _random_rating(rng, [midnight + offset for offset in offsets])
            for _ in range(40)
        ]
        duplicates = [
            row[1:] for row in rng.sample(rows, min(len(rows), 15))
        ] + new_rows[:5]
        rows += [
            (date(2020, 1, 1) + timedelta(day), *row) for row in new_rows + duplicates
        ]
    return rows


def _random_wiki_files(rng):
    def make_json_array(size):
        pages = [_random_page(rng) for _ in range(size)]
        return json.dumps(
            pages, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    malformed = [
        make_json_array(3)[:-9],
        make_json_array(2) + " x",
        make_json_array(1) * 2,
        '[{"a": "b"}, 3]',
        "[null]",
        "{}",
        "",
    ]
    texts = [
        make_json_array(40),
        make_json_array(25),
        "[]",
        make_json_array(30),
        *malformed,
    ]
    ids = [10, -3, 2, 9, *range(100, 100 + len(malformed))]
    names = [
        "pages 1.json",
        "päges.json",
        "",
        "a/b=c.json",
        *(f"cut-{n}.json" for n in ids[4:]),
    ]
    return list(zip(ids, names, texts))


def _random_metadata_files(rng):
    def make_csv(num_rows):
        out = io.StringIO()
        out.write(",".join(METADATA_COLUMNS) + "\n")
        for _ in range(num_rows):
            fields = [*_random_export_row(rng).values(), "extra"]
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            num_fields = rng.choice([21] * 8 + [1, 9, 22])
            csv.writer(out, lineterminator="\n", quoting=quoting).writerow(
                fields[:num_fields]
            )
            out.write(rng.choice([""] * 12 + ["\n", "  \n", ",\n", "#N/A,null,<NA>\n"]))
        return out.getvalue()

    texts = [
        make_csv(60),
        make_csv(0),
        make_csv(50).rstrip("\n"),
        make_csv(5) + make_csv(5),
    ]
    return [
        (file_id, "export.csv", text) for file_id, text in enumerate(texts, start=-1)
    ]


def _random_rating_lines(rng):
    edge_cases = [
        "",
        " ",
        HEADER,
        f" {HEADER}",
        ",,,",
        " 1 , 2 ,3.5 , ",
        "1,2,3",
        "1,2,3,4,5",
        "1,2,3.,4",
    ]
    edge_cases += ["+1,2,3,4", "1,2.0,3,4", "1,2,NaN,4", "1,2,1e0,4"]
    edge_cases += ['"1",2,3,4', "1,2,3,4\r", "1\t,2,3,4"]
    edge_cases += [
        f"{2**63},2,3,4",
        f"{-(2**63)},{2**63 - 1},-0.5,{'0' * 25}7",
        "1 1,2,3,4",
        "٣,2,3,4",
    ]
    rows = (_random_rating(rng, [0, 5]) for _ in range(300))
    lines = edge_cases * 2 + [
        ",".join("" if v is None else str(v) for v in row) for row in rows
    ]
    rng.shuffle(lines)
    files = ["a.csv", "a.csv", "A.csv", "", "c.csv"]
    return [
        (3 * index - 50, rng.choice(files), line) for index, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed=7):
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)

    def random_sort_keys(size):
        return rng.sample(range(-20, 3 * size), size)

    boundary_epochs = [
        0,
        -1,
        -62_135_596_800,
        -62_135_596_801,
        253_402_300_799,
        253_402_300_800,
        2**63 - 1,
    ]
    epochs = boundary_epochs + [
        946_684_799,
        946_684_800,
        *range(10**9, 10**9 + 10**8, 10**7),
    ]
    return {
        "wiki_records": [
            (seq, json.dumps(_random_page(rng), ensure_ascii=seq % 2 == 0))
            for seq in random_sort_keys(600)
        ],
        "movie_metadata": [
            {"row_no": row_no, **_random_export_row(rng)}
            for row_no in random_sort_keys(400)
        ],
        "metadata_updates": [
            {"row_no": row_no, **_random_export_row(rng)}
            for row_no in random_sort_keys(80)
        ],
        "ratings": [_random_rating(rng, epochs) for _ in range(4_000)],
        "rating_batches": _random_rating_batches(rng),
        "wiki_files": _random_wiki_files(rng),
        "metadata_files": _random_metadata_files(rng),
        "rating_lines": _random_rating_lines(rng),
    }
