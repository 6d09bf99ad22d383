"""Key definitions, synonyms and column mappings for scraped wiki pages."""

# Keys used to distinguish film pages from pages about people or series.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Patterns for the IMDb ID in a link. TITLE_ID truncates to seven digits; WHOLE_TITLE_ID does not.
TITLE_ID = r"tt\d{7}"
WHOLE_TITLE_ID = r"tt\d{7,}"

# Keys that hold a film's title in another language or script.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Synonyms for each standard key, highest precedence first. Trailing spaces match the source keys.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Film table columns mapped to their standard source keys, grouped by how they are parsed.
TEXT_COLUMNS = {"url": "url", "title": "title", "imdb_link": LINK_KEY}
MONEY_COLUMNS = {"box_office": "Box office", "budget": "Budget"}
PARSED_COLUMNS = MONEY_COLUMNS | {
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_COLUMNS = {
    "country": "Country",
    "languages": "Language",
    "production_companies": "Production company(s)",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
FILM_COLUMNS = TEXT_COLUMNS | PARSED_COLUMNS | LIST_COLUMNS


def get_key_variants(key: str) -> tuple[str, ...]:
    """Return a standard key's synonyms, followed by the key itself."""
    return (*SYNONYMS.get(key, ()), key)
