"""Normalise the film tables' nested columns into dimension and bridge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, posexplode, transform, trim

from reelmill import operators as ops
from reelmill.functions import python_literals
from reelmill.functions.reuse import evaluate_once, with_computed_column

CREDIT_ROLES = (
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
)
LIST_FIELDS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
NESTED_FIELDS = (*LIST_FIELDS, "belongs_to_collection")
CODE_KEYS = ("id", "iso_3166_1", "iso_639_1")


def extract_credits(films: DataFrame) -> DataFrame:
    """Return one row per film, ``role`` and distinct name, with its 1-based ``billing`` order."""
    unpivoted = films.unpivot("imdb_id", list(CREDIT_ROLES), "role", "names")
    trimmed = transform("names", lambda name: trim(name))
    names = array_distinct(F.filter(trimmed, lambda name: name != ""))
    credits = unpivoted.select(
        "imdb_id", "role", posexplode(names).alias("billing", "name")
    )
    return credits.withColumn("billing", col("billing") + 1)


def build_people_dimension(credits: DataFrame) -> DataFrame:
    """Assign each credited name a ``person_id`` in name order, and count its distinct films."""
    counts = ops.frequencies(
        credits.select("name", "imdb_id").distinct(), "name", "film_count"
    )
    numbered = ops.with_places(counts, ["name"])
    return numbered.select(col("place").alias("person_id"), "name", "film_count")


def parse_nested_cells(catalogue: DataFrame) -> DataFrame:
    """Unpivot nested columns to ``field`` and ``text``, parsing valid text as ``dictionaries``."""
    cells = catalogue.unpivot("kaggle_id", list(NESTED_FIELDS), "field", "text")
    parsed = python_literals.extract_dict_literals(
        col("text"), col("field").isin(*LIST_FIELDS)
    )
    return ops.filter_present(cells, "text").withColumn("dictionaries", parsed)


def explode_nested_entries(cells: DataFrame) -> DataFrame:
    """Explode ``parse_nested_cells`` output into rows with ``position``, ``code`` and ``name``."""
    rows = cells.select(
        "kaggle_id", "field", posexplode("dictionaries").alias("position", "one")
    )
    with_entries = with_computed_column(
        rows, "one", python_literals.entries(col("one"))
    )
    extracted_columns = {
        column: evaluate_once(
            python_literals.get_dict_value(col("one"), *keys), python_literals.as_text
        )
        for column, keys in (("code", CODE_KEYS), ("name", ["name"]))
    }
    return with_entries.withColumns(extracted_columns).drop("one")
