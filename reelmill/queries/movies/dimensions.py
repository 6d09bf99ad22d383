"""Dimension and bridge tables for people, genres, companies, countries, languages and collections."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmill import operators as ops
from reelmill import sinks
from reelmill.plans import dimensions, wiki
from reelmill.queries import inputs
from reelmill.queries.outputs import Store, resolve_store, write_and_read_back
from reelmill.session import run_concurrently
from reelmill.workspace import materialize


def build_credits(
    spark: SparkSession, data_dir: str, target: Store = None
) -> DataFrame:
    """Write the movies' credit lists to ``people`` and ``credits`` tables and return their join."""
    store = resolve_store(spark, target, "credits")
    films = wiki.clean_wiki(
        inputs.wiki_records(spark, data_dir), columns=dimensions.CREDIT_ROLES
    )
    metadata_ids = (
        inputs.read_typed_metadata(spark, data_dir).select("imdb_id").distinct()
    )
    credits_with_names = materialize(
        dimensions.extract_credits(films.join(metadata_ids, "imdb_id", "left_semi"))
    )

    people = write_and_read_back(
        dimensions.build_people_dimension(credits_with_names),
        store.table("people"),
        "people",
    )
    credits_with_ids = ops.skew_join(
        credits_with_names, people.drop("film_count"), "name"
    ).drop("name")
    credits = write_and_read_back(credits_with_ids, store.table("credits"), "credits")
    joined_df = ops.skew_join(credits, people, "person_id")
    return joined_df.select(
        "imdb_id", "role", "name", "billing", "person_id", "film_count"
    )


def unnest_metadata_lists(
    spark: SparkSession, data_dir: str, target: Store = None
) -> DataFrame:
    """Write a dimension and a bridge table for each nested metadata field and return them joined.

    The tables are named ``<field>`` and ``film_<field>`` respectively. Cells that cannot be parsed
    are quarantined in ``unreadable_cells``.
    """
    store = resolve_store(spark, target, "dimensions")
    catalogue = inputs.read_catalogue(spark, data_dir, *dimensions.NESTED_FIELDS)
    cells = materialize(dimensions.parse_nested_cells(catalogue))
    malformed_cells = ops.filter_missing(cells, "dictionaries").drop("dictionaries")
    sinks.set_aside(malformed_cells, store.table("unreadable_cells"))

    entries = materialize(dimensions.explode_nested_entries(cells))
    natural_key = ["field", "code", "name"]
    numbered_df = ops.with_places(
        entries.select(natural_key).distinct(), ["code", "name"], by=["field"]
    )
    dimension_df = materialize(
        numbered_df.withColumnRenamed("place", "pair_id"), by="field"
    )
    bridge_df = ops.skew_join(entries, dimension_df, natural_key, null_safe=True).drop(
        "code", "name"
    )
    bridge_df = materialize(bridge_df, by="field")

    def write_field_tables(field: str) -> DataFrame:
        stored_dimension, stored_bridge = (
            write_and_read_back(
                ops.filter_equals(df, "field", field).drop("field"),
                store.table(name),
                name,
            )
            for df, name in ((dimension_df, field), (bridge_df, f"film_{field}"))
        )
        joined_df = ops.skew_join(stored_bridge, stored_dimension, "pair_id")
        return joined_df.select(
            "kaggle_id", lit(field).alias("field"), "position", "code", "name"
        )

    field_dfs = run_concurrently(
        spark,
        *(partial(write_field_tables, field) for field in dimensions.NESTED_FIELDS),
    )
    return reduce(DataFrame.union, field_dfs)
