"""Clean and tokenize raw documents for language model training.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns.

All stages treat null text as empty, accept null or duplicate ids, pass through extra columns
regardless of name, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reelmill.llm import bpe, decontamination, jaccard, pii, toxicity
from reelmill.llm.queries import (
    TOXICITY_THRESHOLD,
    load_multilingual_vocabulary,
    read_table,
    toxicity_model,
)
from reelmill.llm.rows import unique_column_name
from reelmill.session import build_session
from reelmill.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled texts in ``sf_dir``."""
    score_col = unique_column_name(docs, "score")
    scored_df = toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir), score_col)
    # A model trained without labels scores exactly at the threshold and should not drop any rows.
    return scored_df.filter(col(score_col) <= TOXICITY_THRESHOLD).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified texts."""
    return pii.redact_pii(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed ``ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text)."""
    decoded_col = unique_column_name(docs, "decoded")
    encoded_df = bpe.round_trip(docs, load_multilingual_vocabulary(), decoded_col)
    is_lossless = col(decoded_col) == coalesce("text", lit("")).cast("binary")
    return encoded_df.withColumn("round_trips", is_lossless).drop(decoded_col)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
