"""Named queries that run each corpus operator on a full table in a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reelmill.llm import (
    bpe,
    decontamination,
    html,
    jaccard,
    neighbours,
    pii,
    quality,
    sharding,
    token_files,
    toxicity,
)
from reelmill.llm.chunks import resolve_tokenizer_path
from reelmill.workspace import scratch_path

NUM_SHARDS = 64
END_OF_DOCUMENT = 2
QUERY_STRIDE = 50
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE ranks."""
    return bpe.Vocabulary.load(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def _in_fold(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(folds=4, fold=2)


def _is_toxicity_holdout() -> Column:
    return _in_fold(folds=5, fold=0)


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir``, excluding the 20% holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its lookup table slot and shard."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out 25% from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _is_quality_holdout()
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(
        quality.score_quality(docs, model), is_holdout, QUALITY_THRESHOLD
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html.extract_main_text(pages, html.fit_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and return each document's position and checksum."""
    target = target or scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(docs, target, tokenizer_path, END_OF_DOCUMENT)
    tokens = token_files.read_tokens(spark, target)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_multilingual_vocabulary(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with every benchmark item that is at least half contained in it."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, holding out 20% from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return _select_predictions(scored, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind, and a digest of the base-kind spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(pii.DISCOVERED_KIND)).cast("bigint").alias("n_discovered"),
    )
