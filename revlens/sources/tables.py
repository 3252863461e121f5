"""Typed access to the project's Parquet tables.

Each table lives at ``<base>/<name>.parquet``. Readers select columns by name
so that Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import fresh_dir

STORE_PAYLOADS = "store_payloads"
STORE_PAYLOAD_HISTORY = "store_payload_history"
RAW_REVIEWS = "raw_reviews"
SCORED_REVIEWS = "scored_reviews"
CLASSIFIER_SCORES = "classifier_scores"
REVIEW_FACTS = "review_facts"
BANK_APPS = "bank_apps"
BANK_DIM = "bank_dim"
SENTIMENT_LEXICON = "sentiment_lexicon"
THEME_KEYWORDS = "theme_keywords"
STOP_WORDS = "stop_words"

PAYLOAD_SCHEMA = (
    "package_id string, feed string, page int, position bigint, reviewId string, review_id string, "
    "content string, score int, at string, thumbs_up int, app_version string, fetched_at timestamp"
)
SCHEMAS = {
    STORE_PAYLOADS: PAYLOAD_SCHEMA,
    STORE_PAYLOAD_HISTORY: PAYLOAD_SCHEMA,
    RAW_REVIEWS: (
        "ingest_seq bigint, review string, rating string, date string, bank string, app_name string, "
        "source string, review_id string"
    ),
    SCORED_REVIEWS: (
        "review_id bigint, review_text string, sentiment_label string, sentiment_score double, "
        "identified_theme string, bank string, rating int, date date, vader_compound double"
    ),
    CLASSIFIER_SCORES: "review_id bigint, label string, score double, model_version string",
    REVIEW_FACTS: (
        "review_id bigint, bank_id int, review_text string, rating smallint, review_date date, "
        "sentiment_label string, sentiment_score double, identified_theme string, source string"
    ),
    BANK_APPS: (
        "bank_key string, package_id string, app_name string, bank_label string, full_name string, "
        "registry_order int"
    ),
    BANK_DIM: "bank_id int, bank_name string, app_name string",
    SENTIMENT_LEXICON: "token string, valence double, kind string",
    THEME_KEYWORDS: "theme string, priority int, keyword string",
    STOP_WORDS: "word string",
}


# Tables whose rows grow with the data; the others are small fixed dimensions.
GROWING = {STORE_PAYLOADS, STORE_PAYLOAD_HISTORY, RAW_REVIEWS, SCORED_REVIEWS, CLASSIFIER_SCORES, REVIEW_FACTS}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, parallelism: int) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than ``parallelism``.

    Large inputs already split into many scan tasks and are returned as they
    are; a small input stored as a single row group would otherwise run all of
    its per-row text work in one task. Filters and column pruning still reach
    the scan below the repartition.
    """
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one project table with its declared schema (growing tables spread over the cluster)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    if name in GROWING:
        try:
            parallelism = spark.sparkContext.defaultParallelism
        except Exception:
            return df
        return spread(df, parallelism)
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """Write intermediate rows below the session's shared folder and read them back.

    What follows starts from files that outlive any executor, and rows that are read
    several times are computed once.
    """
    path = fresh_dir(df.sparkSession, "work", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Lazy accessors for every project table below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
