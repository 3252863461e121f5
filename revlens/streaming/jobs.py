"""Streaming jobs: incremental cleaning, payload ingest and sentiment summaries.

Each ``start_*`` function starts a query with an ``availableNow`` trigger (or
another trigger the caller passes), writing below ``out_dir`` and keeping its
progress in ``checkpoint_dir``; each ``read_*`` function reads the current
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.parsing import parse_stars, utc_day
from revlens.functions.text import is_blank, text_key
from revlens.operators import metrics
from revlens.operators.cleaning import CLEAN_COLUMNS, DEFAULT_SOURCE, RAW_COLUMNS
from revlens.operators.revisions import CURRENT_COLUMNS, current_reviews
from revlens.sources.payloads import RAW_STAGE_COLUMNS, feed_rank, map_payloads, store_id
from revlens.sources.tables import SCHEMAS
from revlens.streaming.batches import BatchTable


# Files are read however old their timestamps are; the default skips those a week older than the newest.
MAX_FILE_AGE = "36500d"


def _source(spark: SparkSession, source_dir: str, schema: str, max_files: int) -> DataFrame:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return stream.option("maxFileAge", MAX_FILE_AGE).parquet(source_dir)


def _start_changes(changes: DataFrame, out: BatchTable, checkpoint_dir: str, trigger: dict | None, name: str) -> StreamingQuery:
    """Write the keys that each batch touched, as Spark's keyed state then has them; a repeated batch rewrites its files."""
    writer = changes.writeStream.outputMode("update").foreachBatch(_snapshot_handler(out, lambda df: df))
    return writer.option("checkpointLocation", checkpoint_dir).queryName(name).trigger(**(trigger or {"availableNow": True})).start()


def _first_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per key in ``order``; on a stream, of all batches so far."""
    rest = [c for c in rows.columns if c not in (*keys, *order)]
    return rows.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))


def _latest_firsts(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Each key's first row, as the latest batch that touched the key left it."""
    changes = BatchTable(spark, root).read()
    return changes.groupBy(*keys).agg(F.max_by("_first", "batch").alias("_first")).select(*keys, "_first.*")


# -- cleaning ---------------------------------------------------------------

def start_clean_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean raw reviews as they land, in any order, with the results of one full cleaning run.

    Spark's keyed state holds the first row of each store id among those with a valid
    rating, so a batch costs its own rows, however many came before. Copies of a text
    under several ids are settled by :func:`read_clean`.
    """
    raw = _source(spark, source_dir, SCHEMAS["raw_reviews"], max_files_per_trigger).select(*RAW_COLUMNS)
    rated = raw.filter(~is_blank("review") & F.col("rating").isNotNull()).withColumn("rating", parse_stars("rating"))
    own_id = F.coalesce(F.concat(F.lit("="), "review_id"), F.col("ingest_seq").cast("string"))
    firsts = _first_rows(rated.filter(F.col("rating").isNotNull()).withColumn("_key", own_id), ["_key"], ["ingest_seq"])
    return _start_changes(firsts, BatchTable(spark, f"{out_dir}/reviews"), checkpoint_dir, trigger, "clean_reviews_stream")


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean stage of all rows that have landed.

    Per text and bank the first row stays; it counts even if its own date is bad.
    """
    rows = _latest_firsts(spark, f"{out_dir}/reviews", ["_key"]).drop("_key").withColumn("_text_key", text_key("review"))
    kept = _first_rows(rows, ["_text_key", "bank"], ["ingest_seq"]).select("bank", "_first.*")
    dated = kept.withColumn("date", utc_day("date")).filter(F.col("date").isNotNull())
    return dated.withColumn("source", F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE))).select(*CLEAN_COLUMNS)


# -- store payloads ---------------------------------------------------------

def start_payload_stream(
    spark: SparkSession,
    source_dir: str,
    apps: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one raw row per app and store id for landed payloads, in any order.

    That is the earliest entry by ``(fetched_at, feed, position)``; entries without an
    id are kept once per ``(app, feed, position)``. Rows are never dropped for
    lateness. Spark's keyed state holds the kept entries, so a batch costs its own
    rows, however many came before.
    """
    entries = _source(spark, source_dir, SCHEMAS["store_payloads"], max_files_per_trigger).withColumn("_feed_rank", feed_rank())
    own_id = F.coalesce(F.concat(F.lit("="), store_id()), F.concat_ws(":", "feed", "position"))
    firsts = _first_rows(entries.withColumn("_key", own_id), ["package_id", "_key"], ["fetched_at", "_feed_rank", "position"])
    rows = map_payloads(firsts.select("package_id", "_key", "_first.*"), apps, carry=("_key",))
    rows = rows.select("package_id", "_key", F.struct("feed", "position", *RAW_STAGE_COLUMNS).alias("_first"))
    return _start_changes(rows, BatchTable(spark, f"{out_dir}/raw"), checkpoint_dir, trigger, "payload_ingest_stream")


def read_payload_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw rows of all payloads that have landed."""
    return _latest_firsts(spark, f"{out_dir}/raw", ["package_id", "_key"]).select("package_id", "feed", "position", *RAW_STAGE_COLUMNS)


# -- current reviews ----------------------------------------------------------

def start_current_reviews_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the current version of every store review as payloads land, in any order.

    Spark's keyed state holds each review's versions, so a batch costs its own
    rows. Every batch writes the reviews that it touched; a repeated batch
    rewrites the same files.
    """
    changes = current_reviews(_source(spark, source_dir, SCHEMAS["store_payload_history"], max_files_per_trigger))
    return _start_changes(changes, BatchTable(spark, f"{out_dir}/reviews"), checkpoint_dir, trigger, "current_reviews_stream")


def read_current_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each review as the latest batch that touched it left it."""
    changes = BatchTable(spark, f"{out_dir}/reviews").read()
    keys = CURRENT_COLUMNS[:2]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*CURRENT_COLUMNS[2:]), "batch").alias("_review"))
    return latest.select(*keys, "_review.*")


# -- sentiment summaries ----------------------------------------------------

def _snapshot_handler(out: BatchTable, finish):
    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(finish(batch), batch_id)

    return handle


def _latest(spark: SparkSession, root: str) -> DataFrame:
    table = BatchTable(spark, root).read()
    last = table.agg(F.max("batch").alias("batch"))
    return table.join(last, "batch").drop("batch")


def start_monthly_sentiment_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep review counts per (bank, month, lower-cased label) current.

    A stateful streaming aggregate without a watermark: rows dated long before
    others still update their own month. After every batch the complete
    (small) result is written as that batch's snapshot.
    """
    stream = _source(spark, source_dir, SCHEMAS["scored_reviews"], max_files_per_trigger)
    counts = (
        stream.filter(F.col("date").isNotNull())
        .groupBy("bank", F.trunc("date", "month").alias("month"), F.lower("sentiment_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = BatchTable(spark, f"{out_dir}/monthly")
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_handler(out, lambda df: df))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("monthly_sentiment_stream")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_monthly_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/monthly").select("bank", "month", "label", "n")


def start_sentiment_by_bank_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the per-bank sentiment summary current as analysed reviews arrive.

    The state holds additive sums per bank; every batch writes the finished
    summary as its snapshot.
    """
    stream = _source(spark, source_dir, SCHEMAS["scored_reviews"], max_files_per_trigger)
    parts = metrics.sentiment_summary_parts(stream)
    out = BatchTable(spark, f"{out_dir}/by_bank")
    writer = (
        parts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_handler(out, metrics.sentiment_summary_from_parts))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("sentiment_by_bank_stream")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_sentiment_by_bank(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/by_bank")
