"""Landed store payloads to the raw review stage.

A payload row is one review in one feed page. Rows equal in
``(package_id, feed, position)`` are re-landed copies of one *entry*. The
store id is ``reviewId`` when non-empty, else the legacy ``review_id`` when
non-empty, else NULL.

A fetch walks each app's entries feed by feed (``newest`` before
``most_relevant``) in position order, skips ids it already took for that app,
always takes id-less entries and stops at a target count. That walk equals:
first entry per (app, id) in walk order, plus every id-less entry, ranked in
walk order and cut at the target. Both steps are aggregates or per-app ranks
whose limit Spark applies before the shuffle, so a hot app is never gathered
whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import sql_strip, strip_ws
from revlens.operators.ordering import dense_sequence

NEWEST = "newest"
MOST_RELEVANT = "most_relevant"
SOURCE_LABEL = "Google Play"
QUOTA_TARGET = 400
INGEST_TARGET = 550

RAW_STAGE_COLUMNS = ["review", "rating", "date", "bank", "app_name", "source", "review_id"]


def store_id() -> Column:
    """The entry's store id: first non-empty of ``reviewId`` and ``review_id``."""
    return F.coalesce(F.nullif(F.col("reviewId"), F.lit("")), F.nullif(F.col("review_id"), F.lit("")))


def feed_rank() -> Column:
    """Walk order of feeds: newest first."""
    return F.when(F.col("feed") == NEWEST, F.lit(0)).when(F.col("feed") == MOST_RELEVANT, F.lit(1)).otherwise(F.lit(2))


def map_payloads(payloads: DataFrame, apps: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One raw-stage row per payload row (copies included), keeping package, feed and position.

    The registry is a small dimension; Spark broadcasts it when its size
    estimate allows and falls back to a shuffle join otherwise.
    """
    registry = apps.select("package_id", F.col("bank_label").alias("bank"), F.col("app_name"), "registry_order")
    mapped = payloads.select(
        "package_id",
        "feed",
        "position",
        "fetched_at",
        F.coalesce(strip_ws("content"), F.lit("")).alias("review"),
        F.col("score").alias("rating"),
        F.when(F.col("at").isNull() | (F.col("at") == ""), F.lit(None).cast("string"))
        .otherwise(F.substring("at", 1, 10))
        .alias("date"),
        F.lit(SOURCE_LABEL).alias("source"),
        store_id().alias("review_id"),
        *carry,
    )
    return mapped.join(registry, "package_id", "left")


def ingest_payloads(payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """Every payload row as a raw row, with ``package_id``, ``feed`` and ``position``."""
    return map_payloads(payloads, apps).select("package_id", "feed", "position", *RAW_STAGE_COLUMNS)


def distinct_entries(payloads: DataFrame) -> DataFrame:
    """One row per entry ``(package_id, feed, position)`` with its store id ``_id``.

    Re-landed copies of an entry are identical rows, so keeping any one of
    them is exact; ``dropDuplicates`` runs as a partial-then-final aggregate.
    """
    return payloads.dropDuplicates(["package_id", "feed", "position"]).withColumn("_id", store_id())


def first_entries(payloads: DataFrame) -> DataFrame:
    """One entry per package and store id, the newest feed's first, and every entry without an id.

    Entries without an id are grouped by their place instead. Copies of an entry always
    fall into its group, so one aggregate and one shuffle do it all.
    """
    entries = payloads.withColumns({"_id": store_id(), "_feed_rank": feed_rank()})
    rest = [c for c in entries.columns if c not in ("package_id", "_id", "_feed_rank", "position")]
    no_id = F.col("_id").isNull()
    place = [F.when(no_id, F.col(c)).alias(f"_own_{c}") for c in ("feed", "position")]
    firsts = entries.groupBy("package_id", "_id", *place).agg(F.min(F.struct("_feed_rank", "position", *rest)).alias("_w"))
    return firsts.select("package_id", "_id", "_w.*")


def walk_feeds(payloads: DataFrame, target: int) -> DataFrame:
    """Entries a fetch bounded by ``target`` takes per package, with ``rank`` (1-based take order)."""
    taken = first_entries(payloads)
    order = Window.partitionBy("package_id").orderBy("_feed_rank", "position")
    return taken.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= target)


def ingest_quota(payloads: DataFrame, target: int = QUOTA_TARGET) -> DataFrame:
    """Per package, the entries a fetch bounded by ``target`` keeps, in take order."""
    keys = payloads.select("package_id", "feed", "position", "reviewId", "review_id")
    return walk_feeds(keys, target).select(
        "package_id", F.col("rank").cast("int"), "feed", "position", F.col("_id").alias("review_id")
    )


def ingest_store_feeds(payloads: DataFrame, apps: DataFrame, target: int | None = INGEST_TARGET) -> DataFrame:
    """The raw review stage from landed payloads: per app up to ``target`` walked entries (``None``: all).

    Apps follow registry order; ``ingest_seq`` numbers the concatenation from 1.
    """
    if target is None:
        every = first_entries(payloads).select(*payloads.columns)
        mapped = map_payloads(every, apps).filter(F.col("registry_order").isNotNull()).withColumn("_feed_rank", feed_rank())
        numbered = dense_sequence(mapped, ["registry_order", "_feed_rank", "position"], "ingest_seq")
        return numbered.select("ingest_seq", *RAW_STAGE_COLUMNS)
    taken = walk_feeds(payloads, target).select(*payloads.columns, F.col("rank").cast("bigint"))
    mapped = map_payloads(taken, apps, carry=("rank",)).filter(F.col("registry_order").isNotNull())
    numbered = dense_sequence(mapped, ["registry_order", "rank"], "ingest_seq")
    return numbered.select("ingest_seq", *RAW_STAGE_COLUMNS)


def union_feeds(payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """Every distinct entry of every app as raw rows, in registry, feed and position order."""
    entries = distinct_entries(payloads).drop("_id")
    mapped = map_payloads(entries, apps).filter(F.col("registry_order").isNotNull()).withColumn("_feed_rank", feed_rank())
    numbered = dense_sequence(mapped, ["registry_order", "_feed_rank", "position"], "ingest_seq")
    return numbered.select("ingest_seq", *RAW_STAGE_COLUMNS)


def feed_overlap(payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """Per app: entries and distinct ids per feed, ids in both feeds, and id-less entries."""
    entries = distinct_entries(payloads)
    newest = F.col("feed") == NEWEST
    relevant = F.col("feed") == MOST_RELEVANT
    entry_counts = entries.groupBy("package_id").agg(
        F.count_if(newest).alias("newest_entries"),
        F.count_if(relevant).alias("relevant_entries"),
        F.count_if(F.col("_id").isNull()).alias("id_less_entries"),
    )
    per_id = (
        entries.filter(F.col("_id").isNotNull())
        .groupBy("package_id", "_id")
        .agg(F.max(newest.cast("int")).alias("_n"), F.max(relevant.cast("int")).alias("_r"))
    )
    id_counts = per_id.groupBy("package_id").agg(
        F.count_if(F.col("_n") == 1).alias("newest_ids"),
        F.count_if(F.col("_r") == 1).alias("relevant_ids"),
        F.count_if((F.col("_n") == 1) & (F.col("_r") == 1)).alias("shared_ids"),
    )
    labels = apps.select("package_id", "bank_label")
    out = entry_counts.join(id_counts, "package_id", "left").join(labels, "package_id", "left")
    return out.select(
        "package_id",
        "bank_label",
        "newest_entries",
        "relevant_entries",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("newest_ids", "relevant_ids", "shared_ids")],
        "id_less_entries",
    )


# -- reference SQL (DuckDB) ------------------------------------------------------
# The payload rules restated over the views ``store_payloads`` and ``bank_apps``.

MAPPED_PAYLOAD_COLUMNS_SQL = f"""
  COALESCE({sql_strip('content')}, '') AS review, score AS rating,
  CASE WHEN "at" IS NULL OR "at" = '' THEN NULL ELSE substr("at", 1, 10) END AS date,
  a.bank_label AS bank, a.app_name, 'Google Play' AS source,
  COALESCE(NULLIF(p.reviewId, ''), NULLIF(p.review_id, '')) AS review_id
"""

_ENTRIES_SQL = """
entries AS (
  SELECT DISTINCT ON (package_id, feed, position) *,
    COALESCE(NULLIF(reviewId, ''), NULLIF(review_id, '')) AS rid,
    CASE feed WHEN 'newest' THEN 0 WHEN 'most_relevant' THEN 1 ELSE 2 END AS fr
  FROM store_payloads)
"""


def _walk_sql(target: int) -> str:
    return _ENTRIES_SQL + f""",
firsts AS (SELECT * FROM entries QUALIFY rid IS NULL OR row_number() OVER (PARTITION BY package_id, rid ORDER BY fr, position) = 1),
walked AS (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY fr, position) AS rank FROM firsts
           QUALIFY rank <= {target})
"""


INGEST_PAYLOADS_SQL = f"""
SELECT p.package_id, p.feed, p.position, {MAPPED_PAYLOAD_COLUMNS_SQL}
FROM store_payloads p LEFT JOIN bank_apps a ON a.package_id = p.package_id
"""

INGEST_QUOTA_SQL = "WITH " + _walk_sql(QUOTA_TARGET) + """
SELECT package_id, CAST(rank AS INTEGER) AS rank, feed, position, rid AS review_id FROM walked
"""

INGEST_STORE_FEEDS_SQL = "WITH " + _walk_sql(INGEST_TARGET) + f"""
SELECT CAST(row_number() OVER (ORDER BY a.registry_order, p.rank) AS BIGINT) AS ingest_seq, {MAPPED_PAYLOAD_COLUMNS_SQL}
FROM walked p JOIN bank_apps a ON a.package_id = p.package_id
"""

UNION_FEEDS_SQL = "WITH " + _ENTRIES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY a.registry_order, p.fr, p.position) AS BIGINT) AS ingest_seq, {MAPPED_PAYLOAD_COLUMNS_SQL}
FROM entries p JOIN bank_apps a ON a.package_id = p.package_id
"""

FEED_OVERLAP_SQL = "WITH " + _ENTRIES_SQL + """,
ids AS (SELECT package_id, rid, MAX(CASE WHEN feed = 'newest' THEN 1 ELSE 0 END) AS n,
               MAX(CASE WHEN feed = 'most_relevant' THEN 1 ELSE 0 END) AS r
        FROM entries WHERE rid IS NOT NULL GROUP BY 1, 2),
e AS (SELECT package_id, COUNT(*) FILTER (WHERE feed = 'newest') AS newest_entries,
             COUNT(*) FILTER (WHERE feed = 'most_relevant') AS relevant_entries,
             COUNT(*) FILTER (WHERE rid IS NULL) AS id_less_entries
      FROM entries GROUP BY 1),
i AS (SELECT package_id, COUNT(*) FILTER (WHERE n = 1) AS newest_ids, COUNT(*) FILTER (WHERE r = 1) AS relevant_ids,
             COUNT(*) FILTER (WHERE n = 1 AND r = 1) AS shared_ids FROM ids GROUP BY 1)
SELECT e.package_id, a.bank_label, CAST(e.newest_entries AS BIGINT) AS newest_entries,
       CAST(e.relevant_entries AS BIGINT) AS relevant_entries, CAST(COALESCE(i.newest_ids, 0) AS BIGINT) AS newest_ids,
       CAST(COALESCE(i.relevant_ids, 0) AS BIGINT) AS relevant_ids, CAST(COALESCE(i.shared_ids, 0) AS BIGINT) AS shared_ids,
       CAST(e.id_less_entries AS BIGINT) AS id_less_entries
FROM e LEFT JOIN i USING (package_id) LEFT JOIN bank_apps a ON a.package_id = e.package_id
"""
