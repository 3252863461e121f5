"""The current version of every store review, from payloads that hold several versions of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import sql_utc_instant, utc_instant
from revlens.sources.payloads import MOST_RELEVANT, NEWEST, store_id

CURRENT_COLUMNS = [
    "package_id", "review_id", "review", "rating", "written_at", "app_version", "first_rating", "revisions",
]


def feed_order() -> Column:
    """Place of a feed among equal landing times: the newest feed's row counts as the later one."""
    return F.when(F.col("feed") == MOST_RELEVANT, 0).when(F.col("feed") == NEWEST, 1).otherwise(2)


def version() -> Column:
    """A payload row as a version of its review; the greatest version is the current one."""
    return F.struct(
        utc_instant("at").alias("written_at"), "fetched_at", feed_order().alias("feed"), "position",
        F.col("content").alias("review"), F.col("score").alias("rating"), "app_version",
    )


def review_histories(payloads: DataFrame) -> DataFrame:
    """Per app and store id the first and last version (``_first``, ``_last``) and the number of revisions."""
    versions = payloads.select("package_id", store_id().alias("review_id"), version().alias("_version")).where("review_id IS NOT NULL")
    reviews = versions.groupBy("package_id", "review_id").agg(
        F.max("_version").alias("_last"),
        F.min("_version").alias("_first"),
        F.collect_set("_version.written_at").alias("_written"),
    )
    revisions = F.greatest(F.size("_written") - 1, F.lit(0)).cast("bigint")
    return reviews.select("package_id", "review_id", "_last", "_first", revisions.alias("revisions"))


def current_reviews(payloads: DataFrame) -> DataFrame:
    """One row per app and store id: its latest version, its first stars and its number of revisions.

    Versions are ordered by the time they were written (unknown first), then by
    landing time, feed and position. The result doesn't depend on the order in
    which rows arrive, and re-landed copies change nothing, so the same plan
    serves a table and a stream. Its state is one version at each end and the
    times written, per review. Rows without a store id are left out.
    """
    return review_histories(payloads).select(
        "package_id", "review_id", "_last.review", "_last.rating", "_last.written_at", "_last.app_version",
        F.col("_first.rating").alias("first_rating"), "revisions",
    )


# -- reference SQL (DuckDB) ------------------------------------------------------

CURRENT_REVIEWS_SQL = f"""
WITH v AS (SELECT *, COALESCE(NULLIF(reviewId, ''), NULLIF(review_id, '')) AS id, {sql_utc_instant('"at"')} AS written,
                  CASE feed WHEN 'most_relevant' THEN 0 WHEN 'newest' THEN 1 ELSE 2 END AS feed_rank
           FROM store_payload_history),
r AS (SELECT *, row_number() OVER (PARTITION BY package_id, id ORDER BY written NULLS FIRST, fetched_at, feed_rank, position) AS n
      FROM v WHERE id IS NOT NULL)
SELECT package_id, id AS review_id, arg_max_null(content, n) AS review, arg_max_null(score, n) AS rating,
       arg_max_null(written, n) AS written_at, arg_max_null(app_version, n) AS app_version,
       arg_min_null(score, n) AS first_rating,
       CAST(greatest(COUNT(DISTINCT written) - 1, 0) AS BIGINT) AS revisions
FROM r GROUP BY package_id, id
"""
