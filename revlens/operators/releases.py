"""Ratings per app release, to catch releases whose reviews turn worse.

Store reviews (one entry per store id, whichever feeds show it) with a version and a score are
aggregated per (app, version); versions are ordered numerically by their
dot-separated parts, and each release is compared with the previous one of the
same app by a window over that small per-release table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.payloads import first_entries

# A release whose mean stars fall by at least this much, over at least this
# many reviews, is flagged.
DROP_THRESHOLD = 0.5
MIN_REVIEWS = 20


def version_key(version) -> F.Column:
    """Sortable key of a version string: its dot-separated parts as integers (non-numeric parts NULL)."""
    col = F.col(version) if isinstance(version, str) else version
    return F.transform(F.split(col, "\\."), lambda p: p.try_cast("int"))


def version_regressions(
    payloads: DataFrame, apps: DataFrame, drop: float = DROP_THRESHOLD, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Per app and version: reviews, mean stars, negative share, change against the previous version."""
    needed = payloads.select("package_id", "feed", "position", "reviewId", "review_id", "app_version", "score")
    entries = first_entries(needed).filter(F.col("app_version").isNotNull() & F.col("score").isNotNull())
    per_release = entries.groupBy("package_id", "app_version").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").alias("mean_score"),
        (F.count_if(F.col("score") <= 2) / F.count(F.lit(1))).alias("negative_share"),
    )
    order = Window.partitionBy("package_id").orderBy(version_key("app_version"), F.col("app_version"))
    compared = per_release.select(
        "*",
        F.lag("app_version").over(order).alias("previous_version"),
        F.lag("mean_score").over(order).alias("previous_mean_score"),
        F.lag("reviews").over(order).alias("previous_reviews"),
        F.lag("negative_share").over(order).alias("previous_negative_share"),
    )
    change = F.col("mean_score") - F.col("previous_mean_score")
    flagged = compared.withColumn("score_change", change).withColumn(
        "regression",
        F.coalesce((change <= -F.lit(drop)) & (F.col("reviews") >= min_reviews), F.lit(False)),
    )
    labels = apps.select("package_id", "bank_label")
    return flagged.join(labels, "package_id", "left").select(
        "package_id",
        "bank_label",
        "app_version",
        "reviews",
        "mean_score",
        "negative_share",
        "previous_version",
        "previous_mean_score",
        "previous_reviews",
        "previous_negative_share",
        "score_change",
        "regression",
    )


VERSION_REGRESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (package_id, feed, position) * FROM store_payloads),
i AS (SELECT *, COALESCE(NULLIF(reviewId, ''), NULLIF(review_id, '')) AS _id FROM e),
f AS (SELECT * FROM i WHERE _id IS NULL UNION ALL
      (SELECT DISTINCT ON (package_id, _id) * FROM i WHERE _id IS NOT NULL
       ORDER BY package_id, _id, CASE feed WHEN 'newest' THEN 0 ELSE 1 END, position)),
r AS (SELECT package_id, app_version, CAST(COUNT(*) AS BIGINT) AS reviews, AVG(score) AS mean_score,
             COUNT(*) FILTER (WHERE score <= 2) / COUNT(*) AS negative_share
      FROM f WHERE app_version IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2),
o AS (SELECT r.*,
        lag(app_version) OVER w AS previous_version, lag(mean_score) OVER w AS previous_mean_score,
        lag(reviews) OVER w AS previous_reviews, lag(negative_share) OVER w AS previous_negative_share
      FROM r WINDOW w AS (PARTITION BY package_id
        ORDER BY list_transform(string_split(app_version, '.'), lambda p: TRY_CAST(p AS INTEGER)), app_version))
SELECT o.package_id, a.bank_label, app_version, reviews, mean_score, negative_share, previous_version,
       previous_mean_score, previous_reviews, previous_negative_share, mean_score - previous_mean_score AS score_change,
       COALESCE(mean_score - previous_mean_score <= -0.5 AND reviews >= 20, false) AS regression
FROM o LEFT JOIN bank_apps a ON a.package_id = o.package_id
"""
