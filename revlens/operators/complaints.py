"""Complaints in landed payloads: weeks in which they surge, and reviewers who come round.

A complaint is a store review of one or two stars; its theme is that of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.parsing import sql_utc_instant, utc_instant
from revlens.operators.landing import DAY_MICROS
from revlens.operators.revisions import review_histories
from revlens.operators.themes import Taxonomy, assign_theme, theme_sql
from revlens.sources.payloads import feed_rank, store_id
from revlens.sources.tables import written

UNHAPPY_STARS = (1, 2)
HAPPY_STARS = (4, 5)
# A surge has at least this many complaints, and this many times the mean of the weeks before.
SURGE_COMPLAINTS = 5
SURGE_FACTOR = 3
USUAL_WEEKS = 8
HOUR_MICROS = 3_600_000_000


def _complaint_text() -> Column:
    """The text of complaints only, so that no other text is shuffled."""
    return F.when(F.col("score").isin(*UNHAPPY_STARS), F.col("content"))


def dated_reports(payloads: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """One row per report with a known time: ``package_id, week, written_at, theme, content``.

    What a reviewer wrote at one time is one report, however often it landed; the
    first row to land counts. Theme and text are NULL for reports that aren't complaints.
    """
    rows = payloads.select(
        "package_id", store_id().alias("_id"), utc_instant("at").alias("written_at"), "fetched_at",
        feed_rank().alias("_feed"), "position", "score", _complaint_text().alias("content"),
    ).where(F.col("written_at").isNotNull())
    entry = F.when(F.col("_id").isNull(), F.struct("_feed", "position"))
    reports = (
        rows.groupBy("package_id", "_id", entry.alias("_entry"), "written_at")
        .agg(F.min(F.struct("fetched_at", "_feed", "position", "score", "content")).alias("_first"))
        .select("package_id", "written_at", "_first.score", "_first.content")
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("written_at") / F.lit(DAY_MICROS)).cast("int"))
    themed = assign_theme(reports.withColumn("week", F.trunc(day, "week")), taxonomy, "content")
    theme = F.when(F.col("score").isin(*UNHAPPY_STARS), F.col("theme"))
    return themed.select("package_id", "week", "written_at", theme.alias("theme"), "content")


def complaint_surges(reports: DataFrame) -> DataFrame:
    """Complaints per app, theme and week, against their mean over the eight weeks before.

    ``usual`` is NULL where the app's reports don't reach back that far. The windows
    run over one row per app, theme and week.
    """
    weekly = reports.groupBy("package_id", "theme", "week").agg(F.count(F.lit(1)).alias("complaints"))
    weekly = weekly.withColumn("_day", F.unix_date("week"))
    app = Window.partitionBy("package_id")
    before = Window.partitionBy("package_id", "theme").orderBy("_day").rangeBetween(-7 * USUAL_WEEKS, -1)
    known = F.min("_day").over(app) <= F.col("_day") - 7 * USUAL_WEEKS
    mean = F.coalesce(F.sum("complaints").over(before), F.lit(0)) / F.lit(USUAL_WEEKS)
    compared = weekly.select("*", F.when(known, mean).alias("usual")).where(F.col("theme").isNotNull())
    surge = (F.col("complaints") >= SURGE_COMPLAINTS) & (F.col("complaints") >= SURGE_FACTOR * F.col("usual"))
    return compared.select(
        "package_id", "theme", "week", "complaints", "usual", F.coalesce(surge, F.lit(False)).alias("surge")
    )


def surge_alerts(surges: DataFrame, reports: DataFrame) -> DataFrame:
    """Every complaint of a surge, with its text and the surge's numbers."""
    found = surges.where("surge").drop("surge")
    return reports.join(found, ["package_id", "theme", "week"]).select(*found.columns, "written_at", "content")


def middle_mean(df: DataFrame, keys: list[str], value: str, out_col: str, width: int = HOUR_MICROS) -> DataFrame:
    """The exact median of whole numbers per group, the mean of the middle two for an even count.

    Counts per range of ``width`` say which range holds the middle; only the rows of
    that range are sorted, so a large group never meets in one task.
    """
    placed = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.floor(F.col(value) / F.lit(width)).alias("_r"))
    group = Window.partitionBy(*keys)
    counts = placed.groupBy(*keys, "_r").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(
        *keys, "_r", "_n", F.sum("_n").over(group).alias("_all"), (F.sum("_n").over(group.orderBy("_r")) - F.col("_n")).alias("_before")
    )
    low, high = F.expr("(_all + 1) div 2"), F.expr("(_all + 2) div 2")
    middle = counts.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).drop("_n")
    inside = Window.partitionBy(*keys, "_r").orderBy("_v")
    ranked = placed.join(middle, [*keys, "_r"]).withColumn("_rank", F.col("_before") + F.row_number().over(inside))
    return ranked.where(F.col("_rank").between(low, high)).groupBy(*keys).agg(F.avg("_v").alias(out_col))


def complaint_recovery(payloads: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per app and theme of the first version: unhappy reviewers, how many of them end at four or five stars, and how soon.

    ``median_days`` covers the recovered reviewers whose first and last times are known.
    """
    histories = review_histories(payloads.withColumn("content", _complaint_text()).withColumn("app_version", F.lit(None).cast("string")))
    unhappy = histories.where(F.col("_first.rating").isin(*UNHAPPY_STARS))
    recovered = F.coalesce(F.col("_last.rating").isin(*HAPPY_STARS), F.lit(False))
    took = F.unix_micros("_last.written_at") - F.unix_micros("_first.written_at")
    outcomes = unhappy.select(
        "package_id", F.col("_first.review").alias("_text"), "revisions", recovered.alias("_recovered"), F.when(recovered, took).alias("_took")
    )
    outcomes = written(assign_theme(outcomes, taxonomy, "_text").drop("_text"), "outcomes")
    keys = ["package_id", "theme"]
    counts = outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.count_if(F.col("revisions") > 0).alias("revised"),
        F.count_if("_recovered").alias("recovered"),
    )
    return counts.join(middle_mean(outcomes, keys, "_took", "_median"), keys, "left").select(
        *keys, "reviewers", "revised", "recovered",
        (F.col("recovered") / F.col("reviewers")).alias("recovery_share"),
        (F.col("_median") / F.lit(DAY_MICROS)).alias("median_days"),
    )


# -- reference SQL (DuckDB) ------------------------------------------------------

_DATED_SQL = f"""
v AS (SELECT *, COALESCE(NULLIF(reviewId, ''), NULLIF(review_id, '')) AS id, {sql_utc_instant('"at"')} AS written,
             CASE feed WHEN 'most_relevant' THEN 0 WHEN 'newest' THEN 1 ELSE 2 END AS feed_rank
      FROM store_payload_history)
"""

COMPLAINT_SURGES_SQL = f"""
WITH {_DATED_SQL},
r AS (SELECT *, row_number() OVER () AS n, CAST(date_trunc('week', written) AS DATE) AS week
      FROM (SELECT DISTINCT ON (package_id, id, written, CASE WHEN id IS NULL THEN feed END, CASE WHEN id IS NULL THEN position END) *
            FROM v WHERE written IS NOT NULL ORDER BY fetched_at, feed DESC, position)),
c AS (SELECT * FROM r WHERE score IN (1, 2)),
t AS ({theme_sql('c', 'n', 'content')}),
w AS (SELECT package_id, theme, week, COUNT(*) AS complaints FROM c JOIN t ON t.id = c.n GROUP BY ALL),
s AS (SELECT package_id, MIN(week) AS first_week FROM r GROUP BY 1),
u AS (SELECT w.*, CASE WHEN first_week <= week - 56 THEN
             (SELECT COALESCE(SUM(p.complaints), 0) FROM w p WHERE p.package_id = w.package_id AND p.theme = w.theme
                AND p.week < w.week AND p.week >= w.week - 56) / 8 END AS usual
      FROM w JOIN s USING (package_id))
SELECT package_id, theme, week, CAST(complaints AS BIGINT) AS complaints, CAST(usual AS DOUBLE) AS usual,
       COALESCE(complaints >= 5 AND complaints >= 3 * usual, false) AS surge FROM u
"""

COMPLAINT_RECOVERY_SQL = f"""
WITH {_DATED_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY package_id, id ORDER BY written NULLS FIRST, fetched_at, feed_rank, position) AS n
      FROM v WHERE id IS NOT NULL),
r AS (SELECT row_number() OVER () AS k, package_id, arg_min_null(content, n) AS content, arg_min_null(score, n) AS first_score,
             arg_max_null(score, n) AS last_score, COUNT(DISTINCT written) AS times,
             epoch_us(arg_max_null(written, n)) - epoch_us(arg_min_null(written, n)) AS took
      FROM o GROUP BY package_id, id),
c AS (SELECT * FROM r WHERE first_score IN (1, 2)),
t AS ({theme_sql('c', 'k', 'content')})
SELECT package_id, theme, CAST(COUNT(*) AS BIGINT) AS reviewers, CAST(COUNT(*) FILTER (WHERE times > 1) AS BIGINT) AS revised,
       CAST(COUNT(*) FILTER (WHERE last_score IN (4, 5)) AS BIGINT) AS recovered,
       COUNT(*) FILTER (WHERE last_score IN (4, 5)) / COUNT(*) AS recovery_share,
       MEDIAN(CAST(took AS DOUBLE)) FILTER (WHERE last_score IN (4, 5)) / 86400000000 AS median_days
FROM c JOIN t ON t.id = c.k GROUP BY package_id, theme
"""
