"""How late store payloads land after their review was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import sql_utc_instant, utc_instant

DAY_MICROS = 86_400_000_000
DELAY_WEEKS = (2, 4, 8)


def late_landing_share(payloads: DataFrame) -> DataFrame:
    """Per app and landing week (its Monday, UTC), the share of dated rows landing 2, 4 and 8 weeks late.

    Every payload row counts, re-landed copies too. Rows whose review time is
    unknown count in ``rows`` only; shares are NULL where no row is dated.
    """
    landed = F.unix_micros("fetched_at")
    written = F.unix_micros(utc_instant("at"))
    day = F.date_from_unix_date(F.floor(landed / F.lit(DAY_MICROS)).cast("int"))
    rows = payloads.select("package_id", F.trunc(day, "week").alias("landing_week"), (landed - written).alias("_delay"))
    late = [F.count_if(F.col("_delay") >= F.lit(7 * DAY_MICROS * w)) for w in DELAY_WEEKS]
    return rows.groupBy("package_id", "landing_week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_delay").alias("dated_rows"),
        *[F.try_divide(n, F.count("_delay")).alias(f"share_{w}w") for w, n in zip(DELAY_WEEKS, late)],
    )


# -- reference SQL (DuckDB) ------------------------------------------------------

LATE_LANDING_SHARE_SQL = f"""
WITH p AS (SELECT package_id, CAST(fetched_at AS TIMESTAMPTZ) AS landed, {sql_utc_instant('"at"')} AS written
           FROM store_payload_history),
d AS (SELECT package_id, CAST(date_trunc('week', landed) AS DATE) AS landing_week,
             epoch_us(landed) - epoch_us(written) AS delay FROM p)
SELECT package_id, landing_week, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(delay) AS BIGINT) AS dated_rows,
       COUNT(*) FILTER (WHERE delay >= 14 * 86400000000) / NULLIF(COUNT(delay), 0) AS share_2w,
       COUNT(*) FILTER (WHERE delay >= 28 * 86400000000) / NULLIF(COUNT(delay), 0) AS share_4w,
       COUNT(*) FILTER (WHERE delay >= 56 * 86400000000) / NULLIF(COUNT(delay), 0) AS share_8w
FROM d GROUP BY package_id, landing_week
"""
