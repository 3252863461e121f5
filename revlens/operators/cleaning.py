"""Cleaning of the raw review stage.

Steps, in this order ("first" is the lowest ``ingest_seq`` among the rows
still present):

1. drop rows whose review is NULL or only whitespace, or whose rating is NULL;
2. drop ratings that are not a decimal number in [1, 5]; keep the integer part;
3. keep the first row per non-NULL store ``review_id`` across banks (NULL ids stay);
4. keep the first row per (lower-cased, stripped review, bank);
5. drop rows whose date is not an ISO date or date-time; keep its UTC day;
6. default a NULL source to the store label.

De-duplication is an aggregate, ``min(struct(ingest_seq, ...))`` per key, rather
than a window: the partial aggregate collapses a hot key on the map side, so a
key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import parse_stars, utc_day
from revlens.functions.text import is_blank, sql_is_blank, sql_strip, text_key
from revlens.operators.ordering import dense_sequence

DEFAULT_SOURCE = "Google Play"

RAW_COLUMNS = ["ingest_seq", "review", "rating", "date", "bank", "app_name", "source", "review_id"]
CLEAN_COLUMNS = ["ingest_seq", "review", "rating", "date", "bank", "source"]

MISSING = "missing"
INVALID_RATING = "invalid_rating"
DUPLICATE_ID = "duplicate_id"
DUPLICATE_TEXT = "duplicate_text"
INVALID_DATE = "invalid_date"


# -- single steps -----------------------------------------------------------

def drop_missing(raw: DataFrame) -> DataFrame:
    """Step 1: keep rows with usable text and a non-NULL rating string."""
    return raw.filter(~is_blank("review") & F.col("rating").isNotNull())


def validate_rating(raw: DataFrame) -> DataFrame:
    """Step 2: replace the rating string by whole stars, dropping invalid ratings."""
    return raw.withColumn("rating", parse_stars("rating")).filter(F.col("rating").isNotNull())


def first_per_key(df: DataFrame, keys: list[str], order_col: str = "ingest_seq") -> DataFrame:
    """Keep the row with the smallest ``order_col`` for each key.

    ``order_col`` must be unique. Implemented as a partial-then-final aggregate
    of ``min(struct(order_col, rest...))``, which is skew-safe.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    if not rest:
        return df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(*df.columns)
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_first")
    firsts = df.groupBy(*keys).agg(packed)
    return firsts.select(*[F.col(k) for k in keys], "_first.*").select(*df.columns)


KEEP_NULL_IDS = "keep"
COLLAPSE_NULL_IDS = "collapse"


def dedup_by_id(df: DataFrame, id_col: str = "review_id", null_ids: str = KEEP_NULL_IDS) -> DataFrame:
    """Step 3: first row per non-NULL store id across banks.

    With ``null_ids='keep'`` (the default) rows with a NULL id all stay; with
    ``'collapse'`` they count as one id and only the first of them stays.
    """
    if null_ids not in (KEEP_NULL_IDS, COLLAPSE_NULL_IDS):
        raise ValueError(f"null_ids must be {KEEP_NULL_IDS!r} or {COLLAPSE_NULL_IDS!r}")
    if null_ids == COLLAPSE_NULL_IDS:
        return first_per_key(df, [id_col])
    with_id = first_per_key(df.filter(F.col(id_col).isNotNull()), [id_col])
    return with_id.unionByName(df.filter(F.col(id_col).isNull()))


def dedup_by_text(
    df: DataFrame, text_col: str = "review", bank_col: str = "bank", keep_null_text: bool = True
) -> DataFrame:
    """Step 4: first row per (text key, bank); rows with NULL text all stay.

    ``keep_null_text=False`` skips the NULL-text branch for inputs that cannot
    hold NULL text (after step 1), so its lineage is not computed twice.
    """
    keyed = df.filter(F.col(text_col).isNotNull()).withColumn("_text_key", text_key(text_col))
    firsts = first_per_key(keyed, ["_text_key", bank_col]).drop("_text_key")
    if not keep_null_text:
        return firsts
    return firsts.unionByName(df.filter(F.col(text_col).isNull()))


def normalize_dates(df: DataFrame, date_col: str = "date", out_col: str = "day") -> DataFrame:
    """Add the UTC day of a mixed-form date string (NULL when unparseable)."""
    return df.withColumn(out_col, utc_day(date_col))


def default_source(df: DataFrame, source_col: str = "source", default: str = DEFAULT_SOURCE) -> DataFrame:
    """Fill a NULL source with the default store label; other values stay as they are."""
    return df.withColumn(source_col, F.coalesce(F.col(source_col), F.lit(default)))


# -- the whole run ----------------------------------------------------------

def clean_reviews(raw: DataFrame, default: str = DEFAULT_SOURCE, null_ids: str = KEEP_NULL_IDS) -> DataFrame:
    """Run steps 1 to 6 and project the clean stage columns."""
    return kept_reviews(tag_cleaning(raw, null_ids), default)


def kept_reviews(tagged: DataFrame, default: str = DEFAULT_SOURCE) -> DataFrame:
    """The clean stage out of tagged rows: those that no step drops, with parsed rating and date."""
    kept = tagged.filter(F.col("reason").isNull()).withColumns({"rating": F.col("stars"), "date": F.col("day")})
    return default_source(kept, default=default).select(*CLEAN_COLUMNS)


def tag_cleaning(raw: DataFrame, null_ids: str = KEEP_NULL_IDS) -> DataFrame:
    """Every raw row with ``reason``: the first step that drops it, NULL when kept.

    Also carries ``stars`` and ``day``, the parsed rating and date. The
    de-duplication steps only move ``(key, ingest_seq)`` pairs through the
    shuffle; the keep flags are joined back on the unique ``ingest_seq``.
    """
    base = raw.select(
        *RAW_COLUMNS,
        is_blank("review").alias("_blank"),
        F.col("rating").isNull().alias("_no_rating"),
        parse_stars("rating").alias("stars"),
        utc_day("date").alias("day"),
    )
    survivors = base.filter(~F.col("_blank") & ~F.col("_no_rating") & F.col("stars").isNotNull())
    after_ids = dedup_by_id(survivors.select("ingest_seq", "review_id"), null_ids=null_ids)
    after_ids = survivors.select("ingest_seq", "review", "bank").join(after_ids, "ingest_seq", "left_semi")
    first_texts = (
        after_ids.groupBy(text_key("review").alias("_text_key"), "bank")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
        .select("ingest_seq")
    )
    ids_ok = after_ids.select("ingest_seq", F.lit(True).alias("_id_ok"))
    text_ok = first_texts.select("ingest_seq", F.lit(True).alias("_text_ok"))
    tagged = base.join(ids_ok, "ingest_seq", "left").join(text_ok, "ingest_seq", "left")
    reason = (
        F.when(F.col("_blank") | F.col("_no_rating"), F.lit(MISSING))
        .when(F.col("stars").isNull(), F.lit(INVALID_RATING))
        .when(F.col("_id_ok").isNull(), F.lit(DUPLICATE_ID))
        .when(F.col("_text_ok").isNull(), F.lit(DUPLICATE_TEXT))
        .when(F.col("day").isNull(), F.lit(INVALID_DATE))
    )
    return tagged.select(*RAW_COLUMNS, "_blank", "_no_rating", "stars", "day", reason.alias("reason"))


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning run drops, unchanged, with the step that dropped it."""
    return dropped_reviews(tag_cleaning(raw))


def dropped_reviews(tagged: DataFrame) -> DataFrame:
    """The rejects out of tagged rows."""
    return tagged.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def cleaning_stats(raw: DataFrame) -> DataFrame:
    """One row of cleaning counters; both "missing" counters are taken on the input."""
    return count_reasons(tag_cleaning(raw))


def count_reasons(tagged: DataFrame) -> DataFrame:
    """The cleaning counters out of tagged rows."""
    stats = tagged.agg(
        F.count(F.lit(1)).alias("initial_count"),
        F.count_if(F.col("_blank")).alias("dropped_missing_review"),
        F.count_if(F.col("_no_rating")).alias("dropped_missing_rating"),
        F.count_if(F.col("reason") == INVALID_RATING).alias("dropped_invalid_rating"),
        F.count_if(F.col("reason").isin(DUPLICATE_ID, DUPLICATE_TEXT)).alias("duplicates_removed"),
        F.count_if(F.col("reason") == INVALID_DATE).alias("dropped_invalid_date"),
        F.count_if(F.col("reason").isNull()).alias("final_count"),
    )
    dropped_pct = F.try_divide(
        (F.col("initial_count") - F.col("final_count")) * F.lit(100.0), F.col("initial_count")
    )
    return stats.withColumn("missing_pct", F.coalesce(F.bround(dropped_pct, 2), F.lit(0.0)))


def assign_review_ids(clean: DataFrame, order_col: str = "ingest_seq", out_col: str = "review_id") -> DataFrame:
    """Number rows densely from 1 in ``order_col`` order (see :mod:`revlens.operators.ordering`)."""
    return dense_sequence(clean, [order_col], out_col)


# -- reference SQL (DuckDB) ------------------------------------------------------
# The cleaning rules restated in DuckDB SQL; each constant names the result it
# computes, over the raw stage registered as the view ``raw_reviews``.

_DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DAY_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INSTANT_RE = _DAY_RE + "[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"

CLEANING_STEPS_SQL = f"""
WITH base AS (
  SELECT *, {sql_is_blank('review')} AS blank, {sql_strip('rating')} AS rt, {sql_strip('date')} AS dt
  FROM raw_reviews),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(rt, '{_DECIMAL_RE}') AND TRY_CAST(rt AS DOUBLE) BETWEEN 1 AND 5
         THEN CAST(trunc(TRY_CAST(rt AS DOUBLE)) AS INTEGER) END AS stars,
    CASE WHEN regexp_full_match(dt, '{_DAY_RE}') THEN TRY_CAST(dt AS DATE)
         WHEN regexp_full_match(dt, '{_INSTANT_RE}') THEN
           DATE '1970-01-01' + CAST(floor(epoch(TRY_CAST(
             CASE WHEN regexp_matches(dt, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN dt ELSE dt || 'Z' END
             AS TIMESTAMPTZ)) / 86400) AS INTEGER)
    END AS day
  FROM base),
s2 AS (SELECT * FROM parsed WHERE NOT blank AND rating IS NOT NULL AND stars IS NOT NULL),
s3 AS (SELECT * FROM s2 QUALIFY review_id IS NULL
         OR row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1),
s4 AS (SELECT * FROM s3 QUALIFY row_number() OVER (PARTITION BY lower({sql_strip('review')}), bank ORDER BY ingest_seq) = 1),
tagged AS (
  SELECT p.*,
    CASE WHEN p.blank OR p.rating IS NULL THEN 'missing'
         WHEN p.stars IS NULL THEN 'invalid_rating'
         WHEN p.ingest_seq NOT IN (SELECT ingest_seq FROM s3) THEN 'duplicate_id'
         WHEN p.ingest_seq NOT IN (SELECT ingest_seq FROM s4) THEN 'duplicate_text'
         WHEN p.day IS NULL THEN 'invalid_date' END AS reason
  FROM parsed p)
"""

CLEAN_REVIEWS_SQL = CLEANING_STEPS_SQL + """
SELECT ingest_seq, review, stars AS rating, day AS date, bank, COALESCE(source, 'Google Play') AS source
FROM s4 WHERE day IS NOT NULL
"""

CLEANING_REJECTS_SQL = CLEANING_STEPS_SQL + """
SELECT ingest_seq, review, rating, date, bank, app_name, source, review_id, reason FROM tagged WHERE reason IS NOT NULL
"""

CLEANING_STATS_SQL = CLEANING_STEPS_SQL + """
SELECT CAST(COUNT(*) AS BIGINT) AS initial_count,
       CAST(COUNT(*) FILTER (WHERE blank) AS BIGINT) AS dropped_missing_review,
       CAST(COUNT(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS dropped_missing_rating,
       CAST(COUNT(*) FILTER (WHERE reason = 'invalid_rating') AS BIGINT) AS dropped_invalid_rating,
       CAST(COUNT(*) FILTER (WHERE reason IN ('duplicate_id', 'duplicate_text')) AS BIGINT) AS duplicates_removed,
       CAST(COUNT(*) FILTER (WHERE reason = 'invalid_date') AS BIGINT) AS dropped_invalid_date,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS final_count,
       COALESCE(round_even(100.0 * COUNT(*) FILTER (WHERE reason IS NOT NULL) / NULLIF(COUNT(*), 0), 2), 0.0)
           AS missing_pct
FROM tagged
"""

ASSIGN_REVIEW_IDS_SQL = f"""
SELECT ingest_seq, CAST(row_number() OVER (ORDER BY ingest_seq) AS BIGINT) AS review_id
FROM ({CLEAN_REVIEWS_SQL})
"""

DROP_MISSING_SQL = f"""
SELECT * FROM raw_reviews WHERE NOT {sql_is_blank('review')} AND rating IS NOT NULL
"""

VALIDATE_RATING_SQL = CLEANING_STEPS_SQL + """
SELECT ingest_seq, stars AS rating FROM parsed WHERE stars IS NOT NULL
"""

DEDUP_BY_ID_SQL = """
SELECT ingest_seq, review_id FROM raw_reviews
QUALIFY review_id IS NULL OR row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1
"""

DEDUP_BY_TEXT_SQL = f"""
SELECT ingest_seq, review FROM raw_reviews
QUALIFY review IS NULL OR row_number() OVER (PARTITION BY lower({sql_strip('review')}), bank ORDER BY ingest_seq) = 1
"""

NORMALIZE_DATES_SQL = CLEANING_STEPS_SQL + """
SELECT ingest_seq, date, day FROM parsed
"""

DEFAULT_SOURCE_SQL = """
SELECT ingest_seq, COALESCE(source, 'Google Play') AS source FROM raw_reviews
"""
