"""Warehouse tables: the bank dimension, the review fact and their checks.

Conforming, upserting and verifying are DataFrame operators. The
:class:`Warehouse` class stores both tables below one folder and replaces them
together, so readers see either the whole previous state or the whole new one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import is_blank_spaces
from revlens.operators.cleaning import CLEAN_REVIEWS_SQL, assign_review_ids
from revlens.sources.payloads import UNION_FEEDS_SQL
from revlens.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

DEFAULT_SOURCE = "Google Play"
MISSING_TEXT = "nan"
LOAD_TARGET = 400
TOTAL_TARGET = 1200
BANK_TARGET = 400
RETIRED_BANK_ID = 999

# Declared warehouse columns: (name, Spark type, nullable).
BANKS_COLUMNS = [
    ("bank_id", "int", False),
    ("bank_name", "string", False),
    ("app_name", "string", False),
]
REVIEWS_COLUMNS = [
    ("review_id", "bigint", False),
    ("bank_id", "int", False),
    ("review_text", "string", False),
    ("rating", "smallint", False),
    ("review_date", "date", True),
    ("sentiment_label", "string", True),
    ("sentiment_score", "double", True),
    ("identified_theme", "string", True),
    ("source", "string", False),
]
# Declared maximum string lengths, in characters.
BANK_NAME_MAX = 255
APP_NAME_MAX = 255
LABEL_MAX = 20
THEME_MAX = 128
SOURCE_MAX = 64

REQUIRED_ANALYSED = ["review_id", "review_text", "bank", "rating", "date"]
OPTIONAL_ANALYSED = {
    "sentiment_label": "string",
    "sentiment_score": "double",
    "identified_theme": "string",
    "source": "string",
}


class UnknownBanksError(ValueError):
    """Raised when a load holds bank labels the registry does not know."""

    def __init__(self, labels: list[str]):
        super().__init__(f"unknown bank labels: {', '.join(labels)}")
        self.labels = labels


# -- dimension --------------------------------------------------------------

def bank_dimension(apps: DataFrame) -> DataFrame:
    """Bank rows from the app registry: id is the registry order, name falls back to the label."""
    return apps.select(
        F.col("registry_order").cast("int").alias("bank_id"),
        F.coalesce(F.col("full_name"), F.col("bank_label")).alias("bank_name"),
        F.col("app_name"),
    )


def upsert_dimension(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new ids, overwrite both names of existing ids, keep ids only in ``current``."""
    kept = current.join(incoming.select("bank_id"), "bank_id", "left_anti")
    return kept.unionByName(incoming.select("bank_id", "bank_name", "app_name"))


# -- conforming ---------------------------------------------------------------

def resolve_bank_id(df: DataFrame, apps: DataFrame, bank_col: str = "bank") -> DataFrame:
    """Add ``bank_id``: the registry order of the app whose key equals the label exactly."""
    keys = apps.select(F.col("bank_key").alias(bank_col), F.col("registry_order").cast("int").alias("bank_id"))
    return df.join(keys, bank_col, "left")


def unknown_banks(df: DataFrame, apps: DataFrame, bank_col: str = "bank") -> DataFrame:
    """Distinct labels that equal no registry key (case and spaces matter)."""
    labels = df.select(F.col(bank_col).alias("bank")).distinct()
    return labels.join(apps.select(F.col("bank_key").alias("bank")), "bank", "left_anti")


def check_known_banks(df: DataFrame, apps: DataFrame, bank_col: str = "bank") -> None:
    """Fail with all distinct unknown labels in order, if there are any."""
    found = unknown_banks(df, apps, bank_col).orderBy("bank").collect()
    if found:
        raise UnknownBanksError([r.bank if r.bank is not None else "NULL" for r in found])


def conform_for_load(analysed: DataFrame, apps: DataFrame, check: bool = True) -> DataFrame:
    """Shape analysed reviews into warehouse rows.

    Required columns must be present; absent label columns become NULL. Rows
    with a rating outside 1..5 are dropped, dates that are NULL stay NULL,
    NULL text is stored as ``'nan'`` and a missing source takes the store default.
    With ``check``, unknown bank labels make the step fail.
    """
    missing = [c for c in REQUIRED_ANALYSED if c not in analysed.columns]
    if missing:
        raise ValueError(f"analysed reviews lack required column(s): {', '.join(missing)}")
    df = analysed
    for name, dtype in OPTIONAL_ANALYSED.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    kept = df.filter(F.col("rating").isNotNull() & F.col("rating").between(1, 5))
    if check:
        check_known_banks(kept, apps)
    resolved = resolve_bank_id(kept, apps)
    return resolved.select(
        F.col("review_id").cast("bigint"),
        F.col("bank_id").cast("int"),
        F.coalesce(F.col("review_text"), F.lit(MISSING_TEXT)).alias("review_text"),
        F.col("rating").cast("smallint"),
        F.col("date").cast("date").alias("review_date"),
        F.col("sentiment_label").cast("string"),
        F.col("sentiment_score").cast("double"),
        F.col("identified_theme").cast("string"),
        F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)).alias("source"),
    )


def number_clean_reviews(clean: DataFrame) -> DataFrame:
    """The clean stage as loadable reviews: numbered from 1 in landing order, without sentiment or theme."""
    return assign_review_ids(clean).withColumnRenamed("review", "review_text")


# -- checks -----------------------------------------------------------------

def _per_bank(facts: DataFrame) -> DataFrame:
    return facts.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
    )


def _round_half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly, as a decimal."""
    factor = 10**scale
    numer = F.abs(num).cast("bigint") * F.lit(2 * factor) + den.cast("bigint")
    den2 = den.cast("bigint") * F.lit(2)
    whole = (numer - F.pmod(numer, den2)).cast("decimal(38,0)") / den2.cast("decimal(38,0)")
    steps = whole.cast("bigint") * F.signum(num).cast("bigint")
    return F.when(den > 0, (steps.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(10,{scale})"))


def reviews_per_bank(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Review count per dimension bank, 0 for banks without reviews."""
    counts = facts.groupBy("bank_id").agg(F.count(F.lit(1)).alias("review_count"))
    return dim.join(counts, "bank_id", "left").select(
        "bank_id", "bank_name", F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count")
    )


def avg_rating_per_bank(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean stored rating per dimension bank, rounded half up to 3 decimals; NULL without ratings."""
    agg = _per_bank(facts)
    return dim.join(agg, "bank_id", "left").select(
        "bank_id", "bank_name", _round_half_up_ratio(F.col("_rating_sum"), F.col("_rating_n"), 3).alias("avg_rating")
    )


def null_audit(facts: DataFrame) -> DataFrame:
    """Six missing-value counts; text, theme and source also count space-only values."""
    return facts.agg(
        F.count_if(is_blank_spaces("review_text")).alias("null_or_empty_review_text"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("review_date").isNull()).alias("null_review_date"),
        F.count_if(F.col("sentiment_label").isNull()).alias("null_sentiment_label"),
        F.count_if(is_blank_spaces("identified_theme")).alias("null_or_empty_theme"),
        F.count_if(is_blank_spaces("source")).alias("null_or_empty_source"),
    )


def constraint_violations(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows breaking each declared constraint, every rule listed."""
    dim_counts = dim.groupBy("bank_id").agg(F.count(F.lit(1)).alias("_n"))
    dim_dupes = dim_counts.agg(
        F.coalesce(F.sum(F.when(F.col("bank_id").isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("v")
    )
    dim_rules = dim.agg(
        F.count_if(F.col("bank_id").isNull() | F.col("bank_name").isNull() | F.col("app_name").isNull()).alias(
            "banks_not_null"
        ),
        F.count_if(F.length("bank_name") > BANK_NAME_MAX).alias("bank_name_length"),
        F.count_if(F.length("app_name") > APP_NAME_MAX).alias("app_name_length"),
    )
    id_counts = facts.filter(F.col("review_id").isNotNull()).groupBy("review_id").agg(F.count(F.lit(1)).alias("_n"))
    fact_dupes = id_counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))
    orphans = (
        facts.filter(F.col("bank_id").isNotNull())
        .join(dim.select("bank_id").distinct(), "bank_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    fact_rules = facts.agg(
        F.count_if(F.col("review_id").isNull()).alias("reviews_pk_null"),
        F.count_if(F.col("bank_id").isNull()).alias("bank_id_null"),
        F.count_if(F.col("review_text").isNull()).alias("review_text_null"),
        F.count_if(F.col("rating").isNull()).alias("rating_null"),
        F.count_if(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)).alias("rating_range"),
        F.count_if(F.col("source").isNull()).alias("source_null"),
        F.count_if(F.length("sentiment_label") > LABEL_MAX).alias("sentiment_label_length"),
        F.count_if(F.length("identified_theme") > THEME_MAX).alias("identified_theme_length"),
        F.count_if(F.length("source") > SOURCE_MAX).alias("source_length"),
    )

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.unpivot([], names, "rule", "violations")

    parts = [
        dim_dupes.select(F.lit("banks_pk_duplicate").alias("rule"), F.col("v").alias("violations")),
        rows(dim_rules, ["banks_not_null", "bank_name_length", "app_name_length"]),
        rows(fact_rules, ["reviews_pk_null"]),
        fact_dupes.select(F.lit("reviews_pk_duplicate").alias("rule"), F.col("v").alias("violations")),
        orphans.select(F.lit("reviews_fk_missing").alias("rule"), F.col("v").alias("violations")),
        rows(
            fact_rules,
            [
                "bank_id_null",
                "review_text_null",
                "rating_null",
                "rating_range",
                "source_null",
                "sentiment_label_length",
                "identified_theme_length",
                "source_length",
            ],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("bigint"))


def volume_check(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Loaded volume against the targets: per load, in total and per bank."""
    total = facts.agg(F.count(F.lit(1)).alias("n"))
    scopes = total.select(
        F.explode(
            F.array(
                F.struct(F.lit("load").alias("scope"), F.lit(LOAD_TARGET).cast("bigint").alias("target")),
                F.struct(F.lit("total").alias("scope"), F.lit(TOTAL_TARGET).cast("bigint").alias("target")),
            )
        ).alias("s"),
        "n",
    ).select("s.scope", F.lit(None).cast("int").alias("bank_id"), "n", "s.target")
    banks = reviews_per_bank(facts, dim).select(
        F.lit("bank").alias("scope"), "bank_id", F.col("review_count").alias("n"), F.lit(BANK_TARGET).cast("bigint").alias("target")
    )
    out = scopes.unionByName(banks)
    return out.select("scope", "bank_id", F.col("n").cast("bigint"), "target", (F.col("n") >= F.col("target")).alias("met"))


def verify_warehouse(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Post-load report: total, count and mean rating per bank, six missing-value counts."""
    total = facts.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("total_reviews").alias("metric"),
        F.lit(None).cast("int").alias("bank_id"),
        F.lit(None).cast("string").alias("bank_name"),
        "value",
    )
    per_bank = dim.join(_per_bank(facts), "bank_id", "left")
    counts = per_bank.select(
        F.lit("review_count").alias("metric"),
        "bank_id",
        "bank_name",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("double").alias("value"),
    )
    means = per_bank.select(
        F.lit("avg_rating").alias("metric"),
        "bank_id",
        "bank_name",
        _round_half_up_ratio(F.col("_rating_sum"), F.col("_rating_n"), 3).cast("double").alias("value"),
    )
    audit = null_audit(facts)
    nulls = audit.unpivot([], audit.columns, "metric", "value").select(
        "metric",
        F.lit(None).cast("int").alias("bank_id"),
        F.lit(None).cast("string").alias("bank_name"),
        F.col("value").cast("double"),
    )
    return total.unionByName(counts).unionByName(means).unionByName(nulls)


def cascade_delete(facts: DataFrame, dim: DataFrame, bank_id: int = RETIRED_BANK_ID) -> tuple[DataFrame, DataFrame]:
    """Remove a bank from the dimension and its reviews from the fact table."""
    return dim.filter(F.col("bank_id") != F.lit(bank_id)), facts.filter(
        F.col("bank_id").isNull() | (F.col("bank_id") != F.lit(bank_id))
    )


# -- storage ----------------------------------------------------------------

@dataclass
class LoadResult:
    rows_written: int
    verification: DataFrame


class Warehouse:
    """The bank and review tables below ``root``, replaced together (see :mod:`revlens.sources.snapshots`)."""

    COLUMNS = {"banks": BANKS_COLUMNS, "reviews": REVIEWS_COLUMNS}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, root)

    def _schema(self, name: str) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype, _ in self.COLUMNS[name])

    def ensure_tables(self, banks: str | None = None, reviews: str | None = None) -> None:
        """Create each table only if absent: over existing Parquet files, in place, or else empty."""
        _, present = self.snapshots.current()
        absent = {name: path for name, path in (("banks", banks), ("reviews", reviews)) if name not in present}
        existing = {name: path for name, path in absent.items() if path}
        if existing:
            self.snapshots.point(**existing)
        empty = {name: self.spark.createDataFrame([], self._schema(name)) for name in absent if name not in existing}
        if empty:
            self.snapshots.publish(**empty)

    def read(self, name: str) -> DataFrame:
        return self.snapshots.read(name, self._schema(name))

    def replace(self, **tables: DataFrame) -> None:
        """Replace the content of the given tables as one change."""
        typed = {
            name: df.select(*[F.col(column).cast(dtype).alias(column) for column, dtype, _ in self.COLUMNS[name]])
            for name, df in tables.items()
        }
        self.snapshots.publish(**typed)

    def columns(self) -> DataFrame:
        """Declared columns of both tables.

        Parquet stores every column as nullable, so nullability is the declared
        constraint (checked by :func:`constraint_violations`).
        """
        rows = [
            (table, position, column, self.read(table).schema[column].dataType.simpleString(), nullable)
            for table, columns in self.COLUMNS.items()
            for position, (column, _, nullable) in enumerate(columns, start=1)
        ]
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
        )

    def load(self, analysed: DataFrame, apps: DataFrame) -> LoadResult:
        """Upsert banks, conform and replace the review table as one change, then verify.

        A load that fails, by an unknown bank label or while writing, leaves
        both tables as they were.
        """
        conformed = conform_for_load(analysed, apps, check=True)
        self.replace(banks=upsert_dimension(self.read("banks"), bank_dimension(apps)), reviews=conformed)
        written = self.read("reviews").count()
        if written < LOAD_TARGET:
            log.warning("loaded %d reviews, under the target of %d", written, LOAD_TARGET)
        return LoadResult(written, verify_warehouse(self.read("reviews"), self.read("banks")))


# -- reference SQL (DuckDB) ------------------------------------------------------
# Each constant states a check's expected result over the tables registered as
# views under their names; the tests compare the operators with them.

REVIEWS_PER_BANK_SQL = """
SELECT d.bank_id, d.bank_name, CAST(COUNT(f.bank_id) AS BIGINT) AS review_count
FROM bank_dim d LEFT JOIN review_facts f ON f.bank_id = d.bank_id
GROUP BY d.bank_id, d.bank_name
"""

AVG_RATING_PER_BANK_SQL = """
SELECT d.bank_id, d.bank_name,
       CASE WHEN COUNT(f.rating) = 0 THEN NULL
            ELSE CAST(CAST((2000 * SUM(f.rating) + COUNT(f.rating)) // (2 * COUNT(f.rating)) AS DECIMAL(13, 0))
                      * 0.001 AS DECIMAL(10, 3)) END AS avg_rating
FROM bank_dim d LEFT JOIN review_facts f ON f.bank_id = d.bank_id
GROUP BY d.bank_id, d.bank_name
"""

NULL_AUDIT_SQL = """
SELECT
  CAST(COUNT(*) FILTER (WHERE review_text IS NULL OR trim(review_text, ' ') = '') AS BIGINT) AS null_or_empty_review_text,
  CAST(COUNT(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS null_rating,
  CAST(COUNT(*) FILTER (WHERE review_date IS NULL) AS BIGINT) AS null_review_date,
  CAST(COUNT(*) FILTER (WHERE sentiment_label IS NULL) AS BIGINT) AS null_sentiment_label,
  CAST(COUNT(*) FILTER (WHERE identified_theme IS NULL OR trim(identified_theme, ' ') = '') AS BIGINT) AS null_or_empty_theme,
  CAST(COUNT(*) FILTER (WHERE source IS NULL OR trim(source, ' ') = '') AS BIGINT) AS null_or_empty_source
FROM review_facts
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH d AS (SELECT bank_id, COUNT(*) AS n FROM bank_dim WHERE bank_id IS NOT NULL GROUP BY bank_id),
     r AS (SELECT review_id, COUNT(*) AS n FROM review_facts WHERE review_id IS NOT NULL GROUP BY review_id)
SELECT 'banks_pk_duplicate' AS rule, CAST(COALESCE((SELECT SUM(n) FROM d WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'banks_not_null', CAST(COUNT(*) FILTER (WHERE bank_id IS NULL OR bank_name IS NULL OR app_name IS NULL) AS BIGINT) FROM bank_dim
UNION ALL SELECT 'bank_name_length', CAST(COUNT(*) FILTER (WHERE length(bank_name) > 255) AS BIGINT) FROM bank_dim
UNION ALL SELECT 'app_name_length', CAST(COUNT(*) FILTER (WHERE length(app_name) > 255) AS BIGINT) FROM bank_dim
UNION ALL SELECT 'reviews_pk_null', CAST(COUNT(*) FILTER (WHERE review_id IS NULL) AS BIGINT) FROM review_facts
UNION ALL SELECT 'reviews_pk_duplicate', CAST(COALESCE((SELECT SUM(n) FROM r WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'reviews_fk_missing', CAST(COUNT(*) AS BIGINT) FROM review_facts f
          WHERE f.bank_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_dim b WHERE b.bank_id = f.bank_id)
UNION ALL SELECT 'bank_id_null', CAST(COUNT(*) FILTER (WHERE bank_id IS NULL) AS BIGINT) FROM review_facts
UNION ALL SELECT 'review_text_null', CAST(COUNT(*) FILTER (WHERE review_text IS NULL) AS BIGINT) FROM review_facts
UNION ALL SELECT 'rating_null', CAST(COUNT(*) FILTER (WHERE rating IS NULL) AS BIGINT) FROM review_facts
UNION ALL SELECT 'rating_range', CAST(COUNT(*) FILTER (WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)) AS BIGINT) FROM review_facts
UNION ALL SELECT 'source_null', CAST(COUNT(*) FILTER (WHERE source IS NULL) AS BIGINT) FROM review_facts
UNION ALL SELECT 'sentiment_label_length', CAST(COUNT(*) FILTER (WHERE length(sentiment_label) > 20) AS BIGINT) FROM review_facts
UNION ALL SELECT 'identified_theme_length', CAST(COUNT(*) FILTER (WHERE length(identified_theme) > 128) AS BIGINT) FROM review_facts
UNION ALL SELECT 'source_length', CAST(COUNT(*) FILTER (WHERE length(source) > 64) AS BIGINT) FROM review_facts
"""

VOLUME_CHECK_SQL = """
WITH t AS (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM review_facts),
     b AS (SELECT d.bank_id, CAST(COUNT(f.bank_id) AS BIGINT) AS n
           FROM bank_dim d LEFT JOIN review_facts f ON f.bank_id = d.bank_id GROUP BY d.bank_id)
SELECT 'load' AS scope, CAST(NULL AS INTEGER) AS bank_id, n, CAST(400 AS BIGINT) AS target, n >= 400 AS met FROM t
UNION ALL SELECT 'total', NULL, n, 1200, n >= 1200 FROM t
UNION ALL SELECT 'bank', bank_id, n, 400, n >= 400 FROM b
"""

VERIFY_WAREHOUSE_SQL = """
WITH b AS (SELECT d.bank_id, d.bank_name, COUNT(f.bank_id) AS n, SUM(f.rating) AS s, COUNT(f.rating) AS c
           FROM bank_dim d LEFT JOIN review_facts f ON f.bank_id = d.bank_id GROUP BY d.bank_id, d.bank_name),
     a AS (""" + NULL_AUDIT_SQL + """)
SELECT 'total_reviews' AS metric, CAST(NULL AS INTEGER) AS bank_id, CAST(NULL AS VARCHAR) AS bank_name,
       CAST(COUNT(*) AS DOUBLE) AS value FROM review_facts
UNION ALL SELECT 'review_count', bank_id, bank_name, CAST(n AS DOUBLE) FROM b
UNION ALL SELECT 'avg_rating', bank_id, bank_name,
       CASE WHEN c = 0 THEN NULL ELSE CAST(((2000 * s + c) // (2 * c)) AS DOUBLE) / 1000 END FROM b
UNION ALL SELECT metric, NULL, NULL, CAST(value AS DOUBLE) FROM a
    UNPIVOT (value FOR metric IN (null_or_empty_review_text, null_rating, null_review_date, null_sentiment_label,
                                  null_or_empty_theme, null_or_empty_source))
"""

CASCADE_DELETE_SQL = """
SELECT * FROM review_facts WHERE bank_id IS DISTINCT FROM 999
"""

BANK_DIMENSION_SQL = """
SELECT registry_order AS bank_id, COALESCE(full_name, bank_label) AS bank_name, app_name FROM bank_apps
"""

UPSERT_DIMENSION_SQL = """
WITH n AS (""" + BANK_DIMENSION_SQL + """)
SELECT bank_id, bank_name, app_name FROM bank_dim WHERE bank_id NOT IN (SELECT bank_id FROM n)
UNION ALL SELECT bank_id, bank_name, app_name FROM n
"""

RESOLVE_BANK_ID_SQL = """
SELECT s.review_id, s.bank, a.registry_order AS bank_id
FROM scored_reviews s LEFT JOIN bank_apps a ON a.bank_key = s.bank
"""

UNKNOWN_BANKS_SQL = """
SELECT DISTINCT bank FROM raw_reviews r WHERE NOT EXISTS (SELECT 1 FROM bank_apps a WHERE a.bank_key = r.bank)
"""

CONFORM_FOR_LOAD_SQL = """
SELECT s.review_id, a.registry_order AS bank_id, COALESCE(s.review_text, 'nan') AS review_text,
       CAST(s.rating AS SMALLINT) AS rating, s.date AS review_date, s.sentiment_label, s.sentiment_score,
       s.identified_theme, 'Google Play' AS source
FROM scored_reviews s LEFT JOIN bank_apps a ON a.bank_key = s.bank
WHERE s.rating BETWEEN 1 AND 5
"""

LOAD_CLEAN_REVIEWS_SQL = f"""
WITH raw_reviews AS (SELECT * REPLACE (CAST(rating AS VARCHAR) AS rating) FROM ({UNION_FEEDS_SQL}))
SELECT CAST(row_number() OVER (ORDER BY ingest_seq) AS BIGINT) AS review_id, a.registry_order AS bank_id,
       review AS review_text, CAST(rating AS SMALLINT) AS rating, date AS review_date,
       CAST(NULL AS VARCHAR) AS sentiment_label, CAST(NULL AS DOUBLE) AS sentiment_score,
       CAST(NULL AS VARCHAR) AS identified_theme, source
FROM ({CLEAN_REVIEWS_SQL}) c JOIN bank_apps a ON a.bank_key = c.bank
"""

REPLACE_REVIEWS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows_written FROM (""" + CONFORM_FOR_LOAD_SQL + """)
"""

WAREHOUSE_TABLES_SQL = """
SELECT * FROM (VALUES
  ('banks', 1, 'bank_id', 'int', false), ('banks', 2, 'bank_name', 'string', false),
  ('banks', 3, 'app_name', 'string', false),
  ('reviews', 1, 'review_id', 'bigint', false), ('reviews', 2, 'bank_id', 'int', false),
  ('reviews', 3, 'review_text', 'string', false), ('reviews', 4, 'rating', 'smallint', false),
  ('reviews', 5, 'review_date', 'date', true), ('reviews', 6, 'sentiment_label', 'string', true),
  ('reviews', 7, 'sentiment_score', 'double', true), ('reviews', 8, 'identified_theme', 'string', true),
  ('reviews', 9, 'source', 'string', false)
) AS t(table_name, position, column_name, data_type, nullable)
"""
