"""Headered CSV interchange for review stages.

Text may hold quotes, commas, embedded newlines, tabs and outer spaces; all of
it survives a round trip. Every value is quoted on write and the reader runs in
multi-line mode. Empty strings are written as empty fields, so NULL and the
empty string both read back as NULL. Writing one file per partition keeps the
multi-line reader (which cannot split a file) parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_stage_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder, replacing any previous one."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_stage_csv(
    spark: SparkSession, path: str, schema: str, na_values: tuple[str, ...] = ()
) -> DataFrame:
    """Read a headered CSV folder with an explicit schema; a missing folder is an error.

    Only empty fields are NULL by default; ``na_values`` lists further texts
    (such as ``'N/A'``) to read as NULL in every string column.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    if not na_values:
        return df
    markers = F.array(*[F.lit(v) for v in na_values])
    return df.select(
        *[
            F.when(F.array_contains(markers, F.col(f.name)), F.lit(None).cast("string")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# -- reference SQL (DuckDB) ------------------------------------------------------

CSV_ROUND_TRIP_SQL = """
SELECT ingest_seq, NULLIF(review, '') AS review, NULLIF(rating, '') AS rating, NULLIF(date, '') AS date,
       NULLIF(bank, '') AS bank, NULLIF(app_name, '') AS app_name, NULLIF(source, '') AS source,
       NULLIF(review_id, '') AS review_id
FROM raw_reviews
"""
