"""Helpers shared by the corpus operators: written intermediate tables and distributed ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import fresh_dir

BUCKET_ROWS = 100_000
RANGE_ROWS = 20_000


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and rows that
    several steps read are computed once.
    """
    path = fresh_dir(table.sparkSession, "llm", name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def share_of(*columns: str | Column) -> Column:
    """A fixed pseudo-random number from 0 to 1 (exclusive) for each combination of values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def ranked(rows: DataFrame, name: str, keys: Sequence[str], share: str, then: Sequence[str], total: int) -> DataFrame:
    """Add ``name``: the position from 0 of each row among those with equal ``keys``, by ``share``, then ``then``.

    ``share`` is a number from 0 to 1. Rows fall into equal ranges of it, and
    each range continues the count of the ranges before, so that no task sorts
    a whole key. ``keys`` must not be null.
    """
    parts = total // BUCKET_ROWS + 1
    rows = rows.withColumn("_part", F.least(F.floor(F.col(share) * parts), F.lit(parts - 1)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.select(*keys, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_part").orderBy(share, *then)
    joined = rows.join(sizes, [*keys, "_part"])
    return joined.withColumn(name, F.col("_before") + F.row_number().over(within) - 1).drop("_part", "_before")


def accumulated(rows: DataFrame, keys: Sequence[str], share: str, then: Sequence[str], value: str, total: int) -> DataFrame:
    """Add ``_place`` and ``_before``: the number of earlier rows with equal ``keys`` and the sum of their ``value``.

    Rows are in order of ``share`` (a number from 0 to 1; higher ones count as 1),
    then of ``then``. Like in ``ranked``, equal ranges of ``share`` are sorted on
    their own and go on from the sums of the ranges before.
    """
    parts = total // RANGE_ROWS + 1
    rows = rows.withColumn("_part", F.least(F.floor(F.col(share) * parts), F.lit(parts - 1)))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    sums = sums.select(*keys, "_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_rows", "_sum")))
    order = Window.partitionBy(*keys, "_part").orderBy(share, *then)
    joined = rows.join(sums, [*keys, "_part"]).withColumn("_place", F.col("_rows") + F.row_number().over(order) - 1)
    before = F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    return joined.withColumn("_before", F.col("_sum") + before).drop("_part", "_rows", "_sum")
