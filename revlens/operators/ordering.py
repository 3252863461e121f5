"""Dense 1-based numbering in a total order, without a single-task window.

A global ``row_number()`` moves every row into one task. Instead the rows are
partitioned by ranges of the order, sorted within each partition and written with
their place in it. From then on only the partitions' row counts matter: their
running total says where each partition's numbers begin. Any keys work, dense,
sparse or hashed, since Spark draws the ranges from the keys themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.tables import written

# monotonically_increasing_id() has the partition above these bits and the row's place below.
PLACE_BITS = 33


def dense_sequence(df: DataFrame, order_by: Sequence[str], out_col: str) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order_by`` order, which must be total (no two rows tie)."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    placed = written(ordered.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_at", PLACE_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition, so broadcasting is safe.
    numbered = placed.join(F.broadcast(offsets), "_range")
    place = F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1)
    return numbered.withColumn(out_col, F.col("_offset") + place + 1).drop("_at", "_range", "_offset")
