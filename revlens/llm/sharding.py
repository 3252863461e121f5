"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank,
as a fraction of its source's size, spreads every source evenly over the range
from 0 to 1; ordered by that fraction the sources interleave in proportion, and
equal cuts of the order are shards with the corpus's own mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import ranked, share_of, stored

ROW_BYTES = 16


def interleaved_shards(documents: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Deal documents into ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id, source, size, text_crc32, shard, slot``: ``size`` is the
    text's UTF-8 bytes plus 16, ``slot`` the position in the shard from 0. Null
    texts count as empty, a null source is a source of its own, and repeated
    rows are dealt like any others. Empty input gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.concat(F.when(F.col("source").isNull(), "").otherwise("="), F.coalesce("source", F.lit(""))).alias("_stratum"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("_shuffled", share_of(F.lit(seed), "doc_id", "text_crc32"))
    rows = stored(rows, "shard_rows")
    total = rows.count()
    ties = ["doc_id", "text_crc32", "size"]
    rows = ranked(rows, "_rank", ["_stratum"], "_shuffled", ties, total)
    sizes = rows.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    rows = rows.join(sizes, "_stratum").withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
    rows = ranked(rows, "_at", [], "_fraction", ["_stratum", "_rank"], total)
    return rows.select(
        "doc_id", "source", "size", "text_crc32", F.expr(f"int((_at * {shards}) div {max(total, 1)})").alias("shard"), "_at"
    ).select(
        "doc_id", "source", "size", "text_crc32", "shard",
        F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"),
    )
