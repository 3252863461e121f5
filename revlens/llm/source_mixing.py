"""A training mix in which every source gets its target share of the words.

Weighted fair queueing decides what the mix takes, and in which order. The
documents of each source queue in a seeded shuffle. A document's virtual finish
time is the number of its source's words up to its end, divided by the source's
target: all sources reach time 1 together, just when the word budget is spent.
Ordered by finish time, the queues merge into one stream, which is cut at the
budget. A source whose target exceeds its size queues again, up to a given number
of times. A document that reaches beyond its source's target is served in packets
of some words, so one long document can't throw a small source off its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import accumulated, share_of, stored

WORD = r"[^\x20\x09-\x0D]+"
#: How often the mix may take a document.
EPOCHS = 3
PACKET_WORDS = 64


def _named(source: str = "source") -> Column:
    """A source as a key that is never null: null is a source of its own."""
    return F.concat(F.when(F.col(source).isNull(), "").otherwise("="), F.coalesce(source, F.lit("")))


def word_targets(sizes: DataFrame, budget: int, epochs: int = EPOCHS) -> DataFrame:
    """Share ``budget`` words among sources by ``weight``; none gets over ``epochs`` times its ``source_size``.

    What a full source can't take is shared again by weight. In order of the weight
    that fills them, sources fill up as long as the level that the others would get
    rises, so its highest value is the level at which the whole budget is placed.
    A source without a positive weight gets 0. Adds the column ``target``.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    most = F.when(F.col("weight") > 0, F.col("source_size") * epochs)
    order = Window.orderBy((most / weight).asc_nulls_last(), "_source")
    filled = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("_level", (F.lit(budget) - filled) / F.when(weight.isNotNull(), waiting))
    level = F.max("_level").over(Window.partitionBy())
    return levels.withColumn("target", F.coalesce(F.least(most, weight * level), F.lit(0.0))).drop("_level")


def _queues(documents: DataFrame, weights: DataFrame, epochs: int, seed: int) -> tuple[DataFrame, int, int]:
    """Every document's place in its source's queue, the number of documents and that of their words."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        _named().alias("_source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(text).alias("_text"),
    ).withColumn("_shuffled", share_of(F.lit(seed), "doc_id", "_text"))
    rows = stored(rows, "mix_sizes")
    total, words = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = weights.groupBy(_named().alias("_source")).agg(F.sum("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size")).join(weights, "_source", "left")
    queued = accumulated(rows, ["_source"], "_shuffled", ["doc_id", "_text"], "size", total)
    queued = queued.join(word_targets(sizes, words, epochs), "_source")
    columns = ["doc_id", "source", "_source", "size", "source_size", "target", "_place", "_before"]
    return stored(queued.select(columns), "mix_queues"), total, words


def _served(queued: DataFrame, total: int, words: int, epochs: int) -> DataFrame:
    """Merge the queues by virtual finish time and cut the stream at ``words`` words."""
    start = F.col("epoch") * F.col("source_size") + F.col("_before")
    turns = queued.where("size > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    turns = turns.withColumn("_start", start).where("_start < target")
    packet = F.when(F.col("_start") + F.col("size") > F.col("target"), F.lit(PACKET_WORDS)).otherwise(F.col("size"))
    turns = turns.withColumn("_packet", packet).withColumn("first_word", F.explode(F.expr("sequence(0L, size - 1, _packet)")))
    turns = turns.withColumn("words", F.least("_packet", F.col("size") - F.col("first_word")))
    turns = turns.where("_start + first_word < target")
    turns = turns.withColumn("finish", (F.col("_start") + F.col("first_word") + F.col("words")) / F.col("target"))
    turns = turns.withColumnRenamed("_place", "_queued").drop("_before", "_start", "_packet")
    merged = accumulated(turns, [], "finish", ["_source", "_queued", "epoch", "first_word"], "words", total)
    merged = merged.where(F.col("_before") < words).withColumn("words", F.least("words", F.lit(words) - F.col("_before")))
    return merged.withColumnRenamed("_before", "position").drop("_place")


def mix_order(documents: DataFrame, weights: DataFrame, epochs: int = EPOCHS, seed: int = 17) -> DataFrame:
    """The mix as a stream as long as the corpus: what it takes of which document, in order of ``position``.

    ``weights`` has a positive ``weight`` per ``source``. Returns ``doc_id, source,
    epoch, first_word, words, position``: the mix takes ``words`` words of the
    document from ``first_word`` on and puts them behind ``position`` others.
    ``epoch`` counts a document's earlier turns.
    """
    queued, total, words = _queues(documents, weights, epochs, seed)
    return _served(queued, total, words, epochs).select("doc_id", "source", "epoch", "first_word", "words", "position")


def words_taken(documents: DataFrame, weights: DataFrame, epochs: int = EPOCHS, seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document.

    Returns one row per input row: ``doc_id, source, size, source_size, target,
    taken``. Null and empty texts have no words, so nothing is taken of them; a null
    source is a source of its own; repeated rows queue one behind the other. Texts
    may have any length. Empty input gives no rows. Equal input gives equal results.
    """
    queued, total, words = _queues(documents, weights, epochs, seed)
    taken = _served(queued, total, words, epochs).groupBy("_source", F.col("_queued").alias("_place")).agg(F.sum("words").alias("taken"))
    columns = ["doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")]
    return queued.join(taken, ["_source", "_place"], "left").select(columns)
