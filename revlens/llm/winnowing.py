"""Document fingerprints by winnowing.

Every run of ``GRAM`` tokens is hashed. Of each window of ``WINDOW`` such runs the
one with the least hash is kept, the rightmost on ties, with its position. Two
texts that share ``GRAM + WINDOW - 1`` tokens in a row therefore share a kept hash,
and texts that share nothing shorter than ``GRAM`` tokens share none but by
chance. Tokens are words, cut after 16 characters so that text without spaces has
tokens as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored
from revlens.operators.ordering import dense_sequence

GRAM = 4
WINDOW = 12
_PLACES = 1 << 31


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often and deep ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column) -> Column:
    """The kept hashes of a text as ``hash * 2**31 + 2**31 - 1 - position``, in order of position."""

    def runs(tokens: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(tokens) - GRAM, F.lit(0)))
        return F.transform(places, lambda i: F.hash(F.slice(tokens, i + 1, GRAM)).cast("long") * _PLACES + (_PLACES - 1) - i)

    def least(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(1)))
        return F.array_distinct(F.transform(places, lambda i: F.array_min(F.slice(hashes, i, WINDOW))))

    def kept(tokens: Column) -> Column:
        return F.when(F.size(tokens) == 0, F.array().cast("array<bigint>")).otherwise(_with(runs(tokens), least))

    tokens = F.regexp_extract_all(text, F.lit(r"\S{1,16}"), F.lit(0))
    return _with(F.transform(tokens, lambda t: F.xxhash64(t)), kept)


def kept_hashes(kept: Column) -> Column:
    """The distinct hashes of a winnowed text, without their positions."""
    return F.array_distinct(F.transform(kept, lambda k: F.shiftright(k, 31)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of distinct hashes; 1 if both are empty."""
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - both
    return F.when(total == 0, 1.0).otherwise(both / total)


def as_text(kept: Column) -> Column:
    """Fingerprint in writing: ``hash:position`` in hexadecimal, space-separated."""
    part = lambda k: F.concat(F.lower(F.hex(F.shiftright(k, 31).bitwiseAND(0xFFFFFFFF))), F.lit(":"), F.lower(F.hex(F.lit(_PLACES - 1) - k.bitwiseAND(_PLACES - 1))))
    return F.array_join(F.transform(kept, part), " ")


def _following(ids: DataFrame) -> DataFrame:
    """``id, next`` for distinct ids in ascending order; the first follows the last.

    Ids are numbered by ranges, so sparse and hashed ones are ordered on many tasks as well.
    """
    placed = stored(dense_sequence(ids.select("id"), ["id"], "place"), "id_order")
    before = F.when(F.col("place") == 1, placed.count()).otherwise(F.col("place") - 1)
    return placed.join(placed.select(before.alias("place"), F.col("id").alias("next")), "place").select("id", "next")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare.

    The edited copy has its last quarter (rounded down) replaced by as many
    characters from the start of the next document by ``doc_id``; the first
    document follows the last. Returns ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per input row. Null texts
    count as empty; a null id comes first. Rows that share an id have the same
    next document, and as the next document of another they count once, with the
    text that sorts first.
    """
    missing = F.lit(-(1 << 63))
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), missing).alias("id"), text.alias("text"))
    sizes = texts.groupBy("id").agg(F.max(F.length("text")).alias("chars"))
    order = _following(sizes.select("id")).join(sizes, "id").select(F.col("id").alias("before"), "next", "chars")
    texts = texts.withColumn("kept", winnow(F.col("text")))
    lent = texts.join(order, texts["id"] == order["next"]).select("before", F.expr("substring(text, 1, chars div 4)").alias("head"), kept_hashes(F.col("kept")).alias("next_hashes"))
    lent = lent.groupBy("before").agg(F.min(F.struct("head", "next_hashes")).alias("lent"))
    pairs = texts.join(lent, texts["id"] == lent["before"])
    edited = F.expr("concat(substring(text, 1, length(text) - length(text) div 4), substring(lent.head, 1, length(text) div 4))")
    pairs = pairs.select("id", "text", "kept", "lent", edited.alias("edited")).withColumn("edited_kept", winnow(F.col("edited")))
    own, changed = kept_hashes(F.col("kept")), kept_hashes(F.col("edited_kept"))
    return pairs.select(
        F.nullif("id", missing).alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        "edited",
        as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("lent.next_hashes")).alias("near_next"),
    )
