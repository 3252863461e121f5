"""Removal of boilerplate lines by a tree of line templates.

A fixed-depth tree sorts lines by their number of words, then by their leading
words, where a word with a digit in it counts as a variable. In a leaf, a word
that a good share of the lines has at a place belongs to the template; other
places are variable fields. Lines that recur in many documents, word for word or
by their template, are boilerplate and are dropped. Short lines, such as a closing
bracket, also recur by chance, and the more so the larger the corpus. They are only
boilerplate where a good share of a source's documents has them.

Copied documents don't count as recurrence. Documents are told apart by what is left
of them without their recurring lines. Where next to nothing is left, as in
copies with small edits, the recurring lines themselves stand for the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored

#: A template is boilerplate from this many different documents on.
MIN_DOCUMENTS = 10
#: A line of fewer characters is short.
SHORT_CHARS = 40
#: A short line is boilerplate if at least this share of a source's different documents has it.
SHORT_SHARE = 0.01
LEADING_WORDS = 3
#: A word belongs to the template if at least this share of the leaf's lines has it at its place.
FIXED_SHARE = 0.2
#: At least this share of a template's words is fixed.
MIN_FIXED = 0.6
#: A document with less than this share of its characters outside recurring lines is told apart by those lines.
MIN_OWN = 0.1


def _leaf(line: Column) -> Column:
    """Number of words and leading words of a line; null for a blank line."""
    line = F.trim(line)
    count = F.length(line) - F.length(F.translate(line, " ", "")) + 1
    leading = F.regexp_replace(F.substring_index(line, " ", LEADING_WORDS), r"\S*\d\S*", "0")
    return F.when(line != "", F.xxhash64(count, leading))


def _part(line: Column) -> Column:
    """A line's part in the digest of its document, small enough to sum; 0 for a blank line."""
    return F.when(F.trim(line) == "", 0).otherwise(F.shiftrightunsigned(F.xxhash64(F.trim(line)), 24))


def _row() -> Column:
    """Names a document by its id and text, as ids may be null or shared."""
    return F.xxhash64("doc_id", "text")


def boilerplate_lines(texts: DataFrame, documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row, at`` of every line that recurs in at least ``documents`` different documents.

    ``texts`` has ``doc_id, text, source``; a null source is a source of its own.
    """
    leaves = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), _leaf(line).alias("leaf")))
    places = texts.select(_row().alias("row"), F.xxhash64("text").alias("doc"), F.inline(F.filter(leaves, lambda p: p["leaf"].isNotNull())))
    places = stored(places, "line_leaves")
    busy = places.groupBy("leaf").agg(F.count_distinct("doc").alias("_n"), F.count("doc").alias("leaf_lines")).where(F.col("_n") >= documents)
    places = places.join(busy.drop("_n"), "leaf").groupBy("row").agg(F.collect_set(F.struct("at", "leaf", "leaf_lines")).alias("places"))
    joined = texts.withColumn("row", _row()).join(places, "row").withColumn("lines", F.split("text", "\n"))
    read = F.transform("places", lambda p: F.struct(p["at"], p["leaf"], p["leaf_lines"], F.trim(F.get("lines", p["at"])).alias("line")))
    sum_of = lambda part: F.aggregate("lines", F.lit(0).cast("long"), lambda done, line: done + part(line))
    whole, size = sum_of(_part), sum_of(lambda line: F.length(F.trim(line)))
    lines = joined.select("row", F.xxhash64("source").alias("source"), F.xxhash64("text").alias("doc"), size.alias("size"), whole.alias("whole"), read.alias("read"))
    lines = lines.select("row", "source", "doc", "size", "whole", F.inline("read"))

    words = lines.select("leaf", "leaf_lines", F.posexplode(F.split("line", " ")).alias("place", "word"))
    shared = words.groupBy("leaf", "leaf_lines", "place", "word").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= FIXED_SHARE * F.col("leaf_lines"))
    fixed = shared.groupBy("leaf").agg(F.collect_set(F.concat_ws(" ", "place", "word")).alias("fixed"))
    marked = F.transform(F.split("line", " "), lambda word, i: F.when(F.array_contains("fixed", F.concat_ws(" ", i, word)), word).otherwise("\u0000"))
    templates = lines.join(fixed, "leaf", "left").withColumn("template", marked)
    variable = F.size(F.filter("template", lambda word: word == "\u0000"))
    template = F.when(variable <= (1 - MIN_FIXED) * F.size("template"), F.xxhash64("leaf", "template"))
    ways = F.array_compact(F.array(F.xxhash64("line"), template))
    templates = templates.select("row", "source", "doc", "size", "whole", "at", _part(F.col("line")).alias("part"), F.length("line").alias("chars"), F.explode(ways).alias("template"))
    templates = stored(templates, "line_templates")

    often = templates.groupBy("template").agg(F.count_distinct("doc").alias("_n")).where(F.col("_n") >= documents)
    found = stored(templates.join(often, "template", "left_semi"), "recurring_lines")
    lines = found.groupBy("row", "size", "whole").agg(F.collect_set(F.struct("at", "part", "chars")).alias("lines"), F.min("template").alias("least"))
    total = lambda name: F.aggregate(F.col(f"lines.{name}"), F.lit(0).cast("long"), lambda done, x: done + x)
    own = F.when(F.col("size") - total("chars") >= MIN_OWN * F.col("size"), F.col("whole") - total("part")).otherwise(F.col("least"))
    found = found.join(lines.select("row", own.alias("own")), "row")
    holders = found.groupBy("template", "own").agg(F.min("source").alias("source"), F.max("chars").alias("chars"))
    holders = holders.groupBy("template", "source").agg(F.count(F.lit(1)).alias("_n"), F.max("chars").alias("chars"))
    sources = texts.groupBy(F.xxhash64("source").alias("source")).agg(F.count_distinct(F.xxhash64("text")).alias("_docs"))
    share = F.max(F.col("_n") / F.col("_docs"))
    often = holders.join(sources, "source").groupBy("template").agg(F.sum("_n").alias("_n"), F.max("chars").alias("chars"), share.alias("share"))
    often = often.where((F.col("_n") >= documents) & ((F.col("chars") >= SHORT_CHARS) | (F.col("share") >= SHORT_SHARE)))
    return found.join(often, "template", "left_semi").select("row", "at")


def drop_boilerplate(documents: DataFrame, least: int = MIN_DOCUMENTS, also: Sequence[str] = ()) -> DataFrame:
    """Drop lines that recur in at least ``least`` different documents from every whole text.

    Lines under ``SHORT_CHARS`` characters must also be in ``SHORT_SHARE`` of a source's documents.
    Returns one row per input row: ``doc_id, kept_text, n_lines, n_dropped`` and the
    columns named in ``also``.
    Lines end at newlines and are compared without outer spaces. Blank lines
    stay. A null or empty text stays as it is and counts as one line. Ids may be
    null or shared. An empty table gives no rows. A text of any length is read whole,
    as one row.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *also)
    places = boilerplate_lines(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source"), least).groupBy("row").agg(F.collect_set("at").alias("dropped"))
    joined = texts.withColumn("row", _row()).join(places, "row", "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("dropped", i))
    untouched = F.col("dropped").isNull()
    return joined.select(
        "doc_id",
        F.when(untouched, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.size(lines).alias("n_lines"),
        F.when(untouched, 0).otherwise(F.size("dropped")).alias("n_dropped"),
        *also,
    )
