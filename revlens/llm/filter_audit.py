"""What document filters remove, alone and in every order of application.

Each part of a corpus keeps one sorted list per filter with the ids of the
documents that fail it, cut into ranges of ids. Merging the lists of a range tells
how many documents fail each combination of filters: where one list runs ahead of
all others, the merge gallops past the whole run instead of looking at every id.
Sizes of unions and differences, and with them the effect of a filter after any
others, are sums of those counts.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 16
#: Filters that one audit can take: their orders number 720 and are joined as a table.
MOST_FILTERS = 6


def text_rules() -> dict[str, Column]:
    """Failure conditions on ``text``: few words, repeated words, capitals, symbols."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.length("text") * 5,
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def gallop(ids: Sequence[int], at: int, bound: int) -> int:
    """The first place from ``at`` on whose id is ``bound`` or more: doubling steps, then halving ones."""
    step = 1
    while at + step < len(ids) and ids[at + step] < bound:
        at, step = at + step, 2 * step
    low, high = at, min(at + step, len(ids))
    while low < high:
        middle = (low + high) // 2
        if ids[middle] < bound:
            low = middle + 1
        else:
            high = middle
    return low


def combinations(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids are in each combination of sorted lists; list ``k`` is bit ``k`` of a combination."""
    found: Counter[int] = Counter()
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if len(ids)]
    heapq.heapify(heads)
    while heads:
        least, holders = heads[0][0], []
        while heads and heads[0][0] == least:
            holders.append(heapq.heappop(heads)[1:])
        run = 1
        if len(holders) == 1:
            k, at = holders[0]
            run = (gallop(lists[k], at, heads[0][0]) if heads else len(lists[k])) - at
        found[sum(1 << k for k, _ in holders)] += run
        for k, at in holders:
            if at + run < len(lists[k]):
                heapq.heappush(heads, (lists[k][at + run], k, at + run))
    return found


def posting_lists(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per ``part`` and range of ids: the number of ``docs`` and, for each flag in ``names``, the sorted ids that have it."""
    listed = lambda name: F.array_sort(F.collect_set(F.when(F.col(name), F.col("id")))).alias(name)
    ranges = rows.groupBy("part", F.shiftright("id", RANGE_BITS).alias("range"))
    return ranges.agg(F.size(F.collect_set("id")).cast("long").alias("docs"), *map(listed, names))


def _merge(names: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, mask, docs = [], [], []
            for row in range(len(batch)):
                found = combinations([batch.column(name)[row].values.to_numpy() for name in names])
                found[0] = batch.column("docs")[row].as_py() - found.total()
                part += [batch.column("part")[row].as_py()] * len(found)
                mask += found.keys()
                docs += map(int, found.values())
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array(mask, pa.int64()), pa.array(docs, pa.int64())], ["part", "mask", "docs"])

    return run


def failures(documents: DataFrame, rules: Mapping[str, Column], copies: str, labels: DataFrame) -> DataFrame:
    """``part, id`` and one flag per filter, ``good`` and ``toxic`` for every document.

    ``copies`` names the filter that documents fail whose text occurs under a
    smaller id anywhere in the table. Only the first document of each text is looked
    up again, by its own id, so many copies of one text never meet in a join.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = texts.select("id", "part", F.unhex(F.md5("text")).alias("_digest"), *(rule.alias(name) for name, rule in rules.items()))
    rows = stored(rows, "filter_flags")
    first = rows.groupBy("_digest").agg(F.min("id").alias("id")).withColumn("_first", F.lit(True))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(first, ["id", "_digest"], "left").join(marked, "id", "left")
    return rows.select("id", "part", *rules, F.col("_first").isNull().alias(copies), "good", "toxic")


def audit(rows: DataFrame, filters: Sequence[str]) -> DataFrame:
    """The effect of each filter at each step of every order, per part.

    ``rows`` are those of ``failures``. Returns ``part, filter_order, step, kept,
    removed, redundant, unique_fails, good_lost, toxic_lost, shapley``: documents
    left after the step, removed by it, failing its filter but gone before, failing
    no other filter, removed with a good label, removed with a toxic one, and the
    filter's removals summed over all orders. Rows that share an id within a part
    are one document, which fails what any of them fails; a null id is the least of
    all. Missing labels are neither good nor toxic. Texts may be null, empty or of
    any length. Empty input gives no rows.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"an audit takes {MOST_FILTERS} filters at most, not {len(filters)}")
    names = [*filters, "good", "toxic"]
    lists = stored(posting_lists(rows, names), "posting_lists")
    counts = lists.mapInArrow(_merge(names), "part string, mask long, docs long").groupBy("part", "mask").agg(F.sum("docs").alias("docs"))
    every, good, toxic = (1 << len(filters)) - 1, 1 << len(filters), 2 << len(filters)
    steps = counts.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(every))))
    steps = steps.withColumn("own", F.explode(F.array(*(F.lit(1 << k) for k in range(len(filters)))))).where("before & own = 0")
    docs = lambda condition: F.sum(F.when(F.expr(condition), F.col("docs")).otherwise(0))
    gone = "mask & own != 0 AND mask & before = 0"
    steps = steps.groupBy("part", "own", "before").agg(
        docs("mask & (own | before) = 0").alias("kept"),
        docs(gone).alias("removed"),
        docs("mask & own != 0 AND mask & before != 0").alias("redundant"),
        docs(f"{gone} AND mask & {good} != 0").alias("good_lost"),
        docs(f"{gone} AND mask & {toxic} != 0").alias("toxic_lost"),
    )
    orders = [
        ("".join(order), step + 1, 1 << filters.index(name), sum(1 << filters.index(earlier) for earlier in order[:step]))
        for order in permutations(filters)
        for step, name in enumerate(order)
    ]
    orders = rows.sparkSession.createDataFrame(orders, "filter_order string, step int, own int, before int")
    alone = steps.groupBy("part", "own").agg(
        F.sum(F.when(F.col("before") + F.col("own") == every, F.col("removed")).otherwise(0)).alias("unique_fails"),
        F.sum(F.expr(f"removed * factorial(bit_count(before)) * factorial({len(filters) - 1} - bit_count(before))")).alias("shapley"),
    )
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return steps.join(alone, ["part", "own"]).join(F.broadcast(orders), ["own", "before"]).select(columns)
