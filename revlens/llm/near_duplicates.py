"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is a weighted set of shingles (runs of five words). A shingle weighs
its count times its inverse document frequency. Improved consistent weighted
sampling draws one shingle per hash function such that two documents draw the
same one with a probability equal to their weighted Jaccard similarity. Draws
are grouped into bands; texts that agree on a whole band share a bucket.

Every text is first compared, on the full weighted sets, with the leader of each of
its buckets: the text that shares the most buckets with others, which for copies that
were edited independently is their original. That settles large groups of copies at a
cost of their size, not its square. What remains are texts unlike their leader. Each of
them is compared with all texts of the same leader that can still be similar to it: the
distance 1 - similarity is a metric, so two texts whose distances from the leader differ
by more than the limit can't be. Large groups are compared in blocks of bounded size, on
many tasks, and each block reports only the links that join its texts into classes.

Frequent shingles weigh at least three quarters of rare ones. Without that floor a
large group of near copies would make its own shingles frequent, hence light, and
drift apart. Document frequencies are counted over the whole table for classes of
shingles, 2 million in all, so their number doesn't grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import accumulated, stored
from revlens.llm.words import Words, counted, find_words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: A shingle class in at least this share of the documents is frequent. There are at most (mean shingles per document) / COMMON of them.
COMMON = 0.005
CLASS_BITS = 21
WEIGHT_STEPS = 64
#: Texts of one leader are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1 << 20
_BLOCK = 1 << 15
_SLICE_BYTES = 1 << 20


def _gamma_quantiles(steps: int = 1 << 16) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, from its distribution function 1 - (1 + x) exp(-x)."""
    x = np.concatenate([np.geomspace(1e-5, 0.01, 20_000), np.linspace(0.01, 25, 400_000)[1:]])
    return np.interp((np.arange(steps) + 0.5) / steps, -np.expm1(-x) - x * np.exp(-x), x).astype(np.float32)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, shingle and count; a text of one to four words is a single shingle."""
    grams, inside = words.grams(SHINGLE_WORDS)
    starts, doc = np.flatnonzero(inside), words.doc()
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    lone = np.zeros(len(short), np.uint64)
    for place in range(SHINGLE_WORDS - 1):
        has = sizes[short] > place
        lone[has] = mix(lone[has] + words.hash[words.first[short[has]] + place])
    return counted(np.concatenate([doc[starts], short]), np.concatenate([grams[starts], lone]))


def shingle_class(shingle: np.ndarray) -> np.ndarray:
    """The class of each 48-bit shingle."""
    return (shingle >> np.uint64(48 - CLASS_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per shingle class in a partition; different shingles of one document count apart."""
    docs = np.zeros(1 << CLASS_BITS, np.int64)
    for batch in slices(batches):
        found, times = np.unique(shingle_class(shingles(find_words(batch.column("text")))[1]), return_counts=True)
        docs[found] += times
    found = np.flatnonzero(docs)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(docs[found])], ["class", "docs"])


def frequent_classes(texts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle classes in a share of ``COMMON`` or more of the documents, sorted, and their weights in steps."""
    found = texts.select("text").mapInArrow(_frequencies, "class int, docs long")
    found = found.groupBy("class").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= max(2, COMMON * total))
    rows = sorted(map(tuple, found.collect()))  # bounded, see COMMON and CLASS_BITS
    rarity = [math.log(max(total / docs, 1)) / math.log(1 / COMMON) for _, docs in rows]
    weights = [round(WEIGHT_STEPS * (0.75 + 0.25 * min(1, r))) for r in rarity]
    return np.array([c for c, _ in rows], np.int64), np.array(weights, np.int64)


def _weights(shingle: np.ndarray, times: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    steps = np.full(1 << CLASS_BITS, WEIGHT_STEPS, np.uint8)
    steps[frequent[0]] = frequent[1]
    return steps[shingle_class(shingle)] * times.astype(np.int64)


def sample(shingle: np.ndarray, weight: np.ndarray, first: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """One weighted draw per hash function (columns) for each set, whose shingles begin at ``first``.

    The least sampling value stands for the shingle and the level of its weight
    that it was drawn at: it depends on nothing else.
    """
    logs = np.log(quantiles)
    light = np.flatnonzero(weight != WEIGHT_STEPS)
    log_weight = np.log(weight[light] / WEIGHT_STEPS).astype(np.float32)
    out = np.zeros((len(first), BANDS * ROWS), np.float32)
    for k in range(BANDS * ROWS):
        x = (shingle + np.uint64(0x9E3779B97F4A7C15 * (k + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        rate = quantiles[x >> np.uint64(48)]
        shift = (x >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        level = np.zeros(len(x), np.float32)
        level[light] = np.floor(log_weight / rate[light] + shift[light])
        value = logs[x >> np.uint64(16) & np.uint64(0xFFFF)] - rate * (level - shift + np.float32(1))
        out[:, k] = np.minimum.reduceat(value, first)
    return out


def _signatures(frequent: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiles = _gamma_quantiles()
        for batch in slices(batches, size=_SLICE_BYTES):
            doc, shingle, times = shingles(find_words(batch.column("text")))
            weight = _weights(shingle, times, frequent)
            owner, first = np.unique(doc, return_index=True)
            drawn, ends = [], np.append(first, len(doc))
            at = 0
            while at < len(owner):
                to = max(int(np.searchsorted(ends, ends[at] + _BLOCK, "right")) - 1, at + 1)
                own = slice(ends[at], ends[to])
                drawn.append(sample(shingle[own], weight[own], first[at:to] - ends[at], quantiles))
                at = to
            bits = np.concatenate(drawn or [np.zeros((0, BANDS * ROWS), np.float32)]).view(np.uint32).astype(np.uint64)
            keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(owner), 0)
            for row in range(ROWS):
                keys = mix(keys + bits[:, row::ROWS])
            bands = pa.ListArray.from_arrays(np.arange(len(owner) + 1, dtype=np.int32) * BANDS, keys.reshape(-1).astype(np.int64))
            columns = [batch.column("node").take(pa.array(owner)), bands]
            yield pa.RecordBatch.from_arrays(columns, ["node", "bands"])

    return run


def _sets(frequent: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE_BYTES):
            doc, shingle, times = shingles(find_words(batch.column("text")))
            weight = _weights(shingle, times, frequent)
            owner, first = np.unique(doc, return_index=True)
            ends = np.append(first, len(doc)).astype(np.int32)
            parts = [(shingle >> np.uint64(16)).astype(np.uint32), weight.astype(np.uint32)]
            data = [pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends * p.itemsize), pa.py_buffer(p)]) for p in parts]
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(owner)), *data], ["node", "shingles", "weights"])

    return run


def weighted_jaccard(a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray) -> float:
    """Sum of the lesser weights over sum of the greater ones."""
    _, left, right = np.intersect1d(a, b, return_indices=True)
    both = int(np.minimum(a_weights[left], b_weights[right]).astype(np.int64).sum())
    return both / (int(a_weights.astype(np.int64).sum()) + int(b_weights.astype(np.int64).sum()) - both)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [[np.frombuffer(x.as_buffer(), kind) for x in batch.column(c)] for c, kind in (("s1", "u4"), ("w1", "u4"), ("s2", "u4"), ("w2", "u4"))]
        found = pa.array([weighted_jaccard(*pair) for pair in zip(*sides, strict=True)], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("leader"), found], ["node", "leader", "similarity"])


def joining_links(sets: list[tuple[np.ndarray, np.ndarray]], matched: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links of ``similarity`` or more that join the sets into classes, as places in ``sets``.

    ``matched`` marks sets that are in one class already. Each of the others is
    compared with all sets, unless it has joined the matched ones by its turn.
    """
    sizes = np.array([len(shingle) for shingle, _ in sets])
    kinds, ids = np.unique(np.concatenate([shingle for shingle, _ in sets]), return_inverse=True)
    weights = np.concatenate([weight for _, weight in sets]).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    totals = np.add.reduceat(weights, first[:-1])
    label = np.where(matched, -1, np.arange(len(sets)))
    own = np.zeros(len(kinds), np.int64)
    links = []
    for at in np.flatnonzero(~matched):
        if label[at] == -1 or (label == label[at]).all():
            continue
        mine = slice(first[at], first[at + 1])
        own[ids[mine]] = weights[mine]
        both = np.add.reduceat(np.minimum(own[ids], weights), first[:-1])
        own[ids[mine]] = 0
        near = np.flatnonzero((both >= similarity * (totals + totals[at] - both)) & (label != label[at]))
        joined, partners = np.unique(label[near], return_index=True)
        links += [(int(at), int(near[p])) for p in partners]
        together = np.append(joined, label[at])
        label[np.isin(label, together)] = together.min()
    return links


def _compare_blocks(similarity: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, near = group.column("node").to_numpy(), group.column("similarity").to_numpy() >= similarity
        sets = [
            (np.frombuffer(s.as_buffer(), "u4"), np.frombuffer(w.as_buffer(), "u4"))
            for s, w in zip(group.column("shingles"), group.column("weights"), strict=True)
        ]
        found = joining_links(sets, near, similarity)
        return pa.table({"node": pa.array([node[a] for a, _ in found], pa.int64()), "leader": pa.array([node[b] for _, b in found], pa.int64())})

    return run


def links_beside_leaders(judged: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``node, leader`` links among the texts of each leader of which at least one isn't similar to it.

    ``judged`` has ``node, leader, similarity``.
    """
    groups = judged.groupBy("leader").agg(F.count(F.lit(1)).alias("_texts"), F.min("similarity").alias("_least"))
    groups = groups.where((F.col("_texts") > 1) & (F.col("_least") < similarity)).select("leader")
    sizes = sets.select("node", F.expr("length(shingles) div 4").cast("long").alias("size"))
    rows = stored(judged.join(groups, "leader", "left_semi").join(sizes, "node"), "open_groups")
    rows = accumulated(rows, ["leader"], "similarity", ["node"], "size", rows.count())
    rows = rows.select("leader", "node", "similarity", F.expr(f"cast(_before div {BLOCK_SHINGLES} as int)").alias("block"))
    rows = stored(rows, "blocks")
    spans = rows.groupBy("leader", "block").agg(F.min("similarity").alias("least"), F.max("similarity").alias("most"))
    low = spans.select("leader", F.col("block").alias("low"), F.col("least").alias("_least"), F.col("most").alias("_most"))
    high = spans.select("leader", F.col("block").alias("high"), F.col("least").alias("_from"))
    pairs = low.join(high, "leader").where((F.col("low") <= F.col("high")) & (F.col("_least") < similarity) & (F.col("_from") - F.col("_most") <= 1 - similarity + 1e-9))
    pairs = pairs.select("leader", "low", "high")
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    cells = rows.join(sides, ["leader", "block"]).join(sets, "node")
    return cells.groupBy("leader", "low", "high").applyInArrow(_compare_blocks(similarity), "node long, leader long")


def classes(links: DataFrame) -> DataFrame:
    """Connected components of ``node, leader`` links: ``node, label``, the least node of each component."""
    both = links.select("node", F.col("leader").alias("other"))
    both = stored(both.union(both.select("other", "node")).distinct(), "links")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label"))
    while True:
        labels = stored(labels, "labels")
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("_near"))
        joined = labels.join(near, "node").select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        joined = stored(joined.join(jump, "label").select("node", "_old", F.least("label", "_next").alias("label")), "labels")
        if joined.where("label != _old").isEmpty():
            return joined.select("node", "label")
        labels = joined.select("node", "label")


def text_digest() -> Column:
    """The same number for equal texts; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _classed(documents: DataFrame, similarity: float) -> DataFrame:
    """One row per document: ``doc_id, node, _class``, where ``node`` is the digest of its text."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text_digest().alias("node"))
    names = stored(texts.select("doc_id", "node"), "text_names")
    frequent = frequent_classes(texts, names.count())
    signed = stored(texts.select("node", "text").mapInArrow(_signatures(frequent), "node long, bands array<long>"), "signatures")
    signed = signed.dropDuplicates(["node"])
    buckets = signed.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    buckets = stored(buckets.join(shared, "bucket"), "buckets")
    central = buckets.groupBy("node").agg(F.sum("texts").alias("central"))
    central = stored(central, "shared_texts")
    holders = names.join(central, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    holds = texts["doc_id"].eqNullSafe(holders["doc_id"]) & (texts["node"] == holders["node"])
    sets = texts.join(holders, holds, "left_semi").select("node", "text")
    sets = sets.mapInArrow(_sets(frequent), "node long, shingles binary, weights binary")
    sets = stored(sets.dropDuplicates(["node"]), "shingle_sets")
    members = buckets.select("node", "bucket").join(central, "node")
    leaders = members.groupBy("bucket").agg(F.max(F.struct("central", "node"))["node"].alias("leader"))
    pairs = members.join(leaders, "bucket").where("node != leader").select("node", "leader").distinct()
    pairs = pairs.join(sets.selectExpr("node", "shingles s1", "weights w1"), "node")
    pairs = pairs.join(sets.selectExpr("node leader", "shingles s2", "weights w2"), "leader")
    judged = stored(pairs.mapInArrow(_compare, "node long, leader long, similarity double"), "similarities")
    links = judged.where(F.col("similarity") >= similarity).select("node", "leader")
    links = links.union(links_beside_leaders(judged, sets, similarity))
    labelled = names.join(classes(links), "node", "left")
    return labelled.select("doc_id", "node", F.coalesce("label", "node").alias("_class"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose weighted Jaccard similarity is ``similarity`` or more.

    Returns one row per input row: ``doc_id, class_id, class_docs``, where
    ``class_id`` is the least id of the class. Equal texts are in one class, null
    and empty texts in another; a text of one to four words is one shingle.
    Repeated ids are grouped by their texts. Empty input gives no rows.
    """
    labelled = _classed(documents, similarity)
    sizes = labelled.groupBy("_class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_docs"))
    return labelled.join(sizes, "_class").select("doc_id", "class_id", "class_docs")


def first_of_each_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, node`` of one document per class: the least id, and the digest of its text (see ``text_digest``).

    Ids may be null or shared by different texts; a null id counts as the greatest.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_null"), "doc_id", "node")).alias("first")
    return _classed(documents, similarity).groupBy("_class").agg(first).select("first.doc_id", "first.node")
