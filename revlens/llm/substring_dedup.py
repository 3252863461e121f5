"""Removal of passages that repeat anywhere in the corpus, by hashed windows of words.

Every repeat of at least ``min_words`` words consists of repeated windows of
exactly ``min_words`` words, so it is enough to find those.

1. Each window is anchored at its run of ``GRAM`` words with the least hash; equal
   windows have equal anchors, so a window whose anchor occurs once in the corpus
   is dropped without loss.
2. The windows that remain become two hashes, one for each half, and are dealt out
   in sorted ranges of even size.
3. In a sorted range, equal windows are neighbours. All but the first occurrence
   are repeats.

Before the windows are dealt out, each task settles the repeats among its own
documents, so that a passage found in a large part of the corpus sends a few
rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import Words, find_words, mix, slices, sliding_min

MIN_WORDS = 20
GRAM = 8
#: ``place`` is twice the number of the suffix's first word, plus one if the suffix is known to be a repeat.
SUFFIXES = "head long, tail long, doc_id long, place int"


def _anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of ``min_words`` words (hash above, position below), and the windows' first words."""
    _, inside = words.grams(min_words)
    starts = np.flatnonzero(inside)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    size = min(GRAM, min_words)
    grams, _ = words.grams(size)
    grams = grams & ~np.uint64(0xFFFF) | np.arange(len(grams)).astype(np.uint64) & np.uint64(0xFFFF)
    return sliding_min(grams, min_words - size + 1)[starts], starts


def _anchor_rows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            anchors, starts = _anchors(words, min_words)
            doc = words.doc()[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
            keys = pa.array((anchors[new] >> np.uint64(16)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([keys, batch.column("doc_id").take(pa.array(doc[new]))], ["anchor", "doc_id"])

    return run


def _settle(head: np.ndarray, tail: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes: whether each begins a run of equal ones, and whether it lies after that run's first."""
    first = np.ones(len(head), bool)
    first[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])
    leader = np.flatnonzero(first)[np.cumsum(first) - 1]
    return first, (doc != doc[leader]) | (at != at[leader])


def _suffix_rows(min_words: int):
    half = min_words // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            anchors, starts = _anchors(words, min_words)
            doc = words.doc()[starts]
            lists = batch.column("anchors")
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            repeated = lists.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
            own = mix(doc.astype(np.uint64)) + (anchors >> np.uint64(16))
            kept = np.isin(own, mix(owner.astype(np.uint64)) + repeated)
            starts, doc = starts[kept], doc[kept]
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()[doc]
            at = (starts - words.first[doc]).astype(np.int32)
            head, tail = (words.grams(n)[0] for n in (half, min_words - half))
            head, tail = head[starts].astype(np.int64), tail[starts + half].astype(np.int64)
            order = np.lexsort((at, ids, tail, head))
            later = np.zeros(len(order), bool)
            later[order] = _settle(head[order], tail[order], ids[order], at[order])[1]
            spread = mix(ids.astype(np.uint64)).astype(np.int64)
            columns = [np.where(later, spread, head), np.where(later, 0, tail), ids, 2 * at + later.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["head", "tail", "doc_id", "place"])

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted suffixes: the places of those that are not the first below their node."""
    last: list[np.ndarray] | None = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(c).to_numpy() for c in ("head", "tail", "doc_id", "place")]
        if last is not None:
            columns = [np.concatenate([a, b]) for a, b in zip(last, columns, strict=True)]
        head, tail, doc, place = columns
        first, later = _settle(head, tail, doc, place)
        found = later | (place % 2 == 1)
        found[: last is not None] = False
        leader = np.flatnonzero(first)[-1]
        last = [c[leader : leader + 1] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(place[found] // 2)], ["doc_id", "at"])


def _cut(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept_text, totals, removed = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if places.is_valid:
                    at = places.values.to_numpy()
                    edges = np.bincount(at, minlength=len(words) + min_words)[: len(words) + min_words]
                    edges = np.cumsum(edges)
                    edges[min_words:] -= edges[:-min_words].copy()
                    words = [*compress(words, (edges[: len(words)] == 0).tolist())]
                removed.append(totals[-1] - len(words))
                kept_text.append(b" ".join(words).decode())
            columns = [pa.array(kept_text, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            names = ["doc_id", "kept_text", "n_words", "n_removed"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return run


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word that a repeated window of ``min_words`` words covers.

    A window is repeated if the same words also start earlier: in a document
    with a smaller id, or further up in the same one. Windows are judged on the
    input. Returns one row per input row: ``doc_id, kept_text`` (the words left,
    joined by single spaces)``, n_words, n_removed``. Null and empty texts have
    no words. An id names one document: a row that repeats another's id and text
    is the same document, and rows that share an id but not their text are judged
    as one. A null id comes first. ``min_words`` is 2 at least.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = texts.mapInArrow(_anchor_rows(min_words), "anchor long, doc_id long")
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1").select("anchor")
    own = anchors.join(repeated, "anchor", "left_semi").groupBy(F.col("doc_id").alias("_id"))
    own = own.agg(F.collect_set("anchor").alias("anchors"))
    suffixes = texts.join(own, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "anchors")
    suffixes = suffixes.mapInArrow(_suffix_rows(min_words), SUFFIXES)
    subtrees = suffixes.repartitionByRange("head", "tail").sortWithinPartitions("head", "tail", "doc_id", "place")
    places = subtrees.mapInArrow(_repeats, "doc_id long, at int")
    nothing = F.lit(int(np.iinfo(np.int64).min))
    places = places.groupBy(F.nullif("doc_id", nothing).alias("_id")).agg(F.collect_set("at").alias("places"))
    marked = texts.join(places, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "places")
    return marked.mapInArrow(_cut(min_words), "doc_id long, kept_text string, n_words long, n_removed long")
