"""Packing of tokenised documents into fixed-length training sequences.

A document longer than a sequence fills whole sequences; what is left over has
to share one. That is the cutting-stock problem: which patterns of lengths fill
a sequence, and how often is each used? Lengths are counted in units of
``UNIT`` tokens, so the problem has the same size for any corpus. Column
generation solves its linear program: the simplex prices give each length a
value, and a knapsack over those values finds the next pattern worth adding.
The pattern counts are rounded down, the few pieces left are packed largest
first, and the pieces of each length, ranked in a shuffled order, fill the
patterns' places.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import encoder_of, read_word_vocabulary
from revlens.llm.tables import ranked, share_of, stored
from revlens.llm.words import slices

SEQUENCE_TOKENS = 2048
UNIT = 8
END_ID = 1
#: A pattern joins the program only if it is worth this share more than a sequence.
PRICE_TOLERANCE = 1e-3
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def word_vocabulary_path(folder: str | None = None) -> str:
    """The lower-case word vocabulary in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The most valuable multiset of lengths 1 to ``len(values)`` that fits (knapsack by dynamic programming)."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        lengths = min(room, len(values))
        options = values[:lengths] + best[room - 1 :: -1][:lengths]
        taken[room] = int(options.argmax())
        best[room] = options[taken[room]]
    pattern, room = Counter(), capacity
    while room > 0:
        length = int(taken[room]) + 1
        pattern[length] += int(values[length - 1] > 0)
        room -= length
    return float(best[capacity]), +pattern


def cutting_stock(demand: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Patterns of lengths and how many sequences use each, covering ``demand`` exactly."""
    lengths = sorted(size for size, n in demand.items() if n)
    row = {size: i for i, size in enumerate(lengths)}
    patterns = [Counter({size: capacity // size}) for size in lengths]
    inverse = np.diag([1.0 / (capacity // size) for size in lengths])
    uses = inverse @ np.array([float(demand[size]) for size in lengths])
    for _ in range(40 * len(lengths)):
        prices = np.zeros(max(lengths, default=0))
        prices[np.array(lengths) - 1] = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, capacity)
        if value <= 1 + PRICE_TOLERANCE:
            break
        column = np.zeros(len(lengths))
        for size, n in pattern.items():
            column[row[size]] = n
        change = inverse @ column
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        if not np.isfinite(ratios[leaves]):
            break
        uses = np.maximum(uses - ratios[leaves] * change, 0)
        uses[leaves] = ratios[leaves]
        inverse[leaves] /= change[leaves]
        others = np.arange(len(lengths)) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
        patterns[leaves] = pattern
    left, plan = Counter(demand), []
    for pattern, use in sorted(zip(patterns, uses, strict=True), key=lambda p: -p[1]):
        times = min([int(use + 1e-6), *(left[size] // n for size, n in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            left.subtract({size: n * times for size, n in pattern.items()})
    while left := +left:
        pattern, room = Counter(), capacity
        for size in sorted(left, reverse=True):
            n = min(left[size], room // size)
            if n:
                pattern[size], room = n, room - n * size
        times = min(left[size] // n for size, n in pattern.items())
        plan.append((pattern, times))
        left.subtract({size: n * times for size, n in pattern.items()})
    return plan


def cut_documents(documents: DataFrame, vocabulary_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts, add the end id, and cut after every ``tokens`` ids."""
    shared = documents.sparkSession.sparkContext.broadcast(read_word_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in slices(batches):
            ids, offsets = encoder.encode(batch.column("text"))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = np.append(ids[a:b], END_ID).astype("<u4")
                for start in range(0, len(own), tokens):
                    piece = own[start : start + tokens]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(own)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_documents(documents: DataFrame, vocabulary_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of at most ``tokens`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. ``start`` and ``length`` are in tokens of the
    document, whose last token is the end id; ``offset`` is the place in the
    sequence. A null or empty text is its end id alone. Repeated rows are packed
    each on its own, also where they share an id. Empty input gives no rows.
    """
    unit = min(UNIT, tokens)
    pieces = cut_documents(documents, vocabulary_path, tokens)
    pieces = stored(pieces.withColumn("_units", F.ceil(F.col("length") / unit)), "packing_pieces")
    demand = {r["_units"]: r["count"] for r in pieces.groupBy("_units").count().collect()}  # one row per length in units
    plan = cutting_stock(demand, tokens // unit)
    places: dict[int, list[tuple[int, int, int]]] = {size: [] for size in demand}
    dealt, sequences = Counter(), 0
    for pattern, times in plan:
        for size, n in pattern.items():
            places[size].append((dealt[size], sequences, n))
            dealt[size] += n * times
        sequences += times

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {size: np.array(rows, np.int64).T for size, rows in places.items()}
        for batch in batches:
            units, rank = (batch.column(c).to_numpy() for c in ("_units", "_rank"))
            sequence = np.zeros(len(batch), np.int64)
            for size in np.unique(units):
                own = units == size
                first, base, copies = tables[int(size)]
                at = np.searchsorted(first, rank[own], "right") - 1
                sequence[own] = base[at] + (rank[own] - first[at]) // copies[at]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence)], [*batch.schema.names, "sequence_id"])

    pieces = pieces.withColumn("_share", share_of("doc_id", "start", "ids_crc32"))
    pieces = ranked(pieces, "_rank", ["_units"], "_share", ["doc_id", "start", "ids_crc32"], sum(demand.values()))
    schema = f"{PIECES}, _units long, _rank long"
    pieces = pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "_units", "_rank")
    placed = pieces.mapInArrow(place, f"{schema}, sequence_id long")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_units"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
