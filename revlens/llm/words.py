"""Vectorised word work on Arrow batches of documents.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, exactly what ``bytes.split()`` yields. All words of a
slice of documents are hashed together with NumPy, so no Python code runs per
word. Hashes are polynomials modulo 2**64, which makes the hash of any run of
words a difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 15

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1B54A32D192ED03
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i up to ``count`` at least; the longest tables so far are kept."""
    if base not in _POWERS or len(_POWERS[base][0]) <= count:
        bits = max(20, count.bit_length())
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            table = np.ones(1 << bits, np.uint64)
            for k in range(bits):
                table[1 << k : 2 << k] = table[: 1 << k] * np.uint64(pow(b, 1 << k, 1 << 64))
            tables.append(table)
        _POWERS[base] = tables[0], tables[1]
    return _POWERS[base]


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``values[i] * base**i`` with a leading zero, and the inverse powers."""
    up, down = _powers(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, up[: len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return sums, down


@dataclass
class Words:
    """The words of some documents, in order.

    ``first[d]:first[d + 1]`` are the words of document ``d``; ``start`` and
    ``end`` are byte positions in ``data``; ``hash`` is one value per word.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def doc(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and whether each lies in one document.

        Position ``i`` is the run that starts at word ``i``.
        """
        n = len(self.hash)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        sums, down = _sums(self.hash, _WORD_BASE)
        runs = mix((sums[size:] - sums[:-size]) * down[: n - size + 1])
        last = np.repeat(self.first[1:], np.diff(self.first))[: n - size + 1]
        return runs, np.arange(size, n + 1) <= last


def counted(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each document, cut to 48 bits: document, value, times found; sorted."""
    codes, times = np.unique(doc.astype(np.uint64) << np.uint64(48) | values >> np.uint64(16), return_counts=True)
    return (codes >> np.uint64(48)).astype(np.int64), codes & np.uint64((1 << 48) - 1), times


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(texts: pa.Array, gaps: bool = False, hashed: bool = True) -> Words:
    """Find the words of a string column, and hash them unless ``hashed`` is false.

    With ``gaps``, each word takes the white space before it along, and white
    space at the end of a document is a word of its own, so that nothing is lost.
    """
    data, offsets = text_buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if gaps:
        end = np.union1d(end, offsets[1:][np.diff(offsets) > 0])
        start = np.concatenate([[0], end[:-1]]) if len(end) else end
    first = np.searchsorted(start, offsets)
    if not hashed:
        return Words(data, offsets, first, start, end, np.zeros(0, np.uint64))
    sums, down = _sums(_BYTE_VALUES[data], _BYTE_BASE)
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(data, offsets, first, start, end, hashes)


def whole_texts(texts: pa.Array) -> Words:
    """Each text that isn't empty as one word."""
    data, offsets = text_buffers(texts)
    start, end = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0]
    sums, down = _sums(_BYTE_VALUES[data], _BYTE_BASE)
    hashed = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, hashed)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``size`` bytes of text (one document at
    least) and ``SLICE_ROWS`` documents."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        at = 0
        while at < len(batch):
            to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            to = min(max(to, at + 1), at + SLICE_ROWS, len(batch))
            yield batch.slice(at, to - at)
            at = to


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` values."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
