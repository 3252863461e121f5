"""Fill-in-the-middle training texts: documents with their middle moved to the end.

A text is cut between lines into a prefix, a middle and a suffix; tags say which is
which. No task puts a whole text together: each part travels in pieces of some
lines, with the document and the piece's place in the output as a two-part key.
Pieces are partitioned by document and sorted by place within their partition, so
that they stream past in output order. The same stream, sorted again by the place
that the tags give each piece, is the original text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
ORIGINAL_ORDER = (PREFIX, MIDDLE, SUFFIX)
OUTPUT_ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: A piece has whole lines of about this many bytes together; a longer line is a piece of its own.
PIECE_BYTES = 1 << 16
KEY = ["doc_id", "text_hash"]
FACTS = "n long, form string, prefix_chars long, middle_chars long"
PIECES = f"doc_id long, text_hash long, place long, piece binary, {FACTS}"


def _line_ends(data: bytes) -> np.ndarray:
    """Byte positions between lines, from 0 to the end of the text."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    whole = not data or data.endswith(b"\n")
    return np.concatenate([[0], ends, [] if whole else [len(data)]]).astype(np.int64)


def _chunks(data: bytes, ends: np.ndarray, size: int) -> Iterator[bytes]:
    """The text between the first and the last of ``ends`` in pieces of whole lines, of about ``size`` bytes together."""
    at = 0
    while at < len(ends) - 1:
        to = max(int(np.searchsorted(ends, ends[at] + size, "right")) - 1, at + 1)
        yield data[ends[at] : ends[to]]
        at = to


def _cut(rate: int, suffix_first: int, seed: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def pieces(doc_id: int | None, text_hash: int, data: bytes) -> Iterator[tuple]:
        draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, moved, order = struct.unpack(">4I", draw[:16])
        ends = _line_ends(data)
        n = len(ends) - 1
        if not data or moved % 100 >= rate or any(tag in data for tag in ORIGINAL_ORDER):
            for place, piece in enumerate([*_chunks(data, ends, size)] or [b""]):
                yield doc_id, text_hash, place, piece, n, "plain", None, None
            return
        low, high = sorted((one % (n + 1), two % (n + 1)))
        form = "spm" if order % 100 < suffix_first else "psm"
        parts = {PREFIX: ends[: low + 1], MIDDLE: ends[low : high + 1], SUFFIX: ends[high:]}
        prefix, middle = (len(data[parts[t][0] : parts[t][-1]].decode()) for t in (PREFIX, MIDDLE))
        place = 0
        for tag in OUTPUT_ORDER[form]:
            first, *rest = [*_chunks(data, parts[tag], size)] or [b""]
            for piece in (tag + first, *rest):
                yield doc_id, text_hash, place, piece, n, form, prefix, middle
                place += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(), batch.column("text"), strict=True)
            rows = (row for doc_id, text_hash, text in documents for row in pieces(doc_id, text_hash, text.as_buffer().to_pybytes()))
            yield from _batches(rows, schema)

    return run


def _batches(rows: Iterator[tuple], schema: pa.Schema, piece: int = 3) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about 4 MiB of pieces at most."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[piece] or b"")
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def cut_pieces(documents: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Cut every text and emit its pieces with their places in the output.

    Of 100 documents about ``rate`` are rearranged, ``suffix_first`` of 100 of these
    with the suffix in front (``spm``), the others with the prefix (``psm``). All is
    drawn from the seed and the id. Null and empty texts, and texts that hold a tag,
    stay ``plain``. Returns ``doc_id, text_hash, place, piece, n, form,
    prefix_chars, middle_chars``; ``n`` counts lines.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(_cut(rate, suffix_first, seed, PIECE_BYTES), PIECES)


def in_output_order(pieces: DataFrame) -> DataFrame:
    """All pieces of a document in one partition, one behind the other."""
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def _documents(batches: Iterator[pa.RecordBatch], order: str) -> Iterator[tuple[dict[str, Any], int, bool]]:
    """The sorted rows, each with how many equal ones there are, and whether it is the last of its document.

    Rows with equal id and text have equal pieces, which lie side by side.
    """
    held, copies = None, 0
    for batch in batches:
        for row in map(lambda *values: dict(zip(batch.schema.names, values)), *(c.to_pylist() for c in batch.columns)):
            if held is not None:
                same = all(held[k] == row[k] for k in KEY)
                if same and held[order] == row[order]:
                    copies += 1
                    continue
                yield held, copies, not same
            held, copies = row, 1
    if held is not None:
        yield held, copies, True


def _join_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("text", pa.binary())])

    def rows() -> Iterator[tuple]:
        parts = []
        for row, copies, last in _documents(batches, "place"):
            parts.append(row["piece"])
            if last:
                yield from [(row["doc_id"], row["n"], row["form"], b"".join(parts))] * copies
                parts = []

    yield from _batches(rows(), schema)


def fill_in_middle(documents: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """The rearranged texts: ``doc_id, n, form, text``, one row per input row; see ``cut_pieces``.

    Repeated rows give repeated results. Empty input gives no rows.
    """
    pieces = in_output_order(cut_pieces(documents, rate, suffix_first, seed))
    return pieces.mapInArrow(_join_texts, "doc_id long, n long, form string, text binary").withColumn("text", F.col("text").cast("string"))


_RESTORED = f"doc_id long, text_hash long, origin long, piece binary, copies long, output_sha256 string, {FACTS}"


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the tags off the output and give every piece its place in the original; digest the output on the way."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("origin", pa.int64()), ("piece", pa.binary()), ("copies", pa.int64()), ("output_sha256", pa.string()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def rows() -> Iterator[tuple]:
        digest, part, place = hashlib.sha256(), 0, 0
        for row, copies, last in _documents(batches, "place"):
            piece, key = row["piece"], (row["doc_id"], row["text_hash"])
            digest.update(piece)
            if row["form"] != "plain" and piece[:3] in ORIGINAL_ORDER:
                part, piece = ORIGINAL_ORDER.index(piece[:3]), piece[3:]
            facts = (row["n"], row["form"], row["prefix_chars"], row["middle_chars"])
            yield *key, part << 40 | place, piece, copies, None, *facts
            place += 1
            if last:
                yield *key, len(ORIGINAL_ORDER) << 40, b"", copies, digest.hexdigest(), *facts
                digest, part, place = hashlib.sha256(), 0, 0

    yield from _batches(rows(), schema)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])

    def rows() -> Iterator[tuple]:
        digest = hashlib.sha256()
        for row, _, last in _documents(batches, "origin"):
            digest.update(row["piece"])
            if last:
                yield from [(*(row[name] for name in names), digest.hexdigest())] * row["copies"]
                digest = hashlib.sha256()

    yield from _batches(rows(), schema, piece=5)


def digests(documents: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Rearrange every text, restore it from the output, and digest both without building either.

    Returns one row per input row: ``doc_id, n, form, prefix_chars, middle_chars,
    output_sha256, restored_sha256``; see ``cut_pieces``. Only pieces are in memory,
    however long a text is. Repeated rows give repeated results. Empty input gives
    no rows.
    """
    output = in_output_order(cut_pieces(documents, rate, suffix_first, seed))
    restored = output.mapInArrow(_restore, _RESTORED).sortWithinPartitions(*KEY, "origin")
    return restored.mapInArrow(_compare, f"doc_id long, {FACTS}, output_sha256 string, restored_sha256 string")
