"""Personal data in texts: well-formed identifiers, and others found by the words that introduce them.

Email addresses, IP addresses, card numbers and phone numbers of the usual form
are found by their form alone. They are also the seeds of a bootstrap: the one or
two words in front of an identifier are a pattern ("phone:"), patterns point to
further values ("phone: 555 0138 x2"), and the two score each other. A pattern is
trusted if enough different known values follow it and they make up a good share of
all identifier-like values behind it. A value becomes known if trusted patterns
introduce a good share of its places, and then raises other patterns, with or without
seeds of their own. Values behind trusted patterns are reported as well.

Patterns and values stay in Spark tables, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.llm.tables import stored
from revlens.llm.words import find_words, slices

KINDS = ("email", "ip", "card", "phone")
#: A trusted pattern introduces at least this many different known values.
PATTERN_VALUES = 5
CONFIDENCE = 0.5
SPANS = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_RUN = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VALUE = re.compile(r"[\w@+][\w@.+()/:-]*\w")
_GROUP = r"(?:\([0-9]++\)|[0-9]++)"
#: Digit groups with spaces, dots, hyphens, slashes or brackets between them, and an extension.
_GROUPS = re.compile(rf"\+?{_GROUP}(?:(?: - |[ \u00a0]{{1,2}}|[./-])?{_GROUP})*(?: ?(?:x|ext\.?|#) ?[0-9]++)?(?![\w@])", re.IGNORECASE)
_NOT_DIGITS = re.compile(r"[^0-9]")
_NOT_SIGNS = re.compile(r"[^0-9@]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches; only a run's start, or the end of the match before, can begin one."""
    found = _EMAIL_RUN.search(text) if "@" in text else None
    while found:
        yield found.span()
        found = _EMAIL.match(text, found.end()) or _EMAIL_RUN.search(text, found.end())


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of all identifiers of the usual form, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every value that looks like an identifier behind a word without digits.

    ``near`` and ``far`` name the one and the two words in front, ``kind`` is set for values of the usual form.
    """
    schema = pa.schema([("row", pa.int64()), ("near", pa.int64()), ("far", pa.int64()), ("value", pa.string()), ("kind", pa.int32()), ("start", pa.int32()), ("word", pa.int32()), ("whole", pa.int32())])
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        signs = np.concatenate([[0], np.cumsum((words.data >= 48) & (words.data <= 57) | (words.data == 64))])
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        marked, doc = signs[words.end] > signs[words.start], words.doc()
        at = np.flatnonzero(marked[1:] & ~marked[:-1] & (doc[1:] == doc[:-1])) + 1
        two = (at > 1) & (doc[at - 2] == doc[at]) & ~marked[at - 2]
        near, pairs = words.hash.astype(np.int64), words.grams(2)[0].astype(np.int64)
        first = chars[words.offsets[:-1]]
        rows, last, text, base = [], -1, "", {}
        for i, has_two in zip(at.tolist(), two.tolist(), strict=True):
            if doc[i] != last:
                last = int(doc[i])
                text = batch.column("text")[last].as_py()
                base = {start: kind for start, kind, _ in well_formed(text)}
            found = _value(text, int(chars[words.start[i]] - first[last]), int(chars[words.end[i]] - first[last]))
            if found and (found[0] in base or len(_NOT_SIGNS.sub("", text[found[0] : found[2]])) >= 3):
                name = (batch.column("row")[last].as_py(), int(near[i - 1]), int(pairs[i - 2]) if has_two else None)
                rows.append((*name, text[found[0] : found[2]], base.get(found[0]), *found))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 8, schema.types, strict=True)], schema=schema)


def _by_pattern(places: DataFrame) -> DataFrame:
    return places.withColumn("pattern", F.explode(F.array_compact(F.array("near", "far"))))


def learn_patterns(places: DataFrame, confidence: float = CONFIDENCE, rounds: int = 3) -> DataFrame:
    """``pattern, kind`` of trusted patterns; ``places`` are those of ``identifier_places``."""
    graph = stored(_by_pattern(places).groupBy("pattern", "value").agg(F.count(F.lit(1)).alias("times")), "pattern_values")
    values = stored(places.groupBy("value").agg(F.count(F.lit(1)).alias("times"), F.max("kind").alias("seed")), "values")
    totals = graph.groupBy("pattern").agg(F.sum("times").alias("places"))
    known = values.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"))
    trusted = 0
    for step in range(rounds):
        scores = graph.join(known, "value").groupBy("pattern", "kind").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("values"))
        best = F.max_by("kind", F.struct("times", "kind")).alias("kind")
        scores = scores.groupBy("pattern").agg(best, F.sum("times").alias("times"), F.sum("values").alias("values")).join(totals, "pattern")
        good = (F.col("values") >= PATTERN_VALUES) & (F.col("times") >= confidence * F.col("places"))
        patterns = stored(scores.where(good).select("pattern", "kind"), "trusted_patterns")
        before, trusted = trusted, patterns.count()
        if trusted == before or step == rounds - 1:
            break
        introduced = _by_pattern(places.drop("kind")).join(patterns, "pattern").groupBy("value", "row", "start").agg(F.min("kind").alias("kind"))
        introduced = introduced.groupBy("value").agg(F.count(F.lit(1)).alias("introduced"), F.min("kind").alias("kind"))
        found = values.join(introduced, "value", "left").where(F.col("seed").isNotNull() | (F.col("introduced") >= confidence * F.col("times")))
        known = stored(found.select("value", F.coalesce("seed", "kind").alias("kind")), "known_values")
    return patterns


def identifier_places(rows: DataFrame) -> DataFrame:
    """Identifier-like values of ``row, text`` with the words in front of them, one row per place."""
    found = rows.mapInArrow(_places, "row long, near long, far long, value string, kind int, start int, word int, whole int")
    return stored(found.withColumn("value", F.xxhash64("value")), "identifier_places")


def _value(text: str, begin: int, end: int) -> tuple[int, int, int] | None:
    """Start and end of the identifier in the word from ``begin`` to ``end``, and its end with all digit groups that follow."""
    value = _VALUE.search(text, begin, end)
    if not value:
        return None
    start, end = value.span()
    groups = _GROUPS.match(text, start - 1) if start > begin and text[start - 1] == "(" else None
    groups = groups or _GROUPS.match(text, start)
    if groups and groups.end() >= end:
        return groups.start(), end, groups.end()
    return start, end, end


def _apart(found: list[tuple[int, int, int, int]], base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Learned spans that overlap no well-formed one, by their first word if need be, and don't begin inside each other."""
    kept: list[tuple[int, int, int]] = []
    for start, kind, word, whole in sorted(set(found)):
        if kept and kept[-1][0] < start < kept[-1][2]:
            continue
        free = [end for end in (whole, word) if not any(start < b and a < end for a, _, b in base)]
        if free:
            kept.append((start, kind, free[0]))
    return kept


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column of introduced values by all spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())]))
    for batch in slices(batches):
        rows = []
        for text, introduced in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            base = well_formed(text.as_py() or "")
            more = _apart([(v["start"], v["kind"], v["word"], v["whole"]) for v in introduced or []], base)
            spans = sorted([(*s, False) for s in base] + [(*s, True) for s in more])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "learned": n} for a, k, b, n in spans])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, kind)], batch.schema.names)


def find_spans(documents: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``doc_id, text``, the columns named in ``also``, and ``spans``, one row
    per input row. A span has its kind,
    start and end in characters (end exclusive), and whether a learned pattern
    found it. Spans are in order of start, then of kind as in ``KINDS``. Learned
    spans never overlap well-formed ones. Null and empty texts have no spans. An empty table
    gives no rows. Texts of any length are searched whole.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *also)
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(f"spans {SPANS}").fields])
    name = F.xxhash64("doc_id", "text")
    places = identifier_places(rows.select(name.alias("row"), "text"))
    introduced = _by_pattern(places.where("kind IS NULL").drop("kind")).join(learn_patterns(places), "pattern")
    introduced = introduced.groupBy("row").agg(F.collect_set(F.struct("start", "kind", "word", "whole")).alias("_introduced"))
    introduced = stored(introduced.withColumnRenamed("row", "_row"), "introduced_values")
    joined = rows.join(introduced, name == F.col("_row"), "left")
    return joined.select(*(rows[c] for c in rows.columns), F.col("_introduced").alias("spans")).mapInArrow(_find, schema)


def mask(text: str = "text", spans: str = "spans"):
    """The text with each span replaced by its kind, such as ``<email>``; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done, span):
        between = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        out = F.concat(done["out"], between, F.lit("<"), span["kind"], F.lit(">"))
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(span["end"].alias("at"), out.alias("out")))

    rest = F.aggregate(F.col(spans), start, step, lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(rest)
