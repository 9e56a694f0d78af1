"""Repeated passages: exact removal of byte strings that occur earlier in a corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier, in a document with a
smaller id or further up in the same one.  Suffixes of a whole corpus can't be sorted in one place,
so they are dealt out by content first:

1. Every window of ``LENGTH`` bytes has an anchor, the start of its ``GRAM``-byte string with the
   smallest hash.  Equal windows have equal anchors.  Neighbouring windows with one anchor form a
   unit, about 35 windows long; a unit is known by the hash of its bytes.
2. Units are dealt by their anchor's string.  Of equal units all but the earliest repeat it whole.
   Units that differ around one string may still share windows: their earliest copies are contested.
3. The bytes of contested units are dealt by the same string.  Their suffixes are sorted, and a scan
   with a stack turns the common prefixes of neighbours into a tree of intervals.  An interval whose
   members don't all follow the same byte is a maximal repeat with all its occurrences, and all but the
   earliest occurrence go.

Copies that one task meets are settled there and then, so a passage that a third of all documents
share reaches the task of its anchor once for each task, not once for each document.

NULL and empty texts, and texts shorter than ``LENGTH``, stay as they are; a NULL id counts as the largest.
Of rows that agree in id and text, one counts as the first and the others as its copies.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import ROW, packed, unpacked, utf8

LENGTH = 100
GRAM = 32
CHUNK_BYTES = 2**21
PART_BYTES = 16 * 2**20

_PLACE = np.uint64(2**24 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(42).integers(1, 2**63, 256).astype(np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two strings that stand side by side, from theirs."""
    both = left * _FACTOR + right
    both ^= both >> np.uint64(29)
    return both


def units(pieces: list[bytes]) -> dict[str, np.ndarray]:
    """The units of some texts: ``piece``, ``start``, ``extra`` (windows after the first), ``anchor`` and ``whole`` hash."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < LENGTH:
        return {name: np.zeros(0, np.int64) for name in ("piece", "start", "extra", "anchor", "whole")}
    grams = _BYTES[data]
    for step in (1, 2, 4, 8, 16):
        grams = _joined(grams[:-step], grams[step:])
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, LENGTH - GRAM + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    edge = np.zeros(len(data) + LENGTH + 1, np.int32)  # windows that would run past the end of a text
    np.add.at(edge, np.maximum(ends - LENGTH + 1, ends - sizes), 1)
    np.add.at(edge, ends, -1)
    inside = np.cumsum(edge)[: len(least)] == 0
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(begins)
    stops = np.concatenate([first[1:], [len(least)]])
    count = np.concatenate([[0], np.cumsum(inside)])
    extra = count[stops] - count[first] - 1
    end = first + extra + LENGTH
    whole = extra.astype(np.uint64)
    for at in (first, first + GRAM, first + 2 * GRAM, end - 3 * GRAM, end - 2 * GRAM, end - GRAM):
        whole = _joined(whole, grams[at])
    piece = np.searchsorted(ends, first, side="right")
    anchor = grams[(least[first] & _PLACE).astype(np.int64)]
    return {"piece": piece, "start": first - (ends - sizes)[piece], "extra": extra,
            "anchor": anchor.view(np.int64), "whole": whole.view(np.int64)}


def _order(*keys: np.ndarray) -> np.ndarray:
    return np.lexsort(keys[::-1])


def _starts_of(*keys: np.ndarray) -> np.ndarray:
    """True at the first row of each run of equal keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


UNIT = "anchor bigint, whole bigint, doc bigint, tie bigint, at bigint"


def _found_units(docs: DataFrame) -> DataFrame:
    """The units of all documents; ``at`` is start * 256 + extra.  Copies settled here have ``whole`` = 0."""

    def settled(pieces: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        found = units([piece for *_, piece in pieces])
        doc, tie, base = (np.array([p[i] for p in pieces], np.int64)[found["piece"]] for i in range(3))
        at = (base + found["start"]) * 256 + found["extra"]
        anchor, whole = found["anchor"], found["whole"] | 1
        order = _order(anchor, whole, doc, tie, at)
        anchor, whole, doc, tie, at = (x[order] for x in (anchor, whole, doc, tie, at))
        copy = ~_starts_of(anchor, whole)
        whole = np.where(copy, 0, whole)
        anchor = np.where(copy, doc * 1_000_003 + at, anchor)  # a copy can go to any task
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor, whole, doc, tie, at)], ["anchor", "whole", "doc", "tie", "at"])

    def walk(batches):
        held, size = [], 0
        for batch in batches:
            for doc, tie, text in zip(*batch.columns):
                doc, tie, text = doc.as_py(), tie.as_py(), text.as_py()
                for base in range(0, max(1, len(text) - LENGTH + 1), CHUNK_BYTES):
                    piece = text[base : base + CHUNK_BYTES + LENGTH - 1]
                    if len(piece) >= LENGTH:
                        held.append((doc, tie, base, piece))
                        size += len(piece)
                    if size >= CHUNK_BYTES:
                        yield settled(held)
                        held, size = [], 0
        if held:
            yield settled(held)

    return docs.select("doc", "tie", "text").mapInArrow(walk, UNIT)


def _sorted_out(found: DataFrame) -> DataFrame:
    """Units that repeat an earlier one, without an anchor, and contested ones, with theirs."""

    def walk(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        anchor, whole, doc, tie, at = (column.to_numpy() for column in table.columns)
        done = whole == 0
        live = np.flatnonzero(~done)
        live = live[_order(*(x[live] for x in (anchor, whole, doc, tie, at)))]
        a, w, d, t, p = (x[live] for x in (anchor, whole, doc, tie, at))
        new = _starts_of(a, w)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        copy = (d != d[first]) | (t != t[first]) | (p != p[first])
        group = np.cumsum(_starts_of(a)) - 1
        contested = new & (np.bincount(group, new)[group] > 1) if len(live) else new
        rows = np.concatenate([np.flatnonzero(done), live[copy], live[contested]])
        settled = np.arange(len(rows)) < len(rows) - contested.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.array(tie[rows]), pa.array(at[rows]), pa.array(anchor[rows], mask=settled)],
            ["doc", "tie", "at", "anchor"])

    return found.mapInArrow(walk, "doc bigint, tie bigint, at bigint, anchor bigint")


def maximal_repeats(texts: list[bytes], least: int):
    """(length, occurrences) of every maximal repeat of ``least`` bytes or more; an occurrence is (text, start).

    The suffixes are sorted; ``open_`` holds the intervals of the common-prefix tree that are not
    closed yet, each as [length, first suffix, byte before all its suffixes or None if they differ].
    """
    suffixes = sorted((text[i:], k, i) for k, text in enumerate(texts) for i in range(len(text) - least + 1))
    before = [texts[k][i - 1] if i else None for _, k, i in suffixes]
    open_: list[list] = []
    for n in range(1, len(suffixes) + 1):
        common = 0
        if n < len(suffixes):
            a, b = suffixes[n - 1][0], suffixes[n][0]
            if a[:least] == b[:least]:
                common = _common(a, b, least)
        start, left = n - 1, before[n - 1]
        while open_ and open_[-1][0] > common:
            length, start, own = open_.pop()
            left = own if own == left else None
            if left is None:
                yield length, [suffix[1:] for suffix in suffixes[start:n]]
            if open_ and open_[-1][0] >= common:
                parent = open_[-1]
                parent[2] = parent[2] if parent[2] == left else None
        if common:
            if open_ and open_[-1][0] == common:
                open_[-1][2] = open_[-1][2] if open_[-1][2] == left else None
            else:
                open_.append([common, start, left])


def _common(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix, of which ``known`` bytes are known to agree."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _repeats_of_contested(contested: DataFrame) -> DataFrame:
    """(doc, tie, start, stop) of every later occurrence of a maximal repeat among contested units."""

    def spans(group: list[tuple]) -> list[tuple[int, int, int, int]]:
        """The runs that later occurrences cover, so nested repeats of a unit give it no more rows."""
        later = defaultdict(list)
        for length, places in maximal_repeats([bytes_ for *_, bytes_ in group], LENGTH):
            found = [(*group[k][:2], group[k][2] + i) for k, i in places]
            first = min(found)
            for doc, tie, at in found:
                if (doc, tie, at) != first:
                    later[doc, tie].append((at, at + length))
        return [(*key, *run) for key, own in later.items() for run in merged(own)]

    def walk(batches):
        anchor, group = None, []
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != anchor:
                    out += spans(group)
                    anchor, group = row[0], []
                group.append(row[1:])
            yield as_batch(out)
        yield as_batch(spans(group))

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2]), pa.array(columns[3])],
            ["doc", "tie", "start", "stop"])

    return contested.mapInArrow(walk, "doc bigint, tie bigint, start bigint, stop bigint")


def _cut_out(text: Column, places: Column) -> Column:
    """The bytes of some units of a packed text."""

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        found = []
        for packed_, own in zip(texts, places):
            raw = unpack(packed_.as_py())
            found.append([raw[at >> 8 : (at >> 8) + (at & 255) + LENGTH] for at in own.as_py()])
        return pa.array(found, pa.list_(pa.binary()))

    return cut(text, places)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that some spans cover."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], stop))
        else:
            runs.append((start, stop))
    return runs


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with ``doc``, ``tie``, its packed text and the spans to remove.

    ``whole`` lists units (start * 256 + extra) and ``parts`` lists (start, stop); ``copy`` marks rows that
    repeat another row's id and text.
    """
    texts = utf8(f"{ROW}.text")
    rows = packed(docs).select(
        ROW, F.coalesce(f"{ROW}.doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64(texts).alias("tie"), texts.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // PART_BYTES)
    found = _sorted_out(_found_units(rows).repartition(parts, "anchor"))
    contested = F.when(F.col("anchor").isNotNull(), F.struct("at", "anchor"))
    of_doc = found.groupBy("doc", "tie").agg(
        F.collect_list(F.when(F.col("anchor").isNull(), F.col("at"))).alias("whole"),
        F.collect_list(contested).alias("contested")).checkpoint()

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        return pa.array([packer.compress(t.as_py()) for t in texts], pa.binary())

    stored = rows.select("doc", "tie", pack("text").alias("text"))
    asked = of_doc.where(F.size("contested") > 0).select("doc", "tie", "contested")
    cut = stored.dropDuplicates(["doc", "tie"]).join(asked, ["doc", "tie"]).select(
        "doc", "tie", F.explode(F.arrays_zip("contested", _cut_out(F.col("text"), F.col("contested.at")).alias("bytes"))).alias("unit"))
    units_ = cut.select("unit.contested.anchor", "doc", "tie", F.shiftright("unit.contested.at", 8).alias("start"), "unit.bytes")
    later = _repeats_of_contested(units_.repartition(parts, "anchor").sortWithinPartitions("anchor"))
    of_parts = later.groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    nth = F.row_number().over(Window.partitionBy("doc", "tie").orderBy("doc"))
    return (
        rows.select(F.struct(*[f"{ROW}.`{c}`" for c in docs.columns if c != "text"]).alias(ROW), "doc", "tie", pack("text").alias("text"))
        .join(of_doc.select("doc", "tie", "whole"), ["doc", "tie"], "left").join(of_parts, ["doc", "tie"], "left")
        .withColumn("copy", nth > 1)
    )


def _runs(raw: bytes, whole, parts, copy: bool) -> list[tuple[int, int]]:
    if copy:
        return [(0, len(raw))] if len(raw) >= LENGTH else []
    spans = [(at >> 8, (at >> 8) + (at & 255) + LENGTH) for at in whole or ()]
    return merged(spans + [(p["start"], p["stop"]) for p in parts or ()])


def _kept(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for run in runs for edge in run), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _each(rows: DataFrame, kind: str, result):
    """A column with ``result(text, removed runs)`` of every row of ``repeated_spans``."""

    @F.arrow_udf(kind)
    def made(texts: pa.Array, whole: pa.Array, parts: pa.Array, copy: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        found = []
        for text, *spans in zip(texts, whole, parts, copy):
            raw = unpack(text.as_py())
            found.append(result(raw, _runs(raw, *(s.as_py() for s in spans))))
        return pa.array(found)

    return made.asNondeterministic()("text", "whole", "parts", "copy")


def removal_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document."""
    rows = repeated_spans(docs.select("doc_id", "text"))
    report = _each(rows, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>", lambda raw, runs: {
        "n_bytes": len(raw), "n_removed": sum(b - a for a, b in runs), "n_spans": len(runs),
        "kept_sha256": hashlib.sha256(_kept(raw, runs)).hexdigest()})
    return rows.select(f"{ROW}.doc_id", report.alias("report")).select("doc_id", "report.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of ``text``; a character that loses a byte goes whole."""
    rows = repeated_spans(docs)
    text = _each(rows, "string", lambda raw, runs: _kept(raw, runs).decode("utf-8", "ignore"))
    kept = rows.select(ROW, text.alias("text"))
    return kept.select(*["text" if c == "text" else F.col(f"{ROW}.`{c}`") for c in docs.columns])
