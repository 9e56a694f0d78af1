"""Document fingerprints by locally consistent parsing.

A text is cut into phrases of a few symbols, the phrases get names, the names are cut into phrases
again, and so on.  Where a phrase ends is decided by deterministic coin tossing: each symbol is
reduced, by comparing it with the one before it, to a label of a few values, and phrases begin at
peaks of the labels.  Only a handful of neighbours have a say, so equal stretches of two texts get
equal names inside, wherever they stand.

A fingerprint samples the names of one level: of those that fall into each of ``BINS`` bins it keeps
eight bits of the smallest.  Likeness is the share of bins in which two fingerprints agree.

NULL and empty texts share the fingerprint without names, which is like itself and unlike all others.
Texts too short to reach the level have the name of their last phrase.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import utf8

LEVEL = 2
BINS = 128
CHUNK_BYTES = 2**20
BUCKET_BYTES = 2 * 2**20
MOST_BUCKETS = 50_000  # of a large corpus the buckets are larger instead; a task holds one chunk at a time
BUCKETS_A_TASK = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))
_LOWEST = np.array([(i & -i).bit_length() - 1 if i else 0 for i in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each symbol as twice the lowest bit in which it differs from the one before it, plus that bit.

    Neighbours that differ keep different labels.  The first symbol of a text is compared with zero.
    """
    before = np.concatenate([symbols[:1], symbols[:-1]])
    before[first] = 0
    differs = symbols ^ before
    if symbols.dtype == np.uint8:
        bit = _LOWEST[differs]
        return (bit << 1) | (symbols >> bit & 1)
    bit = np.zeros(len(symbols), np.uint8)
    for byte in range(7, -1, -1):
        part = (differs >> np.uint64(8 * byte)).astype(np.uint8)
        bit = np.where(part != 0, _LOWEST[part] + np.uint8(8 * byte), bit)
    return (bit << 1) | (symbols >> bit.astype(np.uint64)).astype(np.uint8) & np.uint8(1)


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of the phrases of all texts, and which of them begin a text."""
    new = first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    runs = np.diff(at, append=len(symbols))
    symbols, first = symbols[at], first[at]
    labels = symbols
    for _ in range(4 if symbols.dtype == np.uint64 else 3):
        labels = _toss(labels, first)
    before, after = np.roll(labels, 1), np.roll(labels, -1)
    after[np.roll(first, -1)] = 0  # the last symbol of a text has nothing after it
    start = first | (labels > before) & (labels >= after)
    starts = np.flatnonzero(start)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    values = mixed(symbols.astype(np.uint64) + np.uint64(1) + (runs.astype(np.uint64) << np.uint64(40)))
    names = np.add.reduceat(values * _POWERS[place % 64], starts)
    return mixed(names), first[starts]


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """A row of ``BINS`` bytes for each text; 0 marks a bin without names."""
    found = np.zeros((len(texts), BINS), np.uint8)
    sizes = np.array([len(t) for t in texts])
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return found
    names = np.frombuffer(b"".join(texts), np.uint8)
    first = np.zeros(len(names), bool)
    first[np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])] = True
    for _ in range(LEVEL):
        names, first = parse(names, first)
    text = filled[np.cumsum(first) - 1]
    cell = text * BINS + (names >> np.uint64(57)).astype(np.int64)
    order = np.lexsort((names << np.uint64(7), cell))
    cell, names = cell[order], names[order]
    least = np.concatenate([[True], cell[1:] != cell[:-1]])
    found.reshape(-1)[cell[least]] = (names[least] % np.uint64(255)).astype(np.uint8) + 1
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the rows of two sets of fingerprints are, from 0 to 1, without chance agreements."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1)
    return np.where(used == 0, 1.0, np.clip((same - 1 / 255) / (1 - 1 / 255), 0, 1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a binary column, as hexadecimal digits."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        texts = [t.as_py() or b"" for t in texts]
        return pa.array([fingerprints([t])[0].tobytes().hex() for t in texts], pa.string())

    return prints(text)


def spliced(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_following(docs: DataFrame) -> DataFrame:
    """(bucket, last, doc_id, packed): documents such that each follows its neighbour within a bucket.

    Buckets are ranges of ``doc_id`` that end at ids which occur.  A bucket also gets the document
    that comes after its last one, marked ``last``; after the smallest id comes the largest.  Texts
    travel compressed, once.
    """
    ids = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.max("doc_id").alias("largest")).first()
    n = min(MOST_BUCKETS, max(1, (ids["bytes"] or 0) // BUCKET_BYTES))
    parts = F.lit([i / n for i in range(1, n)]).cast("array<double>")
    ends = [] if n == 1 else docs.agg(F.percentile_approx("doc_id", parts, F.lit(10 * n))).first()[0] or []
    lowest = np.iinfo(np.int64).min
    ends = np.unique(np.array([*ends, lowest if ids["largest"] is None else ids["largest"]], np.int64))

    def dealt(batches):
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            key = batch.column(0).fill_null(lowest).to_numpy(zero_copy_only=False)
            bucket = np.searchsorted(ends, key)
            again = np.flatnonzero(ends[bucket] == key)
            rows = np.concatenate([np.arange(len(key)), again])
            texts = pa.array([pack(t.as_py()) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([bucket, (bucket[again] + 1) % len(ends)]).astype(np.int32)),
                pa.array(np.arange(len(rows)) >= len(key)),
                batch.column(0).take(pa.array(rows)), texts.take(pa.array(rows)), batch.column(2).take(pa.array(rows)),
            ], ["bucket", "last", "doc_id", "packed", "tie"])

    rows = docs.select("doc_id", utf8().alias("text"), F.xxhash64("text").alias("tie"))
    return (
        rows.mapInArrow(dealt, "bucket int, last boolean, doc_id bigint, packed binary, tie bigint")
        .repartition(-(-len(ends) // BUCKETS_A_TASK), "bucket")
        .sortWithinPartitions("bucket", "last", F.desc_nulls_last("doc_id"), "tie")
    )


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Each document beside its edited text and the next document, by descending ``doc_id``.

    Documents with one id follow each other by a hash of their texts; those without an id come last.
    """

    def compared(rows: list[tuple[int, str]], following: str) -> pa.RecordBatch:
        texts = [text for _, text in rows] + [following]
        raw = [text.encode("utf-8", "surrogateescape") for text in texts]
        edited = [spliced(a, b).encode("utf-8", "surrogateescape") for a, b in zip(texts, texts[1:])]
        prints = fingerprints(raw + edited)
        own, after, changed = prints[: len(rows)], prints[1 : len(raw)], prints[len(raw) :]
        hexed = lambda found: pa.array([row.tobytes().hex() for row in found], pa.string())
        return pa.RecordBatch.from_arrays([
            pa.array([doc_id for doc_id, _ in rows], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()), hexed(own), hexed(changed),
            pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def walk(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        held, size, ended = [], 0, -1
        for batch in batches:
            for bucket, last, doc_id, packed in zip(*(column for column in batch.columns[:4])):
                if bucket.as_py() == ended:
                    continue
                text = unpack(packed.as_py()).decode("utf-8", "surrogateescape")
                if held and (last.as_py() or size >= CHUNK_BYTES):
                    yield compared(held, text)
                    held, size = [], 0
                if last.as_py():
                    ended = bucket.as_py()
                else:
                    held.append((doc_id.as_py(), text))
                    size += len(text)

    return with_following(docs).mapInArrow(
        walk, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
