"""Periodic runs of words ("buy now buy now buy now buy now"), found by block convolution.

A run is a stretch of consecutive words that repeats with a smallest period of q words, lasts at least four
periods and six words, and cannot be extended on either side.  At each scale B = 1, 2, 4, ... the text is cut
into blocks of B words.  A run with a period from B to 2B - 1 holds a whole block that stands again one period
later.  The sum of squared differences between the block and each place of the window that follows it is zero
exactly there; a number-theoretic transform gives these sums for a whole window at once, in whole numbers.
Each zero names a distance, from which the run is extended word by word.  The sums are taken modulo a prime,
so a zero may be false but none is missed, and the extension settles it.

Blocks with a word that does not return within 2B words can't lie in such a run and are left out before.
Many texts are searched as one array, with a mark between them that equals no word.

NULL and empty texts have no words and no runs.  Repeated rows are read alike, and an empty table
gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME, ROOT = 998_244_353, 3  # 119 * 2^23 + 1, and a number whose powers are all others
PERIODS, WORDS = 4, 6  # the shortest run
GROUP_BYTES = 2**22  # texts searched together
CHUNK = 2**19  # numbers transformed together
NEVER = 2**40


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size`` powers of a root of order 2 * size."""
    base = pow(ROOT, (PRIME - 1) // (2 * size), PRIME)
    base = pow(base, -1, PRIME) if inverse else base
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % PRIME])
    return powers


def transformed(rows: np.ndarray) -> np.ndarray:
    """The transform of each row (a power of two long), in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(shape[0], -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + (PRIME - high)) * _roots(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(shape)


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(shape[0], -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + (PRIME - high)) % PRIME], axis=2)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For rows of B and 2B numbers: the sum of squared differences at shifts 0 to B - 1, modulo the prime."""
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, :size] = blocks[:, ::-1]
    products = restored(transformed(turned) * transformed(windows) % PRIME)[:, size - 1 : 2 * size - 1]
    sums = np.cumsum(windows * windows % PRIME, axis=1)
    sums = np.concatenate([sums[:, size - 1 : size], sums[:, size : 2 * size - 1] - sums[:, : size - 1]], axis=1)
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + sums + 2 * (PRIME - products)) % PRIME


def _agreement(text: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The stretch around ``at`` in which every word equals the one ``distance`` later; both ends of ``text`` differ."""
    stop, step = at, 32
    while True:
        step = min(step, len(text) - distance - stop)
        differ = text[stop : stop + step] != text[stop + distance : stop + distance + step]
        if differ.any():
            stop += int(differ.argmax())
            break
        stop, step = stop + step, 2 * step
    start, step = at, 32
    while start:
        first = max(0, start - step)
        differ = text[first:start] != text[first + distance : start + distance]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = first, 2 * step
    return start, stop


def runs_of(text: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, stop, period) of all runs in an array of word numbers, by start and period.

    Its first number stands nowhere else, and neither does any that parts two texts; ``longest`` is the
    length of the longest text.
    """
    size = len(text)
    order = np.argsort(text, kind="stable")
    gap = np.full(size, NEVER)  # words until the same word returns
    gap[order[:-1]] = np.where(text[order[1:]] == text[order[:-1]], np.diff(order), NEVER)
    top = 1 << max(0, (longest // PERIODS).bit_length())
    text = np.concatenate([text, np.arange(3 * top) + size + int(text.max(initial=0)) + 1])

    found: dict[tuple[int, int], int] = {}
    run_stop, run_period = np.zeros(size, np.int64), np.ones(size, np.int64)
    block = 1
    while PERIODS * block <= longest:
        if block > 1:
            gap = gap[: len(gap) // 2 * 2].reshape(-1, 2).max(axis=1)
        blocks = np.flatnonzero(gap < 2 * block) * block
        for first in range(0, len(blocks), max(1, CHUNK // block)):
            at = blocks[first : first + max(1, CHUNK // block), None]
            windows = text[at + np.arange(block, 3 * block)].astype(np.uint64)
            row, shift = np.nonzero(squared_differences(text[at + np.arange(block)].astype(np.uint64), windows) == 0)
            start, distance = at[row, 0], shift + block
            # A run of a smaller period has been found before; and the first block of a run is followed by two more periods.
            known = (distance % run_period[start] == 0) & (start + distance + block <= run_stop[start])
            twice = start + 2 * distance
            keep = ~known & (text[np.minimum(twice, size)] == text[np.minimum(twice + distance, size)])
            start, distance = start[keep], distance[keep]
            stretch = (0, -1, 0)
            for i in np.lexsort((start, distance)).tolist():
                s, d = int(start[i]), int(distance[i])
                if d == stretch[2] and s < stretch[1]:
                    continue
                stretch = (*_agreement(text, s, d), d)
                a, b = stretch[0], stretch[1] + d
                if stretch[1] > s and b - a >= max(WORDS, PERIODS * d) and (a, b) not in found:
                    found[a, b] = d
                    run_stop[a:b], run_period[a:b] = b, d
        block *= 2
    return sorted((a, b, d) for (a, b), d in found.items())


def search(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs as (start, length, period) in words, and its words without the repeats, joined by a space."""
    words = [text.split() for text in texts]
    every = [word for text in words for word in text]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths  # a mark stands before each text
    numbers = {word: i for i, word in enumerate(dict.fromkeys(every))}
    array = np.arange(len(every) + len(words) + 1) + len(numbers)
    place = np.arange(len(every)) + np.repeat(np.arange(len(words)) + 1, lengths)
    array[place] = np.fromiter(map(numbers.__getitem__, every), np.int64, len(every))
    found: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for start, stop, period in runs_of(array, int(lengths.max(initial=0))):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        found[text].append((start - int(starts[text]), stop - start, period))
    kept = []
    for text, runs in zip(words, found):
        if runs:
            repeats = np.zeros(len(text), bool)
            for start, length, period in runs:
                repeats[start + period : start + length] = True
            text = [word for word, repeated in zip(text, repeats.tolist()) if not repeated]
        kept.append(b" ".join(text))
    return found, kept


def _grouped(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def found(text: Column) -> Column:
    """For a column of UTF-8 bytes: ``runs`` (start, length, period; by start, then period) and the ``collapsed`` text."""

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:binary>")
    def searched(texts: pa.Array) -> pa.Array:
        rows, ends, collapsed = [], [0], []
        for group in _grouped(value.as_py() or b"" for value in texts):
            runs, kept = search(group)
            collapsed += kept
            for each in runs:
                rows += each
                ends.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(collapsed, pa.binary())], ["runs", "collapsed"])

    return searched.asNondeterministic()(text)
