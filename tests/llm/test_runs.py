"""Periodic runs against a search of every period; the transform against plain sums."""

import random

import numpy as np
import pytest

from larder.llm import periodic_runs
from larder.llm.common import utf8


def plain_runs(words):
    """Every stretch that keeps a period, tried one by one; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period), period)
            start = max(stop, start) + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def _made(seed):
    made = random.Random(seed)
    words = []
    while len(words) < made.randrange(1, 400):
        part = [made.choice("abcdefgh"[: made.randrange(1, 9)]) for _ in range(made.randrange(1, 12))]
        words += part * made.randrange(1, 7)
    return words


def test_runs_equal_a_plain_search():
    texts = [_made(seed) for seed in range(400)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 3000, list("ab" * 700) + list("abc" * 500)]
    found, kept = periodic_runs.search([" ".join(words).encode() for words in texts])
    for words, runs, text in zip(texts, found, kept):
        expected = plain_runs(words)
        assert runs == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert text == " ".join(w for i, w in enumerate(words) if i not in dropped).encode()


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_squared_differences(size):
    made = np.random.default_rng(size)
    blocks, windows = made.integers(0, 2**20, (5, size)), made.integers(0, 2**20, (5, 2 * size))
    expected = [[sum((int(b) - int(w)) ** 2 for b, w in zip(block, window[s : s + size])) % periodic_runs.PRIME for s in range(size)]
                for block, window in zip(blocks, windows)]
    assert periodic_runs.squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64)).tolist() == expected


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "go " * 7), (4, "go " * 7), (5, "    " * 4)]
    found = spark.createDataFrame(rows, "id int, text string").select("id", periodic_runs.found(utf8()).alias("f")).collect()
    assert [[tuple(run) for run in r.f.runs] for r in found] == [[], [], [], [(0, 7, 1)], [(0, 7, 1)], [(0, 8, 1)]]
    assert [bytes(r.f.collapsed) for r in found] == [b"", b"", b"", b"go", b"go", " ".encode()]
    none = spark.createDataFrame([], "id int, text string").select(periodic_runs.found(utf8()).alias("f"))
    assert none.count() == 0
