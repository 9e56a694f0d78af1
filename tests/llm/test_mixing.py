"""Mixing: every source keeps within one block of its weight, and no document is lost."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import mixing


def plain_slot(place, way):
    for own, other, first in way:
        reach = (2 * place + 1) * (own + other)
        place = -(-reach // (2 * own)) - 1 if first else reach // (2 * own)
    return place


@settings(max_examples=200)
@given(st.lists(st.floats(1e-4, 100), min_size=1, max_size=12))
def test_streams_fill_every_slot_and_stay_within_a_block(weights):
    ways = mixing.forks({i: Fraction(w) for i, w in enumerate(weights)})
    size = 3000
    taken = np.full(size, -1)
    for stream, way in ways.items():
        place = 0
        while (slot := plain_slot(place, way)) < size:
            assert taken[slot] == -1
            taken[slot], place = stream, place + 1
    assert (taken >= 0).all()
    for stream, weight in enumerate(weights):
        ahead = np.cumsum(taken == stream) - weight / sum(weights) * (np.arange(size) + 1)
        assert np.abs(ahead).max() < 2  # half blocks


def _far(found, shares, block):
    """How far any source gets from its share of the text in any prefix of the mix, in blocks."""
    names, far = np.array([r.source for r in found]), {}
    for source, share in shares.items():
        ahead = np.cumsum(names == source) - share * (np.arange(len(names)) + 1)
        far[source] = np.abs(ahead).max() / block
    return far


def test_many_sources_and_a_tiny_weight(spark):
    # 20,000 small sources, one of half the mix and one of 0.0004 of it; a document is half a block.
    weights = {"half": 0.5, "tiny": 0.0004, **{f"s{i}": 0.4996 / 20_000 for i in range(20_000)}}
    docs = spark.range(50_000 + 40 + 40_000).selectExpr(
        "id as doc_id", "'xxxxx' as text",
        "case when id < 50000 then 'half' when id < 50040 then 'tiny' else concat('s', id % 20000) end as source")
    found = mixing.mixing_plan(docs, weights, block_chars=10).orderBy("slot", "at").collect()
    assert [r.slot for r in found[:80_000]] == list(range(80_000))  # no slot is empty or taken twice until a source runs out
    assert all(r.release <= r.slot < r.deadline for r in found)
    small = {f"s{i}": weights[f"s{i}"] for i in range(0, 20_000, 1999)}
    far = _far(found[:80_000], {"half": 0.5, "tiny": 0.0004, **small}, 2)
    assert max(far.values()) < 1, far


def test_default_weights_lift_small_sources(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'xxxxx' as text", "case when id % 100 = 0 then 'small' else 'large' end as source")
    found = mixing.mixing_plan(docs, block_chars=10).orderBy("slot", "at").collect()
    share = 1 / (1 + 99 ** mixing.POWER)
    until = max(i for i, r in enumerate(found) if r.source == "small") + 1
    assert 0.85 * share < 200 / until < 1.18 * share


@pytest.mark.parametrize("weights", [None, {"a": 3, "b": 1}])
def test_mix_keeps_every_row(spark, monkeypatch, weights):
    monkeypatch.setattr(mixing, "CHUNK_CHARS", 50)
    rows = [(i, "x" * (i % 7), "a" if i % 3 else "b", i) for i in range(200)] + [(None, None, None, 1), (5, "xxxxx", "c", 2), (5, "xxxxx", "c", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int")
    mixed = mixing.mix(docs, weights, block_chars=10)
    assert mixed.columns == docs.columns
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, mixed.collect()), key=key) == sorted(rows, key=key)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_blocks_follow_each_other(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_CHARS", 100)
    docs = spark.createDataFrame([(i, "y" * 5, "s") for i in range(300)], "doc_id bigint, text string, source string")
    at = sorted(r["at"] for r in mixing.mixing_plan(docs, block_chars=50).collect())
    assert at == [5 * i for i in range(300)]
