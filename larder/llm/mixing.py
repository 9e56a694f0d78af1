"""Mixing sources to target weights by Pfair scheduling.

Each source's text is dealt out in half blocks of ``block_chars / 2`` characters, and its target weight gives every
half block a release time and a deadline.  Where two streams meet, the one with the earlier deadline goes first.
For two streams with weights a and b that order has a closed form: half block k of the first takes place
ceil((k - 1/2) (a + b) / a) of both.  So the streams are joined in pairs, the lightest first, until one is left, and a
document's slot follows from its own place by one formula for each fork on the way up.  No schedule is
stored, weights are exact for any number of slots, and in any prefix of the mix each source is less than one block
away from its weight: each fork adds half a half block at most, and less the further up it is.

Sources of one weight form one stream and take turns in it.  That keeps the tree small however many sources there are:
by default a source weighs its size to a power below one, in steps of a quarter of a doubling.  Weights may also be
given by name; sources without one get the smallest given.

All documents stay: once a source runs out, the others go on in the same order.  A NULL source is
a source of its own.  NULL and empty texts count as one character.  Repeated rows each have their place, and an empty
table gives an empty mix.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Hashable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import ROW, packed, unpacked

BLOCK_CHARS = 65_536
CHUNKS, CHUNK_CHARS = 100_000, 2**20  # parts of sources: so many at most, beside one a source, and so long at least
BUCKETS = 1_024  # parts of the sources of one weight
POWER, LEVELS = 0.5, 4  # a source's weight: its size to this power, in so many steps a doubling
UNIT = 2**60  # all weights together


def forks(streams: dict[Hashable, Fraction]) -> dict[Hashable, list[tuple[int, int, bool]]]:
    """For each stream the forks from it to the root: its side's weight, the other side's, and whether it is the first."""
    total = sum(streams.values())
    heap = [(max(1, round(weight * UNIT / total)), i, [name]) for i, (name, weight) in enumerate(streams.items())]
    heapq.heapify(heap)
    ways: dict[Hashable, list[tuple[int, int, bool]]] = {name: [] for name in streams}
    while len(heap) > 1:
        (a, _, first), (b, i, second) = heapq.heappop(heap), heapq.heappop(heap)
        for name in first:
            ways[name].append((a, b, True))
        for name in second:
            ways[name].append((b, a, False))
        heapq.heappush(heap, (a + b, i, first + second))
    return ways


def slot_of(place: Column, way: Column) -> Column:
    """The slot (from 0) of a stream's half block, given its place in the stream (from 0) and the stream's forks."""
    wide = lambda column: column.cast("decimal(20,0)")

    def joined(k: Column, fork: Column) -> Column:
        reach = (2 * wide(k) + 1) * wide(wide(fork.own) + wide(fork.other))
        ahead = F.when(fork.first, wide(fork.own) * 2 - 1).otherwise(F.lit(0))
        return F.call_function("div", reach + ahead, wide(fork.own) * 2) - F.when(fork.first, 1).otherwise(0)

    return F.aggregate(way, place.cast("bigint"), joined)


def running_sums(rows: DataFrame, group: str, chunk: Column, order: Column, amount: Column,
                 about: DataFrame | None = None) -> DataFrame:
    """``rows`` with a column ``ahead``: the sum of ``amount`` over the rows of the same group before each row.

    ``about`` may hold more columns, in one row for each group; they come with the sums, so rows are never dealt
    out by group alone.

    Each group is cut into chunks.  The sums of whole chunks are small data, and only within a chunk do rows
    follow one another, so a group that holds most of the rows is still spread over many tasks.
    """
    cut = rows.withColumns({"chunk": chunk, "amount": amount, "order": order})
    totals = cut.groupBy(group, "chunk").agg(F.sum("amount").alias("total"))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "chunk", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    starts, more = (starts, []) if about is None else (starts.join(about, group), [c for c in about.columns if c != group])
    within = Window.partitionBy(group, "chunk").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("within", F.coalesce(F.sum("amount").over(within), F.lit(0)))
            .join(starts, [group, "chunk"]).select(*rows.columns, *more, (F.col("start") + F.col("within")).alias("ahead")))


def _table(rows: DataFrame, values: list[dict], schema: str) -> DataFrame:
    return rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(values)), f"array<struct<{schema}>>")))


def streams_of(sources: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each source (name, size) by name, with its share of the mix, its stream's forks, the stream's sources and its turn among them.

    The driver sees a row for each weight: a few hundred at most by default, and no more than are given otherwise.
    """
    if weights:
        if min(weights.values()) <= 0:
            raise ValueError("weights must be above zero")
        given = sorted(set(weights.values()))
        named = _table(sources, [{"name": f"={s}", "level": given.index(w)} for s, w in weights.items()], "name:string,level:int")
        leveled = sources.join(named, "name", "left").fillna(0, ["level"])
        weight_of = lambda level: Fraction(given[level])
    else:
        leveled = sources.withColumn("level", F.round(F.log2("size") * POWER * LEVELS).cast("int"))
        weight_of = lambda level: Fraction(2.0 ** (level / LEVELS))
    counts = {row["level"]: row["count"] for row in leveled.groupBy("level").count().collect()}
    total = sum(weight_of(level) * count for level, count in counts.items())
    ways = forks({level: weight_of(level) * count for level, count in counts.items()})
    streams = _table(sources, [
        {"level": level, "turns": counts[level], "share": float(weight_of(level) / total),
         "way": [{"own": own, "other": other, "first": first} for own, other, first in way]} for level, way in ways.items()],
        "level:int,turns:bigint,share:double,way:array<struct<own:bigint,other:bigint,first:boolean>>")
    turns = running_sums(leveled, "level", F.pmod(F.xxhash64("name"), F.lit(BUCKETS)), F.col("name"), F.lit(1).cast("bigint"))
    return turns.join(streams, "level").select("name", "share", "way", "turns", F.col("ahead").alias("turn"))


def placed(rows: DataFrame, source: Column, chars: Column, order: Column, weights: dict[str, float] | None = None,
           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``rows`` with a column ``place``: block, slot, release and deadline, and ``at`` within the source.

    Slots, releases and deadlines count half blocks; a half block may run from its release on and before its deadline.
    """
    name = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("none"))
    keyed = rows.select(F.struct(*rows.columns).alias("row"), name.alias("name"), order.alias("own_order"),
                        F.greatest(F.coalesce(chars, F.lit(0)), F.lit(1)).cast("bigint").alias("chars"))
    sources = keyed.groupBy("name").agg(F.sum("chars").alias("size")).checkpoint()
    chunk_chars = max(CHUNK_CHARS, (sources.agg(F.sum("size")).first()[0] or 0) // CHUNKS)
    # Sources of two chunks or more: CHUNKS / 2 at most, whatever the size of the corpus.
    large = sources.where(F.col("size") >= 2 * chunk_chars).select("name", F.floor(F.col("size") / chunk_chars).alias("chunks"))
    known = keyed.join(F.broadcast(large), "name", "left")
    chunk = F.pmod(F.xxhash64("own_order"), F.coalesce("chunks", F.lit(1)))
    numbered = running_sums(known, "name", chunk, F.col("own_order"), F.col("chars"), about=streams_of(sources, weights))
    half = F.floor(F.col("ahead") * 2 / block_chars)
    timed = numbered.withColumn("half", half)
    return timed.select("row.*", F.struct(
        F.floor(F.col("half") / 2).alias("block"),
        slot_of(F.col("half") * F.col("turns") + F.col("turn"), F.col("way")).alias("slot"),
        F.greatest(F.lit(0), F.floor((F.col("half") - 1) / F.col("share"))).alias("release"),
        F.ceil((F.col("half") + 2) / F.col("share")).alias("deadline"),
        F.col("ahead").alias("at")).alias("place"))


def _order(doc_id: str, text: str) -> Column:
    """A fixed shuffle of a source's documents."""
    return F.struct(F.xxhash64(F.col(doc_id), F.lit(1)), F.col(doc_id), F.xxhash64(F.col(text)))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, with their columns, in the order of the mix; written files keep that order."""
    rows = placed(packed(docs), F.col(f"{ROW}.source"), F.length(f"{ROW}.text"), _order(f"{ROW}.doc_id", f"{ROW}.text"),
                  weights, block_chars)
    return unpacked(rows.orderBy("place.slot", "place.at"))


def mixing_plan(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, source and the block, slot, release and deadline of every document; texts don't move."""
    rows = docs.select("doc_id", "source", F.length("text").alias("chars"), F.xxhash64("text").alias("hash"))
    order = F.struct(F.xxhash64("doc_id", F.lit(1)), "doc_id", "hash")
    return placed(rows, F.col("source"), F.col("chars"), order, weights, block_chars).select(
        "doc_id", "source", "place.*")
