"""Near-duplicate texts by SimHash, with candidates found through a Golay code.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a text's word shingles.
Two fingerprints link when at most ``max_bits`` (4 or fewer) bits differ.  To find such pairs:

* the 64 bits are cut into segments of 23, 23 and 18 bits; of four differing bits, at most two
  fall into the two segments that differ least;
* two words that differ in at most two bits have a word between them that differs from each in at
  most one.  The perfect Golay code [23, 12] sends every word to one of 4096 code words, so the
  code words of all words within one bit are keys that both sides share;
* fingerprints that share a key are compared, and only real links go on.

No link is lost, and the keys of one fingerprint are about thirty numbers.

NULL and empty texts have fingerprint zero and are linked like any other.  Equal fingerprints are
one node, so copies cost nothing.  A NULL ``doc_id`` never names a component unless all of its
documents have none.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import ROW, packed, unpacked, utf8
from larder.llm.components import components

SEGMENTS = ((0, 23), (23, 23), (46, 18))
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 4
CROWDED = 20_000


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text: a bit is set when over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a binary column, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or b"", shingle) for t in texts], np.uint64).view(np.int64))

    return hashed.asNondeterministic()(text)


class Golay:
    """Nearest code words of the perfect binary Golay code, which corrects up to three bits."""

    def __init__(self):
        words = np.arange(1 << 12, dtype=np.int64)
        self.low, self.high = self._remainder(words), self._remainder(words << 12)
        self.error = np.zeros(1 << 11, np.int64)
        for n in range(1, 4):
            for bits in combinations(range(23), n):
                word = sum(1 << b for b in bits)
                self.error[self.low[word & 0xFFF] ^ self.high[word >> 12]] = word

    @staticmethod
    def _remainder(words: np.ndarray) -> np.ndarray:
        words = words.copy()
        for bit in range(23, 10, -1):
            words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
        return words

    def index(self, words: np.ndarray) -> np.ndarray:
        """The 12 information bits of the code word nearest to each 23-bit word."""
        return (words ^ self.error[self.low[words & 0xFFF] ^ self.high[words >> 12]]) >> 11


def code_keys(prints: np.ndarray, golay: Golay) -> list[np.ndarray]:
    """For each fingerprint, its keys: any two within four bits of each other share at least one."""
    prints = prints.view(np.uint64)
    near = []
    for start, width in SEGMENTS:
        word = (prints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        near.append(golay.index(word[:, None] ^ np.array([0, *(1 << b for b in range(width))])))
    keys = []
    for pair, (a, b) in enumerate(combinations(near, 2)):
        keys += [pair << 24 | a << 12 | b[:, :1], pair << 24 | a[:, :1] << 12 | b]
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    return [row[own] for row, own in zip(keys, first)]


def chains(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join exactly the fingerprints connected by steps of at most ``max_bits`` bits.

    One link for each fingerprint but the first of its chain, however dense the group is.
    """
    found, rest = [], members.view(np.uint64)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_ = [root]
        while open_ and len(rest):
            near = np.bitwise_count(rest ^ open_.pop()) <= max_bits
            if near.any():
                hits, rest = rest[near], rest[~near]
                open_.extend(hits)
                found += [(root, hit) for hit in hits]
    return found


def _links_of_groups(groups: DataFrame, max_bits: int) -> DataFrame:
    def linked(batches):
        for batch in batches:
            links = []
            for members in batch.column(0):
                members = members.values.to_numpy()
                if len(members) == 2:
                    if (int(members[0]) ^ int(members[1])) & (1 << 64) - 1 != 0 and (
                            (int(members[0]) ^ int(members[1])) & (1 << 64) - 1).bit_count() <= max_bits:
                        links.append(members)
                else:
                    links += [np.array(pair, np.uint64).view(np.int64) for pair in chains(members, max_bits)]
            both = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return groups.mapInArrow(linked, "a bigint, b bigint")


def _links_by_midpoint(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of which very many share a key, without comparing them in pairs.

    Two fingerprints link when some number lies within half the distance of both (for an odd
    distance, of one of them the larger half).  Each fingerprint names the numbers around it, and
    all that name one number hang on the smallest: the work is linear in the fingerprints.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = lambda n: [sum(1 << b for b in bits) for k in range(n + 1) for bits in combinations(range(64), k)]
    signed = lambda n: np.array(flips(n), np.uint64).view(np.int64).tolist()
    around = lambda n: prints.select(
        "fp", F.explode(F.transform(F.lit(signed(n)), lambda flip: flip.bitwiseXOR(F.col("fp")))).alias("middle"))
    least = around(near).groupBy("middle").agg(F.min("fp").alias("b"))
    return around(far).join(least, "middle").select(F.col("fp").alias("a"), "b").where("a != b").distinct()


def links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """(a, b): links whose components are those of all pairs of ``prints(fp)`` within ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    golay = Golay()

    @F.arrow_udf("array<int>")
    def keys_of(fps: pa.Array) -> pa.Array:
        return pa.array([k.astype(np.int32) for k in code_keys(fps.to_numpy(), golay)], pa.list_(pa.int32()))

    keyed = prints.select("fp", F.explode(keys_of("fp")).alias("key"))
    busy = keyed.groupBy("key").count().where(F.col("count") > crowded).select("key")
    groups = (
        keyed.join(busy, "key", "left_anti").groupBy("key").agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1).select("members")
    )
    in_crowds = keyed.join(busy, "key", "left_semi").select("fp").distinct()
    return _links_of_groups(groups, max_bits).unionByName(_links_by_midpoint(in_crowds, max_bits))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, text_hash, fp and component_id (the smallest doc_id reachable) of every document."""
    text = utf8()
    prints = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle).alias("fp")).checkpoint()
    of_print = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(links(of_print.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    placed = of_print.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(placed.join(named, "root").select("fp", "root", "component_id"), "fp")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``, with all its columns."""
    found = near_duplicates(docs, shingle, max_bits)
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    first = found.groupBy("root").agg(F.min(rank).alias("first")).select("first.*")
    rows = packed(docs).select(
        ROW, F.col(f"{ROW}.doc_id").alias("own_id"), F.xxhash64(utf8(f"{ROW}.text")).alias("own_hash"))
    kept = rows.join(first, F.col("own_id").eqNullSafe(first.doc_id) & (rows.own_hash == first.text_hash), "left_semi")
    return unpacked(kept.dropDuplicates(["own_id", "own_hash"]))
