"""Whitening of embeddings by a covariance over distinct vectors.

Corpora repeat their texts, and so their embeddings.  Vectors are first set on a grid (``steps`` steps a unit), so
that equal ones can be grouped exactly.  The covariance is then a sum over the distinct vectors, each weighted by one
or by its number of copies, and centred before it is multiplied.  Every distinct vector is whitened once and joined
back to the rows that hold it.

Tasks fold the vectors they read into one small matrix each, Spark sums these row by row, and the driver sees only
matrices with as many rows as a vector has entries.  A vector that many rows hold is joined in shares, so
no task gets all of its rows.

Rows whose vector is NULL, empty or has a NULL, infinite or NaN entry are left out, and so are those whose length
is not the most frequent one (of equally frequent ones, the longest).  Repeated rows stay repeated.  Directions without
variance have no component: a table with a single distinct vector, or an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import ROW, packed, unpacked
from larder.sources.storage import shared_work_dir

STEPS = 64
LIMIT = 2.0**62  # grid numbers beyond it are set to it
SHARES = 1_000  # a vector held by more than one row in so many is joined in shares
HALF = 20  # bits of a number's lower half, so that sums of many stay exact


def on_grid(vector: Column, steps: int = STEPS) -> Column:
    """A vector's entries as whole grid numbers in few bytes: their width, then the numbers.  NULL if any entry is none."""

    @F.arrow_udf("binary")
    def keys(vectors: pa.Array) -> pa.Array:
        ends, values = vectors.offsets.to_numpy(), vectors.values
        numbers = np.asarray(values.to_numpy(zero_copy_only=False), np.float64)  # NULL reads as NaN
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
        grid = np.clip(np.floor(steps * np.where(np.isfinite(numbers), numbers, 0.0)), -LIMIT, LIMIT).astype(np.int64)
        found = []
        for i, known in enumerate(vectors.is_valid().to_pylist()):
            first, last = ends[i], ends[i + 1]
            if not known or first == last or bad[last] > bad[first]:
                found.append(None)
                continue
            part = grid[first:last]
            width = np.result_type(np.min_scalar_type(part.min()), np.min_scalar_type(part.max()), np.int8)
            found.append(bytes([width.itemsize]) + part.astype(width).tobytes())
        return pa.array(found, pa.binary())

    return keys.asNondeterministic()(vector)


def numbers_of(keys: list[bytes]) -> np.ndarray:
    """The grid numbers of vectors of one length, a row for each."""
    widths = np.fromiter((key[0] for key in keys), np.int64, len(keys))
    size = (len(keys[0]) - 1) // keys[0][0]
    found = np.empty((len(keys), size), np.int64)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        found[rows] = np.frombuffer(b"".join(keys[i][1:] for i in rows), f"i{width}").reshape(-1, size)
    return found


def summed(vectors: DataFrame, fold: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all (key, weight) rows of the matrices that ``fold`` makes of many of them; ``kind`` is bigint or double."""
    schema = f"line int, entries array<{kind}>"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = fold(numbers_of(batch["key"].to_pylist()), batch["weight"].to_numpy(zero_copy_only=False))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["line", "entries"])

    def total(lines: pa.Table) -> pa.Table:
        entries = np.sum([np.asarray(e.as_py()) for e in lines["entries"]], axis=0)
        return pa.table({"line": lines["line"][:1], "entries": pa.array([entries])})

    lines = vectors.select("key", "weight").mapInArrow(partial, schema).groupBy("line").applyInArrow(total, schema)
    return np.array([row.entries for row in sorted(lines.collect(), key=lambda row: row.line)])


@dataclass(frozen=True)
class Whitening:
    """What the fit learns.  ``projection`` has a column for each component, by falling variance."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        return numbers - np.array([s / self.n for s in self.sums])

    def deviations(self, numbers: np.ndarray) -> list[int | None]:
        """Sum of (n * x - S)^2 over the entries, exact; NULL beyond 64 bits."""
        most = self.n * max(1, int(np.abs(numbers).max(initial=0))) + max(map(abs, self.sums))
        exact = np.int64 if most * most * len(self.sums) < 2**63 else object
        sums = (numbers.astype(exact) * self.n - np.array(self.sums, exact)) ** 2
        return [int(total) if total < 2**63 else None for total in sums.sum(axis=1)]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of distinct vectors (key, weight); None if they have no variance."""
    def halves(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        upper, lower = x >> HALF, x & ((1 << HALF) - 1)
        return np.stack([weight @ upper, weight @ lower, np.full(x.shape[1], weight.sum())])

    found = summed(vectors, halves, "bigint")
    if not len(found):
        return None
    n, sums = int(found[2][0]), [(int(u) << HALF) + int(v) for u, v in zip(found[0], found[1])]
    start = Whitening(n, sums, np.empty(0), np.empty(0))

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = start.centred(x)
        return (centred * weight[:, None]).T @ centred

    covariance = summed(vectors, products, "double") / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int((values > len(values) * 1e-14 * max(values[0], 0)).sum()))
    if not kept:
        return None
    return Whitening(n, sums, directions[:, :kept] / np.sqrt(values[:kept]), values[:kept] / np.trace(covariance))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        white = whitening.centred(x) @ whitening.projection
        return (white * weight[:, None]).T @ white

    covariance = summed(vectors, products, "double") / whitening.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened(rows: DataFrame, vector: str = "embedding", components: int = 16, steps: int = STEPS,
             by_copies: bool = False) -> DataFrame:
    """The rows with a struct ``whitened``: n, deviation, the ``components`` values, the share of the variance that each
    explains, and the identity error.  ``by_copies`` weights a vector by its number of rows instead of one.
    """
    spark = rows.sparkSession
    keyed = packed(rows).withColumn("key", on_grid(F.col(f"{ROW}.`{vector}`").cast("array<double>"), steps)).where("key is not null")
    folder = shared_work_dir(spark, "vectors")
    keyed.groupBy("key").agg(F.count("*").alias("copies")).write.parquet(folder)
    vectors = spark.read.parquet(folder)

    width = F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("int")
    vectors = vectors.withColumn("length", ((F.length("key") - 1) / width).cast("int"))
    usual = vectors.groupBy("length").agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    vectors = vectors.where(F.col("length") == (usual["length"] if usual else 0))
    vectors = vectors.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("bigint"))
    schema = ("struct<n:bigint,deviation:bigint,components:array<double>,explained:array<double>,identity_error:double>")
    found = fit(vectors, components) if usual else None
    if found is None:
        return unpacked(keyed.where(F.lit(False)), F.lit(None).cast(schema).alias("whitened"))
    error = identity_error(vectors, found)

    @F.arrow_udf("struct<deviation:bigint,components:array<double>>")
    def white(keys: pa.Array) -> pa.Array:
        if not len(keys):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("components", pa.list_(pa.float64()))]))
        x = numbers_of(keys.to_pylist())
        values = pa.array(list(found.centred(x) @ found.projection), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(found.deviations(x), pa.int64()), values], ["deviation", "components"])

    # At most SHARES vectors are this frequent, so the list of them is small at any size.
    often = vectors.where(F.col("copies") > usual["rows"] / SHARES).select(
        F.col("key").alias("often"), F.ceil(F.col("copies") * SHARES / F.lit(usual["rows"])).alias("shares"))
    own = [F.col(f"{ROW}.`{c}`") for c in rows.columns if c != vector]
    share = F.coalesce(F.pmod(F.xxhash64(F.lit(0), *own), F.col("shares")), F.lit(0))
    spread = keyed.join(F.broadcast(often), F.col("key") == F.col("often"), "left").select(ROW, "key", share.alias("share"))
    once = vectors.select("key", white.asNondeterministic()("key").alias("white"))
    each = once.join(F.broadcast(often), F.col("key") == F.col("often"), "left").select(
        "key", "white", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("shares") - 1, F.lit(0)))).alias("share"))
    return unpacked(spread.join(each, ["key", "share"]), F.struct(
        F.lit(found.n).cast("bigint").alias("n"), "white.deviation", "white.components",
        F.array(*map(F.lit, found.explained.tolist())).alias("explained"), F.lit(error).alias("identity_error")).alias("whitened"))
