"""Shared helpers of the text operators: reading tables, row containers and binary text."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = "__row"
REMEMBERED_BYTES = 128 * 2**20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, by any path that Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def utf8(name: str = "text") -> Column:
    """A text column as its UTF-8 bytes; NULL counts as the empty text."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"").cast("binary"))


def packed(docs: DataFrame) -> DataFrame:
    """One column that holds each whole row, so columns added beside it never clash with its own."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias(ROW))


def unpacked(rows: DataFrame, *more: Column) -> DataFrame:
    """The rows that ``packed`` holds, with their own columns and then ``more``."""
    return rows.select(f"{ROW}.*", *more)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for the rows whose key, as text, has a CRC-32 that leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """(text, label) of at most ``at_most`` labelled documents, the ones with the smallest key hash.

    The choice depends on the keys alone, so it is the same in every run.  The bound makes the
    broadcast of keys and the collected sample small at any input size.  Where a key has several
    labels, the largest holds.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(at_most)
    )
    texts = docs.select("doc_id", utf8().alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


class Remembered(dict):
    """Results that a worker keeps for words it has met, up to so many bytes.  Common words are met first and stay."""

    spent = 0

    def lacking(self, words: Iterable[str]) -> set[str]:
        """The words not met before.  Each is looked up: ``set.difference`` would walk through all that is kept."""
        return {word for word in words if word not in self}

    def settle(self, new: Collection[str], size: int) -> None:
        """Keep the words just added if their results and themselves, of ``size`` bytes, still fit; else forget them."""
        size += sum(200 + 4 * len(word) for word in new)  # at most, with what Python adds to each
        if self.spent + size <= REMEMBERED_BYTES:
            self.spent += size
        else:
            for word in new:
                del self[word]
