"""From raw documents to training input: five stages, each stored before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm import mixing, near_duplicates, pieces, quality_rules, repeats
from larder.llm.common import read_table, utf8
from larder.llm.queries import PIECES
from larder.sources.storage import shared_work_dir


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the current quality policy keeps."""
    return quality_rules.apply_policy(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return near_duplicates.one_of_each(docs, shingle=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that stand in an earlier one; ``n_chars`` follows the text."""
    kept = repeats.without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType))


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in an order in which every source keeps to its target weight."""
    return mixing.mix(docs)


def in_stored_order(docs: DataFrame) -> DataFrame:
    """doc_id, source and text of stored documents, and their ``position`` (from 0) in the order they were written in.

    Spark reads files back in any order, so the position comes from each row's file and its place there.
    """
    stored = docs.metadataColumn("_metadata")
    rows = docs.select("doc_id", "source", "text", stored["file_name"].alias("file"), stored["row_index"].alias("row"))
    part = F.expr("try_cast(regexp_extract(name, 'part-([0-9]+)', 1) as bigint)")
    before = Window.orderBy(part, F.length("name"), "name").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(F.col("file").alias("name")).agg(F.count("*").alias("n"))  # a row for each file
    starts = files.select("name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), F.col("file") == F.col("name")).select(
        "doc_id", "source", "text", (F.col("start") + F.col("row")).alias("position"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and its ``position`` in the mix."""
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    found = in_stored_order(docs).select("doc_id", "source", "position", pieces.encoded(utf8(), vocabulary).alias("found"))
    return found.select("doc_id", "source", "position", F.size("found.pieces").alias("n_pieces"), "found.pieces", "found.round_trips")


STAGES = [
    ("quality rules", passing_rules),
    ("near duplicates", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", in_mixed_order),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is kept as Parquet in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_work_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
