"""The text operators over whole stored tables: one function (spark, root) for each question."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (licenses, mixing, near_duplicates, page_text, periodic_runs, personal_data, phrase_prints, pieces, quality_rules,
                        quality_trees, repeats, toxicity, whitening)
from larder.llm.common import ROW, in_fold, read_table, utf8

PIECES = "piece_bpe_32k.model"


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule measurements, failed rules and verdict under the current policy."""
    found = quality_rules.ledger(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failed_rules"), quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(F.col("failed_rules")).alias("kept"),
        "failed_rules",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; the labels of one fold in five are never learnt from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = in_fold("doc_id", 5, 0)
    trees = quality_trees.train(docs, labels.where(~held_out))
    return quality_trees.scored(docs, trees).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", page_text.extracted(utf8("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def text_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives its text back."""
    vocabulary = pieces.Vocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES))
    docs = read_table(spark, root, "documents").select("doc_id", pieces.encoded(utf8(), vocabulary).alias("found"))
    return docs.select("doc_id", F.size("found.pieces").alias("n_pieces"), "found.pieces", "found.round_trips")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The block and slot of every document in a mix that lifts small sources."""
    return mixing.mixing_plan(read_table(spark, root, "documents"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names, and where the counted phrases stand."""
    found = licenses.scan(read_table(spark, root, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda at: at.start.cast("bigint"))
    named = F.transform("phrases", lambda at: at.label)
    every = F.concat(named, F.transform("licenses", lambda at: at.label))
    return found.select(
        f"{ROW}.doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        licenses.labels(named).alias("base_labels"), licenses.labels(every).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda at: at.confidence)), F.lit(0.0)).alias("score"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; the labels of one fold in three are never learnt from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = in_fold("doc_id", 3, 1)
    machine = toxicity.train(docs, labels.where(~held_out))
    return toxicity.scored(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def edit_resemblance(spark: SparkSession, root: str) -> DataFrame:
    """How alike the fingerprints of every document, of an edited copy and of its neighbour are."""
    return phrase_prints.edit_likeness(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the passages that stand earlier in the corpus."""
    return repeats.removal_report(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding whitened: a row for each of its first 16 components."""
    found = whitening.whitened(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    each = found.select("vec_id", "whitened", F.posexplode("whitened.components").alias("place", "value"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "whitened.n", "whitened.deviation", F.col("value").alias("whitened"),
        F.get("whitened.explained", F.col("place")).alias("explained"), "whitened.identity_error")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document: how much of each common kind, and where everything stands."""
    docs = read_table(spark, root, "documents").select("doc_id", personal_data.found(F.col("text")).alias("found"))
    common = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("found", lambda span: span.kind == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    return docs.select(
        "doc_id", *map(count, common), F.sha2(listed(F.filter("found", lambda span: span.kind.isin(*common))), 256).alias("base_sha256"),
        listed("found").alias("spans"))


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of documents: how many, the longest one, and digests of all and of the text without the repeats."""
    found = docs.select("doc_id", periodic_runs.found(utf8()).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("before"), (-run.period).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    most = found.withColumn("most", longest)
    return most.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.before")).alias("start"), "most.length",
        (-F.col("most.shorter")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.shorter")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
