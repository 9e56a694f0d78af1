"""Every stage and operator copes with odd rows, an empty table and columns named like its own."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from larder.llm import licenses, mixing, near_duplicates, phrase_prints, quality_rules, repeats

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLASHING = ["n_words", "own", "stream", "chunk", "place", "fp", "key", "root", "text_hash", "measured", "failed_rules", "pieces",
            "found", "at", "start", "block", "hash", "Total"]
PROSE = " ".join(f"word{i * i % 97} tells{i % 31} of{i % 7} river{i}" for i in range(60))
OTHER = " ".join(f"stone{i * 7 % 89} keeps{i % 29} no{i % 11} hill{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd(spark):
    # Made up for the test: NULLs in every column, empty, blank and very long texts, repeated rows.
    rows = [(1, PROSE, "en", "a", 1), (2, PROSE, "en", "a", 1), (2, PROSE, "en", "a", 1), (3, OTHER + " Ünï 漢字 \U0001f600", None, None, None),
            (None, OTHER, "en", "b", 2), (None, None, None, None, None), (4, "", "de", "", 0), (5, " \n\t ", "de", "b", 4),
            (6, " ".join(f"long{i}" for i in range(60_000)), "en", "a", 5), (7, "x" * 300_000, "en", "c", 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


def test_stages_keep_columns_and_rows(spark, odd, scratch):
    for name, docs in (("odd", odd), ("empty", odd.limit(0))):
        for step, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, "").write.parquet(f"{scratch}/{name}/{step}")
            found = spark.read.parquet(f"{scratch}/{name}/{step}")
            if step < len(corpus_pipeline.STAGES) - 1:
                assert found.columns == odd.columns
                assert found.where(" or ".join(f"`{c}` != 'own {c}'" for c in CLASHING)).isEmpty()
            docs = found
        # Texts with too few words go, and each group of copies leaves the one with the smallest id.
        assert sorted([r.doc_id for r in docs.collect()], key=str) == ([1, 3, 6] if name == "odd" else [])


def test_pieces_keep_the_order_of_the_mix(spark, scratch):
    # Files of very different sizes, which Spark reads back largest first.
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('word ', cast(id as int)) as text", "'s' as source")
    docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    found = corpus_pipeline.as_pieces(spark, spark.read.parquet(f"{scratch}/mixed"), "").collect()
    assert sorted((r.position, r.doc_id) for r in found) == [(i, i) for i in range(400)]


@pytest.mark.parametrize("operator", [
    quality_rules.ledger, licenses.scan, near_duplicates.near_duplicates, repeats.removal_report, mixing.mixing_plan, phrase_prints.edit_likeness])
def test_operators_give_a_row_for_each_row(odd, operator):
    assert operator(odd).count() == odd.count()
    assert operator(odd.limit(0)).count() == 0
