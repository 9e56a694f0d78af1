"""Rule ledger and quality trees."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm import quality_rules, quality_trees
from larder.llm.text_measures import FIELDS, measure

GOOD = "The harbour lay quiet while three old boats turned slowly on their ropes at dusk."


@given(st.lists(st.sampled_from(["a", "b", "c"]), max_size=40))
def test_repeated_words_equal_a_plain_count(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    held = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    found = dict(zip(FIELDS, measure(" ".join(words).encode())))
    assert found["n_repeat_words"] == len(held) and found["n_words"] == len(words)


def test_measures_of_odd_texts():
    found = dict(zip(FIELDS, measure("é x\x85y\nsame\n \nsame\n# *".encode())))
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"]) == (6, 14, 2, 1)
    assert measure(b"") == (0,) * len(FIELDS)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, GOOD, "x"), (1, GOOD, "x"), (2, None, None), (3, "", "y"), (4, "spam ham " * 50, "z"), (None, "*** " * 40, "z")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, failed_rules string")


def test_policy_keeps_whole_rows(docs):
    kept = quality_rules.apply_policy(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, GOOD, "x")] * 2
    assert quality_rules.apply_policy(docs.limit(0)).count() == 0


def test_ablation_counts_follow_from_the_bits(docs):
    found = quality_rules.ledger(docs).select("doc_id", "failed_rules")
    bits = [r.failed_rules for r in found.collect()]
    mask = quality_rules.policy_mask(quality_rules.CURRENT)
    for row in quality_rules.ablation(found).collect():
        bit = 1 << [r.name for r in quality_rules.RULES].index(row.rule)
        assert row.n_failed == sum(b & bit > 0 for b in bits)
        assert row.n_failed_only_this == sum(b & mask == bit for b in bits)
        assert row.n_kept_without == sum(b & mask & ~bit == 0 for b in bits)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = quality_trees.fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == (y[3000:] > 0.5)).mean() > 0.97


def test_flat_trees_equal_a_walk_node_by_node():
    made = np.random.default_rng(2)
    x = made.integers(0, 9, size=(500, 4)).astype(float)
    trees = quality_trees.fit(x, (x[:, 0] + x[:, 2] > 8).astype(float), trees=10, depth=3)
    for row, margin in zip(x, trees.margin(x)):
        total = trees.start
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert abs(total - margin) < 1e-9


def test_trees_without_labels_give_one_score(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    scores = [r.score for r in quality_trees.scored(docs, quality_trees.train(docs, none)).collect()]
    assert len(scores) == 6 and set(scores) == {0.5}
    assert quality_trees.scored(docs.limit(0), quality_trees.train(docs.limit(0), none)).count() == 0


def test_held_out_quality(spark, data_dir):
    from larder.llm.queries import quality_scores
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = quality_scores(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
