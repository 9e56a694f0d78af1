"""Toxicity: insults with gaps and added letters, odd texts, held-out documents.

The insults in these tests are made up or mild, and serve only to try the classifier.
"""

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from larder.llm import toxicity


def test_changed_insults_are_still_found():
    plain = [a + b for a in ("har", "wen", "lis", "tor", "mab", "ked", "sun", "pol") for b in ("ter", "ing", "dow", "mis", "ral", "net", "")]
    machine = toxicity.fit(["blorgnak", "snizzfop"], plain)
    near = machine.word_margins(["blorgnak", "blorxgnak", "blrgnak", "snizzzfop", "snizfop"])
    assert near.min() > machine.word_margins(plain).max()


def test_tokens_are_stripped_and_spelled_words_joined():
    assert toxicity.plain("sn-i.zz*f0p!") == "snizzfop"
    assert "blorg" in toxicity.tokens_of(b"you b l o r g there")
    assert toxicity.plain("12345") == ""


def test_copies_of_one_document_make_no_insults():
    documents = [{"rude", f"w{i}"} for i in range(6)] + [{"rude", "harmless", "plain"}] * 5
    assert toxicity.insults(documents) == ["rude"]


def test_kernel_equals_a_plain_sum_over_subsequences():
    def subsequences(word):
        letters, found = f"|{word}|", defaultdict(float)
        for i, j, k in combinations(range(len(letters)), 3):
            if k - i < toxicity.SPAN:
                found[letters[i] + letters[j] + letters[k]] += toxicity.DECAY ** (k - i - 2)
        return found

    words, weights = ["blorgnak", "a", "banana", "snizzfop"], np.random.default_rng(1).normal(size=toxicity.LETTERS**3).astype(np.float32)
    weights[:: toxicity.LETTERS] = 0  # as in any fitted machine: nothing follows the end of a word
    number = lambda three: sum((ord(c) - ord("`")) * toxicity.LETTERS**n for n, c in zip((2, 1, 0), three))
    for word, margin in zip(words, toxicity.Machine(weights, 0.25).word_margins(words)):
        letters = f"|{word}|"
        length = sum(toxicity.DECAY ** (2 * (k - i - 2)) for i, _, k in combinations(range(len(letters)), 3) if k - i < toxicity.SPAN)
        expected = sum(value * weights[number(three)] for three, value in subsequences(word).items()) / np.sqrt(length + 1) + 0.25
        assert np.isclose(margin, expected, atol=1e-4)


def test_doubtful_words_add_up():
    machine = toxicity.Machine(np.zeros(toxicity.LETTERS**3, np.float32), 0.0)
    machine.known.update({"mild": -0.3, "mild!": -0.3, "odd": -0.25, "plain": -2.0, "rude": 1.0})
    assert np.allclose(machine.margins([b"", b"plain", b"mild mild!", b"mild odd plain", b"rude"]), [0, 0, 0.2, 0.45, 1.5])


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x" * 100_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    scores = [r.score for r in toxicity.scored(docs, toxicity.train(docs, labels)).collect()]
    assert len(scores) == 4 and np.allclose(scores, scores[0])
    assert toxicity.scored(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_held_out_toxicity(spark, data_dir):
    from larder.llm.queries import toxicity_scores
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
    found = held.groupBy("toxic").agg(F.avg("predicted")).collect()
    rates = {r[0]: r[1] for r in found}
    assert rates[1] > 0.8 and rates[0] < 0.02
