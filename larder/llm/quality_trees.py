"""Quality classifier: histogram gradient-boosted trees over document statistics.

``fit`` grows the trees from binned statistics of a bounded sample of labelled documents.  All
trees are complete binary trees of one depth, held in flat arrays, so a batch of documents walks
every tree at once with one numpy lookup per level.

NULL and empty texts have the statistics of a text without words and get a score like any other.
A sample with one class only, or none, gives a constant score.  Repeated rows score alike, and an empty table gives an
empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from larder.llm.common import labelled_sample, utf8
from larder.llm.text_measures import FIELDS, measure

SAMPLE_ROWS = 20_000
BINS = 64


def statistics(measured: np.ndarray) -> np.ndarray:
    """Scale-free statistics, a row for each row of measurements."""
    m = dict(zip(FIELDS, measured.astype(np.float64).T))
    words, lines, letters = (np.maximum(m[k], 1) for k in ("n_words", "n_lines", "n_ascii_letters"))
    size = np.maximum(m["n_bytes"], 1)
    return np.stack([
        np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / words, m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words, m["n_distinct_words"] / words, words / lines, m["n_upper"] / letters,
        m["n_digits"] / size, m["n_exclaims"] / words, m["n_bars"] / words, m["n_ascii_letters"] / size,
        np.log1p(m["longest_word"]),
    ], axis=1)


@dataclass
class Trees:
    """``feature`` and ``threshold``: (trees, inner nodes); ``value``: (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def margin(self, stats: np.ndarray) -> np.ndarray:
        """The summed leaf values of every row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(stats), len(trees)), np.int64)
        rows = np.arange(len(stats))[:, None]
        for _ in range(int(np.log2(self.feature.shape[1] + 1))):
            right = stats[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return self.start + self.value[trees, node - self.feature.shape[1]].sum(axis=1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(stats), -30, 30)))


def _grow(bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int, rate: float, ridge: float):
    """One tree: the split of each node is the best over the histograms of its gradients."""
    inner, n_features = 2**depth - 1, bins.shape[1]
    feature, cut = np.zeros(inner, np.int64), np.full(inner, BINS)
    node = np.zeros(len(bins), np.int64)
    for level in range(depth):
        first, width = 2**level - 1, 2**level
        at = node - first
        best = np.zeros(width)
        for f in range(n_features):
            cell = at * BINS + bins[:, f]
            g = np.bincount(cell, grad, width * BINS).reshape(width, BINS).cumsum(axis=1)
            h = np.bincount(cell, hess, width * BINS).reshape(width, BINS).cumsum(axis=1)
            g_all, h_all = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < 1) | (h_all - h < 1)] = 0
            where = gain.argmax(axis=1)
            better = gain[np.arange(width), where] > best + 1e-9
            best[better] = gain[np.arange(width), where][better]
            feature[first : first + width][better] = f
            cut[first : first + width][better] = where[better]
        node = 2 * node + 1 + (bins[np.arange(len(bins)), feature[node]] > cut[node])
    leaf = node - inner
    g, h = np.bincount(leaf, grad, inner + 1), np.bincount(leaf, hess, inner + 1)
    value = -rate * g / (h + ridge)
    return feature, cut, value, value[leaf]


def fit(stats: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        ridge: float = 1.0) -> Trees:
    """Boosted trees for the log-odds of label 1."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(label)) < 2:
        trees = 0
    inner = 2**depth - 1
    found = Trees(np.zeros((trees, inner), np.int64), np.zeros((trees, inner)), np.zeros((trees, inner + 1)), start)
    if not trees:
        return found
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in stats.T]
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, stats.T)], axis=1)
    margin = np.full(len(label), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        feature, cut, value, step = _grow(bins, p - label, p * (1 - p), depth, rate, ridge)
        found.feature[t], found.value[t] = feature, value
        found.threshold[t] = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut)]
        margin += step
    return found


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees from the statistics of at most ``sample_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, label, sample_rows)
    rows = sample.select(_measured(F.col("text")).alias("measured"), "label").toArrow()
    if not rows.num_rows:
        return fit(np.zeros((0, len(statistics(np.zeros((1, len(FIELDS)))).T))), np.zeros(0))
    return fit(statistics(np.array(rows["measured"].to_pylist())), np.array(rows["label"]))


@F.arrow_udf(ArrayType(LongType()))
def _measured(texts: pa.Array) -> pa.Array:
    return pa.array([measure(t.as_py() or b"") for t in texts], pa.list_(pa.int64()))


def score(text: Column, trees: Trees) -> Column:
    """The probability of label 1 for each text, given as bytes."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        measured = np.array([measure(t.as_py() or b"") for t in texts], np.int64).reshape(-1, len(FIELDS))
        return pa.array(trees.score(statistics(measured)))

    return scored.asNondeterministic()(text)


def scored(docs: DataFrame, trees: Trees) -> DataFrame:
    """doc_id and score of every document."""
    return docs.select("doc_id", score(utf8(), trees).alias("score"))
