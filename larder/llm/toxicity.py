"""Toxic texts by a subsequence string kernel and a support vector machine.

Two words are alike when they share subsequences of three letters; each counts less the more letters lie
between its own.  So an insult still resembles itself with letters put in or left out, and an unseen
form resembles the forms that were learnt.  The kernel's values against a set of landmark words
(Nyström) are the features of a linear machine.

As a document is labelled whole, its words are labelled by it: a word that toxic documents share and
clean ones hardly use is a positive example, unless copies of a few documents explain it (``insults``).  A
document's score comes from its three worst words: one plain insult is enough, and several doubtful ones add up.  Since
kernel and machine are both linear in the subsequences, the landmarks fold into one weight for each
subsequence, and a word is scored without visiting them.

NULL and empty texts have no words and score as low as a text of unsuspicious ones.  Without labels of
both kinds every score is the share of toxic labels.  Repeated rows score alike, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from larder.llm.common import Remembered, labelled_sample, utf8

TOXIC_ROWS, CLEAN_ROWS = 3_000, 9_000  # labelled documents to learn from, at most
POSITIVE_WORDS, NEGATIVE_WORDS, LANDMARKS = 1_500, 4_500, 300
DECAY = 0.6
SPAN = 6
WIDTH = 32
LETTERS = 29  # none, a to z, any other letter, the end of a word
GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a)]
DOCS_AT_ONCE = 256
WORST, NOTED = 3, -0.5  # words of a document that count, and the margin above which they do
TELLING, DOUBTFUL = 20, 5  # how much more often toxic documents hold an insult, or a word that is no example of either kind

SPELLED = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


class _Folding(dict):
    """Maps characters to plain letters, and those that are no letters to nothing."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        letter = LOOKALIKES.get(base, base)
        self[code] = letter if "a" <= letter <= "z" else "{" if letter.isalpha() else ""
        return self[code]


FOLDING = _Folding()


def plain(token: str) -> str:
    """The letters of a token, whatever stands between them; none when digits and signs prevail."""
    letters = token.translate(FOLDING)
    return letters if 2 * sum(map(str.isalpha, token)) >= len(letters) else ""


def tokens_of(text: bytes) -> set[str]:
    """The distinct tokens of a text, with those that are spelled out letter by letter joined."""
    chars = text.decode("utf-8", "replace").lower()
    return {*chars.split(), *("".join(run.split()) for run in SPELLED.findall(chars))}


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters as numbers, a row for each piece of ``WIDTH`` letters, and the word of each row."""
    step, words = WIDTH - SPAN, [f"|{w}|" for w in words]
    pieces = [(w[i : i + WIDTH], k) for k, w in enumerate(words) for i in range(0, max(1, len(w) - SPAN), step)]
    letters = "".join(p.ljust(WIDTH, "`") for p, _ in pieces).encode()
    codes = np.frombuffer(letters, np.uint8).reshape(-1, WIDTH).astype(np.int32) - ord("`")
    return codes, np.array([k for _, k in pieces], np.int64)


def subsequences(codes: np.ndarray):
    """For each way to leave gaps: the number of the subsequence at every start, and its weight."""
    for a, b in GAPS:
        x, y, z = codes[:, : WIDTH - a - b], codes[:, a : WIDTH - b], codes[:, a + b :]
        yield (x * LETTERS + y) * LETTERS + z, DECAY ** (a + b - 2), (z > 0)


def lengths(codes: np.ndarray) -> np.ndarray:
    """The length of each row in the kernel's space, were all its subsequences different."""
    return np.sqrt(sum(weight**2 * there.sum(axis=1) for _, weight, there in subsequences(codes)) + 1.0)


@dataclass
class Machine:
    """``weights``: one for each subsequence; ``bias``; ``slope`` and ``shift`` turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    known: Remembered = field(default_factory=Remembered)

    def __getstate__(self):
        return self.__dict__ | {"known": Remembered()}

    def word_margins(self, words: list[str]) -> np.ndarray:
        """How far each word lies on the toxic side."""
        if not words:
            return np.zeros(0)
        codes, word = letter_codes(words)
        total = sum(weight * self.weights[index].sum(axis=1) for index, weight, _ in subsequences(codes))
        margins = np.full(len(words), -np.inf)
        np.maximum.at(margins, word, total / lengths(codes) + self.bias)
        return margins

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """How far the worst words of each text reach beyond ``NOTED``, together; forms of one word count once."""
        found = []
        for first in range(0, len(texts), DOCS_AT_ONCE):
            tokens = [tokens_of(text) for text in texts[first : first + DOCS_AT_ONCE]]
            new = list(self.known.lacking(set().union(*tokens)))
            for i in range(0, len(new), 20_000):
                part = new[i : i + 20_000]
                self.known.update(zip(part, self.word_margins([plain(t) for t in part]).tolist()))
            found += [sum(margin - NOTED for margin in nlargest(WORST, set(map(self.known.__getitem__, own))) if margin > NOTED)
                      for own in tokens]
            self.known.settle(new, 0)
        return np.array(found, np.float64)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def kernel(codes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of rows of letters against landmark weights (subsequences, landmarks)."""
    parts = []
    for rows in np.array_split(codes, len(codes) // 256 + 1):
        values = sum(weight * landmarks[index].sum(axis=1) for index, weight, _ in subsequences(rows))
        parts.append(values / lengths(rows)[:, None])
    return np.concatenate(parts)


def support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last is the bias."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        near = y * (x @ w) < 1
        held = x[near] * cost[near, None]
        new = np.linalg.solve(held.T @ x[near] + ridge * np.eye(len(w)), held.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(positive: list[str], negative: list[str]) -> Machine:
    """A machine that tells the positive words from the negative ones."""
    landmarks = positive[: LANDMARKS // 2] + negative[: LANDMARKS - min(len(positive), LANDMARKS // 2)]
    codes = letter_codes([w[: WIDTH - 2] for w in landmarks])[0]
    table = np.zeros((LETTERS**3, len(codes)), np.float32)
    for index, weight, there in subsequences(codes):
        np.add.at(table, (index, np.arange(len(codes))[:, None]), (weight * there).astype(np.float32))
    table /= lengths(codes).astype(np.float32)
    values, vectors = np.linalg.eigh(kernel(codes, table))
    strong = values > 1e-6 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    words = positive + negative
    rows = letter_codes([w[: WIDTH - 2] for w in words])[0]
    y = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
    cost = np.where(y > 0, len(negative) / len(positive), 1.0)
    w = support_vectors(kernel(rows, table) @ whiten, y, cost)
    return Machine((table @ (whiten @ w[:-1])).astype(np.float32), float(w[-1]))


def calibrate(machine: Machine, margins: np.ndarray, label: np.ndarray) -> Machine:
    """Fit the probability of label 1 to the margins of labelled texts (logistic, by Newton steps)."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, x.T @ (p - label) + 1e-3 * w), -2, 2)
    machine.slope, machine.shift = float(w[0]), float(w[1])
    return machine


def insults(documents: list[set[str]], least: int = 3, together: float = 0.7) -> list[str]:
    """The words that make toxic documents toxic, of the suspicious words in each of them.

    Copies of one toxic document make all its words suspicious.  So first the words are taken that
    explain most documents not explained yet, as long as ``least`` documents are; then those that
    keep company with no single one of these in more than the share ``together`` of their documents.
    """
    holds: dict[str, set[int]] = {}
    for i, words in enumerate(documents):
        for word in words:
            holds.setdefault(word, set()).add(i)
    chosen, open_ = [], set(range(len(documents)))
    while holds:
        word = max(holds, key=lambda w: (len(holds[w] & open_), w))
        if word in chosen or len(holds[word] & open_) < min(least, len(documents)):
            break
        chosen.append(word)
        open_ -= holds[word]
    first = set(chosen)
    return chosen + sorted(
        word for word, own in holds.items()
        if word not in first and all(len(own & holds[w]) <= together * len(own) for w in first))


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """A machine from a bounded sample of labelled documents; words are counted by Spark."""
    toxic = labelled_sample(docs, labels.where("toxic = 1"), "toxic", TOXIC_ROWS)
    clean = labelled_sample(docs, labels.where("toxic = 0"), "toxic", CLEAN_ROWS)
    sample = toxic.unionByName(clean)

    @F.arrow_udf(ArrayType(StringType()))
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({plain(t) for t in tokens_of(x.as_py())} - {""}) for x in texts], pa.list_(pa.string()))

    counts = (
        sample.select("label", F.explode(words("text")).alias("word")).groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    constant = Machine(np.zeros(LETTERS**3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    if not n_toxic or not n_clean:
        return constant
    # So many toxic documents and hardly a clean one share such a word by chance once in 10,000 words.
    needed = int(np.ceil(np.log(1e-4) / np.log(share)))
    more_often = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    suspicious = (F.col("toxic") >= needed) & (more_often >= TELLING)
    doubtful = (F.col("toxic") >= 3) & (more_often >= DOUBTFUL)
    first = lambda rows, n, *order: [r["word"] for r in rows.orderBy(*order, "word").limit(n).collect()]
    suspects = set(first(counts.where(suspicious), POSITIVE_WORDS, F.desc("toxic")))
    held = toxic.select(F.array_intersect(words("text"), F.lit(sorted(suspects)).cast("array<string>")).alias("words"))
    positive = insults([set(r["words"]) for r in held.collect()])
    ordinary = counts.where((F.col("clean") > 0) & ~suspicious & ~doubtful)
    negative = first(ordinary, NEGATIVE_WORDS, F.xxhash64("word"))
    if not positive or not negative:
        return constant
    machine = fit(positive, negative)
    # Clean words that the first machine takes for insults teach the second one.
    mistaken = (
        ordinary.select("word", score_words(F.col("word"), machine).alias("margin"))
        .where("margin > -0.5").orderBy(F.desc("margin"), "word").limit(NEGATIVE_WORDS)
    )
    machine = fit(positive, list(dict.fromkeys(negative + [r["word"] for r in mistaken.collect()])))
    seen = sample.select(margin(F.col("text"), machine).alias("margin"), "label").toArrow()
    return calibrate(machine, np.array(seen["margin"]), np.array(seen["label"]))


def score_words(word: Column, machine: Machine) -> Column:
    @F.arrow_udf(DoubleType())
    def margins(words: pa.Array) -> pa.Array:
        return pa.array(machine.word_margins(words.to_pylist()))

    return margins.asNondeterministic()(word)


def margin(text: Column, machine: Machine) -> Column:
    """The margin of each text (see ``Machine.margins``), for a binary column."""

    @F.arrow_udf(DoubleType())
    def margins(texts: pa.Array) -> pa.Array:
        return pa.array(machine.margins([t.as_py() or b"" for t in texts]))

    return margins.asNondeterministic()(text)


def scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and the probability that a document is toxic."""
    value = F.greatest(F.least(machine.slope * F.col("margin") + machine.shift, F.lit(30.0)), F.lit(-30.0))
    return docs.select("doc_id", margin(utf8(), machine).alias("margin")).select(
        "doc_id", (1 / (1 + F.exp(-value))).alias("score"))
