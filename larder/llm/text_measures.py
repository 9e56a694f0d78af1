"""Measurements of whole texts: one pass per text, shared by the rules and the classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
DIGITS = b"0123456789"

FIELDS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_upper", "n_ascii_letters", "n_digits", "n_exclaims", "n_bars",
    "n_bytes", "longest_word",
)


def window_codes(ids: np.ndarray, distinct: int, width: int) -> np.ndarray:
    """A number for each run of ``width`` ids; two runs share it exactly if they are equal."""
    codes, size = ids, max(distinct, 1)
    for step in range(1, width):
        if size * distinct >= 2**62:
            codes = np.unique(codes, return_inverse=True)[1]
            size = int(codes.max()) + 1
        codes = codes[:-1] * distinct + ids[step:]
        size *= distinct
    return codes


def repeated_words(words: list[bytes], numbers: dict[bytes, int], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more, the first one included."""
    if len(words) <= width or len(numbers) == len(words):
        return 0
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    codes = window_codes(ids, len(numbers), width)
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    hit = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[hit] += 1
    starts[hit + width] -= 1
    return int((np.cumsum(starts) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``FIELDS`` for one text.  Words are runs without ASCII white space."""
    words = text.split()
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(text.decode("utf-8", "replace"))
    without = lambda kind: len(text) - len(text.translate(None, kind))
    return (
        len(words), chars - without(BLANKS), without(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words, numbers), len(numbers), len(lines), without(UPPER), without(LETTERS),
        without(DIGITS), text.count(b"!"), text.count(b"|"), len(text), max(map(len, numbers), default=0),
    )


def measures(text: Column) -> Column:
    """A struct of the fields above for a binary column; NULL is measured as the empty text."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in FIELDS) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py() or b"") for t in texts]
        columns = np.array(rows, np.int64).reshape(-1, len(FIELDS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(FIELDS))

    return measured.asNondeterministic()(text)
