"""Personal data against plain patterns, and the kinds that need a cue.  All names and numbers are made up."""

import random
import re

from pyspark.sql import functions as F

from larder.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain(text):
    return sorted((m.start(), kind, m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m[0]))


def test_common_kinds_equal_plain_patterns():
    made = random.Random(5)
    parts = ["@", ".", "+", " ", "-", "(", ")", "a", "Z", "é", "İ", "x@y.de", "1.2.3.4", "10.0.0.256", "4111 1111 1111 1111", "+49 30 1234567", "0", "7", "25"]
    for _ in range(20_000):
        text = "".join(made.choice(parts) for _ in range(made.randrange(14)))
        assert sorted(s for s in personal_data.spans(text) if s[1] in PLAIN) == plain(text), text


def test_kinds_with_cues():
    text = ("ftp://jo:pw1@host.example, tel:030-1234567, IBAN: DE89 3704 0044 0532 0130 00, account no. 12345678; "
            'API_KEY="abcd1234efgh5678" token of thanks; iban DE00 3704 0044 0532 0130 00')
    found = [(kind, text[start:stop]) for start, kind, stop in personal_data.spans(text)]
    assert found == [("login", "jo:pw1"), ("email", "pw1@host.example"), ("tel", "030-1234567"), ("iban", "DE89 3704 0044 0532 0130 00"), ("account", "12345678"),
                     ("secret", "abcd1234efgh5678")]


def test_long_texts_take_linear_time():
    for text in ("a@" * 300_000, "1" * 600_000, "1." * 300_000, "+1 " * 200_000, "a" * 600_000 + "@", "token " * 100_000, "account " * 100_000):
        personal_data.spans(text)


def test_odd_rows_and_masks(spark):
    rows = [(1, None), (2, ""), (3, "Ask ü@b.de or a@b.de, 10.0.0.1."), (3, "Ask ü@b.de or a@b.de, 10.0.0.1.")]
    docs = spark.createDataFrame(rows, "id int, text string").withColumn("found", personal_data.found(F.col("text")))
    got = docs.select("found", personal_data.masked(F.col("text"), F.col("found")).alias("masked")).collect()
    assert [len(r.found) for r in got] == [0, 0, 2, 2]
    assert [r.masked for r in got] == [None, "", "Ask ü@b.de or <email>, <ip>.", "Ask ü@b.de or <email>, <ip>."]
    assert docs.limit(0).count() == 0
