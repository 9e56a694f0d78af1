"""Personal data by anchors: one automaton finds the cues, small parsers find the boundaries.

An Aho-Corasick automaton passes over a text once and stops at at-signs, plus signs, numbers, schemes
and words such as "account" or "token".  The parser of each cue expands from there in both directions
and checks what it finds: octets up to 255, check digits of cards and IBANs, counts of digits.

Kinds: ``email``, ``ip``, ``card`` and ``phone`` (international, with a plus sign) are found wherever they
stand.  The others need their cue beside them: ``login`` (user name and password in a web address), ``tel``
(the number of a tel: link), ``iban``, ``account`` (a number after a word for it) and ``secret`` (a key, token or
password given by name).  Matches of one kind never overlap; a candidate that fails its check is passed
over as a whole.

NULL and empty texts hold nothing.  Repeated rows are read alike, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "tel", "iban", "account", "secret")
SPANS = "array<struct<kind:string,start:bigint,stop:bigint>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What may follow a cue; the group is the span.
FOLLOWING = {
    "login": re.compile(r"([^\s/@:\"'<>]{1,256}(?::[^\s/@\"'<>]{0,256})?)@[A-Za-z0-9]"),
    "tel": re.compile(r"([0-9][0-9().-]{4,24}[0-9])(?![0-9])"),
    "iban": re.compile(r"[\s:=]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])"),
    "account": re.compile(r"(?:\s{0,3}(?:no\.?|nr\.?|number|[#:=])){0,3}\s{0,3}([0-9](?:[ -]?[0-9]){5,19})(?![0-9])", re.I),
    "secret": re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?((?=[A-Za-z_+/.=-]*[0-9])[A-Za-z0-9_+/.=-]{12,})"),
}
CUES = {
    "login": ["://"],
    "tel": ["tel:"],
    "iban": ["iban"],
    "account": ["account", "acct", "konto", "kontonummer", "cuenta", "compte"],
    "secret": ["token", "secret", "password", "passwd", "api key", "api_key", "api-key", "apikey", "access_key"],
}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "number")
    found.add_word("@", "email")
    found.add_word("+", "phone")
    for kind, words in CUES.items():
        for word in words:
            found.add_word(word, kind)
    found.make_automaton()
    return found


def _is_card(digits: str) -> bool:
    """14 to 19 digits whose last one is the Luhn check digit of the others."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    """True if the letters, read as numbers from 10 on, leave 1 modulo 97."""
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


CHECKS = {
    "card": lambda found: _is_card(found.replace(" ", "").replace("-", "")),
    "phone": lambda found: 10 <= sum(map(str.isdigit, found)) <= 15,
    "ip": lambda found: all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split(".")),
    "iban": lambda found: _is_iban(found.replace(" ", "")),
}


def spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, stop) of all personal data in a text, by start and then in the order of ``KINDS``."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have longer small forms
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    found, done, last_at = [], dict.fromkeys(KINDS, 0), 0

    def take(kind: str, start: int, stop: int) -> None:
        done[kind] = stop
        if kind not in CHECKS or CHECKS[kind](text[start:stop]):
            found.append((start, kind, stop))

    for at, cue in _automaton().iter(lower):
        if cue == "number":
            if at and lower[at - 1] in "0123456789":  # its parsers began at the first digit
                continue
            for kind, pattern in (("ip", IP), ("card", CARD)):
                if at >= done[kind] and (match := pattern.match(text, at)):
                    take(kind, at, match.end())
        elif cue == "email":
            since = max(done["email"], last_at)
            start, last_at = since + len(text[since:at].rstrip(LOCAL)), at + 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                take("email", start, match.end())
        elif cue == "phone":
            if at >= done["phone"] and (match := PHONE.match(text, at)):
                take("phone", at, match.end())
        elif (match := FOLLOWING[cue].match(text, at + 1)) and match.start(1) >= done[cue]:
            take(cue, *match.span(1))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def found(text: Column) -> Column:
    """The personal data of a text column: kind, start and stop (in characters, the stop not included)."""

    @F.arrow_udf(SPANS)
    def scanned(texts: pa.Array) -> pa.Array:
        starts, kinds, stops, ends = [], [], [], [0]
        for value in texts:
            for start, kind, stop in spans(value.as_py() or ""):
                starts.append(start)
                kinds.append(kind)
                stops.append(stop)
            ends.append(len(starts))
        parts = [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["kind", "start", "stop"]))

    return scanned.asNondeterministic()(text)


def masked(text: Column, spans_: Column) -> Column:
    """The text with each span that :func:`found` gave replaced by its kind in angle brackets; of overlapping ones, the first."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))
    replaced = lambda done, span: F.when(span.start < done.at, done).otherwise(F.struct(
        F.concat(done.text, F.substring(text, done.at + 1, span.start - done.at), F.lit("<"), span.kind, F.lit(">")).alias("text"),
        span.stop.alias("at")))
    rest = lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text)))
    return F.aggregate(spans_, start, replaced, rest)
