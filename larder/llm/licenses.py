"""License scan: ordered signature rules over the words of a text.

A text is read as lower-case words of letters and digits.  Only texts that hold one of a few keywords
go on, and in them only the places where some signature's first word stands.  There the signatures
that begin with that word are tried in their order, and the first that fits is the detection at that
place: order is priority.  A detection that lies within another is suppressed, so "GNU General Public
License version 2" is one ``gpl-2.0`` and not a ``gpl`` beside it.

Everything is a column expression on one row, so a scan is a single pass without a shuffle.  NULL and
empty texts have no words and no detections.  Repeated rows are read alike, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import ROW, packed

# The phrases whose places are counted, and the labels they stand for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Every signature needs one of these, so other texts are never searched.
KEYWORDS = (
    "licen", " cc ", " cc0 ", "gpl", "copyright", "copyleft", "public domain", "spdx", "redistribut", "warranty",
    "permission", "creative commons", " clause ", " endorse ", " no attribution ",
    "gfdl", "proprietary and confidential", "rights reserved", " apache 2 0 ", " apache v2 0 ", " apache version 2 0 ",
    " apache version v2 0 ",
)

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 14  # words that a signature can span

# label | confidence | pattern over words, the first of them plain | versions.  {v} stands for a version,
# L for license, licence, licensed or licenced; a pattern with versions also gives a rule without any, after those
# with one.  Names and years stand outside the patterns, so lists of copyright holders may have any length.
SIGNATURES = """
apache | 1.0 | spdx L identifier apache{v} | 1.0 1.1 2.0
mit-0 | 1.0 | spdx L identifier mit 0
mit | 1.0 | spdx L identifier mit
agpl | 1.0 | spdx L identifier agpl{v} | 1.0 3.0
lgpl | 1.0 | spdx L identifier lgpl{v} | 2.0 2.1 3.0
gpl | 1.0 | spdx L identifier gpl{v} | 1.0 2.0 3.0
bsd-2-clause | 1.0 | spdx L identifier bsd 2 clause
bsd-3-clause | 1.0 | spdx L identifier bsd 3 clause
mpl | 1.0 | spdx L identifier mpl{v} | 1.0 1.1 2.0
epl | 1.0 | spdx L identifier epl{v} | 1.0 2.0
isc | 1.0 | spdx L identifier isc
zlib | 1.0 | spdx L identifier zlib
boost | 1.0 | spdx L identifier bsl{v} | 1.0
unlicense | 1.0 | spdx L identifier unlicense
cc0 | 1.0 | spdx L identifier cc0{v} | 1.0
cc-by-sa | 1.0 | spdx L identifier cc by sa{v} | 3.0 4.0
cc-by | 1.0 | spdx L identifier cc by(?! n){v} | 3.0 4.0
agpl | 1.0 | gnu affero general public L{v} | 1.0 3.0
agpl | 1.0 | affero general public L{v} | 1.0 3.0
agpl | 0.9 | gnu agpl{v} | 1.0 3.0
agpl | 0.8 | agpl{v} | 1.0 3.0
lgpl | 1.0 | gnu (?:lesser|library) general public L{v} | 2.0 2.1 3.0
lgpl | 1.0 | lesser general public L{v} | 2.1 3.0
lgpl | 0.9 | library general public L{v} | 2.0
lgpl | 0.9 | gnu lgpl{v} | 2.0 2.1 3.0
lgpl | 0.8 | lgpl{v} | 2.0 2.1 3.0
agpl-3.0 | 0.8 | agplv3
lgpl-2.1 | 0.8 | lgplv2 1
lgpl-3.0 | 0.8 | lgplv3
gpl-2.0 | 0.8 | gplv2
gpl-3.0 | 0.8 | gplv3
gfdl | 1.0 | gnu free documentation L{v} | 1.1 1.2 1.3
gfdl | 0.8 | gfdl{v} | 1.1 1.2 1.3
gpl | 1.0 | gnu general public L{v} | 1.0 2.0 3.0
gpl | 0.9 | gnu gpl{v} | 1.0 2.0 3.0
gpl | 0.8 | gpl{v} | 1.0 2.0 3.0
gpl | 0.7 | general public L{v} | 1.0 2.0 3.0
apache | 1.0 | apache (?:software )?L{v} | 1.0 1.1 2.0
apache | 0.9 | licensed under the apache (?:software )?L{v} | 1.1 2.0
apache-2.0 | 0.8 | apache (?:version )?v?2 0
apache | 0.9 | apache L
apache | 0.8 | asl{v} L
mit | 1.0 | mit L
mit | 0.9 | licensed under (?:the )?mit
mit | 0.9 | permission is hereby granted free of charge to any person obtaining a copy
mit | 0.8 | expat L
mit-0 | 1.0 | mit no attribution
bsd-4-clause | 1.0 | bsd (?:4|four) clause
bsd-3-clause | 1.0 | bsd (?:3|three) clause
bsd-2-clause | 1.0 | bsd (?:2|two) clause
0bsd | 1.0 | bsd (?:0|zero) clause
bsd-3-clause | 1.0 | (?:new|modified|revised) bsd L
bsd-2-clause | 1.0 | simplified bsd L
bsd-2-clause | 1.0 | freebsd L
bsd-4-clause | 1.0 | original bsd L
bsd | 0.9 | bsd (?:style )?L
bsd | 0.8 | redistribution and use in source and binary forms with or without modification
bsd-3-clause | 0.8 | endorse (?:or promote )?products
mpl | 1.0 | mozilla public L{v} | 1.0 1.1 2.0
mpl | 0.8 | mpl{v} L
epl | 1.0 | eclipse public L{v} | 1.0 2.0
edl | 1.0 | eclipse distribution L{v} | 1.0
eupl | 1.0 | european union public L{v} | 1.0 1.1 1.2
cddl | 1.0 | common development and distribution L{v} | 1.0 1.1
cpl | 1.0 | common public L{v} | 1.0
cpal | 1.0 | common public attribution L{v} | 1.0
ipl | 1.0 | ibm public L{v} | 1.0
osl | 1.0 | open software L{v} | 1.0 2.0 2.1 3.0
afl | 1.0 | academic free L{v} | 1.1 1.2 2.0 2.1 3.0
ecl | 1.0 | educational community L{v} | 1.0 2.0
artistic | 1.0 | artistic L{v} | 1.0 2.0
artistic | 0.9 | perl artistic L
isc | 1.0 | isc L
isc | 0.8 | permission to use copy modify and (?:or )?distribute this software for any purpose
zlib | 1.0 | zlib (?:libpng )?L
libpng | 1.0 | libpng L{v} | 2.0
boost | 1.0 | boost software L{v} | 1.0
python | 1.0 | python software foundation L{v} | 2.0
php | 1.0 | php L{v} | 3.0 3.01
ruby | 1.0 | ruby L
openssl | 1.0 | openssl L
postgresql | 1.0 | postgresql L
ncsa | 1.0 | university of illinois ncsa open source L
w3c | 1.0 | w3c software (?:notice and )?L
unicode | 1.0 | unicode (?:data files and software )?L
x11 | 1.0 | x11 L
curl | 1.0 | curl L
icu | 1.0 | icu L
wtfpl | 1.0 | do what the fuck you want to public L{v} | 2.0
wtfpl | 0.9 | wtfpl L
unlicense | 1.0 | unlicense
unlicense | 0.9 | this is free and unencumbered software released into the public domain
beerware | 1.0 | beerware L
json | 1.0 | json L
ofl | 1.0 | sil open font L{v} | 1.0 1.1
ofl | 0.8 | open font L{v} | 1.0 1.1
lppl | 1.0 | latex project public L{v} | 1.0 1.1 1.2 1.3
ms-pl | 1.0 | microsoft public L
ms-rl | 1.0 | microsoft reciprocal L
apsl | 1.0 | apple public source L{v} | 1.0 1.1 1.2 2.0
intel | 1.0 | intel open source L
nokia | 1.0 | nokia open source L
sun | 1.0 | sun industry standards source L{v} | 1.1 1.2
qpl | 1.0 | q public L{v} | 1.0
zpl | 1.0 | zope public L{v} | 1.1 2.0 2.1
ssp | 1.0 | server side public L{v} | 1.0
busl | 1.0 | business source L{v} | 1.0 1.1
elastic | 1.0 | elastic L{v} | 1.0 2.0
commons-clause | 1.0 | commons clause L
odbl | 1.0 | open database L{v} | 1.0
odc-by | 1.0 | open data commons attribution L{v} | 1.0
pddl | 1.0 | (?:open data commons )?public domain dedication and L
ogl | 1.0 | open government L{v} | 1.0 2.0 3.0
cdla-permissive | 1.0 | community data L agreement permissive{v} | 1.0 2.0
cdla-sharing | 1.0 | community data L agreement sharing{v} | 1.0
openrail | 1.0 | openrail(?: m)? L
cc-by-nc-sa | 1.0 | cc by nc sa{v} | 2.0 2.5 3.0 4.0
cc-by-nc-nd | 1.0 | cc by nc nd{v} | 2.0 2.5 3.0 4.0
cc-by-nc | 1.0 | cc by nc{v} | 1.0 2.0 2.5 3.0 4.0
cc-by-nd | 1.0 | cc by nd{v} | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | 1.0 | cc by sa{v} | 1.0 2.0 2.5 3.0 4.0
cc-by | 1.0 | cc by{v} | 1.0 2.0 2.5 3.0 4.0
cc0 | 1.0 | cc0{v} | 1.0
cc0 | 1.0 | cc zero L
cc-by-nc-sa | 1.0 | creative commons attribution non ?commercial share ?alike{v} | 2.0 2.5 3.0 4.0
cc-by-nc-nd | 1.0 | creative commons attribution non ?commercial no ?deriv(?:ative)?s?{v} | 2.0 2.5 3.0 4.0
cc-by-nc | 1.0 | creative commons attribution non ?commercial{v} | 2.0 2.5 3.0 4.0
cc-by-nd | 1.0 | creative commons attribution no ?deriv(?:ative)?s?{v} | 2.0 2.5 3.0 4.0
cc-by-sa | 1.0 | creative commons attribution share ?alike{v} | 2.0 2.5 3.0 4.0
cc-by | 1.0 | creative commons attribution{v} | 2.0 2.5 3.0 4.0
cc0 | 1.0 | creative commons (?:cc0|zero)
creative-commons | 0.7 | creative commons L
public-domain | 0.8 | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | 0.6 | public domain
proprietary | 0.8 | all rights reserved
proprietary | 0.9 | proprietary (?:and confidential|L)
copyleft | 0.5 | copyleft(?: L)?
spdx | 0.9 | spdx L identifier
"""


@dataclass(frozen=True)
class Signature:
    """``pattern`` fits from the start of a window of words, each followed by a space."""

    first: str
    label: str
    confidence: float
    pattern: str


def _first_words(pattern: str) -> list[str]:
    """The words that a pattern can begin with."""
    choice = re.match(r"\(\?:([\w|]+)\) ", pattern)
    return choice[1].split("|") if choice else [re.match(r"\w+", pattern)[0]]


def _version(number: str) -> str:
    """The version as words: 2.0 is also written 2, v2 and version 2."""
    major, minor = number.split(".")
    return f"(?:(?: version| v)? v?{major}|v{major})" + (r"(?: 0)?(?! \d)" if minor == "0" else f" {minor}")


def signatures(table: str = SIGNATURES) -> list[Signature]:
    """The rules in the order in which they are tried."""
    found = []
    for line in table.strip().splitlines():
        label, confidence, pattern, *versions = [part.strip() for part in line.split(" | ")]
        pattern = re.sub(r"\bL\b", "licen[cs]ed?", pattern)
        forms = [(f"{label}-{n}", pattern.replace("{v}", _version(n))) for v in versions for n in v.split()]
        forms.append((label, pattern.replace("{v}", "")))
        if pattern.startswith("(?:open data commons )?"):
            forms = [(name, form.replace("(?:open data commons )?", lead)) for name, form in forms
                     for lead in ("open data commons ", "")]
        found += [Signature(first, name, float(confidence), f"^{form} ")
                  for name, form in forms for first in _first_words(form)]
    return found


def scan(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` in one column, and beside it ``n_words``, ``phrases`` and ``licenses``.

    ``phrases`` holds (start, label) of every place of a counted phrase, ``licenses`` holds (start, stop,
    label, confidence) of every detection that is not within another; words count from 0.

    ``lower`` also changes letters beyond ASCII.  That moves no word boundary, as all of them count as
    letters here, and gives no letter that occurs in a counted phrase.
    """
    rules = signatures()
    starts = sorted({rule.first for rule in rules} | {phrase.split()[0] for phrase in PHRASES})
    rules_of = F.create_map(*[part for word in starts for part in (F.lit(word), F.array(*[
        F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.label).alias("label"),
                 F.lit(r.confidence).alias("confidence"))
        for r in rules if r.first == word]))])
    n_blanks = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    def phrase_at(window: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            label = F.when(F.startswith(window, F.lit(phrase + " ")), F.lit(name)).otherwise(label)
        return label

    def detection(place: Column) -> Column:
        fits = F.filter(rules_of[place.word], lambda rule: F.rlike(place.window, rule.pattern))
        return F.transform(F.slice(fits, 1, 1), lambda rule: F.struct(
            place.start.alias("start"),
            (place.start + n_blanks(F.regexp_substr(place.window, rule.pattern))).alias("stop"),
            rule.label.alias("label"), rule.confidence.alias("confidence")))

    def stands_alone(found: Column, i: Column) -> Column:
        earlier = F.slice("found", F.greatest(i - SPAN, F.lit(0)) + 1, F.least(i, F.lit(SPAN)))
        return ~F.exists(earlier, lambda other: other.stop >= found.stop)

    spaced = F.concat(F.lit(" "), F.lower(F.coalesce(F.col(f"{ROW}.text"), F.lit(""))), F.lit(" "))
    may_hold = reduce(or_, [F.contains(F.col("plain"), F.lit(word)) for word in KEYWORDS])
    word_at = lambda i: F.get("words", i)
    return (
        packed(docs)
        .withColumn("plain", F.regexp_replace(spaced, NOT_WORDS, " "))
        .select(ROW, (n_blanks(F.col("plain")) - 1).cast("bigint").alias("n_words"), F.when(
            may_hold, F.split(F.trim("plain"), " ")).otherwise(F.array().cast("array<string>")).alias("words"))
        .withColumn("places", F.transform(
            F.filter(F.transform("words", lambda word, i: F.struct(i.alias("start"), word.alias("word"))),
                     lambda at: at.word.isin(starts)),
            lambda at: F.struct(at.start.alias("start"), at.word.alias("word"), F.concat(
                F.array_join(F.slice("words", at.start + 1, SPAN), " "),
                F.lit(" ")).alias("window"))))
        .select(
            ROW, "n_words",
            F.filter(F.transform("places", lambda at: F.struct(
                at.start.alias("start"), phrase_at(at.window).alias("label"))), lambda at: at.label.isNotNull()).alias("phrases"),
            F.flatten(F.transform("places", detection)).alias("found"))
        .select(ROW, "n_words", "phrases", F.filter("found", stands_alone).alias("licenses"))
    )


def labels(detected: Column) -> Column:
    """The distinct labels of an array of detections, in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(detected)), ",")
