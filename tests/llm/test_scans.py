"""License scan, page text and pieces."""

import os
import random
import re
import time

import pytest

from larder.llm import licenses, page_text, pieces
from larder.llm.common import Remembered, utf8


def test_licenses_by_priority_and_containment(spark):
    rows = [(1, "Under the GNU General Public License version 2; or CC BY-SA 4.0 / CC-BY."), (2, None), (3, ""),
            (4, "gnu general public license " * 3000)]
    found = {r["__row"].doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(d.start, d.stop, d.label) for d in found[1].licenses] == [
        (2, 8, "gpl-2.0"), (9, 14, "cc-by-sa-4.0"), (14, 16, "cc-by")]
    assert [(p.start, p.label) for p in found[1].phrases] == [(2, "gpl"), (9, "cc-by"), (14, "cc-by")]
    assert found[2].n_words == found[3].n_words == 0 and not found[2].licenses
    assert len(found[4].phrases) == len(found[4].licenses) == 3000


def wording(rule):
    """A text that a signature fits: of each choice the first, and what is optional in a group left out."""
    text = re.sub(r"\(\?! \\d\)", "", rule.pattern[1:]).replace("[cs]", "c")
    text = re.sub(r"^\(\?:[\w|]+\) ", rule.first + " ", text)
    while (shorter := re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], text)) != text:
        text = shorter
    return text.replace("?", "").strip()


def test_an_example_of_every_signature_is_found(spark):
    rules = licenses.signatures()
    rows = [(i, wording(rule)) for i, rule in enumerate(rules)]
    found = licenses.scan(spark.createDataFrame(rows, "id int, text string")).collect()
    assert [wording(rules[r["__row"].id]) for r in found if not r.licenses] == []


def test_long_wordings_are_found(spark):
    rows = [(1, "Neither the name of the copyright holder nor the names of its contributors may be used to endorse products"),
            (2, "Copyright (c) 1982, 1986, 1990, 1991, 1993 The Regents of the University of California. All rights reserved."),
            (3, "GFDL 1.3"), (4, "Proprietary and confidential")]
    found = licenses.scan(spark.createDataFrame(rows, "id int, text string")).collect()
    assert {r["__row"].id: [d.label for d in r.licenses] for r in found} == {
        1: ["bsd-3-clause"], 2: ["proprietary"], 3: ["gfdl-1.3"], 4: ["proprietary"]}


COMMON = {
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    "SPDX-License-Identifier: Zed": "spdx", "Licensed under Apache 2.0": "apache-2.0", "Under the Apache-2.0 license.": "apache-2.0",
    "It is MIT-licensed.": "mit", "copyleft": "copyleft", "A copyleft licence": "copyleft", "An Apache helicopter, version 2": "",
    "Copyright 2020 " + "Ada Lovelace, Alan Turing and others, " * 20 + "all rights reserved": "proprietary",
}


def test_common_wordings(spark):
    found = licenses.scan(spark.createDataFrame(list(enumerate(COMMON)), "id int, text string")).collect()
    assert {r["__row"].id: ",".join(d.label for d in r.licenses) for r in found} == dict(enumerate(COMMON.values()))


def test_phrases_equal_a_plain_search(spark):
    made = random.Random(3)
    parts = ["GNU", "General", "Public", "License", "license", "Apache", "cc", "BY", "mit", "MIT License", "cc-by", "\u212a", "é", "2.0", "\n", "--"]
    texts = ["".join(made.choice(parts) + made.choice([" ", "", ", "]) for _ in range(made.randrange(30))) for _ in range(500)]
    texts += ["gnu general public license"] * 2
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["__row"].id]))
        places = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
                  if words[i : i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words) and sorted((p.start, p.label) for p in row.phrases) == sorted(places)


def test_every_signature_starts_with_its_word():
    for rule in licenses.signatures():
        assert rule.first.isalnum()


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li>Home</li><li>About</li></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
<{tag}><h1>Fish &amp; chips</h1><p>First   <b>bold</b>ly<br>said.<div class="ad">Buy now!</div><p>Short.</p>
<section id="comments"><p>Nice article, thanks for sharing it with everybody here.</p></section></{tag}>
<footer>Contact</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_article_text_only(tag):
    assert page_text.main_text(PAGE.replace("{tag}", tag)) == "Fish & chips\n\nFirst boldly said.\n\nShort."


def test_far_blocks_without_article_markup():
    body = "".join(f"<p>{'Long sentence of the story here. ' * 5}{i}</p>" for i in range(5))
    page = "<div>Top</div>" + "<div></div>" * 6 + body + "<div></div>" * 6 + "<div>End</div>"
    found = page_text.main_text(page).split("\n\n")
    assert len(found) == 5 and found[-1].endswith("4")


def test_sections_in_their_own_containers():
    long, short = "A long sentence. " * 55, "A short section. " * 15
    for between in ("", "<aside>Read more</aside>"):
        page = f"<div><div><p>{long}</p></div><div><p>{long}</p></div>{between}<div><p>{short}</p></div></div>"
        assert page_text.main_text(page) == "\n\n".join([long.strip(), long.strip(), short.strip()])
    assert page_text.main_text(f"<div><p>{long}</p></div><div><p>{short}</p></div>").endswith(short.strip())


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><p>Text.</p></article></div>", "<article><div class='content has-sidebar'><p>Text.</p></div></article>",
    "<div class='share page'><p>Top</p><article><p>Text.</p><div id='comments'><article>Nice!</article></div></article></div>"])
def test_wrappers_of_an_article_are_read(page):
    assert page_text.main_text(page) == "Text."


@pytest.mark.parametrize("quote", ['"', "'"])
def test_attributes_of_any_length(quote):
    image = f"<img src={quote}data:image/png;base64,{'iVBORw0K' * 2000}{quote}>"
    page = f"<article><p>Before.</p>{image}<p>After, it's so.</p><p class={quote}x{quote}>Last.</p></article>"
    assert page_text.main_text(page) == "Before.\n\nAfter, it's so.\n\nLast."


def test_unclosed_quotes_take_linear_time():
    for part in ("<a '", '<a "x" ', "<a \"x' "):
        for end in ("", '">"', ">", "'>\""):
            started = time.process_time()
            page_text.main_text(part * 100_000 + end)
            assert time.process_time() - started < 5


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<p"), (4, "<nav>only"), (5, "<" * 20_000), (6, "<a '" * 5_000), (7, "<article></article>a < b")]
    found = spark.createDataFrame(pages, "id int, html string").select("id", page_text.extracted(utf8("html")).alias("t"))
    texts = {r.id: r.t for r in found.collect()}
    assert texts[1] == texts[2] == "" and texts[7] == "a < b"


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_round_trip(vocabulary):
    made = random.Random(7)
    odd = ["", " ", "  a  b ", "\n\t", "▁ real ▁▁", "ünïcode 漢字 🙂", "x" * 5000, "퟿"]
    texts = [t.encode() for t in odd] + [bytes(made.randrange(256) for _ in range(50)) for _ in range(50)]
    for text in texts:
        assert vocabulary.decode(vocabulary.encode(text).tolist()) == text


def test_pieces_are_those_of_the_model(vocabulary):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    made = random.Random(9)
    texts = ["the government of the people", "", "  a  b ", "ünïcode 漢字 🙂", "x" * 5000, "ab" * 3000]
    texts += ["".join(made.choice("eeetaoinshrdlu  THE.") for _ in range(60)) for _ in range(300)]
    assert [vocabulary.encode(t.encode()).tolist() for t in texts] == [model.encode(t) for t in texts]


def test_remembered_parts_are_looked_up_not_walked(vocabulary):
    class Kept(Remembered):
        def __iter__(self):
            raise AssertionError("a text must not cost more as more parts are kept")

    small = pieces.Vocabulary(vocabulary.scored, vocabulary.byte_ids, merges=vocabulary.merges)
    small.known = Kept()
    for text in (b"the first text", b"the second text"):
        assert small.encode(text).tolist() == vocabulary.encode(text).tolist()


def test_signs_around_a_word_do_not_make_it_a_new_part(vocabulary):
    small, read = pieces.Vocabulary(vocabulary.scored, vocabulary.byte_ids, merges=vocabulary.merges), []
    small.best = lambda part: read.append(part) or vocabulary.best(part)
    text = "gorlam gorlam, (gorlam) gorlam; 'gorlam'\ngorlam. 5 m². (x²) a_b"  # a made-up word
    assert small.encode(text.encode()).tolist() == vocabulary.best("▁" + text.replace(" ", "▁"))
    assert sorted(part for part in read if "gorlam" in part) == ["gorlam", "▁gorlam"]


def test_pieces_have_the_best_score():
    scored = [("▁", 0, -3.0), ("a", 1, -2.0), ("b", 2, -2.0), ("ab", 3, -2.5), ("▁a", 4, -2.2), ("bab", 5, -3.5), ("ba", 6, -3.9)]
    small, worth = pieces.Vocabulary(scored, list(range(10, 266))), {i: s for _, i, s in scored}
    known = {p: s for p, _, s in scored}

    def best(text):
        return max((known[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in known),
                   default=0.0 if not text else float("-inf"))

    made = random.Random(3)
    for _ in range(200):
        text = "".join(made.choice("ab") for _ in range(made.randrange(1, 12)))
        assert sum(worth[i] for i in small.encode(text.encode())) == pytest.approx(best("▁" + text))


def test_pieces_of_null_texts_and_decoding(spark, vocabulary):
    rows = spark.createDataFrame([(1, None), (2, "two words")], "doc_id int, text string")
    found = rows.select("doc_id", pieces.encoded(utf8(), vocabulary).alias("f"))
    assert {r.doc_id: r.text for r in found.select(
        "doc_id", pieces.decoded(found["f.pieces"], vocabulary).alias("text")).collect()} == {1: "", 2: "two words"}
