"""Near duplicates, repeated passages and phrase fingerprints against plain versions."""

import hashlib
import random

import numpy as np
import pytest

from larder.llm import near_duplicates, phrase_prints, repeats
from larder.llm.components import components


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("crowded", [20_000, 5])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    made = random.Random(5)
    centres = [made.getrandbits(63) for _ in range(8)]
    prints = sorted({c ^ sum(1 << b for b in made.sample(range(62), made.randrange(6))) for c in centres for _ in range(12)})
    frame = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    links = near_duplicates.links(frame, 4, crowded=crowded)
    found = {r.node: r.root for r in components(links).collect()}
    expected = roots(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {p: found.get(p, p) for p in prints} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in components(chain).collect()} == {0}
    assert components(chain.limit(0)).count() == 0


def test_one_document_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (9, "other words entirely", 3), (None, None, 4), (None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp int")
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.fp for r in kept.collect())[:2] == [2, 3]
    assert kept.count() == 3
    assert near_duplicates.one_of_each(docs.limit(0)).count() == 0


def without_earlier_strings(rows, length=100):
    seen, found = set(), []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = set()
        for i in range(len(raw) - length + 1):
            part = raw[i : i + length]
            if part in seen:
                gone.update(range(i, i + length))
            seen.add(part)
        found.append((doc_id, len(raw), len(gone), hashlib.sha256(bytes(b for i, b in enumerate(raw) if i not in gone)).hexdigest()))
    return found


def test_repeats_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 3000)
    made = random.Random(11)
    word = lambda: "".join(made.choice("abcdé ") for _ in range(made.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(5)]
    texts = [" ".join(made.choice([word(), word(), made.choice(passages)[made.randrange(40) :]]) for _ in range(12)) for _ in range(40)]
    texts += [None, "", "short", "ab" * 400, "z" * 7000, texts[3], texts[3][:150]]
    rows = list(enumerate(texts))
    shuffled = made.sample(rows, len(rows)) + [(50, texts[0]), (50, texts[0])]
    found = repeats.removal_report(spark.createDataFrame(shuffled, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == without_earlier_strings(
        rows + [(50, texts[0]), (50, texts[0])])


def test_texts_without_ids_stay_apart(spark):
    # Two different texts for which Spark's 32-bit hash is the same.
    texts = [hashlib.sha512(n).hexdigest() for n in (b"85377", b"150072")]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id bigint, text string")
    assert [r.n_removed for r in repeats.removal_report(docs).collect()] == [0, 0]


def test_maximal_repeats_have_all_occurrences():
    made = random.Random(2)
    for _ in range(100):
        texts = ["".join(made.choice("ab") for _ in range(made.randrange(12))).encode() for _ in range(3)]
        for length, places in repeats.maximal_repeats(texts, 3):
            held = {texts[k][i : i + length] for k, i in places}
            assert len(held) == 1
            part = held.pop()
            assert sorted(places) == [(k, i) for k, t in enumerate(texts) for i in range(len(t)) if t[i : i + length] == part]
            assert len(places) > 1


def test_texts_without_repeats_keep_their_columns(spark):
    rows = [(1, "é" * 80, "a"), (2, "é" * 80 + "tail", "b"), (None, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, doc string")
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_phrase_prints():
    made = random.Random(4)
    text = lambda n: " ".join("".join(made.choice("abcdefghij") for _ in range(5)) for _ in range(n)).encode()
    a, b, c = text(500), text(500), text(3)
    prints = phrase_prints.fingerprints([a, b, a, b"shifted " + a, b"", c, b"", a[:2000] + b[:1000]])
    like = lambda i, j: phrase_prints.likeness(prints[i : i + 1], prints[j : j + 1])[0]
    assert like(0, 2) == 1 == like(4, 6) and like(0, 1) < 0.1 and like(0, 3) > 0.9 and like(0, 4) == 0
    assert 0.3 < like(0, 7) < 0.7
    alone = np.concatenate([phrase_prints.fingerprints([t]) for t in (a, b, c)])
    assert (alone == prints[[0, 1, 5]]).all()


def test_each_document_meets_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(phrase_prints, "BUCKET_BYTES", 300)
    texts = {i: chr(97 + i % 26) * (i * 7 % 50) for i in range(60)}
    rows = [(i, t) for i, t in texts.items()]
    found = {r.doc_id: r for r in phrase_prints.edit_likeness(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, text in texts.items():
        edited = phrase_prints.spliced(text, texts[(i - 1) % 60])
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert phrase_prints.edit_likeness(none).count() == 0
