"""Page text: what names may not drop, and made-up pages whose article is known."""

import random

import pytest

from larder.llm import page_text
from larder.llm.common import utf8

KEPT = [
    "<h2 id='related-work'>{}</h2>", "<h2 id='search'>{}</h2>", "<p class='alert-level'>{}</p>", "<div class='share-price'><p>{}</p></div>",
    "<p title='the hidden door'>{}</p>", "<p data-hidden='no'>{}</p>", "<p class='comment'>{}</p>", "<ul class='steps'><li>{}</li></ul>",
    "<section id='search'><h2>{}</h2><p>" + "A section may be about searching. " * 4 + "</p></section>",
]
DROPPED = [
    "<div class='ad'>{}</div>", "<div class='cookieNotice'>{}</div>", "<section id='comments'><p>{}</p><p>" + "I like it a lot. " * 20 + "</p></section>",
    "<p hidden>{}</p>", "<div style='display: none'>{}</div>", "<div class='share'>{}</div>", "<form><p>{}</p></form>",
    "<ul class='related-posts'><li><a href='/x'>{} " + "Another story on the same matter. " * 5 + "</a></li></ul>", "<div aria-hidden=true>{}</div>",
]


@pytest.mark.parametrize("markup", KEPT)
def test_kept_in_an_article(markup):
    assert "Words." in page_text.main_text(f"<article><p>First.</p>{markup.format('Words.')}<p>Last.</p></article>").split("\n\n")


@pytest.mark.parametrize("markup", DROPPED)
def test_dropped_from_an_article(markup):
    assert page_text.main_text(f"<article><p>First.</p>{markup.format('Words.')}<p>Last.</p></article>") == "First.\n\nLast."


def test_formulas_and_icons_stay_in_their_sentence():
    page = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold <svg><text>i</text></svg>here.</p></article>"
    assert page_text.main_text(page) == "Let x=2 hold here."


def test_unclosed_hidden_paragraph_ends_at_the_next():
    assert page_text.main_text("<article><p hidden>No.<p>Yes.</p></article>") == "Yes."


def _page(made):
    """A page and its article, put together from parts that are known to belong to it or not."""
    words = lambda n: " ".join(made.choice("time year people way day man thing woman life child world".split()) for _ in range(n)).capitalize() + "."
    body, text = [], []
    for _ in range(made.randrange(1, 12)):
        said = words(made.choice([1, 3, 12, 60]))
        if made.random() < 0.3:
            markup = made.choice(DROPPED)
            body.append(markup.format("Share this." if "'share'" in markup else said))  # a long text there would count
        else:
            body.append(made.choice(["<p>{}</p>", "<div><p>{}</p></div>", "<h2 id='menu'>{}</h2>", "<blockquote>{}</blockquote>", "<p class=notice>{}"]).format(
                said.replace(" ", made.choice([" ", "\n ", " <i>", "&#32;"]), 1)))
            text.append(said)
    outside = lambda: made.choice(["", f"<nav>{words(30)}</nav>", f"<div class='promo'>{words(9)}</div>", f"<footer>{words(40)}</footer>", f"<div>{words(50)}</div>"])
    tag = made.choice(["article", "main"])
    return f"<html><head><title>T</title></head><body>{outside()}<div class='page'><{tag}>{''.join(body)}</{tag}></div>{outside()}</body></html>", "\n\n".join(text)


def test_made_pages_give_their_article():
    for seed in range(2000):
        page, text = _page(random.Random(seed))
        assert page_text.main_text(page) == text or not text, (seed, page)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "html string").select(page_text.extracted(utf8("html")).alias("text"))
    assert pages.count() == 0
