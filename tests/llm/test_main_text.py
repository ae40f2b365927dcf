"""Main text of pages: the scan against all runs, layouts with and without marked articles, odd pages."""

from __future__ import annotations

import random

import pytest

from ferry.llm import main_text as m

MENU = "<nav><ul>" + "<li><a href='/x'>Menu</a></li>" * 6 + "</ul></nav>"
LIST = "<div><ul>" + "<li><a href='/x'>Item</a></li>" * 9 + "</ul></div>"
BODY = "<h1>A  title</h1><p>First <b>bold</b> &amp; more words of text.<p>Second\n one &lt;b&gt; here, with some words.</p>"
WANT = "A title\nFirst bold & more words of text.\nSecond one <b> here, with some words."


@pytest.fixture(scope="module")
def weights():
    page = f"<html><head><title>t</title></head><body>{MENU}<div class=ad>Buy now</div><article>{BODY}</article><footer>&copy; x</footer></body>"
    return m.learn([page] * 5)


def test_scan_finds_the_best_of_all_runs():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-3, -1, 0, 1, 2]) for _ in range(rng.randrange(12))]
        start, end = m.best_run(scores)
        assert sum(scores[start:end]) == max([0] + [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)])


@pytest.mark.parametrize("page", [
    f"<body>{MENU}<!-- <p>no</p> --><div class='ad'>Buy</div><article>{BODY}</article><footer>end</footer>",
    f"<script>var t='</p>';</script>{MENU}<article>{BODY}<div class=\"reader comments\"><p>Nice<div>one</div></p></div></article>",
    f"<header>Site</header>{LIST}<div>{BODY}</div>{LIST}<footer>end",
    f"<div id=sidebar>Side <div>bar</div></div><main>{BODY}<form>Name <input></form><style>p{{}}</style></main>",
    f"<p class=notice>We use cookies<article>{BODY}<aside>See also</aside>",
    f"<div class=ad>never closed<article>{BODY}</article>"])
def test_layouts(page, weights):
    assert m.main_text(page, weights) == WANT


@pytest.mark.parametrize("inside,want", [
    ("<p>Before the quoted post, some words.<article><p>Quoted post of a few words.</article><p>And the rest of the outer one.",
     "Before the quoted post, some words.\nQuoted post of a few words.\nAnd the rest of the outer one."),
    ("<p>First post of several words here.</article><article><p>Second post of several words here.",
     "First post of several words here.\nSecond post of several words here."),
    ("<p title=it's>Text after an apostrophe stays.<p>So does what's next to it.", "Text after an apostrophe stays.\nSo does what's next to it."),
    ("<p class='related work'>Related work on notices and menus.<p id=share>Share of words.", "Related work on notices and menus.\nShare of words.")])
def test_nothing_of_an_article_is_lost(inside, want, weights):
    assert m.main_text(f"{MENU}<article>{inside}</article><footer>end</footer>", weights) == want


def test_odd_pages(spark, weights):
    pages = [None, "", " ", "<", "<p", "just words", "<p>a < b > c</p>", "<script>x", "<p title=\"a>b", "<div>" * 50000 + "deep words", "word " * 100000]
    rows = spark.createDataFrame([(i, p, "t") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = [r[0] for r in rows.select(m.extracted(rows.html, weights)).collect()]
    assert got[:8] == ["", "", "", "<", "", "just words", "a < b > c", ""] and got[9] == "deep words" and len(got[10]) == 499999
    assert m.train(rows.limit(0)).word == {}


def test_copies_of_a_page_are_learned_from_once(spark):
    pages = spark.createDataFrame([(f"<p>x<article><p>{i if i > 50 else 0} words</article>",) for i in range(100)], "html string")
    assert m.train(pages) == m.train(pages.distinct())
