"""Main text of made-up pages, and the table around it."""

import re

import numpy as np
import pytest

from cartscope.llm import html_text

LINKS = "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(5))
LINKED = "\n\n".join(f"Link {i}" for i in range(5))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><p>An opening paragraph.</p><ul>{LINKS}</ul></article>", f"An opening paragraph.\n\n{LINKED}"),
        (f"<article><ul>{LINKS}</ul></article>", LINKED),
        ("<h1>Title</h1><p>Short one.</p>", "Title\n\nShort one."),
        (f"<ul>{LINKS}</ul><h1>Title</h1><p>Short one.</p><ul>{LINKS}</ul>", "Title\n\nShort one."),
        ("<article><section class='social-research'><p>Kept.</section><div class='notice-period'>Kept too.</div></article>", "Kept.\n\nKept too."),
        ("<article><p>Kept.<p class=comment>Nice!<p class=ad>Buy!<p>Tail.</article>", "Kept.\n\nTail."),
        ("<article><p>One <span class='ad'>buy <b>this</b> now</span>line.</article>", "One line."),
        ("<article><p>A<div id=adBox>Buy!</div><div class='cookie-notice sticky'>We set cookies.</div><p>B</article>", "A\n\nB"),
        ("<article><h1>T</h1><p>A</article><article class=comment><p>I liked it.</article>", "T\n\nA"),
        ("<body class=sidebar><div class=site-header>Shop</div><article><header><h1>T</h1></header>A</article><div>(c) us</div>", "T\n\nA"),
        ("<article>A<form>Name <input></form><p hidden>no<p style='display: none'>no<aside>no</aside>B</article>", "A\n\nB"),
        ("<article>a &lt;b&gt; &eacute;&#8217;s\n\tend<br>more</article>", "a <b> é’s end more"),
    ],
)
def test_pages(page, text):
    assert html_text.main_text(page) == text
    assert html_text.main_text(f"<!DOCTYPE html><html><head><title>x</title></head><body>{page}") == text


def test_links_and_words_decide_where_no_tag_does():
    blocks = html_text.blocks_of(f"<div>{LINKS}</div><p>{'word ' * 30}</p>")
    assert {part for part, *_ in blocks} == {0}
    assert html_text.main_text(f"<div>{LINKS}</div><p>{'word ' * 30}</p>") == " ".join(["word"] * 30)
    tree = html_text.block_tree()
    table = np.array(html_text.LABELLED_BLOCKS, float)
    assert ((tree.score(table[:, :-1]) > 0.5) == table[:, -1]).all()
    assert html_text.main_text("<p>One two three.<p><a href=x>See this</a><p>Four five six.") == "One two three.\n\nSee this\n\nFour five six."


def plain_text(page):
    """Text of the article of a page whose blocks are all p, li or headings."""
    article = re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
    blocks = re.findall(r"<(?:p|li|h\d)>(.*?)(?=<(?:p|li|h\d)>|</(?:p|li|h\d)>|$)", article, re.DOTALL)
    return "\n\n".join(" ".join(re.sub("<[^>]*>", "", block).split()) for block in blocks)


def test_table(spark):
    body = "<article><h1>T</h1><p>One <i>two</i>.</p><ul><li><a href=x>three</a></li></ul></article>"
    pages = [(1, "u", f"<nav>{LINKS}</nav>{body}", "x"), (1, "u", f"<nav>{LINKS}</nav>{body}", "x"), (2, None, None, None), (None, "v", "", "y"), (3, "w", "<article>" + "<p>long text</p>" * 20_000 + "</article>", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id, r.url, r.text, r.n_chars) for r in html_text.extract_text(table).collect()), key=str)
    want = [(i, url, plain_text(page) if page else "") for i, url, page, _ in pages]
    assert got == sorted(((i, url, text, len(text)) for i, url, text in want), key=str)
    assert html_text.extract_text(table.limit(0)).count() == 0
