"""Main text of web pages.

A page is flattened into blocks of text. A decision tree looks at each block's
word count and link density, those of the blocks before and after it, and the
kind of page part it stands in. The tree is trained on a small table of
labelled blocks.
"""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.llm.common import map_columns, whole_text
from cartscope.llm.trees import Trees, fit_trees
from cartscope.sources.tables import read_table

# Labelled blocks: page part (1 article, 0 unknown, -1 around the text, or outside the article of a page that has one), then
# words and link density of the block, of the one before and of the one after; last, whether it is main text. Whatever stands
# in an article is main text, lists of links too. On other pages, menus and teasers give themselves away by links in a row; a single one may stand in the text.
LABELLED_BLOCKS = [
    (1, 45, 0.0, 12, 0.0, 60, 0.0, 1), (1, 8, 0.0, 0, 0.0, 45, 0.0, 1), (1, 1, 0.0, 50, 0.0, 1, 0.0, 1), (1, 3, 0.0, 80, 0.0, 4, 1.0, 1),
    (1, 2, 1.0, 2, 1.0, 2, 1.0, 1), (1, 3, 1.0, 40, 0.0, 1, 1.0, 1), (1, 1, 1.0, 4, 1.0, 0, 0.0, 1), (1, 12, 0.0, 2, 1.0, 3, 1.0, 1),
    (1, 30, 0.9, 6, 1.0, 8, 1.0, 1), (1, 6, 1.0, 0, 0.0, 0, 0.0, 1), (1, 2, 0.0, 1, 1.0, 2, 1.0, 1), (1, 15, 0.4, 10, 0.5, 12, 0.0, 1),
    (1, 300, 0.0, 0, 0.0, 0, 0.0, 1), (1, 1, 1.0, 3, 0.0, 60, 0.0, 1), (1, 5, 1.0, 5, 1.0, 40, 0.0, 1), (1, 120, 0.1, 30, 0.0, 20, 0.0, 1),
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 12, 0.0, 1, 1.0, 8, 0.0, 0), (-1, 40, 0.0, 6, 0.0, 45, 0.0, 0), (-1, 8, 0.2, 300, 0.0, 0, 0.0, 0),
    (-1, 150, 0.0, 20, 0.0, 30, 0.0, 0), (-1, 3, 0.0, 60, 0.0, 2, 1.0, 0), (-1, 25, 0.5, 25, 0.5, 25, 0.5, 0), (-1, 60, 0.1, 40, 0.0, 70, 0.0, 0),
    (-1, 2, 0.0, 2, 0.0, 50, 0.0, 0), (-1, 90, 0.0, 80, 0.0, 3, 0.0, 0), (-1, 5, 1.0, 45, 0.0, 60, 0.0, 0), (-1, 18, 0.0, 0, 0.0, 0, 0.0, 0),
    (-1, 6, 0.0, 0, 0.0, 40, 0.0, 0), (-1, 1, 0.0, 50, 0.0, 1, 0.0, 0), (-1, 5, 0.0, 40, 0.0, 80, 0.1, 0), (-1, 35, 0.05, 50, 0.0, 4, 0.0, 0),
    (0, 60, 0.0, 8, 0.0, 70, 0.0, 1), (0, 35, 0.05, 50, 0.0, 4, 0.0, 1), (0, 90, 0.1, 1, 1.0, 80, 0.0, 1), (0, 1, 0.0, 0, 0.0, 2, 0.0, 1),
    (0, 2, 0.0, 1, 0.0, 0, 0.0, 1), (0, 200, 0.02, 0, 0.0, 0, 0.0, 1), (0, 6, 0.0, 5, 0.0, 4, 0.0, 1), (0, 40, 0.2, 4, 0.0, 3, 1.0, 1),
    (0, 55, 0.0, 3, 1.0, 2, 1.0, 1), (0, 7, 0.0, 2, 1.0, 60, 0.0, 1), (0, 5, 0.0, 40, 0.0, 3, 1.0, 1), (0, 3, 0.0, 90, 0.0, 50, 0.0, 1),
    (0, 20, 0.3, 30, 0.0, 30, 0.0, 1), (0, 4, 0.0, 1, 1.0, 8, 0.0, 1), (0, 9, 0.0, 70, 0.0, 2, 1.0, 1), (0, 12, 0.4, 8, 0.0, 10, 0.1, 1),
    (0, 2, 1.0, 2, 1.0, 3, 1.0, 0), (0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 30, 0.9, 6, 1.0, 8, 1.0, 0), (0, 1, 1.0, 2, 1.0, 9, 0.0, 0),
    (0, 12, 0.7, 60, 0.0, 9, 1.0, 0), (0, 45, 0.8, 3, 1.0, 40, 0.9, 0), (0, 3, 1.0, 50, 0.0, 2, 1.0, 0), (0, 2, 1.0, 40, 0.0, 0, 0.0, 0),
    (0, 8, 0.6, 1, 1.0, 2, 1.0, 0), (0, 25, 1.0, 30, 0.9, 5, 0.0, 0), (0, 2, 0.0, 2, 1.0, 2, 1.0, 1), (0, 3, 0.0, 1, 1.0, 4, 1.0, 1),
    (0, 4, 1.0, 40, 0.0, 30, 0.0, 1), (0, 2, 1.0, 12, 0.0, 9, 0.0, 1), (0, 9, 0.8, 60, 0.1, 3, 0.0, 1), (0, 1, 1.0, 3, 0.0, 50, 0.0, 1),
]
COLUMNS = 7

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
UNSEEN = set("head title script style noscript template iframe object svg math canvas audio video select textarea button datalist".split())
IN_HEAD = set("html head title base basefont bgsound link meta noframes noscript script style template".split())
AROUND = set("nav footer aside form menu dialog fieldset".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Names of page parts that hold no main text, and words that only say where or how such a part stands. A name counts if it is
# made of these alone: cookie-notice and adBox do, social-research doesn't.
PART_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal newsletter subscribe subscription comment comments disqus reply replies sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended pagination pager login search contentinfo complementary".split()
)
LAYOUT_NAMES = set("area articles bar block bottom box buttons container content form group holder icons inner item items left links list main overlay page panel posts right row section site slot sticky stories strip text thread title top unit widget wrap wrapper".split())
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
DECLARATION = re.compile("<!(?!--)[^>]*>")
UNSHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def is_around(attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether a tag's names say that it holds no main text, or that it isn't shown."""
    for attr, value in attrs:
        if attr == "hidden" or attr == "style" and UNSHOWN.search(value or ""):
            return True
        if attr in ("class", "id", "role"):
            for name in (value or "").split():
                words = {word.lower() for word in NAME_WORDS.findall(name)}
                known = words & PART_NAMES or not in_article and words & {"header"}
                if known and words <= PART_NAMES | LAYOUT_NAMES | {"header"}:
                    return True
    return False


class Blocks(HTMLParser):
    """Flattens a page into ``[part, words, linked words, text]`` per block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, int, int, str]] = []
        self.open: list[tuple[str, int]] = []  # open page parts and what they make of their text
        self.unseen: list[str] = []
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False
        self.left_out: list[str] = []  # inline tags that are open since one that holds no main text

    def flush(self) -> None:
        words = " ".join(self.pieces and "".join(self.pieces).split())
        if words:
            self.blocks.append((self.open[-1][1] if self.open else 0, words.count(" ") + 1, self.linked, words))
        self.pieces, self.linked = [], 0

    def leave_head(self) -> None:
        """The end tag of a head may be left out; anything that can't stand in a head ends it."""
        if self.unseen == ["head"]:
            self.unseen = []

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in UNSEEN:
            self.unseen.append(tag)
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.pieces.append(" ")
        if tag in INLINE or tag in VOID and tag != "hr":
            if tag not in VOID and (self.left_out or is_around(attrs, True)):
                self.left_out.append(tag)
            return
        self.flush()
        if self.open and self.open[-1][0] == "p":  # a paragraph ends where the next block begins
            self.open.pop()
        if tag in VOID or tag in UNSEEN:
            return
        part = self.open[-1][1] if self.open else 0
        if tag in AROUND or (tag == "header" and part != 1) or tag not in ("html", "body") and is_around(attrs, part == 1):
            part = -1
        elif tag in ("article", "main") and part != -1:
            part = 1
        self.open.append((tag, part))

    def handle_endtag(self, tag):
        if tag in UNSEEN:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag) :]
            return
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            if tag in self.left_out:
                del self.left_out[len(self.left_out) - 1 - self.left_out[::-1].index(tag) :]
            return
        self.flush()
        self.left_out = []
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data):
        if data.strip():
            self.leave_head()
        if not self.unseen and not self.left_out:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data.split())


def blocks_of(html: str) -> list[tuple[int, int, int, str]]:
    """The blocks of a page in order."""
    for source in (html, DECLARATION.sub("", html)):
        parser = Blocks()
        try:
            parser.feed(source)
            parser.close()
        except AssertionError:  # the parser gives up on unknown declarations; the second try leaves them out
            continue
        parser.flush()
        return parser.blocks
    return []


@cache
def block_tree() -> Trees:
    """A single decision tree fitted to :data:`LABELLED_BLOCKS`."""
    table = np.array(LABELLED_BLOCKS, float)
    return fit_trees(table[:, :COLUMNS], table[:, COLUMNS], trees=1, depth=7, rate=1.0, min_rows=1, ridge=0.1)


def main_text(html: str) -> str:
    """The blocks that the tree takes for main text, joined by empty lines."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    own = np.array([(words, min(1.0, linked / words)) for _, words, linked, _ in blocks], float)
    none = np.zeros((1, 2))
    parts = np.array([[part] for part, *_ in blocks], float)
    if parts.max() == 1:
        parts[parts == 0] = -1
    rows = np.hstack([parts, own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])
    return "\n\n".join(block[3] for block, score in zip(blocks, block_tree().score(rows)) if score > 0.5)


def _extract_all():
    def work(ids, urls, pages):
        texts = [main_text(page) for page in pages]
        return [ids, urls, texts, [len(text) for text in texts]]

    return work


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    A missing page counts as empty and gives an empty text. Repeated rows give
    repeated results, an empty table an empty one.
    """
    picked = pages.select(F.col(id_column).cast("long"), F.col(url_column).cast("string"), whole_text(html_column))
    return map_columns(picked, _extract_all, "page_id long, url string, text string, n_chars long")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages"))
