"""Main text of web pages, by two passes of block rules.

A page is cut into blocks of text at its block-level tags. The first pass decides blocks on
their own: those inside menus, footers, adverts, comments and the like, and those that are
mostly links, are boilerplate; long blocks with many stop words are text. The rest is
undecided. The second pass gives undecided blocks the label of their nearest decided
neighbours in the same section; where no block of a section is text for sure, an article counts as
text and anything else as boilerplate.

Null and empty pages have an empty text. Every row gives one row, repeated rows included.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all also an and are as at be been but by can for from had has have he her his if in into is it its more
no not of on one or our out said she so some than that the their them then there these they this to up was we
were what when which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die ein eine einem einen einer er es für hat ich
im in ist ja mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas
plus pour qu que qui sa se ses son sur un une vous
al como con de del el ella en era es esta este la las le lo los más me no nos o para pero por que se si sin su
sus también un una y ya
""".split())
SKIPPED = r"script|style|noscript|template|svg|iframe|object|select|textarea|button|title"
ATTRIBUTES = r"""((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([A-Za-z][\w:-]*){ATTRIBUTES}(?:>|\Z)"
                   r"|<[!?][^>]*(?:>|\Z)|[^<]+|<", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog head".split())
ARTICLE_TAGS = frozenset(("article", "main"))
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]*[a-z]+|[A-Z]+")
# Words that name boilerplate, and words that may stand beside them in one class name or id.
HINTS = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb
breadcrumbs sidebar complementary footer header masthead cookie cookies consent notice popup modal newsletter subscribe
signup login search share social related comment comments reply replies disqus""".split())
COMPANIONS = frozenset("""and area articles bar block bottom box button buttons card center column container content entry
form global group holder icons inner items left links list main mobile outer overlay page panel post posts primary reader
right row secondary section site slot stories the thread top unit user widget widgets wrap wrapper""".split())
LONG_CHARS, LEAST_STOP_WORDS, MOST_LINKS = 70, 0.2, 0.5
STOP_WORDS_OF_A_KNOWN_LANGUAGE, LEAST_LETTERS = 0.05, 10


def hinted(attributes: str) -> bool:
    """Does a class name, id or role as a whole name boilerplate, as ``cookie-notice`` but not ``has-sidebar``?"""
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            parts = {part.lower() for part in NAME_PART.findall(name)}
            if parts & HINTS and parts <= HINTS | COMPANIONS:
                return True
    return False


@dataclass
class Block:
    """Text between two block-level tags, with what the rules look at."""

    text: str
    link_chars: int
    boilerplate: bool
    article: bool
    section: int


@dataclass
class Open:
    """An element not yet closed. ``doubts`` are the numbers of forms and hinted elements around it."""

    tag: str
    boilerplate: bool = False
    article: bool = False
    section: int = 0
    doubts: frozenset[int] = frozenset()


def blocks(page: str) -> list[Block]:
    """Cut a page at its block-level tags. A closing tag closes all that was opened inside it.

    Forms and elements whose names hint at boilerplate are only doubtful at first: where they turn out
    to hold the page's article, or a form most of its text, they are no boilerplate.
    """
    out: list[tuple[Block, frozenset[int]]] = []
    around, forms, articles, doubtful = [Open("")], set(), [], 0
    parts, in_link, link_chars, sections = [], False, 0, 0

    def close_block() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            here = around[-1]
            out.append((Block(text, link_chars, here.boilerplate, here.article, here.section), here.doubts))
        parts.clear()
        link_chars = 0

    for found in TOKEN.finditer(page):
        token, tag = found[0], (found[4] or "").lower()
        if not tag:
            if token[0] != "<" or token == "<":
                parts.append(token)
                link_chars += len(token) * in_link
            continue
        if tag in INLINE:
            in_link = (not found[3]) if tag == "a" else in_link
            continue
        close_block()
        if tag in VOID:
            continue
        if found[3]:
            depth = next((i for i in range(len(around) - 1, 0, -1) if around[i].tag == tag), None)
            if depth:
                del around[depth:]
            continue
        if tag == "p" and around[-1].tag == "p":
            around.pop()
        here = around[-1]
        opened = Open(tag, here.boilerplate or tag in BOILERPLATE_TAGS and not (here.article and tag == "header"),
                      here.article, here.section, here.doubts)
        if tag in ARTICLE_TAGS and not here.article:
            sections += 1
            opened.article, opened.section = True, sections
            if not here.boilerplate:
                articles.append(here.doubts)
        elif tag == "form" or tag not in ("html", "body") and hinted(found[5]):
            doubtful += 1
            opened.doubts = here.doubts | {doubtful}
            if tag == "form":
                forms.add(doubtful)
        around.append(opened)
    close_block()

    cleared = set(min(articles, key=len)) if articles else set()
    chars = sum(len(block.text) for block, _ in out if not block.boilerplate)
    cleared |= {form for form in forms if 2 * sum(
        len(block.text) for block, doubts in out if form in doubts and not block.boilerplate) > chars}
    for block, doubts in out:
        block.boilerplate = block.boilerplate or not doubts <= cleared
    return [block for block, _ in out]


def stop_word_share(text: str) -> float:
    words = text.lower().split()
    return sum(map(STOP_WORDS.__contains__, words)) / len(words)


def decided(found: list[Block]) -> list[bool | None]:
    """First pass: is each block text, boilerplate or neither for sure?

    Where the long blocks of a page have next to no stop words, its language has no list, and
    length and links decide alone, if a block is mostly letters and has several different ones.
    """
    labels: list[bool | None] = [
        False if b.boilerplate or b.link_chars > MOST_LINKS * len(b.text) else None for b in found]
    long = [i for i, b in enumerate(found) if labels[i] is None and len(b.text) >= LONG_CHARS]
    shares = [stop_word_share(found[i].text) for i in long]
    known = any(share >= STOP_WORDS_OF_A_KNOWN_LANGUAGE for share in shares)
    for i, share in zip(long, shares):
        text = found[i].text
        if share >= LEAST_STOP_WORDS or (
                not known and len(set(text)) >= LEAST_LETTERS and sum(map(str.isalpha, text)) * 2 > len(text)):
            labels[i] = True
    return labels


def main_text(page: str | None) -> str:
    """Second pass, then the text blocks in page order with a space between them."""
    found = blocks(page or "")
    labels = decided(found)
    anchors: dict[int, list[int]] = {}
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is not None and not block.boilerplate:
            anchors.setdefault(block.section, []).append(i)
    anchors = {section: places for section, places in anchors.items() if any(labels[i] for i in places)}
    chosen = []
    nearest = {section: 0 for section in anchors}
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is None:
            places = anchors.get(block.section)
            if places:
                at = nearest[block.section]
                while at + 1 < len(places) and abs(places[at + 1] - i) <= abs(places[at] - i):
                    at += 1
                nearest[block.section] = at
                label = labels[places[at]]
            else:
                label = block.article
        if label:
            chosen.append(block.text)
    return " ".join(chosen)


def visible_text(page: str | None) -> str:
    """All blocks of a page, one a line."""
    return "\n".join(block.text for block in blocks(page or ""))


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_main_text(page: Column) -> Column:
    return _main_text(F.coalesce(page, F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` of every page."""
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
