"""Extract the main text of web pages with two passes of rules on text blocks.

The first pass judges each block by itself: text in navigation, adverts and
the like is bad, and so is text made mostly of links; long text with the
density of stop words that prose has is good. The second pass settles short
and doubtful blocks: they get the label of the nearest decided block.

Stop words tell nothing about a language that has no list here. On a page
without an article element, long text in such a language is good if few of its
characters are links. A page where nothing else is good keeps its doubtful
blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.sources import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be been but by for from had has have he her his i if in is it its my no not of on or our she so that the
their there they this to was we were which who will with would you
aber als am an auch auf aus bei bin das dass dem den der des die du ein eine einem einen einer es für hat ich ihr im in ist mit nach nicht
noch nur oder sich sie sind so über um und uns unter von vor war was wenn wie wir zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ou où par pas plus pour que qui sa
se ses son sont sur un une vous
al como con de del el ella en entre era es esta este esto fue ha hay la las lo los más mi muy no nos o para pero por que se ser si sin
sobre su sus también un una y ya yo
""".split())

_SKIPPED = frozenset("script style head title template noscript iframe object svg math canvas audio video select textarea button".split())
_BOILERPLATE = frozenset("nav footer aside form menu dialog fieldset".split())
_CONTAINERS = frozenset("html body div section main article header ul ol dl table details figure center".split()) | _BOILERPLATE
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address hr figcaption summary option legend".split())
#: Words in a class, id or role that mark menus, adverts, notices, sidebars and reader comments.
_MARKED = re.compile(
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w*|sidebar|"
    r"widget|related|recommend\w*|share|sharing|social|breadcrumbs?|menu|nav|navbar|navigation|pagination|toolbar|footer|masthead|comments?|disqus|repl(?:y|ies)|"
    r"respond|login|signup|search|hidden|complementary|contentinfo)"
)
#: Words beside such a word that make it a setting of the page (``no-sidebar``, ``comments-open``), not the element's own role.
_SETTINGS = frozenset("no has with without open closed enabled disabled".split())
#: Last words of names for elements that hold the content and what stands beside it (``content-sidebar-wrap``).
_WRAPPERS = frozenset("wrap wrapper container layout".split())
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
#: A tag that the end of the page cuts off.
_CUT_OFF = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?\Z")


@lru_cache(maxsize=10_000)
def _names_boilerplate(label: str) -> bool:
    """Whether a class, id or role says that its element is a menu, an advert or the like."""
    words = re.findall("[a-z]+", label)
    if not any(map(_MARKED.fullmatch, words)) or not _SETTINGS.isdisjoint(words):
        return False
    return not (words[0] == "content" and words[-1] in _WRAPPERS)


def _marked(name: str, rest: str) -> bool:
    """Whether an element's attributes mark it as something other than main text."""
    labels = " ".join(value.strip("\"'") for value in _ATTRIBUTE.findall(rest)).lower().split()
    if name == "article":  # an article's topics are classes too
        labels = [label for label in labels if not label.startswith(("category-", "tag-"))]
    return any(map(_names_boilerplate, labels)) or bool(_HIDDEN.search(rest))


@dataclass
class Block:
    text: str
    linked: float
    marked: bool
    article: bool
    heading: bool
    good: bool | None = field(default=None)


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space made single, character references decoded."""
    found: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    heading = link = False
    stack: list[tuple[str, bool, bool]] = [("", False, False)]

    def text(end: int) -> None:
        nonlocal linked
        if end > at:
            parts.append(part := html.unescape(page[at:end]))
            linked += len(part.strip()) * link

    def close() -> None:
        nonlocal linked
        line = " ".join("".join(parts).split())
        if line:
            found.append(Block(line, linked / len(line), stack[-1][1], stack[-1][2], heading))
        parts.clear()
        linked = 0

    while tag := _TAG.search(page, at):
        text(tag.start())
        at = tag.end()
        ending, name, rest = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in _SKIPPED and not ending:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            if end or name in ("script", "style"):
                at = end.end() if end else len(page)
        elif name == "a":
            link = not ending
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close()
            heading = not ending and name[0] == "h" and name[1:].isdigit()
            link = False
            if name in _CONTAINERS and ending:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
            elif name in _CONTAINERS:
                _, marked, article = stack[-1]
                own = name in _BOILERPLATE or name == "header" and not article or name not in ("html", "body") and bool(rest) and _marked(name, rest)
                # What a page calls its main element is main text, whatever the elements around it are called.
                stack.append((name, name != "main" and (marked or own), article or name in ("article", "main")))
    cut = _CUT_OFF.search(page, at)
    text(cut.start() if cut else len(page))
    close()
    return found


def _stop_density(text: str) -> float:
    words = text.lower().split()
    return sum(map(STOP_WORDS.__contains__, words)) / len(words)


def _without_list(found: list[Block]) -> Callable[[str], bool]:
    """Whether a text of the page is in a language without a stop-word list; never on a page with an article."""
    if any(block.article and not block.marked for block in found):
        return lambda text: False
    long = [block.text for block in found if len(block.text) >= 70 and not block.marked and block.linked <= 0.5]
    # A listed language shows in a quarter of the long text at least; one notice in English doesn't make an English page.
    if 4 * sum(len(text) for text in long if _stop_density(text) >= 0.3) < sum(map(len, long)):
        return lambda text: True
    # The listed languages are written in Latin letters.
    return lambda text: 2 * sum(map(str.isascii, text)) < len(text)


def judge(found: list[Block]) -> list[Block]:
    """Label every block as good (main text) or not."""
    unlisted = _without_list(found)
    all_link = [False, *(block.article and block.linked > 0.9 for block in found), False]
    for i, block in enumerate(found, 1):
        stop = _stop_density(block.text)
        if block.marked or block.linked > 0.5 and not block.article or all_link[i] and (all_link[i - 1] or all_link[i + 1]):
            block.good = False
        elif all_link[i]:
            continue  # one link between an article's paragraphs is as good as they are, a row of links is a menu
        elif len(block.text) >= 70 and (block.article or stop >= 0.3 or unlisted(block.text)):
            block.good = True
        elif len(block.text) >= 200 and stop < 0.1:
            block.good = False
    if not any(block.good or block.good is None and block.article for block in found):
        for block in found:
            block.good = block.good is None
        return found
    # An advert within an article says nothing about the blocks beside it.
    decided = [(i, b.good) for i, b in enumerate(found) if b.good is not None and not (b.article and b.marked)]
    after = 0
    for i, block in enumerate(found):
        while after < len(decided) and decided[after][0] < i:
            after += 1
        if block.good is None:
            near = [(abs(at - i), good) for at, good in decided[max(0, after - 1): after + 1] if found[at].article == block.article]
            closest = {good for distance, good in near if distance == min(near)[0]}
            # Between a good and a bad neighbour, or without any, an article's own blocks and headings of text stay.
            block.good = closest.pop() if len(closest) == 1 and not block.article else block.article or bool(closest) and block.heading
    return found


def main_text(page: str | None) -> str:
    """The good blocks, one per line; empty for a null page."""
    return "\n".join(block.text for block in judge(blocks(page or "")) if block.good)


def extracted(page: Column) -> Column:
    """The main text of a column of pages."""

    def run(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return F.pandas_udf(run, "string")(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
