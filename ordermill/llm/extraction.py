"""Main text of web pages: blocks are classed by stop words, length and links, in two passes.

A page is cut into blocks of running text. The first pass decides on blocks that are clear: running text has
many stop words and few links, menus have many links. In the second pass short blocks in between take the
class of the nearest decided blocks, so that headings and brief paragraphs stay with their article; an article
or main element speaks for such blocks, but doesn't decide on clear ones. What the markup itself names as
navigation, notice, advert or comment is not text, unless that element turns out to wrap the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has in is it not of on or that the this to was were which with "
    "als auf aus bei das dem den der die ein eine einer für im ist mit nicht sich sie sind und von zu "
    "au aux ce dans des du elle en est et il la le les ne pas par pour que qui sur un une "
    "al como con de del el es las lo los más no para por se su y".split())

BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head title script style noscript template iframe object svg canvas button select textarea option".split())
ASIDE = frozenset("nav header footer aside dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())

# End tags that HTML lets authors omit: what a start tag closes, and the elements that shield what is around them.
HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head".split())
CELLS = frozenset("table td th caption template object button".split())
# A paragraph holds no other block, so the search for an open one ends at the first block.
CLOSES = {tag: (frozenset(["p"]), BLOCKS - frozenset(["p"]) | CELLS) for tag in BLOCKS - frozenset("body tbody td tfoot th thead tr".split())}
CLOSED_ITEMS = {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split()) | CELLS),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"]) | CELLS),
    "dd": (frozenset("dt dd".split()), frozenset(["dl"]) | CELLS),
    "td": (frozenset("td th".split()), frozenset("table tr".split())),
    "th": (frozenset("td th".split()), frozenset("table tr".split())),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset("thead tbody tfoot".split()), frozenset(["table"]))),
}

# Words in classes and ids that name such parts: by what is in them, or by their place or use. Wrappers of whole
# pages often have names of the second kind.
CONTENT_NAMES = frozenset("ad ads advert advertisement comment comments consent cookie cookies disqus gdpr newsletter promo related "
                          "replies reply sponsor sponsored".split())
PLACE_NAMES = frozenset("alert banner breadcrumb breadcrumbs footer login masthead menu modal nav navbar navigation notice popup search "
                        "share sharing sidebar signup social subscribe toolbar widget".split())
# With these, a class tells what a page has or lacks: no-sidebar, ad-free.
STATE_NAMES = frozenset("no not non has with without free enabled disabled".split())
NAME_PARTS = re.compile(r"[a-z]+")
WORDS = re.compile(r"[^\W\d_]+")
TAG_START = re.compile(r"<[A-Za-z/!?]")


class Open(NamedTuple):
    """An open element and what it passes on to its content; ``link`` is None where links don't count."""

    tag: str
    region: int = 0
    wrappers: tuple[int, ...] = ()
    silent: bool = False
    link: bool | None = False


def named(attrs: dict[str, str | None]) -> frozenset[str]:
    """The words of an element's classes and id, without those that tell what a page has or lacks."""
    names: set[str] = set()
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split():
        parts = NAME_PARTS.findall(name)
        if STATE_NAMES.isdisjoint(parts):
            names.update(parts)
    return frozenset(names)


class Blocks(HTMLParser):
    """Collects the text blocks of a page: ``[parts, characters in links, region, wrappers]``.

    The region is -1 inside boilerplate elements, 1 inside an article, and 0 elsewhere. Wrappers are the forms
    and named elements around a block, which are boilerplate too unless they hold most of the page's text;
    ``may_hold_page`` tells for each whether that can be.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = [[[], 0, 0, ()]]
        self.open: list[Open] = [Open("")]
        self.may_hold_page: list[bool] = []
        self.opened: Counter[str] = Counter()  # open elements of each tag

    def drop(self, depth: int) -> None:
        """End the open elements from ``depth`` on."""
        self.opened.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def break_block(self) -> None:
        if self.blocks[-1][0]:
            self.blocks.append([[], 0, 0, ()])
        self.blocks[-1][2:] = self.open[-1].region, self.open[-1].wrappers

    def close_open(self, tags: frozenset[str], shields: frozenset[str]) -> None:
        """End the innermost open element of these tags, with all in it, unless a shield is in between."""
        if not any(self.opened[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.drop(depth)
                self.break_block()
                return
            if self.open[depth].tag in shields:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD:
            self.drop(-1)
        for closes in (CLOSES, CLOSED_ITEMS):
            if tag in closes:
                self.close_open(*closes[tag])
        if tag == "br":
            self.blocks[-1][0].append(" ")
        if tag in VOID:
            if tag == "hr":
                self.break_block()
            return
        _, region, wrappers, silent, link = outer = self.open[-1]
        given = dict(attrs)
        role = (given.get("role") or "").lower()
        names = named(given) if tag not in ("html", "body") else frozenset()
        if tag == "main" or tag == "article" and region != -1 and all(self.may_hold_page[w] for w in wrappers):
            region, wrappers = 1, ()
        # A header inside an article holds its title; elsewhere it is the site's.
        if tag in ASIDE and not (tag == "header" and region == 1) or role in ASIDE_ROLES:
            region = -1
        by_content = not CONTENT_NAMES.isdisjoint(names)
        if region != -1 and (by_content or tag == "form" or role == "form" or not PLACE_NAMES.isdisjoint(names)):
            wrappers = (*wrappers, len(self.may_hold_page))
            self.may_hold_page.append(not by_content)
        if tag == "h1":
            # Comments and adverts don't hold the page's title.
            for wrapper in wrappers:
                self.may_hold_page[wrapper] = True
        # A title may link to its own page, which doesn't make it a menu.
        link = None if tag == "h1" or link is None else link or tag == "a"
        self.opened[tag] += 1
        self.open.append(Open(tag, region, wrappers, silent or tag in SILENT or "hidden" in given, link))
        if tag in BLOCKS or (region, wrappers) != (outer.region, outer.wrappers):
            self.break_block()

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            if tag == "p":
                self.break_block()
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                inner, outer = self.open[-1], self.open[depth - 1]
                self.drop(depth)
                if tag in BLOCKS or (inner.region, inner.wrappers) != (outer.region, outer.wrappers):
                    self.break_block()
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self.drop(-1)
        if not self.open[-1].silent:
            self.blocks[-1][0].append(data)
            if self.open[-1].link:
                self.blocks[-1][1] += len(data)

    def regions(self) -> list[tuple[str, int, int]]:
        """``(text, characters in links, region)`` of all blocks that aren't boilerplate by their markup."""
        blocks = [(text, linked, region, wrappers) for parts, linked, region, wrappers in self.blocks
                  if region != -1 and all(self.may_hold_page[w] for w in wrappers) and (text := " ".join("".join(parts).split()))]
        held: Counter[int] = Counter()
        for text, linked, _, wrappers in blocks:
            for wrapper in wrappers:
                held[wrapper] += max(len(text) - linked, 0)
        total = sum(max(len(text) - linked, 0) for text, linked, _, _ in blocks)
        return [(text, linked, region) for text, linked, region, wrappers in blocks
                if all(2 * held[wrapper] > total for wrapper in wrappers)]


def stop_words(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many words it has."""
    words = WORDS.findall(text.lower())
    return sum(word in STOP_WORDS for word in words), len(words)


def first_class(text: str, linked: int, region: int, density: float | None) -> int:
    """1 for running text, -1 for boilerplate, 0 for a block that its neighbours decide.

    ``density`` is the share of stop words, or None if the page's language has none of them.
    """
    if linked > (0.5 if region == 1 else 0.33) * len(text) or text.startswith("©"):
        return -1
    if len(text) < 80:
        return 0
    if density is None:
        return region
    if density >= 0.2:
        return 1
    if region == 1:
        # Lists and tables of an article have few stop words too, but don't shout like an advert.
        return -1 if density < 0.05 and 50 * text.count("!") >= len(text) else 0
    return 0 if density >= 0.1 else -1


def main_text(html: str | None) -> str:
    """The article of a page as one line: blocks in page order, joined by a space; empty if there is none."""
    parser, html = Blocks(), html or ""
    # The page may break off inside a tag, which is no text.
    whole = html.rfind(">") + 1
    broken = TAG_START.search(html, whole)
    parser.feed(html[: broken.start()] if broken else html)
    parser.close()
    blocks = parser.regions()
    counts = [stop_words(text) for text, _, _ in blocks]
    known = 10 * sum(stops for stops, _ in counts) >= sum(words for _, words in counts)
    classes = [first_class(*block, stops / max(words, 1) if known else None) for block, (stops, words) in zip(blocks, counts)]
    before, after = [0] * len(classes), [0] * len(classes)
    for side, order in ((before, range(len(classes))), (after, range(len(classes) - 1, -1, -1))):
        last, seen = 0, None
        for i in order:
            # Blocks of an article look only at blocks of an article.
            if blocks[i][2] != seen:
                last, seen = 0, blocks[i][2]
            last = classes[i] or last
            side[i] = last
    # In an article, only boilerplate on both sides speaks against an undecided block.
    kept = [text for (text, _, region), own, left, right in zip(blocks, classes, before, after)
            if own == 1 or own == 0 and left + right > (-2 if region == 1 else 0)]
    return " ".join(kept)


@F.pandas_udf(StringType())
def _extract(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None).astype(object)


def extract_text(html: Column) -> Column:
    """Main text of the whole html; a missing one has an empty text."""
    return _extract(F.coalesce(html, F.lit("")))
