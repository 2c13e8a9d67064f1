"""The main text of a web page, found by scoring its tree.

Every block of running text earns points for its length and its commas and passes them to
the elements around it, less to those further out. An element's score is discounted by the
share of its text that is link text. The best element is kept, and around it all other
running text with few links, however short beside the best. Navigation, adverts, reader
comments and the like are recognised by element name, role, class or id and left out at any
length. Headings and paragraphs stay whatever they are called; a form stays only around the
best container; and where nothing else on the page is running text, the fullest of these
elements is taken for it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
# Elements that never hold main text.
DROPPED = frozenset("""aside audio button canvas datalist dialog footer head iframe input map menu nav
    noscript object script select style svg template textarea title video""".split())
# Elements that read as text at any length when they stand beside the best container.
TEXTUAL = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# Elements that are never left out for their own class or id, nor is anything in them.
NAMED_FREELY = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# An opening tag ends an element of these names that is still open inside the given scope.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
# Words of a class or id that mark page furniture.
FURNITURE = frozenset("""ad ads adbox advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    notices overlay pager pagination popup promo promoted promotion reader-comments related respond share sharing
    sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
# Words of a class or id that mark the text itself; and beginnings that tell of its layout.
CONTENT = frozenset("article body content entry main page post story text wrapper".split())
LAYOUT = ("has-", "no-", "with-", "without-")
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
FORM, NAMED = 1, 2    # why an element may be furniture; see ``_left_out``
FAR = 2.0 ** 60       # share of a block's points below which they no longer count
SHORT_BLOCK = 25      # shorter blocks earn no points
MOST_LINKS = 0.5      # share of link text from which text beside the best element is left out


class _Tree(HTMLParser):
    """Elements in page order as parallel lists, and blocks of text with their element. A
    block's parts are (innermost element, text, whether it is link text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped, self.doubts = ["#page"], [-1], [False], [0]
        # Of every element: the innermost block around it, and whether it is inside a link, an
        # article, or an element that may have any name.
        self.block, self.in_link, self.in_article, self.is_free = [0], [False], [False], [False]
        self.open = [0]
        self.open_tags, self.open_blocks = Counter(), []
        self.blocks: list[tuple[int, list[tuple[int, str, bool]]]] = []
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.fresh = True
            self._imply_ends(tag)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        parent, element = self.open[-1], len(self.tags)
        self.dropped.append(self.dropped[parent] or self._is_furniture(tag, dict(attrs)))
        self.doubts.append(self._doubt(tag, dict(attrs)))
        self.tags.append(tag)
        self.parents.append(parent)
        self.block.append(element if tag in BLOCKS else self.block[parent])
        self.in_link.append(self.in_link[parent] or tag == "a")
        self.in_article.append(self.in_article[parent] or tag == "article")
        self.is_free.append(self.is_free[parent] or tag in NAMED_FREELY)
        if tag in BLOCKS or tag == "head":
            self.open_blocks.append(len(self.open))
        self.open.append(element)
        self.open_tags[tag] += 1

    def _close(self, depth: int) -> None:
        """End the open element at ``depth`` and all inside it."""
        self.open_tags.subtract(self.tags[e] for e in self.open[depth:])
        del self.open[depth:]
        while self.open_blocks and self.open_blocks[-1] >= depth:
            self.open_blocks.pop()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.fresh = True
        if self.open_tags[tag] > 0:
            self._close(next(d for d in range(len(self.open) - 1, 0, -1) if self.tags[self.open[d]] == tag))

    def handle_data(self, data):
        element = self.open[-1]
        if self.dropped[element]:
            return
        if self.fresh or not self.blocks:
            self.blocks.append((self.block[element], []))
            self.fresh = False
        self.blocks[-1][1].append((element, data, self.in_link[element]))

    def _imply_ends(self, tag: str) -> None:
        ended, scope = CLOSED_BY.get(tag, (set(), set()))
        for depth in reversed(self.open_blocks):
            name = self.tags[self.open[depth]]
            if name in ("p", "head") or name in ended:
                self._close(depth)
                return
            if name in scope or name in BLOCKS and not ended:
                return

    def _is_furniture(self, tag: str, attrs: dict) -> bool:
        if tag in DROPPED or tag == "header" and not self.in_article[self.open[-1]]:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        return (attrs.get("role") or "").lower() in FURNITURE_ROLES or "hidden" in attrs

    def _doubt(self, tag: str, attrs: dict) -> int:
        if tag in NAMED_FREELY or self.is_free[self.open[-1]]:
            return 0
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        if tag in ("html", "body", "article", "main") and not (len(names) == 1 and names[0].lower() in FURNITURE):
            return 0
        parts = [{part.lower() for part in _NAME_PARTS.findall(name)} for name in names
                 if not name.lower().startswith(LAYOUT)]
        is_content = any(p & CONTENT and not p & FURNITURE for p in parts)
        if not is_content and any(p & FURNITURE for p in parts):
            return NAMED
        return FORM if tag == "form" else 0


def _left_out(tree: _Tree) -> list[bool]:
    """Which elements are furniture by their name, or lie in one that is.

    What is named like furniture is left out at any length. A form is left out unless the
    fullest container lies inside it: forms around a whole page are common. If no running
    text remained, the fullest of these elements stay.
    """
    count, parents, doubts = len(tree.tags), tree.parents, tree.doubts
    if not any(doubts):
        return [False] * count
    own, held = [0] * count, [0] * count  # running text of a container itself, and with all inside
    for element, parts in tree.blocks:
        length = sum(len(data.strip()) for _, data, in_link in parts if not in_link)
        if length >= SHORT_BLOCK and not tree.tags[element].startswith("h"):
            own[parents[element] if tree.tags[element] in TEXTUAL or tree.tags[element] == "li" else element] += length
    held = list(own)
    for element in range(count - 1, 0, -1):
        held[parents[element]] += held[element]

    def inherited(holds: Callable[[int], bool]) -> list[bool]:
        found = [holds(0)]
        for element in range(1, count):
            found.append(found[parents[element]] or holds(element))
        return found

    named = inherited(lambda e: doubts[e] == NAMED)
    # A declared article counts with any text, however short.
    has_text = any(own[e] and not named[e] for e in range(count)) or any(
        tree.in_article[e] and not named[e] and data.strip() for _, parts in tree.blocks for e, data, _ in parts)
    if held[0] and not has_text:
        fullest = max((e for e in range(count) if doubts[e] == NAMED), key=held.__getitem__)
        named = inherited(lambda e: doubts[e] == NAMED and held[e] < held[fullest])
    # The fullest container that is no form itself, in a declared article if there is one.
    open_to = [e for e in range(count) if own[e] and not named[e] and doubts[e] != FORM]
    best = max(open_to, key=lambda e: (tree.in_article[e], own[e]), default=-1)
    around = set()
    while best >= 0:
        around.add(best)
        best = parents[best]
    if not around:
        return named
    return inherited(lambda e: named[e] or doubts[e] == FORM and e not in around)


def extract(html: str | None) -> str:
    """The main text of one page: its blocks in page order, one per line, white space
    inside a block reduced to single spaces. Empty for a null or empty page."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    count = len(tree.tags)
    points, chars, links, runs = [0.0] * count, [0] * count, [0] * count, [False] * count
    out = _left_out(tree)
    texts, loose = [], []
    for element, parts in tree.blocks:
        text = " ".join("".join(data for inner, data, _ in parts if not out[inner]).split())
        texts.append(text)
        chars[element] += len(text)
        linked = sum(len(data.strip()) for inner, data, in_link in parts if in_link and not out[inner])
        links[element] += linked
        loose.append(len(text) >= SHORT_BLOCK and linked < MOST_LINKS * len(text))
        if len(text) >= SHORT_BLOCK and not tree.tags[element].startswith("h"):
            runs[element] = True
            earned = 1.0 + text.count(",") + min(len(text) / 100, 3.0)
            # A paragraph's points go to what contains it; loose text counts for its own element.
            holder = tree.parents[element] if tree.tags[element] in TEXTUAL or tree.tags[element] == "li" else element
            share = 1.0
            while holder >= 0 and share < FAR:
                points[holder] += earned / share
                holder, share = tree.parents[holder], share * 2
    for element in range(count - 1, 0, -1):
        chars[tree.parents[element]] += chars[element]
        links[tree.parents[element]] += links[element]
        runs[tree.parents[element]] |= runs[element]

    def link_share(element: int) -> float:
        return min(links[element] / chars[element], 1.0) if chars[element] else 0.0

    scores = [p * (1 - link_share(e)) for e, p in enumerate(points)]
    best = max(range(count), key=lambda e: (scores[e], e))
    if scores[best] == 0:
        # No running text at all: take the article, or else the page.
        best = next((e for e, tag in enumerate(tree.tags) if tag == "article" and not tree.dropped[e] and not out[e]), 0)
    # An element the page itself declares to be the article is kept whole.
    around = best
    while around > 0:
        if tree.tags[around] == "article":
            best = around
        around = tree.parents[around]
    # Text is often cut into sections, at any depth. Beside a declared article, further out
    # than its siblings, only other articles belong to the text.
    declared = tree.tags[best] == "article"
    articles = [tag == "article" for tag in tree.tags]
    for element in range(count - 1, 0, -1):
        articles[tree.parents[element]] |= articles[element]
    above, around = set(), tree.parents[best]
    while around >= 0:
        above.add(around)
        around = tree.parents[around]
    kept = [False] * count
    for element in range(count):
        parent = tree.parents[element]
        beside = (parent in above and element not in above and link_share(element) < MOST_LINKS
                  and (runs[element] or tree.tags[element] in TEXTUAL)
                  and (not declared or parent == tree.parents[best] or articles[element]))
        kept[element] = element == best or beside or parent >= 0 and kept[parent]
    return "\n".join(text for (element, _), text, is_loose in zip(tree.blocks, texts, loose)
                     if text and (kept[element] or is_loose and element in above and not declared))


def main_text(html: str | Column) -> Column:
    """The main text of an html column; see ``extract``."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(extract, na_action=None)

    return extracted(F.col(html) if isinstance(html, str) else html)
