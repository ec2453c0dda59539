"""The main text of web pages, found by scoring the tree of their elements.

Paragraphs pass points for their length and commas to the elements around
them, less the further away, and links count against both.  The element with
the best score is the article's container; the article or main element
around it, if any, is taken whole, and so are siblings that score well.  On
pages without either, siblings count by their own text too, so a lead that
stands beside the container stays.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out before scoring.  Some are known by a word in
their class, id or role only, which layouts around a whole page use as well.  If
the article isn't in what is left, the page is read again with such an element
that holds it.

Odd input: a null or empty page gives an empty text; unclosed and stray tags
are put right as a browser would for paragraphs and list items; a page without
any paragraph gives what is left of its body.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag ends before the next ``<`` outside quotes.  So one that is never closed
#: is text, and no search for an end runs through the whole page again and again.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>"']*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that never belong to an article's text.
DROPPED = frozenset(
    "head nav header footer aside form noscript template button select dialog menu svg canvas object audio video math".split()
)
#: Elements that stand apart from the text around them.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr"
    " html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Words in an element's class, id or role that mark it as no part of the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Characters, without spaces, from which a sibling's text counts by itself;
#: shorter paragraphs have to end like a sentence.
LONG, ENDS = 80, (".", "!", "?", "…", "。", "！", "？")
#: Names that tell what a page has around the article, as in "no-sidebar".
_STATES = re.compile(r"\b(?:has|no|with|without)[-_]+[\w-]+", re.I)
#: Elements that show where an article is.
_ARTICLE = re.compile(r"<(?:h1|main|article(?![^<>]*comment))\b", re.I)
_PARAGRAPH = re.compile(r"<p\b[^<>]*>([^<]*(?:<(?!/?(?:p|div|section|article|li|td)\b)[^<]*)*)", re.I)
#: What a new element of this kind closes, and where the search for it ends.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class _Element:
    __slots__ = ("tag", "parent", "first", "last", "chars", "linked", "points", "inner")

    def __init__(self, tag: str, parent: "_Element | None", first: int, chars: int, linked: int) -> None:
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.chars, self.linked, self.points, self.inner = chars, linked, 0.0, False

    def links(self) -> float:
        return self.linked / self.chars if self.chars else 0.0


def _marked(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("html", "body", "main", "article"):
        return tag == "article" and "comment" in attributes.lower()
    names = (a or b or c for _, a, b, c in _NAMES.findall(attributes))
    return any(word in MARKS for name in names for word in re.split(r"[^a-z]+", _STATES.sub(" ", name).lower()))


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, joined by one space."""
    if not page:
        return ""
    opened: set[int] = set()
    while True:
        text, found, left_out = _read(page, opened)
        if found or not left_out:
            return text
        sizes = {at: sum(len(p) for p in _PARAGRAPH.findall(page, at, end)) for at, end in left_out}
        at, end = max(left_out, key=lambda x: sizes[x[0]])
        signs = [sign.lower() for sign in _ARTICLE.findall(page, at, end)]
        # Several articles without a main heading are teasers of other pages.
        if sizes[at] <= len(text) or text and not {"<h1", "<main"} & set(signs) and signs != ["<article"]:
            return text
        opened.add(at)


def _read(page: str, opened: set[int]) -> tuple[str, bool, list[tuple[int, int]]]:
    """The main text, whether it is that of an article or main element, and
    where the marked elements left out stand; those at ``opened`` are read."""
    left_out = []
    texts: list[str] = []  # the wanted text in page order; an element is a range of it
    root = _Element("", None, 0, 0, 0)
    stack, elements = [root], []
    chars = linked = links = 0
    open_tags: Counter[str] = Counter()  # so that nothing is looked for that isn't open
    at, size = 0, len(page)

    def close(depth: int) -> None:
        """Close the elements from ``depth`` on and hand on their points."""
        nonlocal links
        while len(stack) > depth:
            e = stack.pop()
            open_tags[e.tag] -= 1
            e.last, e.chars, e.linked = len(texts), chars - e.chars, linked - e.linked
            links -= e.tag == "a"
            if e.tag in BLOCKS:
                texts.append("\n")
                if not e.inner and e.chars and e.tag[0] != "h":
                    points = (1 + "".join(texts[e.first : e.last]).count(",") + min(e.chars / 100, 3)) * (1 - e.links())
                    around, share = e.parent, 1
                    while around is not None and share < 6:
                        around.points += points / share
                        around, share = around.parent, share + 1
                elements.append(e)

    def find(tags, ends) -> int:
        for depth in range(len(stack) - 1 if any(open_tags[t] for t in tags) else 0, 0, -1):
            if stack[depth].tag in tags:
                return depth
            if stack[depth].tag in ends:
                return 0
        return 0

    while at < size:
        tag = _TAG.search(page, at)
        text = page[at : tag.start()] if tag else page[at:]
        if text:
            text = unescape(text) if "&" in text else text
            texts.append(text)
            n = len(text) - text.count(" ")
            chars += n
            linked += n if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            depth = find({name}, () if name in BLOCKS else BLOCKS)
            if depth:
                close(depth)
            continue
        if name in VOID:
            texts.append("\n" if name in ("br", "hr") else "")
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^<>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if name in DROPPED or at not in opened and _marked(name, tag[3]):
            end = _skip(page, at, name)
            if name not in DROPPED:
                left_out.append((at, end))
            at = end
            texts.append("\n")
            continue
        if name in BLOCKS:
            if depth := find({"p"}, BLOCKS):
                close(depth)
            if name in CLOSES and (depth := find(*CLOSES[name])):
                close(depth)
            texts.append("\n")
            for outer in reversed(stack):
                if outer.inner:
                    break
                outer.inner = True
        links += name == "a"
        open_tags[name] += 1
        stack.append(_Element(name, stack[-1], len(texts), chars, linked))
    close(1)
    root.last, root.chars, root.linked = len(texts), chars, linked

    best = max(elements, key=lambda e: e.points * (1 - e.links()), default=root)
    if best.points <= 0:
        best = next((e for e in elements if e.tag in ("article", "main")), root)
    around = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    least = max(10, 0.2 * best.points)

    def belongs(e: _Element) -> bool:
        if e.points * (1 - e.links()) >= least:
            return True
        if around or e.tag[0] == "h":
            return False
        if e.chars >= LONG:
            return e.links() < 0.25
        return e.tag == "p" and not e.linked and "".join(texts[e.first : e.last]).rstrip(" \t\r\n\"'”’»)").endswith(ENDS)

    chosen = [e for e in elements if e is best or e.parent is best.parent and belongs(e)]
    ranges = sorted((e.first, e.last) for e in chosen or [root])
    text = " ".join(" ".join("".join(texts[a:b]) for a, b in ranges).split())
    return text, bool(text and around), left_out


def _skip(page: str, at: int, name: str) -> int:
    """The end of an element that opened before ``at``, with what it holds."""
    depth = 1
    for tag in _TAG.finditer(page, at):
        if tag[2] and (own := tag[2].lower()) in RAW and not tag[1] and tag.start() >= at:
            end = re.compile(rf"</{own}\b[^<>]*>", re.I).search(page, tag.end())
            at = end.end() if end else len(page)
        elif tag[2] and own == name and tag.start() >= at:
            depth += -1 if tag[1] else 1
            if not depth:
                return tag.end()
    return len(page)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page`` (the row as given, without its ``html``) and ``text``."""

    @F.pandas_udf("string")
    def text_of(column):
        return column.map(main_text, na_action=None)

    rest = [F.col(f"`{c}`") for c in pages.columns if c != html]
    return pages.select(F.struct(*rest).alias("page"), text_of(F.col(html)).alias("text"))
