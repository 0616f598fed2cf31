"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of a page is a line. Lines of menus, adverts and the
like have no weight. Text lengths are summed over sliding windows of lines; the main text
lies between a surge of that sum and the dive behind it.
"""

from __future__ import annotations

import html
import re
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reqlens.llm.common import text_batches

WINDOW = 3  # lines
SURGE_CHARS = 80  # in a window, where the page does not mark its article
MAIN_SHARE = 0.2  # of the longest stretch of text; shorter ones before or behind all others are not main text

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>",
    re.S,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")

# elements whose content is no text of the page
_OPAQUE = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "select", "button"}
# elements around the main text
_AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
# words in class, id or role that mark such elements
_MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion",
    "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# words that, within an article, may stand beside those in a name: "share-buttons", but not "related-work"
_PARTS = {
    "area", "articles", "bar", "block", "box", "button", "buttons", "container", "content", "form", "icons", "inner", "items",
    "links", "list", "media", "post", "posts", "section", "signup", "site", "slot", "stories", "unit", "wrap", "wrapper",
}
_SLUGGED = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}  # whose ids repeat their titles
_CONTENT = {"article", "main"}
_BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "tfoot", "thead", "tr", "ul",
} | _AROUND
_SPACES = {"br", "td", "th"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _is_around(name: str, attributes: str, in_content: bool) -> bool:
    if name in _CONTENT:  # a reader comment may be an article of its own
        names = [n for kind, *values in _ATTRIBUTE.findall(attributes) if kind.lower() == "class" for n in "".join(values).split()]
        return any(_NAME.split(n.lower())[0] in ("comment", "comments") for n in names)
    if name in ("html", "body") or name in _VOID:
        return False
    if name in _AROUND:
        return not (name == "header" and in_content)
    if "=" not in attributes:
        return False
    found = [(kind.lower(), "".join(values)) for kind, *values in _ATTRIBUTE.findall(attributes)]
    if in_content:
        names = [n for kind, value in found if not (kind == "id" and name in _SLUGGED) for n in value.split()]
    else:
        names = [value for _, value in found]
    words = [{w.lower() for w in _NAME.split(n) if w} for n in names]
    return any(not w.isdisjoint(_MARKS) and (not in_content or w <= _MARKS | _PARTS) for w in words)


def _all_closed(page: str, name: str) -> bool:
    """Whether a page has an end tag for each start tag of an element."""
    starts, ends = (len(re.findall(rf"<{end}{re.escape(name)}(?=[\s>])", page, re.I)) for end in ("", "/"))
    return starts == ends


def page_lines(page: str) -> list[tuple[str, bool, bool]]:
    """Each block of a page as (text, whether it may be main text, whether in its article)."""
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    around, depth, inside, position = "", 0, 0, 0
    all_closed = cache(partial(_all_closed, page))

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, not around, inside > 0))

    while match := _TAG.search(page, position):
        parts.append(page[position : match.start()])
        position = match.end()
        name = (match[2] or "").lower()
        ends = match[1] == "/"
        if not name:
            continue
        if name in _OPAQUE and not ends:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif name in _SPACES:
            parts.append(" ")
        starts_around = not ends and not around and _is_around(name, match[3], inside > 0)
        if name in _BLOCKS or starts_around or (around == name and ends and depth == 1):
            close()
        if name in _CONTENT and not starts_around and around != name:
            if around and not inside:
                if all_closed(around):
                    continue  # a teaser in a sidebar or a reader comment
                around = ""  # an element before the article was never closed
            inside = max(0, inside + (-1 if ends else 1))
            if ends and not inside:
                around = ""
        elif starts_around:
            around, depth = name, 1
        elif around == name:
            depth += -1 if ends else 1
            if not depth:
                around = ""
    parts.append(page[position:])
    close()
    return lines


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by line breaks; empty if there is none."""
    if not page:
        return ""
    lines = page_lines(page)
    marked = any(inside and main for _, main, inside in lines)
    lengths = np.array([len(text) if main and (inside or not marked) else 0 for text, main, inside in lines] + [0] * WINDOW)
    if not lengths.any():
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW, int))[: len(lengths)]  # of the window that ends at each line
    high = sums >= (1 if marked else min(SURGE_CHARS, sums.max()))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], high.view(np.int8), [0]])))
    stretches = [(max(0, surge - WINDOW + 1), dive) for surge, dive in edges.reshape(-1, 2)]
    weights = [lengths[surge:dive].sum() for surge, dive in stretches]
    main = [stretch for stretch, weight in zip(stretches, weights) if marked or weight >= MAIN_SHARE * max(weights)]
    kept = np.zeros(len(lengths), bool)
    kept[main[0][0] : main[-1][1]] = True  # short lines between two stretches, such as a list, belong to them
    return "\n".join(text for (text, _, _), keep, length in zip(lines, kept, lengths) if keep and length)


def extract_main_text(page: Column | str) -> Column:
    """The main text of an HTML column, as a string column.

    Where a page marks its article (``article`` or ``main``), the text between surge and
    dive is all of it that is no menu, advert, form, notice or comment; elsewhere, windows
    must hold enough text. White space within a block, line breaks included, is one space.
    Null and empty pages, and pages without text, give an empty string.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for batch in text_batches(pages) for p in batch], pa.string())

    return extract(page)
