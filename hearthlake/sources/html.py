"""Listing links from stored index pages.

Pages are parsed where they lie, one Arrow batch of pages at a time
(``mapInPandas``), with the standard library's HTML tokenizer. A stack of open
elements follows the HTML5 rules for tags that are missing or out of place:
which start tags close an open element, how far an end tag reaches, and that
formatting elements go on behind the end of their container. The text of
elements such as script and textarea is not markup. Content that lies in a
table but in none of its cells is left where it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never have content (HTML5 void elements).
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "source", "track", "wbr",
}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Start tags that close an open <p>.
CLOSES_P = HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "li", "main", "menu", "nav",
    "ol", "p", "pre", "search", "section", "summary", "table", "ul",
}

# Elements that an end tag reaches past only to close formatting.
FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}

# Elements that no end tag from inside them can leave.
SCOPES = {"applet", "caption", "html", "marquee", "object", "table", "td", "template", "th"}

# Elements that the end tag of an inline element cannot leave.
BLOCKS = CLOSES_P | SCOPES | {
    "body", "button", "colgroup", "head", "iframe", "noscript", "select", "tbody", "textarea", "tfoot", "thead", "title", "tr",
}

# Per part of a table, the open parts that its start tag closes.
TABLE_PARTS = {
    "caption": {"caption"},
    "colgroup": {"caption", "colgroup"},
    "tbody": {"caption", "colgroup", "tbody", "tfoot", "thead"},
    "tfoot": {"caption", "colgroup", "tbody", "tfoot", "thead"},
    "thead": {"caption", "colgroup", "tbody", "tfoot", "thead"},
    "tr": {"caption", "colgroup", "tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

LINKS_SCHEMA = "page_id bigint, pos int, link string"


class _LinkFinder(HTMLParser):
    """Collect hrefs of ``<a>`` elements nested as container > item > a."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")

    def __init__(self, base_url: str, outer: str, inner: str):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url
        self.outer = outer
        self.inner = inner
        self.stack: list[tuple[str, set[str]]] = []
        self.links: list[str] = []

    def _find(self, tags: set[str], within: set[str]) -> int | None:
        """Place of the innermost open element of ``tags``, if none of
        ``within`` lies around the current position before it."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                return i
            if self.stack[i][0] in within:
                return None
        return None

    def _close(self, tags: set[str], within: set[str]) -> None:
        i = self._find(tags, within)
        if i is not None:
            reopened = [] if self.stack[i][0] in SCOPES else [e for e in self.stack[i + 1 :] if e[0] in FORMATTING]
            self.stack[i:] = reopened

    def _close_formatting(self, tag: str) -> None:
        i = self._find({tag}, SCOPES)
        if i is None:
            return
        if any(name in BLOCKS for name, _ in self.stack[i + 1 :]):
            del self.stack[i]  # the blocks opened inside it stay open
        else:
            self._close({tag}, SCOPES)

    def _close_before(self, tag: str) -> None:
        """Close what the start tag ``tag`` ends."""
        if tag == "a":
            self._close_formatting("a")
        elif tag == "li":
            self._close({"li"}, BLOCKS - {"address", "div", "p"})
        elif tag in ("dd", "dt"):
            self._close({"dd", "dt"}, BLOCKS - {"address", "div", "p"})
        elif tag in HEADINGS and self.stack and self.stack[-1][0] in HEADINGS:
            self.stack.pop()
        elif tag in TABLE_PARTS:
            self._close(TABLE_PARTS[tag], {"table", "template"} | ({"tr"} if tag in ("td", "th") else set()))
        if tag in CLOSES_P:
            self._close({"p"}, SCOPES | {"button"})

    def _qualifies(self) -> bool:
        seen_outer = False
        for _, classes in self.stack:
            if seen_outer and self.inner in classes:
                return True
            if self.outer in classes:
                seen_outer = True
        return False

    def handle_starttag(self, tag, attrs):
        if tag in TABLE_PARTS and self._find({"table", "template"}, set()) is None:
            return
        self._close_before(tag)
        first: dict[str, str | None] = {}
        for name, value in attrs:
            first.setdefault(name, value)
        if tag == "a" and self._qualifies():
            href = first.get("href")
            if href:
                try:
                    self.links.append(resolve(self.base_url, href))
                except ValueError:  # not a URL, such as http://[x/: kept as written
                    self.links.append(href)
        if tag not in VOID:
            self.stack.append((tag, set((first.get("class") or "").split())))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag in FORMATTING:
            self._close_formatting(tag)
        elif tag in HEADINGS:
            self._close(HEADINGS, SCOPES)
        elif tag == "p":
            self._close({"p"}, SCOPES | {"button"})
        elif tag == "li":
            self._close({"li"}, SCOPES | {"ol", "ul"})
        elif tag == "table" or tag in TABLE_PARTS:
            self._close({tag}, {"table", "template"})
        else:
            self._close({tag}, SCOPES if tag in BLOCKS else BLOCKS)


def resolve(base_url: str, href: str) -> str:
    """``href`` relative to ``base_url``; its query and fragment stay as written."""
    path, rest = re.match(r"([^?#]*)(.*)", href, re.DOTALL).groups()
    if path:
        return urljoin(base_url, path) + rest
    return re.match(r"[^#]*" if rest.startswith("#") else r"[^?#]*", base_url).group() + rest


def links_in_page(html: str, base_url: str, outer: str = "property-card", inner: str = "property-name") -> list[str]:
    """Resolved hrefs of qualifying anchors, in document order, repeats kept."""
    finder = _LinkFinder(base_url, outer, inner)
    finder.feed(html or "")
    finder.close()
    return finder.links


def extract_links(
    pages: DataFrame,
    outer: str = "property-card",
    inner: str = "property-name",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """One row per qualifying anchor: (page_id, pos, link)."""
    from hearthlake.session import ship_package

    ship_package(pages.sparkSession)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for pid, url, html in zip(pdf[id_col], pdf[url_col], pdf[html_col]):
                for pos, link in enumerate(links_in_page(html, url, outer, inner)):
                    rows.append((pid, pos, link))
            yield pd.DataFrame(rows, columns=["page_id", "pos", "link"]).astype({"pos": "int32"})

    return pages.select(id_col, url_col, html_col).mapInPandas(per_batch, LINKS_SCHEMA)


def json_urls(links: DataFrame, site: str) -> DataFrame:
    from hearthlake.functions.text import link_to_json_url

    return links.withColumn("json_url", link_to_json_url(F.col("link"), site))
