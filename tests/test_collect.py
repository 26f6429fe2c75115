"""Link extraction from index pages."""

from __future__ import annotations

import tempfile

import pytest
from table_helpers import duckdb_rows, sf_dir

from hearthlake.plans import collect as C
from hearthlake.sources.html import links_in_page

BASE = "https://www.homefinder.example/property-for-sale/page-2/"


def test_nesting_scripts_and_entities():
    # Made-up page covering each rule of link selection.
    html = """
    <script>var t = '<div class="property-card"><div class="property-name"><a href="/tpl/">x</a></div></div>';</script>
    <div class="property-name"><a href="/outside/">no card</a></div>
    <div class="property-card featured"><h3 class="property-name"><a href="/one/?a=1&amp;b=2">1</a></h3>
    <div class="property-card"><div class="property-name"><span><a href='/two/'>2</a></span></div></div>
    <div class="property-card"><div class="property-name"><a href="">empty</a><a>none</a>
    <div class="property-card"><div class="property-name"><a href="https://x.example/abs">3</a>
    <div class="property-card"><div class="property-name"><a href="/one/?a=1&amp;b=2">1 again</a>
    """
    assert links_in_page(html, BASE) == [
        "https://www.homefinder.example/one/?a=1&b=2",
        "https://www.homefinder.example/two/",
        "https://x.example/abs",
        "https://www.homefinder.example/one/?a=1&b=2",
    ]


def test_an_impossible_href_stays_as_written():
    html = '<div class="property-card"><div class="property-name"><a href="http://[x/">x</a><a href="/ok/">y</a></div></div>'
    assert links_in_page(html, BASE) == ["http://[x/", "https://www.homefinder.example/ok/"]


# Made-up fragments and the links that an HTML5 parser's tree gives.
CARD, NAME = '<div class="property-card">', '<div class="property-name">'


@pytest.mark.parametrize("html,links", [
    # An open <li> ends at the next one.
    ('<ul><li class="property-card"><p class="property-name"><a href="/in">x</a><li><p class="property-name"><a href="/out">y</a></ul>', ["/in"]),
    # ... but not at one in a list of its own.
    ('<ul><li class="property-card"><ul><li class="property-name"><a href="/in">x</a></ul></ul>', ["/in"]),
    # </span> does not close a block opened inside the span.
    (f'<span>{CARD}{NAME}</span><a href="/in">x</a>', ["/in"]),
    # A stray </div> inside a table cell stays in the cell.
    (f'{CARD}{NAME}<table><tr><td></div></div><a href="/in">x</a></table></div></div><a href="/out">y</a>', ["/in"]),
    ('<table><tr class="property-card"><td class="property-name"><a href="/in">x</a><td><a href="/out">y</a></table>', ["/in"]),
    # Any heading's end tag closes the open heading.
    (f'{CARD}<h2 class="property-name"><a href="/in">x</a></h3><a href="/out">y</a>', ["/in"]),
    # Formatting goes on behind its container, and stops at its end tag.
    (f'{CARD}<p><b class="property-name"></p><a href="/in">x</a></b><a href="/out">y</a>', ["/in"]),
    (f'{CARD}{NAME}<textarea><a href="/text">x</a></textarea><title><a href="/text">x</a></title><a href="/in">y</a>', ["/in"]),
    # A second <a> ends the first, not the blocks opened in it.
    (f'<a href="/out">{CARD}{NAME}<a href="/in">x</a>', ["/in"]),
    (f'{CARD}{NAME}<a href="/in?">x</a><a href="/in#">y</a>', ["/in?", "/in#"]),
])
def test_tags_missing_or_out_of_place(html, links):
    assert links_in_page(html, BASE) == ["https://www.homefinder.example" + link for link in links]


def test_references_without_a_path_keep_the_page():
    html = f'{CARD}{NAME}<a href="?b">x</a><a href="#c">y</a><a href="d/../e?f=/../g">z</a>'
    assert links_in_page(html, BASE + "?a#z") == [BASE + "?b", BASE + "?a#c", BASE + "e?f=/../g"]


def test_class_must_be_inside_card():
    html = '<div class="property-name property-card"><a href="/x/">x</a></div>'
    assert links_in_page(html, BASE) == []
    html = '<div class="property-card"><div class="property-name"></div><a href="/y/">y</a></div>'
    assert links_in_page(html, BASE) == []


def test_table_matches_page_by_page(spark):
    d = sf_dir("sf0.01")
    want = []
    for pid, url, html in duckdb_rows("select page_id, url, html from index_pages", d):
        for pos, link in enumerate(links_in_page(html, url)):
            json_url = link.replace(C.SITE, C.SITE + "/page-data") + "page-data.json"
            want.append((pid, pos, link, json_url))
    out = tempfile.mkdtemp(prefix="urls-test-") + "/urls"
    pages = C.read_table(spark, d, C.INDEX_PAGES)
    got = sorted(tuple(r) for r in C.collect_listing_urls(spark, pages, out).collect())
    assert got == sorted(want)
    assert want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payloads_still_to_fetch(spark, scale):
    from collections import Counter

    from hearthlake.plans import collect, payloads
    from hearthlake.sources.tables import read_table

    folder = sf_dir(scale)
    fetched = dict(read_table(spark, folder, "index_pages").select("page_id", "fetched_at").collect())
    links = [(r.json_url, fetched[r.page_id]) for r in collect.collect_listing_urls_table(spark, folder).collect()]
    refused = {r.response_id for r in payloads.rejected_responses_table(spark, folder).collect()}
    tried = {}
    for r in read_table(spark, folder, "api_responses").select("response_id", "url", "fetched_at", "status").collect():
        tried.setdefault(r.url, []).append((r.fetched_at, r.response_id, r.status))
    want = {}
    for url, n in Counter(u for u, _ in links).items():
        attempts = tried.get(url, [])
        if all(a[1] in refused for a in attempts):
            want[url] = n, min(t for u, t in links if u == url), len(attempts), max(attempts)[2] if attempts else None
    got = collect.payloads_to_fetch_table(spark, folder).collect()
    assert {r.json_url: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0
