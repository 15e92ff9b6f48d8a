"""Address rules and visible text of small made-up pages."""

from __future__ import annotations

import time

from kosakata.llm import html_text, url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_rules_and_aliases(spark):
    canonical = '<html><link rel="canonical" href="{}"></html>'.format
    refresh = "<meta http-equiv='refresh' content='0; url={}'>".format
    pages = [
        (1, "HTTP://Blog.Example.NET/en/1?x=/de/", None, ("blog.example.net", "/en/1", "example.net/en/", "allow")),
        (2, "http://example.net/de/", "", ("example.net", "/de/", "net/", "block")),
        (3, "http://myexample.com/de/1", "", ("myexample.com", "/de/1", None, "allow")),
        (4, "http://example.com", "", ("example.com", "", None, "allow")),
        (5, None, None, ("", "", None, "allow")),
        (6, "mailto:a/b", "", ("", "", None, "allow")),
        # An alias of a blocked address that is no page itself, over a redirect in between.
        (7, "https://a.test/x", canonical("https://b.test/y/"), ("a.test", "/x", None, "block")),
        (8, "https://www.b.test/y", refresh("https://casino.net/z"), ("www.b.test", "/y", None, "block")),
        # One allowed alias outweighs a blocked one, but not the page's own rule.
        (9, "https://c.test/1", canonical("https://shop.net/1"), ("c.test", "/1", None, "allow")),
        (10, "https://shop.net/1", canonical("https://news.org/fr/1"), ("shop.net", "/1", "net/", "block")),
        (11, "https://d.test/q#top", canonical("/r"), ("d.test", "/q", None, "block")),
        (11, "https://d.test/r", "", ("d.test", "/r", None, "block")),
    ]
    docs = spark.createDataFrame([(i, u, h, "old") for i, u, h, _ in pages], "page_id bigint, url string, html string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    redirects = spark.createDataFrame([("http://d.test/r/", "http://e.net/"), (None, "http://x.net")], "from_url string, to_url string")
    found = url_filter.judge_urls(docs, rules, redirects).collect()
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found)
    assert got == sorted((i, h, p, r or "", v) for i, _, _, (h, p, r, v) in pages)
    assert url_filter.judge_urls(docs.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(docs, rules.limit(0)).collect()} == {"allow"}


def test_links_are_resolved_like_a_reader_follows_them(spark):
    base = "https://a.test/x/y.html?q=1#top"
    cases = {
        "//casino.net/x": "https://casino.net/x", "next.html": "https://a.test/x/next.html", "../a/b": "https://a.test/a/b",
        "./c/../d/.": "https://a.test/x/d/", "../../../e": "https://a.test/e", "/f?u=/../g": "https://a.test/f?u=/../g",
        "?p=2&amp;r=3": "https://a.test/x/y.html?p=2&r=3", "HTTP://b.test/h": "HTTP://b.test/h", "https://b.test": "https://b.test",
    }
    forms = ['<link rel="canonical" href="{}">', "<link href='{}' rel=canonical>", "<link rel=canonical href={}>",
             '<meta http-equiv="refresh" content="0;URL=\'{}\'">', '<meta http-equiv=refresh content="0; url={}">']
    rows = [(base, form.format(target), to) for form in forms for target, to in cases.items()]
    rows += [("https://a.test", forms[0].format("next.html"), "https://a.test/next.html")]
    pages = spark.createDataFrame(rows, "url string, html string, expected string")
    found = sorted(tuple(r) for r in url_filter.page_links(pages).collect())
    assert found == sorted((url, to) for url, _, to in rows)


def test_only_declared_links_count(spark):
    canonical = '<link rel="canonical" href="https://b.test/{}">'.format
    rows = [
        ("https://a.test/1", '<link rel="stylesheet" href="https://cdn.net/canonical.css">' + canonical(1), ["https://b.test/1"]),
        ("https://a.test/2", f"<!-- {canonical(8)} --><script>'{canonical(9)}'</script>", []),
        ("https://a.test/3", f"<!-- x\n --><LINK REL='alternate Canonical' HREF='https://b.test/3'>{canonical(4)}", ["https://b.test/3"]),
        ("https://a.test/4", '<meta name="description" content="refresh; url=https://c.net">', []),
        ("https://a.test/5", "<!--" + "x" * 200_000 + "-->" + canonical(5), ["https://b.test/5"]),
        ("https://a.test/6", None, []),
    ]
    pages = spark.createDataFrame([(u, h) for u, h, _ in rows], "url string, html string")
    found = sorted(tuple(r) for r in url_filter.page_links(pages).collect())
    assert found == [(u, to) for u, _, links in rows for to in links]


def test_cells_that_cover_several_places():
    page = """<table><tr><th colspan=2>Nama penuh<th>Umur<tr><td rowspan=2>Siti<td>Aminah<td>7<tr><td>Binti Ali<td>8
      <tr><td colspan="x">Ali<td rowspan=0>Bin<td>9<tr><td>Abu<td>10</table>"""
    assert html_text.render(page).split("\n") == [
        "Nama penuh       Umur", "Siti  Aminah     7", "      Binti Ali  8", "Ali   Bin        9", "Abu              10",
    ]


def test_closed_details_show_their_summary():
    page = "<details>x<summary>satu</summary><p>y</p></details><details open><summary>dua</summary><p>tiga</p></details><details>z</details>"
    assert html_text.render(page).split() == ["satu", "dua", "tiga"]


def test_deep_pages_take_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        assert html_text.render("<div>" * depth + "dalam" + "</div>" * depth) == "dalam"
        return time.process_time() - start

    assert seconds(40_000) < 20 * max(seconds(4_000), 0.02)


def test_styles_and_drawings():
    page = """<div style="backface-visibility: hidden">satu</div><div style="visibility:hidden">x<b style="visibility: visible">dua</b>
      <ul><li>y</ul><img alt=z></div><div style="visibility:hidden; display:none">x<b style="visibility:visible">y</b></div>
      <div style="display:none;display:block">tiga</div><div style="display:none!important;display:block">x</div>
      <svg><title>x</title><desc>y</desc><g><path d="M0"/><text>empat</text><text>li<tspan>ma</tspan></text></g></svg>"""
    assert html_text.render(page).split() == ["satu", "dua", "tiga", "empat", "lima"]


def test_layout():
    page = """<!DOCTYPE html><title>No</title><style>p{}</style><h1>Judul  besar</h1><p>Satu <b>dua</b>
      tiga<p>Empat<br>lima &amp; enam<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>
      <table><tr><th>Nama<th>Umur<tr><td>Siti Aminah<td>7</table>
      <div hidden>x</div><div style="Display : none">y</div><script>z</script><div>akhir</div><pre> a\n   b</pre>"""
    assert html_text.render(page).split("\n") == [
        "Judul besar", "", "Satu dua tiga", "", "Empat", "lima & enam", "", "- a", "- b", "   3. c", "   4. d", "",
        "Nama         Umur", "Siti Aminah  7", "", "akhir", "", " a", "   b",
    ]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "dalam" + "<td>x</table></ul></li>"
    rows = [(None, None), (1, ""), (2, deep), (3, "<table><td>a<table><tr><td>b<td>c</table><td>d</table>"), (4, "</p>" * 5 + "<li>e")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    found = {r.page_id: r.visible_text for r in html_text.extract_text(pages, keep=["page_id"]).collect()}
    assert found[None] == found[1] == "" and found[2].startswith("dalam") and found[3] == "a     d\n\nb  c" and found[4] == "e"
