"""Audit jobs over a small made-up web, each against a brute-force version.

The web below is made up for the test.  It has two spellings of one page,
identical bodies, redirects (one to a page, one looping, one to a missing
page), an error page, a Punycode host, self links, unparseable links and
a repeated capture.  The expected tables are computed row by row in plain
Python from the per-value URL and HTML helpers, so the tests check the
grouping, joins, salting and ranking of the Spark jobs.
"""

import datetime
import os
import re
import urllib.parse
from collections import defaultdict

import pytest

from sitegraph.functions import htmltags, urltext
from sitegraph.plans import web_jobs
from sitegraph.sources.tables import WEB_RESPONSES

A = "https://a.example"
B = "https://b.example"
IDN = "https://xn--bcher-kva.example"
HTML = "text/html; charset=utf-8"


def _page(*links, tag="a", attr="href"):
    return "".join(f'<{tag} {attr}="{h}">x</{tag}>' for h in links).encode()


HOME = (
    _page("/x", "/x#f", "x?b=2&a=1", "http://a.example/x", "https://www.a.example/y", B + "/",
          "mailto:z@a.example", "/missing", "/r", "/loop", "/gone", "/r2", "http://[bad", "/", "%zz")
    + b'<link href="/s.css"><script src="/app.js"></script><img src="/img.png">'
)

WEB = [
    # url, status, content type, location, body
    (A + "/", 200, HTML, None, HOME),
    (A + "/x", 200, "text/html", None, _page("/", "y", "/dup1")),
    (A + "/x", 200, "text/html", None, _page("/", "y", "/dup1")),
    ("http://a.example/x", 200, "text/html", None, b"<p>plain</p>"),
    (A + "/y", 200, "TEXT/HTML ; charset=x", None, _page("/y", "/y#top")),
    (A + "/r", 301, None, "/x", None),
    (A + "/loop", 302, "text/html", "/loop", b""),
    (A + "/gone", 404, "text/html", None, _page("/x")),
    (A + "/r2", 307, None, "/missing", None),
    (A + "/dup1", 200, "text/plain", None, b"same bytes"),
    (A + "/dup2", 200, "text/plain", None, b"same bytes"),
    (A + "/s.css", 200, "text/css", None, b"body{}"),
    (A + "/away", 302, None, B + "/", None),
    (A + "/q?b=2&a=1&a=0&c%zz=1&d;e=2&+x=y+z&=v&", 200, "text/plain", None, b"q"),
    (B + "/", 200, HTML, None, _page(A + "/x", "HTTPS://A.EXAMPLE:443/x", "/b1", "/b1", "//b.example/b2")
     + _page("/b1", tag="iframe", attr="src")),
    (B + "/b1", 500, "text/html", None, b""),
    (IDN + "/", 200, HTML, None, _page("/p", B + "/", "/caf%C3%A9", "/café", "/caf%c3%a9#x")),
]


@pytest.fixture(scope="module")
def tables(spark):
    from sitegraph.session import new_work_dir

    folder = new_work_dir(spark, "audit-tables")
    t = datetime.datetime(2026, 3, 1)
    df = spark.createDataFrame([(*r, t) for r in WEB], WEB_RESPONSES)
    df.write.parquet(os.path.join(folder, "web_responses.parquet"))
    return folder


def _media_type(ct):
    if ct is None:
        return None
    return ct.split(";", 1)[0].strip(" \t\n\r\f\v").lower()


def _edges():
    """(parent_url, pos, tag, href, url, target, source_site, target_site)
    of every page, repeats counted once."""
    pages = sorted({(u, b) for u, s, ct, _, b in WEB if 200 <= s <= 299 and _media_type(ct) == "text/html" and b})
    out = []
    for url, body in pages:
        source_site = urltext.site_of(urltext.crawl_key(url))
        for pos, (tag, href) in enumerate(htmltags.extract_links(body)):
            r = urltext.resolve_text(url, href)
            target = urltext.crawl_key(r) if r is not None else None
            out.append((url, pos, tag.lower(), href, r, target, source_site, urltext.site_of(target)))
    return out


def _same(e):
    return e[4] is not None and e[6] is not None and e[6] == e[7]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _keys():
    return {urltext.crawl_key(r[0]) for r in WEB} - {None}


def test_inbound_link_counts(spark, tables):
    groups = defaultdict(list)
    for e in _edges():
        if _same(e):
            groups[e[5]].append(e)
    want = sorted(
        (t, es[0][7], len(es), len({e[0] for e in es}), t in _keys()) for t, es in groups.items()
    )
    got = _rows(web_jobs.inbound_link_counts(spark, tables))
    assert got == want
    assert (A + "/x", "a.example", 2, 1, True) in got
    assert (A + "/", "a.example", 2, 2, True) in got


def test_top_linked_pages(spark, tables):
    inbound = _rows(web_jobs.inbound_link_counts(spark, tables))
    per_site = defaultdict(list)
    for t, site, n_links, n_pages, _ in inbound:
        per_site[site].append((-n_pages, -n_links, t.encode(), t, n_pages, n_links))
    want = []
    for site, rows in per_site.items():
        for rank, r in enumerate(sorted(rows)[:10], start=1):
            want.append((site, rank, r[3], r[4], r[5]))
    assert _rows(web_jobs.top_linked_pages(spark, tables)) == sorted(want)


def test_external_links(spark, tables):
    groups = defaultdict(list)
    for e in _edges():
        if e[4] is not None and not _same(e) and e[7] is not None:
            groups[(e[6], e[7])].append(e)
    want = sorted((s, t, len(es), len({e[0] for e in es})) for (s, t), es in groups.items())
    got = _rows(web_jobs.external_links(spark, tables))
    assert got == want
    assert ("a.example", "b.example", 1, 1) in got


def test_self_links(spark, tables):
    groups = defaultdict(list)
    for e in _edges():
        if e[4] is not None and e[5] == urltext.crawl_key(e[0]):
            groups[e[5]].append(e)
    want = sorted((k, len(es), sorted({e[2] for e in es})) for k, es in groups.items())
    got = sorted((r["url"], r["n_self"], list(r["tags"])) for r in web_jobs.self_links(spark, tables).collect())
    assert got == want
    assert (A + "/y", 2, ["a"]) in got


def test_links_by_tag(spark, tables):
    groups = defaultdict(lambda: [0, 0, 0])
    for e in _edges():
        g = groups[(e[6], e[2])]
        g[0] += 1
        g[1] += int(_same(e))
        g[2] += int(e[4] is None)
    want = sorted((s, t, *v) for (s, t), v in groups.items())
    got = _rows(web_jobs.links_by_tag(spark, tables))
    assert got == want
    assert any(r[1] == "link" for r in got) and any(r[1] == "iframe" for r in got)
    assert sum(r[4] for r in got) >= 2


def test_dead_end_pages(spark, tables):
    edges = _edges()
    pages = {u for u, s, ct, _, b in WEB if 200 <= s <= 299 and _media_type(ct) == "text/html" and b}
    want = []
    for url in sorted(pages):
        key = urltext.crawl_key(url)
        mine = [e for e in edges if e[0] == url]
        if not any(_same(e) and e[5] != key for e in mine):
            want.append((key, urltext.site_of(key), len(mine)))
    got = _rows(web_jobs.dead_end_pages(spark, tables))
    assert got == sorted(want)
    assert {r[0] for r in got} >= {"http://a.example/x", A + "/y"}


def _final(key, by_key, max_requests=10):
    """(status, error) at the end of the redirect chain from ``key``."""
    seen = set()
    cur = key
    for _ in range(max_requests):
        if cur in seen:
            return None, "loop"
        seen.add(cur)
        row = by_key.get(cur)
        if row is None:
            return None, "missing"
        url, status, _, location, _ = row
        if status not in (301, 302, 303, 307, 308):
            return status, None
        nxt = urltext.resolve_text(cur, location) if location is not None else None
        cur = urltext.crawl_key(nxt) if nxt is not None else None
        if cur is None:
            return None, "bad location"
    return None, "too many"


def test_broken_links(spark, tables):
    by_key = {}
    for row in sorted(set(WEB), key=lambda r: r[0].encode()):
        k = urltext.crawl_key(row[0])
        if k is not None and k not in by_key:
            by_key[k] = row
    pairs = defaultdict(int)
    for e in _edges():
        if _same(e):
            pairs[(e[0], e[5])] += 1
    want = []
    for (parent, target), n in pairs.items():
        if target not in by_key:
            want.append((parent, target, "missing", None, n))
            continue
        status, err = _final(target, by_key)
        if err is not None:
            want.append((parent, target, "redirect_error", None, n))
        elif not 200 <= status <= 399:
            want.append((parent, target, "status", status, n))
    got = _rows(web_jobs.broken_links(spark, tables))
    assert got == sorted(want, key=lambda r: tuple("" if v is None else v for v in r))
    reasons = {(r[1], r[2]) for r in got}
    assert {(A + "/missing", "missing"), (A + "/loop", "redirect_error"), (A + "/r2", "redirect_error"),
            (A + "/gone", "status"), (B + "/b1", "status")} <= reasons


def test_exact_duplicate_bodies(spark, tables):
    got = _rows(web_jobs.exact_duplicate_bodies(spark, tables))
    assert got == [
        (A + "/dup1", "a.example", A + "/dup1", 2, 10),
        (A + "/dup2", "a.example", A + "/dup1", 2, 10),
    ]


def test_scheme_host_variants(spark, tables):
    groups = defaultdict(set)
    for k in _keys():
        if urltext.site_of(k) is not None:
            groups[re.sub(r"^[a-z][a-z0-9+.\-]*://(www\.)?", "", k)].add(k)
    want = sorted((k, v, len(ks)) for v, ks in groups.items() if len(ks) >= 2 for k in ks)
    got = _rows(web_jobs.scheme_host_variants(spark, tables))
    assert got == want
    assert {r[0] for r in got} == {A + "/x", "http://a.example/x"}


def test_idn_sites(spark, tables):
    got = _rows(web_jobs.idn_sites(spark, tables))
    assert got == [("xn--bcher-kva.example", "bücher.example", "bücher_example", 1)]


def test_unparseable_links(spark, tables):
    want = sorted((e[0], e[1], e[2], e[3]) for e in _edges() if e[4] is None)
    got = sorted((r[0], r[1], r[2].lower(), r[3]) for r in web_jobs.unparseable_links(spark, tables).collect())
    assert got == want
    assert any(r[3] == "http://[bad" for r in got)


def test_url_spelling_groups(spark, tables):
    per = defaultdict(int)
    for e in _edges():
        if e[4] is not None and e[5] is not None:
            per[(e[4], e[5])] += 1
    n_spellings = defaultdict(int)
    for _, key in per:
        n_spellings[key] += 1
    want = sorted((sp, k, n_spellings[k], n) for (sp, k), n in per.items() if n_spellings[k] >= 2)
    got = _rows(web_jobs.url_spelling_groups(spark, tables))
    assert got == want
    assert ("HTTPS://A.EXAMPLE:443/x", A + "/x", 3, 1) in got


def test_fragment_variants(spark, tables):
    forms = defaultdict(set)
    links = defaultdict(int)
    for e in _edges():
        if e[4] is not None and e[5] is not None:
            forms[e[5]].add(urltext.normalize(e[4]))
            links[e[5]] += 1
    want = sorted((k, len(f), links[k]) for k, f in forms.items() if len(f) >= 2)
    got = _rows(web_jobs.fragment_variants(spark, tables))
    assert got == want
    assert (A + "/x", 2, 4) in got


def _decode_part(s):
    if re.search(r"%(?![0-9A-Fa-f]{2})", s):
        return None
    return urllib.parse.unquote_plus(s)


def test_query_param_pages(spark, tables):
    want = []
    for url in {r[0] for r in WEB}:
        q = url.split("?", 1)[1] if "?" in url else ""
        if q == "":
            continue
        pairs = []
        for pos, part in enumerate(q.split("&")):
            if part == "" or ";" in part:
                continue
            name, _, value = part.partition("=")
            name, value = _decode_part(name), _decode_part(value)
            if name is None or value is None:
                continue
            pairs.append((name.encode(), pos, name, value))
        for rank, (_, pos, name, value) in enumerate(sorted(pairs), start=1):
            want.append((url, pos, name, value, rank))
    got = _rows(web_jobs.query_param_pages(spark, tables))
    assert got == sorted(want)
    assert [(r[2], r[3]) for r in sorted(got, key=lambda r: r[4])] == [
        ("", "v"), (" x", "y z"), ("a", "1"), ("a", "0"), ("b", "2")
    ]


def test_media_type_mix(spark, tables):
    groups = defaultdict(lambda: [0, 0])
    text_types = {"text/html", "text/css", "application/javascript", "text/javascript", "text/plain",
                  "application/json", "application/xml", "text/xml"}
    for url, status, ct, _, body in set(WEB):
        key = urltext.crawl_key(url)
        site = urltext.site_of(key)
        g = groups[(site, _media_type(ct) or "", f"{status // 100}xx")]
        g[0] += 1
        g[1] += len(body or b"")
    want = sorted(
        (s, m, c, n, b, m in text_types and c == "2xx") for (s, m, c), (n, b) in groups.items()
    )
    got = sorted(_rows(web_jobs.media_type_mix(spark, tables)), key=lambda r: tuple("" if v is None else v for v in r))
    assert got == sorted(want, key=lambda r: tuple("" if v is None else v for v in r))


def test_approx_inbound_top_is_exact_top(spark, tables):
    inbound = _rows(web_jobs.inbound_link_counts(spark, tables))
    want = sorted(((-n, t.encode(), t, n) for t, _, n, _, _ in inbound))[:100]
    got = _rows(web_jobs.approx_inbound_top(spark, tables))
    assert got == sorted((t, n) for _, _, t, n in want)


def _chain_end(key, by_key, max_requests=10):
    seen = set()
    cur = key
    for _ in range(max_requests):
        if cur in seen or cur not in by_key:
            return None
        seen.add(cur)
        _, status, _, location, _ = by_key[cur]
        if status not in (301, 302, 303, 307, 308):
            return cur
        nxt = urltext.resolve_text(cur, location) if location is not None else None
        cur = urltext.crawl_key(nxt) if nxt is not None else None
        if cur is None:
            return None
    return None


def test_redirect_off_site(spark, tables):
    by_key = {}
    for row in sorted(set(WEB), key=lambda r: r[0].encode()):
        k = urltext.crawl_key(row[0])
        if k is not None and k not in by_key:
            by_key[k] = row
    want = []
    for k, row in by_key.items():
        if row[1] in (301, 302, 303, 307, 308):
            end = _chain_end(k, by_key)
            if end is not None and urltext.site_of(end) != urltext.site_of(k):
                want.append((k, urltext.site_of(k), end, urltext.site_of(end)))
    got = _rows(web_jobs.redirect_off_site(spark, tables))
    assert got == sorted(want)
    assert got == [(A + "/away", "a.example", B + "/", "b.example")]


def test_non_ascii_urls(spark, tables):
    want = set()
    for e in _edges():
        if e[4] is None:
            continue
        n = urltext.normalize(e[4])
        if n is None:
            continue
        path = urllib.parse.urlsplit(n).path
        decoded = urllib.parse.unquote(path, errors="strict")
        if any(ord(c) > 127 for c in decoded):
            want.add((e[4], n, decoded))
    got = _rows(web_jobs.non_ascii_urls(spark, tables))
    assert got == sorted(want)
    assert {r[2] for r in got} == {"/café"}


def test_ports_and_empty_paths(spark, work_dir):
    """Each port of a host is a row of its own, and no path is the same as the root."""
    t = datetime.datetime(2026, 3, 1)
    links = _page("http://h.test", "http://h.test/", "http://o.test", "http://o.test/#a")
    rows = [(u, 200, "text/html", None, links if u.endswith("/p") else b"", t) for u in (
        "http://www.XN--bcher-kva.test:8080/", "http://www.xn--bcher-kva.test:80/a", "https://www.xn--bcher-kva.test/b", "http://h.test/p")]
    spark.createDataFrame(rows, WEB_RESPONSES).write.parquet(os.path.join(work_dir, "web_responses.parquet"))
    assert _rows(web_jobs.idn_sites(spark, work_dir)) == [
        ("www.xn--bcher-kva.test", "bücher.test", "bücher_test", 2),
        ("www.xn--bcher-kva.test:8080", "bücher.test:8080", "bücher_test_8080", 1)]
    assert _rows(web_jobs.fragment_variants(spark, work_dir)) == [("http://o.test/", 2, 2)]
