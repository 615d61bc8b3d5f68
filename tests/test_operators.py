"""Operators on small tables built here, including odd rows.

All URLs and pages below are made up for the test.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from sitegraph.operators import frontier as fr
from sitegraph.operators import links, responses
from sitegraph.sources.tables import WEB_RESPONSES

T0 = datetime.datetime(2026, 3, 1)
HTML = "Text/HTML ;charset = utf-8"


def web(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], WEB_RESPONSES)


def test_classify_status_and_type(spark):
    rows = [
        ("https://h.test/1", 200, "Text/HTML ;charset = utf-8", None, b"x"),
        ("https://h.test/2", 299, "text/javascript", None, b"x"),
        ("https://h.test/3", 200, "text/xml", None, b"x"),
        ("https://h.test/4", 200, "application/xhtml+xml", None, b"x"),
        ("https://h.test/5", 200, None, None, b"x"),
        ("https://h.test/6", 300, "text/html", None, b"x"),
        ("https://h.test/7", 404, "image/png", None, b"x"),
        ("https://h.test/8", 200, " \ttext/plain\t; charset=us-ascii", None, b"x"),
    ]
    df = web(spark, rows).withColumn("error", F.lit(None).cast("string"))
    got = {r["url"]: (r["outcome"], r["media_type"]) for r in responses.classify(df).collect()}
    assert got == {
        "https://h.test/1": ("stored", "text/html"),
        "https://h.test/2": ("stored", "text/javascript"),
        "https://h.test/3": ("stored", "text/xml"),
        "https://h.test/4": ("bad_type", None),
        "https://h.test/5": ("bad_type", None),
        "https://h.test/6": ("bad_status", None),
        "https://h.test/7": ("bad_status", None),
        "https://h.test/8": ("stored", "text/plain"),
    }


def test_ingest_keys_repeats_and_quarantine(spark):
    rows = [
        ("https://h.test/a", 200, HTML, None, b"1"),
        ("https://h.test/a", 200, HTML, None, b"1"),
        ("HTTPS://H.TEST/a", 200, HTML, None, b"2"),
        ("https://h.test", 200, HTML, None, b"3"),
        ("https://bad host.test/", 200, HTML, None, b"4"),
        ("/relative", 200, HTML, None, b"5"),
    ]
    w = web(spark, rows)
    keyed = {r["key"]: (r["url"], r["n_spellings"]) for r in responses.ingest_responses(w).collect()}
    assert keyed == {"https://h.test/a": ("HTTPS://H.TEST/a", 2), "https://h.test/": ("https://h.test", 1)}
    q = {r["url"]: r["reason"] for r in responses.responses_quarantine(w).collect()}
    assert q == {"https://bad host.test/": "unparseable", "/relative": "no_host"}


def test_redirect_chains(spark):
    rows = [
        ("https://h.test/r1", 301, HTML, "/ok", b""),
        ("https://h.test/ok", 200, HTML, None, b"ok"),
        ("https://h.test/r2", 302, HTML, "r1", b""),
        ("https://h.test/self", 302, HTML, "/self#x", b""),
        ("https://h.test/gap", 307, HTML, "https://h.test/nowhere", b""),
        ("https://h.test/none", 308, HTML, None, b""),
        ("https://h.test/away", 303, HTML, "https://other.test/", b""),
        ("https://other.test/", 200, HTML, None, b"o"),
    ] + [(f"https://h.test/c{i}", 301, HTML, f"/c{i + 1}", b"") for i in range(12)]
    keyed = responses.ingest_responses(web(spark, rows))
    got = {r["url"]: (r["final_url"], r["hops"], r["outcome"], r["final_status"])
           for r in responses.redirect_chains(keyed).collect()}
    assert got["https://h.test/r1"] == ("https://h.test/ok", 1, "ok", 200)
    assert got["https://h.test/r2"] == ("https://h.test/ok", 2, "ok", 200)
    assert got["https://h.test/self"][2] == "loop"
    assert got["https://h.test/gap"] == ("https://h.test/nowhere", 1, "missing", 307)
    assert got["https://h.test/none"] == ("https://h.test/none", 0, "no_location", 308)
    assert got["https://h.test/away"] == ("https://other.test/", 1, "ok", 200)
    assert got["https://h.test/c0"] == ("https://h.test/c9", 9, "too_long", 301)
    assert got["https://h.test/c3"] == ("https://h.test/c12", 9, "missing", 301)
    fetched = {r["url"]: (r["status"], r["body"], r["error"]) for r in responses.fetchable(keyed).collect()}
    assert fetched["https://h.test/r2"] == (200, b"ok", None)
    assert fetched["https://h.test/self"][2] is not None


def _links(spark, rows):
    return links.all_links(links.captured_pages(web(spark, rows)))


def test_links_resolution_and_scope(spark):
    page = (b'<a href="g">1</a><a href="//other.test/x">2</a><a href="/%zz">3</a>'
            b'<a href="HTTPS://WWW.H.TEST:443/y#f">4</a><a href="mailto:x@h.test">5</a>'
            b'<a href="http://h.test:8080/">6</a><a href="">7</a>')
    rows = [("https://h.test/d/p", 200, HTML, None, page), ("https://h.test/d/p", 200, HTML, None, page)]
    found = _links(spark, rows)
    got = {r["pos"]: (r["url"], r["target"]) for r in found.collect()}
    assert got == {
        0: ("https://h.test/d/g", "https://h.test/d/g"),
        1: ("https://other.test/x", "https://other.test/x"),
        2: (None, None),
        3: ("HTTPS://WWW.H.TEST:443/y#f", "https://www.h.test/y"),
        4: ("mailto:x@h.test", "mailto:x@h.test"),
        5: ("http://h.test:8080/", "http://h.test:8080/"),
        6: ("https://h.test/d/p", "https://h.test/d/p"),
    }
    same = {r["pos"] for r in links.filter_same_site(found).collect()}
    assert same == {0, 3, 6}
    assert {r["pos"] for r in links.unparseable_links(found).collect()} == {2}


def test_dedupe_merge_and_mark_laws(spark):
    cands = spark.createDataFrame(
        [("u1", "s", 2, "p2", 0), ("u1", "s", 1, "p9", 3), ("u1", "s", 1, "p1", 7), ("u2", "s", 1, None, 0),
         ("u2", "s", 1, "p0", 0)],
        "url string, site string, depth int, parent_url string, pos int",
    )
    first = {r["url"]: (r["depth"], r["parent_url"], r["pos"]) for r in fr.dedupe_urls(cands).collect()}
    assert first == {"u1": (1, "p1", 7), "u2": (1, None, 0)}
    frontier = spark.createDataFrame([("u2", "s", 5, "x", 1)], "url string, site string, depth int, parent_url string, pos int")
    once = fr.merge_frontier(frontier, cands)
    twice = fr.merge_frontier(once, cands)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {tuple(r) for r in once.collect()} == {("u2", "s", 5, "x", 1), ("u1", "s", 1, "p1", 7)}
    processed = spark.createDataFrame([("u0",)], "url string")
    stored = spark.createDataFrame([("u1",), ("u1",)], "url string")
    m1 = fr.mark_processed(processed, stored)
    m2 = fr.mark_processed(m1, stored)
    assert sorted(r[0] for r in m1.collect()) == sorted(r[0] for r in m2.collect()) == ["u0", "u1"]


@pytest.mark.parametrize("n", [1, 2, 10])
def test_next_batch_is_a_top_n(spark, n):
    rows = [(f"u{i}", "s", i % 3, None if i % 4 == 0 else f"p{i % 5}", i % 2) for i in range(12)]
    df = spark.createDataFrame(rows, "url string, site string, depth int, parent_url string, pos int")
    batch, rest = fr.next_batch(df, n)
    want = sorted(rows, key=lambda r: (r[2], r[3] is not None, r[3] or "", r[4], r[0]))[:n]
    assert [tuple(r) for r in batch.orderBy(*fr.batch_order()).collect()] == want
    assert batch.count() + rest.count() == len(rows)


def test_seeds(spark):
    seeds = spark.createDataFrame(
        [(None,), ("",), ("  ",), ("not a url",), ("https://",), ("mailto:a@b.test",), ("http://h.test:x/",),
         ("https://H.test/#top",), ("https://h.test/",), ("https://busy.test/",)],
        "url string",
    )
    pending = spark.createDataFrame([("https://busy.test/a", "busy.test", 1, None, 0)],
                                    "url string, site string, depth int, parent_url string, pos int")
    got = {tuple(r) for r in fr.seed_frontier(seeds, pending).collect()}
    assert got == {("https://h.test/", "h.test", 0, None, 0)}
    rej = sorted((r["url"] or "", r["reason"]) for r in fr.seed_rejections(seeds).collect())
    assert rej == sorted([("", "null"), ("", "blank"), ("  ", "blank"), ("not a url", "relative"),
                          ("https://", "no_host"), ("mailto:a@b.test", "no_host"), ("http://h.test:x/", "unparseable")])


def test_retry_queues_failed_urls_even_when_processed(spark):
    from sitegraph.plans import crawl as cr

    frontier = spark.createDataFrame(
        [("https://a.example/p", "a.example", 2, "https://a.example/", 3)],
        "url string, site string, depth int, parent_url string, pos int",
    )
    processed = spark.createDataFrame([("https://a.example/",), ("https://a.example/f",)], "url string")
    outcomes = spark.createDataFrame(
        [
            ("https://a.example/", "a.example", 0, "stored", 200, "text/html"),
            ("https://a.example/f", "a.example", 1, "fetch_error", None, None),
            ("https://a.example/s", "a.example", 1, "bad_status", 500, None),
        ],
        "url string, site string, depth int, outcome string, status int, media_type string",
    )
    pend, known, kept = cr.resume_inputs(frontier, processed, outcomes, retry_failed=True)
    assert sorted((r["url"], r["depth"]) for r in pend.collect()) == [
        ("https://a.example/f", 1), ("https://a.example/p", 2), ("https://a.example/s", 1)
    ]
    assert [r["url"] for r in kept.collect()] == ["https://a.example/"]
    pend, _, kept = cr.resume_inputs(frontier, processed, outcomes, retry_failed=False)
    assert [r["url"] for r in pend.collect()] == ["https://a.example/p"]
    assert kept.count() == 3
