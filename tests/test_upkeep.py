"""Sitemaps, refreshed responses and lost links on made-up rows."""

from datetime import datetime

import pytest

from sitegraph.operators import links, responses, sitemaps
from sitegraph.plans import crawl_jobs, graph_jobs, upkeep_jobs
from sitegraph.sources.tables import read_table

NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"
DOCUMENTS = {
    "http://a.test/map.xml": f'﻿<urlset xmlns="{NAMESPACE}"><url><loc> http://A.test:80/x#top </loc></url>'
    "<url><loc><![CDATA[http://a.test/?a=1&b=2]]></loc></url><url><loc>http://a.test/c<!-- no -->d</loc></url>"
    "<url><loc>http://b.test/</loc></url><url><loc>/relative</loc></url><url><loc/></url></urlset>",
    "http://a.test/latin.xml": '<?xml version="1.0" encoding="ISO-8859-1"?><s:urlset xmlns:s="x"><s:url><s:loc>'
    "http://www.a.test/\xe9</s:loc></s:url></s:urlset>",
    "http://a.test/index.xml": "<sitemapindex><sitemap><loc>http://a.test/map.xml</loc></sitemap></sitemapindex>",
    "http://a.test/cut.xml": "<urlset><url><loc>http://a.test/lost</loc></url>",
}


def test_sitemap_seeds(spark):
    rows = [(u, t.encode("latin-1" if "latin" in u else "utf-8")) for u, t in DOCUMENTS.items()] + [("http://a.test/n", None)]
    listed = sitemaps.listed_urls(spark.createDataFrame(rows, "url string, body binary")).cache()
    got = {(r["url"], r["site"]) for r in sitemaps.sitemap_seeds(listed).collect()}
    assert got == {("http://a.test/x", "a.test"), ("http://a.test/?a=1&b=2", "a.test"), ("http://a.test/cd", "a.test"),
                   ("http://www.a.test/%C3%A9", "a.test")}
    # Encodings that the parser itself doesn't know.
    for encoding in ("Shift_JIS", "GBK", "EUC-JP"):
        text = f'<?xml version="1.0" encoding="{encoding}"?><urlset><url><loc>http://a.test/日</loc></url></urlset>'
        assert sitemaps.sitemap_urls(text.encode(encoding)) == ["http://a.test/日"]
    assert {r["document"] for r in listed.filter("problem IS NOT NULL").collect()} == {"http://a.test/cut.xml", "http://a.test/n"}


def test_refreshed_responses(spark):
    def at(day):
        return datetime(2026, 3, day)

    kind = "url string, status int, content_type string, location string, body binary, fetched_at timestamp"
    web = [("http://a.test/same", 200, None, None, None, at(2)), ("http://a.test/late", 200, None, None, b"x", at(9)),
           ("http://a.test/gone", 200, None, None, b"x", at(2))]
    fetched = [("http://a.test/same", 200, "text/html", None, b"", at(3), None), ("http://a.test/late", 404, None, None, None, at(9), None),
               ("http://a.test/gone", 200, None, None, b"y", at(3), None), ("HTTP://a.test/gone", 404, None, None, None, at(4), None),
               ("http://a.test/gone", None, None, None, None, at(5), "timeout"), ("http://a.test/new", 200, None, None, b"n", at(1), None)]
    captured = responses.ingest_responses(spark.createDataFrame(web, kind))
    rows = responses.refresh(captured, spark.createDataFrame(fetched * 2, f"{kind}, error string")).collect()
    assert {r["key"]: (r["change"], r["status"], r["url"]) for r in rows} == {
        "http://a.test/same": ("unchanged", 200, "http://a.test/same"),
        "http://a.test/late": ("kept", 200, "http://a.test/late"),
        "http://a.test/gone": ("changed", 404, "HTTP://a.test/gone"),
        "http://a.test/new": ("new", 200, "http://a.test/new"),
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_recovered_urls_are_linked_and_unknown(spark, data_dir, tables):
    path = f"{data_dir}/{tables}"
    recovered = upkeep_jobs.recover_lost_urls(spark, path)
    rows = recovered.collect()
    assert len({r["url"] for r in rows}) == len(rows)
    for table in ("crawl_outcomes", "crawl_frontier", "processed_urls"):
        assert recovered.join(spark.read.parquet(f"{path}/{table}.parquet"), "url", "left_semi").count() == 0
    assert all(r["depth"] > 0 and r["site"] for r in rows)


def test_link_changes_turn_the_old_graph_into_the_new(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    captured = responses.ingest_responses(read_table(spark, tables, "web_responses"))
    fresh = responses.refresh(captured, read_table(spark, tables, "fetch_stream"))
    before, after = (
        {(r["source"], r["target"]): (r["n_links"], r["same_site"]) for r in links.page_edges(responses.linking_pages(t)).collect()}
        for t in (captured, fresh))
    changes = graph_jobs.link_graph_changes(spark, tables).collect()
    want = {(*e, "added", *v) for e, v in after.items() if e not in before} | {(*e, "removed", *v) for e, v in before.items() if e not in after}
    assert {tuple(r) for r in changes} == want and len(changes) == len(want)
    assert {r["change"] for r in changes} == {"added", "removed"}


def test_sitemap_coverage_requests_what_the_crawl_missed(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = {r["url"]: r for r in upkeep_jobs.sitemap_coverage(spark, tables).collect()}
    crawled = {r["url"]: r for r in crawl_jobs.crawl_sites(spark, tables).collect()}
    listed = {r["url"]: r["site"] for r in upkeep_jobs.sitemap_seeds(spark, tables).collect()}
    sites = set(listed.values()) & {r["site"] for r in crawled.values()}
    want = {u for u, site in listed.items() if site in sites}
    want |= {u for u, r in crawled.items() if r["media_type"] == "text/html" and r["site"] in sites}
    assert rows.keys() == want
    keyed = responses.ingest_responses(read_table(spark, tables, "web_responses"), responses.HEAD_COLUMNS)
    answers = {r["url"]: r for r in responses.classify(responses.fetchable(keyed)).collect()}
    for url, row in rows.items():
        assert (row["listed"], row["crawled"]) == (url in listed, url in crawled)
        answer = answers.get(url)
        assert (row["outcome"], row["status"]) == ((answer["outcome"], answer["status"]) if answer else ("fetch_error", None))
    assert any(not r["crawled"] for r in rows.values()) and any(not r["listed"] for r in rows.values())
