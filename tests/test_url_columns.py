"""URL columns in Spark: keys, sites, folders and mirror paths."""

import os

import pytest
from pyspark.sql import functions as F

from sitegraph.functions import urls, urltext

SITES = [
    ("https://www.example.com/a", "example.com", "example_com"),
    ("http://example.com:80/", "example.com", "example_com"),
    ("http://example.com:443/", "example.com:443", "example_com"),
    ("https://example.com:8443/", "example.com:8443", "example_com_8443"),
    ("https://www.www.example.com/", "www.example.com", "www_example_com"),
    ("https://blog.example.com/", "blog.example.com", "blog_example_com"),
    ("https://xn--bcher-kva.example/", "bücher.example", "bücher_example"),
    ("http://[::1]:8080/x", "[::1]:8080", "__1_8080"),
    ("mailto:a@b", None, None),
]


def test_sites_and_folders(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in SITES], "url string")
    out = df.select("url", urls.site_of(urls.crawl_key("url")).alias("site"))
    out = out.select("url", "site", urls.site_folder_of("site").alias("folder"))
    got = {r["url"]: (r["site"], r["folder"]) for r in out.collect()}
    assert got == {u: (s, f) for u, s, f in SITES}


PATHS = [
    ("/", "", "_index"),
    ("/?page=2", "", "_index__page-2"),
    ("/docs/", "", "docs"),
    ("/docs//", "docs", "_index"),
    ("/v1.0/items", "v1.0", "items"),
    ("/a*/b*.css", "a_", "b_.css"),
    ("/s?b=2&a=1&b=1", "", "s__a-1_b-2-1"),
    ("/app.js?v=3", "", "app.js__v-3"),
    ("/p?v=1.2", "", "p__v-1.2"),
    ("/no.", "", "no."),
    ("/p?flag", "", "p__flag-"),
    ("/a+b?q=c+d", "", "a+b__q-c d"),
    ("/caf%C3%A9", "", "café"),
    ("/p?next=/x", "", "p__next-/x"),
    ("/%2E%2E/x", "..", "x"),
    ("/p?a=%zz&b=1;c&&=v", "", "p__-v"),
]


def test_storage_paths(spark):
    df = spark.createDataFrame([("https://example.com" + p,) for p, _, _ in PATHS], "url string")
    keyed = df.select("url", urls.crawl_key("url").alias("key"))
    out = keyed.select("url", urls.storage_path("key").alias("sp")).select("url", "sp.dir", "sp.base_name")
    got = {r["url"]: (r["dir"], r["base_name"]) for r in out.collect()}
    assert got == {"https://example.com" + p: (d, b) for p, d, b in PATHS}


@pytest.mark.parametrize("name,ext,want", [("_index", "html", "_index.html"), ("app.js__v-3", "js", "app.js__v-3"),
                                           ("p__flag-", "html", "p__flag-.html"), ("no.", "html", "no.")])
def test_file_names(spark, name, ext, want):
    row = spark.createDataFrame([(name, ext)], "base_name string, ext string").select(
        urls.file_name_of("base_name", "ext").alias("f"), urls.has_marker_of("base_name").alias("m")
    ).first()
    assert row["f"] == want
    assert row["m"] == (name == "_index")


def test_python_and_column_sites_agree(spark, data_dir):
    """The site key computed inside link batches equals the column form."""
    web = spark.read.parquet(os.path.join(data_dir, "odd", "web_responses.parquet")).select("url").distinct()
    extra = spark.createDataFrame([(u,) for u, _, _ in SITES] + [("http://WWW.Ex.com:80",), ("https://a:/x",)],
                                  "url string")
    keys = web.unionByName(extra).select(urls.crawl_key("url").alias("key")).filter(F.col("key").isNotNull())
    rows = keys.select("key", urls.site_of("key").alias("site")).collect()
    assert rows
    for r in rows:
        assert urltext.site_of(r["key"]) == r["site"], r["key"]


def test_canonical_urls_skip_the_parser_without_a_difference(spark):
    hosts = ["a.test", "www.a.test", "www.", "-", "..", "1.2.3.4", "A.test", "xn--bcher-kva.test", "a.test:80", "a.test:81", ""]
    paths = ["", "/", "//", "/a/../b/./c", "/a//b/", "/..", "/~x_y-z.html", "/%41", "/a b", "/a?b", "/a?", "/a#b", "/a\n", "/é", "/*"]
    texts = [f"{scheme}://{h}{p}" for scheme in ("http", "https", "HTTP", "ftp") for h in hosts for p in paths] + [None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "url string").select(
        "url", urls.crawl_key("url").alias("key"), urls.normalize_url("url").alias("normal"),
        urls.key_and_site("url").alias("both"), urls._is_canonical(F.col("url")).alias("skips")).collect()
    for r in rows:
        key = urltext.crawl_key(r["url"])
        assert (r["key"], r["normal"]) == (key, urltext.normalize(r["url"])), r["url"]
        assert (r["both"] and tuple(r["both"])) in ((key, urltext.site_of(key)), None if r["url"] is None else ()), r["url"]
    assert 50 < sum(r["skips"] for r in rows) < len(rows) / 2
