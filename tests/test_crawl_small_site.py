"""End-to-end crawl of a small hand-made site.

The site below is made up for the test: one origin with a redirect, a
redirect loop, a missing page, a non-text type, an error page, a path
collision between two host spellings, and links that must be ignored.
"""

import os

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sitegraph.operators import frontier as fr
from sitegraph.plans import crawl as cr
from sitegraph.session import new_work_dir
from sitegraph.sources.tables import WEB_RESPONSES

HTML = "text/html; charset=utf-8"


def _page(*links):
    return "".join(f'<a href="{h}">x</a>' for h in links).encode()


SITE = [
    # url, status, content type, location, body
    ("https://example.com/", 200, HTML, None,
     _page("/a", "/a#top", "/s.css", "/logo.png", "/gone", "/old", "https://other.example.org/")),
    ("https://example.com/a", 200, HTML, None,
     _page("/", "docs/b", "/missing", "/loop", "http://www.example.com/a")),
    ("https://example.com/s.css", 200, "text/css", None, b'a { background: url("/hidden") }'),
    ("https://example.com/logo.png", 200, "image/png", None, b"\x89PNG"),
    ("https://example.com/gone", 404, HTML, None, _page("/hidden")),
    ("https://example.com/old", 301, HTML, "/new/", b""),
    ("https://example.com/new/", 200, HTML, None, _page("c")),
    ("https://example.com/c", 200, HTML, None, b"<p>c</p>"),
    ("https://example.com/docs/b", 200, HTML, None, _page("../a", "/docs", "/gone")),
    ("https://example.com/loop", 302, HTML, "/loop", b""),
    ("http://www.example.com/a", 200, HTML, None, b"<p>www</p>"),
    ("https://example.com/docs", 200, HTML, None, b"<p>docs</p>"),
    ("https://example.com/hidden", 200, HTML, None, b"<p>hidden</p>"),
]

EXPECTED = {
    "https://example.com/": (0, "stored"),
    "https://example.com/a": (1, "stored"),
    "https://example.com/s.css": (1, "stored"),
    "https://example.com/logo.png": (1, "bad_type"),
    "https://example.com/gone": (1, "bad_status"),
    "https://example.com/old": (1, "stored"),
    "https://example.com/c": (2, "stored"),
    "https://example.com/docs/b": (2, "stored"),
    "https://example.com/missing": (2, "fetch_error"),
    "https://example.com/loop": (2, "fetch_error"),
    "http://www.example.com/a": (2, "stored"),
    "https://example.com/docs": (3, "stored"),
}


def _web(spark, rows=SITE):
    import datetime

    t = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(*r, t) for r in rows], WEB_RESPONSES)


def _seeds(spark):
    return fr.seed_frontier(spark.createDataFrame([("https://example.com/",)], "url string"))


def _outcomes(result):
    return {r["url"]: (r["depth"], r["outcome"]) for r in result.outcomes.collect()}


@pytest.fixture(scope="module")
def web(spark):
    return cr.captured_web(_web(spark))


@pytest.fixture(scope="module")
def full(spark, web):
    state = new_work_dir(spark, "small-site")
    return cr.crawl(spark, _seeds(spark), web, state)


def test_outcomes(full):
    assert _outcomes(full) == EXPECTED


def test_session_still_applies_trained_models_after_a_crawl(spark, full):
    rows = spark.createDataFrame([(float(i), i % 2) for i in range(8)], "x double, label int")
    points = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=1).fit(points)
    assert len(model.transform(points).select("prediction").collect()) == 8


def test_redirect_is_stored_under_requested_url(full):
    stored = {r["url"]: r for r in full.stored.collect()}
    assert len(stored) == 8
    old = stored["https://example.com/old"]
    assert old["body"] == _page("c")
    assert old["file_name"] == "old.html"
    assert stored["https://example.com/"]["has_marker"]
    assert stored["https://example.com/s.css"]["media_type"] == "text/css"


def test_resume_after_every_round_matches(spark, web, full):
    state = new_work_dir(spark, "small-site-steps")
    cr.init_state(spark, state, _seeds(spark))
    rounds = 0
    while not cr.run_rounds(spark, state, web, max_rounds=1):
        rounds += 1
        assert rounds < 20
    assert _outcomes(cr.crawl_result(spark, state)) == EXPECTED


def test_unmarked_round_is_redone(spark, web):
    state = new_work_dir(spark, "small-site-unmarked")
    cr.init_state(spark, state, _seeds(spark))
    cr.run_rounds(spark, state, web, max_rounds=2)
    marker = os.path.join(state.replace("file:", ""), "commits", "step=1")
    os.remove(marker)
    crc = os.path.join(os.path.dirname(marker), ".step=1.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert cr.committed_steps(spark, state) == [0]
    cr.run_rounds(spark, state, web)
    assert _outcomes(cr.crawl_result(spark, state)) == EXPECTED


def test_retry_failed_changes_only_that_url(spark, full):
    fixed = SITE + [("https://example.com/missing", 200, HTML, None, b"<p>found</p>")]
    web2 = cr.captured_web(_web(spark, fixed))
    outcomes = full.outcomes
    processed = outcomes.filter(F.col("outcome") == "stored").select("url")
    empty = spark.createDataFrame([], "url string, site string, depth int, parent_url string, pos int")
    state = new_work_dir(spark, "small-site-retry")
    result = cr.resume_crawl(spark, empty, processed, outcomes, web2, state, retry_failed=True)
    got = _outcomes(result)
    want = dict(EXPECTED)
    want["https://example.com/missing"] = (2, "stored")
    assert got == want


def test_depth_limit(spark, web):
    state = new_work_dir(spark, "small-site-depth")
    result = cr.crawl(spark, _seeds(spark), web, state, max_depth=1)
    assert _outcomes(result) == {u: v for u, v in EXPECTED.items() if v[0] <= 1}


def test_site_budget_defers_the_youngest(spark, web):
    state = new_work_dir(spark, "small-site-budget")
    result = cr.crawl(spark, _seeds(spark), web, state, site_budget=2)
    assert _outcomes(result) == EXPECTED
    rows = {r["url"]: r for r in result.attempts.collect()}
    for url, row in rows.items():
        found = [rows[e["url"]]["round"] for e in web.edges.collect() if e["target"] == url and rows[e["url"]]["outcome"] == "stored"]
        assert row["since"] == (min(found) + 1 if row["depth"] else 0)
    for step in range(max(r["round"] for r in rows.values()) + 1):
        waiting = sorted((r["since"], r["depth"], u) for u, r in rows.items() if r["since"] <= step <= r["round"])
        assert {u for *_, u in waiting[:2]} == {u for u, r in rows.items() if r["round"] == step}


def test_tasks_get_digests_of_the_urls_that_are_wanted(spark):
    table = spark.createDataFrame([("http://a.test/", 1), ("http://b.test/", 2)], "url string, n int")
    found = fr.rows_of(table, table.filter("n = 1").select("url"), 1)
    sent = found._jdf.queryExecution().optimizedPlan().right()
    assert sent.schema().simpleString() == "struct<_digest:bigint>"
    assert [tuple(r) for r in found.collect()] == [("http://a.test/", 1)]


def test_certain_rounds_of_a_large_site_run_at_once(spark):
    """A start page with 60 links, the last of which leads on, and a small site."""
    links = "".join(f"<a href=/{i:02}>x</a>" for i in range(60)).encode()
    bodies = {"https://large.test/": links, "https://large.test/59": b"<a href=/next>x</a><a href=/00>x</a>",
              "https://small.test/": b""}
    rows = [(url, 200, "text/html", None, body, None) for url, body in bodies.items()]
    captured = cr.captured_web(spark.createDataFrame(rows, WEB_RESPONSES))
    seeds = fr.seed_frontier(spark.createDataFrame([("https://large.test/",), ("https://small.test/",)], "url string"))
    state = new_work_dir(spark, "large-site")
    got = {r["url"]: (r["since"], r["round"]) for r in cr.crawl(spark, seeds, captured, state, site_budget=2).attempts.collect()}
    assert got == {
        "https://large.test/": (0, 0), "https://small.test/": (0, 0), "https://large.test/next": (31, 31),
        **{f"https://large.test/{i:02}": (1, 1 + i // 2) for i in range(60)}}
    assert len(cr.committed_steps(spark, state)) == 3


def test_known_urls_are_read_past_a_rounds_finds(spark):
    found = spark.createDataFrame([("http://a.test/",), ("http://b.test/",)], "url string")
    known = spark.createDataFrame([("http://a.test/",)], "url string").repartition(3)
    new = cr.unknown_urls(found, 2, known.hint("rebalance"))
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "strategy=broadcast" in plan.partition("LeftSemi")[2]
    assert [r["url"] for r in new.collect()] == ["http://b.test/"]
    assert cr.unknown_urls(found, fr.URLS_TO_BROADCAST + 1, known).count() == 1


def test_existing_mirror_is_not_requested(spark, web):
    files = spark.createDataFrame([("example_com", "", "a")], "site_folder string, dir string, name string")
    state = new_work_dir(spark, "small-site-mirror")
    result = cr.crawl(spark, _seeds(spark), web, state, files=files)
    got = _outcomes(result)
    assert got["https://example.com/a"] == (1, "already_stored")
    # Links of /a are not followed, so only what / and the others reach remains.
    assert "https://example.com/missing" not in got
    assert got["https://example.com/old"] == (1, "stored")
