"""Lookups, redirects and outcomes on a hand-traced web, and what they shuffle."""

import contextlib
import io
import re

import pytest

from sitegraph.operators import frontier, responses

# Made-up captures: url, status, content type, location, body.
WEB = [
    ("http://s.test/", 200, "text/html", None, b"home"),
    ("http://s.test/old", 301, None, "/mid", None),
    ("http://s.test/mid", 302, None, "http://s.test/", None),
    ("http://s.test/loop", 301, None, "/loop", None),
    ("http://s.test/gone", 308, None, "/nowhere", None),
    ("http://s.test/blank", 301, None, None, None),
    ("http://s.test/pic", 200, "image/png", None, b"\x89"),
    ("http://s.test/err", 500, "text/html", None, b"oops"),
    ("HTTP://S.test:80/twice", 200, "text/plain", None, b"upper"),
    ("http://s.test/twice", 200, "text/plain", None, b"lower"),
]
ASKED = {
    "http://s.test/": ("home", None, "stored"),
    "http://s.test/old": ("home", None, "stored"),
    "http://s.test/loop": (None, "redirect loop", "fetch_error"),
    "http://s.test/gone": (None, "redirect target not found", "fetch_error"),
    "http://s.test/blank": (None, "redirect without location", "fetch_error"),
    "http://s.test/pic": ("\x89", None, "bad_type"),
    "http://s.test/err": ("oops", None, "bad_status"),
    "http://s.test/twice": ("upper", None, "stored"),
    "http://s.test/none": (None, "not found", "fetch_error"),
}


@pytest.fixture(scope="module")
def web(spark):
    rows = [(*r, None) for r in WEB]
    return spark.createDataFrame(
        rows, "url string, status int, content_type string, location string, body binary, fetched_at timestamp")


@pytest.fixture(scope="module")
def followed(spark, web):
    keyed = responses.ingest_responses(web)
    asked = spark.createDataFrame([(u, "s.test", 1, None, 0) for u in ASKED],
                                  "url string, site string, depth int, parent_url string, pos int")
    looked = responses.lookup_responses(asked, keyed)
    assert {r["url"]: r["status"] for r in looked.collect()}["http://s.test/old"] == 301
    return responses.follow_redirects(looked, keyed).cache()


def test_redirects_end_where_the_chain_does(followed):
    got = {r["url"]: (r["body"] and r["body"].decode("latin-1"), r["error"]) for r in followed.collect()}
    assert got == {u: want[:2] for u, want in ASKED.items()}


def test_outcomes_and_files_on_disk(spark, followed):
    got = {r["url"]: r["outcome"] for r in responses.classify_outcomes(followed).collect()}
    assert got == {u: want[2] for u, want in ASKED.items()}
    files = spark.createDataFrame([("s_test", "", "pic")], "site_folder string, dir string, name string")
    got = {r["url"]: r["outcome"] for r in responses.classify_outcomes(followed, files).collect()}
    assert got["http://s.test/pic"] == "already_stored"
    waiting = followed.select(*responses.FRONTIER_COLUMNS)
    left = {r["url"] for r in frontier.drop_stored(waiting, files).collect()}
    assert left == set(ASKED) - {"http://s.test/pic"}


def test_spellings_of_a_key(web):
    got = {r["key"]: r["n_spellings"] for r in responses.ingest_responses(web).collect()}
    assert got["http://s.test/twice"] == 2
    assert got["http://s.test/"] == 1


def test_no_body_is_shuffled_for_answers(web):
    keyed = responses.ingest_responses(web, responses.HEAD_COLUMNS)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        responses.fetchable(keyed).explain("formatted")
    shuffles = [step for step in out.getvalue().split("\n\n") if re.match(r"\n*\(\d+\) Exchange", step)]
    assert shuffles and not any("body#" in step for step in shuffles)
    assert {r["url"] for r in responses.fetchable(keyed).collect()} >= {"http://s.test/old", "http://s.test/loop"}


def test_seeds_without_a_site_are_reported(spark):
    seeds = spark.createDataFrame([("http://xn--a-\u0000/",), ("http://xn--99999999999/",), ("http://ok.test/",)], "url string")
    rejected = {r["url"] for r in frontier.seed_rejections(seeds).collect()}
    kept = {r["url"] for r in frontier.seed_frontier(seeds).collect()}
    assert len(rejected) + len(kept) == 3
    assert kept == {"http://ok.test/"}


@pytest.mark.parametrize("redirects_per_share", [1000, 3])
def test_a_popular_redirect_target_answers_every_url(spark, monkeypatch, redirects_per_share):
    monkeypatch.setattr(responses, "REDIRECTS_PER_SHARE", redirects_per_share)
    pages = [("http://s.test/login", 200, "text/html", None, b"log in"), ("http://s.test/a", 200, "text/html", None, b"a")]
    moved = [(f"http://s.test/{i}", 302, None, "/login", None) for i in range(20)] + [("http://s.test/b", 301, None, "/a", None)]
    keyed = responses.ingest_responses(spark.createDataFrame(
        pages + moved, "url string, status int, content_type string, location string, body binary"), responses.PAGE_COLUMNS)
    want = sorted([(url, b"a" if url[-1] in "ab" else b"log in") for url, *_ in pages + moved])
    chains = responses.redirect_chains(keyed)
    answered = responses.fetchable(keyed, chains)
    assert sorted((r["url"], bytes(r["body"])) for r in answered.collect()) == want
