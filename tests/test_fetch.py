"""The HTTP fetcher, driven by an in-process fake session (no sockets).

The fake web below is made up for the test.  It answers by URL: a page, an
error status, a refused connection, and a body that streams slower than
the deadline.  Every request must come back as exactly one row, failures
included, and one session must serve all URLs of a site within a task.
"""

import sys

from pyspark import cloudpickle

from sitegraph.operators import frontier as fr
from sitegraph.plans import crawl
from sitegraph.sources import fetch

# The fake session lives in this test module, which the Python workers
# cannot import; ship its code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fake_session_factory():
    import time

    class FakeResponse:
        def __init__(self, status, ctype, body, delay=0.0, location=None):
            self.status_code = status
            self.headers = {"Content-Type": ctype}
            if location is not None:
                self.headers["Location"] = location
            self._body = body
            self._delay = delay

        def iter_content(self, n):
            for i in range(0, len(self._body), 4):
                if self._delay:
                    time.sleep(self._delay)
                yield self._body[i : i + 4]

        def close(self):
            pass

    class FakeSession:
        def __init__(self):
            self.calls = 0

        def get(self, url, timeout, stream, allow_redirects):
            self.calls += 1
            if url.endswith("/refused"):
                raise ConnectionError("connection refused")
            if url.endswith("/slow"):
                return FakeResponse(200, "text/plain", b"x" * 64, delay=0.05)
            if url.endswith("/missing"):
                return FakeResponse(404, "text/html", b"<p>no</p>")
            # The page carries this session's call count, so a test can see
            # that one session served every URL of its site in the task.
            return FakeResponse(200, "text/html; charset=utf-8", f"<p>{url} {self.calls}</p>".encode())

    return FakeSession()


def test_every_url_is_one_row_and_failures_are_rows(spark):
    urls = [
        "https://a.example/",
        "https://a.example/x",
        "https://a.example/missing",
        "https://a.example/refused",
        "https://a.example/slow",
        "https://b.example/",
    ]
    seeds = fr.seed_frontier(spark.createDataFrame([(u,) for u in urls], "url string"))
    got = fetch.fetch_urls(seeds, timeout_s=0.2, session_factory=_fake_session_factory, salts=1, partitions=2)
    rows = {r["url"]: r for r in got.collect()}
    assert set(rows) == set(urls)

    ok = rows["https://a.example/x"]
    assert (ok["status"], ok["content_type"], ok["error"]) == (200, "text/html; charset=utf-8", None)
    assert bytes(ok["body"]).startswith(b"<p>https://a.example/x ")

    missing = rows["https://a.example/missing"]
    assert (missing["status"], missing["error"]) == (404, None)

    refused = rows["https://a.example/refused"]
    assert refused["status"] is None and refused["body"] is None
    assert "connection refused" in refused["error"]

    slow = rows["https://a.example/slow"]
    assert slow["status"] is None and slow["error"].startswith("TimeoutError")

    for r in rows.values():
        assert (r["site"], r["depth"]) == (r["url"].split("/")[2], 0)


def test_one_session_per_site_and_task(spark):
    urls = [f"https://a.example/p{i}" for i in range(6)]
    seeds = fr.seed_frontier(spark.createDataFrame([(u,) for u in urls], "url string"))
    got = fetch.fetch_urls(seeds, timeout_s=1.0, session_factory=_fake_session_factory, salts=1, partitions=3)
    calls = sorted(int(bytes(r["body"]).decode()[:-4].rsplit(" ", 1)[1]) for r in got.collect())
    assert calls == [1, 2, 3, 4, 5, 6]


def _fake_site_factory():
    """A made-up site: two pages, an image and a missing page."""

    class Answer:
        def __init__(self, status, ctype, body):
            self.status_code, self.headers, self._body = status, {"Content-Type": ctype}, body

        def iter_content(self, n):
            if self._body is None:
                raise AssertionError("the body of a rejected response was read")
            yield self._body

        def close(self):
            pass

    class Site:
        def get(self, url, timeout, stream, allow_redirects):
            pages = {
                "https://live.example/": Answer(200, "text/html", b'<a href="/b">b</a><a href="/no">n</a><link href="/i.png">'),
                "https://live.example/b": Answer(200, "text/html", b'<a href="/">home</a><a href="https://other.example/">o</a>'),
                "https://live.example/i.png": Answer(200, "image/png", None),
            }
            return pages.get(url, Answer(404, "text/html", None))

    return Site()


def test_live_crawl_requests_links_and_reads_only_documents(spark, work_dir):
    seeds = fr.seed_frontier(spark.createDataFrame([("https://live.example",)], "url string"))

    def live(batch):
        return fetch.fetch_urls(batch, session_factory=_fake_site_factory, partitions=2, pause_s=0.0)

    result = crawl.crawl(spark, seeds, crawl.LiveWeb(live), work_dir)
    assert {(r["url"], r["depth"], r["outcome"]) for r in result.outcomes.collect()} == {
        ("https://live.example/", 0, "stored"),
        ("https://live.example/b", 1, "stored"),
        ("https://live.example/no", 1, "bad_status"),
        ("https://live.example/i.png", 1, "bad_type"),
    }
    assert {r["url"] for r in result.stored.collect()} == {"https://live.example/", "https://live.example/b"}


def _timed_site_factory():
    """A made-up site that takes a while and says from when to when it was busy."""
    import time

    class Answer:
        status_code, headers = 200, {"Content-Type": "text/plain"}

        def __init__(self, text):
            self._text = text

        def iter_content(self, n):
            yield self._text.encode()

        def close(self):
            pass

    class Site:
        def get(self, url, timeout, stream, allow_redirects):
            start = time.monotonic()
            time.sleep(0.3)
            return Answer(f"{start} {time.monotonic()}")

    return Site()


def test_sites_are_requested_side_by_side_and_each_in_turn(spark):
    urls = [f"https://s{i}.example/{page}" for i in range(4) for page in ("", "b")]
    seeds = fr.seed_frontier(spark.createDataFrame([(u,) for u in urls], "url string"))
    got = fetch.fetch_urls(seeds, session_factory=_timed_site_factory, salts=1, partitions=1, pause_s=0.4).collect()
    busy = {r["url"]: tuple(map(float, bytes(r["body"]).decode().split())) for r in got}
    assert set(busy) == set(urls)
    per_site = [sorted(busy[u] for u in urls[i : i + 2]) for i in range(0, 8, 2)]
    assert all(second[0] - first[0] >= 0.39 for first, second in per_site)
    assert max(first[0] for first, _ in per_site) < min(first[1] for first, _ in per_site)
