"""Rules of robots.txt files, and a crawl that keeps to them.  All sites are made up for the tests."""

import pytest

from sitegraph.operators import frontier as fr
from sitegraph.operators import robots
from sitegraph.plans import crawl as cr
from sitegraph.sources.tables import ROBOTS_FILES, WEB_RESPONSES

SITE = "https://a.example"


@pytest.mark.parametrize(("body", "path", "allowed"), [
    (b"User-agent: *\nDisallow: /x", "/xyz", False),
    (b"User-agent: *\nDisallow: /x", "/y", True),
    (b"\xef\xbb\xbfUSER-AGENT : MirrorBot\rdisallow:/x # why\r", "/x/1", False),
    (b"User-agent: mirrorbot\n\nUser-agent: *\nDisallow: /", "/x", False),
    (b"User-agent: *\nDisallow: /\n\nUser-agent: mirrorbot", "/x", True),
    (b"User-agent: mirrorbot-images\nDisallow: /", "/x", True),
    (b"User-agent: other\nSitemap: /s\nUser-agent: mirrorbot\nDisallow: /x", "/x", False),
    (b"User-agent: mirrorbot\nDisallow: /x\nUser-agent: b\nDisallow: /\nUser-agent: mirrorbot\nDisallow: /y", "/y", False),
    (b"Disallow: /\nUser-agent: *\nAllow: /", "/x", True),
    (b"User-agent: *\nDisallow: /a/\nAllow: /a/b", "/a/bc", True),
    (b"User-agent: *\nDisallow: /a\nAllow: /a", "/a", True),
    (b"User-agent: *\nDisallow: /*.pdf$", "/a.pdf", False),
    (b"User-agent: *\nDisallow: /*.pdf$", "/a.pdf?x", True),
    (b"User-agent: *\nDisallow: /a*a$", "/a", True),
    (b"User-agent: *\nDisallow: /*?", "/a?", False),
    (b"User-agent: *\nDisallow: /caf\xc3\xa9", "/caf%C3%A9/1", False),
    (b"User-agent: *\nDisallow: /%70/%c3%a9", "/p/%C3%A9", False),
    (b"User-agent: *\nDisallow: /a%2Fb", "/a/b", True),
    (b"User-agent: *\nDisallow: /a-%2A", "/a-*", False),
    (b"User-agent: *\nDisallow: /a-%2A", "/a-b", True),
    (b"User-agent: *\nDisallow: /", "/robots.txt", True),
    (b"<html>Disallow: /</html>", "/", True),
    (None, "/", True),
])
def test_rules(body, path, allowed):
    assert robots.permits(robots.rules_for(body), SITE + path) is allowed


def test_status_of_the_file_decides_first(spark):
    body = b"User-agent: *\nDisallow: /"
    rows = [(f"https://s{i}.example/robots.txt", status, body) for i, status in enumerate([200, 404, 503, None, 301])]
    rows += [("HTTPS://s1.example:443/robots.txt", 200, body), (None, 200, body)]
    got = {r["robots_url"]: r["rules"] for r in robots.robots_rules(spark.createDataFrame(rows, ROBOTS_FILES)).collect()}
    assert got == {f"https://s{i}.example/robots.txt": r for i, r in enumerate(["-/", "-/", "-", "-", ""])}


def test_crawl_keeps_to_the_rules(spark, work_dir):
    def page(*links):
        return "".join(f'<a href="{link}">x</a>' for link in links).encode()

    pages = {"/": page("/open", "/shut", "http://www.a.example/shut"), "/open": page("/shut/deep"), "/shut": page("/behind"),
             "/shut/deep": page(), "/behind": page()}
    web = spark.createDataFrame(
        [(SITE + path, 200, "text/html", None, body, None) for path, body in pages.items()]
        + [("http://www.a.example/shut", 200, "text/html", None, page(), None)], WEB_RESPONSES)
    rules = spark.createDataFrame([(SITE + "/robots.txt", 200, b"User-agent: *\nDisallow: /shut")], ROBOTS_FILES)
    seeds = fr.seed_frontier(spark.createDataFrame([(SITE,)], "url string"))
    got = {r["url"]: (r["depth"], r["outcome"], r["status"], r["media_type"])
           for r in cr.crawl(spark, seeds, cr.captured_web(web), work_dir + "/a", robots_files=rules).outcomes.collect()}
    stored = ("stored", 200, "text/html")
    assert got == {
        SITE + "/": (0, *stored), SITE + "/open": (1, *stored), SITE + "/shut": (1, "disallowed", None, None),
        SITE + "/shut/deep": (2, "disallowed", None, None),
        # Rules hold for one scheme, host and port.
        "http://www.a.example/shut": (1, *stored),
    }
    without = cr.crawl(spark, seeds, cr.captured_web(web), work_dir + "/b", robots_files=rules.limit(0)).outcomes
    plain = cr.crawl(spark, seeds, cr.captured_web(web), work_dir + "/c").outcomes
    assert sorted(without.collect()) == sorted(plain.collect())
