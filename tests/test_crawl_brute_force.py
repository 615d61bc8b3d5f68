"""The crawl of the sf0.01 tables against a plain-Python breadth-first walk.

The walk below follows the crawl's rules one URL at a time: responses are
looked up by crawl key (the smallest spelling wins), redirects are
followed up to ten requests, the first failing check names the outcome,
and the same-site links of stored HTML pages, resolved against the
requested URL, feed the next level.  Only the per-value URL and HTML
helpers are shared with the library; the walk, lookups and outcomes are
written here from scratch.
"""

import os
import re
import urllib.parse

import pyarrow.parquet as pq
import pytest

from sitegraph.functions import htmltags, urltext
from sitegraph.plans import crawl_jobs

REDIRECTS = {301, 302, 303, 307, 308}
TEXT_TYPES = {"text/html", "text/css", "application/javascript", "text/javascript", "text/plain",
              "application/json", "application/xml", "text/xml"}


def _tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _media_type(ct):
    if ct is None:
        return None
    return ct.split(";", 1)[0].strip(" \t\n\r\f\v").lower()


def _web():
    rows = pq.read_table(os.path.join(_tables(), "web_responses.parquet")).to_pylist()
    by_key = {}
    for r in sorted(rows, key=lambda r: r["url"].encode()):
        k = urltext.crawl_key(r["url"])
        if k is None or urltext.site_of(k) is None:
            continue
        by_key.setdefault(k, r)
    return by_key


def _fetch(key, by_key):
    """(status, content_type, body) after redirects, or None on failure."""
    cur, seen = key, set()
    for _ in range(10):
        if cur in seen:
            return None
        seen.add(cur)
        r = by_key.get(cur)
        if r is None:
            return None
        if r["status"] not in REDIRECTS:
            return r["status"], r["content_type"], r["body"]
        if r["location"] is None:
            return None
        nxt = urltext.resolve_text(cur, r["location"])
        cur = urltext.crawl_key(nxt) if nxt is not None else None
        if cur is None:
            return None
    return None


def _walk(max_depth=None):
    by_key = _web()
    seeds = pq.read_table(os.path.join(_tables(), "crawl_seeds.parquet")).column("url").to_pylist()
    level = set()
    for s in seeds:
        if s is None or s.strip(" \t\n\r\f\v") == "":
            continue
        k = urltext.crawl_key(s)
        if k is not None and urltext.site_of(k) is not None:
            level.add(k)
    seen = set(level)
    out = {}
    depth = 0
    while level:
        nxt = set()
        for key in sorted(level):
            site = urltext.site_of(key)
            got = _fetch(key, by_key)
            if got is None:
                out[key] = (site, depth, "fetch_error", None, None)
                continue
            status, ct, body = got
            mt = _media_type(ct)
            if not 200 <= status <= 299:
                out[key] = (site, depth, "bad_status", status, None)
            elif mt not in TEXT_TYPES:
                out[key] = (site, depth, "bad_type", status, None)
            else:
                out[key] = (site, depth, "stored", status, mt)
                if mt == "text/html" and body is not None and (max_depth is None or depth < max_depth):
                    for _, href in htmltags.extract_links(body):
                        r = urltext.resolve_text(key, href)
                        t = urltext.crawl_key(r) if r is not None else None
                        if t is not None and urltext.site_of(t) == site and t not in seen:
                            seen.add(t)
                            nxt.add(t)
        level = nxt
        depth += 1
    return out


def _crawl_rows(df):
    return {r["url"]: (r["site"], r["depth"], r["outcome"], r["status"], r["media_type"]) for r in df.collect()}


@pytest.mark.parametrize("max_depth", [None, 2])
def test_crawl_matches_walk(spark, max_depth):
    if max_depth is None:
        got = crawl_jobs.crawl_sites(spark, _tables())
    else:
        got = crawl_jobs.crawl_depth_limited(spark, _tables())
    want = _walk(max_depth)
    rows = _crawl_rows(got)
    assert got.count() == len(rows)
    assert rows == want
    assert len({v[2] for v in want.values()}) == 4
    assert max(v[1] for v in want.values()) >= (2 if max_depth else 3)


def _resume_walk(retry_failed):
    by_key = _web()
    t = _tables()
    frontier = pq.read_table(os.path.join(t, "crawl_frontier.parquet")).to_pylist()
    processed = set(pq.read_table(os.path.join(t, "processed_urls.parquet")).column("url").to_pylist())
    saved = {r["url"]: r for r in pq.read_table(os.path.join(t, "crawl_outcomes.parquet")).to_pylist()}
    failed = {u for u, r in saved.items() if r["outcome"] in ("fetch_error", "bad_status")} if retry_failed else set()
    kept = {u: r for u, r in saved.items() if u not in failed}
    pending = {}
    for f in frontier:
        key = urltext.crawl_key(f["url"]) or f["url"]
        if key not in processed and key not in kept:
            pending[key] = min(pending.get(key, (f["depth"], f["site"])), (f["depth"], f["site"]))
    for u in failed:
        pending[u] = min(pending.get(u, (saved[u]["depth"], saved[u]["site"])), (saved[u]["depth"], saved[u]["site"]))
    seen = processed | set(saved) | set(pending) | {f["url"] for f in frontier}
    out = {u: (r["site"], r["depth"], r["outcome"], r["status"], r["media_type"]) for u, r in kept.items()}
    while pending:
        depth = min(d for d, _ in pending.values())
        batch = sorted(u for u, (d, _) in pending.items() if d == depth)
        for key in batch:
            _, site = pending.pop(key)
            got = _fetch(key, by_key)
            if got is None:
                out[key] = (site, depth, "fetch_error", None, None)
                continue
            status, ct, body = got
            mt = _media_type(ct)
            if not 200 <= status <= 299:
                out[key] = (site, depth, "bad_status", status, None)
            elif mt not in TEXT_TYPES:
                out[key] = (site, depth, "bad_type", status, None)
            else:
                out[key] = (site, depth, "stored", status, mt)
                if mt == "text/html" and body is not None:
                    for _, href in htmltags.extract_links(body):
                        r = urltext.resolve_text(key, href)
                        tk = urltext.crawl_key(r) if r is not None else None
                        if tk is not None and urltext.site_of(tk) == site and tk not in seen:
                            seen.add(tk)
                            pending[tk] = (depth + 1, site)
    return out


@pytest.mark.parametrize("retry_failed", [False, True])
def test_resume_matches_walk(spark, retry_failed):
    if retry_failed:
        got = crawl_jobs.resume_crawl_retry_failed(spark, _tables())
    else:
        got = crawl_jobs.resume_crawl(spark, _tables())
    rows = _crawl_rows(got)
    assert got.count() == len(rows)
    want = _resume_walk(retry_failed)
    assert rows == want
    assert sum(1 for v in want.values() if v[2] == "stored") > 100


def _decode(s, plus_is_space):
    if re.search(r"%(?![0-9A-Fa-f]{2})", s):
        return None
    return urllib.parse.unquote_plus(s) if plus_is_space else urllib.parse.unquote(s)


def _storage_path(key):
    """(site_folder, dir, base_name) of a crawl key, from the layout rules."""
    site = urltext.site_of(key)
    folder = None
    if site is not None:
        host, _, port = site.rpartition(":") if re.search(r":\d+$", site) else (site, "", "")
        folder = host.replace(".", "_").replace(":", "_") + (f"_{port}" if port not in ("", "80", "443") else "")
    parts = urllib.parse.urlsplit(key)
    path = _decode(parts.path, plus_is_space=False)
    path = path[:-1] if path.endswith("/") else path
    path = path[1:] if path.startswith("/") else path
    segs = path.split("/")
    name = (segs[-1] or "_index").replace("*", "_")
    directory = "/".join(segs[:-1]).replace("*", "_")
    pairs = []
    for pos, part in enumerate(parts.query.split("&") if parts.query else []):
        if part == "" or ";" in part:
            continue
        n, _, v = part.partition("=")
        n, v = _decode(n, True), _decode(v, True)
        if n is not None and v is not None:
            pairs.append((n.encode(), pos, n, v))
    groups = []
    for _, _, n, v in sorted(pairs):
        if groups and groups[-1][0] == n:
            groups[-1][1].append(v)
        else:
            groups.append((n, [v]))
    if groups:
        name += "__" + "_".join(n + "".join("-" + v for v in vs) for n, vs in groups)
    return folder, directory, name


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_storage_paths_of_every_captured_url(spark, scale):
    from sitegraph.plans import web_jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["url"]: (r["dir"], r["base_name"]) for r in web_jobs.with_storage_path(spark, folder).collect()}
    urls = set(pq.read_table(os.path.join(folder, "web_responses.parquet")).column("url").to_pylist())
    want = {}
    for u in urls:
        k = urltext.crawl_key(u)
        if k is not None:
            want[u] = _storage_path(k)[1:]
    assert got == want
    assert any("__" in b for _, b in want.values())


def test_crawl_with_existing_mirror_matches_walk(spark):
    listing = pq.read_table(os.path.join(_tables(), "mirror_files.parquet")).to_pylist()
    on_disk = {(r["site_folder"], r["dir"], r["name"]) for r in listing}
    by_key = _web()
    seeds = pq.read_table(os.path.join(_tables(), "crawl_seeds.parquet")).column("url").to_pylist()
    level = set()
    for s in seeds:
        if s is not None and s.strip(" \t\n\r\f\v") != "":
            k = urltext.crawl_key(s)
            if k is not None and urltext.site_of(k) is not None:
                level.add(k)
    seen, want, depth = set(level), {}, 0
    while level:
        nxt = set()
        for key in sorted(level):
            site = urltext.site_of(key)
            if _storage_path(key) in on_disk:
                want[key] = (site, depth, "already_stored", None, None)
                continue
            got = _fetch(key, by_key)
            if got is None:
                want[key] = (site, depth, "fetch_error", None, None)
                continue
            status, ct, body = got
            mt = _media_type(ct)
            if not 200 <= status <= 299:
                want[key] = (site, depth, "bad_status", status, None)
            elif mt not in TEXT_TYPES:
                want[key] = (site, depth, "bad_type", status, None)
            else:
                want[key] = (site, depth, "stored", status, mt)
                if mt == "text/html" and body is not None:
                    for _, href in htmltags.extract_links(body):
                        r = urltext.resolve_text(key, href)
                        t = urltext.crawl_key(r) if r is not None else None
                        if t is not None and urltext.site_of(t) == site and t not in seen:
                            seen.add(t)
                            nxt.add(t)
        level, depth = nxt, depth + 1
    got = crawl_jobs.crawl_with_existing_mirror(spark, _tables())
    rows = _crawl_rows(got)
    assert got.count() == len(rows)
    assert rows == want
    assert any(v[2] == "already_stored" for v in want.values())


EXTENSIONS = {"text/html": "html", "text/css": "css", "application/javascript": "js", "text/javascript": "js",
              "text/plain": "txt", "application/json": "json", "application/xml": "xml", "text/xml": "xml"}


def test_orphan_pages(spark):
    walk = _walk()
    seed_sites = {v[0] for v in walk.values() if v[1] == 0}
    want = sorted(
        (k, urltext.site_of(k), r["status"])
        for k, r in _web().items()
        if urltext.site_of(k) in seed_sites and k not in walk
    )
    got = sorted(tuple(r) for r in crawl_jobs.orphan_pages(spark, _tables()).collect())
    assert got == want
    assert len(want) > 0


def test_stale_mirror_files(spark):
    from sitegraph.plans import frontier_jobs

    t = _tables()
    expected = set()
    for r in pq.read_table(os.path.join(t, "crawl_outcomes.parquet")).to_pylist():
        if r["outcome"] != "stored":
            continue
        folder, d, base = _storage_path(r["url"])
        name = base if "." in base else f"{base}.{EXTENSIONS[r['media_type']]}"
        expected.add((folder, d, name))
        if base == "_index":
            expected.add((folder, d, "_index"))
    listing = pq.read_table(os.path.join(t, "mirror_files.parquet")).to_pylist()
    want = sorted(
        (r["site_folder"], r["dir"], r["name"])
        for r in listing
        if (r["site_folder"], r["dir"], r["name"]) not in expected and not r["name"].endswith(".temp")
    )
    got = sorted(tuple(r) for r in frontier_jobs.stale_mirror_files(spark, t).collect())
    assert got == want


def _seed_rows():
    t = _tables()
    pending_sites = set(pq.read_table(os.path.join(t, "crawl_frontier.parquet")).column("site").to_pylist())
    out = set()
    for s in pq.read_table(os.path.join(t, "crawl_seeds.parquet")).column("url").to_pylist():
        if s is None or s.strip(" \t\n\r\f\v") == "":
            continue
        k = urltext.crawl_key(s)
        site = urltext.site_of(k) if k is not None else None
        if site is not None and site not in pending_sites:
            out.add((k, site, 0, None, 0))
    return out


def test_seed_frontier(spark):
    from sitegraph.plans import frontier_jobs

    got = {tuple(r) for r in frontier_jobs.seed_frontier(spark, _tables()).collect()}
    assert got == _seed_rows()


def test_seed_and_plan(spark):
    from sitegraph.plans import frontier_jobs

    frontier = [tuple(r.values()) for r in pq.read_table(os.path.join(_tables(), "crawl_frontier.parquet")).to_pylist()]
    rows = set(frontier) | _seed_rows()

    def order(r):
        url, _, depth, parent, pos = r
        return (depth, parent is not None, (parent or "").encode(), pos, url.encode())

    want = sorted(rows, key=order)[:100]
    got = [tuple(r) for r in frontier_jobs.seed_and_plan(spark, _tables()).collect()]
    assert sorted(got, key=order) == want


def _captured_edges():
    """(page url, pos, target key, page site, target site) of every captured
    HTML page at sf0.01, repeated captures counted once."""
    rows = pq.read_table(os.path.join(_tables(), "web_responses.parquet")).to_pylist()
    pages = {(r["url"], r["body"]) for r in rows
             if 200 <= r["status"] <= 299 and _media_type(r["content_type"]) == "text/html" and r["body"] is not None}
    out = []
    for url, body in sorted(pages):
        page_key = urltext.crawl_key(url)
        site = urltext.site_of(page_key) if page_key is not None else None
        for pos, (_, href) in enumerate(htmltags.extract_links(body)):
            resolved = urltext.resolve_text(url, href)
            k = urltext.crawl_key(resolved) if resolved is not None else None
            if k is not None:
                out.append((url, pos, k, site, urltext.site_of(k)))
    return out, rows


def test_new_same_site_targets_and_inbound_counts(spark):
    from sitegraph.plans import frontier_jobs, web_jobs

    edges, rows = _captured_edges()
    captured = {urltext.crawl_key(r["url"]) for r in rows} - {None}
    same = [e for e in edges if e[3] is not None and e[3] == e[4]]
    first = {}
    for url, pos, k, site, _ in same:
        if k not in captured:
            cand = (url.encode(), pos, url, site)
            first[k] = min(first.get(k, cand), cand)
    want = sorted((k, v[3], 1, v[2], v[1]) for k, v in first.items())
    got = sorted(tuple(r) for r in frontier_jobs.new_same_site_targets(spark, _tables()).collect())
    assert got == want
    assert len(want) > 500

    per = {}
    for url, pos, k, site, _ in same:
        n_links, pages_ = per.get(k, (0, set()))
        per[k] = (n_links + 1, pages_ | {url})
    want_in = sorted((k, urltext.site_of(k), n, len(p), k in captured) for k, (n, p) in per.items())
    got_in = sorted(tuple(r) for r in web_jobs.inbound_link_counts(spark, _tables()).collect())
    assert got_in == want_in
