"""Path rules of the mirror on built stored rows, against brute force.

The rows are made up for the test: several URLs claiming one path (one of
them claimed by many, as a hot path would be), a file whose path another
document needs as a directory, and paths that would escape the mirror.
"""

from collections import defaultdict

from pyspark.sql import functions as F

from sitegraph.operators import layout

COLUMNS = "url string, depth int, site_folder string, dir string, file_name string"

ROWS = [
    ("https://a.example/docs", 1, "a_example", "", "docs.html"),
    ("http://a.example/docs", 2, "a_example", "", "docs.html"),
    ("https://www.a.example/docs", 1, "a_example", "", "docs.html"),
    ("https://a.example/docs/x", 2, "a_example", "docs", "x.html"),
    ("https://a.example/docs/y/z", 3, "a_example", "docs/y", "z.html"),
    ("https://a.example/docs/y", 2, "a_example", "docs", "y"),
    ("https://a.example/docs.html/in", 2, "a_example", "docs.html", "in.html"),
    ("https://b.example/docs", 0, "b_example", "", "docs.html"),
    ("https://b.example/%2E%2E/up", 1, "b_example", "..", "up.html"),
    ("https://b.example/a%2Fb", 1, "b_example", "", "a/b.html"),
    ("https://b.example/..", 1, "b_example", "", ".."),
] + [(f"https://c.example/hot?v={i}", i % 3, "c_example", "", "hot.html") for i in range(40)]


def _stored(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def _winners():
    by_path = defaultdict(list)
    for url, depth, folder, d, name in ROWS:
        by_path[(folder, d, name)].append((depth, url.encode(), url))
    return {p: min(v)[2] for p, v in by_path.items()}, by_path


def test_dedupe_paths_keeps_lowest_depth_then_url(spark):
    winners, _ = _winners()
    got = sorted(tuple(r) for r in layout.dedupe_paths(_stored(spark)).select("site_folder", "dir", "file_name", "url").collect())
    assert got == sorted((*p, u) for p, u in winners.items())
    assert ("a_example", "", "docs.html", "https://a.example/docs") in got
    assert ("c_example", "", "hot.html", "https://c.example/hot?v=0") in got


def test_path_collisions(spark):
    winners, by_path = _winners()
    want = sorted(
        (*p, url, url == winners[p], len(v)) for p, v in by_path.items() if len(v) >= 2 for _, _, url in v
    )
    got = sorted(tuple(r) for r in layout.path_collisions(_stored(spark)).collect())
    assert got == want
    assert sum(1 for r in got if r[2] == "hot.html") == 40
    assert sum(1 for r in got if r[4]) == 2


def test_file_dir_conflicts(spark):
    kept = layout.dedupe_paths(_stored(spark))
    rows = [tuple(r) for r in kept.select("site_folder", "dir", "file_name", "url").collect()]
    want = []
    for folder, d, name, url in rows:
        path = f"{d}/{name}" if d else name
        n = sum(
            1
            for f2, d2, _, u2 in rows
            if f2 == folder and u2 != url and (d2 == path or d2.startswith(path + "/"))
        )
        if n:
            want.append((folder, d, name, url, n))
    got = sorted(tuple(r) for r in layout.file_dir_conflicts(kept).collect())
    assert got == sorted(want)
    assert ("a_example", "", "docs.html", "https://a.example/docs", 1) in got
    assert ("a_example", "docs", "y", "https://a.example/docs/y", 1) in got


def test_unsafe_paths(spark):
    got = sorted(r["url"] for r in _stored(spark).filter(layout.unsafe_path()).select("url").collect())
    assert got == ["https://b.example/%2E%2E/up", "https://b.example/..", "https://b.example/a%2Fb"]
    assert _stored(spark).filter(~layout.unsafe_path()).count() == len(ROWS) - 3
    assert _stored(spark).filter(F.col("url").isNull()).count() == 0
