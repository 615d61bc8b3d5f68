"""Statistics of a running crawl against a plain version, over a log that arrives in pieces."""

import os
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

from sitegraph.sources.tables import REQUEST_LOG
from sitegraph.streaming import fetch_results as fsr
from sitegraph.streaming import request_stats

START = datetime(2026, 3, 1, 10, 59)


def expected(rows):
    groups = defaultdict(list)
    for url, _, at, ms, status, size, _ in set(rows):
        site = url.partition("://")[2].partition("/")[0].removeprefix("www.")
        if site:
            groups[site, at.replace(minute=0, second=0)].append((ms, status, size or 0))
    for (site, hour), found in groups.items():
        times = [ms for ms, _, _ in found if ms is not None]
        speed = sum(size for ms, _, size in found if ms is not None) * 1000 / sum(times) if sum(times) else None
        yield (site, hour, len(found), sum(s is not None and 200 <= s < 300 for _, s, _ in found),
               sum(s is None for _, s, _ in found), sum(size for *_, size in found), median(times) if times else None, speed)


def test_pieces_repeats_and_late_rows(spark, work_dir):
    rows = [(f"https://{('www.a', 'a', 'b')[i % 3]}.example/{i}", i % 4, START + timedelta(minutes=i % 90),
             None if i % 7 == 0 else i * 37 % 50, (200, 204, 404, None)[i % 4], None if i % 5 == 0 else i, "d") for i in range(200)]
    rows += [("https://c.example/", 1, START, None, None, None, None), ("https://d.example/", 1, START, 0, 200, 5, None),
             ("mailto:a", 1, START, 3, 200, 5, None)]
    log, out = os.path.join(work_dir, "log"), os.path.join(work_dir, "out")
    # The last piece holds rows of the first hour and repeats of earlier ones.
    for piece in (rows[60:], rows[100:], rows[:80]):
        spark.createDataFrame(piece, REQUEST_LOG).write.mode("append").parquet(log)
        counts = request_stats.request_counts(request_stats.read_request_log(spark, log))
        fsr.upserts_by_batch(counts, out, os.path.join(work_dir, "checkpoint")).awaitTermination()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in request_stats.crawl_stats(spark, out).collect()}
    want = {r[:2]: r[2:] for r in expected(rows)}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_nothing_arrived(spark, work_dir):
    assert request_stats.crawl_stats(spark, os.path.join(work_dir, "none")).collect() == []
