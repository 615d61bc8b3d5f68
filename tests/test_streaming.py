"""Streams over fetch results: restarts, re-deliveries and late rows."""

import os
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitegraph.operators import links
from sitegraph.session import new_work_dir
from sitegraph.streaming import fetch_results as fsr


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write the rows of ``src`` as ``parts`` files; return their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        paths.append((p, table.slice(lo, hi - lo)))
    return paths


def _run(spark, in_dir, out, ck, build):
    stream = fsr.read_fetch_results(spark, in_dir)
    fsr.to_files(build(stream), out, ck).awaitTermination()


@pytest.mark.parametrize("parts", [3])
def test_restart_emits_each_new_url_once(spark, data_dir, parts):
    src = os.path.join(data_dir, "sf0.01", "fetch_stream.parquet")
    processed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "processed_urls.parquet"))
    work = new_work_dir(spark, "stream-test").replace("file:", "")
    in_dir = os.path.join(work, "in")
    os.makedirs(in_dir)
    pieces = _split(src, in_dir, parts)

    def build(s):
        return fsr.new_urls(s, processed)

    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for p, t in pieces[:1]:
        pq.write_table(t, p)
    _run(spark, in_dir, out, ck, build)
    for p, t in pieces[1:]:
        pq.write_table(t, p)
    _run(spark, in_dir, out, ck, build)
    # A restart with nothing new emits nothing.
    _run(spark, in_dir, out, ck, build)
    got = spark.read.parquet(out)
    assert got.count() == got.select("url").distinct().count()

    once_dir = os.path.join(work, "once")
    _run(spark, in_dir, once_dir, os.path.join(work, "ck-once"), build)
    want = {r["url"] for r in spark.read.parquet(once_dir).select("url").collect()}
    assert {r["url"] for r in got.select("url").collect()} == want
    assert want


def test_dedupe_and_latest_wins(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01", "fetch_stream.parquet")
    work = new_work_dir(spark, "stream-test2").replace("file:", "")
    in_dir = os.path.join(work, "in")
    os.makedirs(in_dir)
    pieces = _split(src, in_dir, 2)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for p, t in pieces:
        pq.write_table(t, p)
        _run(spark, in_dir, out, ck, fsr.dedupe_fetched)
    # Deliver the whole input again: nothing new may appear.
    pq.write_table(pq.read_table(src), os.path.join(in_dir, "again.parquet"))
    _run(spark, in_dir, out, ck, fsr.dedupe_fetched)
    got = spark.read.parquet(out)
    batch = spark.read.parquet(src).dropDuplicates(["url", "fetched_at"])
    assert got.count() == batch.count()

    outcomes = fsr.latest_per_key(
        fsr.classified(spark.read.parquet(src)), "url", "fetched_at"
    )
    latest = spark.read.parquet(src).groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    joined = outcomes.join(latest, ["url", "fetched_at"], "left_anti")
    assert joined.count() == 0


def test_release_times():
    assert fsr.release_times(np.array([5, 5, 100, 101]), None, 10).tolist() == [5, 15, 100, 110]
    assert fsr.release_times(np.array([5, 200, 201]), 90, 10).tolist() == [100, 200, 210]


def test_schedule_keeps_the_pause_across_restarts(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01", "fetch_stream.parquet")
    processed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "processed_urls.parquet"))
    work = new_work_dir(spark, "stream-schedule-test").replace("file:", "")
    in_dir, out, ck = (os.path.join(work, d) for d in ("in", "out", "ck"))
    os.makedirs(in_dir)
    for p, t in [*_split(src, in_dir, 2), (os.path.join(in_dir, "again.parquet"), pq.read_table(src))]:
        pq.write_table(t, p)
        _run(spark, in_dir, out, ck, lambda s: fsr.request_schedule(s, processed))
    times = {}
    rows = spark.read.parquet(out).collect()
    for r in rows:
        times.setdefault(r["site"], []).append(r["release_at"])
    pause = timedelta(milliseconds=200)
    assert all(b - a >= pause for own in times.values() for a, b in pairwise(sorted(own)))
    finds = {}
    pages = fsr.ok_html(spark.read.parquet(src)).select(F.col("url").alias("page"), "fetched_at", "body")
    for r in links.page_links(pages, "page", keep=["page", "fetched_at"]).filter("source_site = target_site").collect():
        finds.setdefault(r["target"], set()).add(r["fetched_at"])
    known = {r["url"] for r in processed.collect()}
    assert len(rows) == len({r["url"] for r in rows}) and {r["url"] for r in rows} == finds.keys() - known
    for r in rows:
        assert r["release_at"] >= min(finds[r["url"]])
        assert r["release_at"] in finds[r["url"]] or r["release_at"] - pause in times[r["site"]]
