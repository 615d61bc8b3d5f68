"""The index of known URLs: never wrong about a known one, exact in the end."""

import pytest

from sitegraph.sources import url_index


def urls(spark, numbers):
    return spark.createDataFrame([(f"http://s{i % 7}.test/page/{i}",) for i in numbers] + [(None,)], "url string")


@pytest.mark.parametrize("steps", [1, 3])
def test_known_urls_are_found_and_few_others(spark, work_dir, monkeypatch, steps):
    monkeypatch.setattr(url_index, "URLS_AT_ONCE", 1000)
    # Small filters, so that several generations of them fill up.
    index = url_index.UrlIndex(spark, work_dir, filter_bits=1 << 13)
    for step in range(steps):
        index.add(urls(spark, range(step, 3000, steps)))
    assert [n for *_, n in index._generations()] == ([3000] if steps == 1 else [1000, 2000])
    asked = urls(spark, range(1500, 9000))
    rows = {r["url"]: r for r in index.check(asked.unionByName(asked)).collect()}
    assert len(rows) == 7500
    for i in range(1500, 9000):
        row = rows[f"http://s{i % 7}.test/page/{i}"]
        assert row["known"] == (i < 3000)
        assert row["possible"] or not row["known"]
    assert sum(r["possible"] and not r["known"] for r in rows.values()) <= 0.02 * 6000
    if steps == 1:
        index.add(asked)
        assert index.possible(asked).filter("not possible").count() == 0


def test_an_empty_index_knows_nothing(spark, work_dir):
    index = url_index.UrlIndex(spark, work_dir)
    assert index.check(urls(spark, range(3))).filter("possible or known").count() == 0
