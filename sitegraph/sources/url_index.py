"""A compact, lasting index of the URLs that a crawl knows.

Most questions are answered by Bloom filters of two bytes a URL: what they deny is surely
new.  Only what they can't deny is looked up among the URLs themselves.  Filters have
a fixed size, and a URL's hash names its filter.  When those of one generation are
full, the next has at least twice as many, so adding URLs never reads old ones.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.operators.frontier import rows_of
from sitegraph.sources import fs, storage

BITS_PER_URL, PROBES = 16, 8
# Candidates that one task holds against a filter.
URLS_AT_ONCE = 1_000_000
FILTERS = "generation int, filters int, filter int, n_urls long, bits binary"


def _hashed(urls: DataFrame) -> DataFrame:
    return urls.select("url", F.xxhash64("url").alias("h"), F.xxhash64(F.lit(1), "url").alias("step"))


def _places(rows: pa.Table, bits: int) -> np.ndarray:
    """Which of ``bits`` stand for each URL, by its two hashes."""
    h, step = (rows[c].to_numpy().view("u8")[:, None] for c in ("h", "step"))
    places = h + np.arange(1, PROBES + 1, dtype="u8") * (step | np.uint64(1))
    return (places >> np.uint64(65 - bits.bit_length())).astype(np.int64)


def _filter_of(filters: int) -> Column:
    return F.pmod("h", F.lit(filters)).cast("int")


class UrlIndex:
    """An index in the folder ``path``, which it makes if there is none.

    Writers take turns; readers always see a whole version.  ``filter_bits``, a power of
    two, must stay the same for an index.
    """

    def __init__(self, spark: SparkSession, path: str, filter_bits: int = 1 << 20):
        self.spark, self.path, self.filter_bits = spark, path, filter_bits

    def _filters(self) -> DataFrame:
        return storage.read_latest(self.spark, os.path.join(self.path, "filters"), FILTERS)

    def _generations(self) -> list[tuple[int, int, int]]:
        """Number, filters and URLs of each generation, newest last."""
        rows = self._filters().groupBy("generation", "filters").agg(F.sum("n_urls").alias("n_urls"))
        return sorted(map(tuple, rows.collect()))

    def urls(self) -> DataFrame:
        """Every URL ever added."""
        folder = os.path.join(self.path, "urls")
        added = [os.path.join(folder, v) for v in storage.committed_versions(self.spark, folder)]
        return self.spark.read.schema("url string").parquet(*added) if added else self.spark.createDataFrame([], "url string")

    def add(self, urls: DataFrame) -> None:
        """Add ``url`` of each row.  URLs added before may come again."""
        written = storage.save_versioned(urls.select("url").filter("url is not null").distinct(), os.path.join(self.path, "urls"))
        new = self.spark.read.schema("url string").parquet(written)
        n = new.count()
        size, room = self.filter_bits, self.filter_bits // BITS_PER_URL
        generation, filters, n_urls = (self._generations() or [(0, 1, 0)])[-1]
        if n_urls + n > filters * room:
            generation, filters = generation + 1, max(2 * filters, -(-n // room))

        def fill(key: tuple, rows: pa.Table) -> pa.Table:
            bits = np.zeros(size, bool)
            bits[_places(rows, size)] = True
            return pa.table({"filter": pa.array([key[0].as_py()], pa.int32()), "n_urls": [len(rows)],
                             "bits": [np.packbits(bits).tobytes()]})

        def merge(rows: pa.Table) -> pa.Table:
            packed = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in rows["bits"].to_pylist()])
            one = rows.slice(0, 1).drop(["n_urls", "bits"])
            total = pa.array([sum(rows["n_urls"].to_pylist())], pa.int64())
            return one.append_column("n_urls", total).append_column("bits", pa.array([packed.tobytes()], pa.binary()))

        filled = _hashed(new).withColumn("filter", _filter_of(filters)).groupBy("filter").applyInArrow(
            fill, "filter int, n_urls long, bits binary")
        filled = filled.withColumns({"generation": F.lit(generation), "filters": F.lit(filters)})
        merged = self._filters().unionByName(filled).groupBy("generation", "filters", "filter").applyInArrow(merge, FILTERS)
        storage.save_versioned(merged, os.path.join(self.path, "filters"))

    def possible(self, candidates: DataFrame) -> DataFrame:
        """``url, possible`` of each distinct ``url``: false for one that was surely never added."""
        asked = fs.written(candidates.select("url").filter("url is not null").distinct(), "asked")
        generations = self._generations()
        if not generations:
            return asked.withColumn("possible", F.lit(False))
        # Large sets of candidates are held against copies of a filter in several tasks.
        parts = 1 + asked.count() // (URLS_AT_ONCE * generations[0][1])
        places = F.explode(F.array(*(
            F.struct(F.lit(g).alias("generation"), _filter_of(n).alias("filter")) for g, n, _ in generations)))
        dealt = _hashed(asked).select("*", places.alias("at")).select(
            "url", "h", "step", "at.*", F.pmod("step", F.lit(parts)).alias("part"))
        filters = self._filters().select(
            "generation", "filter", "bits", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

        size = self.filter_bits

        def test(rows: pa.Table, bits: pa.Table) -> pa.Table:
            if not len(rows) or not len(bits):
                return pa.table({"url": rows["url"], "possible": pa.array(np.zeros(len(rows), bool))})
            present = np.unpackbits(np.frombuffer(bits["bits"][0].as_py(), np.uint8))
            return pa.table({"url": rows["url"], "possible": pa.array(present[_places(rows, size)].all(1))})

        keys = ["generation", "filter", "part"]
        tested = dealt.groupBy(*keys).cogroup(filters.groupBy(*keys)).applyInArrow(test, "url string, possible boolean")
        return tested.groupBy("url").agg(F.bool_or("possible").alias("possible"))

    def check(self, candidates: DataFrame) -> DataFrame:
        """``url, possible, known``: what the filters say, and whether the URL was really added."""
        tested = fs.written(self.possible(candidates), "tested")
        likely = tested.filter("possible")
        known = rows_of(self.urls(), likely, likely.count()).distinct().withColumn("known", F.lit(True))
        return tested.join(known, "url", "left").select("url", "possible", F.coalesce("known", F.lit(False)).alias("known"))
