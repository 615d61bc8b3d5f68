"""Declared schemas of the crawl tables and readers that enforce them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sitegraph.session import ship_package


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, B, T, BIN = StringType(), IntegerType(), BooleanType(), TimestampType(), BinaryType()

WEB_RESPONSES = _schema(
    ("url", S), ("status", I), ("content_type", S), ("location", S), ("body", BIN), ("fetched_at", T)
)
CRAWL_SEEDS = _schema(("url", S))
FRONTIER = _schema(("url", S), ("site", S), ("depth", I), ("parent_url", S), ("pos", I))
PROCESSED = _schema(("url", S))
OUTCOMES = _schema(
    ("url", S), ("site", S), ("depth", I), ("outcome", S), ("status", I), ("media_type", S)
)
MIRROR_FILES = _schema(("site_folder", S), ("dir", S), ("name", S))
FETCHED = _schema(
    ("url", S), ("site", S), ("depth", I), ("parent_url", S), ("pos", I),
    ("status", I), ("content_type", S), ("location", S), ("body", BIN), ("error", S),
)
FETCH_STREAM = StructType(FETCHED.fields + [StructField("fetched_at", T, True)])
STORED = _schema(
    ("url", S), ("site", S), ("depth", I), ("media_type", S), ("site_folder", S), ("dir", S),
    ("base_name", S), ("file_name", S), ("has_marker", B), ("body", BIN),
)

STORED_XML = _schema(("url", S), ("media_type", S), ("body", BIN))
ROBOTS_FILES = _schema(("url", S), ("status", I), ("body", BIN))
REQUEST_LOG = _schema(
    ("url", S), ("worker", I), ("started_at", T), ("duration_ms", I), ("status", I), ("n_bytes", LongType()), ("digest", S)
)

SCHEMAS = {
    "web_responses": WEB_RESPONSES,
    "crawl_seeds": CRAWL_SEEDS,
    "crawl_frontier": FRONTIER,
    "processed_urls": PROCESSED,
    "crawl_outcomes": OUTCOMES,
    "mirror_files": MIRROR_FILES,
    "fetch_stream": FETCH_STREAM,
    "stored_xml": STORED_XML,
    "robots_files": ROBOTS_FILES,
    "request_log": REQUEST_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Tables whose rows go through Python (URL keys, HTML links) right after the
# scan; they must reach every core.
SCAN_PARTITIONS = "spark.sitegraph.scanPartitions"
WIDE_TABLES = frozenset(["web_responses"])


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin over :data:`SCAN_PARTITIONS` partitions, if set.

    A table stored as a few large row groups scans as a few partitions, and
    the per-row Python steps that follow would run on that many cores only.
    A session for small inputs sets the number; for tables of many files,
    where dealing would move the whole capture, it stays unset.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one crawl table from ``tables_dir`` with its declared schema."""
    ship_package(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread_over_cores(df) if name in WIDE_TABLES else df
