"""Jobs that touch the outside world: HTTP downloads, a mirror on disk and web archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegraph.session import new_work_dir
from sitegraph.sources import fetch, mirror, web_archive
from sitegraph.sources.tables import read_table


def fetch_urls(spark: SparkSession, tables_dir: str, timeout_s: float = 5.0) -> DataFrame:
    """Download every saved frontier URL over HTTP on the executors;
    failures are rows with ``error`` set."""
    return fetch.fetch_urls(read_table(spark, tables_dir, "crawl_frontier"), timeout_s=timeout_s)


def scan_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Files already present under each site's ``crawled`` folder."""
    return mirror.scan_mirror(spark, root)


def export_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the captured web as standard web archive files; the index that finds each capture."""
    return web_archive.export_web_archive(read_table(spark, tables_dir, "web_responses"), new_work_dir(spark, "web-archive"))
