"""Jobs over the link graph of captured pages and over the log of a long crawl.

Each takes a session and the folder of crawl tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.operators import frontier as fr
from sitegraph.operators import links, responses, site_graph, traps
from sitegraph.plans import frontier_jobs
from sitegraph.session import new_work_dir
from sitegraph.sources import fs, storage
from sitegraph.sources.tables import read_table
from sitegraph.sources.url_index import UrlIndex


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each site's captured pages by how well its own links lead to them."""
    return site_graph.ranked_pages(site_graph.site_graph(read_table(spark, tables_dir, "web_responses")))


def site_link_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of pages that reach each other by links, and the links into and out of each.

    A set without links out is a section that visitors can't leave.
    """
    return site_graph.link_cycles(site_graph.site_graph(read_table(spark, tables_dir, "web_responses")))


def link_graph_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that appeared or vanished with newer fetch results.

    Only pages fetched again are parsed again.  The saved link graph gets a new version with the changes.
    """
    captured = fs.written(responses.ingest_responses(read_table(spark, tables_dir, "web_responses")), "captured")
    graph = new_work_dir(spark, "page-edges")
    storage.save_versioned(links.page_edges(responses.linking_pages(captured)), graph)
    schema = "source string, target string, n_links bigint, same_site boolean"
    before = storage.read_latest(spark, graph, schema)

    fresh = responses.refresh(captured, read_table(spark, tables_dir, "fetch_stream")).filter("change <> 'kept'")
    fresh = fs.written(fresh, "fetched-again")
    again = fresh.select(F.col("key").alias("url"))
    after = fs.written(links.page_edges(responses.linking_pages(fresh)), "edges-after")
    touched = fr.rows_of(before.withColumnRenamed("source", "url"), again, again.count()).withColumnRenamed("url", "source")
    changes = fs.written(links.edge_changes(touched, after), "edge-changes")
    untouched = before.join(again.withColumnRenamed("url", "source"), "source", "left_anti")
    storage.save_versioned(untouched.unionByName(after), graph)
    return changes


def crawler_traps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders and parameters under which a site serves the same content under ever new URLs."""
    return traps.crawler_traps(traps.requested_pages(read_table(spark, tables_dir, "request_log")))


def known_url_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which links on captured pages a crawl already knows, asked of an index of its URLs.

    The links found are added to the index afterwards.
    """
    index = UrlIndex(spark, new_work_dir(spark, "url-index"))
    for table in ("crawl_frontier", "processed_urls", "crawl_outcomes"):
        index.add(read_table(spark, tables_dir, table))
    found = fs.written(frontier_jobs.link_candidates(spark, tables_dir).select("url").distinct(), "found-urls")
    checked = fs.written(index.check(found), "checked-urls")
    index.add(found)
    return checked
