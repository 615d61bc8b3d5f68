"""Jobs that keep saved crawl tables current and complete.

Each takes a session and the folder of crawl tables, writes the table that it
maintains as a new version in a work folder, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.functions import media
from sitegraph.operators import frontier as fr
from sitegraph.operators import links, responses, sitemaps
from sitegraph.plans import crawl as cr
from sitegraph.session import new_work_dir
from sitegraph.sources import fs, storage
from sitegraph.sources.tables import read_table


def sitemap_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds from the sitemaps that earlier crawls stored.

    Documents that are not well-formed are kept aside in a table of their own.
    """
    listed = sitemaps.listed_urls(read_table(spark, tables_dir, "stored_xml"))
    work = new_work_dir(spark, "sitemaps")
    storage.save_versioned(listed, work)
    listed = storage.read_latest(spark, work, listed.schema)
    storage.save_versioned(listed.filter("problem IS NOT NULL").select("document", "problem"), f"{work}-malformed")
    return sitemaps.sitemap_seeds(listed)


def sitemap_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sites list in their sitemaps against what a crawl finds.

    Covers the sites with both.  Listed URLs that no link leads to are requested on top
    of the crawl, so broken ones show; stored pages that no sitemap lists are included.
    """
    listed = fs.written(sitemap_seeds(spark, tables_dir), "listed-urls")
    web = cr.captured_web(read_table(spark, tables_dir, "web_responses"))
    seeds = fr.seed_frontier(read_table(spark, tables_dir, "crawl_seeds"))
    crawled = cr.crawl(spark, seeds, web, new_work_dir(spark, "coverage-crawl")).outcomes

    marked = crawled.join(listed.select("url", F.lit(True).alias("listed")), "url", "left").withColumns(
        {"listed": F.coalesce("listed", F.lit(False)), "crawled": F.lit(True)})
    reached = marked.filter(F.col("listed") | ((F.col("outcome") == "stored") & (F.col("media_type") == media.HTML)))
    unlinked = fs.written(listed.join(crawled, "url", "left_anti"), "unlinked-urls")
    asked = responses.classify(web.answer(unlinked, unlinked.count())).withColumns(
        {"listed": F.lit(True), "crawled": F.lit(False)})
    columns = ["url", "site", "listed", "crawled", "outcome", "status"]
    both = listed.select("site").distinct().intersect(crawled.select("site").distinct())
    return reached.select(*columns).unionByName(asked.select(*columns)).join(both, "site", "left_semi").select(*columns)


def refresh_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed responses with newer fetch results in place, and what changed."""
    captured = responses.ingest_responses(read_table(spark, tables_dir, "web_responses"))
    fresh = responses.refresh(captured, read_table(spark, tables_dir, "fetch_stream"))
    path = new_work_dir(spark, "responses")
    storage.save_versioned(fresh, path)
    return storage.read_latest(spark, path, fresh.schema)


def recover_lost_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs linked from stored pages that no saved table of the crawl knows.

    A crash can lose the links of a page that was marked as done.  The saved
    frontier gets a new version with them.
    """
    outcomes, frontier, processed = (
        read_table(spark, tables_dir, t) for t in ("crawl_outcomes", "crawl_frontier", "processed_urls"))
    keyed = responses.ingest_responses(read_table(spark, tables_dir, "web_responses"), responses.PAGE_COLUMNS)
    done = outcomes.filter("outcome = 'stored'").select(
        "url", "site", "depth", F.lit(None).cast("string").alias("parent_url"), F.lit(0).alias("pos"))
    answers = responses.follow_redirects(responses.lookup_responses(done, keyed), keyed)
    pages = answers.filter(
        media.is_ok_status("status") & (media.media_type_of("content_type") == media.HTML) & F.col("body").isNotNull()
    ).select(F.col("url").alias("parent_url"), "depth", "body")
    found = links.filter_same_site(links.page_links(pages, "parent_url", "body", keep=["parent_url", "depth"]))
    new = fr.dedupe_urls(fr.candidates(found, "depth"))
    for known in (outcomes, frontier, processed):
        new = new.join(known.select("url"), "url", "left_anti")
    path = new_work_dir(spark, "recovered")
    storage.save_versioned(new.select(*fr.FRONTIER_COLUMNS), path)
    recovered = storage.read_latest(spark, path, new.select(*fr.FRONTIER_COLUMNS).schema)
    storage.save_versioned(fr.merge_frontier(frontier, recovered), f"{path}-frontier")
    return recovered
