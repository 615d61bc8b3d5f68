"""Crawl jobs over a folder of crawl tables.

Each job takes a session and the folder holding the tables
(``web_responses``, ``crawl_seeds``, ...) and returns a DataFrame.  The crawl
state goes to a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.operators import frontier as fr
from sitegraph.operators import layout, offline, responses
from sitegraph.plans import crawl as cr
from sitegraph.session import new_work_dir
from sitegraph.sources import fetch, fs, storage
from sitegraph.sources.tables import read_table

# URLs of one site that a considerate crawl requests in a round.
SITE_BUDGET = 100

# Reference SQL (DuckDB, tables as views by name).
RETRY_ROWS_SQL = """
SELECT url, site, depth, CAST(NULL AS VARCHAR) AS parent_url, 0 AS pos, outcome, status
FROM crawl_outcomes
WHERE outcome IN ('fetch_error', 'bad_status')
  AND url NOT IN (SELECT url FROM crawl_frontier)
  AND url NOT IN (SELECT url FROM processed_urls)
"""


def full_crawl(
    spark: SparkSession,
    tables_dir: str,
    max_depth: int | None = None,
    with_mirror: bool = False,
    site_budget: int | None = None,
    with_robots: bool = False,
) -> cr.CrawlResult:
    """Crawl every usable seed of ``crawl_seeds`` through ``web_responses``."""
    web = cr.captured_web(read_table(spark, tables_dir, "web_responses"))
    seeds = fr.seed_frontier(read_table(spark, tables_dir, "crawl_seeds"))
    files = read_table(spark, tables_dir, "mirror_files") if with_mirror else None
    robots_files = read_table(spark, tables_dir, "robots_files") if with_robots else None
    state = new_work_dir(spark, "crawl")
    return cr.crawl(spark, seeds, web, state, files=files, max_depth=max_depth, site_budget=site_budget,
                    robots_files=robots_files)


def crawl_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per URL a full crawl from the seeds attempts."""
    return full_crawl(spark, tables_dir).outcomes


def crawl_depth_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A crawl that does not follow links found at depth 2."""
    return full_crawl(spark, tables_dir, max_depth=2).outcomes


def crawl_site_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full crawl that requests at most 100 URLs of a site in each round.

    Says for each URL which round attempted it and how many rounds it had waited by then.
    """
    attempts = full_crawl(spark, tables_dir, site_budget=SITE_BUDGET).attempts
    return attempts.select(*cr.OUTCOME_COLUMNS, "round", (F.col("round") - F.col("since")).alias("n_deferred"))


def crawl_robots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full crawl that requests only what each site's robots.txt allows; other URLs are ``disallowed``."""
    return full_crawl(spark, tables_dir, with_robots=True).outcomes


def crawl_with_existing_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A crawl that does not request URLs whose file is already mirrored."""
    return full_crawl(spark, tables_dir, with_mirror=True).outcomes


def crawl_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-documents table of a full crawl."""
    return full_crawl(spark, tables_dir).stored


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and outcome: URLs attempted and their depth range."""
    out = crawl_sites(spark, tables_dir)
    return out.groupBy("site", "outcome").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.min("depth").alias("min_depth"),
        F.max("depth").alias("max_depth"),
    )


def depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and depth: URLs attempted and stored."""
    out = crawl_sites(spark, tables_dir)
    return out.groupBy("site", "depth").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.count(F.when(F.col("outcome") == "stored", True)).alias("n_stored"),
    )


def crawl_round_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per breadth-first round: URLs attempted, stored, failed, and sites."""
    out = crawl_sites(spark, tables_dir)
    return out.groupBy("depth").agg(
        F.count(F.lit(1)).alias("n_attempted"),
        F.count(F.when(F.col("outcome") == "stored", True)).alias("n_stored"),
        F.count(F.when(F.col("outcome").isin("fetch_error", "bad_status"), True)).alias("n_failed"),
        F.countDistinct("site").alias("n_sites"),
    )


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages of seeded sites that a crawl from the seeds never
    requests."""
    web = read_table(spark, tables_dir, "web_responses")
    keyed = responses.ingest_responses(web, responses.HEAD_COLUMNS)
    seeds = fr.seed_frontier(read_table(spark, tables_dir, "crawl_seeds"))
    attempted = crawl_sites(spark, tables_dir).select("url")
    seeded = keyed.join(seeds.select("site").distinct(), "site", "left_semi")
    orphans = seeded.select(F.col("key").alias("url"), "site", "status").join(attempted, "url", "left_anti")
    return orphans


def dedupe_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored document per output path: lowest depth, then smallest URL."""
    kept = layout.dedupe_paths(crawl_stored_documents(spark, tables_dir))
    return kept.select("url", "site", "depth", "site_folder", "dir", "file_name")


def path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output paths claimed by two or more stored URLs, winner flagged."""
    return layout.path_collisions(crawl_stored_documents(spark, tables_dir))


def file_dir_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept documents whose path another document needs as a directory."""
    kept = layout.dedupe_paths(crawl_stored_documents(spark, tables_dir))
    return layout.file_dir_conflicts(kept)


def save_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a crawl's stored documents as a site-partitioned table and read
    the committed version back."""
    stored = crawl_stored_documents(spark, tables_dir)
    path = new_work_dir(spark, "documents")
    storage.save_documents(stored, path)
    return storage.read_documents(spark, path)


def export_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the browsable mirror of a crawl's stored documents; the
    listing of files written."""
    stored = crawl_stored_documents(spark, tables_dir)
    root = new_work_dir(spark, "mirror")
    return storage.export_mirror(stored, root)


def crawl_to_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl, then export the mirror; the listing of files written."""
    return export_mirror(spark, tables_dir)


def offline_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl, then export a mirror that can be browsed offline; its rewritten pages.

    The mirror holds the pages with links to its own files and all other documents as
    they are stored.
    """
    stored = crawl_stored_documents(spark, tables_dir)
    paths = fs.written(storage.mirror_paths(stored), "mirror-paths")
    pages = fs.written(offline.offline_pages(stored, paths), "offline-pages")
    others = stored.select("url", "body").join(pages.select("url"), "url", "left_anti")
    storage.export_mirror(others.unionByName(pages.select("url", "body")), new_work_dir(spark, "offline-mirror"), paths)
    return pages


def crawl_live(
    spark: SparkSession, seeds: DataFrame, session_factory: Callable[[], object] | None = None, pause_s: float = 0.2
) -> DataFrame:
    """Crawl raw ``seeds`` over HTTP: one outcome per URL, and the bytes read for it.

    Only the bodies of documents to store are read.  ``session_factory`` makes the
    HTTP sessions, ``pause_s`` lies between two requests to a site.
    """

    def requested(batch: DataFrame) -> DataFrame:
        return fetch.fetch_urls(batch, session_factory=session_factory, pause_s=pause_s)

    result = cr.crawl(spark, fr.seed_frontier(seeds), cr.LiveWeb(requested), new_work_dir(spark, "live-crawl"))
    read = F.when(F.col("outcome") == "stored", F.octet_length("body")).cast("long")
    return result.attempts.select(*cr.OUTCOME_COLUMNS, F.coalesce(read, F.lit(0)).alias("bytes_read"))


def _resume(spark: SparkSession, tables_dir: str, retry_failed: bool) -> DataFrame:
    web = cr.captured_web(read_table(spark, tables_dir, "web_responses"))
    return cr.resume_crawl(
        spark,
        read_table(spark, tables_dir, "crawl_frontier"),
        read_table(spark, tables_dir, "processed_urls"),
        read_table(spark, tables_dir, "crawl_outcomes"),
        web,
        new_work_dir(spark, "resume"),
        retry_failed=retry_failed,
    ).outcomes


def resume_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue an interrupted crawl from its saved state to exhaustion."""
    return _resume(spark, tables_dir, retry_failed=False)


def resume_crawl_retry_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume, first queuing failed URLs (fetch_error, bad_status) again."""
    return _resume(spark, tables_dir, retry_failed=True)


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed URLs of a saved crawl that a retrying resume queues again."""
    outcomes = read_table(spark, tables_dir, "crawl_outcomes")
    frontier = read_table(spark, tables_dir, "crawl_frontier")
    processed = read_table(spark, tables_dir, "processed_urls")
    failed = outcomes.filter(F.col("outcome").isin("fetch_error", "bad_status"))
    failed = failed.join(frontier.select("url"), "url", "left_anti").join(processed.select("url"), "url", "left_anti")
    return failed.select(
        "url",
        "site",
        "depth",
        F.lit(None).cast("string").alias("parent_url"),
        F.lit(0).alias("pos"),
        "outcome",
        "status",
    )
