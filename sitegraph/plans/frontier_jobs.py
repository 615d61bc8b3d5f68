"""Frontier and crawl-state jobs over a folder of crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.functions import media, urls
from sitegraph.operators import frontier as fr
from sitegraph.operators import links, responses
from sitegraph.session import new_work_dir
from sitegraph.sources import storage
from sitegraph.sources.tables import read_table

# Reference SQL (DuckDB, tables as views by name) for the state audits.
FETCH_BATCH_FLAGS_SQL = """
SELECT url, site, depth, parent_url, pos,
       row_number() OVER (ORDER BY depth, parent_url NULLS FIRST, pos, url) <= 500 AS in_batch
FROM crawl_frontier
"""

PENDING_PER_SITE_SQL = """
SELECT f.site, count(*) AS n_pending, min(f.depth) AS min_depth, max(f.depth) AS max_depth,
       count(p.url) AS n_already_processed
FROM crawl_frontier f LEFT JOIN (SELECT DISTINCT url FROM processed_urls) p ON f.url = p.url
GROUP BY f.site
"""

PROCESSED_AFTER_MARK_SQL = """
SELECT url FROM processed_urls UNION SELECT url FROM crawl_outcomes WHERE outcome = 'stored'
"""

TEMP_FILES_SQL = """
SELECT t.site_folder, t.dir, t.name, left(t.name, length(t.name) - 5) AS blocked_name,
       EXISTS (SELECT 1 FROM mirror_files m
               WHERE m.site_folder = t.site_folder AND m.dir = t.dir
                 AND m.name = left(t.name, length(t.name) - 5)) AS blocked_exists
FROM mirror_files t WHERE ends_with(t.name, '.temp')
"""

# Size of the planned first batch and of a fetch batch.
PLAN_BATCH = 100
FETCH_BATCH = 500


def link_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontier rows (depth 1) for the same-site link targets of captured
    HTML pages, one per link, keyed."""
    web = read_table(spark, tables_dir, "web_responses")
    same = links.filter_same_site(links.all_links(links.captured_pages(web)))
    return fr.candidates(same, depth=1)


def seed_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-0 frontier rows for usable seeds of sites without pending work."""
    return fr.seed_frontier(read_table(spark, tables_dir, "crawl_seeds"), read_table(spark, tables_dir, "crawl_frontier"))


def seed_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed rows that cannot start a crawl, with the reason."""
    return fr.seed_rejections(read_table(spark, tables_dir, "crawl_seeds"))


def seed_and_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the saved frontier and select its first batch of 100 URLs."""
    pending = read_table(spark, tables_dir, "crawl_frontier")
    seeded = fr.seed_frontier(read_table(spark, tables_dir, "crawl_seeds"), pending)
    merged = pending.select(*fr.FRONTIER_COLUMNS).unionByName(seeded)
    batch, _ = fr.next_batch(merged, PLAN_BATCH)
    return batch


def new_same_site_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-site URLs linked from captured pages that are not captured."""
    web = read_table(spark, tables_dir, "web_responses")
    captured = responses.with_keys(web.select("url")).select(F.col("key").alias("url")).filter(
        F.col("url").isNotNull()
    )
    return fr.drop_processed(fr.dedupe_urls(link_candidates(spark, tables_dir)), captured.distinct())


def drop_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link candidates that the earlier crawl has not processed."""
    return fr.drop_processed(link_candidates(spark, tables_dir), read_table(spark, tables_dir, "processed_urls"))


def drop_queued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link candidates that are not already waiting in the frontier."""
    return fr.drop_queued(link_candidates(spark, tables_dir), read_table(spark, tables_dir, "crawl_frontier"))


def drop_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontier rows whose file is not already in the mirror listing."""
    return fr.drop_stored(read_table(spark, tables_dir, "crawl_frontier"), read_table(spark, tables_dir, "mirror_files"))


def dedupe_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First discovery of every link candidate."""
    return fr.dedupe_urls(link_candidates(spark, tables_dir))


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved frontier with the next 500 URLs flagged ``in_batch``."""
    return fr.flag_batch(read_table(spark, tables_dir, "crawl_frontier"), FETCH_BATCH)


def merge_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved frontier plus the first discovery of new link targets."""
    return fr.merge_frontier(read_table(spark, tables_dir, "crawl_frontier"), link_candidates(spark, tables_dir))


def mark_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed set with the saved crawl's stored URLs added, saved as
    a new committed version and read back."""
    processed = read_table(spark, tables_dir, "processed_urls")
    outcomes = read_table(spark, tables_dir, "crawl_outcomes")
    merged = fr.mark_processed(processed, outcomes.filter(F.col("outcome") == "stored"))
    path = new_work_dir(spark, "processed")
    storage.save_versioned(merged, path)
    return storage.read_latest(spark, path, "url string")


def pending_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth range of the saved frontier per site."""
    frontier = read_table(spark, tables_dir, "crawl_frontier")
    done = read_table(spark, tables_dir, "processed_urls").select("url").distinct().withColumn("_done", F.lit(1))
    flagged = frontier.join(done, "url", "left")
    return flagged.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.min("depth").alias("min_depth"),
        F.max("depth").alias("max_depth"),
        F.count("_done").alias("n_already_processed"),
    )


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl outcome of each fetched URL (latest delivery wins), checked
    against the mirror listing."""
    fetched = read_table(spark, tables_dir, "fetch_stream").drop("body")
    latest = fetched.groupBy("url").agg(
        F.max(F.struct("fetched_at", "site", "depth", "status", "content_type", "error")).alias("_l")
    )
    rows = latest.select("url", "_l.*").drop("fetched_at")
    return responses.classify_outcomes(rows, read_table(spark, tables_dir, "mirror_files"))


def _expected_files(outcomes: DataFrame) -> DataFrame:
    stored = outcomes.filter(F.col("outcome") == "stored").withColumn("_key", urls.crawl_key("url"))
    pathed = fr.with_paths(stored, "_key").withColumn("ext", media.ext_of("media_type"))
    named = pathed.withColumn("name", urls.file_name_of("base_name", "ext"))
    docs = named.select("site_folder", "dir", "name", "base_name")
    markers = docs.filter(F.col("base_name") == "_index").select(
        "site_folder", "dir", F.lit("_index").alias("name")
    )
    return docs.select("site_folder", "dir", "name").unionByName(markers)


def stale_mirror_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror files that no stored URL of the saved crawl maps to."""
    files = read_table(spark, tables_dir, "mirror_files")
    expected = _expected_files(read_table(spark, tables_dir, "crawl_outcomes"))
    stale = files.join(expected, ["site_folder", "dir", "name"], "left_anti")
    return stale.filter(~F.col("name").endswith(".temp")).select("site_folder", "dir", "name")


def temp_leftovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temporary files of interrupted writes and whether their target exists."""
    files = read_table(spark, tables_dir, "mirror_files")
    temps = files.filter(F.col("name").endswith(".temp")).withColumn(
        "blocked_name", F.expr("substring(name, 1, length(name) - 5)")
    )
    present = files.select(
        "site_folder", "dir", F.col("name").alias("blocked_name"), F.lit(True).alias("blocked_exists")
    ).distinct()
    out = temps.join(present, ["site_folder", "dir", "blocked_name"], "left")
    return out.select(
        "site_folder", "dir", "name", "blocked_name", F.coalesce("blocked_exists", F.lit(False)).alias("blocked_exists")
    )
