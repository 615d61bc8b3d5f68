"""Crawler traps: folders and parameters under which a site repeats itself.

Calendars without an end, session ids and combined filters give the same content ever
new URLs.  Every folder and parameter of a URL is a pattern that it fits; a pattern with
many URLs of which nearly all repeat others is a trap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegraph.functions import urls

MIN_URLS, MIN_REDUNDANT = 20, 0.9


def requested_pages(log: DataFrame) -> DataFrame:
    """``url, site, digest`` of each keyed URL that answered with a body, as of its latest request."""
    answered = log.filter(F.col("status").between(200, 299) & F.col("digest").isNotNull())
    keyed = answered.select(urls.key_and_site("url").alias("_ks"), "started_at", "digest")
    keyed = keyed.select("_ks.*", (-F.unix_micros("started_at")).alias("order"), "digest").filter(F.col("site").isNotNull())
    latest = keyed.groupBy("key", "site").agg(F.min(F.struct("order", "digest")).alias("last"))
    return latest.select(F.col("key").alias("url"), "site", "last.digest")


def _folders(path):
    """Every start of a path that ends in ``/``."""
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))


def crawler_traps(pages: DataFrame, min_urls: int = MIN_URLS, min_redundant: float = MIN_REDUNDANT) -> DataFrame:
    """``site, pattern, n_urls, n_redundant`` of each trap in ``pages`` (``url, site, digest``).

    A URL is redundant if a smaller one of its site has the same digest.  A pattern is a
    folder (``/calendar/``) or a parameter (``?session``).  Folders inside another trap are left out.
    """
    first = pages.groupBy("site", "digest").agg(F.min("url").alias("first"))
    marked = pages.join(first, ["site", "digest"]).withColumn("redundant", (F.col("url") != F.col("first")).cast("int"))
    names = F.transform(urls.query_pairs(urls.url_query("url")), lambda p: F.concat(F.lit("?"), p["name"]))
    patterns = F.explode(F.concat(_folders(urls.url_path("url")), F.array_distinct(names))).alias("pattern")
    counted = marked.select("site", patterns, "redundant").groupBy("site", "pattern").agg(
        F.count("*").alias("n_urls"), F.sum("redundant").alias("n_redundant"))
    traps = counted.filter((F.col("n_urls") >= min_urls) & (F.col("n_redundant") >= min_redundant * F.col("n_urls")))
    outer = traps.select("site", F.col("pattern").alias("outer"))
    folders = traps.filter(F.col("pattern").startswith("/")).select(
        "site", "pattern", F.explode(_folders(F.col("pattern"))).alias("outer")).filter("outer <> pattern")
    inner = folders.join(outer, ["site", "outer"], "left_semi").select("site", "pattern").distinct()
    return traps.join(inner, ["site", "pattern"], "left_anti")
