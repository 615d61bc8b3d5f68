"""The frontier: seeding, set differences, first-discovery dedupe, batches.

The frontier is a table ``url, site, depth, parent_url, pos`` with one row
per URL.  Membership tests are anti joins on ``url``; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitegraph.functions import urls
from sitegraph.sources import fs

FRONTIER_COLUMNS = ["url", "site", "depth", "parent_url", "pos"]

# Partial top-k: rows are first ranked within (group, salt) buckets so that
# no single task sorts a whole hot group.
TOP_K_SALTS = 64
# URLs whose digests are sent to every task, 8 bytes each.
URLS_TO_BROADCAST = 500_000

# Order in which pending URLs are taken: shallowest first, then by where
# they were found.
def batch_order() -> list:
    return [
        F.col("depth").asc(),
        F.col("parent_url").asc_nulls_first(),
        F.col("pos").asc(),
        F.col("url").asc(),
    ]


def seed_rejections(seeds: DataFrame) -> DataFrame:
    """Seed rows that cannot start a crawl, with the first reason that
    applies: null, blank, unparseable, relative or no_host.  A host whose Punycode
    cannot be decoded names no site, so its URL counts as unparseable."""
    no_site = F.when(urls.key_and_site("url")["site"].isNull(), F.lit("unparseable"))
    checked = seeds.select("url", F.coalesce(urls.seed_problem("url"), no_site).alias("reason"))
    return checked.filter(F.col("reason").isNotNull())


def seed_frontier(seeds: DataFrame, pending: DataFrame | None = None) -> DataFrame:
    """Depth-0 frontier rows for the usable seeds.

    Seeds are keyed (normalized, fragment dropped, empty path as ``/``), and
    a site that already has pending work is not seeded again.  Bad seeds
    are dropped, so one cannot stop the others.
    """
    ok = seeds.filter(urls.seed_problem("url").isNull())
    keyed = ok.select(urls.key_and_site("url").alias("_ks")).select("_ks.key", "_ks.site").distinct()
    rows = keyed.select(
        F.col("key").alias("url"),
        "site",
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("parent_url"),
        F.lit(0).alias("pos"),
    ).filter(F.col("site").isNotNull())
    if pending is not None:
        busy = pending.select("site").distinct()
        rows = rows.join(busy, "site", "left_anti")
    return rows.select(*FRONTIER_COLUMNS)


def candidates(same_site_links: DataFrame, depth: int | str = 1) -> DataFrame:
    """Frontier-shaped rows for same-site link targets found on pages.

    ``depth`` is a constant or the name of the page's depth column, to
    which one is added.
    """
    d = F.lit(depth) if isinstance(depth, int) else F.col(depth) + 1
    return same_site_links.filter(F.col("target").isNotNull()).select(
        F.col("target").alias("url"),
        "site",
        d.cast("int").alias("depth"),
        "parent_url",
        "pos",
    )


def dedupe_urls(cands: DataFrame, before: Sequence[str] = ()) -> DataFrame:
    """One row per URL: its first discovery, the smallest
    ``(depth, parent_url, pos)`` with a NULL parent first.

    Columns named in ``before`` decide before the depth and are kept.  An aggregate, so a URL linked from millions of pages is combined on the
    map side before the shuffle.
    """
    first = cands.groupBy("url").agg(
        F.min(
            F.struct(
                *before,
                "depth",
                F.col("parent_url").isNotNull().alias("_has_parent"),
                "parent_url",
                "pos",
                "site",
            )
        ).alias("_f")
    )
    return first.select(
        "url",
        F.col("_f.site").alias("site"),
        F.col("_f.depth").alias("depth"),
        F.col("_f.parent_url").alias("parent_url"),
        F.col("_f.pos").alias("pos"),
        *[F.col(f"_f.{c}").alias(c) for c in before],
    )


def drop_processed(cands: DataFrame, processed: DataFrame) -> DataFrame:
    """Candidates whose URL was not processed before."""
    return cands.join(processed.select("url"), "url", "left_anti")


def drop_queued(cands: DataFrame, frontier: DataFrame) -> DataFrame:
    """Candidates whose URL is not already waiting."""
    return cands.join(frontier.select("url"), "url", "left_anti")


def with_paths(df: DataFrame, col: str = "url") -> DataFrame:
    """Add ``site_folder``, ``dir`` and ``base_name`` of a keyed URL column."""
    sp = urls.storage_path(col)
    return (
        df.withColumn("site_folder", urls.site_folder_of(urls.site_of(col)))
        .withColumn("dir", sp["dir"])
        .withColumn("base_name", sp["base_name"])
    )


def drop_stored(frontier: DataFrame, files: DataFrame) -> DataFrame:
    """Frontier rows whose file (base name, before any extension) is not in
    the mirror listing ``files``."""
    pathed = with_paths(frontier.withColumn("_key", urls.crawl_key("url")), "_key")
    listed = files.select("site_folder", "dir", F.col("name").alias("base_name")).distinct()
    kept = pathed.join(listed, ["site_folder", "dir", "base_name"], "left_anti")
    return kept.select(*frontier.columns)


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salt_col: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (rank 1..k).

    Rows are ranked first inside ``(group, hash(salt_col) % TOP_K_SALTS)``
    buckets and only each bucket's top ``k`` reach the per-group ranking,
    so a group holding a third of all rows is still spread over many tasks.
    """
    bucket = F.abs(F.hash(F.col(salt_col))) % TOP_K_SALTS
    pre = df.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    )
    pre = pre.filter(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with each row's ``rank`` in its group (from 0) and the ``group_size``.

    Rows are dealt by ranges of the order and counted per range, so no task needs a whole
    group.
    """
    ranges = fs.written(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_in")).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    counts = counts.select(
        "_group", "_in", F.sum("_n").over(whole).alias("group_size"),
        (F.sum("_n").over(whole.orderBy("_in")) - F.col("_n")).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    placed = ranges.withColumn("_own", own).join(
        counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in")))
    return placed.select(*df.columns, (F.col("_before") + F.col("_own")).alias("rank"), "group_size")


def rows_of(table: DataFrame, wanted: DataFrame, n_wanted: int) -> DataFrame:
    """The rows of ``table`` whose ``url`` is in ``wanted``, and hardly any others.

    Digests of a few wanted URLs go to every task that reads ``table``, which itself stays
    where it is; only more than :data:`URLS_TO_BROADCAST` are worth a shuffle of both.
    Two URLs may share a digest, so callers join the result by ``url``.
    """
    if n_wanted > URLS_TO_BROADCAST:
        return table.join(wanted.select("url"), "url", "left_semi")
    digests = F.broadcast(wanted.select(F.xxhash64("url").alias("_digest")))
    return table.join(digests, F.xxhash64(table["url"]) == digests["_digest"], "left_semi")


def next_batch(frontier: DataFrame, n: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the frontier into the next batch and the rest.

    With ``n`` the batch is the first ``n`` rows in batch order (a top-n,
    so only ``n`` rows per task reach the final merge); without it, the
    whole shallowest depth.
    """
    if n is None:
        shallowest = frontier.agg(F.min("depth").alias("_d"))
        batch = frontier.join(F.broadcast(shallowest), F.col("depth") == F.col("_d")).drop("_d")
    else:
        batch = frontier.orderBy(*batch_order()).limit(n)
    rest = frontier.join(batch.select("url"), "url", "left_anti")
    return batch, rest


def flag_batch(frontier: DataFrame, n: int) -> DataFrame:
    """The frontier with ``in_batch`` true for the next ``n`` rows."""
    batch, _ = next_batch(frontier, n)
    chosen = batch.select("url", F.lit(True).alias("in_batch"))
    flagged = frontier.join(chosen, "url", "left")
    return flagged.select(*FRONTIER_COLUMNS, F.coalesce("in_batch", F.lit(False)).alias("in_batch"))


def merge_frontier(frontier: DataFrame, cands: DataFrame) -> DataFrame:
    """Add new URLs to the frontier; rows already waiting stay as they are."""
    new = drop_queued(dedupe_urls(cands), frontier)
    return frontier.select(*FRONTIER_COLUMNS).unionByName(new.select(*FRONTIER_COLUMNS))


def mark_processed(processed: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """The processed set with the URLs just stored added; idempotent."""
    return processed.select("url").unionByName(stored_urls.select("url")).distinct()
