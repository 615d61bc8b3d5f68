"""Structured Streaming over fetch results as they arrive.

Fetch workers append result rows (``url, site, depth, parent_url, pos,
status, content_type, location, body, error, fetched_at``).  Rows may be
delivered twice and may arrive late.  These streams:

* drop re-deliveries (state keyed by ``url, fetched_at``, never expired,
  since expiry would let a late copy through);
* emit each newly discovered same-site URL once, across restarts, if wanted with the
  time from which a considerate crawl may request it;
* append classified outcomes, stored documents and processed URLs to
  tables whose readers resolve "latest ``fetched_at`` wins", so late rows
  are judged by their time, not their arrival;
* keep running per-site counts.

Every sink is a file sink or an idempotent ``foreachBatch`` keyed by the
batch id, with a checkpoint, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from sitegraph.functions import media, urls
from sitegraph.operators import frontier as fr
from sitegraph.operators import layout, links, responses
from sitegraph.sources.tables import FETCH_STREAM

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (state grows with distinct URLs)."""
    spark.conf.set(STATE_PROVIDER, ROCKSDB)


def read_fetch_results(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """A stream of fetch results from Parquet files arriving in the folder
    ``path`` (only names matching ``glob`` when given)."""
    reader = spark.readStream.schema(FETCH_STREAM)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def dedupe_fetched(stream: DataFrame) -> DataFrame:
    """One row per ``(url, fetched_at)``: re-deliveries dropped, late rows kept."""
    return stream.dropDuplicates(["url", "fetched_at"])


def ok_html(stream: DataFrame) -> DataFrame:
    """Successful HTML fetch results with a body."""
    return stream.filter(
        F.col("error").isNull()
        & media.is_ok_status("status")
        & (media.media_type_of("content_type") == media.HTML)
        & F.col("body").isNotNull()
    )


def stream_links(stream: DataFrame) -> DataFrame:
    """Link edges of streamed HTML pages: ``parent_url, fetched_at, pos,
    tag, href, url, target``."""
    pages = dedupe_fetched(ok_html(stream)).select(F.col("url").alias("parent_url"), "fetched_at", "body")
    return links.page_links(pages, "parent_url", "body", keep=["parent_url", "fetched_at"])


def _first_finds(stream: DataFrame, processed: DataFrame) -> DataFrame:
    """Each same-site URL discovered on streamed pages, once, unless it was processed
    before: the frontier columns and the page's ``fetched_at``."""
    pages = ok_html(stream).select(
        F.col("url").alias("parent_url"), "depth", "fetched_at", "body", urls.key_and_site("url")["site"].alias("site")
    )
    found = links.page_links(pages, "parent_url", "body", keep=["parent_url", "depth", "fetched_at", "site"])
    same = found.filter(F.col("target").isNotNull() & (F.col("target_site") == F.col("site"))).select(
        F.col("target").alias("url"), "site", (F.col("depth") + 1).cast("int").alias("depth"), "parent_url", "pos", "fetched_at")
    return same.join(processed.select("url"), "url", "left_anti").dropDuplicates(["url"])


def new_urls(stream: DataFrame, processed: DataFrame) -> DataFrame:
    """Each same-site URL discovered on streamed pages, once, unless it was
    processed before; depth is the finder's plus one."""
    return _first_finds(stream, processed).select(*fr.FRONTIER_COLUMNS)


def release_times(found: np.ndarray, last: int | None, pause: int) -> np.ndarray:
    """When URLs found at the times ``found`` may be requested, in that order: at once,
    or a ``pause`` after the one before, of which ``last`` is the latest so far."""
    turns = np.arange(len(found)) * pause
    # Without the pauses, each waits only for the latest find so far.
    times = np.maximum.accumulate(found - turns) + turns
    return times if last is None else np.maximum(times, last + pause + turns)


def request_schedule(stream: DataFrame, processed: DataFrame, pause_s: float = 0.2) -> DataFrame:
    """``url, site, release_at`` of each newly found URL: the time from which it may be requested.

    A URL is released when the first page that links to it arrives, or ``pause_s``
    after its site's previous release if that is later.  The state of a site is the time of its
    last release; sites don't delay each other.
    """
    pause = round(pause_s * 1_000_000)

    def schedule(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(batches)).sort_values(["found_at", "url"])
        times = release_times(found["found_at"].to_numpy(), state.get[0] if state.exists else None, pause)
        state.update((int(times[-1]),))
        yield pd.DataFrame({"url": found["url"].to_numpy(), "site": key[0], "released": times})

    finds = _first_finds(stream, processed).select("url", "site", F.unix_micros("fetched_at").alias("found_at"))
    released = finds.groupBy("site").applyInPandasWithState(
        schedule, "url string, site string, released long", "last long", "append", "NoTimeout")
    return released.select("url", "site", F.timestamp_micros("released").alias("release_at"))


def classified(stream: DataFrame) -> DataFrame:
    """Each fetch result with its crawl outcome (no mirror check) and
    ``fetched_at``."""
    rows = stream.select("url", "site", "depth", "status", "content_type", "error", "fetched_at")
    keyed = rows.withColumn("_key", urls.crawl_key("url"))
    bad_url = F.col("_key").isNull() | (F.coalesce(urls.url_host("_key"), F.lit("")) == "")
    mt = media.media_type_of("content_type")
    outcome = F.when(bad_url, F.lit("bad_url")).otherwise(responses.outcome_of(F.col("error"), F.col("status"), mt))
    out = keyed.withColumn("outcome", outcome)
    return out.select(
        "url",
        "site",
        "depth",
        "outcome",
        F.when(F.col("outcome") == "bad_url", F.lit(None).cast("int")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("outcome") == "stored", mt).alias("media_type"),
        "fetched_at",
    )


def document_rows(stream: DataFrame) -> DataFrame:
    """Every fetch result with its outcome, storage columns and (for stored
    ones) body, ready for a latest-wins read."""
    keyed = stream.withColumn("_key", urls.crawl_key("url"))
    bad_url = F.col("_key").isNull() | (F.coalesce(urls.url_host("_key"), F.lit("")) == "")
    mt = media.media_type_of("content_type")
    outcome = F.when(bad_url, F.lit("bad_url")).otherwise(responses.outcome_of(F.col("error"), F.col("status"), mt))
    rows = keyed.withColumn("outcome", outcome).withColumn("media_type", F.when(F.col("outcome") == "stored", mt))
    sp = urls.storage_path("_key")
    rows = (
        rows.withColumn("site_folder", urls.site_folder_of("site"))
        .withColumn("dir", sp["dir"])
        .withColumn("base_name", sp["base_name"])
        .withColumn("ext", media.ext_of("media_type"))
    )
    rows = layout.with_file_name(rows)
    stored = F.col("outcome") == "stored"
    return rows.select(
        "url", "site", "depth", "media_type", "site_folder", "dir", "base_name", "file_name", "has_marker",
        F.when(stored, F.col("body")).alias("body"), "outcome", "fetched_at",
    )


def site_counts(stream: DataFrame) -> DataFrame:
    """Running per-site counts of distinct fetch results."""
    rows = dedupe_fetched(stream)
    failed = F.col("error").isNotNull() | ~F.coalesce(media.is_ok_status("status"), F.lit(False))
    return rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_fetched"),
        F.count(F.when(failed, True)).alias("n_failed"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# ---------------------------------------------------------------------------
# Sinks and readers


def to_files(
    df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to a Parquet file sink (exactly-once via its log)."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.outputMode("append").start()


def upserts_by_batch(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed rows under ``batch_id=N``,
    overwriting that folder, so a replayed batch replaces itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(path, f"batch_id={batch_id}")
        )

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``."""
    others = [c for c in rows.columns if c not in (key, order)]
    best = rows.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in [order, *others]])
