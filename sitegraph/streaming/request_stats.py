"""Statistics of a running crawl, kept from the log that its fetch workers append to.

The stream counts requests per site, hour and duration, so its state holds how response
times are spread but no single request beyond what tells repeats apart.  Medians come from
these counts, and late rows simply add to theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.functions import media
from sitegraph.operators import layout
from sitegraph.sources import fs
from sitegraph.sources.tables import REQUEST_LOG

KEYS = ["site", "hour", "duration_ms"]
COUNTS = ["n_requests", "n_ok", "n_failed", "n_bytes"]
COUNTS_SCHEMA = "site string, hour timestamp, duration_ms int, n_requests long, n_ok long, n_failed long, n_bytes long, batch_id long"


def read_request_log(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """A stream of log rows from Parquet files arriving in the folder ``path``."""
    return spark.readStream.schema(REQUEST_LOG).option("pathGlobFilter", glob).parquet(path)


def request_counts(log: DataFrame) -> DataFrame:
    """Running counts of distinct log rows by :data:`KEYS`; rows without a site are left out.

    An hour begins at a full hour of UTC, whatever the session's time zone.
    """
    seconds = F.unix_seconds("started_at")
    rows = layout.with_site(log.dropDuplicates()).filter(F.col("site").isNotNull() & (F.col("site") != ""))
    return rows.withColumn("hour", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))).groupBy(*KEYS).agg(
        F.count("*").alias("n_requests"),
        F.count_if(media.is_ok_status("status")).alias("n_ok"),
        F.count_if(F.col("status").isNull()).alias("n_failed"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def crawl_stats(spark: SparkSession, counts_path: str) -> DataFrame:
    """One row per site and hour from the batches of :func:`request_counts` below ``counts_path``.

    ``median_ms`` and ``bytes_per_s`` rest on requests with a known duration; they are NULL
    where there is none, and the speed also where the durations are all zero.
    """
    if fs.exists(spark, counts_path):
        written = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
    else:
        written = spark.createDataFrame([], COUNTS_SCHEMA)
    latest = written.groupBy(*KEYS).agg(F.max(F.struct("batch_id", *COUNTS)).alias("last")).select(*KEYS, "last.*")
    timed_bytes = F.sum(F.when(F.col("duration_ms").isNotNull(), F.col("n_bytes")))
    total_ms = F.sum(F.col("duration_ms").cast("long") * F.col("n_requests"))
    return latest.groupBy("site", "hour").agg(
        *(F.sum(c).alias(c) for c in COUNTS),
        F.percentile("duration_ms", 0.5, F.col("n_requests")).alias("median_ms"),
        F.try_divide(timed_bytes * F.lit(1000.0), total_ms).alias("bytes_per_s"),
    )
