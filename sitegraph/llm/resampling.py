"""Drawing documents that resemble a set of target texts.

Words are hashed into buckets.  A bucket's gain is the logarithm of how much more
often the target texts use it than the corpus, and a document's weight the sum of
gains over its words.  With random noise of the right shape added to the weights,
the documents with the highest scores are a draw without replacement in which each
document's chance follows its weight.

No sort of the corpus is needed for that.  The lowest score drawn is found by
bisection: jobs that count the rows above a few thresholds each.  Only the rows drawn
are sorted, for their ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegraph.llm.common import LAST, read, saved

BUCKETS = 10_000
# Weights and scores are whole thousandths of a natural logarithm.
UNIT = 1000.0
# Thresholds that one counting job tries, which is four steps of bisection at once.
THRESHOLDS = 15
# Bytes between words; letters and digits of ASCII and all other characters make up words.
GAPS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words in ``text``, and the bucket of each run of one to
    ``longest`` consecutive words."""
    words = (text or "").encode().lower().translate(GAPS).split()
    runs = list(words)
    for size in range(2, longest + 1):
        runs += (b" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return len(words), np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs)) % np.uint32(buckets)


def with_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, features`` of ``texts``, the buckets packed as one binary value."""
    kind = np.min_scalar_type(buckets - 1)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(text.as_py(), longest, buckets) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([f.astype(kind).tobytes() for _, f in found], pa.binary())],
                names=["doc_id", "n_words", "features"])

    ids = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(hashed, "doc_id long, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    One number per bucket leaves each task and reaches the driver.
    """
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["features"].to_pylist()), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = features.select("features").mapInArrow(count, "bucket long, n long")
    rows = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].astype(int)] = rows["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one use of each bucket adds to a weight; every bucket counts as used once more."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(UNIT * math.log((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A document's own random number, Gumbel distributed; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-UNIT * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def with_scores(features: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for each row of ``features``."""
    kind = np.min_scalar_type(len(gains) - 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["features"].to_pylist()
            sizes = np.array([len(p) for p in packed], np.int64) // kind.itemsize
            sums = np.append(0, np.cumsum(gains[np.frombuffer(b"".join(packed), kind)]))
            ends = np.cumsum(sizes)
            weights = sums[ends] - sums[ends - sizes]
            own = np.array([noise(i, seed) for i in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(sizes), pa.array(weights), pa.array(weights + own)],
                names=[c.split()[0] for c in SCORED.split(", ")])

    return features.mapInArrow(score, SCORED)


def highest_reached(rows: DataFrame, value: Column, low: int, high: int, wanted: int) -> int:
    """The highest number in ``low..high`` that ``value`` reaches in at least ``wanted`` rows.

    ``low`` must be reached that often.
    """
    while low < high:
        step = -(-(high - low) // THRESHOLDS)
        marks = range(low + step, high + 1, step)
        counts = rows.agg(*(F.count(F.when(value >= mark, 1)) for mark in marks)).first()
        fits = sum(n >= wanted for n in counts)
        low, high = marks[fits - 1] if fits else low, marks[fits] - 1 if fits < len(marks) else high
    return low


def _ranked(drawn: DataFrame, most: int) -> DataFrame:
    """``drawn`` with ``rank``: 1, 2, 3... by falling score and then id.

    Rows are dealt over tasks in that order and numbered in each; the counts of the
    tasks before are added.  Ranks beyond ``most`` are null.
    """
    order = [F.desc("score"), F.asc("place")]
    placed = drawn.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(placed.withColumn("at", F.monotonically_increasing_id()), "drawn")
    # A task's rows are numbered from its own number times 2 ** 33.
    task = F.shiftright("at", 33)
    tasks = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    # One row for each task.
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.withColumn("task", task).join(F.broadcast(tasks), "task")
    return ranked.withColumn("rank", F.when(rank <= most, rank)).drop("at", "task", "before")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
    seed: int = 2024, buckets: int = BUCKETS,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``; other columns are
    ignored.  ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down; ``rank`` is null for the others.  Equal scores go to the smaller id, a
    null id comes last, and of rows with the same id and score any is first.  Null and empty texts
    have no features and weigh nothing.
    """
    features = saved(with_features(docs, longest, buckets), "features")
    wanted = with_features(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = with_scores(features, gains, seed).withColumn("place", F.coalesce("doc_id", F.lit(LAST)))
    scored = saved(scored, "scored")

    fit = F.col("n_words") >= min_words
    able = scored.where(fit)
    n, low, high = able.agg(F.count("*"), F.min("score"), F.max("score")).first()
    most = n * percent // 100
    if not most:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    score = highest_reached(able, F.col("score"), low, high, most)
    above, = able.where(F.col("score") > score).agg(F.count("*")).first()
    ties = able.where(F.col("score") == score)
    first, last = ties.agg(F.min("place"), F.max("place")).first()
    last = -highest_reached(ties, -F.col("place"), -last, -first, most - above)
    taken = fit & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("place") <= last)))
    ranked = _ranked(scored.where(taken), most)
    rest = scored.where(~taken).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to read like the benchmark's items."""
    return draw_like_target(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
