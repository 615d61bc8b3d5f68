"""Benchmark decontamination by a prefix-filtered set join.

A document is contaminated where it holds ten consecutive words of a benchmark
item.  A window can only occur where its rarest word does, so that one word is
the prefix to join on: the corpus is read once, each word is looked up, and the
few hits are checked for the whole window at its place.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import KEY, ascii_lower, broadcast_within, read, saved, with_key

WINDOW_WORDS = 10
# Windows that one pass over the corpus looks for; each takes about 300 bytes in
# a broadcast.  A larger benchmark takes more passes.
WINDOWS_PER_PASS = 200_000
SEPARATORS = r"[\x00-/:-`{-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, window`` for every ``size`` consecutive words of an item.

    A shorter item is one window; an item without words has none.
    """
    lists = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))).alias("at")
    return lists.select("item_id", "w", starts).select("item_id", F.slice("w", F.col("at"), size).alias("window"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``word, offset, window, item_ids``: each distinct window by its rarest word in ``docs``."""
    vocabulary = saved(windows.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    wanted = broadcast_within(vocabulary, vocabulary.count(), WINDOWS_PER_PASS * WINDOW_WORDS)
    counts = (
        docs.select(F.explode(words(F.col("text"))).alias("word"))
        .join(wanted, "word").groupBy("word").agg(F.count("*").alias("n"))
    )
    distinct = windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    places = distinct.select("window", F.posexplode("window").alias("offset", "word"))
    return (
        places.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
        .join(distinct, "window")
        .select("rarest.word", "rarest.offset", "window", "item_ids")
    )


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where documents repeat benchmark items, word by word.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Returns one row per row of ``docs``, in the order of ``row``: ``row, doc_id,
    n_words``, the matching ``windows`` (first word from 0, length) and the
    ``item_ids`` they come from.  Null texts have no words; repeated documents
    count each; the windows of an item without an id count as found, but name
    no item.
    """
    prefixes = saved(rarest_words(docs, item_windows(items, window)), "prefixes")
    passes = max(1, -(-prefixes.count() // WINDOWS_PER_PASS))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words")
    )
    placed = rows.select("row", "doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    holds = F.when(fits, F.slice("words", start + 1, F.size("window")) == F.col("window")).otherwise(False)

    def search(part: int) -> DataFrame:
        own = prefixes.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part)
        # The first word of each document stays, so that none goes missing.
        return placed.join(F.broadcast(own), "word", "left").select(
            "row", "doc_id", F.size("words").alias("n_words"), "at",
            F.when(holds, F.struct(start.alias("first"), F.size("window").alias("length"))).alias("found"),
            F.when(holds, F.col("item_ids")).alias("item_ids"),
        ).where("found is not null or coalesce(at, 0) = 0")

    found = reduce(DataFrame.unionByName, map(search, range(passes)))
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set("found").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
    )


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of ``items``; other columns stay."""
    keyed = with_key(docs, "text")
    found = find_benchmark_text(keyed.select(F.struct(*KEY).alias("doc_id"), "text"), items)
    dirty = saved(found.where(F.size("windows") > 0).select("doc_id.*").distinct(), "contaminated")
    return keyed.join(dirty, KEY, "left_anti").drop(*KEY)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in a passage of a benchmark item."""
    found = find_benchmark_text(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    places = F.flatten(F.transform("windows", lambda w: F.sequence(w["first"], w["first"] + w["length"] - 1)))
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    n_hit = F.size(F.array_distinct(places)).cast("long")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
