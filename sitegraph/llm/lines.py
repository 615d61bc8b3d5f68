"""Removal of lines that an earlier document already holds.

Menus, licence notes and footers stand in very many documents.  Each longer line goes
everywhere but in the first document that holds it.  Only hashes of lines move: they
are dealt over tasks by ranges, sorted by document and position, and the first
document of each is read off as they pass.  What comes back for a document is a
bitmap of the lines that stay, not text.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegraph.llm.common import KEY, ascii_lower, let, read, saved, with_key

MIN_CHARS = 10
SPACE = " \t\n\x0b\f\r"
# Two hashes with different seeds; equal lines are told by 128 bits.
HASH = ["high", "low"]
# A line is common if it has this many places and more than this share of all.
COMMON_PLACES, COMMON_SHARE = 1000, 1 / 1024


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The document's key, ``pos`` and :data:`HASH` of each line that is long enough.

    White space around a line and the case of A-Z don't count.
    """
    lines = docs.select(*KEY, F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    lines = lines.select(*KEY, "pos", ascii_lower(F.btrim("line", F.lit(SPACE))).alias("line"))
    return lines.where(F.length("line") >= min_chars).select(
        *KEY, "pos", F.xxhash64("line").alias(HASH[0]), F.xxhash64(F.lit(1), "line").alias(HASH[1]))


def common_lines(lines: DataFrame) -> DataFrame:
    """:data:`HASH` and ``first`` document of the lines with very many places.

    At most one in :data:`COMMON_SHARE` lines can be common.  Places are counted by a
    few bits of the hash first, and by the whole only where those are crowded.
    """
    crowd = max(COMMON_PLACES, int(lines.count() * COMMON_SHARE))
    bits = F.shiftrightunsigned(HASH[0], 48)
    crowded = lines.groupBy(bits.alias("bits")).agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("bits")
    likely = lines.withColumn("bits", bits).join(F.broadcast(crowded), "bits", "left_semi")
    counted = likely.groupBy(*HASH).agg(F.count("*").alias("n"), F.min(KEY[0]).alias("first"))
    return saved(counted.where(F.col("n") > crowd).drop("n"), "common-lines")


def repeated_places(lines: DataFrame) -> DataFrame:
    """The document's key and ``pos`` of each line that an earlier document holds."""
    common = F.broadcast(common_lines(lines))
    ranged = lines.join(common, HASH, "left_anti").repartitionByRange(*HASH).sortWithinPartitions(*HASH, KEY[0], "pos")
    passing = Window.partitionBy(*HASH).orderBy(KEY[0]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = ranged.select(*KEY, "pos", F.first(KEY[0]).over(passing).alias("first"))
    firsts = firsts.unionByName(lines.join(common, HASH).select(*KEY, "pos", "first"))
    return firsts.where(F.col(KEY[0]) > F.col("first")).drop("first")


def kept_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The key, ``n_dropped`` and ``kept`` of each document that loses lines.

    ``docs`` has :data:`KEY` and ``text``.  Bit ``i`` of number ``j`` in ``kept`` is 1 if line
    ``64 * j + i`` stays; lines after the last number stay as well.
    """
    lines = saved(hashed_lines(docs, min_chars), "lines")
    places = repeated_places(lines).repartition(*KEY)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)
    words = places.groupBy(*KEY, F.floor(F.col("pos") / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("gone"))
    found = words.groupBy(*KEY).agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"), F.collect_list(F.struct("at", "gone")).alias("gone"))
    whole = F.lit(-1).cast("long")

    def filled(gone: Column) -> Column:
        """The numbers in order, with whole ones in the gaps."""
        return F.flatten(F.transform(gone, lambda word, i: F.concat(
            F.array_repeat(whole, word["at"] - F.coalesce(F.get(gone, i - 1)["at"], F.lit(-1)) - 1),
            F.array(F.bitwise_not(word["gone"])))))

    return found.select(*KEY, "n_dropped", let(F.array_sort("gone"), filled).alias("kept"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``docs`` (``doc_id``, ``text``).

    A line of at least ``min_chars`` characters, white space around it aside, stays
    only in the smallest ``doc_id`` that holds it, there in all its places.  ``n_lines``
    counts the lines before.  A null text is one empty line.  Rows without an id come after all
    others; rows with the same id don't count as earlier than each other.
    """
    keyed = with_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text")
    bitmaps = saved(kept_line_bitmaps(keyed, min_chars), "kept-lines")
    lines = F.split("text", "\n", -1)

    def stays(line: Column, at: Column) -> Column:
        return F.coalesce(F.getbit(F.get("kept", F.floor(at / 64).cast("int")), at % 64) == 1, F.lit(True))

    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    return keyed.join(bitmaps, KEY, "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        text.alias("text"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of the rest."""
    return without_repeated_lines(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
