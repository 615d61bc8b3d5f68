"""Shared steps of the training-data operators: reading tables, keeping
intermediate tables in the shared folder, and sized broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.session import checkpoint_root, ship_package


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir``, with the package at hand on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    Later steps neither repeat the work nor depend on the executor that did
    it, and the lineage ends here.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` are within
    ``max_rows``; beyond that Spark picks the join by its own statistics."""
    return F.broadcast(df) if rows <= max_rows else df


LAST = 2**63 - 1


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with :data:`KEY`: the id, null last, and a digest of ``columns``.

    Rows with the same key hold the same, so what is found for one holds for all of
    them, and no copy of the texts is needed to number the rows.
    """
    return docs.withColumns({KEY[0]: F.coalesce("doc_id", F.lit(LAST)), KEY[1]: F.xxhash64(*columns)})


KEY = ["__place", "__digest"]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


# Numbers of an array that are added up at once.
BLOCK = 256


def running(values: Column, join: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """For each number of the array ``values`` the sum (or what ``join`` makes) of all up to it.

    An array grows by being copied, so blocks are added up on their own, then what came
    before each block is added to it.  Numbers must not be negative.
    """
    zero = F.array(F.lit(0).cast("long"))

    def added(part: Column) -> Column:
        return F.aggregate(part, zero, lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    def carried(blocks: Column) -> Column:
        ends = added(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(ends, lambda e: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(F.slice(b, 2, BLOCK), lambda x: join(x, F.get(e, i))))))

    def blocks(all_values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: added(F.slice(all_values, first, BLOCK)))

    return let(values, lambda v: let(blocks(v), carried))


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span (``start, end, label``; code points, end exclusive)
    replaced by its label.  Of overlapping spans the first names the label."""

    def part(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def joined(ordered: Column, reached: Column) -> Column:
        def before(i: Column) -> Column:
            return F.coalesce(F.get(reached, i - 1), F.lit(0).cast("long"))

        pieces = F.transform(ordered, lambda s, i: F.when(
            s["start"] >= before(i), F.concat(part(before(i), s["start"]), s["label"])).otherwise(""))
        return F.concat(F.array_join(pieces, ""), part(before(F.size(ordered)), F.length(text)))

    return let(F.array_sort(spans), lambda ordered: let(
        running(F.transform(ordered, lambda s: s["end"].cast("long")), F.greatest), lambda reached: joined(ordered, reached)))
