"""SimHash near-duplicates by tiled exact comparison.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in a few bits are near copies.  Fingerprints are
compared exactly, tile against tile, with numpy's exclusive-or and bit
counts.  A tile holds the fingerprints with the same bit counts in each of
four quarters: two fingerprints that differ in ``r`` bits differ by at most
``r`` in the sum of these counts, so only neighbouring tiles meet and all other
pairs of tiles are skipped without losing a link.  Large tiles are cut into parts,
and every two parts meet in a task of their own.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import KEY, read, saved, with_key
from sitegraph.llm.components import Forest, connected_components

QUARTERS = 4
HASH_SEED = 42
PAIRS_AT_ONCE = 1 << 22
# Fingerprints in one part of a tile; two parts meet in a task.
PART_ROWS = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; 0 without words.

    A bit is 1 if it is set in over half of the shingles' hashes.  A text of
    fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in the new column ``name``."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.withColumn(name, fingerprints.asNondeterministic()(F.col(text)))


def _neighbours(max_bits: int) -> list[list[int]]:
    """Offsets to the tiles within ``max_bits``, one of each opposite pair."""
    reach = range(-max_bits, max_bits + 1)
    offsets = [o for o in itertools.product(reach, repeat=QUARTERS) if sum(map(abs, o)) <= max_bits]
    return [list(o) for o in offsets if o >= (0,) * QUARTERS]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  Of the links within
    a task only a spanning forest is returned: enough for the components, and
    never more rows than the task has fingerprints.
    """
    counts = F.array(*(
        F.bit_count(F.shiftrightunsigned("fingerprint", 64 // QUARTERS * i).bitwiseAND((1 << 64 // QUARTERS) - 1))
        for i in range(QUARTERS)
    ))
    offsets = F.array(*(F.array(*map(F.lit, o)) for o in _neighbours(max_bits)))
    dealt = prints.select("fingerprint", counts.alias("counts"), F.explode(offsets).alias("offset")).select(
        "fingerprint",
        F.zip_with("counts", "offset", lambda c, o: (c + o).cast("string")).alias("tile"),
        F.forall("offset", lambda o: o == 0).alias("home"),
    ).withColumn("tile", F.array_join("tile", "."))
    # At most 21 ** 4 tiles.  Those without fingerprints of their own compare nothing.
    tiles = dealt.groupBy("tile").agg(
        F.ceil(F.count("*") / PART_ROWS).alias("parts"), (F.bool_or("home") & (F.count("*") > 1)).alias("needed")
    ).where("needed").drop("needed")
    part, other = F.pmod(F.xxhash64("fingerprint"), F.col("parts")), F.col("other")
    parted = dealt.join(F.broadcast(tiles), "tile").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parted = parted.select("fingerprint", "home", "tile", F.least(part, other).alias("a"), F.greatest(part, other).alias("b"))

    def compare(tile: pa.Table) -> pa.Table:
        home = tile["home"].to_numpy()
        prints = tile["fingerprint"].to_numpy().view("u8")
        prints = np.concatenate([prints[home], prints[~home]])
        n_home, forest = int(home.sum()), Forest(len(prints))
        step = max(1, PAIRS_AT_ONCE // max(1, len(prints)))
        for top in range(0, n_home, step):
            block = prints[top : min(top + step, n_home)]
            near = np.bitwise_count(block[:, None] ^ prints[None, top:]) <= max_bits
            for row in np.flatnonzero(near.sum(1) > 1):
                forest.join(top + row, top + np.flatnonzero(near[row]))
        rows, roots = forest.links()
        return pa.table({"a": prints[rows].view("i8"), "b": prints[roots].view("i8")})

    return parted.groupBy("tile", "a", "b").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """Add ``component`` and ``component_id`` to ``docs``, which have a ``fingerprint``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` bits reach, the
    row's own included; ``component`` is one of the group's fingerprints and tells groups
    apart even where ids repeat.  Each row counts, repeated ones too; a
    null id never names a component unless no row of it has an id.
    ``docs`` is read twice and should be a written table.
    """
    prints = saved(docs.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")), "prints")
    components = connected_components(fingerprint_links(prints, max_bits))
    by_print = prints.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    by_print = saved(by_print, "components")
    ids = saved(by_print.groupBy("component").agg(F.min("least_id").alias("component_id")), "component-ids")
    named = saved(by_print.join(ids, "component").select("fingerprint", "component", "component_id"), "named")
    return docs.join(named, "fingerprint")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest ``doc_id``.

    Rows without an id go last; of rows with the same id and text any one stays.
    Other columns are returned as they are.
    """
    keyed = with_key(docs, "text")
    prints = saved(with_fingerprint(keyed.select("doc_id", "text", *KEY), "text", shingle).drop("text"), "fingerprints")
    groups = near_duplicate_groups(prints, "doc_id", max_bits)
    kept = groups.groupBy("component").agg(F.min(F.struct(*KEY)).alias("first"))
    kept = saved(kept.select("first.*"), "kept")
    return keyed.join(kept, KEY, "left_semi").dropDuplicates(KEY).drop(*KEY)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    prints = saved(with_fingerprint(docs, "text", 3).drop("text"), "fingerprints")
    return near_duplicate_groups(prints, "doc_id", 2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
