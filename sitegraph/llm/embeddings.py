"""Near-duplicate embeddings by int8 tile products with error bounds.

Every vector is scaled to unit length and quantised to int8.  The product of two
quantised vectors differs from their cosine by no more than their quantisation
errors allow, so a tile of such products tells which pairs may reach the threshold.

1. Only int8 values, their scale and error go to every pair of tiles, which answers with
   the vectors that may have a partner in it.
2. These alone follow in full, and their possible pairs are computed in double precision.

Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import read, saved
from sitegraph.llm.components import Forest, connected_components

TILE_ROWS = 4096
ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 16


def rounding(size: int) -> float:
    """More than a float32 product of two rows of :func:`_factors`, at the scale of a cosine, can be off."""
    return (size + 8) * 2.0**-22


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of ``size`` components, scaled to length one."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    flat = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # Scaled by the largest component first, so that no square overflows or vanishes.
    unit = flat / np.abs(flat).max(1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


Quantised = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantised(unit: np.ndarray) -> Quantised:
    """Int8 values, their scale, and the length of the error, for each unit vector."""
    scale = np.abs(unit).max(1) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    return values, scale, np.linalg.norm(unit - values * scale[:, None], axis=1)


def _factors(vectors: Quantised, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Left and right factors whose product is negative only if the cosine is below ``threshold``.

    With ``x = s q + e`` for int8 values ``q``, the cosine of x and y is at most
    ``s s' q q' + s |q| |e'| + |e|``.  Divided by both scales, this is a product of integers,
    which float32 holds exactly, and two more columns for the errors and the threshold.
    """
    values, scale, error = vectors
    near = values.astype(np.float32)
    limit = threshold - rounding(values.shape[1])
    left = np.stack([np.linalg.norm(near.astype(np.float64), axis=1), (error - limit) / scale], 1)
    right = np.stack([error / scale, 1 / scale], 1)
    return np.hstack([near, left]).astype(np.float32), np.hstack([near, right]).astype(np.float32)


def _possible(rows: Quantised, columns: Quantised, same: bool, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Which pairs of two tiles may reach the threshold, for some rows (from the given one) at once."""
    left, right = _factors(rows, threshold)[0], _factors(columns, threshold)[1].T
    for top in range(0, len(left), ROWS_AT_ONCE):
        likely = left[top : top + ROWS_AT_ONCE] @ right >= 0
        yield top, np.triu(likely, top + 1) if same else likely


def with_partners(rows: Quantised, columns: Quantised, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which ``rows`` and which ``columns`` may reach the threshold with one of the other side.

    ``same``: both are one tile, and both answers are for all of it.
    """
    found = np.zeros(len(rows[0]), bool), np.zeros(len(columns[0]), bool)
    for top, likely in _possible(rows, columns, same, threshold):
        found[0][top : top + len(likely)] = likely.any(1)
        found[1][:] |= likely.any(0)
    return (found[0] | found[1],) * 2 if same else found


def tile_links(
    rows: np.ndarray, columns: np.ndarray, same: bool, weights: tuple[np.ndarray, np.ndarray], threshold: float
) -> tuple[Forest, np.ndarray]:
    """Forest and weighted link counts over ``rows`` then ``columns`` (unit vectors).

    ``same``: both are one tile, of which each pair counts once.
    """
    n = len(rows)
    at = 0 if same else n
    forest, links = Forest(at + len(columns)), np.zeros(at + len(columns), np.int64)
    for top, likely in _possible(quantised(rows), quantised(columns), same, threshold):
        i, j = np.nonzero(likely)
        near = np.empty(len(i), bool)
        for part in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[part : part + PAIRS_AT_ONCE], j[part : part + PAIRS_AT_ONCE]
            near[part : part + PAIRS_AT_ONCE] = np.einsum("ij,ij->i", rows[top + a], columns[b]) >= threshold
        i, j = i[near] + top, j[near]
        np.add.at(links, i, weights[1][j])
        np.add.at(links, at + j, weights[0][i])
        for row, first, last in zip(*_runs(i)):
            forest.join(row, at + j[first:last])
    return forest, links


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, starts = np.unique(ordered, return_index=True)
    return values, starts, np.append(starts[1:], len(ordered))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows link where the cosine of their ``embedding`` is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` that links reach, and ``kept`` marks the row that it names.
    Vectors that are null, empty, zero, or hold a null or non-finite component link
    with nothing, and so do vectors of different lengths.  Repeated rows are rows
    of their own; a null ``vec_id`` never names a component that has another.
    """
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = saved(vectors.select("vec_id", "embedding", usable.alias("usable")), "vectors")
    # Each distinct vector once; ``n`` rows have it.
    distinct = saved(
        rows.where("usable").groupBy("embedding")
        .agg(F.count("*").alias("n"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    tiles = max(1, -(-distinct.count() // TILE_ROWS))

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                values, scale, error = quantised(unit_vectors(part["embedding"], size))
                yield pa.RecordBatch.from_arrays(
                    [part["node"], part["size"], pa.array([v.tobytes() for v in values]), pa.array(scale), pa.array(error)],
                    names=["node", "size", "bytes", "scale", "error"])

    small = saved(distinct.select("node", "embedding", F.size("embedding").alias("size")).mapInArrow(
        quantise, "node long, size int, bytes binary, scale double, error double"), "quantised-vectors")
    mine, other = F.col("mine"), F.col("other")
    dealt = small.withColumns({
        "mine": F.pmod(F.xxhash64("node"), F.lit(tiles)),
        "other": F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))),
    }).select(*small.columns, F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b"), (mine <= other).alias("first"))

    def sides(tile: pa.Table) -> tuple[bool, list[np.ndarray]]:
        first = tile["first"].to_numpy()
        same = tile["a"][0] == tile["b"][0]
        return same, [np.flatnonzero(first), np.flatnonzero(first if same else ~first)]

    def search(tile: pa.Table) -> pa.Table:
        same, parts = sides(tile)
        values = np.frombuffer(b"".join(tile["bytes"].to_pylist()), np.int8).reshape(len(tile), -1)
        columns = values, tile["scale"].to_numpy(), tile["error"].to_numpy()
        found = with_partners(*(tuple(c[p] for c in columns) for p in parts), same, threshold)
        chosen = parts[0][found[0]] if same else np.concatenate([p[f] for p, f in zip(parts, found)])
        return tile.select(["node", "a", "b", "size", "first"]).take(chosen)

    def compare(tile: pa.Table) -> pa.Table:
        same, parts = sides(tile)
        unit = unit_vectors(tile["embedding"], tile["size"][0].as_py())
        node, weight = tile["node"].to_numpy(), tile["n"].to_numpy()
        forest, links = tile_links(*(unit[p] for p in parts), same, [weight[p] for p in parts], threshold)
        node = node if same else np.concatenate([node[p] for p in parts])
        found = np.flatnonzero(links)
        return pa.table({"a": node[found], "b": node[forest.roots(found)], "n": links[found]})

    tile = ["a", "b", "size"]
    likely = saved(dealt.groupBy(*tile).applyInArrow(search, "node long, a long, b long, size int, first boolean"), "likely-vectors")
    whole = likely.join(distinct.select("node", "embedding", "n"), "node")
    links = saved(whole.groupBy(*tile).applyInArrow(compare, "a long, b long, n long"), "vector-links")
    components = connected_components(links).withColumnRenamed("node", "a")
    counts = links.groupBy("a").agg(F.sum("n").alias("others"))
    named = distinct.select(F.col("node").alias("a"), "embedding", "n", "least_id").join(counts, "a", "left").join(
        components, "a", "left"
    ).withColumn("component", F.coalesce("component", "a"))
    named = saved(named, "linked-vectors")
    ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = saved(named.join(ids, "component").select(
        "embedding", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id"), "named-vectors")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    linked = rows.where("usable").join(named, "embedding").select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
