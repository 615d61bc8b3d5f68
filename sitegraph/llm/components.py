"""Connected components over a table of links, and the per-task forests that
keep that table small."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegraph.llm.common import saved


class Forest:
    """Union-find over the rows ``0..n-1`` of one tile.

    A tile can hold millions of linked pairs; its forest says the same about
    who reaches whom with fewer links than rows.
    """

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                return found
            found = above

    def join(self, row: int, others: np.ndarray) -> None:
        """Link ``row`` to each of ``others``."""
        roots = np.unique(np.append(self.roots(others), self.roots(np.array([row]))))
        self.parent[roots] = roots[0]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and root of every row that is not its own root."""
        rows = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return rows, self.roots(rows)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    The component is the smallest node that links reach.  Self-links and
    repeated links are allowed, null ends are ignored; a node without any
    link to another node does not appear.

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Chains
    halve each time, so the number of rounds grows with the logarithm of the
    longest chain.  The smallest neighbours are an aggregate combined before
    the shuffle; they are written down before they are joined back, so that
    adaptive execution may split the links of a popular node.
    """
    edges = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _pull(both, larger=True)
        edges = _pull(edges, larger=False)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)


def _pull(edges: DataFrame, larger: bool) -> DataFrame:
    """Give each node's smallest neighbour (or itself) to its neighbours."""
    least = saved(
        edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least"
    )
    passed = edges.join(least, "a")
    if larger:
        passed = passed.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        passed = (
            passed.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
        )
    return saved(passed.where("a <> b").distinct(), "links")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
