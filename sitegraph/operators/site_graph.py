"""The links among each site's captured pages: how pages rank, and which ones form cycles.

Pages are numbered, so that what moves are pairs of integers.  Most sites fit in one task,
which solves them alone, whatever the length of their paths.  A site with more than
:data:`ROWS_AT_ONCE` pages and links is solved by joins over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegraph.functions import media
from sitegraph.operators import links, responses
from sitegraph.sources import fs

# Pages and links of one site that a task takes at once, 16 bytes each.
ROWS_AT_ONCE = 5_000_000
DAMPING = 0.85


@dataclass
class SiteGraph:
    """``pages`` (``id, url, site``) and the ``links`` between two different ones of a
    site (``site, a, b``: the ids from and to), each once."""

    pages: DataFrame
    links: DataFrame


def site_graph(web: DataFrame) -> SiteGraph:
    """The graph of the HTML pages in captured responses.

    A page captured under several spellings counts with the smallest one.  Redirects are
    not followed.
    """
    keyed = responses.ingest_responses(web, responses.HEAD_COLUMNS)
    html = responses.filter_ok_status(keyed).filter(media.media_type_of("content_type") == media.HTML)
    pages = fs.written(html.select(
        F.monotonically_increasing_id().alias("id"), F.col("key").alias("url"), "site", F.col("url").alias("address")
    ), "site-pages")
    found = links.all_links(links.captured_pages(web)).filter(F.col("source_site") == F.col("target_site"))
    source = pages.select(F.col("address").alias("parent_url"), "site", F.col("id").alias("a"))
    target = pages.select(F.col("url").alias("target"), F.col("id").alias("b"))
    pairs = found.select("parent_url", "target").distinct().join(source, "parent_url").join(target, "target")
    pairs = pairs.filter("a <> b").select("site", "a", "b").distinct()
    return SiteGraph(pages.drop("address"), fs.written(pairs, "site-links"))


def _solved(
    graph: SiteGraph, schema: str, alone: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    together: Callable[[SiteGraph], DataFrame],
) -> DataFrame:
    """``id`` and a value for every page, by ``alone`` for the sites that fit in a task
    (ids, then the places of both ends of each link) and by ``together`` for larger ones."""

    def solve(rows: pa.Table) -> pa.Table:
        a, b = rows["a"].to_numpy(), rows["b"].to_numpy()
        ids, linked = np.sort(a[b < 0]), b >= 0
        value = alone(ids, np.searchsorted(ids, a[linked]), np.searchsorted(ids, b[linked]))
        return pa.table([pa.array(ids), pa.array(value)], names=[c.split()[0] for c in schema.split(", ")])

    rows = graph.pages.select("site", F.col("id").alias("a"), F.lit(-1).cast("long").alias("b")).unionByName(graph.links)
    sizes = rows.groupBy("site").agg(F.count("*").alias("n")).filter(F.col("n") > ROWS_AT_ONCE)
    # Few sites can be that large.
    large = fs.written(sizes.select("site"), "large-sites")
    found = rows.join(F.broadcast(large), "site", "left_anti").groupBy("site").applyInArrow(solve, schema)
    if large.isEmpty():
        return found
    rest = SiteGraph(*(t.join(F.broadcast(large), "site", "left_semi") for t in (graph.pages, graph.links)))
    return found.unionByName(together(rest))


# ---------------------------------------------------------------------------
# Ranks


def page_ranks(graph: SiteGraph, damping: float = DAMPING, tolerance: float = 1e-9) -> DataFrame:
    """``id, rank``: how likely a visitor who follows links is on each page of its site.

    A visitor goes on by one of the page's links, or with probability ``1 - damping``,
    and always from a page without links, to any page of the site.  That is the same for all
    pages, so ranks are solved without it and then scaled to add up to 1 for each site.
    """

    def alone(ids: np.ndarray, source: np.ndarray, target: np.ndarray) -> np.ndarray:
        n = len(ids)
        share = damping / np.bincount(source, minlength=n)[source]
        rank = np.ones(n)
        while True:
            new = 1 + np.bincount(target, rank[source] * share, n)
            if (new - rank <= tolerance * (1 - damping) * new).all():
                return new / new.sum()
            rank = new

    def together(large: SiteGraph) -> DataFrame:
        ways = large.links.groupBy("a").agg(F.count("*").alias("ways"))
        shares = large.links.join(ways, "a").select("a", "b", (F.lit(damping) / F.col("ways")).alias("share"))
        shares = fs.written(shares, "shares")
        ranks, change = large.pages.select("id", "site", F.lit(1.0).alias("rank")), 1.0
        while change > tolerance * (1 - damping):
            passed = shares.join(ranks.select(F.col("id").alias("a"), "rank"), "a").groupBy(F.col("b").alias("id")).agg(
                F.sum(F.col("share") * F.col("rank")).alias("passed"))
            new = ranks.select("id", "site", F.col("rank").alias("before")).join(passed, "id", "left").withColumn(
                "rank", 1 + F.coalesce("passed", F.lit(0.0)))
            ranks = fs.written(new.select("id", "site", "rank", "before"), "ranks")
            change = ranks.agg(F.max((F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
        totals = ranks.groupBy("site").agg(F.sum("rank").alias("total"))
        return ranks.join(totals, "site").select("id", (F.col("rank") / F.col("total")).alias("rank"))

    return _solved(graph, "id long, rank double", alone, together)


def ranked_pages(graph: SiteGraph) -> DataFrame:
    """``url, site, rank, n_in`` for every page; ``n_in`` counts the pages that link to it."""
    linked = graph.links.groupBy(F.col("b").alias("id")).agg(F.count("*").alias("n_in"))
    ranks = page_ranks(graph)
    return graph.pages.join(ranks, "id").join(linked, "id", "left").select(
        "url", "site", "rank", F.coalesce("n_in", F.lit(0)).alias("n_in"))


# ---------------------------------------------------------------------------
# Cycles


def cycle_members(n: int, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes one member of its group, the same for the whole group.

    Two nodes are in one group if each reaches the other.  One search in depth: a group
    is complete when the search leaves the first of its nodes.
    """
    order = np.argsort(source, kind="stable")
    ends = target[order].tolist()
    first = np.searchsorted(source[order], np.arange(n + 1)).tolist()
    following, entered, back, member = first[:n], [0] * n, [0] * n, [-1] * n
    waiting: list[int] = []
    steps = 0
    for start in range(n):
        path = [] if entered[start] else [start]
        while path:
            node = path[-1]
            if not entered[node]:
                steps += 1
                entered[node] = back[node] = steps
                waiting.append(node)
            if following[node] < first[node + 1]:
                end = ends[following[node]]
                following[node] += 1
                if not entered[end]:
                    path.append(end)
                elif member[end] < 0:
                    back[node] = min(back[node], entered[end])
                continue
            path.pop()
            if path:
                back[path[-1]] = min(back[path[-1]], back[node])
            while back[node] == entered[node] and member[node] < 0:
                member[waiting.pop()] = node
    return np.array(member, np.int64)


def _cycles_by_reach(large: SiteGraph) -> DataFrame:
    """``id, member`` of pages by forward and backward reachability.

    Each page learns the smallest id that reaches it.  Those that reach that one in turn
    are its group; the rest starts over.  Steps grow with the length of the paths.
    """
    left, edges = large.pages.select("id"), large.links.select("a", "b")
    groups = []
    while not left.isEmpty():
        least = fs.written(left.select("id", F.col("id").alias("least"), F.lit(True).alias("new")), "least")
        while not least.filter("new").isEmpty():
            heard = edges.join(least.filter("new").select(F.col("id").alias("a"), F.col("least").alias("heard")), "a")
            heard = heard.groupBy(F.col("b").alias("id")).agg(F.min("heard").alias("heard"))
            smaller = F.coalesce(F.col("heard") < F.col("least"), F.lit(False))
            least = fs.written(least.drop("new").join(heard, "id", "left").select(
                "id", F.least("least", "heard").alias("least"), smaller.alias("new")), "least")
        # A group has one smallest id, so links between different ones lie in none.
        ends = [least.select(F.col("id").alias(c), F.col("least").alias(f"{c}_least")) for c in "ab"]
        edges = edges.join(ends[0], "a").join(ends[1], "b").filter("a_least = b_least").select("a", "b")
        edges = fs.written(edges, "edges")
        group = newest = fs.written(least.filter("id = least").select("id", F.col("least").alias("member")), "group")
        while not newest.isEmpty():
            before = edges.join(newest.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "member")
            newest = fs.written(before.distinct().join(group, "id", "left_anti"), "group")
            group = group.unionByName(newest)
        groups.append(group)
        left = fs.written(left.join(group, "id", "left_anti"), "left")
        for end in "ab":
            edges = edges.join(left.withColumnRenamed("id", end), end, "left_semi")
        edges = fs.written(edges, "edges")
    found = groups[0]
    for group in groups[1:]:
        found = found.unionByName(group)
    return found


def link_cycles(graph: SiteGraph) -> DataFrame:
    """``url, site, group_id, n_pages, n_in, n_out`` for every page.

    Pages that reach each other by links are a group, named by its smallest URL.
    ``n_in`` and ``n_out`` count the links into the group and out of it.
    """

    def alone(ids: np.ndarray, source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return ids[cycle_members(len(ids), source, target)]

    found = _solved(graph, "id long, member long", alone, _cycles_by_reach)
    found = fs.written(graph.pages.join(found, "id"), "cycle-members")
    groups = found.groupBy("member").agg(F.min("url").alias("group_id"), F.count("*").alias("n_pages"))
    grouped = fs.written(found.join(groups, "member").drop("member"), "link-cycles")
    ends = [grouped.select(F.col("id").alias(c), F.col("group_id").alias(f"{c}_group")) for c in "ab"]
    across = graph.links.join(ends[0], "a").join(ends[1], "b").filter("a_group <> b_group")
    n_out = across.groupBy(F.col("a_group").alias("group_id")).agg(F.count("*").alias("n_out"))
    n_in = across.groupBy(F.col("b_group").alias("group_id")).agg(F.count("*").alias("n_in"))
    return grouped.join(n_in, "group_id", "left").join(n_out, "group_id", "left").select(
        "url", "site", "group_id", "n_pages", F.coalesce("n_in", F.lit(0)).alias("n_in"),
        F.coalesce("n_out", F.lit(0)).alias("n_out"))
