"""Ranks and cycles of made-up sites against a linear system and a plain search."""

import datetime
import random

import numpy as np
import pytest

from sitegraph.operators import site_graph
from sitegraph.sources.tables import WEB_RESPONSES

DAY = datetime.datetime(2026, 3, 1)


def made_up_links():
    """Pages of two sites and what they link to: a long ring with ways in and out, pages
    without links, links to themselves, repeats, and links to missing pages and the other site."""
    rng = random.Random(8)
    links = {f"http://a.test/{i}": [f"/{(i + 1) % 30}"] for i in range(30)}
    links |= {f"http://a.test/in{i}": ["/3", f"/in{i + 1}", "/3"] for i in range(3)}
    links["http://a.test/7"] += ["/out", "/7", "http://b.test/0", "/missing"]
    links |= {"http://a.test/out": [], "http://a.test/alone": ["#top"]}
    links |= {f"http://b.test/{i}": [f"/{rng.randrange(15)}" for _ in range(rng.randrange(4))] for i in range(12)}
    return links


@pytest.fixture(scope="module")
def graph(spark):
    rows = [(u, 200, "text/html", None, "".join(f'<a href="{h}">x</a>' for h in hrefs).encode(), DAY)
            for u, hrefs in made_up_links().items()]
    # Another spelling of a page, whose links don't count, and responses that are no pages.
    rows += [("http://a.test:80/5", 200, "text/html", None, b'<a href="/alone">x</a>', DAY),
             ("http://a.test/missing", 404, "text/html", None, b"", DAY), ("http://a.test/x.css", 200, "text/css", None, b"", DAY)]
    return site_graph.site_graph(spark.createDataFrame(rows + rows[:4], WEB_RESPONSES))


@pytest.fixture(scope="module")
def plain():
    """Each page's distinct partners on its own site."""
    pages = made_up_links()
    return {u: {t for h in hrefs if (t := u.rsplit("/", 1)[0] + h if h[0] == "/" else h) in pages and t != u and t[:13] == u[:13]}
            for u, hrefs in pages.items()}


@pytest.mark.parametrize(("rows_at_once", "damping"), [(site_graph.ROWS_AT_ONCE, 0.85), (0, 0.3)])
def test_ranks_solve_the_linear_system(graph, plain, monkeypatch, rows_at_once, damping):
    monkeypatch.setattr(site_graph, "ROWS_AT_ONCE", rows_at_once)
    urls = {r["id"]: r["url"] for r in graph.pages.collect()}
    ranks = {urls[r["id"]]: r["rank"] for r in site_graph.page_ranks(graph, damping).collect()}
    assert ranks.keys() == plain.keys()
    for site in ("http://a.test", "http://b.test"):
        pages = [u for u in plain if u.startswith(site)]
        n = len(pages)
        moves = np.array([[(v in plain[u]) / len(plain[u]) if plain[u] else 1 / n for u in pages] for v in pages])
        want = np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))
        assert np.allclose([ranks[u] for u in pages], want, rtol=1e-7)


@pytest.mark.parametrize("rows_at_once", [site_graph.ROWS_AT_ONCE, 0])
def test_cycles_equal_mutual_reach(graph, plain, monkeypatch, rows_at_once):
    monkeypatch.setattr(site_graph, "ROWS_AT_ONCE", rows_at_once)

    def reached(start):
        seen, todo = {start}, [start]
        while todo:
            new = plain[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    reach = {u: reached(u) for u in plain}
    group = {u: min(v for v in reach[u] if u in reach[v]) for u in plain}
    across = [(group[u], group[v]) for u in plain for v in plain[u] if group[u] != group[v]]
    want = {(u, u.split("/")[2], g, list(group.values()).count(g), sum(b == g for _, b in across), sum(a == g for a, _ in across))
            for u, g in group.items()}
    assert set(map(tuple, site_graph.link_cycles(graph).collect())) == want


def test_pages_count_their_inbound_links(graph, plain):
    got = {r["url"]: r["n_in"] for r in site_graph.ranked_pages(graph).collect()}
    assert got == {u: sum(u in targets for targets in plain.values()) for u in plain}
