from collections import Counter

import numpy as np
import pytest
import xxhash

from sitegraph.llm import embeddings, simhash
from sitegraph.llm.components import connected_components

LAST = 2**63 - 1


def groups(linked: np.ndarray) -> list[set[int]]:
    """Connected groups of a boolean matrix, by walking it."""
    left, found = set(range(len(linked))), []
    while left:
        todo, group = [left.pop()], set()
        while todo:
            group.add(at := todo.pop())
            more = set(np.flatnonzero(linked[at]).tolist()) & left
            left -= more
            todo += more
        found.append(group)
    return found


def slow_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_groups_equal_brute_force(docs, rows):
    prints = simhash.with_fingerprint(docs.select("doc_id", "text"), "text", 3).drop("text").cache()
    got = Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"])
                  for r in simhash.near_duplicate_groups(prints).collect())
    values = [slow_fingerprint(t) for _, t, *_ in rows]
    linked = np.array([[(a ^ b).bit_count() <= 2 for b in values] for a in values])
    want = Counter()
    for group in groups(linked):
        ids = [rows[i][0] for i in group if rows[i][0] is not None]
        want.update((rows[i][0], values[i], min(ids, default=None)) for i in group)
    assert got == want


@pytest.mark.parametrize("part_rows", [simhash.PART_ROWS, 3])
def test_links_reach_across_tiles_and_their_parts(spark, monkeypatch, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.int64)
    chain = np.concatenate([base, base ^ 3, base ^ 15, base ^ (1 << 40), base ^ (7 << 20)])
    prints = spark.createDataFrame([(int(x),) for x in np.unique(chain)], "fingerprint long")
    got = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(prints, 2)).collect()}
    values = np.unique(chain)
    for group in groups(np.bitwise_count(values[:, None] ^ values[None]) <= 2):
        if len(group) > 1:
            assert {got[int(values[i])] for i in group} == {int(values[min(group)])}


def test_one_row_of_each_group_stays(docs, rows, no_docs):
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    values = [slow_fingerprint(t) for _, t, *_ in rows]
    linked = np.array([[(a ^ b).bit_count() <= 2 for b in values] for a in values])
    first = Counter(min((rows[i][0] for i in g), key=lambda x: LAST if x is None else x) for g in groups(linked))
    assert Counter(r["doc_id"] for r in kept.collect()) == first
    assert simhash.keep_one_of_each_group(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 90)] + [(5, 5), (None, 3), (8, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 90)}


def test_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 60)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = base[:40] + rng.normal(size=(40, 16)) * np.linspace(0, 0.8, 40)[:, None]
    vectors = [*np.concatenate([base, near, base[:5], base[:5] * 3]).astype(np.float32).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1e-30] * 16, [1e30] * 16]
    rows = list(enumerate(vectors + odd)) + [(3, vectors[3]), (None, vectors[4])]
    got = Counter(map(tuple, embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()))
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([rows[i][1] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    want = Counter((i, 0, i, True) for n, (i, _) in enumerate(rows) if n not in usable)
    for group in groups(linked):
        least = min(rows[usable[i]][0] for i in group if rows[usable[i]][0] is not None)
        want.update((rows[usable[i]][0], int(linked[i].sum()) - 1, least, rows[usable[i]][0] == least) for i in group)
    assert got == want


@pytest.mark.parametrize("size", [3, 24, 1500])
def test_quantised_products_miss_no_pair(size):
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(300, size))
    unit[150:] = unit[:150] + rng.normal(size=(150, size)) * 0.5
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosines = unit @ unit.T
    small = embeddings.quantised(unit)
    for threshold in (0.85, 0.9, 1.0, *cosines[range(150), range(150, 300)][:20]):
        likely = np.concatenate([found for _, found in embeddings._possible(small, small, False, threshold)])
        assert likely[cosines >= threshold].all()
        assert not likely[cosines < threshold - 0.05].any()
        rows, columns = embeddings.with_partners(small, small, True, threshold)
        near = np.triu(cosines >= threshold, 1)
        assert rows[near.any(1)].all() and columns[near.any(0)].all()
