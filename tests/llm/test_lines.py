"""Removal of repeated lines against a dictionary of all lines."""

import random
from collections import Counter, defaultdict

import pytest

from sitegraph.llm import lines

LAST = 2**63 - 1
SCHEMA = "doc_id long, text string, n_lines int, kept string"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def made_up_rows():
    rng = random.Random(9)
    common = [f"shared line {i} " + "x" * i for i in range(12)]
    rows = []
    for i in range(60):
        own = [f"own line {i} {j}" for j in range(rng.randint(0, 5))]
        text = rng.choices(common, k=rng.randint(0, 9)) + own + ["short", "", " \tShared LINE 3 xxx\r"]
        rng.shuffle(text)
        rows.append((i, "\n".join(text)))
    # A line at many places of one long document, far apart, and letters that only look alike in lower case.
    long = [f"number {i} of many" for i in range(3000)]
    rows += [(100, "\n".join(long)), (101, "\n".join([*long[:70], "only here, twice", *long[400:], "only here, twice"]))]
    rows += [(102, "ÉCOLE NORMALE"), (103, "école normale"), (104, "École NORMALE"), (105, "écolE normale\n")]
    rows += [(106, None), (107, ""), (108, "\n\n"), (109, "\x85ten chars\x85"), (110, "ten chars"), (None, common[0]), (None, common[1] + "\n" + common[0])]
    return [*rows, rows[3], rows[3], (5, "another text\nwith shared line 5 xxxxx")]


def plain(rows):
    first, holders = {}, defaultdict(set)
    for doc_id, text in rows:
        place = LAST if doc_id is None else doc_id
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), LAST), place)
            holders[key(line)].add(place)
    for doc_id, text in rows:
        own = (text or "").split("\n")
        place = LAST if doc_id is None else doc_id
        kept = [x for x in own if len(key(x)) < 10 or first[key(x)] == place]
        yield doc_id, len(own), len(own) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("common_places", [lines.COMMON_PLACES, 5])
def test_equals_plain_dictionary(spark, monkeypatch, common_places):
    monkeypatch.setattr(lines, "COMMON_PLACES", common_places)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], SCHEMA).repartition(5)
    assert lines.common_lines(lines.hashed_lines(lines.with_key(docs, "text"), 10)).count() == (0 if common_places > 5 else 12)
    assert Counter(map(tuple, lines.without_repeated_lines(docs).collect())) == Counter(plain(rows))


def test_no_rows(no_docs):
    assert lines.without_repeated_lines(no_docs).count() == 0


def test_hashes_are_sorted_once_and_no_python_runs(spark, data_dir):
    docs = lines.with_key(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), "text")
    places = lines.repeated_places(lines.saved(lines.hashed_lines(docs, 10), "lines"))
    plan = places._jdf.queryExecution().executedPlan().toString()
    before_window = plan.partition("Window")[2]
    assert before_window.index("Sort") < before_window.index("Exchange rangepartitioning")
    assert "hashpartitioning" not in before_window.partition("Exchange rangepartitioning")[0]
    assert "Python" not in plan and "Arrow" not in plan
