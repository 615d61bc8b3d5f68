"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

import pytest

from sitegraph.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, usual=10):
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best is not None and words[best] >= usual * n else None
    for word, n in words.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        yield word, forms[word], root, n, len(near[word]), words.get(forms[word])


def made_up_words():
    rng = random.Random(4)
    stems = ["".join(rng.choices("abé", k=rng.randint(3, 14))) for _ in range(40)] + ["aaaaaaaaaa", "ababababab", "ÿ" * 9]
    words = {w: rng.choice([1, 5, 60, 4000]) for w in stems}
    for stem in stems:
        for _ in range(12):
            at, letter = rng.randint(0, len(stem)), rng.choice("abcé")
            words[stem[:at] + letter * rng.randint(0, 1) + stem[at + rng.randint(0, 1) :]] = rng.randint(1, 600)
    return {w: n for w, n in words.items() if w}


@pytest.mark.parametrize("together", [spelling.WORDS_TO_COMPARE, 3])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "WORDS_TO_COMPARE", together)
    words = made_up_words()
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    assert Counter(map(tuple, spelling.spelling_variants(table).collect())) == Counter(plain_variants(words))


@pytest.mark.parametrize("at_once", [spelling.WORDS_AT_ONCE, 10])
def test_words_are_counted_over_whole_texts(docs, rows, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)
    texts = [t or "" for _, t, *_ in rows]
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs, 4, 2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 4 and n >= 2}


def test_odd_characters_part_words():
    assert spelling.spaced_words("Ünd×ÿ Straße\U0001f600aŁb\x85A-Z") == "Ünd×ÿ straße a b a z".encode("latin-1")


def test_no_words(no_docs):
    assert spelling.document_spellings(no_docs).count() == 0
