"""Spelling variants: words that differ by one letter, and the usual form of each.

Comparing every word with every other is out of reach.  But one edit leaves one half of
a word as it is.  So each word offers its two halves, and the others the pieces of that
length that begin within one place of there; only words that share a piece are compared.
Where too many share one, the rest of the word is cut in two again: one of these
parts stays as it is as well.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegraph.llm.common import broadcast_within, saved

MIN_LETTERS, MIN_USES = 7, 2
# How much more often the usual form is used than its variant.
USUAL = 10
# Words that share a piece and are compared with each other.
WORDS_TO_COMPARE = 100
GROUPS_TO_BROADCAST = 1_000_000
# Different words that a task counts before it hands the counts on.
WORDS_AT_ONCE = 1_000_000
# Bytes of Latin-1 after lower-casing; words are letters of ASCII and U+00C0 to U+00FF.
GAPS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# The part of the shorter word, from ``start`` to ``stop``, that may differ, and all the rest.
PIECE = ["size", "start", "stop", "rest"]


def spaced_words(text: str | None) -> bytes:
    """``text`` in Latin-1 with A-Z in lower case and a space for all that is in no word.

    Places are those of ``text``.
    """
    return (text or "").encode("latin-1", "replace").lower().translate(GAPS)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES) -> DataFrame:
    """``word, n`` for the words in the ``text`` of ``docs`` that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            counts.clear()
            words, uses = zip(*long) if long else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(uses, pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(spaced_words(text.as_py()).decode("latin-1").split())
            if len(counts) > WORDS_AT_ONCE:
                yield handed_on()
        yield handed_on()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_uses)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: with the first and with the second half of the part that may differ."""
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    halves = F.explode(F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop")))
    cut = rows.select("word", "n", "longer", "size", halves.alias("part")).select("word", "n", "longer", "size", "part.*")
    rest = F.concat(F.left("word", F.col("start")), F.substring("word", F.col("stop") + F.col("longer") + 1, F.length("word")))
    return cut.withColumn("rest", rest)


def shared_pieces(words: DataFrame) -> DataFrame:
    """``word, n, longer`` and :data:`PIECE`: rows with equal pieces are to be compared.

    ``longer`` is 1 where the word is taken as one letter longer than its partner, else 0.
    """
    longer = F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")
    rows = words.select("word", "n", longer).withColumn("size", F.length("word") - F.col("longer")).select(
        "*", F.lit(0).alias("start"), F.col("size").alias("stop"))
    done = []
    while True:
        rows = saved(_halved(rows), "pieces")
        sizes = rows.where(F.col("stop") - F.col("start") > 1).groupBy(*PIECE).agg(F.count("*").alias("words"))
        crowded = saved(sizes.where(F.col("words") > WORDS_TO_COMPARE).drop("words"), "crowded")
        groups = crowded.count()
        if not groups:
            return reduce(DataFrame.unionByName, [*done, rows])
        crowded = broadcast_within(crowded, groups, GROUPS_TO_BROADCAST)
        done.append(rows.join(crowded, PIECE, "left_anti").select(rows.columns))
        rows = rows.join(crowded, PIECE, "left_semi")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for the words that have others one edit away.

    ``words`` has different ``word`` and their ``n``; ``near`` is the most frequent of a word's near ones, the
    first in code-point order if several are.
    """
    pieces = saved(shared_pieces(words), "shared-pieces")
    one = pieces.where("longer = 0").select(*PIECE, F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = pieces.select(*PIECE, "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    # Parts that may differ don't overlap.  A pair counts where the first difference lies.
    here = (F.col("stop") == F.col("size")) | (F.left("a", F.col("stop")) != F.left("b", F.col("stop")))
    once = (F.col("longer") == 1) | (F.col("a") < F.col("b"))
    pairs = one.join(other, PIECE).where(once & here & (F.levenshtein("a", "b", 1) == 1))
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("less"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("less"), F.col("a").alias("near"))))
    found = pairs.select(both.alias("link")).groupBy("link.word").agg(
        F.count("*").alias("n_near"), F.min(F.struct("link.less", "link.near")).alias("top"))
    return found.select("word", "n_near", F.col("top.near").alias("near"), (-F.col("top.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where the forms of forms end.

    Each form is used more often than its word, so there is an end; the way to it halves each time.
    """
    roots = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.drop("moved")


def spelling_variants(words: DataFrame, usual: int = USUAL) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word``, ``n``).

    ``form`` is the near word used most often, if that is at least ``usual`` times as often as the word
    itself, else null; ``root`` is the last one when forms are followed, the word
    itself without any.  Words with the same root are variants of it.
    """
    found = words.join(near_words(words), "word", "left")
    known = F.col("near_n") >= usual * F.col("n")
    found = saved(found.select(
        "word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words in the ``text`` of ``docs``; null texts have none."""
    return spelling_variants(saved(word_counts(docs), "words"))
