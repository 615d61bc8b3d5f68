"""Secrets in texts: a scanner, and a random forest that removes its false alarms.

The scanner reports every long string that could be a key, a token or a password,
and whatever a text assigns to one of these, however short or plain.
A random forest then judges each finding by its length, the changes between kinds
of characters, the share of dictionary words in it, where the document comes from
and the words beside it.  It learns from findings whose form leaves no doubt, and from
made-up assignments: passwords and keys of many kinds, and the prose and program text that
also follows such names.
"""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import KEY, read, replace_spans, saved, with_key

# Strings with a digit or a capital after a small letter, and long ones in capitals.
FINDING = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_-]{12,}={0,2}"
    r"|[A-Z]{16,}(?![A-Za-z0-9+/_-]))"
)
# Names joined from words, such as camelCase ones and paths of them.
JOINED_WORDS = re.compile(r"[+/_-]*(?:[A-Z]*[a-z]{3,}[+/_-]*)++")
# Plain words are no findings; one in so many is an example of a false alarm to learn from.
LONG_WORD, WORDS_PER_EXAMPLE = re.compile(r"\b[a-z]{12,}\b"), 500
# Key ids whose prefix and length are published by those who issue them.
ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{20,}")
SECRET_NAME = r"(?:password|passwd|passphrase|pwd|secret|token|(?:api|access|secret|private)[_-]?key|credential)s?"
NAMED = re.compile(rf"(?i){SECRET_NAME}[\"']?\s*(?:=>|:=|[:=])\s*[\"']?$")
# An assignment is found by its sign, which texts hold less often than letters.
SIGN, NAME_CHARS = re.compile(r"=>|:=|[:=]"), 64
NAME = re.compile(rf"(?i)(?:{SECRET_NAME}|keys?)[\"']?\s*$")
# A value is what its quotes enclose, or else reaches to the next space, quote or
# parameter of an address, without the punctuation that follows it.  On the next
# line it is a value only if it is not itself a name that something is assigned to.
VALUE = re.compile(
    r"""(?:[^\S\n]*+|\s*+(?![\w.-]++["']?\s*[:=]))(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'"""
    r"""|["']?(?P<bare>(?:(?!&[\w.-]+=)[^\s"'<>])*(?!&[\w.-]+=)[^\s"'<>,;.)\]}]))"""
)
HINTS = re.compile(r"(?i)passw|pwd|secret|token|key|credential|auth|bearer")
SAMPLES = re.compile(r"(?i)test|example|sample|fixture|mock|docs?/")
# Names that lead to other names, calls and places to fill in.
CODE = re.compile(r"[A-Za-z_]\w*(?:(?:\.|::|->)[A-Za-z_]|[(\[]).*|[$<{%].*")
GOES_ON = re.compile(r"[ ]+[^\W\d_A-Z]+\b")
BESIDE = 24

# Findings to learn from, and words in the dictionary: the most frequent ones.
LABELLED_FINDINGS = 20_000
MADE_UP_FINDINGS = 6_000
DICTIONARY_WORDS = 5_000
# Ordinary words for made-up texts, known even where the texts are too few to tell.
WORDS = """about account after all and any are ask back been before both button call can change check code come
connect could day each email enter every fail field file find first for form from get give good has have her here his how if
into its just know last left like line link list log long look made make may menu more must name need new next
none not now off old one only open option other our out page part people place point press read require reset right same
save say see send set she should show sign site some stand start stay still stop store take tell text than that the
their them then there they thing this time too turn two type under use user value very want was way well were what
when where which who why will with word work would write year yes you your""".split()
TREES, DEPTH, SEED = 30, 6, 17

FINDINGS = "place long, digest long, doc_id long, path string, start long, end long, value string, before string, after string, label int, example boolean"
FEATURES = ("length", "changes", "entropy", "digits", "capitals", "dictionary", "sample_path", "named", "hinted", "quoted", "code", "goes_on")


def label_by_form(value: str, before: str) -> int | None:
    """1 for a secret beyond doubt, 0 for a false alarm beyond doubt, else None."""
    if ISSUED.fullmatch(value):
        return 1
    if not NAMED.search(before) and (value.isdigit() or JOINED_WORDS.fullmatch(value) or re.fullmatch(r"[\d/_-]+", value)):
        return 0
    return None


def candidates(text: str) -> Iterator[tuple[int, int, int | None, bool]]:
    """``start, end, label, example`` of each finding in ``text``, and of the plain
    words that are only examples to learn from."""
    # A value may hold signs; only a password or token within that of a mere key is one of its own.
    assigned, reach = {}, {True: 0, False: 0}
    for sign in SIGN.finditer(text):
        name = NAME.search(text[max(0, sign.start() - NAME_CHARS) : sign.start()])
        if not name or sign.start() < reach[True]:
            continue
        before = name[0] + sign[0]
        named = bool(NAMED.search(before))
        if (named or sign.start() >= reach[False]) and (value := VALUE.match(text, sign.end())):
            start, end = value.span(value.lastgroup)
            assigned[start, end] = label_by_form(text[start:end], before)
            reach[named] = end
    yield from ((*span, label, False) for span, label in assigned.items())
    # What lies in an assigned value is no finding of its own, unless it is surely a secret.
    starts = [start for start, _ in sorted(assigned)]
    ends = [0, *accumulate((end for _, end in sorted(assigned)), max)]
    for pattern in (FINDING, LONG_WORD):
        for match in pattern.finditer(text):
            start, end = match.span()
            example = pattern is LONG_WORD
            if example and zlib.crc32(match[0].encode()) % WORDS_PER_EXAMPLE:
                continue
            label = label_by_form(match[0], text[max(0, start - BESIDE) : start])
            if (start, end) not in assigned and (label == 1 or ends[bisect(starts, start)] < end):
                yield start, end, label, example


def made_up_findings(seed: int = SEED, n: int = MADE_UP_FINDINGS) -> Iterator[tuple[str, str, str, int]]:
    """``value, before, after, label`` of ``n`` findings to learn from, half of them secrets."""
    rng = random.Random(seed)
    letters, signs = string.ascii_letters + string.digits, "!#$%&*+-_@?"

    def chars(kind: str, least: int, most: int) -> str:
        return "".join(rng.choices(kind, k=rng.randint(least, most)))

    def unheard() -> str:
        return "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))

    secret = [
        lambda: chars("0123456789abcdef", 8, 48), lambda: chars(letters, 8, 44), lambda: chars(letters + signs, 6, 20),
        lambda: chars(string.ascii_letters, 10, 30), lambda: chars(string.digits, 4, 9),
        lambda: "".join(rng.choice((unheard, lambda: rng.choice(WORDS)))() for _ in range(rng.randint(3, 5))),
        lambda: unheard().title() + chars(string.digits + signs, 1, 5),
    ]
    name = [lambda: rng.choice(WORDS), lambda: f"{rng.choice(WORDS)}_{rng.choice(WORDS)}", lambda: rng.choice(WORDS).upper(), unheard]
    code = [
        lambda: ".".join(rng.choice(name)() for _ in range(rng.randint(2, 3))), lambda: f"{rng.choice(name)()}({rng.choice(name)()}",
        lambda: f"{rng.choice(name)()}.{rng.choice(name)()}({rng.choice(name)()}", lambda: f"{rng.choice(name)()}[{rng.choice(name)()}",
        lambda: f"${{{rng.choice(name)()}", lambda: f"<{rng.choice(name)()}",
    ]
    for i in range(n):
        prose = " ".join(rng.choices(WORDS, k=4))
        before = rng.choice(["", prose + " "]) + rng.choice(["password", "passwd", "Password", "secret", "token", "api_key", "access-key", "pwd"])
        before += rng.choice([": ", ":", "=", " = ", " := "])
        after = rng.choice(["", "\n", ". ", ", ", "; ", f" {prose}", "&page=2"])
        kind = rng.random()
        if i % 2:
            value, quote = rng.choice(secret)(), rng.choice(["", "", "'", '"'])
            if kind < 0.1:
                value, quote = " ".join(rng.choices([*WORDS, unheard()], k=rng.randint(2, 4))), '"'
            before, after = before + quote, quote + after
        elif kind < 0.4:
            value, after = rng.choice([rng.choice(WORDS), rng.choice(WORDS) + rng.choice(WORDS)]), rng.choice([f" {prose}"] * 4 + [after])
        elif kind < 0.8:
            value, after = rng.choice(code)(), rng.choice([")", "]", "\n", "", ") ", " "])
        else:
            # Without a name it is as likely a checksum or an id.
            value, before = rng.choice(secret[:4])(), rng.choice([f"{prose} ", f"{prose}: ", "Bearer ", "id="])
        yield value, before[-BESIDE:], after[:BESIDE], i % 2


def scan(docs: DataFrame) -> DataFrame:
    """All findings in ``docs`` (``doc_id, path, text``), places in code points.

    ``place`` and ``digest`` are the document's key.  Each document also has one row without a ``value``, so that those without
    findings can be told.  An ``example`` is a plain word to learn from and no finding.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FINDINGS.split(", ")]
        kinds = [*[pa.int64()] * 3, pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3, pa.int32(), pa.bool_()]
        for batch in batches:
            found = []
            for *own, text in zip(*(batch[c].to_pylist() for c in (*KEY, "doc_id", "path", "text"))):
                text = text or ""
                found.append((*own, *[None] * 7))
                for start, end, label, example in candidates(text):
                    found.append((*own, start, end, text[start:end], text[max(0, start - BESIDE) : start],
                                  text[end : end + BESIDE], label, example))
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    keyed = with_key(docs, "text", "path")
    return keyed.select(*KEY, "doc_id", "path", "text").mapInArrow(find, FINDINGS)


def dictionary(docs: DataFrame) -> frozenset[str]:
    """The most frequent words of three to eight letters, counted over all texts, and :data:`WORDS`."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    words = words.where(F.length("word").between(3, 8)).groupBy("word").count()
    top = words.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return frozenset([*WORDS, *(r["word"] for r in top.collect())])


def _in_dictionary(value: str, known: frozenset[str]) -> float:
    """The share of ``value`` that dictionary words cover, longest first from the left."""
    text, at, covered = value.lower(), 0, 0
    while at < len(text):
        step = next((n for n in range(8, 2, -1) if text[at : at + n] in known), 0)
        covered += step
        at += step or 1
    return covered / max(1, len(text))


def features(value: str, before: str, after: str, path: str | None, known: frozenset[str]) -> tuple[float, ...]:
    """What the forest sees of a finding, in the order of :data:`FEATURES`."""
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    size = len(value)
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    return (
        float(size),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        entropy,
        kinds.count("9") / size,
        kinds.count("A") / size,
        _in_dictionary(value, known),
        float(bool(SAMPLES.search(path or ""))),
        float(bool(NAMED.search(before))),
        float(bool(HINTS.search(before) or HINTS.search(after))),
        float(before[-1:] in ("'", '"') and before[-1:] == after[:1]),
        float(bool(CODE.fullmatch(value))),
        float(bool(GOES_ON.match(after)) and value.isalpha()),
    )


def with_features(findings: DataFrame, known: frozenset[str]) -> DataFrame:
    """``findings`` with the vector ``features``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(*(batch[c].to_pylist() for c in ("value", "before", "after", "path")))
            columns = zip(*(features(*x, known) for x in inputs)) if len(batch) else [[]] * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.float64()) for c in columns)], names=[*batch.schema.names, *FEATURES]
            )

    numbers = findings.mapInArrow(add, f"{FINDINGS}, {', '.join(f'{f} double' for f in FEATURES)}")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(numbers).drop(*FEATURES)


def examples(spark: SparkSession) -> DataFrame:
    """:func:`made_up_findings` as findings."""
    rows = [(i, i, i, None, 0, 0, value, before, after, label, True) for i, (value, before, after, label) in enumerate(made_up_findings())]
    return spark.createDataFrame(rows, FINDINGS)


def train(labelled: DataFrame) -> RandomForestClassificationModel:
    """A forest from at most :data:`LABELLED_FINDINGS` findings (``features, label``),
    each value once.  Both labels must occur."""
    once = labelled.groupBy("value").agg(F.min_by("features", "start").alias("features"), F.max("label").alias("label"))
    sample = saved(once.orderBy(F.xxhash64("value"), "value").limit(LABELLED_FINDINGS).select("features", "label"), "labelled")
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(sample)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The findings in ``docs`` (``doc_id, path, text``) with ``secret``, true or false.

    A finding whose form leaves no doubt keeps that verdict, the forest decides
    on all others, those assigned to a password or token included.  Null
    texts are empty, a null path says nothing.  As in :func:`scan`, each document
    has one row without a ``value``, where ``secret`` is null.
    """
    scanned = saved(scan(docs), "findings")
    bare = scanned.where("value is null").withColumn("secret", F.lit(None).cast("boolean"))
    known = dictionary(docs)
    judged = with_features(scanned.where("value is not null"), known)
    made_up = with_features(examples(docs.sparkSession), known)
    model = train(made_up.unionByName(judged.where("label is not null")))
    judged = model.transform(judged.where("not example")).withColumn("secret", F.coalesce("label", "prediction") == 1)
    return bare.unionByName(judged.select(bare.columns))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``.

    No row goes; ``source`` is taken as the path, ``n_chars`` follows the text.
    """
    found = find_secrets(docs.select("doc_id", F.col("source").alias("path"), "text"))
    spans = found.where("secret").groupBy(F.col("place").alias(KEY[0]), F.col("digest").alias(KEY[1])).agg(
        F.collect_set(F.struct("start", "end", F.lit("[SECRET]").alias("label"))).alias("__spans"))
    marked = with_key(docs, "text", "source").join(saved(spans, "secrets"), KEY, "left")
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(replace_spans(F.col("text"), F.col("__spans")))
    n_chars = F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return marked.withColumn("text", text).withColumn("n_chars", n_chars).select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings and secrets of every document; ``secrets`` lists their places."""
    docs = read(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("path"), "text")
    found = find_secrets(docs).groupBy("place", "digest", "doc_id").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("rows"),
        F.size(F.collect_set(F.when(F.col("value").isNotNull(), F.struct("start", "end")))).alias("n_findings"),
        F.array_sort(F.collect_set(F.when(F.col("secret"), F.struct("start", "end")))).alias("places"),
    )
    listed = F.transform("places", lambda p: F.concat_ws(":", p["start"].cast("string"), p["end"].cast("string")))
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", F.col("n_findings").cast("long").alias("n_findings"), F.size("places").cast("long").alias("n_secrets"),
        F.array_join(listed, ",").alias("secrets"))
