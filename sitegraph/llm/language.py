"""Language identification by Bayesian evidence fusion.

What the text looks like is combined with what its markup declares, the suffix of
its address and its host.  The text's likelihoods come from letter trigrams.  How
far a declaration can be trusted, and which languages a suffix and a host tend to,
is counted over the whole input; a host seen rarely leans on its suffix, and a
suffix on all pages.  A text whose letters are far from those of every language
is in none of them, whatever is declared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import read, saved
from sitegraph.llm.url_filter import host_and_path

# A language counts if at least this share of the labelled texts is in it.
LEAST_SHARE = 0.005
# If no text is labelled: undetermined, of which no text is near enough.
NO_LANGUAGES = ("und",)
# A text's trigrams depend on each other; together they count as this many.
MOST_EVIDENCE = 40.0
# Texts that a host or suffix must have before its own counts outweigh the prior.
PRIOR_TEXTS = 10.0
LEAST_CONFIDENCE = 0.5
# How far a text's mean log-likelihood may lie below that of its language's own texts,
# in standard deviations of one trigram, and how much further if it were a single trigram.
FARTHEST, FARTHER_IF_SHORT = 2.0, 4.0
# Addresses, keys and the like, which are in no language and say nothing against one.
CODE = re.compile(r"\S*[\d@/_=&#|]\S*")

# Letters are symbols 1 to 26, bytes of other letters 27 to 63, all else is a gap.
SYMBOLS = bytes(
    b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 + b % 37 if b >= 128 else 0 for b in range(256)
)
GRAMS = 64**3


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the letter trigrams of ``text``; gaps of any length count as one."""
    symbols = np.frombuffer((text or "").lower().encode().translate(SYMBOLS), np.uint8).astype(np.int32)
    symbols = symbols[(symbols > 0) | (np.append(1, symbols[:-1]) > 0)]
    if not symbols.any():
        return np.empty(0, np.int32)
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
    return symbols[:-2] * 4096 + symbols[1:-1] * 64 + symbols[2:]


@dataclass(frozen=True)
class Model:
    """``languages``, and the log-probability of each trigram (rows) in them."""

    languages: tuple[str, ...]
    logs: np.ndarray


def labelled_languages(labelled: DataFrame) -> tuple[str, ...]:
    """The values of ``lang`` that enough texts have, in order; at most 200 can have."""
    counts = labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return tuple(sorted(r["lang"] for r in counts.where(F.col("n") >= LEAST_SHARE * total).collect())) or NO_LANGUAGES


def train(labelled: DataFrame) -> Model:
    """A model from texts with a ``lang``.

    Counts over all rows; what reaches the driver is one number per trigram and
    language, at most ``64 ** 3`` per language.
    """
    languages = labelled_languages(labelled)
    places = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), GRAMS), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang in places:
                    grams, n = np.unique(trigrams(text.as_py()), return_counts=True)
                    totals[places[lang], grams] += n
        lang, gram = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(gram), pa.array(totals[lang, gram])],
                                         names=["lang", "gram", "n"])

    counts = labelled.select("lang", "text").mapInArrow(count, "lang long, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((GRAMS, len(languages)), 0.5)
    table[counts["gram"], counts["lang"]] += counts["n"]
    return Model(languages, np.log(table / table.sum(0)).astype(np.float32))


def own_level(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of a trigram's log-probability in each language,
    over all texts that were counted; a language without texts has no reachable mean."""
    p = np.exp(logs.astype(np.float64))
    # What every trigram has was added to the counts.
    counted = p - p.min(0)
    total = counted.sum(0)
    share = counted / np.where(total > 0, total, 1.0)
    mean = (share * logs).sum(0)
    spread = np.sqrt((share * (logs - mean) ** 2).sum(0))
    return np.where(total > 0, mean, np.inf), spread


def with_likelihoods(docs: DataFrame, text: str, model: Model, clean: re.Pattern | None = None) -> DataFrame:
    """Add ``likelihoods``, one log-likelihood per language; null without letters
    and for texts in none of the languages.

    What ``clean`` matches, such as markup, is no text.  Only ``text`` goes to
    Python and only the numbers come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.logs)
    level, spread = own_level(model.logs)

    def strange(grams: np.ndarray) -> bool:
        means = shared.value[grams].mean(0, dtype=np.float64)
        best = means.argmax()
        return means[best] < level[best] - spread[best] * (FARTHEST + FARTHER_IF_SHORT / len(grams) ** 0.5)

    def score(value: str | None) -> list[float] | None:
        value = clean.sub(" ", value or "") if clean else value
        grams = trigrams(value)
        if not len(grams):
            return None
        if strange(grams):
            words = trigrams(CODE.sub(" ", value))
            if not len(words) or strange(words):
                return None
        return (shared.value[grams].mean(0, dtype=np.float64) * min(len(grams), MOST_EVIDENCE)).tolist()

    @F.arrow_udf("array<double>")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn("likelihoods", scores.asNondeterministic()(F.col(text)))


def _shares(likelihoods: Column, languages: int) -> Column:
    """Likelihoods as probabilities that add up to one; all alike if null."""
    even = F.array(*[F.lit(1.0 / languages)] * languages)
    raised = F.transform(likelihoods, lambda x: F.exp(x - F.array_max(likelihoods)))
    total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
    return F.coalesce(F.transform(raised, lambda x: x / total), even)


def _counts(texts: DataFrame, languages: int, *keys: str) -> DataFrame:
    """How many texts of each key are in each language, by their letters."""
    return texts.groupBy(*keys).agg(F.array(*(F.sum(F.col("shares")[i]) for i in range(languages))).alias("n"))


def _smoothed(n: Column, prior: Column) -> Column:
    total = F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(n, prior, lambda x, p: (x + p * PRIOR_TEXTS) / (total + PRIOR_TEXTS))


def fuse(texts: DataFrame, evidence: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add ``language`` and ``confidence`` to ``texts``.

    ``evidence`` is a written table with the same evidence, from which the priors are
    counted.  Both have ``likelihoods`` and the strings ``declared``, ``suffix`` and ``host``.  A
    null one is a value of its own, so missing evidence says what it usually says.
    Without likelihoods ``language`` is null and ``confidence`` 0.  Equal probabilities
    go to the first language.
    """
    keys, n = ["declared", "suffix", "host"], len(languages)
    texts, evidence = texts.fillna("", keys), evidence.fillna("", keys)
    known = evidence.where("likelihoods is not null").withColumn("shares", _shares(F.col("likelihoods"), n))
    by_host = saved(_counts(known, n, "suffix", "host"), "hosts")
    everywhere = known.agg(*(F.avg(F.col("shares")[i]) for i in range(n))).first()
    overall = F.array(*(F.lit(p if p is not None else 1.0 / n) for p in everywhere))
    by_suffix = by_host.groupBy("suffix").agg(
        F.array(*(F.sum(F.col("n")[i]) for i in range(n))).alias("of_suffix"))
    hosts = saved(by_host.join(by_suffix, "suffix").select(
        "suffix", "host", _smoothed(F.col("n"), _smoothed(F.col("of_suffix"), overall)).alias("prior")), "host-priors")
    # How often each declaration stands on texts of a language, against how often it stands anywhere.
    declared = saved(_counts(known, n, "declared").select("declared", F.zip_with(
        _smoothed(F.col("n"), overall), overall, lambda share, all_texts: share / F.greatest(all_texts, F.lit(1e-9))
    ).alias("trust")), "declared")
    texts = texts.join(hosts, ["suffix", "host"], "left").join(declared, "declared", "left")
    log = [
        F.col("likelihoods")[i] + F.log(F.greatest(F.col("prior")[i], F.lit(1e-9)))
        + F.log(F.greatest(F.col("trust")[i], F.lit(1e-9)))
        for i in range(n)
    ]
    posterior = F.when(F.col("likelihoods").isNotNull(), _shares(F.array(*log), n))
    best = F.array_max("posterior")
    return texts.withColumn("posterior", posterior).withColumns({
        "language": F.when(best.isNotNull(), F.element_at(
            F.array(*map(F.lit, languages)), F.array_position("posterior", best).cast("int"))),
        "confidence": F.coalesce(best, F.lit(0.0)),
    }).drop("likelihoods", "prior", "trust", "posterior")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` whose language is clear, with ``lang`` set to it; the others go.

    ``lang`` is taken as declared and ``source`` as the host.  A document goes if it
    has no letters, is in none of the languages or no language reaches :data:`LEAST_CONFIDENCE`.
    """
    model = train(docs)
    # Written with the whole rows, so that texts are scored once for the statistics and the decision.
    texts = saved(with_likelihoods(docs.select(
        F.struct(*docs.columns).alias("own"), F.col("lang").alias("declared"), F.lit("").alias("suffix"),
        F.col("source").alias("host"),
    ), "own.text", model), "evidence")
    known = fuse(texts, texts, model.languages).where(F.col("confidence") >= LEAST_CONFIDENCE)
    return known.select(F.col("own").withField("lang", F.col("language")).alias("own")).select("own.*")


# Scripts, styles, comments and tags.  One that isn't closed reaches to the end, so no part is read twice.
MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*+>?|&#?\w++;")


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document (``doc_id``) and web page (``page_id``).

    A document declares its ``lang`` and comes from a ``source``; a page declares the
    language of its markup and has a host and its suffix.
    """
    docs = read(spark, tables_dir, "documents")
    model = train(docs)
    host, _ = host_and_path(F.col("url"))
    name = F.regexp_replace(host, ":[0-9]*$", "")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)
    pages = read(spark, tables_dir, "pages").select(
        "page_id", "html", F.lower(declared).alias("declared"), F.substring_index(name, ".", -1).alias("suffix"),
        name.alias("host"),
    )
    docs = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit("").alias("suffix"),
                       F.col("source").alias("host"))
    evidence = with_likelihoods(docs, "text", model).drop("text").unionByName(
        with_likelihoods(pages, "html", model, MARKUP).drop("html"), allowMissingColumns=True)
    evidence = saved(evidence, "likelihoods")
    return fuse(evidence, evidence, model.languages).select(
        "doc_id", "page_id", "host", "declared", "language", "confidence",
        (F.col("confidence") >= LEAST_CONFIDENCE).alias("accepted"),
    )
