"""URL filtering: written rules first, a character language-model ratio for the rest.

Two Markov models learn how accepted and rejected URLs are spelled, from the
URLs that the rules decide.  A character's probability after its last three
characters leans on the one after two, and so on, as far as the longer context is
rare.  A URL is judged by the mean log-likelihood difference per character,
against the level that parts the two groups.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegraph.llm.common import ascii_lower, broadcast_within, read, saved

ALLOW, BLOCK = "allow", "block"
# What to do with a host, its subdomains and the paths below a path.
RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

CONTEXT = 3
# How many uses of a context outweigh the shorter one.
SMOOTHING = 5.0
# Characters that are told apart; digits count as one, all others as another.
ALPHABET = 45
GRAMS_TO_BROADCAST = 1_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case, port included) and path; both empty if the url
    is null or has no ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``length, rule, verdict``; null if none does."""
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in rules
    ]
    return F.array_max(F.array_compact(F.array(*fits)))


def _grams(url: Column) -> Column:
    """Every character of ``url`` and its end, each after its context."""
    plain = F.regexp_replace(ascii_lower(F.coalesce(url, F.lit(""))), "[0-9]", "0")
    plain = F.regexp_replace(plain, r"[^a-z0./:?=&%#_+,;@-]", "~")
    padded = F.concat(F.lit("^" * CONTEXT), plain, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(plain) + 1), lambda i: F.substring(padded, i, CONTEXT + 1))


def gram_scores(urls: DataFrame) -> DataFrame:
    """``gram, score``: how much likelier its last character is in accepted URLs.

    ``urls`` has ``grams`` and the ``verdict`` of a rule or null.  Every gram of
    ``urls`` gets a score, so none is missing when they are summed up.
    """
    counts = urls.select(F.explode("grams").alias("gram"), "verdict").groupBy("gram").agg(
        *(F.count(F.when(F.col("verdict") == v, 1)).cast("double").alias(v) for v in (ALLOW, BLOCK))
    )
    counts = saved(counts, "gram-counts")
    totals = counts.agg(F.sum(ALLOW), F.sum(BLOCK)).first()

    def log_likelihood(verdict: str, total: float) -> Column:
        chance = F.lit(1.0 / ALPHABET)
        for length in range(CONTEXT + 1):
            gram = F.substring("gram", CONTEXT + 1 - length, length + 1)
            context = F.substring("gram", CONTEXT + 1 - length, length)
            uses = F.sum(verdict).over(Window.partitionBy(gram))
            of_context = F.sum(verdict).over(Window.partitionBy(context)) if length else F.lit(total or 0.0)
            chance = (uses + SMOOTHING * chance) / (of_context + SMOOTHING)
        return F.log(chance)

    score = log_likelihood(ALLOW, totals[0]) - log_likelihood(BLOCK, totals[1])
    return saved(counts.select("gram", score.alias("score")), "gram-scores")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``verdict`` is the longest fitting rule's.  Without one it is ``allow`` if the
    ``score``, the mean log-likelihood difference per character, reaches the
    level that parts the URLs allowed and blocked by rules.  If the rules leave
    one of the two groups empty there is nothing to learn from, and URLs without
    a rule are allowed.  A null url counts as an empty one.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host.alias("host"),
                        path.alias("path"))
    urls = urls.withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), rules))
    urls = saved(urls.select("row", "page_id", "host", "path", "by_rule.rule", "by_rule.verdict",
                             _grams(F.col("url")).alias("grams")), "urls")
    scores = gram_scores(urls)
    scores = broadcast_within(scores, scores.count(), GRAMS_TO_BROADCAST)
    judged = (
        urls.select("row", "verdict", F.explode("grams").alias("gram")).join(scores, "gram")
        .groupBy("row", "verdict").agg(F.avg("score").alias("score"))
    )
    judged = saved(judged, "url-scores")
    level = F.lit(_level(judged)).cast("double")
    own = F.when(F.col("score") >= F.coalesce(level, F.col("score")), ALLOW).otherwise(BLOCK)
    return urls.drop("grams").join(judged.select("row", "score"), "row").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score"
    )


def _level(judged: DataFrame) -> float | None:
    """The score that as many spreads part from either group's mean."""
    found = {
        r["verdict"]: (r["mean"], r["spread"] or 0.0)
        for r in judged.where("verdict is not null").groupBy("verdict")
        .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()
    }
    if len(found) < 2:
        return None
    (high, above), (low, below) = found[ALLOW], found[BLOCK]
    return (high + low) / 2 if above + below == 0 else (high * below + low * above) / (above + below)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by its address."""
    return judge_urls(read(spark, tables_dir, "pages")).drop("score")
