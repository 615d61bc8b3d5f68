"""Personal data: direct identifiers, and the words that give them away.

Emails, IP addresses, card numbers and phone numbers are found by their form.
Removing them is not enough when a word of the same text is hardly used elsewhere:
it still tells who is meant.  How much a term reveals about an entity is estimated
from the whole corpus.  If ``p`` is the share of the term's documents that mention
the entity, the term gives away ``-log2 P(entity) + log2 p`` of the
``-log2 P(entity)`` bits that name it.  Terms beyond a share of these bits are
removed as well.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import KEY, let, read, replace_spans, running, saved, with_key

# The forms, in the order of the kinds.  Possessive quantifiers and the look
# behind keep the search linear: a match can only begin where its run begins.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
TERM = "term"

# Letters in a term; a name of one letter would be any initial.
TERM_LETTERS = 2
# A term is judged if this many different texts hold it and the entity: every word
# that only one text uses would seem to reveal whomever that text mentions.
MIN_TEXTS = 3
MAX_DISCLOSED = 0.9
TERMS_TO_BROADCAST = 1_000_000


def find_all(text: Column, pattern: str | Column) -> Column:
    """Matches of ``pattern`` as ``start, end, value`` (code points, end exclusive)."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def placed(values: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        ends = running(F.zip_with(between, values, lambda b, v: (F.length(b) + F.length(v)).cast("long")))
        return let(ends, lambda e: F.transform(values, lambda v, i: F.struct(
            (F.get(e, i) - F.length(v)).alias("start"), F.get(e, i).alias("end"), v.alias("value"))))

    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return let(found, lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(none))


def _checked(kind: str) -> Callable[[Column], Column]:
    """Whether a match of the kind's form is one."""
    return lambda span: _valid(kind, span["value"])


def _ranked(rank: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value")
    )


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers of ``text``, ordered by
    start and then kind, as ``start, rank, end, value``."""
    found = [
        F.transform(F.filter(find_all(text, pattern), _checked(kind)), _ranked(rank))
        for rank, (kind, pattern) in enumerate(KINDS.items())
    ]
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    """The different words of ``text``, in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def revealing_terms(
    docs: DataFrame, mentions: DataFrame, n_docs: int, max_disclosed: float, min_letters: int, min_texts: int
) -> DataFrame:
    """The document's key and ``term`` for its words that give away too much of an entity in it.

    ``docs`` has :data:`KEY` and ``text``, ``mentions`` the key and ``value``, one row
    per document and entity.
    """
    by_text = mentions.groupBy("value", KEY[1]).agg(F.count("*").alias("n"))
    named = by_text.groupBy("value").agg(
        F.sum("n").alias("mentions"), F.count("*").alias("texts"), F.bit_xor(F.xxhash64(KEY[1])).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), KEY[1])).alias("b")).where(F.col("texts") >= min_texts)
    # Entities of the same texts are given away by the same terms, so one stands for all,
    # however many addresses a log and its copies hold.
    named = saved(named.groupBy("mentions", "texts", "a", "b").agg(F.min("value").alias("value")).select(
        "value", "mentions"), "entities")
    # Rows with the same key are one text, so they count together.
    mentions = saved(mentions.join(named, "value").groupBy(*KEY, "value", "mentions").agg(F.count("*").alias("n")), "mentions")
    held = docs.join(mentions.select(*KEY).distinct(), KEY, "left_semi")
    held = held.select(*KEY, F.explode(_words(F.col("text"))).alias("term")).where(F.length("term") >= min_letters)
    words = saved(held.distinct(), "words")
    pairs = mentions.join(words, KEY).groupBy("value", "mentions", "term", KEY[1]).agg(F.sum("n").alias("n"))
    pairs = pairs.groupBy("value", "mentions", "term").agg(F.sum("n").alias("together"), F.count("*").alias("texts"))
    bits = F.log2(F.lit(float(max(n_docs, 1))) / F.col("mentions"))

    def reveals(uses: str) -> Column:
        share = F.least(F.col("together") / F.col(uses), F.lit(1.0))
        return (bits > 0) & (bits + F.log2(share) >= max_disclosed * bits)

    # At least as many documents use a term as do so and mention any entity.  Most
    # terms reveal too little by that count alone and need no search.
    with_any = words.groupBy("term").agg(F.count("*").alias("with_any"))
    likely = pairs.where(F.col("texts") >= min_texts).join(with_any, "term")
    likely = saved(likely.where(reveals("with_any")), "term-pairs")
    terms = saved(likely.select("term").distinct(), "terms")
    uses = docs.select(F.explode(_words(F.col("text"))).alias("term"))
    if terms.count() <= TERMS_TO_BROADCAST:
        uses = uses.join(F.broadcast(terms), "term").groupBy("term").agg(F.count("*").alias("uses"))
    else:
        uses = uses.groupBy("term").agg(F.count("*").alias("uses")).join(terms, "term")
    revealing = saved(likely.join(uses, "term").where(reveals("uses")).select("value", "term"), "revealing-terms")
    of_entities = words.join(revealing, "term").join(mentions.select(*KEY, "value"), [*KEY, "value"], "left_semi")
    return of_entities.select(*KEY, "term").distinct()


def find_personal_data(
    docs: DataFrame, max_disclosed: float = MAX_DISCLOSED, min_letters: int = TERM_LETTERS, min_texts: int = MIN_TEXTS
) -> DataFrame:
    """Spans of personal data in ``docs`` (``doc_id``, ``text``).

    One row per row of ``docs``: ``row`` (its number), ``doc_id``, ``identifiers`` and
    ``terms``, arrays of ``start, rank, end, value`` in code points, end exclusive.
    A term's rank follows those of :data:`KINDS`; terms never overlap an
    identifier.  Null texts are empty; repeated rows count each.

    A term goes if it gives away more than ``max_disclosed`` of what names an entity.  Words of
    fewer than ``min_letters`` letters stay, and so do those that fewer than ``min_texts``
    different texts hold together with the entity: a name used once or twice is missed.
    """
    keyed = with_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text")
    spans = saved(keyed.select(
        F.monotonically_increasing_id().alias("row"), *KEY, "doc_id", identifiers(F.col("text")).alias("identifiers")
    ), "identifiers")
    mentions = spans.select(*KEY, F.explode(F.array_distinct("identifiers.value")).alias("value"))
    revealing = revealing_terms(keyed, mentions, spans.count(), max_disclosed, min_letters, min_texts)
    # Terms are letters only, so they stand for themselves in a pattern.
    patterns = saved(revealing.groupBy(*KEY).agg(F.concat(
        F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.collect_set("term"), "|"), F.lit(r")(?!\p{L})")
    ).alias("pattern")), "patterns")
    placed = F.transform(find_all(F.col("text"), F.col("pattern")), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), t["end"].alias("end"), F.lower(t["value"]).alias("value")))
    terms = saved(keyed.join(patterns, KEY).select(*KEY, placed.alias("terms")).dropDuplicates(KEY), "placed-terms")
    clear = F.filter("terms", lambda t: ~F.exists(
        "identifiers", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,value:string>>")
    return spans.join(terms, KEY, "left").select(
        "row", "doc_id", "identifiers", F.array_sort(F.coalesce(clear, none)).alias("terms")
    )


def sanitized(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, like ``[EMAIL]``; of
    overlapping spans the first names the kind."""
    labels = F.array(*(F.lit(f"[{kind.upper()}]") for kind in [*KINDS, TERM]))
    return replace_spans(text, F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(labels, s["rank"] + 1).alias("label"))))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, [*KINDS, TERM]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, tables_dir, "documents"))

    def counted(rank: int) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["rank"] == rank)).cast("long")

    counts = [counted(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts,
        F.sha2(_listed(F.col("identifiers")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("identifiers", "terms"))).alias("spans"),
    )
