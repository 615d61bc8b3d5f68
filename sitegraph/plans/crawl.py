"""Breadth-first crawl as a loop of joins, committed one round at a time.

A crawl starts from a frontier of pending URLs and repeats, until nothing
is pending:

1. take every pending URL of the shallowest depth, or only so many of each site
   (one round; of captured responses, as many rounds as are already certain);
2. skip URLs whose file is already in a given mirror listing, and those that their
   site's robots.txt does not allow, if its rules are given;
3. ask the web for the rest (captured responses, or real HTTP) and write how each
   URL answered;
4. find the same-site links of the stored HTML pages, keep the first discovery of
   each, and drop every URL already known (attempted, pending, or processed by an
   earlier crawl);
5. write the new pending set, then a commit marker for the round.

Everything a round needs is read back from the state folder, so lineage
never grows across rounds and a lost executor only re-runs the current
round.  Rounds without a marker are ignored and overwritten, so a crawl
stopped at any point and resumed gives the same tables as one that ran
through.  The stored documents are written when nothing is left to request.

What a round moves follows the URLs that it handles.  Tables that grow with the whole
crawl are read past a round's URLs, not shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from sitegraph.functions import media, urls
from sitegraph.operators import frontier as fr
from sitegraph.operators import layout, links, responses, robots
from sitegraph.sources import fs
from sitegraph.sources.tables import FRONTIER, OUTCOMES, STORED, spread_over_cores

Fetch = Callable[[DataFrame], DataFrame]

# ``since`` is the round from which a URL was pending.
SINCE = StructField("since", IntegerType())
PENDING = StructType([*FRONTIER.fields, SINCE])
# A round's attempted URLs: how each answered, when, and the body of a document that was requested live.
ATTEMPTS = StructType([*OUTCOMES.fields, SINCE, StructField("round", IntegerType()), StructField("body", BinaryType())])
OUTCOME_COLUMNS = ["url", "site", "depth", "outcome", "status", "media_type"]


@dataclass
class CrawlResult:
    """Tables of a finished crawl, read from its state folder.

    ``attempts`` are the outcomes of this crawl alone with ``round`` and ``since``.
    """

    outcomes: DataFrame
    stored: DataFrame
    attempts: DataFrame
    state_dir: str


# ---------------------------------------------------------------------------
# Where answers come from


class Web(Protocol):
    """What a crawl asks for answers.

    ``most_links`` is a number that no round's links exceed, if there is one.  ``live`` tells
    whether requests reach the sites, so that rounds with a budget must stay apart.
    """

    most_links: int | None
    live: bool

    def answer(self, batch: DataFrame, n_urls: int) -> DataFrame:
        """``batch`` (a frontier of ``n_urls``) with the response columns and ``error``."""

    def links(self, pages: DataFrame, n_pages: int) -> DataFrame:
        """Frontier candidates from stored HTML pages (attempts), with the ``round`` of the page."""

    def documents(self, stored: DataFrame) -> DataFrame:
        """Stored attempts with their ``body``."""


class LiveWeb:
    """URLs are requested when their turn comes.  ``fetch`` is called once for each round."""

    most_links = None
    live = True

    def __init__(self, fetch: Fetch):
        self.fetch = fetch

    def answer(self, batch: DataFrame, n_urls: int) -> DataFrame:
        return self.fetch(batch)

    def links(self, pages: DataFrame, n_pages: int) -> DataFrame:
        return discover(pages.select("url", "site", "depth", "body", "round"))

    def documents(self, stored: DataFrame) -> DataFrame:
        return stored


@dataclass
class CapturedWeb:
    """Captured responses that stand in for the web.

    Rounds only use the narrow tables: ``answers`` (how a request for each key ends) and
    ``edges`` (the same-site links of each page).  ``pages`` holds the bodies, which are
    parsed once for all rounds and read once more when the documents are stored.
    """

    answers: DataFrame
    edges: DataFrame
    pages: DataFrame
    most_links: int | None
    live: ClassVar[bool] = False

    def answer(self, batch: DataFrame, n_urls: int) -> DataFrame:
        found = fr.rows_of(self.answers, batch, n_urls).withColumn("_hit", F.lit(True))
        missing = F.when(F.col("_hit").isNull(), F.lit("not found")).otherwise(F.col("error"))
        return batch.join(found, "url", "left").withColumns(
            {"error": missing, "body": F.lit(None).cast("binary")}).drop("_hit")

    def links(self, pages: DataFrame, n_pages: int) -> DataFrame:
        found = fr.rows_of(self.edges, pages, n_pages).join(pages.select("url", "site", "depth", "round"), "url")
        return found.select(
            F.col("target").alias("url"), "site", (F.col("depth") + 1).cast("int").alias("depth"),
            F.col("url").alias("parent_url"), "pos", "round")

    def documents(self, stored: DataFrame) -> DataFrame:
        return stored.drop("body").join(self.pages.select("url", "body"), "url")


def captured_web(web_responses: DataFrame) -> CapturedWeb:
    """Key captured responses, follow their redirects and find their links, once.

    Bodies that no crawl stores (images, error pages) are dropped before anything moves.
    A redirect answers with the page at its end, whose links are resolved against the
    URL that was requested.
    """
    storable = media.is_ok_status("status") & media.ext_of(media.media_type_of("content_type")).isNotNull()
    web_responses = web_responses.withColumn("body", F.when(storable, F.col("body")))
    keyed = fs.written(responses.ingest_responses(web_responses, responses.PAGE_COLUMNS), "captured")
    chains = responses.redirect_chains(keyed)
    answers = fs.written(responses.fetchable(keyed.drop("body"), chains), "answers")
    columns = ["status", "content_type", "body"]
    plain = keyed.filter(~media.is_redirect("status")).select(F.col("key").alias("url"), *columns)
    pages = plain.unionByName(responses.redirect_answers(keyed, chains, columns)).filter(F.col("body").isNotNull())
    html = spread_over_cores(pages.filter(media.media_type_of("content_type") == media.HTML).withColumnRenamed("url", "page"))
    found = links.page_links(html, "page", keep=["page"]).filter(F.col("source_site") == F.col("target_site"))
    edges = fs.written(found.groupBy(F.col("page").alias("url"), "target").agg(F.min("pos").alias("pos")), "captured-links")
    return CapturedWeb(answers, edges, pages, edges.count())


# ---------------------------------------------------------------------------
# State folder


def _p(state_dir: str, *parts: str) -> str:
    return os.path.join(state_dir, *parts)


def committed_steps(spark: SparkSession, state_dir: str) -> list[int]:
    """Round numbers that have a commit marker."""
    names = fs.child_files(spark, _p(state_dir, "commits"))
    return sorted(int(n[len("step=") :]) for n in names if n.startswith("step="))


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        df = fs.clustered_by(df, partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _write_counted(df: DataFrame, path: str) -> tuple[int | None, int]:
    """Write a frontier or attempts; returns its least depth and number of rows.

    They are read back: a session that has used an ``Observation`` can no longer apply a
    random forest that it trains, as the model then can't be sent to tasks.
    """
    _write(df, path)
    return _extent(_read(df.sparkSession, path, "depth int"))


def _extent(df: DataFrame) -> tuple[int | None, int]:
    """The least depth and the number of rows."""
    return tuple(df.agg(F.min("depth"), F.count(F.lit(1))).first())


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_steps(spark: SparkSession, path: str, schema, steps: list[int]) -> DataFrame:
    if not steps:
        return spark.createDataFrame([], schema)
    paths = [_p(path, f"step={s}") for s in steps]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


def init_state(
    spark: SparkSession,
    state_dir: str,
    pending: DataFrame,
    known: DataFrame | None = None,
    kept_outcomes: DataFrame | None = None,
    files: DataFrame | None = None,
    max_depth: int | None = None,
    site_budget: int | None = None,
    robots_files: DataFrame | None = None,
) -> None:
    """Save a crawl's inputs, unless this state folder already holds them."""
    if fs.exists(spark, _p(state_dir, "settings.json")):
        return
    _write(pending.select(*fr.FRONTIER_COLUMNS, F.lit(0).alias("since")), _p(state_dir, "pending0"))
    if known is not None:
        _write(known.select("url").distinct(), _p(state_dir, "known0"))
    if kept_outcomes is not None:
        _write(kept_outcomes.select(*OUTCOME_COLUMNS), _p(state_dir, "kept_outcomes"))
    if files is not None:
        _write(files.select("site_folder", "dir", "name").distinct(), _p(state_dir, "files"))
    if robots_files is not None:
        _write(robots.robots_rules(robots_files), _p(state_dir, "robots_rules"))
    # Written last: with it, the inputs are complete.
    settings = {"max_depth": max_depth, "site_budget": site_budget, "known": known is not None, "files": files is not None,
                "robots": robots_files is not None}
    fs.write_text(spark, _p(state_dir, "settings.json"), json.dumps(settings))


# ---------------------------------------------------------------------------
# Rounds


def _skip_on_disk(batch: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into URLs to request and URLs whose file exists."""
    pathed = fr.with_paths(batch, "url")
    listed = files.select("site_folder", "dir", F.col("name").alias("base_name"), F.lit(True).alias("_on_disk"))
    marked = pathed.join(listed, ["site_folder", "dir", "base_name"], "left")
    on_disk = marked.filter(F.col("_on_disk").isNotNull()).select(
        "url",
        "site",
        "depth",
        F.lit("already_stored").alias("outcome"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("media_type"),
        "since",
        "round",
    )
    to_fetch = marked.filter(F.col("_on_disk").isNull()).select(*batch.columns)
    return to_fetch, on_disk


def _skip_disallowed(batch: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into URLs to request and URLs that robots.txt forbids."""
    checked = robots.with_permission(batch, rules)
    disallowed = checked.filter(~F.col("permitted")).select("url", "site", "depth", F.lit("disallowed").alias("outcome"), "since", "round")
    return checked.filter("permitted").select(*batch.columns), disallowed


def discover(pages: DataFrame) -> DataFrame:
    """Frontier candidates from stored HTML pages (``url, site, depth,
    body``): same-site link targets, one depth deeper, resolved against
    the requested URL.  Other columns of the page are kept."""
    kept = [c for c in pages.columns if c not in ("url", "site", "depth", "body")]
    renamed = pages.withColumnRenamed("url", "parent_url")
    found = links.page_links(renamed, "parent_url", "body", keep=["parent_url", "site", "depth", *kept])
    same = found.filter(F.col("target").isNotNull() & (F.col("target_site") == F.col("site")))
    return same.select(
        F.col("target").alias("url"),
        "site",
        (F.col("depth") + 1).cast("int").alias("depth"),
        "parent_url",
        "pos",
        *kept,
    )


def with_budget(pending: DataFrame, attempts: DataFrame | None, budget: int) -> DataFrame:
    """The URLs of all rounds that are already certain, with the ``round`` of each.

    A round attempts ``budget`` URLs of a site, those pending longest first.  What a round
    finds waits behind all that is pending by then, so a site's full rounds don't depend on
    it; a site with less than a full round pending has one round.  ``attempts`` are the
    latest ones: each site goes on after its last round.
    """
    ranks = fr.ranked(pending, "site", ["since", "depth", "url"])
    batch = ranks.filter(F.col("rank") < F.greatest(F.lit(budget), F.col("group_size") - F.col("group_size") % budget))
    start = F.lit(0)
    if attempts is not None:
        last = attempts.groupBy(F.col("site").alias("_site")).agg(F.max("round").alias("_last"))
        batch, start = batch.join(last, F.col("site").eqNullSafe(F.col("_site"))), F.col("_last") + 1
    return batch.select(*PENDING.names, (start + F.floor(F.col("rank") / budget)).cast("int").alias("round"))


def unknown_urls(found: DataFrame, n_found: int, known: DataFrame) -> DataFrame:
    """The rows of ``found`` (``n_found`` of them) whose URL is not in ``known``."""
    return found.join(fr.rows_of(known.select("url"), found, n_found), "url", "left_anti")


def _attempts(
    web: Web, batch: DataFrame, n_urls: int, files: DataFrame | None, rules: DataFrame | None
) -> DataFrame:
    """How each URL of a batch answered; those on disk or disallowed are not requested."""
    skipped = []
    if files is not None:
        batch, on_disk = _skip_on_disk(batch, files)
        skipped.append(on_disk)
    if rules is not None:
        batch, disallowed = _skip_disallowed(batch, rules)
        skipped.append(disallowed)
    found = responses.classify(web.answer(batch.drop("since", "round"), n_urls)).join(batch.select("url", "since", "round"), "url")
    found = found.withColumn("body", F.when(F.col("outcome") == "stored", F.col("body")))
    for rows in skipped:
        found = found.unionByName(rows, allowMissingColumns=True)
    return found.select(*ATTEMPTS.names)


def run_rounds(spark: SparkSession, state_dir: str, web: Web, max_rounds: int | None = None) -> bool:
    """Run rounds until nothing is pending, resuming after the last commit.

    ``max_rounds`` stops after that many commits of this call (a budget);
    returns True when the crawl is finished and its documents are written.
    """
    settings = json.loads(fs.read_text(spark, _p(state_dir, "settings.json")))
    files = None
    if settings["files"]:
        files = _read(spark, _p(state_dir, "files"), "site_folder string, dir string, name string")
    rules = None
    if settings.get("robots"):
        rules = _read(spark, _p(state_dir, "robots_rules"), "robots_url string, rules string")
    done = committed_steps(spark, state_dir)
    step = (done[-1] + 1) if done else 0
    pending_path = _p(state_dir, "pending", f"step={step - 1}") if step > 0 else _p(state_dir, "pending0")
    depth, n_pending = _extent(_read(spark, pending_path, PENDING))
    while True:
        pending = _read(spark, pending_path, PENDING)
        if not n_pending:
            _store_documents(spark, state_dir, web, done)
            return True
        if max_rounds is not None and max_rounds <= 0:
            return False
        if settings["site_budget"] is None:
            batch = pending.filter(F.col("depth") == depth).withColumn("round", F.lit(step))
        elif web.live:
            order = [F.col("since"), F.col("depth"), F.col("url")]
            batch = fr.top_k_per_group(pending, "site", order, settings["site_budget"], "url").drop("rank")
            batch = batch.withColumn("round", F.lit(step))
        else:
            last = _read(spark, _p(state_dir, "attempts", f"step={step - 1}"), ATTEMPTS) if step else None
            batch = fs.written(with_budget(pending, last, settings["site_budget"]), "batch")

        # What the web answers is written once and only read from there on, so
        # no URL is requested again and outcomes and documents always agree.
        attempts_path = _p(state_dir, "attempts", f"step={step}")
        _, n_attempts = _write_counted(_attempts(web, batch, n_pending, files, rules), attempts_path)
        attempts = _read(spark, attempts_path, ATTEMPTS)
        next_pending = pending.join(attempts.select("url"), "url", "left_anti")

        pages = attempts.filter((F.col("outcome") == "stored") & (F.col("media_type") == media.HTML))
        if settings["max_depth"] is not None:
            pages = pages.filter(F.col("depth") < settings["max_depth"])
        found = web.links(pages, n_attempts).withColumn("since", F.col("round") + 1)
        found, n_found = fr.dedupe_urls(found, before=["since"]), web.most_links
        if n_found is None or n_found > fr.URLS_TO_BROADCAST:
            found_path = _p(state_dir, "found", f"step={step}")
            _, n_found = _write_counted(found, found_path)
            found = _read(spark, found_path, PENDING)
        known = _read_steps(spark, _p(state_dir, "attempts"), ATTEMPTS, [*done, step]).select("url").unionByName(pending.select("url"))
        if settings["known"]:
            known = known.unionByName(_read(spark, _p(state_dir, "known0"), "url string"))
        new = unknown_urls(found, n_found, known)
        next_pending = next_pending.unionByName(new.select(*PENDING.names))
        pending_path = _p(state_dir, "pending", f"step={step}")
        depth, n_pending = _write_counted(next_pending.select(*PENDING.names), pending_path)
        # The marker is written last: a round without one is redone.
        fs.touch(spark, _p(state_dir, "commits", f"step={step}"))
        done.append(step)
        step += 1
        if max_rounds is not None:
            max_rounds -= 1


def _store_documents(spark: SparkSession, state_dir: str, web: Web, steps: list[int]) -> None:
    """Write the documents of all rounds by site folder, unless they are there."""
    path = _p(state_dir, "documents")
    if not fs.exists(spark, _p(path, "_SUCCESS")):
        attempts = _read_steps(spark, _p(state_dir, "attempts"), ATTEMPTS, steps)
        stored = web.documents(attempts.filter(F.col("outcome") == "stored"))
        _write(layout.stored_documents(stored), path, ["site_folder"])


def crawl_result(spark: SparkSession, state_dir: str) -> CrawlResult:
    """Outcomes of every committed round, and the stored documents once the crawl is finished."""
    steps = committed_steps(spark, state_dir)
    attempts = _read_steps(spark, _p(state_dir, "attempts"), ATTEMPTS, steps)
    outcomes = attempts.select(*OUTCOME_COLUMNS)
    kept = _p(state_dir, "kept_outcomes")
    if fs.exists(spark, kept):
        outcomes = _read(spark, kept, OUTCOMES).unionByName(outcomes)
    documents = _p(state_dir, "documents")
    if fs.exists(spark, _p(documents, "_SUCCESS")):
        stored = _read(spark, documents, STORED).select(*layout.STORED_COLUMNS)
    else:
        stored = spark.createDataFrame([], STORED)
    return CrawlResult(outcomes=outcomes, stored=stored, attempts=attempts, state_dir=state_dir)


def crawl(
    spark: SparkSession,
    seeds: DataFrame,
    web: Web,
    state_dir: str,
    files: DataFrame | None = None,
    max_depth: int | None = None,
    site_budget: int | None = None,
    robots_files: DataFrame | None = None,
) -> CrawlResult:
    """Crawl everything reachable from ``seeds`` (a frontier, usually from
    :func:`sitegraph.operators.frontier.seed_frontier`).

    ``files`` is a mirror listing whose documents are not requested again;
    ``max_depth`` stops link expansion below that depth.  With ``site_budget`` a round
    attempts at most that many URLs of a site, those pending longest first; the others
    wait.  With ``robots_files`` only what they allow is requested.  Calling this again with the same ``state_dir`` resumes after the last committed
    round.
    """
    init_state(spark, state_dir, seeds, files=files, max_depth=max_depth, site_budget=site_budget,
               robots_files=robots_files)
    run_rounds(spark, state_dir, web)
    return crawl_result(spark, state_dir)


def resume_inputs(
    frontier: DataFrame, processed: DataFrame, outcomes: DataFrame, retry_failed: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pending rows, known URLs and kept outcomes of an interrupted crawl.

    URLs already processed or with a saved outcome are not requested again,
    except that with ``retry_failed`` the ``fetch_error`` and ``bad_status``
    ones are pending again at their saved depth and their saved rows give
    way to the new attempt.
    """
    pend = frontier.select(
        F.coalesce(urls.crawl_key("url"), F.col("url")).alias("url"), "site", "depth", "parent_url", "pos"
    )
    done_urls = processed.select("url").unionByName(outcomes.select("url"))
    kept = outcomes
    if retry_failed:
        failed = outcomes.filter(F.col("outcome").isin("fetch_error", "bad_status"))
        retry = failed.select(
            "url", "site", "depth", F.lit(None).cast("string").alias("parent_url"), F.lit(0).alias("pos")
        )
        kept = outcomes.join(failed.select("url"), "url", "left_anti")
        done_urls = processed.select("url").unionByName(kept.select("url"))
        # A failed URL is pending again even if the processed set names it.
        pend = fr.dedupe_urls(pend.join(done_urls, "url", "left_anti").unionByName(retry))
    else:
        pend = pend.join(done_urls, "url", "left_anti")
    known = done_urls.unionByName(pend.select("url")).unionByName(frontier.select("url"))
    return pend.select(*fr.FRONTIER_COLUMNS), known, kept.select(*OUTCOME_COLUMNS)


def resume_crawl(
    spark: SparkSession,
    frontier: DataFrame,
    processed: DataFrame,
    outcomes: DataFrame,
    web: Web,
    state_dir: str,
    retry_failed: bool = False,
) -> CrawlResult:
    """Continue an interrupted crawl from its saved frontier, processed set
    and outcomes until nothing is pending."""
    pend, known, kept = resume_inputs(frontier, processed, outcomes, retry_failed)
    init_state(spark, state_dir, pend, known=known, kept_outcomes=kept)
    run_rounds(spark, state_dir, web)
    return crawl_result(spark, state_dir)
