"""Captured responses: keying, lookups, redirects, filters and outcomes.

A table of captured responses stands in for the web.  It is keyed once by
the crawl key of its URL and hash-partitioned by that key, so every later
lookup (one per crawl round) shuffles only the requesting side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegraph.functions import media, urls
from sitegraph.session import checkpoint_root

# Redirect chains stop after this many requests, the first one included.
MAX_REQUESTS = 10
# Redirects to one page that a single task answers.
REDIRECTS_PER_SHARE = 1000

RESPONSE_COLUMNS = ["status", "content_type", "location", "body"]
FRONTIER_COLUMNS = ["url", "site", "depth", "parent_url", "pos"]


def with_keys(web: DataFrame) -> DataFrame:
    """Add ``key`` (crawl key of ``url``), ``key_site`` and ``key_host``
    (empty when there is none)."""
    keyed = web.withColumn("_ks", urls.key_and_site("url"))
    keyed = keyed.withColumn("key", F.col("_ks.key")).withColumn("key_site", F.col("_ks.site")).drop("_ks")
    return keyed.withColumn("key_host", F.coalesce(urls.url_host("key"), F.lit("")))


def responses_quarantine(web: DataFrame) -> DataFrame:
    """Distinct response rows whose URL cannot be keyed, with the reason."""
    rows = with_keys(web.select("url", "status").distinct())
    reason = F.when(F.col("key").isNull(), F.lit("unparseable")).when(F.col("key_host") == "", F.lit("no_host"))
    return rows.select("url", "status", reason.alias("reason")).filter(F.col("reason").isNotNull())


# What jobs need that ask how a URL answers but not what is on the page.
HEAD_COLUMNS = ["url", "status", "content_type", "location"]
PAGE_COLUMNS = [*HEAD_COLUMNS, "body"]


def ingest_responses(web: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per crawl key: the smallest URL spelling wins.

    Exact repeats count once; rows that cannot be keyed are left out (see
    :func:`responses_quarantine`).  The result is hash-partitioned by ``key``.
    ``columns``, which start with ``url``, are all that is read and shuffled:
    :data:`HEAD_COLUMNS` leave the bodies where they are.  Without them the whole
    row comes, and ``n_spellings``, the number of distinct URLs with the key.

    The winner is the smallest ``struct(url, ...)`` of the key, in one
    aggregate combined map-side: repeated captures of one URL collapse in
    each task before the shuffle, so a URL captured very many times never
    gathers its copies in one task, and the URL keys are computed once.
    """
    cols = columns or [*PAGE_COLUMNS, "fetched_at"]
    keyed = with_keys(web.select(*cols)).filter(F.col("key").isNotNull() & (F.col("key_host") != ""))
    # Grouped by the key alone (its site is a function of it), so the
    # result is hash-partitioned by key for the lookups that follow.
    best = keyed.groupBy("key").agg(
        F.min("key_site").alias("site"),
        F.min(F.struct(*cols)).alias("_w"),
        *([] if columns else [F.countDistinct("url").alias("n_spellings")]),
    )
    return best.select("key", "_w.url", "site", *[f"_w.{c}" for c in cols[1:]], *best.columns[3:])


def refresh(captured: DataFrame, fetched: DataFrame) -> DataFrame:
    """Captured responses with newer fetch results in their place.

    ``captured`` is the keyed table, ``fetched`` raw fetch results; failed ones are
    ignored.  Per key the latest result counts, then the smallest URL.  ``change`` is
    ``new``, ``kept`` (the captured row is as late), ``unchanged`` or ``changed``.
    """
    rest = ["status", "content_type", "location", "body", "fetched_at"]
    answered = with_keys(fetched.filter(F.col("error").isNull() & F.col("status").isNotNull()).select("url", *rest))
    latest_first = (-F.unix_micros("fetched_at")).alias("order")
    latest = answered.filter(F.col("key").isNotNull() & (F.col("key_host") != "")).groupBy("key").agg(
        F.min("key_site").alias("site"), F.min(F.struct(latest_first, "url", *rest)).alias("new"))
    both = captured.select("key", F.col("site").alias("old_site"), F.struct("url", *rest).alias("old")).join(
        latest, "key", "full")
    taken = F.col("new").isNotNull() & (F.col("old").isNull() | F.coalesce(
        F.col("new.fetched_at") > F.col("old.fetched_at"), F.col("old.fetched_at").isNull()))

    def body(row: str) -> Column:
        return F.coalesce(F.col(f"{row}.body"), F.lit(b""))

    same = (
        F.col("new.status").eqNullSafe(F.col("old.status")) & F.col("new.location").eqNullSafe(F.col("old.location"))
        & (body("new") == body("old"))
    )
    change = (
        F.when(F.col("old").isNull(), "new").when(~taken, "kept").when(same, "unchanged").otherwise("changed")
    )
    own = [F.when(taken, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ("url", *rest)]
    return both.select("key", own[0], F.coalesce("old_site", "site").alias("site"), *own[1:], change.alias("change"))


def filter_ok_status(df: DataFrame) -> DataFrame:
    """Rows with a success status (200 to 299)."""
    return df.filter(media.is_ok_status("status"))


def filter_text_documents(df: DataFrame) -> DataFrame:
    """Rows of the storable text media types, with ``media_type`` and ``ext``."""
    typed = df.withColumn("media_type", media.media_type_of("content_type")).withColumn(
        "ext", media.ext_of("media_type")
    )
    return typed.filter(F.col("ext").isNotNull())


def filter_html(docs: DataFrame) -> DataFrame:
    """Text documents whose links a crawl follows."""
    return docs.filter(F.col("media_type") == media.HTML)


def linking_pages(keyed: DataFrame) -> DataFrame:
    """``key, url, body`` of the keyed responses that are HTML pages with a body."""
    html = filter_ok_status(keyed).filter(media.media_type_of("content_type") == media.HTML)
    return html.filter(F.col("body").isNotNull()).select("key", "url", "body")


# ---------------------------------------------------------------------------
# Lookups and redirects


def lookup_responses(frontier: DataFrame, responses: DataFrame, key_frontier: bool = True) -> DataFrame:
    """Attach the captured response of each frontier URL.

    ``responses`` is the keyed table of :func:`ingest_responses`.  A URL
    without a captured response gets NULL response columns and the error
    ``not found``.  Redirects are not followed.
    """
    req = frontier.withColumn("_key", urls.crawl_key("url") if key_frontier else F.col("url"))
    resp = responses.select(F.col("key").alias("_key"), *RESPONSE_COLUMNS, F.lit(True).alias("_hit"))
    joined = req.join(resp, "_key", "left")
    return joined.select(
        *frontier.columns,
        *RESPONSE_COLUMNS,
        F.when(F.col("_hit").isNull(), F.lit("not found")).cast("string").alias("error"),
    )


def _redirect_steps(responses: DataFrame) -> DataFrame:
    """For every redirecting key: the key its location leads to, and what
    that key answers (NULL status when it is not captured)."""
    red = responses.filter(media.is_redirect("status")).select(
        F.col("key").alias("cur"), F.col("status").alias("cur_status"), "location"
    )
    steps = red.select(
        "cur",
        "cur_status",
        urls.crawl_key(urls.resolve_url(F.col("cur"), F.col("location"))).alias("next"),
    )
    targets = steps.select("next").filter(F.col("next").isNotNull()).distinct()
    answered = targets.join(
        responses.select(F.col("key").alias("next"), F.col("status").alias("next_status")), "next", "left"
    )
    return steps.join(answered, "next", "left")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def redirect_chains(responses: DataFrame) -> DataFrame:
    """Follow every captured redirect to the end of its location chain.

    One row per redirecting key: ``final_url`` is the last URL requested,
    ``hops`` the requests after the first, ``outcome`` one of ``ok``,
    ``loop``, ``too_long``, ``missing`` or ``no_location``, and
    ``final_status`` the last captured status.

    The walk is a bounded loop (at most ten requests per chain) of joins
    over the redirecting rows only.  Each step is checkpointed once; the
    finished chains and the ones still going are filters of it, and the
    loop stops as soon as none is still going.
    """
    steps = _checkpointed(_redirect_steps(responses))
    active = steps.select(F.col("cur").alias("url"), F.col("cur"), F.array(F.col("cur")).alias("seen"))
    finished: list[DataFrame] = []
    for _ in range(MAX_REQUESTS):
        n_seen = F.size("seen")
        outcome = (
            F.when(F.col("next").isNull(), F.lit("no_location"))
            .when(F.array_contains("seen", F.col("next")), F.lit("loop"))
            .when(n_seen >= MAX_REQUESTS, F.lit("too_long"))
            .when(F.col("next_status").isNull(), F.lit("missing"))
            .when(~media.is_redirect("next_status"), F.lit("ok"))
        )
        step = _checkpointed(active.join(steps, "cur", "inner").withColumn("outcome", outcome))
        stays = F.col("outcome").isin("no_location", "loop", "too_long")
        finished.append(
            step.filter(F.col("outcome").isNotNull()).select(
                "url",
                F.when(stays, F.col("cur")).otherwise(F.col("next")).alias("final_url"),
                F.when(stays, n_seen - 1).otherwise(n_seen).cast("int").alias("hops"),
                "outcome",
                F.coalesce(F.when(~stays, F.col("next_status")), "cur_status").cast("int").alias("final_status"),
            )
        )
        going = step.filter(F.col("outcome").isNull())
        if going.isEmpty():
            break
        active = going.select("url", F.col("next").alias("cur"), F.concat("seen", F.array("next")).alias("seen"))
    out = finished[0]
    for d in finished[1:]:
        out = out.unionByName(d)
    return out


_REDIRECT_ERRORS = {
    "loop": "redirect loop",
    "too_long": "stopped after 10 requests",
    "missing": "redirect target not found",
    "no_location": "redirect without location",
}


def redirect_answers(responses: DataFrame, chains: DataFrame, columns: list[str]) -> DataFrame:
    """``url`` of every redirect that ends well, with the response it ends on.

    A login page may answer for millions of URLs.  Each such URL gets its copy of the
    body, so the URLs are dealt into shares of :data:`REDIRECTS_PER_SHARE` that
    different tasks can answer.
    """
    ok = chains.filter(F.col("outcome") == "ok").select("url", "final_url")
    shares = ok.groupBy("final_url").agg(F.ceil(F.count("*") / REDIRECTS_PER_SHARE).alias("_shares"))
    asked = ok.join(shares, "final_url").select(
        "url", "final_url", F.pmod(F.xxhash64("url"), F.col("_shares")).alias("_share")
    )
    answers = responses.select(F.col("key").alias("final_url"), *columns).join(shares, "final_url").select(
        "final_url", *columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shares") - 1)).alias("_share")
    )
    return asked.join(answers, ["final_url", "_share"]).select("url", *columns)


def fetchable(responses: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """What a request for each key returns once redirects are followed.

    Only the response columns that ``responses`` has are returned.

    One row per key: ``url`` (the key), the final ``status``,
    ``content_type``, ``location`` and ``body``, and ``error`` for a
    broken chain.  Redirects keep their requested key.
    """
    if chains is None:
        chains = redirect_chains(responses)
    own = [c for c in RESPONSE_COLUMNS if c in responses.columns]
    plain = responses.filter(~media.is_redirect("status")).select(
        F.col("key").alias("url"), *own, F.lit(None).cast("string").alias("error")
    )
    followed = redirect_answers(responses, chains, own).withColumn("error", F.lit(None).cast("string"))
    err = F.create_map(*[F.lit(x) for kv in _REDIRECT_ERRORS.items() for x in kv])
    broken = chains.filter(F.col("outcome") != "ok").select(
        "url",
        *[F.lit(None).cast(responses.schema[c].dataType).alias(c) for c in own],
        F.element_at(err, F.col("outcome")).alias("error"),
    )
    return plain.unionByName(followed).unionByName(broken)


def follow_redirects(fetched: DataFrame, responses: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Replace redirect rows of a lookup with the end of their chain.

    The requested URL and frontier columns stay; a broken chain gets NULL
    response columns and an ``error``.  Other rows pass unchanged.
    """
    if chains is None:
        chains = redirect_chains(responses)
    red = fetched.filter(media.is_redirect("status")).withColumn("_key", urls.crawl_key("url"))
    final = fetchable(responses, chains).select(
        F.col("url").alias("_key"), *[F.col(c).alias("_f_" + c) for c in RESPONSE_COLUMNS + ["error"]]
    )
    followed = red.join(final, "_key", "left").select(
        *[c for c in fetched.columns if c not in RESPONSE_COLUMNS + ["error"]],
        *[F.col("_f_" + c).alias(c) for c in RESPONSE_COLUMNS],
        F.coalesce(F.col("_f_error"), F.when(F.col("_f_status").isNull(), F.lit("redirect target not found"))).alias(
            "error"
        ),
    )
    rest = fetched.filter(~media.is_redirect("status") | F.col("status").isNull())
    return rest.unionByName(followed.select(*fetched.columns))


# ---------------------------------------------------------------------------
# Outcomes


def outcome_of(error: Column, status: Column, media_type: Column) -> Column:
    """First of fetch_error, bad_status, bad_type and stored."""
    return (
        F.when(error.isNotNull() | status.isNull(), F.lit("fetch_error"))
        .when(~media.is_ok_status(status), F.lit("bad_status"))
        .when(media.ext_of(media_type).isNull(), F.lit("bad_type"))
        .otherwise(F.lit("stored"))
    )


def classify(fetched: DataFrame) -> DataFrame:
    """Add ``media_type`` (NULL unless stored), ``ext`` and ``outcome``."""
    mt = media.media_type_of("content_type")
    out = fetched.withColumn("outcome", outcome_of(F.col("error"), F.col("status"), mt))
    stored = F.col("outcome") == "stored"
    return out.withColumn("media_type", F.when(stored, mt)).withColumn(
        "ext", F.when(stored, media.ext_of(mt))
    )


def classify_outcomes(fetched: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Label each fetched URL: bad_url, already_stored, fetch_error,
    bad_status, bad_type or stored, first match winning.

    ``already_stored`` needs the mirror listing ``files``: the URL's site
    folder, directory and base name (before any extension) are on disk.
    """
    keyed = fetched.withColumn("_ks", urls.key_and_site("url"))
    keyed = keyed.withColumn("_key", F.col("_ks.key")).withColumn("_site", F.col("_ks.site")).drop("_ks")
    keyed = keyed.withColumn("_host", F.coalesce(urls.url_host("_key"), F.lit("")))
    bad_url = F.col("_key").isNull() | (F.col("_host") == "")
    if files is not None:
        sp = urls.storage_path("_key")
        keyed = (
            keyed.withColumn("_folder", urls.site_folder_of("_site"))
            .withColumn("_dir", sp["dir"])
            .withColumn("_base", sp["base_name"])
        )
        on_disk = files.select(
            F.col("site_folder").alias("_folder"),
            F.col("dir").alias("_dir"),
            F.col("name").alias("_base"),
            F.lit(True).alias("_on_disk"),
        ).distinct()
        keyed = keyed.join(on_disk, ["_folder", "_dir", "_base"], "left")
        present = F.coalesce(F.col("_on_disk"), F.lit(False))
    else:
        present = F.lit(False)
    mt = media.media_type_of("content_type")
    outcome = (
        F.when(bad_url, F.lit("bad_url"))
        .when(present, F.lit("already_stored"))
        .otherwise(outcome_of(F.col("error"), F.col("status"), mt))
    )
    out = keyed.withColumn("outcome", outcome)
    return out.select(
        "url",
        "site",
        "depth",
        "outcome",
        F.when(F.col("outcome").isin("bad_url", "already_stored"), F.lit(None).cast("int"))
        .otherwise(F.col("status"))
        .alias("status"),
        F.when(F.col("outcome") == "stored", mt).alias("media_type"),
    )
