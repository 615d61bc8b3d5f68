"""Jobs over the captured web: URLs, links, redirects and response audits.

Each job takes a session and the folder of crawl tables and returns a
DataFrame.  Link jobs parse every captured HTML page once (Arrow batches);
the rest is joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.functions import media, urls
from sitegraph.operators import layout, links, responses
from sitegraph.operators.frontier import top_k_per_group
from sitegraph.session import new_work_dir
from sitegraph.sources import storage
from sitegraph.sources.tables import read_table

# Reference SQL (DuckDB, tables as views by name) for the response filters.
OK_STATUS_ROWS_SQL = """
SELECT url, status, content_type, location, body, fetched_at
FROM web_responses WHERE status BETWEEN 200 AND 299
"""

_MEDIA_TYPE_SQL = (
    "lower(trim(split_part(content_type, ';', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
)
_EXT_SQL = """CASE media_type
  WHEN 'text/html' THEN 'html' WHEN 'text/css' THEN 'css'
  WHEN 'application/javascript' THEN 'js' WHEN 'text/javascript' THEN 'js'
  WHEN 'text/plain' THEN 'txt' WHEN 'application/json' THEN 'json'
  WHEN 'application/xml' THEN 'xml' WHEN 'text/xml' THEN 'xml' END"""

TEXT_DOCUMENT_ROWS_SQL = f"""
WITH t AS (SELECT url, status, {_MEDIA_TYPE_SQL} AS media_type FROM web_responses)
SELECT url, status, media_type, {_EXT_SQL} AS ext FROM t WHERE {_EXT_SQL} IS NOT NULL
"""

HTML_DOCUMENT_ROWS_SQL = f"""
SELECT * FROM ({TEXT_DOCUMENT_ROWS_SQL}) WHERE media_type = 'text/html'
"""


def _web(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_responses")


def _distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _web(spark, tables_dir).select("url").distinct()


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every captured HTML page, resolved and keyed."""
    return links.all_links(links.captured_pages(_web(spark, tables_dir)))


# ---------------------------------------------------------------------------
# URLs


def normalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical spelling of every captured URL (fragment kept)."""
    return _distinct_urls(spark, tables_dir).select("url", urls.normalize_url("url").alias("normalized"))


def with_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site key of every captured URL."""
    return layout.with_site(_distinct_urls(spark, tables_dir)).select("url", "site")


def with_site_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output folder of the site of every captured URL that has one."""
    sited = layout.with_site(_distinct_urls(spark, tables_dir)).filter(F.col("site").isNotNull())
    return layout.with_site_folder(sited).select("url", "site_folder")


def with_storage_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory and base file name in the mirror of every parseable URL."""
    pathed = layout.with_storage_path(_distinct_urls(spark, tables_dir), parseable_only=True)
    return pathed.select("url", "dir", "base_name")


def with_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final file name and marker flag of every captured text document."""
    exts = responses.filter_text_documents(_web(spark, tables_dir)).select("url", "ext").distinct()
    pathed = layout.with_storage_path(exts, parseable_only=True)
    return layout.with_file_name(pathed).select("url", "dir", "base_name", "ext", "file_name", "has_marker")


def ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed responses table, one row per crawl key, saved partitioned by
    site as a new committed version and read back."""
    keyed = responses.ingest_responses(_web(spark, tables_dir))
    path = new_work_dir(spark, "responses")
    storage.save_versioned(keyed, path, ["site"])
    cols = ["key", "url", "site", "status", "content_type", "location", "body", "fetched_at", "n_spellings"]
    schema = (
        "key string, url string, status int, content_type string, location string, body binary, "
        "fetched_at timestamp, n_spellings bigint, site string"
    )
    return storage.read_latest(spark, path, schema).select(*cols)


def responses_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured response rows whose URL cannot be keyed."""
    return responses.responses_quarantine(_web(spark, tables_dir))


def scheme_host_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that collide once scheme and one leading ``www.`` are ignored."""
    keys = responses.ingest_responses(_web(spark, tables_dir), ["url"]).select("key")
    keys = keys.withColumn("variant_of", F.regexp_replace("key", r"^[a-z][a-z0-9+.\-]*://(www\.)?", ""))
    counts = keys.groupBy("variant_of").agg(F.count(F.lit(1)).alias("n_keys")).filter(F.col("n_keys") >= 2)
    return keys.join(counts, "variant_of").select("key", "variant_of", "n_keys")


def query_param_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded query parameters of captured URLs, with their storage order."""
    u = _distinct_urls(spark, tables_dir)
    q = u.withColumn("_q", urls.url_query("url")).filter(F.col("_q") != "")
    ranked = q.select("url", F.posexplode(F.array_sort(urls.query_pairs(F.col("_q")))).alias("_i", "_p"))
    return ranked.select(
        "url",
        F.col("_p.pos").alias("pos"),
        F.col("_p.name").alias("name"),
        F.col("_p.value").alias("value"),
        (F.col("_i") + 1).alias("rank"),
    )


def idn_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with Punycode labels, with their port unless it is the scheme's default:
    Unicode site and folder, URL count."""
    u = _distinct_urls(spark, tables_dir).withColumn("_key", urls.crawl_key("url"))
    idn = u.filter(F.lower(urls.url_host("_key")).rlike(r"(^|\.)xn--")).withColumns(
        {"host": F.lower(urls.url_host_port("_key")), "site": urls.site_of("_key")}).filter(F.col("site").isNotNull())
    return idn.groupBy("host").agg(
        F.min("site").alias("site"),
        F.min(urls.site_folder_of("site")).alias("site_folder"),
        F.countDistinct("url").alias("n_urls"),
    )


def media_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses per site, media type and status class."""
    sizes = _web(spark, tables_dir).select(
        "url", "status", "content_type", F.coalesce(F.length("body"), F.lit(0)).cast("long").alias("_bytes")
    )
    rows = sizes.dropDuplicates(["url"]).select(
        urls.key_and_site("url")["site"].alias("site"),
        F.coalesce(media.media_type_of("content_type"), F.lit("")).alias("media_type"),
        F.concat(F.floor(F.col("status") / 100).cast("int").cast("string"), F.lit("xx")).alias("status_class"),
        "_bytes",
    )
    agg = rows.groupBy("site", "media_type", "status_class").agg(
        F.count(F.lit(1)).alias("n_urls"), F.sum("_bytes").alias("n_bytes")
    )
    return agg.withColumn(
        "storable", media.ext_of("media_type").isNotNull() & (F.col("status_class") == "2xx")
    )


def exact_duplicate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs of one site serving byte-identical non-empty bodies.

    Bodies are grouped by SHA-256 and length, so only digests are shuffled.  A
    key captured under several spellings counts with its smallest one.
    """
    keyed = responses.with_keys(_web(spark, tables_dir)).filter(
        F.col("key").isNotNull() & (F.col("key_host") != "")
    )
    ok = keyed.filter(media.is_ok_status("status") & F.col("body").isNotNull() & (F.length("body") > 0))
    digests = ok.select(
        "key", "key_site", "url", F.sha2("body", 256).alias("_digest"), F.length("body").cast("long").alias("n_bytes")
    )
    docs = digests.groupBy("key").agg(
        F.min("key_site").alias("site"), F.min(F.struct("url", "_digest", "n_bytes")).alias("_w")
    ).select(F.col("key").alias("url"), "site", "_w._digest", "_w.n_bytes")
    groups = docs.groupBy("site", "_digest", "n_bytes").agg(
        F.countDistinct("url").alias("n_urls"), F.min("url").alias("group_id")
    )
    groups = groups.filter(F.col("n_urls") >= 2)
    return docs.join(groups, ["site", "_digest", "n_bytes"]).select("url", "site", "group_id", "n_urls", "n_bytes")


def unsafe_storage_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured text documents whose mirror path would escape or break."""
    docs = responses.filter_text_documents(responses.filter_ok_status(_web(spark, tables_dir)))
    keyed = docs.select(urls.crawl_key("url").alias("url"), "ext").filter(F.col("url").isNotNull()).distinct()
    sp = urls.storage_path("url")
    pathed = keyed.withColumn("dir", sp["dir"]).withColumn("base_name", sp["base_name"])
    named = layout.with_file_name(pathed)
    return named.filter(layout.unsafe_path()).select("url", "dir", "file_name")


# ---------------------------------------------------------------------------
# Lookups and redirects


def lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved frontier row with its captured response."""
    keyed = responses.ingest_responses(_web(spark, tables_dir), responses.PAGE_COLUMNS)
    return responses.lookup_responses(read_table(spark, tables_dir, "crawl_frontier"), keyed)


def follow_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontier lookups with redirects followed to the end of their chain."""
    keyed = responses.ingest_responses(_web(spark, tables_dir), responses.PAGE_COLUMNS)
    fetched = responses.lookup_responses(read_table(spark, tables_dir, "crawl_frontier"), keyed)
    return responses.follow_redirects(fetched, keyed)


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end, length and outcome of every captured redirect chain."""
    return responses.redirect_chains(responses.ingest_responses(_web(spark, tables_dir), responses.HEAD_COLUMNS))


def redirect_off_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirects ending on another site (still stored under the request)."""
    chains = redirect_chains(spark, tables_dir).filter(F.col("outcome") == "ok")
    sited = chains.select(
        "url", urls.site_of("url").alias("site"), "final_url", urls.site_of("final_url").alias("final_site")
    )
    return sited.filter(~F.col("site").eqNullSafe(F.col("final_site")))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-site links whose target is missing, breaks in a redirect chain,
    or ends with a status outside 200-399."""
    web = _web(spark, tables_dir)
    keyed = responses.ingest_responses(web, responses.HEAD_COLUMNS)
    edges = links.link_graph(links.all_links(links.captured_pages(web))).filter(F.col("same_site"))
    pairs = edges.groupBy("parent_url", "target").agg(F.count(F.lit(1)).alias("n_links"))
    final = responses.fetchable(keyed).select(
        F.col("url").alias("target"), F.col("status").alias("_status"), F.col("error").alias("_error"),
        F.lit(True).alias("_hit"),
    )
    looked = pairs.join(final, "target", "left")
    reason = (
        F.when(F.col("_hit").isNull(), F.lit("missing"))
        .when(F.col("_error").isNotNull(), F.lit("redirect_error"))
        .when(~F.col("_status").between(200, 399), F.lit("status"))
    )
    out = looked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select("parent_url", "target", "reason", F.col("_status").alias("status"), "n_links")


# ---------------------------------------------------------------------------
# Links


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw link values of every captured HTML page in document order."""
    return _links(spark, tables_dir).select("parent_url", "pos", "tag", "href")


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links made absolute against their page; unparseable ones dropped."""
    return links.resolve_links(_links(spark, tables_dir)).select("parent_url", "pos", "tag", "href", "url")


def unparseable_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that cannot be resolved against their page."""
    return links.unparseable_links(_links(spark, tables_dir))


def filter_same_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved links that stay on their page's site."""
    return links.filter_same_site(_links(spark, tables_dir)).select(
        "parent_url", "pos", "tag", "href", "url", "site"
    )


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed link edges of all captured HTML pages with their sites."""
    return links.link_graph(_links(spark, tables_dir))


def external_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the other hosts its pages link to."""
    g = link_graph(spark, tables_dir).filter(~F.col("same_site") & F.col("target_site").isNotNull())
    return g.groupBy("source_site", "target_site").agg(
        F.count(F.lit(1)).alias("n_links"), F.countDistinct("parent_url").alias("n_pages")
    )


def _inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    web = _web(spark, tables_dir)
    g = links.link_graph(links.all_links(links.captured_pages(web))).filter(F.col("same_site"))
    counts = g.groupBy("target").agg(
        F.min("target_site").alias("site"),
        F.count(F.lit(1)).alias("n_links"),
        F.countDistinct("parent_url").alias("n_pages"),
    )
    captured = responses.with_keys(web.select("url")).select(F.col("key").alias("target")).distinct()
    flagged = counts.join(captured.withColumn("captured", F.lit(True)), "target", "left")
    return flagged.select(
        "target", "site", "n_links", "n_pages", F.coalesce("captured", F.lit(False)).alias("captured")
    )


def inbound_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every same-site link target: links and distinct pages pointing
    to it, and whether it is captured."""
    return _inbound(spark, tables_dir)


def top_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most linked-to same-site targets of each site."""
    inbound = _inbound(spark, tables_dir)
    order = [F.col("n_pages").desc(), F.col("n_links").desc(), F.col("target").asc()]
    top = top_k_per_group(inbound, "site", order, 10, "target")
    return top.select("site", "rank", "target", "n_pages", "n_links")


def approx_inbound_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most linked-to same-site targets over the whole link graph.

    Counts are combined map-side per target and the top 100 is a
    take-ordered (each task keeps 100 rows), so the answer is exact at the
    cost of one aggregate; it meets any looser error bound.
    """
    g = link_graph(spark, tables_dir).filter(F.col("same_site"))
    counts = g.groupBy("target").agg(F.count(F.lit(1)).alias("n_links"))
    return counts.orderBy(F.col("n_links").desc(), F.col("target").asc()).limit(100)


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct same-site targets per site (HyperLogLog++, 2%
    relative standard deviation) with the exact link count."""
    g = link_graph(spark, tables_dir).filter(F.col("same_site"))
    return g.groupBy(F.col("source_site").alias("site")).agg(
        F.approx_count_distinct("target", rsd=0.02).alias("n_targets"), F.count(F.lit(1)).alias("n_links")
    )


def url_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved link spellings that share a crawl key with another spelling."""
    r = links.resolve_links(_links(spark, tables_dir)).filter(F.col("target").isNotNull())
    per = r.groupBy(F.col("url").alias("spelling"), F.col("target").alias("key")).agg(
        F.count(F.lit(1)).alias("n_links")
    )
    n = per.groupBy("key").agg(F.count(F.lit(1)).alias("n_spellings")).filter(F.col("n_spellings") >= 2)
    return per.join(n, "key").select("spelling", "key", "n_spellings", "n_links")


def fragment_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that differ only by fragment; none at all is one of the forms."""
    r = links.resolve_links(_links(spark, tables_dir)).filter(F.col("target").isNotNull())
    fragment = F.regexp_extract(urls.normalize_url("url"), "(?s)#.*", 0)
    forms = r.select(F.col("target").alias("key"), fragment.alias("form"))
    agg = forms.groupBy("key").agg(F.countDistinct("form").alias("n_forms"), F.count(F.lit(1)).alias("n_links"))
    return agg.filter(F.col("n_forms") >= 2)


def non_ascii_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved link URLs whose decoded path holds non-ASCII text."""
    r = links.resolve_links(_links(spark, tables_dir)).select("url").distinct()
    n = r.withColumn("normalized", urls.normalize_url("url")).filter(F.col("normalized").isNotNull())
    n = n.withColumn("decoded_path", urls.decoded_path("normalized"))
    return n.filter(F.col("decoded_path").rlike("[^\\x00-\\x7F]")).select("url", "normalized", "decoded_path")


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages linking to themselves once keyed."""
    g = link_graph(spark, tables_dir).withColumn("_page", urls.crawl_key("parent_url"))
    own = g.filter(F.col("target") == F.col("_page"))
    return own.groupBy(F.col("_page").alias("url")).agg(
        F.count(F.lit(1)).alias("n_self"), F.array_sort(F.collect_set("tag")).alias("tags")
    )


def dead_end_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured HTML pages with no followable same-site link."""
    pages = links.captured_pages(_web(spark, tables_dir))
    keyed_pages = (
        pages.select("url")
        .distinct()
        .select(F.col("url").alias("parent_url"), urls.crawl_key("url").alias("url"))
        .filter(F.col("url").isNotNull() & (F.coalesce(urls.url_host("url"), F.lit("")) != ""))
    )
    found = links.with_link_sites(links.all_links(pages))
    leads_on = (F.col("source_site") == F.col("target_site")) & (F.col("target") != F.col("_page"))
    per_page = found.withColumn("_page", urls.crawl_key("parent_url")).groupBy("parent_url").agg(
        F.count(F.lit(1)).alias("n_links"), F.count(F.when(leads_on, True)).alias("_n_follow")
    )
    joined = keyed_pages.join(per_page, "parent_url", "left")
    by_key = joined.groupBy("url").agg(
        F.sum(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.sum(F.coalesce("_n_follow", F.lit(0))).alias("_n_follow"),
    )
    dead = by_key.filter(F.col("_n_follow") == 0)
    return dead.select("url", urls.site_of("url").alias("site"), "n_links")


def links_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and tag: links, same-site links and unparseable links."""
    lk = links.with_link_sites(_links(spark, tables_dir))
    same = F.coalesce(F.col("source_site") == F.col("target_site"), F.lit(False)) & F.col("url").isNotNull()
    return lk.groupBy(F.col("source_site").alias("site"), F.lower("tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(same, True)).alias("n_same_site"),
        F.count(F.when(F.col("url").isNull(), True)).alias("n_unparseable"),
    )


def filter_ok_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses with a success status."""
    return responses.filter_ok_status(_web(spark, tables_dir))


def filter_text_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses of the eight text media types."""
    return responses.filter_text_documents(_web(spark, tables_dir)).select("url", "status", "media_type", "ext")


def filter_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured text documents whose links a crawl follows."""
    return responses.filter_html(filter_text_documents(spark, tables_dir))
