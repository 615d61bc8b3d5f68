"""Links of HTML pages as an edge table.

Pages go through Python once, in Arrow batches: each body is tokenized and
every link is resolved against its page and keyed in the same pass, so a
body crosses into Python a single time.  Everything after that (site
scoping, counting, joins) is native Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sitegraph.functions import batches as ba
from sitegraph.functions import htmltags, media, urls, urltext

LINK_FIELDS = [
    StructField("source_site", StringType(), True),
    StructField("pos", IntegerType(), True),
    StructField("tag", StringType(), True),
    StructField("href", StringType(), True),
    StructField("url", StringType(), True),
    StructField("target", StringType(), True),
    StructField("target_site", StringType(), True),
]


def _links_of_batches(base_col: str, body_col: str, keep: Sequence[str], schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ba.by_size(batches, body_col):
            names = batch.schema.names
            bases = batch.column(names.index(base_col)).to_pylist()
            bodies = batch.column(names.index(body_col)).to_pylist()
            idx: list[int] = []
            source_site: list[str | None] = []
            pos: list[int] = []
            tag: list[str] = []
            href: list[str] = []
            url: list[str | None] = []
            target: list[str | None] = []
            target_site: list[str | None] = []
            for i, (base, body) in enumerate(zip(bases, bodies)):
                page_site = urltext.site_of(urltext.crawl_key(base))
                for p, (t, h) in enumerate(htmltags.extract_links(body)):
                    r = urltext.resolve_text(base, h)
                    k = urltext.crawl_key(r) if r is not None else None
                    idx.append(i)
                    source_site.append(page_site)
                    pos.append(p)
                    tag.append(t)
                    href.append(h)
                    url.append(r)
                    target.append(k)
                    target_site.append(urltext.site_of(k))
            take = pa.array(idx, pa.int64())
            cols = [pc.take(batch.column(names.index(c)), take) for c in keep]
            cols += [
                pa.array(source_site, pa.string()),
                pa.array(pos, pa.int32()),
                pa.array(tag, pa.string()),
                pa.array(href, pa.string()),
                pa.array(url, pa.string()),
                pa.array(target, pa.string()),
                pa.array(target_site, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(cols, schema=schema)

    return run


def page_links(pages: DataFrame, base_col: str = "url", body_col: str = "body", keep: Sequence[str] = ("url",)) -> DataFrame:
    """One row per link-carrying start tag of every page, in document order.

    Columns: the ``keep`` columns of the page, then ``source_site`` (the
    site of the page's own crawl key), ``pos`` (0-based among the page's
    links), ``tag``, ``href`` (decoded, untrimmed), ``url`` (href
    resolved against ``base_col``; NULL when it does not parse),
    ``target`` (the crawl key of ``url``) and ``target_site``.
    """
    keep = list(keep)
    src = pages.select(*dict.fromkeys([*keep, base_col, body_col]))
    fields = [StructField(c, pages.schema[c].dataType, True) for c in keep] + LINK_FIELDS
    out_schema = StructType(fields)
    arrow_schema = pa.schema(
        [pa.field(c, _arrow_type(pages.schema[c].dataType)) for c in keep]
        + [
            pa.field("source_site", pa.string()),
            pa.field("pos", pa.int32()),
            pa.field("tag", pa.string()),
            pa.field("href", pa.string()),
            pa.field("url", pa.string()),
            pa.field("target", pa.string()),
            pa.field("target_site", pa.string()),
        ]
    )
    return src.mapInArrow(_links_of_batches(base_col, body_col, keep, arrow_schema), out_schema)


def _arrow_type(t):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(t)


def captured_pages(web: DataFrame) -> DataFrame:
    """Captured HTML pages: success status, media type text/html, a body.

    Rows with the same URL are exact copies; they are not removed here
    (that would shuffle every body) but from the link rows, see
    :func:`all_links`.
    """
    pages = web.filter(
        media.is_ok_status("status")
        & (media.media_type_of("content_type") == media.HTML)
        & F.col("body").isNotNull()
    )
    return pages.select("url", "body")


def extract_links(pages: DataFrame) -> DataFrame:
    """Edge table of raw link values: ``parent_url, pos, tag, href``."""
    return all_links(pages).select("parent_url", "pos", "tag", "href")


def all_links(pages: DataFrame) -> DataFrame:
    """Every link of every page with its resolution: ``parent_url, pos,
    tag, href, url, target, target_site`` (``url`` NULL for an unparseable
    link).

    Pages captured more than once (identical copies) yield identical link
    rows, which are dropped here: only the narrow link rows are shuffled,
    never the bodies, and the whole row is the grouping key, so the
    aggregate is a hash aggregate combined map-side.
    """
    renamed = pages.select(F.col("url").alias("parent_url"), "body")
    found = page_links(renamed, "parent_url", "body", keep=["parent_url"])
    return found.distinct()


def resolve_links(links: DataFrame) -> DataFrame:
    """Links whose ``href`` resolves, with the absolute ``url``."""
    return links.filter(F.col("url").isNotNull())


def unparseable_links(links: DataFrame) -> DataFrame:
    """Links whose ``href`` does not resolve against their page."""
    return links.filter(F.col("url").isNull()).select("parent_url", "pos", "tag", "href")


def with_link_sites(links: DataFrame) -> DataFrame:
    """Links with ``source_site`` (of the page) and ``target_site`` (of the
    target); the link pass computes both, other edge tables get the page's
    site here."""
    if "source_site" in links.columns:
        return links
    return links.withColumn("source_site", urls.key_and_site("parent_url")["site"])


def filter_same_site(links: DataFrame) -> DataFrame:
    """Resolved links whose site equals their page's site, with ``site``."""
    sited = with_link_sites(resolve_links(links))
    same = sited.filter(
        F.col("source_site").isNotNull() & (F.col("source_site") == F.col("target_site"))
    )
    return same.withColumn("site", F.col("target_site")).drop("source_site", "target_site")


def link_graph(links: DataFrame) -> DataFrame:
    """Resolved, keyed edges with source and target sites."""
    sited = with_link_sites(resolve_links(links))
    same = F.coalesce(
        F.col("source_site").isNotNull() & (F.col("source_site") == F.col("target_site")), F.lit(False)
    )
    return sited.select(
        "parent_url", "pos", "tag", "target", "source_site", "target_site", same.alias("same_site")
    )


def page_edges(pages: DataFrame) -> DataFrame:
    """``source, target, n_links, same_site``: each pair of a page and a URL that it links to.

    ``pages`` has the ``key`` that names a page, and the ``url`` and ``body`` that its links come from.
    """
    found = page_links(pages.select("key", F.col("url").alias("page"), "body"), "page", keep=["key"])
    edges = found.filter(F.col("target").isNotNull()).select(
        F.col("key").alias("source"), "target",
        F.coalesce(F.col("source_site") == F.col("target_site"), F.lit(False)).alias("same_site"))
    return edges.groupBy("source", "target").agg(F.count("*").alias("n_links"), F.bool_or("same_site").alias("same_site"))


def edge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The edges that only one of two states has, with ``change``: ``added`` or ``removed``."""
    ends = ["source", "target"]
    added = after.join(before, ends, "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(after, ends, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(*ends, "change", "n_links", "same_site")
