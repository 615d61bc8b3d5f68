"""URL columns.

Most of the work is native Spark SQL on already-normalized URLs: the site
key, the output folder and the mirror path are string, array and
higher-order functions that stay in the JVM.  Parsing, RFC 3986 resolution
and percent-escape normalization need a real URL parser, so those three are
Arrow-batched pandas UDFs over :mod:`sitegraph.functions.urltext`; each
caches repeated values within a batch.  Columns of URLs that are plainly
canonical already pass without the parser.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from sitegraph.functions import urltext

# ---------------------------------------------------------------------------
# Python-backed columns


def _cached(fn, series: pd.Series) -> pd.Series:
    cache: dict = {}
    out = []
    for v in series:
        if v is None or (isinstance(v, float) and pd.isna(v)):
            out.append(None)
            continue
        hit = cache.get(v, cache)
        if hit is cache:
            hit = fn(v)
            cache[v] = hit
        out.append(hit)
    return pd.Series(out, dtype=object)


def _evaluated_once(udf):
    """Mark a URL function so Catalyst evaluates it exactly where it is
    written.

    Catalyst treats a deterministic Python UDF as free to copy: a filter on
    its result is pushed below a repartition with the call inlined, so the
    Python pass runs twice, once before the rows are spread over the
    cores.  The functions here are pure; the mark only stops that rewrite.
    """
    return udf.asNondeterministic()


@_evaluated_once
@pandas_udf(StringType())
def _normalize_keep_fragment(s: pd.Series) -> pd.Series:
    return _cached(urltext.normalize, s)


@_evaluated_once
@pandas_udf(StringType())
def _crawl_key(s: pd.Series) -> pd.Series:
    return _cached(urltext.crawl_key, s)


@_evaluated_once
@pandas_udf(StringType())
def _resolve(base: pd.Series, href: pd.Series) -> pd.Series:
    cache: dict = {}
    out = []
    for b, h in zip(base, href):
        k = (b, h)
        if k not in cache:
            cache[k] = urltext.resolve_text(b, h)
        out.append(cache[k])
    return pd.Series(out, dtype=object)


_KEY_SITE = StructType([StructField("key", StringType(), True), StructField("site", StringType(), True)])


def _key_and_site(v: str) -> tuple[str | None, str | None]:
    k = urltext.crawl_key(v)
    return k, urltext.site_of(k)


@_evaluated_once
@pandas_udf(_KEY_SITE)
def _key_site(s: pd.Series) -> pd.DataFrame:
    pairs = _cached(_key_and_site, s)
    keys = [p[0] if p is not None else None for p in pairs]
    sites = [p[1] if p is not None else None for p in pairs]
    return pd.DataFrame({"key": pd.Series(keys, dtype=object), "site": pd.Series(sites, dtype=object)})


def _is_canonical(c: Column) -> Column:
    """Whether ``c`` is surely its own crawl key: plain characters only, no port,
    no query.  Such URLs, most of a crawl's, need no parser."""
    return F.coalesce(c.rlike(r"\Ahttps?://[a-z0-9.-]+/[A-Za-z0-9/_.~-]*\z") & ~c.contains("xn--"), F.lit(False))


def _unless_canonical(udf, column: str) -> Column:
    """A URL function of ``column`` that leaves canonical URLs as they are."""
    c = F.col(column)
    return F.when(_is_canonical(c), c).otherwise(udf(F.when(~_is_canonical(c), c)))


def key_and_site(col: Column | str) -> Column:
    """``struct(key, site)`` of a raw URL in one pass: the crawl key
    and the site key (NULL when there is no host)."""
    if not isinstance(col, str):
        return _key_site(col)
    c = F.col(col)
    site = F.regexp_replace(F.regexp_extract(c, "://([^/]*)", 1), r"^www\.", "")
    own = F.struct(c.alias("key"), site.alias("site"))
    return F.when(_is_canonical(c), own).otherwise(_key_site(F.when(~_is_canonical(c), c)))


def _parse_reason(v: str) -> str | None:
    if v.strip(" \t\n\r\f\v") == "":
        return "blank"
    u = urltext.parse(v)
    if u is None or urltext.normalize(v) is None:
        return "unparseable"
    if not u.scheme:
        return "relative"
    if not u.host:
        return "no_host"
    return None


@_evaluated_once
@pandas_udf(StringType())
def _seed_problem(s: pd.Series) -> pd.Series:
    out = _cached(_parse_reason, s)
    return out.where(s.notna(), "null")


def _unicode_host(host: str) -> str | None:
    labels = host.split(".")
    out = []
    for label in labels:
        if label.startswith("xn--"):
            try:
                out.append(label[4:].encode("ascii").decode("punycode"))
            except (UnicodeError, ValueError):
                return None
        else:
            out.append(label)
    return ".".join(out)


@_evaluated_once
@pandas_udf(StringType())
def _punycode_to_unicode(s: pd.Series) -> pd.Series:
    return _cached(_unicode_host, s)


def normalize_url(col: Column | str, drop_fragment: bool = False) -> Column:
    """Canonical spelling of a URL; NULL when it does not parse.

    With ``drop_fragment`` this is the crawl key: fragment removed and an
    empty path read as ``/``.
    """
    udf = _crawl_key if drop_fragment else _normalize_keep_fragment
    return _unless_canonical(udf, col) if isinstance(col, str) else udf(col)


def crawl_key(col: Column | str) -> Column:
    """The identity a crawl requests and deduplicates by."""
    return normalize_url(col, drop_fragment=True)


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """``href`` made absolute against ``base``; NULL when either does not parse."""
    b = F.col(base) if isinstance(base, str) else base
    h = F.col(href) if isinstance(href, str) else href
    return _resolve(b, h)


def seed_problem(col: Column | str) -> Column:
    """Why a raw URL cannot start a crawl: null, blank, unparseable,
    relative or no_host; NULL for a usable URL."""
    c = F.col(col) if isinstance(col, str) else col
    return _seed_problem(c)


# ---------------------------------------------------------------------------
# Native columns over normalized URLs

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
_OPAQUE = r"^[A-Za-z][A-Za-z0-9+.\-]*:[^/]"
_QUERY = r"^[^?#]*\?([^#]*)"
_HOST_PORT = r"^(.*?)(?::([0-9]*))?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def url_scheme(col: Column | str) -> Column:
    return F.lower(F.regexp_extract(_c(col), _SCHEME, 1))


def url_host_port(col: Column | str) -> Column:
    """``host[:port]`` of a URL, without user info; empty without a host."""
    authority = F.regexp_extract(_c(col), _AUTHORITY, 1)
    return F.regexp_replace(authority, r"^.*@", "")


def url_host(col: Column | str) -> Column:
    return F.regexp_extract(url_host_port(col), _HOST_PORT, 1)


def url_path(col: Column | str) -> Column:
    """Path of a URL or reference; empty for ``scheme:opaque`` values."""
    c = _c(col)
    return F.when(c.rlike(_OPAQUE), F.lit("")).otherwise(F.regexp_extract(c, _PATH, 1))


def url_query(col: Column | str) -> Column:
    return F.regexp_extract(_c(col), _QUERY, 1)


def site_of(col: Column | str) -> Column:
    """Site key of a normalized URL: host without the scheme's default port
    and one leading ``www.``, Punycode labels decoded, any other port kept.
    NULL when there is no host or a Punycode label does not decode."""
    if isinstance(col, str):
        return _memo(("site_of", col), lambda: _site_of(F.col(col)))
    return _site_of(col)


def _site_of(col: Column) -> Column:
    c = _c(col)
    hostport = url_host_port(c)
    host = F.regexp_extract(hostport, _HOST_PORT, 1)
    port = F.regexp_extract(hostport, _HOST_PORT, 2)
    scheme = url_scheme(c)
    port = F.when(
        ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443")), F.lit("")
    ).otherwise(port)
    bare = F.regexp_replace(host, r"^www\.", "")
    # Only hosts with Punycode labels cross into Python; the rest pass NULL.
    decoded = F.coalesce(
        F.when(bare.contains("xn--"), _punycode_to_unicode(F.when(bare.contains("xn--"), bare))),
        F.when(~bare.contains("xn--"), bare),
    )
    return F.when(
        c.isNull() | (host == "") | decoded.isNull(), F.lit(None).cast("string")
    ).otherwise(F.concat(decoded, F.when(port != "", F.concat(F.lit(":"), port)).otherwise(F.lit(""))))


def site_folder_of(site: Column | str) -> Column:
    """Output folder of a site: dots become ``_`` and ``_<port>`` is added
    unless the port is 80 or 443.  IPv6 brackets are dropped and ``:``
    becomes ``_``."""
    s = _c(site)
    host = F.regexp_extract(s, _HOST_PORT, 1)
    port = F.regexp_extract(s, _HOST_PORT, 2)
    host = F.regexp_replace(host, r"^\[(.*)\]$", "$1")
    folder = F.translate(host, ".:", "__")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            folder,
            F.when(~port.isin("", "80", "443"), F.concat(F.lit("_"), port)).otherwise(F.lit("")),
        )
    )


def decoded_path(col: Column | str) -> Column:
    """Percent-decoded path of a normalized URL (``+`` stays ``+``)."""
    return F.try_url_decode(F.regexp_replace(url_path(col), r"\+", "%2B"))


def query_pairs(query: Column) -> Column:
    """Decoded ``(name, pos, value)`` pairs of a raw query, in written order.

    ``+`` decodes to a space; a pair holding ``;`` or a bad escape is left
    out, as is an empty pair.  ``pos`` is the pair's 0-based position in the
    raw query.
    """
    parts = F.split(query, "&", -1)
    raw = F.transform(
        parts,
        lambda p, i: F.struct(
            F.try_url_decode(F.substring_index(p, "=", 1)).alias("name"),
            i.alias("pos"),
            F.try_url_decode(
                F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).otherwise(F.lit(""))
            ).alias("value"),
            ((p != "") & ~p.contains(";")).alias("ok"),
        ),
    )
    kept = F.filter(raw, lambda x: x["ok"] & x["name"].isNotNull() & x["value"].isNotNull())
    return F.transform(kept, lambda x: F.struct(x["name"].alias("name"), x["pos"].alias("pos"), x["value"].alias("value")))


_MEMO: dict = {}


def _memo(key, build):
    """Reuse column expressions built for a column name (they are
    unresolved, so any DataFrame with that column can use them)."""
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), *key)
    hit = _MEMO.get(key)
    if hit is None:
        hit = _MEMO[key] = build()
    return hit


def storage_path(col: Column | str) -> Column:
    """``struct(dir, base_name)`` of a normalized URL in the mirror.

    The decoded path loses one trailing and one leading ``/`` and is split
    on ``/``; the last segment is the name (``_index`` when empty) and the
    rest is the directory.  ``*`` becomes ``_`` in both.  Decoded query
    parameters, sorted by name with values in written order, are appended
    to the name as ``__name-v1-v2_other-v``.
    """
    if isinstance(col, str):
        return _memo(("storage_path", col), lambda: _storage_path(F.col(col)))
    return _storage_path(col)


def _storage_path(col: Column) -> Column:
    c = col
    p = decoded_path(c)
    p1 = F.regexp_replace(p, r"/\z", "")
    p2 = F.regexp_replace(p1, r"^/", "")
    segs = F.split(p2, "/", -1)
    last = F.element_at(segs, -1)
    name = F.translate(F.when(last == "", F.lit("_index")).otherwise(last), "*", "_")
    directory = F.translate(F.array_join(F.slice(segs, 1, F.size(segs) - 1), "/"), "*", "_")
    pairs = F.array_sort(query_pairs(url_query(c)))
    items = F.transform(
        pairs,
        lambda x, i: F.concat(
            F.when(i == 0, F.lit(""))
            .when(F.get(pairs, i - 1)["name"] == x["name"], F.lit(""))
            .otherwise(F.lit("_")),
            F.when((i == 0) | (F.get(pairs, i - 1)["name"] != x["name"]), x["name"]).otherwise(F.lit("")),
            F.lit("-"),
            x["value"],
        ),
    )
    suffix = F.when(F.size(pairs) > 0, F.concat(F.lit("__"), F.array_join(items, ""))).otherwise(F.lit(""))
    return F.when(p.isNull(), F.lit(None)).otherwise(
        F.struct(directory.alias("dir"), F.concat(name, suffix).alias("base_name"))
    )


def file_name_of(base_name: Column | str, ext: Column | str) -> Column:
    """``base_name`` plus ``.<ext>`` when it holds no dot."""
    b, e = _c(base_name), _c(ext)
    return F.when(b.contains("."), b).otherwise(F.concat(b, F.lit("."), e))


def has_marker_of(base_name: Column | str) -> Column:
    """A root-like document gets a marker file beside its ``_index.<ext>``."""
    return _c(base_name) == F.lit("_index")
