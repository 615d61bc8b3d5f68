"""Where documents go in the mirror, and the path rules around it.

A stored document lives at ``<site_folder>/crawled/<dir>/<file_name>``.
These operators derive those parts, pick one document per path, and find
paths that collide, clash with directories or would escape the mirror.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegraph.functions import media, urls

STORED_COLUMNS = [
    "url", "site", "depth", "media_type", "site_folder", "dir", "base_name", "file_name", "has_marker", "body",
]


def with_site(df: DataFrame, col: str = "url") -> DataFrame:
    """Add ``site``: the site key of the normalized URL (NULL without host)."""
    return df.withColumn("site", urls.key_and_site(col)["site"])


def with_site_folder(df: DataFrame, site_col: str = "site") -> DataFrame:
    """Add ``site_folder``, the output folder of the site."""
    return df.withColumn("site_folder", urls.site_folder_of(site_col))


def with_storage_path(df: DataFrame, col: str = "url", parseable_only: bool = False) -> DataFrame:
    """Add ``dir`` and ``base_name`` of the URL in the mirror.

    With ``parseable_only`` rows whose URL has no crawl key are dropped,
    using the same key (one Python pass)."""
    keyed = df.withColumn("_path_key", urls.crawl_key(col))
    if parseable_only:
        keyed = keyed.filter(F.col("_path_key").isNotNull())
    sp = urls.storage_path("_path_key")
    return keyed.withColumn("dir", sp["dir"]).withColumn("base_name", sp["base_name"]).drop("_path_key")


def with_file_name(df: DataFrame) -> DataFrame:
    """Add ``file_name`` (``.ext`` appended to a dotless base name) and
    ``has_marker``."""
    return df.withColumn("file_name", urls.file_name_of("base_name", "ext")).withColumn(
        "has_marker", urls.has_marker_of("base_name")
    )


def stored_documents(classified: DataFrame) -> DataFrame:
    """Stored rows of a classified fetch, shaped as the documents table.

    ``url`` is the requested key, ``body`` the final response's bytes.
    """
    sp = urls.storage_path("url")
    pathed = classified.filter(F.col("outcome") == "stored").select(
        "url",
        "site",
        "depth",
        "media_type",
        urls.site_folder_of("site").alias("site_folder"),
        sp["dir"].alias("dir"),
        sp["base_name"].alias("base_name"),
        media.ext_of("media_type").alias("ext"),
        "body",
    )
    return with_file_name(pathed).select(*STORED_COLUMNS)


PATH_COLUMNS = ["site_folder", "dir", "file_name"]


def _path_claims(stored: DataFrame) -> DataFrame:
    """Per output path: how many documents claim it and the winner's URL
    (lowest depth, then smallest URL).

    An aggregate over the narrow columns, combined map-side, so a path
    claimed by very many URLs never gathers its rows in one task and bodies
    never take part.
    """
    narrow = stored.select(*PATH_COLUMNS, "depth", "url")
    return narrow.groupBy(*PATH_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.min(F.struct("depth", "url"))["url"].alias("_winner"),
    )


def path_winners(stored: DataFrame) -> DataFrame:
    """Each output path with the ``url`` of the document kept for it."""
    return _path_claims(stored).select(*PATH_COLUMNS, F.col("_winner").alias("url"))


def dedupe_paths(stored: DataFrame) -> DataFrame:
    """One document per output path: the lowest depth, then smallest URL."""
    return stored.join(path_winners(stored), [*PATH_COLUMNS, "url"], "left_semi")


def path_collisions(stored: DataFrame) -> DataFrame:
    """Every URL whose path is claimed by two or more stored documents,
    with the winner flagged."""
    claims = _path_claims(stored).filter(F.col("n_claims") >= 2)
    narrow = stored.select(*PATH_COLUMNS, "url")
    joined = narrow.join(claims, PATH_COLUMNS, "inner")
    return joined.select(
        *PATH_COLUMNS, "url", (F.col("url") == F.col("_winner")).alias("winner"), "n_claims"
    )


def file_path_of(dir_col: str = "dir", name_col: str = "file_name"):
    d, n = F.col(dir_col), F.col(name_col)
    return F.when(d == "", n).otherwise(F.concat(d, F.lit("/"), n))


def dir_prefixes(dir_col: str = "dir"):
    """Every ``/``-prefix of a directory, the directory itself included."""
    parts = F.split(F.col(dir_col), "/", -1)
    return F.when(F.col(dir_col) == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    )


def file_dir_conflicts(kept: DataFrame) -> DataFrame:
    """Kept documents whose file path is needed as a directory by others.

    Directory prefixes are exploded and counted per site folder (an
    aggregate, combined map-side), then joined to the documents' paths; no
    pairs of documents are formed.
    """
    needed = (
        kept.select("site_folder", F.explode(dir_prefixes()).alias("path"))
        .groupBy("site_folder", "path")
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    files = kept.select("site_folder", "dir", "file_name", "url", file_path_of().alias("path"))
    return files.join(needed, ["site_folder", "path"], "inner").select(
        "site_folder", "dir", "file_name", "url", "n_children"
    )


def unsafe_path(dir_col: str = "dir", name_col: str = "file_name"):
    """True when a path would escape or break the mirror folder."""
    d, n = F.col(dir_col), F.col(name_col)
    segs = F.split(d, "/", -1)
    dot_seg = F.exists(segs, lambda s: s.isin(".", ".."))
    nul = F.lit("\u0000")
    return (
        dot_seg
        | F.contains(d, nul)
        | F.contains(n, F.lit("/"))
        | F.contains(n, nul)
        | n.isin(".", "..")
    )
