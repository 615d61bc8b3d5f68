"""URLs that sites list in their sitemaps.

A sitemap is a well-formed XML document whose root is ``urlset``; it lists the text
of every ``loc`` in a ``url`` of the root.  Sitemap indexes and feeds list nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegraph.functions import batches as ba
from sitegraph.functions import urls

# An encoding that the document names in its first line.  A byte order mark comes before that.
DECLARED = re.compile(rb"""<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z][A-Za-z0-9._-]*)["'][^>]*\?>""")
LISTED = "document string, url string, problem string"


def _children(element: ElementTree.Element, name: str) -> list[ElementTree.Element]:
    """Children called ``name`` in any namespace."""
    return [c for c in element if c.tag.rpartition("}")[2] == name]


def sitemap_urls(body: bytes) -> list[str]:
    """The URLs that ``body`` lists; raises ``ParseError`` if it is not well-formed.

    The parser knows few encodings, so a declared one is decoded first.
    """
    declared = DECLARED.match(body)
    root = ElementTree.fromstring(body.decode(declared[1].decode()) if declared else body)
    if root.tag.rpartition("}")[2] != "urlset":
        return []
    return ["".join(loc.itertext()).strip() for url in _children(root, "url") for loc in _children(url, "loc")]


def listed_urls(documents: DataFrame) -> DataFrame:
    """``document, url, problem`` for XML documents (``url``, ``body``).

    One row per listed URL, and one with the parser's complaint instead of a URL
    for each document that is not well-formed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ba.by_size(batches):
            rows = []
            for document, body in zip(batch["url"].to_pylist(), batch["body"]):
                try:
                    rows += [(document, url, None) for url in sitemap_urls(body.as_py() or b"")]
                except (ElementTree.ParseError, ValueError, LookupError) as problem:
                    rows.append((document, None, str(problem)))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["document", "url", "problem"])

    return documents.select("url", "body").mapInArrow(read, LISTED)


def sitemap_seeds(listed: DataFrame) -> DataFrame:
    """Depth-0 frontier rows for the listed URLs that are on their document's own site."""
    own = F.col("own.site") == urls.key_and_site("document")["site"]
    usable = listed.filter(F.col("url").isNotNull()).withColumn("problem", urls.seed_problem("url"))
    keyed = usable.filter(F.col("problem").isNull()).withColumn("own", urls.key_and_site("url"))
    return keyed.filter(own).select(F.col("own.key").alias("url"), "own.site").distinct().select(
        "url", "site", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("parent_url"), F.lit(0).alias("pos")
    )
