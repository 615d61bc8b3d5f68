"""Media types of responses and the file extensions of storable documents."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text media types a crawl stores, with the file extension of each.
TEXT_TYPE_EXTENSIONS = {
    "text/html": "html",
    "text/css": "css",
    "application/javascript": "js",
    "text/javascript": "js",
    "text/plain": "txt",
    "application/json": "json",
    "application/xml": "xml",
    "text/xml": "xml",
}

# Media type whose documents are parsed for links.
HTML = "text/html"

# Statuses a client follows to the Location header.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def media_type_of(content_type: Column | str) -> Column:
    """Header part before the first ``;``, white space trimmed, lower-cased."""
    head = F.substring_index(_c(content_type), ";", 1)
    return F.lower(F.regexp_replace(head, r"^\s+|\s+$", ""))


def ext_of(media_type: Column | str) -> Column:
    """File extension of a storable media type; NULL for any other type."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(TEXT_TYPE_EXTENSIONS.items())])
    return F.try_element_at(mapping, _c(media_type))


def is_ok_status(status: Column | str) -> Column:
    return _c(status).between(200, 299)


def is_redirect(status: Column | str) -> Column:
    return _c(status).isin(*REDIRECT_STATUSES)
