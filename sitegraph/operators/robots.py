"""What the robots.txt of each site allows a crawler to request (RFC 9309).

Each site's file is reduced once to the rules that concern the crawler.  A crawl round joins
them to its URLs by the address of the file, so no task needs the rules of all sites.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from sitegraph.functions import media, urls

PRODUCT_TOKEN = "mirrorbot"
# Rules are kept as text: a line for each, "+" (allow) or "-" (disallow) and its pattern.
EVERYTHING_ALLOWED, NOTHING_ALLOWED = "", "-"

_LINE = re.compile(rb"[ \t]*([A-Za-z-]+)[ \t]*:[ \t]*([^#]*)")
_ESCAPE_OR_BYTE = re.compile(rb"%[0-9A-Fa-f]{2}|.", re.DOTALL)
_UNRESERVED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-._~"
# Characters that separate the parts of a URL: escaped and plain, they differ.
_RESERVED = b":/?#[]@!&'()+,;="


def comparable(text: bytes, special: bytes = b"") -> str:
    """``text`` with one spelling for equal octets: escaped unless unreserved or a separator.

    ``special`` characters stay as they are.
    """

    def spelled(found: re.Match) -> bytes:
        sign = found[0]
        if len(sign) == 3:
            octet = bytes([int(sign[1:], 16)])
            return octet if octet in _UNRESERVED else sign.upper()
        return sign if sign in _UNRESERVED + _RESERVED + special else b"%%%02X" % sign[0]

    return _ESCAPE_OR_BYTE.sub(spelled, text).decode("ascii")


def rules_for(body: bytes | None, token: str = PRODUCT_TOKEN) -> str:
    """The rules of a robots.txt for the crawler ``token``.

    They come from all groups that name it, in any case, or, if none does, from those for
    ``*``.  Whatever is neither a group nor a rule is skipped.
    """
    own: list[str] = []
    others: list[str] = []
    named = False
    current: list[list[str]] = []
    in_names = False
    for line in re.split(rb"\r\n|\r|\n", (body or b"").removeprefix(b"\xef\xbb\xbf")):
        found = _LINE.match(line)
        if not found:
            continue
        kind, value = found[1].lower(), found[2].strip()
        if kind == b"user-agent":
            if not in_names:
                current, in_names = [], True
            if re.match(rb"[A-Za-z_-]*", value)[0].lower() == token.lower().encode():
                named = True
                current.append(own)
            elif value.split()[:1] == [b"*"]:
                current.append(others)
        elif kind in (b"allow", b"disallow"):
            in_names = False
            if value:
                rule = ("+" if kind == b"allow" else "-") + _pattern(value)
                for rules in current:
                    rules.append(rule)
    return "\n".join(dict.fromkeys(own if named else others))


def _pattern(value: bytes) -> str:
    """A rule's path: ``*`` stands for anything, and ``$`` at the end for the end."""
    end = b"$" if value.endswith(b"$") else b""
    return comparable(value.removesuffix(end), b"*") + end.decode()


def _fits(path: str, pattern: str) -> bool:
    first, *parts = pattern.removesuffix("$").split("*")
    if not path.startswith(first):
        return False
    at, last = len(first), None
    if pattern.endswith("$"):
        if not parts:
            return path == first
        last = parts.pop()
    for part in parts:
        at = path.find(part, at)
        if at < 0:
            return False
        at += len(part)
    return last is None or (path.endswith(last) and len(path) - len(last) >= at)


@lru_cache(maxsize=64)
def _longest_first(rules: str) -> list[tuple[bool, str]]:
    """Rules as ``allow, pattern``: the longest decides, and of equally long ones an allowing one."""
    parsed = [(rule[0] == "+", rule[1:]) for rule in rules.split("\n") if rule]
    return sorted(parsed, key=lambda rule: (-len(rule[1]), not rule[0]))


def permits(rules: str | None, url: str) -> bool:
    """Do the rules of its site allow a normalized ``url``?  The robots.txt itself is
    always allowed, unless nothing is."""
    if not rules:
        return True
    if rules == NOTHING_ALLOWED:
        return False
    path = "/" + url.partition("://")[2].partition("#")[0].partition("/")[2]
    if path == "/robots.txt":
        return True
    path = comparable(path.encode())
    return next((allow for allow, pattern in _longest_first(rules) if _fits(path, pattern)), True)


@F.pandas_udf(StringType())
def _rules(body: pd.Series) -> pd.Series:
    return body.map(rules_for, na_action=None)


@F.pandas_udf(BooleanType())
def _permits(rules: pd.Series, url: pd.Series) -> pd.Series:
    return pd.Series([permits(r, u) for r, u in zip(rules, url)], dtype=bool)


def robots_rules(robots_files: DataFrame) -> DataFrame:
    """``robots_url, rules`` from requested robots.txt files (``url, status, body``).

    A site that failed to answer (no status, or 500 and above) allows nothing, one without
    the file everything.  If several spellings of one address were requested, the smallest
    counts.
    """
    first = robots_files.withColumn("robots_url", urls.crawl_key("url")).filter(F.col("robots_url").isNotNull()).groupBy(
        "robots_url").agg(F.min(F.struct("url", "status", "body")).alias("file")).select("robots_url", "file.*")
    return first.select(
        "robots_url",
        F.when(F.col("status").isNull() | (F.col("status") >= 500), F.lit(NOTHING_ALLOWED))
        .when(media.is_ok_status("status"), _rules("body"))
        .otherwise(F.lit(EVERYTHING_ALLOWED)).alias("rules"),
    )


def with_permission(frontier: DataFrame, rules: DataFrame) -> DataFrame:
    """``frontier`` (normalized ``url``) with ``permitted``, by the :func:`robots_rules` of each URL's
    scheme, host and port.  Without a file, everything is."""
    address = F.concat(urls.url_scheme("url"), F.lit("://"), urls.url_host_port("url"), F.lit("/robots.txt"))
    found = frontier.withColumn("robots_url", address).join(rules, "robots_url", "left")
    checked = F.when(F.coalesce("rules", F.lit("")) == "", F.lit(True)).otherwise(_permits("rules", "url"))
    return found.withColumn("permitted", checked).drop("robots_url", "rules")
