"""URL parsing, reference resolution and normalization for single strings.

These are the per-value helpers behind the URL columns in
:mod:`sitegraph.functions.urls`.  They run inside Arrow-batched pandas UDFs
on the executors; nothing here touches Spark.

The rules follow the URL model of the HTTP client a crawler would use:

* parsing rejects control characters before the fragment, a bad ``%``
  escape anywhere but the query, a non-numeric port, a relative reference
  whose first segment holds ``:``, and characters not allowed in a host;
* resolution is RFC 3986 section 5.2, with dot segments removed even from
  absolute references and doubled slashes kept;
* normalization lower-cases the scheme and host, drops the default port and
  an empty ``?``, and rewrites percent-escapes in the path so that
  unreserved characters are decoded and everything else is encoded with
  upper-case hex.  The query is kept as written, as are ``www.``, path case,
  slashes and dot segments.
"""

from __future__ import annotations

import html.entities
import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

# The five parts of any reference: scheme, authority, path, query and fragment.
_PARTS = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.S)
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")
# A host: letters of any script, some signs, and escapes of what isn't ASCII, or of "%".
_HOST = re.compile(r"""(?:[A-Za-z0-9._~!$&'()*+,;=:<>"\[\]-]|[^\x00-\x7f]|%25|%[89A-Fa-f][0-9A-Fa-f])*""")
# What follows the last colon of a host, or the brackets around one, is a port.
_PORTED = re.compile(r"\[.*\](?::[0-9]*)?|(?!\[)(?:[^:]*|.*:[0-9]*)", re.S)

# Characters left unescaped in a normalized path, and in a normalized fragment.
_PATH_SIGNS = ":/[]@!$&'()*+,;="
_FRAGMENT_SIGNS = _PATH_SIGNS + "?"

_DEFAULT_PORT = {"http": "80", "https": "443"}
_PORT_AT_END = re.compile(r"(:[0-9]+)/?$")


@dataclass(frozen=True)
class Url:
    """A parsed URL.  ``host``, ``path`` and ``fragment`` are decoded; ``opaque`` is what
    follows a scheme without a slash, as in ``mailto:``."""

    scheme: str = ""
    opaque: str = ""
    user: str | None = None
    host: str = ""
    path: str = ""
    raw_query: str = ""
    fragment: str = ""


def _decoded(text: str) -> str:
    return unquote(text, errors="surrogateescape") if "%" in text else text


def _encoded(text: str, signs: str) -> str:
    return quote(text, safe=signs, errors="surrogateescape")


def _parts(text: str) -> tuple[str | None, str | None, str, str | None, str | None]:
    """Scheme, authority, path, query and fragment as written; None for a part that isn't there."""
    return _PARTS.fullmatch(text).groups()


def parse(raw: str | None) -> Url | None:
    """Parse a URL or reference; ``None`` when it does not parse."""
    if raw is None:
        return None
    scheme, authority, path, query, fragment = _parts(raw)
    query, fragment = query or "", fragment or ""
    if _CONTROL.search(raw[: len(raw) - len(fragment)]) or _BAD_ESCAPE.search(fragment):
        return None
    if raw.startswith(":") or (scheme is not None and not _SCHEME.fullmatch(scheme)):
        # A colon in the first segment of a path reads as the end of a scheme.
        return None
    scheme = (scheme or "").lower()
    if scheme and authority is None and not path.startswith("/"):
        return Url(scheme, opaque=path, raw_query=query, fragment=_decoded(fragment))
    if authority == "" and not scheme and path:
        # Three slashes without a scheme begin a path.
        path = f"//{path}"
    user, at, host = (authority or "").rpartition("@")
    if not (_HOST.fullmatch(host) and _PORTED.fullmatch(host)) or _BAD_ESCAPE.search(user + "/" + path):
        return None
    return Url(scheme, "", user if at else None, _decoded(host), _decoded(path), query, _decoded(fragment))


# ---------------------------------------------------------------------------
# Resolution on the written form.  The parser decides whether a reference is
# usable; the result keeps every component as it was spelled, so that
# normalization, not resolution, folds case and escapes.


def without_dots(path: str) -> str:
    """``path`` from the root, each ``..`` taken back with the segment before it."""
    if not path:
        return ""
    kept: list[str] = []
    segments = path.removeprefix("/").split("/")
    for segment in segments:
        if segment == "..":
            del kept[-1:]
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return "/" + "/".join(kept)


def _composed(scheme: str | None, authority: str | None, path: str, query: str | None, fragment: str | None) -> str:
    """The parts joined again, each with the sign that introduces it."""
    head = ("" if scheme is None else f"{scheme}:") + ("" if authority is None else f"//{authority}")
    return head + path + ("" if query is None else f"?{query}") + ("" if fragment is None else f"#{fragment}")


def resolve_text(base: str | None, href: str | None) -> str | None:
    """Resolve ``href`` against ``base`` and keep the written spelling.

    Returns ``None`` when either value does not parse.  An empty ``href``
    gives the page itself.
    """
    link = parse(href)
    if link is None or parse(base) is None:
        return None
    if link.opaque:
        # scheme:opaque references (mailto:, javascript:) stand as written.
        return href
    scheme, authority, path, query, fragment = _parts(href)
    if scheme is None:
        scheme, own_authority, own_path, own_query, own_fragment = _parts(base)
        if authority is None:
            authority = own_authority
            if not path:
                path = own_path
                if query is None:
                    # Nothing but perhaps a fragment: the page itself.
                    query, fragment = own_query, own_fragment if fragment is None else fragment
            elif not path.startswith("/"):
                path = own_path[: own_path.rfind("/") + 1] + path
    return _composed(scheme, authority, without_dots(path), query, fragment)


# ---------------------------------------------------------------------------
# Normalization


def _without_default_port(host: str, scheme: str) -> str:
    port = _PORT_AT_END.search(host)
    if port and port[1][1:] == _DEFAULT_PORT.get(scheme):
        return host[: port.start()] + host[port.end() :]
    return host


def normalize(raw: str | None, drop_fragment: bool = False, root_path: bool = False) -> str | None:
    """Canonical form of a URL string, or ``None`` when it does not parse."""
    u = parse(raw)
    if u is None:
        return None
    scheme, authority, path = u.scheme or None, None, u.opaque
    if not u.opaque:
        host = _without_default_port(u.host.lower(), u.scheme)
        if scheme or host or u.user is not None:
            authority = host if u.user is None else f"{u.user}@{host}"
        path = u.path
        if host and path[:1] != "/" and (path or root_path) or (root_path and scheme and not path):
            path = f"/{path}"
        path = _encoded(path, _PATH_SIGNS)
    fragment = _encoded(u.fragment, _FRAGMENT_SIGNS) if u.fragment and not drop_fragment else None
    out = _composed(scheme, authority, path, u.raw_query or None, fragment)
    return None if parse(out) is None else out


def crawl_key(raw: str | None) -> str | None:
    """The identity a crawl uses: normalized, no fragment, empty path as ``/``."""
    return normalize(raw, drop_fragment=True, root_path=True)


# ---------------------------------------------------------------------------
# Entity decoding inside attribute values.

_ENTITY = re.compile(r"&(#[xX][0-9a-fA-F]+;?|#[0-9]+;?|[A-Za-z0-9]+;?)")
_HTML5 = html.entities.html5


def _referenced(digits: str) -> str:
    """The character of a numeric reference, like ``65`` or ``x41``."""
    return chr(int(digits[1:], 16) if digits[0] in "xX" else int(digits))


def unescape_attribute(value: str) -> str:
    """Decode character references the way an HTML tokenizer does in attributes.

    A named reference without ``;`` followed by ``=`` is left alone, and
    names are never matched by prefix.
    """
    if "&" not in value:
        return value

    def repl(m: re.Match) -> str:
        name = m.group(1)
        if name[0] == "#":
            # html.unescape drops references to control characters; they stand for
            # themselves, and make the link invalid later on.
            return html.unescape(m.group(0)) or _referenced(name[1:].rstrip(";"))
        if name[-1] != ";" and value[m.end() : m.end() + 1] == "=":
            return m.group(0)
        hit = _HTML5.get(name)
        if hit is None:
            return m.group(0)
        return hit

    return _ENTITY.sub(repl, value)


# ---------------------------------------------------------------------------
# Site key, for values already inside a Python batch.  The column form is
# sitegraph.functions.urls.site_of; both follow the same rules.


def _punycode_labels(host: str) -> str | None:
    out = []
    for label in host.split("."):
        if label.startswith("xn--"):
            try:
                out.append(label[4:].encode("ascii").decode("punycode"))
            except (UnicodeError, ValueError):
                return None
        else:
            out.append(label)
    return ".".join(out)


def site_of(normalized: str | None) -> str | None:
    """Site key of a normalized URL: host without the scheme's default port
    and one leading ``www.``, Punycode decoded, any other port kept."""
    if normalized is None:
        return None
    scheme, authority, *_ = _parts(normalized)
    scheme = (scheme or "").lower()
    if not authority:
        return None
    hostport = authority[authority.rfind("@") + 1 :]
    host, port = hostport, ""
    colon = hostport.rfind(":")
    if colon != -1 and all("0" <= c <= "9" for c in hostport[colon + 1 :]):
        if not hostport.startswith("[") or hostport[:colon].endswith("]"):
            host, port = hostport[:colon], hostport[colon + 1 :]
    if host == "":
        return None
    if _DEFAULT_PORT.get(scheme) == port:
        port = ""
    if host.startswith("www."):
        host = host[4:]
    decoded = _punycode_labels(host) if "xn--" in host else host
    if decoded is None:
        return None
    return decoded + (":" + port if port else "")
