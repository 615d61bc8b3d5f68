"""Find link-carrying start tags in an HTML document.

A small tokenizer that reads markup the way a browser's tokenizer does for
the parts a crawler cares about:

* tag and attribute names are case-insensitive; attribute values may be
  double-quoted, single-quoted or unquoted, and a valueless attribute reads
  as the empty string;
* when an attribute repeats, the first one counts;
* character references in values are decoded with the attribute rules
  (``&copy=3`` stays as written);
* nothing inside comments, ``<!...>`` / ``<?...>`` declarations, or the text
  of raw-text elements (``script``, ``style``, ``iframe``, ``noscript``,
  ``noembed``, ``noframes``, ``textarea``, ``title``, ``xmp``) is read as a
  tag, and everything after ``<plaintext>`` is text.

It yields one item per start tag of a linking element that carries that
element's link attribute.  No tree is built.  The same pass can give the links new
values in place, which leaves every other byte as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from sitegraph.functions.urltext import unescape_attribute

# Link-carrying elements and the attribute that holds the link.
LINK_ATTRIBUTE = {
    "a": "href",
    "blockquote": "cite",
    "iframe": "src",
    "link": "href",
    "script": "src",
}

# Elements whose content is text up to their own end tag.
RAW_TEXT = frozenset(["iframe", "noembed", "noframes", "noscript", "script", "style", "textarea", "title", "xmp"])

_WS = " \t\n\r\f"
_NAME_END = re.compile(r"[\t\n\r\f />]")
_ATTR_NAME_END = re.compile(r"[\t\n\r\f />=]")
_UNQUOTED_END = re.compile(r"[\t\n\r\f >]")
_NEEDS_QUOTES = re.compile(r"[\s\"'=<>`]")
_COMMENT_END = re.compile("--!?>")
_MARKUP = re.compile(r"<(?:(!--)|([!?])|(/)|([A-Za-z]))")


def _skip_ws(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _WS:
        i += 1
    return i


# Where an attribute's value lies and what stands before it: a quote, the ``=`` of an
# unquoted value, or nothing if there is no value.
Place = tuple[int, int, str]


def _lower(name: str) -> str:
    """Only A-Z have a lower case in the names of tags and attributes."""
    return name.lower() if name.isascii() else name


def _read_start_tag(s: str, i: int) -> tuple[str, list[tuple[str, Place]], int]:
    """Read the tag whose name starts at ``i``; return name, attributes, end."""
    n = len(s)
    m = _NAME_END.search(s, i)
    j = m.start() if m else n
    name = _lower(s[i:j])
    attrs: list[tuple[str, Place]] = []
    i = j
    while i < n:
        while i < n and (s[i] in _WS or s[i] == "/"):
            i += 1
        if i >= n:
            break
        if s[i] == ">":
            return name, attrs, i + 1
        start = i
        # An '=' before the name starts belongs to the name.
        i += 1
        m = _ATTR_NAME_END.search(s, i)
        i = m.start() if m else n
        key = _lower(s[start:i])
        value = (i, i, "")
        i = _skip_ws(s, i)
        if i < n and s[i] == "=":
            i = _skip_ws(s, i + 1)
            if i < n and s[i] in "\"'":
                q = s[i]
                k = s.find(q, i + 1)
                value = (i + 1, n if k < 0 else k, q)
                i = n if k < 0 else k + 1
            else:
                m = _UNQUOTED_END.search(s, i)
                k = m.start() if m else n
                value = (i, k, "=")
                i = k
        attrs.append((key, value))
    # The document ends inside the tag, so it is no start tag.
    return name, [], n


def _end_of_raw_text(s: str, i: int, name: str) -> int:
    """Index just after the raw text of ``name`` that starts at ``i``."""
    if name == "plaintext":
        return len(s)
    pat = re.compile(r"</" + re.escape(name) + r"(?=[\t\n\r\f />]|$)", re.I)
    m = pat.search(s, i)
    return m.start() if m else len(s)


def link_places(markup: str) -> Iterator[tuple[str, Place]]:
    """Yield the tag and the place of its link for each linking start tag, in document order."""
    s = markup
    n = len(s)
    i = 0
    while i < n:
        m = _MARKUP.search(s, i)
        if m is None:
            return
        if m.group(1):
            # Comment: "<!-->" and "<!--->" close at once, else at "-->" or "--!>".
            k = m.end()
            if s.startswith(">", k):
                i = k + 1
                continue
            if s.startswith("->", k):
                i = k + 2
                continue
            end = _COMMENT_END.search(s, k)
            if end is None:
                return
            i = end.end()
        elif m.group(2) or m.group(3):
            # Declarations, processing instructions and end tags run to '>'.
            k = s.find(">", m.end())
            if k < 0:
                return
            i = k + 1
        else:
            name, attrs, i = _read_start_tag(s, m.start() + 1)
            want = LINK_ATTRIBUTE.get(name)
            if want is not None:
                for key, value in attrs:
                    if key == want:
                        yield name, value
                        break
            if name in RAW_TEXT or name == "plaintext":
                i = _end_of_raw_text(s, i, name)


def extract_links(body: bytes | str | None) -> list[tuple[str, str]]:
    """All ``(tag, value)`` pairs of a document; empty for no body."""
    if body is None:
        return []
    if isinstance(body, (bytes, bytearray, memoryview)):
        body = bytes(body).decode("utf-8", "replace")
    return [(tag, unescape_attribute(body[start:end])) for tag, (start, end, _) in link_places(body)]


def _written(value: str, before: str) -> str:
    """``value`` as markup that follows ``before``, in quotes of its own where it needs them."""
    value = value.replace("&", "&amp;")
    if before == "'":
        return value.replace("'", "&#39;")
    value = value.replace('"', "&quot;")
    if before == '"' or (before and value and not _NEEDS_QUOTES.search(value)):
        return value
    return f'"{value}"' if before else f'="{value}"'


def replace_links(body: bytes, values: Sequence[str | None]) -> bytes:
    """``body`` with the given values for its links, in the order of :func:`extract_links`.

    Links whose value is None stay as they are written.
    """
    # One character for each byte, so that places are those of the bytes.
    places = link_places(body.decode("latin-1"))
    done, parts = 0, []
    for (_, (start, end, before)), value in zip(places, values, strict=True):
        if value is not None:
            parts += (body[done:start], _written(value, before).encode())
            done = end
    return b"".join([*parts, body[done:]])
