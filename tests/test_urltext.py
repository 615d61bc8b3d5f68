"""URL parsing, resolution and normalization on single values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitegraph.functions import urltext

NORMALIZED = [
    ("HTTP://Example.COM:80/A", "http://example.com/A"),
    ("https://example.com:443/a?", "https://example.com/a"),
    ("https://example.com/%7euser/%c3%a9", "https://example.com/~user/%C3%A9"),
    ("https://example.com/café x", "https://example.com/caf%C3%A9%20x"),
    ("http://example.com:443/a", "http://example.com:443/a"),
    ("https://example.com/the,", "https://example.com/the,"),
    ("https://www.example.com/a//b/?b=2&a=1#top", "https://www.example.com/a//b/?b=2&a=1#top"),
    ("https://example.com/%zz", None),
    ("https://example.com/a%2Fb", "https://example.com/a/b"),
    ("http://a:8x/", None),
    ("http://[::1", None),
    ("https://example.com", "https://example.com"),
]


@pytest.mark.parametrize("raw,expected", NORMALIZED)
def test_normalize(raw, expected):
    assert urltext.normalize(raw) == expected


BASE = "http://a/b/c/d;p?q"
RESOLVED = [
    ("g", "http://a/b/c/g"),
    ("../g", "http://a/b/g"),
    ("../../../g", "http://a/g"),
    ("?y", "http://a/b/c/d;p?y"),
    ("#s", "http://a/b/c/d;p?q#s"),
    ("", "http://a/b/c/d;p?q"),
    ("//g", "http://g"),
    ("x//y", "http://a/b/c/x//y"),
    ("https://www.a/x/../y", "https://www.a/y"),
    ("http://blog.a/", "http://blog.a/"),
    ("http://a:8080/", "http://a:8080/"),
    ("mailto:x@a", "mailto:x@a"),
    ("/%zz", None),
    (" /a", "http://a/b/c/ /a"),
    ("/a\nb", None),
    ("g;x=1/../y", "http://a/b/c/y"),
]


@pytest.mark.parametrize("href,expected", RESOLVED)
def test_resolve(href, expected):
    assert urltext.resolve_text(BASE, href) == expected


def test_crawl_key_drops_fragment_and_roots_empty_path():
    assert urltext.crawl_key("HTTPS://Example.com#x") == "https://example.com/"
    assert urltext.crawl_key("https://example.com/a?b#c") == "https://example.com/a?b"
    assert urltext.crawl_key("mailto:x@a") == "mailto:x@a"


_url_chars = st.sampled_from(list("abcXYZ019-._~!$&'()*+,;=:@/?#[]% éü\t"))


@settings(max_examples=300, deadline=None)
@given(st.lists(_url_chars, max_size=30).map("".join))
def test_normalize_is_idempotent(path):
    raw = "https://Example.com/" + path
    once = urltext.normalize(raw)
    if once is not None:
        assert urltext.normalize(once) == once


@settings(max_examples=300, deadline=None)
@given(st.lists(_url_chars, max_size=20).map("".join))
def test_resolved_links_have_no_dot_segments_in_keys(href):
    r = urltext.resolve_text("https://example.com/a/b/c", href)
    if r is not None:
        key = urltext.crawl_key(r)
        if key is not None and key.startswith("https://example.com/"):
            path = key[len("https://example.com") :].split("?")[0]
            assert "/./" not in path + "/" or "%2E" in href.upper()


def test_attribute_entities():
    assert urltext.unescape_attribute("/q?a=1&amp;b=2&copy=3") == "/q?a=1&b=2&copy=3"
    assert urltext.unescape_attribute("&lt;x&gt;&#39;") == "<x>'"
    assert urltext.unescape_attribute("&ampx") == "&ampx"
