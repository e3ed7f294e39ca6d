"""Text and metadata extraction from HTML and URLs. All parsing runs in linear time."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the rest of an opening tag after its full name, excluding self-closing tags.
_OPEN_TAG_END_PATTERN = r"(?=[\s/>])[^<>]*+(?<!/)>"
_HIDDEN_CONTENT_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_OPEN_TAG_END_PATTERN}.*?(?:</\1\s*>|\z)"
)
_BOILERPLATE_PATTERN = (
    rf"(?is)<(nav|footer){_OPEN_TAG_END_PATTERN}(?>.*?(?=</?\1[\s/>]))</\1\s*>"
)
_TAG_PATTERN = r"(?i)<[a-z/!?][^<>]*+>"
_ENTITY_PATTERN = r"&#?\w{1,32};?"
_LANGUAGE_CODE_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_ROOT_LANGUAGE_PATTERN = r"(?i)<html\b[^<>]*?[\s:]lang" + _LANGUAGE_CODE_PATTERN
_META_LANGUAGE_PATTERN = (
    r"(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent"
    + _LANGUAGE_CODE_PATTERN
)
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+([^/?#:\s]{1,253})"
# Public suffix: a TLD or a country-code second-level domain, as in example.co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_main_text(html: Column) -> Column:
    """Strip tags, comments, scripts, styles, navigation and footers from HTML.

    Text after an unclosed ``nav`` or ``footer`` tag is kept. HTML entities are not decoded.
    """
    for pattern in (_HIDDEN_CONTENT_PATTERN, _BOILERPLATE_PATTERN, _TAG_PATTERN):
        html = F.regexp_replace(html, pattern, " ")
    return html


def decode_entities(texts: pa.Array) -> pa.Array:
    """Decode named and numeric HTML entities in each text."""
    decoded = (
        text and re.sub(_ENTITY_PATTERN, lambda entity: unescape(entity[0]), text)
        for text in texts.to_pylist()
    )
    return pa.array(decoded, texts.type)


def declared_language(html: Column) -> Column:
    """Return the lowercase language code from the root element, else a meta tag, else null."""
    return F.lower(
        F.coalesce(
            _regexp_extract_or_null(html, _ROOT_LANGUAGE_PATTERN),
            _regexp_extract_or_null(html, _META_LANGUAGE_PATTERN),
        )
    )


def extract_host(url: Column) -> Column:
    return _regexp_extract_or_null(F.lower(url), _HOST_PATTERN)


def extract_domain(host: Column) -> Column:
    """Return the registered domain including its suffix, or the host itself if it has no suffix."""
    return F.coalesce(
        _regexp_extract_or_null(host, rf"(?:^|\.)([^.]++\.{_SUFFIX_PATTERN})"), host
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for IP addresses and hostnames without a dot."""
    return _regexp_extract_or_null(host, r"\.([a-z][a-z0-9-]++)$")
