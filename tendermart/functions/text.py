"""Normalization and matching of mixed Latin and Cyrillic text."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal form abbreviations to strip from company names.
LEGAL_FORMS = (
    "OOO",
    "MCHJ",
    "МЧЖ",
    "ООО",
    "ОАО",
    "АО",
    "АЖ",
    "AJ",
    "QK",
    "QMJ",
    "ХК",
    "XK",
    "GmbH",
    "LLC",
    "ЯТТ",
    "YaTT",
    "ЧП",
    "XP",
)
# Quotation marks to strip from company names.
NAME_QUOTES = "«»\"'"

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_TRIM_CHARS = " \t\r\n "
# Delimits concatenated strings. No keyword contains it, so a match cannot span two of them.
_TEXT_SEPARATOR = "\x00"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def build_whole_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of ``words`` as a whole word."""
    return f"(?<!{_WORD_CHARACTER})(?:{'|'.join(map(re.escape, words))})(?!{_WORD_CHARACTER})"


def clean_company_name(name: Column | str) -> Column:
    """Normalize a company name: uppercase it and strip quotes, legal forms and extra whitespace."""
    unquoted = F.translate(name, NAME_QUOTES, "")
    base_name = F.regexp_replace(
        unquoted, "(?iu)" + build_whole_word_pattern(LEGAL_FORMS), ""
    )
    return F.upper(normalize_whitespace(base_name))


def build_search_text(*texts: Column | str) -> Column:
    """Concatenate strings and string arrays into one lowercase search string, skipping nulls."""
    return F.lower(F.concat_ws(_TEXT_SEPARATOR, *texts))


def _collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as a single literal, keeping the query plan small at any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _search_substrings(
    array_fn: Callable, search_text: Column | str, substrings: Iterable[str]
) -> Column:
    """Apply ``F.exists`` or ``F.filter`` to ``substrings``, testing whether the text contains each.

    Searching the UTF-8 bytes gives the same matches in half the time. Wrapping the text in an array
    ensures it is evaluated once rather than once per substring.
    """
    encoded = _collection_literal(list(substrings), "array<string>").cast(
        "array<binary>"
    )
    texts = F.array(search_text).cast("array<binary>")
    return F.get(
        F.transform(
            texts, lambda text: array_fn(encoded, lambda sub: F.contains(text, sub))
        ),
        0,
    )


def contains_any(search_text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether ``build_search_text`` output contains any keyword as a literal substring."""
    return _search_substrings(
        F.exists, search_text, sorted({keyword.lower() for keyword in keywords})
    )


def find_matching_keywords(
    search_text: Column | str, keywords: Iterable[str]
) -> Column:
    """Return the distinct lowercased keywords found in ``build_search_text`` output."""
    substrings = sorted({keyword.lower() for keyword in keywords})
    return _search_substrings(F.filter, search_text, substrings).cast("array<string>")


def lookup_first_match(
    search_text: Column | str, rules: Iterable[tuple[str, str]]
) -> Column:
    """Return the value of the first ``(keyword, value)`` rule matching ``build_search_text`` output.

    Precedence follows rule order, not position in the text. A keyword that contains an earlier
    keyword is therefore unreachable and is skipped.
    """
    reachable: dict[str, str] = {}
    for keyword, value in rules:
        if not any(earlier in keyword.lower() for earlier in reachable):
            reachable[keyword.lower()] = value
    return lookup_value(
        F.get(_search_substrings(F.filter, search_text, reachable), 0).cast("string"),
        reachable,
    )


def lookup_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up an exact key in a small mapping; return the value as a string, or null if absent."""
    return F.try_element_at(
        _collection_literal(dict(mapping), "map<string, string>"), key
    )


def contains_like_pattern(search_text: Column | str, term: str) -> Column:
    """Check whether lowercase text contains ``term``, ignoring case; ``%`` and ``_`` are wildcards."""
    return F.like(search_text, F.lit("%" + term.lower().replace("\\", "\\\\") + "%"))
