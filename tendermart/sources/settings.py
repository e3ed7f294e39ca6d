"""Keyword lists, region spellings, name normalization rules and rating categories.

These manually maintained tables are inlined into query plans as literals to avoid joins.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tendermart.functions.text import contains_any, lookup_value, build_search_text

MAX_SETTINGS_ROWS = 10_000
# Fallback category for indicators whose agency is not mapped to a category.
DEFAULT_CATEGORY = "competitiveness"


def _collect_settings_rows(settings_df: DataFrame) -> list[Row]:
    """Collect a settings table to the driver, raising if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = settings_df.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"a settings table may have at most {MAX_SETTINGS_ROWS} rows")
    return rows


@dataclass(frozen=True)
class Keywords:
    """Named lists of keywords and stems. A missing list matches nothing."""

    lists: dict[str, set[str]]

    @classmethod
    def from_table(cls, keyword_lists: DataFrame) -> Keywords:
        lists = defaultdict(set)
        for row in _collect_settings_rows(keyword_lists):
            lists[row.list_name].add(row.keyword)
        return cls(dict(lists))

    def hit(self, list_name: str, search_text: Column | str) -> Column:
        """Check whether text from ``build_search_text`` contains any keyword in the list."""
        return contains_any(search_text, self.lists.get(list_name, ()))

    def without(self, list_name: str) -> Keywords:
        return Keywords({**self.lists, list_name: set()})

    def in_capital(self, region_column: str = "region") -> Column:
        """Check whether the region is the capital or its province; false if it is null."""
        return self.hit("capital", build_search_text(region_column))


class RegionSpelling(NamedTuple):
    text: str
    canonical: str
    kind: str


@dataclass(frozen=True)
class Regions:
    """Region and district spellings, ordered by match priority."""

    spellings: tuple[RegionSpelling, ...]

    @classmethod
    def from_table(cls, region_spellings: DataFrame) -> Regions:
        rows = sorted(
            _collect_settings_rows(region_spellings),
            key=lambda row: (row.priority, row.spelling),
        )
        return cls(
            tuple(RegionSpelling(row.spelling, row.canonical, row.kind) for row in rows)
        )

    @property
    def names(self) -> list[str]:
        """Spellings matched against a deal's text fields during ingestion."""
        return [spelling.text for spelling in self.spellings if spelling.kind == "name"]

    @property
    def standard_names(self) -> dict[str, str]:
        """Mapping from each region-level spelling to its canonical name."""
        return {
            s.text: s.canonical for s in self.spellings if s.kind in ("name", "variant")
        }

    @property
    def places(self) -> list[tuple[str, str]]:
        """All (spelling, canonical region name) pairs, including districts."""
        return [(spelling.text, spelling.canonical) for spelling in self.spellings]


@dataclass(frozen=True)
class NameNormalizationRules:
    """Latin transliterations of ``letters`` and canonical forms of abbreviated ``words``."""

    letters: dict[str, str]
    words: dict[str, str]

    @classmethod
    def from_tables(
        cls, letter_spellings: DataFrame, name_abbreviations: DataFrame
    ) -> NameNormalizationRules:
        return cls(
            dict(_collect_settings_rows(letter_spellings)),
            dict(_collect_settings_rows(name_abbreviations)),
        )


@dataclass(frozen=True)
class Categories:
    """Rating indicator categories. An agency listed in several maps to the lowest category id."""

    codes: dict[int, str]
    ids_by_agency: dict[str, int]

    @classmethod
    def from_table(cls, rating_categories: DataFrame) -> Categories:
        rows = sorted(
            _collect_settings_rows(rating_categories), key=lambda row: row.category_id
        )
        return cls(
            codes={row.category_id: row.code for row in rows},
            ids_by_agency={row.agency_key: row.category_id for row in reversed(rows)},
        )

    def id_for(self, agency_key: str) -> Column:
        """Look up an agency's category id, falling back to the default category, then to null."""
        default_id = next(
            (id_ for id_, code in self.codes.items() if code == DEFAULT_CATEGORY), None
        )
        return F.coalesce(
            lookup_value(agency_key, self.ids_by_agency).cast("bigint"),
            F.lit(default_id),
        )

    def code_of(self, category_id: Column) -> Column:
        """Look up a category code: null for an unknown id, the default code for a null id."""
        return F.nvl2(
            category_id,
            lookup_value(category_id.cast("string"), self.codes),
            F.lit(DEFAULT_CATEGORY),
        )
