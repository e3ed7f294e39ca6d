"""DuckDB reference implementations of the composite jobs, running each step's SQL in order."""

from __future__ import annotations

from tests.comparing import DuckDBOracle


def _update(
    oracle: DuckDBOracle, table: str, key: str, statement: str, columns: str
) -> None:
    """Replace a table with the statement's rows.

    Take ``columns`` from the statement and left join the rest from the existing table on ``key``.
    """
    updated_columns = ", ".join(
        f"new.{column}" for column in [key, *columns.split(", ")]
    )
    oracle.replace(
        table,
        f"SELECT {updated_columns}, old.* EXCLUDE ({key}, {columns})"
        f" FROM {{{statement}}} AS new LEFT JOIN {table} AS old USING ({key})",
    )


def load_deals(oracle: DuckDBOracle) -> None:
    columns = "canonical_name, raw_names, region, company_type, source"
    _update(oracle, "companies", "stir", "upsert_companies_from_deals", columns)
    oracle.replace("tender_results", "SELECT * EXCLUDE (outcome) FROM {ingest_deals}")


def load_listing(oracle: DuckDBOracle) -> None:
    oracle.replace(
        "companies",
        """SELECT new.* EXCLUDE (outcome), employee_count, specialist_count,
            CASE WHEN outcome = 'inserted' THEN 'unknown' ELSE company_type END AS company_type
        FROM {ingest_company_listing} AS new LEFT JOIN companies USING (stir)""",
    )


def load_sheets(oracle: DuckDBOracle) -> None:
    """Update headcounts and build merged_ratings, including ratings with no matching criterion."""
    _update(
        oracle,
        "companies",
        "stir",
        "update_headcounts",
        "employee_count, specialist_count",
    )
    oracle.replace(
        "merged_ratings",
        """SELECT company_stir FROM {ingest_rating_details} UNION ALL
        SELECT company_stir FROM company_ratings ANTI JOIN rating_criteria USING (criterion_id)""",
    )


def enrich(oracle: DuckDBOracle) -> None:
    _update(oracle, "tender_results", "deal_id", "fill_tender_regions", "region")
    _update(
        oracle, "companies", "stir", "enrich_warehouse", "company_type, region, source"
    )
