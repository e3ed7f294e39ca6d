"""Export the five-sheet strategy report as one plain Parquet dataset per section."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.functions.dates import month_start
from tendermart.functions.measures import or_zero, whole
from tendermart.operators.joins import union_all
from tendermart.operators.ranking import with_global_row_number
from tendermart.plans.reports import comparison, market, rankings, ratings
from tendermart.scope import (
    BIG_TENDER_COST,
    LAST_HALF_YEAR,
    PEER_STIRS,
    PIVOT_PEER_STIRS,
    Lookback,
)
from tendermart.sources.exports import Export, get_exported_paths
from tendermart.sources.warehouse import Warehouse

Report = dict[str, dict[str, DataFrame]]
# Maps 'sheet/section' to a function that builds the section's DataFrame.
Sections = dict[str, Callable[[], DataFrame]]


class _RecentTotals(NamedTuple):
    by_month: DataFrame
    by_region: DataFrame
    by_winner: DataFrame
    by_buyer: DataFrame
    by_buyer_and_place: DataFrame


class StrategyReport:
    """Strategy report for one focus company. Uses the default peers if ``peers`` is None.

    The sheets are market, leaders, profile, competitors and recommendations. Eight sections share
    a single scan of the recent deals, and only three other sections read the deals table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        focus: str,
        peers: Sequence[str] | None,
        lookback: Lookback,
    ) -> None:
        self._focus, self._lookback = focus, lookback
        self._peers, self._pivot_peers = (
            (PEER_STIRS, PIVOT_PEER_STIRS) if peers is None else (peers, peers)
        )
        self._deals = warehouse.deals
        self._companies = warehouse.companies
        self._warehouse = warehouse
        self._indicators = ratings.read_rated_indicators(warehouse)

    def _own(self, df: DataFrame, stir_column: str = "stir") -> DataFrame:
        return df.filter(F.col(stir_column) == self._focus)

    def _from_deals(self) -> Sections:
        deals = self._deals
        companies = self._companies
        keywords = self._warehouse.keywords
        half_year = replace(LAST_HALF_YEAR, report_day=self._lookback.report_day)
        large_deals = market.filter_large_capital_deals(
            half_year.recent(deals), keywords, BIG_TENDER_COST
        )
        return {
            "market/market_summary": lambda: market.summary(deals, self._lookback),
            "competitors/capital_competitors": lambda: rankings.get_top_capital_contractors(
                deals, companies, keywords
            ),
            "recommendations/big_capital_tenders": lambda: market.largest_tenders(
                large_deals, companies
            ),
        }

    def _from_ratings(self) -> Sections:
        """Return the rating section builders. Benchmarking precedes the focus company filter."""
        companies = self._companies
        indicators = self._indicators
        focus_indicators = self._own(indicators, "company_stir")
        return {
            "profile/rating_vs_benchmark": lambda: self._own(
                ratings.compare_to_benchmark(indicators, companies), "company_stir"
            ),
            "profile/rating_percentiles": lambda: self._own(
                ratings.compute_score_percentiles(companies)
            ),
            "profile/rating_indicator_detail": lambda: ratings.list_company_indicators(
                focus_indicators
            ),
            "profile/competitiveness_gaps": lambda: ratings.get_top_rating_gaps(
                focus_indicators
            ),
            "recommendations/competitiveness_gaps": lambda: ratings.get_top_rating_gaps(
                focus_indicators
            ),
            "market/rating_distribution": lambda: ratings.compute_rating_distribution(
                companies
            ),
            "competitors/peer_rating_pivot": lambda: comparison.rating_pivot(
                self._focus, self._pivot_peers, companies, indicators
            ),
        }

    def _recent_totals(self) -> _RecentTotals:
        recent_deals = self._lookback.recent(self._deals).withColumns(
            {
                "month": month_start("deal_date"),
                "in_capital": self._warehouse.keywords.in_capital(),
            }
        )
        grouping_sets = [
            [key] for key in ("month", "region", "provider_stir", "customer_name")
        ]
        return _RecentTotals(
            *market.totals_by_grouping_sets(
                recent_deals, *grouping_sets, ["customer_name", "in_capital"]
            )
        )

    def _from_recent_totals(self) -> Sections:
        totals = self._recent_totals()
        round_volume = market.in_whole_money
        winner_totals = totals.by_winner.toDF(
            "stir", "total_wins", "volume", "avg_discount_pct"
        )
        company_stats = (
            self._companies.drop(*winner_totals.columns[1:])
            .join(winner_totals, "stir", "left")
            .withColumns(
                {
                    "total_wins": F.zeroifnull("total_wins"),
                    "total_contract_value": or_zero("volume"),
                }
            )
        )
        capital_totals = totals.by_buyer_and_place.filter("in_capital").drop(
            "in_capital"
        )
        return {
            "market/monthly_trend": lambda: round_volume(
                market.with_month_labels(totals.by_month)
            ),
            "market/regional_distribution": lambda: round_volume(
                market.ranked_regions(totals.by_region)
            ),
            "market/top_customers": lambda: round_volume(
                market.ranked_customers(totals.by_buyer)
            ),
            "leaders/top_contractors": lambda: rankings.get_top_contractors(
                company_stats, self._warehouse.keywords, self._focus
            ),
            "profile/focus_profile": lambda: comparison.select_company_stats(
                [self._focus], company_stats
            ),
            "profile/opportunity_metrics": lambda: rankings.compute_opportunities(
                self._own(self._companies),
                totals.by_winner.withColumnRenamed("volume", "deal_cost"),
            ),
            "competitors/peer_comparison": lambda: comparison.select_company_stats(
                [self._focus, *self._peers], company_stats
            ).drop("source"),
            "recommendations/capital_top_customers": lambda: round_volume(
                market.ranked_customers(capital_totals)
            ),
        }

    def write(self, output_dir: str) -> Report:
        """Overwrite the export in ``output_dir`` and return the written sections."""
        with Export(self._deals.sparkSession, output_dir) as export:
            for get_sections in (
                self._from_ratings,
                self._from_deals,
                self._from_recent_totals,
            ):
                for name, build_section in get_sections().items():
                    if self._peers or not name.startswith("competitors/peer_"):
                        export.add(name, build_section)
            return _group_by_sheet(export.publish())


def _group_by_sheet(sections: dict[str, DataFrame]) -> Report:
    report: Report = {}
    for name, df in sections.items():
        sheet, section = name.split("/")
        report.setdefault(sheet, {})[section] = df
    return report


def read_report(spark: SparkSession, output_dir: str) -> Report:
    """Read the latest complete export from ``output_dir``."""
    paths = get_exported_paths(spark, output_dir)
    return _group_by_sheet(
        {name: spark.read.parquet(path) for name, path in paths.items()}
    )


def section_totals(report: Report) -> DataFrame:
    """Return each section's row count and total ``volume`` for export reconciliation."""
    sections = {
        (sheet, name): df for sheet in report for name, df in report[sheet].items()
    }
    written_rows = union_all(
        df.selectExpr(
            f"'{sheet}' AS sheet",
            f"'{name}' AS section",
            "true AS written",
            f"bigint({'volume' if 'volume' in df.columns else 'NULL'}) AS volume",
        )
        for (sheet, name), df in sections.items()
    )
    section_keys = F.array(*(F.struct(*map(F.lit, key)) for key in sections))
    placeholder_rows = written_rows.sparkSession.range(0, 1, 1, 1).select(
        F.inline(section_keys)
    )
    return (
        union_all([written_rows, placeholder_rows.toDF("sheet", "section")])
        .groupBy("sheet", "section")
        .agg(F.expr("count(written) AS row_count"), F.expr("sum(volume) AS volume_sum"))
    )


def main_rankings(report: Report) -> DataFrame:
    """Union the report's five main rankings into one DataFrame."""
    monthly_trend = with_global_row_number(
        report["market"]["monthly_trend"], ["deal_month"]
    )
    top_contractors = report["leaders"]["top_contractors"].withColumn(
        "volume", whole("total_contract_value")
    )
    ranking_specs = {
        "monthly_trend": (monthly_trend, "deal_month", "tenders"),
        "regional_distribution": (
            report["market"]["regional_distribution"],
            "region",
            "tenders",
        ),
        "top_customers": (
            report["market"]["top_customers"],
            "customer_name",
            "tenders",
        ),
        "top_contractors": (top_contractors, "stir", "total_wins"),
        "capital_competitors": (
            report["competitors"]["capital_competitors"],
            "stir",
            "wins",
        ),
    }
    return market.union_sections(
        {
            section: df.selectExpr(
                "place",
                f"{label_column} AS label",
                f"{count_column} AS tenders",
                "volume",
            )
            for section, (df, label_column, count_column) in ranking_specs.items()
        }
    )
