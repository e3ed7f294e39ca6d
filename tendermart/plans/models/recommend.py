"""Recommend new buyers to each provider based on the deals of similar providers.

Buyers mostly award contracts within a local market, so a buyer's score is the share of providers
in the target provider's market that have worked for it, with the nationwide share as a weak prior.

Candidate pruning avoids a provider-buyer cross join. For a provider with d existing buyers, the
top n new ones are among the first d + n in its market's ranking, or in the nationwide ranking if
the market's is too short. Cost therefore scales with edge count rather than providers times buyers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join, union_all
from tendermart.operators.ranking import top_n_per_group, with_group_row_number
from tendermart.operators.series import explode_range
from tendermart.plans.network.communities import detect_communities
from tendermart.plans.network.graph import Network, trading_pairs
from tendermart.scope import filter_by_date_range
from tendermart.sources.scratch import stage

MAX_SUGGESTIONS = 10


def _rank_buyers_by_market(network: Network, providers: DataFrame) -> DataFrame:
    """Score buyers within each market; the null market holds nationwide scores for all buyers.

    ``appeal`` is the number of the market's providers that a buyer has hired, plus the share of all
    providers that it has hired. ``draw`` is a deterministic tie-breaker.
    """
    buyers = network.side("customer")
    national_scores = buyers.select(
        F.expr("node AS customer"),
        F.expr("xxhash64(party) AS draw"),
        (F.col("partners") / providers.selectExpr("count(*)").scalar()).alias("appeal"),
    )
    provider_counts = (
        lookup_join(
            network.links,
            providers.select("provider", "market"),
            "provider",
            spread_by="customer",
        )
        .groupBy("market", "customer")
        .count()
    )
    market_scores = lookup_join(
        provider_counts, national_scores, "customer", spread_by="market"
    ).selectExpr("market", "customer", "draw", "count + appeal AS appeal")
    return union_all([market_scores, national_scores])


def _candidate_positions(
    providers: DataFrame, buyer_scores: DataFrame, limit: int
) -> DataFrame:
    """Generate the (market, rank) join keys that could hold each provider's top buyers."""
    market_stats = (
        union_all(
            [
                providers.select("market", "provider"),
                buyer_scores.select("market", "customer"),
            ]
        )
        .groupBy("market")
        .agg(
            F.expr("count(provider) AS market_size"),
            F.expr("count(customer) AS list_length"),
        )
    )
    search_ranges = (
        lookup_join(
            providers,
            market_stats,
            "market",
            spread_by="provider",
            sized_like=providers,
        )
        .withColumn("depth", F.col("partners") + limit)
        .withColumn(
            "market",
            F.expr(
                "explode(IF(list_length < depth, array(market, NULL), array(market)))"
            ),
        )
        .select("provider", "stir", "market_size", "market", "depth")
    )
    return explode_range(search_ranges, "depth", "turn", key="provider").selectExpr(
        "provider", "stir", "market_size", "struct(market, turn) AS slot"
    )


def suggest_customers(network: Network, limit: int = MAX_SUGGESTIONS) -> DataFrame:
    """Return the top-scoring buyers for each provider, excluding its existing buyers."""
    providers = stage(
        network.side("provider")
        .join(detect_communities(network), "node")
        .selectExpr(
            "node AS provider", "party AS stir", "partners", "community AS market"
        )
    )
    buyer_scores = stage(_rank_buyers_by_market(network, providers))
    rankings = with_group_row_number(
        buyer_scores, "market", "appeal", identity="draw"
    ).selectExpr("struct(market, turn) AS slot", "customer", "draw", "appeal")
    positions = _candidate_positions(providers, buyer_scores, limit)
    candidates = (
        lookup_join(
            positions,
            rankings,
            "slot",
            spread_by="provider",
            how="inner",
            sized_like=buyer_scores,
        )
        .join(network.links, ["provider", "customer"], "left_anti")
        .groupBy("provider", "customer", "stir", "draw")
        .agg(F.expr("max(appeal / (market_size + 1)) AS score"))
    )
    top_candidates = top_n_per_group(
        candidates, "provider", [F.desc("score"), "draw"], limit
    )
    buyer_names = network.side("customer").selectExpr(
        "node AS customer", "party AS customer_name"
    )
    suggestions = lookup_join(
        top_candidates, buyer_names, "customer", spread_by="provider"
    )
    return suggestions.select("stir", "place", "customer_name", "score")


def backtest_suggestions(
    deals: DataFrame, split_date: date, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Suggest buyers from deals before ``split_date``; ``is_hit`` flags pairs in the holdout."""
    train_network = Network.from_deals(deals.filter(F.col("deal_date") < split_date))
    holdout_pairs = trading_pairs(filter_by_date_range(deals, split_date))
    return (
        suggest_customers(train_network, limit)
        .join(holdout_pairs, ["stir", "customer_name"], "left")
        .selectExpr(
            "stir", "place", "customer_name", "score", "deals IS NOT NULL AS is_hit"
        )
    )
