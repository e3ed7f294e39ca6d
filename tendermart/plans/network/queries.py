"""Entry points for the network analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendermart.plans.network import influence, rivals
from tendermart.plans.network.communities import detect_communities
from tendermart.plans.network.graph import Network
from tendermart.scope import FOCUS_STIR, LAST_YEAR, Lookback
from tendermart.sources.warehouse import Warehouse


def closest_rivals(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_YEAR,
    limit: int = rivals.MAX_RIVALS,
) -> DataFrame:
    """Rank each top contractor's competitors by shared buyer count within the lookback window."""
    warehouse = Warehouse(spark, data_dir)
    return rivals.closest_rivals(
        lookback.recent(warehouse.deals), warehouse.companies, rivals=limit
    )


def competitor_distance(
    spark: SparkSession, data_dir: str, *, focus: str = FOCUS_STIR
) -> DataFrame:
    """Compute each provider's hop distance from the focus company via shared regular buyers."""
    return rivals.hop_distances(Warehouse(spark, data_dir).deals, focus)


def market_influence_scores(
    spark: SparkSession, data_dir: str, *, iterations: int = influence.ITERATIONS
) -> DataFrame:
    """Score buyers and providers by PageRank centrality in the network of awarded deals."""
    network = Network.from_deals(Warehouse(spark, data_dir).deals)
    return influence.influence_scores(network, iterations)


def market_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local markets: communities of buyers and providers that mostly trade internally."""
    network = Network.from_deals(Warehouse(spark, data_dir).deals)
    return network.parties.join(detect_communities(network), "node").drop(
        "node", "partners"
    )
