"""Node and edge tables, materialized once for reuse by iterative graph algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join
from tendermart.sources.scratch import stage


def trading_pairs(deals: DataFrame) -> DataFrame:
    """Count ``deals`` per provider (``stir``) and buyer, skipping deals missing either one."""
    return (
        deals.filter("provider_stir IS NOT NULL AND customer_name != ''")
        .groupBy(F.expr("provider_stir AS stir"), "customer_name")
        .agg(F.expr("count(*) AS deals"))
    )


@dataclass(frozen=True)
class Network:
    """Staged node and edge tables keyed by numeric IDs, which are cheaper to shuffle than names."""

    # Nodes: node, party_type ('customer' or 'provider'), party, deals, partners (degree)
    parties: DataFrame
    # Edges: customer and provider (node IDs), deals (edge weight), customer_deals, provider_deals
    links: DataFrame

    @classmethod
    def from_deals(cls, deals: DataFrame) -> Network:
        edges = stage(trading_pairs(deals).toDF("provider", "customer", "deals"))
        nodes = stage(
            edges.unpivot("deals", ["customer", "provider"], "party_type", "party")
            .groupBy("party_type", "party")
            .agg(F.expr("sum(deals) AS deals"), F.expr("count(*) AS partners"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        for side, other_side in (("customer", "provider"), ("provider", "customer")):
            node_lookup = nodes.filter(f"party_type = '{side}'").selectExpr(
                f"party AS {side}", "node", f"deals AS {side}_deals"
            )
            edges = lookup_join(edges, node_lookup, side, spread_by=other_side)
            edges = edges.drop(side).withColumnRenamed("node", side)
        return cls(nodes, stage(edges))

    def side(self, party_type: str) -> DataFrame:
        return self.parties.filter(F.col("party_type") == party_type)
