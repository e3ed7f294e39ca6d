"""Detect local markets by maximizing bipartite modularity (BRIM; Barber, Phys. Rev. E 76, 2007).

With buyer communities held fixed, each provider's best community can be computed independently,
and vice versa. Iterations alternate between the two sides, so all nodes on one side are updated in
parallel without ever decreasing modularity.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join, repeated_lookup
from tendermart.plans.network.graph import Network
from tendermart.sources.scratch import IterationCheckpointer

# Convergence threshold: stop once an iteration improves modularity by less than this.
MIN_IMPROVEMENT = 1e-6


def _best_community_assignments(
    fixed: DataFrame, join_edges: Callable[[DataFrame], DataFrame], total_deals: int
) -> DataFrame:
    """Assign each node on the side opposite ``fixed`` to the community maximizing modularity."""
    weights = fixed.groupBy("community").agg(F.expr("sum(deals) AS weight"))
    messages = lookup_join(
        fixed.select("node", "community"), weights, "community", spread_by="node"
    )
    gain_sql = f"together - mover_deals * (weight / {total_deals})"
    return (
        join_edges(messages)
        .groupBy("mover", "mover_deals", "community", "weight")
        .agg(F.expr("sum(deals) AS together"))
        .groupBy("mover", "mover_deals")
        .agg(F.expr(f"max(struct({gain_sql} AS gain, community)) AS best"))
        .selectExpr("mover AS node", "mover_deals AS deals", "best.*")
    )


def detect_communities(
    network: Network, min_improvement: float = MIN_IMPROVEMENT
) -> DataFrame:
    """Assign each ``node`` a ``community``; name hashes keep labels and ties deterministic."""
    if min_improvement <= 0:
        raise ValueError("min_improvement must be positive")
    (total_deals,) = network.links.selectExpr("coalesce(sum(deals), 1)").first()

    def build_lookup(src: str, dst: str):
        edges = network.links.selectExpr(
            f"{src} AS node", f"{dst} AS mover", f"{dst}_deals AS mover_deals", "deals"
        )
        return repeated_lookup(edges, "node", "mover", sized_like=network.parties)

    fixed = network.side("customer").selectExpr(
        "node", "deals", "xxhash64(party) AS community"
    )
    modularity = float("-inf")
    checkpointer = IterationCheckpointer(keep=2)
    with build_lookup("customer", "provider") as to_providers, build_lookup(
        "provider", "customer"
    ) as to_buyers:
        for join_edges in cycle([to_providers, to_buyers]):
            updated = checkpointer.stage(
                _best_community_assignments(fixed, join_edges, total_deals)
            )
            (new_modularity,) = updated.selectExpr(
                f"coalesce(sum(gain), 0) / {total_deals}"
            ).first()
            if new_modularity - modularity < min_improvement:
                return fixed.select("node", "community").union(
                    updated.select("node", "community")
                )
            fixed, modularity = updated, new_modularity
