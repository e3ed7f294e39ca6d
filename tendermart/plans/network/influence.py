"""PageRank over the buyer-provider network, with edges weighted by deal count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import repeated_lookup
from tendermart.plans.network.graph import Network
from tendermart.sources.scratch import IterationCheckpointer

ITERATIONS = 20
DAMPING = 0.85

# Checkpoint interval: bounds recomputation after executor loss and keeps query plans shallow.
_ITERATIONS_PER_STAGE = 5


def influence_scores(network: Network, iterations: int = ITERATIONS) -> DataFrame:
    """Compute each node's weighted PageRank; the mean score is 1 after every iteration."""
    edges = network.links.selectExpr(
        """stack(2, customer, provider, deals / customer_deals,
                    provider, customer, deals / provider_deals) AS (node, receiver, share)"""
    )
    new_score = F.lit(1 - DAMPING) + DAMPING * F.expr("sum(score * share)")
    scores = network.parties.selectExpr("node", "1D AS score")
    checkpointer = IterationCheckpointer()
    with repeated_lookup(
        edges, "node", "receiver", sized_like=network.parties
    ) as join_edges:
        for iteration in range(1, iterations + 1):
            scores = (
                join_edges(scores)
                .groupBy("receiver")
                .agg(new_score)
                .toDF("node", "score")
            )
            if iteration % _ITERATIONS_PER_STAGE == 0 or iteration == iterations:
                scores = checkpointer.stage(scores)
    return network.parties.join(scores, "node").drop("node", "partners")
