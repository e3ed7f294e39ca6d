"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join
from tendermart.operators.sizes import limit_output_files
from tendermart.sources.scratch import IterationCheckpointer


def _merge_targets(edges: DataFrame) -> DataFrame:
    """Find each node's merge target in two hops to the lowest-hash neighbour (itself included)."""
    a, b = (
        f"struct(xxhash64({endpoint}) AS draw, {endpoint} AS node)" for endpoint in "ab"
    )
    first_hops = (
        edges.selectExpr("explode(array(a, b)) AS node", f"least({a}, {b}) AS best")
        .groupBy("node")
        .agg(F.expr("min(best).node AS via"))
    )
    second_hops = first_hops.toDF("via", "target")
    return lookup_join(first_hops, second_hops, "via", spread_by="node").select(
        "node", "target"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component``, the id of one member.

    Each iteration merges every node into a nearby one and drops the resulting self-loops. A star
    contracts in two iterations and a path shrinks by more than half in each, so the iteration count
    is logarithmic in the size of the largest component rather than linear in its diameter.
    """
    checkpointer = IterationCheckpointer()
    # One table holds both the active ("open") edges and each original node a's current label.
    stack_expr = "stack(3, a, b, a != b, a, a, false, b, b, false) AS (a, b, open)"
    graph = checkpointer.stage(
        limit_output_files(edges.selectExpr(stack_expr).distinct())
    )
    while not graph.filter("open").isEmpty():
        targets = _merge_targets(graph.filter("open"))
        joined = lookup_join(
            graph, targets.toDF("a", "next_a"), "a", spread_by="b", sized_like=graph
        )
        joined = lookup_join(
            joined, targets.toDF("b", "next_b"), "b", spread_by="a", sized_like=graph
        )
        contracted = joined.selectExpr(
            "IF(open, next_a, a) AS a", "coalesce(next_b, b) AS b", "open"
        )
        graph = checkpointer.stage(
            limit_output_files(contracted.filter("NOT open OR a != b").distinct())
        )
    return graph.selectExpr("a AS node", "b AS component")
