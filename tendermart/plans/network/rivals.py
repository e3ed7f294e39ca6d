"""Find direct and indirect competitors based on shared buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join, repeated_lookup, union_all
from tendermart.operators.ranking import top_n_per_group
from tendermart.plans.enrich.classify import IS_CONTRACTOR
from tendermart.plans.network.graph import trading_pairs
from tendermart.sources.scratch import stage

NUM_LEADERS = 15
MAX_RIVALS = 10
MIN_REGULAR_DEALS = 3


def closest_rivals(
    deals: DataFrame,
    companies: DataFrame,
    num_leaders: int = NUM_LEADERS,
    rivals: int = MAX_RIVALS,
) -> DataFrame:
    """Return the competitors that share the most buyers with each top contractor.

    Only the top contractors are paired with others, so each buyer's join fan-out is capped at
    ``num_leaders`` rows per contractor, however many contractors it has.
    """
    pairs = stage(
        deals.filter("provider_stir IS NOT NULL")
        .groupBy(
            F.expr("provider_stir AS stir"),
            F.expr("nullif(customer_name, '') AS customer"),
        )
        .agg(F.expr("count(*) AS deals"))
    )
    contractors = stage(
        pairs.groupBy("stir")
        .agg(F.expr("sum(deals) AS deals"), F.expr("count(customer) AS customers"))
        .join(companies.filter(IS_CONTRACTOR), "stir", "left_semi")
    )
    leaders = (
        contractors.orderBy(F.desc("deals"), "stir").limit(num_leaders).drop("deals")
    )
    leaders_by_buyer = (
        pairs.filter("customer IS NOT NULL")
        .join(F.broadcast(leaders), "stir")
        .groupBy("customer")
        .agg(F.expr("collect_list(struct(stir, customers)) AS leaders"))
    )
    rival_pairs = pairs.withColumnRenamed("stir", "rival_stir")
    candidates = lookup_join(
        rival_pairs,
        stage(leaders_by_buyer),
        "customer",
        spread_by="rival_stir",
        how="inner",
    )
    rival_buyer_counts = contractors.selectExpr(
        "stir AS rival_stir", "customers AS rival_customers"
    )
    overlaps = (
        candidates.selectExpr("inline(leaders)", "rival_stir", "deals")
        .filter("stir != rival_stir")
        .groupBy("stir", "customers", "rival_stir")
        .agg(
            F.expr("count(*) AS shared_customers"),
            F.expr("sum(deals) AS rival_tenders"),
        )
        .join(rival_buyer_counts, "rival_stir")
    )
    top_rivals = top_n_per_group(
        overlaps, "stir", [F.desc("shared_customers"), "rival_stir"], rivals
    )
    return top_rivals.selectExpr(
        "stir",
        "rival_stir",
        "place",
        "shared_customers",
        "rival_tenders",
        "shared_customers / (customers + rival_customers - shared_customers) AS overlap",
    )


def hop_distances(
    deals: DataFrame, source_stir: str, min_deals: int = MIN_REGULAR_DEALS
) -> DataFrame:
    """Return each provider's minimum ``hops`` from ``source_stir`` via shared regular buyers.

    Each breadth-first search step goes from providers to buyers and back, which avoids a
    self-join of each buyer's providers.
    """
    pairs = stage(
        trading_pairs(deals).withColumn("regular", F.col("deals") >= min_deals)
    )
    edges = pairs.filter("regular").select("stir", "customer_name")
    levels = [pairs.select("stir").filter(F.col("stir") == source_stir).distinct()]
    providers, buyers = (
        stage(edges.select(column).distinct()) for column in edges.columns
    )
    with (
        repeated_lookup(
            edges, "stir", "customer_name", sized_like=providers
        ) as to_buyers,
        repeated_lookup(
            edges, "customer_name", "stir", sized_like=buyers
        ) as to_providers,
    ):
        while not levels[-1].isEmpty():
            frontier_buyers = to_buyers(levels[-1]).select("customer_name").distinct()
            neighbours = to_providers(frontier_buyers).select("stir").distinct()
            # Already visited neighbours can only be in the current or previous BFS level.
            levels.append(
                stage(neighbours.join(union_all(levels[-2:]), "stir", "left_anti"))
            )
    hops = union_all(
        level.selectExpr("stir", f"{n} AS hops") for n, level in enumerate(levels)
    )
    provider_stats = pairs.groupBy("stir").agg(
        F.expr("count_if(regular) AS regular_customers")
    )
    return provider_stats.join(hops, "stir", "left").select(
        "stir", "hops", "regular_customers"
    )
