"""Version history (SCD Type 2) of each company's rating letter and score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.dates import truncate_to_utc_hour
from tendermart.operators.joins import union_all

_STATE_COLUMNS = ("rating_letter", "rating_score")


def _collapse_consecutive_states(
    observations: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Forward-fill nulls and collapse consecutive rows with the same state within each group."""
    window = f"OVER (PARTITION BY {', '.join(group_columns)} ORDER BY position)"
    forward_filled = ", ".join(
        f"last({column}, true) {window} AS {column}" for column in _STATE_COLUMNS
    )
    return (
        observations.withColumn("state", F.expr(f"struct({forward_filled})"))
        .withColumn("changes", F.expr(f"state IS DISTINCT FROM lag(state) {window}"))
        .withColumn("version_no", F.expr(f"int(count_if(changes) {window})"))
        .groupBy(
            *group_columns,
            "version_no",
            *(f"state.{column}" for column in _STATE_COLUMNS),
        )
        .agg(
            F.expr("min(struct(position, valid_from)) AS first"),
            F.expr("sum(observations) AS observations"),
        )
        .select(
            *group_columns, "version_no", *_STATE_COLUMNS, "first.*", "observations"
        )
    )


def rating_versions(companies: DataFrame, listing_entries: DataFrame) -> DataFrame:
    """Return one row per company and period in which its rating letter and score were unchanged.

    The stored row comes first, followed by listing records in feed order; nulls are ignored. To
    limit skew, records are pre-aggregated by company and hour, so even a company that dominates
    the feed sends little more than its versions to a single task.
    """
    stored = companies.filter(
        "rating_letter IS NOT NULL OR rating_score IS NOT NULL"
    ).selectExpr(
        "stir", *_STATE_COLUMNS, "rating_fetched_at AS valid_from", "1L AS observations"
    )
    listed = (
        listing_entries.filter("outcome = 'ok'")
        .selectExpr(
            "stir",
            *_STATE_COLUMNS,
            "position",
            "fetched_at AS valid_from",
            "1L AS observations",
        )
        .withColumn("hour", truncate_to_utc_hour("valid_from"))
    )
    version_window = "OVER (PARTITION BY stir ORDER BY version_no)"
    return _collapse_consecutive_states(
        union_all([stored, _collapse_consecutive_states(listed, ["stir", "hour"])]),
        ["stir"],
    ).selectExpr(
        "stir",
        "version_no",
        *_STATE_COLUMNS,
        "valid_from",
        f"lead(valid_from) {version_window} AS valid_to",
        f"lead(version_no) {version_window} IS NULL AS is_current",
        "observations",
        f"rating_score - lag(rating_score) {version_window} AS score_change",
    )
