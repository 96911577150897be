"""Point allocation: deal credit by role, and the firm's repeat points on partner slots."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import (
    all_not_null,
    integer_divide,
    explode_rows,
    total,
)
from funnelkit.functions.dates import quarter_start
from funnelkit.funnel.kpis import DEALS
from funnelkit.operators.joins import salted_join
from funnelkit.sources.tables import Tables

# Maps each credited role to its agent ID column. Earlier roles win ties.
ROLE_AGENT_COLUMNS = {
    "interviewer": "interviewer_id",
    "matcher": "matcher_id",
    "promoter": "agent_id",
    "sourcer": "sourcer_id",
}
# Percentage of a deal's points per role, for same-division and cross-division deals.
SHARES = MappingProxyType(
    {"interviewer": 30, "matcher": 30, "promoter": 25, "sourcer": 15}
)
CROSS_DIVISION_SHARES = MappingProxyType(
    {"interviewer": 20, "matcher": 40, "promoter": 25, "sourcer": 15}
)


def allocate_points(
    deals: DataFrame,
    shares: Mapping[str, int] = SHARES,
    cross_division_shares: Mapping[str, int] = CROSS_DIVISION_SHARES,
) -> DataFrame:
    """Explode deals with points into one row per role, adding ``role``, ``pool`` and ``credit``.

    ``agent_id`` is replaced with the role's agent. Rounding uses the largest remainder method, so
    credits sum exactly to ``pool``, including for refunds.
    """
    _check_shares(shares)
    _check_shares(cross_division_shares)
    pool = (F.col("points") * F.coalesce("contract_factor", F.lit(1))).cast("long")
    # Allocate the hundreds and the remainder separately to avoid overflow when multiplying.
    pool_parts = {
        "hundreds": integer_divide(F.abs("pool"), 100),
        "rest": F.abs("pool") % 100,
    }
    allocation_columns, role_rows = {}, []
    for role_index, (role, agent_column) in enumerate(ROLE_AGENT_COLUMNS.items()):
        cross_division_percent = F.when(
            F.col("cross_division"), cross_division_shares[role]
        )
        percent = cross_division_percent.otherwise(shares[role])
        weighted_remainder = F.col("rest") * percent
        allocation_columns[f"{role}_whole"] = F.col(
            "hundreds"
        ) * percent + integer_divide(weighted_remainder, 100)
        allocation_columns[f"{role}_claim"] = (
            weighted_remainder % 100 * len(ROLE_AGENT_COLUMNS) - role_index
        )
        role_fields = {field: F.col(f"{role}_{field}") for field in ("whole", "claim")}
        role_rows.append(
            {"role": role, "role_agent": F.col(agent_column), **role_fields}
        )

    unallocated_points = F.abs("pool") - sum(row["whole"] for row in role_rows)
    remainder_rank = sum(
        (row["claim"] > F.col("claim")).cast("int") for row in role_rows
    )
    abs_credit = F.col("whole") + (remainder_rank < unallocated_points).cast("int")
    return (
        deals.filter(all_not_null("points"))
        .withColumn("pool", pool)
        .withColumns(pool_parts)
        .withColumns(allocation_columns)
        .select("*", explode_rows(role_rows))
        .select(
            *[
                name
                for name in deals.columns
                if name not in ROLE_AGENT_COLUMNS.values()
            ],
            "pool",
            "role",
            F.col("role_agent").alias("agent_id"),
            (abs_credit * F.signum("pool").cast("int")).alias("credit"),
        )
    )


def allocate_credit(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Mapping[str, int] = SHARES,
    cross_division_shares: Mapping[str, int] = CROSS_DIVISION_SHARES,
) -> DataFrame:
    """Split each deal's points, discounted by its contract factor, into integer credits per role."""
    credits = allocate_points(
        Tables(spark, data_dir)["deals"], shares, cross_division_shares
    )
    return credits.select("deal_id", "role", "agent_id", "pool", "credit")


def credited_points(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Mapping[str, int] = SHARES,
    cross_division_shares: Mapping[str, int] = CROSS_DIVISION_SHARES,
) -> DataFrame:
    """Sum credited points per agent and quarter, in total and by role.

    Other reports attribute the whole deal to its promoter; this one splits it across roles. Credit
    for unassigned roles is reported under a null ``agent_id``.
    """
    deals = Tables(spark, data_dir)["deals"].filter(DEALS.counts())
    return (
        allocate_points(deals, shares, cross_division_shares)
        .groupBy("agent_id", quarter_start("closed_at").alias("quarter_start"))
        .agg(
            *[
                total("credit", F.col("role") == role).alias(f"as_{role}")
                for role in ROLE_AGENT_COLUMNS
            ],
            F.sum("credit").alias("credit"),
        )
    )


def repeat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each new partner slot's points by our fill rate on the company's earlier slots.

    For example, filling three of five earlier slots earns three fifths of the new points. Slots
    opened on the same day are excluded from each other's fill rate.
    """
    slots = Tables(spark, data_dir)["partner_slots"]
    company_day_keys = ["company_id", "opened_on"]
    count_columns = ["existing_slots", "our_slots"]
    # Pre-aggregation limits each window partition to one row per day, regardless of slot count.
    prior_days_window = (
        Window.partitionBy("company_id")
        .orderBy("opened_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slot_counts = (
        slots.filter(all_not_null(*company_day_keys))
        .groupBy(*company_day_keys)
        .agg(
            F.count("*").alias("existing_slots"),
            F.count_if("filled_by_us").alias("our_slots"),
        )
        .withColumns(
            {name: F.sum(name).over(prior_days_window) for name in count_columns}
        )
    )
    earned_points = integer_divide(
        F.col("new_points").cast("decimal(19,0)") * F.col("our_slots"),
        F.greatest("existing_slots", F.lit(1)),
    )
    return (
        salted_join(
            slots, prior_slot_counts, company_day_keys, "left", spread_by=["slot_id"]
        )
        .fillna(0, count_columns)
        .select(
            "slot_id",
            "company_id",
            *count_columns,
            earned_points.alias("repeat_points"),
        )
    )


def _check_shares(shares: Mapping[str, int]) -> None:
    if set(shares) != set(ROLE_AGENT_COLUMNS):
        raise ValueError(
            f"shares must name exactly the roles {list(ROLE_AGENT_COLUMNS)}"
        )
    if not all(isinstance(share, int) and share >= 0 for share in shares.values()):
        raise ValueError("shares must be whole percentages of at least 0")
    if sum(shares.values()) != 100:
        raise ValueError(f"shares must add up to 100, not {sum(shares.values())}")
