"""Plan attainment and reconciliation of unit plans against member plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import attainment, is_blank, all_not_null, total
from funnelkit.functions.dates import fiscal_quarter_label, fiscal_year
from funnelkit.funnel.kpis import DEALS, OWN_MATCHINGS, Kpi
from funnelkit.funnel.staff import deduplicate_staff
from funnelkit.funnel.weeks import build_weekly_events
from funnelkit.operators.records import union_by_name
from funnelkit.sources.tables import Tables

POINTS = "points"
WHOLE_YEAR = "FY"

_POINT_PLAN_LABELS = ("1Q", "2Q", "3Q", "4Q", WHOLE_YEAR)


def plan_vs_actual(
    spark: SparkSession, data_dir: str, *, kpi: Kpi = OWN_MATCHINGS
) -> DataFrame:
    """Match a weekly KPI to its agent plans by exact label, keeping unmatched rows on both sides.

    Unlike the weekly report, this shows unplanned work and plans whose label matches no week.
    """
    tables = Tables(spark, data_dir)
    keys = ["agent_id", "plan_year", "period_label"]
    actuals = build_weekly_events(tables, [kpi]).select(
        "agent_id",
        F.year("start_date").alias("plan_year"),
        F.col("label").alias("period_label"),
        "record_id",
    )
    plans = tables["kpi_plans"].filter(
        (F.col("owner_level") == "person") & (F.col("kpi") == kpi.name)
    )
    actual = F.count("record_id")
    planned = total("plan_value")
    status = (
        F.when(actual == 0, "plan_only")
        .when(F.count("owner_level") == 0, "actual_only")
        .otherwise("both")
    )
    return (
        union_by_name([actuals, plans])
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            actual.alias("actual"),
            planned.alias("planned"),
            (actual - planned).alias("gap"),
            attainment(actual, planned).alias("attainment"),
            status.alias("status"),
        )
    )


def points_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deal points with quarterly and annual plans, for each agent and for the company.

    Plans are reported as stated, never rolled up from quarters or members.
    """
    tables = Tables(spark, data_dir)
    is_company = F.col("owner_level") == "company"
    is_person = (F.col("owner_level") == "person") & F.col("agent_id").isNotNull()
    labels = F.array(fiscal_quarter_label("closed_at"), F.lit(WHOLE_YEAR))
    earned_points = (
        tables["deals"]
        .filter(DEALS.counts())
        .select(
            "agent_id",
            "points",
            fiscal_year("closed_at").alias("fiscal_year"),
            F.explode(labels).alias("period_label"),
        )
        .withColumn("owner_level", F.explode(F.lit(["company", "person"])))
    )
    plans = (
        tables["kpi_plans"]
        .filter(
            (F.col("kpi") == POINTS) & F.col("period_label").isin(*_POINT_PLAN_LABELS)
        )
        .filter(all_not_null("plan_year"))
        .withColumnRenamed("plan_year", "fiscal_year")
    )
    return (
        union_by_name([earned_points, plans])
        .filter(is_company | is_person)
        .withColumn("agent_id", F.when(is_person, F.col("agent_id")))
        .groupBy("owner_level", "agent_id", "fiscal_year", "period_label")
        .agg(total("points").alias("points"), F.sum("plan_value").alias("planned"))
        .withColumn("attainment", attainment("points", "planned"))
    )


def reconcile_unit_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stated team and section plans with the sum of their members' plans."""
    tables = Tables(spark, data_dir)
    levels = ["team", "section"]
    plan_keys = ["plan_year", "period_label", "kpi"]
    plans = tables["kpi_plans"].filter(all_not_null(*plan_keys))
    member_plans = (
        plans.filter(F.col("owner_level") == "person")
        .groupBy("agent_id", *plan_keys)
        .agg(F.sum("plan_value").alias("member_plan"))
        .join(deduplicate_staff(tables["staff"], *levels), "agent_id")
        .unpivot(["agent_id", *plan_keys, "member_plan"], levels, "owner_level", "unit")
    )
    unit_plans = plans.filter(
        F.col("owner_level").isin(levels) & ~is_blank("unit")
    ).drop("agent_id")
    return (
        union_by_name([unit_plans, member_plans])
        .groupBy("owner_level", "unit", *plan_keys)
        .agg(
            total("plan_value").alias("unit_plan"),
            total("member_plan").alias("member_plan"),
            F.count("agent_id").alias("members_planned"),
            F.bool_or(F.col("agent_id").isNull()).alias("is_stated"),
        )
        .filter("is_stated")
        .drop("is_stated")
        .withColumn("gap", F.col("unit_plan") - F.col("member_plan"))
    )
