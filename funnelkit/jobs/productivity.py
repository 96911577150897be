"""Build the daily productivity tables: by interview cohort, by agent, and per deal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, safe_divide, total
from funnelkit.functions.dates import quarter_start
from funnelkit.funnel.events import count_of, kpi_events, source_label
from funnelkit.funnel.kpis import CASES, DEALS, HELD
from funnelkit.funnel.origins import with_origin_interview
from funnelkit.funnel.staff import deduplicate_staff
from funnelkit.operators.metrics import aggregate_with_totals
from funnelkit.operators.periods import expand_by_period, join_periods, filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

COHORT_TABLE = "interview_cohorts"
SALES_TABLE = "sales_productivity"
UNIT_PRICE_TABLE = "deal_unit_price"

_INTERVIEWS = HELD.named("interviews")
_SETTINGS = CASES.named("settings")
_COMPANY_SETTINGS = CASES.named("company_settings")


def interview_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the settings, deals and points attributed to each quarter's interviews, by source.

    Unlike the period ratios in other reports, these rates track a fixed cohort of interviews and
    cannot exceed 1. The table is fully refreshed because old cohorts keep gaining late outcomes.
    """
    tables = Tables(spark, data_dir)
    outcomes = kpi_events(tables, [_SETTINGS, DEALS], ["candidate_id", "points"])
    converted = (
        with_origin_interview(outcomes, "event_at", tables["interviews"], "source")
        .filter(all_not_null("origin"))
        .groupBy("origin.interview_id", "origin.held_at", "origin.source")
        .agg(count_of(_SETTINGS), count_of(DEALS), F.sum("points").alias("points"))
    )
    held = tables["interviews"].filter(HELD.counts())
    cohorts = (
        union_by_name(
            [held.select("held_at", "source", F.lit(1).alias("interviews")), converted]
        )
        .groupBy(quarter_start("held_at").alias("cohort_start"), source_label())
        .agg(
            *[
                total(name).alias(name)
                for name in ("interviews", "settings", "deals", "points")
            ],
            F.count_if(F.col("settings") > 0).alias("interviews_set"),
            F.count_if(F.col("deals") > 0).alias("interviews_closed"),
        )
        .withColumn("setting_rate", safe_divide("interviews_set", "interviews"))
        .withColumn("close_rate", safe_divide("interviews_closed", "interviews"))
    )
    return Store(spark, out_dir).replace(COHORT_TABLE, cohorts)


def sales_productivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store quarterly interviews, settings, deals and points for each agent in the staff list.

    A setting is credited to the candidate's agent and, as ``company_settings``, to the company's.
    """
    tables = Tables(spark, data_dir)
    quarters = filter_periods(tables["report_periods"], "quarter")
    candidate_events = kpi_events(
        tables, [_INTERVIEWS, _SETTINGS, DEALS], ["agent_id", "points"]
    )
    company_events = kpi_events(tables, [_COMPANY_SETTINGS], ["company_agent_id"])
    events = union_by_name(
        [
            candidate_events,
            company_events.withColumnRenamed("company_agent_id", "agent_id"),
        ]
    )
    metrics = (
        join_periods(events, "event_at", quarters)
        .groupBy("agent_id", "period_id")
        .agg(
            *map(count_of, [_INTERVIEWS, _SETTINGS, _COMPANY_SETTINGS, DEALS]),
            F.sum("points").alias("points"),
        )
    )
    staff_columns = ["short_name", "role", "team"]
    report = (
        expand_by_period(deduplicate_staff(tables["staff"], *staff_columns), quarters)
        .select("agent_id", "period_id", *staff_columns)
        .join(metrics, ["agent_id", "period_id"], "left")
        .fillna(0)
        .withColumn("close_rate", safe_divide("deals", "settings"))
        .withColumn("points_per_setting", safe_divide("points", "settings"))
    )
    return Store(spark, out_dir).replace(SALES_TABLE, report)


def deal_unit_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the mean points and salary per deal by month and quarter, overall and by source."""
    tables = Tables(spark, data_dir)
    deals = tables["deals"].select("closed_at", "points", "base_salary", source_label())
    periods = filter_periods(tables["report_periods"], "month", "quarter")
    prices = aggregate_with_totals(
        join_periods(deals, "closed_at", periods),
        keys=["period_id"],
        by="source",
        aggregates={
            "deals": F.count("*"),
            "unpriced_deals": F.count_if(F.col("points").isNull()),
            "points": total("points"),
            "unit_price": safe_divide(total("points"), F.count("*")),
            "avg_base_salary": F.avg("base_salary"),
        },
    )
    return Store(spark, out_dir).replace(UNIT_PRICE_TABLE, prices)
