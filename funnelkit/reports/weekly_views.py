"""Additional views of the weekly counts: subtotals, averages, roles, routes and drill-downs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, safe_divide
from funnelkit.functions.criteria import within_period
from funnelkit.functions.dates import day_of, month_start
from funnelkit.funnel import kpis as defined
from funnelkit.funnel.codes import UNKNOWN
from funnelkit.funnel.events import count_of, kpi_events
from funnelkit.funnel.kpis import Kpi
from funnelkit.funnel.staff import with_org_units
from funnelkit.funnel.weeks import count_weekly, build_weekly_events
from funnelkit.operators.metrics import aggregate_with_totals
from funnelkit.operators.periods import period_axis, explode_period_days, filter_periods
from funnelkit.sources.tables import Tables


def month_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's weekly own-route matchings and approvals, with monthly subtotal rows.

    Subtotal rates are computed from the monthly sums, not by averaging the weekly rates.
    """
    kpis = [
        defined.OWN_MATCHINGS.named("matchings"),
        defined.OWN_APPROVALS.named("approvals"),
    ]
    month_keys = ["agent_id", "month_start"]
    return (
        build_weekly_events(Tables(spark, data_dir), kpis)
        .filter(all_not_null("agent_id"))
        .groupingSets(
            [[*month_keys, "period_id"], month_keys], *month_keys, "period_id"
        )
        .agg((F.grouping("period_id") == 1).alias("is_subtotal"), *map(count_of, kpis))
        .select(
            *month_keys,
            "is_subtotal",
            F.coalesce("period_id", F.lit("month")).alias("period_id"),
            "matchings",
            "approvals",
            safe_divide("approvals", "matchings").alias("approval_rate"),
        )
    )


def active_week_average(
    spark: SparkSession,
    data_dir: str,
    *,
    kpis: Sequence[Kpi] = (
        defined.OWN_INTERVIEWS,
        defined.OWN_MATCHINGS,
        defined.OUTREACH,
    ),
) -> DataFrame:
    """Compute the average per active week, by month and KPI, for each agent in the staff table.

    Weeks with no activity are excluded: 4, 0, 2, 0, 0 averages to 3.
    """
    tables = Tables(spark, data_dir)
    keys = ["agent_id", "month_start", "kpi"]
    weeks = period_axis(filter_periods(tables["report_periods"], "week"))
    months = F.array_distinct(
        F.transform("weeks", lambda week: month_start(week["start_date"]))
    )
    spine = (
        tables["staff"]
        .select("agent_id")
        .distinct()
        .withColumn("weeks", weeks)
        .select("agent_id", F.explode(months).alias("month_start"))
        .withColumn("kpi", F.explode(F.lit([kpi.name for kpi in kpis])))
    )
    monthly_activity = (
        count_weekly(build_weekly_events(tables, kpis))
        .groupBy(*keys)
        .agg(
            F.sum("actual").alias("total"),
            F.count("*").cast("int").alias("active_weeks"),
        )
    )
    zero_filled = spine.join(monthly_activity, keys, "left").fillna(0)
    return zero_filled.withColumn("average", safe_divide("total", "active_weeks"))


def role_weekly_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    kpis: Sequence[Kpi] = (
        defined.OWN_INTERVIEWS,
        defined.OWN_MATCHINGS,
        defined.OWN_SETTINGS,
        defined.OUTREACH,
    ),
) -> DataFrame:
    """Aggregate company-wide and per-role activity by report week and by day, in one table."""
    tables = Tables(spark, data_dir)
    per_agent_day = (
        kpi_events(tables, kpis, ["agent_id"])
        .groupBy("agent_id", day_of("event_at").alias("day"))
        .agg(*map(count_of, kpis))
    )

    def build_period_struct(grain: str, label: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), label.alias("period"))

    weeks_by_day = (
        explode_period_days(filter_periods(tables["report_periods"], "week"))
        .groupBy("day")
        .agg(
            F.collect_list(build_period_struct("week", F.col("period_id"))).alias(
                "weeks"
            )
        )
    )
    day_period = F.array(build_period_struct("day", F.col("day").cast("string")))
    activity_by_period = (
        with_org_units(per_agent_day, tables["staff"], "role")
        .join(weeks_by_day, "day", "left")
        .select("*", F.inline(F.coalesce(F.concat("weeks", day_period), day_period)))
    )
    sums = {kpi.name: F.sum(kpi.name) for kpi in kpis}
    return aggregate_with_totals(activity_by_period, ["grain", "period"], "role", sums)


def classify_route(table_name: str) -> Column:
    """Assign one route to a matching, proposal or setting; a response flag overrides ownership."""
    return (
        F.when(defined.IS_RESPONSE[table_name].holds(), "response")
        .when(defined.IS_OWN.holds(), "own")
        .when(defined.IS_OTHER.holds(), "other")
        .otherwise(UNKNOWN)
    )


def route_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversion rates by route, assigning each record to exactly one route.

    Each stage is counted in the month of its own event date, so a rate may exceed 1.
    """
    tables = Tables(spark, data_dir)
    stages = [defined.MATCHINGS, defined.APPROVALS, defined.PROPOSALS, defined.SETTINGS]
    tables_with_route = {
        name: tables[name].withColumn("route", classify_route(name))
        for name in defined.IS_RESPONSE
    }
    return (
        kpi_events(tables_with_route, stages, ["route"])
        .groupBy(month_start("event_at").alias("month_start"), "route")
        .agg(*map(count_of, stages))
        .withColumns(
            {
                "approval_rate": safe_divide("approvals", "matchings"),
                "proposal_rate": safe_divide("proposals", "approvals"),
                "setting_rate": safe_divide("settings", "proposals"),
            }
        )
    )


def kpi_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    kpis: Sequence[Kpi] = (defined.OWN_MATCHINGS, defined.OWN_PROPOSALS),
    first_day: date = date(2026, 7, 1),
    last_day: date = date(2026, 7, 31),
) -> DataFrame:
    """List the source records for reported KPIs, using the same criteria as the reports."""
    period_kpis = [
        kpi.narrowed(within_period(kpi.time, first_day, last_day)) for kpi in kpis
    ]
    events = kpi_events(Tables(spark, data_dir), period_kpis, ["agent_id"])
    return events.select("kpi", "record_id", "agent_id", "event_at")
