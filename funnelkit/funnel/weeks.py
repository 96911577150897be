"""Assign events to report weeks. A week belongs to the month in which it starts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.dates import month_start
from funnelkit.funnel.events import kpi_events
from funnelkit.funnel.kpis import Kpi
from funnelkit.operators.periods import join_periods, filter_periods


def get_report_weeks(periods: DataFrame) -> DataFrame:
    """Return the periods of kind ``week``, with a ``month_start`` column."""
    return filter_periods(periods, "week").withColumn(
        "month_start", month_start("start_date")
    )


def build_weekly_events(
    tables: Mapping[str, DataFrame], kpis: Sequence[Kpi]
) -> DataFrame:
    """Return KPI events with ``agent_id``, one row per event and report week that contains it."""
    events = kpi_events(tables, kpis, ["agent_id"])
    return join_periods(events, "event_at", get_report_weeks(tables["report_periods"]))


def count_weekly(weekly_events: DataFrame) -> DataFrame:
    """Count events per agent, week and KPI as ``actual``. Weeks must already be assigned."""
    group_keys = ["agent_id", "period_id", "kpi", "month_start"]
    return weekly_events.groupBy(*group_keys).agg(F.count("*").alias("actual"))
