"""Driver-based forecast of deals and points for the coming quarters.

``points = headcount * interviews per agent * three yields * unit price``, computed per section. Each
factor is included in the output, so a planner can see which one must change to meet the plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions import dates
from funnelkit.functions.columns import (
    attainment,
    fill_blank,
    safe_divide,
    explode_rows,
    total,
    zero_if_null,
)
from funnelkit.funnel.codes import AGENT_ROLE_PREFIX, DEFAULT_AS_OF, UNASSIGNED
from funnelkit.funnel.events import count_of, kpi_events
from funnelkit.funnel.kpis import CASES, DEALS, HELD, MATCHINGS
from funnelkit.funnel.staff import has_role_prefix, with_org_units
from funnelkit.operators.metrics import ALL, aggregate_with_totals
from funnelkit.operators.records import union_by_name
from funnelkit.plans.attainment import POINTS, WHOLE_YEAR
from funnelkit.session import checkpoint
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

FORECAST_TABLE = "business_forecast"

_STAGES = (HELD.named("interviews"), MATCHINGS, CASES.named("settings"), DEALS)
_FLOW_COLUMNS = (*[stage.name for stage in _STAGES], "points")
# Each conversion factor with its (upstream, downstream) funnel metrics.
_CONVERSION_FACTORS = {
    "matching_yield": ("interviews", "matchings"),
    "setting_yield": ("matchings", "settings"),
    "close_rate": ("settings", "deals"),
    "unit_price": ("deals", "points"),
}
# Volume uses the last two completed quarters; yields are more stable and use the last four.
_VOLUME_QUARTERS = 2
_YIELD_QUARTERS = 4
# Prior strength: at this record count, a section's yield and the company's have equal weight.
_PRIOR_RECORDS = 30


def business_forecast_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    headcount_growth: float = 0.0,
) -> DataFrame:
    """Forecast each quarter of this fiscal year and the next, per section and for the company.

    ``basis`` marks a quarter as ``actual`` (completed), ``running`` (actuals to date plus the
    projection for its remaining days) or ``projected``. ``year_points`` is the full-year forecast,
    compared with the unit's annual plan or else the sum of its members' plans. ``headcount_growth`` is
    the assumed quarterly growth rate in agents, such as 0.05. Events after ``as_of`` are ignored.
    """
    tables = Tables(spark, data_dir)
    history = checkpoint(_build_section_history(tables, as_of))
    quarters = (
        _estimate_quarterly_run_rate(history, as_of)
        .select("*", _explode_forecast_quarters(as_of, headcount_growth))
        .join(history.drop("headcount"), ["section", "quarter_start"], "left")
    )
    aggregations = {"headcount": F.sum(F.col("headcount") * F.col("growth"))}
    for metric in _FLOW_COLUMNS:
        projected_remainder = (
            F.col(f"usual_{metric}") * F.col("growth") * F.col("share_ahead")
        )
        aggregations[metric] = F.sum(zero_if_null(metric) + projected_remainder)

    year_keys = ["is_total", "section", "fiscal_year"]
    forecast = (
        aggregate_with_totals(
            quarters, ["quarter_start", "basis"], "section", aggregations
        )
        .withColumn("fiscal_year", dates.fiscal_year("quarter_start"))
        .withColumn("interviews_per_agent", safe_divide("interviews", "headcount"))
        .withColumns(
            {
                name: safe_divide(downstream, upstream)
                for name, (upstream, downstream) in _CONVERSION_FACTORS.items()
            }
        )
        .withColumn("year_points", F.sum("points").over(Window.partitionBy(*year_keys)))
        .join(_get_annual_plans(tables), year_keys, "left")
        .withColumn("year_gap", F.col("year_points") - F.col("year_plan"))
        .withColumn("year_attainment", attainment("year_points", "year_plan"))
    )
    return Store(spark, out_dir).replace(FORECAST_TABLE, forecast)


def _build_section_history(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Return each section's funnel metrics per quarter, plus a headcount row with a null quarter."""
    per_agent = (
        kpi_events(tables, _STAGES, ["agent_id", "points"])
        .filter(dates.on_or_before_day("event_at", as_of))
        .groupBy("agent_id", dates.quarter_start("event_at").alias("quarter_start"))
        .agg(*map(count_of, _STAGES), F.sum("points").alias("points"))
    )
    agents = (
        tables["staff"]
        .filter(has_role_prefix([AGENT_ROLE_PREFIX]))
        .select("agent_id")
        .distinct()
    )
    agent_metrics = union_by_name([per_agent, agents.withColumn("headcount", F.lit(1))])
    return (
        with_org_units(agent_metrics, tables["staff"], "section")
        .groupBy("section", "quarter_start")
        .agg(*[total(name).alias(name) for name in ("headcount", *_FLOW_COLUMNS)])
    )


def _estimate_quarterly_run_rate(history: DataFrame, as_of: date) -> DataFrame:
    """Return each section's headcount and the quarterly run rate of each funnel metric."""

    def trailing_sum(metric: str, num_quarters: int = _YIELD_QUARTERS) -> Column:
        first_quarter = dates.quarter_of(as_of, -num_quarters)
        last_quarter = dates.quarter_of(as_of, -1)
        return total(
            metric, F.col("quarter_start").between(first_quarter, last_quarter)
        )

    company_totals = history.agg(
        *[trailing_sum(metric).alias(metric) for metric in _FLOW_COLUMNS]
    ).first()
    run_rates = {
        "interviews": trailing_sum("interviews", _VOLUME_QUARTERS) / _VOLUME_QUARTERS
    }
    for upstream, downstream in _CONVERSION_FACTORS.values():
        prior = (
            company_totals[downstream] / company_totals[upstream]
            if company_totals[upstream]
            else 0.0
        )
        factor = (trailing_sum(downstream) + _PRIOR_RECORDS * prior) / (
            trailing_sum(upstream) + _PRIOR_RECORDS
        )
        run_rates[downstream] = run_rates[upstream] * factor
    return history.groupBy("section").agg(
        F.sum("headcount").alias("headcount"),
        *[run_rate.alias(f"usual_{metric}") for metric, run_rate in run_rates.items()],
    )


def _explode_forecast_quarters(as_of: date, headcount_growth: float) -> Column:
    """Return a generator column of the eight forecast quarters, with the remaining fraction of each."""
    _, current_quarter = dates.fiscal_quarter_of(as_of)
    start = dates.quarter_of(as_of)
    stop = dates.quarter_of(as_of, 1)

    def build_quarter_row(offset: int) -> dict[str, object]:
        if offset == 0:
            basis = "running"
            remaining_fraction = ((stop - as_of).days - 1) / (stop - start).days
        else:
            basis, remaining_fraction = (
                ("actual", 0.0) if offset < 0 else ("projected", 1.0)
            )
        return {
            "quarter_start": dates.quarter_of(as_of, offset),
            "basis": basis,
            "share_ahead": remaining_fraction,
            "growth": (1.0 + headcount_growth) ** max(offset, 0),
        }

    return explode_rows(
        build_quarter_row(quarter_no - current_quarter) for quarter_no in range(1, 9)
    )


def _get_annual_plans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``year_plan`` for the company and each section, falling back to the sum of member plans."""
    plans = (
        union_by_name([tables["kpi_plans"], tables["forward_plans"]])
        .filter((F.col("kpi") == POINTS) & (F.col("period_label") == WHOLE_YEAR))
        .withColumnRenamed("plan_year", "fiscal_year")
    )
    per_agent = (
        plans.filter(F.col("owner_level") == "person")
        .groupBy("agent_id", "fiscal_year")
        .agg(F.sum("plan_value").alias("members_plan"))
    )
    member_plans = with_org_units(per_agent, tables["staff"], "section").withColumn(
        "is_total", F.explode(F.lit([True, False]))
    )
    unit_plans = plans.filter(
        F.col("owner_level").isin("section", "company")
    ).withColumns(
        {
            "is_total": F.col("owner_level") == "company",
            "section": fill_blank("unit", UNASSIGNED),
        }
    )
    return (
        union_by_name([member_plans, unit_plans])
        .withColumn(
            "section", F.when(F.col("is_total"), ALL).otherwise(F.col("section"))
        )
        .groupBy("is_total", "section", "fiscal_year")
        .agg(F.coalesce(F.sum("plan_value"), F.sum("members_plan")).alias("year_plan"))
    )
