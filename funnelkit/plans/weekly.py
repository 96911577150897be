"""Weekly plan-versus-actual reports for agents and their org units."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.functions.columns import (
    attainment,
    fill_blank,
    safe_divide,
    explode_rows,
    total,
    zero_if_null,
)
from funnelkit.funnel.codes import UNASSIGNED
from funnelkit.funnel.kpis import (
    EXCLUSIVE_WEEKLY_KPIS,
    OTHER_KPIS,
    OWN_KPIS,
    RESPONSE_KPIS,
    WEEKLY_KPIS,
    WEEKLY_RATES,
    Kpi,
)
from funnelkit.funnel.staff import explode_org_levels, deduplicate_staff, with_org_units
from funnelkit.funnel.weeks import get_report_weeks, build_weekly_events
from funnelkit.operators.metrics import ALL, aggregate_with_totals
from funnelkit.operators.periods import expand_by_period
from funnelkit.operators.records import repartition_by_keys, union_by_name
from funnelkit.operators.sizing import estimate_task_count
from funnelkit.session import checkpoint
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

PERSON_REPORT_TABLE = "weekly_funnel_report"
UNIT_REPORT_TABLE = "org_funnel_report"

_LEVELS = ("team", "section", "company")
_COUNT_COLUMNS = [kpi.name for kpi in WEEKLY_KPIS]
# Each metric column is followed by its plan column, which has the same name plus this suffix.
PLAN_SUFFIX = "_plan"
FIGURE_COLUMNS = [
    metric + suffix
    for metric in (
        *[kpi.name for kpi in OWN_KPIS],
        *WEEKLY_RATES,
        *[kpi.name for kpi in (*RESPONSE_KPIS, *OTHER_KPIS)],
    )
    for suffix in ("", PLAN_SUFFIX)
]


def get_weekly_plans(plans: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return the weekly KPI plan rows, with their week's ``period_id`` and value as ``planned``.

    Plans are joined to weeks on exact label and year, not on dates.
    """
    week_lookup = weeks.select(
        "period_id",
        F.col("label").alias("period_label"),
        F.year("start_date").alias("plan_year"),
    )
    return (
        plans.filter(F.col("kpi").isin(_COUNT_COLUMNS))
        .join(week_lookup, ["period_label", "plan_year"])
        .withColumn("planned", zero_if_null("plan_value"))
    )


def restrict_to_weeks(
    tables: Mapping[str, DataFrame], weeks: DataFrame
) -> Mapping[str, DataFrame]:
    """Return the tables with ``weeks`` as the only report periods."""
    return ChainMap({"report_periods": weeks.withColumn("kind", F.lit("week"))}, tables)


def build_person_report(
    tables: Mapping[str, DataFrame],
    kpis: Sequence[Kpi] = WEEKLY_KPIS,
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Build actual and plan columns for each count and rate, for every listed agent and week.

    ``weeks`` restricts the report to a subset of the report weeks.
    """
    keys = ["agent_id", "period_id"]
    if weeks is not None:
        tables = restrict_to_weeks(tables, weeks)
    weeks = get_report_weeks(tables["report_periods"])
    agent_weeks = expand_by_period(
        deduplicate_staff(tables["staff"], "short_name"), weeks
    )
    counts = agent_weeks.join(compute_agent_counts(tables, kpis), keys, "left").fillna(
        0
    )
    return _with_rates(counts).select(*keys, "short_name", "label", *FIGURE_COLUMNS)


def weekly_funnel_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    exclusive: bool = False,
) -> DataFrame:
    """Write the weekly plan-versus-actual report: 13 counts and four rates per person and week.

    With ``exclusive``, a response setting for another agent's candidate counts in the response
    route only, rather than in both.
    """
    kpis = EXCLUSIVE_WEEKLY_KPIS if exclusive else WEEKLY_KPIS
    report = build_person_report(Tables(spark, data_dir), kpis)
    return Store(spark, out_dir).replace(PERSON_REPORT_TABLE, report)


def compute_unit_counts(
    tables: Mapping[str, DataFrame], kpis: Sequence[Kpi] = WEEKLY_KPIS
) -> DataFrame:
    """Aggregate actuals and plans per level, unit and week; values with no source rows are null.

    A unit's own plan for a KPI overrides the sum of its members' plans.
    """
    return roll_up_to_units(compute_agent_counts(tables, kpis), tables)


def roll_up_to_units(
    per_agent: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Roll up :func:`compute_agent_counts` output as described in :func:`compute_unit_counts`."""
    member_counts = explode_org_levels(per_agent, tables["staff"])
    is_company = F.col("level") == "company"
    unit_plans = (
        get_weekly_plans(
            tables["kpi_plans"], get_report_weeks(tables["report_periods"])
        )
        .withColumnRenamed("owner_level", "level")
        .filter(F.col("level").isin(*_LEVELS))
        .withColumn(
            "unit", F.when(is_company, ALL).otherwise(fill_blank("unit", UNASSIGNED))
        )
    )
    agg_exprs = []
    for name in _COUNT_COLUMNS:
        planned = F.coalesce(_sum_for_kpi(name, "planned"), F.sum(name + PLAN_SUFFIX))
        agg_exprs += [F.sum(name).alias(name), planned.alias(name + PLAN_SUFFIX)]
    return (
        union_by_name([member_counts, unit_plans])
        .groupBy("level", "unit", "period_id")
        .agg(*agg_exprs)
    )


def check_level_totals(counts: DataFrame) -> None:
    """Raise unless team and section totals each match the company total for every week and KPI."""
    level_totals = counts.groupBy("period_id", "level").agg(
        F.struct(*[total(name).alias(name) for name in _COUNT_COLUMNS]).alias("sums")
    )
    has_activity = F.greatest(*[f"sums.{name}" for name in _COUNT_COLUMNS]) > 0
    levels_per_total = (
        level_totals.filter(has_activity).groupBy("period_id", "sums").count()
    )
    if mismatch := levels_per_total.filter(F.col("count") != len(_LEVELS)).first():
        raise OutputValidationError(
            f"teams, sections and the company disagree in {mismatch.period_id}"
        )


def org_funnel_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll the weekly counts up to teams, sections and the company, alongside their plans.

    Writes one report per level in the layout of the person report, with rates computed from that
    level's sums, and returns the counts in long format. Nothing is overwritten if totals differ
    between levels.
    """
    keys = ["level", "unit", "period_id"]
    counts = checkpoint(compute_unit_counts(Tables(spark, data_dir)))
    check_level_totals(counts)
    reports = _with_rates(counts.fillna(0)).select(*keys, *FIGURE_COLUMNS)
    Store(spark, out_dir).replace(UNIT_REPORT_TABLE, reports, partition_by=["level"])
    kpi_rows = explode_rows(
        {"kpi": name, "actual": F.col(name), "planned": F.col(name + PLAN_SUFFIX)}
        for name in _COUNT_COLUMNS
    )
    return (
        counts.select(*keys, kpi_rows)
        .dropna("all", subset=["actual", "planned"])
        .fillna(0)
    )


def role_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 13 weekly counts and four rates with members' plans, by role and in total."""
    tables = Tables(spark, data_dir)
    kpi_rows = explode_rows(
        {
            "kpi": name,
            "actual": F.col(name) * 1.0,
            "planned": F.col(name + PLAN_SUFFIX) * 1.0,
        }
        for name in FIGURE_COLUMNS[::2]
    )
    return (
        _with_rates(role_counts(compute_agent_counts(tables), tables["staff"]))
        .select("period_id", "is_total", "role", kpi_rows)
        .withColumn("attainment", attainment("actual", "planned"))
    )


def role_counts(per_agent: DataFrame, staff: DataFrame) -> DataFrame:
    """Sum the output of :func:`compute_agent_counts` per week, by role and in total."""
    agg_exprs = {
        name + suffix: total(name + suffix)
        for name in _COUNT_COLUMNS
        for suffix in ("", PLAN_SUFFIX)
    }
    return aggregate_with_totals(
        with_org_units(per_agent, staff, "role"), ["period_id"], "role", agg_exprs
    )


def compute_agent_counts(
    tables: Mapping[str, DataFrame], kpis: Sequence[Kpi] = WEEKLY_KPIS
) -> DataFrame:
    """Aggregate actuals and plans per agent and week; values with no source rows are null.

    Events and agent plan rows are unioned, so a single aggregation matches them. They are shuffled
    first, while still narrow: with map-side aggregation, each task would see most agents and weeks
    and hold all 26 sums for each. The task count scales with the input to keep task size bounded.
    """
    keys = ["agent_id", "period_id"]
    actuals = build_weekly_events(tables, kpis).select(
        *keys, "kpi", F.lit(1).alias("actual")
    )
    agent_plans = tables["kpi_plans"].filter(F.col("owner_level") == "person")
    plans = get_weekly_plans(agent_plans, get_report_weeks(tables["report_periods"]))
    combined = union_by_name([actuals, plans.select(*keys, "kpi", "planned")])
    return (
        repartition_by_keys(combined, *keys, at_least=estimate_task_count(combined))
        .groupBy(*keys)
        .agg(
            *[_sum_for_kpi(name, "actual").alias(name) for name in _COUNT_COLUMNS],
            *[
                _sum_for_kpi(name, "planned").alias(name + PLAN_SUFFIX)
                for name in _COUNT_COLUMNS
            ],
        )
    )


def _sum_for_kpi(kpi: str, value_col: str) -> Column:
    return F.expr(f"sum({value_col}) FILTER (WHERE kpi = '{kpi}')")


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            rate
            + suffix: safe_divide(numerator.name + suffix, denominator.name + suffix)
            for rate, (numerator, denominator) in WEEKLY_RATES.items()
            for suffix in ("", PLAN_SUFFIX)
        }
    )
