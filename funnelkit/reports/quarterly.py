"""Quarterly funnel reports by section, source and income band."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, safe_divide, explode_rows, total
from funnelkit.functions.dates import fiscal_quarter_of, quarter_of, quarter_start
from funnelkit.funnel.codes import DEFAULT_AS_OF
from funnelkit.funnel.events import count_of, kpi_events, source_label
from funnelkit.funnel.kpis import BOOKED, CASES, DEALS, HELD, MATCHINGS, PROPOSALS, Kpi
from funnelkit.funnel.staff import with_org_units
from funnelkit.operators.business_days import with_business_days
from funnelkit.operators.metrics import aggregate_with_totals
from funnelkit.operators.running import number_rows
from funnelkit.sources.tables import Tables

FUNNEL_STAGES = (
    HELD.named("interview"),
    MATCHINGS.named("matching"),
    PROPOSALS.named("proposal"),
    CASES.named("setting"),
    DEALS.named("deal"),
)
# The lower bounds in yen of income bands 1 to 8.
INCOME_BOUNDS = tuple(range(6_000_000, 20_000_001, 2_000_000))
NO_INCOME_BAND = -1


def get_trailing_quarter_starts(as_of: date, count: int) -> list[date]:
    """Return the start dates of the last ``count`` calendar quarters, including that of ``as_of``."""
    return [quarter_of(as_of, offset) for offset in range(1 - count, 1)]


def funnel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and yield at each stage from interview to deal, per section and quarter.

    Each stage is counted by its own event date, so a yield (conversion rate) may exceed 1.
    """
    stage_names = [stage.name for stage in FUNNEL_STAGES]
    stage_rows = explode_rows(
        {
            "stage_no": stage_no,
            "stage": name,
            "volume": F.col(name),
            "step_yield": safe_divide(name, previous_name) if previous_name else None,
            "overall_yield": safe_divide(name, stage_names[0]),
        }
        for stage_no, (previous_name, name) in enumerate(
            zip([None, *stage_names], stage_names), start=1
        )
    )
    return (
        _counts_with_section(Tables(spark, data_dir), FUNNEL_STAGES)
        .groupBy("quarter_start", "section")
        .agg(*[F.sum(name).alias(name) for name in stage_names])
        .select("quarter_start", "section", stage_rows)
    )


def scorecard_quarters_across(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    quarters: int = 8,
) -> DataFrame:
    """Pivot headline KPI counts by quarter, numbering the total first and then sections by name.

    Quarter columns are named after the fiscal year and quarter, like ``q29_4``.
    """
    kpis = [BOOKED, HELD, CASES, DEALS]
    quarter_starts_by_label = {
        "q{}_{}".format(*fiscal_quarter_of(start)): start
        for start in get_trailing_quarter_starts(as_of, quarters)
    }
    aggregations = {
        kpi.name: F.array(
            *[
                total(kpi.name, F.col("quarter_start") == start)
                for start in quarter_starts_by_label.values()
            ]
        )
        for kpi in kpis
    }
    counts = _counts_with_section(Tables(spark, data_dir), kpis).filter(
        F.col("quarter_start").isin(*quarter_starts_by_label.values())
    )
    # Append an all-null row so the total block is produced even when the input is empty.
    padded_counts = counts.unionByName(
        spark.range(1).select(), allowMissingColumns=True
    )
    blocks = aggregate_with_totals(padded_counts, [], "section", aggregations).filter(
        all_not_null("section")
    )
    kpi_rows = explode_rows(
        {"line": line, "kpi": kpi.name, "counts": F.col(kpi.name)}
        for line, kpi in enumerate(kpis, start=1)
    )
    return (
        number_rows(blocks, [F.desc("is_total"), "section"], "block_no")
        .select("block_no", "is_total", "section", kpi_rows)
        .select(
            ((F.col("block_no") - 1) * len(kpis) + F.col("line")).alias("position"),
            "is_total",
            "section",
            "kpi",
            *[
                F.col("counts")[index].alias(label)
                for index, label in enumerate(quarter_starts_by_label)
            ],
        )
    )


def compare_quarters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    quarters: int = 8,
) -> DataFrame:
    """Compare each source's KPIs per business day with the previous two quarters."""
    tables = Tables(spark, data_dir)
    kpis = [BOOKED, CASES, DEALS]
    quarter_starts = get_trailing_quarter_starts(as_of, quarters + 2)
    quarter_ranges = explode_rows(
        {"start_date": start, "end_date": quarter_of(start, 1) - timedelta(days=1)}
        for start in quarter_starts
    )
    business_day_counts = with_business_days(
        spark.range(1).select(quarter_ranges), tables["report_periods"]
    )
    lag_window = Window.partitionBy("source", "kpi").orderBy("quarter_start")
    return (
        _count_by_source_and_quarter(tables, kpis, quarter_starts)
        .unpivot(
            ["source", "quarter_start"], [kpi.name for kpi in kpis], "kpi", "actual"
        )
        .join(business_day_counts, F.col("quarter_start") == F.col("start_date"))
        .select(
            "source",
            "kpi",
            "quarter_start",
            "actual",
            safe_divide("actual", "business_days").alias("per_day"),
        )
        .withColumns(
            {f"per_day_{lag}": F.lag("per_day", lag).over(lag_window) for lag in (1, 2)}
        )
        .withColumns(
            {f"ratio_{lag}": safe_divide("per_day", f"per_day_{lag}") for lag in (1, 2)}
        )
        .filter(F.col("quarter_start") >= quarter_starts[2])
    )


def volume_yield_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    quarters: int = 7,
) -> DataFrame:
    """Decompose each source's quarterly change in settings into interview volume and yield effects.

    The volume effect is the change in bookings at last quarter's yield; the rest is due to yield.
    """
    quarter_starts = get_trailing_quarter_starts(as_of, quarters + 1)
    lag_window = Window.partitionBy("source").orderBy("quarter_start")
    booked, cases, booked_before, cases_before = (
        F.col(name).cast("decimal(19,0)")
        for name in ("booked", "cases", "booked_before", "cases_before")
    )

    def divide_by_prior_bookings(numerator: Column) -> Column:
        return safe_divide(numerator.cast("double"), "booked_before")

    return (
        _count_by_source_and_quarter(
            Tables(spark, data_dir), [BOOKED, CASES], quarter_starts
        )
        .withColumns(
            {
                f"{name}_before": F.lag(name).over(lag_window)
                for name in ("booked", "cases")
            }
        )
        .withColumns(
            {
                "volume_effect": divide_by_prior_bookings(
                    (booked - booked_before) * cases_before
                ),
                "yield_effect": divide_by_prior_bookings(
                    cases * booked_before - booked * cases_before
                ),
            }
        )
        .filter(F.col("quarter_start") >= quarter_starts[1])
    )


def kpis_by_income_band(
    spark: SparkSession, data_dir: str, *, bounds: Sequence[int] = INCOME_BOUNDS
) -> DataFrame:
    """Aggregate quarterly funnel counts by the band of each candidate's latest reported income.

    The band is the number of ``bounds`` at or below the income, or -1 if the income is unknown.
    """
    tables = Tables(spark, data_dir)
    kpis = [HELD.named("interviews"), MATCHINGS, CASES.named("settings"), DEALS]
    latest_income = F.max_by("annual_income", "interview_id")
    income_bands = (
        tables["interviews"]
        .filter(F.col("annual_income") > 0)
        .groupBy("candidate_id")
        .agg(
            sum((latest_income >= bound).cast("int") for bound in bounds).alias("band")
        )
    )
    # Pre-aggregate to avoid join skew: a frequent placeholder ID becomes one row per quarter.
    candidate_totals = (
        kpi_events(tables, kpis, ["candidate_id", "points"])
        .groupBy("candidate_id", quarter_start("event_at").alias("quarter_start"))
        .agg(*map(count_of, kpis), F.sum("points").alias("points"))
    )
    return (
        candidate_totals.join(income_bands, "candidate_id", "left")
        .fillna(NO_INCOME_BAND, "band")
        .groupBy("quarter_start", "band")
        .agg(
            *[
                total(name).alias(name)
                for name in (*[kpi.name for kpi in kpis], "points")
            ]
        )
        .withColumn("close_rate", safe_divide("deals", "settings"))
    )


def _counts_with_section(
    tables: Mapping[str, DataFrame], kpis: Sequence[Kpi]
) -> DataFrame:
    agent_counts = (
        kpi_events(tables, kpis, ["agent_id"])
        .groupBy("agent_id", quarter_start("event_at").alias("quarter_start"))
        .agg(*map(count_of, kpis))
    )
    return with_org_units(agent_counts, tables["staff"], "section")


def _count_by_source_and_quarter(
    tables: Mapping[str, DataFrame], kpis: Sequence[Kpi], quarter_starts: Sequence[date]
) -> DataFrame:
    """Count KPIs per quarter for every source that has ever had an event, zero-filling gaps."""
    counts_struct = F.struct(*[kpi.name for kpi in kpis])
    return (
        kpi_events(tables, kpis, ["source"])
        .groupBy(source_label(), quarter_start("event_at").alias("quarter"))
        .agg(*map(count_of, kpis))
        .groupBy("source")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("quarter", counts_struct))
            ).alias("by_quarter")
        )
        .withColumn("quarter_start", F.explode(F.lit(list(quarter_starts))))
        .withColumn("counts", F.try_element_at("by_quarter", F.col("quarter_start")))
        .select("source", "quarter_start", "counts.*")
        .fillna(0)
    )
