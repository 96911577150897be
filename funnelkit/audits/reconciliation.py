"""Reconcile metrics that should match and break down their differences by cause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import is_true, safe_divide, total, zero_if_null
from funnelkit.functions.dates import closing_day, day_of, month_start, weekdays_between
from funnelkit.funnel.codes import SOURCES
from funnelkit.funnel.events import kpi_events
from funnelkit.funnel.kpis import (
    APPROVALS,
    CASES,
    DEALS,
    HAS_SIDE,
    MATCHINGS,
    NOT_PART_TIME,
)
from funnelkit.operators.business_days import get_closed_weekdays
from funnelkit.operators.periods import join_periods, filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.sources.tables import Tables


def reconcile_breakdown(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Explain why the scorecard's total differs from the sum of its source blocks.

    The total excludes part-time staff and deals without a side; the blocks exclude unlisted
    sources. So ``gap = unlisted_source - part_time - zero_sides``.
    """
    tables = Tables(spark, data_dir)
    is_part_time = ~NOT_PART_TIME.holds()
    has_zero_sides = (F.col("kpi") == DEALS.name) & ~is_part_time & ~HAS_SIDE.holds()
    is_listed = is_true(F.col("source").isin(list(sources)))
    total_count = F.count_if(~is_part_time & ~has_zero_sides)
    source_sum = F.count_if(is_listed)
    quarters = filter_periods(tables["report_periods"], "quarter")
    events = kpi_events(tables, [CASES, DEALS], ["source", "staff_class", "sides"])
    return _count_by_period(
        join_periods(events, "event_at", quarters),
        quarters,
        [CASES.name, DEALS.name],
        total=total_count,
        source_sum=source_sum,
        gap=total_count - source_sum,
        unlisted_source=F.count_if(~is_listed),
        part_time=F.count_if(is_part_time),
        zero_sides=F.count_if(has_zero_sides),
    )


def reconcile_cutoffs(
    spark: SparkSession, data_dir: str, *, close_a: str = "Fri", close_b: str = "Sun"
) -> DataFrame:
    """Decompose the gap between two monthly matchings-per-day reports into its three causes.

    Report A closes its weeks on ``close_a``, includes duplicates and divides by weekdays. Report B
    closes on ``close_b``, counts distinct matchings and divides by business days.
    """
    tables = Tables(spark, data_dir)
    is_report_a = F.col("report") == "a"
    monthly_counts = (
        tables["matchings"]
        .filter(MATCHINGS.counts())
        .groupBy(day_of("requested_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("matching_id").alias("matchings"),
        )
        .unpivot(
            ["rows", "matchings"],
            [
                month_start(closing_day("day", close_a)).alias("a"),
                month_start(closing_day("day", close_b)).alias("b"),
            ],
            "report",
            "month_start",
        )
        .groupBy("month_start")
        .agg(
            total("rows", is_report_a).alias("rows_a"),
            total("matchings", is_report_a).alias("count_a"),
            total("matchings", ~is_report_a).alias("count_b"),
        )
    )
    monthly_days_off = (
        get_closed_weekdays(tables["report_periods"])
        .groupBy(month_start("day").alias("month_start"))
        .agg(F.count("*").cast("int").alias("days_off"))
    )
    rows_a, count_a, count_b, weekdays = map(
        F.col, ("rows_a", "count_a", "count_b", "weekdays")
    )
    days_off = zero_if_null("days_off")
    return (
        monthly_counts.join(monthly_days_off, "month_start", "left")
        .withColumn(
            "weekdays", weekdays_between("month_start", F.last_day("month_start"))
        )
        .withColumn("business_days", weekdays - days_off)
        .withColumns(
            {
                "rate_a": safe_divide(rows_a, weekdays),
                "rate_b": safe_divide(count_b, "business_days"),
                "closing_effect": safe_divide(count_b - count_a, weekdays),
                "day_effect": safe_divide(
                    count_b * days_off, weekdays * F.col("business_days")
                ),
                "remainder": safe_divide(count_a - rows_a, weekdays),
            }
        )
        .drop("days_off")
    )


def late_row_restatements(
    spark: SparkSession, data_dir: str, *, report_lag_days: int = 2
) -> DataFrame:
    """Show how late-arriving rows and corrections changed weekly counts after the initial report.

    The initial report includes rows loaded before the cutoff date, ``report_lag_days`` after the
    week's end. ``final_count = first_count + added - removed``.
    """
    tables = Tables(spark, data_dir)
    event_tables = {
        "matchings": tables["matchings"].withColumn("loaded_on", day_of("loaded_at"))
    }
    matchings = kpi_events(event_tables, [MATCHINGS], ["loaded_on"])
    weeks = filter_periods(tables["report_periods"], "week")

    def is_before_cutoff(date_col: str) -> Column:
        return is_true(F.col(date_col) < F.date_add("end_date", report_lag_days))

    # The initial and final counts may include different versions of the same proposal.
    approvals = (
        join_periods(_approval_spans(tables["proposals"]), "event_at", weeks)
        .groupBy("proposal_id", "period_id", "kpi")
        .agg(
            F.bool_or(
                is_before_cutoff("loaded_on") & ~is_before_cutoff("superseded_on")
            ).alias("first"),
            F.bool_or(F.col("superseded_on").isNull()).alias("final"),
        )
    )
    matchings = join_periods(matchings, "event_at", weeks).withColumns(
        {"first": is_before_cutoff("loaded_on"), "final": F.lit(True)}
    )
    in_first = F.col("first")
    in_final = F.col("final")
    return _count_by_period(
        union_by_name([matchings, approvals]),
        weeks,
        [MATCHINGS.name, APPROVALS.name],
        first_count=F.count_if(in_first),
        final_count=F.count_if(in_final),
        added=F.count_if(in_final & ~in_first),
        removed=F.count_if(in_first & ~in_final),
    )


def _approval_spans(proposals: DataFrame) -> DataFrame:
    """Return each version's approval time, load date and the date it was first superseded.

    Only a day's highest version is ever reported, so the window has one row per load date.
    """
    higher_versions = (
        Window.partitionBy("proposal_id")
        .orderBy(F.desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    approved_at = F.when(APPROVALS.counts(), F.col(APPROVALS.time))
    return (
        proposals.groupBy("proposal_id", day_of("loaded_at").alias("loaded_on"))
        .agg(
            F.max("version").alias("version"),
            F.max_by(approved_at, "version").alias("event_at"),
        )
        .withColumn("superseded_on", F.min("loaded_on").over(higher_versions))
        .withColumn("kpi", F.lit(APPROVALS.name))
    )


def _count_by_period(
    records: DataFrame, periods: DataFrame, kpis: list[str], **aggregations: Column
) -> DataFrame:
    keys = ["period_id", "kpi"]
    counts = records.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    spine = periods.select("period_id", F.explode(F.lit(kpis)).alias("kpi"))
    return spine.join(counts, keys, "left").fillna(0)
