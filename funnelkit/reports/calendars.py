"""Calendar views: period labels, business days, and activity per business day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import is_true, safe_divide
from funnelkit.functions.dates import closing_day, day_of, fiscal_label, week_of_month
from funnelkit.funnel.codes import DEFAULT_AS_OF
from funnelkit.funnel.events import count_of, get_current_records, kpi_events
from funnelkit.funnel.kpis import CASES, HELD, MATCHINGS
from funnelkit.operators.business_days import (
    build_daily_calendar,
    quarter_ordinal_on,
    with_business_days,
    with_quarter_ordinal,
)
from funnelkit.operators.periods import join_periods, filter_periods
from funnelkit.sources.tables import Tables


def label_reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each matching's week, fiscal quarter, and Friday and Sunday close from its date."""
    matchings = Tables(spark, data_dir)["matchings"]
    return (
        get_current_records("matchings", matchings, day_of("requested_at").alias("day"))
        .withColumn("week", week_of_month("day"))
        .select(
            "matching_id",
            *[
                F.col("week")[field].alias(f"week_{field}")
                for field in ("label", "start", "end")
            ],
            fiscal_label("day").alias("fiscal_label"),
            closing_day("day", "Fri").alias("friday_close"),
            closing_day("day", "Sun").alias("sunday_close"),
        )
    )


def business_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 7, 1),
    last_day: date = date(2026, 12, 31),
) -> DataFrame:
    """Build the daily calendar with business-day ordinals and counts per month and quarter."""
    return build_daily_calendar(
        Tables(spark, data_dir)["report_periods"], first_day, last_day
    )


def same_business_day_flags(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag interviews whose business-day ordinal within the quarter is at most that of ``as_of``.

    Using the same business-day cutoff makes an in-progress quarter comparable to past ones.
    """
    tables = Tables(spark, data_dir)
    periods = tables["report_periods"]
    interviews = tables["interviews"].withColumn(
        "cut", quarter_ordinal_on(as_of, periods)
    )
    output_cols = []
    for step in ("booked", "held"):
        ordinal_col = f"{step}_ordinal"
        interviews = with_quarter_ordinal(
            interviews, f"{step}_at", periods, ordinal_col
        )
        output_cols += [
            ordinal_col,
            is_true(F.col(ordinal_col) <= F.col("cut")).alias(f"{step}_in_cut"),
        ]
    return interviews.select("interview_id", *output_cols)


def per_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize weekly, monthly and quarterly activity by each period's business-day count."""
    tables = Tables(spark, data_dir)
    kpis = [HELD.named("interviews"), MATCHINGS, CASES.named("settings")]
    periods = filter_periods(tables["report_periods"], "week", "month", "quarter")
    counts = (
        join_periods(kpi_events(tables, kpis), "event_at", periods)
        .groupBy("period_id")
        .agg(*map(count_of, kpis))
    )
    return (
        with_business_days(periods, tables["report_periods"])
        .select("period_id", "business_days")
        .join(counts, "period_id", "left")
        .fillna(0)
        .withColumns(
            {
                f"{kpi.name}_per_day": safe_divide(kpi.name, "business_days")
                for kpi in kpis
            }
        )
    )
