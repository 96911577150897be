"""Business-day operators. A business day is Monday to Friday, excluding ``holiday`` periods.

Weekdays are counted arithmetically and only holidays need a lookup, so any date is supported, even
far outside the listed periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import ColumnOrName, zero_if_null
from funnelkit.functions.dates import (
    day_of,
    month_start,
    quarter_end,
    quarter_of,
    quarter_start,
    weekdays_between,
)
from funnelkit.operators.periods import explode_period_days, filter_periods


def get_closed_weekdays(periods: DataFrame) -> DataFrame:
    """Return the distinct weekdays that fall in a holiday period, as ``day``."""
    days = explode_period_days(filter_periods(periods, "holiday"))
    return days.filter(F.weekday("day") < 5).select("day").distinct()


def with_business_flag(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``is_business_day`` based on the ``day`` column."""
    holidays = get_closed_weekdays(periods).withColumn("_closed", F.lit(True))
    is_business_day = (F.weekday("day") < 5) & F.col("_closed").isNull()
    return (
        days.join(holidays, "day", "left")
        .withColumn("is_business_day", is_business_day)
        .drop("_closed")
    )


def with_business_days(date_ranges: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``business_days`` from ``start_date`` through ``end_date``. Rows must be distinct."""
    is_valid_range = F.col("start_date") <= F.col("end_date")
    days = F.explode_outer(F.when(is_valid_range, F.sequence("start_date", "end_date")))
    return (
        with_business_flag(date_ranges.withColumn("day", days), periods)
        .groupBy(*date_ranges.columns)
        .agg(F.count_if("is_business_day").cast("int").alias("business_days"))
    )


def with_quarter_ordinal(
    df: DataFrame, time_col: ColumnOrName, periods: DataFrame, output_col: str
) -> DataFrame:
    """Add the number of business days from the start of the calendar quarter through ``time_col``.

    A non-business day gets the previous business day's ordinal, or 0 if the quarter has had none.
    A null time yields null.
    """
    cumulative_holidays = (
        get_closed_weekdays(periods)
        .select(F.explode(F.sequence("day", quarter_end("day"))).alias("_day"))
        .groupBy("_day")
        .agg(F.count("*").cast("int").alias("_days_off"))
    )
    ordinal = weekdays_between(
        quarter_start(time_col), day_of(time_col)
    ) - zero_if_null("_days_off")
    return (
        df.join(cumulative_holidays, day_of(time_col) == F.col("_day"), "left")
        .withColumn(output_col, ordinal)
        .drop("_day", "_days_off")
    )


def quarter_ordinal_on(day: date, periods: DataFrame) -> Column:
    """Return the business-day ordinal of ``day`` in its calendar quarter, as a scalar subquery."""
    start, end = F.lit(quarter_of(day)), F.lit(day)
    holidays = get_closed_weekdays(periods).filter(F.col("day").between(start, end))
    return weekdays_between(start, end) - holidays.select(F.count("*")).scalar()


def build_daily_calendar(
    periods: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per day with business-day ordinals and totals for its month and quarter."""
    start = quarter_of(first_day)
    stop = quarter_of(last_day, 1)
    days = periods.sparkSession.range((stop - start).days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )
    quarter_window = Window.partitionBy("_quarter")
    month_window = Window.partitionBy("_quarter", month_start("day"))

    def count_business_days(window) -> Column:
        return F.count_if("is_business_day").over(window).cast("int")

    return (
        with_business_flag(days, periods)
        .withColumn("_quarter", quarter_start("day"))
        .select(
            "day",
            "is_business_day",
            count_business_days(month_window.orderBy("day")).alias("month_ordinal"),
            count_business_days(quarter_window.orderBy("day")).alias("quarter_ordinal"),
            count_business_days(month_window).alias("month_days"),
            count_business_days(quarter_window).alias("quarter_days"),
        )
        .filter(F.col("day").between(first_day, last_day))
    )
