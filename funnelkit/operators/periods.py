"""Assign rows to reporting periods and expand entities to one row per period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import ColumnOrName
from funnelkit.functions.dates import day_of


def filter_periods(periods: DataFrame, *kinds: str) -> DataFrame:
    """Return the periods of the given kinds, such as ``week`` or ``quarter``."""
    return periods.filter(F.col("kind").isin(*kinds)).drop("kind")


def explode_period_days(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``day``, including the end date."""
    days = F.explode(F.sequence("start_date", "end_date"))
    return periods.filter(F.col("start_date") <= F.col("end_date")).withColumn(
        "day", days
    )


def join_periods(
    df: DataFrame, time_col: ColumnOrName, periods: DataFrame
) -> DataFrame:
    """Join each row to every period that contains its date; periods may overlap.

    Exploding periods into days turns a range join, which Spark would run as a nested loop, into a
    hash join. It also ensures that timestamps at any time on the end date are included.
    """
    days = explode_period_days(periods).withColumnRenamed("day", "_day")
    return df.join(days, day_of(time_col) == F.col("_day")).drop("_day")


def period_axis(periods: DataFrame) -> Column:
    """Return a scalar subquery that collects the periods into a chronologically sorted array."""
    sort_cols = ["start_date", "period_id"]
    period = F.struct(
        *sort_cols, *[name for name in periods.columns if name not in sort_cols]
    )
    return periods.select(F.sort_array(F.collect_list(period))).scalar()


def expand_by_period(entities: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per entity and period, so that periods with no activity also get rows.

    Each task explodes the period array for its own rows, which avoids a join.
    """
    return entities.withColumn("_axis", period_axis(periods)).select(
        *entities.columns, F.inline("_axis")
    )
