"""Weekly forecast of settings per source.

``forecast = level * season``. A source's level averages three estimates of a typical week: its
recent settings, its recent bookings times its long-run conversion rate, and recent company-wide
matchings times the source's long-run settings per matching. Bookings and matchings are leading
indicators with much higher volume, so they show a change sooner and with less noise. The seasonal
factor compares the same week in prior years with its centred moving average, which captures office
closures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide, total, zero_if_null
from funnelkit.functions.dates import day_of
from funnelkit.funnel.codes import SOURCES
from funnelkit.funnel.events import count_of, kpi_events
from funnelkit.funnel.kpis import BOOKED, CASES, MATCHINGS
from funnelkit.session import checkpoint
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

FORECAST_TABLE = "weekly_settings_forecast"

_RECENT_WEEKS = 12
_YEAR_WEEKS = 52
# Number of weeks on either side in the centred moving average.
_SMOOTHING_WEEKS = 4
# Prior strength: the event count at which an observed seasonal ratio and its prior weigh equally.
_PRIOR_EVENTS = 100


def count_weekly_activity(
    tables: Mapping[str, DataFrame], first_week: date, sources: Sequence[str]
) -> DataFrame:
    """Count KPI events per ``week`` (0 is ``first_week``) and source (null if not in ``sources``)."""
    kpis = [BOOKED, MATCHINGS, CASES]
    week_offset = F.floor(F.datediff(day_of("event_at"), F.lit(first_week)) / 7).cast(
        "int"
    )
    source = F.when(F.col("source").isin(list(sources)), F.col("source"))
    return (
        kpi_events(tables, kpis, ["source"])
        .groupBy(week_offset.alias("week"), source.alias("source"))
        .agg(*map(count_of, kpis))
    )


def estimate_source_levels(history_df: DataFrame) -> DataFrame:
    """Estimate each source's ``level`` and ``baseline`` (the mean of its recent weekly settings)."""

    def recent_mean(col_name: str) -> Column:
        return total(col_name, F.col("week") >= -_RECENT_WEEKS) / _RECENT_WEEKS

    def recent_share(col_name: str) -> Column:
        """Return the recent weekly mean as a fraction of the trailing year's total."""
        return safe_divide(recent_mean(col_name), total(col_name))

    trailing_year_df = history_df.filter(F.col("week") >= -_YEAR_WEEKS)
    source_stats_df = trailing_year_df.groupBy("source").agg(
        recent_mean("cases").alias("baseline"),
        total("cases").alias("yearly"),
        recent_share("booked").alias("booking_pace"),
    )
    matching_pace = trailing_year_df.select(recent_share("matchings")).scalar()
    booking_estimate = F.coalesce(F.col("yearly") * F.col("booking_pace"), "baseline")
    matching_estimate = F.coalesce(F.col("yearly") * matching_pace, "baseline")
    level = (F.col("baseline") + booking_estimate + matching_estimate) / 3
    return source_stats_df.select("source", "baseline", level.alias("level"))


def estimate_seasonal_factors(history_df: DataFrame) -> DataFrame:
    """Estimate the seasonal factor (``season``) of each forecast ``week`` with prior-year data.

    Settings are sparse, so their ratio is shrunk toward the ratio for all activity, which is in
    turn shrunk toward 1.
    """
    weekly_df = history_df.groupBy("week").agg(
        F.sum("cases").alias("cases"),
        F.sum(F.col("booked") + F.col("matchings") + F.col("cases")).alias("activity"),
    )
    window_weeks = F.sequence(
        F.col("week") - _SMOOTHING_WEEKS, F.col("week") + _SMOOTHING_WEEKS
    )
    has_full_window = F.col("centre").between(
        weekly_df.select(F.min("week")).scalar() + _SMOOTHING_WEEKS,
        -1 - _SMOOTHING_WEEKS,
    )

    def smoothed_ratio(col_name: str, prior: Column | int) -> Column:
        observed = total(col_name, F.col("week") == F.col("centre"))
        expected = total(col_name) / (2 * _SMOOTHING_WEEKS + 1)
        return (observed + _PRIOR_EVENTS * prior) / (expected + _PRIOR_EVENTS)

    return (
        weekly_df.withColumn("centre", F.explode(window_weeks))
        .filter(has_full_window)
        .groupBy(F.pmod("centre", _YEAR_WEEKS).alias("coming_week"))
        .agg(smoothed_ratio("cases", smoothed_ratio("activity", 1)).alias("season"))
        .withColumnRenamed("coming_week", "week")
    )


def weekly_settings_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_week: date = date(2026, 8, 3),
    weeks: int = 8,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Forecast weekly settings per source starting at ``first_week``, using only earlier events.

    ``actual`` is the observed count for each forecast week. The stored table also includes the
    absolute errors of the forecast and the baseline.
    """
    activity_df = checkpoint(
        count_weekly_activity(Tables(spark, data_dir), first_week, sources)
    )
    history_df = activity_df.filter(F.col("week") < 0)
    forecasts_df = (
        spark.range(weeks, numPartitions=1)
        .select(F.col("id").cast("int").alias("week"))
        .withColumn("source", F.explode(F.lit(list(sources))))
        .join(activity_df, ["week", "source"], "left")
        .join(estimate_source_levels(history_df), "source", "left")
        .join(estimate_seasonal_factors(history_df), "week", "left")
        .select(
            "source",
            F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
            zero_if_null("cases").alias("actual"),
            zero_if_null("baseline").alias("baseline"),
            (zero_if_null("level") * F.coalesce("season", F.lit(1))).alias("forecast"),
        )
    )
    error_cols = {
        f"{name}_error": F.abs(F.col(name) - F.col("actual"))
        for name in ("forecast", "baseline")
    }
    stored_df = Store(spark, out_dir).replace(
        FORECAST_TABLE, forecasts_df.withColumns(error_cols)
    )
    return stored_df.drop(*error_cols)
