"""Quarter-end deal (landing) forecasts and backtests of the close rates they use."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide, explode_rows, total, zero_if_null
from funnelkit.functions.criteria import within_period
from funnelkit.functions.dates import (
    on_or_before_day,
    closing_day,
    day_of,
    quarter_end,
    quarter_of,
    quarter_start,
)
from funnelkit.funnel.codes import DEFAULT_AS_OF, GRADES
from funnelkit.funnel.events import source_label
from funnelkit.funnel.kpis import DEALS, IS_VALID
from funnelkit.operators.records import union_by_name
from funnelkit.sources.tables import Tables

# Expected close rate for each negotiation grade.
CLOSE_RATES = MappingProxyType({"A": 0.5, "B": 0.3, "C": 0.1})

_ONE_DAY = timedelta(days=1)
# Use decimals so that sums do not depend on row order.
_PROBABILITY_DECIMAL_TYPE = "decimal(16,12)"


def get_open_negotiations(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Return valid negotiations set but not closed by ``as_of`` that meet later in the quarter."""
    closed_ids_df = (
        tables["deals"]
        .filter(on_or_before_day("closed_at", as_of))
        .select("setting_id")
        .distinct()
    )
    is_upcoming = within_period(
        "meeting_at", as_of + _ONE_DAY, quarter_of(as_of, 1) - _ONE_DAY
    )
    return (
        tables["negotiations"]
        .filter(
            IS_VALID.holds() & on_or_before_day("set_at", as_of) & is_upcoming.holds()
        )
        .join(closed_ids_df, "setting_id", "left_anti")
    )


def forecast_weekly_deals(
    deals_df: DataFrame, scheduled_df: DataFrame, as_of: date
) -> DataFrame:
    """Forecast cumulative deals per source for each remaining week of the quarter.

    The forecast is confirmed deals plus the summed close probability (``chance``) of scheduled
    negotiations. A negotiation with a null probability adds nothing and is counted as ``ungraded``.
    """
    confirmed_df = deals_df.filter(
        within_period("closed_at", quarter_of(as_of), as_of).holds()
    )
    input_dfs = [
        confirmed_df.select(source_label(), "deal_id"),
        scheduled_df.select(
            source_label(),
            closing_day("meeting_at", "Sun").alias("meets_by"),
            F.col("chance").cast(_PROBABILITY_DECIMAL_TYPE),
        ),
    ]
    weekly_df = (
        union_by_name(input_dfs)
        .groupBy("source", "meets_by")
        .agg(
            F.count("deal_id").alias("deals"),
            F.count("meets_by").alias("meetings"),
            F.count("chance").alias("graded"),
            F.sum("chance").alias("chances"),
        )
    )
    meets_in_week = F.col("meets_by") == F.col("week_end")
    meets_by_week_end = F.col("meets_by") <= F.col("week_end")
    return (
        weekly_df.withColumn("week_end", F.explode(F.lit(_remaining_sundays(as_of))))
        .groupBy("source", "week_end")
        .agg(
            total("deals").alias("confirmed"),
            total("meetings", meets_in_week).alias("scheduled"),
            total(F.col("meetings") - F.col("graded"), meets_in_week).alias("ungraded"),
            total("chances", meets_in_week).cast("double").alias("expected"),
            (total("deals") + total("chances", meets_by_week_end).cast("double")).alias(
                "landing"
            ),
        )
    )


def landing_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    close_rates: Mapping[str, float] = CLOSE_RATES,
) -> DataFrame:
    """Forecast the quarter's deals by week, weighting scheduled negotiations by their grade.

    Reports both definitions of "landing": ``confirmed`` deals only, and confirmed plus expected.
    """
    tables = Tables(spark, data_dir)
    scheduled_df = get_open_negotiations(tables, as_of).withColumn(
        "chance", close_probability_by_grade(close_rates)
    )
    return forecast_weekly_deals(tables["deals"], scheduled_df, as_of)


def landing_forecast_history(
    spark: SparkSession,
    data_dir: str,
    *,
    close_rates: Mapping[str, float] = CLOSE_RATES,
) -> DataFrame:
    """Backtest the company-wide landing forecast as of each Sunday against the quarter's actuals.

    ``shortfall`` is actual minus forecast deals, mostly due to negotiations not yet scheduled. It
    indicates how early in a quarter the forecast becomes reliable.
    """
    tables = Tables(spark, data_dir)
    probability = close_probability_by_grade(close_rates).cast(
        _PROBABILITY_DECIMAL_TYPE
    )
    # Add a negotiation's probability on the day it is set; subtract it once it meets or closes.
    end_date = day_of(F.least("meeting_at", "closed_at"))
    deltas = [
        {"day": day_of("set_at"), "chances": probability},
        {"day": end_date, "chances": -probability},
    ]
    scheduled_df = (
        meetings_with_first_deal(tables)
        .filter(day_of("set_at") < end_date)
        .select(
            quarter_start("meeting_at").alias("quarter_start"), explode_rows(deltas)
        )
    )
    closed_df = (
        tables["deals"]
        .filter(DEALS.counts())
        .select(
            quarter_start("closed_at").alias("quarter_start"),
            day_of("closed_at").alias("day"),
            "deal_id",
        )
    )
    first_sunday = closing_day("quarter_start", "Sun")
    last_day = quarter_end("quarter_start")
    week_offsets = F.sequence(
        F.lit(0), (F.datediff(last_day, first_sunday) / 7).cast("int")
    )
    has_occurred = F.col("day") <= F.col("as_of")
    return (
        union_by_name([scheduled_df, closed_df])
        .groupBy("quarter_start", "day")
        .agg(F.count("deal_id").alias("deals"), F.sum("chances").alias("chances"))
        .withColumn("week", F.explode(week_offsets))
        .withColumn("as_of", F.date_add(first_sunday, F.col("week") * 7))
        .groupBy("quarter_start", "as_of")
        .agg(
            total("deals", has_occurred).alias("confirmed"),
            total("chances", has_occurred).cast("double").alias("expected"),
            total("deals").alias("final_deals"),
        )
        .withColumn("landing", F.col("confirmed") + F.col("expected"))
        .withColumn("shortfall", F.col("final_deals") - F.col("landing"))
    )


def grade_rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closings per quarter and grade with those predicted by the historical close rate.

    To avoid data leakage, the prior rate uses only meetings and deals from before the quarter.
    """
    is_closed = F.col("closed_at").isNotNull().cast("int")
    # A closing counts toward the prior rate only once both its meeting and its deal have occurred.
    known_at = F.greatest("meeting_at", "closed_at")
    events = explode_rows(
        [
            {"at": F.col("meeting_at"), "meetings": 1, "closed": is_closed, "known": 0},
            {"at": known_at, "meetings": 0, "closed": 0, "known": is_closed},
        ]
    )
    prior_quarters_window = (
        Window.partitionBy("grade")
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        meetings_with_first_deal(Tables(spark, data_dir))
        .filter(F.col("grade").isin(*GRADES))
        .select("grade", events)
        .groupBy("grade", quarter_start("at").alias("quarter_start"))
        .agg(*[F.sum(name).alias(name) for name in ("meetings", "closed", "known")])
        .withColumns(
            {
                "prior_meetings": zero_if_null(
                    F.sum("meetings").over(prior_quarters_window)
                ),
                "prior_closed": zero_if_null(
                    F.sum("known").over(prior_quarters_window)
                ),
            }
        )
        .filter(F.col("meetings") > 0)
        .withColumn("prior_rate", safe_divide("prior_closed", "prior_meetings"))
        .withColumn("expected", F.col("meetings") * F.col("prior_rate"))
        .drop("known")
    )


def close_probability_by_grade(close_rates: Mapping[str, float]) -> Column:
    if not all(0 <= rate <= 1 for rate in close_rates.values()):
        raise ValueError("close rates lie between 0 and 1")
    rate_exprs = [
        F.when(F.col("grade") == grade, rate) for grade, rate in close_rates.items()
    ]
    return F.coalesce(*rate_exprs, F.lit(None))


def meetings_with_first_deal(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return valid negotiations that have a meeting, with their earliest ``closed_at``, if any."""
    first_deals_df = (
        tables["deals"].groupBy("setting_id").agg(F.min("closed_at").alias("closed_at"))
    )
    meetings_df = tables["negotiations"].filter(
        IS_VALID.holds() & F.col("meeting_at").isNotNull()
    )
    return meetings_df.join(first_deals_df, "setting_id", "left")


def _remaining_sundays(as_of: date) -> list[date]:
    """Return the Sundays that end the quarter's remaining weeks, always including the last week."""
    last_day = quarter_of(as_of, 1) - _ONE_DAY
    first_day = min(as_of + _ONE_DAY, last_day)
    sundays = [first_day + (6 - first_day.weekday()) * _ONE_DAY]
    while sundays[-1] < last_day:
        sundays.append(sundays[-1] + 7 * _ONE_DAY)
    return sundays
