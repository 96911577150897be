"""Prediction intervals for the weekly landing forecast and their historical coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.forecasts.landing import (
    CLOSE_RATES,
    close_probability_by_grade,
    meetings_with_first_deal,
)
from funnelkit.functions.columns import explode_rows, total
from funnelkit.functions.dates import closing_day, day_of
from funnelkit.funnel.events import source_label
from funnelkit.operators.distributions import compute_success_quantiles
from funnelkit.operators.metrics import ALL
from funnelkit.operators.periods import (
    join_periods,
    explode_period_days,
    filter_periods,
)
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

RANGE_TABLE = "landing_forecast_distribution"
COVERAGE_TABLE = "landing_forecast_coverage"

_FORECAST_KEYS = ["period_id", "as_of", "is_total", "source"]
_OUTCOME_COLUMNS = ("realised", "final")


def build_weekly_snapshots(
    tables: Mapping[str, DataFrame], close_rates: Mapping[str, float]
) -> DataFrame:
    """Build a sales pipeline snapshot for each Sunday of each quarter, per source and in total.

    Rows are grouped by close probability (``chance``). They count the deals ``confirmed`` to date,
    the negotiations ``scheduled`` for the rest of the quarter, how many of those closed by quarter
    end (``closing``), and the quarter's ``final`` deals. A source that appears in a quarter has
    rows for every Sunday of that quarter.
    """
    quarters_df = filter_periods(tables["report_periods"], "quarter")
    # A negotiation is open from the first Sunday on or after it is set, until it meets or closes.
    meetings_df = join_periods(
        meetings_with_first_deal(tables), "meeting_at", quarters_df
    ).select(
        "period_id",
        source_label(),
        close_probability_by_grade(close_rates).cast("double").alias("chance"),
        closing_day(F.greatest(day_of("set_at"), "start_date"), "Sun").alias("since"),
        closing_day(F.least("meeting_at", "closed_at"), "Sun").alias("until"),
        (day_of("closed_at") <= F.col("end_date")).alias("closes"),
        "set_at",
    )
    deals_df = join_periods(tables["deals"], "closed_at", quarters_df).select(
        "period_id",
        source_label(),
        closing_day("closed_at", "Sun").alias("since"),
        "deal_id",
    )
    sundays_df = explode_period_days(quarters_df).filter(F.weekday("day") == 6)
    breakdowns = [
        {"is_total": False, "source": F.col("own")},
        {"is_total": True, "source": ALL},
    ]
    has_started = F.col("since") <= F.col("as_of")
    is_open = has_started & (F.col("as_of") < F.col("until"))
    return (
        union_by_name(
            [meetings_df.filter("set_at IS NOT NULL AND since < until"), deals_df]
        )
        .groupBy("period_id", F.col("source").alias("own"), "chance", "since", "until")
        .agg(
            F.count("deal_id").alias("deals"),
            F.count("until").alias("meetings"),
            F.count_if("closes").alias("closes"),
        )
        .join(sundays_df.select("period_id", F.col("day").alias("as_of")), "period_id")
        .select("*", explode_rows(breakdowns))
        .groupBy(*_FORECAST_KEYS, "chance")
        .agg(
            total("deals", has_started).alias("confirmed"),
            total("meetings", is_open).alias("scheduled"),
            total("closes", is_open).alias("closing"),
            total("deals").alias("final"),
        )
    )


def landing_forecast_distribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    close_rates: Mapping[str, float] = CLOSE_RATES,
    quantiles: Sequence[float] = (0.1, 0.5, 0.9),
) -> DataFrame:
    """Compute each Sunday's prediction interval from the exact distribution of the deal count.

    Assumes each open negotiation closes independently at its grade's rate. ``realised`` is the
    confirmed deals plus the open negotiations that later closed, so it tests the close rates;
    ``final`` also includes deals that were not yet scheduled. The coverage of each (how often it
    fell within the outer quantiles) is stored per source and in total.
    """
    snapshots_df = checkpoint(
        build_weekly_snapshots(Tables(spark, data_dir), close_rates)
    )
    quantile_cols = [f"p{100 * quantile:g}".replace(".", "_") for quantile in quantiles]
    trials_df = snapshots_df.withColumnRenamed("scheduled", "trials")
    confirmed = F.col("confirmed")
    intervals_df = (
        snapshots_df.groupBy(_FORECAST_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("confirmed", "scheduled", "closing", "final")
            ]
        )
        .join(
            compute_success_quantiles(trials_df, _FORECAST_KEYS, quantiles),
            _FORECAST_KEYS,
        )
        .withColumns(
            {
                name: confirmed + F.col("quantiles")[i]
                for i, name in enumerate(quantile_cols)
            }
        )
        .withColumn("realised", confirmed + F.col("closing"))
        .select(
            *_FORECAST_KEYS,
            "confirmed",
            "scheduled",
            *quantile_cols,
            "interval_probability",
            *_OUTCOME_COLUMNS,
        )
    )
    lower_bound = F.col(quantile_cols[0])
    upper_bound = F.col(quantile_cols[-1])
    coverage_flags = {
        f"{name}_covered": F.col(name).between(lower_bound, upper_bound)
        for name in _OUTCOME_COLUMNS
    }
    store = Store(spark, out_dir)
    stored_df = store.replace(RANGE_TABLE, intervals_df.withColumns(coverage_flags))
    coverage_df = stored_df.groupBy("is_total", "source").agg(
        F.count("*").alias("forecasts"),
        F.avg("interval_probability").alias("promised"),
        *[F.avg(F.col(name).cast("int")).alias(name) for name in coverage_flags],
    )
    store.replace(COVERAGE_TABLE, coverage_df)
    return stored_df
