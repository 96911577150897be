"""Detect real quarter-over-quarter KPI declines and identify the affected segments.

A quarter's initial report can show a drop for three reasons unrelated to performance:
late-arriving rows, a closing day that shifts the quarter's last days into the next one, and
fewer business days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import (
    fill_blank,
    all_not_null,
    safe_divide,
    explode_rows,
    total,
    zero_if_null,
)
from funnelkit.functions.dates import (
    closing_day,
    day_of,
    quarter_end,
    quarter_of,
    quarter_start,
)
from funnelkit.funnel.codes import UNKNOWN
from funnelkit.funnel.events import kpi_events
from funnelkit.funnel.kpis import CASES, Kpi
from funnelkit.funnel.staff import explode_org_levels
from funnelkit.operators.business_days import with_business_days
from funnelkit.operators.lattice import SCORE_DECIMALS, find_underperforming_segments
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.reports.weekly_views import classify_route
from funnelkit.session import checkpoint
from funnelkit.sources.tables import Tables

SEGMENT_BY = ("source", "route")
FIRST_QUARTER = date(2025, 1, 1)
LAST_QUARTER = date(2026, 7, 1)

_UNIT_KEYS = ["quarter_start", "level", "unit"]
_COUNT_COLUMNS = ("actual", "actual_before", "closed_change", "reported_change")


def diagnose_kpi_decline(
    spark: SparkSession,
    data_dir: str,
    *,
    kpi: Kpi = CASES,
    segment_by: Sequence[str] = SEGMENT_BY,
    closing_weekday: str = "Fri",
    first_quarter: date = FIRST_QUARTER,
    last_quarter: date = LAST_QUARTER,
) -> DataFrame:
    """Decompose each segment's reported change into late-row, cutoff, calendar and real effects.

    Segments combine a team, a section or the company with any subset of ``segment_by`` (columns of
    the KPI's table, or ``route``). Null marks a rolled-up dimension. ``score`` is ``real_change``
    in standard deviations of a count, so ``decline_rank`` is comparable across segment sizes.
    """
    tables = Tables(spark, data_dir)
    counts = _count_by_segment(tables, kpi, segment_by, closing_weekday)
    # Roll up one dimension at a time to avoid exploding each base row into every grouping set.
    for name in segment_by:
        counts = _sum_counts(
            counts.withColumn(name, F.explode(F.array(name, F.lit(None)))), segment_by
        )

    actual = F.col("actual")
    previous = F.col("actual_before")
    days = F.col("days")
    days_before = F.col("days_before")
    real_change = safe_divide(actual * days_before - previous * days, days_before)
    segments = counts.join(
        _quarter_business_days(tables, first_quarter, last_quarter), "quarter_start"
    ).select(
        *_UNIT_KEYS,
        *segment_by,
        actual,
        previous,
        "reported_change",
        F.expr("reported_change - closed_change AS late_effect"),
        F.expr("closed_change - (actual - actual_before) AS closing_effect"),
        safe_divide(previous * (days - days_before), days_before).alias("day_effect"),
        real_change.alias("real_change"),
        safe_divide(real_change, F.sqrt(_expected_count())).alias("score"),
    )
    return _with_decline_rank(checkpoint(segments), [*_UNIT_KEYS, *segment_by])


def steepest_kpi_declines(
    spark: SparkSession,
    data_dir: str,
    *,
    kpi: Kpi = CASES,
    segment_by: Sequence[str] = (*SEGMENT_BY, "lead_source", "grade"),
    top: int = 10,
    first_quarter: date = FIRST_QUARTER,
    last_quarter: date = LAST_QUARTER,
) -> DataFrame:
    """Find each quarter's steepest real declines without enumerating every segment.

    Segments, scores and ranks match ``diagnose_kpi_decline``, whose output doubles with each
    dimension. ``expected`` is the previous quarter's count, scaled to this one's business days.
    """
    tables = Tables(spark, data_dir)
    quarters = _quarter_business_days(tables, first_quarter, last_quarter)
    counts = _count_by_segment(tables, kpi, segment_by, "Fri").join(
        quarters, "quarter_start"
    )
    segments = counts.select(
        *_UNIT_KEYS, *segment_by, "actual", _expected_count().alias("expected")
    )
    declines = find_underperforming_segments(
        segments, _UNIT_KEYS[:1], _UNIT_KEYS[1:], segment_by, top
    )
    return declines.withColumn("decline_rank", F.col("rank").cast("long")).drop("rank")


def _count_by_segment(
    tables: Mapping[str, DataFrame],
    kpi: Kpi,
    segment_by: Sequence[str],
    closing_weekday: str,
) -> DataFrame:
    """Return finest-grain counts by event date, with changes by closing day and as first reported.

    A quarter's initial report includes the rows loaded by the first day of the next quarter.
    """
    dimensions = [
        classify_route(kpi.table) if name == "route" else F.col(name)
        for name in segment_by
    ]
    labels = [fill_blank(dimension.cast("string"), UNKNOWN) for dimension in dimensions]
    records = tables[kpi.table].withColumn("segment", F.array(labels))
    closing_quarter = quarter_start(closing_day("event_at", closing_weekday))
    per_agent = (
        kpi_events({kpi.table: records}, [kpi], ["agent_id", "loaded_at", "segment"])
        .withColumns(
            {"dated_in": quarter_start("event_at"), "closed_in": closing_quarter}
        )
        .groupBy("agent_id", "segment", "dated_in", "closed_in")
        .agg(
            F.count("*").alias("events"),
            F.count_if(day_of("loaded_at") <= F.add_months("closed_in", 3)).alias(
                "in_time"
            ),
        )
    )
    event_count = F.col("events")
    on_time_count = F.col("in_time")
    contributions = explode_rows(
        {"quarter_start": quarter, **dict(zip(_COUNT_COLUMNS, counts))}
        for quarter, *counts in (
            (F.col("dated_in"), event_count, 0, 0, 0),
            (F.add_months("dated_in", 3), 0, event_count, 0, 0),
            (F.col("closed_in"), 0, 0, event_count, on_time_count),
            (F.add_months("closed_in", 3), 0, 0, -event_count, -on_time_count),
        )
    )
    segment_cols = [
        F.col("segment")[index].alias(name) for index, name in enumerate(segment_by)
    ]
    per_unit = explode_org_levels(per_agent, tables["staff"])
    return _sum_counts(
        per_unit.select("level", "unit", *segment_cols, contributions), segment_by
    )


def _sum_counts(df: DataFrame, segment_by: Sequence[str]) -> DataFrame:
    return df.groupBy(*_UNIT_KEYS, *segment_by).agg(
        *[total(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _quarter_business_days(
    tables: Mapping[str, DataFrame], first: date, last: date
) -> DataFrame:
    """Count business days in each quarter (``days``) and the previous one (``days_before``)."""
    periods = tables["report_periods"]
    first = quarter_of(first)
    last = quarter_of(last)
    months = 12 * (last.year - first.year) + last.month - first.month
    start_dates = F.array("quarter_start", F.add_months("quarter_start", -3))
    date_ranges = (
        periods.sparkSession.range(0, months + 1, 3, numPartitions=1)
        .select(
            F.add_months(F.lit(first), F.col("id").cast("int")).alias("quarter_start")
        )
        .withColumn("start_date", F.explode(start_dates))
        .withColumn("end_date", quarter_end("start_date"))
    )
    is_current_quarter = F.col("start_date") == F.col("quarter_start")
    return (
        with_business_days(date_ranges, periods)
        .groupBy("quarter_start")
        .agg(
            total("business_days", is_current_quarter).alias("days"),
            total("business_days", ~is_current_quarter).alias("days_before"),
        )
    )


def _expected_count() -> Column:
    return safe_divide(F.col("actual_before") * F.col("days"), "days_before")


def _with_decline_rank(segments: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``decline_rank`` without shuffling a whole quarter, or all tied segments, to one task.

    A count row sorts after each score's segments, so a running sum counts the lower scores.
    """
    rounded = segments.withColumn("rounded", F.round("score", SCORE_DECIMALS) + 0.0)
    score_counts = (
        rounded.filter(all_not_null("rounded"))
        .groupBy("quarter_start", "rounded")
        .count()
    )
    combined = union_by_name([rounded, score_counts]).withColumns(
        {"is_tally": all_not_null("count"), "tie": F.xxhash64(*key_cols)}
    )
    cumulative = running(
        combined,
        ["quarter_start"],
        ["rounded", "is_tally", "tie"],
        sums={"lower": F.col("count")},
    )
    rank = F.when(all_not_null("score"), zero_if_null("lower") + 1).alias(
        "decline_rank"
    )
    return cumulative.filter("NOT is_tally").select(*segments.columns, rank)
