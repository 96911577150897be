"""Reports on two pools omitted from the main reports: part-time staff and unplaced candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import (
    max_struct,
    all_not_null,
    safe_divide,
    explode_rows,
    total,
)
from funnelkit.functions.dates import day_of, quarter_start
from funnelkit.funnel.codes import COMPANY_SIDE_ROLE, PART_TIME, REGULAR
from funnelkit.funnel.events import get_current_records, source_label
from funnelkit.funnel.kpis import CASES, DEALS, HELD, MATCHINGS, Kpi
from funnelkit.funnel.staff import deduplicate_staff
from funnelkit.operators.metrics import aggregate_with_totals
from funnelkit.operators.periods import join_periods, filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint
from funnelkit.sources.tables import Tables


def part_time_pool_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly settings, deals and points for part-time and regular staff.

    Records are classified by their own ``staff_class``. Distinct counts are not additive across rows.
    """
    tables = Tables(spark, data_dir)
    pool = F.when(F.col("staff_class") == PART_TIME, "part_time").otherwise(REGULAR)

    def select_kpi_records(kpi: Kpi, *columns: str) -> DataFrame:
        quarter = quarter_start(kpi.time).alias("quarter_start")
        records = tables[kpi.table].filter(kpi.counts())
        return records.select(
            quarter, pool.alias("pool"), source_label(), "agent_id", *columns
        )

    cases = select_kpi_records(CASES, "setting_id", "candidate_id", "company_id")
    aggregations = {
        "agents": F.count_distinct("agent_id"),
        "cases": F.count("setting_id"),
        "candidates": F.count_distinct("candidate_id"),
        "companies": F.count_distinct("company_id"),
        "deals": F.count("deal_id"),
        "points": total("points"),
    }
    cases_and_deals = union_by_name(
        [cases, select_kpi_records(DEALS, "deal_id", "points")]
    )
    all_pools_window = Window.partitionBy("quarter_start", "is_total", "source")
    return aggregate_with_totals(
        cases_and_deals, ["quarter_start", "pool"], "source", aggregations
    ).withColumns(
        {
            "close_rate": safe_divide("deals", "cases"),
            "points_per_agent": safe_divide("points", "agents"),
            "points_share": safe_divide(
                "points", F.sum("points").over(all_pools_window)
            ),
        }
    )


def candidate_pool_balance(
    spark: SparkSession, data_dir: str, *, months: int = 6
) -> DataFrame:
    """Count interviewed, unplaced candidates per week and compare with company-side headcount.

    A candidate stays in the pool for ``months`` after their latest interview or until a deal closes,
    attributed to that interview's source. Each week is a snapshot as of its last day.
    """
    tables = Tables(spark, data_dir)
    weeks = filter_periods(tables["report_periods"], "week")
    intervals = checkpoint(
        _count_pool_intervals(_aggregate_candidate_days(tables, weeks), months)
    )
    # Seven-day buckets turn the range join of intervals to week end dates into an equi-join.
    buckets = F.explode(F.sequence(_week_bucket("day"), _week_bucket("until")))
    active_intervals = (
        intervals.filter("day < until")
        .drop("period_id")
        .withColumn("bucket", buckets)
        .join(weeks.withColumn("bucket", _week_bucket("end_date")), "bucket")
        .filter("day <= end_date AND end_date < until")
    )
    company_side_staff = deduplicate_staff(tables["staff"], "role").filter(
        F.col("role") == COMPANY_SIDE_ROLE
    )
    in_pool = F.col("figure") == "pool"
    return (
        union_by_name([active_intervals, intervals.filter(all_not_null("period_id"))])
        .groupBy("period_id", "source")
        .agg(
            total("amount", in_pool).alias("pool"),
            total("amount", in_pool & (F.col("day") >= F.col("start_date"))).alias(
                "fresh"
            ),
            *[
                total("amount", F.col("figure") == name).alias(name)
                for name in ("unmatched", "matchings")
            ],
        )
        .withColumn("matchings_per_candidate", safe_divide("matchings", "pool"))
        .withColumn(
            "pool_per_agent",
            safe_divide("pool", company_side_staff.select(F.count("*")).scalar()),
        )
    )


def _aggregate_candidate_days(tables: Tables, weeks: DataFrame) -> DataFrame:
    """Aggregate events per candidate and day, plus an end-of-week row for each week with matchings.

    Rows per candidate are therefore bounded by the date range, regardless of record count.
    """

    def select_kpi_records(kpi: Kpi, *columns: str | Column) -> DataFrame:
        records = tables[kpi.table].filter(kpi.counts() & all_not_null("candidate_id"))
        day = day_of(kpi.time).alias("day")
        return get_current_records(
            kpi.table, records, "candidate_id", day, kpi.time, *columns
        )

    matchings = select_kpi_records(MATCHINGS)
    weekly_matchings = join_periods(matchings, "day", weeks).selectExpr(
        "candidate_id", "end_date AS day", "period_id"
    )
    return (
        union_by_name(
            [
                select_kpi_records(HELD, source_label()),
                matchings,
                select_kpi_records(DEALS),
                weekly_matchings,
            ]
        )
        .groupBy("candidate_id", "day", "period_id")
        .agg(
            max_struct("held_at", "interview_id", "source").alias("interview"),
            F.max("requested_at").alias("matched_at"),
            F.max("closed_at").alias("closed_at"),
            F.count("*").alias("records"),
        )
    )


def _count_pool_intervals(candidate_days: DataFrame, months: int) -> DataFrame:
    """Count pooled and unmatched candidates per half-open interval ``[day, until)``.

    Rows with a ``period_id`` instead count that week's matchings for candidates in the pool.
    """
    candidate_window = Window.partitionBy("candidate_id")
    cumulative_window = candidate_window.orderBy("day")
    lookahead_window = candidate_window.orderBy(F.desc("day"), "period_id").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def get_first_event_day(time_column: str, window: Window) -> Column:
        return F.min(F.when(F.col(time_column).isNotNull(), F.col("day"))).over(window)

    timeline = candidate_days.withColumns(
        {
            "last": F.max("interview").over(cumulative_window),
            "placed_on": get_first_event_day("closed_at", candidate_window),
            "next_interview_on": get_first_event_day(
                "interview.held_at", lookahead_window
            ),
            "next_matching_on": get_first_event_day("matched_at", lookahead_window),
        }
    )
    pool_exit_date = F.least("placed_on", F.add_months(day_of("last.held_at"), months))
    interval_end = F.least(pool_exit_date, "next_interview_on")
    is_matched_same_day = F.col("matched_at") >= F.col("interview.held_at")
    matched_on = F.when(is_matched_same_day, F.col("day")).otherwise(
        F.col("next_matching_on")
    )
    interview_indicator = F.when(
        all_not_null("interview.held_at"), F.lit(1).cast("long")
    )
    pool_matching_count = F.when(
        all_not_null("period_id") & (F.col("day") < pool_exit_date), F.col("records")
    )
    metric_rows = explode_rows(
        [
            {"figure": "pool", "until": interval_end, "amount": interview_indicator},
            {
                "figure": "unmatched",
                "until": F.least(interval_end, matched_on),
                "amount": interview_indicator,
            },
            {
                "figure": "matchings",
                "until": F.col("day"),
                "amount": pool_matching_count,
            },
        ]
    )
    return (
        timeline.filter(all_not_null("last.held_at"))
        .select("last.source", "day", "period_id", metric_rows)
        .filter(all_not_null("amount"))
        .groupBy("source", "day", "until", "period_id", "figure")
        .agg(F.sum("amount").alias("amount"))
    )


def _week_bucket(date_column: str) -> Column:
    return F.floor(F.unix_date(date_column) / 7)
