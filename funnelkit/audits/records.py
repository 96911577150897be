"""Record-level and agent-level audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import is_true, all_not_null, safe_divide
from funnelkit.functions.criteria import all_of
from funnelkit.functions.dates import day_of, quarter_start
from funnelkit.funnel import kpis as defined
from funnelkit.funnel.events import (
    RECORD_ID_COLUMNS,
    REDELIVERED_TABLES,
    VERSIONED_TABLES,
    get_current_records,
)
from funnelkit.operators.periods import filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint
from funnelkit.sources.tables import Tables


def audit_boundary_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that an inclusive end-date bound excludes from their week.

    This bound stops at 00:00 on the last day, so events later that day are never counted.
    Checks every timestamp column of the weekly report, ignoring the KPIs' other criteria.
    """
    tables = Tables(spark, data_dir)
    weeks = filter_periods(tables["report_periods"], "week")
    time_columns: dict[str, dict[str, str]] = {}
    for kpi in defined.WEEKLY_KPIS:
        time_columns.setdefault(kpi.table, {})[kpi.time] = f"{kpi.table}.{kpi.time}"

    def find_excluded_events(table: str, aliases: dict[str, str]) -> DataFrame:
        records = tables[table]
        if table in VERSIONED_TABLES:
            records = get_current_records(table, records, "agent_id", *aliases)
        timestamps = [F.col(name).alias(alias) for name, alias in aliases.items()]
        record_id = F.col(RECORD_ID_COLUMNS[table]).alias("record_id")
        excluded = (
            records.unpivot(
                [record_id, "agent_id"], timestamps, "time_column", "event_at"
            )
            .join(weeks, day_of("event_at") == F.col("end_date"))
            .filter(F.col("event_at") > F.col("end_date").cast("timestamp_ntz"))
            .select("time_column", "record_id", "period_id", "agent_id", "event_at")
        )
        # Deduplicate after filtering so that only end-date rows are shuffled.
        return (
            excluded.distinct()
            if table in REDELIVERED_TABLES - VERSIONED_TABLES
            else excluded
        )

    return union_by_name(
        find_excluded_events(table, aliases) for table, aliases in time_columns.items()
    )


def audit_route_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that do not match exactly one of the weekly report's route filters."""
    tables = Tables(spark, data_dir)
    flags = ["in_own", "in_response", "in_other"]

    def flag_routes(table: str) -> DataFrame:
        routes = (
            defined.OWN_ROUTE[table],
            [defined.IS_RESPONSE[table]],
            defined.OTHER_ROUTE[table],
        )
        flag_cols = [
            is_true(all_of(route)).alias(flag) for flag, route in zip(flags, routes)
        ]
        return get_current_records(table, tables[table], *flag_cols).select(
            F.lit(table).alias("fact"),
            F.col(RECORD_ID_COLUMNS[table]).alias("record_id"),
            *flags,
        )

    return (
        union_by_name(map(flag_routes, defined.IS_RESPONSE))
        .withColumn("routes", sum(F.col(flag).cast("int") for flag in flags))
        .filter(F.col("routes") != 1)
    )


def low_yield_matching_audit(
    spark: SparkSession, data_dir: str, *, min_matchings: int = 20
) -> DataFrame:
    """Detect inflated matching counts by flagging agents with high volume and low conversion.

    An agent is flagged for a quarter with at least ``min_matchings`` and a setting yield below half
    the overall yield. Outcomes are attributed to the matching, regardless of their date or agent.
    """
    tables = Tables(spark, data_dir)
    matchings = (
        tables["matchings"]
        .filter(all_not_null("agent_id", "requested_at"))
        .select(
            "matching_id",
            "agent_id",
            quarter_start("requested_at").alias("quarter_start"),
        )
    )
    is_proposed = defined.IS_PROPOSED.holds().alias("proposed")
    proposals = get_current_records(
        "proposals", tables["proposals"], "matching_id", is_proposed
    )
    settings = tables["negotiations"].filter(defined.IS_VALID.holds())
    outcomes = [
        proposals.filter("proposed").drop("proposal_id"),
        settings.select("matching_id", F.lit(True).alias("reached_setting")),
    ]
    # Deduplicate and attach outcomes in one aggregation to avoid join skew on matching_id.
    value_cols = ("agent_id", "quarter_start", "proposed", "reached_setting")
    per_agent = checkpoint(
        union_by_name([matchings, *outcomes])
        .groupBy("matching_id")
        .agg(*[F.max(name).alias(name) for name in value_cols])
        .filter(all_not_null("agent_id"))
        .groupBy("agent_id", "quarter_start")
        .agg(
            F.count("*").alias("matchings"),
            F.count("proposed").alias("proposed"),
            F.count("reached_setting").alias("reached_setting"),
        )
    )
    per_quarter = per_agent.groupBy("quarter_start").agg(
        F.sum("matchings").alias("all_matchings"),
        F.sum("reached_setting").alias("all_reached"),
    )
    converted_count, matching_count = (
        F.col(name).cast("decimal(19,0)") for name in ("reached_setting", "matchings")
    )
    is_low_yield = converted_count * F.col(
        "all_matchings"
    ) * 2 < matching_count * F.col("all_reached")
    return per_agent.join(per_quarter, "quarter_start").select(
        *per_agent.columns,
        safe_divide("reached_setting", "matchings").alias("setting_yield"),
        safe_divide("all_reached", "all_matchings").alias("quarter_yield"),
        ((matching_count >= min_matchings) & is_low_yield).alias("flagged"),
    )
