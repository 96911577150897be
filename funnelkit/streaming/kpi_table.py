"""Incremental updates to the weekly KPI table, with the same result as a full rebuild.

Counted events are sharded by day. When a proposal is corrected, events from its older versions are
retracted on their original days, so a month can be recomputed from its own shards. A separate
table, sharded by proposal ID range, tracks which events to retract.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null
from funnelkit.functions.dates import day_of
from funnelkit.funnel.events import (
    RECORD_ID_COLUMNS,
    VERSIONED_TABLES,
    event_time_columns,
    unpivot_event_times,
)
from funnelkit.funnel.kpis import WEEKLY_KPIS, Kpi
from funnelkit.funnel.weeks import count_weekly, get_report_weeks
from funnelkit.operators.joins import salted_semi_join
from funnelkit.operators.periods import join_periods, explode_period_days
from funnelkit.operators.records import union_by_name
from funnelkit.sources.monthly import MonthlyTable
from funnelkit.sources.shards import ROWS_PER_SHARD, ShardedTable
from funnelkit.sources.store import Store, repartition_for_write
from funnelkit.sources.tables import read_table
from funnelkit.streaming.arrivals import process_available_files

LIVE_KPI_TABLE = "live_weekly_kpis"
STREAMED_EXTRACTS = tuple(dict.fromkeys(kpi.table for kpi in WEEKLY_KPIS))

_SCHEMA = (
    "agent_id bigint, period_id string, kpi string, month_start date, actual bigint"
)
_ENTRY_SCHEMA = "record_id bigint, version bigint, agent_id bigint, kpi string, day date, counts boolean"


def follow_weekly_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Ingest new activity extracts and overwrite the affected month partitions of the KPI table.

    Late-arriving rows are never dropped. A correction overwrites both its old and its new month,
    even if one of them becomes empty. Returns the stored table.
    """
    store = Store(spark, out_dir)
    weeks_df = get_report_weeks(read_table(spark, data_dir, "report_periods"))
    events = MonthlyTable(store, "kpi_events", _ENTRY_SCHEMA, "day", rows_per_shard)
    proposals = ShardedTable(
        store, "kpi_proposals", _ENTRY_SCHEMA, ["record_id"], rows_per_shard
    )

    def process_batch(batch_dfs: dict[str, DataFrame], batch_id: int) -> None:
        entry_dfs = {table: _entries(table, df) for table, df in batch_dfs.items()}
        versions_df, history_df = proposals.append(
            entry_dfs.pop("proposals").distinct(), batch_id
        )
        changes_df = union_by_name(
            [
                *entry_dfs.values(),
                versions_df,
                _build_retractions(versions_df, history_df),
            ]
        )
        new_df, _ = events.append(changes_df.filter(all_not_null("day")), batch_id)
        if not (months := _get_affected_months(new_df, weeks_df)):
            return
        affected_weeks_df = weeks_df.filter(F.col("month_start").isin(months))
        days_df = explode_period_days(affected_weeks_df).select("day")
        events_df = events.read(events.shards_of(days_df)).join(
            days_df, "day", "left_semi"
        )
        weekly_events_df = join_periods(
            _get_latest_entries(events_df).filter("counts"), "day", affected_weeks_df
        )
        counts_df = repartition_for_write(count_weekly(weekly_events_df), "month_start")
        store.replace_partitions(LIVE_KPI_TABLE, counts_df, ["month_start"], months)

    process_available_files(
        store,
        LIVE_KPI_TABLE,
        process_batch,
        landing_dir=landing_dir or data_dir,
        columns={table: _get_required_columns(table) for table in STREAMED_EXTRACTS},
        state=[events, proposals],
        files_per_batch=files_per_batch,
    )
    return store.read_or_empty(LIVE_KPI_TABLE, _SCHEMA)


def _get_table_kpis(table: str) -> list[Kpi]:
    return [kpi for kpi in WEEKLY_KPIS if kpi.table == table]


def _get_required_columns(table: str) -> list[str]:
    id_columns = [
        RECORD_ID_COLUMNS[table],
        "agent_id",
        *(["version"] if table in VERSIONED_TABLES else []),
    ]
    return sorted(
        {
            *id_columns,
            *(name for kpi in _get_table_kpis(table) for name in kpi.columns()),
        }
    )


def _entries(table: str, df: DataFrame) -> DataFrame:
    """Return each row's events, plus a marker row per proposal version in case it has no events."""
    kpis = _get_table_kpis(table)
    id_columns = [
        F.col(RECORD_ID_COLUMNS[table]).alias("record_id"),
        (
            F.col("version") if table in VERSIONED_TABLES else F.lit(0).cast("long")
        ).alias("version"),
    ]
    entries_df = unpivot_event_times(
        df.select(*id_columns, "agent_id", *event_time_columns(kpis)), kpis
    )
    if table in VERSIONED_TABLES:
        entries_df = union_by_name([entries_df, df.select(*id_columns)])
    derived_columns = {"day": day_of("event_at"), "counts": F.col("kpi").isNotNull()}
    return entries_df.withColumns(derived_columns).drop("event_at")


def _get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Deduplicate events, taking the ``counts`` flag from each event's highest version."""
    counted_version = F.when(F.col("counts"), F.col("version"))
    return entries_df.groupBy("record_id", "kpi", "day").agg(
        F.max_by("agent_id", counted_version).alias("agent_id"),
        (F.max(counted_version) == F.max("version")).alias("counts"),
    )


def _build_retractions(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Build retractions for new or previously counted events that a later version supersedes."""
    matched_history_df = salted_semi_join(
        history_df, new_df, ["record_id"], ["version"]
    )
    # Each window partition has one row per day and KPI, however many versions the proposal has.
    proposal_window = Window.partitionBy("record_id")
    return (
        union_by_name(
            [new_df, matched_history_df.withColumn("old_version", F.col("version"))]
        )
        .groupBy("record_id", "kpi", "day")
        .agg(
            F.max("version").alias("version"), F.max("old_version").alias("old_version")
        )
        .withColumn("highest", F.max("version").over(proposal_window))
        .withColumn("old_highest", F.max("old_version").over(proposal_window))
        .filter(
            "version < highest AND (version = old_highest OR NOT version <=> old_version)"
        )
        .selectExpr("record_id", "highest AS version", "kpi", "day", "false AS counts")
    )


def _get_affected_months(entries_df: DataFrame, weeks_df: DataFrame) -> list[date]:
    """Return the report months whose weeks contain at least one entry."""
    weekly_entries_df = join_periods(entries_df.select("day"), "day", weeks_df)
    return [
        month
        for (month,) in weekly_entries_df.select("month_start").distinct().collect()
    ]
