"""Incremental tracking of each agent's outreach against the weekly plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, zero_if_null
from funnelkit.funnel.kpis import OUTREACH
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_semi_join
from funnelkit.operators.periods import join_periods, filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.plans.weekly import get_weekly_plans
from funnelkit.sources.shards import ROWS_PER_SHARD, ShardedTable
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables
from funnelkit.streaming.arrivals import process_available_files

PROGRESS_TABLE = "outreach_progress"

_KEYS = ["agent_id", "period_id"]
_ORDER = ["created_at", "outreach_id"]
_WEEK_SCHEMA = "agent_id bigint, period_id string, start_date date"
_SENDS_SCHEMA = f"{_WEEK_SCHEMA}, created_at timestamp_ntz, outreach_id bigint"
_PROGRESS_SCHEMA = (
    f"{_WEEK_SCHEMA}, sent bigint, planned bigint, reached_at timestamp_ntz"
)


def compute_plan_progress(
    outreach_df: DataFrame, plans_df: DataFrame, hot: HotKeys
) -> DataFrame:
    """Compute sent and planned offer counts per agent and week, and when the plan was reached.

    ``outreach_df`` must be deduplicated and assigned to weeks. Each plan is unioned in as a leading
    row with a null timestamp, to avoid a skewed join that puts a busy agent's week in one task.
    """
    running_totals_df = running(
        union_by_name(
            [
                outreach_df,
                plans_df.groupBy(*_KEYS).agg(F.sum("planned").alias("planned")),
            ]
        ),
        _KEYS,
        _ORDER,
        sums={
            "sent": F.col("created_at").isNotNull().cast("int"),
            "planned": F.col("planned"),
        },
        hot=hot,
    )
    reaches_plan = F.col("sent") == F.col("planned")
    return (
        running_totals_df.filter(all_not_null("created_at"))
        .groupBy(*_KEYS, "start_date")
        .agg(
            F.count("*").alias("sent"),
            zero_if_null(F.max("planned")).alias("planned"),
            F.max(F.when(reaches_plan, F.col("created_at"))).alias("reached_at"),
        )
    )


def follow_outreach_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Ingest new outreach records and upsert the progress against the weekly plans.

    ``reached_at`` is based on event time, so a late-arriving row can move it earlier. Each batch
    recomputes only the (agent, week) pairs for which it contains offers.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    weeks_df = filter_periods(tables["report_periods"], "week")
    is_agent_outreach_plan = (F.col("owner_level") == "person") & (
        F.col("kpi") == OUTREACH.name
    )
    agent_plans_df = tables["kpi_plans"].filter(is_agent_outreach_plan)
    shard_key = ["start_date", "agent_id"]
    outreach = ShardedTable(
        store, "outreach_sends", _SENDS_SCHEMA, shard_key, rows_per_shard
    )
    progress = ShardedTable(
        store, PROGRESS_TABLE, _PROGRESS_SCHEMA, shard_key, rows_per_shard
    )

    def process_batch(batch_dfs: dict[str, DataFrame], batch_id: int) -> None:
        offers_df = batch_dfs["outreach"].filter(all_not_null("agent_id")).distinct()
        new_df, history_df = outreach.append(
            join_periods(offers_df, "created_at", weeks_df), batch_id
        )
        hot_keys = HotKeys(union_by_name([new_df, history_df]), _KEYS, _ORDER)
        combined_df = union_by_name(
            [new_df, salted_semi_join(history_df, new_df, _KEYS, _ORDER, hot_keys)]
        )
        affected_keys_df = new_df.select(_KEYS).distinct()
        years = [
            year for (year,) in new_df.select(F.year("start_date")).distinct().collect()
        ]
        plans_df = get_weekly_plans(
            agent_plans_df.filter(F.col("plan_year").isin(years)), weeks_df
        )
        updated_df = compute_plan_progress(
            combined_df.distinct(),
            plans_df.join(affected_keys_df, _KEYS, "left_semi"),
            hot_keys,
        )
        shards = progress.shards_of(new_df)
        unchanged_df = progress.read(shards).join(affected_keys_df, _KEYS, "left_anti")
        progress.replace(shards, union_by_name([unchanged_df, updated_df]), batch_id)

    process_available_files(
        store,
        PROGRESS_TABLE,
        process_batch,
        landing_dir=landing_dir or data_dir,
        columns={"outreach": ["agent_id", *_ORDER]},
        state=[outreach, progress],
        files_per_batch=files_per_batch,
    )
    return progress.read().drop("start_date")
