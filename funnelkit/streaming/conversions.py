"""Stream-stream join of settings to their matchings, which arrive independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null
from funnelkit.functions.dates import days_between
from funnelkit.funnel.kpis import CASES, MATCHINGS
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_semi_join, salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.sources.shards import ROWS_PER_SHARD, ShardedTable
from funnelkit.sources.store import Store
from funnelkit.streaming.arrivals import process_available_files

CONVERSION_TABLE = "conversions"

_COLUMNS = {
    "matchings": ["matching_id", "agent_id", "requested_at"],
    "negotiations": ["matching_id", "setting_id", "set_at", "valid"],
}
_JOIN_STATE_SCHEMA = """
    setting_id bigint, matching_id bigint, agent_id bigint, requested_at timestamp_ntz,
    set_at timestamp_ntz"""


def follow_conversions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
    within_days: int = 60,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Append a conversion for every setting that follows its matching within ``within_days``.

    Each pair is written exactly once, by the first batch in which both sides are available,
    regardless of arrival order or duplicate delivery. Returns all stored conversions.
    """
    store = Store(spark, out_dir)
    shard_key = ["matching_id"]
    join_state = ShardedTable(
        store, "conversion_halves", _JOIN_STATE_SCHEMA, shard_key, rows_per_shard
    )
    conversion_schema = f"{_JOIN_STATE_SCHEMA}, days_to_setting int"
    conversions = ShardedTable(
        store, CONVERSION_TABLE, conversion_schema, shard_key, rows_per_shard
    )

    def process_batch(batch_dfs: dict[str, DataFrame], batch_id: int) -> None:
        valid_df = union_by_name(
            batch_dfs[kpi.table].filter(kpi.counts()) for kpi in (MATCHINGS, CASES)
        )
        new_df, history_df = join_state.append(
            valid_df.filter(all_not_null("matching_id")).distinct(), batch_id
        )
        hot_keys = HotKeys(union_by_name([new_df, history_df]), ["matching_id"])
        matched_history_df = salted_semi_join(
            history_df, new_df, ["matching_id"], ["setting_id"], hot_keys
        )
        state_df = union_by_name(
            [new_df, matched_history_df.withColumn("is_old", F.lit(True))]
        )
        conversions.append(
            _join_new_conversions(state_df, hot_keys, within_days), batch_id
        )

    process_available_files(
        store,
        CONVERSION_TABLE,
        process_batch,
        landing_dir=landing_dir or data_dir,
        columns=_COLUMNS,
        state=[join_state, conversions],
        files_per_batch=files_per_batch,
    )
    return conversions.read()


def _join_new_conversions(
    state_df: DataFrame, hot: HotKeys, within_days: int
) -> DataFrame:
    is_new = F.count("is_old") == 0
    settings_df = (
        state_df.filter(all_not_null("set_at"))
        .groupBy("setting_id", "matching_id", "set_at")
        .agg(is_new.alias("is_new_setting"))
    )
    matchings_df = (
        state_df.filter(all_not_null("requested_at"))
        .groupBy("matching_id", "agent_id", "requested_at")
        .agg(is_new.alias("is_new_matching"))
    )
    deadline = F.col("requested_at") + F.make_dt_interval(F.lit(within_days))
    return (
        salted_join(
            settings_df,
            matchings_df,
            ["matching_id"],
            spread_by=["setting_id"],
            hot=hot,
        )
        .filter("is_new_setting OR is_new_matching")
        .filter(F.col("set_at").between(F.col("requested_at"), deadline))
        .withColumn("days_to_setting", days_between("requested_at", "set_at"))
    )
