"""Incremental updates to the scorecard's count of distinct candidates with a setting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import min_struct, is_true, all_not_null
from funnelkit.functions.dates import quarter_start
from funnelkit.funnel.events import source_label
from funnelkit.funnel.kpis import CASES, NOT_RENEGOTIATION
from funnelkit.operators.records import union_by_name
from funnelkit.sources.shards import ROWS_PER_SHARD, ShardedTable
from funnelkit.sources.store import Store
from funnelkit.streaming.arrivals import process_available_files

PEOPLE_TABLE = "people_set"

_PERSON_KEY = ["quarter_start", "candidate_id"]
_CASE_COLUMNS = ["set_at", "setting_id", "source", "kind", "sides"]
_FIRST_CASES_SCHEMA = """
    candidate_id bigint, quarter_start date, set_at timestamp_ntz, setting_id bigint, source string,
    kind int, sides int"""
_COUNTS_SCHEMA = "quarter_start date, source string, people bigint, people_new bigint, people_one bigint"


def follow_people_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Ingest new settings and update the counts for the affected candidates.

    Each candidate is counted once per quarter, under the source of their first setting in that
    quarter. If an earlier setting arrives late, the candidate is reattributed to its source.
    """
    store = Store(spark, out_dir)
    first_cases = ShardedTable(
        store, "people_cases", _FIRST_CASES_SCHEMA, _PERSON_KEY, rows_per_shard
    )
    counts = ShardedTable(
        store, PEOPLE_TABLE, _COUNTS_SCHEMA, ["quarter_start"], rows_per_shard
    )

    def process_batch(batch_dfs: dict[str, DataFrame], batch_id: int) -> None:
        cases_df = batch_dfs["negotiations"].filter(
            CASES.counts() & all_not_null("candidate_id")
        )
        quarterly_cases_df = cases_df.withColumn(
            "quarter_start", quarter_start("set_at")
        )
        # Each batch stores one row per candidate and quarter, so no candidate can skew the join.
        new_df, history_df = first_cases.append(
            _get_first_cases(quarterly_cases_df), batch_id
        )
        before_df = _get_first_cases(history_df.join(new_df, _PERSON_KEY, "left_semi"))
        after_df = _get_first_cases(union_by_name([before_df, new_df]))
        shards = counts.shards_of(new_df)
        updated_df = (
            union_by_name(
                [
                    counts.read(shards),
                    _to_count_deltas(before_df, -1),
                    _to_count_deltas(after_df, 1),
                ]
            )
            .groupBy("quarter_start", "source")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("people", "people_new", "people_one")
                ]
            )
        )
        counts.replace(shards, updated_df.filter("people > 0"), batch_id)

    process_available_files(
        store,
        PEOPLE_TABLE,
        process_batch,
        landing_dir=landing_dir or data_dir,
        columns={"negotiations": ["candidate_id", "valid", *_CASE_COLUMNS]},
        state=[first_cases, counts],
        files_per_batch=files_per_batch,
    )
    return counts.read()


def _get_first_cases(cases_df: DataFrame) -> DataFrame:
    first_case = min_struct(*_CASE_COLUMNS).alias("first")
    return cases_df.groupBy(_PERSON_KEY).agg(first_case).select(*_PERSON_KEY, "first.*")


def _to_count_deltas(first_cases_df: DataFrame, sign: int) -> DataFrame:
    return first_cases_df.select(
        "quarter_start",
        source_label(),
        F.lit(sign).alias("people"),
        (sign * NOT_RENEGOTIATION.holds().cast("int")).alias("people_new"),
        (sign * is_true(F.col("sides") == 1).cast("int")).alias("people_one"),
    )
