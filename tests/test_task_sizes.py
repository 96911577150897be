"""Test that task count scales with input size, keeping task size bounded and results unchanged."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from funnelkit.funnel.events import get_current_records
from funnelkit.operators.hot_keys import HOT_KEY_ROWS_CONF
from funnelkit.operators.sizing import TASK_BYTES_CONF, estimate_task_count
from funnelkit.plans import weekly
from funnelkit.sources.tables import Tables, read_table
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.inputs import JULY_5W
from tests.inspection import get_physical_plan, session_settings
from tests.test_sql_agreement import sql_file

SMALL_TASKS_CONF = {TASK_BYTES_CONF: "4096", "spark.sql.shuffle.partitions": "2"}


def max_rows_per_task(df) -> int:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def make_outreach_rows(num_rows: int) -> list[dict]:
    return [
        {"agent_id": agent_id, "created_at": "2026-07-28"}
        for agent_id in range(num_rows)
    ]


def test_task_count_uses_total_input_file_size_of_join(spark, tables_with):
    data_dir = tables_with(outreach=make_outreach_rows(1000), staff=[{"agent_id": 1}])
    tables = Tables(spark, data_dir)
    input_bytes = sum(
        os.path.getsize(f"{data_dir}/{table}.parquet")
        for table in ("outreach", "staff")
    )
    with session_settings(spark, {TASK_BYTES_CONF: "100"}):
        joined_df = tables["outreach"].join(tables["staff"], "agent_id")
        assert estimate_task_count(joined_df) == math.ceil(input_bytes / 100)
        assert estimate_task_count(spark.createDataFrame([(1,)], "id long")) == 0


@pytest.mark.parametrize("table", ["matchings", "proposals", "outreach"])
def test_records_per_task_stay_bounded_as_extract_grows(spark, tables_with, table):
    max_task_sizes = []
    for num_rows in (1000, 8000):
        data_dir = tables_with(
            **{table: [{"agent_id": n, "version": 1} for n in range(num_rows)]}
        )
        with session_settings(spark, SMALL_TASKS_CONF):
            current_df = get_current_records(
                table, read_table(spark, data_dir, table), "agent_id"
            )
            assert (
                "Aggregate"
                not in get_physical_plan(current_df, "simple").partition("Exchange")[2]
            )
            max_task_sizes.append(max_rows_per_task(current_df))
    assert max_task_sizes[1] < 2 * max_task_sizes[0]


def test_weekly_count_rows_per_task_stay_bounded_as_agent_count_grows(
    spark, tables_with
):
    max_task_sizes = []
    for num_agents in (2000, 16000):
        data_dir = tables_with(
            outreach=make_outreach_rows(num_agents), report_periods=[JULY_5W]
        )
        with session_settings(spark, SMALL_TASKS_CONF):
            max_task_sizes.append(
                max_rows_per_task(weekly.compute_agent_counts(Tables(spark, data_dir)))
            )
    assert max_task_sizes[1] < 2 * max_task_sizes[0]


def test_hot_key_is_partially_aggregated_before_shuffle(spark, tables_with):
    skewed_rows = [
        {"proposal_id": 0, "version": n // 2, "agent_id": n // 2} for n in range(1000)
    ]
    unique_rows = [
        {"proposal_id": n, "version": 1, "agent_id": None} for n in range(1, 1000)
    ]
    proposals_df = read_table(
        spark, tables_with(proposals=skewed_rows + unique_rows), "proposals"
    )
    with session_settings(spark, {**SMALL_TASKS_CONF, HOT_KEY_ROWS_CONF: "50"}):
        current_df = get_current_records("proposals", proposals_df, "agent_id")
    _, regular_key_plan, hot_key_plan = get_physical_plan(current_df, "simple").split(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in regular_key_plan
    assert hot_key_plan.index("partial_max_by") < hot_key_plan.index("LeftSemi")
    assert_rows(current_df, [(0, 499), *[(n, None) for n in range(1, 1000)]])


@pytest.mark.parametrize("hot_key_rows", ["2", "50000"])
def test_weekly_report_matches_sql_with_small_tasks(spark, awkward_dir, hot_key_rows):
    query = sql_file(weekly.weekly_funnel_report).read_text(encoding="utf-8")
    with session_settings(spark, {**SMALL_TASKS_CONF, HOT_KEY_ROWS_CONF: hot_key_rows}):
        tables = Tables(spark, awkward_dir)
        assert all(
            estimate_task_count(tables[name]) > 1
            for name in ("matchings", "proposals", "outreach")
        )
        report_df = weekly.weekly_funnel_report(spark, awkward_dir)
    assert_same_table(report_df, run_sql(query, awkward_dir))


@pytest.mark.parametrize(
    "agents, join", [(1000, "BroadcastHash"), (100_001, "ShuffledHash")]
)
def test_role_lookup_uses_hash_join(spark, tables_with, agents, join):
    tables = Tables(
        spark, tables_with(outreach=make_outreach_rows(1002), report_periods=[JULY_5W])
    )
    staff_df = spark.range(2, agents + 2).selectExpr(
        "id staff_row", "id agent_id", "'CA' role"
    )
    with session_settings(
        spark, {**SMALL_TASKS_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        counts_df = weekly.role_counts(weekly.compute_agent_counts(tables), staff_df)
        assert f"{join}Join [agent_id" in get_physical_plan(counts_df, "simple")
        outreach_df = counts_df.select("role", "outreach")
        assert_rows(outreach_df, [("CA", 1000), ("unassigned", 2), ("all", 1002)])
