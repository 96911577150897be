"""Test the physical plan properties that keep jobs fast on a cluster."""

from __future__ import annotations

import inspect
import re
from collections import defaultdict
from concurrent.futures import wait
from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from funnelkit.catalog import JOBS, JOBS_BY_TOPIC
from funnelkit.plans.weekly import build_person_report, compute_agent_counts
from funnelkit.reports.weekly_views import kpi_drilldown
from funnelkit.sheets.reading import sheet_range_read
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables
from tests.comparison import started_ahead
from tests.inspection import get_physical_plan, session_settings

BATCH_JOBS = [
    name
    for name, job in JOBS.items()
    if job not in JOBS_BY_TOPIC["Streaming"]
    and "data_dir" in inspect.signature(job).parameters
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.fixture(scope="module")
def plans_by_job(spark, request, empty_dir):
    """Capture the physical plan of every step of each job.

    Each job runs in its own session so that captured plans can be attributed to it.
    """
    plans = defaultdict(list)

    def with_plan_capture(action, df_arg_index):
        def wrapper(*args, **kwargs):
            df = args[df_arg_index]
            plans[df.sparkSession].append(get_physical_plan(df, "simple"))
            return action(*args, **kwargs)

        return wrapper

    def run(name: str) -> list[str]:
        session = spark.newSession()
        with session_settings(session, NO_BROADCAST_CONF):
            return [
                get_physical_plan(JOBS[name](session, empty_dir), "simple"),
                *plans[session],
            ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Store, "write_unfinished", with_plan_capture(Store.write_unfinished, 2)
        )
        patch.setattr(
            Store, "replace_partitions", with_plan_capture(Store.replace_partitions, 2)
        )
        patch.setattr(
            DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint, 0)
        )
        with started_ahead(request, run) as futures:
            wait(futures.values())
    return futures


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_avoid_cross_joins_row_udfs_and_unpartitioned_windows(plans_by_job, name):
    for plan in plans_by_job[name].result():
        assert "Physical Plan" in plan
        assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_weekly_report_scans_each_extract_once_with_pruning_and_pushdown(
    spark, sample_dir
):
    plan = get_physical_plan(build_person_report(Tables(spark, sample_dir)))
    for table in (
        "interviews",
        "matchings",
        "proposals",
        "negotiations",
        "outreach",
        "kpi_plans",
    ):
        (scan,) = find_scan_nodes(plan, table)
        assert not re.search("note|subject|loaded_at|candidate_id", scan)
    assert "EqualTo(kind,1)" in find_scan_nodes(plan, "interviews")[0]


def test_weekly_counts_are_pivoted_only_after_shuffle(spark, awkward_dir):
    lines = get_physical_plan(
        compute_agent_counts(Tables(spark, awkward_dir)), "simple"
    ).splitlines()
    shuffle_index = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert re.search(
        r"hashpartitioning\(agent_id#\w+, period_id#.*BY_NUM", lines[shuffle_index]
    )
    assert not any("sum(actual" in line for line in lines[shuffle_index:])


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table written by Store.replace, keyed by table name."""
    plans, original_replace = {}, Store.replace

    def capture_and_replace(store, table, df, *args, **kwargs):
        plans[table] = get_physical_plan(df)
        return original_replace(store, table, df, *args, **kwargs)

    monkeypatch.setattr(Store, "replace", capture_and_replace)
    return plans


def test_staging_shuffles_full_rows_at_most_twice(spark, empty_dir, written_plans):
    with session_settings(spark, NO_BROADCAST_CONF):
        JOBS["stage_funnel_extracts"](spark, empty_dir)
    for extract, wide_column in (
        ("outreach", "subject"),
        ("proposals", "client_status"),
    ):
        nodes = written_plans[f"staging/{extract}"].split("\n\n")
        assert (
            sum(") Exchange\n" in node and f"{wide_column}#" in node for node in nodes)
            == 2
        )


def test_scorecard_scans_each_fact_table_once(spark, awkward_dir, written_plans):
    JOBS["productivity_scorecard"](spark, awkward_dir)
    for table in ("interviews", "negotiations", "deals"):
        assert len(find_scan_nodes(written_plans["scorecard_figures"], table)) == 1


def test_close_model_does_not_rescan_deals_on_write(spark, awkward_dir, written_plans):
    JOBS["close_probability_model"](spark, awkward_dir)
    assert not any(find_scan_nodes(plan, "deals") for plan in written_plans.values())


def test_period_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    day = date(2026, 3, 8)
    drilldown_df = kpi_drilldown(spark, sample_dir, first_day=day, last_day=day)
    (scan,) = find_scan_nodes(get_physical_plan(drilldown_df), "matchings")
    assert "GreaterThanOrEqual(requested_at,2026-03-08T00:00)" in scan
    assert "LessThan(requested_at,2026-03-09T00:00)" in scan


def test_cell_range_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    scans = find_scan_nodes(
        get_physical_plan(sheet_range_read(spark, sample_dir)), "sheet_cells"
    )
    assert scans
    for scan in scans:
        assert "StringStartsWith(sheet,matching_)" in scan
        assert "LessThanOrEqual(col_no,6)" in scan
        assert "formula" not in scan
