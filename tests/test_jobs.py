"""Test the stored output of scheduled jobs across reruns, input changes and failures."""

from __future__ import annotations

import itertools
import random
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelkit.errors import SchemaMismatchError
from funnelkit.jobs import staging
from funnelkit.jobs.channel import channel_candidates
from funnelkit.jobs.daily_run import DAILY_JOBS, RunLog, run_daily
from funnelkit.jobs.proposals import load_proposals, proposal_status_history
from funnelkit.jobs.weekly_kpis import KPI_TABLE, kpi_refresh
from funnelkit.operators.hot_keys import HOT_KEY_ROWS_CONF
from funnelkit.sources.store import Store
from funnelkit.sources.tables import read_table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inputs import AUGUST_1W, JULY_5W, write_landing_file, make_table
from tests.inspection import list_data_files, session_settings

RUN_DATE = date(2026, 10, 16)
JULY = date(2026, 7, 1)


def get_table_path(store: Store, table: str) -> Path:
    return Path(store.finished_folder(table).removeprefix("file:"))


def test_kpi_rerun_adds_no_duplicates_and_clears_stale_partitions(
    spark, store, tables_with
):
    sends = [
        {"agent_id": 7, "created_at": day} for day in ("2026-07-31 11:07", "2026-08-01")
    ]
    weeks = [JULY_5W, AUGUST_1W]
    kpi_refresh(spark, tables_with(outreach=sends, report_periods=weeks), store.root)
    table_path = get_table_path(store, KPI_TABLE)
    partitions = ["month_start=2026-07-01", "month_start=2026-08-01"]
    assert (
        sorted(folder.name for folder in table_path.glob("month_start=*")) == partitions
    )

    # Simulate an interrupted write: a newer version with data files but no _SUCCESS marker.
    uncommitted_path = shutil.copytree(
        table_path, table_path.with_name("version-0000000002")
    )
    (uncommitted_path / "_SUCCESS").unlink()
    assert store.read(KPI_TABLE).count() == 2
    rerun_df = kpi_refresh(
        spark, tables_with(outreach=sends[:1], report_periods=weeks), store.root
    )
    assert_rows(rerun_df, [(7, "july5", "outreach", JULY, 1)])


def test_channel_table_stays_in_sync_with_source_candidates(spark, store, tables_with):
    def run(sources: dict, **extra_tables):
        interviews = [
            {"candidate_id": key, "source": source} for key, source in sources.items()
        ]
        data_dir = tables_with(interviews=interviews, **extra_tables)
        channel_df = channel_candidates(spark, data_dir, store.root, channel="partner")
        return collect_sorted_rows(channel_df.select("candidate_id", "furthest_stage"))

    initial_sources = {1: "partner", 2: "partner", 3: "ads"}
    assert run(initial_sources) == [(1, "booked"), (2, "booked")]
    files = list_data_files(store.root)
    assert run(initial_sources) == [(1, "booked"), (2, "booked")]
    assert list_data_files(store.root) == files
    updated_rows = run(
        {1: "partner", 2: "ads", 3: "partner"}, deals=[{"candidate_id": 1}]
    )
    assert updated_rows == [(1, "deal"), (3, "booked")]


def test_staging_preserves_all_rows_and_is_idempotent(spark, store, awkward_dir):
    for _ in range(2):
        staging.stage_funnel_extracts(spark, awkward_dir, store.root)
    for extract in staging.EVENT_TIME_COLUMNS:
        original = read_table(spark, awkward_dir, extract)
        staged = staging.read_staged(store, extract)
        quarantined = staging.read_staged(store, extract, staging.QUARANTINE)
        assert_rows(
            staged.union(quarantined).select(original.columns),
            collect_sorted_rows(original),
        )
        assert staged.count() == original.select(original.columns[0]).distinct().count()
        assert quarantined.filter("outcome NOT IN ('repeat', 'superseded')").isEmpty()


def test_schema_mismatch_in_one_extract_fails_staging_before_any_write(
    spark, store, tables_with
):
    data_dir = tables_with(interviews=[{}])
    pq.write_table(
        make_table("outreach", []).drop_columns("subject"),
        f"{data_dir}/outreach.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="subject"):
        staging.stage_funnel_extracts(spark, data_dir, store.root)
    assert not list_data_files(store.root)


@pytest.mark.parametrize("job", [kpi_refresh, staging.stage_funnel_extracts])
@pytest.mark.parametrize("is_mistyped", [False, True])
def test_schema_mismatch_in_second_file_fails_job_before_any_write(
    spark, store, tables_with, job, is_mistyped
):
    data_dir = Path(tables_with())
    (data_dir / "matchings.parquet").unlink()
    write_landing_file(data_dir, "matchings", [{}])
    invalid = make_table("matchings", [{}]).drop_columns("ownership")
    invalid = (
        invalid.append_column("ownership", pa.array([1])) if is_mistyped else invalid
    )
    pq.write_table(invalid, data_dir / "matchings.parquet" / "zz.parquet")
    with pytest.raises(SchemaMismatchError, match="zz.parquet: ownership"):
        job(spark, str(data_dir), store.root)
    assert not list_data_files(store.root)


def test_load_writes_only_changed_proposals(spark, store, tables_with):
    def load_and_get_written_ids(*versions: tuple[int, int]) -> list[list[int]]:
        existing_files = list_data_files(store.root)
        rows = [{"proposal_id": key, "version": version} for key, version in versions]
        df = load_proposals(
            spark, tables_with(proposals=rows), store.root, rows_per_shard=20
        )
        assert df.count() == 200
        new_files = [
            file for file in df.inputFiles() if not file.endswith(tuple(existing_files))
        ]
        return sorted(
            pq.read_table(file)["proposal_id"].to_pylist() for file in new_files
        )

    assert len(load_and_get_written_ids(*[(key, 2) for key in range(200)])) == 20
    assert load_and_get_written_ids((3, 3), (100, 1), (199, 3)) == [[3], [199]]
    files = list_data_files(store.root)
    assert load_and_get_written_ids((3, 3), (50, 2)) == []
    assert list_data_files(store.root) == files


def test_proposal_upserts_are_independent_of_load_order(spark, tables_with):
    loads = {
        1: [{"proposal_id": 1, "version": 2, "client_status": "sent"}],
        2: [
            {"proposal_id": 1, "version": 3},
            {"proposal_id": 2, "version": 1, "client_status": ""},
        ],
        3: [{"proposal_id": 1, "version": 1, "client_status": "old"}] * 2,
    }
    data_dirs = {
        load_no: tables_with(proposals=rows) for load_no, rows in loads.items()
    }
    for order in [(1, 2, 3, 2), (3, 2, 1)]:
        out_dir = Store(spark).root
        for load_no in order:
            df = load_proposals(spark, data_dirs[load_no], out_dir, load_no=load_no)
        actual_df = df.select(
            "proposal_id", "version", "client_status", "first_load", "last_load"
        )
        assert_rows(actual_df, [(1, 3, None, 1, 2), (2, 1, "", 2, 2)])


def test_status_history_is_unaffected_by_hot_key_splitting(spark, tables_with):
    rng = random.Random(0)
    owners = [
        owner
        for _ in range(80)
        for owner in [rng.choice([1, None])] * rng.randint(1, 9)
    ]
    log = [
        dict(proposal_id=1, version=n**3, agent_id=owner)
        for n, owner in enumerate(owners)
    ]
    data_dir = tables_with(proposals=log)
    baseline = collect_sorted_rows(proposal_status_history(spark, data_dir))
    assert [row[3] for row in baseline] == [
        len(list(run)) for _, run in itertools.groupby(owners)
    ]
    for hot_key_rows in ("12", "150"):
        with session_settings(spark, {HOT_KEY_ROWS_CONF: hot_key_rows}):
            assert_rows(proposal_status_history(spark, data_dir), baseline)


def test_daily_run_writes_all_five_tables(spark, store, awkward_dir):
    log = run_daily(spark, awkward_dir, store.root, run_date=RUN_DATE)
    expected = [
        (
            *(job.name, RUN_DATE, position, "done", 1, job.main_table),
            read_table(spark, awkward_dir, job.main_table).count(),
            store.read(job.output_table).count(),
        )
        for position, job in enumerate(DAILY_JOBS, 1)
    ]
    assert_rows(log, expected)


class StubJobs:
    """Stubs for the first three daily jobs that record their calls and can be made to fail."""

    def __init__(self, spark, data_dir: str, store: Store) -> None:
        self.names = [job.name for job in DAILY_JOBS[:3]]
        self._arguments = (spark, data_dir, store.root)
        self._store = store

    def run(self, failing: str | None = None, **options) -> list[str]:
        called_jobs = []

        def make_stub(job):
            def run(spark, *_):
                called_jobs.append(job.name)
                if job.name == failing:
                    raise OSError("disk full")
                return self._store.replace(job.output_table, spark.range(1))

            return replace(job, run=run)

        options = {"run_date": RUN_DATE, **options}
        self.log = run_daily(
            *self._arguments, jobs=list(map(make_stub, DAILY_JOBS[:3])), **options
        )
        return called_jobs


@pytest.fixture
def quick(spark, empty_dir, store) -> StubJobs:
    return StubJobs(spark, empty_dir, store)


def test_failure_is_logged_and_retry_resumes_from_failed_job(quick, store):
    first, second, third = quick.names
    with pytest.raises(OSError, match="disk full"):
        quick.run(failing=second)
    failures = (
        RunLog(store, RUN_DATE)
        .entries()
        .filter("status = 'failed'")
        .select("job", "error")
    )
    assert_rows(failures, [(second, "OSError: disk full")])

    assert quick.run() == [second, third]
    expected = zip(quick.names, itertools.repeat("done"), [1, 2, 2])
    assert_rows(quick.log.select("job", "status", "attempt"), expected)
    assert quick.run() == []
    assert quick.run(run_date=date(2026, 10, 17)) == [first, second, third]


def test_uncommitted_table_is_rebuilt_even_if_logged_as_done(quick, store):
    quick.run()
    (get_table_path(store, DAILY_JOBS[1].output_table) / "_SUCCESS").unlink()
    assert quick.run() == [DAILY_JOBS[1].name]


def test_one_job_can_be_run_by_name(quick):
    assert quick.run(only=quick.names[2]) == [quick.names[2]]
    assert_rows(quick.log.select("position"), [(3,)])
    with pytest.raises(ValueError, match="no daily job named 'nightly'"):
        quick.run(only="nightly")
