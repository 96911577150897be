"""Test streaming jobs against Python reference results with out-of-order data, restarts and crashes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from funnelkit.jobs.weekly_kpis import kpi_refresh
from funnelkit.sheets.grid import CELL_KEY
from funnelkit.sources.shards import ShardedTable
from funnelkit.sources.store import Store
from funnelkit.streaming.conversions import follow_conversions
from funnelkit.streaming.kpi_table import (
    LIVE_KPI_TABLE,
    STREAMED_EXTRACTS,
    follow_weekly_kpis,
)
from funnelkit.streaming.outreach_progress import follow_outreach_progress
from funnelkit.streaming.people_set import follow_people_set
from funnelkit.streaming.workbooks import LiveWorkbooks, follow_sheet_writes
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inputs import (
    AUGUST_1W,
    JULY_5W,
    SEPTEMBER_1W,
    write_landing_file,
    make_period,
    make_table,
)
from tests.inspection import list_data_files

JOBS = {
    follow_weekly_kpis: STREAMED_EXTRACTS,
    follow_outreach_progress: ["outreach"],
    follow_conversions: ["matchings", "negotiations"],
    follow_people_set: ["negotiations"],
    follow_sheet_writes: ["sheet_writes"],
}


@pytest.fixture
def rows_in(awkward_dir):
    return lambda table: pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()


@pytest.fixture
def follow_roughly(spark, awkward_dir, rows_in, store, tmp_path, monkeypatch, hot_keys):
    """Run a job on three shuffled batches with duplicates, failing and retrying the second batch."""

    def fail_after_append(table, df, batch):
        original_append(table, df, batch)
        raise OSError("power cut")

    def run_job(job):
        options = {"landing_dir": str(tmp_path), "rows_per_shard": 64}
        rows_by_table = {table: rows_in(table) for table in JOBS[job]}
        for rows in rows_by_table.values():
            random.Random(0).shuffle(rows)
        for batch_index in range(3):
            for table, rows in rows_by_table.items():
                write_landing_file(
                    tmp_path, table, rows[batch_index::3] + rows[: 30 * batch_index : 3]
                )
            if batch_index == 1:
                with (
                    monkeypatch.context() as patch,
                    pytest.raises(StreamingQueryException),
                ):
                    patch.setattr(ShardedTable, "append", fail_after_append)
                    job(spark, awkward_dir, store.root, **options)
            result_df = job(spark, awkward_dir, store.root, **options)
        return result_df

    original_append = ShardedTable.append
    return run_job


def test_streaming_kpi_table_matches_full_refresh(spark, awkward_dir, follow_roughly):
    assert_rows(
        follow_roughly(follow_weekly_kpis),
        collect_sorted_rows(kpi_refresh(spark, awkward_dir)),
    )


def test_correction_rewrites_only_affected_month_partitions(
    spark, store, tables_with, tmp_path
):
    data_dir = tables_with(report_periods=[JULY_5W, AUGUST_1W, SEPTEMBER_1W])
    approval = {"proposal_id": 1, "agent_id": 7, "judgement": 1, "ownership": "自"}
    for table in STREAMED_EXTRACTS:
        write_landing_file(tmp_path, table, [])
    write_landing_file(tmp_path, "outreach", [{"created_at": "2026-09-01"}])

    def upsert_and_count_approvals(**overrides):
        write_landing_file(tmp_path, "proposals", [{**approval, **overrides}])
        kpi_df = follow_weekly_kpis(
            spark, data_dir, store.root, landing_dir=str(tmp_path)
        )
        return collect_sorted_rows(
            kpi_df.filter("kpi = 'own_approvals'").select("period_id", "actual")
        )

    september_partition = store.path(f"{LIVE_KPI_TABLE}/month_start=2026-09-01")
    assert upsert_and_count_approvals(version=2, judged_at="2026-07-31") == [
        ("july5", 1)
    ]
    files_before = list_data_files(september_partition)
    assert upsert_and_count_approvals(version=3, judged_at="2026-08-01") == [
        ("august1", 1)
    ]
    assert upsert_and_count_approvals(version=1, judged_at="2026-07-30") == [
        ("august1", 1)
    ]
    assert upsert_and_count_approvals(version=5, judgement=None) == []
    assert upsert_and_count_approvals(version=4, judged_at="2026-08-02") == []
    assert upsert_and_count_approvals(version=6, judged_at="2026-07-31") == [
        ("july5", 1)
    ]
    assert list_data_files(september_partition) == files_before != set()


def test_large_event_batch_is_written_once(
    spark, store, tables_with, tmp_path, monkeypatch
):
    write_counts = Counter()
    original_write = Store.write_unfinished

    def spy_on_write(store, folder, df, *partition_cols):
        write_counts[folder.partition("/")[0]] += 1
        return original_write(store, folder, df, *partition_cols)

    monkeypatch.setattr(Store, "write_unfinished", spy_on_write)
    for table in STREAMED_EXTRACTS:
        write_landing_file(tmp_path, table, [{"version": 1}])
    write_landing_file(
        tmp_path,
        "outreach",
        [{"created_at": day} for day in ("2026-07-28", "2026-08-01") * 9],
    )
    data_dir = tables_with(report_periods=[JULY_5W, AUGUST_1W])
    options = {"landing_dir": str(tmp_path), "rows_per_shard": 4}
    table = follow_weekly_kpis(spark, data_dir, store.root, **options)
    assert_rows(table.select("period_id", "actual"), [("july5", 9), ("august1", 9)])
    assert write_counts["kpi_events"] == 1


def test_deduplicates_null_and_repeated_ids_in_week_spanning_two_months(
    spark, store, tables_with, tmp_path
):
    data_dir = tables_with(
        report_periods=[make_period("turn", "week", "2026-07-27", "2026-08-02")]
    )

    def ingest_and_count(day: str, ids: list) -> list[tuple]:
        base_row = dict(
            created_at=day, judged_at=day, version=1, judgement=1, ownership="自"
        )
        rows = [base_row | {"outreach_id": key, "proposal_id": key} for key in ids]
        for table in STREAMED_EXTRACTS:
            write_landing_file(tmp_path, table, [*rows, {}])
        table = follow_weekly_kpis(
            spark, data_dir, store.root, landing_dir=str(tmp_path)
        )
        return collect_sorted_rows(table.select("agent_id", "kpi", "actual"))

    kpis = ("outreach", "own_approvals")
    assert ingest_and_count("2026-07-31", [None, None, 1, 1]) == [
        (None, kpi, 2) for kpi in kpis
    ]
    assert ingest_and_count("2026-08-01", [2, 2]) == [(None, kpi, 3) for kpi in kpis]


def test_outreach_progress_uses_event_time(follow_roughly, rows_in):
    sends = {row["outreach_id"]: row for row in rows_in("outreach")}.values()
    targets = Counter()
    for plan in rows_in("kpi_plans"):
        if (plan["owner_level"], plan["kpi"]) == ("person", "outreach") and plan[
            "period_label"
        ]:
            key = (plan["agent_id"], plan["plan_year"], plan["period_label"])
            targets[key] += plan["plan_value"] or 0
    expected = []
    for week in (row for row in rows_in("report_periods") if row["kind"] == "week"):
        send_times_by_agent = defaultdict(list)
        for send in (row for row in sends if row["agent_id"] and row["created_at"]):
            if week["start_date"] <= send["created_at"].date() <= week["end_date"]:
                send_times_by_agent[send["agent_id"]].append(send["created_at"])
        for agent_id, send_times in send_times_by_agent.items():
            target = targets[agent_id, week["start_date"].year, week["label"]]
            reached_at = (
                sorted(send_times)[target - 1]
                if 1 <= target <= len(send_times)
                else None
            )
            expected.append(
                (agent_id, week["period_id"], len(send_times), target, reached_at)
            )
    assert any(row[-1] for row in expected)
    assert_rows(follow_roughly(follow_outreach_progress), expected)


def test_conversions_are_stored_exactly_once(follow_roughly, rows_in):
    matchings = {
        row["matching_id"]: row for row in rows_in("matchings") if row["requested_at"]
    }
    expected = []
    for setting in rows_in("negotiations"):
        matching = matchings.get(setting["matching_id"])
        end = setting["set_at"]
        if setting["valid"] == 1 and matching and end:
            start = matching["requested_at"]
            if start <= end <= start + timedelta(days=60):
                ids = (
                    setting["setting_id"],
                    matching["matching_id"],
                    matching["agent_id"],
                )
                expected.append((*ids, start, end, (end.date() - start.date()).days))
    assert expected
    assert_rows(follow_roughly(follow_conversions), expected)


def test_conversion_join_includes_sixty_day_boundary_in_either_arrival_order(
    spark, store, tmp_path
):
    def ingest_and_get_conversions(matching_ids, setting_times: dict):
        matchings = [
            dict(matching_id=key, requested_at="2026-03-01 12:00")
            for key in matching_ids
        ]
        cases = [
            {
                "setting_id": key,
                "matching_id": key,
                "valid": 1,
                "set_at": f"2026-04-30 {time}",
            }
            for key, time in setting_times.items()
        ]
        write_landing_file(tmp_path, "matchings", matchings)
        write_landing_file(tmp_path, "negotiations", cases)
        return collect_sorted_rows(
            follow_conversions(spark, str(tmp_path), store.root).select("setting_id")
        )

    assert ingest_and_get_conversions([], {1: "12:00"}) == []
    assert ingest_and_get_conversions([1, 2, 3], {}) == [(1,)]
    assert ingest_and_get_conversions([], {2: "12:00", 3: "12:00:00.000001"}) == [
        (1,),
        (2,),
    ]


def test_candidates_are_attributed_to_earliest_setting_per_quarter(
    follow_roughly, rows_in
):
    cases = [row for row in rows_in("negotiations") if row["valid"] == 1]
    cases = [row for row in cases if row["candidate_id"] and row["set_at"]]
    earliest_cases = {}
    for case in sorted(cases, key=lambda row: (row["set_at"], row["setting_id"])):
        quarter = date(case["set_at"].year, (case["set_at"].month - 1) // 3 * 3 + 1, 1)
        earliest_cases.setdefault((quarter, case["candidate_id"]), case)
    groups = defaultdict(list)
    for (quarter, _), case in earliest_cases.items():
        flags = (1, case["kind"] != 2, case["sides"] == 1)
        groups[quarter, case["source"] or "unknown"].append(flags)
    expected = [
        (*key, *map(sum, zip(*group_flags))) for key, group_flags in groups.items()
    ]
    assert_rows(follow_roughly(follow_people_set), expected)


def test_late_setting_removes_source_with_no_remaining_candidates(
    spark, store, tmp_path
):
    for setting_id, set_at, source in ((1, "2026-08-01", "a"), (2, "2026-07-01", "b")):
        case = dict(
            setting_id=setting_id, candidate_id=1, valid=1, set_at=set_at, source=source
        )
        write_landing_file(tmp_path, "negotiations", [case])
    people_df = follow_people_set(spark, str(tmp_path), store.root, files_per_batch=1)
    assert_rows(people_df.select("source", "people"), [("b", 1)])
    assert len(store.names("people_cases/*.json")) == 2


def test_stream_retains_only_last_two_state_versions(spark, store, tmp_path):
    for record_id in range(4):
        case = dict(
            setting_id=record_id, candidate_id=record_id, valid=1, set_at="2026-08-01"
        )
        write_landing_file(tmp_path, "negotiations", [case])
    people_df = follow_people_set(spark, str(tmp_path), store.root, files_per_batch=1)
    assert_rows(people_df.select("people"), [(4,)])
    assert len(store.names("people_set/step-*/shard=*")) == 2


def test_workbook_state_matches_sequentially_applied_writes(
    follow_roughly, rows_in, store
):
    cells = {
        tuple(map(row.get, CELL_KEY)): row["formatted"]
        for row in rows_in("sheet_cells")
    }
    last_row_by_tab, edits = Counter(), {}
    for book_id, sheet, row_no, _ in cells:
        last_row_by_tab[book_id, sheet] = max(last_row_by_tab[book_id, sheet], row_no)
    for request in sorted(rows_in("sheet_writes"), key=lambda row: row["write_id"]):
        tab = (request["book_id"], request["sheet"])
        cell_rows = request["cell_rows"] or []
        start_row = request["row_no"] or 0
        start_col = request["col_no"] or 0
        if request["action"] == "append":
            start_row, start_col = last_row_by_tab[tab] + 1, 1
            last_row_by_tab[tab] += len(cell_rows)
        elif (
            request["action"] not in ("overwrite", "patch")
            or min(start_row, start_col) < 1
        ):
            continue
        for row_no, row_values in enumerate(cell_rows, start_row):
            for col_no, value in enumerate(row_values or [], start_col):
                if value is not None:
                    edits[*tab, row_no, col_no] = (value or None, request["write_id"])
                    cells[*tab, row_no, col_no] = value or None
                if value:
                    last_row_by_tab[tab] = max(last_row_by_tab[tab], row_no)

    assert_rows(
        follow_roughly(follow_sheet_writes), [key + edit for key, edit in edits.items()]
    )
    expected_cells = [(*key, text) for key, text in cells.items() if text is not None]
    assert_rows(
        LiveWorkbooks(store).cells().select(*CELL_KEY, "formatted"), expected_cells
    )


@pytest.mark.parametrize("job", JOBS)
def test_schema_mismatch_fails_without_committing_checkpoint(
    spark, store, empty_dir, tmp_path, job
):
    for table in JOBS[job]:
        write_landing_file(tmp_path, table, [{}])
    valid_table = make_table(table, [{}])
    write_landing_file(
        tmp_path, table, valid_table.drop_columns(valid_table.column_names[2])
    )
    with pytest.raises(
        StreamingQueryException, match=f"{valid_table.column_names[2]} should be"
    ):
        job(spark, empty_dir, store.root, landing_dir=str(tmp_path))
    assert not store.names("stream_progress/*/commits/*")
    assert not any("step-" in file for file in list_data_files(store.root))


def make_monthly_activity(month: int, ids: range) -> list[dict]:
    """Build rows compatible with every streamed table, with sparse IDs that increase by month."""
    day = f"{2024 + month // 12}-{month % 12 + 1:02d}-02"
    id_cols = "interview_id matching_id proposal_id setting_id outreach_id candidate_id write_id"
    timestamp_cols = "held_at requested_at judged_at set_at created_at"
    base_row = dict(
        agent_id=7, kind=1, valid=1, version=1, judgement=1, ownership="自", book_id=1
    )
    base_row |= dict(sheet="log", action="append", cell_rows=[["x"]])
    base_row |= dict.fromkeys(timestamp_cols.split(), day)
    return [
        base_row | dict.fromkeys(id_cols.split(), (100 * month + offset) << 30)
        for offset in ids
    ]


def row_count(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("job", JOBS)
def test_batch_io_does_not_grow_with_history(
    spark, tables_with, tmp_path_factory, monkeypatch, job
):
    days = [
        row["set_at"]
        for month in range(30)
        for row in make_monthly_activity(month, range(1))
    ]
    data_dir = tables_with(
        report_periods=[make_period(day, "week", day, day) for day in days]
    )
    original_read = ShardedTable.read

    def measure_batch_io(history_months: int) -> tuple[int, int]:
        landing_dir, out_dir = (
            tmp_path_factory.mktemp(name) for name in ("landing", "output")
        )

        def ingest_batch(rows: list[dict]) -> None:
            for table in JOBS[job]:
                write_landing_file(landing_dir, table, rows)
            job(
                spark,
                data_dir,
                str(out_dir),
                landing_dir=str(landing_dir),
                rows_per_shard=18,
            )

        def spy_on_read(table, shards=None):
            df = original_read(table, shards)
            files_read.update(() if shards is None else df.inputFiles())
            return df

        ingest_batch(
            [
                row
                for month in range(history_months)
                for row in make_monthly_activity(month, range(9))
            ]
        )
        files_read = set()
        files_before = list_data_files(out_dir)
        with monkeypatch.context() as patch:
            patch.setattr(ShardedTable, "read", spy_on_read)
            ingest_batch(make_monthly_activity(history_months - 1, range(9, 11)))
        # Exclude the range directory (one entry per run) because it is metadata.
        files_written = [
            out_dir / f
            for f in list_data_files(out_dir) - files_before
            if "/directory-" not in f
        ]
        return row_count(files_read), row_count(files_written)

    # Allow one shard of tolerance: shards are split by size, so the last one's row count can vary.
    for long_history_count, short_history_count in zip(
        measure_batch_io(30), measure_batch_io(6)
    ):
        assert 0 < long_history_count <= short_history_count + 18


def test_late_request_rewrites_only_affected_tab(spark, store, empty_dir, tmp_path):
    def ingest_requests(*requests: tuple[int, str]):
        base_request = {"book_id": 1, "action": "append", "cell_rows": [["x"]]}
        write_landing_file(
            tmp_path,
            "sheet_writes",
            [dict(base_request, write_id=n, sheet=tab) for n, tab in requests],
        )
        options = {"landing_dir": str(tmp_path), "rows_per_shard": 10}
        return follow_sheet_writes(spark, empty_dir, store.root, **options)

    places_dir = store.path("live_workbooks/places")
    ingest_requests(*[(2 * i, "abc"[i % 3]) for i in range(1, 31)])
    files_before = list_data_files(places_dir)
    edits_df = ingest_requests((3, "b"))
    early_edits_df = edits_df.filter("write_id <= 8").select("write_id", "row_no")
    assert_rows(early_edits_df, [(2, 1), (3, 2), (4, 1), (6, 1), (8, 3)])
    files_written = [
        f"{places_dir}/{file}"
        for file in list_data_files(places_dir) - files_before
        if "step" in file
    ]
    assert {
        tab
        for file in files_written
        for tab in pq.read_table(file)["sheet"].to_pylist()
    } == {"b"}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_table(spark, store, empty_dir, tmp_path, job):
    for table in JOBS[job]:
        (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, empty_dir, store.root, landing_dir=str(tmp_path)).isEmpty()
    for table in JOBS[job]:
        write_landing_file(tmp_path, table, [])
    assert job(spark, empty_dir, store.root, landing_dir=str(tmp_path)).isEmpty()
