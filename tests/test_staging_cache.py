"""Tests for incremental staging refreshes: file skipping, partition rewrites, failure recovery."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from funnelkit.errors import SchemaMismatchError
from funnelkit.jobs import staging_cache
from funnelkit.jobs.staging import EVENT_TIME_COLUMNS
from funnelkit.jobs.staging_cache import StagedExtract, refresh_staging
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.sources.store import Store
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inputs import write_landing_file, make_table
from tests.inspection import list_data_files, get_physical_plan


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "new files"
    for extract in EVENT_TIME_COLUMNS:
        (landing_dir / f"{extract}.parquet").mkdir(parents=True)
    write_landing_file(landing_dir, "staff", [{"agent_id": 7}])
    return landing_dir


@pytest.fixture
def refresh(spark, store, landing):
    return lambda: collect_sorted_rows(
        refresh_staging(spark, str(landing), store.root).drop("table_name")
    )


def write_extract_file(landing: Path, extract: str, name: str, *rows: dict) -> Path:
    path = landing / f"{extract}.parquet" / f"{name}.parquet"
    pq.write_table(make_table(extract, rows), path)
    return path


def corrupt_file(path: Path) -> None:
    """Overwrite a file with invalid bytes, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def version(proposal_id: int, version: int, month: str) -> dict:
    return {"proposal_id": proposal_id, "version": version, "judged_at": f"{month}-05"}


def test_versions_are_superseded_and_restored_across_partitions(landing, refresh):
    initial_rows = [version(1, 1, "2026-01"), version(2, 1, "2026-02")]
    write_extract_file(landing, "proposals", "first", *initial_rows)
    assert refresh() == [("2026-01", 1, 0, "written"), ("2026-02", 1, 0, "written")]

    write_extract_file(landing, "proposals", "first", *reversed(initial_rows))
    correction_file = write_extract_file(
        landing, "proposals", "second", *[version(1, 2, "2026-03")] * 2
    )
    february = ("2026-02", 1, 0, "kept")
    assert refresh() == [
        ("2026-01", 0, 1, "written"),
        february,
        ("2026-03", 1, 1, "written"),
    ]

    correction_file.unlink()
    assert refresh() == [
        ("2026-01", 1, 0, "written"),
        february,
        ("2026-03", 0, 0, "removed"),
    ]


def test_skips_unaffected_files_and_partitions(landing, refresh, store):
    old_file = write_extract_file(
        landing, "deals", "old", {"closed_at": "2026-01-31 23:59"}
    )
    write_extract_file(landing, "deals", "empty")
    refresh()
    corrupt_file(old_file)
    files_before = list_data_files(store.root)
    assert refresh() == [("2026-01", 1, 0, "kept")]
    assert list_data_files(store.root) == files_before

    write_extract_file(landing, "deals", "new", {"deal_id": 2})
    assert refresh() == [("2026-01", 1, 0, "kept"), ("none", 1, 0, "written")]
    assert not any(
        "2026-01" in file for file in list_data_files(store.root) ^ files_before
    )


def test_staff_update_is_applied_on_retry_after_interrupted_write(
    landing, refresh, store, monkeypatch
):
    def read_outcomes():
        return StagedExtract(store, "outreach").read().select("subject", "outcome")

    known_agent_row = {"agent_id": 7, "created_at": "2026-01-05", "subject": ""}
    write_extract_file(
        landing,
        "outreach",
        "all",
        known_agent_row,
        {"agent_id": 8, "created_at": "2026-02-05"},
    )
    refresh()
    write_landing_file(landing, "staff", [{"staff_row": 2, "agent_id": 8}])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "write_note", lambda *_: 1 / 0)
        refresh()
    assert_rows(read_outcomes(), [("", "clean"), (None, "unknown_agent")])
    assert refresh() == [("2026-01", 1, 0, "kept"), ("2026-02", 1, 0, "written")]
    assert_rows(read_outcomes(), [("", "clean"), (None, "clean")])


def test_schema_mismatch_fails_before_any_write(landing, refresh, store):
    write_extract_file(landing, "deals", "sound", {})
    write_landing_file(
        landing, "outreach", make_table("outreach", [{}]).drop_columns("subject")
    )
    with pytest.raises(SchemaMismatchError, match="subject"):
        refresh()
    assert not list_data_files(store.root)


def test_staging_shuffles_full_rows_once(landing, refresh, monkeypatch):
    plans, original_write = [], Store.write_unfinished

    def write_spy(store, folder, df, *partition_cols):
        plans.append(get_physical_plan(df))
        return original_write(store, folder, df, *partition_cols)

    monkeypatch.setattr(Store, "write_unfinished", write_spy)
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: pytest.fail("rows were copied")
    )
    write_extract_file(
        landing,
        "outreach",
        "first",
        *[{"outreach_id": 1, "created_at": "2026-01-05"}] * 2,
    )
    assert refresh() == [("2026-01", 1, 1, "written")]
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    assert sum(") Exchange\n" in node and "subject#" in node for node in nodes) == 1


@pytest.mark.usefixtures("hot_keys")
def test_hot_key_is_deduplicated_consistently_across_refreshes(landing, refresh):
    write_extract_file(landing, "proposals", "first", *[version(1, 1, "2026-01")] * 9)
    assert refresh() == [("2026-01", 1, 8, "written")]
    write_extract_file(landing, "proposals", "second", version(1, 0, "2026-02"))
    assert refresh() == [("2026-01", 1, 8, "kept"), ("2026-02", 0, 1, "written")]


def test_partition_with_more_rows_is_rewritten_without_hashing(
    landing, refresh, monkeypatch
):
    monkeypatch.setattr(
        staging_cache, "_hashed", lambda *_: pytest.fail("rows were hashed")
    )
    write_extract_file(landing, "deals", "first", {"closed_at": "2026-01-05"})
    assert refresh() == [("2026-01", 1, 0, "written")]
    write_extract_file(
        landing, "deals", "second", {"deal_id": 2, "closed_at": "2026-01-06"}
    )
    assert refresh() == [("2026-01", 2, 0, "written")]


def test_file_with_few_affected_rows_is_read_once(landing, refresh, store, monkeypatch):
    reads = []

    def track_reads(action):
        def wrapper(*args):
            df = next(arg for arg in args if isinstance(arg, DataFrame))
            # Ignore binaryFile scans, which only list the file without opening it.
            if "Scan binaryFile" not in get_physical_plan(df):
                reads.extend(
                    file for file in df.inputFiles() if file.endswith("/old.parquet")
                )
            return action(*args)

        return wrapper

    write_extract_file(
        landing, "outreach", "old", {}, *[{"created_at": "2026-01-05"}] * 9
    )
    refresh()
    write_extract_file(landing, "outreach", "new", {})
    actions = (
        (DataFrame, "collect"),
        (DataFrame, "toArrow"),
        (Store, "write_unfinished"),
    )
    for cls, method_name in actions:
        monkeypatch.setattr(cls, method_name, track_reads(getattr(cls, method_name)))
    assert refresh() == [("2026-01", 9, 0, "kept"), ("none", 1, 1, "written")]
    assert len(reads) == 1
    assert not store.names("staging_cache/outreach/needed-*")


def test_row_counts_are_read_from_parquet_footers(landing, refresh, store):
    write_extract_file(landing, "deals", "first", {"closed_at": "2026-01-05"})
    refresh()
    (staged_file,) = Path(store.root).rglob("area=staged/*.parquet")
    # Add a synthetic copy of the staged file with everything but its footer zeroed out.
    content = staged_file.read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    staged_file.with_name("part-copy.parquet").write_bytes(
        footer.rjust(len(content), b"\0")
    )
    assert refresh() == [("2026-01", 2, 0, "kept")]


@pytest.mark.parametrize("small_rows", [0, 100])
def test_null_and_duplicate_ids_are_compared_by_content(
    landing, refresh, monkeypatch, small_rows
):
    def make_outreach(
        outreach_id: int | None, month: str, subject: str | None = None
    ) -> dict:
        return {
            "outreach_id": outreach_id,
            "created_at": f"{month}-05",
            "subject": subject,
        }

    def broadcast_stub(df, *_):
        return broadcast_if_small(df, small_rows)

    monkeypatch.setattr(
        staging_cache, "broadcast_if_small", broadcast_stub, raising=False
    )
    assert refresh() == []
    january_rows = [make_outreach(None, "2026-01"), make_outreach(1, "2026-01")] * 2
    write_extract_file(
        landing,
        "outreach",
        "all",
        *january_rows,
        make_outreach(2, "2026-02"),
        make_outreach(None, "2026-03"),
    )
    refresh()
    changed_rows = [
        make_outreach(2, "2026-02", ""),
        *[make_outreach(None, "2026-03")] * 2,
    ]
    write_extract_file(landing, "outreach", "all", *changed_rows, *january_rows)
    rewritten_partitions = [("2026-02", 1, 0, "written"), ("2026-03", 2, 0, "written")]
    assert refresh() == [("2026-01", 3, 1, "kept"), *rewritten_partitions]


def test_skips_unchanged_partitions_when_ledger_lacks_id_count(landing, refresh, store):
    write_extract_file(landing, "deals", "first", {"closed_at": "2026-01-05"})
    refresh()
    for file in Path(store.root).glob("staging_cache/deals/ledger-*/*.parquet"):
        entries = pq.read_table(file)
        columns = [name for name in entries.column_names if name != "id_count"]
        pq.write_table(entries.select(columns), file)
        file.with_name(f".{file.name}.crc").unlink()
    write_extract_file(landing, "deals", "first", {"closed_at": "2026-01-05"}, {})
    assert refresh() == [("2026-01", 1, 0, "kept"), ("none", 1, 0, "written")]
