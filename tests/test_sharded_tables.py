"""Tests for range sharding, compaction and snapshot expiration."""

from __future__ import annotations

import math
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelkit.errors import SnapshotExpiredError
from funnelkit.jobs.proposal_snapshots import (
    SNAPSHOT_TABLE,
    compact_snapshot_store,
    open_snapshot_table,
)
from funnelkit.operators.records import latest_version
from funnelkit.sources import directory
from funnelkit.sources.directory import Run
from funnelkit.sources.monthly import MonthlyTable
from funnelkit.sources.shards import RUNS_PER_MERGE, ShardedTable, select_runs_to_merge
from funnelkit.sources.snapshots import SnapshotTable
from funnelkit.sources.store import Store
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inspection import list_data_files


def make_id_table(
    store: Store, name: str = "numbers", rows_per_shard: int = 10
) -> ShardedTable:
    return ShardedTable(store, name, "id bigint", ["id"], rows_per_shard)


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df)]


def test_sharded_table_supports_append_replace_and_rewind(spark, store):
    make_id_table(store).append(spark.range(-10, 10), step=0)
    _, existing_df = make_id_table(store).append(spark.range(21, 22), step=3)
    assert ids(existing_df) == [5, 6, 7, 8, 9]
    target_shards = make_id_table(store).shards_of(spark.range(1))
    with pytest.raises(Exception, match="stop"):
        failing_df = spark.range(5).selectExpr(
            "if(id = 3, raise_error('stop'), id) AS id"
        )
        make_id_table(store).replace(target_shards, failing_df, step=4)
    make_id_table(store).replace(target_shards, spark.range(1, 2), step=4)
    assert ids(make_id_table(store).read()) == [*range(-10, 0), 1, *range(5, 10), 21]

    table = make_id_table(store)
    table.rewind(3)
    assert ids(table.read()) == list(range(-10, 10))
    with pytest.raises(ValueError, match=r"sharded by \['id'\], not by \['other'\]"):
        ShardedTable(store, "numbers", "id bigint, other int", ["other"])


def test_sparse_and_dense_ids_produce_same_folder_count(spark, store):
    def write_and_count_folders(name: str, spacing: int) -> int:
        make_id_table(store, name, 400).append(
            spark.range(0, 1000 * spacing, spacing), step=0
        )
        return len({Path(file).parent for file in list_data_files(store.path(name))})

    assert (
        4
        <= write_and_count_folders("dense", 1)
        == write_and_count_folders("sparse", 1_000_003)
        <= 8
    )


def test_hot_key_is_isolated_and_not_rewritten_on_append(spark, store):
    table = make_id_table(store)
    table.append(spark.range(60).selectExpr("if(id < 40, 50, id) AS id"), step=0)
    (hot_key_run,) = table.shards_of(spark.range(50, 51))
    table.append(spark.range(50, 51), step=1)
    assert hot_key_run.rows == 41
    assert hot_key_run in table.shards_of(spark.range(50, 51))


def test_routing_uses_join_when_directory_exceeds_lookup_limit(
    spark, store, monkeypatch, hot_keys
):
    monkeypatch.setattr(directory, "LOOKUP_ENTRIES", 2)
    table = ShardedTable(
        store, "days", "day date, id bigint", ["day", "id"], rows_per_shard=4
    )
    df = spark.range(12).selectExpr("date'2026-07-01' + int(id div 3) AS day", "id")
    table.append(df, step=0)
    _, existing_df = table.append(
        df.filter("id = 7").union(spark.sql("SELECT date'2020', -1")), 1
    )
    assert ids(existing_df.select("id")) == [0, 1, 6, 7]
    min_key, max_key = (
        F.struct(F.lit(date(2026, 7, 2)), F.lit(bound)) for bound in (0, 99)
    )
    assert ids(table.read(table.shards_between(df, min_key, max_key)).select("id")) == [
        2,
        3,
        4,
        5,
    ]
    assert table.read().count() == 14


def test_run_count_and_write_amplification_grow_logarithmically():
    runs, rows_rewritten = [], 0
    for batch in range(1, 1001):
        runs.append(Run((), str(batch), 0, 1, None))
        if to_merge := select_runs_to_merge(runs):
            row_count = sum(run.rows for run in to_merge)
            level = max(run.level for run in to_merge) + 1
            runs = [
                *set(runs) - set(to_merge),
                Run((), f"merged {batch}", level, row_count, None),
            ]
            rows_rewritten += row_count
        levels = math.log(batch, RUNS_PER_MERGE) + 1
        assert (
            len(runs) <= (RUNS_PER_MERGE - 1) * levels
            and rows_rewritten <= batch * levels
        )


def test_compaction_limits_file_count_and_allows_last_batch_rollback(spark, store):
    table = make_id_table(store, rows_per_shard=1000)
    for batch in range(100):
        table.append(spark.range(batch, batch + 1, numPartitions=1), batch)
        table.discard_unused()
    # Run counts per level are the base-4 digits of the batch count. 99 batches (1203) leave six
    # runs, and the 100th (1210) compacts three of them into a seventh. Each of the two retained
    # table versions also has a shard directory file.
    assert len(list_data_files(store.path("numbers"))) == 7 + 2
    assert len(store.names("numbers/*.json")) == 2 and table.unused_files().isEmpty()
    reopened_table = make_id_table(Store(spark, store.root), rows_per_shard=1000)
    assert ids(reopened_table.read()) == list(range(100))
    reopened_table.rewind(99)
    assert ids(reopened_table.read()) == list(range(99))


@pytest.mark.parametrize("lookup_entries", [directory.LOOKUP_ENTRIES, 0])
def test_unused_files_from_previous_application_are_listed_but_not_deleted(
    spark, store, monkeypatch, lookup_entries
):
    make_id_table(store).append(spark.range(3), step=0)
    initial_files = list_data_files(store.path("numbers"))
    table = make_id_table(Store(spark, store.root))
    for step in (1, 2, 3):
        table.replace(table.shards_of(spark.range(1)), spark.range(step), step)
    monkeypatch.setattr(directory, "LOOKUP_ENTRIES", lookup_entries)
    table.discard_unused()
    assert ids(table.read()) == [0, 1, 2]
    assert {
        path.partition("/numbers/")[2] for path in ids(table.unused_files())
    } == initial_files


def test_store_deletes_only_folders_it_created(spark, store):
    folder = store.new_folder("numbers")
    store.write_unfinished(folder, spark.range(1))
    with pytest.raises(PermissionError):
        Store(spark, store.root).discard(folder)
    with pytest.raises(ValueError, match="inside the store"):
        store.discard(f"{folder}/..")
    store.discard(folder)
    assert not list_data_files(store.root)


@pytest.mark.parametrize("stopped_in", ["write_note", "discard"])
def test_interrupted_maintenance_preserves_retained_snapshots(
    spark, store, monkeypatch, stopped_in
):
    def open_table(table_store: Store) -> SnapshotTable:
        deduplicate = partial(latest_version, key="id")
        return SnapshotTable(
            table_store, "t", "id bigint, version int", ["id"], reduce=deduplicate
        )

    def assert_snapshots_retained() -> None:
        reader = open_table(Store(spark, store.root))
        assert_rows(reader.snapshot("load 0"), [(0, 0), (1, 0)])
        assert_rows(reader.snapshot("load 3"), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])

    table = open_table(store)
    for load in range(4):
        table.commit(
            spark.range(load, load + 2).withColumn("version", F.lit(load)),
            f"load {load}",
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, stopped_in, lambda *_: 1 / 0)
        table.upkeep(1, ["load 0"])
    assert_snapshots_retained()
    stats = table.upkeep(1, ["load 0"])
    assert_snapshots_retained()
    assert (
        stats.files_after == 5 < stats.files_before
        and stats.bytes_after < stats.bytes_before
    )
    assert table.unused_files().isEmpty()
    with pytest.raises(
        SnapshotExpiredError, match="load 2 .* kept are: load 0, load 3"
    ):
        table.snapshot("load 2")


def test_snapshot_compaction_limits_file_count_and_resumes_on_rerun(
    spark, store, tables_with
):
    def make_batch(month: int) -> list[dict]:
        base_row = {"loaded_at": f"2026-{month:02d}-09"}
        return [
            {**base_row, "proposal_id": key, "version": 10 - month}
            for key in (0, month * 10**15)
        ]

    def run_compaction(months: int):
        data_dir = tables_with(
            proposals=[row for n in range(months) for row in make_batch(n + 1) * 2]
        )
        return compact_snapshot_store(
            spark, data_dir, store.root, pinned=[date(2026, 2, 1)]
        )

    summary_df = (
        run_compaction(9)
        .groupBy(F.month("snapshot_month"))
        .agg(F.count("*"), F.max("version"))
    )
    assert_rows(summary_df, [(2, 3, 9), (8, 9, 9), (9, 10, 9)])
    initial_files = list_data_files(store.path(SNAPSHOT_TABLE))
    assert sum(file.startswith("step") for file in initial_files) == 2 + 2 + 1
    assert store.read(f"{SNAPSHOT_TABLE}_upkeep").count() == 9

    assert run_compaction(11).filter("proposal_id = 0 AND version = 9").count() == 3
    assert open_snapshot_table(store).snapshots == [
        "2026-02-01",
        "2026-10-01",
        "2026-11-01",
    ]
    assert initial_files <= list_data_files(store.path(SNAPSHOT_TABLE))
    unused_paths = ids(store.read(f"{SNAPSHOT_TABLE}_unused_files"))
    assert (
        unused_paths
        and {path.partition(f"{SNAPSHOT_TABLE}/")[2] for path in unused_paths}
        < initial_files
    )


def test_monthly_shards_are_compacted_but_never_split(spark, store):
    table = MonthlyTable(store, "days", "day date", "day", rows_per_shard=2)
    days_df = spark.range(5).selectExpr("date'2026-07-29' + int(id) AS day")
    for step in range(RUNS_PER_MERGE):
        table.append(days_df, step)
        table.discard_unused()
    runs = MonthlyTable(store, "days", "day date", "day").shards_of(days_df)
    assert {(run.low[0].month, run.level, run.rows) for run in runs} == {
        (7, 1, 12),
        (8, 1, 8),
    }
    assert table.read(runs).count() == 20 and table.unused_files().isEmpty()


def test_monthly_table_accepts_empty_batches_and_extreme_years(spark, store):
    table = MonthlyTable(store, "days", "day date", "day")
    days_df = spark.sql(
        "SELECT make_date(year, 1, 9) AS day FROM VALUES -5, 2026, 12026 AS t(year)"
    )
    assert table.append(days_df.limit(0), 0)[0].isEmpty()
    assert table.append(days_df, 1)[0].count() == 3
    assert ids(table.read(table.shards_of(days_df.filter("year(day) = 2026")))) == [
        date(2026, 1, 9)
    ]


def test_monthly_table_preserves_existing_size_based_sharding(spark, store):
    days_df = spark.range(40).selectExpr("date'2026-07-01' + int(id) AS day")
    ShardedTable(store, "days", "day date", ["day"]).append(days_df, 0)
    for step in (1, 2):
        (table := MonthlyTable(store, "days", "day date", "day")).append(days_df, step)
    is_august = "month(day) = 8"
    assert (
        table.read(table.shards_of(days_df.filter(is_august))).filter(is_august).count()
        == 3 * 9
    )
