"""Tests for the DataFrames passed to a streaming job for each micro-batch of new files."""

from __future__ import annotations

import pyarrow.parquet as pq

from funnelkit.streaming.arrivals import process_available_files
from tests.inputs import make_table


def test_each_table_in_batch_reads_only_its_own_new_files(store, tmp_path):
    columns = {"outreach": ["outreach_id"], "matchings": ["matching_id"]}
    batches = []

    def record_batch(dfs_by_table, batch):
        dfs = dfs_by_table.values()
        batches.append(
            [(len(df.inputFiles()), [row[0] for row in df.collect()]) for df in dfs]
        )

    def write_input_file(table: str, filename: str, record_id: int) -> None:
        (table_dir := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_table(table, [{columns[table][0]: record_id}]), table_dir / filename
        )

    write_input_file("outreach", "first 50%.parquet", 1)
    write_input_file("matchings", "first [a].parquet", 2)
    process_available_files(
        store, "job", record_batch, landing_dir=str(tmp_path), columns=columns, state=[]
    )
    write_input_file("outreach", "second.parquet", 3)
    process_available_files(
        store, "job", record_batch, landing_dir=str(tmp_path), columns=columns, state=[]
    )
    assert batches == [[(1, [1]), (1, [2])], [(1, [3]), (0, [])]]
