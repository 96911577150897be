"""Month-end snapshots of proposal state, with file compaction and snapshot expiration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.functions.dates import month_start
from funnelkit.operators.records import latest_version, union_by_name
from funnelkit.sources.shards import ROWS_PER_SHARD
from funnelkit.sources.snapshots import SnapshotTable
from funnelkit.sources.store import Store, repartition_for_write
from funnelkit.sources.tables import SCHEMAS, read_table

SNAPSHOT_TABLE = "proposal_snapshots"

_get_latest_versions = partial(latest_version, key="proposal_id")


def open_snapshot_table(
    store: Store, table: str = SNAPSHOT_TABLE, rows_per_shard: int = ROWS_PER_SHARD
) -> SnapshotTable:
    """Open the table whose snapshots hold each proposal's highest version at that point."""
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["proposals"])
        if field.name != "loaded_at"
    ]
    key = ["proposal_id"]
    return SnapshotTable(
        store, table, StructType(fields), key, rows_per_shard, _get_latest_versions
    )


def compact_snapshot_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = SNAPSHOT_TABLE,
    keep_latest: int = 2,
    pinned: Sequence[date] = (date(2025, 9, 1),),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Commit proposals in monthly batches, compacting small files and expiring old snapshots.

    Each snapshot is named after the first day of its load month. A rerun resumes from the latest
    stored month, reloading it to pick up any new rows. Returns the retained snapshots. Companion
    tables hold the maintenance log and the list of unreferenced files from earlier runs; a run
    deletes only files that it wrote itself.
    """
    store = Store(spark, out_dir)
    staging = Store(spark)
    snapshots = open_snapshot_table(store, table, rows_per_shard)
    proposals = read_table(spark, data_dir, "proposals")
    with_month = proposals.withColumn("month", month_start("loaded_at").cast("string"))
    pending = with_month.filter(F.col("month") >= max(snapshots.snapshots, default=""))
    # Partition by month in a single pass so each batch reads only its own partition.
    folder = staging.new_folder("loads")
    staged = staging.write_unfinished(
        folder, repartition_for_write(pending, "month"), ["month"]
    )

    log = []
    pinned_names = [day.isoformat() for day in pinned]
    for month in (
        name.removeprefix("month=") for name in staging.names(f"{folder}/month=*")
    ):
        batch = staged.filter(F.col("month") == month).drop("month", "loaded_at")
        snapshots.commit(_get_latest_versions(batch), month)
        log.append(
            {
                "after_load": month,
                **snapshots.upkeep(keep_latest, pinned_names)._asdict(),
            }
        )
    if not log:
        log.append(
            {"after_load": "", **snapshots.upkeep(keep_latest, pinned_names)._asdict()}
        )
    staging.discard(folder)
    store.append(
        f"{table}_upkeep", spark.createDataFrame(pa.Table.from_pylist(log)).coalesce(1)
    )
    store.replace(f"{table}_unused_files", snapshots.unused_files())

    def with_snapshot_month(df: DataFrame, month: str | None) -> DataFrame:
        return df.select(F.lit(month).cast("date").alias("snapshot_month"), "*")

    retained = [
        with_snapshot_month(snapshots.snapshot(month), month)
        for month in snapshots.snapshots
    ]
    return union_by_name(retained or [with_snapshot_month(snapshots.read(), None)])
