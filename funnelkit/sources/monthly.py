"""Sharded tables for jobs that read whole months."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.functions.dates import month_start
from funnelkit.sources.directory import Run
from funnelkit.sources.row_counts import count_rows_per_folder
from funnelkit.sources.shards import ROWS_PER_SHARD, ShardedTable
from funnelkit.sources.store import Store, repartition_for_write


class MonthlyTable(ShardedTable):
    """A table sharded by the calendar month of its date column ``day``.

    A row's shard is known before it is written, so rows are never read back or rewritten to split
    a shard. A large month just has more files. ``rows_per_shard`` applies only to tables created
    with size-based sharding, which continue to use it.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        day: str,
        rows_per_shard: int = ROWS_PER_SHARD,
    ) -> None:
        super().__init__(store, name, schema, [day], rows_per_shard)
        self._day = day
        self._by_month = self._manifest.get(
            "by_month", self._manifest["directory"] is None
        )
        if self._by_month:
            self._rows_per_shard = sys.maxsize

    def _write(self, df: DataFrame) -> list[Run]:
        if not self._by_month:
            return super()._write(df)
        # Clamp to Python's date range, so out-of-range dates go to its first or last month.
        min_date, max_date = (
            F.lit(str(bound)).cast("date") for bound in (date.min, date.max)
        )
        clamped_date = F.least(F.greatest(self._day, min_date), max_date)
        sharded = df.select(
            *self._schema.names, month_start(clamped_date).alias("shard")
        )
        sorted_df = repartition_for_write(sharded, "shard").sortWithinPartitions(
            "shard", self._day
        )
        folder = self._store.new_folder(f"{self._name}/step")
        files = self._store.write_unfinished(folder, sorted_df, ["shard"]).inputFiles()
        runs = []
        for path, count in count_rows_per_folder(self._store.spark, files).items():
            month = date.fromisoformat(path.rpartition("/shard=")[2])
            runs.append(
                Run((month,), f"{folder}/shard={month}", 0, count, key_hash=None)
            )
        self._written += [run.folder for run in runs]
        return runs

    def _finish(self, step: int, **changes: object) -> None:
        super()._finish(step, by_month=self._by_month, **changes)
