"""Named snapshots of a sharded table, with compaction and snapshot expiration."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.errors import SnapshotExpiredError
from funnelkit.sources.directory import fetch_runs
from funnelkit.sources.shards import RUNS_PER_MERGE, ShardedTable

_log = logging.getLogger(__name__)


class MaintenanceStats(NamedTuple):
    """A table's file count and size in bytes before and after maintenance."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


class SnapshotTable(ShardedTable):
    """A sharded table that creates a snapshot for each load. Snapshots share unchanged runs."""

    @property
    def snapshots(self) -> list[str]:
        """The names of the available snapshots, oldest first."""
        return list(self._directories)

    def snapshot(self, name: str) -> DataFrame:
        """Read the table as of the named snapshot."""
        if name not in self._directories:
            raise SnapshotExpiredError(
                f"snapshot {name} of {self._name} has expired or was never made; "
                f"kept are: {', '.join(self.snapshots) or 'none'}"
            )
        return self.read(fetch_runs(self._entries(self._directories[name])))

    def commit(self, rows: DataFrame, name: str) -> None:
        """Append rows as a named snapshot. Compaction and splits are deferred to :meth:`upkeep`."""
        directory = self._next_directory([], self._deal(rows))
        others = {
            other: folder
            for other, folder in self._directories.items()
            if other != name
        }
        self._finish(
            self.next_step, directory=directory, snapshots={**others, name: directory}
        )

    def upkeep(
        self, keep_latest: int = 2, pinned: Iterable[str] = ()
    ) -> MaintenanceStats:
        """Compact the latest snapshot, expire old snapshots, and delete unreferenced files.

        The ``keep_latest`` newest snapshots and any ``pinned`` ones are retained with their rows
        unchanged. A single manifest commits the compaction and expiration before anything is
        deleted, so after an interruption all retained snapshots remain readable and the next call
        completes the work.

        Only files written by this instance are deleted. See :meth:`unused_files` for the rest.
        """
        if keep_latest < 1:
            raise ValueError("the latest snapshot is always kept")
        size_before = self._store.size_of(self._name)
        if self.snapshots:
            directory = self._compacted()
            retained_names = {*self.snapshots[-keep_latest:], *pinned}
            retained = {
                name: folder
                for name, folder in self._directories.items()
                if name in retained_names
            }
            retained[self.snapshots[-1]] = directory
            if retained != self._directories:
                self._finish(self.next_step, directory=directory, snapshots=retained)
            self.discard_unused()
        stats = MaintenanceStats(*size_before, *self._store.size_of(self._name))
        _log.info(
            "upkeep of %s: %d files and %d bytes, now %d and %d", self._name, *stats
        )
        return stats

    @property
    def _directories(self) -> dict[str, str | None]:
        return self._manifest.get("snapshots", {})

    def _kept_manifests(self) -> list[dict]:
        return [self._manifest]

    def _kept_directories(self) -> set[str]:
        return set(self._directories.values()) - {None}

    def _compacted(self) -> str | None:
        """Query the directory for shards that need compacting or splitting, and rewrite them."""
        shards_to_rewrite = (
            self._directory.entries.rollup("low", "level")
            .agg(F.grouping_id(), F.count("*"), F.sum("rows"))
            .toDF("low", "level", "rolled", "runs", "size")
            .filter(
                f"rolled = 0 AND runs >= {RUNS_PER_MERGE}"
                f" OR rolled = 1 AND size > {self._rows_per_shard}"
            )
        )
        lower_bounds = [
            tuple(low or ()) for (low,) in shards_to_rewrite.select("low").collect()
        ]
        runs = self._directory.between(zip(lower_bounds, lower_bounds))
        return self._next_directory(runs, self._tidied(runs))
