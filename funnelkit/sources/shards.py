"""Incrementally updated tables, where each step processes only the affected shards.

A shard is a key range. An oversized shard is split at its key quantiles, so the shard count scales
with the row count regardless of key distribution. A step adds a folder, called a *run*, to each
shard that receives rows. As in a tiered LSM tree, four runs at one level are compacted into one at
the next, so both the number of runs per shard and the write amplification are logarithmic.

Folders are immutable. A step writes new data folders, then the new range directory, and finally
commits a small manifest that points to it, so an interrupted step leaves the previous state intact.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from funnelkit.operators.records import empty_dataframe, union_by_name
from funnelkit.sources.directory import (
    RangeDirectory,
    Run,
    directory_schema,
    fetch_runs,
    read_runs,
)
from funnelkit.sources.store import Store, repartition_for_write

# Set to roughly the daily row volume, so that a daily batch touches a few well-filled shards.
ROWS_PER_SHARD = 1 << 21
RUNS_PER_MERGE = 4

_SAMPLES_PER_BOUNDARY = 32
# A small directory is stored in this single file, which is written and read without a Spark job.
_SMALL_DIRECTORY_FILE = "part-00000.parquet"


class ShardedTable:
    """A table in ``store``, range-sharded and sorted by the non-null ``key`` columns.

    If ``reduce`` is given, appended rows update earlier ones (merge-on-read). The function merges
    all rows for a key into its current rows, and is applied whenever runs are read or compacted
    together. The rows within a single step must already be reduced.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        rows_per_shard: int = ROWS_PER_SHARD,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        if rows_per_shard < 2:
            raise ValueError("a shard must have room for two rows")
        self._store = store
        self._name = name
        self._key = list(key)
        self._rows_per_shard = rows_per_shard
        self._reduce = reduce
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key_type = StructType(
            [StructField(n, self._schema[n].dataType) for n in key]
        )
        self._written: list[str] = []
        self._open("*")

    @property
    def next_step(self) -> int:
        """The step number following the last committed step."""
        return self._manifest["step"] + 1

    def shards_of(self, rows: DataFrame) -> list[Run]:
        """Return the runs of the shards that cover the keys in ``rows``."""
        if self._directory.is_undivided:
            return self._directory.between([((), ())])
        sharded = self._directory.with_shard(
            rows.select(self._key), F.struct(self._key), "_low"
        )
        lower_bounds = [
            tuple(low or ()) for (low,) in sharded.select("_low").distinct().collect()
        ]
        return self._directory.between(zip(lower_bounds, lower_bounds))

    def shards_between(
        self, rows: DataFrame, start_key: Column, end_key: Column
    ) -> list[Run]:
        """Return the runs of the shards that overlap any row's key range, given as two structs."""
        if self._directory.is_undivided:
            return self.shards_of(rows)
        key_ranges = rows.select(start_key.alias("first"), end_key.alias("last"))
        for bound in key_ranges.columns:
            key_ranges = self._directory.with_shard(key_ranges, F.col(bound), bound)
        shard_ranges = key_ranges.select("first", "last").distinct().collect()
        return self._directory.between(
            (tuple(a or ()), tuple(b or ())) for a, b in shard_ranges
        )

    def read(self, shards: Sequence[Run] | None = None) -> DataFrame:
        """Read the given shards (default: all) without opening or listing any other folder."""
        runs = fetch_runs(self._directory.entries) if shards is None else shards
        run_counts = Counter(run.low for run in runs)
        if not self._reduce or len(run_counts) == len(runs):
            return self._scan(runs)
        single_run_df = self._scan(run for run in runs if run_counts[run.low] == 1)
        return union_by_name(
            [
                single_run_df,
                self._reduce(self._scan(r for r in runs if run_counts[r.low] > 1)),
            ]
        )

    def rewind(self, step: int) -> None:
        """Roll back to the state before ``step``, so that replaying it gives the same result."""
        while self._manifest["step"] >= step:
            self._open(f"{self._manifest['previous']:010d}")

    def append(self, rows: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
        """Append rows. Return the stored rows and the previous contents of the affected shards."""
        new_runs = self._deal(rows)
        existing_runs = self._directory.between((run.low, run.low) for run in new_runs)
        compacted_runs = self._tidied([*existing_runs, *new_runs])
        self._finish(
            step, directory=self._next_directory(existing_runs, compacted_runs)
        )
        return self._scan(new_runs), self.read(existing_runs)

    def replace(self, shards: Sequence[Run], rows: DataFrame, step: int) -> None:
        """Overwrite ``shards`` with ``rows``. Every row must belong to one of those shards."""
        self._finish(
            step, directory=self._next_directory(shards, self._tidied(self._deal(rows)))
        )

    def discard_unused(self) -> None:
        """Delete files written by this instance that no retained version references.

        Call this between steps. The previous version is also retained, for its readers and for
        retries of the last step. Paths are deleted newest first, so an interruption never leaves a
        manifest pointing to deleted folders.
        """
        directories = self._kept_directories()
        referenced = {
            self._manifest_name(f"{manifest['step']:010d}")
            for manifest in self._kept_manifests()
        }
        for folder in directories:
            referenced |= {
                folder,
                *self._directory_at(folder).folders_among(self._written),
            }
        referenced_steps = {name.partition("/shard=")[0] for name in referenced}
        for name in reversed(self._written):
            if name not in referenced:
                step_folder = name.partition("/shard=")[0]
                self._store.discard(
                    name if step_folder in referenced_steps else step_folder
                )
        self._written = [name for name in self._written if name in referenced]

    def unused_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of Parquet files that no retained version references.

        Orphan files from earlier applications are left for the storage owner to delete.
        """
        directories = self._kept_directories()
        referenced = self._entries(*directories).select(
            F.substring_index("folder", "/", -2).alias("run")
        )
        folder = F.regexp_replace("path", "/[^/]*$", "")
        is_directory_file = F.substring_index(folder, "/", -1).isin(
            [directory.rpartition("/")[2] for directory in directories]
        )
        return (
            self._store.files(self._name)
            .filter(~is_directory_file)
            .join(
                referenced,
                F.substring_index(folder, "/", -2) == F.col("run"),
                "left_anti",
            )
            .select("path", "length")
        )

    def _kept_manifests(self) -> list[dict]:
        previous_step = self._manifest.get("previous", -1)
        text = self._store.read_note(self._manifest_name(f"{previous_step:010d}"))
        return [self._manifest, json.loads(text)] if text else [self._manifest]

    def _kept_directories(self) -> set[str]:
        return {manifest["directory"] for manifest in self._kept_manifests()} - {None}

    @cached_property
    def _directory(self) -> RangeDirectory:
        return self._directory_at(self._manifest["directory"])

    def _directory_at(self, folder: str | None) -> RangeDirectory:
        if folder is None:
            return RangeDirectory(self._entries(), [])
        data = self._store.read_bytes(f"{folder}/{_SMALL_DIRECTORY_FILE}")
        return RangeDirectory(
            self._entries(folder), None if data is None else read_runs(data)
        )

    def _entries(self, *directories: str | None) -> DataFrame:
        return self._read_folders(
            filter(None, directories), directory_schema(self._key_type)
        )

    def _scan(self, runs: Iterable[Run]) -> DataFrame:
        return self._read_folders((run.folder for run in runs), self._schema)

    def _read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        spark = self._store.spark
        paths = list(map(self._store.path, folders))
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _deal(self, rows: DataFrame) -> list[Run]:
        projected = rows.select(*self._schema.names)
        return self._write(
            self._directory.with_shard(projected, F.struct(self._key), "_low")
        )

    def _write(self, df: DataFrame) -> list[Run]:
        """Write one run per shard, as identified by the ``_low`` column."""
        folder = self._store.new_folder(f"{self._name}/step")
        sharded = repartition_for_write(
            df.withColumn("shard", F.xxhash64("_low")), "shard"
        )
        sorted_df = sharded.sortWithinPartitions("shard", *self._key)
        key_hash = F.xxhash64(*self._key)
        runs = fetch_runs(
            self._store.write_unfinished(folder, sorted_df, ["shard"])
            .groupBy(F.col("_low").alias("low"), "shard")
            .agg(
                F.concat(F.lit(f"{folder}/shard="), "shard").alias("folder"),
                F.lit(0).alias("level"),
                F.count("*").alias("rows"),
                F.when(F.min(key_hash) == F.max(key_hash), F.min(key_hash)).alias(
                    "key_hash"
                ),
            )
        )
        self._written += [run.folder for run in runs]
        return runs

    def _tidied(self, runs: Sequence[Run]) -> list[Run]:
        """Split oversized shards, compact full levels, and return the resulting runs.

        ``runs`` must include every run of the shards involved.
        """
        runs_by_shard, runs_to_split, runs_to_merge = defaultdict(list), [], []
        for run in runs:
            runs_by_shard[run.low].append(run)
        for shard_runs in runs_by_shard.values():
            is_single_key = (
                shard_runs[0].key_hash is not None
                and len({run.key_hash for run in shard_runs}) == 1
            )
            if (
                sum(run.rows for run in shard_runs) > self._rows_per_shard
                and not is_single_key
            ):
                runs_to_split += shard_runs
            else:
                runs_to_merge += select_runs_to_merge(shard_runs)
        if not (runs_to_rewrite := {*runs_to_split, *runs_to_merge}):
            return list(runs)
        lower_bounds = {run.low for run in runs_to_rewrite} | self._quantiles(
            runs_to_split
        )
        low = self._directory.low_among(lower_bounds, F.struct(self._key))
        merge_levels = {
            run.low: run.level + 1
            for run in sorted(runs_to_merge, key=lambda run: run.level)
        }
        split_level = max((run.level for run in runs_to_split), default=0) + 1
        new_runs = [
            run._replace(level=merge_levels.get(run.low, split_level))
            for run in self._write(
                self.read(list(runs_to_rewrite)).withColumn("_low", low)
            )
        ]
        return [run for run in runs if run not in runs_to_rewrite] + new_runs

    def _quantiles(self, runs: Sequence[Run]) -> set[tuple]:
        """Sample the runs to find boundary keys that split them into half-full shards.

        A hot key that fills a shard is isolated in its own, to avoid repeated attempts to split it.
        """
        if not runs:
            return set()
        stride = min(_SAMPLES_PER_BOUNDARY, self._rows_per_shard // 2)
        keys = self._scan(runs).select(self._key)
        sample = keys.sample(
            fraction=stride / (self._rows_per_shard // 2), seed=0
        ).collect()
        boundaries = Counter(sorted(map(tuple, sample))[stride::stride])
        if hot_keys := [key for key, count in boundaries.items() if count > 1]:
            key = F.struct(self._key).cast(self._key_type)
            tagged_keys = keys.withColumn(
                "_hot", self._directory.low_among(hot_keys, key)
            )
            successors = (
                tagged_keys.filter(key > F.col("_hot")).groupBy("_hot").agg(F.min(key))
            )
            boundaries.update(tuple(successor) for _, successor in successors.collect())
        return set(boundaries)

    def _next_directory(
        self, old_runs: Sequence[Run], new_runs: Sequence[Run]
    ) -> str | None:
        removed = list(set(old_runs) - set(new_runs))
        added = list(set(new_runs) - set(old_runs))
        if not removed and not added:
            return self._manifest["directory"]
        folder = self._store.new_folder(f"{self._name}/directory")
        entries = self._directory.changed(removed, added)
        if isinstance(entries, bytes):
            self._store.write_note(f"{folder}/{_SMALL_DIRECTORY_FILE}", entries)
        else:
            self._store.write_unfinished(folder, entries)
        self._written.append(folder)
        return folder

    def _finish(self, step: int, **changes: object) -> None:
        """Commit the step's manifest. Retrying a committed step keeps its original result."""
        manifest = self._manifest | {
            "step": step,
            "previous": self._manifest["step"],
            **changes,
        }
        if self._store.write_note(
            self._manifest_name(f"{step:010d}"), json.dumps(manifest)
        ):
            self._written.append(self._manifest_name(f"{step:010d}"))
        self._open(f"{step:010d}")

    def _open(self, step_id: str) -> None:
        text = self._store.read_note(self._manifest_name(step_id))
        manifest = (
            json.loads(text)
            if text
            else {"step": -1, "key": self._key, "directory": None}
        )
        if (key := manifest.get("key")) != self._key:
            raise ValueError(f"{self._name} is sharded by {key}, not by {self._key}")
        if (
            "_directory" in vars(self)
            and manifest["directory"] != self._manifest["directory"]
        ):
            del self._directory
        self._manifest = manifest

    def _manifest_name(self, step_id: str) -> str:
        return f"{self._name}/step-{step_id}.json"


def select_runs_to_merge(runs: Sequence[Run]) -> list[Run]:
    """Return a shard's runs up to its highest full level, accounting for cascading merges."""
    runs_per_level, max_full_level = Counter(run.level for run in runs), None
    for level, count in sorted(runs_per_level.items()):
        if count + (max_full_level == level - 1) >= RUNS_PER_MERGE:
            max_full_level = level
    return (
        []
        if max_full_level is None
        else [run for run in runs if run.level <= max_full_level]
    )
