"""The range directory of a sharded table: an index from key ranges to data folders."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from funnelkit.functions.columns import typed_literal, search_sorted
from funnelkit.operators.joins import as_of_join

# Up to this many entries, shard bounds are inlined as literals. Larger directories use a join.
LOOKUP_ENTRIES = 4096

_RUN_METADATA_SCHEMA = "folder string, level int, rows bigint, key_hash bigint"


class Run(NamedTuple):
    """Metadata for a folder containing a subset of a shard's rows.

    A shard covers keys from its lower bound ``low`` up to the next shard's. The first shard's
    ``low`` is an empty tuple. ``level`` is the run's compaction level. ``key_hash`` is the hash of
    the key if all rows share one, otherwise None.
    """

    low: tuple
    folder: str
    level: int
    rows: int
    key_hash: int | None


def directory_schema(key_type: StructType) -> StructType:
    """Return the schema for a table of :class:`Run` entries."""
    return StructType(
        [StructField("low", key_type), *StructType.fromDDL(_RUN_METADATA_SCHEMA)]
    )


def fetch_runs(entries: DataFrame) -> list[Run]:
    """Collect entries to the driver, where Spark needs their folder names to read them anyway."""
    rows = entries.select(*Run._fields).collect()
    return [Run(tuple(low or ()), *metadata) for low, *metadata in rows]


def read_runs(file: bytes) -> list[Run]:
    """Deserialize the entries of a small directory from Parquet bytes."""
    rows = pq.ParquetFile(pa.BufferReader(file)).read().to_pylist()
    return [Run(**row | {"low": tuple((row["low"] or {}).values())}) for row in rows]


class RangeDirectory:
    """An index with one entry per run. Large directories are queried on demand.

    Pass ``runs`` if all of them are already known, to avoid the Spark job that collects them.
    """

    def __init__(self, entries: DataFrame, runs: Sequence[Run] | None = None) -> None:
        self.entries = entries
        self._schema = entries.schema
        self._key_type = entries.schema["low"].dataType
        if runs is None:
            runs = fetch_runs(entries.limit(LOOKUP_ENTRIES + 1))
        self._runs = runs if len(runs) <= LOOKUP_ENTRIES else None

    @property
    def is_undivided(self) -> bool:
        """Whether every key is known to belong to the first shard."""
        return self._runs is not None and not any(run.low for run in self._runs)

    def with_shard(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add the lower bound of each row's shard as column ``name`` (null for the first shard)."""
        if self._runs is not None:
            return rows.withColumn(
                name, self.low_among((run.low for run in self._runs), key)
            )
        keyed_rows = rows.withColumns(
            {"_table": F.lit(0), "_key": key.cast(self._key_type)}
        )
        lower_bounds = self.entries.select(F.lit(0).alias("_table"), "low")
        joined = as_of_join(keyed_rows, lower_bounds, ["_table"], "_key", ["low"])
        return joined.withColumn(name, F.col("found.low")).select(
            *rows.drop(name).columns, name
        )

    def low_among(self, lower_bounds: Iterable[tuple], key: Column) -> Column:
        """Return the greatest of ``lower_bounds`` that is at most ``key``, or null if none is."""
        if not (boundaries := sorted(set(lower_bounds) - {()})):
            return F.lit(None).cast(self._key_type)
        index = search_sorted(
            self._keys(boundaries), len(boundaries), key.cast(self._key_type)
        )
        return F.get(self._keys(boundaries), index - 1)

    def between(self, key_ranges: Iterable[tuple[tuple, tuple]]) -> list[Run]:
        """Return the runs whose ``low`` is within any of the inclusive ``key_ranges``."""
        starts, ends = [], []
        for start, end in sorted(key_ranges):
            starts.append(start)
            ends.append(max(end, *ends[-1:], ()))
        if not starts:
            return []
        if self._runs is not None:
            indexed_runs = ((run, bisect_right(starts, run.low)) for run in self._runs)
            return [
                run
                for run, index in indexed_runs
                if index and run.low <= ends[index - 1]
            ]
        # Use an all-null key for the first shard so that it sorts before every other key.
        low = F.coalesce("low", self._keys([()])[0])
        range_index = search_sorted(self._keys(starts), len(starts), low) - 1
        return fetch_runs(
            self.entries.where(low <= F.get(self._keys(ends), range_index))
        )

    def folders_among(self, names: Sequence[str]) -> set[str]:
        """Return the subset of ``names`` that are run folders in this directory."""
        if self._runs is not None:
            return {run.folder for run in self._runs}.intersection(names)
        return {
            run.folder
            for run in fetch_runs(self.entries.where(F.col("folder").isin(names)))
        }

    def changed(
        self, removed: Sequence[Run], added: Sequence[Run]
    ) -> DataFrame | bytes:
        """Return the updated entries: Parquet bytes for a small directory, else a DataFrame."""
        if self._runs is not None:
            buffer = pa.BufferOutputStream()
            pq.write_table(
                self._arrow_table([*set(self._runs) - set(removed), *added]), buffer
            )
            return buffer.getvalue().to_pybytes()
        retained = self.entries.join(self._table_of(removed), "folder", "left_anti")
        return self._table_of(added).unionByName(retained).hint("rebalance")

    def _keys(self, keys: Iterable[tuple]) -> Column:
        return typed_literal(
            [self._named(key) for key in keys], ArrayType(self._key_type)
        )

    def _named(self, key: tuple) -> dict:
        return dict(zip(self._key_type.names, key))

    def _arrow_table(self, runs: Iterable[Run]) -> pa.Table:
        rows = [run._asdict() | {"low": self._named(run.low) or None} for run in runs]
        return pa.Table.from_pylist(rows, to_arrow_schema(self._schema))

    def _table_of(self, runs: Iterable[Run]) -> DataFrame:
        return self.entries.sparkSession.createDataFrame(
            self._arrow_table(runs), self._schema
        )
