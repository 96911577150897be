"""Job output storage: Parquet tables, each in its own subdirectory of a common root."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.errors import IncompleteTableError
from funnelkit.operators.records import empty_dataframe
from funnelkit.session import get_shared_dir

# Written last, to distinguish a committed table from an interrupted write or validation.
_SUCCESS_MARKER = "_SUCCESS"

Check = Callable[[DataFrame], None]


class Store:
    """Manages named tables under ``root``, by default a new subdirectory of the shared directory.

    The root itself and any unrelated contents are never modified. Each table supports only one
    writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def path(self, table: str) -> str:
        """Return the path of the table's directory."""
        if {"", ".", ".."} & set(table.split("/")):
            raise ValueError(f"{table!r} does not name a table inside the store")
        return f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return self.finished_folder(table) is not None

    def finished_folder(self, table: str) -> str | None:
        """Return the latest committed directory, if any. Any Parquet reader can read it."""
        for dir_pattern in (f"{self.path(table)}/version-*", self.path(table)):
            if marker := self._last_match(f"{dir_pattern}/{_SUCCESS_MARKER}"):
                return marker.removesuffix(f"/{_SUCCESS_MARKER}")
        return None

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version, or raise ``IncompleteTableError`` if there is none."""
        directory = self.finished_folder(table)
        if directory is None:
            raise IncompleteTableError(f"no finished table at {self.path(table)}")
        return (
            self.spark.read.parquet(directory)
            if schema is None
            else self._scan(directory, schema)
        )

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if nothing has been committed yet."""
        return (
            self.read(table, schema)
            if self.has(table)
            else empty_dataframe(self.spark, schema)
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Write a new version of the table alongside the current one and read it back.

        Readers see the current version until the new one is written and passes ``check``, so
        ``rows`` may be derived from the current version. Cleanup of old versions is left to the
        storage retention policy.
        """
        current_marker = self._last_match(
            f"{self.path(table)}/version-*/{_SUCCESS_MARKER}"
        )
        next_version = (
            int(current_marker.split("/")[-2].removeprefix("version-")) + 1
            if current_marker
            else 1
        )
        version_dir = f"{table}/version-{next_version:010d}"
        staged_df = self.write_unfinished(version_dir, rows, partition_by)
        if check:
            check(staged_df)
        self._mark_finished(version_dir)
        return staged_df

    def write_unfinished(
        self, directory: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage ``rows`` without committing, overwriting any failed attempt, and read them back."""
        _write(
            rows,
            self.path(directory),
            "overwrite",
            partition_by,
            partitionOverwriteMode="static",
        )
        return self._scan(self.path(directory), rows.schema)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        partition_values: Iterable[date | int] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows`` and leave the others unchanged.

        For a table with one partition column, partitions in ``partition_values`` are truncated if
        they receive no rows. Dynamic partition overwrite alone would keep their stale rows.
        """
        partition_dirs = [
            f"{self.path(table)}/{partition_by[0]}={value}"
            for value in partition_values
        ]
        old_files = {
            directory: self._last_match(f"{directory}/*.parquet")
            for directory in partition_dirs
        }
        _write(
            rows,
            self.path(table),
            "overwrite",
            partition_by,
            partitionOverwriteMode="dynamic",
        )
        for directory, old_file in old_files.items():
            if old_file and self._last_match(old_file):
                _write(rows.drop(*partition_by).limit(0), directory, "overwrite")
        self._mark_finished(table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        _write(rows, self.path(table), "append")
        self._mark_finished(table)

    def names(self, pattern: str) -> list[str]:
        """The sorted names of the files and folders that match a pattern inside the store."""
        fs, path = self._locate(self.path(pattern))
        return [status.getPath().getName() for status in fs.globStatus(path) or ()]

    def files(self, directory: str) -> DataFrame:
        """Return :func:`list_files` for a directory, or an empty DataFrame if it does not exist."""
        if not self.names(directory):
            return empty_dataframe(
                self.spark, "path string, file string, length bigint, modified bigint"
            )
        return list_files(self.spark, self.path(directory))

    def size_of(self, directory: str) -> tuple[int, int]:
        """Return a directory's recursive file count and total size in bytes."""
        fs, path = self._locate(self.path(directory))
        if not fs.exists(path):
            return 0, 0
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def new_folder(self, prefix: str) -> str:
        """Generate a unique directory name, so that no existing data has to be overwritten."""
        self._made.add(name := f"{prefix}-{uuid.uuid4().hex}")
        return name

    def discard(self, name: str) -> None:
        """Delete a path at or under one from this instance's ``write_note`` or ``new_folder``.

        Other paths are rejected, so a bad config value or stored name cannot delete unrelated data.
        """
        parts = name.split("/")
        if self._made.isdisjoint(
            "/".join(parts[:depth]) for depth in range(len(parts) + 1)
        ):
            raise PermissionError(f"{name} was not made in this run")
        fs, path = self._locate(self.path(name))
        fs.delete(path, True)

    def write_note(self, name: str, content: str | bytes) -> bool:
        """Write a small file atomically. Return False if it already exists."""
        fs, path = self._locate(self.path(name))
        if fs.exists(path):
            return False
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not finish {self.path(name)}")
        self._made.add(name)
        return True

    def read_note(self, pattern: str) -> str | None:
        """The text of the last file that matches a pattern inside the store, if any does."""
        content = self.read_bytes(pattern)
        return None if content is None else content.decode()

    def read_bytes(self, pattern: str) -> bytes | None:
        """Like :meth:`read_note`, but for a small binary file."""
        if not (matched_path := self._last_match(self.path(pattern))):
            return None
        fs, path = self._locate(matched_path)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _scan(self, directory: str, schema: StructType | str) -> DataFrame:
        """Read a directory in schema column order; Spark would put partition columns last."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = self.spark.read.schema(struct_type).parquet(directory)
        return df if df.columns == struct_type.names else df.select(*struct_type.names)

    def _mark_finished(self, table: str) -> None:
        fs, marker = self._locate(f"{self.path(table)}/{_SUCCESS_MARKER}")
        fs.createNewFile(marker)

    def _last_match(self, pattern: str) -> str | None:
        fs, path = self._locate(pattern)
        matches = fs.globStatus(path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def _locate(self, path: str) -> tuple:
        """Return the Hadoop FileSystem and Path, to support any storage Spark can write to."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def list_files(
    spark: SparkSession, directory: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Recursively list the files whose names match ``pattern``, without opening them.

    Each row has ``path`` (for passing to a reader), ``file`` (the URI), ``length`` (in bytes) and
    ``modified`` (in epoch microseconds).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(directory, pathGlobFilter=pattern).select(
        "path",
        F.col("_metadata.file_path").alias("file"),
        "length",
        F.unix_micros("modificationTime").alias("modified"),
    )


def repartition_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns before writing a table with many partitions.

    Otherwise every task writes a small file to each one. Large partitions still span several tasks.
    """
    return rows.hint("rebalance", *partition_by)


def _write(
    rows: DataFrame,
    directory: str,
    mode: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).parquet(
        directory, mode, partitionBy=list(partition_by) or None
    )
