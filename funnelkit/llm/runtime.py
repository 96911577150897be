"""Utilities for intermediate tables that survive executor loss and for Python worker memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelkit.session import get_shared_dir
from funnelkit.sources.store import Store

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def stored(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, this computes the rows once, allows downstream column pruning, and gives
    the optimizer accurate size statistics. Upstream shuffle files are not needed after the write,
    so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    store = Store(spark, get_shared_dir(spark))
    table_dir = store.new_folder("table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(store.path(table_dir), compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    table = spark.read.schema(read_as or rows.schema).parquet(store.path(table_dir))
    _CLEANUP_CALLBACKS[table] = partial(store.discard, table_dir)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`stored`. Materialize all downstream DataFrames first.

    Any other DataFrame is rejected, so only data written by this application can be deleted.
    """
    if not all(table in _CLEANUP_CALLBACKS for table in tables):
        raise ValueError("only a stored table can be released, and only once")
    for table in tables:
        _CLEANUP_CALLBACKS.pop(table)()


def return_freed_memory() -> None:
    """Release this Python worker's unused memory to the operating system.

    Spark reuses workers, and their allocators retain memory from earlier tasks. That memory would
    count against the executor's limit in addition to whatever the next task loads.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def require_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for direct task I/O, failing fast if PyArrow cannot resolve it."""
    shared_dir = get_shared_dir(spark)
    try:
        resolve_filesystem(shared_dir)
    except (OSError, pa.ArrowException) as error:
        hint = "set spark.checkpoint.dir to an absolute path or a storage that PyArrow opens"
        raise RuntimeError(
            f"tasks cannot keep files in {shared_dir}; {hint}"
        ) from error
    return shared_dir
