"""Helpers for inspecting query plans and output files, and for overriding session settings."""

from __future__ import annotations

import io
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Some jobs write from multiple threads, and stdout redirection is process-wide.
_EXPLAIN_LOCK = threading.Lock()


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the DataFrame's physical plan as a string."""
    with _EXPLAIN_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(directory: str) -> set[str]:
    """Recursively list Parquet part files as relative paths. Every write uses new file names."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }
