"""Database extract jobs. Connection details are read from a file, never from the command line."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from funnelkit.sources.database import (
    Database,
    Split,
    choose_database,
    extract_query,
    extract_table,
)
from funnelkit.sources.store import Store


def land_database_query(
    spark: SparkSession,
    settings_file: str,
    out_dir: str | None = None,
    *,
    database: str,
    statement: str,
    into: str = "query_result",
    split_column: str | None = None,
    ranges: int = 8,
) -> DataFrame:
    """Run a SQL statement on a named database and store the result, preserving column types.

    Set ``split_column`` to read a large result in parallel over multiple connections.
    """
    split = Split(split_column, ranges) if split_column else None
    db_config = _load_database_config(settings_file, database)
    return extract_query(Store(spark, out_dir), db_config, statement, into, split)


def copy_database_table(
    spark: SparkSession,
    settings_file: str,
    out_dir: str | None = None,
    *,
    database: str,
    table: str,
    split_column: str,
    ranges: int = 8,
    tie_breaker: str | None = None,
) -> DataFrame:
    """Copy a full table from a named database in parallel ranges and validate its row count."""
    split = Split(split_column, ranges, tie_breaker)
    return extract_table(
        Store(spark, out_dir),
        _load_database_config(settings_file, database),
        table,
        split,
    )


def _load_database_config(settings_file: str, name: str) -> Database:
    return choose_database(
        json.loads(Path(settings_file).read_text(encoding="utf-8")), name
    )
