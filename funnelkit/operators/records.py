"""Helpers for unioning and repartitioning DataFrames and deduplicating change logs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.sizing import estimate_task_count


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, rows: acc.unionByName(rows, allowMissingColumns=True), dfs
    )


def repartition_by_keys(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` into the session's shuffle partition count, regardless of data size.

    Spark coalesces partitions by compressed size, which is a poor guide for a step that widens
    rows considerably or is expensive per row. ``at_least`` sets the minimum number of
    partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(num_partitions, at_least), *keys)


def aggregate_duplicates(
    rows: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation within each ``key``, where most keys have one or two rows.

    Map-side aggregation saves little on such data and makes each task hold its entire input.
    A large table is therefore shuffled first, with a task count that scales with its file size.
    Only hot keys, which are detected by eager sampling, are aggregated map-side.
    """
    num_tasks = estimate_task_count(rows)
    if num_tasks <= 1:
        return agg_fn(rows)
    hot_keys = HotKeys(rows, [key])
    non_skewed = agg_fn(
        repartition_by_keys(
            hot_keys.outside(rows) if hot_keys else rows, key, at_least=num_tasks
        )
    )
    return (
        union_by_name([non_skewed, agg_fn(hot_keys.among(rows))])
        if hot_keys
        else non_skewed
    )


def latest_version(rows: DataFrame, key: str, version: str = "version") -> DataFrame:
    """Return the highest-version record for each key, preserving its nulls.

    Rows with the same key and version must be exact duplicates. Aggregating per column lets Spark
    use hash aggregation for numbers and timestamps, so convert strings to flags first if possible.
    """
    value_cols = [name for name in rows.columns if name not in (key, version)]
    return rows.groupBy(key).agg(
        F.max(version).alias(version),
        *[F.max_by(name, version).alias(name) for name in value_cols],
    )
