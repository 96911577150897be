"""Validate raw extracts and write them to a staging area that accounts for every input row."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null
from funnelkit.functions.dates import day_of
from funnelkit.funnel.events import (
    RECORD_ID_COLUMNS,
    REDELIVERED_TABLES,
    VERSIONED_TABLES,
)
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.session import run_concurrently
from funnelkit.sources.store import Store, repartition_for_write
from funnelkit.sources.tables import ROW_TAG, SCHEMAS, Tables, with_row_tags

# The event time column that determines each extract's month partition.
EVENT_TIME_COLUMNS = {
    "interviews": "booked_at",
    "matchings": "requested_at",
    "proposals": "judged_at",
    "negotiations": "set_at",
    "deals": "closed_at",
    "outreach": "created_at",
}
STAGED = "staged"
QUARANTINE = "quarantine"
QUARANTINED_OUTCOMES = ("repeat", "superseded")


def event_month(extract: str) -> Column:
    """Return a row's month partition, such as ``2026-07``, or ``none`` if it has no event time."""
    month = F.substring_index(
        day_of(EVENT_TIME_COLUMNS[extract]).cast("string"), "-", 2
    )
    return F.coalesce(month, F.lit("none")).alias("event_month")


def with_outcomes(tables: Mapping[str, DataFrame], extract: str) -> DataFrame:
    """Add ``outcome``, ``area`` and ``event_month`` columns to every input row.

    Outcomes are computed by aggregating only the key columns and joining the results back, so a
    record with millions of duplicates or versions never ends up in one task. The full rows are
    joined only once, to the validation failures.
    """
    tagged_df = with_row_tags(tables[extract])
    id_col = RECORD_ID_COLUMNS[extract]

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return salted_join(
            df,
            lookup_df,
            join_keys,
            "left",
            spread_by=[ROW_TAG],
            hot=HotKeys(tagged_df, join_keys),
        )

    df, checks = tagged_df, {}
    if extract in REDELIVERED_TABLES:
        dedup_keys = [id_col, "version"] if extract in VERSIONED_TABLES else [id_col]
        key_stats_df = tagged_df.groupBy(*dedup_keys).agg(
            F.min(ROW_TAG).alias("kept"), F.count("*").alias("n")
        )
        df = join_lookup(df, key_stats_df.filter("n > 1").drop("n"), dedup_keys)
        checks["repeat"] = F.col(ROW_TAG) != F.col("kept")
    if extract in VERSIONED_TABLES:
        max_versions_df = tagged_df.groupBy(id_col).agg(
            F.max("version").alias("highest")
        )
        df = join_lookup(df, max_versions_df, [id_col])
        checks["superseded"] = F.col("version") < F.col("highest")
    df = join_lookup(df, _get_listed_agents(tables["staff"]), ["agent_id"])

    failed_check = _first_failed_check(checks | _row_level_checks(extract)).alias(
        "finding"
    )
    failures_df = df.select(id_col, ROW_TAG, failed_check).dropna(subset="finding")
    classified_df = tagged_df.join(failures_df, [id_col, ROW_TAG], "left")
    return classified_df.select(
        *tables[extract].columns, *_staging_columns(extract, F.col("finding"))
    )


def with_outcomes_single_shuffle(
    tables: Mapping[str, DataFrame],
    extract: str,
    hot_agents: HotKeys | Literal[False] | None = None,
    by_id_range: bool = True,
) -> DataFrame:
    """Return the same rows as :func:`with_outcomes`, using at most one shuffle by record id.

    This is much cheaper, but one task receives all duplicates and versions of a record, so it only
    suits extracts without hot ids. Columns the caller does not read are pruned before the shuffle.

    Range partitioning (``by_id_range``) gives each task few months, and so few output files, but
    costs an extra scan to choose the range bounds. The rows are also sampled to detect
    ``hot_agents``, unless those are provided or disabled with False.
    """
    id_col, checks = RECORD_ID_COLUMNS[extract], {}
    agents_df = _get_listed_agents(tables["staff"])
    df = salted_join(
        tables[extract],
        agents_df,
        ["agent_id"],
        "left",
        spread_by=[id_col],
        hot=hot_agents,
    )
    if extract in REDELIVERED_TABLES:
        dedup_keys = [id_col, "version"] if extract in VERSIONED_TABLES else [id_col]
        dedup_window = Window.partitionBy(*dedup_keys).orderBy(
            EVENT_TIME_COLUMNS[extract], "agent_id"
        )
        df = df.repartitionByRange(id_col) if by_id_range else df.repartition(id_col)
        df = df.withColumn("copy", F.row_number().over(dedup_window))
        checks["repeat"] = all_not_null(*dedup_keys) & (F.col("copy") > 1)
    if extract in VERSIONED_TABLES:
        df = df.withColumn("highest", F.max("version").over(Window.partitionBy(id_col)))
        checks["superseded"] = F.col("version") < F.col("highest")
    failed_check = F.when(
        all_not_null(id_col), _first_failed_check(checks | _row_level_checks(extract))
    )
    return df.select(*tables[extract].columns, *_staging_columns(extract, failed_check))


def _get_listed_agents(staff: DataFrame) -> DataFrame:
    return staff.select("agent_id", F.lit(True).alias("listed")).distinct()


def _row_level_checks(extract: str) -> dict[str, Column]:
    return {
        "undated": F.col(EVENT_TIME_COLUMNS[extract]).isNull(),
        "unknown_agent": F.col("agent_id").isNotNull() & F.col("listed").isNull(),
    }


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(has_failed, name) for name, has_failed in checks.items()]
    )


def _staging_columns(extract: str, failed_check: Column) -> list[Column]:
    outcome = F.coalesce(failed_check, F.lit("clean"))
    area = F.when(outcome.isin(*QUARANTINED_OUTCOMES), QUARANTINE).otherwise(STAGED)
    return [outcome.alias("outcome"), area.alias("area"), event_month(extract)]


def read_staged(store: Store, extract: str, area: str = STAGED) -> DataFrame:
    """Read an extract's staged or quarantined rows. Filters on ``event_month`` prune partitions."""
    schema = f"{SCHEMAS[extract]}, outcome string, area string, event_month string"
    return (
        store.read(f"staging/{extract}", schema)
        .filter(F.col("area") == area)
        .drop("area")
    )


def stage_funnel_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the six extracts by month, quarantining duplicate and superseded rows.

    Each extract's ``area=staged`` and ``area=quarantine`` partitions come from a single write, so
    they stay consistent. Returns row counts by table, outcome and month, read back from the output.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    # Validate every schema before the first write, so a bad extract leaves staging unchanged.
    classified_dfs = run_concurrently(
        spark, lambda extract: with_outcomes(tables, extract), EVENT_TIME_COLUMNS
    )

    def stage_extract(extract_and_df: tuple[str, DataFrame]) -> DataFrame:
        extract, df = extract_and_df
        partition_cols = ["area", "event_month"]
        stored_df = store.replace(
            f"staging/{extract}",
            repartition_for_write(df, *partition_cols),
            partition_cols,
        )
        return stored_df.select(
            F.lit(extract).alias("table_name"), "outcome", "event_month"
        )

    return (
        union_by_name(
            run_concurrently(
                spark, stage_extract, zip(EVENT_TIME_COLUMNS, classified_dfs)
            )
        )
        .groupBy("table_name", "outcome", "event_month")
        .agg(F.count("*").alias("row_count"))
    )
