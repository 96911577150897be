"""Materialize the table of 13 weekly funnel counts per agent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelkit.funnel.kpis import WEEKLY_KPIS, Kpi
from funnelkit.funnel.weeks import count_weekly, build_weekly_events
from funnelkit.sources.store import Store, repartition_for_write
from funnelkit.sources.tables import Tables

KPI_TABLE = "weekly_kpis"


def kpi_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kpis: Sequence[Kpi] = WEEKLY_KPIS,
) -> DataFrame:
    """Rebuild the table of weekly funnel counts per agent, partitioned by month.

    The whole table is overwritten, so reruns are idempotent, and both partial output from
    interrupted runs and partitions that no longer have rows are removed.
    """
    counts_df = repartition_for_write(
        count_weekly(build_weekly_events(Tables(spark, data_dir), kpis)), "month_start"
    )
    return Store(spark, out_dir).replace(
        KPI_TABLE, counts_df, partition_by=["month_start"]
    )
