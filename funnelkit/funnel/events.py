"""Build KPI events from raw extracts, deduplicating rows and keeping the latest versions."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import ColumnOrName, fill_blank, all_not_null
from funnelkit.functions.criteria import all_of
from funnelkit.funnel.codes import UNKNOWN
from funnelkit.funnel.kpis import Kpi
from funnelkit.operators.records import (
    aggregate_duplicates,
    latest_version,
    union_by_name,
)

RECORD_ID_COLUMNS = {
    "interviews": "interview_id",
    "matchings": "matching_id",
    "proposals": "proposal_id",
    "negotiations": "setting_id",
    "deals": "deal_id",
    "outreach": "outreach_id",
}
# Redelivered tables may contain exact duplicate rows; versioned tables are change logs.
REDELIVERED_TABLES = frozenset({"matchings", "proposals", "outreach"})
VERSIONED_TABLES = frozenset({"proposals"})


def get_current_records(table: str, df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per record, with its id and the current values of ``columns``.

    Columns are projected before deduplication to reduce shuffle size. Tables that need no
    deduplication are not shuffled.
    """
    id_column = RECORD_ID_COLUMNS[table]
    if table in VERSIONED_TABLES:
        versions = df.select(id_column, "version", *columns)
        get_latest = partial(latest_version, key=id_column)
        return aggregate_duplicates(versions, id_column, get_latest).drop("version")
    records = df.select(id_column, *columns)
    if table in REDELIVERED_TABLES:
        return aggregate_duplicates(
            records, id_column, lambda duplicates: duplicates.distinct()
        )
    return records


def kpi_events(
    tables: Mapping[str, DataFrame],
    kpis: Sequence[Kpi],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one event per KPI and qualifying record.

    The output has ``kpi``, ``record_id``, ``event_at`` and ``extra_columns``. Each table is scanned
    once, regardless of how many KPIs use it. An extra column is null for tables that lack it.
    """
    events = []
    for table in dict.fromkeys(kpi.table for kpi in kpis):
        table_kpis = [kpi for kpi in kpis if kpi.table == table]
        df = tables[table]
        present_columns = [name for name in extra_columns if name in df.columns]
        if table not in VERSIONED_TABLES:
            # Filtering a change log before deduplication could select a superseded version.
            df = df.filter(reduce(operator.or_, [kpi.counts() for kpi in table_kpis]))
        records = get_current_records(
            table, df, *present_columns, *event_time_columns(table_kpis)
        )
        renamed = records.withColumnRenamed(RECORD_ID_COLUMNS[table], "record_id")
        events.append(unpivot_event_times(renamed, table_kpis))
    return union_by_name(events)


def event_time_columns(kpis: Sequence[Kpi]) -> list[Column]:
    """Return an event time column named after each KPI, null where its criteria are not met."""
    return [
        F.when(all_of(kpi.criteria), F.col(kpi.time)).alias(kpi.name) for kpi in kpis
    ]


def unpivot_event_times(records: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    """Unpivot the :func:`event_time_columns` into ``kpi`` and ``event_at``, dropping nulls."""
    kpi_names = [kpi.name for kpi in kpis]
    id_columns = [name for name in records.columns if name not in kpi_names]
    return records.unpivot(id_columns, kpi_names, "kpi", "event_at").filter(
        all_not_null("event_at")
    )


def count_of(kpi: Kpi) -> Column:
    """Return an aggregate that counts the events of ``kpi``, aliased to the KPI's name."""
    return F.count_if(F.col("kpi") == kpi.name).alias(kpi.name)


def source_label() -> Column:
    """Return the acquisition channel column, with blanks replaced by ``UNKNOWN``."""
    return fill_blank("source", UNKNOWN).alias("source")
