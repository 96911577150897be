"""Attribute outcomes to their originating interviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelkit.funnel.kpis import HELD
from funnelkit.operators.joins import as_of_join


def with_origin_interview(
    outcomes: DataFrame, time_column: str, interviews: DataFrame, *columns: str
) -> DataFrame:
    """Add ``origin``: the candidate's latest held interview at or before ``time_column``, or null.

    The struct contains ``held_at``, ``interview_id`` and any additional ``columns``. Ties are broken
    by the highest id, and the lookback is unbounded.
    """
    order_by = ["held_at", "interview_id"]
    held_interviews = interviews.filter(HELD.counts()).select(
        "candidate_id", *order_by, *columns
    )
    joined = as_of_join(
        outcomes, held_interviews, ["candidate_id"], time_column, order_by
    )
    return joined.withColumnRenamed("found", "origin").drop("found_count")
