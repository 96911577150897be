"""Maintain a table of one acquisition channel's candidates and their funnel progress."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, total
from funnelkit.funnel.codes import ADS
from funnelkit.funnel.events import get_current_records
from funnelkit.funnel.kpis import HELD, IS_VALID
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

CANDIDATE_TABLE = "channel_candidates"

# Maps each stage to the count column that shows it was reached, furthest stage first.
_STAGES = {
    "deal": "deals",
    "setting": "settings",
    "matching": "matchings",
    "interview": "interviews",
}


def compute_candidate_progress(
    tables: Mapping[str, DataFrame], channel: str
) -> DataFrame:
    """Return one row per candidate with a ``channel`` interview, aggregating all their records."""
    last_held = F.max(
        F.when(HELD.counts(), F.struct("held_at", "interview_id", "agent_id"))
    )
    candidates = (
        tables["interviews"]
        .filter(all_not_null("candidate_id"))
        .groupBy("candidate_id")
        .agg(
            F.min("booked_at").alias("first_booked_at"),
            last_held["held_at"].alias("last_held_at"),
            last_held["agent_id"].alias("last_agent_id"),
            F.count_if(HELD.counts()).alias("interviews"),
            F.bool_or(F.col("source") == channel).alias("in_channel"),
        )
        .filter("in_channel")
        .drop("in_channel")
    )
    outcome_records = [
        get_current_records("matchings", tables["matchings"], "candidate_id"),
        tables["negotiations"]
        .filter(IS_VALID.holds())
        .select("setting_id", "candidate_id"),
        tables["deals"].select("deal_id", "candidate_id", "points"),
    ]
    outcomes = (
        union_by_name(outcome_records)
        .groupBy("candidate_id")
        .agg(
            F.count("matching_id").alias("matchings"),
            F.count("setting_id").alias("settings"),
            F.count("deal_id").alias("deals"),
            total("points").alias("points"),
        )
    )
    reached_stages = [
        F.when(F.col(column) > 0, stage) for stage, column in _STAGES.items()
    ]
    return (
        candidates.join(outcomes, "candidate_id", "left")
        .fillna(0, ["matchings", "settings", "deals", "points"])
        .withColumn("furthest_stage", F.coalesce(*reached_stages, F.lit("booked")))
    )


def channel_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    channel: str = ADS,
) -> DataFrame:
    """Refresh the table of a channel's candidates and the furthest stage each has reached.

    A new table version is written only when a candidate is added, updated or removed, so
    consumers can detect changes from the version alone.
    """
    store = Store(spark, out_dir)
    current = compute_candidate_progress(Tables(spark, data_dir), channel)
    if store.has(CANDIDATE_TABLE):
        stored = store.read(CANDIDATE_TABLE)
        current = checkpoint(current)
        if _find_changed_candidates(stored, current).isEmpty():
            return stored
    return store.replace(CANDIDATE_TABLE, current)


def _find_changed_candidates(stored: DataFrame, current: DataFrame) -> DataFrame:
    before = stored.select("candidate_id", F.struct("*").alias("before"))
    after = current.select("candidate_id", F.struct("*").alias("after"))
    joined = before.join(after, "candidate_id", "full")
    return joined.filter(~F.col("before").eqNullSafe(F.col("after")))
