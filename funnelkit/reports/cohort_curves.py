"""Conversion curves for interview cohorts, adjusted for the shorter follow-up of recent cohorts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, explode_rows
from funnelkit.functions.dates import on_or_before_day, days_between, quarter_start
from funnelkit.funnel.events import kpi_events, source_label
from funnelkit.funnel.kpis import CASES, DEALS, HELD
from funnelkit.operators.running import running
from funnelkit.operators.survival import kaplan_meier
from funnelkit.sources.tables import Tables

OUTCOMES = (CASES.named("setting"), DEALS.named("deal"))


def attribute_interview_outcomes(
    tables: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return one row per held interview and ``outcome``, with ``has_converted`` and its ``day``.

    An outcome is attributed to the candidate's latest interview at or before it. An interview
    without one is censored at the candidate's next interview, or else at ``as_of``. A single pass
    over each candidate's timeline finds both, even when rows are heavily skewed to one candidate.
    """
    events = (
        kpi_events(tables, [HELD, *OUTCOMES], ["candidate_id", "source"])
        .filter(all_not_null("candidate_id") & on_or_before_day("event_at", as_of))
        .withColumn("is_outcome", F.col("kpi") != HELD.name)
    )
    current_interview = F.when(
        ~F.col("is_outcome"), F.struct("event_at", "record_id", source_label())
    )
    timeline = running(
        events,
        ["candidate_id"],
        ["event_at", "is_outcome", "record_id"],
        maxima={"earlier": current_interview},
        include_current=False,
    )
    # Attribute each event to the preceding interview, and emit a placeholder row per interview.
    attribution_rows = explode_rows(
        [
            {
                "interview": F.col("earlier"),
                "kpi": F.col("kpi"),
                "at": F.col("event_at"),
            },
            {"interview": current_interview, "kpi": None, "at": None},
        ]
    )
    first_event_times = [
        F.min(F.when(F.col("kpi") == kpi.name, F.col("at"))).alias(kpi.name)
        for kpi in (HELD, *OUTCOMES)
    ]
    held_at = F.col("interview.event_at")
    censored_at = F.coalesce(HELD.name, F.lit(as_of))
    outcome_rows = explode_rows(
        {
            "outcome": outcome.name,
            "has_converted": all_not_null(outcome.name),
            "day": days_between(held_at, F.coalesce(outcome.name, censored_at)),
        }
        for outcome in OUTCOMES
    )
    return (
        timeline.select(attribution_rows)
        .filter(all_not_null("interview"))
        .groupBy("interview")
        .agg(*first_event_times)
        .select(
            F.col("interview.record_id").alias("interview_id"),
            quarter_start(held_at).alias("cohort_start"),
            "interview.source",
            outcome_rows,
        )
    )


def cohort_conversion_curves(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2026, 9, 30)
) -> DataFrame:
    """Estimate the share of each cohort's interviews that reach a setting, or a deal, by each day.

    A naive cohort rate understates the latest quarter, whose interviews have had little time to
    convert. Here an open interview is censored, so it counts only for the days it was observed.
    """
    interviews = attribute_interview_outcomes(Tables(spark, data_dir), as_of)
    return kaplan_meier(
        interviews, ["cohort_start", "source", "outcome"], "day", "has_converted"
    )
