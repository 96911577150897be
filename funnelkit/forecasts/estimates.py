"""Approximate distinct counts and quantiles from sketches, which use bounded memory for any group size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null
from funnelkit.functions.dates import hours_between, quarter_start
from funnelkit.funnel.events import get_current_records
from funnelkit.funnel.kpis import CASES, HELD
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.sources.tables import Tables

# 2**14 HLL registers give a standard error of 0.8%; small groups are stored exactly in far less space.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def approx_outreach_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct candidates reached by each company's offers.

    One HyperLogLog sketch is built per company and quarter. These sketches are merged for the
    per-company, per-quarter and overall estimates.
    """
    keys = ["company_id", "quarter_start"]
    level = F.lit(["company_quarter", "company", "quarter", "all"])[F.grouping_id()]
    return (
        Tables(spark, data_dir)["outreach"]
        .filter(all_not_null("candidate_id", "company_id", "created_at"))
        .withColumn("quarter_start", quarter_start("created_at"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("candidate_id", _SKETCH_BITS).alias("sketch"),
        )
        .cube(*keys)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
        .select(
            "level", *keys, "row_count", F.least("reach", "row_count").alias("reach")
        )
    )


def compute_stage_durations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per completed ``step``, with its duration in ``hours`` and the quarter it ended in."""
    negotiations = tables["negotiations"]
    interviews = (
        tables["interviews"]
        .filter(HELD.counts())
        .withColumnRenamed("booked_at", "started_at")
    )

    proposals = get_current_records(
        "proposals", tables["proposals"], "matching_id", "judged_at"
    )
    outcomes = [
        _with_step_columns("matching_to_judgement", proposals, "judged_at"),
        _with_step_columns(
            "matching_to_setting", negotiations.filter(CASES.counts()), "set_at"
        ),
    ]
    requested_at = F.col("requested_at").alias("started_at")
    matching_steps = salted_join(
        union_by_name(outcomes),
        get_current_records("matchings", tables["matchings"], requested_at),
        ["matching_id"],
        spread_by=["proposal_id", "setting_id"],
        hot=HotKeys(
            union_by_name([tables["proposals"], negotiations]), ["matching_id"]
        ),
    )
    setting_steps = salted_join(
        _with_step_columns("setting_to_deal", tables["deals"], "closed_at"),
        negotiations.select("setting_id", F.col("set_at").alias("started_at")),
        ["setting_id"],
        spread_by=["deal_id"],
    )
    return (
        union_by_name(
            [
                _with_step_columns("booked_to_held", interviews, "held_at"),
                matching_steps,
                setting_steps,
            ]
        )
        .filter(F.col("ended_at") >= F.col("started_at"))
        .select(
            "step",
            quarter_start("ended_at").alias("quarter_start"),
            hours_between("started_at", "ended_at").alias("hours"),
        )
    )


def approx_stage_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lead times between funnel stages, per quarter."""
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx("hours", fractions, _QUANTILE_ACCURACY)
    return (
        compute_stage_durations(Tables(spark, data_dir))
        .groupBy("step", "quarter_start")
        .agg(
            F.count("*").alias("durations"),
            *[
                quantiles[i].alias(f"p{percentile}_hours")
                for i, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def _with_step_columns(step_name: str, df: DataFrame, end_col: str) -> DataFrame:
    return df.withColumns({"step": F.lit(step_name), "ended_at": F.col(end_col)})
