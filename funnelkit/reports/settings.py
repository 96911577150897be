"""Settings reports by candidate, company, origin, sides and outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import (
    min_struct,
    is_true,
    fill_blank,
    all_not_null,
    safe_divide,
    explode_rows,
    total,
)
from funnelkit.functions.dates import day_of, days_between, quarter_index, quarter_start
from funnelkit.funnel.codes import ADS, UNKNOWN
from funnelkit.funnel.kpis import (
    CASES,
    IS_NEW_CASE,
    IS_RENEGOTIATION,
    NOT_RENEGOTIATION,
)
from funnelkit.funnel.origins import with_origin_interview
from funnelkit.operators.metrics import Measure, evaluate_metrics
from funnelkit.sources.tables import Tables

# Keyed by the number of quarters from the interview to the setting.
_ORIGIN_QUARTER_LABELS = {0: "this_quarter", 1: "last_quarter", 2: "two_back"}
# Indexed by the number of parties (0 to 2) that the firm represents.
_SIDES_CLASSES = ["none", "one_sided", "two_sided"]


def _read_cases_with_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = Tables(spark, data_dir)["negotiations"].filter(CASES.counts())
    return cases.withColumn("quarter_start", quarter_start("set_at"))


def settings_person_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate and quarter, with the case count and earliest setting."""
    first_setting = min_struct(
        "set_at",
        "setting_id",
        "source",
        NOT_RENEGOTIATION.holds().alias("is_new"),
        is_true(F.col("sides") == 1).alias("one_sided"),
        is_true(quarter_start("interview_at") == F.col("quarter_start")).alias(
            "same_quarter"
        ),
    )
    output_fields = (
        "setting_id",
        "set_at",
        "source",
        "is_new",
        "one_sided",
        "same_quarter",
    )
    return (
        _read_cases_with_quarter(spark, data_dir)
        .filter(all_not_null("candidate_id"))
        .groupBy("candidate_id", "quarter_start")
        .agg(F.count("*").alias("cases"), first_setting.alias("first"))
        .select(
            "candidate_id",
            "quarter_start",
            "cases",
            *[f"first.{name}" for name in output_fields],
        )
    )


def settings_company_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and quarter, with its counts and earliest setting."""
    group_keys = ["company_id", "quarter_start"]
    first_setting = min_struct("set_at", "setting_id", "source", "company_agent_id")
    first_quarter = F.min("quarter_start").over(Window.partitionBy("company_id"))
    return (
        _read_cases_with_quarter(spark, data_dir)
        .filter(all_not_null("company_id"))
        .groupBy(*group_keys)
        .agg(
            first_setting.alias("first"),
            F.count("*").alias("cases"),
            F.count_distinct("candidate_id").alias("candidates"),
        )
        .select(
            *group_keys,
            *[
                f"first.{name}"
                for name in ("setting_id", "set_at", "source", "company_agent_id")
            ],
            "cases",
            "candidates",
            (F.col("quarter_start") == first_quarter).alias("first_quarter"),
        )
    )


def company_development_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate companies, settings and resulting deals by quarter and lead source.

    Each company is attributed to the lead source of its first-ever setting. Deals are attributed
    to the quarter of their setting, regardless of close date.
    """
    deals_per_setting = (
        Tables(spark, data_dir)["deals"]
        .groupBy("setting_id")
        .agg(F.count("*").alias("deals"), F.sum("points").alias("points"))
    )
    per_company_quarter = (
        _read_cases_with_quarter(spark, data_dir)
        .filter(all_not_null("company_id"))
        .join(deals_per_setting, "setting_id", "left")
        .groupBy("company_id", "quarter_start")
        .agg(
            min_struct("set_at", "setting_id", "lead_source").alias("first"),
            F.count("*").alias("cases"),
            F.sum("deals").alias("deals"),
            F.sum("points").alias("points"),
        )
        .withColumn("won", F.min("first").over(Window.partitionBy("company_id")))
    )
    return (
        per_company_quarter.groupBy(
            "quarter_start", fill_blank("won.lead_source", UNKNOWN).alias("lead_source")
        )
        .agg(
            F.sum("cases").alias("cases"),
            F.count("*").alias("companies"),
            F.count_if(F.col("first.setting_id") == F.col("won.setting_id")).alias(
                "new_companies"
            ),
            total("deals").alias("deals"),
            total("points").alias("points"),
        )
        .withColumn("points_per_company", safe_divide("points", "companies"))
    )


def attach_origin_interview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each setting to its origin interview and validate the manually entered date."""
    tables = Tables(spark, data_dir)
    settings = tables["negotiations"].select(
        "setting_id", "candidate_id", "set_at", "interview_at"
    )
    date_match_status = (
        F.when(F.col("origin").isNull(), "no_origin")
        .when(F.col("interview_at").isNull(), "missing")
        .when(day_of("interview_at") == day_of("origin.held_at"), "same")
        .otherwise("differs")
    )
    return with_origin_interview(settings, "set_at", tables["interviews"]).select(
        "setting_id",
        "origin.interview_id",
        "origin.held_at",
        days_between("origin.held_at", "set_at").alias("days_since"),
        date_match_status.alias("typed_date"),
    )


def settings_by_origin_quarter(
    spark: SparkSession, data_dir: str, *, channel: str = ADS
) -> DataFrame:
    """Count a channel's new and renegotiated settings by the quarter of their interview."""
    kind_filters = {
        "new": IS_NEW_CASE.holds(),
        "renegotiation": IS_RENEGOTIATION.holds(),
    }
    quarters_ago = quarter_index("set_at") - quarter_index("interview_at")
    known_origins = [
        F.when(quarters_ago == lag, label)
        for lag, label in _ORIGIN_QUARTER_LABELS.items()
    ]
    segments = [
        (kind, origin)
        for kind in kind_filters
        for origin in (*_ORIGIN_QUARTER_LABELS.values(), UNKNOWN)
    ]
    counts = [
        F.count_if(kind_filters[kind] & (F.col("origin") == origin))
        for kind, origin in segments
    ]
    return (
        _read_cases_with_quarter(spark, data_dir)
        .filter(
            (F.col("source") == channel)
            & (kind_filters["new"] | kind_filters["renegotiation"])
        )
        .withColumn("origin", F.coalesce(*known_origins, F.lit(UNKNOWN)))
        .groupBy("quarter_start")
        .agg(F.array(*counts).alias("counts"))
        .select(
            "quarter_start",
            explode_rows(
                {"kind_class": kind, "origin": origin, "cases": F.col("counts")[index]}
                for index, (kind, origin) in enumerate(segments)
            ),
        )
    )


def classify_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify settings as one- or two-sided by assigned agents, and validate the manual flag."""
    party_count = sum(
        F.isnotnull(agent_col).cast("int")
        for agent_col in ("agent_id", "company_agent_id")
    )
    quarter_cases = F.sum("cases").over(Window.partitionBy("quarter_start"))
    return (
        _read_cases_with_quarter(spark, data_dir)
        .groupBy(
            "quarter_start", F.lit(_SIDES_CLASSES)[party_count].alias("sides_class")
        )
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("sides").isNull()).alias("flag_missing"),
            F.count_if(F.col("sides") != party_count).alias("flag_differs"),
        )
        .withColumn("share", safe_divide("cases", quarter_cases))
    )


def custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute setting counts, distinct counts and ratios by period (including campaigns) and grade.

    For other facts, measures or dimensions, call :func:`evaluate_metrics` the same way.
    """
    tables = Tables(spark, data_dir)
    cases = tables["negotiations"].filter(CASES.counts())
    return evaluate_metrics(
        cases.withColumn("grade", fill_blank("grade", UNKNOWN)),
        time="set_at",
        periods=tables["report_periods"].filter(F.col("kind") != "holiday"),
        measures={
            "cases": Measure(F.count("*")),
            "two_sided": Measure(F.count_if(F.col("sides") == 2)),
            "candidates": Measure(F.count_distinct("candidate_id")),
            "companies": Measure(F.count_distinct("company_id")),
        },
        ratios={
            "two_sided_share": ("two_sided", "cases"),
            "cases_per_candidate": ("cases", "candidates"),
        },
        by="grade",
    )
