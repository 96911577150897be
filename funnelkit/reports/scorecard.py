"""The quarterly productivity scorecard, in total and per acquisition channel."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import (
    typed_literal,
    min_struct,
    all_not_null,
    safe_divide,
    total,
)
from funnelkit.functions.criteria import all_of
from funnelkit.functions.dates import day_of
from funnelkit.funnel.codes import AGENT_ROLE_PREFIX, DEFAULT_AS_OF, SOURCES, TOTAL
from funnelkit.funnel.events import event_time_columns, unpivot_event_times
from funnelkit.funnel.kpis import BOOKED, CASES, DEALS, HEADLINE_CRITERIA, HELD, Kpi
from funnelkit.funnel.staff import has_role_prefix
from funnelkit.operators.business_days import quarter_ordinal_on, with_quarter_ordinal
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.operators.periods import explode_period_days, filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.reports.scorecard_rows import (
    AVERAGE_SALARY,
    HEADCOUNT,
    PLACEHOLDER_ROWS,
    SCORECARD_ROWS,
    ScorecardRow,
)
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

FIGURES_TABLE = "scorecard_figures"
LAYOUT_TABLE = "scorecard"

# All columns referenced by the scorecard's criteria.
_ATTRIBUTE_COLUMNS = ["kind", "sides", "interviewed_in_period", "is_eligible"]


class Exclusions(StrEnum):
    """Scope of the filter that excludes part-time staff records and deals without a side.

    The published scorecard filters only the total block's headline cases and deals, so its source
    blocks do not sum to the total. ``EVERYWHERE`` produces mutually consistent figures.
    """

    TOTAL_HEADLINES = "total_headlines"
    ALL_HEADLINES = "all_headlines"
    EVERYWHERE = "everywhere"


# Optional per-block flag columns that control whether exclusions apply to each headline count.
STRICT_FLAGS = {headline: f"{headline}_are_strict" for headline in HEADLINE_CRITERIA}
_FIGURE_COLUMNS = [row.name for row in SCORECARD_ROWS if row not in PLACEHOLDER_ROWS]


def scorecard_figures(
    tables: Mapping[str, DataFrame],
    blocks: DataFrame,
    as_of: date | None,
    agent_roles: Sequence[str] = (AGENT_ROLE_PREFIX,),
    exclusions: Exclusions = Exclusions.TOTAL_HEADLINES,
) -> DataFrame:
    """Compute one column per KPI for each row of ``blocks``.

    ``blocks`` has distinct rows of ``period_id``, ``start_date``, ``end_date`` and ``block`` (a
    source, or ``total``). If ``as_of`` is set, every quarter is cut off at that date's business-day
    ordinal. ``agent_roles`` lists the role prefixes included in the headcount.
    Columns named in :data:`STRICT_FLAGS` override ``exclusions`` per block and are passed through.
    """
    periods = blocks.select("period_id", "start_date", "end_date").distinct()
    period_days = explode_period_days(periods)
    if as_of is not None:
        calendar = tables["report_periods"]
        period_days = with_quarter_ordinal(
            period_days, "day", calendar, "ordinal"
        ).filter(F.col("ordinal") <= quarter_ordinal_on(as_of, calendar))
    source_block = F.nullif(F.col("source"), F.lit(TOTAL))
    count_rows = [row for row in SCORECARD_ROWS if row.population]
    block_aggregates = (
        _aggregate_population_counts(
            tables, broadcast_if_small(period_days), exclusions
        )
        .withColumn("block", F.explode(F.array(F.lit(TOTAL), source_block)))
        .groupBy("period_id", "block")
        .agg(
            *[
                total("records", _count_condition(row)).alias(row.name)
                for row in count_rows
            ],
            *[
                total("records", F.col("is_eligible") & _count_condition(row)).alias(
                    f"strict_{row.name}"
                )
                for row in count_rows
                if row.name in STRICT_FLAGS
            ],
            safe_divide(F.sum("salaries"), F.sum("salaried")).alias(AVERAGE_SALARY),
        )
    )
    flag_columns = [flag for flag in STRICT_FLAGS.values() if flag in blocks.columns]
    is_strict_by_default = (F.col("block") == TOTAL) | F.lit(
        exclusions is not Exclusions.TOTAL_HEADLINES
    )
    strict_counts = {
        name: F.when(
            F.col(flag) if flag in flag_columns else is_strict_by_default,
            F.col(f"strict_{name}"),
        )
        for name, flag in STRICT_FLAGS.items()
    }
    agents = tables["staff"].filter(has_role_prefix(agent_roles))
    return (
        blocks.join(block_aggregates, ["period_id", "block"], "left")
        .withColumns(
            {
                name: count.otherwise(F.col(name))
                for name, count in strict_counts.items()
            }
        )
        .fillna(0, [row.name for row in count_rows])
        .withColumn(HEADCOUNT, agents.select(F.count_distinct("agent_id")).scalar())
        .withColumns(
            {
                row.name: safe_divide(*row.ratio_of)
                for row in SCORECARD_ROWS
                if row.ratio_of
            }
        )
        .withColumn(HEADCOUNT, F.when(F.col("block") == TOTAL, F.col(HEADCOUNT)))
        .select("period_id", "block", *flag_columns, *_FIGURE_COLUMNS)
    )


def unpivot_kpis(figures: DataFrame) -> DataFrame:
    """Unpivot KPIs to long format: ``line``, ``kpi``, ``heading``, ``detail``, ``unit``, ``value``."""
    labels = [
        dict(
            line=line,
            kpi=row.name,
            heading=row.heading,
            detail=row.detail,
            unit=row.unit,
        )
        for line, row in enumerate(SCORECARD_ROWS, start=1)
    ]
    label_type = "array<struct<line int, kpi string, heading string, detail string, unit string>>"
    value_columns = [
        F.lit(None) if row in PLACEHOLDER_ROWS else row.name for row in SCORECARD_ROWS
    ]
    return (
        figures.withColumn("values", F.array(*value_columns))
        .drop(*_FIGURE_COLUMNS)
        .select("*", F.inline(typed_literal(labels, label_type)))
        .filter((F.col("block") == TOTAL) | (F.col("kpi") != HEADCOUNT))
        .withColumn("value", F.element_at("values", F.col("line")))
        .drop("values")
    )


def pivot_kpis_by_period(
    figures: DataFrame, period_ids: Sequence[str], sources: Sequence[str]
) -> DataFrame:
    """Pivot KPIs by period for display; ``position`` orders the total block, then each source."""
    block_index = F.array_position(F.lit([TOTAL, *sources]), F.col("block")) - 1
    position = block_index * (len(SCORECARD_ROWS) - 1) + F.col("line")
    return (
        unpivot_kpis(figures)
        .groupBy(
            position.alias("position"), "block", "kpi", "heading", "detail", "unit"
        )
        .pivot("period_id", list(period_ids))
        .max("value")
        .sortWithinPartitions("position")
    )


def productivity_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = DEFAULT_AS_OF,
    agent_roles: Sequence[str] = (AGENT_ROLE_PREFIX,),
    sources: Sequence[str] = SOURCES,
    exclusions: Exclusions = Exclusions.TOTAL_HEADLINES,
) -> DataFrame:
    """Write the quarterly scorecard, with every quarter cut off at the same business day.

    Returns one row per quarter and block, and also writes a pivoted table with KPIs as rows and
    quarters as columns. If ``as_of`` is ``None``, full quarters are included.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    quarters = filter_periods(tables["report_periods"], "quarter")
    blocks = quarters.withColumn("block", F.explode(F.lit([TOTAL, *sources])))
    figures = scorecard_figures(
        tables, blocks, as_of, agent_roles, Exclusions(exclusions)
    )
    stored_figures = store.replace(FIGURES_TABLE, figures)
    period_ids = [
        period_id
        for _, period_id in sorted(quarters.select("start_date", "period_id").collect())
    ]
    store.replace(
        LAYOUT_TABLE, pivot_kpis_by_period(stored_figures, period_ids, sources)
    )
    return stored_figures


def _aggregate_population_counts(
    tables: Mapping[str, DataFrame], period_days: DataFrame, exclusions: Exclusions
) -> DataFrame:
    """Count records by period, source, population and attribute columns.

    Each table is scanned once, even if it feeds multiple populations.
    """

    def build_period_events(*kpis: Kpi) -> DataFrame:
        is_eligible = all_of(HEADLINE_CRITERIA.get(kpis[0].name, ()))
        records = tables[kpis[0].table].filter(
            reduce(operator.or_, [kpi.counts() for kpi in kpis])
        )
        if exclusions is Exclusions.EVERYWHERE:
            records = records.filter(is_eligible)
        timestamped_records = records.select(
            "*", is_eligible.alias("is_eligible"), *event_time_columns(kpis)
        )
        events = unpivot_event_times(timestamped_records, kpis).withColumnRenamed(
            "kpi", "population"
        )
        return events.join(period_days, day_of("event_at") == F.col("day"))

    # Deduplicate people and companies to their first case; group cases by source and attributes.
    interviewed_in_period = day_of("interview_at").between(
        F.col("start_date"), F.col("end_date")
    )
    population_keys = {
        "people": F.col("candidate_id"),
        "companies": F.col("company_id"),
        "cases": F.lit(0),
    }
    is_case = F.col("population") == CASES.name
    case_columns = ["set_at", "setting_id", "source"]
    case_populations = (
        build_period_events(CASES)
        .withColumns(
            {"interviewed_in_period": interviewed_in_period, **population_keys}
        )
        .unpivot(
            ["period_id", *case_columns, *_ATTRIBUTE_COLUMNS],
            list(population_keys),
            "population",
            "party_id",
        )
        .filter(all_not_null("party_id"))
        .withColumn("alike", F.when(is_case, F.struct("source", *_ATTRIBUTE_COLUMNS)))
        .groupBy("period_id", "population", "party_id", "alike")
        .agg(
            min_struct(*case_columns, *_ATTRIBUTE_COLUMNS).alias("first"),
            F.count("*").alias("cases"),
        )
        .select(
            "period_id",
            "population",
            "first.*",
            F.when(is_case, F.col("cases")).alias("n"),
        )
    )
    return (
        union_by_name(
            [
                build_period_events(BOOKED, HELD),
                case_populations,
                build_period_events(DEALS),
            ]
        )
        .groupBy("period_id", "source", "population", *_ATTRIBUTE_COLUMNS)
        .agg(
            F.sum(F.coalesce("n", F.lit(1))).alias("records"),
            F.sum("base_salary").alias("salaries"),
            F.count("base_salary").alias("salaried"),
        )
    )


def _count_condition(row: ScorecardRow) -> Column:
    in_population = F.col("population") == row.population
    return in_population & row.criterion.holds() if row.criterion else in_population
