"""Compute totals and breakdowns from a single definition of each measure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide
from funnelkit.operators.periods import join_periods

# Label for total rows in the breakdown column.
ALL = "all"


@dataclass(frozen=True)
class Measure:
    """An aggregate expression and its default value for periods with no rows."""

    aggregate: Column
    when_idle: object = 0


def aggregate_with_totals(
    df: DataFrame, keys: Sequence[str], by: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate per ``keys``, both in total and per value of ``by``, in a single pass.

    ``is_total`` marks the total rows, so a real value named ``all`` cannot be mistaken for one.
    """
    grouped = df.groupingSets([[*keys, by], list(keys)], *keys, by).agg(
        (F.grouping(by) == 1).alias("is_total"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    label = F.when(F.col("is_total"), ALL).otherwise(F.col(by))
    return grouped.select(*keys, "is_total", label.alias(by), *aggregates)


def evaluate_metrics(
    facts: DataFrame,
    time: str,
    periods: DataFrame,
    measures: Mapping[str, Measure],
    ratios: Mapping[str, tuple[str, str]],
    by: str,
) -> DataFrame:
    """Evaluate ``measures`` for every period, in total and per value of ``by``.

    Periods may overlap, and each gets a total row even if it is empty. Each of ``ratios`` names a
    numerator and a denominator measure; ratios are computed after aggregation, never averaged.
    """
    date_ranges = periods.select("period_id", "start_date", "end_date")
    aggregates = {name: measure.aggregate for name, measure in measures.items()}
    aggregated = aggregate_with_totals(
        join_periods(facts, time, date_ranges), ["period_id"], by, aggregates
    )

    def default_if_empty(name: str, default: object) -> Column:
        return (
            F.when(F.col("is_total").isNull(), F.lit(default))
            .otherwise(F.col(name))
            .alias(name)
        )

    return (
        date_ranges.join(aggregated, "period_id", "left")
        .select(
            "period_id",
            default_if_empty("is_total", True),
            default_if_empty(by, ALL),
            *[
                default_if_empty(name, measure.when_idle)
                for name, measure in measures.items()
            ],
        )
        .withColumns(
            {name: safe_divide(*operands) for name, operands in ratios.items()}
        )
    )
