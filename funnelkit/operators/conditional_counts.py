"""Compute many conditional counts over the same records in a single scan.

A spreadsheet scans its data once per formula and period. Here the records are first pre-aggregated
by only the fields that the queries reference, with timestamps bucketed at the queries' bounds.
Queries on the same fields share a *view* of those counts and join to it on their equality
predicates, so only the inequality predicates remain to be evaluated on the few matching rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import typed_literal, search_sorted, total
from funnelkit.functions.dates import day_of
from funnelkit.functions.formatting import format_time
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint

# Operators that compare a field's display text with ``text``, or its timestamp with ``bound``.
EQUALS = "equals"
DIFFERS = "differs"
FROM = "from"
BEFORE = "before"

_VIEW_KEYS = ["tab", "equal_fields", "other_fields", "time_fields"]
_MIN_TIME_BOUND = -(1 << 62)


def to_half_day_bound(time: Column) -> Column:
    """Encode a timestamp or date as a ``bound``: even for a day's first second, odd otherwise."""
    timestamp = time.cast("timestamp_ntz")
    is_after_midnight = (
        F.hour(timestamp) + F.minute(timestamp) + F.second(timestamp) > 0
    )
    return 2 * F.unix_date(day_of(time)).cast("long") + is_after_midnight.cast("int")


def count_where(queries: DataFrame, tabs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``count`` of matching records for each distinct ``tab`` and ``criteria`` pair.

    A criterion is a struct of a ``field`` of that tab, a ``test``, and its ``text`` or ``bound``.
    Nulls compare as empty strings, and only timestamps can satisfy a bound. ``queries`` is read
    more than once.
    """

    def filter_criteria(*operators: str) -> Column:
        return F.filter(
            "criteria", lambda criterion: criterion["test"].isin(*operators)
        )

    criteria_by_type = {
        "equal": filter_criteria(EQUALS),
        "other": filter_criteria(DIFFERS),
        "time": filter_criteria(FROM, BEFORE),
    }
    distinct_queries = checkpoint(
        queries.select("tab", "criteria")
        .distinct()
        .withColumns(criteria_by_type)
        .withColumns(
            {f"{name}_fields": F.col(f"{name}.field") for name in criteria_by_type}
        )
        .withColumn("equal_texts", F.col("equal.text"))
    )
    partial_counts = checkpoint(_pre_aggregate_counts(distinct_queries, tabs))
    views = (
        salted_join(
            partial_counts,
            distinct_queries.select(_VIEW_KEYS).distinct(),
            ["tab"],
            spread_by=["spread"],
        )
        .groupBy(
            *_VIEW_KEYS,
            F.expr("transform(equal_fields, field -> texts[field]) AS equal_texts"),
            F.expr("transform(other_fields, field -> texts[field]) AS other_texts"),
            F.expr("transform(time_fields, field -> times[field]) AS times"),
        )
        .agg(F.sum("records").alias("records"))
    )
    residual_predicate = F.expr(
        f"""forall(concat(
        zip_with(other, other_texts, (criterion, text) -> text != criterion.text),
        zip_with(time, times, (criterion, at) ->
            (at >= criterion.bound) <=> (criterion.test = '{FROM}'))), is_met -> is_met)"""
    )
    return (
        salted_join(
            distinct_queries,
            views,
            [*_VIEW_KEYS, "equal_texts"],
            "left",
            spread_by=["criteria"],
        )
        .groupBy("tab", "criteria")
        .agg(total("records", residual_predicate).alias("count"))
    )


def _pre_aggregate_counts(
    queries: DataFrame, tabs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count ``records`` per combination of the ``texts`` and bucketed ``times`` the queries use.

    Collects the referenced fields and their bounds (at most two per day) to the driver.
    """
    field_usage = (
        queries.select("tab", F.inline("criteria"))
        .groupBy("tab", "field")
        .agg(F.count("text") > 0, F.sort_array(F.collect_set("bound")))
        .collect()
    )

    def aggregate_tab(tab: str, records: DataFrame) -> DataFrame:
        texts = {}
        times = {}
        dtypes = dict(records.dtypes)
        for _, field, has_text_predicate, bounds in (
            usage for usage in field_usage if usage[0] == tab
        ):
            is_timestamp = dtypes[field] == "timestamp_ntz"
            if has_text_predicate:
                display_text = (
                    format_time(field) if is_timestamp else F.col(field).cast("string")
                )
                texts[field] = F.coalesce(display_text, F.lit(""))
            if bounds and is_timestamp:
                boundaries = typed_literal([_MIN_TIME_BOUND, *bounds], "array<long>")
                index = search_sorted(
                    boundaries, len(bounds) + 1, to_half_day_bound(F.col(field))
                )
                times[field] = F.get(boundaries, index - 1)
        grouped = records.groupBy(
            F.array(*texts.values()).cast("array<string>").alias("texts"),
            F.array(*times.values()).cast("array<long>").alias("times"),
        )
        return grouped.agg(F.count("*").alias("records")).select(
            F.lit(tab).alias("tab"),
            F.xxhash64("texts", "times").alias("spread"),
            F.map_from_arrays(
                typed_literal(list(texts), "array<string>"), "texts"
            ).alias("texts"),
            F.map_from_arrays(
                typed_literal(list(times), "array<string>"), "times"
            ).alias("times"),
            "records",
        )

    return union_by_name(aggregate_tab(tab, records) for tab, records in tabs.items())
