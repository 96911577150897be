"""Shared column helpers for null handling, sums, ratios and row selection."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a single literal from a list or dict of any size, which may contain dates and rows."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def all_not_null(*col_names: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, map(F.isnotnull, col_names))


def is_blank(value: ColumnOrName) -> Column:
    """Return true for null or an empty string. Whitespace is not considered blank."""
    return column(value).isNull() | (column(value).cast("string") == "")


def blank_to_null(value: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column(value), F.lit(""))


def fill_blank(value: ColumnOrName, fallback: str) -> Column:
    """Replace nulls and empty strings with ``fallback``."""
    return F.coalesce(blank_to_null(value), F.lit(fallback))


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return condition.eqNullSafe(True)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Return true if ``pattern`` matches the entire string, including any trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(value if condition is None else F.when(condition, column(value)))
    )


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning null for a zero divisor. The result is not capped."""
    return F.try_divide(numerator, divisor)


def attainment(actual: ColumnOrName, planned: ColumnOrName) -> Column:
    """Return ``actual / planned``, or null unless ``planned`` is positive."""
    return F.when(column(planned) > 0, safe_divide(actual, planned))


def integer_divide(numerator: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", column(numerator), F.lit(divisor))


def search_sorted(boundaries: Column, length: int, target: Column) -> Column:
    """Count the ``boundaries <= target`` by binary search of a sorted array of the given length."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundaries, index + step - 1) <= target
        return F.when(can_advance, index + step).otherwise(index)

    step_sizes = [1 << power for power in reversed(range(length.bit_length()))]
    return F.aggregate(typed_literal(step_sizes, "array<int>"), F.lit(0), advance)


def min_struct(*fields: ColumnOrName) -> Column:
    """Return the smallest struct of ``fields`` in each group, comparing the fields in order.

    Pass a unique sort key first; the remaining fields come from the same row, including nulls.
    Unlike window ranking, this uses partial aggregation before the shuffle, so it tolerates skew.
    """
    return F.min(F.struct(*fields))


def max_struct(*fields: ColumnOrName) -> Column:
    """Return the largest struct of ``fields`` in each group. See :func:`min_struct`."""
    return F.max(F.struct(*fields))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))
