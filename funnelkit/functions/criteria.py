"""Row filters that follow spreadsheet semantics for blank values.

SQL's ``<>`` drops nulls, while a spreadsheet's keeps blank cells. KPIs are defined with these
criteria so that they count the same rows as the planning team's workbooks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.columns import is_blank
from funnelkit.functions.dates import on_or_before_day, start_of_day


@dataclass(frozen=True)
class Criterion:
    """A predicate on a named column. It can be declared without an active Spark session."""

    column: str
    test: Callable[[Column], Column]

    def holds(self) -> Column:
        """Build the filter expression for this predicate."""
        return self.test(F.col(self.column))


def equal(col_name: str, value: object) -> Criterion:
    """Match rows where the column equals ``value``, excluding blanks."""
    return Criterion(col_name, lambda col: col == value)


def one_of(col_name: str, *values: object) -> Criterion:
    """Match rows where the column is one of ``values``, excluding blanks."""
    return Criterion(col_name, lambda col: col.isin(*values))


def not_equal(col_name: str, value: object) -> Criterion:
    """Match rows where the column differs from ``value``, including blanks."""
    return Criterion(col_name, lambda col: ~col.eqNullSafe(value))


def blank(col_name: str) -> Criterion:
    """Match rows where the column is null or empty."""
    return Criterion(col_name, is_blank)


def non_blank(col_name: str) -> Criterion:
    """Match rows where the column is neither null nor empty. Whitespace counts as a value."""
    return Criterion(col_name, lambda col: ~is_blank(col))


def within_period(col_name: str, first_day: date, last_day: date) -> Criterion:
    """Match timestamps from the start of ``first_day`` through the end of ``last_day``."""
    return Criterion(
        col_name,
        lambda col: (col >= start_of_day(first_day)) & on_or_before_day(col, last_day),
    )


def all_of(criteria: Iterable[Criterion]) -> Column:
    """Combine the criteria with AND. An empty iterable matches every row."""
    return reduce(
        operator.and_, (criterion.holds() for criterion in criteria), F.lit(True)
    )
