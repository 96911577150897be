"""Calendar arithmetic on dates and wall-clock (``timestamp_ntz``) timestamps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.columns import ColumnOrName, column

FISCAL_FIRST_MONTH = 10
# Fiscal years are numbered sequentially: the year ending in 2026 is number 29.
FISCAL_YEAR_ZERO = 1997
WEEKS_PER_MONTH = 5

_REFERENCE_MONDAY = date(1970, 1, 5)


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal that allows Parquet pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def on_or_before_day(timestamp: ColumnOrName, day: date) -> Column:
    """Return true for timestamps up to and including the last microsecond of ``day``."""
    return column(timestamp) < start_of_day(day + timedelta(days=1))


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date, leaving dates unchanged."""
    return column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(timestamp), "month")


def quarter_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(day_of(timestamp), "quarter")


def quarter_end(timestamp: ColumnOrName) -> Column:
    """Return the last day of the calendar quarter."""
    return F.last_day(F.add_months(quarter_start(timestamp), 2))


def quarter_of(day: date, offset: int = 0) -> date:
    """Return the first day of the calendar quarter ``offset`` quarters after that of ``day``."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 + offset, 4)
    return date(year, quarter * 3 + 1, 1)


def quarter_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increments by one each calendar quarter."""
    return F.year(day_of(timestamp)) * 4 + F.quarter(day_of(timestamp))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return F.datediff(day_of(end), day_of(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return (column(end) - column(start)).cast("decimal(20,6)").cast("double") / 3600


def weekdays_between(first_day: ColumnOrName, last_day: ColumnOrName) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, inclusive."""

    def count_weekdays_before(day: Column) -> Column:
        days = F.datediff(day, F.lit(_REFERENCE_MONDAY))
        return F.floor(days / 7) * 5 + F.least(F.pmod(days, 7), F.lit(5))

    weekdays_through_end = count_weekdays_before(F.date_add(last_day, 1))
    return (weekdays_through_end - count_weekdays_before(column(first_day))).cast("int")


def closing_day(timestamp: ColumnOrName, weekday: str) -> Column:
    """Return the first ``weekday`` (such as ``"Fri"``) on or after the date."""
    return F.next_day(F.date_sub(day_of(timestamp), 1), weekday)


def week_of_month(timestamp: ColumnOrName) -> Column:
    """Return the report week as a struct of ``label`` (like ``7月5W``), ``start`` and ``end``.

    Weeks start on Monday and are clipped to the month; a partial sixth week is merged into week 5.
    """
    day = day_of(timestamp)
    first_day = month_start(timestamp)
    first_monday = F.date_sub(first_day, F.weekday(first_day))
    elapsed_weeks = (F.datediff(day, first_monday) / 7).cast("int")
    week_no = F.least(elapsed_weeks + 1, F.lit(WEEKS_PER_MONTH))
    monday = F.date_add(first_monday, (week_no - 1) * 7)
    week_end = F.when(week_no < WEEKS_PER_MONTH, F.date_add(monday, 6)).otherwise(
        F.last_day(day)
    )
    week = F.struct(
        F.concat(F.month(day), F.lit("月"), week_no, F.lit("W")).alias("label"),
        F.greatest(monday, first_day).alias("start"),
        week_end.alias("end"),
    )
    return F.when(day.isNotNull(), week)


def _shift_by_fiscal_offset(timestamp: ColumnOrName, first_month: int) -> Column:
    return F.add_months(day_of(timestamp), (13 - first_month) % 12)


def fiscal_year(
    timestamp: ColumnOrName, first_month: int = FISCAL_FIRST_MONTH
) -> Column:
    """Return the calendar year in which the date's fiscal year ends."""
    return F.year(_shift_by_fiscal_offset(timestamp, first_month))


def fiscal_quarter_label(
    timestamp: ColumnOrName, first_month: int = FISCAL_FIRST_MONTH
) -> Column:
    """Return the fiscal quarter label, ``1Q`` to ``4Q``."""
    return F.concat(
        F.quarter(_shift_by_fiscal_offset(timestamp, first_month)), F.lit("Q")
    )


def fiscal_label(
    timestamp: ColumnOrName,
    first_month: int = FISCAL_FIRST_MONTH,
    year_zero: int = FISCAL_YEAR_ZERO,
) -> Column:
    """Return a label with the fiscal year number and quarter, such as ``29-4Q``."""
    year_no = fiscal_year(timestamp, first_month) - year_zero
    return F.concat(year_no, F.lit("-"), fiscal_quarter_label(timestamp, first_month))


def fiscal_quarter_of(day: date) -> tuple[int, int]:
    """Return the fiscal year number and fiscal quarter of a date."""
    year, month = divmod(day.year * 12 + day.month - FISCAL_FIRST_MONTH + 12, 12)
    return year - FISCAL_YEAR_ZERO, month // 3 + 1
