"""Format values as display strings for published reports."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.columns import ColumnOrName, column, integer_divide
from funnelkit.functions.dates import day_of
from funnelkit.functions.parsing import SERIAL_EPOCH

NO_VALUE = "-"


class DisplayUnit(StrEnum):
    """The display format of a KPI."""

    COUNT = "count"
    AVERAGE = "average"
    PERCENT = "percent"
    YEN = "yen"


def format_day(day: ColumnOrName) -> Column:
    """Format a date as ``2026/07/31``."""
    return F.translate(column(day).cast("string"), "-", "/")


def format_time(timestamp: ColumnOrName) -> Column:
    """A timestamp as ``2026/07/31 11:07:00``, cut to whole seconds."""
    return F.substring_index(format_day(timestamp), ".", 1)


def format_serial(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as a spreadsheet serial date, truncated to seconds."""
    local_time = column(timestamp).cast("timestamp_ntz")
    seconds = (F.hour(local_time) * 60 + F.minute(local_time)) * 60 + F.second(
        local_time
    )
    day_fraction = F.round(seconds.cast("decimal(13,8)") / 86_400, 8)
    serial = F.datediff(day_of(timestamp), F.lit(SERIAL_EPOCH)) + day_fraction
    return F.regexp_replace(serial.cast("string"), r"\.?0+$", "")


def format_tenths(
    numerator: ColumnOrName, divisor: ColumnOrName, as_percent: bool = False
) -> Column:
    """Format the exact ratio of two integers as ``3.0`` or ``12.5%``, or a dash for a zero divisor.

    Ties are rounded away from zero, and a result of zero has no sign.
    """
    decimal_numerator, decimal_divisor = (
        column(operand).cast("decimal(19,0)") for operand in (numerator, divisor)
    )
    abs_divisor = F.nullif(F.abs(decimal_divisor), F.lit(0))
    tenths = integer_divide(
        F.abs(decimal_numerator) * (2000 if as_percent else 20) + abs_divisor,
        abs_divisor * 2,
    )
    sign = F.when(
        (tenths > 0) & ((decimal_numerator < 0) != (decimal_divisor < 0)), "-"
    ).otherwise("")
    formatted = F.concat(
        sign,
        integer_divide(tenths, 10),
        F.lit("."),
        tenths % 10,
        F.lit("%" * as_percent),
    )
    return F.coalesce(formatted, F.lit(NO_VALUE))


def format_unrounded(value: ColumnOrName) -> Column:
    """Format a number as a raw cell value, at full precision and without scientific notation."""
    return F.call_function("format_number", column(value) + 0.0, F.lit("0." + "#" * 40))


def format_value(value: ColumnOrName, unit: ColumnOrName) -> Column:
    """Format a number according to its :class:`DisplayUnit`, showing null as a dash."""
    decimal_value = column(value).cast("decimal(32,12)")
    unit = column(unit)
    formatted = (
        F.when(
            unit == DisplayUnit.PERCENT.value,
            F.concat(F.round(decimal_value * 100, 1), F.lit("%")),
        )
        .when(
            unit == DisplayUnit.AVERAGE.value, F.round(decimal_value, 1).cast("string")
        )
        .when(unit == DisplayUnit.YEN.value, F.format_number(F.round(decimal_value), 0))
        .otherwise(F.round(decimal_value).cast("string"))
    )
    return F.coalesce(formatted, F.lit(NO_VALUE))
