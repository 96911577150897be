"""Strict parsers for manually entered cell text. Each returns null for invalid input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.columns import (
    ColumnOrName,
    column,
    matches_fully,
    integer_divide,
)
from funnelkit.functions.dates import start_of_day

# Day zero for spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)

_YEAR_PATTERN = "[1-9][0-9]{3}"
_DATETIME_FIELD_PATTERN = "[0-9]{1,2}"
_TIME_PATTERN = f"{_DATETIME_FIELD_PATTERN}:[0-5][0-9](?::[0-5][0-9])?"
_TIMESTAMP_PATTERN = f"{_YEAR_PATTERN}(?:/{_DATETIME_FIELD_PATTERN}/|-{_DATETIME_FIELD_PATTERN}-){_DATETIME_FIELD_PATTERN}(?:[ T]{_TIME_PATTERN})?|{_YEAR_PATTERN}年{_DATETIME_FIELD_PATTERN}月{_DATETIME_FIELD_PATTERN}日"
_AMOUNT_PATTERN = "-?¥?(?:[0-9]{1,18}|[0-9]{1,3}(?:,[0-9]{3}){1,5})"
_HALF_SECONDS_PER_DAY = 2 * 86_400


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type`` if it fully matches ``pattern``."""
    return F.when(matches_fully(text, pattern), column(text).try_cast(data_type))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``Y/M/D`` format."""
    iso_text = F.translate(text, "/", "-")
    return F.when(
        matches_fully(
            text, f"{_YEAR_PATTERN}/{_DATETIME_FIELD_PATTERN}/{_DATETIME_FIELD_PATTERN}"
        ),
        iso_text.try_cast("date"),
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``Y/M/D`` or ``Y-M-D`` with an optional time, or ``Y年M月D日``, as ``timestamp_ntz``.

    Each value is parsed independently, so a column may mix formats.
    """
    iso_text = F.translate(text, "/年月日", "---")
    return F.when(
        matches_fully(text, _TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an integer with an optional minus sign, yen sign and thousands separators."""
    return F.when(
        matches_fully(text, _AMOUNT_PATTERN),
        F.translate(text, "¥,", "").try_cast("long"),
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal number with no thousands separators, unit or exponent."""
    return cast_if_matches(text, r"-?[0-9]+(?:\.[0-9]+)?", "double")


def parse_serial(text: ColumnOrName) -> Column:
    """Parse a spreadsheet serial date with an optional fraction, rounding half up to the second."""
    days = F.substring_index(text, ".", 1).try_cast("int")
    fraction_digits = F.regexp_extract(text, r"\.([0-9]+)", 1)
    # Use long multiplication on nine-digit chunks, right to left, to stay exact at any length.
    half_seconds = F.aggregate(
        F.reverse(F.regexp_extract_all(fraction_digits, F.lit("[0-9]{1,9}"), 0)),
        F.lit(0).cast("long"),
        lambda carry, digits: integer_divide(
            F.rpad(digits, 9, "0").cast("long") * _HALF_SECONDS_PER_DAY + carry, 10**9
        ),
    )
    elapsed = F.make_dt_interval(days=days, secs=integer_divide(half_seconds + 1, 2))
    return F.when(
        matches_fully(text, r"[0-9]{1,6}(?:\.[0-9]+)?"),
        start_of_day(SERIAL_EPOCH) + elapsed,
    )
