"""Read cell ranges as tables, from any number of tabs at once.

Headers are joined to the body rather than collected to the driver, so column order may differ
between tabs and tab sizes may be heavily skewed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.a1 import letters_to_number
from funnelkit.operators.joins import salted_join

TAB_KEY = ("book_id", "sheet")
ROW_KEY = (*TAB_KEY, "row_no")
CELL_KEY = (*ROW_KEY, "col_no")

# The values that a spreadsheet displays for a failed formula.
ERROR_VALUES = (
    "#REF!",
    "#N/A",
    "#DIV/0!",
    "#VALUE!",
    "#NAME?",
    "#NUM!",
    "#NULL!",
    "#ERROR!",
)

_A1_RANGE = re.compile(
    r"(?:'((?:[^']|'')*)'|([^'!*]+))(\*)?(?:!([A-Z]*)([0-9]*)(?::([A-Z]*)([0-9]*))?)?"
)


class RenderMode(StrEnum):
    """What to read from a cell: its displayed text, its underlying value, or its formula."""

    FORMATTED_VALUE = "FORMATTED_VALUE"
    UNFORMATTED_VALUE = "UNFORMATTED_VALUE"
    FORMULA = "FORMULA"


_FALLBACKS = {
    RenderMode.FORMATTED_VALUE: ("formatted",),
    RenderMode.UNFORMATTED_VALUE: ("raw", "formatted"),
    RenderMode.FORMULA: ("formula", "raw", "formatted"),
}


def rendered_value(mode: RenderMode = RenderMode.FORMATTED_VALUE) -> Column:
    """Return a cell's text in the given mode, falling back on null but not on an empty string."""
    return F.coalesce(*_FALLBACKS[mode])


def underlying_value() -> Column:
    """Return a cell's unformatted value, such as the serial number of a date."""
    return rendered_value(RenderMode.UNFORMATTED_VALUE)


def is_error() -> Column:
    """Check whether a cell displays an error. Uses a fixed list because tags also start with ``#``."""
    return F.col("formatted").isin(*ERROR_VALUES)


def value_in_column(col_no: int | Column, value: Column) -> Column:
    """Aggregate a row's cells to the ``value`` in column ``col_no``, or null if it is missing."""
    return F.max(F.when(F.col("col_no") == col_no, value))


@dataclass(frozen=True)
class CellRange:
    """A cell range in every tab named ``sheet``, or whose name starts with it if ``is_prefix``.

    A bound of ``None`` leaves that side unbounded.
    """

    sheet: str
    is_prefix: bool = False
    first_row: int | None = None
    last_row: int | None = None
    first_col: int | None = None
    last_col: int | None = None

    @classmethod
    def parse(cls, text: str) -> CellRange:
        """Parse a range like ``'my tab'!A2:F``, ``ads!B:D`` or ``ads``; ``matching_*`` is a prefix."""
        if not (match := _A1_RANGE.fullmatch(text)):
            raise ValueError(f"{text!r} is not a range in A1 notation")
        quoted_name, unquoted_name, wildcard, left, top, right, bottom = match.groups()
        if right is None:
            right, bottom = left, top
        return cls(
            unquoted_name or quoted_name.replace("''", "'"),
            bool(wildcard),
            *[int(row) if row else None for row in (top, bottom)],
            *[
                letters_to_number(letters) if letters else None
                for letters in (left, right)
            ],
        )

    @property
    def header_row(self) -> int:
        """The range's first row number, used as the header row when one is needed."""
        return self.first_row or 1

    def cut(self, cells: DataFrame) -> DataFrame:
        """Filter ``cells`` to this range. All predicates are pushed down to the Parquet scan."""
        sheet_name = F.col("sheet")
        range_cells = cells.filter(
            sheet_name.startswith(self.sheet)
            if self.is_prefix
            else sheet_name == self.sheet
        )
        bounds = {
            "row_no": (self.first_row, self.last_row),
            "col_no": (self.first_col, self.last_col),
        }
        for coordinate, (lower, upper) in bounds.items():
            if lower is not None:
                range_cells = range_cells.filter(F.col(coordinate) >= lower)
            if upper is not None:
                range_cells = range_cells.filter(F.col(coordinate) <= upper)
        return range_cells

    def columns(self) -> range:
        """Return the range's column numbers."""
        if self.first_col is None or self.last_col is None:
            raise ValueError("reading by position needs a first and a last column")
        return range(self.first_col, self.last_col + 1)


ALL_TABS = CellRange("", is_prefix=True)
ADS_TABS = CellRange("ads")
MATCHING_TABS = CellRange("matching_", is_prefix=True)


def read_fields(
    cells: DataFrame,
    cell_range: CellRange,
    fields: Sequence[str],
    mode: RenderMode = RenderMode.FORMATTED_VALUE,
) -> DataFrame:
    """Return one row per tab and data row, with a string column for each of ``fields``.

    Each field is read from the leftmost column whose header exactly matches its name. A missing
    header or cell yields null. Rows with no cells in the range are omitted.
    """
    range_cells = cell_range.cut(cells)
    position_cols = [f"_place_{index}" for index in range(len(fields))]
    headers = (
        range_cells.filter(
            (F.col("row_no") == cell_range.header_row)
            & F.col("formatted").isin(list(fields))
        )
        .groupBy(*TAB_KEY)
        .agg(
            *[
                F.min(F.when(F.col("formatted") == field, F.col("col_no"))).alias(
                    position_col
                )
                for field, position_col in zip(fields, position_cols)
            ]
        )
    )
    body = range_cells.filter(F.col("row_no") > cell_range.header_row)
    values = [
        value_in_column(F.col(position_col), rendered_value(mode)).alias(field)
        for field, position_col in zip(fields, position_cols)
    ]
    return (
        salted_join(body, headers, TAB_KEY, "left", spread_by=["row_no"])
        .groupBy(*ROW_KEY)
        .agg(*values)
    )


def filter_cells_by_header(
    cells: DataFrame, cell_range: CellRange, headers: Sequence[str]
) -> DataFrame:
    """Return the body cells of all columns whose header is in ``headers``, including duplicates."""
    range_cells = cell_range.cut(cells)
    join_keys = [*TAB_KEY, "col_no"]
    is_matching_header = (F.col("row_no") == cell_range.header_row) & F.col(
        "formatted"
    ).isin(list(headers))
    body = range_cells.filter(F.col("row_no") > cell_range.header_row)
    return salted_join(
        body,
        range_cells.filter(is_matching_header).select(join_keys),
        join_keys,
        spread_by=["row_no"],
    )
