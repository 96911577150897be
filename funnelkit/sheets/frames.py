"""Convert between tabular DataFrames and the cells of a single workbook."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.a1 import letters_of
from funnelkit.functions.columns import blank_to_null, explode_rows
from funnelkit.functions.formatting import format_serial, format_time
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import number_rows
from funnelkit.sheets.grid import CellRange, RenderMode, value_in_column, rendered_value


def ranges_to_table(
    cells: DataFrame,
    book_id: int,
    ranges: Sequence[str],
    mode: RenderMode = RenderMode.FORMATTED_VALUE,
) -> DataFrame:
    """Union a workbook's A1 ranges by position into string columns named by the last range's header.

    Use this when the schema is not known in advance; only that header row is collected. Columns
    with no cells are omitted, columns with no header use their letters, and duplicate names get a
    numeric suffix. ``range_no`` and ``row_no`` identify the source of each row.
    """
    cell_ranges = [CellRange.parse(text) for text in ranges]
    if not cell_ranges or any(cell_range.is_prefix for cell_range in cell_ranges):
        raise ValueError("give at least one range, each of a single tab")
    range_cells = union_by_name(
        cell_range.cut(cells.filter(F.col("book_id") == book_id)).select(
            F.lit(range_no).alias("range_no"),
            "row_no",
            (F.col("col_no") - (cell_range.first_col or 1)).alias("col_no"),
            (F.col("row_no") == cell_range.header_row).alias("is_header"),
            blank_to_null(rendered_value(mode)).alias("text"),
        )
        for range_no, cell_range in enumerate(cell_ranges, start=1)
    )
    header = F.when(
        F.col("is_header") & (F.col("range_no") == len(cell_ranges)), F.col("text")
    )
    headers = dict(sorted(range_cells.groupBy("col_no").agg(F.max(header)).collect()))
    first_col = cell_ranges[-1].first_col or 1
    names = [
        header or letters_of(first_col + offset) for offset, header in headers.items()
    ]

    keys = ["range_no", "row_no"]
    cells_by_row = range_cells.filter(~F.col("is_header")).groupBy(*keys)
    values = [value_in_column(offset, F.col("text")) for offset in headers]
    return (cells_by_row.agg(*values) if values else range_cells.select(keys)).toDF(
        *_make_names_unique([*keys, *names])
    )


def table_to_cells(
    df: DataFrame,
    order: Sequence[str],
    columns: Mapping[str, int] | None = None,
    top: int = 1,
) -> DataFrame:
    """Unpivot a table into header and body cells: ``row_no``, ``col_no``, ``formatted``, ``raw``.

    ``columns`` maps the output fields to column numbers; by default all fields are written from
    column 1. Dates and timestamps get the serial number a spreadsheet would assign on entry. Nulls
    and empty strings produce no cell.
    """
    positions = columns or dict(zip(df.columns, count(1)))
    dtypes = dict(df.dtypes)
    header = explode_rows(
        {"row_no": top, "col_no": col_no, "formatted": name}
        for name, col_no in positions.items()
    )
    row_no = F.col("_position") + top
    body = explode_rows(
        {
            "row_no": row_no,
            "col_no": col_no,
            **_to_cell_fields(F.col(f"`{name}`"), dtypes[name]),
        }
        for name, col_no in positions.items()
    )
    numbered_rows = number_rows(df, order, "_position")
    cells = union_by_name(
        [numbered_rows.select(body), df.sparkSession.range(1).select(header)]
    )
    return cells.filter(F.col("formatted") != "")


def _to_cell_fields(value: Column, dtype: str) -> dict[str, Column]:
    if dtype in ("date", "timestamp_ntz"):
        return {"formatted": format_time(value), "raw": format_serial(value)}
    text = value.cast("string")
    formatted = F.upper(text) if dtype == "boolean" else text
    return {"formatted": formatted, "raw": F.lit(None).cast("string")}


def _make_names_unique(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate column names, comparing case-insensitively as Spark does."""
    used_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
