"""Read tabs as text tables by header or position, union ranges, and unpivot wide reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.a1 import letters_of
from funnelkit.functions.columns import blank_to_null, all_not_null, explode_rows
from funnelkit.functions.parsing import parse_decimal
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.sheets.grid import (
    CELL_KEY,
    MATCHING_TABS,
    ROW_KEY,
    TAB_KEY,
    CellRange,
    RenderMode,
    value_in_column,
    read_fields,
    rendered_value,
    underlying_value,
)
from funnelkit.sources.tables import read_table

MATCHING_RANGE = replace(MATCHING_TABS, first_col=1, last_col=6)
MATCHING_FIELDS = (
    "matching_id",
    "request_date",
    "status_reason",
    "ownership",
    "agent",
    "memo",
)
SCORECARD_RANGE = CellRange("scorecard", first_col=1, last_col=4)
WEEKLY_TABS = ("weekly_person", "weekly_team")

# Maps the labels in a weekly tab's second header row to measure names.
MEASURES = {"実": "actual", "予": "plan"}


def sheet_range_read(
    spark: SparkSession,
    data_dir: str,
    *,
    area: CellRange = MATCHING_RANGE,
    fields: Sequence[str] = MATCHING_FIELDS,
    mode: RenderMode = RenderMode.FORMATTED_VALUE,
) -> DataFrame:
    """Read a cell range from all matching tabs into one table, using each tab's own header row.

    Empty cells become null; all other text is unchanged.
    """
    rows = read_fields(read_table(spark, data_dir, "sheet_cells"), area, fields, mode)
    return rows.replace("", None, subset=[f"`{field}`" for field in fields])


def read_rendered(
    cells: DataFrame,
    area: CellRange,
    modes: Sequence[RenderMode] = (RenderMode.FORMATTED_VALUE,),
) -> DataFrame:
    """Read a headerless range once per render mode into columns ``col_a``, ``col_b`` and so on."""
    column_names = {
        col_no: f"col_{letters_of(col_no).lower()}" for col_no in area.columns()
    }
    values_by_mode = F.struct(*[rendered_value(mode).alias(mode) for mode in modes])
    rows = (
        area.cut(cells)
        .groupBy(*ROW_KEY)
        .agg(
            *[
                value_in_column(col_no, values_by_mode).alias(name)
                for col_no, name in column_names.items()
            ]
        )
    )
    exploded_modes = explode_rows(
        {
            "render_mode": str(mode),
            **{name: F.col(name)[str(mode)] for name in column_names.values()},
        }
        for mode in modes
    )
    return rows.select(*ROW_KEY, exploded_modes)


def sheet_render_modes(
    spark: SparkSession,
    data_dir: str,
    *,
    modes: Sequence[RenderMode] = tuple(RenderMode),
) -> DataFrame:
    """Read scorecard labels and the first value column as formatted values, raw values and formulas."""
    cells = read_table(spark, data_dir, "sheet_cells")
    return read_rendered(cells, SCORECARD_RANGE, modes).drop("sheet")


def stack_ranges(
    cells: DataFrame, area: CellRange, mode: RenderMode = RenderMode.FORMATTED_VALUE
) -> DataFrame:
    """Union each workbook's ranges by column position, ordered by tab name.

    All header rows are dropped; ``header`` holds the header of the workbook's last range, joined
    with ``|``. ``position`` is the 1-based row number within the workbook.
    """
    column_names = {
        col_no: f"c{index}" for index, col_no in enumerate(area.columns(), start=1)
    }
    value_exprs = [
        value_in_column(col_no, F.col("text")).alias(name)
        for col_no, name in column_names.items()
    ]
    range_cells = area.cut(cells).withColumn(
        "text", blank_to_null(rendered_value(mode))
    )
    body_cells = range_cells.filter(F.col("row_no") > area.header_row)
    # Collapse each range's body to one null row so a headerless range can still be the last range.
    is_header = F.col("row_no") == area.header_row
    headers = (
        range_cells.select(
            *TAB_KEY,
            *[F.when(is_header, F.col(c)).alias(c) for c in ("col_no", "text")],
        )
        .distinct()
        .groupBy(*TAB_KEY)
        .agg(F.array_join(F.array(*value_exprs), "|", "").alias("header"))
        .groupBy("book_id")
        .agg(F.max_by("header", "sheet").alias("header"))
    )
    # The header has a null sheet, so it sorts first and is forward-filled as the rows are numbered.
    sort_keys = ["sheet", "row_no"]
    numbered_rows = running(
        union_by_name([body_cells.groupBy(*ROW_KEY).agg(*value_exprs), headers]),
        ["book_id"],
        sort_keys,
        sums={"position": F.col("row_no").isNotNull().cast("int")},
        maxima={"header": F.col("header")},
        hot=HotKeys(body_cells, ["book_id"], sort_keys),
    )
    output_columns = [
        "book_id",
        "position",
        *sort_keys,
        "header",
        *column_names.values(),
    ]
    return numbered_rows.filter(all_not_null("row_no")).select(output_columns)


def sheet_ranges_stack(
    spark: SparkSession, data_dir: str, *, area: CellRange = MATCHING_RANGE
) -> DataFrame:
    """Union each workbook's matching tabs by column position, keeping the last tab's header."""
    return stack_ranges(read_table(spark, data_dir, "sheet_cells"), area)


def unpivot_weekly_report(
    spark: SparkSession, data_dir: str, *, tabs: Sequence[str] = WEEKLY_TABS
) -> DataFrame:
    """Unpivot wide weekly report tabs into one row per owner, week, KPI and measure.

    Offsets vary between tabs, so columns are identified by the merged two-row header and owners by
    the header row of their block.
    """
    cells = read_table(spark, data_dir, "sheet_cells")
    return unpivot_weekly_cells(cells.filter(F.col("sheet").isin(list(tabs))))


def unpivot_weekly_cells(cells: DataFrame) -> DataFrame:
    """Unpivot the given weekly tab cells as described in :func:`unpivot_weekly_report`."""
    cells = cells.filter(F.col("formatted") != "")
    body_cells = cells.filter(F.col("row_no") > 2)
    value_cells = salted_join(
        body_cells,
        find_value_columns(cells),
        [*TAB_KEY, "col_no"],
        spread_by=["row_no"],
    )
    amount = parse_decimal(underlying_value()).alias("amount")
    return value_cells.join(_get_week_rows(body_cells), list(ROW_KEY)).select(
        *CELL_KEY, "owner", "week_label", "kpi", "measure", amount
    )


def find_value_columns(cells: DataFrame) -> DataFrame:
    """Map actual and plan columns to their merged KPI headers, windowing over only two rows per tab."""
    header_window = Window.partitionBy(*TAB_KEY).orderBy("col_no", "row_no")
    kpi_header = F.when(F.col("row_no") == 1, F.col("formatted"))
    return (
        cells.filter(F.col("row_no").isin(1, 2) & (F.col("formatted") != ""))
        .withColumn("kpi", F.last(kpi_header, ignorenulls=True).over(header_window))
        .filter((F.col("row_no") == 2) & F.col("formatted").isin(*MEASURES))
        .select(*TAB_KEY, "col_no", "kpi", F.col("formatted").alias("measure"))
        .replace(MEASURES, subset="measure")
    )


def _get_week_rows(body_cells: DataFrame) -> DataFrame:
    """Return the week rows with the owner forward-filled from each block's header row."""
    label_cells = body_cells.filter(F.col("col_no").isin(2, 3))
    labels = label_cells.groupBy(*ROW_KEY).agg(
        value_in_column(2, F.col("formatted")).alias("name"),
        value_in_column(3, F.col("formatted")).alias("week_label"),
    )
    hot_keys = HotKeys(label_cells, TAB_KEY, ["row_no"])
    block_header = F.when(F.col("week_label").isNull(), F.struct("row_no", "name"))
    return (
        running(
            labels, TAB_KEY, ["row_no"], maxima={"head": block_header}, hot=hot_keys
        )
        .filter(F.col("week_label").endswith("W"))
        .select(*ROW_KEY, F.col("head.name").alias("owner"), "week_label")
    )
