"""Publish metrics as tabs in a stored grid of formatted cells."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import explode_rows
from funnelkit.functions.criteria import all_of
from funnelkit.functions.formatting import format_day, format_tenths
from funnelkit.funnel.codes import SOURCES, TOTAL
from funnelkit.funnel.events import count_of, kpi_events
from funnelkit.funnel.kpis import BOOKED, CASES, DEALS, HEADLINE_CRITERIA
from funnelkit.operators.periods import period_axis, join_periods, filter_periods
from funnelkit.operators.records import empty_dataframe, union_by_name
from funnelkit.sources.store import Store
from funnelkit.sources.tables import SCHEMAS, Tables

GRID_TABLE = "published_cells"

_COUNT_KPIS = (BOOKED, CASES, DEALS)
# One entry per block row: (count,) for a count or (numerator, denominator) for a rate.
_KPI_OPERANDS = {
    "booked": ("booked",),
    "cases": ("cases",),
    "setting_rate": ("cases", "booked"),
    "deals": ("deals",),
    "close_rate": ("deals", "cases"),
}
_FIRST_ROW = 4
_FIRST_COLUMN = 4


def build_headline_cells(
    tables: Mapping[str, DataFrame], sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Build cells (``row_no``, ``col_no``, ``formatted``) with quarters as columns, KPIs as rows."""
    blocks = F.lit([TOTAL, *sources])
    quarters = filter_periods(tables["report_periods"], "quarter")
    quarter_index = F.array_position("in_order", F.col("period_id")) - 1
    quarter_columns = quarters.withColumn(
        "in_order", period_axis(quarters)["period_id"]
    ).withColumn("col_no", (quarter_index + _FIRST_COLUMN).cast("int"))

    def build_cell(
        row_no: Column | int, col_no: Column | int, text: Column | str
    ) -> dict:
        return {
            "row_no": F.lit(row_no).cast("long"),
            "col_no": col_no,
            "formatted": text,
        }

    def format_kpi(operands: tuple[str, ...]) -> Column:
        if len(operands) == 2:
            return format_tenths(*operands, as_percent=True)
        return F.col(operands[0]).cast("string")

    exploded_blocks = F.posexplode(blocks).alias("block_no", "block")
    start_row = F.col("block_no") * len(_KPI_OPERANDS) + _FIRST_ROW
    quarter_col_no = F.col("col_no")
    date_cells = [
        build_cell(1, quarter_col_no, format_day("start_date")),
        build_cell(2, quarter_col_no, format_day("end_date")),
    ]
    label_cells = [
        build_cell(start_row + offset, col_no, text)
        for offset, kpi in enumerate(_KPI_OPERANDS)
        for col_no, text in ((1, F.col("block")), (2, kpi))
    ]
    value_cells = [
        build_cell(start_row + offset, quarter_col_no, format_kpi(operands))
        for offset, operands in enumerate(_KPI_OPERANDS.values())
    ]
    block_counts = (
        quarter_columns.select("period_id", "col_no", exploded_blocks)
        .join(_count_kpis_by_block(tables, quarters), ["period_id", "block"], "left")
        .fillna(0)
    )
    return union_by_name(
        [
            quarter_columns.select(explode_rows(date_cells)),
            quarters.sparkSession.range(1)
            .select(exploded_blocks)
            .select(explode_rows(label_cells)),
            block_counts.select(explode_rows(value_cells)),
        ]
    )


def publish_scorecard_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    book_id: int = 1,
    sheet: str = "headlines",
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Publish the quarterly headline KPIs as one tab of the stored grid and return its cells.

    Counts are formatted as plain integers and rates as percentages, or as a dash if the denominator
    is zero. The entire tab is overwritten; other tabs are unchanged.
    """
    cells = build_headline_cells(Tables(spark, data_dir), sources)
    tab_cells = cells.withColumn("sheet", F.lit(sheet))
    return publish_tabs(Store(spark, out_dir), tab_cells, book_id, [sheet]).select(
        *cells.columns
    )


def publish_tabs(
    store: Store, cells: DataFrame, book_id: int, sheets: Iterable[str]
) -> DataFrame:
    """Overwrite a workbook's tab partitions with ``cells``, then read back and return ``sheets``."""
    book_cells = cells.withColumn("book_id", F.lit(book_id))
    aligned_cells = union_by_name(
        [empty_dataframe(store.spark, SCHEMAS["sheet_cells"]), book_cells]
    )
    store.replace_partitions(GRID_TABLE, aligned_cells, ["book_id", "sheet"])
    grid = store.read(GRID_TABLE, SCHEMAS["sheet_cells"])
    return grid.filter(
        (F.col("book_id") == book_id) & F.col("sheet").isin(list(sheets))
    )


def _count_kpis_by_block(
    tables: Mapping[str, DataFrame], quarters: DataFrame
) -> DataFrame:
    def assign_blocks(table_name: str, kpi_name: str) -> DataFrame:
        total_block = F.when(all_of(HEADLINE_CRITERIA.get(kpi_name, ())), TOTAL)
        source_block = F.nullif(F.col("source"), F.lit(TOTAL))
        return tables[table_name].withColumn(
            "block", F.explode(F.array(total_block, source_block))
        )

    tables_with_blocks = {
        kpi.table: assign_blocks(kpi.table, kpi.name) for kpi in _COUNT_KPIS
    }
    return (
        join_periods(
            kpi_events(tables_with_blocks, _COUNT_KPIS, ["block"]), "event_at", quarters
        )
        .groupBy("period_id", "block")
        .agg(*map(count_of, _COUNT_KPIS))
    )
