"""Insert and backfill missing rows in the source blocks of manually maintained scorecards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.functions.dates import day_of
from funnelkit.functions.formatting import format_value
from funnelkit.functions.parsing import parse_serial, parse_timestamp
from funnelkit.funnel.codes import DEFAULT_AS_OF, PART_TIME
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.reports.scorecard import STRICT_FLAGS, unpivot_kpis, scorecard_figures
from funnelkit.reports.scorecard_rows import SCORECARD_ROWS
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import underlying_value
from funnelkit.sheets.scorecard_tabs import (
    FIRST_FIGURE_COLUMN,
    KPI_KEY,
    build_expected_rows,
    find_hot_books,
    extract_kpi_rows,
    find_missing_rows,
    filter_scorecard_cells,
)
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables, read_table

# Sort order for rows that share a row number: the existing row, rows inserted below it in the same
# block, then rows inserted at the top of the next block.
_EXISTING, _BELOW, _ABOVE_NEXT = range(3)


def completed_layout(rows: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return all existing and missing KPI rows with their ``new_row_no`` and ``old_row_no``.

    A missing row is inserted below the nearest preceding KPI in its block, or at the top of the
    block if there is none. ``below_row`` is the original number of the row above the insertion
    point. All offsets come from a single running count, so insertions do not displace each other.
    """
    hot = find_hot_books(rows) if hot is None else hot
    existing_position = F.when(
        F.col("found_row").isNotNull(), F.struct("total_row", "found_row")
    )
    expected_rows = running(
        build_expected_rows(rows, hot),
        ["book_id", "block"],
        ["total_row"],
        maxima={"previous": existing_position},
        hot=hot,
    )
    inserted_rows = expected_rows.filter(F.col("found_row").isNull()).select(
        "book_id",
        "block",
        *KPI_KEY,
        "total_row",
        F.coalesce("previous.found_row", F.col("block_row") - 1).alias("row_no"),
        F.when(F.col("previous").isNull(), _ABOVE_NEXT).otherwise(_BELOW).alias("side"),
    )
    is_inserted = F.col("side") != _EXISTING
    rows_with_offsets = running(
        union_by_name([rows.withColumn("side", F.lit(_EXISTING)), inserted_rows]),
        ["book_id"],
        ["row_no", "side", "total_row"],
        sums={"shift": is_inserted.cast("int")},
        hot=hot,
    )
    return rows_with_offsets.select(
        "book_id",
        (F.col("row_no") + F.col("shift")).alias("new_row_no"),
        F.when(~is_inserted, F.col("row_no")).alias("old_row_no"),
        "block",
        *KPI_KEY,
        F.when(is_inserted, F.col("row_no")).alias("below_row"),
    )


def complete_scorecard_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each scorecard's layout with missing KPI rows inserted at their canonical positions.

    The stored layout is then read back and validated by label, not by position.
    """
    rows = extract_kpi_rows(read_table(spark, data_dir, "sheet_cells"))
    layout = completed_layout(rows).drop("below_row")
    return Store(spark, out_dir).replace(
        "scorecard_layouts", layout, check=_check_no_missing_rows
    )


def _check_no_missing_rows(layout: DataFrame) -> None:
    if missing_row := find_missing_rows(
        layout.withColumnRenamed("new_row_no", "row_no")
    ).first():
        raise OutputValidationError(
            f"a block still lacks a row: {missing_row.asDict()}"
        )


def find_period_columns(cells: DataFrame) -> DataFrame:
    """Return each scorecard's value columns with their header dates, or null if unparseable."""
    parsed_timestamp = parse_timestamp(F.trim("formatted"))
    header_date = day_of(F.coalesce(parse_serial(underlying_value()), parsed_timestamp))
    return (
        filter_scorecard_cells(cells)
        .filter(F.col("row_no").isin(1, 2) & (F.col("col_no") >= FIRST_FIGURE_COLUMN))
        .groupBy("book_id", "col_no")
        .agg(
            F.max(F.when(F.col("row_no") == 1, header_date)).alias("start_date"),
            F.max(F.when(F.col("row_no") == 2, header_date)).alias("end_date"),
        )
    )


def backfill_scorecard_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute and write the cells for rows missing from each scorecard's source blocks.

    Returns one row per inserted KPI row and period column, with coordinates in the completed
    layout. Counts use the total block's KPI definition, filtered to the block's source and the date
    range in the column header. Ratios use the counts as defined in their own block: an existing
    headline row excludes part-time staff only if its formula does. Values are formatted by the
    KPI's unit instead of inheriting the format of the row above.

    ``status`` is ``filled``, or the reason a dash is shown: ``no_value`` (a zero denominator or a
    KPI without a definition), ``unknown_kpi`` or ``bad_period``.
    """
    tables = Tables(spark, data_dir)
    rows = extract_kpi_rows(tables["sheet_cells"], with_formula=True)
    backfill_cells = build_backfill_cells(
        tables, rows, completed_layout(rows.drop("formula")), as_of
    )
    return Store(spark, out_dir).replace("scorecard_backfill", backfill_cells)


def build_backfill_cells(
    tables: Tables, rows: DataFrame, layout: DataFrame, as_of: date | None
) -> DataFrame:
    """Build the :func:`backfill_scorecard_kpis` output from KPI rows with formulas and their layout."""
    cells = tables["sheet_cells"]
    hot_books = find_hot_books(rows)
    flag_columns = list(STRICT_FLAGS.values())
    inserted_rows = salted_join(
        layout.filter(F.col("old_row_no").isNull()),
        _infer_part_time_exclusion(rows),
        ["book_id", "block"],
        spread_by=["new_row_no"],
        hot=hot_books and HotKeys(layout, ["book_id", "block"]),
    )
    period_key = F.concat("start_date", F.lit("/"), "end_date")
    period_columns = find_period_columns(cells).withColumn(
        "period_id", F.when(F.col("start_date") <= F.col("end_date"), period_key)
    )
    target_cells = checkpoint(
        salted_join(
            inserted_rows,
            period_columns,
            ["book_id"],
            spread_by=["new_row_no"],
            hot=hot_books,
        )
    )
    # Workbooks share periods and sources, so deduplicate to compute each metric only once.
    block_periods = target_cells.select(
        "period_id", "start_date", "end_date", "block", *flag_columns
    )
    metrics = scorecard_figures(tables, block_periods.dropna().distinct(), as_of)
    status = (
        F.when(F.col("period_id").isNull(), "bad_period")
        .when(F.col("kpi").isNull(), "unknown_kpi")
        .when(F.col("value").isNull(), "no_value")
        .otherwise("filled")
    )
    return salted_join(
        target_cells,
        unpivot_kpis(metrics),
        ["period_id", "block", *flag_columns, *KPI_KEY],
        "left",
        spread_by=["book_id", "new_row_no"],
    ).select(
        "book_id",
        F.col("new_row_no").alias("row_no"),
        "col_no",
        "block",
        *KPI_KEY,
        "start_date",
        "end_date",
        "kpi",
        "value",
        format_value("value", "unit").alias("formatted"),
        status.alias("status"),
    )


def _infer_part_time_exclusion(rows: DataFrame) -> DataFrame:
    """Infer whether each block's headline counts exclude part-time staff (true for missing rows)."""
    flag_exprs = []
    for row in (row for row in SCORECARD_ROWS if row.name in STRICT_FLAGS):
        is_headline = (F.col("heading") == row.heading) & (F.col("detail") == "")
        headline_row_no = F.when(is_headline, F.col("row_no"))
        excludes_part_time = F.min_by(
            F.coalesce("formula", F.lit("")).contains(PART_TIME), headline_row_no
        )
        flag_exprs.append(
            F.coalesce(excludes_part_time, F.lit(True)).alias(STRICT_FLAGS[row.name])
        )
    return rows.groupBy("book_id", "block").agg(*flag_exprs)
