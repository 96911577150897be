"""Repair manually maintained scorecards end to end and audit the stored result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.audits.error_cells import count_error_cells
from funnelkit.audits.scorecards import summarize_report_shape
from funnelkit.functions.columns import (
    blank_to_null,
    all_not_null,
    explode_rows,
    zero_if_null,
)
from funnelkit.functions.formatting import format_unrounded
from funnelkit.functions.formulas import extract_row_references, remap_row_references
from funnelkit.funnel.codes import DEFAULT_AS_OF
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.session import checkpoint, run_concurrently
from funnelkit.sheets.formula_drafts import build_formula_drafts
from funnelkit.sheets.scorecard_repair import build_backfill_cells, completed_layout
from funnelkit.sheets.scorecard_tabs import (
    FIRST_FIGURE_COLUMN,
    KPI_KEY,
    SCORECARD_TAB,
    find_hot_books,
    extract_kpi_rows,
    find_missing_rows,
    filter_scorecard_cells,
)
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

SNAPSHOT_TABLE = "repaired_workbooks/cells"
REVIEW_TABLE = "repaired_workbooks/rows_to_review"
MISSING_TABLE = "repaired_workbooks/missing_kpis"
ERROR_TABLE = "repaired_workbooks/error_cells"
SHAPE_TABLE = "repaired_workbooks/shape"

_CELL_KEYS = ["book_id", "row_no", "col_no"]
_HEADING_COLUMN = 2


def repair_scorecard_workbook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert every scorecard's missing rows with formulas and values, and store the workbooks.

    Existing cells shift down and formula references are updated to match. Other tabs are stored
    unchanged, and the previous snapshot remains readable during the write. The stored cells are
    then audited for missing KPIs, errors and shape, and added rows that lack a formula or a value
    are listed for review. Returns the scorecard cells.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    cells = tables["sheet_cells"]
    kpi_rows = extract_kpi_rows(cells, with_formula=True)
    hot = find_hot_books(filter_scorecard_cells(cells))
    layout = checkpoint(completed_layout(kpi_rows.drop("formula"), hot))
    drafts, values, relocated = run_concurrently(
        spark,
        lambda build: checkpoint(build()),
        [
            lambda: build_formula_drafts(kpi_rows, layout),
            lambda: build_backfill_cells(tables, kpi_rows, layout, as_of),
            lambda: _relocate_cells(filter_scorecard_cells(cells), layout, hot),
        ],
    )
    headings = checkpoint(_build_heading_cells(relocated, layout, hot))
    repaired = union_by_name(
        [
            relocated.join(headings, _CELL_KEYS, "left_anti"),
            headings,
            _build_added_cells(drafts, values),
        ]
    )
    other_tabs = cells.filter(F.col("sheet") != SCORECARD_TAB)
    snapshot = store.replace(
        SNAPSHOT_TABLE,
        union_by_name([other_tabs, repaired.withColumn("sheet", F.lit(SCORECARD_TAB))]),
    )
    reports = {
        REVIEW_TABLE: lambda: _build_review_rows(drafts, values),
        MISSING_TABLE: lambda: find_missing_rows(extract_kpi_rows(snapshot)),
        ERROR_TABLE: lambda: count_error_cells(snapshot),
        SHAPE_TABLE: lambda: summarize_report_shape(snapshot),
    }
    run_concurrently(
        spark, lambda table: store.replace(table, reports[table]()), reports
    )
    return filter_scorecard_cells(snapshot).select(
        *_CELL_KEYS, "old_row_no", "formatted", "formula"
    )


def _relocate_cells(cells: DataFrame, layout: DataFrame, hot: HotKeys) -> DataFrame:
    """Move existing cells to their new rows and remap references, including those to empty rows."""
    row_numbers = F.array_union(
        F.array("row_no"), F.coalesce(extract_row_references("formula"), F.array())
    )
    row_refs = checkpoint(
        cells.select(*_CELL_KEYS, F.explode(row_numbers).alias("below_row"))
    )
    row_keys = ["book_id", "below_row"]
    added = layout.filter(F.col("old_row_no").isNull()).select(
        *row_keys, F.lit(1).alias("added")
    )
    shifts = running(
        union_by_name([row_refs.select(row_keys).distinct(), added]),
        ["book_id"],
        ["below_row", "added"],
        sums={"shift": F.col("added")},
        hot=hot,
    )
    map_entry = F.struct("below_row", F.col("below_row") + F.col("shift"))
    row_mappings = (
        salted_join(
            row_refs,
            shifts.filter("added IS NULL AND shift > 0"),
            row_keys,
            spread_by=_CELL_KEYS,
        )
        .groupBy(_CELL_KEYS)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("moves"))
    )
    return cells.join(row_mappings, _CELL_KEYS, "left").select(
        "book_id",
        F.coalesce(F.try_element_at("moves", F.col("row_no")), "row_no").alias(
            "row_no"
        ),
        "col_no",
        F.col("row_no").alias("old_row_no"),
        "formatted",
        "raw",
        remap_row_references("formula", "moves").alias("formula"),
    )


def _build_heading_cells(
    relocated: DataFrame, layout: DataFrame, hot: HotKeys
) -> DataFrame:
    """Build headings for added rows with no detail and rows that would inherit the wrong one."""
    titles = relocated.filter(F.col("col_no") == _HEADING_COLUMN).select(
        "book_id", "row_no", blank_to_null("formatted").alias("title")
    )
    rows = layout.withColumnRenamed("new_row_no", "row_no").join(
        titles, _CELL_KEYS[:2], "full"
    )
    heading = F.coalesce("title", blank_to_null("heading"))
    rows = running(
        rows,
        ["book_id"],
        ["row_no"],
        maxima={
            "above": F.when(
                heading.isNotNull(), F.struct("row_no", heading.alias("heading"))
            )
        },
        include_current=False,
        hot=hot,
    )
    starts_section = F.col("old_row_no").isNull() & (F.col("detail") == "")
    heading_mismatch = F.col("title").isNull() & ~F.col("above.heading").eqNullSafe(
        F.col("heading")
    )
    return rows.filter(
        (F.col("heading") != "") & (starts_section | heading_mismatch)
    ).selectExpr(
        "book_id",
        "row_no",
        f"{_HEADING_COLUMN} AS col_no",
        "old_row_no",
        "heading AS formatted",
    )


def _build_added_cells(drafts: DataFrame, values: DataFrame) -> DataFrame:
    """Build label, value and formula cells for added rows. The formula cell is always emitted."""
    labels = explode_rows(
        [
            {"col_no": 1, "formatted": F.col("block")},
            {"col_no": 3, "formatted": F.col("detail")},
        ]
    )
    formulas = drafts.selectExpr(
        "book_id", "row_no", f"{FIRST_FIGURE_COLUMN} AS col_no", "formula"
    )
    raw = format_unrounded("value")
    metric_cells = values.select(*_CELL_KEYS, "formatted", raw.alias("raw")).join(
        formulas, _CELL_KEYS, "full"
    )
    return union_by_name(
        [
            drafts.select("book_id", "row_no", labels).filter(F.col("formatted") != ""),
            metric_cells.fillna("", "formatted"),
        ]
    )


def _build_review_rows(drafts: DataFrame, values: DataFrame) -> DataFrame:
    counts = values.groupBy("book_id", "row_no").agg(
        F.count("value").alias("filled_cells"),
        F.min(F.when(~all_not_null("value"), F.col("status"))).alias("no_value"),
    )
    no_value = F.when(F.col("filled_cells").isNull(), "no_period").otherwise(
        F.col("no_value")
    )
    return (
        drafts.join(counts, ["book_id", "row_no"], "left")
        .select(
            "book_id",
            "row_no",
            "block",
            *KPI_KEY,
            F.col("reason").alias("no_formula"),
            no_value.alias("no_value"),
            zero_if_null("filled_cells").alias("filled_cells"),
        )
        .dropna("all", subset=["no_formula", "no_value"])
    )
