"""Extract rows from manually maintained scorecard tabs and find those missing from source blocks.

Starting at row 4, column A holds the block (``total`` or a source), B the heading (on its first row
only), C a detail label under that heading, and D the formula.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import blank_to_null, all_not_null
from funnelkit.funnel.codes import TOTAL
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.running import running
from funnelkit.reports.scorecard_rows import HEADCOUNT
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import value_in_column

SCORECARD_TAB = "scorecard"
FIRST_KPI_ROW = 4
FIRST_FIGURE_COLUMN = 4
# Detail labels such as "new" repeat under several headings, so a KPI needs a composite key.
KPI_KEY = ("heading", "detail")


def filter_scorecard_cells(cells: DataFrame) -> DataFrame:
    """Return the cells of each workbook's scorecard tab."""
    return cells.filter(F.col("sheet") == SCORECARD_TAB).drop("sheet")


def find_hot_books(df: DataFrame) -> HotKeys:
    """Find workbooks whose scorecard is too large for one task, and the rows to split them at."""
    return HotKeys(df, ["book_id"], ["row_no"])


def extract_row_labels(cells: DataFrame) -> DataFrame:
    """Extract each scorecard row's ``block``, ``title``, ``detail`` and ``formula``.

    Blank labels become null. Only KPI rows have a block.
    """
    text = blank_to_null("formatted")
    return (
        filter_scorecard_cells(cells)
        .filter(F.col("col_no").between(1, FIRST_FIGURE_COLUMN))
        .groupBy("book_id", "row_no")
        .agg(
            value_in_column(1, F.when(F.col("row_no") >= FIRST_KPI_ROW, text)).alias(
                "block"
            ),
            value_in_column(2, text).alias("title"),
            value_in_column(3, text).alias("detail"),
            value_in_column(FIRST_FIGURE_COLUMN, F.col("formula")).alias("formula"),
        )
    )


def extract_kpi_rows(cells: DataFrame, *, with_formula: bool = False) -> DataFrame:
    """Return KPI rows with headings forward-filled, checkpointed because they are always self-joined."""
    heading_struct = F.when(F.col("title").isNotNull(), F.struct("row_no", "title"))
    hot_books = find_hot_books(filter_scorecard_cells(cells))
    labeled_rows = running(
        extract_row_labels(cells),
        ["book_id"],
        ["row_no"],
        maxima={"above": heading_struct},
        hot=hot_books,
    )
    return checkpoint(
        labeled_rows.filter(all_not_null("block"))
        .withColumn("heading", F.col("above.title"))
        .fillna("", KPI_KEY)
        .select(
            "book_id",
            "row_no",
            "block",
            *KPI_KEY,
            *(["formula"] if with_formula else []),
        )
    )


def build_expected_rows(kpi_rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Pair each source block with every KPI in its workbook's total block, except headcount.

    ``total_row`` is the KPI's first row in the total block and ``block_row`` is the source block's
    first row. ``found_row`` is the block's last row with that KPI, or null if it is missing. Every
    pair is an existing or missing row, so the join produces no more rows than the final result.
    """
    is_total_block = F.col("block") == TOTAL
    canonical_kpis = (
        kpi_rows.filter(is_total_block & (F.col("heading") != HEADCOUNT))
        .groupBy("book_id", *KPI_KEY)
        .agg(F.min("row_no").alias("total_row"))
    )
    source_rows = kpi_rows.filter(~is_total_block)
    blocks = source_rows.groupBy("book_id", "block").agg(
        F.min("row_no").alias("block_row")
    )
    existing_rows = source_rows.groupBy("book_id", "block", *KPI_KEY).agg(
        F.max("row_no").alias("found_row")
    )
    # Salting replicates a workbook's KPIs, which only pays off if it has many blocks. Only large
    # workbooks can have that many, so skip skew detection when there are none.
    hot_join_keys = hot and HotKeys(blocks, ["book_id"])
    expected_rows = salted_join(
        blocks, canonical_kpis, ["book_id"], spread_by=["block"], hot=hot_join_keys
    )
    return expected_rows.join(existing_rows, ["book_id", "block", *KPI_KEY], "left")


def find_missing_rows(kpi_rows: DataFrame) -> DataFrame:
    """Return the total block's KPIs that are missing from each source block."""
    missing_rows = build_expected_rows(kpi_rows, find_hot_books(kpi_rows)).filter(
        F.col("found_row").isNull()
    )
    return missing_rows.select("book_id", "block", *KPI_KEY, "total_row")
