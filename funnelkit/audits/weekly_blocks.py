"""Audit of copy-and-paste errors in the weekly tabs, whose owner blocks are copies of one another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import blank_to_null, min_struct
from funnelkit.functions.formulas import extract_row_references, replace_row_references
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.running import running
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import CELL_KEY, ROW_KEY, TAB_KEY, value_in_column
from funnelkit.sheets.reading import WEEKLY_TABS, find_value_columns
from funnelkit.sources.tables import read_table

_HEADER_ROWS = 2
# The only row in a block that is allowed to reference the block above.
_RUNNING_TOTAL_LABEL = "running total"


def audit_weekly_block_copies(
    spark: SparkSession, data_dir: str, *, tabs: Sequence[str] = WEEKLY_TABS
) -> DataFrame:
    """Find owner-block cells with a broken or cross-block reference, or an inconsistent formula.

    A formula's ``pattern`` has offsets in place of row numbers, like ``G[-5]``, so correct copies
    are equal. ``expected`` is the most frequent pattern for the same column and row kind.
    """
    cells = read_table(spark, data_dir, "sheet_cells").filter(
        F.col("sheet").isin(list(tabs))
    )
    body_cells = cells.filter(F.col("row_no") > _HEADER_ROWS)
    col_key = [*TAB_KEY, "col_no"]
    value_cells = salted_join(
        body_cells,
        find_value_columns(cells).select(col_key),
        col_key,
        spread_by=["row_no"],
    )

    def to_relative_reference(row_no: Column) -> Column:
        offset = (row_no - F.col("row_no")).cast("string")
        position = F.when(row_no == F.col("head"), "head").otherwise(offset)
        return F.when(row_no > _HEADER_ROWS, F.concat(F.lit("["), position, F.lit("]")))

    def is_outside_block(row_no: Column) -> Column:
        return (row_no > _HEADER_ROWS) & (
            (row_no < F.col("head")) | (row_no >= F.col("next_head"))
        )

    formula = F.coalesce("formula", F.lit(""))
    reference_error = F.when(formula.contains("#REF!"), "broken_reference").when(
        F.exists(extract_row_references(formula), is_outside_block), "other_block"
    )
    pattern = F.translate(
        replace_row_references(formula, to_relative_reference), "$ ", ""
    )
    checked_cells = checkpoint(
        value_cells.join(_block_rows(body_cells), list(ROW_KEY)).select(
            *CELL_KEY, "kind", reference_error.alias("fault"), pattern.alias("pattern")
        )
    )
    group_keys = [*col_key, "kind"]
    expected_patterns = (
        checked_cells.groupBy(*group_keys, "pattern")
        .agg((-F.count("*")).alias("rarity"), F.min("row_no").alias("topmost"))
        .groupBy(group_keys)
        .agg(min_struct("rarity", "topmost", "pattern")["pattern"].alias("expected"))
    )
    finding = F.coalesce(
        "fault", F.when(F.col("pattern") != F.col("expected"), "differs")
    )
    return (
        salted_join(checked_cells, expected_patterns, group_keys, spread_by=["row_no"])
        .select(*CELL_KEY, finding.alias("finding"), "pattern", "expected")
        .dropna(subset="finding")
    )


def _block_rows(body_cells: DataFrame) -> DataFrame:
    """Return the rows to check, with their ``kind`` and block boundaries (``head``, ``next_head``)."""
    text = blank_to_null("formatted")
    rows = body_cells.groupBy(*ROW_KEY).agg(
        value_in_column(2, text).alias("name"), value_in_column(3, text).alias("label")
    )
    header_row_no = F.when(
        F.col("name").isNotNull() & F.col("label").isNull(), F.col("row_no")
    )
    hot_keys = HotKeys(body_cells, TAB_KEY, ["row_no"])
    with_header = running(
        rows, TAB_KEY, ["row_no"], maxima={"head": header_row_no}, hot=hot_keys
    )
    with_bounds = running(
        with_header.withColumn("up", -F.col("row_no")),
        TAB_KEY,
        ["up"],
        maxima={"next_head": -header_row_no},
        hot=hot_keys
        and HotKeys(body_cells.withColumn("up", -F.col("row_no")), TAB_KEY, ["up"]),
    )
    label = F.coalesce("label", F.lit(""))
    kind = F.when(label.endswith("W"), F.right(label, F.lit(2))).otherwise(label)
    return with_bounds.filter(
        (F.col("row_no") > F.col("head")) & (label != _RUNNING_TOTAL_LABEL)
    ).select(
        *ROW_KEY, kind.alias("kind"), "head", (-F.col("next_head")).alias("next_head")
    )
