"""Repair incorrect row references in scorecard ratio formulas using the row labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.audits.ratio_references import OPERANDS, check_ratio_operands
from funnelkit.errors import OutputValidationError
from funnelkit.funnel.codes import TOTAL
from funnelkit.operators.joins import salted_join
from funnelkit.reports.scorecard_rows import HEADCOUNT
from funnelkit.sheets.grid import CELL_KEY
from funnelkit.sheets.scorecard_tabs import (
    FIRST_FIGURE_COLUMN,
    KPI_KEY,
    SCORECARD_TAB,
    extract_kpi_rows,
)
from funnelkit.sources.store import Store
from funnelkit.sources.tables import read_table

REPAIR_TABLE = "ratio_repairs"
SNAPSHOT_TABLE = "ratio_repaired_cells"
REVIEW_TABLE = "unresolved_ratios"

_ROW_NUMBER_PATTERN = "[0-9](?:[$ ]*[0-9])*"


def ratio_repairs(cells: DataFrame) -> DataFrame:
    """Return each scorecard ratio with its repair ``outcome`` and ``new_formula``.

    An invalid operand is redirected to the first row with the expected labels in the ratio's block,
    or in the total block for headcount. If the expected labels cannot be inferred from the ratio's
    labels, those of the currently referenced row are used. Each ratio's repair is all-or-nothing.
    """
    kpi_rows = extract_kpi_rows(cells, with_formula=True)
    rows_by_label = kpi_rows.groupBy(
        "book_id", F.col("block").alias("home"), F.array(*KPI_KEY).alias("wanted")
    )
    target_rows = rows_by_label.agg(F.min("row_no").alias("right_row"))
    target_block = F.when(F.col("wanted")[0] == HEADCOUNT, TOTAL).otherwise(
        F.col("block")
    )
    operands = (
        check_ratio_operands(kpi_rows)
        .withColumn("wanted", F.coalesce("expected", "target"))
        .withColumn("home", target_block)
    )
    is_invalid = F.col("finding") != "ok"
    invalid_count = F.count_if(is_invalid).cast("int")
    target_row_exprs = [
        F.max(
            F.when(is_invalid & (F.col("operand") == operand), F.col("right_row"))
        ).alias(operand)
        for operand in OPERANDS
    ]
    outcome = (
        F.when(invalid_count == 0, "ok")
        .when(F.bool_or(is_invalid & F.isnull("right_row")), "unresolved")
        .otherwise("repaired")
    )
    repaired_formula = F.concat_ws("/", _moved(1, OPERANDS[0]), _moved(-1, OPERANDS[1]))
    new_formula = F.when(F.col("outcome") == "repaired", repaired_formula).otherwise(
        F.col("formula")
    )
    return (
        salted_join(
            operands,
            target_rows,
            ["book_id", "home", "wanted"],
            "left",
            spread_by=["row_no"],
        )
        .groupBy("book_id", "row_no", "block", *KPI_KEY, "formula")
        .agg(
            invalid_count.alias("faulty_operands"),
            outcome.alias("outcome"),
            *target_row_exprs,
        )
        .withColumn("old_formula", F.col("formula"))
        .withColumn("new_formula", new_formula)
        .drop("formula", *OPERANDS)
    )


def repair_ratio_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair scorecard ratios that reference the wrong rows and write the repaired workbooks.

    Only the row numbers in those formulas change; no formula is evaluated. The snapshot is audited
    again before it is published. Ratios with no valid target row are stored for manual review.
    """
    cells = read_table(spark, data_dir, "sheet_cells")
    store = Store(spark, out_dir)
    repairs = store.replace(REPAIR_TABLE, ratio_repairs(cells))
    unresolved = store.replace(REVIEW_TABLE, repairs.filter("outcome = 'unresolved'"))
    formula_updates = repairs.filter("outcome = 'repaired'").select(
        "book_id",
        "row_no",
        F.lit(SCORECARD_TAB).alias("sheet"),
        F.lit(FIRST_FIGURE_COLUMN).alias("col_no"),
        "new_formula",
    )
    snapshot = (
        cells.join(formula_updates, list(CELL_KEY), "left")
        .withColumn("formula", F.coalesce("new_formula", "formula"))
        .select(cells.columns)
    )

    def validate_snapshot(stored_cells: DataFrame) -> None:
        invalid_operands = check_ratio_operands(
            extract_kpi_rows(stored_cells, with_formula=True)
        ).filter("finding != 'ok'")
        if unrepaired := invalid_operands.join(
            unresolved, ["book_id", "row_no"], "left_anti"
        ).first():
            raise OutputValidationError(
                f"row {unrepaired.row_no} of book {unrepaired.book_id} is still faulty"
            )

    store.replace(SNAPSHOT_TABLE, snapshot, check=validate_snapshot)
    return repairs


def _moved(side: int, target_row_col: str) -> Column:
    """Return one operand of the division, replacing its row numbers if a target row is set."""
    operand_text = F.substring_index("formula", "/", side)
    return F.coalesce(
        F.regexp_replace(
            operand_text, _ROW_NUMBER_PATTERN, F.col(target_row_col).cast("string")
        ),
        operand_text,
    )
