"""Generate draft formulas for the scorecard rows missing from source blocks.

Copying and manually editing the total block's formulas causes definitions to drift. This module
adds exactly one condition to each count and remaps each ratio to the rows of its own block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import formulas
from funnelkit.funnel.codes import TOTAL
from funnelkit.operators.joins import salted_join
from funnelkit.session import checkpoint
from funnelkit.sheets.scorecard_repair import completed_layout
from funnelkit.sheets.scorecard_tabs import KPI_KEY, find_hot_books, extract_kpi_rows
from funnelkit.sources.tables import read_table


def draft_missing_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft the column D formula for each inserted row, using the completed layout's addresses.

    Each data tab's source column is inferred from the workbook's other source rows. If no correct
    draft can be generated, the formula is null and ``reason`` explains why it needs manual review:
    ``no_total_formula``, ``unknown_source_column`` or ``cannot_narrow``.
    """
    kpi_rows = extract_kpi_rows(
        read_table(spark, data_dir, "sheet_cells"), with_formula=True
    )
    return build_formula_drafts(
        kpi_rows, checkpoint(completed_layout(kpi_rows.drop("formula")))
    )


def build_formula_drafts(kpi_rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Build the :func:`draft_missing_formulas` output from KPI rows and their checkpointed layout."""
    total_formulas = (
        kpi_rows.filter(F.col("block") == TOTAL)
        .groupBy("book_id", *KPI_KEY)
        .agg(F.min_by("formula", "row_no").alias("formula"))
    )
    inserted_rows = layout.filter(F.col("old_row_no").isNull()).select(
        "book_id", F.col("new_row_no").alias("row_no"), "block", *KPI_KEY
    )
    copied_formulas = checkpoint(
        salted_join(
            inserted_rows, total_formulas, ["book_id", *KPI_KEY], spread_by=["row_no"]
        )
    )
    drafts = salted_join(
        _remap_references_to_block(copied_formulas, layout),
        _infer_source_columns(kpi_rows),
        ["book_id"],
        "left",
        spread_by=["row_no"],
        hot=find_hot_books(copied_formulas),
    )

    def build_source_condition(data_tab: Column) -> Column:
        return F.concat(
            F.try_element_at("source_columns", data_tab), F.lit(",A"), "row_no"
        )

    reason = F.when(F.col("formula").isNull(), "no_total_formula").otherwise(
        F.col("draft.reason")
    )
    return drafts.withColumn(
        "draft", formulas.narrowed("formula", build_source_condition)
    ).select(*inserted_rows.columns, "draft.formula", reason.alias("reason"))


def _remap_references_to_block(drafts: DataFrame, layout: DataFrame) -> DataFrame:
    """Remap each KPI row reference to the same KPI's row in the draft's block, if there is one."""
    references = drafts.withColumn(
        "named_row", F.explode(formulas.extract_row_references("formula"))
    )
    existing_rows = layout.select(
        "book_id",
        F.col("old_row_no").alias("named_row"),
        F.struct(*KPI_KEY).alias("named_kpi"),
        F.col("new_row_no").alias("shifted_row"),
    )
    block_rows = layout.groupBy(
        "book_id", "block", F.struct(*KPI_KEY).alias("named_kpi")
    ).agg(F.min("new_row_no").alias("own_row"))
    map_entry = F.struct("named_row", F.coalesce("own_row", "shifted_row"))
    row_mappings = (
        salted_join(
            references, existing_rows, ["book_id", "named_row"], spread_by=["row_no"]
        )
        .join(block_rows, ["book_id", "block", "named_kpi"], "left")
        .groupBy("book_id", "row_no")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("moves"))
    )
    return drafts.join(row_mappings, ["book_id", "row_no"], "left").withColumn(
        "formula", formulas.remap_row_references("formula", "moves")
    )


def _infer_source_columns(kpi_rows: DataFrame) -> DataFrame:
    """Map each data tab to the column that source rows most often filter on, per workbook."""
    map_entry = F.struct("data_tab", "column")
    return (
        kpi_rows.filter(F.col("block") != TOTAL)
        .withColumn("column", F.explode(formulas.extract_source_columns("formula")))
        .groupBy("book_id", formulas.tab_of(F.col("column")).alias("data_tab"))
        .agg(F.mode("column", deterministic=True).alias("column"))
        .groupBy("book_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("source_columns"))
    )
