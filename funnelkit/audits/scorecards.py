"""Audits of manually maintained scorecard tabs, whose source blocks are edited copies of the total block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, total
from funnelkit.functions.formulas import extract_conditions, filter_source_conditions
from funnelkit.functions.parsing import cast_if_matches
from funnelkit.funnel.codes import TOTAL
from funnelkit.operators.joins import salted_join
from funnelkit.reports.scorecard_rows import HEADCOUNT
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import underlying_value
from funnelkit.sheets.scorecard_tabs import (
    FIRST_FIGURE_COLUMN,
    KPI_KEY,
    extract_kpi_rows,
    extract_row_labels,
    find_missing_rows,
    filter_scorecard_cells,
)
from funnelkit.sources.tables import read_table


def missing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the KPIs in each scorecard's total block that are missing from a source block.

    Headcount is exempt, since it cannot be split by source.
    """
    return find_missing_rows(
        extract_kpi_rows(read_table(spark, data_dir, "sheet_cells"))
    )


def audit_definition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source formula has the total formula's conditions plus one source filter.

    A finding is a ``missing`` or ``extra`` condition, or an invalid ``source_filter``.
    """
    kpi_rows = extract_kpi_rows(
        read_table(spark, data_dir, "sheet_cells"), with_formula=True
    )
    in_total = F.col("block") == TOTAL
    definitions = (
        kpi_rows.filter(in_total)
        .groupBy("book_id", *KPI_KEY)
        .agg(F.min_by(extract_conditions("formula"), "row_no").alias("wanted"))
    )
    source_rows = kpi_rows.filter(~in_total).withColumn(
        "found", extract_conditions("formula")
    )
    source_conditions = filter_source_conditions("found")
    has_invalid_filter = (F.size("wanted") > 0) & (F.size(source_conditions) != 1)
    findings = [
        F.array_except("wanted", "found").alias("missing"),
        F.array_except("found", F.concat("wanted", source_conditions)).alias("extra"),
        F.when(has_invalid_filter, F.lit([""])).alias("source_filter"),
    ]
    return (
        salted_join(
            source_rows, definitions, ["book_id", *KPI_KEY], spread_by=["row_no"]
        )
        .unpivot(
            ["book_id", "row_no", "block", *KPI_KEY], findings, "finding", "conditions"
        )
        .withColumn("condition", F.explode("conditions"))
        .select("book_id", "row_no", "finding", "condition", "block", *KPI_KEY)
    )


def audit_report_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scorecard's row counts per block and per label against its total block."""
    return summarize_report_shape(read_table(spark, data_dir, "sheet_cells"))


def summarize_report_shape(cells: DataFrame) -> DataFrame:
    """Compute the :func:`audit_report_shape` result for the given cells."""
    in_total = F.col("block") == TOTAL
    is_headcount = F.col("label") == HEADCOUNT
    counts = checkpoint(
        extract_row_labels(cells)
        .filter(all_not_null("block"))
        .withColumn("label", F.coalesce("detail", "title", F.lit("")))
        .withColumns({"in_total": in_total, "to_copy": in_total & ~is_headcount})
        .unpivot(
            ["book_id", "in_total", "to_copy"], ["block", "label"], "check_kind", "name"
        )
        .groupBy("book_id", "check_kind", "name")
        .agg(
            F.count("*").alias("found"),
            F.count_if("in_total").alias("in_total"),
            F.count_if("to_copy").alias("to_copy"),
        )
    )
    is_block = F.col("check_kind") == "block"
    workbook_stats = (
        counts.filter(is_block)
        .groupBy("book_id")
        .agg(F.count("*").alias("blocks"), F.sum("to_copy").alias("rows_per_source"))
    )
    expected = (
        F.when(is_block & (F.col("name") == TOTAL), F.col("found"))
        .when(is_block, F.col("rows_per_source"))
        .when(F.col("name") == HEADCOUNT, F.col("in_total"))
        .otherwise(F.col("in_total") * F.col("blocks"))
    )
    return (
        salted_join(counts, workbook_stats, ["book_id"], spread_by=["name"])
        .select("book_id", "check_kind", "name", expected.alias("expected"), "found")
        .withColumn("ok", F.col("found") == F.col("expected"))
    )


def reconcile_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scorecard's source blocks sum to the total for count-based KPIs."""
    cells = read_table(spark, data_dir, "sheet_cells")
    kpi_rows = extract_kpi_rows(cells, with_formula=True)
    numeric_cells = (
        filter_scorecard_cells(cells)
        .filter(F.col("col_no") >= FIRST_FIGURE_COLUMN)
        .withColumn(
            "number", cast_if_matches(underlying_value(), "[0-9]{1,12}", "long")
        )
        .select("book_id", "row_no", "col_no", "number")
        .filter(all_not_null("number"))
    )
    in_total = F.col("block") == TOTAL
    join_keys = ["book_id", "col_no", *KPI_KEY]
    count_kpi_rows = kpi_rows.filter(in_total & F.col("formula").contains("countifs("))
    totals = numeric_cells.join(count_kpi_rows, ["book_id", "row_no"])
    source_sums = (
        numeric_cells.join(kpi_rows.filter(~in_total), ["book_id", "row_no"])
        .groupBy(*join_keys)
        .agg(total("number").alias("source_sum"), F.count("*").alias("source_rows"))
    )
    return (
        salted_join(totals, source_sums, join_keys, "left", spread_by=["row_no"])
        .withColumnRenamed("number", "total")
        .select(
            "book_id",
            "row_no",
            "col_no",
            *KPI_KEY,
            "total",
            "source_sum",
            "source_rows",
        )
        .fillna(0)
        .withColumn("gap", F.col("total") - F.col("source_sum"))
    )
