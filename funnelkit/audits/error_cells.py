"""Locate error values in workbooks and trace them to their origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import min_struct
from funnelkit.sheets.dependencies import trace_origins
from funnelkit.sheets.grid import TAB_KEY, is_error
from funnelkit.sources.tables import read_table


def audit_error_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error cells by tab and error type, and report the first occurrence of each."""
    return count_error_cells(read_table(spark, data_dir, "sheet_cells"))


def count_error_cells(cells: DataFrame) -> DataFrame:
    """Compute the :func:`audit_error_cells` summary for the given cells."""
    first_cell = min_struct("row_no", "col_no")
    return (
        cells.filter(is_error())
        .groupBy(*TAB_KEY, F.col("formatted").alias("error"))
        .agg(
            F.count("*").alias("cells"),
            F.count("formula").alias("formula_cells"),
            first_cell["row_no"].alias("first_row"),
            first_cell["col_no"].alias("first_col"),
        )
    )


def trace_error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every error cell back to its origins, which are the only cells that need fixing.

    An origin is an error cell that depends on no other error cell. Errors that depend only on each
    other in a cycle have no origin and are omitted.
    """
    return trace_origins(read_table(spark, data_dir, "sheet_cells").filter(is_error()))
