"""Detect, trace and fix the inclusive end-date bug in workbook formulas.

``"<="&end`` compares timestamps with 00:00 on a period's last day, excluding events later that day.
The correct, half-open bound is ``"<"&(end+1)``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.functions import a1
from funnelkit.functions.columns import matches_fully, all_not_null
from funnelkit.sheets.dependencies import find_downstream_cells
from funnelkit.sheets.grid import (
    CELL_KEY,
    ALL_TABS,
    TAB_KEY,
    filter_cells_by_header,
    underlying_value,
)
from funnelkit.sheets.typed import DATE_HEADERS
from funnelkit.sources.store import Store
from funnelkit.sources.tables import read_table

LTE_OPERATOR = '"<="'
INCLUSIVE_BOUND = f"{LTE_OPERATOR}&"
HALF_OPEN_BOUND = '"<"&(end+1)'

# Only this exact form is known to refer to a period's end; all others need manual review.
_REPLACEABLE_BOUND_PATTERN = re.escape(f"{INCLUSIVE_BOUND}end") + "(?![A-Za-z0-9_])"


def audit_time_components(
    spark: SparkSession, data_dir: str, *, headers: Sequence[str] = DATE_HEADERS
) -> DataFrame:
    """Profile date columns for serial values with a time component, which the bug can affect."""
    value = F.when(F.col("row_no") > 1, underlying_value())
    known_headers = F.lit(list(headers))
    header_no = F.when(
        F.col("row_no") == 1, F.array_position(known_headers, F.col("formatted"))
    )
    cells = read_table(spark, data_dir, "sheet_cells")
    header_cells = cells.filter(
        (F.col("row_no") == 1) & F.col("formatted").isin(list(headers))
    )
    return (
        header_cells.unionByName(filter_cells_by_header(cells, ALL_TABS, headers))
        .groupBy(*TAB_KEY, "col_no")
        .agg(
            F.max(header_no).cast("int").alias("header"),
            F.count_if(value != "").alias("cells"),
            F.count_if(matches_fully(value, r"[0-9]+(?:\.[0-9]+)?")).alias("serials"),
            F.count_if(matches_fully(value, r"[0-9]+\.0*[1-9][0-9]*")).alias(
                "with_time"
            ),
        )
        .withColumn("header", F.element_at(known_headers, F.col("header")))
        .withColumn("other_values", F.col("cells") - F.col("serials"))
    )


def find_inclusive_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the formulas with inclusive and half-open bounds in each tab."""
    is_inclusive = F.col("formula").contains(INCLUSIVE_BOUND)
    return (
        read_table(spark, data_dir, "sheet_cells")
        .filter(all_not_null("formula"))
        .groupBy(*TAB_KEY)
        .agg(
            F.count("*").alias("formulas"),
            F.count_if(is_inclusive).alias("inclusive"),
            F.count_if(F.col("formula").contains(HALF_OPEN_BOUND)).alias("half_open"),
            F.min(F.when(is_inclusive, F.struct("row_no", "col_no"))).alias(
                "first_cell"
            ),
        )
        .withColumn("first_cell", a1.address("first_cell.row_no", "first_cell.col_no"))
    )


def inclusive_bound_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every subtotal, rate and running total that depends on a formula with the faulty bound.

    ``hops`` is the distance to the nearest faulty cell and ``faulty_cells`` how many it rests on.
    """
    formulas = read_table(spark, data_dir, "sheet_cells").filter(
        all_not_null("formula")
    )
    faulty_cells = formulas.filter(F.col("formula").contains(INCLUSIVE_BOUND))
    return find_downstream_cells(formulas, origins=faulty_cells).withColumnRenamed(
        "origins", "faulty_cells"
    )


def rewrite_inclusive_bounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite inclusive end bounds as half-open, save the snapshot, and list cells for review.

    Returns every cell whose formula contained ``"<="``, with counts of ``replaced`` and
    ``remaining`` occurrences. The saved snapshot is validated to contain no replaceable bounds.
    """
    cells = read_table(spark, data_dir, "sheet_cells")
    new_formula = F.regexp_replace(
        "formula", _REPLACEABLE_BOUND_PATTERN, HALF_OPEN_BOUND
    )
    snapshot = cells.withColumn("formula", new_formula)
    Store(spark, out_dir).replace(
        "repaired_cells", snapshot, check=_check_no_replaceable_bounds
    )
    return cells.filter(F.col("formula").contains(LTE_OPERATOR)).select(
        *CELL_KEY,
        new_formula.alias("new_formula"),
        F.regexp_count("formula", F.lit(_REPLACEABLE_BOUND_PATTERN)).alias("replaced"),
        F.regexp_count(new_formula, F.lit(re.escape(LTE_OPERATOR))).alias("remaining"),
    )


def _check_no_replaceable_bounds(cells: DataFrame) -> None:
    if remaining := cells.filter(
        F.col("formula").rlike(_REPLACEABLE_BOUND_PATTERN)
    ).count():
        raise OutputValidationError(
            f"{remaining} formulas still have a replaceable bound"
        )
