"""Scorecard ratios that divide the wrong rows, such as settings by interviews held, not booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import matches_fully, all_not_null
from funnelkit.funnel.codes import TOTAL
from funnelkit.operators.joins import salted_join
from funnelkit.reports.scorecard_rows import HEADCOUNT
from funnelkit.session import checkpoint
from funnelkit.sheets.scorecard_tabs import KPI_KEY, extract_kpi_rows
from funnelkit.sources.tables import read_table

OPERANDS = ("numerator", "denominator")

_RANGE_PATTERN = "[a-z]+([0-9]+):[a-z]+[0-9]+"
_RATIO_PATTERN = rf"=arrayformula\({_RANGE_PATTERN}/{_RANGE_PATTERN}\)"
_SETTING_RATE_PATTERN = r"(?s)setting rate \(.*\)"


def audit_ratio_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both operands of each scorecard ratio reference the expected KPI and block.

    ``finding`` is ``no_target``, ``wrong_block``, ``wrong_heading``, ``wrong_detail`` or ``ok``.
    All blocks share the total block's headcount row by design. ``like_total`` is true if the total
    block's ratio references the same KPI, distinguishing copy errors from errors in the original.
    """
    kpi_rows = extract_kpi_rows(
        read_table(spark, data_dir, "sheet_cells"), with_formula=True
    )
    resolved = check_ratio_operands(kpi_rows)
    first_total_rows = (
        kpi_rows.filter(F.col("block") == TOTAL)
        .groupBy("book_id", *KPI_KEY)
        .agg(F.min("row_no").alias("row_no"))
    )
    total_targets = resolved.join(
        first_total_rows, ["book_id", "row_no"], "left_semi"
    ).select("book_id", *KPI_KEY, "operand", F.col("target").alias("totals_target"))
    join_keys = ["book_id", *KPI_KEY, "operand"]
    return salted_join(
        resolved, total_targets, join_keys, "left", spread_by=["row_no"]
    ).select(
        "book_id",
        "row_no",
        "operand",
        "block",
        *KPI_KEY,
        "target_row",
        "finding",
        (F.col("target") == F.col("totals_target")).alias("like_total"),
    )


def check_ratio_operands(kpi_rows: DataFrame) -> DataFrame:
    """Return one row per ratio operand with its ``target``, ``expected`` and ``finding``."""
    normalized_formula = F.lower(F.translate("formula", "$ ", ""))
    target_rows = [
        F.regexp_extract(normalized_formula, _RATIO_PATTERN, group)
        .try_cast("long")
        .alias(operand)
        for group, operand in enumerate(OPERANDS, 1)
    ]
    operands = kpi_rows.filter(
        matches_fully(normalized_formula, _RATIO_PATTERN)
    ).unpivot(
        ["book_id", "row_no", "block", *KPI_KEY, "formula"],
        target_rows,
        "operand",
        "target_row",
    )
    targets = kpi_rows.select(
        "book_id",
        F.col("row_no").alias("target_row"),
        F.col("block").alias("target_block"),
        F.array(*KPI_KEY).alias("target"),
    )
    resolved = checkpoint(
        salted_join(
            operands, targets, ["book_id", "target_row"], "left", spread_by=["row_no"]
        )
    )
    target = F.col("target")
    expected = _expected_targets()[(F.col("operand") == OPERANDS[1]).cast("int")]
    expected_block = F.when(target[0] == HEADCOUNT, TOTAL).otherwise(F.col("block"))
    finding = (
        F.when(~all_not_null("target"), "no_target")
        .when(F.col("target_block") != expected_block, "wrong_block")
        .when(target[0] != expected[0], "wrong_heading")
        .when(target[1] != expected[1], "wrong_detail")
        .otherwise("ok")
    )
    return resolved.withColumns({"expected": expected, "finding": finding})


def _expected_targets() -> Column:
    """Return each operand's expected heading and detail from the row labels, or null if unknown."""

    def build_operands(*targets: tuple[Column | str, Column | str]) -> Column:
        return F.array(*[F.array(*map(F.lit, target)) for target in targets])

    heading, detail = map(F.col, KPI_KEY)
    cases = "settings (cases)"
    people = "settings (people)"
    settings_heading = F.regexp_replace(heading, "^setting rate", "settings")
    settings_detail = F.when(detail == "new setting rate", "new").otherwise("")
    return (
        F.when(detail == "per agent", build_operands((heading, ""), (HEADCOUNT, "")))
        .when(
            heading == "share",
            build_operands((people, "same quarter"), ("interviews held", "new")),
        )
        .when(
            matches_fully(heading, _SETTING_RATE_PATTERN),
            build_operands(
                (settings_heading, settings_detail), ("interviews booked", "")
            ),
        )
        .when(
            heading == "settings per person",
            build_operands((cases, detail), (people, detail)),
        )
        .when(
            heading == "close rate", build_operands(("deals", detail), (cases, detail))
        )
    )
