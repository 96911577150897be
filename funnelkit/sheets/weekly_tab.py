"""Publish a quarter's weekly plan-versus-actual report in the workbook layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.functions.columns import (
    blank_to_null,
    typed_literal,
    integer_divide,
    safe_divide,
    explode_rows,
)
from funnelkit.functions.dates import quarter_of, quarter_start
from funnelkit.functions.formatting import format_tenths, format_unrounded
from funnelkit.funnel.kpis import WEEKLY_RATES
from funnelkit.funnel.staff import deduplicate_staff
from funnelkit.operators.periods import filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import number_rows
from funnelkit.plans.weekly import FIGURE_COLUMNS, PLAN_SUFFIX, build_person_report
from funnelkit.session import checkpoint
from funnelkit.sheets.publishing import publish_tabs
from funnelkit.sheets.reading import MEASURES, unpivot_weekly_cells
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

PERSON_TAB = "weekly_person"

_FIRST_ROW = 3
_FIRST_COLUMN = 7
_RATE_OPERANDS = {
    rate + suffix: [operand.name + suffix for operand in operands]
    for rate, operands in WEEKLY_RATES.items()
    for suffix in ("", PLAN_SUFFIX)
}
_COUNT_COLUMNS = [name for name in FIGURE_COLUMNS if name not in _RATE_OPERANDS]
_LINES_SCHEMA = """array<struct<
    line:int, labels:array<string>, period_ids:array<string>, is_average:boolean>>"""


class WeeklyLayout:
    """Row layout shared by all owner blocks for the calendar quarter containing the date ``quarter``."""

    def __init__(self, periods: DataFrame, quarter: date) -> None:
        first_day = quarter_of(quarter)
        self.weeks = filter_periods(periods, "week").filter(
            quarter_start("start_date") == first_day
        )
        sorted_weeks = self.weeks.orderBy("start_date", "period_id").collect()
        self._lines = _build_block_lines(sorted_weeks, first_day.month)
        self._height = self._lines[-1]["line"] + 1

    def position(self) -> Column:
        """Return the 1-based index of the block containing each cell."""
        return integer_divide(F.col("row_no") - _FIRST_ROW, self._height) + 1

    def cells(
        self, blocks: DataFrame, counts: DataFrame, first_columns: Mapping[str, int]
    ) -> DataFrame:
        """Build cells for the tabs in ``first_columns``, which maps each to its first value column.

        ``blocks`` has ``sheet``, ``owner``, ``name`` and ``position`` columns. ``counts`` holds the
        actual and plan columns per sheet, owner and week; missing counts default to 0.
        """
        owners = blocks.withColumn(
            "top", _FIRST_ROW + (F.col("position") - 1) * self._height
        )
        first_column = typed_literal(dict(first_columns), "map<string,int>")[
            F.col("sheet")
        ]
        cell_dfs = [
            _build_header_cells(blocks.sparkSession, first_columns),
            _build_label_cells(owners, self._lines),
            _build_figure_cells(owners, self._lines, counts, first_column),
        ]
        return union_by_name(cell_dfs).filter(F.col("formatted") != "")


def build_person_blocks(staff: DataFrame, sheet: str) -> DataFrame:
    """Build one block per agent in ``staff``, ordered by agent ID."""
    owner = F.col("agent_id").cast("string")
    return number_rows(
        deduplicate_staff(staff, "short_name"), ["agent_id"], "position"
    ).select(
        F.lit(sheet).alias("sheet"),
        owner.alias("owner"),
        F.coalesce(blank_to_null("short_name"), owner).alias("name"),
        "position",
    )


def publish_weekly_report_tab(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    quarter: date = date(2026, 7, 1),
    book_id: int = 1,
    sheet: str = PERSON_TAB,
) -> DataFrame:
    """Publish a quarter's weekly report as a tab: a block per person, with subtotals and averages.

    ``quarter`` is any date in the quarter. The entire tab is overwritten and then read back, and
    the job fails if its values differ from the report. Returns the cells, with each metric's
    unrounded value as ``amount``.
    """
    tables = Tables(spark, data_dir)
    layout = WeeklyLayout(tables["report_periods"], quarter)
    blocks = build_person_blocks(tables["staff"], sheet)
    report = checkpoint(
        build_person_report(tables, weeks=layout.weeks).drop("short_name")
    )
    report = report.withColumns(
        {"sheet": F.lit(sheet), "owner": F.col("agent_id").cast("string")}
    )
    cells = layout.cells(blocks, report, {sheet: _FIRST_COLUMN})
    published_cells = publish_tabs(Store(spark, out_dir), cells, book_id, [sheet])
    _check_round_trip(published_cells, report.join(blocks, "owner"), layout.position())
    return published_cells.selectExpr(
        "row_no", "col_no", "formatted", "double(raw) AS amount"
    )


def _build_block_lines(weeks: Sequence[Row], first_month: int) -> list[dict]:
    """Return the offset, labels and weeks to aggregate for each metric row in a block."""
    weeks_by_month = {
        month: [week for week in weeks if week.start_date.month == month]
        for month in range(first_month, first_month + 3)
    }

    def build_line(
        labels: list[str], included_weeks: Sequence[Row], is_average: bool = False
    ) -> dict:
        period_ids = [week.period_id for week in included_weeks]
        return {"labels": labels, "period_ids": period_ids, "is_average": is_average}

    rows = [None, None]
    for month_weeks in weeks_by_month.values():
        for week in month_weeks:
            date_labels = [
                day.isoformat().replace("-", "/")
                for day in (week.start_date, week.end_date)
            ]
            rows.append(build_line([*date_labels, week.label], [week]))
        rows += [build_line([], month_weeks), None]
    rows += [
        None,
        *[
            build_line(["", "", f"{month}月"], month_weeks, True)
            for month, month_weeks in weeks_by_month.items()
        ],
    ]
    return [{"line": offset, **row} for offset, row in enumerate(rows) if row]


def _build_header_cells(
    spark: SparkSession, first_columns: Mapping[str, int]
) -> DataFrame:
    actual_label, plan_label = MEASURES
    cells = [
        {
            "sheet": sheet,
            "row_no": row_no,
            "col_no": first_column + 2 * kpi_index + col_offset,
            "formatted": text,
        }
        for sheet, first_column in first_columns.items()
        for kpi_index, name in enumerate(FIGURE_COLUMNS[::2])
        for row_no, col_offset, text in (
            (1, 0, name),
            (2, 0, actual_label),
            (2, 1, plan_label),
        )
    ]
    schema = "array<struct<sheet:string,row_no:long,col_no:int,formatted:string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(cells, schema))
    )


def _build_label_cells(owners: DataFrame, lines: list[dict]) -> DataFrame:
    header_columns = {
        "line": F.lit(0),
        "labels": F.array(F.col("position").cast("string"), "name"),
    }
    body_rows = owners.select(
        "sheet", "top", F.inline(typed_literal(lines, _LINES_SCHEMA))
    )
    return (
        union_by_name([owners.withColumns(header_columns), body_rows])
        .selectExpr(
            "sheet", "top + line AS row_no", "posexplode(labels) AS (place, formatted)"
        )
        .selectExpr("sheet", "row_no", "place + 1 AS col_no", "formatted")
    )


def _build_figure_cells(
    owners: DataFrame, lines: list[dict], report: DataFrame, first_column: Column
) -> DataFrame:
    """Build the metric cells. Each is a sum, a ratio of sums, or an average over active weeks."""
    numerator_exprs = [
        f"sum({_RATE_OPERANDS.get(name, [name])[0]})" for name in FIGURE_COLUMNS
    ]
    denominator_exprs = [
        (
            f"sum({_RATE_OPERANDS[name][1]})"
            if name in _RATE_OPERANDS
            else f"count_if({name} > 0)"
        )
        for name in FIGURE_COLUMNS
    ]
    is_rate = F.col("place").isin(
        [FIGURE_COLUMNS.index(name) for name in _RATE_OPERANDS]
    )
    is_average = F.col("is_average")
    numerator = F.col("top")
    denominator = F.expr("bottoms[place]")
    amount = F.when(
        is_rate | is_average, safe_divide(numerator, denominator)
    ).otherwise(numerator)
    formatted = (
        F.when(is_rate, format_tenths(numerator, denominator, as_percent=True))
        .when(is_average, format_tenths(numerator, denominator))
        .otherwise(numerator.cast("string"))
    )
    return (
        owners.select(
            "sheet", "owner", "top", F.inline(typed_literal(lines, _LINES_SCHEMA))
        )
        .withColumn("period_id", F.explode_outer("period_ids"))
        .join(report, ["sheet", "owner", "period_id"], "left")
        .fillna(0, _COUNT_COLUMNS)
        .groupBy("sheet", F.expr("top + line AS row_no"), "is_average")
        .agg(
            F.expr(f"array({', '.join(numerator_exprs)}) AS tops"),
            F.expr(f"array({', '.join(denominator_exprs)}) AS bottoms"),
        )
        .select("*", F.posexplode("tops").alias("place", "top"))
        .filter(~(is_rate & is_average))
        .select(
            "sheet",
            "row_no",
            (F.col("place") + first_column).alias("col_no"),
            formatted.alias("formatted"),
            format_unrounded(amount).alias("raw"),
        )
    )


def _check_round_trip(cells: DataFrame, report: DataFrame, position: Column) -> None:
    published_values = unpivot_weekly_cells(cells).withColumns(
        {"position": position, "surplus": F.lit(1)}
    )
    exploded_metrics = explode_rows(
        {"kpi": name, "measure": measure, "amount": F.col(name + suffix).cast("double")}
        for name in FIGURE_COLUMNS[::2]
        for measure, suffix in zip(MEASURES.values(), ("", PLAN_SUFFIX))
    )
    expected_values = report.filter(F.col("label").endswith("W")).select(
        "position",
        F.col("label").alias("week_label"),
        exploded_metrics,
        F.lit(-1).alias("surplus"),
    )
    differences = (
        union_by_name([published_values, expected_values])
        .groupBy("position", "week_label", "kpi", "measure", "amount")
        .agg(F.sum("surplus").alias("surplus"))
    )
    if mismatch := differences.filter("surplus != 0").first():
        raise OutputValidationError(
            f"the published tab disagrees with the report: {mismatch.asDict()}"
        )
