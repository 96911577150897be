"""Recompute scorecard formulas from source records to find stale or manually overwritten values.

Only the formula pattern used to build the scorecards is supported:
``=map(STARTS,ENDS,lambda(start,end,countifs(deals!I:I,">="&start,...)))``. Its conditions are
parsed with a regex and passed as data to :mod:`funnelkit.operators.conditional_counts`.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import a1
from funnelkit.functions.columns import typed_literal, matches_fully, all_not_null
from funnelkit.functions.parsing import cast_if_matches, parse_date
from funnelkit.funnel.codes import DEFAULT_AS_OF
from funnelkit.operators.conditional_counts import (
    BEFORE,
    DIFFERS,
    EQUALS,
    FROM,
    count_where,
    to_half_day_bound,
)
from funnelkit.operators.joins import salted_join
from funnelkit.session import checkpoint
from funnelkit.sheets.data_tabs import FLAG_COLUMN, LAYOUT, get_flagged_records
from funnelkit.sheets.grid import underlying_value
from funnelkit.sheets.scorecard_tabs import (
    FIRST_FIGURE_COLUMN,
    KPI_KEY,
    extract_kpi_rows,
    filter_scorecard_cells,
)
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

REVIEW_TABLE = "unsupported_formulas"

_ROW_KEYS = ["book_id", "row_no"]
_FROM_START = '">="&start'
_WHOLE_LAST_DAY = '"<"&(end+1)'
_TO_END = '"<="&end'
_BOUNDS_PATTERN = "|".join(map(re.escape, (_FROM_START, _WHOLE_LAST_DAY, _TO_END)))
_CONDITION_PATTERN = f'([a-z]+![A-Z]+:[A-Z]+),({_BOUNDS_PATTERN}|"(?:<>[^"]*)?"|[0-9]+|{a1.CELL_ADDRESS})'
_FORMULA_PATTERN = rf'=map\([^,()"]+,[^,()"]+,lambda\(start,end,countifs\(({_CONDITION_PATTERN}(?:,{_CONDITION_PATTERN})*+)\)\)\)'


def recount_scorecard_formulas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Recompute each scorecard formula, bugs included, and compare it with the displayed value.

    Uses the records of the published data tabs, with their flag as of ``as_of``. Unsupported
    COUNTIFS formulas have a null ``recounted`` and are saved for manual review.
    """
    tables = Tables(spark, data_dir)
    cells = filter_scorecard_cells(tables["sheet_cells"])
    kpi_rows = extract_kpi_rows(tables["sheet_cells"], with_formula=True)
    countifs_rows = kpi_rows.filter(F.col("formula").contains("countifs("))
    parsed = checkpoint(
        countifs_rows.join(
            _parse_count_formulas(countifs_rows, cells), _ROW_KEYS, "left"
        )
    )
    unsupported = parsed.filter(F.isnull("tab")).select(countifs_rows.columns)
    Store(spark, out_dir).replace(REVIEW_TABLE, unsupported)

    queries = checkpoint(
        salted_join(
            parsed.drop("formula"),
            _extract_periods(cells),
            ["book_id"],
            spread_by=["row_no"],
        )
        .withColumn("criteria", F.transform("conditions", _in_period))
        .drop("conditions")
    )
    tabs = {tab: get_flagged_records(tables, tab, as_of) for tab in LAYOUT}
    counts = count_where(queries.filter(all_not_null("tab")), tabs)
    cell_value = cast_if_matches(underlying_value(), "[0-9]{1,12}", "long").alias(
        "shown"
    )
    return (
        salted_join(queries, counts, ["tab", "criteria"], "left", spread_by=_ROW_KEYS)
        .join(
            cells.select(*_ROW_KEYS, "col_no", cell_value),
            [*_ROW_KEYS, "col_no"],
            "left",
        )
        .selectExpr(
            *_ROW_KEYS,
            "col_no",
            "block",
            *KPI_KEY,
            "shown",
            "count AS recounted",
            "shown - count AS gap",
        )
    )


def _extract_periods(cells: DataFrame) -> DataFrame:
    """Return the sheet columns that have ``start`` and ``end`` dates in their first two rows."""
    day = to_half_day_bound(
        F.when(F.length("formatted") == len("2026/07/01"), parse_date("formatted"))
    )
    bounds = [F.max(F.when(F.col("row_no") == row_no, day)) for row_no in (1, 2)]
    return (
        cells.filter(
            F.col("row_no").isin(1, 2) & (F.col("col_no") >= FIRST_FIGURE_COLUMN)
        )
        .groupBy("book_id", "col_no")
        .agg(bounds[0].alias("start"), bounds[1].alias("end"))
        .dropna()
    )


def _parse_count_formulas(countifs_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Parse each supported formula into ``tab`` and ``conditions``, resolving cell references."""
    field_by_range = {
        f"{tab}!{letter}:{letter}": field
        for tab, layout in LAYOUT.items()
        for field, letter in (layout | FLAG_COLUMN).items()
    }
    normalized_formula = F.regexp_replace("formula", '("[^"]*")|[$ ]', "$1")
    captures = [
        F.regexp_extract_all("pairs", F.lit(_CONDITION_PATTERN), group)
        for group in (1, 2)
    ]
    criterion = F.col("written")
    is_cell_ref = matches_fully(criterion, a1.CELL_ADDRESS)
    conditions = checkpoint(
        countifs_rows.select(
            *_ROW_KEYS,
            F.regexp_extract(normalized_formula, rf"\A{_FORMULA_PATTERN}\z", 1).alias(
                "pairs"
            ),
        )
        .select(*_ROW_KEYS, F.inline(F.arrays_zip(*captures)).alias("range", "written"))
        .withColumn(
            "cell",
            F.when(is_cell_ref, F.array(a1.row_of(criterion), a1.column_of(criterion))),
        )
    )
    cell_lookup = cells.select(
        "book_id", F.array("row_no", "col_no").alias("cell"), "formatted"
    )
    text = (
        F.when(all_not_null("cell"), F.coalesce("formatted", F.lit("")))
        .when(
            criterion.startswith('"<>'), F.regexp_extract(criterion, '"<>([^"]*)"', 1)
        )
        .when(~criterion.contains("&"), F.translate(criterion, '"', ""))
    )
    condition = F.struct(
        "field",
        F.when(F.isnull("cell"), criterion).alias("written"),
        text.alias("text"),
    )
    tab = F.substring_index("range", "!", 1)
    is_supported = (F.min(tab) == F.max(tab)) & F.bool_and(all_not_null("field"))
    return (
        salted_join(
            conditions, cell_lookup, ["book_id", "cell"], "left", spread_by=["row_no"]
        )
        .withColumn(
            "field", typed_literal(field_by_range, "map<string,string>")[F.col("range")]
        )
        .groupBy(_ROW_KEYS)
        .agg(
            F.when(is_supported, F.min(tab)).alias("tab"),
            F.sort_array(F.collect_set(condition)).alias("conditions"),
        )
        .filter(all_not_null("tab"))
    )


def _in_period(condition: Column) -> Column:
    """Bind a condition to the period; ``"<="&end`` excludes records after 00:00 on the last day."""
    criterion = condition["written"]
    end = F.col("end")
    bound = (
        F.when(criterion == _FROM_START, F.col("start"))
        .when(criterion == _TO_END, end + 1)
        .when(criterion == _WHOLE_LAST_DAY, end + 2)
    )
    operator = (
        F.when(criterion == _FROM_START, FROM)
        .when(bound.isNotNull(), BEFORE)
        .when(criterion.startswith('"<>'), DIFFERS)
        .otherwise(EQUALS)
    )
    return F.struct(
        condition["field"].alias("field"),
        operator.alias("test"),
        condition["text"].alias("text"),
        bound.alias("bound"),
    )
