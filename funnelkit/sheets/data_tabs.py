"""Publish records to the data tabs that a scorecard's formulas aggregate.

Each tab has a header row. Column S holds a flag that is hard to compute in a formula: whether the
record's business-day ordinal within its quarter is at most that of the reporting date.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.functions.a1 import letters_to_number
from funnelkit.functions.columns import (
    typed_literal,
    min_struct,
    is_true,
    all_not_null,
    total,
)
from funnelkit.functions.criteria import all_of
from funnelkit.functions.dates import quarter_end, quarter_start
from funnelkit.functions.parsing import SERIAL_EPOCH
from funnelkit.funnel.codes import DEFAULT_AS_OF, TOTAL
from funnelkit.funnel.kpis import BOOKED, CASES, DEALS, HEADLINE_CRITERIA, HELD
from funnelkit.operators.business_days import quarter_ordinal_on, with_quarter_ordinal
from funnelkit.operators.periods import join_periods, filter_periods
from funnelkit.operators.records import union_by_name
from funnelkit.reports.scorecard import scorecard_figures
from funnelkit.session import run_concurrently
from funnelkit.sheets.frames import table_to_cells
from funnelkit.sheets.grid import underlying_value
from funnelkit.sheets.publishing import publish_tabs
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

Layout = Mapping[str, Mapping[str, str]]

# The column in which the workbooks' formulas expect each field.
_CODE_COLUMNS = dict(kind="N", sides="O")
LAYOUT = {
    "interviews": dict(
        interview_id="A", source="D", booked_at="E", held_at="F", kind="N"
    ),
    "settings": dict(
        setting_id="A",
        staff_class="G",
        source="H",
        interview_at="J",
        set_at="K",
        **_CODE_COLUMNS,
    ),
    "people": dict(
        candidate_id="A", source="B", set_at="C", interview_at="J", **_CODE_COLUMNS
    ),
    "companies": dict(company_id="A", source="B", set_at="C"),
    "deals": dict(
        deal_id="A",
        staff_class="G",
        closed_at="I",
        base_salary="L",
        source="M",
        **_CODE_COLUMNS,
    ),
}
FLAG_COLUMN = {"in_cut": "S"}

# Maps each headline scorecard KPI to its data tab and event time column.
_HEADLINE_KPIS = {
    "booked": ("interviews", "booked_at"),
    "held": ("interviews", "held_at"),
    "cases": ("settings", "set_at"),
    "people": ("people", "set_at"),
    "companies": ("companies", "set_at"),
    "deals": ("deals", "closed_at"),
}


def publish_scorecard_data_tabs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    book_id: int = 1,
    as_of: date = DEFAULT_AS_OF,
    columns: Layout | None = None,
) -> DataFrame:
    """Publish the interviews, people, companies and deals tabs used by the scorecard formulas.

    Booked and held interviews get separate rows. People and companies are deduplicated to their
    first valid setting per quarter. ``columns`` overrides column positions, for example
    ``{"deals": {"source": "B"}}``. The job fails if the published counts differ from the scorecard.
    """
    sheets = ("interviews", "people", "companies", "deals")
    overrides = {sheet: (columns or {}).get(sheet, {}) for sheet in sheets}
    cells = _publish(
        Tables(spark, data_dir), Store(spark, out_dir), book_id, as_of, overrides
    )
    return cells.select("sheet", "row_no", "col_no", "formatted")


def publish_settings_tab(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    book_id: int = 1,
    as_of: date = DEFAULT_AS_OF,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the valid settings to the data tab used by a workbook's formulas.

    ``columns`` overrides column positions, for example ``{"source": "B"}``. The job fails if the
    published case counts differ from the scorecard.
    """
    overrides = {"settings": columns or {}}
    cells = _publish(
        Tables(spark, data_dir), Store(spark, out_dir), book_id, as_of, overrides
    )
    return cells.select("row_no", "col_no", "formatted", "raw")


def get_flagged_records(tables: Tables, sheet: str, as_of: date) -> DataFrame:
    """Return a data tab's records with all fields, event time ``at`` and the ``in_cut`` flag."""
    periods = tables["report_periods"]
    within_cutoff = is_true(
        F.col("ordinal") <= quarter_ordinal_on(as_of, periods)
    ).cast("int")
    records = with_quarter_ordinal(_records(tables, sheet), "at", periods, "ordinal")
    return records.withColumn("in_cut", within_cutoff)


def _publish(
    tables: Tables, store: Store, book_id: int, as_of: date, overrides: Layout
) -> DataFrame:
    positions = {
        sheet: _get_column_numbers(sheet, letters)
        for sheet, letters in overrides.items()
    }

    def build_tab_cells(sheet: str) -> DataFrame:
        sort_keys = [
            "at",
            next(iter(LAYOUT[sheet])),
            *(["held_at"] if sheet == "interviews" else []),
        ]
        records = get_flagged_records(tables, sheet, as_of).select(
            "at", *positions[sheet]
        )
        return table_to_cells(records, sort_keys, positions[sheet]).withColumn(
            "sheet", F.lit(sheet)
        )

    cells = union_by_name(run_concurrently(store.spark, build_tab_cells, positions))
    published_cells = publish_tabs(store, cells, book_id, positions)
    _check_counts(published_cells, positions, tables, as_of)
    return published_cells


def _get_column_numbers(sheet: str, overrides: Mapping[str, str]) -> dict[str, int]:
    defaults = LAYOUT[sheet] | FLAG_COLUMN
    positions = {
        field: letters_to_number(letter.upper())
        for field, letter in {**defaults, **overrides}.items()
    }
    if set(overrides) - set(defaults) or len(set(positions.values())) < len(positions):
        raise ValueError(
            f"tab {sheet} needs a column of its own for each of {list(defaults)}"
        )
    return positions


def _records(tables: Tables, sheet: str) -> DataFrame:
    """Return a tab's records, with their event time in the ``at`` column."""
    if sheet == "interviews":
        booked, held = (
            tables["interviews"].filter(kpi.counts()).withColumn("at", F.col(kpi.time))
            for kpi in (BOOKED, HELD)
        )
        return union_by_name([booked.drop("held_at", "kind"), held.drop("booked_at")])
    kpi = DEALS if sheet == "deals" else CASES
    records = tables[kpi.table].filter(kpi.counts())
    if sheet in ("people", "companies"):
        id_col, *fields = LAYOUT[sheet]
        first_setting = min_struct(
            *dict.fromkeys(["set_at", "setting_id", *fields])
        ).alias("first")
        per_quarter = records.filter(all_not_null(id_col)).groupBy(
            id_col, quarter_start("set_at")
        )
        records = per_quarter.agg(first_setting).select(id_col, "first.*")
    return records.withColumn("at", F.col(kpi.time))


def _check_counts(
    cells: DataFrame,
    positions: Mapping[str, Mapping[str, int]],
    tables: Tables,
    as_of: date,
) -> None:
    """Reconcile the cells with the scorecard per calendar quarter, using the total block's logic."""
    field_names = {
        f"{sheet}!{n}": field
        for sheet in positions
        for field, n in positions[sheet].items()
    }
    field = typed_literal(field_names, "map<string,string>")[
        F.concat_ws("!", "sheet", "col_no")
    ]
    required_fields = [
        "in_cut",
        "staff_class",
        "sides",
        *dict.fromkeys(time_col for _, time_col in _HEADLINE_KPIS.values()),
    ]
    records = (
        cells.filter(F.col("row_no") > 1)
        .select(
            "sheet", "row_no", field.alias("field"), underlying_value().alias("value")
        )
        .filter(F.col("field").isin(required_fields))
        .groupBy("sheet", "row_no")
        .pivot("field", required_fields)
        .agg(F.max("value"))
    )
    kpis = {
        kpi: source for kpi, source in _HEADLINE_KPIS.items() if source[0] in positions
    }
    serial_dates = [
        F.when(
            (F.col("sheet") == sheet) & all_of(HEADLINE_CRITERIA.get(kpi, ())),
            F.col(time_col),
        )
        for kpi, (sheet, time_col) in kpis.items()
    ]
    kpi_dates = records.filter("in_cut = '1'").select(serial_dates).toDF(*kpis)
    event_date = F.date_add(
        F.lit(SERIAL_EPOCH), F.floor(F.col("serial").cast("double")).cast("int")
    )
    quarters = filter_periods(tables["report_periods"], "quarter").filter(
        (F.col("start_date") == quarter_start("start_date"))
        & (F.col("end_date") == quarter_end("start_date"))
    )
    published_events = join_periods(
        kpi_dates.unpivot([], list(kpis), "kpi", "serial"), event_date, quarters
    )
    expected = scorecard_figures(
        tables, quarters.withColumn("block", F.lit(TOTAL)), as_of
    )
    mismatches = (
        union_by_name(
            [
                published_events,
                expected.unpivot("period_id", list(kpis), "kpi", "reported"),
            ]
        )
        .groupBy("period_id", "kpi")
        .agg(F.count("serial").alias("in_cells"), total("reported").alias("reported"))
        .filter("in_cells != reported")
    )
    if mismatch := mismatches.first():
        raise OutputValidationError(
            f"the published cells disagree with the scorecard: {mismatch.asDict()}"
        )
