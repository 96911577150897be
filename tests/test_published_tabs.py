"""Test published tabs as they are read by users and workbook formulas."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.functions.a1 import letters_of
from funnelkit.functions.parsing import SERIAL_EPOCH
from funnelkit.reports.scorecard import productivity_scorecard
from funnelkit.sheets import data_tabs, org_tabs, weekly_tab
from funnelkit.sheets.data_tabs import publish_scorecard_data_tabs, publish_settings_tab
from funnelkit.sheets.publishing import GRID_TABLE
from funnelkit.sheets.weekly_tab import publish_weekly_report_tab
from funnelkit.sources.tables import read_table
from tests.comparison import assert_rows
from tests.inputs import AUGUST_1W, FOURTH_QUARTER, JULY_5W, make_period


def test_counts_from_formula_input_columns_match_scorecard_cases(spark, sample_dir):
    rows = defaultdict(dict)
    for cell in publish_settings_tab(spark, sample_dir).filter("row_no > 1").collect():
        rows[cell.row_no][letters_of(cell.col_no)] = cell.raw or cell.formatted
    periods = read_table(spark, sample_dir, "report_periods")
    for metrics in (
        productivity_scorecard(spark, sample_dir).join(periods, "period_id").collect()
    ):
        start, end = (
            (day - SERIAL_EPOCH).days for day in (metrics.start_date, metrics.end_date)
        )
        matches = [
            (
                row.get("G") != "半常勤"
                if metrics.block == "total"
                else row.get("H") == metrics.block
            )
            for row in rows.values()
            if start <= float(row["K"]) < end + 1 and row["S"] == "1"
        ]
        assert sum(matches) == metrics.cases


def test_republishing_with_remapped_columns_leaves_no_stale_cells(
    spark, store, tables_with
):
    deals = [{"closed_at": "2026-08-19 23:59:59.999999", "source": "ads"}] * 2
    publish_scorecard_data_tabs(spark, tables_with(deals=deals), store.root)
    cells = publish_scorecard_data_tabs(
        spark,
        tables_with(deals=deals[:1], report_periods=[FOURTH_QUARTER]),
        store.root,
        as_of=date(2026, 8, 19),
        columns={"deals": {"source": "B"}},
    )
    assert_rows(
        cells.filter("row_no > 1").drop("sheet"),
        [(2, 1, "1"), (2, 2, "ads"), (2, 9, "2026/08/19 23:59:59"), (2, 19, "1")],
    )
    with pytest.raises(ValueError, match="column of its own"):
        publish_settings_tab(spark, tables_with(), columns={"source": "A"})


def test_data_tab_validation_fails_on_missing_records(spark, tables_with, monkeypatch):
    original = data_tabs._records
    monkeypatch.setattr(
        data_tabs, "_records", lambda *args: original(*args).filter("setting_id > 1")
    )
    cases = [{"valid": 1, "set_at": "2026-07-01"}] * 2
    data_dir = tables_with(negotiations=cases, report_periods=[FOURTH_QUARTER])
    with pytest.raises(OutputValidationError, match="'in_cells': 1, 'reported': 2"):
        publish_settings_tab(spark, data_dir)


@pytest.fixture
def two_agents(tables_with) -> str:
    """Write input tables for two agents and return the data directory.

    Agent 7 has 16 matchings and one approval in July week 4, and one matching in week 5.
    """
    own = {"agent_id": 7, "ownership": "自"}
    plan = {
        "owner_level": "person",
        "agent_id": 7,
        "plan_year": 2026,
        "period_label": "7月4W",
    }
    return tables_with(
        staff=[{"agent_id": 9, "short_name": ""}, {"agent_id": 7, "short_name": "Ann"}],
        report_periods=[
            JULY_5W,
            AUGUST_1W,
            make_period("july4", "week", "2026-07-20", "2026-07-26", "7月4W"),
            make_period("june5", "week", "2026-06-29", "2026-06-30", "6月5W"),
        ],
        matchings=[
            {**own, "requested_at": f"2026-07-{day}"} for day in [20] * 16 + [31]
        ],
        proposals=[
            {**own, "version": 1, "judgement": 1, "judged_at": "2026-07-26 23:00"}
        ],
        kpi_plans=[
            {**plan, "kpi": "own_matchings", "plan_value": -16},
            {**plan, "kpi": "own_approvals", "plan_value": 1},
        ],
    )


def test_weekly_tab_has_blocks_subtotals_and_active_week_averages(spark, two_agents):
    cells = publish_weekly_report_tab(spark, two_agents).collect()
    grid = {(cell.row_no, cell.col_no): cell.formatted for cell in cells}
    rows = {
        row: [grid.get((row, col)) for col in (1, 2, 3, 9, 10, 17, 18)]
        for row, _ in grid
    }
    assert {row: values for row, values in rows.items() if row <= 18} == {
        1: [None, None, None, "own_matchings", None, "rate_matching_approval", None],
        2: [None, None, None, "実", "予", "実", "予"],
        3: ["1", "Ann", None, None, None, None, None],
        5: ["2026/07/20", "2026/07/26", "7月4W", "16", "-16", "6.3%", "-6.3%"],
        6: ["2026/07/27", "2026/07/31", "7月5W", "1", "0", "0.0%", "-"],
        7: [None, None, None, "17", "-16", "5.9%", "-6.3%"],
        9: ["2026/08/01", "2026/08/02", "8月1W", "0", "0", "-", "-"],
        10: [None, None, None, "0", "0", "-", "-"],
        12: [None, None, None, "0", "0", "-", "-"],
        15: [None, None, "7月", "8.5", "-", None, None],
        16: [None, None, "8月", "-", "-", None, None],
        17: [None, None, "9月", "-", "-", None, None],
        18: ["2", "9", None, None, None, None, None],
    }
    assert max(grid) == (32, 40)
    amounts = {(cell.row_no, cell.col_no): cell.amount for cell in cells}
    assert [amounts[pos] for pos in ((3, 1), (7, 17), (6, 18), (15, 9))] == [
        None,
        1 / 17,
        None,
        8.5,
    ]


def test_publishing_another_quarter_overwrites_previous_output(
    spark, store, two_agents
):
    publish_weekly_report_tab(spark, two_agents, store.root)
    cells = publish_weekly_report_tab(
        spark, two_agents, store.root, quarter=date(2026, 5, 5)
    )
    labels = cells.filter("col_no = 3").select("formatted").distinct()
    assert_rows(labels, [("4月",), ("5月",), ("6月",), ("6月5W",)])


def test_weekly_tab_validation_fails_on_round_trip_mismatch(
    spark, two_agents, monkeypatch
):
    monkeypatch.setattr(
        weekly_tab, "format_unrounded", lambda value: F.round(value).cast("string")
    )
    with pytest.raises(OutputValidationError, match="rate_"):
        publish_weekly_report_tab(spark, two_agents)


def test_weekly_workbook_has_four_tabs_and_no_stale_cells(
    spark, store, two_agents, empty_dir
):
    cells = org_tabs.publish_org_report_tabs(spark, two_agents, store.root)
    july_matchings = cells.filter("col_no = 8 AND row_no IN (7, 22)").select(
        "sheet", "amount"
    )
    assert_rows(
        july_matchings, [(tab, 17.0) for tab in (*org_tabs.UNIT_TABS, "weekly_company")]
    )
    person_tab_df = store.read(GRID_TABLE).filter("sheet = 'weekly_person'")
    standalone_df = publish_weekly_report_tab(spark, two_agents).drop("amount")
    assert_rows(person_tab_df.select(standalone_df.columns), standalone_df.collect())

    org_tabs.publish_org_report_tabs(spark, empty_dir, store.root)
    max_rows_df = store.read(GRID_TABLE).groupBy("sheet").agg(F.max("row_no"))
    assert sorted(max_row for _, max_row in max_rows_df.collect()) == [2, 2, 2, 14]


def test_unit_tab_validation_fails_when_totals_do_not_reconcile(
    spark, two_agents, monkeypatch
):
    original = org_tabs.role_counts
    monkeypatch.setattr(org_tabs, "role_counts", lambda *args: original(*args).limit(0))
    with pytest.raises(OutputValidationError, match="'roles': 0"):
        org_tabs.publish_org_report_tabs(spark, two_agents)
