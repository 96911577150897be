"""Test read and audit jobs on a small synthetic workbook against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from funnelkit.catalog import JOBS
from tests.comparison import assert_rows, started_ahead
from tests.inputs import make_tab_cells, write_tables

BOOKED = "interviews booked"
HELD = "interviews held"
CASES = "settings (cases)"
RATE = "setting rate (cases)"


def make_cell(
    formatted: str, raw: str | None = None, formula: str | None = None
) -> dict:
    return {"formatted": formatted, "raw": raw, "formula": formula}


# Starts at row 4. The "ads" source block omits interviews booked and divides by interviews held.
SCORECARD = [
    ["total", "headcount", None, "4"],
    ["total", BOOKED, None, make_cell("1,000", "1000", "=countifs(interviews!S:S,1)")],
    [
        "total",
        HELD,
        None,
        make_cell("9", None, '=countifs(interviews!S:S,1,interviews!F:F,"<="&end)'),
    ],
    ["total", CASES, None, make_cell("#REF!", None, "=countifs(settings!S:S,1)")],
    ["total", None, "per agent", "=arrayformula(D7:F7/$D$4:$F$4)"],
    ["total", RATE, None, make_cell("50%", "0.5", "=ArrayFormula( D7:F7 / D5:F5 )")],
    [
        "ads",
        HELD,
        None,
        make_cell("7", None, "=countifs(interviews!S:S,0,interviews!D:D,A10)"),
    ],
    ["ads", CASES, None, "=countifs(settings!$S:$S, 1)"],
    ["ads", None, "per agent", "=arrayformula(D7:F7/$D$4:$F$4)"],
    ["ads", RATE, None, "=arrayformula(D99:F99/D10:F10)"],
]
# The second owner's subtotal range overlaps the first block; the third has a broken reference.
WEEKLY = [
    [None, None, None, None, "outreach"],
    [None, None, None, None, "実", "予"],
    ["1", "Ann"],
    [
        None,
        None,
        "7月1W",
        make_cell("3", None, '=countifs(t!A:A,$B$3,t!B:B,"<"&(end+1))'),
        "-",
    ],
    [None, None, None, "=sum(E4:E4)"],
    ["2", "#N/A"],
    [None, None, "8月1W", make_cell("1", "1.25")],
    [None, None, None, "=sum(E4:E7)"],
    ["3", "Cy"],
    [None, None, "running total", "=E5+E8"],
    [None, None, None, make_cell("#REF!", None, "=sum(#REF!)")],
]
TABS = {
    "ads": [
        ["spend", "day", "campaign", "impressions", "clicks", "conversions"],
        [
            make_cell("¥900", "900"),
            make_cell("2026/07/31", "46234"),
            "",
            "100",
            "10",
            "3",
        ],
        ["0", "46204", None, "100", "0", "0"],
        ["5", "46234.999999", "left out", "1", "1", "1"],
    ],
    "matching_10": [
        ["matching_id", "request_date", "ownership"],
        ["1", " 2026/7/31 9:05 ", "自"],
        [],
        ["01", make_cell("2026/02/30", "46234.50"), "他"],
        ["2", ""],
        ["#反響承認#"],
    ],
    "matching_2": [["ownership", None, "matching_id"]],
}
EXPECTED = {
    "ad_channel_metrics": (
        "true",
        ("unknown", date(2026, 7, 1), 2, 200, 10, 3, 900, 0.05, 0.3, 300.0),
    ),
    "sheet_render_modes": (
        "row_no = 9",
        (9, "FORMATTED_VALUE", "total", RATE, None, "50%"),
        (9, "UNFORMATTED_VALUE", "total", RATE, None, "0.5"),
        (9, "FORMULA", "total", RATE, None, "=ArrayFormula( D7:F7 / D5:F5 )"),
    ),
    "sheet_ranges_stack": (
        "position IN (2, 3)",
        (
            2,
            "matching_10",
            4,
            "ownership||matching_id|||",
            "01",
            "2026/02/30",
            "他",
            *[None] * 3,
        ),
        (3, "matching_10", 5, "ownership||matching_id|||", "2", *[None] * 5),
    ),
    "unpivot_weekly_report": (
        "true",
        ("weekly_person", 4, 5, "Ann", "7月1W", "outreach", "actual", 3.0),
        ("weekly_person", 4, 6, "Ann", "7月1W", "outreach", "plan", None),
        ("weekly_person", 7, 5, "#N/A", "8月1W", "outreach", "actual", 1.25),
    ),
    "coerce_timestamps": (
        "true",
        (
            "matching_10",
            2,
            2,
            " 2026/7/31 9:05 ",
            datetime(2026, 7, 31, 9, 5),
            "parsed",
        ),
        ("matching_10", 4, 2, "2026/02/30", None, "invalid"),
        ("matching_10", 5, 2, "", None, "blank"),
    ),
    "decode_serial_dates": (
        "row_no IN (2, 4)",
        ("ads", 2, 2, "46234", datetime(2026, 7, 31)),
        ("ads", 4, 2, "46234.999999", datetime(2026, 8, 1)),
        ("matching_10", 2, 2, " 2026/7/31 9:05 ", None),
        ("matching_10", 4, 2, "46234.50", datetime(2026, 7, 31, 12)),
    ),
    "audit_time_components": (
        "true",
        ("ads", 2, "day", 3, 3, 1, 0),
        ("matching_10", 2, "request_date", 2, 1, 1, 1),
    ),
    "find_inclusive_bounds": (
        "true",
        ("scorecard", 9, 1, 0, "D6"),
        ("weekly_person", 5, 0, 1, None),
    ),
    "audit_error_cells": (
        "true",
        ("scorecard", "#REF!", 1, 1, 7, 4),
        ("weekly_person", "#N/A", 1, 0, 6, 2),
        ("weekly_person", "#REF!", 1, 1, 11, 5),
    ),
    "missing_kpis": ("true", ("ads", BOOKED, "", 5)),
    "audit_definition_drift": (
        "true",
        (10, "missing", "interviews!S:S,1", "ads", HELD, ""),
        (10, "missing", 'interviews!F:F,"<="&end', "ads", HELD, ""),
        (10, "extra", "interviews!S:S,0", "ads", HELD, ""),
        (11, "source_filter", "", "ads", CASES, ""),
    ),
    "audit_ratio_references": (
        "true",
        (8, "numerator", "total", CASES, "per agent", 7, "ok", True),
        (8, "denominator", "total", CASES, "per agent", 4, "ok", True),
        (9, "numerator", "total", RATE, "", 7, "ok", True),
        (9, "denominator", "total", RATE, "", 5, "ok", True),
        (12, "numerator", "ads", CASES, "per agent", 7, "wrong_block", True),
        (12, "denominator", "ads", CASES, "per agent", 4, "ok", True),
        (13, "numerator", "ads", RATE, "", 99, "no_target", None),
        (13, "denominator", "ads", RATE, "", 10, "wrong_heading", False),
    ),
    "audit_weekly_block_copies": (
        "true",
        (
            "weekly_person",
            7,
            5,
            "differs",
            "",
            '=countifs(t!A:A,B[head],t!B:B,"<"&(end+1))',
        ),
        (
            "weekly_person",
            8,
            5,
            "other_block",
            "=sum(E[-4]:E[-1])",
            "=sum(E[-1]:E[-1])",
        ),
        (
            "weekly_person",
            11,
            5,
            "broken_reference",
            "=sum(#REF!)",
            "=sum(E[-1]:E[-1])",
        ),
    ),
    "audit_report_shape": (
        "NOT ok OR name = 'headcount'",
        ("block", "ads", 5, 4, False),
        ("label", BOOKED, 2, 1, False),
        ("label", "headcount", 1, 1, True),
    ),
    "reconcile_sheet_totals": (
        "true",
        (5, 4, BOOKED, "", 1000, 0, 0, 1000),
        (6, 4, HELD, "", 9, 7, 1, 2),
    ),
    "reconcile_sheet_with_source": (
        "true",
        ("matching_10", 2, 1, "same", False),
        ("matching_10", 4, 1, "ownership_differs", True),
        ("matching_10", 5, 2, "unknown_id", False),
        ("matching_10", 6, None, "bad_id", False),
    ),
}


@pytest.fixture(scope="module")
def workbook_dir(tmp_path_factory) -> str:
    weekly_rows = [*WEEKLY[:2], *[[*row[:3], None, *row[3:]] for row in WEEKLY[2:]]]
    cells = make_tab_cells("scorecard", SCORECARD, top=4) + make_tab_cells(
        "weekly_person", weekly_rows
    )
    cells += [
        cell for sheet, rows in TABS.items() for cell in make_tab_cells(sheet, rows)
    ]
    matchings = [{"matching_id": 1, "ownership": "自", "status_reason": ""}] * 2
    return write_tables(
        tmp_path_factory.mktemp("book"), sheet_cells=cells, matchings=matchings
    )


@pytest.fixture(scope="module")
def results(spark, request, workbook_dir):
    def run_job(name: str):
        return (
            JOBS[name](spark, workbook_dir)
            .filter(EXPECTED[name][0])
            .drop("book_id")
            .toArrow()
        )

    with started_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name][1:])
