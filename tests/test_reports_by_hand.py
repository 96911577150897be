"""Test reports against hand-calculated results for a small fictional company."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from funnelkit.catalog import JOBS
from tests.comparison import assert_rows, started_ahead
from tests.inputs import AUGUST_1W, FOURTH_QUARTER, JULY_5W, make_period, write_tables

JANUARY, APRIL, JULY, AUGUST = (date(2026, month, 1) for month in (1, 4, 7, 8))
JUNE_30 = "2026-06-30"
FRIDAY = date(2026, 7, 31)
SUNDAY = date(2026, 8, 2)
END_OF_JULY = "2026-07-31 23:59:59.999999"
TAG, PART_TIME = "#反響承認#", "半常勤"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


# 31 July 2026 is a Friday. The quarter has 65 business days: 66 weekdays minus one holiday.
INPUT_ROWS = {
    "report_periods": [
        JULY_5W,
        AUGUST_1W,
        FOURTH_QUARTER,
        make_period("off", "holiday", "2026-07-18", "2026-07-20"),
    ],
    "staff": rows(
        "agent_id short_name role team section",
        (1, "Ann", "ミドル企業", "red", "east"),
        (2, "Bo", "", "red", None),
        (2, "Later", "フロント ", "blue", "west"),
    ),
    "interviews": rows(
        "candidate_id agent_id source kind booked_at held_at annual_income",
        (10, 1, "ads", 1, "2026-01-30", "2026-01-31 10:00", 5_999_999),
        (10, 1, "partner", None, "2026-07-21", "2026-07-31 09:00", 6_000_000),
        (20, 2, "ads", 1, "2026-08-19", "2026-02-18 12:00", 0),
        (20, 1, "ads", 0, "2026-06-30", "2026-07-27"),
        (None, 9, "", 1, None, END_OF_JULY),
    ),
    "matchings": rows(
        "matching_id candidate_id company_id agent_id ownership status_reason "
        "requested_at loaded_at",
        (1, 10, 5, 1, "自", None, END_OF_JULY, "2026-08-01 23:59"),
        (1, 10, 5, 1, "自", None, END_OF_JULY, "2026-08-01 23:59"),
        (2, 20, 5, 2, "自", TAG, "2026-08-01", "2026-08-04"),
        (3, 20, 6, 1, " 自", None, None),
    ),
    "proposals": rows(
        "proposal_id version matching_id agent_id ownership judgement judged_at client_status "
        "client_status_at loaded_at",
        (1, 2, 1, 1, "自", 1, "2026-08-02", "sent", "2026-08-02"),
        (1, 1, 1, 1, "自", 1, "2026-07-31", None, None, "2026-08-01"),
    ),
    "negotiations": rows(
        "valid matching_id candidate_id company_id agent_id company_agent_id source kind sides "
        "grade set_at interview_at meeting_at lead_source staff_class ownership",
        (
            1,
            1,
            10,
            5,
            1,
            2,
            "ads",
            2,
            1,
            "A",
            "2026-08-02",
            "2026-07-31",
            "2026-08-20",
            "desk",
        ),
        (
            1,
            1,
            10,
            5,
            2,
            None,
            None,
            0,
            1,
            "",
            "2026-08-02",
            None,
            None,
            None,
            PART_TIME,
            "自",
        ),
        (
            1,
            None,
            None,
            5,
            None,
            None,
            "ads",
            1,
            None,
            "A",
            JUNE_30,
            "2026-01-01",
            JUNE_30,
        ),
        (0, 2, 20, 6, 1, 1, "Ads", 1, 2, "A", "2026-07-01", "2026-02-19"),
    ),
    "deals": rows(
        "setting_id candidate_id agent_id source sides points base_salary closed_at staff_class",
        (1, 10, 1, "ads", 2, 100, 8, "2026-09-30 23:00"),
        (1, 10, None, "", 0, -20, None, "2026-08-02"),
        (3, None, 2, "ads", 1, None, 4, "2026-07-01", PART_TIME),
    ),
    "outreach": rows(
        "outreach_id candidate_id company_id agent_id created_at",
        (1, 20, 5, 1, "2026-02-18 12:00"),
        (2, 20, 5, 2, "2026-07-30"),
        (2, 20, 5, 2, "2026-07-30"),
        (3, 20, 5, None, "2026-08-01 00:00:01"),
    ),
    "kpi_plans": rows(
        "owner_level agent_id unit plan_year period_label kpi plan_value",
        ("person", 1, None, 2026, "7月5W", "own_matchings", 2),
        ("person", 1, None, 2026, "7月5W", "own_matchings", 2),
        ("person", 2, None, 2026, "7月5w", "own_matchings", None),
        ("team", None, "red", 2026, "7月5W", "own_matchings", 5),
        ("team", None, "blue", 2026, "7月5w", "own_matchings", 0),
        ("company", 7, None, 2026, "FY", "points", 160),
        ("person", 2, None, 2026, "4Q", "points", 0),
    ),
}

# Maps each job name to a SQL filter on its output, followed by the expected rows.
EXPECTED = {
    "role_plan_vs_actual": (
        "period_id = 'july5' AND kpi IN ('own_matchings', 'outreach', 'rate_matching_approval')",
        ("july5", True, "all", "own_matchings", 1.0, 4.0, 0.25),
        ("july5", True, "all", "outreach", 1.0, 0.0, None),
        ("july5", True, "all", "rate_matching_approval", 0.0, 0.0, None),
        ("july5", False, "ミドル企業", "own_matchings", 1.0, 4.0, 0.25),
        ("july5", False, "ミドル企業", "outreach", 0.0, 0.0, None),
        ("july5", False, "ミドル企業", "rate_matching_approval", 0.0, 0.0, None),
        ("july5", False, "unassigned", "own_matchings", 0.0, 0.0, None),
        ("july5", False, "unassigned", "outreach", 1.0, 0.0, None),
        ("july5", False, "unassigned", "rate_matching_approval", None, None, None),
    ),
    "plan_vs_actual": (
        "true",
        (1, 2026, "7月5W", 1, 4, -3, 0.25, "both"),
        (2, 2026, "7月5w", 0, 0, 0, None, "plan_only"),
    ),
    "points_attainment": (
        "true",
        ("company", None, 2026, "4Q", 80, None, None),
        ("company", None, 2026, "FY", 80, 160, 0.5),
        ("person", 1, 2026, "4Q", 100, None, None),
        ("person", 1, 2026, "FY", 100, None, None),
        ("person", 2, 2026, "4Q", 0, 0, None),
        ("person", 2, 2026, "FY", 0, None, None),
    ),
    "reconcile_unit_plans": (
        "true",
        ("team", "red", 2026, "7月5W", "own_matchings", 5, 4, 1, 1),
        ("team", "blue", 2026, "7月5w", "own_matchings", 0, 0, 0, 0),
    ),
    "interview_cohorts": (
        "true",
        (JANUARY, "ads", 2, 0, 0, 0, 0, 0, 0.0, 0.0),
        (JULY, "partner", 1, 2, 2, 80, 1, 1, 1.0, 1.0),
        (JULY, "unknown", 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    ),
    "deal_unit_price": (
        "true",
        ("q4", True, "all", 3, 1, 80, 80 / 3, 6.0),
        ("q4", False, "ads", 2, 1, 100, 50.0, 6.0),
        ("q4", False, "unknown", 1, 0, -20, -20.0, None),
    ),
    "sales_productivity": (
        "true",
        (1, "q4", "Ann", "ミドル企業", "red", 1, 1, 0, 1, 100, 1.0, 100.0),
        (2, "q4", "Bo", "", "red", 0, 1, 1, 1, 0, 1.0, 0.0),
    ),
    "month_subtotals": (
        "true",
        (1, JULY, False, "july5", 1, 0, 0.0),
        (1, JULY, True, "month", 1, 0, 0.0),
        (1, AUGUST, False, "august1", 0, 1, None),
        (1, AUGUST, True, "month", 0, 1, None),
    ),
    "role_weekly_daily_totals": (
        "period IN ('july5', '2026-02-18')",
        ("week", "july5", True, "all", 1, 1, 0, 1),
        ("week", "july5", False, "ミドル企業", 0, 1, 0, 0),
        ("week", "july5", False, "unassigned", 1, 0, 0, 1),
        ("day", "2026-02-18", True, "all", 1, 0, 0, 1),
        ("day", "2026-02-18", False, "ミドル企業", 0, 0, 0, 1),
        ("day", "2026-02-18", False, "unassigned", 1, 0, 0, 0),
    ),
    "route_conversion_rates": (
        "month_start >= '2026-07-01'",
        (JULY, "own", 1, 0, 0, 0, 0.0, None, None),
        (JULY, "unknown", 0, 0, 0, 1, None, None, None),
        (AUGUST, "own", 0, 1, 1, 1, None, 1.0, 1.0),
        (AUGUST, "response", 1, 0, 0, 0, 0.0, None, None),
        (AUGUST, "unknown", 0, 0, 0, 1, None, None, None),
    ),
    "candidate_pool_balance": (
        "true",
        ("july5", "partner", 1, 1, 0, 1, 1.0, 1.0),
        ("july5", "ads", 1, 0, 1, 0, 0.0, 1.0),
        ("august1", "ads", 1, 0, 0, 1, 1.0, 1.0),
    ),
    "scorecard_quarters_across": (
        "kpi IN ('held', 'cases')",
        (2, True, "all", "held", 0, 0, 0, 0, 0, 2, 0, 2),
        (3, True, "all", "cases", 0, 0, 0, 0, 0, 0, 1, 2),
        (6, False, "east", "held", 0, 0, 0, 0, 0, 1, 0, 1),
        (7, False, "east", "cases", 0, 0, 0, 0, 0, 0, 0, 1),
        (10, False, "unassigned", "held", 0, 0, 0, 0, 0, 1, 0, 1),
        (11, False, "unassigned", "cases", 0, 0, 0, 0, 0, 0, 1, 1),
    ),
    "compare_quarters": (
        "source = 'ads' AND quarter_start = '2026-07-01'",
        ("ads", "booked", JULY, 1, 1 / 65, 1 / 65, 1 / 64, 1.0, 64 / 65),
        ("ads", "cases", JULY, 1, 1 / 65, 1 / 65, 0.0, 1.0, None),
        ("ads", "deals", JULY, 2, 2 / 65, 0.0, 0.0, None, None),
    ),
    "funnel_yield": (
        "section = 'unassigned' AND quarter_start = '2026-07-01'",
        (JULY, "unassigned", 1, "interview", 1, None, 1.0),
        (JULY, "unassigned", 2, "matching", 1, 1.0, 1.0),
        (JULY, "unassigned", 3, "proposal", 0, 0.0, 0.0),
        (JULY, "unassigned", 4, "setting", 1, None, 1.0),
        (JULY, "unassigned", 5, "deal", 2, 2.0, 2.0),
    ),
    "volume_yield_decomposition": (
        "quarter_start >= '2026-04-01' AND booked + cases > 0",
        ("ads", APRIL, 1, 1, 1, 0, 0.0, 1.0),
        ("ads", JULY, 1, 1, 1, 1, 0.0, 0.0),
        ("partner", JULY, 1, 0, 0, 0, None, None),
        ("unknown", JULY, 0, 1, 0, 0, None, None),
    ),
    "kpis_by_income_band": (
        "quarter_start != '2026-04-01'",
        (JANUARY, -1, 1, 0, 0, 0, 0, None),
        (JANUARY, 1, 1, 0, 0, 0, 0, None),
        (JULY, -1, 1, 1, 0, 1, 0, None),
        (JULY, 1, 1, 1, 2, 2, 80, 1.0),
    ),
    "settings_person_grain": (
        "true",
        (10, JULY, 2, 1, datetime(2026, 8, 2), "ads", False, True, True),
    ),
    "settings_company_grain": (
        "true",
        (5, APRIL, 3, datetime(2026, 6, 30), "ads", None, 1, 0, True),
        (5, JULY, 1, datetime(2026, 8, 2), "ads", 2, 2, 1, False),
    ),
    "settings_by_origin_quarter": (
        "cases > 0 OR (kind_class = 'new' AND origin = 'unknown')",
        (APRIL, "new", "last_quarter", 1),
        (APRIL, "new", "unknown", 0),
        (JULY, "new", "unknown", 0),
        (JULY, "renegotiation", "this_quarter", 1),
    ),
    "company_development_report": (
        "true",
        (APRIL, "unknown", 1, 1, 1, 1, 0, 0.0),
        (JULY, "unknown", 2, 1, 0, 2, 80, 80.0),
    ),
    "part_time_pool_report": (
        "quarter_start = '2026-07-01'",
        (JULY, "regular", True, "all", 1, 1, 1, 1, 2, 80, 2.0, 80.0, 1.0),
        (JULY, "regular", False, "ads", 1, 1, 1, 1, 1, 100, 1.0, 100.0, 1.0),
        (JULY, "regular", False, "unknown", 0, 0, 0, 0, 1, -20, None, None, 1.0),
        (JULY, "part_time", True, "all", 1, 1, 1, 1, 1, 0, 1.0, 0.0, 0.0),
        (JULY, "part_time", False, "ads", 1, 0, 0, 0, 1, 0, None, 0.0, 0.0),
        (JULY, "part_time", False, "unknown", 1, 1, 1, 1, 0, 0, 0.0, 0.0, 0.0),
    ),
    "classify_sides": (
        "true",
        (APRIL, "none", 1, 1, 0, 1.0),
        (JULY, "one_sided", 1, 0, 0, 0.5),
        (JULY, "two_sided", 1, 0, 1, 0.5),
    ),
    "custom_metrics": (
        "period_id != 'q4'",
        ("july5", True, "all", 0, 0, 0, 0, None, None),
        ("august1", True, "all", 2, 0, 1, 1, 0.0, 2.0),
        ("august1", False, "A", 1, 0, 1, 1, 0.0, 1.0),
        ("august1", False, "unknown", 1, 0, 1, 1, 0.0, 1.0),
    ),
    "label_reporting_periods": (
        "true",
        (1, "7月5W", date(2026, 7, 27), FRIDAY, "29-4Q", FRIDAY, SUNDAY),
        (2, "8月1W", AUGUST, SUNDAY, "29-4Q", date(2026, 8, 7), SUNDAY),
        (3, None, None, None, None, None, None),
    ),
    "business_calendar": (
        "day IN (DATE '2026-07-20', DATE '2026-07-21', DATE '2026-08-01')",
        (date(2026, 7, 20), False, 13, 13, 22, 65),
        (date(2026, 7, 21), True, 14, 14, 22, 65),
        (AUGUST, False, 0, 22, 21, 65),
    ),
    "same_business_day_flags": (
        "interview_id IN (2, 3, 5)",
        (2, 14, True, 22, True),
        (3, 35, False, 35, False),
        (5, None, False, 22, True),
    ),
    "per_business_day": (
        "true",
        ("july5", 5, 2, 1, 0, 0.4, 0.2, 0.0),
        ("august1", 0, 0, 1, 2, None, None, None),
        ("q4", 65, 2, 2, 2, 2 / 65, 2 / 65, 2 / 65),
    ),
    "attach_staff_org": (
        "outreach_id > 1",
        *[(2, 2, datetime(2026, 7, 30), True, "Bo", "unassigned", "red", "unassigned")]
        * 2,
        (3, None, datetime(2026, 8, 1, 0, 0, 1), False, None, *["unassigned"] * 3),
    ),
    "attach_origin_interview": (
        "true",
        (1, 2, datetime(2026, 7, 31, 9), 2, "same"),
        (2, 2, datetime(2026, 7, 31, 9), 2, "missing"),
        (3, None, None, None, "no_origin"),
        (4, 3, datetime(2026, 2, 18, 12), 133, "differs"),
    ),
    "detect_renegotiation": (
        "true",
        (1, None, None, False, False, False, True),
        (2, 1, 181, True, False, True, False),
        (3, None, None, False, False, False, True),
    ),
    "renegotiation_due_list": (
        "true",
        (20, datetime(2026, 2, 18, 12), 2, "ads", date(2026, 8, 18), 1, 2),
    ),
    "outreach_response_attribution": ("true", (2, 2, 2, 2, 2)),
    "landing_forecast_history": (
        "as_of BETWEEN '2026-07-26' AND '2026-08-02'",
        (JULY, date(2026, 7, 26), 1, 0.0, 3, 1.0, 2.0),
        (JULY, date(2026, 8, 2), 2, 0.0, 3, 2.0, 1.0),
    ),
    "grade_rate_backtest": (
        "true",
        ("A", APRIL, 1, 1, 0, 0, None, None),
        ("A", JULY, 1, 1, 1, 0, 0.0, 0.0),
    ),
    "reconcile_breakdown": (
        "true",
        ("q4", "cases", 1, 1, 0, 1, 1, 0),
        ("q4", "deals", 1, 2, -1, 1, 1, 1),
    ),
    "reconcile_cutoffs": (
        "true",
        (JULY, 2, 1, 0, 23, 22, 2 / 23, 0.0, -1 / 23, 0.0, -1 / 23),
        (AUGUST, 1, 1, 2, 21, 21, 1 / 21, 2 / 21, 1 / 21, 0.0, 0.0),
    ),
    "late_row_restatements": (
        "true",
        ("july5", "matchings", 1, 1, 0, 0),
        ("july5", "approvals", 1, 0, 0, 1),
        ("august1", "matchings", 0, 1, 1, 0),
        ("august1", "approvals", 0, 1, 1, 0),
    ),
    "low_yield_matching_audit": (
        "true",
        (1, JULY, 1, 1, 1, 1.0, 0.5, False),
        (2, JULY, 1, 0, 0, 0.0, 0.5, False),
    ),
    "audit_code_spellings": (
        "true",
        ("matchings", "ownership", " 自", "自", 1),
        ("negotiations", "source", "Ads", "ads", 1),
        ("staff", "role", "フロント ", "フロント", 1),
    ),
}


@pytest.fixture(scope="module")
def firm_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("firm"), **INPUT_ROWS)


@pytest.fixture(scope="module")
def results(spark, request, firm_dir):
    def run_job(name: str):
        return JOBS[name](spark, firm_dir).filter(EXPECTED[name][0]).toArrow()

    with started_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name][1:])


def test_flags_low_yield_at_min_matchings_threshold(spark, firm_dir):
    audit_df = JOBS["low_yield_matching_audit"](spark, firm_dir, min_matchings=1)
    assert_rows(audit_df.select("agent_id", "flagged"), [(1, False), (2, True)])


def test_unassigned_credit_is_reported_under_null_agent_id(spark, tables_with):
    deal = dict(
        agent_id=1, interviewer_id=1, matcher_id=2, points=100, closed_at=END_OF_JULY
    )
    shares = {"promoter": 50, "interviewer": 20, "matcher": 20, "sourcer": 10}
    credits_df = JOBS["credited_points"](
        spark, tables_with(deals=[deal]), shares=shares
    )
    assert_rows(
        credits_df.select(
            "agent_id", "quarter_start", *[f"as_{role}" for role in shares], "credit"
        ),
        [
            (1, JULY, 50, 20, 0, 0, 70),
            (2, JULY, 0, 0, 20, 0, 20),
            (None, JULY, 0, 0, 0, 10, 10),
        ],
    )


def test_forecast_includes_open_negotiation_until_meeting_date(spark, tables_with):
    case = dict(
        valid=1, grade="A", set_at="2026-07-05 23:00", meeting_at="2026-07-19 09:00"
    )
    history_df = JOBS["landing_forecast_history"](
        spark, tables_with(negotiations=[case]), close_rates={"A": 0.25}
    )
    forecast_df = history_df.filter("expected > 0").select("as_of", "expected")
    assert_rows(forecast_df, [(date(2026, 7, 5), 0.25), (date(2026, 7, 12), 0.25)])


def test_next_year_forecast_is_compared_with_forward_plans(spark, tables_with):
    plan = dict(owner_level="company", plan_year=2027, period_label="FY", kpi="points")
    data_dir = tables_with(
        **INPUT_ROWS, forward_plans=[{**plan, "plan_value": 150}] * 2
    )
    totals_df = JOBS["business_forecast_model"](spark, data_dir).filter("is_total")
    assert_rows(
        totals_df.select("fiscal_year", "year_plan").distinct(),
        [(2026, 160), (2027, 300)],
    )
