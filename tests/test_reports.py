"""Tests for report outputs, parameters and stored layouts."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelkit.audits.records import audit_boundary_loss, audit_route_exclusivity
from funnelkit.errors import OutputValidationError
from funnelkit.functions.criteria import blank, equal
from funnelkit.funnel.codes import SOURCES
from funnelkit.funnel.kpis import Kpi
from funnelkit.plans import weekly
from funnelkit.reports import scorecard
from funnelkit.reports.credit import SHARES, allocate_credit, repeat_points
from funnelkit.reports.scorecard import Exclusions, productivity_scorecard
from funnelkit.reports.weekly_views import active_week_average, kpi_drilldown
from funnelkit.sources.tables import Tables
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inputs import FOURTH_QUARTER, JULY_5W, make_period

AGENT = {"agent_id": 7, "role": "ミドル候A", "team": "north", "section": "east"}


def test_weekly_report_includes_entire_last_day(spark, tables_with):
    matchings = [
        {"agent_id": 7, "ownership": "自", "requested_at": "2026-07-31 11:07"}
    ] * 2
    data_dir = tables_with(staff=[AGENT], matchings=matchings, report_periods=[JULY_5W])
    assert_rows(
        weekly.weekly_funnel_report(spark, data_dir).select("own_matchings"), [(2,)]
    )
    assert audit_boundary_loss(spark, data_dir).count() == 2


def test_response_setting_with_other_owner_matches_two_routes(spark, tables_with):
    setting = dict(
        agent_id=7, ownership="他", response_tag="#反響承認#", set_at="2026-07-28"
    )
    data_dir = tables_with(
        staff=[AGENT], negotiations=[setting], report_periods=[JULY_5W]
    )
    for exclusive, expected_counts in ((False, (1, 1)), (True, (1, 0))):
        report_df = weekly.weekly_funnel_report(spark, data_dir, exclusive=exclusive)
        assert_rows(
            report_df.select("response_settings", "other_settings"), [expected_counts]
        )
    assert_rows(audit_route_exclusivity(spark, data_dir).select("routes"), [(2,)])


@pytest.fixture
def two_teams(tables_with) -> str:
    """Write inputs for two teams, only one of which has a team-level plan.

    Agent 7 has one matching and one approval; agent 8 has three matchings.
    """
    plan = {"plan_year": 2026, "period_label": "7月5W", "kpi": "own_matchings"}
    own_route = {
        "ownership": "自",
        "requested_at": "2026-07-28",
        "judged_at": "2026-07-28",
    }
    return tables_with(
        report_periods=[JULY_5W],
        staff=[AGENT, {**AGENT, "agent_id": 8, "team": "south"}],
        matchings=[{**own_route, "agent_id": agent_id} for agent_id in (7, 8, 8, 8)],
        proposals=[{**own_route, "agent_id": 7, "version": 1, "judgement": 1}],
        kpi_plans=[
            {**plan, "owner_level": "person", "agent_id": 7, "plan_value": 2},
            {**plan, "owner_level": "person", "agent_id": 8, "plan_value": 3},
            {**plan, "owner_level": "team", "unit": "north", "plan_value": 10},
        ],
    )


def test_org_report_computes_rates_from_totals_at_each_level(spark, store, two_teams):
    weekly.org_funnel_report(spark, two_teams, store.root)
    columns = [
        "level",
        "unit",
        "own_matchings",
        "own_matchings_plan",
        "rate_matching_approval",
    ]
    assert_rows(
        store.read(weekly.UNIT_REPORT_TABLE).select(columns),
        [
            ("team", "north", 1, 10, 1.0),
            ("team", "south", 3, 3, 0.0),
            ("section", "east", 4, 5, 0.25),
            ("company", "all", 4, 5, 0.25),
        ],
    )


@pytest.mark.parametrize("lost", ["unit = 'south'", "level = 'section'"])
def test_mismatched_level_totals_fail_validation(spark, two_teams, lost):
    counts_df = weekly.compute_unit_counts(Tables(spark, two_teams))
    with pytest.raises(OutputValidationError, match="july5"):
        weekly.check_level_totals(counts_df.filter(f"NOT ({lost})"))


def test_active_week_average_excludes_inactive_weeks(spark, tables_with):
    weeks = [
        make_period(f"w{day}", "week", f"2026-07-0{day}", f"2026-07-0{day}")
        for day in range(1, 6)
    ]
    outreach = [
        {"agent_id": 7, "created_at": f"2026-07-0{day}"} for day in (1, 1, 1, 1, 3, 3)
    ]
    data_dir = tables_with(staff=[AGENT], outreach=outreach, report_periods=weeks)
    assert_rows(
        active_week_average(spark, data_dir).select("kpi", "average"),
        [("outreach", 3.0), ("own_interviews", None), ("own_matchings", None)],
    )


def test_drilldown_supports_custom_criteria_and_date_range(spark, tables_with):
    deals = [
        {"closed_at": "2025-01-02 23:59", "sides": 2, "source": ""},
        {"closed_at": "2025-01-03", "sides": 2},
        {"closed_at": "2025-01-02", "sides": 2, "source": " "},
        {"closed_at": "2025-01-02"},
    ]
    kpi = Kpi("unsourced", "deals", "closed_at", (equal("sides", 2), blank("source")))
    day = date(2025, 1, 2)
    result_df = kpi_drilldown(
        spark, tables_with(deals=deals), kpis=[kpi], first_day=day, last_day=day
    )
    assert_rows(result_df, [("unsourced", 1, None, datetime(2025, 1, 2, 23, 59))])


def test_stored_scorecard_matches_canonical_layout(spark, store, sample_dir):
    scorecard_df = productivity_scorecard(spark, sample_dir, store.root)
    layout = store.read(scorecard.LAYOUT_TABLE).orderBy("position").collect()
    assert [row.position for row in layout] == list(range(1, 42 + 6 * 41 + 1))
    assert [row.block for row in layout] == ["total"] * 42 + [
        s for s in SOURCES for _ in range(41)
    ]
    label_counts = Counter(row.detail or row.heading for row in layout)
    expected = {"one-sided": 28, "two-sided": 21, "share": 7, "new setting rate": 14}
    assert {label: label_counts[label] for label in expected} == expected

    metrics = {
        (row.period_id, row.block): row.asDict() for row in scorecard_df.collect()
    }
    for layout_row in layout:
        for period_id in {period_id for period_id, _ in metrics}:
            assert layout_row[period_id] == metrics[period_id, layout_row.block].get(
                layout_row.kpi
            )


@pytest.fixture
def mixed_cases(tables_with) -> str:
    """Write settings of kinds 0 (part-time staff), 1 and 2, plus a fourth at quarter end."""
    case = {"valid": 1, "source": "ads", "set_at": "2026-07-01"}
    cases = [{**case, "kind": kind, "candidate_id": kind} for kind in (0, 1, 2)]
    cases[0]["staff_class"] = "半常勤"
    return tables_with(
        report_periods=[FOURTH_QUARTER],
        staff=[AGENT, {"agent_id": 8, "role": "フロント"}],
        negotiations=[*cases, {**case, "set_at": "2026-09-30"}],
    )


@pytest.mark.parametrize(
    ("exclusions", "in_total", "in_source"),
    [
        (Exclusions.TOTAL_HEADLINES, (2, 2, 1, 3), (3, 2, 1, 3)),
        (Exclusions.ALL_HEADLINES, (2, 2, 1, 3), (2, 2, 1, 3)),
        (Exclusions.EVERYWHERE, (2, 1, 1, 2), (2, 1, 1, 2)),
    ],
)
def test_part_time_staff_exclusion_scope(
    spark, mixed_cases, exclusions, in_total, in_source
):
    scorecard_df = productivity_scorecard(
        spark, mixed_cases, sources=["ads"], exclusions=exclusions
    )
    assert_rows(
        scorecard_df.select("block", "cases", "cases_new", "cases_reneg", "people"),
        [("total", *in_total), ("ads", *in_source)],
    )


def test_scorecard_cutoff_and_roles_are_configurable(spark, mixed_cases):
    roles = ["ミドル", "フロント"]
    scorecard_df = productivity_scorecard(
        spark, mixed_cases, as_of=None, agent_roles=roles, sources=[]
    )
    assert_rows(
        scorecard_df.select("block", "headcount", "cases_per_agent"),
        [("total", 2, 1.5)],
    )


def test_allocated_credits_sum_to_pool(spark, awkward_dir):
    shares = {"interviewer": 33, "matcher": 33, "promoter": 34, "sourcer": 0}
    credits_df = allocate_credit(spark, awkward_dir, shares=shares)
    totals_df = credits_df.groupBy("deal_id", "pool").agg(
        F.sum("credit").alias("credit")
    )
    assert totals_df.count() > 100
    assert totals_df.filter("credit <> pool").isEmpty()


def test_allocates_by_largest_remainder_with_role_order_tiebreak(spark, tables_with):
    data_dir = tables_with(deals=[{"points": -11, "contract_factor": Decimal("0.5")}])
    assert dict(
        collect_sorted_rows(allocate_credit(spark, data_dir).select("role", "credit"))
    ) == {
        "interviewer": -2,
        "matcher": -1,
        "promoter": -1,
        "sourcer": -1,
    }


@pytest.mark.parametrize(
    "shares",
    [
        {**SHARES, "sourcer": 16},
        {**SHARES, "sourcer": -5, "matcher": 50},
        {"matcher": 100},
    ],
)
def test_rejects_invalid_shares(spark, empty_dir, shares):
    with pytest.raises(ValueError, match="shares must"):
        allocate_credit(spark, empty_dir, cross_division_shares=shares)


def test_repeat_points_are_prorated_by_prior_fill_rate(spark, tables_with):
    prior_slots = [
        {"company_id": 1, "opened_on": "2026-01-01", "filled_by_us": filled}
        for filled in (True, True, True, False, None)
    ]
    new_slot = {"company_id": 1, "opened_on": "2026-01-02", "new_points": 1000}
    points_df = repeat_points(
        spark, tables_with(partner_slots=[*prior_slots, new_slot])
    )
    assert_rows(points_df.filter("slot_id = 6"), [(6, 1, 5, 3, 600)])
