"""Tests for held-out forecast accuracy, data leakage, and sketch error against exact results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from funnelkit.forecasts import close_probability as closing
from funnelkit.forecasts import weekly_settings
from funnelkit.forecasts.business import business_forecast_model
from funnelkit.forecasts.estimates import approx_outreach_reach, approx_stage_lead_times
from funnelkit.forecasts.landing import landing_forecast
from funnelkit.forecasts.weekly_settings import weekly_settings_forecast
from funnelkit.sources.tables import read_table
from tests.comparison import assert_rows, collect_sorted_rows, run_sql


def read_rows(
    data_dir: str, table: str, before: tuple[str, datetime] | None = None
) -> list[dict]:
    filters = [(before[0], "<", before[1])] if before else None
    return pq.read_table(f"{data_dir}/{table}.parquet", filters=filters).to_pylist()


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT company_id, date_trunc('quarter', created_at)::DATE AS quarter_start,
               count(*) AS n, count(DISTINCT candidate_id)
        FROM outreach WHERE candidate_id + company_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY CUBE (company_id, quarter_start) HAVING n > 0"""
    reach_df = approx_outreach_reach(spark, data_dir)
    estimated = collect_sorted_rows(reach_df.drop("level"))
    exact = collect_sorted_rows(run_sql(exact_sql, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(abs(a[3] - b[3]) <= 0.03 * b[3] for a, b in zip(estimated, exact))
    for level, company, quarter in collect_sorted_rows(
        reach_df.select("level", "company_id", "quarter_start")
    ):
        assert ("company" in level) == (company is not None)
        assert ("quarter" in level) == (quarter is not None)


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        WITH m AS (SELECT DISTINCT matching_id, requested_at FROM matchings),
        p AS (FROM proposals
              QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1),
        steps(step, a, b) AS (
            SELECT 'booked_to_held', booked_at, held_at
                FROM interviews WHERE kind IS DISTINCT FROM 0
            UNION ALL SELECT 'matching_to_judgement', requested_at, judged_at
                FROM p JOIN m USING (matching_id)
            UNION ALL SELECT 'matching_to_setting', requested_at, set_at
                FROM negotiations JOIN m USING (matching_id) WHERE valid = 1
            UNION ALL SELECT 'setting_to_deal', set_at, closed_at
                FROM deals JOIN negotiations USING (setting_id))
        SELECT step, date_trunc('quarter', b)::DATE, list_sort(list(epoch(b - a) / 3600))
        FROM steps WHERE b >= a GROUP BY 1, 2"""
    estimated = collect_sorted_rows(approx_stage_lead_times(spark, data_dir))
    exact = collect_sorted_rows(run_sql(exact_sql, data_dir))
    assert [row[:3] for row in estimated] == [
        (*key, len(hours)) for *key, hours in exact
    ]
    for row, (_, _, hours) in zip(estimated, exact):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(1, math.floor((quantile - 0.005) * len(hours)))
            max_rank = min(len(hours), math.ceil((quantile + 0.005) * len(hours)) + 1)
            assert hours[min_rank - 1] - 1e-6 <= value <= hours[max_rank - 1] + 1e-6


def test_landing_forecast_uses_custom_as_of_date_and_close_rates(spark, tables_with):
    negotiation = {"valid": 1, "set_at": "2025-12-01", "meeting_at": "2025-12-31 18:00"}
    data_dir = tables_with(
        negotiations=[{**negotiation, "grade": "S"}, {**negotiation, "grade": "A"}],
        deals=[
            {"closed_at": "2025-12-21 23:00"},
            {"setting_id": 1, "closed_at": "2025-12-22"},
        ],
    )
    assert_rows(
        landing_forecast(
            spark, data_dir, as_of=date(2025, 12, 21), close_rates={"S": 0.9}
        ),
        [
            ("unknown", date(2025, 12, 28), 1, 0, 0, 0.0, 1.0),
            ("unknown", date(2026, 1, 4), 1, 2, 1, 0.9, 1.9),
        ],
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        landing_forecast(spark, data_dir, close_rates={"A": 50})


def test_close_model_outperforms_grade_baseline_on_held_out_rows(
    spark, store, large_sample_dir
):
    closing.close_probability_model(spark, large_sample_dir, store.root)
    eval_df = store.read(closing.SCORE_TABLE).filter(
        "set_at < TIMESTAMP_NTZ '2026-07-01'"
    )
    model_loss, baseline_loss, bias = eval_df.agg(
        closing.log_loss("probability"),
        closing.log_loss("baseline_probability"),
        F.avg(F.col("probability") - F.col("closed").cast("int")),
    ).first()
    assert model_loss < baseline_loss - 0.01
    assert abs(bias) < 0.03
    overall = store.read(closing.LOSS_TABLE).filter("quarter_start IS NULL").first()
    assert 0 < overall.model_log_loss < overall.baseline_log_loss

    saved_model = PipelineModel.load(store.path(closing.MODEL_FOLDER))
    rescored_df = closing.score(
        saved_model, read_table(spark, large_sample_dir, "negotiations")
    )
    columns = ["setting_id", "probability"]
    assert eval_df.select(columns).subtract(rescored_df.select(columns)).isEmpty()


@pytest.mark.usefixtures("hot_keys")
def test_close_probability_scores_have_no_target_leakage(
    spark, awkward_dir, tables_with
):
    scores_df = closing.close_probability_model(spark, awkward_dir)
    baseline_sql = """
        WITH n AS (SELECT *, coalesce(setting_id IN (SELECT setting_id FROM deals), false) AS closed
                   FROM negotiations WHERE valid = 1)
        SELECT s.setting_id, s.closed, (count(*) FILTER (t.closed) + 1) / (count(t.closed) + 2)
        FROM n s LEFT JOIN n t ON (t.grade IS NOT DISTINCT FROM s.grade) AND t.set_at < '2025-10-01'
        WHERE s.set_at >= '2025-10-01' GROUP BY 1, 2"""
    assert_rows(
        scores_df.drop("probability"),
        collect_sorted_rows(run_sql(baseline_sql, awkward_dir)),
    )

    scores = dict(collect_sorted_rows(scores_df.select("setting_id", "probability")))
    masked_dir = tables_with(
        negotiations=read_rows(awkward_dir, "negotiations"),
        deals=[
            row
            for row in read_rows(awkward_dir, "deals")
            if row["setting_id"] not in scores
        ],
    )
    masked_df = closing.close_probability_model(spark, masked_dir).select(
        "setting_id", "probability"
    )
    assert dict(collect_sorted_rows(masked_df)) == pytest.approx(scores, abs=1e-9)


@pytest.mark.parametrize("failures", [0, 8])
def test_scores_negotiations_with_empty_or_single_class_training_data(
    spark, tables_with, failures
):
    rows = [
        {"valid": 1, "set_at": day}
        for day in ["2026-01-01", *["2025-01-01"] * failures]
    ]
    (scored,) = closing.close_probability_model(
        spark, tables_with(negotiations=rows)
    ).collect()
    assert scored.baseline_probability == 1 / (failures + 2)
    assert scored.probability == pytest.approx(scored.baseline_probability, abs=0.05)


def test_learned_landing_forecast_differs_only_in_close_probabilities(
    spark, large_sample_dir
):
    as_of = date(2026, 2, 18)
    columns = ["source", "week_end", "confirmed", "scheduled"]
    learned_df = closing.learned_landing_forecast(spark, large_sample_dir, as_of=as_of)
    baseline_df = landing_forecast(spark, large_sample_dir, as_of=as_of)
    assert_rows(
        learned_df.select(columns), collect_sorted_rows(baseline_df.select(columns))
    )
    closed_later_sql = """
        SELECT count(*) FROM negotiations n
        WHERE valid = 1 AND set_at < '2026-02-19'
          AND meeting_at >= '2026-02-19' AND meeting_at < '2026-04-01'
          AND (SELECT min(closed_at) FROM deals WHERE setting_id = n.setting_id) >= '2026-02-19'"""
    ((actual_count,),) = collect_sorted_rows(
        run_sql(closed_later_sql, large_sample_dir)
    )
    assert learned_df.agg(F.sum("expected")).first()[0] == pytest.approx(
        actual_count, rel=0.2
    )


@pytest.mark.parametrize(
    ("first_week", "allowed"),
    [
        (date(2026, 8, 3), 0.95),
        (date(2025, 12, 8), 0.95),
        (date(2026, 3, 2), 1.1),
        (date(2025, 6, 2), 1.1),
    ],
)
def test_weekly_forecast_outperforms_baseline_over_holidays_and_is_comparable_otherwise(
    spark, store, large_sample_dir, first_week, allowed
):
    weekly_settings_forecast(spark, large_sample_dir, store.root, first_week=first_week)
    df = store.read(weekly_settings.FORECAST_TABLE)
    model_error, baseline_error = df.agg(
        F.sum("forecast_error"), F.sum("baseline_error")
    ).first()
    assert model_error < allowed * baseline_error


def test_future_events_do_not_leak_into_weekly_forecast(spark, sample_dir, tables_with):
    forecast_df = weekly_settings_forecast(spark, sample_dir)
    counts_sql = """
        SELECT source, week_start,
               count(*) FILTER (set_at::DATE BETWEEN week_start AND week_start + 6),
               count(*) FILTER (set_at >= '2026-05-11' AND set_at < '2026-08-03') / 12
        FROM negotiations, (SELECT DATE '2026-08-03' + 7 * range::INT AS week_start FROM range(8))
        WHERE valid = 1
          AND source IN ('partner', 'in_house', 'ads', 'hr_referral', 'directory', 'other')
        GROUP BY 1, 2"""
    assert_rows(
        forecast_df.drop("forecast"),
        collect_sorted_rows(run_sql(counts_sql, sample_dir)),
    )

    time_cols = {
        "interviews": "booked_at",
        "matchings": "requested_at",
        "negotiations": "set_at",
    }
    cutoff = datetime(2026, 8, 3)
    history = {
        table: read_rows(sample_dir, table, (col, cutoff))
        for table, col in time_cols.items()
    }
    history_only_df = weekly_settings_forecast(spark, tables_with(**history))
    assert_rows(
        history_only_df.drop("actual"), collect_sorted_rows(forecast_df.drop("actual"))
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_weekly_forecast_is_finite_and_non_negative_for_every_source(
    spark, request, folder
):
    forecasts = weekly_settings_forecast(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert len(forecasts) == 6 * 8
    assert all(0 <= row.forecast < math.inf for row in forecasts)


def test_business_forecast_is_close_to_actuals(spark, large_sample_dir):
    forecast_df = business_forecast_model(
        spark, large_sample_dir, as_of=date(2026, 4, 15)
    )
    projected_df = forecast_df.filter(
        "is_total AND fiscal_year = 2026 AND basis <> 'actual'"
    )
    actuals_sql = "SELECT count(*), sum(points)::BIGINT FROM deals WHERE closed_at >= '2026-04-01'"
    (actuals,) = collect_sorted_rows(run_sql(actuals_sql, large_sample_dir))
    (projected,) = collect_sorted_rows(
        projected_df.agg(F.sum("deals"), F.sum("points"))
    )
    assert projected == pytest.approx(actuals, rel=0.1)


def test_steady_state_business_forecast_matches_hand_computed_values(
    spark, tables_with
):
    def make_quarterly_rows(time_col: str, count: int, **values) -> list[dict]:
        days = ["2025-07-01", "2025-10-01", "2026-01-01", "2026-04-01", "2026-09-30"]
        return [
            {"agent_id": 7, time_col: day, **values}
            for day in days
            for _ in range(count)
        ]

    plan = {"kpi": "points", "period_label": "FY", "plan_year": 2026}
    data_dir = tables_with(
        staff=[
            {"agent_id": agent, "role": "ミドル候A", "section": "east"}
            for agent in (7, 8)
        ],
        interviews=make_quarterly_rows("held_at", 4),
        matchings=make_quarterly_rows("requested_at", 8),
        negotiations=make_quarterly_rows("set_at", 2, valid=1),
        deals=make_quarterly_rows("closed_at", 1, points=100),
        kpi_plans=[
            {**plan, "owner_level": "company", "plan_value": 700},
            {**plan, "owner_level": "person", "agent_id": 8, "plan_value": 350},
        ],
    )
    # The as-of date is mid-quarter; events on the quarter's last day must not leak in.
    as_of = date(2026, 8, 15)
    forecast_df = business_forecast_model(
        spark, data_dir, as_of=as_of, headcount_growth=0.5
    )
    columns = [
        "section",
        "basis",
        "headcount",
        "deals",
        "points",
        "year_points",
        "year_attainment",
    ]
    assert_rows(
        forecast_df.filter(
            "quarter_start IN (DATE '2026-07-01', DATE '2026-10-01')"
        ).select(columns),
        [
            ("all", "running", 2.0, 0.5, 50.0, 350.0, 0.5),
            ("east", "running", 2.0, 0.5, 50.0, 350.0, 1.0),
            ("all", "projected", 3.0, 1.5, 150.0, 1218.75, None),
            ("east", "projected", 3.0, 1.5, 150.0, 1218.75, None),
        ],
    )


def test_section_forecasts_sum_to_company_total_on_edge_case_data(
    spark, awkward_dir, empty_dir
):
    forecast_df = business_forecast_model(spark, awkward_dir)
    totals_df = forecast_df.groupBy("is_total", "quarter_start").sum(
        "headcount", "deals", "points"
    )
    company_totals = collect_sorted_rows(totals_df.filter("is_total").drop("is_total"))
    assert len(company_totals) == 8
    assert_rows(totals_df.filter("NOT is_total").drop("is_total"), company_totals)
    assert business_forecast_model(spark, empty_dir).isEmpty()
