"""Tests for statistical operators against hand-computed, brute-force and dense-matrix results."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelkit.audits.declines import diagnose_kpi_decline, steepest_kpi_declines
from funnelkit.errors import OutputValidationError
from funnelkit.forecasts.landing_range import (
    COVERAGE_TABLE,
    landing_forecast_distribution,
)
from funnelkit.funnel.kpis import DEALS
from funnelkit.operators import lattice
from funnelkit.operators.distributions import Distribution
from funnelkit.operators.hierarchy import reconcile_hierarchy, check_hierarchy_totals
from funnelkit.plans.balancing import balance_org_plans
from funnelkit.reports.cohort_curves import cohort_conversion_curves
from tests.comparison import assert_rows
from tests.inputs import FOURTH_QUARTER
from tests.inspection import get_physical_plan

JULY = date(2026, 7, 1)


def make_df(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_open_interviews_are_censored_not_counted_as_failures(spark, tables_with):
    held = [(key, "07-01") for key in range(1, 5)] + [
        (5, "07-09"),
        (2, "07-05"),
        (4, "07-12"),
    ]
    set_on = [(1, "07-03"), (1, "07-04"), (3, "07-07"), (4, "07-12"), (5, "07-08")]
    data_dir = tables_with(
        interviews=[
            {"candidate_id": key, "held_at": f"2026-{day}"} for key, day in held
        ],
        negotiations=[
            dict(candidate_id=key, valid=1, set_at=f"2026-{day}") for key, day in set_on
        ],
    )
    curves_df = cohort_conversion_curves(spark, data_dir, as_of=date(2026, 7, 11))
    assert_rows(
        curves_df.filter("outcome = 'setting'").drop(
            "cohort_start", "source", "outcome"
        ),
        [
            (2, 6, 1, 1, 1 / 6),
            (4, 4, 0, 1, 1 / 6),
            (6, 3, 1, 1, 4 / 9),
            (10, 1, 0, 1, 4 / 9),
        ],
    )


@given(st.lists(st.sampled_from([0, 0.1, 0.3, 0.5, 0.97, 1]), max_size=9))
def test_sum_of_binomials_matches_brute_force(probs):
    pmf = np.zeros(len(probs) + 1)
    for outcome in itertools.product([0, 1], repeat=len(probs)):
        pmf[sum(outcome)] += math.prod(
            p if success else 1 - p for p, success in zip(probs, outcome)
        )
    levels = (0.1, 0.5, 0.9)
    expected = [int(np.argmax(pmf.cumsum() + 1e-9 >= level)) for level in levels]

    binomials = [Distribution.binomial(n, p) for p, n in Counter([0, *probs]).items()]
    actual, coverage = Distribution.of_sum(binomials).quantiles(levels)
    assert actual == expected
    assert coverage == pytest.approx(
        pmf[expected[0] : expected[-1] + 1].sum(), abs=1e-12
    )


def test_sum_of_binomials_is_compact_and_accurate_for_a_billion_trials():
    reference = Distribution.binomial(10**9, 0.3)
    merged = Distribution.of_sum(
        [Distribution.binomial(n * 10**8, 0.3) for n in (1, 2, 3, 4)]
    )
    assert len(merged.masses) < 11 * math.sqrt(10**9)
    quantiles, coverage = reference.quantiles([0.1, 0.5])
    merged_quantiles, merged_coverage = merged.quantiles([0.1, 0.5])
    assert merged_quantiles == quantiles and quantiles[1] == 3 * 10**8
    assert merged_coverage == pytest.approx(coverage, abs=1e-9)


def test_landing_forecast_prediction_interval_and_coverage(spark, store, tables_with):
    negotiation = {
        "valid": 1,
        "source": "ads",
        "set_at": "2026-09-20",
        "meeting_at": "2026-09-27",
    }
    data_dir = tables_with(
        report_periods=[FOURTH_QUARTER],
        negotiations=[{**negotiation, "grade": grade} for grade in ("A", "A", "?")],
        deals=[
            dict(setting_id=key, source="ads", closed_at="2026-09-26")
            for key in (1, 1, 9)
        ],
    )
    forecast_df = landing_forecast_distribution(
        spark, data_dir, store.root, close_rates={"A": 0.5}, quantiles=[0.25, 0.75]
    )
    week_df = forecast_df.filter("is_total AND as_of = '2026-09-20'").select(
        forecast_df.columns[4:]
    )
    assert week_df.columns[2:4] == ["p25", "p75"]
    assert_rows(week_df, [(0, 3, 0, 1, 0.75, 1, 3, True, False)])
    assert_rows(
        store.read(COVERAGE_TABLE),
        [
            (*row, 13, 12.75 / 13, 1.0, 1 / 13)
            for row in ((False, "ads"), (True, "all"))
        ],
    )


def test_hierarchy_reconciliation_matches_dense_least_squares(spark):
    rng = random.Random(0)
    person_paths = [[f"p{n}", f"t{n % 5}", f"s{n % 5 % 3}", "all"] for n in range(14)]
    paths = {tuple(path[height:]) for path in person_paths for height in range(4)}
    paths |= {("no members", "s0", "all"), ("no teams", "all")}
    leaves = sorted(paths - {path[1:] for path in paths})
    stated = {
        p: rng.randint(-5, 60) for p in sorted(paths) if p[0] not in ("t1", "s1", "s2")
    }

    def get_leaf_mask(path: tuple) -> list[bool]:
        return [leaf[-len(path) :] == path for leaf in leaves]

    solution = np.linalg.lstsq(
        np.array(list(map(get_leaf_mask, stated)), float), list(stated.values())
    )[0]
    df = make_df(
        spark, [{"tree": 1, "path": path, "stated": n} for path, n in stated.items()]
    )
    reconciled_df = reconcile_hierarchy(
        [df.filter(f"size(path) = {size}") for size in (4, 3, 2, 1)], ["tree"]
    )
    actual = {tuple(row.path): row.balanced for row in reconciled_df.collect()}
    assert actual == pytest.approx(
        {path: solution @ get_leaf_mask(path) for path in paths}
    )
    with pytest.raises(OutputValidationError, match="do not add up"):
        check_hierarchy_totals(df.withColumnRenamed("stated", "balanced"), ["tree"])


def test_hierarchy_reconciliation_avoids_broadcast_even_for_small_inputs(spark):
    path_expr = "array(string(id), 'all') AS path"
    leaves_df = spark.range(6).selectExpr("1 AS tree", path_expr, "id AS stated")
    root_df = spark.range(1).selectExpr(
        "1 AS tree", "array('all') AS path", "21L AS stated"
    )
    assert "Broadcast" not in get_physical_plan(
        reconcile_hierarchy([leaves_df, root_df], ["tree"])
    )


def test_balancing_preserves_consistent_plans_and_splits_discrepancies_evenly(
    spark, tables_with
):
    def make_plans(kpi: str, team_value: int) -> list[dict]:
        plan_key = {"plan_year": 2026, "period_label": "FY", "kpi": kpi}
        owners = [("person", 1, 3), ("person", 2, 4), ("team", None, team_value)]
        return [
            {
                **plan_key,
                "owner_level": level,
                "agent_id": agent,
                "unit": "T",
                "plan_value": value,
            }
            for level, agent, value in owners
        ]

    staff = [{"agent_id": key, "team": "T", "section": f"S{key}"} for key in (1, 2)]
    data_dir = tables_with(
        staff=staff, kpi_plans=make_plans("even", 7) + make_plans("short", 10)
    )
    owners = ["1", "2", "T", "S1", "all"]
    assert_rows(
        balance_org_plans(spark, data_dir).select("kpi", "owner", "balanced"),
        [
            *(("even", *row) for row in zip(owners, [3.0, 4.0, 7.0, 7.0, 7.0])),
            *(("short", *row) for row in zip(owners, [4.0, 5.0, 9.0, 9.0, 9.0])),
        ],
    )


def test_injected_decline_ranks_first_and_reporting_artefacts_are_identified(
    spark, tables_with
):
    def make_deals(
        count: int, agent_id: int, source: str, day: str, loaded: str = ""
    ) -> list[dict]:
        timestamps = {"closed_at": f"2026-{day}", "loaded_at": f"2026-{loaded or day}"}
        return [{"agent_id": agent_id, "source": source, **timestamps}] * count

    before = [
        row
        for key in (1, 2)
        for name in "ab"
        for row in make_deals(65, key, name, "05-01")
    ]
    after = make_deals(16, 1, "a", "08-03") + make_deals(
        66, 1, "b", "08-03", loaded="10-01 23:00"
    )
    after += make_deals(66, 2, "a", "09-28") + make_deals(
        66, 2, "b", "08-03", loaded="10-02"
    )
    staff = [{"agent_id": key, "team": f"T{key}", "section": "S"} for key in (1, 2)]
    data_dir = tables_with(deals=before + after, staff=staff)
    options = {"kpi": DEALS, "segment_by": ["source"], "first_quarter": JULY}

    segments_df = diagnose_kpi_decline(spark, data_dir, **options)
    effects = [
        "reported_change",
        "late_effect",
        "closing_effect",
        "day_effect",
        "real_change",
    ]
    assert_rows(
        segments_df.filter("level = 'team' AND source IS NOT NULL").select(
            "unit", "source", *effects
        ),
        [
            ("T1", "a", -49, 0, 0, 1.0, -50.0),
            ("T1", "b", 1, 0, 0, 1.0, 0.0),
            ("T2", "a", -65, 0, -66, 1.0, 0.0),
            ("T2", "b", -65, -66, 0, 1.0, 0.0),
        ],
    )
    for ranked_df in (
        segments_df,
        steepest_kpi_declines(spark, data_dir, top=1, **options),
    ):
        top_decline_df = ranked_df.filter("decline_rank = 1").select(
            "unit", "source", "score"
        )
        assert_rows(top_decline_df, [("T1", "a", -50 / math.sqrt(66))])


def test_pruned_search_matches_exhaustive_search(spark, monkeypatch):
    rng = random.Random(0)
    dimensions = ["a", "b", "c"]
    cells = []
    for root, *values in itertools.product(range(6), "xyz", "xyz", "xyz"):
        actual = rng.randint(95, 105) - 40 * (root == 2 and values[::2] == ["x", "y"])
        cells.append(
            dict(
                zip(dimensions, values), key=1, root=root, actual=actual, expected=100.0
            )
        )
    sums = Counter(), Counter()
    for cell in cells:
        for segment in itertools.product(*[(cell[dim], None) for dim in dimensions]):
            sums[0][cell["root"], *segment] += cell["actual"]
            sums[1][cell["root"], *segment] += cell["expected"]
    scores = {
        key: round((sums[0][key] - baseline) / math.sqrt(baseline), 6)
        for key, baseline in sums[1].items()
    }
    ranks = {
        key: 1 + sum(other < score for other in scores.values())
        for key, score in scores.items()
    }

    scored_dfs, score_fn = [], lattice._scored
    monkeypatch.setattr(
        lattice,
        "_scored",
        lambda *args: scored_dfs.append(score_fn(*args)) or scored_dfs[-1],
    )
    result_df = lattice.find_underperforming_segments(
        make_df(spark, cells), ["key"], ["root"], dimensions, top=3
    )
    expected = [(*key, rank) for key, rank in ranks.items() if rank <= 3]
    assert_rows(result_df.select("root", *dimensions, "rank"), expected)
    assert sum(df.count() for df in scored_dfs) < len(scores) / 4
