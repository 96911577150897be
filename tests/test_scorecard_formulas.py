"""Test scorecard formula recounts and ratio repairs against hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.audits import recount
from funnelkit.errors import OutputValidationError
from funnelkit.sheets import ratio_repair
from tests.comparison import assert_rows
from tests.inputs import make_tab_cells


def test_recount_evaluates_faulty_formulas_as_written(spark, store, tables_with):
    def make_countifs_row(*conditions: str) -> list:
        criteria = ",".join(['deals!I:I,">="&start', *conditions])
        formula = f"=map(D1:D1,D2:D2,lambda(start,end,countifs({criteria})))"
        return ["ads", "deals", None, {"formatted": "3", "formula": formula}]

    correct_end_bound = 'deals!I:I,"<"&(end+1)'
    sheet_rows = [
        [None, None, None, "2026/07/01"],
        [None, None, None, "2026/07/31"],
        [],
        make_countifs_row(correct_end_bound),
        make_countifs_row('deals!I:I,"<="&end'),
        make_countifs_row(correct_end_bound, "deals!$M:$M, $A6"),
        make_countifs_row(correct_end_bound, 'deals!M:M,"<>ads"'),
        make_countifs_row(correct_end_bound, "settings!S:S,1"),
    ]
    deal_sources = {
        "06-30 23:59": "ads",
        "07-01": "ads",
        "07-31": None,
        "07-31 00:00:01": "Ads",
    }
    deals = [
        {"closed_at": f"2026-{ts}", "source": source}
        for ts, source in deal_sources.items()
    ]
    data_dir = tables_with(
        sheet_cells=make_tab_cells("scorecard", sheet_rows), deals=deals
    )
    result_df = recount.recount_scorecard_formulas(spark, data_dir, store.root)
    assert_rows(
        result_df.select("row_no", "recounted", "gap"),
        [(4, 3, 0), (5, 2, 1), (6, 1, 2), (7, 2, 1), (8, None, None)],
    )
    assert_rows(store.read(recount.REVIEW_TABLE).select("row_no"), [(8,)])


@pytest.fixture
def miscopied(tables_with) -> str:
    sheet_rows = [
        ["total", "headcount"],
        ["total", "deals"],
        ["total", None, "per agent", "=arrayformula(D5:F5/D4:F4)"],
        ["ads", "deals"],
        ["ads", None, "per agent", "=ArrayFormula( d$5:f$5 / $D99:$F9 )"],
        ["ads", "close rate", None, "=arrayformula(D5:F5/D4:F4)"],
    ]
    return tables_with(
        sheet_cells=make_tab_cells("scorecard", sheet_rows, top=4)
        + make_tab_cells("copy", sheet_rows, top=4)
    )


def test_repair_changes_only_row_numbers_of_faulty_operands(spark, store, miscopied):
    repairs_df = ratio_repair.repair_ratio_references(spark, miscopied, store.root)
    assert_rows(
        repairs_df.select("row_no", "faulty_operands", "outcome"),
        [(6, 0, "ok"), (8, 2, "repaired"), (9, 2, "unresolved")],
    )
    snapshot_df = store.read(ratio_repair.SNAPSHOT_TABLE)
    changed_df = snapshot_df.exceptAll(
        spark.read.parquet(f"{miscopied}/sheet_cells.parquet")
    )
    assert_rows(
        changed_df,
        [(1, "scorecard", 8, 4, "0", None, "=ArrayFormula( d$7:f$7 / $D4:$F4 )")],
    )
    assert_rows(store.read(ratio_repair.REVIEW_TABLE).select("row_no"), [(9,)])
    assert (
        ratio_repair.ratio_repairs(snapshot_df).filter("outcome = 'repaired'").isEmpty()
    )


def test_failed_repair_is_not_published(spark, store, miscopied, monkeypatch):
    original_parts = {side: F.substring_index("formula", "/", side) for side in (1, -1)}
    monkeypatch.setattr(ratio_repair, "_moved", lambda side, _: original_parts[side])
    with pytest.raises(OutputValidationError, match="row 8 of book 1"):
        ratio_repair.repair_ratio_references(spark, miscopied, store.root)
    assert not store.has(ratio_repair.SNAPSHOT_TABLE)
