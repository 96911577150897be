"""Tests for workbook job parameters, stored outputs, and audit checks on repaired workbooks."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from funnelkit.audits import date_bounds
from funnelkit.audits.error_cells import trace_error_origins
from funnelkit.audits.scorecards import audit_definition_drift
from funnelkit.errors import OutputValidationError
from funnelkit.functions.dates import day_of
from funnelkit.functions.parsing import parse_serial
from funnelkit.jobs import scorecard_workbook
from funnelkit.operators import frontier
from funnelkit.reports.scorecard import unpivot_kpis, productivity_scorecard
from funnelkit.reports.scorecard_rows import SCORECARD_ROWS
from funnelkit.sheets import publishing, reading, scorecard_repair, writes
from funnelkit.sheets.dependencies import build_dependency_edges
from funnelkit.sheets.formula_drafts import draft_missing_formulas
from funnelkit.sheets.frames import ranges_to_table, table_to_cells
from funnelkit.sheets.grid import CELL_KEY, CellRange, RenderMode
from funnelkit.sheets.scorecard_repair import (
    backfill_scorecard_kpis,
    complete_scorecard_layout,
)
from funnelkit.sheets.typed import sheet_typed_ingest
from funnelkit.sources.tables import read_table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inputs import FOURTH_QUARTER, make_tab_cells

CELL_COLUMNS = [*CELL_KEY, "formatted", "raw", "formula"]


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def test_reads_offset_and_empty_ranges(spark, tables_with):
    sheet_rows = [
        ["title"],
        ["x", "b", "a", "c"],
        ["x", "1", "", "x"],
        ["x"],
        [None, "2", "3"],
        ["x", "9"],
    ]
    data_dir = tables_with(sheet_cells=make_tab_cells("notes", sheet_rows))
    area = CellRange("notes", first_row=2, last_row=5, first_col=2, last_col=3)
    df = reading.sheet_range_read(spark, data_dir, area=area, fields=["a", "b", "c"])
    assert_rows(df, [(1, "notes", 3, None, "1", None), (1, "notes", 5, "3", "2", None)])
    assert reading.sheet_range_read(spark, data_dir, area=CellRange("absent")).isEmpty()


@pytest.mark.parametrize(
    ("text", "area"),
    [
        ("ads", CellRange("ads")),
        ("'it''s!'!B2:AA", CellRange("it's!", first_row=2, first_col=2, last_col=27)),
        (
            "matching_*!A:F",
            CellRange("matching_", is_prefix=True, first_col=1, last_col=6),
        ),
        ("ads!3:5", CellRange("ads", first_row=3, last_row=5)),
        ("ads!C4", CellRange("ads", first_row=4, last_row=4, first_col=3, last_col=3)),
    ],
)
def test_parses_a1_notation(text, area):
    assert CellRange.parse(text) == area


def test_ranges_to_table_reads_one_workbook_and_uses_last_header(spark, tables_with):
    tabs = [
        *make_tab_cells("old", [["a", "b"], ["1", "2"]]),
        *make_tab_cells(
            "new",
            [[], [None, "No.", None, "no.", "row_no"], ["x", "3", "4", "", "5", "6"]],
        ),
        *make_tab_cells("new", [["other"], ["book"]], book_id=2),
    ]
    cells = read_table(spark, tables_with(sheet_cells=tabs), "sheet_cells")
    df = ranges_to_table(cells, 1, ["old", "new!B2:Z"])
    assert df.columns == ["range_no", "row_no", "No.", "C", "no._2", "row_no_2", "F"]
    assert_rows(
        df, [(1, 2, "1", "2", None, None, None), (2, 3, "3", "4", None, "5", "6")]
    )
    assert ranges_to_table(cells, 1, ["old!1:1"]).columns == [
        "range_no",
        "row_no",
        "a",
        "b",
    ]
    assert ranges_to_table(cells, 1, ["absent"]).isEmpty()


def test_cell_with_large_column_index_adds_only_one_column(spark, tables_with):
    outlier = dict(book_id=1, sheet="t", row_no=2, col_no=2**31 - 1, formatted="x")
    cells = read_table(
        spark,
        tables_with(sheet_cells=[*make_tab_cells("t", [["a"]]), outlier]),
        "sheet_cells",
    )
    assert ranges_to_table(cells, 1, ["t"]).columns == [
        "range_no",
        "row_no",
        "a",
        "FXSHRXW",
    ]


def test_published_table_round_trips(spark, store, awkward_dir):
    deals = read_table(spark, awkward_dir, "deals")
    source_df = deals.select(
        "deal_id", "closed_at", day_of("closed_at").alias("day"), "cross_division"
    )
    cells = table_to_cells(
        source_df, ["deal_id"], dict(zip(source_df.columns, range(2, 6))), top=3
    )
    publishing.publish_tabs(
        store, cells.withColumn("sheet", F.lit("deals")), 9, ["deals"]
    )
    grid = store.read(publishing.GRID_TABLE)
    round_trip_df = ranges_to_table(
        grid, 9, ["deals!B3:E"], RenderMode.UNFORMATTED_VALUE
    ).select(
        F.col("row_no") - 3,
        F.col("deal_id").cast("long"),
        parse_serial("closed_at"),
        day_of(parse_serial("day")),
        F.col("cross_division") == "TRUE",
    )
    assert_rows(
        round_trip_df,
        [
            (deal_id, deal_id, closed_at and closed_at.replace(microsecond=0), *rest)
            for deal_id, closed_at, *rest in collect_sorted_rows(source_df)
        ],
    )


def test_render_mode_defaults_to_formatted_value(spark, tables_with):
    cell = {"formatted": "50%", "raw": "0.5", "formula": "=1/2"}
    cells = read_table(
        spark, tables_with(sheet_cells=make_tab_cells("t", [[cell]])), "sheet_cells"
    )
    rendered = reading.read_rendered(cells, CellRange("t", first_col=1, last_col=1))
    assert_rows(rendered.select("render_mode", "col_a"), [("FORMATTED_VALUE", "50%")])


def test_typed_ingest_applies_custom_schema_and_quarantines_invalid_rows(
    spark, store, tables_with
):
    sheet_rows = [
        ["No.", "called at", "rate"],
        [" 1,000 ", "2026/7/31 9:05", "0.5"],
        [" 1.5", "soon", ""],
    ]
    schema = {"No.": "bigint", "called at": "timestamp", "rate": "double"}
    data_dir = tables_with(sheet_cells=make_tab_cells("calls", sheet_rows))
    sheet_typed_ingest(spark, data_dir, store.root, sheet="calls", schema=schema)
    assert_rows(
        store.read("typed_rows"), [(1, 2, 1000, datetime(2026, 7, 31, 9, 5), 0.5)]
    )
    assert_rows(
        store.read("typed_rows_quarantine"),
        [(1, 3, "No.,called at", " 1.5", "soon", "")],
    )
    with pytest.raises(ValueError, match="money"):
        sheet_typed_ingest(spark, data_dir, schema={"spend": "money"})


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (writes.sheet_block_overwrite, "overwritten_cells"),
        (writes.sheet_cell_patch, "patched_cells"),
    ],
)
def test_write_requests_are_idempotent(
    spark, store, awkward_dir, tables_with, job, table
):
    job(spark, awkward_dir, store.root)
    first_result = store.read(table).toArrow()
    original = read_table(spark, awkward_dir, "sheet_cells")
    unchanged = store.read(table).filter("write_id IS NULL").select(CELL_COLUMNS)
    assert 0 < unchanged.count() < original.count()
    assert unchanged.exceptAll(original).isEmpty()

    requests = collect_dicts(read_table(spark, awkward_dir, "sheet_writes"))
    job(
        spark,
        tables_with(sheet_cells=first_result.to_pylist(), sheet_writes=requests),
        store.root,
    )
    assert_rows(store.read(table), collect_sorted_rows(first_result))


def test_applies_valid_patches_and_records_rejection_reasons(spark, store, tables_with):
    patch = {"book_id": 1, "sheet": "t", "action": "patch", "row_no": 1, "col_no": 1}
    requests = [
        {**patch, "cell_rows": [["new", "ignored"]]},
        {**patch, "col_no": 3, "cell_rows": [[""]]},
        {**patch, "col_no": None, "cell_rows": [["x"]]},
        {**patch, "row_no": 0, "cell_rows": [["x"]]},
        {**patch, "cell_rows": [[]]},
    ]
    data_dir = tables_with(
        sheet_cells=make_tab_cells("t", [["=1", "kept", "gone"]]), sheet_writes=requests
    )
    writes.sheet_cell_patch(spark, data_dir, store.root)
    snapshot = store.read("patched_cells").select("col_no", "formatted", "formula")
    assert_rows(snapshot, [(1, "new", None), (2, "kept", None)])
    assert_rows(
        store.read("rejected_patch_requests").select("write_id", "reason"),
        [(3, "missing_anchor"), (4, "anchor_outside_grid"), (5, "missing_value")],
    )


def test_append_preserves_existing_cells(spark, store, awkward_dir):
    added = writes.sheet_rows_append(spark, awkward_dir, store.root)
    grid = store.read("appended_cells")
    original = read_table(spark, awkward_dir, "sheet_cells")
    assert_rows(
        grid.filter("write_id IS NULL").select(CELL_COLUMNS),
        collect_sorted_rows(original),
    )
    assert grid.select(*CELL_KEY).distinct().count() == original.count() + added.count()


def test_publish_overwrites_only_target_tab(spark, store, tables_with, empty_dir):
    one_quarter_dir = tables_with(report_periods=[FOURTH_QUARTER])
    publish = publishing.publish_scorecard_cells
    other_tab = collect_sorted_rows(
        publish(spark, one_quarter_dir, store.root, sheet="前/期")
    )
    assert_rows(publish(spark, one_quarter_dir, store.root), other_tab)
    labels_only = publish(spark, empty_dir, store.root)
    assert labels_only.count() == 7 * 5 * 2
    assert store.read(publishing.GRID_TABLE).count() == len(other_tab) + 7 * 5 * 2


def test_bound_rewrite_repairs_all_formulas_and_is_idempotent(
    spark, store, tables_with
):
    inclusive = '=countifs(t!B:B,"<="&end)'
    exclusive = '=countifs(t!B:B,"<"&(end+1))'
    sheet_rows = [[inclusive] * 13 + ['"<="&end'] for _ in range(93 * 3)]
    sheet_rows[0][0] = exclusive
    data_dir = tables_with(sheet_cells=make_tab_cells("weekly_person", sheet_rows))
    report = date_bounds.rewrite_inclusive_bounds(spark, data_dir, store.root)
    assert_rows(report.agg(F.sum("replaced"), F.sum("remaining")), [(3626, 0)])
    repaired = store.read("repaired_cells")
    counts = repaired.groupBy("formatted", "formula").count()
    assert_rows(counts, [("0", exclusive, 3627), ('"<="&end', None, 93 * 3)])
    repaired_dir = tables_with(sheet_cells=collect_dicts(repaired))
    assert date_bounds.rewrite_inclusive_bounds(spark, repaired_dir).isEmpty()


def test_traverses_long_dependency_chain(spark, tables_with):
    formulas = ['=countifs(t!B:B,"<="&end)', *[f"=A{row}" for row in range(1, 10_000)]]
    sheet_rows = [[{"formatted": "#REF!", "formula": formula}] for formula in formulas]
    sheet_rows[0].append(
        {"formatted": "#REF!", "formula": "=sum(A9000:XFD999999999999)"}
    )
    data_dir = tables_with(sheet_cells=make_tab_cells("t", sheet_rows))
    expected = [(1, 2, 9000), *[(row, 1, row - 1) for row in range(1, 10_001)]]
    for job in (trace_error_origins, date_bounds.inclusive_bound_impact):
        assert_rows(job(spark, data_dir).select("row_no", "col_no", "hops"), expected)


def test_task_input_is_bounded_with_cross_zone_dependencies(
    spark, tables_with, monkeypatch
):
    row_numbers = range(1, 16_001)
    ref_offset = 2100
    task_sizes = []

    def search_spy(df, task, with_sets, exits_only):
        if not exits_only:
            task_sizes.extend(size for *_, size in df.groupBy(task).count().collect())
        return original_search(df, task, with_sets, exits_only)

    original_search = frontier._search
    monkeypatch.setattr(frontier, "_search", search_spy)
    formulas = [f"=A{row - 1}+A{max(row - ref_offset, 0)}" for row in row_numbers]
    formulas[0] = '=countifs(t!B:B,"<="&end)'
    sheet_rows = [[{"formatted": "#REF!", "formula": formula}] for formula in formulas]
    data_dir = tables_with(sheet_cells=make_tab_cells("t", sheet_rows))
    expected = [(row, sum(divmod(row - 1, ref_offset))) for row in row_numbers]
    for job in (trace_error_origins, date_bounds.inclusive_bound_impact):
        assert_rows(job(spark, data_dir).select("row_no", "hops"), expected)
    # Per zone: 2,048 cells (two edges and an exit marker each) plus ``ref_offset`` boundary cells.
    assert len(task_sizes) == 2 * 8 and max(task_sizes) <= 3 * 2048 + ref_offset


def test_impact_counts_all_faulty_cells_upstream_of_long_running_total(
    spark, tables_with
):
    row_numbers = range(1, 20_001)
    sheet_rows = [
        ['=countifs(t!B:B,"<="&end)', f"=A{row}+B{row - 1}"] for row in row_numbers
    ]
    impact = date_bounds.inclusive_bound_impact(
        spark, tables_with(sheet_cells=make_tab_cells("t", sheet_rows))
    )
    expected = [
        cell for row in row_numbers for cell in ((row, 1, 0, 1), (row, 2, 1, row))
    ]
    assert_rows(impact.drop("book_id", "sheet"), expected)


def test_expanding_ranges_share_dependency_edges(spark, tables_with):
    row_numbers = range(1, 20_001)
    formulas = [[f"=A{row - 1}", f"=sum($A$1:A{row})"] for row in row_numbers]
    formulas[0][0] = '=countifs(t!B:B,"<="&end)'
    sheet_rows = [
        [{"formatted": "#REF!", "formula": text} for text in row] for row in formulas
    ]
    data_dir = tables_with(sheet_cells=make_tab_cells("t", sheet_rows))
    edges = build_dependency_edges(read_table(spark, data_dir, "sheet_cells"))
    assert edges.count() < 2 * len(row_numbers) * math.log2(len(row_numbers))
    expected = [
        cell for row in row_numbers for cell in ((row, 1, row - 1), (row, 2, 1))
    ]
    for job in (trace_error_origins, date_bounds.inclusive_bound_impact):
        assert_rows(job(spark, data_dir).select("row_no", "col_no", "hops"), expected)


@pytest.fixture
def gappy_scorecard(tables_with) -> str:
    """Scorecard whose ads block has only a deals row; one of its two deals is by part-time staff."""
    sheet_rows = [
        [None, None, None, {"formatted": "7/1", "raw": "46204"}, "later"],
        [None, None, None, "2026/09/30", "2026/12/31"],
        [],
        ["total", "headcount", None, '=countif(staff!D:D,"ミドル*")'],
        ["total", "interviews booked", None, "=countifs(interviews!S:S,1)"],
        ["total", "deals", None, '=countifs(deals!G:G,"<>半常勤")'],
        ["total", None, "per agent", "=arrayformula(D6:E6/$D$4:$E$4)"],
        ["total", None, "new", '=map($D$1:$E$1,countifs(deals!N:N,"<>2"))'],
        ["total", "close rate", None, "=D6/D5"],
        ["total", "mood"],
        ["ads", "deals", None, "=countifs(deals!$M:$M,A11)"],
    ]
    deal = {"source": "ads", "closed_at": "2026-07-02"}
    return tables_with(
        sheet_cells=make_tab_cells("scorecard", sheet_rows),
        staff=[{"agent_id": agent, "role": "ミドル候A"} for agent in range(4)],
        deals=[deal, {**deal, "staff_class": "半常勤"}, {**deal, "source": "partner"}],
    )


def test_backfill_uses_total_block_definitions_and_per_kpi_formats(
    spark, gappy_scorecard
):
    cells = backfill_scorecard_kpis(spark, gappy_scorecard)
    assert_rows(
        cells.filter("col_no = 4").select("row_no", "kpi", "formatted", "status"),
        [
            (11, "booked", "0", "filled"),
            (13, "deals_per_agent", "0.5", "filled"),
            (14, "deals_new", "2", "filled"),
            (15, "deals_close_rate", "-", "no_value"),
            (16, None, "-", "unknown_kpi"),
        ],
    )
    assert_rows(
        cells.filter("col_no = 5").select("formatted", "status"),
        [("-", "bad_period")] * 5,
    )


def test_draft_formulas_add_source_filter_and_reference_own_block(
    spark, gappy_scorecard
):
    assert_rows(
        draft_missing_formulas(spark, gappy_scorecard).select(
            "row_no", "formula", "reason"
        ),
        [
            (11, None, "unknown_source_column"),
            (13, "=arrayformula(D12:E12/$D$4:$E$4)", None),
            (14, '=map($D$1:$E$1,countifs(deals!M:M,A14,deals!N:N,"<>2"))', None),
            (15, "=D12/D11", None),
            (16, None, "no_total_formula"),
        ],
    )


def test_backfilled_ratios_use_operands_from_same_block(spark, sample_dir):
    """Existing rows are expected to match the per-source values in the scorecard report."""
    cells = (
        backfill_scorecard_kpis(spark, sample_dir).filter("status = 'filled'").collect()
    )
    periods = read_table(spark, sample_dir, "report_periods")
    period_kpis = unpivot_kpis(productivity_scorecard(spark, sample_dir)).join(
        periods, "period_id"
    )
    reported = {
        (row.start_date, row.block, row.kpi): row.value for row in period_kpis.collect()
    }
    backfilled = {
        (cell.book_id, cell.col_no, cell.block, cell.kpi): cell.value for cell in cells
    }
    ratio_operands = {row.name: row.ratio_of for row in SCORECARD_ROWS}

    def get_block_value(cell, kpi: str) -> float:
        existing = reported[
            cell.start_date, "total" if kpi == "headcount" else cell.block, kpi
        ]
        return backfilled.get((cell.book_id, cell.col_no, cell.block, kpi), existing)

    assert sum(bool(ratio_operands[cell.kpi]) for cell in cells) > 50
    for cell in cells:
        if ratio_operands[cell.kpi]:
            numerator, denominator = (
                get_block_value(cell, kpi) for kpi in ratio_operands[cell.kpi]
            )
            assert cell.value == pytest.approx(numerator / denominator)
        elif cell.kpi not in ("cases", "deals"):
            assert cell.value == reported[cell.start_date, cell.block, cell.kpi]


def test_repair_shifts_rows_and_fills_in_headings(spark, store, tables_with):
    sheet_rows = [
        ["total", "deals", None, "=countifs(deals!S:S,1)"],
        ["total", None, "new", "=D4"],
        ["total", "mood", "new"],
        ["ads", "deals", "new", "=countifs(deals!M:M,A7)"],
        ["ads", None, "own row", '=sum(D7:$D$8)&"D8"&deals!D8'],
        [None, None, None, {"formatted": "5%", "raw": "0.05", "formula": "=D20+D4"}],
    ]
    data_dir = tables_with(sheet_cells=make_tab_cells("scorecard", sheet_rows, top=4))
    cells = scorecard_workbook.repair_scorecard_workbook(spark, data_dir, store.root)
    assert_rows(
        cells.filter("row_no > 6 AND col_no > 1").drop("book_id"),
        [
            (7, 2, None, "deals", None),
            (7, 4, None, "", "=countifs(deals!M:M,A7,deals!S:S,1)"),
            (8, 2, 7, "deals", None),
            (8, 3, 7, "new", None),
            (8, 4, 7, "0", "=countifs(deals!M:M,A8)"),
            (9, 2, None, "mood", None),
            (9, 3, None, "new", None),
            (9, 4, None, "", None),
            (10, 2, 8, "deals", None),
            (10, 3, 8, "own row", None),
            (10, 4, 8, "0", '=sum(D8:$D$10)&"D8"&deals!D8'),
            (11, 4, 9, "5%", "=D22+D4"),
        ],
    )
    assert_rows(
        store.read(scorecard_workbook.SNAPSHOT_TABLE).select("raw").dropna(),
        [("0.05",)],
    )
    assert_rows(
        store.read(scorecard_workbook.REVIEW_TABLE).select(
            "row_no", "no_formula", "no_value"
        ),
        [(7, None, "no_period"), (9, "no_total_formula", "no_period")],
    )


def test_repaired_workbooks_pass_audits(spark, store, sample_dir, tables_with):
    cells = scorecard_workbook.repair_scorecard_workbook(spark, sample_dir, store.root)
    snapshot = store.read(scorecard_workbook.SNAPSHOT_TABLE)
    assert store.read(scorecard_workbook.MISSING_TABLE).isEmpty()
    added = cells.filter("old_row_no IS NULL AND formula IS NOT NULL")
    assert added.count() > 20
    drift = audit_definition_drift(
        spark, tables_with(sheet_cells=collect_dicts(snapshot))
    )
    assert drift.join(added, ["book_id", "row_no"]).isEmpty()
    other_tab_dfs = [
        grid.filter("sheet != 'scorecard'").select(CELL_COLUMNS)
        for grid in (snapshot, read_table(spark, sample_dir, "sheet_cells"))
    ]
    assert_rows(other_tab_dfs[0], collect_sorted_rows(other_tab_dfs[1]))


@pytest.mark.usefixtures("hot_keys")
def test_backfilled_and_drafted_rows_match_inserted_rows(spark, awkward_dir):
    layout = complete_scorecard_layout(spark, awkward_dir)
    added = collect_sorted_rows(layout.filter("old_row_no IS NULL").drop("old_row_no"))
    label_columns = ["book_id", "row_no", "block", "heading", "detail"]
    assert_rows(draft_missing_formulas(spark, awkward_dir).select(label_columns), added)
    assert_rows(
        backfill_scorecard_kpis(spark, awkward_dir).select(label_columns).distinct(),
        added,
    )


def test_incomplete_layout_fails_validation(spark, gappy_scorecard, monkeypatch):
    build_layout = scorecard_repair.completed_layout
    monkeypatch.setattr(
        scorecard_repair,
        "completed_layout",
        lambda df: build_layout(df).filter("new_row_no <> 14"),
    )
    with pytest.raises(OutputValidationError, match="'detail': 'new'"):
        complete_scorecard_layout(spark, gappy_scorecard)
