"""Tests for reading workbook export ranges. Deliberately corrupt files verify partition pruning."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from funnelkit.sources.export_ranges import read_export_cells, fetch_ranges
from tests.comparison import assert_rows


def write_export_file(
    root: Path, book_id: int, sheet: str, row_range: str, content: dict | str
) -> None:
    partition_dir = root / f"book_id={book_id}" / f"sheet={sheet}" / f"rows={row_range}"
    partition_dir.mkdir(parents=True)
    text = (
        content
        if isinstance(content, str)
        else json.dumps({"book_id": book_id, **content})
    )
    (partition_dir / "export.json").write_text(text)


@pytest.fixture
def exports(tmp_path) -> str:
    values = [[" a\n", "", 1.50], [], None, [None, "\U0001f600"]]
    write_export_file(tmp_path, 1, "ads", "1-10", {"range": "ads!B2", "values": values})
    write_export_file(
        tmp_path,
        1,
        "it%27s a+b",
        "1-10",
        {"range": "'it''s a+b'!A1", "values": [["x"]]},
    )
    write_export_file(tmp_path, 1, "blank", "1-10", {"range": "blank!A1"})
    for book_id, sheet, row_range in (
        (1, "ads", "11-20"),
        (1, "memo", "1-10"),
        (2, "ads", "1-10"),
    ):
        write_export_file(tmp_path, book_id, sheet, row_range, "{broken")
    return str(tmp_path)


def test_reads_only_files_overlapping_requested_ranges(spark, exports):
    ranges = ["[1]ads!2:10", "'ads'!C1:D2", "'it''s a+b'", "blank", "ADS", "[9]ads"]
    assert_rows(
        fetch_ranges(spark, exports, ranges=ranges, books=[1, 9]).drop("book_id"),
        [
            (1, "ads", 2, 2, " a\n"),
            (1, "ads", 2, 4, "1.5"),
            (1, "ads", 5, 3, "\U0001f600"),
            (2, "ads", 2, 4, "1.5"),
            (3, "it's a+b", 1, 1, "x"),
        ],
    )


def test_filter_pushdown_prunes_files_independently_per_scan(spark, exports):
    cells_df = fetch_ranges(spark, exports, ranges=["ads", "memo", "it*"])
    ads_df = cells_df.filter("book_id = 1 AND sheet = 'ads' AND row_no <= 10")
    assert ads_df.union(cells_df.filter("sheet LIKE 'it%'")).count() == 4
    with pytest.raises(Exception, match="cannot read the export .*rows=11-20"):
        cells_df.filter("row_no > 10").count()


@pytest.mark.parametrize(
    "text", ["", "ads!", "ads!A0", "ads!a1", "ads!A1:", "'ads", "ads!A:B:C"]
)
def test_rejects_malformed_range(spark, exports, text):
    with pytest.raises(ValueError, match="A1 notation"):
        fetch_ranges(spark, exports, ranges=[text])


def test_rejects_files_with_mismatched_or_missing_partition_path(spark, tmp_path):
    write_export_file(
        tmp_path, 1, "ads", "1-2", {"range": "ads!A2", "values": [["a"], ["b"]]}
    )
    with pytest.raises(Exception, match="not those of its folders"):
        read_export_cells(spark, str(tmp_path)).count()
    (tmp_path / "stray.json").write_text("{}")
    with pytest.raises(Exception, match="stray.json is not filed"):
        read_export_cells(spark, str(tmp_path)).filter("book_id = 2").count()
