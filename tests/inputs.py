"""Helpers for building small input tables. All test rows built with them are synthetic."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelkit.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,4)": pa.decimal128(5, 4),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of ``table``.

    Dates and timestamps may be ISO strings. The first column defaults to sequential IDs from 1.
    """
    columns = dict(re.findall(r"(\w+) (\S+?)(?:,\s|$)", SCHEMAS[table]))
    defaults = {"loaded_at": "2026-10-01", "sent_at": "2026-10-01"}
    rows = [
        {next(iter(columns)): row_id, **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]

    def parse_value(value: object, dtype: str) -> object:
        return (
            _TEXT_PARSERS[dtype](value)
            if dtype in _TEXT_PARSERS and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [parse_value(row.get(name), dtype) for row in rows], _TYPES[dtype]
            )
            for name, dtype in columns.items()
        }
    )


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write every input table and return the directory. Tables without given rows are empty."""
    assert set(rows) <= set(SCHEMAS)
    for table in SCHEMAS:
        pq.write_table(
            make_table(table, rows.get(table, ())), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def write_landing_file(
    data_dir: Path, table: str, rows: pa.Table | Iterable[dict]
) -> None:
    """Write a new Parquet file to a table's landing directory."""
    landing_dir = data_dir / f"{table}.parquet"
    landing_dir.mkdir(exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_table(table, rows)
    pq.write_table(arrow_table, landing_dir / f"{uuid.uuid4().hex}.parquet")


def make_period(
    period_id: str, kind: str, start: str, end: str, label: str | None = None
) -> dict:
    """Build a ``report_periods`` row."""
    return dict(
        period_id=period_id, kind=kind, label=label, start_date=start, end_date=end
    )


def make_tab_cells(
    sheet: str, cell_rows: Sequence[Sequence], book_id: int = 1, top: int = 1
) -> list[dict]:
    """Build a tab's cells from rows of text. Text starting with ``=`` is a formula displaying 0."""

    def make_content(value: str | dict) -> dict:
        if isinstance(value, dict):
            return value
        return (
            {"formatted": "0", "formula": value}
            if value[:1] == "="
            else {"formatted": value}
        )

    return [
        dict(
            book_id=book_id,
            sheet=sheet,
            row_no=row_no,
            col_no=col_no,
            **make_content(value),
        )
        for row_no, row in enumerate(cell_rows, top)
        for col_no, value in enumerate(row, 1)
        if value is not None
    ]


JULY_5W = make_period("july5", "week", "2026-07-27", "2026-07-31", "7月5W")
AUGUST_1W = make_period("august1", "week", "2026-08-01", "2026-08-02", "8月1W")
SEPTEMBER_1W = make_period("september1", "week", "2026-09-01", "2026-09-06", "9月1W")
FOURTH_QUARTER = make_period("q4", "quarter", "2026-07-01", "2026-09-30", "29-4Q")
