"""Synthetic edge-case tables that satisfy uniqueness constraints and violate all other assumptions.

Values are sampled from small pools, so ties, hot keys and boundary timestamps are common. All
unusual and malformed text here is synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.inputs import make_period, make_tab_cells

_DAYS = [date.fromisoformat(day) for day in """
        1969-12-31 2023-02-28 2024-05-15 2024-08-31 2024-09-30 2024-10-01 2025-02-28 2025-03-09
        2025-08-31 2025-09-30 2025-11-02 2025-12-31 2026-02-18 2026-02-28 2026-03-08 2026-06-01
        2026-06-30 2026-07-01 2026-07-05 2026-07-27 2026-07-31 2026-08-01 2026-08-02 2026-08-18
        2026-08-19 2026-08-23 2026-08-31 2026-09-30 2026-10-01""".split()]
_TIMES = [time(), time(), time(0, 0, 0, 1), time(1, 30), time(2, 30), time.max]
_SOURCES = [
    "ads",
    "ads",
    "ads",
    "partner",
    "other",
    "Ads",
    "ａｄｓ",
    "",
    "unknown",
    "all",
    "total",
]
_OWNERSHIPS = ["自", "自", "自", "他", "他", "自 ", "自他", ""]
_TAGS = ["#反響承認#", "#反響承認#", "#反響承認# ", "#自動承認#", "", "", " ", None]
_UNITS = ["east", "east", "west", "West", "課", "😀", "ｚ", "", "all", "unassigned"]
_LABELS = ["7月5W", "7月5W", "8月1W", "8月3W", "7月1W", "７月5W", "", "1Q", "4Q", "FY"]
_KPIS = [
    "own_matchings",
    "own_approvals",
    "outreach",
    "outreach",
    "responses",
    "points",
    "x",
]
_OWNER_LEVELS = [*["person"] * 4, "team", "section", "company", "x"]
_POINTS = [0, 1, 2, 3, 7, 99, 101, -7, -1001, 1_234_567, 10**12 + 1]

_PERIODS = [
    make_period("w1", "week", "2026-07-01", "2026-07-05", "7月1W"),
    make_period("w2", "week", "2026-07-27", "2026-07-31", "7月5W"),
    make_period("overlapping", "week", "2026-07-30", "2026-08-02", "7月5W"),
    make_period("weekend", "week", "2026-08-01", "2026-08-02", "8月1W"),
    make_period("month", "week", "2026-08-17", "2026-08-23"),
    make_period("year-end", "week", "2025-12-29", "2026-03-08", "8月3W"),
    make_period("reversed", "week", "2026-08-31", "2026-08-19", "8月3W"),
    make_period("m1", "month", "2026-07-01", "2026-07-31"),
    make_period("closed month", "month", "2026-06-01", "2026-06-30"),
    make_period("q1", "quarter", "2025-07-01", "2025-09-30"),
    make_period("q2", "quarter", "2026-01-01", "2026-03-31"),
    make_period("q3", "quarter", "2026-07-01", "2026-09-30"),
    make_period("q3 again", "quarter", "2026-07-01", "2026-09-30"),
    make_period("idle", "quarter", "2027-01-01", "2027-03-31"),
    make_period("c1", "campaign", "2024-01-01", "2026-08-18"),
    make_period("c2", "Week", "2026-08-18", "2026-08-18"),
    make_period("h1", "holiday", "2026-08-12", "2026-08-18"),
    make_period("h2", "holiday", "2026-08-14", "2026-08-14"),
    make_period("h3", "holiday", "2026-04-01", "2026-07-01"),
    make_period("h4", "holiday", "2026-02-20", "2026-02-10"),
]

# Ranges of consecutive row numbers separated by large gaps.
_ROW_NOS = [*range(1, 26), *range(4090, 4102), 8192, 20000, 20001]
_CELL_TEXTS = [
    *[
        "",
        " ",
        "1",
        "2",
        "3",
        "007",
        " 12 ",
        "-5",
        "12\n",
        "１２",
        "1.5",
        "-0.50",
        "1e3",
        "-",
    ],
    *[
        "12,345",
        "12,34",
        "¥6,700",
        "-¥1",
        "¥-1",
        "9" * 18,
        "9" * 19,
        "1,000,000,000,000,000,000",
    ],
    *[
        "46234",
        "46234.5",
        "46234.000",
        "46234.99999999",
        "0.00015625",
        "999999.25",
        "1234567",
    ],
    *[
        "2026/07/31",
        "2026/7/1",
        "2026/02/30",
        "0999/01/01",
        "1500/02/28",
        "2026-7-31T9:05",
    ],
    *[
        "2026/03/08 2:30:59",
        "2026/07/31 24:00",
        "2026/07-31",
        "2026年7月31日",
        "2026/07/31\n",
    ],
    *[
        "自",
        "他",
        "#反響承認#",
        "#REF!",
        "#N/A",
        " #REF!",
        'it\'s "so"\r\n\\😀',
        "a|b",
        "2026/07",
    ],
]
_HEADERS = {
    "matching_": [
        "matching_id",
        "request_date",
        "status_reason",
        "ownership",
        "agent",
        "memo",
    ],
    "ads": ["day", "campaign", "impressions", "clicks", "conversions", "spend"],
}
_CONDITIONS = [
    'deals!$I:$I,">="&start',
    'deals!I:I,"<="&end',
    'deals!I:I, "<"&(end+1)',
    "deals!S:S,1",
    "deals!M:M,A5",
    "deals!$M:$M, $A$9",
    "deals!M:M,AB5",
]
_FORMULA_PARTS = [
    *['"<="&end', '"<="&end_day', '"<=" & end', '"<="&END', '"<="&endé', '"<"&(end+1)'],
    *[
        '"B3"',
        '"a""B3"',
        "plans!B3",
        "plans!A1:C9",
        "'my B3'!A2",
        "B:B",
        "b3",
        "LOG10(2)",
        "A2:A",
    ],
]


class _RandomGenerator(random.Random):
    def pick(self, *values: object) -> object:
        """Return one of the values at random, or occasionally None."""
        return None if self.random() < 0.07 else self.choice(values)

    def key(self, max_id: int) -> int | None:
        """Return a nullable ID up to ``max_id``, skewed by forcing a third of draws to 1."""
        return 1 if self.random() < 0.33 else self.pick(*range(1, max_id + 1))

    def moment(self) -> datetime:
        days = _DAYS[-12:] if self.random() < 0.6 else _DAYS
        return datetime.combine(self.choice(days), self.choice(_TIMES))

    def time(self) -> datetime | None:
        return self.pick(self.moment())

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomGenerator(seed)
    return {
        **_generate_funnel_tables(rng),
        **_generate_planning_tables(rng),
        "sheet_cells": _generate_cells(rng)
        + _generate_count_scorecard(random.Random(seed), book_id=77),
        "sheet_writes": _generate_writes(rng),
    }


def _generate_funnel_tables(rng: _RandomGenerator) -> dict[str, list[dict]]:
    def generate_rows(
        count: int, *timestamp_columns: str, **value_pools: list
    ) -> list[dict]:
        return [
            {
                "candidate_id": rng.key(90),
                "company_id": rng.key(6),
                "agent_id": rng.key(8),
                "source": rng.pick(*_SOURCES),
                "kind": rng.pick(0, 1, 1, 2, 3),
                "sides": rng.pick(0, 1, 2),
                "ownership": rng.pick(*_OWNERSHIPS),
                "staff_class": rng.pick("regular", "regular", "半常勤", ""),
                "loaded_at": rng.moment(),
                **{name: rng.time() for name in timestamp_columns},
                **{name: rng.pick(*pool) for name, pool in value_pools.items()},
            }
            for _ in range(count)
        ]

    agent_ids = [None, *range(1, 9)]
    matching_ids = [1] * 40 + list(range(1, 420, 2))
    proposal_rows = generate_rows(
        500,
        "judged_at",
        "client_status_at",
        agent_id=[1, 1, 1, 1, 2],
        matching_id=matching_ids,
        response_id=["", "", None, " ", "r"],
        judgement=[1, 1, 1, 1, 0],
        client_status=["sent", "sent", "sent", "sent", "", " "],
    )
    versions = [-1, 1, 2, 3, 4094, 4095, 4096, 4097, 4098, 8192, 20000, 20001, 2**40]
    unique_keys = rng.sample(
        [(key, version) for key in range(70) for version in versions], 500
    )
    for row, (proposal_id, version) in zip(proposal_rows, unique_keys):
        row.update(proposal_id=proposal_id, version=version)
    return {
        "interviews": generate_rows(
            260,
            "booked_at",
            "held_at",
            annual_income=[
                -1,
                0,
                5_999_999,
                6_000_000,
                7_999_999,
                19_999_999,
                20_000_000,
            ],
            note=["", " a\n'b' 😀 ", "長" * 40_000, *[None] * 20],
        ),
        "matchings": rng.with_copies(
            [
                {**row, "matching_id": n}
                for n, row in enumerate(
                    generate_rows(400, "requested_at", status_reason=_TAGS), 1
                )
            ]
        ),
        "proposals": rng.with_copies(proposal_rows),
        "negotiations": generate_rows(
            400,
            "interview_at",
            "set_at",
            "meeting_at",
            matching_id=matching_ids,
            company_agent_id=agent_ids,
            lead_source=["self_sourced", "phone_desk", ""],
            valid=[1, 1, 1, 1, 0, 2],
            grade=["A", "B", "C", "a", "Ｂ", "", "all"],
            response_tag=_TAGS,
        ),
        "deals": generate_rows(
            150,
            "closed_at",
            candidate_id=[1, 2, 3, 4, 5, 6, 200],
            setting_id=[1] * 40 + list(range(1, 420, 3)),
            interviewer_id=agent_ids,
            matcher_id=agent_ids,
            sourcer_id=agent_ids,
            base_salary=[0, 5_000_000, 12_345_678],
            points=_POINTS,
            cross_division=[True, False],
            contract_factor=[
                Decimal(text) for text in ("1", "0.3333", "0.29", "0", "-0.5")
            ],
        ),
        "outreach": rng.with_copies(
            [
                {**row, "outreach_id": n}
                for n, row in enumerate(generate_rows(500, "created_at"), 1)
            ]
        ),
    }


def _generate_planning_tables(rng: _RandomGenerator) -> dict[str, list[dict]]:
    return {
        "report_periods": _PERIODS,
        "staff": [
            {
                "staff_row": staff_row,
                "agent_id": rng.choice([1, 2, 3, 4, 5, 6, 99]),
                "short_name": rng.pick("Ann", "Bo", ""),
                "role": rng.pick(
                    "ミドル候A", "ミドル企業", "フロント", " ミドル", "", "all"
                ),
                "team": rng.pick(*_UNITS),
                "section": rng.pick(*_UNITS),
            }
            for staff_row in rng.sample(range(-3, 40), 16)
        ],
        "kpi_plans": rng.with_copies(
            [
                {
                    "owner_level": rng.choice(_OWNER_LEVELS),
                    "agent_id": rng.key(8),
                    "unit": rng.pick(*_UNITS),
                    "plan_year": rng.pick(2025, 2026, 2026),
                    "period_label": rng.pick(*_LABELS),
                    "kpi": rng.pick(*_KPIS),
                    "plan_value": rng.pick(-3, 0, 1, 1, 2, 5, None),
                }
                for _ in range(1200)
            ]
        ),
        "partner_slots": [
            {
                "company_id": rng.key(6),
                "opened_on": rng.pick(*_DAYS[-6:]),
                "filled_by_us": rng.pick(True, False),
                "new_points": rng.pick(*_POINTS, 2**62),
            }
            for _ in range(100)
        ],
    }


def _generate_cells(rng: _RandomGenerator) -> list[dict]:
    sheets = [
        "matching_1",
        "matching_10",
        "matching_2",
        "matchingx",
        "ads",
        "scorecard",
    ]
    sheets += ["weekly_person", "weekly_team", "it's!A1", ""]
    cells = [
        cell
        for book_id in range(1, 7)
        for sheet in sheets
        for cell in _generate_tab(rng, book_id, sheet)
    ]
    return cells + _generate_ratio_scorecard(random.Random(len(cells)), book_id=7)


def _generate_count_scorecard(rng: random.Random, book_id: int) -> list[dict]:
    """Generate a scorecard of COUNTIFS formulas with random fields and criteria, some invalid."""
    sheet_columns = dict(
        interviews="EFADNS", settings="KJGHNOS", people="CJBS", companies="CAB"
    )
    sheet_columns |= dict(deals="IGLMOZ", Deals="I")
    bounds = ['">="&start', '"<"& (end + 1)', '"<="&end']
    criteria = [
        '""',
        '"<>"',
        '"<>2"',
        '"<>ads"',
        '"<>a, $b"',
        "1",
        "01",
        "$A$5",
        "Z9",
        '"ads"',
    ]

    def generate_formula() -> str:
        sheet = rng.choice(list(sheet_columns))
        pairs = [
            (rng.choice(sheet_columns[sheet][:2]), bound)
            for bound in rng.sample(bounds, 2)
        ]
        pairs += [
            (rng.choice(sheet_columns[sheet]), criterion)
            for criterion in rng.sample(criteria, 2)
        ]
        selected = rng.sample(pairs, rng.randint(1, 3))
        args = ", ".join(
            f"{sheet}!${column}:{column},{criterion}" for column, criterion in selected
        )
        return f"=map($D$1:$H$1,D2:H2,lambda(start,end,countifs({args})))"

    days = [f"2026/{month:02d}/01" for month in (1, 7, 8)]
    rows = [
        [None, None, *days, "2026/7/01", "2026/02/30"],
        [None, None, days[2], "2026/07/31", "2026/09/30", "2026/09/30", "2026/09/30"],
        [],
        *(
            ["ads", "deals", str(i), generate_formula(), rng.choice(["3", "-"])]
            for i in range(60)
        ),
    ]
    return make_tab_cells("scorecard", rows, book_id)


def _generate_ratio_scorecard(rng: random.Random, book_id: int) -> list[dict]:
    """Generate ratio formulas that reference random rows, whichever rows their headings imply."""
    headings = [
        "headcount",
        "deals",
        "close rate",
        "settings (cases)",
        "setting rate (cases)",
        "",
    ]
    templates = [
        "=arrayformula(D{0}:F{0}/$D${1}:$F${1})",
        "=ARRAYFORMULA( d{0}:f9 / D{1}:F{1} )",
    ]
    rows = [
        [
            rng.choice(["total", "total", "ads", ""]),
            rng.choice(headings),
            rng.choice(["", "", "new", "per agent", "new setting rate"]),
            rng.choice([*templates, "=D{0}/D{1}"]).format(*rng.sample(range(2, 40), 2)),
        ]
        for _ in range(35)
    ]
    header = [
        [None, None, None, text] for text in ("2026/07/01", "2026/09/30", "29-4Q")
    ]
    return make_tab_cells("scorecard", header + rows, book_id)


def _generate_tab(rng: _RandomGenerator, book_id: int, sheet: str) -> Iterator[dict]:
    """Yield the cells of one tab.

    Book 1 has all rows and headers. Others may have truncated tabs, gaps and malformed headers.
    """
    defect_rate = 0 if book_id == 1 else 0.1
    last_row = rng.choice([1, 25, 20001, 20001, 20001]) if defect_rate else 20001
    headers = _HEADERS.get(sheet.rstrip("0123456789"), _HEADERS["ads"])
    headers = rng.sample(headers + rng.choices(headers, k=2), 8)
    for row_no in _ROW_NOS:
        if row_no > last_row or rng.random() < defect_rate:
            continue
        for col_no, header in zip([1, 2, 3, 4, 5, 6, 7, 703], headers):
            if rng.random() >= defect_rate:
                header_text = (
                    rng.choice([f"{header} ", ""])
                    if rng.random() < defect_rate
                    else header
                )
                address = dict(
                    book_id=book_id, sheet=sheet, row_no=row_no, col_no=col_no
                )
                yield address | _generate_cell_content(
                    rng, sheet, row_no, col_no, header_text
                )


def _generate_cell_content(
    rng: _RandomGenerator, sheet: str, row_no: int, col_no: int, header: str
) -> dict:
    def random_ref() -> str:
        return rng.choice(["A", "B", "$C", "D", "E$", "$F$", "AAA"]) + str(
            rng.choice(_ROW_NOS)
        )

    text, formula = rng.choice(_CELL_TEXTS), None
    raw = rng.choice([None, rng.pick(*_CELL_TEXTS)])
    if sheet == "scorecard":
        labels = {
            1: ["total", "total", "total", "ads", "ads", "partner", "Total", ""],
            2: ["headcount", "deals", "deals", "share", "", "", ""],
            3: ["new", "per agent", "headcount", "", ""],
        }
        text = rng.choice(labels.get(col_no, [text, "4", "17"]))
        if col_no == 4 and rng.random() < 0.8:
            formula = (
                f"=countifs({','.join(rng.choices(_CONDITIONS, k=rng.randrange(5)))})"
            )
    elif sheet.startswith("weekly"):
        if row_no == 2:
            text = rng.choice(["実", "予", "実 ", ""])
        elif col_no == 3:
            text = rng.choice(["7月1W", "7月2W", "W", "7月", "", ""])
        elif rng.random() < 0.5:
            text = rng.choice(["#REF!", "#DIV/0!"])
        if rng.random() < 0.6:
            parts = [
                random_ref(),
                random_ref(),
                random_ref(),
                *rng.sample(_FORMULA_PARTS, 2),
            ]
            if rng.random() < 0.05:
                parts.append(f"sum({random_ref()}:{random_ref()})")
            formula = "=" + "+".join(rng.sample(parts, rng.randint(1, 4)))
    elif row_no == 1:
        text = header
    elif sheet == "ads" and rng.random() < 0.9:
        raw = rng.choice(
            ["46234", "46235", "00001"] if header == "day" else ["0", "12", "-3"]
        )
    elif header == "matching_id" and rng.random() < 0.8:
        text = str(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 999]))
    elif header in ("ownership", "status_reason"):
        text = rng.choice(
            ["自", "他", ""] if header == "ownership" else ["#反響承認#", ""]
        )
    return {"formatted": text, "raw": raw, "formula": formula}


def _generate_writes(rng: _RandomGenerator) -> list[dict]:
    def generate_row() -> list | None:
        return rng.pick(
            [rng.pick("a", "1", "", "=B2", " ") for _ in range(rng.randrange(4))]
        )

    return [
        {
            "write_id": write_id,
            "book_id": rng.choice([1, 1, 2, 50]),
            "sheet": rng.choice(["ads", "matching_1", "new tab"]),
            "action": rng.choice([*["overwrite", "append", "patch"] * 3, "Append"]),
            "row_no": rng.pick(-1, 0, 1, 2, 2, 3, 3, 30, 20005),
            "col_no": rng.pick(0, 1, 1, 2, 2, 7),
            "cell_rows": rng.pick([generate_row() for _ in range(rng.randrange(4))]),
            "sent_at": rng.moment() - timedelta(days=rng.choice([0, 100])),
        }
        for write_id in rng.sample([*range(-20, 150), *range(4000, 4200), 2**40], 300)
    ]
