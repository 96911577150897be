"""The 42 rows of the productivity scorecard, in their canonical order."""

from __future__ import annotations

from dataclasses import dataclass

from funnelkit.functions.criteria import Criterion, equal
from funnelkit.functions.formatting import DisplayUnit
from funnelkit.funnel.kpis import (
    IS_NEW_CASE,
    IS_NEW_INTERVIEW,
    IS_RENEGOTIATION,
    NOT_RENEGOTIATION,
)

HEADCOUNT = "headcount"
AVERAGE_SALARY = "avg_salary"


@dataclass(frozen=True)
class ScorecardRow:
    """Definition of one KPI: its column name, workbook labels and calculation.

    A count filters a ``population`` by a ``criterion``; a ratio references two other rows. Detail
    labels such as "new" are not unique, so a row is identified by its heading and detail together.
    """

    name: str
    heading: str
    detail: str = ""
    unit: DisplayUnit = DisplayUnit.COUNT
    population: str | None = None
    criterion: Criterion | None = None
    ratio_of: tuple[str, str] | None = None


# Maps column name suffixes to detail labels.
_DETAIL_LABELS = {
    "": "",
    "_new": "new",
    "_reneg": "renegotiation",
    "_one": "one-sided",
    "_two": "two-sided",
    "_same": "same quarter",
}
_ONE_SIDED = {"_one": equal("sides", 1)}
_BY_SIDES = {**_ONE_SIDED, "_two": equal("sides", 2)}
_SAME_QUARTER = {"_same": equal("interviewed_in_period", True)}


def _criteria_by_kind(is_new: Criterion) -> dict[str, Criterion]:
    return {"_new": is_new, "_reneg": IS_RENEGOTIATION}


def _build_count_rows(
    population: str, heading: str, criteria_by_suffix: dict[str, Criterion]
) -> list[ScorecardRow]:
    """Build rows for a headline count, its per-agent average and its breakdown by criterion."""
    return [
        ScorecardRow(population, heading, population=population),
        ScorecardRow(
            f"{population}_per_agent",
            heading,
            "per agent",
            DisplayUnit.AVERAGE,
            ratio_of=(population, HEADCOUNT),
        ),
        *[
            ScorecardRow(
                population + suffix,
                heading,
                _DETAIL_LABELS[suffix],
                DisplayUnit.COUNT,
                population,
                criterion,
            )
            for suffix, criterion in criteria_by_suffix.items()
        ],
    ]


def _build_setting_rate_rows(population: str) -> list[ScorecardRow]:
    """Settings are measured against the interviews booked, not those held."""
    heading = f"setting rate ({population})"
    return [
        ScorecardRow(
            f"{numerator}_set_rate",
            heading,
            detail,
            DisplayUnit.PERCENT,
            ratio_of=(numerator, "booked"),
        )
        for numerator, detail in (
            (population, ""),
            (f"{population}_new", "new setting rate"),
        )
    ]


def _build_ratio_rows_by_kind(
    numerator: str, denominator: str, ratio_suffix: str, heading: str, unit: DisplayUnit
) -> list[ScorecardRow]:
    """Build ratio rows for all records, new records and renegotiations."""
    return [
        ScorecardRow(
            numerator + kind_suffix + ratio_suffix,
            heading,
            _DETAIL_LABELS[kind_suffix],
            unit,
            ratio_of=(numerator + kind_suffix, denominator + kind_suffix),
        )
        for kind_suffix in ("", "_new", "_reneg")
    ]


# One-sided and two-sided close rates appear in the layout but have no agreed definition.
PLACEHOLDER_ROWS = tuple(
    ScorecardRow(
        f"deals{suffix}_close_rate",
        "close rate",
        _DETAIL_LABELS[suffix],
        DisplayUnit.PERCENT,
    )
    for suffix in _BY_SIDES
)

SCORECARD_ROWS = (
    ScorecardRow(HEADCOUNT, HEADCOUNT),
    *_build_count_rows("booked", "interviews booked", {}),
    *_build_count_rows("held", "interviews held", _criteria_by_kind(IS_NEW_INTERVIEW)),
    *_build_count_rows(
        "cases",
        "settings (cases)",
        _criteria_by_kind(IS_NEW_CASE) | _BY_SIDES | _SAME_QUARTER,
    ),
    *_build_count_rows(
        "people",
        "settings (people)",
        _criteria_by_kind(NOT_RENEGOTIATION) | _ONE_SIDED | _SAME_QUARTER,
    ),
    ScorecardRow(
        "same_share",
        "share",
        unit=DisplayUnit.PERCENT,
        ratio_of=("people_same", "held_new"),
    ),
    *_build_count_rows("companies", "settings (companies)", {}),
    *_build_setting_rate_rows("cases"),
    *_build_setting_rate_rows("people"),
    *_build_ratio_rows_by_kind(
        "cases", "people", "_per_person", "settings per person", DisplayUnit.AVERAGE
    ),
    *_build_count_rows(
        "deals", "deals", _criteria_by_kind(NOT_RENEGOTIATION) | _BY_SIDES
    ),
    *_build_ratio_rows_by_kind(
        "deals", "cases", "_close_rate", "close rate", DisplayUnit.PERCENT
    ),
    *PLACEHOLDER_ROWS,
    ScorecardRow(AVERAGE_SALARY, "average base salary", unit=DisplayUnit.YEN),
)
