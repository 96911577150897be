"""Test column expressions against Python reference results and hand-picked edge cases."""

from __future__ import annotations

import itertools
import math
import random
import string
from datetime import date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelkit.functions import a1, criteria, dates, formatting, formulas, parsing


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over the given columns, preserving row order."""

    def run(expression, **columns):
        df = spark.createDataFrame(
            pa.table({name: list(v) for name, v in columns.items()})
        )
        return df.select(expression).toArrow().column(0).to_pylist()

    return run


def assert_parses(evaluate, parser, cases: dict) -> None:
    assert dict(zip(cases, evaluate(parser("x"), x=cases))) == cases


@pytest.mark.parametrize(
    ("criterion", "passing"),
    [
        (criteria.equal("x", "tag"), ["tag"]),
        (criteria.not_equal("x", "tag"), [None, "", " ", "tag "]),
        (criteria.one_of("x", "tag", " "), [" ", "tag"]),
        (criteria.blank("x"), [None, ""]),
        (criteria.non_blank("x"), [" ", "tag", "tag "]),
    ],
)
def test_criteria_use_spreadsheet_semantics_for_blanks(evaluate, criterion, passing):
    values = [None, "", " ", "tag", "tag "]
    assert (
        list(itertools.compress(values, evaluate(criterion.holds(), x=values)))
        == passing
    )


def test_within_period_includes_entire_last_day(evaluate):
    start = datetime(2026, 7, 27)
    stop = datetime(2026, 8, 1)
    tick = timedelta(microseconds=1)
    week = criteria.within_period("x", date(2026, 7, 27), date(2026, 7, 31))
    assert evaluate(week.holds(), x=[start - tick, start, stop - tick, stop]) == [
        0,
        1,
        1,
        0,
    ]


def test_weeks_cover_each_month_without_gaps_or_overlaps(evaluate):
    days = list(
        map(date.fromordinal, range(*(date(y, 1, 1).toordinal() for y in (2020, 2028))))
    )
    week_by_day = dict(zip(days, evaluate(dates.week_of_month("x"), x=days)))
    for week, group in itertools.groupby(days, week_by_day.get):
        days_in_week = list(group)
        assert (week["start"], week["end"]) == (days_in_week[0], days_in_week[-1])
        assert week["start"].day == 1 or week["start"].weekday() == 0
        assert week["start"].month == week["end"].month


def test_partial_sixth_week_is_merged_into_week_five(evaluate):
    assert evaluate(dates.week_of_month("x"), x=[date(2026, 8, 31), None]) == [
        {"label": "8月5W", "start": date(2026, 8, 24), "end": date(2026, 8, 31)},
        None,
    ]


def test_fiscal_years_start_in_october(evaluate):
    days = [date(2025, 9, 30), date(2025, 10, 1), date(2026, 1, 31), date(2026, 7, 27)]
    labels = ["28-4Q", "29-1Q", "29-2Q", "29-4Q"]
    assert evaluate(dates.fiscal_label("x"), x=days) == labels
    assert ["{}-{}Q".format(*dates.fiscal_quarter_of(day)) for day in days] == labels
    assert evaluate(
        dates.fiscal_label("x", first_month=1, year_zero=0), x=days[:1]
    ) == ["2025-3Q"]


def test_weekdays_between_matches_python_over_wide_date_range(evaluate):
    rng = random.Random(0)
    starts = [
        date(1960, 1, 1) + timedelta(days=rng.randrange(30_000)) for _ in range(300)
    ]
    spans = [
        [start + timedelta(days=n) for n in range(rng.randint(1, 95))]
        for start in starts
    ]
    counts = evaluate(
        dates.weekdays_between("a", "b"), a=starts, b=[days[-1] for days in spans]
    )
    assert counts == [sum(day.weekday() < 5 for day in days) for days in spans]


def test_hours_between_ignores_daylight_saving(evaluate):
    start = datetime(2026, 3, 8, 1, 30)
    end = datetime(2026, 3, 8, 3)
    assert evaluate(dates.hours_between("a", "b"), a=[start], b=[end]) == [1.5]


def test_timestamps_are_parsed_strictly(evaluate):
    # Synthetic malformed inputs.
    malformed = [
        "46234",
        "2026/02/30",
        "0000-00-00",
        "2026/07-31",
        "2026/7/31 24:00",
        "",
        "-",
    ]
    malformed += ["2026/7/31  9:05", "2026/7/31 9:5", "2026年7月31日 9:05"]
    malformed += ["２０２６/7/31", "2026/7/31\n"]
    cases = {
        "2026/07/31 11:07": datetime(2026, 7, 31, 11, 7),
        "2026-3-8T2:30:59": datetime(2026, 3, 8, 2, 30, 59),
        "1582年10月10日": datetime(1582, 10, 10),
        **dict.fromkeys(malformed),
    }
    assert_parses(evaluate, parsing.parse_timestamp, cases)


def test_amounts_are_parsed_strictly(evaluate):
    malformed = [
        "1.5",
        "12,34",
        "1234,567",
        "-",
        "¥-1",
        "+1",
        "#N/A",
        "１",
        "9" * 19,
        "1\n",
    ]
    cases = {
        "-¥1,234": -1234,
        "007": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(malformed),
    }
    assert_parses(evaluate, parsing.parse_amount, cases)


def test_serial_dates_round_exactly_at_any_precision(evaluate):
    rng = random.Random(0)
    just_below_half_a_second = str(10**60 // 172_800).rjust(60, "0")
    just_above_half_a_second = str(10**60 // 172_800 + 1).rjust(60, "0")
    texts = [
        "0",
        "46234.5",
        "46234.999999",
        "1.00015625",
        f"1.{just_below_half_a_second}",
    ]
    texts += [f"1.{just_above_half_a_second}"]
    texts += [
        f"{rng.randrange(10**6)}.{rng.randrange(10**n):0{n}}" for n in range(1, 60)
    ]
    seconds = [math.floor(Fraction(text) * 86_400 + Fraction(1, 2)) for text in texts]
    cases = {
        text: datetime(1899, 12, 30) + timedelta(seconds=n)
        for text, n in zip(texts, seconds)
    }
    cases |= dict.fromkeys(
        ["1234567", "1.", ".5", "-1", " 1", "1e3", "2026/07/31", "9" * 10, ""]
    )
    assert_parses(evaluate, parsing.parse_serial, cases)


def test_percentages_round_half_up_on_exact_ratio(evaluate):
    counts = {"a": [1, 1, 0, 57, 3, 1], "b": [8, 16, 5, 2000, 1, 0]}
    formatted = evaluate(formatting.format_tenths("a", "b", as_percent=True), **counts)
    assert formatted == ["12.5%", "6.3%", "0.0%", "2.9%", "300.0%", "-"]


def test_values_are_formatted_by_display_unit(evaluate):
    values = [1234.0, 1.25, 0.285, 10553394.5, None]
    units = [*formatting.DisplayUnit, "count"]
    formatted = evaluate(formatting.format_value("a", "b"), a=values, b=map(str, units))
    assert formatted == ["1234", "1.3", "28.5%", "10,553,395", "-"]


def test_column_letters_and_numbers_round_trip(evaluate):
    alphabet = string.ascii_uppercase
    names = [
        "".join(name)
        for n in (1, 2, 3)
        for name in itertools.product(alphabet, repeat=n)
    ]
    numbers = list(range(1, len(names) + 1))
    assert evaluate(a1.column_letters("x"), x=numbers) == names
    assert evaluate(a1.column_number("x"), x=names) == numbers
    assert list(map(a1.letters_of, numbers)) == names
    assert evaluate(a1.column_letters("x"), x=[2**31 - 1]) == [a1.letters_of(2**31 - 1)]
    assert evaluate(a1.column_of("x"), x=[a1.letters_of(2**31 - 1) + "5"]) == [
        2**31 - 1
    ]


def test_only_same_tab_ranges_are_extracted(evaluate):
    cases = {
        "=sum(G5:G9)+$B$3+B3+AA$1": ["G5:G9", "B3", "AA1"],
        '=if(A1="B2","say ""C3""",D4)': ["A1", "D4"],
        "=plans!A1:B2+'it''s Q1'!C3+Q1!D4+E5": ["E5"],
        '="it\'s"&A1&"\'!"': ["A1"],
        "=LOG10(A1)+B:B+C2:C+3:3+d4+x_E5+F6x+#REF!+G7": ["A1", "G7"],
    }
    assert_parses(evaluate, formulas.own_tab_ranges, cases)


def test_row_remapping_skips_string_literals_and_other_tabs(evaluate):
    row_mapping = F.expr("map(5L, 50L, 10L, 5L)")
    formula = '=D5:F5/$D$10+LOG10(D4)&"D5"&Q5!D5'
    remapped = evaluate(formulas.remap_row_references("x", row_mapping), x=[formula])
    assert remapped == ['=D50:F50/$D$5+LOG10(D4)&"D5"&Q5!D5']


def test_aggregates_get_source_tab_filter_or_rejection_reason(evaluate):
    conditions = F.expr(
        "map('t', 't!H:H,A9', 'u', 'u!J:J,A9', 'deals 2026', 'x', '成約', 'y')"
    )
    cases = {
        "=countifs(t!A:A,0)/countifs(u!A:A,1)": (
            "=countifs(t!H:H,A9,t!A:A,0)/countifs(u!J:J,A9,u!A:A,1)"
        ),
        "=averageifs(t!B:B,t!A:A,1)": "=averageifs(t!B:B,t!H:H,A9,t!A:A,1)",
        '=COUNTIFS(T!N:N,"<>2")': '=COUNTIFS(t!H:H,A9,T!N:N,"<>2")',
        "=countif(t!N:N,2)+COUNTIF(t!N:N,1)": (
            "=countifs(t!H:H,A9,t!N:N,2)+COUNTIFS(t!H:H,A9,t!N:N,1)"
        ),
        "=countifs('Deals 2026'!N:N,1)": "=countifs(x,'Deals 2026'!N:N,1)",
        '=countifs(成約!$N:$N,"<"&(end+1))': '=countifs(y,成約!$N:$N,"<"&(end+1))',
        '=D5/countif(D5:F5,">0")&"t!A:A"': '=D5/countif(D5:F5,">0")&"t!A:A"',
        "=countifs(v!A:A,1)": "unknown_source_column",
        "=countifs(t!A:A,1,u!A:A,1)": "cannot_narrow",
        "=countifs(t!A:A,max(t!A:A))": "cannot_narrow",
        "=countifs(t!A:A,1)/counta(t!A:A)": "cannot_narrow",
        "=sumif('Deals 2026'!A:A,1)": "cannot_narrow",
        "=countifs(kinds,1)": "cannot_narrow",
    }

    def get_formula_or_reason(col_name):
        result = formulas.narrowed(
            col_name, lambda tab: F.try_element_at(conditions, tab)
        )
        return F.coalesce(result["formula"], result["reason"])

    assert_parses(evaluate, get_formula_or_reason, cases)
