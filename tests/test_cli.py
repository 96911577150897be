"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from funnelkit import cli
from funnelkit.catalog import JOBS
from funnelkit.jobs.productivity import UNIT_PRICE_TABLE
from funnelkit.reports.scorecard import Exclusions
from tests.comparison import assert_rows


def parse(*arguments: str) -> dict:
    return vars(cli.build_parser().parse_args(arguments))


@pytest.mark.parametrize("arguments", [[], *[[name] for name in JOBS]], ids=" ".join)
def test_every_command_prints_help(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        parse(*arguments, "--help")
    assert "usage: funnelkit" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    options = "--as-of 2026-02-01 --sources ads other --exclusions everywhere"
    assert parse("productivity_scorecard", "in", "out", *options.split()) == {
        "job": "productivity_scorecard",
        "source": "in",
        "out_dir": "out",
        "as_of": date(2026, 2, 1),
        "sources": ["ads", "other"],
        "exclusions": Exclusions.EVERYWHERE,
    }
    landing_args = parse("landing_forecast", "in", "out", "--close-rates", '{"A": 1}')
    assert landing_args["close_rates"] == {"A": 1}


def test_writes_dataframe_returned_by_job(spark, store, empty_dir):
    date_args = ["--first-day", "2026-07-03", "--last-day", "2026-07-04"]
    cli.run(spark, **parse("business_calendar", empty_dir, store.root, *date_args))
    assert_rows(
        store.read("business_calendar"),
        [
            (date(2026, 7, 3), True, 3, 3, 23, 66),
            (date(2026, 7, 4), False, 3, 3, 23, 66),
        ],
    )


def test_passes_output_dir_to_job_that_writes_tables(spark, store, empty_dir):
    cli.run(spark, **parse("deal_unit_price", empty_dir, store.root))
    assert store.has(UNIT_PRICE_TABLE)
