"""Check that each job with a reference SQL file returns the same result as that query."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import funnelkit
from funnelkit.catalog import JOBS
from funnelkit.operators.hot_keys import HOT_KEY_ROWS_CONF
from tests.comparison import assert_same_table, run_sql

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


def sql_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_file(job).exists()]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Start the selected jobs concurrently, since one small job would leave most cores idle.

    For the edge-case dataset (``awkward_dir``), any key with more than two rows is treated as a hot
    key. This exercises the salted and chunked code paths that the other datasets do not reach.
    """
    data_dirs = {
        folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES
    }

    def run_job(name: str, folder: str):
        session = spark.newSession()
        if folder == "awkward_dir":
            session.conf.set(HOT_KEY_ROWS_CONF, "2")
        return JOBS[name](session, data_dirs[folder]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_a_job_agrees_with_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_every_sql_file_belongs_to_a_job():
    sql_files = set(Path(funnelkit.__file__).parent.rglob("*.sql"))
    assert sql_files == {sql_file(JOBS[name]) for name in JOBS_WITH_SQL}


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_a_job_agrees_with_its_sql(results, request, name, folder):
    query = sql_file(JOBS[name]).read_text(encoding="utf-8")
    expected = run_sql(query, request.getfixturevalue(folder))
    assert (
        expected.num_rows or folder == "empty_dir"
    ), "the data gives this job nothing to do"
    assert_same_table(results[name, folder].result(), expected)
