"""Run the five daily jobs as a single resumable application."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null
from funnelkit.jobs.channel import CANDIDATE_TABLE, channel_candidates
from funnelkit.jobs.productivity import (
    COHORT_TABLE,
    SALES_TABLE,
    UNIT_PRICE_TABLE,
    deal_unit_price,
    interview_cohorts,
    sales_productivity,
)
from funnelkit.jobs.weekly_kpis import KPI_TABLE, kpi_refresh
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyJob:
    """A job definition with its main input table and its output table."""

    name: str
    run: Callable[[SparkSession, str, str], DataFrame]
    main_table: str
    output_table: str


DAILY_JOBS = (
    DailyJob("interview_cohorts", interview_cohorts, "interviews", COHORT_TABLE),
    DailyJob("kpi_refresh", kpi_refresh, "outreach", KPI_TABLE),
    DailyJob("deal_unit_price", deal_unit_price, "deals", UNIT_PRICE_TABLE),
    DailyJob("sales_productivity", sales_productivity, "negotiations", SALES_TABLE),
    DailyJob("channel_candidates", channel_candidates, "interviews", CANDIDATE_TABLE),
)


class RunLog:
    """Append-only log of attempt starts and job results for one run date."""

    COLUMNS = {
        "job": "string",
        "run_date": "date",
        "position": "int",
        "status": "string",
        "attempt": "int",
        "main_table": "string",
        "input_rows": "bigint",
        "output_rows": "bigint",
        "error": "string",
    }

    def __init__(self, store: Store, run_date: date) -> None:
        self._store = store
        self._run_date = run_date
        self._table = f"run_log/{run_date}"

    def entries(self) -> DataFrame:
        """Return all log entries for the run date."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self.COLUMNS.items())
        return self._store.read(self._table, schema)

    def last_per_job(self) -> DataFrame:
        """Return the result of each job's latest attempt."""
        results = self.entries().filter(all_not_null("job"))
        latest = results.groupBy("job").agg(
            F.max_by(F.struct("*"), "attempt").alias("entry")
        )
        return latest.select("entry.*").drop("error")

    def progress(self) -> tuple[int, set[str]]:
        """Return the number of attempts so far and the jobs whose latest attempt succeeded."""
        if not self._store.has(self._table):
            return 0, set()
        latest = (
            self.entries()
            .groupBy("job")
            .agg(
                F.max("attempt").alias("attempt"),
                F.max_by("status", "attempt").alias("status"),
            )
        )
        rows = latest.collect()
        return max(row.attempt for row in rows), {
            row.job for row in rows if row.status == "done"
        }

    def add(self, **values: object) -> None:
        """Append one entry; omitted columns are null."""
        entry = {"run_date": self._run_date, **values}
        row = [
            F.lit(entry.get(col)).cast(dtype).alias(col)
            for col, dtype in self.COLUMNS.items()
        ]
        self._store.append(
            self._table, self._store.spark.range(1, numPartitions=1).select(*row)
        )


def run_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    only: str | None = None,
    jobs: Sequence[DailyJob] = DAILY_JOBS,
) -> DataFrame:
    """Run the daily jobs, or the one named by ``only``, skipping those done for the run date.

    A job is skipped only if it is logged as done and its output table is complete. A job failure
    is logged and re-raised. Returns the latest log entry for each job.
    """
    if only is not None and only not in {job.name for job in jobs}:
        raise ValueError(
            f"no daily job named {only!r}; choose from {[job.name for job in jobs]}"
        )
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    run_log = RunLog(store, run_date or date.today())
    previous_attempts, completed_jobs = run_log.progress()
    attempt = previous_attempts + 1
    run_log.add(status="started", attempt=attempt)

    for position, job in enumerate(jobs, start=1):
        if only not in (None, job.name):
            continue
        if job.name in completed_jobs and store.has(job.output_table):
            logger.info("%s is already done", job.name)
            continue
        entry = dict(
            job=job.name, position=position, attempt=attempt, main_table=job.main_table
        )
        try:
            output_rows = job.run(spark, data_dir, store.root).count()
            input_rows = tables[job.main_table].count()
        except Exception as error:
            run_log.add(
                **entry, status="failed", error=f"{type(error).__name__}: {error}"
            )
            raise
        run_log.add(
            **entry, status="done", input_rows=input_rows, output_rows=output_rows
        )
        logger.info("%s wrote %d rows", job.name, output_rows)
    return run_log.last_per_job()
