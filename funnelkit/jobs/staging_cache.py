"""Refresh the staging area incrementally, rewriting only the month partitions that changed.

Each extract has a *ledger*, a table of the source files already processed: their size and
modification time, the months they cover, and their id count and id range per month. Comparing a
file listing with the ledger detects new, replaced and deleted files without opening them. Months
that may be affected are reclassified from their source files. A month whose row count changed is
always rewritten; any other is rewritten only if its digest changed.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import typed_literal, all_not_null, total
from funnelkit.funnel.events import (
    RECORD_ID_COLUMNS,
    REDELIVERED_TABLES,
    VERSIONED_TABLES,
)
from funnelkit.jobs.staging import (
    EVENT_TIME_COLUMNS,
    QUARANTINE,
    STAGED,
    event_month,
    with_outcomes,
    with_outcomes_single_shuffle,
)
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.operators.records import empty_dataframe, union_by_name
from funnelkit.operators.sizing import estimate_task_count
from funnelkit.session import run_concurrently
from funnelkit.sources.row_counts import count_rows_per_folder
from funnelkit.sources.store import Store, repartition_for_write, list_files
from funnelkit.sources.tables import SCHEMAS, Tables, check_files

CACHE_FOLDER = "staging_cache"

# Broadcast listings of up to this many files (a few megabytes of paths).
_SMALL_LISTING_MAX_FILES = 10_000
_FILE_COLUMNS = ["path", "file", "length", "modified"]
_LEDGER_SCHEMA = """
    path string, file string, length bigint, modified bigint, event_month string, first_id bigint,
    last_id bigint, id_count bigint"""
_SUMMARY_SCHEMA = "table_name string, event_month string, staged bigint, quarantined bigint, action string"


class StagedExtract:
    """One extract's staged data as of its last completed refresh.

    A small manifest, written last, points to the ledger and each month's folder. Nothing is
    overwritten, so an interrupted write leaves the previous state intact.
    """

    def __init__(self, store: Store, extract: str) -> None:
        self._store = store
        self._extract = extract
        self._folder = f"{CACHE_FOLDER}/{extract}"
        manifest_json = store.read_note(f"{self._folder}/refresh-*.json")
        self._manifest = (
            json.loads(manifest_json)
            if manifest_json
            else {"number": 0, "folders": {}, "digests": {}}
        )

    @property
    def folders(self) -> dict[str, str]:
        """The partition folder of each non-empty month."""
        return self._manifest["folders"]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read staged and quarantined rows with their ``outcome`` for ``months`` (default: all)."""
        selected_months = self.folders.keys() & (
            self.folders if months is None else set(months)
        )
        schema = f"{SCHEMAS[self._extract]}, outcome string, event_month string"
        return self._scan(
            [self._store.path(self.folders[month]) for month in selected_months], schema
        )

    def unseen(self, listing: DataFrame) -> DataFrame:
        """Return the listed files that are new or replaced."""
        return listing.join(self._ledger(), _FILE_COLUMNS, "left_anti")

    def is_current(
        self, listing: DataFrame, new_files: pa.Table, staff_digest: str
    ) -> bool:
        """Return whether both the source files and the staff list are unchanged."""
        is_same_staff = staff_digest == self._manifest.get("staff")
        return (
            is_same_staff and not new_files.num_rows and self._gone(listing).isEmpty()
        )

    def refresh(
        self,
        listing: DataFrame,
        new_files: pa.Table,
        staff: DataFrame,
        staff_digest: str,
    ) -> None:
        """Sync the staged data with ``listing``, given its ``new_files`` from :meth:`unseen`.

        A change to the staff list affects every month.
        """
        ledger_folder = self._store.new_folder(f"{self._folder}/ledger")
        new_files_df = self._store.spark.createDataFrame(new_files)
        # Every file also gets an entry with a null month, so that empty files are tracked.
        new_entries_df = union_by_name(
            [
                new_files_df,
                self._contents(self._rows_in(new_files)).join(new_files_df, "file"),
            ]
        )
        retained_df = self._ledger().join(listing, _FILE_COLUMNS, "left_semi")
        ledger = self._store.write_unfinished(
            ledger_folder,
            repartition_for_write(union_by_name([retained_df, new_entries_df])),
        )
        growth, is_source = self._affected(
            ledger, staff_digest != self._manifest.get("staff")
        )

        months = set(growth)
        with self._deciding_rows(_find_needed_files(ledger, is_source), months) as rows:
            classifier = _OutcomeClassifier(self._extract, rows, months, staff)
            unchanged_digests = self._unchanged(classifier, growth)
            new_folders = self._write_months(
                classifier, months - unchanged_digests.keys()
            )
        folders = {
            m: folder
            for m, folder in self.folders.items()
            if m not in months or m in unchanged_digests
        }
        digests = {
            m: digest for m, digest in self._manifest["digests"].items() if m in folders
        }
        folders, digests = folders | new_folders, digests | unchanged_digests

        version = self._manifest["number"] + 1
        manifest = {"number": version, "ledger": ledger_folder, "staff": staff_digest}
        manifest |= {"folders": folders, "digests": digests}
        self._store.write_note(
            f"{self._folder}/refresh-{version:010d}.json", json.dumps(manifest)
        )
        self._manifest = manifest

    def _ledger(self) -> DataFrame:
        folder = self._manifest.get("ledger")
        return self._scan([self._store.path(folder)] if folder else [], _LEDGER_SCHEMA)

    def _gone(self, listing: DataFrame) -> DataFrame:
        return self._ledger().join(listing, _FILE_COLUMNS, "left_anti")

    def _rows_in(self, files: pa.Table) -> DataFrame:
        return self._scan(files["path"].to_pylist(), SCHEMAS[self._extract])

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self._store.spark, schema)
        return self._store.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _contents(self, rows: DataFrame) -> DataFrame:
        file_path = F.col("_metadata.file_path") if rows.inputFiles() else F.lit("")
        id_col = RECORD_ID_COLUMNS[self._extract]
        return rows.groupBy(file_path.alias("file"), event_month(self._extract)).agg(
            F.min(id_col).alias("first_id"),
            F.max(id_col).alias("last_id"),
            F.count(id_col).alias("id_count"),
        )

    def _affected(
        self, ledger: DataFrame, staff_changed: bool
    ) -> tuple[dict[str, int | None], Column]:
        """Return the months that may have changed and a filter for the ledger entries they need.

        Duplicates share a month, but a new version can supersede a row with its id in any month.
        Each month maps to its change in non-null id count, or None if an entry has no count.
        """
        previous_ledger = self._ledger().withColumn("gain", F.lit(-1))
        changes_df = (
            _coalesce_if_small(
                union_by_name([ledger.withColumn("gain", F.lit(1)), previous_ledger])
            )
            .groupBy(*ledger.columns)
            .agg(F.sum("gain").alias("gain"))
            .filter(F.lit(staff_changed) | (F.col("gain") != 0))
        )
        if is_versioned := self._extract in VERSIONED_TABLES:
            overlapping_df = ledger.filter(_overlaps_id_range(changes_df)).withColumn(
                "gain", F.lit(0)
            )
            changes_df = _coalesce_if_small(union_by_name([changes_df, overlapping_df]))
        count_delta = F.when(
            F.every(all_not_null("id_count")), F.sum(F.col("gain") * F.col("id_count"))
        )
        month_deltas = (
            changes_df.filter(all_not_null("event_month"))
            .groupBy("event_month")
            .agg(count_delta)
            .collect()
        )
        is_source = F.col("event_month").isin([month for month, _ in month_deltas])
        if is_versioned:
            is_source = _overlaps_id_range(_coalesce_if_small(ledger.filter(is_source)))
        return dict(month_deltas), is_source

    @contextmanager
    def _deciding_rows(
        self, sources: pa.Table, months: set[str]
    ) -> Iterator[DataFrame]:
        """Yield the input for classifying ``months``: all of ``sources``, or a filtered copy.

        Deduplication takes several passes, and a few late or undated rows pull in entire files. If
        the files mostly contain other months, the needed rows are materialized once in a temporary
        folder.
        """
        rows = self._rows_in(sources)
        is_selective = 2 * sum(sources["needed"].to_pylist()) < sum(
            sources["held"].to_pylist()
        )
        if (
            self._extract not in REDELIVERED_TABLES - VERSIONED_TABLES
            or not is_selective
        ):
            yield rows
            return
        filtered_df = rows.filter(_in_months(self._extract, months))
        temp_folder = self._store.new_folder(f"{self._folder}/needed")
        try:
            yield self._store.write_unfinished(temp_folder, filtered_df)
        finally:
            self._store.discard(temp_folder)

    def _unchanged(
        self, classifier: _OutcomeClassifier, growth: Mapping[str, int | None]
    ) -> dict[str, str]:
        """Return the digest of each affected month whose rows and outcomes match the stored data.

        A stored month's digest is computed on first comparison, as most are never compared.
        """
        stored_months = self.folders.keys() & growth.keys()
        if not (
            same_count_months := {month for month in stored_months if not growth[month]}
        ):
            return {}
        stored_digests = self._manifest["digests"]
        if months_without_digest := same_count_months - stored_digests.keys():
            stored_digests = stored_digests | self._digests(
                _hashed(self.read(months_without_digest), classifier.rows.columns)
            )
        return dict(
            self._digests(classifier.hashes(stored_months)).items()
            & stored_digests.items()
        )

    @staticmethod
    def _digests(classified_df: DataFrame | None) -> dict[str, str]:
        if classified_df is None:
            return {}
        return dict(
            classified_df.groupBy("event_month")
            .agg(_checksum(["row_hash", "outcome"]))
            .collect()
        )

    def _write_months(
        self, classifier: _OutcomeClassifier, months: set[str]
    ) -> dict[str, str]:
        """Write the non-empty ``months`` and return their partition folders."""
        if (classified_df := classifier.whole_rows(months)) is None:
            return {}
        folder = self._store.new_folder(f"{self._folder}/rows")
        partition_cols = ["month", "area"]
        classified_df = classified_df.withColumn("month", F.col("event_month"))
        self._store.write_unfinished(folder, classified_df, partition_cols)
        names = self._store.names(f"{folder}/month=*")
        return {name.removeprefix("month="): f"{folder}/{name}" for name in names}


class _OutcomeClassifier:
    """Assigns row outcomes for subsets of ``months``, reusing hot key samples across passes."""

    def __init__(
        self, extract: str, rows: DataFrame, months: set[str], staff: DataFrame
    ) -> None:
        self._extract, self._staff = extract, staff
        self.rows = self._deciding(rows, months)

    def hashes(self, months: set[str]) -> DataFrame | None:
        """Return the months' rows with a ``row_hash`` for comparison, or None without input."""
        return self._judged(_hashed(self.rows), months, by_id_range=False)

    def whole_rows(self, months: set[str]) -> DataFrame | None:
        """Return the months' rows partitioned for writing, or None without input."""
        classified_df = self._judged(self.rows, months, by_id_range=True)
        if classified_df is None or (
            self._extract in REDELIVERED_TABLES and not self._has_hot_ids
        ):
            return classified_df
        return repartition_for_write(classified_df, "event_month", "area")

    def _judged(
        self, rows: DataFrame, months: set[str], by_id_range: bool
    ) -> DataFrame | None:
        if not months or not rows.inputFiles():
            return None
        tables = {self._extract: self._deciding(rows, months), "staff": self._staff}
        if self._has_hot_ids:
            classified_df = with_outcomes(tables, self._extract)
        else:
            classified_df = with_outcomes_single_shuffle(
                tables, self._extract, self._hot_agents, by_id_range
            )
        return classified_df.filter(_in_months(self._extract, months))

    def _deciding(self, rows: DataFrame, months: set[str]) -> DataFrame:
        return (
            rows
            if self._extract in VERSIONED_TABLES
            else rows.filter(_in_months(self._extract, months))
        )

    @cached_property
    def _has_hot_ids(self) -> bool:
        id_col = RECORD_ID_COLUMNS[self._extract]
        return self._extract in REDELIVERED_TABLES and bool(
            HotKeys(self.rows, [id_col])
        )

    @cached_property
    def _hot_agents(self) -> HotKeys | Literal[False]:
        # A staff list collected for broadcast has no input files, and joining it needs no shuffle.
        return bool(self._staff.inputFiles()) and HotKeys(self.rows, ["agent_id"])


def refresh_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the staging area's month partitions from new, replaced and deleted extract files.

    The result matches running ``stage_funnel_extracts`` on all current files. If no file changed,
    no rows are read and nothing is written. Returns each month's stored ``staged`` and
    ``quarantined`` row counts, and whether it was ``kept``, ``written`` or ``removed``.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    areas = {extract: StagedExtract(store, extract) for extract in EVENT_TIME_COLUMNS}
    listings = _list_table_files(spark, data_dir, [*areas, "staff"])
    staff_digest = (
        _coalesce_if_small(listings["staff"]).agg(_checksum(_FILE_COLUMNS)).first()[0]
    )
    new_files_df = union_by_name(
        areas[e].unseen(listings[e]).withColumn("table", F.lit(e)) for e in areas
    )
    # Collect once, since the driver needs these paths to read the files anyway.
    new_files = new_files_df.toArrow()
    # Validate every new file before the first write, so a bad file leaves staging unchanged.
    check_files(spark.createDataFrame(new_files.select(["table", "file"])))
    new_files_by_extract = {
        e: new_files.filter(pc.equal(new_files["table"], e)).select(_FILE_COLUMNS)
        for e in areas
    }
    previous_folders = {extract: area.folders for extract, area in areas.items()}

    def is_current(extract: str) -> bool:
        return areas[extract].is_current(
            listings[extract], new_files_by_extract[extract], staff_digest
        )

    is_up_to_date = dict(zip(areas, run_concurrently(spark, is_current, areas)))
    if stale_extracts := [extract for extract in areas if not is_up_to_date[extract]]:
        staff = _coalesce_if_small(
            broadcast_if_small(tables["staff"].select("agent_id"))
        )
        # Refresh sequentially, so the driver holds only one extract's plans and buffers at a time.
        for extract in stale_extracts:
            areas[extract].refresh(
                listings[extract], new_files_by_extract[extract], staff, staff_digest
            )
    return _summarize_row_counts(spark, areas, previous_folders)


def _list_table_files(
    spark: SparkSession, data_dir: str, names: list[str]
) -> dict[str, DataFrame]:
    """List each table's files, broadcasting the listing if it is small.

    Spark would otherwise estimate the listing to be as large as the files it lists.
    """
    listing = union_by_name(
        list_files(spark, f"{data_dir}/{name}.parquet").withColumn("table", F.lit(name))
        for name in names
    )
    files_df = broadcast_if_small(listing, _SMALL_LISTING_MAX_FILES)
    return {
        name: files_df.filter(F.col("table") == name).drop("table") for name in names
    }


def _summarize_row_counts(
    spark: SparkSession,
    areas: Mapping[str, StagedExtract],
    before: Mapping[str, dict[str, str]],
) -> DataFrame:
    """Count the stored rows of every month that is non-empty or appears in ``before``."""
    files = [file for area in areas.values() for file in area.read().inputFiles()]
    counts, summary_rows = Counter(), []
    for folder, row_count in count_rows_per_folder(spark, files).items():
        *_, extract, _, month, area_partition = folder.split("/")
        counts[
            extract, month.removeprefix("month="), area_partition.removeprefix("area=")
        ] = row_count
    for extract, area in areas.items():
        previous_folders, actions = before[extract], dict.fromkeys(
            before[extract], "removed"
        )
        actions |= {
            m: "kept" if previous_folders.get(m) == path else "written"
            for m, path in area.folders.items()
        }
        summary_rows += [
            {
                "table_name": extract,
                "event_month": month,
                "staged": counts[extract, month, STAGED],
                "quarantined": counts[extract, month, QUARANTINE],
                "action": action,
            }
            for month, action in actions.items()
        ]
    summary = typed_literal(summary_rows, f"array<struct<{_SUMMARY_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(F.inline(summary))


def _in_months(extract: str, months: set[str]) -> Column:
    return event_month(extract).isin(sorted(months))


def _coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the DataFrame is small, so it aggregates without a shuffle."""
    return rows.coalesce(1) if estimate_task_count(rows) <= 1 else rows


def _find_needed_files(ledger: DataFrame, is_needed: Column) -> pa.Table:
    """Return each matching ``path`` with its ``needed`` and total (``held``) id counts."""
    counts = total("id_count", is_needed).alias("needed"), total("id_count").alias(
        "held"
    )
    files_df = (
        _coalesce_if_small(ledger)
        .groupBy("path")
        .agg(F.bool_or(is_needed).alias("is_source"), *counts)
    )
    return files_df.filter("is_source").toArrow()


def _overlaps_id_range(entries_df: DataFrame) -> Column:
    min_id, max_id = entries_df.agg(F.min("first_id"), F.max("last_id")).first()
    return (
        all_not_null("event_month")
        & (F.col("first_id") <= max_id)
        & (F.col("last_id") >= min_id)
    )


def _hashed(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return rows.withColumn("row_hash", _row_hash(columns or rows.columns))


def _row_hash(columns: list[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _checksum(columns: list[str]) -> Column:
    """Aggregate rows into a checksum string that reflects duplicates but ignores row order."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(_row_hash(columns).cast("decimal(38,0)"))
    )
