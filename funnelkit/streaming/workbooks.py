"""Incremental updates to stored workbooks from a stream of write requests.

The snapshot is stored in layers, each written once: a copy of the original cells, and the values
from each request. A late request shifts the rows appended after it, so appended values are stored
relative to their request, and a narrow placements table holds each request's row offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import blank_to_null, all_not_null
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import CELL_KEY, TAB_KEY
from funnelkit.sheets.writes import (
    apply_edits,
    explode_request_values,
    get_tab_heights,
    prepare_write_requests,
    with_heights,
)
from funnelkit.sources.shards import ROWS_PER_SHARD, ShardedTable
from funnelkit.sources.store import Store
from funnelkit.sources.tables import SCHEMAS, read_table
from funnelkit.streaming.arrivals import process_available_files

FOLDER = "live_workbooks"
ORIGINAL_CELLS = f"{FOLDER}/original_cells"

_TAB_SCHEMA = "book_id bigint, sheet string"
_VALUES_SCHEMA = (
    f"{_TAB_SCHEMA}, row_no bigint, col_no int, write_id bigint, value string"
)
_PLACEMENTS_SCHEMA = (
    f"{_TAB_SCHEMA}, write_id bigint, appends int, fills bigint, height_before bigint"
)
_HEIGHT_CHANGE_COLUMNS = [*TAB_KEY, "write_id", "appends", "fills"]
_MAX_ID = (1 << 63) - 1


class LiveWorkbooks:
    """Reads and incrementally updates the stored workbook snapshot."""

    def __init__(self, store: Store, rows_per_shard: int = ROWS_PER_SHARD) -> None:
        def make_table(name: str, schema: str, *shard_key: str) -> ShardedTable:
            return ShardedTable(
                store, f"{FOLDER}/{name}", schema, shard_key, rows_per_shard
            )

        self._store = store
        self._values = make_table("values", _VALUES_SCHEMA, "write_id")
        self._places = make_table("places", _PLACEMENTS_SCHEMA, *TAB_KEY, "write_id")
        self._heights = make_table("heights", f"{_TAB_SCHEMA}, height bigint", *TAB_KEY)
        self.state = [self._values, self._places, self._heights]

    def edits(self) -> DataFrame:
        """Return the latest write to each edited cell, with null text if it deleted the cell."""
        row_offset = F.when(all_not_null("appends"), F.col("height_before")).otherwise(
            0
        )
        return (
            self._values.read()
            .join(
                self._places.read().select("write_id", row_offset.alias("drop")),
                "write_id",
            )
            .withColumn("row_no", F.col("row_no") + F.col("drop"))
            .groupBy(*CELL_KEY)
            .agg(
                blank_to_null(F.max_by("value", "write_id")).alias("formatted"),
                F.max("write_id").alias("write_id"),
            )
        )

    def cells(self) -> DataFrame:
        """Return the current state of all cells after the requests applied so far."""
        return apply_edits(self._original(), self.edits())

    def apply(self, requests_df: DataFrame, batch_id: int) -> None:
        """Store a batch's values and replay each affected tab from its lowest new ``write_id``."""
        valid_df = prepare_write_requests(requests_df)
        self._values.append(explode_request_values(valid_df), batch_id)
        new_df = checkpoint(valid_df.select(_HEIGHT_CHANGE_COLUMNS).distinct())
        min_write_ids_df = new_df.groupBy(*TAB_KEY).agg(
            F.min("write_id").alias("first_new")
        )
        placement_shards = self._places.shards_between(
            min_write_ids_df,
            F.struct(*TAB_KEY, "first_new"),
            F.struct(*TAB_KEY, F.lit(_MAX_ID)),
        )
        placements_df = salted_join(
            self._places.read(placement_shards),
            min_write_ids_df,
            TAB_KEY,
            "left",
            spread_by=["write_id"],
        )
        needs_replay = F.expr("(write_id >= first_new) IS TRUE")
        replay_df = checkpoint(placements_df.filter(needs_replay))

        # Start each tab at its height before the first replayed request, or else its current height.
        height_shards = self._heights.shards_of(new_df)
        if self._heights.next_step:
            heights_df = self._heights.read(height_shards)
        else:
            heights_df = get_tab_heights(self._original())
        start_heights_df = (
            union_by_name([heights_df, replay_df])
            .groupBy(*TAB_KEY)
            .agg(F.least(F.min("height_before"), F.min("height")).alias("height"))
        )
        pending_df = union_by_name(
            [new_df, replay_df.select(_HEIGHT_CHANGE_COLUMNS)]
        ).distinct()
        updated_df = checkpoint(with_heights(pending_df, start_heights_df))
        self._places.replace(
            placement_shards,
            union_by_name([placements_df.filter(~needs_replay), updated_df]),
            batch_id,
        )
        end_heights_df = union_by_name(
            [heights_df, updated_df.withColumnRenamed("height_after", "height")]
        )
        self._heights.replace(
            height_shards,
            end_heights_df.groupBy(*TAB_KEY).agg(F.max("height").alias("height")),
            batch_id,
        )

    def _original(self) -> DataFrame:
        return self._store.read(ORIGINAL_CELLS, SCHEMAS["sheet_cells"])


def follow_sheet_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Apply new overwrite, append and patch requests to a stored snapshot of all cells.

    Requests are applied in ``write_id`` order regardless of arrival order. Returns every cell
    edited so far; use :class:`LiveWorkbooks` to read the full snapshot.
    """
    store = Store(spark, out_dir)
    workbooks = LiveWorkbooks(store, rows_per_shard)
    if not store.has(ORIGINAL_CELLS):
        store.replace(ORIGINAL_CELLS, read_table(spark, data_dir, "sheet_cells"))
    process_available_files(
        store,
        FOLDER,
        lambda batch_dfs, batch_id: workbooks.apply(
            batch_dfs["sheet_writes"], batch_id
        ),
        landing_dir=landing_dir or data_dir,
        columns={"sheet_writes": ["write_id", *CELL_KEY, "action", "cell_rows"]},
        state=workbooks.state,
        files_per_batch=files_per_batch,
    )
    return workbooks.edits()
