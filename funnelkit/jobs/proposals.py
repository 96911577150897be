"""Build a current-state table and a status history from the proposal change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import blank_to_null, is_true
from funnelkit.operators.hot_keys import CHUNK, HotKeys
from funnelkit.operators.records import union_by_name
from funnelkit.sources.shards import ROWS_PER_SHARD, ShardedTable
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables, check_schema

PROPOSAL_TABLE = "current_proposals"

_STATE_COLUMNS = (
    "version",
    "matching_id",
    "agent_id",
    "response_id",
    "judgement",
    "judged_at",
    "client_status",
    "client_status_at",
    "ownership",
)


def merge_proposals(
    store: Store, batch: DataFrame, load_no: int, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Upsert a batch of proposal versions into the current-state table and return the table.

    New proposals are inserted. Only a higher version overwrites a stored one, including with nulls,
    so replayed loads and late-arriving old versions do not change its state. ``first_load`` is the
    lowest load number containing any version; ``last_load`` is the load of the retained version.

    Only shards covering the batch's ids are read, and only changed proposals are written. The
    previous state remains readable until the merge completes.
    """
    check_schema("proposals", batch.schema)
    load_col = F.lit(load_no).cast("int")
    updates = batch.select(
        "proposal_id",
        *_STATE_COLUMNS,
        load_col.alias("first_load"),
        load_col.alias("last_load"),
    )
    key = ["proposal_id"]
    table = ShardedTable(
        store,
        PROPOSAL_TABLE,
        updates.schema,
        key,
        rows_per_shard,
        _get_current_proposals,
    )
    stored = table.read(table.shards_of(updates)).withColumn("is_stored", F.lit(True))
    precedence = _version_precedence()
    first_load = F.col("first_load")
    is_stored = F.col("is_stored")
    is_unchanged = (F.max(precedence) == F.max(F.when(is_stored, precedence))) & (
        F.min(first_load) == F.min(F.when(is_stored, first_load))
    )
    merged = _get_current_proposals(
        union_by_name([updates, stored]), is_true(is_unchanged).alias("is_unchanged")
    )
    table.append(merged.filter("NOT is_unchanged"), table.next_step)
    return table.read()


def _version_precedence() -> Column:
    return F.struct("version", -F.col("last_load"))


def _get_current_proposals(versions: DataFrame, *further: Column) -> DataFrame:
    """Return the latest version of each proposal, with any ``further`` aggregates."""
    latest = F.max_by(
        F.struct(*_STATE_COLUMNS, "last_load"), _version_precedence()
    ).alias("kept")
    first_load = F.min("first_load").alias("first_load")
    current = versions.groupBy("proposal_id").agg(latest, first_load, *further)
    return current.select("*", "kept.*").drop("kept")


def load_proposals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_no: int = 1,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Upsert the proposals extract in ``data_dir`` into the current-state table as one batch."""
    batch = Tables(spark, data_dir)["proposals"]
    return merge_proposals(Store(spark, out_dir), batch, load_no, rows_per_shard)


def proposal_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each proposal's versions into intervals of unchanged agent, judgement and status.

    The history explains changes to past weekly metrics. A recurring state starts a new interval.
    """
    state = F.struct(
        "agent_id", "judgement", blank_to_null("client_status").alias("client_status")
    )
    proposals = Tables(spark, data_dir)["proposals"]
    versions = proposals.select(
        "proposal_id", "version", "loaded_at", state.alias("state")
    )
    if hot_keys := HotKeys(proposals, ["proposal_id"], ["version"]):
        chunked = hot_keys.with_chunks(versions.distinct(), ["version"])
        intervals = _merge_chunk_boundaries(
            _get_state_changes(chunked, ["proposal_id", CHUNK])
        )
    else:
        intervals = _get_state_changes(versions.distinct(), ["proposal_id"])
    return intervals.select(
        "proposal_id",
        F.col("version").alias("from_version"),
        "next_version",
        "versions",
        "state.*",
        "loaded_at",
        F.col("next_version").isNull().alias("is_current"),
    )


def _get_state_changes(versions: DataFrame, partition_by: list[str]) -> DataFrame:
    """Return the first version of each state interval within each ``partition_by`` group."""
    window = Window.partitionBy(partition_by)
    by_version = window.orderBy("version")
    numbered = versions.withColumns(
        {
            "place": F.row_number().over(by_version),
            "past_end": F.count("*").over(window) + 1,
            "is_start": ~F.col("state").eqNullSafe(F.lag("state").over(by_version)),
        }
    )
    return numbered.filter("is_start").withColumns(
        {
            "next_version": F.lead("version").over(by_version),
            "versions": F.coalesce(F.lead("place").over(by_version), "past_end")
            - F.col("place"),
        }
    )


def _merge_chunk_boundaries(intervals: DataFrame) -> DataFrame:
    """Merge a hot key's intervals across chunks, comparing only each chunk's first and last."""
    is_boundary = (F.col("place") == 1) | F.col("next_version").isNull()
    by_version = Window.partitionBy("proposal_id", "inner_chunk").orderBy("version")
    is_continuation = is_true(
        (F.col("place") == 1) & (F.col("state") == F.lag("state").over(by_version))
    )
    return (
        intervals.withColumn("inner_chunk", F.when(~is_boundary, F.col(CHUNK)))
        .withColumns(
            {
                "from_version": F.when(~is_continuation, F.col("version")),
                "next_version": F.coalesce(
                    "next_version", F.lead("version").over(by_version)
                ),
            }
        )
        .withColumn("from_version", F.max("from_version").over(by_version))
        .groupBy("proposal_id", "inner_chunk", "from_version", "state")
        .agg(
            F.max_by("next_version", "version").alias("next_version"),
            F.sum("versions").alias("versions"),
            F.min_by("loaded_at", "version").alias("loaded_at"),
        )
        .withColumnRenamed("from_version", "version")
    )
