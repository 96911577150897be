"""Shared file ingestion, schema validation and micro-batch execution for the streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.records import empty_dataframe, union_by_name
from funnelkit.sources.shards import ShardedTable
from funnelkit.sources.store import Store
from funnelkit.sources.tables import SCHEMAS, check_files


def process_available_files(
    store: Store,
    stream_name: str,
    process_batch: Callable[[dict[str, DataFrame], int], None],
    *,
    landing_dir: str,
    columns: Mapping[str, Sequence[str]],
    state: Sequence[ShardedTable],
    files_per_batch: int | None = None,
) -> None:
    """Process the files available in ``<landing_dir>/<table>.parquet``, then stop.

    ``process_batch`` receives the selected ``columns`` of each table's new rows and the batch ID.
    A missing column or type mismatch in any file fails the batch before anything is written. A
    failed batch is retried with ``state`` rolled back to before its first attempt. Rollbacks never
    go further, so older state files written by this run are deleted after each batch.
    """

    def read_file_stream(table: str) -> DataFrame:
        reader = store.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files more than a week older than the newest file.
        stream_df = reader.option("maxFileAge", "36500d").parquet(
            f"{landing_dir}/{table}.parquet"
        )
        return stream_df.select(
            F.lit(table).alias("table"), F.col("_metadata.file_path").alias("file")
        )

    def read_files(table: str, files: Sequence[str]) -> DataFrame:
        if not files:
            return empty_dataframe(store.spark, SCHEMAS[table])
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files]
        return store.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.distinct().toArrow()
        check_files(store.spark.createDataFrame(files, batch_df.schema))
        for table in state:
            table.rewind(batch_id)
        # Filters are not pushed down into a micro-batch, so each use of one table would rescan all
        # columns of all tables. Read each table directly from the batch's files instead.
        batch_dfs = {}
        for table, column_names in columns.items():
            table_files = files.filter(pc.equal(files["table"], table))[
                "file"
            ].to_pylist()
            batch_dfs[table] = read_files(table, sorted(table_files)).select(
                *column_names
            )
        process_batch(batch_dfs, batch_id)
        for table in state:
            table.discard_unused()

    (
        union_by_name(map(read_file_stream, columns))
        .writeStream.foreachBatch(validate_and_process_batch)
        .option("checkpointLocation", store.path(f"stream_progress/{stream_name}"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
