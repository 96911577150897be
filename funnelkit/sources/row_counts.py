"""Count stored rows using Parquet footer metadata."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null


def count_rows_per_folder(spark: SparkSession, files: Sequence[str]) -> dict[str, int]:
    """Return the row count per folder for the given Parquet file URIs.

    Executors read only the footers. Falls back to Spark's reader for any folder containing a file
    that PyArrow cannot open.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    @F.arrow_udf("long")
    def read_row_counts(uris: pa.Array) -> pa.Array:
        counts = []
        for uri in uris.to_pylist():
            try:
                filesystem, path = fs.FileSystem.from_uri(
                    uri.replace("s3a://", "s3://", 1)
                )
                counts.append(pq.read_metadata(path, filesystem=filesystem).num_rows)
            except (OSError, pa.ArrowException):
                counts.append(None)
        return pa.array(counts, pa.int64())

    folder = F.regexp_replace("file", "/[^/]*$", "")
    counts = dict(
        spark.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))
        .withColumn("rows", read_row_counts("file"))
        .groupBy(folder)
        .agg(F.when(F.every(all_not_null("rows")), F.sum("rows")))
        .collect()
    )
    if fallback_paths := [
        unquote(name) for name, count in counts.items() if count is None
    ]:
        df = spark.read.parquet(*fallback_paths).select(
            F.col("_metadata.file_path").alias("file")
        )
        counts = {name: count for name, count in counts.items() if count is not None}
        counts.update(df.groupBy(folder).count().collect())
    return counts
