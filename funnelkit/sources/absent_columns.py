"""Detect Parquet files with missing columns using only Spark's built-in reader.

Spark fills a missing column with its default value. Filtering on a sentinel default above the
normal value range finds those files, while predicate pushdown skips the other files based on their
footer statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_SENTINEL_DEFAULTS = {
    "bigint": "9223372036854775807L",
    "int": "2147483647",
    "decimal(5,4)": "9.9999",
    "string": "'\U0010ffff'",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 01:02:03'",
}
# Footer statistics cannot exclude these defaults, so columns of these types must be scanned.
_ORDINARY_DEFAULTS = {
    "boolean": "true",
    "array<array<string>>": "array(array('absent'))",
}


def find_suspect_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Return each non-empty ``file`` that may be missing a column.

    Rare false positives occur when a file actually contains the column's default value.
    """
    defaults = _SENTINEL_DEFAULTS | _ORDINARY_DEFAULTS
    fields = []
    pushdown_filters = ["false"]
    scan_filters = []
    for field in schema:
        dtype = field.dataType.simpleString()
        default_metadata = {"EXISTS_DEFAULT": defaults[dtype]}
        fields.append(
            StructField(field.name, field.dataType, metadata=default_metadata)
        )
        (pushdown_filters if dtype in _SENTINEL_DEFAULTS else scan_filters).append(
            f"`{field.name}` <=> {defaults[dtype]}"
        )
    df = spark.read.schema(StructType(fields)).parquet(*paths)
    file = F.col("_metadata.file_path").alias("file")
    suspect_files = df.filter(" OR ".join(pushdown_filters)).select(file)
    for is_default in scan_filters:
        file_flags = df.groupBy(file).agg(
            F.bool_and(F.expr(is_default)).alias("throughout")
        )
        suspect_files = suspect_files.union(
            file_flags.filter("throughout").select("file")
        )
    return suspect_files.distinct()
