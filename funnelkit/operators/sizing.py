"""Estimate how many tasks a step needs to keep the input size per task bounded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Session config: target bytes of input files per task in a large aggregation.
TASK_BYTES_CONF = "spark.funnelkit.taskBytes"

# Small, because rows take ten to twenty times their Parquet size in an aggregation's hash tables.
_DEFAULT_TASK_BYTES = 16 * 2**20


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the size of ``df``'s source files, or return 0 if it has none.

    Sizes come from Spark's file listing, so this triggers no job. The size estimate for the whole
    query plan is unsuitable, since it multiplies the sizes of the two sides of every join.
    """
    task_bytes = int(
        df.sparkSession.conf.get(TASK_BYTES_CONF, str(_DEFAULT_TASK_BYTES))
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    relations = [
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return math.ceil(sum(rel.sizeInBytes() for rel in file_relations) / task_bytes)
