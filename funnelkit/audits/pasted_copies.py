"""Reconcile extracts pasted into workbooks against the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.parsing import cast_if_matches
from funnelkit.funnel.events import get_current_records
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import MATCHING_TABS, ROW_KEY, TAB_KEY, read_fields
from funnelkit.sources.tables import Tables

# Maps each compared column to the finding reported on a mismatch, in order of precedence.
_FINDING_BY_COLUMN = {
    "ownership": "ownership_differs",
    "status_reason": "reason_differs",
}


def reconcile_sheet_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale, unmatched and duplicate rows in the pasted copies of the matchings extract.

    Missing, null and empty values are treated as equal. A row is a duplicate (``doubled``) if the
    same id appears in an earlier row of its tab.
    """
    tables = Tables(spark, data_dir)
    pasted = checkpoint(
        read_fields(
            tables["sheet_cells"], MATCHING_TABS, ["matching_id", *_FINDING_BY_COLUMN]
        )
        .withColumn(
            "matching_id", cast_if_matches("matching_id", "[0-9]{1,18}", "long")
        )
        .fillna("", list(_FINDING_BY_COLUMN))
    )
    source = get_current_records(
        "matchings",
        tables["matchings"].fillna("", list(_FINDING_BY_COLUMN)),
        *[F.col(field).alias(f"true_{field}") for field in _FINDING_BY_COLUMN],
    )
    dedup_keys = [*TAB_KEY, "matching_id"]
    first_rows = pasted.groupBy(*dedup_keys).agg(F.min("row_no").alias("first_row"))
    joined = salted_join(pasted, first_rows, dedup_keys, "left", spread_by=ROW_KEY)
    hot_keys = HotKeys(pasted, ["matching_id"])
    joined = salted_join(
        joined, source, ["matching_id"], "left", spread_by=ROW_KEY, hot=hot_keys
    )
    mismatches = [
        F.when(F.col(field) != F.col(f"true_{field}"), name)
        for field, name in _FINDING_BY_COLUMN.items()
    ]
    finding = F.coalesce(
        F.when(F.col("matching_id").isNull(), "bad_id"),
        F.when(F.col("true_ownership").isNull(), "unknown_id"),
        *mismatches,
        F.lit("same"),
    )
    is_duplicate = F.col("row_no") > F.coalesce("first_row", "row_no")
    return joined.select(
        *ROW_KEY, "matching_id", finding.alias("finding"), is_duplicate.alias("doubled")
    )
