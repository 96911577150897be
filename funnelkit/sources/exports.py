"""Ingest workbook exports: JSON documents of ragged rows, each addressed by an A1 range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import a1
from funnelkit.functions.columns import all_not_null
from funnelkit.sources.store import Store

CELL_TABLE = "sheet_cells"
QUARANTINE_TABLE = "unreadable_exports"

DOCUMENT_SCHEMA = "book_id bigint, range string, values array<array<string>>"

# Matches a quoted (inner quotes doubled) or unquoted tab, the top-left cell and an optional end.
_RANGE_PATTERN = (
    rf"\A(?:'((?:[^']|'')*+)'|([^'!]+))!({a1.CELL_ADDRESS})(?::[A-Z]*[0-9]*)?\z"
)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each ``document`` into its book, tab, top-left cell, values and any error ``reason``."""
    json_options = {"columnNameOfCorruptRecord": "malformed"}
    content = F.from_json(
        "document", f"{DOCUMENT_SCHEMA}, malformed string", json_options
    )
    quoted_tab, unquoted_tab, anchor = (
        F.regexp_extract("content.range", _RANGE_PATTERN, group) for group in (1, 2, 3)
    )
    first_col = a1.column_of(anchor).try_cast("int")
    error_reason = (
        F.when(F.col("content.malformed").isNotNull(), "malformed_json")
        .when(F.col("content.book_id").isNull(), "missing_book_id")
        .when(
            (F.coalesce(a1.row_of(anchor), F.lit(0)) < 1) | first_col.isNull(),
            "bad_range",
        )
    )
    return documents.withColumn("content", content).select(
        *documents.columns,
        "content.book_id",
        F.concat(F.replace(quoted_tab, F.lit("''"), F.lit("'")), unquoted_tab).alias(
            "sheet"
        ),
        a1.row_of(anchor).alias("top"),
        first_col.alias("left"),
        "content.values",
        error_reason.alias("reason"),
    )


def explode_to_cells(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one row per non-empty value. Numbers are kept as strings."""
    return (
        parsed.filter(F.col("reason").isNull())
        .select(
            "book_id",
            "sheet",
            "top",
            "left",
            F.posexplode("values").alias("down", "row"),
        )
        .select("*", F.posexplode("row").alias("across", "formatted"))
        .filter(F.col("formatted") != "")
        .select(
            "book_id",
            "sheet",
            (F.col("top") + F.col("down")).alias("row_no"),
            (F.col("left") + F.col("across")).alias("col_no"),
            "formatted",
        )
    )


def ingest_exports(
    spark: SparkSession,
    export_dir: str,
    out_dir: str | None = None,
    *,
    whole_files: bool = False,
) -> DataFrame:
    """Load a folder of workbook exports into a stored cell table and return it.

    Expects one document per line, or one per file if ``whole_files`` is set. A document without
    values is an empty range. Invalid documents are quarantined with their file, text and reason.
    """
    store = Store(spark, out_dir)
    documents = (
        spark.read.text(export_dir, wholetext=whole_files)
        .filter(F.col("value").rlike(r"\S"))
        .select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("document")
        )
    )
    parsed = parse_documents(documents)
    store.replace(
        QUARANTINE_TABLE,
        parsed.filter(all_not_null("reason")).select("file", "document", "reason"),
    )
    return store.replace(CELL_TABLE, explode_to_cells(parsed))
