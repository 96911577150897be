"""Parse manually entered text into dates and numbers, and compute advertising metrics from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import parsing
from funnelkit.functions.columns import blank_to_null, column, fill_blank, safe_divide
from funnelkit.functions.dates import month_start
from funnelkit.funnel.codes import UNKNOWN
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import (
    CELL_KEY,
    ADS_TABS,
    ALL_TABS,
    MATCHING_TABS,
    CellRange,
    RenderMode,
    filter_cells_by_header,
    read_fields,
    underlying_value,
)
from funnelkit.sources.store import Store
from funnelkit.sources.tables import read_table

# The parser for each data type supported in a tab's schema.
PARSERS = {
    "string": column,
    "date": parsing.parse_date,
    "timestamp": parsing.parse_timestamp,
    "bigint": parsing.parse_amount,
    "double": parsing.parse_decimal,
}
AD_FIGURES = ("impressions", "clicks", "conversions", "spend")
AD_SCHEMA = MappingProxyType(
    {"day": "date", "campaign": "string", **dict.fromkeys(AD_FIGURES, "bigint")}
)
DATE_HEADERS = ("request_date", "day")


def cast_fields(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Trim string columns and cast them to their declared types.

    Unparseable values become null and their columns are listed in ``failed_columns``. Blanks become
    null but do not count as failures. ``original`` preserves the raw text.
    """
    if unsupported_types := set(schema.values()) - set(PARSERS):
        raise ValueError(
            f"cannot read {sorted(unsupported_types)}; the types are {list(PARSERS)}"
        )
    trimmed_columns = {
        name: blank_to_null(F.trim(F.col("original")[name])) for name in schema
    }
    failures = [
        F.when(F.isnotnull(trimmed_columns[name]) & F.isnull(f"`{name}`"), name)
        for name in schema
    ]
    return (
        df.withColumn("original", F.struct(*[f"`{name}`" for name in schema]))
        .withColumns(
            {
                name: PARSERS[data_type](trimmed_columns[name])
                for name, data_type in schema.items()
            }
        )
        .withColumn("failed_columns", F.concat_ws(",", *failures))
    )


def sheet_typed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = ADS_TABS.sheet,
    schema: Mapping[str, str] = AD_SCHEMA,
) -> DataFrame:
    """Cast manually maintained tabs to a schema, listing the columns that fail to parse in each row.

    Valid rows are written with their parsed values; invalid rows are quarantined with their raw text.
    """
    store = Store(spark, out_dir)
    raw_rows = read_fields(
        read_table(spark, data_dir, "sheet_cells"), CellRange(sheet), list(schema)
    )
    typed_rows = checkpoint(cast_fields(raw_rows.drop("sheet"), schema))
    has_parse_errors = F.col("failed_columns") != ""
    store.replace(
        "typed_rows",
        typed_rows.filter(~has_parse_errors).drop("original", "failed_columns"),
    )
    store.replace(
        "typed_rows_quarantine",
        typed_rows.filter(has_parse_errors).select(
            "book_id", "row_no", "failed_columns", "original.*"
        ),
    )
    return typed_rows.drop("original")


def coerce_timestamps(
    spark: SparkSession,
    data_dir: str,
    *,
    area: CellRange = MATCHING_TABS,
    header: str = "request_date",
) -> DataFrame:
    """Parse a text column of mixed date formats into timestamps; invalid dates become null."""
    cells = filter_cells_by_header(
        read_table(spark, data_dir, "sheet_cells"), area, [header]
    )
    status = (
        F.when(F.col("parsed_at").isNotNull(), "parsed")
        .when(F.trim("original") == "", "blank")
        .otherwise("invalid")
    )
    return (
        cells.select(*CELL_KEY, F.col("formatted").alias("original"))
        .withColumn("parsed_at", parsing.parse_timestamp(F.trim("original")))
        .withColumn("status", status)
    )


def decode_serial_dates(
    spark: SparkSession, data_dir: str, *, headers: Sequence[str] = DATE_HEADERS
) -> DataFrame:
    """Convert spreadsheet serial dates, including fractional days, to timestamps."""
    cells = filter_cells_by_header(
        read_table(spark, data_dir, "sheet_cells"), ALL_TABS, headers
    )
    serial_dates = cells.select(*CELL_KEY, underlying_value().alias("serial"))
    return serial_dates.withColumn("decoded_at", parsing.parse_serial("serial"))


def ad_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's monthly click-through rate, conversion rate and cost per acquisition.

    Rates are ratios of sums over the rows with a valid serial date and four valid numeric metrics.
    """
    cells = read_table(spark, data_dir, "sheet_cells")
    raw_rows = read_fields(
        cells, ADS_TABS, list(AD_SCHEMA), RenderMode.UNFORMATTED_VALUE
    )
    day = F.date_add(
        F.lit(parsing.SERIAL_EPOCH), parsing.cast_if_matches("day", "[0-9]{5}", "int")
    )
    return (
        raw_rows.select(
            fill_blank("campaign", UNKNOWN).alias("campaign"),
            month_start(day).alias("month_start"),
            *[
                parsing.cast_if_matches(name, "-?[0-9]{1,12}", "long").alias(name)
                for name in AD_FIGURES
            ],
        )
        .dropna()
        .groupBy("campaign", "month_start")
        .agg(
            F.count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in AD_FIGURES],
        )
        .withColumns(
            {
                "ctr": safe_divide("clicks", "impressions"),
                "cvr": safe_divide("conversions", "clicks"),
                "cpa": safe_divide("spend", "conversions"),
            }
        )
    )
