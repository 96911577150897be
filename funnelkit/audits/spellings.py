"""Audit of misspelt codes. Reports match text exactly, so such rows are silently excluded from their KPI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import typed_literal
from funnelkit.funnel import codes
from funnelkit.funnel.events import (
    RECORD_ID_COLUMNS,
    VERSIONED_TABLES,
    get_current_records,
)
from funnelkit.operators.records import union_by_name
from funnelkit.sources.tables import Tables

_OWNERSHIPS = (codes.OWN, codes.OTHER)
_TAGS = (codes.RESPONSE_TAG, codes.AUTO_APPROVED_TAG, codes.EXPIRED_TAG)
_STAFF_CLASSES = (codes.REGULAR, codes.PART_TIME)
# Allowed codes for each categorical column that KPIs depend on.
KNOWN_CODES = {
    "interviews": {"source": codes.SOURCES},
    "matchings": {"status_reason": _TAGS, "ownership": _OWNERSHIPS},
    "proposals": {"ownership": _OWNERSHIPS},
    "negotiations": {
        "source": codes.SOURCES,
        "grade": codes.GRADES,
        "response_tag": (codes.RESPONSE_TAG,),
        "ownership": _OWNERSHIPS,
        "staff_class": _STAFF_CLASSES,
    },
    "deals": {"source": codes.SOURCES, "staff_class": _STAFF_CLASSES},
    "staff": {"role": codes.ROLES},
}

# Unicode code point offset from each visible ASCII character to its full-width form.
_FULL_WIDTH_OFFSET = 0xFEE0
_ASCII = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(chr(ord(character) + _FULL_WIDTH_OFFSET) for character in _ASCII)


def audit_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown, non-blank values in categorical columns, with their row counts.

    ``meant`` is the known code, if any, that a value matches ignoring case, whitespace and character
    width. As in the KPIs, records are deduplicated and proposals use their latest version.
    """
    tables = Tables(spark, data_dir)

    def find_unknown_codes(
        table: str, columns: dict[str, tuple[str, ...]]
    ) -> DataFrame:
        unknown_exprs = [
            F.when(~F.col(name).isin("", *allowed_codes), F.col(name)).alias(name)
            for name, allowed_codes in columns.items()
        ]
        df = tables[table]
        if table not in VERSIONED_TABLES:
            df = df.filter(F.coalesce(*unknown_exprs).isNotNull())
        if table in RECORD_ID_COLUMNS:
            df = get_current_records(table, df, *unknown_exprs)
        df = df.unpivot([], unknown_exprs, "column_name", "value")
        return df.dropna().withColumn("table_name", F.lit(table))

    code_lookup = {
        f"{table}.{name}={code.lower()}": code
        for table, columns in KNOWN_CODES.items()
        for name, allowed_codes in columns.items()
        for code in allowed_codes
    }
    normalized = F.lower(
        F.translate(F.regexp_replace("value", r"(?U)\s", ""), _FULL_WIDTH, _ASCII)
    )
    suggested_code = F.try_element_at(
        typed_literal(code_lookup, "map<string,string>"),
        F.format_string("%s.%s=%s", "table_name", "column_name", normalized),
    )
    return (
        union_by_name(
            find_unknown_codes(table, columns) for table, columns in KNOWN_CODES.items()
        )
        .groupBy("table_name", "column_name", "value")
        .agg(suggested_code.alias("meant"), F.count("*").alias("row_count"))
    )
