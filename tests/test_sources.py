"""Tests for JDBC extracts and workbook exports, using a Derby database embedded in Spark's JVM."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from funnelkit.jobs.database_extracts import copy_database_table, land_database_query
from funnelkit.sources import exports
from funnelkit.sources.tables import read_table
from tests.comparison import assert_rows, assert_same_table

# Dummy credential for tests only.
PASSWORD = "not-a-real-password"


@pytest.fixture(scope="module")
def settings_file(spark, awkward_dir, tmp_path_factory) -> str:
    """Settings file for a ``crm`` database seeded with the edge-case interviews and deals."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for table in ("interviews", "deals"):
        read_table(spark, awkward_dir, table).write.jdbc(url, table)
    spark.range(0).write.jdbc(url, "nothing")
    path = tmp_path_factory.mktemp("settings") / "databases.json"
    path.write_text(json.dumps({"crm": {"url": url, "password": PASSWORD}}))
    return str(path)


@pytest.mark.parametrize("ranges", [1, 7, 1000])
def test_table_copy_matches_source_for_any_partition_count(
    spark, settings_file, awkward_dir, ranges
):
    result = copy_database_table(
        spark,
        settings_file,
        database="crm",
        table="interviews",
        split_column='"candidate_id"',
        tie_breaker='"interview_id"',
        ranges=ranges,
    )
    original = read_table(spark, awkward_dir, "interviews")
    assert_same_table(
        result, original.withColumn("database_name", F.lit("crm")).toArrow()
    )


@pytest.mark.parametrize("split_column", [None, '"setting_id"'])
def test_query_is_pushed_down_to_database(
    spark, settings_file, awkward_dir, split_column
):
    statement = 'SELECT * FROM deals WHERE "points" < 0 FETCH FIRST 9999 ROWS ONLY'
    result = land_database_query(
        spark,
        settings_file,
        database="crm",
        statement=statement,
        split_column=split_column,
    )
    assert_same_table(
        result, read_table(spark, awkward_dir, "deals").filter("points < 0").toArrow()
    )


_NUMBERS = st.none() | st.integers(-20, 20)


def test_ingests_valid_exports_and_quarantines_invalid_ones(spark, store, tmp_path):
    valid_docs = [
        {
            "book_id": 1,
            "range": "'it''s!A1'!B501",
            "values": [[" a\n", "", "😀"], [], ["", "007"]],
        },
        {"book_id": 2, "range": "ads!AA3:AB", "values": [[12, True, None]]},
        {"book_id": 3, "range": "'ads'!A1"},
    ]
    # Deliberately corrupt documents, mapped to their expected quarantine reasons.
    invalid_docs = {
        '{"book_id": 4, "range": "ads!A1", "values": [["cut': "malformed_json",
        '{"book_id": 4, "range": "ads!A1", "values": "text"}': "malformed_json",
        '{"book_id": "four", "range": "ads!A1", "values": [["x"]]}': "malformed_json",
        '{"range": "ads!A1", "values": [["x"]]}': "missing_book_id",
        '{"book_id": 4, "range": "ads!A0", "values": [["x"]]}': "bad_range",
        '{"book_id": 4, "values": [["x"]]}': "bad_range",
    }
    (tmp_path / "export.jsonl").write_text(
        "\n".join([*map(json.dumps, valid_docs), "", *invalid_docs])
    )
    assert_rows(
        exports.ingest_exports(spark, str(tmp_path), store.root),
        [
            (1, "it's!A1", 501, 2, " a\n"),
            (1, "it's!A1", 501, 4, "😀"),
            (1, "it's!A1", 503, 3, "007"),
            (2, "ads", 3, 27, "12"),
            (2, "ads", 3, 28, "true"),
        ],
    )
    assert_rows(store.read(exports.QUARANTINE_TABLE).drop("file"), invalid_docs.items())


def test_ingests_multiline_json_export(spark, tmp_path):
    document = {"book_id": 1, "range": "ads!A1", "values": [["x"]]}
    (tmp_path / "export.json").write_text(json.dumps(document, indent=2))
    cells = exports.ingest_exports(spark, str(tmp_path), whole_files=True)
    assert_rows(cells, [(1, "ads", 1, 1, "x")])
