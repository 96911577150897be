"""Schemas, schema validation and readers for the input tables."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.errors import SchemaMismatchError
from funnelkit.sources.absent_columns import find_suspect_files

SCHEMAS = {
    "staff": """
        staff_row bigint, agent_id bigint, short_name string, role string, team string,
        section string""",
    "interviews": """
        interview_id bigint, candidate_id bigint, agent_id bigint, source string,
        booked_at timestamp_ntz, held_at timestamp_ntz, kind int, annual_income bigint,
        note string, loaded_at timestamp_ntz""",
    "matchings": """
        matching_id bigint, candidate_id bigint, company_id bigint, agent_id bigint,
        requested_at timestamp_ntz, status_reason string, ownership string,
        loaded_at timestamp_ntz""",
    "proposals": """
        proposal_id bigint, version bigint, matching_id bigint, agent_id bigint,
        response_id string, judgement int, judged_at timestamp_ntz, client_status string,
        client_status_at timestamp_ntz, ownership string, loaded_at timestamp_ntz""",
    "negotiations": """
        setting_id bigint, matching_id bigint, candidate_id bigint, company_id bigint,
        agent_id bigint, company_agent_id bigint, staff_class string, source string,
        lead_source string, interview_at timestamp_ntz, set_at timestamp_ntz,
        meeting_at timestamp_ntz, kind int, valid int, sides int, grade string,
        response_tag string, ownership string, loaded_at timestamp_ntz""",
    "deals": """
        deal_id bigint, setting_id bigint, candidate_id bigint, company_id bigint,
        agent_id bigint, interviewer_id bigint, matcher_id bigint, sourcer_id bigint,
        closed_at timestamp_ntz, base_salary bigint, points bigint, sides int, source string,
        kind int, staff_class string, cross_division boolean, contract_factor decimal(5,4),
        loaded_at timestamp_ntz""",
    "outreach": """
        outreach_id bigint, candidate_id bigint, company_id bigint, agent_id bigint,
        created_at timestamp_ntz, subject string, loaded_at timestamp_ntz""",
    "partner_slots": """
        slot_id bigint, company_id bigint, opened_on date, filled_by_us boolean,
        new_points bigint""",
    "kpi_plans": """
        owner_level string, agent_id bigint, unit string, plan_year int, period_label string,
        kpi string, plan_value bigint""",
    "forward_plans": """
        plan_id bigint, owner_level string, agent_id bigint, plan_year int, period_label string,
        kpi string, plan_value bigint""",
    "report_periods": """
        period_id string, kind string, label string, start_date date, end_date date""",
    "sheet_cells": """
        book_id bigint, sheet string, row_no bigint, col_no int, formatted string, raw string,
        formula string""",
    "sheet_writes": """
        write_id bigint, book_id bigint, sheet string, action string, row_no bigint, col_no int,
        cell_rows array<array<string>>, sent_at timestamp_ntz""",
}

ROW_TAG = "row_tag"


def check_schema(table: str, found: StructType, file: str | None = None) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in found}
    mismatches = [
        f"{field.name} should be {expected} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{file or table}: {'; '.join(mismatches)}")


def check_files(files_df: DataFrame) -> None:
    """Apply :func:`check_schema` to every Parquet file, given as rows of ``table`` and ``file``.

    Footers are read on the executors, and only one sample per distinct schema is collected. Files
    that PyArrow cannot open fall back to Spark's reader, which also runs on the executors.
    """

    # Nested so that it is pickled by value and the executors do not need this package installed.
    @F.arrow_udf("binary")
    def read_file_schemas(uris: pa.Array) -> pa.Array:
        serialized_schemas = []
        for uri in uris.to_pylist():
            try:
                filesystem, path = fs.FileSystem.from_uri(
                    uri.replace("s3a://", "s3://", 1)
                )
                schema = pq.read_schema(path, filesystem=filesystem).remove_metadata()
                serialized_schemas.append(schema.serialize().to_pybytes())
            except (OSError, pa.ArrowException):
                serialized_schemas.append(None)
        return pa.array(serialized_schemas, pa.binary())

    # Mark the UDF nondeterministic so that Spark does not optimize away an upstream distinct().
    samples_df = (
        files_df.withColumn("layout", read_file_schemas.asNondeterministic()("file"))
        .groupBy(
            "table",
            "layout",
            F.when(F.isnull("layout"), F.col("file")).alias("unopened"),
        )
        .agg(F.min("file").alias("file"))
    )
    fallback_paths = defaultdict(list)
    for table, schema_bytes, unreadable_file, file in samples_df.collect():
        if unreadable_file:
            fallback_paths[table].append(unquote(file))
        else:
            check_schema(
                table,
                _to_spark_schema(pa.ipc.read_schema(pa.py_buffer(schema_bytes))),
                file,
            )
    for table, paths in fallback_paths.items():
        _check_with_spark(files_df.sparkSession, table, sorted(paths))


def _check_with_spark(spark: SparkSession, table: str, paths: Sequence[str]) -> None:
    """Validate files in two bulk passes over the footers, bisecting to locate an invalid file."""
    try:
        check_schema(
            table, spark.read.parquet(*paths, mergeSchema=True).schema, paths[0]
        )
    except (SchemaMismatchError, Py4JJavaError):
        if len(paths) == 1:
            raise
    else:
        # Schema merging detects type mismatches, but not columns missing from only some files.
        suspect_files_df = find_suspect_files(
            spark, paths, StructType.fromDDL(SCHEMAS[table])
        )
        for (file,) in suspect_files_df.collect():
            check_schema(table, spark.read.parquet(unquote(file)).schema, file)
        return
    _check_with_spark(spark, table, paths[: len(paths) // 2])
    _check_with_spark(spark, table, paths[len(paths) // 2 :])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema.

    Every file is validated because Spark would fill a missing column with nulls, silently
    excluding that file's rows from the counts.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if os.path.isfile(path):
        check_schema(table, _to_spark_schema(pq.read_schema(path)), path)
    else:
        files_df = spark.createDataFrame(
            pa.table({"file": pa.array(df.inputFiles(), pa.string())})
        )
        check_files(files_df.withColumn("table", F.lit(table)))
    return df


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


class Tables(Mapping[str, DataFrame]):
    """A mapping of the input tables in a directory by name, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_table(self._spark, self._data_dir, table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def with_row_tags(df: DataFrame) -> DataFrame:
    """Add a 64-bit hash of the source file path and row index to rows read from Parquet.

    The tag distinguishes duplicate rows. Unlike a random number, it is deterministic across task
    retries.
    """
    return df.withColumn(
        ROW_TAG, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
