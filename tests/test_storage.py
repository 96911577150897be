"""Tests for input schema validation, the output store, and the shared directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelkit.errors import (
    OutputValidationError,
    IncompleteTableError,
    SchemaMismatchError,
)
from funnelkit.session import get_shared_dir
from funnelkit.sources.store import Store
from funnelkit.sources.tables import ROW_TAG, check_files, read_table, with_row_tags
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inputs import write_landing_file, make_table
from tests.inspection import list_data_files, get_physical_plan, session_settings


def inject_failure(df):
    """Return a DataFrame that raises an error when the row with id 5 is evaluated."""
    return df.selectExpr("if(id = 5, raise_error('stop'), id) AS id")


@pytest.mark.parametrize("as_folder", [False, True])
def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, tmp_path, as_folder
):
    invalid_table = make_table("staff", [{}]).drop_columns(["team", "agent_id"])
    invalid_table = invalid_table.append_column("agent_id", pa.array(["7"]))
    if as_folder:
        write_landing_file(tmp_path, "staff", invalid_table)
    else:
        pq.write_table(invalid_table, tmp_path / "staff.parquet")
    with pytest.raises(
        SchemaMismatchError, match="agent_id .* bigint but is string; team .* missing"
    ):
        read_table(spark, str(tmp_path), "staff")


@pytest.mark.parametrize("name", ["a first", "z last"])
def test_schema_error_identifies_invalid_file(spark, tmp_path, name):
    for _ in range(5):
        write_landing_file(tmp_path, "staff", [{}])
    invalid_table = make_table("staff", [{}]).drop_columns("team")
    pq.write_table(invalid_table, tmp_path / "staff.parquet" / f"{name}.parquet")
    with pytest.raises(
        SchemaMismatchError, match=f"{name[2:]}.parquet: team .* missing"
    ):
        read_table(spark, str(tmp_path), "staff")


def test_validates_schema_on_spark_only_filesystem(spark, tmp_path):
    write_landing_file(tmp_path, "staff", [{}])
    mount_conf = {"fs.viewfs.mounttable.landing.link./in": tmp_path.as_uri()}
    with session_settings(spark, mount_conf):
        assert read_table(spark, "viewfs://landing/in", "staff").count() == 1
        write_landing_file(
            tmp_path, "staff", make_table("staff", [{}]).drop_columns("team")
        )
        with pytest.raises(SchemaMismatchError, match="team .* missing"):
            read_table(spark, "viewfs://landing/in", "staff")


def test_file_paths_are_deduplicated_before_reading_footers(spark, monkeypatch):
    plans = []
    files_df = spark.range(9).selectExpr("'staff' AS table", "string(id % 2) AS file")
    monkeypatch.setattr(
        type(files_df), "collect", lambda df: plans.append(get_physical_plan(df)) or []
    )
    check_files(files_df.distinct())
    plan_tree = plans[0].split("\n\n")[0]
    assert "Aggregate" in plan_tree.partition("ArrowEvalPython")[2]


def test_extra_columns_are_ignored(spark, tmp_path):
    valid_table = make_table("staff", [{"agent_id": 7}])
    write_landing_file(
        tmp_path, "staff", valid_table.add_column(0, "floor", pa.array([3]))
    )
    assert read_table(spark, str(tmp_path), "staff").columns == valid_table.column_names


def test_row_tags_distinguish_duplicates_and_are_deterministic(spark, tmp_path):
    for _ in range(2):
        write_landing_file(tmp_path, "outreach", [{"outreach_id": 1}] * 3)
    tags = with_row_tags(read_table(spark, str(tmp_path), "outreach")).select(ROW_TAG)
    assert len(set(collect_sorted_rows(tags))) == 6
    assert collect_sorted_rows(tags) == collect_sorted_rows(tags.repartition(2))


def test_store_defaults_to_unique_path_in_shared_dir(spark):
    first_root = Store(spark).root
    second_root = Store(spark).root
    assert first_root != second_root
    assert first_root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/etc", "a/"])
def test_rejects_table_paths_outside_store(store, name):
    with pytest.raises(ValueError, match="inside the store"):
        store.path(name)


def test_replace_preserves_unrelated_files(spark, store):
    unrelated_file = Path(store.root, "notes.txt")
    unrelated_file.write_text("mine")
    store.replace("numbers", spark.range(3))
    assert_rows(store.replace("numbers", spark.range(1)), [(0,)])
    assert unrelated_file.read_text() == "mine"


def test_failed_write_is_not_readable_as_table(spark, store):
    with pytest.raises(Exception, match="stop"):
        store.replace("numbers", inject_failure(spark.range(9)))
    assert not store.has("numbers")
    with pytest.raises(IncompleteTableError):
        store.read("numbers")


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="stop"):
        store.replace("numbers", inject_failure(spark.range(9)))
    assert store.read("numbers").count() == 2
    store.replace("numbers", store.read("numbers").union(spark.range(1)))
    assert store.read("numbers").count() == 3


def test_failed_validation_preserves_previous_version(spark, store):
    def fail_validation(_):
        raise OutputValidationError("no")

    store.replace("numbers", spark.range(2))
    with pytest.raises(OutputValidationError):
        store.replace("numbers", spark.range(9), check=fail_validation)
    assert store.read("numbers").count() == 2


def test_only_specified_partitions_are_overwritten_or_cleared(spark, store):
    df = spark.range(3).select("id", F.col("id").alias("part"))
    store.replace_partitions("numbers", df, ["part"])
    files_before = list_data_files(store.path("numbers/part=0"))
    updated_df = df.filter("part = 1").replace(1, 9, "id")
    store.replace_partitions("numbers", updated_df, ["part"], [1, 2])
    assert_rows(store.read("numbers", df.schema), [(0, 0), (9, 1)])
    assert list_data_files(store.path("numbers/part=0")) == files_before
