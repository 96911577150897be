"""Test schema validation on a Hadoop ViewFs mount, which Spark can read but PyArrow cannot."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.errors import SchemaMismatchError
from funnelkit.sources import tables
from funnelkit.sources.absent_columns import find_suspect_files
from funnelkit.sources.row_counts import count_rows_per_folder
from funnelkit.sources.tables import SCHEMAS, read_table


@pytest.fixture
def mounted(spark, tmp_path) -> Iterator[str]:
    """Yield a ViewFs URI for the temporary directory that only Hadoop can resolve."""
    mount_name = f"mount{uuid.uuid4().hex}"
    conf_key = f"fs.viewfs.mounttable.{mount_name}.link./data"
    spark.conf.set(conf_key, tmp_path.as_uri())
    yield f"viewfs://{mount_name}/data"
    spark.conf.unset(conf_key)


def make_null_row_table(schema: StructType) -> pa.Table:
    return pa.Table.from_pylist([{}], to_arrow_schema(schema))


def write_parts(folder: Path, parts: dict[str, pa.Table]) -> None:
    folder.mkdir()
    for name, part in parts.items():
        pq.write_table(part, folder / f"{name}.parquet")


def test_missing_column_is_distinguished_from_all_null_column_for_each_type(
    spark, tmp_path
):
    fields = [field for ddl in SCHEMAS.values() for field in StructType.fromDDL(ddl)]
    schema = StructType(list({field.dataType: field for field in fields}.values()))
    valid = make_null_row_table(schema)
    parts = {name: valid.drop_columns(name) for name in schema.names}
    write_parts(tmp_path / "parts", parts | {"whole": valid})
    suspect_files_df = find_suspect_files(spark, [str(tmp_path / "parts")], schema)
    assert {Path(row.file).stem for row in suspect_files_df.collect()} == set(parts)


def test_valid_files_share_a_single_schema_check(spark, tmp_path, mounted, monkeypatch):
    valid = make_null_row_table(StructType.fromDDL(SCHEMAS["deals"]))
    calls = []
    write_parts(tmp_path / "deals.parquet", {f"part {i}": valid for i in range(30)})
    monkeypatch.setattr(tables, "check_schema", lambda *args: calls.append(args))
    assert read_table(spark, mounted, "deals").count() == 30
    assert len(calls) == 1


@pytest.mark.parametrize("fault", ["missing", "string"])
def test_schema_error_identifies_invalid_file(spark, tmp_path, mounted, fault):
    valid = make_null_row_table(StructType.fromDDL(SCHEMAS["deals"]))
    invalid = valid.drop_columns("points")
    if fault == "string":
        invalid = invalid.append_column("points", pa.array(["12"]))
    write_parts(tmp_path / "deals.parquet", {"a": valid, "faulty": invalid, "z": valid})
    with pytest.raises(
        SchemaMismatchError, match=f"faulty.parquet: points should be bigint.*{fault}"
    ):
        read_table(spark, mounted, "deals")


def test_rows_are_counted_for_local_and_mounted_files(spark, tmp_path, mounted):
    table = pa.table({"id": [1, None, 1]})
    write_parts(tmp_path / "plain files", {"a": table})
    write_parts(
        tmp_path / "mounted files", {"a": table, "b": table, "empty": table[:0]}
    )
    folders = f"{tmp_path}/plain files", f"{mounted}/mounted files"
    files = [
        file for folder in folders for file in spark.read.parquet(folder).inputFiles()
    ]
    counts = {
        name.rpartition("/")[2]: n
        for name, n in count_rows_per_folder(spark, files).items()
    }
    assert counts == {"plain%20files": 3, "mounted%20files": 6}
