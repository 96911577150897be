"""Test how operators clean up and validate the shared checkpoint directory."""

from __future__ import annotations

import pytest

from funnelkit.llm.components import connected_components
from funnelkit.llm.runtime import release, stored
from funnelkit.llm.substring_dedup import remove_repeated_substrings
from tests.inspection import session_settings
from tests.llm.corpora import make_df


@pytest.fixture
def shared(spark, tmp_path):
    """Configure an empty shared checkpoint directory and yield its path."""
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield tmp_path


def test_only_stored_tables_can_be_released(spark, shared):
    live_df = stored(spark.range(3))
    released_df = stored(spark.range(5))
    release(released_df)
    for invalid_df in (
        released_df,
        live_df.select("id"),
        spark.read.parquet(*live_df.inputFiles()),
    ):
        with pytest.raises(ValueError, match="only a stored table"):
            release(live_df, invalid_df)
    assert live_df.count() == 3 and len(list(shared.glob("table-*"))) == 1


def test_connected_components_keeps_only_final_checkpoint(spark, shared):
    actual = connected_components(spark.range(9).selectExpr("id", "id + 1"))
    assert dict(actual.collect()) == dict.fromkeys(range(1, 10), 0)
    assert len(list(shared.glob("table-*"))) == 1


@pytest.mark.usefixtures("shared")
def test_substring_dedup_fails_fast_if_tasks_cannot_access_checkpoint_dir(spark):
    spark.conf.set("spark.checkpoint.dir", "unknown://storage/shared")
    with pytest.raises(RuntimeError, match="tasks cannot keep files in unknown://"):
        remove_repeated_substrings(make_df(spark, "documents", [(1, "a")]))
