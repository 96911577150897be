"""Apply write requests to the cell table.

Each request has ``cell_rows``, a ragged 2D array of strings. A null value skips its cell, an empty
string deletes it, and any other string replaces it, including its formula. Requests are first
converted to *edits*: one row per cell address, with the latest ``write_id`` and the new
``formatted`` value (null for a delete). Edits are materialized before they are applied, so Spark
has accurate size statistics and avoids shuffling the cell table when there are few edits.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import blank_to_null, all_not_null, zero_if_null
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.sheets.grid import CELL_KEY, TAB_KEY
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

OVERWRITE = "overwrite"
APPEND = "append"
PATCH = "patch"


def anchor_error_reason() -> Column:
    """Return the reason a request's anchor (top-left cell) is invalid, or null if it is valid."""
    return F.when(
        F.col("row_no").isNull() | F.col("col_no").isNull(), "missing_anchor"
    ).when(F.least("row_no", "col_no") < 1, "anchor_outside_grid")


def explode_request_values(requests: DataFrame) -> DataFrame:
    """Explode each block into one row per non-null ``value``, offset from the request's anchor."""
    return (
        requests.select(
            *CELL_KEY, "write_id", F.posexplode("cell_rows").alias("down", "values")
        )
        .select(
            *CELL_KEY,
            "write_id",
            "down",
            F.posexplode("values").alias("across", "value"),
        )
        .filter(all_not_null("value"))
        .select(
            *TAB_KEY,
            (F.col("row_no") + F.col("down")).alias("row_no"),
            (F.col("col_no") + F.col("across")).alias("col_no"),
            "write_id",
            "value",
        )
    )


def requests_to_edits(requests: DataFrame) -> DataFrame:
    """Reduce anchored requests to the latest edit per cell, with a request count in ``writes``."""
    return (
        explode_request_values(requests)
        .groupBy(*CELL_KEY)
        .agg(
            blank_to_null(F.max_by("value", "write_id")).alias("formatted"),
            F.max("write_id").alias("write_id"),
            F.count("*").alias("writes"),
        )
    )


def apply_edits(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits as upserts and deletes. Unedited cells have a null ``write_id``."""
    unedited = cells.join(edits, list(CELL_KEY), "left_anti")
    upserts = edits.filter(all_not_null("formatted")).select(
        *CELL_KEY, "formatted", "write_id"
    )
    return union_by_name([unedited, upserts])


def get_tab_heights(cells: DataFrame) -> DataFrame:
    """Return each tab's last row number as ``height``.

    These rows have no ``write_id``, so they sort before all requests.
    """
    return cells.groupBy(*TAB_KEY).agg(F.max("row_no").alias("height"))


def anchor_appends(requests: DataFrame, heights: DataFrame) -> DataFrame:
    """Assign consecutive rows to append requests, starting after the last row of their tab."""
    cumulative = running(
        union_by_name([requests, heights]),
        TAB_KEY,
        ["write_id"],
        sums={"bottom": F.coalesce("height", _request_row_count())},
        hot=HotKeys(requests, TAB_KEY, ["write_id"]),
    )
    anchor = {"row_no": F.col("bottom") - _request_row_count() + 1, "col_no": F.lit(1)}
    return cumulative.filter(all_not_null("write_id")).withColumns(anchor)


def prepare_write_requests(requests: DataFrame) -> DataFrame:
    """Select appends, provisionally anchored at A1, and overwrites and patches with valid anchors.

    Adds each request's effect on the tab height: ``appends`` is the number of rows appended, and
    ``fills`` is the last row given a non-empty value by an overwrite or patch.
    """
    is_append = F.col("action") == APPEND
    is_anchored = (
        F.col("action").isin(OVERWRITE, PATCH) & anchor_error_reason().isNull()
    )
    non_empty_offsets = F.transform(
        "cell_rows",
        lambda row, offset: F.when(F.exists(row, lambda value: value != ""), offset),
    )
    return requests.filter(is_append | is_anchored).withColumns(
        {
            "appends": F.when(is_append, _request_row_count()),
            "fills": F.when(
                ~is_append, F.col("row_no") + F.array_max(non_empty_offsets)
            ),
            **{
                name: F.when(is_append, 1).otherwise(F.col(name))
                for name in ("row_no", "col_no")
            },
        }
    )


def with_heights(requests: DataFrame, heights: DataFrame) -> DataFrame:
    """Add ``height_before`` and ``height_after`` to each request, given initial tab ``heights``.

    An overwrite past the last row extends the tab and shifts all later appends. Two running
    aggregates avoid processing requests sequentially: a tab's height is the rows appended so far
    plus the maximum of its initial height and every earlier "last row filled minus rows appended".
    """
    hot_keys = HotKeys(requests, TAB_KEY, ["write_id"])
    agg_preceding = partial(
        running, keys=TAB_KEY, order=["write_id"], include_current=False, hot=hot_keys
    )
    cumulative = agg_preceding(
        union_by_name([requests, heights]), sums={"appended": F.col("appends")}
    )
    appended = zero_if_null("appended")
    cumulative = agg_preceding(
        cumulative, maxima={"lead": F.coalesce("height", F.col("fills") - appended)}
    )
    height_before = appended + F.greatest("lead", F.lit(0))
    height_after = F.greatest(height_before + zero_if_null("appends"), "fills")
    return cumulative.filter(all_not_null("write_id")).select(
        *requests.columns,
        height_before.alias("height_before"),
        height_after.alias("height_after"),
    )


def sheet_block_overwrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite cells with the requested blocks, without clearing first, and store the snapshot.

    The highest ``write_id`` takes precedence for each cell, so the operation is idempotent.
    Requests with an invalid anchor are quarantined with a rejection reason.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    valid_requests = _validate_requests(
        store, tables["sheet_writes"], OVERWRITE, anchor_error_reason()
    )
    edits = store.replace("overwrite_edits", requests_to_edits(valid_requests))
    return store.replace("overwritten_cells", apply_edits(tables["sheet_cells"], edits))


def sheet_rows_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the requested rows to a stored copy of the grid and return the cells added.

    Appending is not idempotent: a retry with a new ``write_id`` duplicates its rows.
    """
    tables = Tables(spark, data_dir)
    cells = tables["sheet_cells"]
    requests = tables["sheet_writes"].filter(F.col("action") == APPEND)
    new_cells = explode_request_values(
        anchor_appends(requests, get_tab_heights(cells))
    ).filter(F.col("value") != "")
    grid = union_by_name([cells, new_cells.withColumnRenamed("value", "formatted")])
    stored = Store(spark, out_dir).replace("appended_cells", grid)
    return stored.filter(all_not_null("write_id")).select(
        *CELL_KEY, "formatted", "write_id"
    )


def sheet_cell_patch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply single-cell updates, store the snapshot, and return the outcome per patched cell.

    Patches with an invalid anchor or a missing value are quarantined with a rejection reason.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    cells = tables["sheet_cells"]
    value = F.get(F.get("cell_rows", 0), 0)
    error_reason = anchor_error_reason().when(value.isNull(), "missing_value")
    valid_requests = _validate_requests(
        store, tables["sheet_writes"], PATCH, error_reason
    )
    single_cell_requests = valid_requests.withColumn(
        "cell_rows", F.array(F.array(value))
    )
    edits = store.replace("patch_edits", requests_to_edits(single_cell_requests))
    store.replace("patched_cells", apply_edits(cells, edits))

    old_value = F.col("formatted")
    new_value = F.col("new_value")
    outcome = (
        F.when(old_value.eqNullSafe(new_value), "unchanged")
        .when(new_value.isNull(), "cleared")
        .when(old_value.isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        edits.withColumnRenamed("formatted", "new_value")
        .join(cells.join(edits, list(CELL_KEY), "left_semi"), list(CELL_KEY), "left")
        .select(
            *CELL_KEY,
            "write_id",
            F.col("writes").alias("patches"),
            old_value.alias("old_value"),
            new_value,
            F.col("formula").isNotNull().alias("had_formula"),
            outcome.alias("outcome"),
        )
    )


def _validate_requests(
    store: Store, writes: DataFrame, action: str, error_reason: Column
) -> DataFrame:
    """Return the valid requests for ``action`` and quarantine the rest with a ``reason`` column."""
    requests = writes.filter(F.col("action") == action)
    rejected = requests.withColumn("reason", error_reason).filter(
        all_not_null("reason")
    )
    store.replace(f"rejected_{action}_requests", rejected)
    return requests.filter(error_reason.isNull())


def _request_row_count() -> Column:
    return zero_if_null(F.array_size("cell_rows"))
