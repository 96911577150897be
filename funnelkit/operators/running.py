"""Skew-resistant running totals and row numbers that never send a hot group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import ColumnOrName, typed_literal
from funnelkit.operators.hot_keys import CHUNK, HotKeys
from funnelkit.session import checkpoint

# monotonically_increasing_id stores the partition ID above this many bits of row index.
_ROW_BITS = 33


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    include_current: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running sums and maxima over each group's rows, like a window ordered by ``order``.

    A window would sort a hot group in a single task, so hot groups are split into ordered chunks.
    Each chunk is aggregated to one row, those rows are accumulated per group, and every chunk is
    seeded with the aggregate of the preceding ones. Without ``hot``, the rows are sampled eagerly.

    The maximum of a struct that starts with the order columns is the latest value so far, which
    gives forward fills and, without the current row, lags. A result is null until a value is seen.
    """
    value_exprs = {**(sums or {}), **(maxima or {})}
    agg_exprs = {
        name: F.sum(name) if name in (sums or {}) else F.max(name)
        for name in value_exprs
    }

    def apply_window(
        df: DataFrame, partition_by: list[str], order_by: list[str], frame_end: int
    ) -> DataFrame:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    end_offset = 0 if include_current else -1
    hot = HotKeys(rows, keys, order) if hot is None else hot
    values_df = rows.withColumns(value_exprs)
    if not hot:
        return apply_window(values_df, [*keys], [*order], end_offset)

    chunked = hot.with_chunks(values_df, order).withColumn("_is_row", F.lit(True))
    chunk_aggs = (
        hot.with_chunks(hot.among(values_df), order)
        .groupBy(*keys, CHUNK)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    seed_rows = apply_window(chunk_aggs, [*keys], [CHUNK], -1).withColumn(
        "_is_row", F.lit(False)
    )
    seeded = chunked.unionByName(seed_rows, allowMissingColumns=True)
    return (
        apply_window(seeded, [*keys, CHUNK], ["_is_row", *order], end_offset)
        .filter("_is_row")
        .drop(CHUNK, "_is_row")
    )


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order with a parallel sort.

    Only partition sizes are collected, to convert per-partition indexes into global row numbers.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = typed_literal(list(accumulate(ordered_sizes, initial=1)), "array<bigint>")
    return sorted_df.withColumn(
        output_col, offsets[partition_id] + F.col(output_col) % (1 << _ROW_BITS)
    )
