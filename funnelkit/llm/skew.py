"""Skew-resistant joins and running aggregates for data with hot keys.

These need no key sampling, which suits iterative jobs whose keys change between iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT = "_salt"
SALT_MASK = "_salts"

_EXPLODE_SALTS_SQL = f"""explode(if(
    bit_count({SALT_MASK}) = 1,
    array(bit_count({SALT_MASK} - 1)),
    filter(sequence(0, 62), salt -> getbit({SALT_MASK}, salt) = 1)))"""


def salted(rows: DataFrame, *spread_by: str) -> DataFrame:
    """Add a salt in [0, 63) by hashing the ``spread_by`` columns, which should vary within a group."""
    return rows.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), F.lit(63)).cast("int"))


def collect_salt_mask() -> Column:
    """Return an aggregate expression that collects a group's salts into a bitmask."""
    return F.expr(f"bit_or(shiftleft(1L, {SALT})) AS {SALT_MASK}")


def join_salted_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted ``rows`` to their ``groups``, aggregated with :func:`collect_salt_mask`.

    Each group is replicated only for the salts in its mask, so at most once per input row.
    Adaptive query execution splits any partitions that are still too large.
    """
    replicated_groups = groups.withColumn(SALT, F.expr(_EXPLODE_SALTS_SQL)).drop(
        SALT_MASK
    )
    return rows.join(replicated_groups, [*keys, SALT], how).drop(SALT)


def with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add ``output_col``: the sum or max of ``value`` over the group's preceding rows, null if none.

    Rows are ordered by ``block`` and then by ``order``. To avoid processing a whole group in one
    task, one window runs over the per-block aggregates and another over the rows of each block.
    """
    input_df = rows.withColumns(
        {output_col: value, "_block": block, "_is_row": F.lit(True)}
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_prefixes = (
        input_df.groupBy(*keys, "_block")
        .agg(agg_fn(output_col).alias(output_col))
        .withColumn(
            output_col,
            agg_fn(output_col).over(preceding.partitionBy(*keys).orderBy("_block")),
        )
    )
    block_window = preceding.partitionBy(*keys, "_block").orderBy("_is_row", *order)
    return (
        input_df.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(output_col, agg_fn(output_col).over(block_window))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )
