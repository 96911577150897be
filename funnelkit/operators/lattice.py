"""Branch-and-bound search for the segments that fall furthest below their expected counts.

A segment fixes some of the dimensions and leaves the others null. Its score is the Pearson residual
``(actual - expected) / sqrt(expected)``. By the Cauchy-Schwarz inequality, the score of any
subsegment is at least ``-sqrt(sum(score ** 2))``, summed over the segment's underperforming cells.
The search therefore refines one dimension at a time and prunes segments whose lower bound cannot
beat the current top results. The result is the same as that of an exhaustive search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide, explode_rows
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint

# Scores are rounded to this many decimals for comparison, so floating-point error cannot break ties.
SCORE_DECIMALS = 6


def find_underperforming_segments(
    cells: DataFrame,
    keys: Sequence[str],
    roots: Sequence[str],
    dimensions: Sequence[str],
    top: int,
) -> DataFrame:
    """Return the underperforming segments whose ``rank`` within ``keys`` is at most ``top``.

    ``cells`` has ``actual`` and ``expected`` for each combination of ``keys``, ``roots`` and
    ``dimensions``, none of which may be null. Every segment fixes the roots. Ties share a rank.
    """
    if top < 1:
        raise ValueError("at least one segment must be asked for")
    segment_keys = [*keys, *roots, "fixed"]
    values = F.array(*dimensions).cast("array<string>")
    all_nulls = F.array_repeat(F.lit(None).cast("string"), len(dimensions))
    frontier = cells.withColumns(
        {"values": values, "fixed": all_nulls, "next": F.lit(0)}
    )
    top_segments = []
    for depth in range(len(dimensions) + 1):
        scored = _scored(frontier := checkpoint(frontier), segment_keys)
        top_segments = [
            checkpoint(
                _rank_top_segments(union_by_name([*top_segments, scored]), keys, top)
            )
        ]
        if depth < len(dimensions):
            candidates = _prune_segments(scored, top_segments[0], keys, top)
            frontier = _expand_segments(
                frontier.join(candidates, segment_keys, "left_semi"), len(dimensions)
            )
    dimension_cols = [
        F.col("fixed")[index].alias(name) for index, name in enumerate(dimensions)
    ]
    return top_segments[0].select(
        *keys, *roots, *dimension_cols, "actual", "expected", "score", "rank"
    )


def _scored(cells: DataFrame, segment: Sequence[str]) -> DataFrame:
    shortfall = F.greatest(F.col("expected") - F.col("actual"), F.lit(0))
    return (
        cells.groupBy(*segment)
        .agg(
            F.sum("actual").alias("actual"),
            F.sum("expected").alias("expected"),
            (-F.sqrt(F.sum(safe_divide(shortfall * shortfall, "expected")))).alias(
                "bound"
            ),
        )
        .withColumn(
            "score",
            safe_divide(F.col("actual") - F.col("expected"), F.sqrt("expected")),
        )
    )


def _rounded_score() -> Column:
    return F.round("score", SCORE_DECIMALS)


def _rank_top_segments(segments: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """Keep the ``top`` ranks. Spark also applies the limit pre-shuffle, so the window stays small."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(_rounded_score()))
    return (
        segments.filter(_rounded_score() < 0)
        .withColumn("rank", rank)
        .filter(f"rank <= {top:d}")
    )


def _prune_segments(
    segments: DataFrame, top_segments: DataFrame, keys: Sequence[str], top: int
) -> DataFrame:
    cutoff_score = F.when(F.count("*") >= top, F.max(_rounded_score())).alias("to_beat")
    cutoffs = broadcast_if_small(top_segments.groupBy(*keys).agg(cutoff_score))
    threshold = F.coalesce("to_beat", F.lit(0)) + 10.0**-SCORE_DECIMALS
    return segments.join(cutoffs, list(keys), "left").filter(
        F.col("bound") <= threshold
    )


def _expand_segments(cells: DataFrame, num_dimensions: int) -> DataFrame:
    """Replicate each cell per child segment, which fixes one dimension after the last fixed one."""
    dimension_indices = explode_rows(
        {"place": index} for index in range(num_dimensions)
    )
    fixed = F.expr("transform(fixed, (value, at) -> if(at = place, values[at], value))")
    return (
        cells.select("*", dimension_indices)
        .filter("place >= next")
        .withColumns({"fixed": fixed, "next": F.col("place") + 1})
        .drop("place")
    )
