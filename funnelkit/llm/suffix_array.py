"""A distributed suffix array with longest common prefixes, from built-in functions only.

Suffixes are sorted by prefix doubling, and leave the loop once they are told apart (Dementiev et
al., 2008). Common prefixes come from the irreducible ones (Kärkkäinen et al., 2009).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import integer_divide, zero_if_null
from funnelkit.llm.runtime import stored
from funnelkit.llm.skew import (
    join_salted_groups,
    salted,
    collect_salt_mask,
    with_preceding_aggregate,
)
from funnelkit.operators.records import union_by_name

_POSITION_KEYS = ["doc_id", "place"]


def build_suffix_array(symbols: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Sort the suffixes of sequences that are given as one row per ``doc_id`` and ``place``.

    Rows with equal ``identity`` columns hold the same symbol. No repeat contains a symbol that
    occurs once, so such a symbol starts no suffix and ends a *stretch*, as a gap in the places and
    the end of a document do. Every other row is returned with its further columns and:

    - ``symbol``, a number that gives the symbols their order;
    - ``end``, the place after its stretch;
    - ``rank``, its suffix's position in the suffix array, from 0;
    - ``lcp``, how many leading symbols that suffix shares with the one ranked before it.
    """
    further = [
        name for name in symbols.columns if name not in (*_POSITION_KEYS, *identity)
    ]
    block_size = math.isqrt(symbols.count()) + 1
    ranked = _rank_by_prefix_doubling(
        _rank_by_first_symbol(symbols, identity, block_size), block_size
    )
    return _with_lcp(ranked).select(
        *_POSITION_KEYS, *further, "symbol", "end", "rank", "lcp"
    )


def _rank_by_first_symbol(
    symbols: DataFrame, identity: Sequence[str], block_size: int
) -> DataFrame:
    """A suffix's ``rank`` counts those known to be smaller, and ``size`` those tied with it."""
    spread = salted(symbols, *_POSITION_KEYS)
    groups = with_preceding_aggregate(
        spread.groupBy(*identity)
        .agg(F.count("*").alias("size"), collect_salt_mask())
        .filter("size > 1"),
        "rank",
        F.sum,
        F.col("size"),
        keys=[],
        block=F.pmod(F.xxhash64(*identity), F.lit(block_size)),
        order=identity,
    ).withColumn("rank", zero_if_null("rank"))
    in_document = Window.partitionBy("doc_id").orderBy("place")
    stretch = Window.partitionBy("doc_id", "stretch")
    return (
        join_salted_groups(spread, groups, identity)
        .withColumn("stretch", F.col("place") - F.row_number().over(in_document))
        .withColumn("end_marker", -1 - F.monotonically_increasing_id())
        .withColumns(
            {
                "end": F.max("place").over(stretch) + 1,
                "end_marker": F.min("end_marker").over(stretch),
                "symbol": F.col("rank"),
                "symbol_before": F.lag("rank").over(stretch.orderBy("place")),
                "split_at": F.lit(0),
            }
        )
        .drop("stretch", *identity)
    )


def _rank_by_prefix_doubling(suffixes: DataFrame, block_size: int) -> DataFrame:
    """Break ties by the rank of the suffix ``depth`` places on, for a depth of 1, 2, 4 and so on.

    ``split_at`` records the depth at which a suffix parted from the one ranked before it.
    """
    stretch = Window.partitionBy("doc_id", "end")
    settled, depth = [], 1
    while True:
        ahead = F.lead("rank", depth).over(stretch.orderBy("place"))
        suffixes = stored(
            suffixes.withColumns(
                {
                    "next": F.coalesce(ahead, "end_marker"),
                    "in_use": F.max("size").over(stretch) > 1,
                }
            )
        )
        largest = suffixes.agg(F.max("size")).first()[0] or 1
        if largest == 1:
            return union_by_name([*settled, suffixes])
        settled.append(suffixes.filter("NOT in_use"))
        parts = [
            suffixes.filter("in_use AND size = 1"),
            _split_small_ties(suffixes.filter(F.col("size").between(2, block_size))),
        ]
        if largest > block_size:
            parts.append(
                _split_large_ties(
                    suffixes.filter(F.col("size") > block_size), block_size
                )
            )
        moved = {
            "rank": F.col("rank") + zero_if_null("smaller"),
            "split_at": F.when(F.col("smaller") > 0, depth).otherwise(
                F.col("split_at")
            ),
        }
        suffixes = union_by_name(parts).withColumns(moved).drop("smaller")
        depth = 2 * depth


def _split_small_ties(tied: DataFrame) -> DataFrame:
    in_order = Window.partitionBy("rank").orderBy("next")
    smaller = F.rank().over(in_order) - 1
    return tied.withColumns(
        {"smaller": smaller, "size": F.count("*").over(in_order) - smaller}
    )


def _split_large_ties(tied: DataFrame, block_size: int) -> DataFrame:
    spread = salted(tied.drop("size"), *_POSITION_KEYS)
    groups = with_preceding_aggregate(
        spread.groupBy("rank", "next").agg(
            F.count("*").alias("size"), collect_salt_mask()
        ),
        "smaller",
        F.sum,
        F.col("size"),
        keys=["rank"],
        block=integer_divide("next", block_size),
        order=["next"],
    )
    return join_salted_groups(spread, groups, ["rank", "next"])


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add ``lcp``, which lies between ``split_at`` and twice that, exclusive.

    If a suffix and its neighbour follow the same symbol, its value is that of the place before,
    less one. Only the others are compared symbol by symbol, which takes O(n log n) in all.
    """
    neighbours = suffixes.selectExpr(
        "rank + 1 AS rank",
        "doc_id AS other_id",
        "place AS other_place",
        "end - place AS other_length",
        "symbol_before AS other_before",
    )
    probes = (
        suffixes.filter("split_at > 1")
        .join(neighbours, "rank")
        .filter("(symbol_before = other_before) IS NOT TRUE")
        .withColumn(
            "most", F.expr("least(2 * split_at - 1, end - place, other_length)")
        )
        .withColumn("lcp", F.explode(F.sequence("split_at", "most")))
        .select(*_POSITION_KEYS, "other_id", "other_place", "most", "lcp")
    )
    for name, doc_id, place in (
        ("own", *_POSITION_KEYS),
        ("other", "other_id", "other_place"),
    ):
        symbols = suffixes.selectExpr(
            "doc_id AS at_id", "place AS at", f"symbol AS {name}"
        )
        is_there = F.expr(f"at_id = {doc_id} AND at = {place} + lcp")
        probes = probes.join(symbols, is_there, "left").drop("at_id", "at")
    stops = probes.filter("lcp = most OR own != other")
    compared = stops.groupBy(_POSITION_KEYS).agg(F.min("lcp").alias("lcp"))
    known = suffixes.withColumn(
        "lcp", F.when(F.col("split_at") <= 1, F.col("split_at"))
    )
    reach = F.max(F.expr("place + lcp")).over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    return (
        union_by_name([known, compared])
        .withColumn("lcp", reach - F.col("place"))
        .filter("rank IS NOT NULL")
    )
