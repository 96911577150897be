"""Join operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import all_not_null, zero_if_null
from funnelkit.operators.hot_keys import SALTS, HotKeys
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running


def broadcast_if_small(
    df: DataFrame, max_rows: int = 100_000, otherwise: str | None = None
) -> DataFrame:
    """Eagerly evaluate a narrow table and mark it for broadcast unless it exceeds ``max_rows``.

    Spark overestimates the size of join outputs and would otherwise shuffle the fact table. A table
    over the limit is returned unchanged, or with the join hint named by ``otherwise``.
    """
    collected = df.limit(max_rows + 1).toArrow()
    if collected.num_rows > max_rows:
        return df.hint(otherwise) if otherwise else df
    return F.broadcast(df.sparkSession.createDataFrame(collected, df.schema))


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
    both_large: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``facts``, including null.

    Fact rows with a hot key are salted by a hash of ``spread_by``. Only the rows of ``other`` with
    those keys are replicated, so other keys add no overhead. Spark decides whether ``other`` is
    small enough to broadcast, unless ``both_large`` disables broadcasting for both sides. If
    ``hot`` is omitted, ``facts`` is sampled eagerly.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot = HotKeys(facts, on) if hot is None else hot

    def join_on_keys(
        left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return left.join(right.hint("merge") if both_large else right, list(keys), how)

    if not hot:
        return join_on_keys(facts, other, on)
    salted = hot.with_salts(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.col(SALTS))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SALTS) - 1))
    replicated = hot.with_salts(other).withColumn("_salt", all_salts)
    return join_on_keys(salted, replicated, [*on, "_salt"]).drop("_salt", SALTS)


def salted_semi_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``other``, using :func:`salted_join`."""
    return salted_join(
        df, other.select(*on).distinct(), on, spread_by=spread_by, hot=hot
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    history_order: Sequence[str],
) -> DataFrame:
    """Join each probe row to the latest history row with the same key at or before its time.

    ``history_order`` lists the history's time column followed by its tie-breakers, with the highest
    values taking precedence. The result has the probe columns, ``found`` (a struct of the history's
    non-key columns, or null) and ``found_count`` (the number of history rows at or before the
    probe). Null keys and times never match.

    Both sides are unioned into one timeline and scanned once, which avoids join fan-out. The
    timeline is sampled first, so checkpoint any input that is expensive to compute.
    """
    history_time = history_order[0]
    value_cols = [
        name for name in history.columns if name not in (*keys, *history_order)
    ]
    history_events = history.filter(all_not_null(*keys, history_time)).select(
        *keys,
        F.col(history_time).alias("_at"),
        F.lit(False).alias("_is_probe"),
        F.struct(*history_order, *value_cols).alias("found"),
    )
    can_match = all_not_null(*keys, probe_time)
    probe_events = probes.filter(can_match).withColumns(
        {"_at": F.col(probe_time), "_is_probe": F.lit(True)}
    )
    timeline = running(
        # The hash tie-breaker lets rows with identical timestamps be split into chunks.
        union_by_name([probe_events, history_events]).withColumn(
            "_tie", F.xxhash64(*probes.columns, "found")
        ),
        keys,
        ["_at", "_is_probe", "_tie"],
        sums={"found_count": F.when(~F.col("_is_probe"), 1)},
        maxima={"found": F.col("found")},
    )
    return union_by_name(
        [timeline.filter("_is_probe"), probes.filter(~can_match)]
    ).select(*probes.columns, "found", zero_if_null("found_count").alias("found_count"))
