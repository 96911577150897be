"""Detect skewed keys with too many rows for one task, and sample range boundaries to split them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from funnelkit.functions.columns import typed_literal, search_sorted

# Session config: a key with more rows than this threshold is split across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.funnelkit.hotKeyRows"
SALTS = "_salts"
CHUNK = "_chunk"

_DEFAULT_HOT_KEY_ROWS = 50_000
# A key outside the 1,000 most frequent holds under 0.1% of the rows and is not treated as hot.
_MAX_HOT_KEYS = 1_000
_MAX_SPLITS = 4_096
# Number of sampled rows and of range boundaries per task's worth of rows.
_SAMPLES_PER_TASK = 50
_BOUNDARIES_PER_TASK = 4


class HotKeys:
    """The hot values of ``keys`` in ``rows``, including null. Falsy if there are none.

    With ``order``, range boundaries are sampled from the hot rows' values in those columns. This
    works for any distribution, even if all rows share one timestamp, provided that ``order`` ends
    in a tie-breaker. Where splitting is expensive, ``tolerance`` multiplies the number of rows
    allowed per task.

    The constructor runs a small job over a sample of these columns, so pass a materialized table
    rather than one that is expensive to compute. The sample affects only the performance of
    operators, never their results.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        tolerance: int = 1,
    ) -> None:
        spark = rows.sparkSession
        rows_per_task = tolerance * int(
            spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
        )
        fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        self._aliases = {key: f"_hot_{key}" for key in keys}
        top_keys = (
            rows.select(
                *[F.col(key).alias(alias) for key, alias in self._aliases.items()]
            )
            .sample(fraction=fraction, seed=0)
            .groupBy(*self._aliases.values())
            .agg(F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_tasks"))
            .filter("_tasks > 1")
            .orderBy(F.desc("_tasks"))
            .limit(_MAX_HOT_KEYS)
        )
        # Collect to the driver so that both sides of a join and all task retries see the same keys.
        collected = top_keys.toArrow()
        self._table = (
            spark.createDataFrame(collected, top_keys.schema)
            if collected.num_rows
            else None
        )
        self._cut_type = (
            ArrayType(rows.select(*order).schema) if self and order else None
        )
        self._cuts: list[dict] = []
        if self._cut_type:
            num_tasks = sum(collected["_tasks"].to_pylist())
            # Target slightly below the limit, since the sample size varies.
            boundaries_per_task = min(
                _BOUNDARIES_PER_TASK, 0.9 * _MAX_SPLITS / num_tasks
            )
            self._cuts = self._sample_cuts(
                rows, order, min(1.0, boundaries_per_task / rows_per_task)
            )

    def __bool__(self) -> bool:
        return self._table is not None

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._joined(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._joined(rows, "left_anti")

    def with_salts(self, rows: DataFrame) -> DataFrame:
        """Add :data:`SALTS`: the number of salt buckets for the row's key, 1 unless it is hot."""
        num_salts = F.least(F.coalesce("_tasks", F.lit(1)), F.lit(_MAX_SPLITS))
        return self._joined(rows, "left").select(*rows.columns, num_salts.alias(SALTS))

    def with_chunks(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add :data:`CHUNK`: a range index that is non-decreasing in ``order``, null unless hot.

        The leading columns of ``order`` must have the same types as the sampled boundary columns.
        """
        boundaries = F.sort_array(typed_literal(self._cuts, self._cut_type))
        sort_key = F.struct(*order[: len(self._cut_type.elementType)])
        chunk = F.when(
            F.col(SALTS) > 1, search_sorted(boundaries, len(self._cuts), sort_key)
        )
        return self.with_salts(rows).withColumn(CHUNK, chunk).drop(SALTS)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in self._aliases.items()
        ]
        return rows.join(F.broadcast(self._table), conditions, how)

    def _sample_cuts(
        self, rows: DataFrame, order: Sequence[str], fraction: float
    ) -> list[dict]:
        sample = rows.select(*self._aliases, *order).sample(fraction=fraction, seed=1)
        return (
            self.among(sample).select(*order).limit(_MAX_SPLITS).toArrow().to_pylist()
        )
