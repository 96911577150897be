"""Poisson binomial distribution: successes in independent trials with unequal probabilities.

Trials with the same probability form a binomial distribution, and the distribution of a sum is the
convolution of its components. Convolution is associative, so partial distributions are built in
parallel and then merged. Tails that are negligible in double precision are truncated, which keeps
the distribution of ``n`` trials at about ``sqrt(n)`` values. No sampling or approximating
distribution is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from funnelkit.session import add_package_to_worker_path

# Added to the CDF so that floating-point error cannot shift a quantile at an exact tie.
_TOLERANCE = 1e-9
_PARTS_PER_GROUP = 1024
_DISTRIBUTION_TYPE = (
    "struct<trials: long, mean: double, lowest: long, masses: array<double>>"
)


class Distribution(NamedTuple):
    """A probability mass function where ``masses[i]`` is P(successes = ``lowest + i``)."""

    trials: int
    mean: float
    lowest: int
    masses: Sequence[float]

    @classmethod
    def binomial(cls, trials: int, chance: float) -> Distribution:
        """Build a binomial PMF from ratios of consecutive terms, which are stable at any size."""
        if not 0 < chance < 1:
            return cls(0, trials * chance, round(trials * chance), np.ones(1))
        lower, upper = _support_bounds(trials, trials * chance)
        successes = np.arange(max(lower, 0), min(upper, trials))
        ratios = (trials - successes) / (successes + 1) * (chance / (1 - chance))
        log_masses = np.concatenate([[0], np.cumsum(np.log(ratios))])
        masses = np.exp(log_masses - log_masses.max())
        return cls(trials, trials * chance, max(lower, 0), masses / masses.sum())

    @classmethod
    def of_sum(cls, parts: Sequence[Distribution]) -> Distribution:
        """Convolve the distributions by divide and conquer, using the FFT for near-linear time."""
        if len(parts) == 1:
            return parts[0]
        first = cls.of_sum(parts[::2])
        second = cls.of_sum(parts[1::2])
        trials = first.trials + second.trials
        mean = first.mean + second.mean
        start = first.lowest + second.lowest
        size = len(first.masses) + len(second.masses) - 1
        spectrum = np.fft.rfft(first.masses, size + 1) * np.fft.rfft(
            second.masses, size + 1
        )
        lower, upper = (
            min(max(bound - start, 0), size) for bound in _support_bounds(trials, mean)
        )
        masses = np.fft.irfft(spectrum, size + 1)[lower:upper].clip(0)
        return cls(trials, mean, start + lower, masses / masses.sum())

    def quantiles(self, levels: Sequence[float]) -> tuple[list[int], float]:
        """Return the quantiles at ascending ``levels`` and the probability mass they span."""
        indices = np.searchsorted(np.cumsum(self.masses) + _TOLERANCE, levels)
        interval_probability = min(
            math.fsum(self.masses[indices[0] : indices[-1] + 1]), 1.0
        )
        return (self.lowest + indices).tolist(), interval_probability


def compute_success_quantiles(
    trials: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Return each group's success count ``quantiles`` and the ``interval_probability`` they span.

    Each input row holds a number of ``trials`` and their success ``chance``; a null chance is 0.
    """
    if (
        not levels
        or list(levels) != sorted(set(levels))
        or not 0 < levels[0] <= levels[-1] < 1
    ):
        raise ValueError("quantiles must ascend, above 0 and below 1")
    add_package_to_worker_path(trials.sparkSession)

    def convolve_binomials(binomials: Iterable[dict]) -> tuple:
        return Distribution.of_sum(
            [Distribution.binomial(**params) for params in binomials]
        )

    def compute_quantiles(parts: Iterable[dict]) -> tuple:
        return Distribution.of_sum([Distribution(**part) for part in parts]).quantiles(
            levels
        )

    result_type = "struct<quantiles: array<long>, interval_probability: double>"
    return (
        trials.withColumn(
            "chance", F.coalesce(F.col("chance").cast("double"), F.lit(0.0))
        )
        .groupBy(*keys, "chance")
        .agg(F.sum("trials").alias("trials"))
        .groupBy(*keys, F.pmod(F.xxhash64("chance"), F.lit(_PARTS_PER_GROUP)))
        .agg(F.sort_array(F.collect_list(F.struct("chance", "trials"))).alias("items"))
        .select(
            *keys, _apply_to_items(convolve_binomials, _DISTRIBUTION_TYPE).alias("part")
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("part")).alias("items"))
        .select(*keys, _apply_to_items(compute_quantiles, result_type).alias("found"))
        .select(*keys, "found.*")
    )


def _apply_to_items(func: Callable[[list[dict]], tuple], return_type: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_per_group(groups: pa.Array) -> pa.Array:
        return pa.array([tuple(func(items.as_py())) for items in groups], arrow_type)

    return apply_per_group("items")


def _support_bounds(trials: int, mean: float) -> tuple[int, int]:
    """Return bounds that exclude less than 1e-21 of the mass, by Hoeffding's inequality."""
    half_width = 5 * math.sqrt(trials) + 1
    return math.floor(mean - half_width), math.ceil(mean + half_width)
