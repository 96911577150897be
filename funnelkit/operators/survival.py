"""Survival analysis for right-censored time-to-event data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(
    subjects: DataFrame, keys: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute the product-limit estimate (Kaplan and Meier, 1958) per group and observed duration.

    A subject that has not converted is *censored*: it is ``at_risk`` up to its duration and is
    excluded afterwards. Subjects are counted before the shuffle, so the window holds one row
    per duration; measure durations in whole units, such as days.
    """
    duration_window = Window.partitionBy(*keys).orderBy(duration_col)
    num_removed = F.col("converted") + F.col("censored")
    group_size = F.sum(num_removed).over(Window.partitionBy(*keys))
    survival_prob = F.product(1 - F.col("converted") / F.col("at_risk")).over(
        duration_window
    )
    return (
        subjects.groupBy(*keys, duration_col)
        .agg(
            F.count_if(event_col).alias("converted"),
            F.count_if(~F.col(event_col)).alias("censored"),
        )
        .withColumn(
            "at_risk",
            group_size - F.sum(num_removed).over(duration_window) + num_removed,
        )
        .select(*keys, duration_col, "at_risk", "converted", "censored")
        .withColumn("conversion_rate", 1 - survival_prob)
    )
