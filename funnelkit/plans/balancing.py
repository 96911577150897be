"""Reconcile separate person, team, section and company plans into one consistent plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import fill_blank, all_not_null
from funnelkit.funnel.codes import UNASSIGNED
from funnelkit.funnel.staff import deduplicate_staff, with_org_units
from funnelkit.operators.hierarchy import reconcile_hierarchy, check_hierarchy_totals
from funnelkit.operators.joins import salted_join
from funnelkit.operators.metrics import ALL
from funnelkit.session import checkpoint
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

BALANCED_TABLE = "balanced_plans"
LEVELS = ("person", "team", "section", "company")

_PLAN_KEYS = ["plan_year", "period_label", "kpi"]
_TOLERANCE = 1e-9


def get_plans_by_level(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the plans for each of the :data:`LEVELS`, with the ``path`` from owner to company.

    A team listed under several sections gets the section of its first member by ``staff_row``.
    """
    members = deduplicate_staff(tables["staff"], "team", "section")
    members = checkpoint(members.withColumn("team", fill_blank("team", UNASSIGNED)))
    teams = (
        members.filter(F.col("team") != UNASSIGNED)
        .groupBy("team")
        .agg(F.min_by("section", "staff_row").alias("section"))
    )
    staff = salted_join(
        members.drop("section"), teams, ["team"], "left", spread_by=["agent_id"]
    )
    plans = tables["kpi_plans"].filter(all_not_null(*_PLAN_KEYS, "plan_value"))

    def sum_plans(level: str, *owner_cols: str) -> DataFrame:
        level_plans = plans.filter(F.col("owner_level") == level).withColumnRenamed(
            "unit", level
        )
        return level_plans.groupBy(*_PLAN_KEYS, *owner_cols).agg(
            F.sum("plan_value").alias("stated")
        )

    plans_by_level = [
        with_org_units(
            sum_plans("person", "agent_id").filter(all_not_null("agent_id")),
            staff,
            "team",
            "section",
        ),
        sum_plans("team", "team").join(teams, "team", "left"),
        sum_plans("section", "section"),
        sum_plans("company"),
    ]
    unit_cols = [fill_blank(unit, UNASSIGNED) for unit in ("team", "section")]
    path_cols = [F.col("agent_id").cast("string"), *unit_cols, F.lit(ALL)]
    return [
        df.select(*_PLAN_KEYS, F.array(path_cols[height:]).alias("path"), "stated")
        for height, df in enumerate(plans_by_level)
    ]


def balance_org_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile plans across all levels with a least-squares adjustment to the stated values.

    Each period and KPI is balanced independently. Consistent plans are unchanged, and a unit
    without a plan gets its members' sum. Balanced values may be fractional or negative. The table
    is stored once every parent has been validated against its children.
    """
    nodes = reconcile_hierarchy(get_plans_by_level(Tables(spark, data_dir)), _PLAN_KEYS)
    balanced = F.when(F.abs("balanced") < _TOLERANCE, 0.0).otherwise(F.col("balanced"))
    balanced_plans = nodes.select(
        *_PLAN_KEYS,
        F.lit(list(LEVELS))[F.col("height")].alias("owner_level"),
        F.col("path")[0].alias("owner"),
        "stated",
        balanced.alias("balanced"),
        "path",
    )
    stored = Store(spark, out_dir).replace(
        BALANCED_TABLE,
        balanced_plans,
        check=lambda df: check_hierarchy_totals(df, _PLAN_KEYS),
    )
    return stored.drop("path")
