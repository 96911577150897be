"""Agent lookups against the manually maintained staff list, using the first entry per agent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import min_struct, fill_blank, explode_rows
from funnelkit.funnel.codes import UNASSIGNED
from funnelkit.operators.joins import broadcast_if_small, salted_join
from funnelkit.operators.metrics import ALL
from funnelkit.operators.sizing import estimate_task_count
from funnelkit.sources.tables import ROW_TAG, Tables, with_row_tags

ORG_COLUMNS = ("role", "team", "section")


def deduplicate_staff(staff: DataFrame, *columns: str) -> DataFrame:
    """Return each agent's lowest ``staff_row`` and its ``columns``, keeping any missing values."""
    first_entry = min_struct("staff_row", *columns)
    return (
        staff.groupBy("agent_id")
        .agg(first_entry.alias("entry"))
        .select("agent_id", "entry.*")
    )


def has_role_prefix(prefixes: Sequence[str]) -> Column:
    """Return a predicate for staff entries whose role starts with one of ``prefixes``."""
    return F.exists(
        F.lit(list(prefixes)), lambda prefix: F.col("role").startswith(prefix)
    )


def with_org_units(
    agent_metrics: DataFrame, staff: DataFrame, *units: str
) -> DataFrame:
    """Add the agent's role, team or section to metrics already aggregated by agent.

    Null agents, unlisted agents and blank units are kept and labeled as unassigned. Large inputs use
    a hash join, so each task holds only staff entries in memory and avoids sorting wide metric rows.
    """
    lookup = deduplicate_staff(staff, *units).drop("staff_row")
    if estimate_task_count(agent_metrics) > 1:
        lookup = broadcast_if_small(lookup, otherwise="shuffle_hash")
    return agent_metrics.join(lookup, "agent_id", "left").withColumns(
        _fill_unassigned(*units)
    )


def explode_org_levels(metrics: DataFrame, staff: DataFrame) -> DataFrame:
    """Explode each agent row into team, section and company rows with ``level`` and ``unit``."""
    units = {"team": F.col("team"), "section": F.col("section"), "company": ALL}
    levels = explode_rows(
        {"level": level, "unit": unit} for level, unit in units.items()
    )
    return with_org_units(metrics, staff, "team", "section").select(
        *metrics.columns, levels
    )


def attach_staff_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each outreach row with the sender's name, role, team and section.

    The join preserves the row count; ``listed`` indicates whether the sender is in the staff list.
    """
    tables = Tables(spark, data_dir)
    outreach = with_row_tags(tables["outreach"])
    lookup = deduplicate_staff(tables["staff"], "short_name", *ORG_COLUMNS)
    return (
        salted_join(outreach, lookup, ["agent_id"], "left", spread_by=[ROW_TAG])
        .withColumns(
            {"listed": F.col("staff_row").isNotNull(), **_fill_unassigned(*ORG_COLUMNS)}
        )
        .select(
            "outreach_id",
            "agent_id",
            "created_at",
            "listed",
            "short_name",
            *ORG_COLUMNS,
        )
    )


def _fill_unassigned(*units: str) -> dict[str, Column]:
    return {unit: fill_blank(unit, UNASSIGNED) for unit in units}
