"""Publish the weekly workbook with person, team, section and company tabs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.errors import OutputValidationError
from funnelkit.functions.columns import total
from funnelkit.funnel.kpis import WEEKLY_KPIS
from funnelkit.funnel.staff import explode_org_levels
from funnelkit.operators.metrics import ALL
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.plans.weekly import (
    restrict_to_weeks,
    compute_agent_counts,
    role_counts,
    roll_up_to_units,
)
from funnelkit.session import checkpoint
from funnelkit.sheets.publishing import publish_tabs
from funnelkit.sheets.reading import unpivot_weekly_cells
from funnelkit.sheets.weekly_tab import PERSON_TAB, WeeklyLayout, build_person_blocks
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

TEAM_TAB, SECTION_TAB, COMPANY_TAB = UNIT_TABS = (
    "weekly_team",
    "weekly_section",
    "weekly_company",
)

# The person tab has one more label column than the others.
_FIRST_COLUMNS = {PERSON_TAB: 7, **dict.fromkeys(UNIT_TABS, 6)}


def publish_org_report_tabs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    quarter: date = date(2026, 7, 1),
    book_id: int = 1,
) -> DataFrame:
    """Publish a quarter's weekly team, section, company and person reports as one workbook.

    The company tab has an overall block followed by one block per role. All four tabs are built
    from a single scan of the extracts and overwrite their existing cells. The org unit tabs are
    read back by header, and the job fails unless the team, section and role totals each match the
    company total. Returns the cells of the org unit tabs.
    """
    tables = Tables(spark, data_dir)
    layout = WeeklyLayout(tables["report_periods"], quarter)
    tables = restrict_to_weeks(tables, layout.weeks)
    agent_counts = checkpoint(compute_agent_counts(tables))
    unit_blocks, unit_counts = _build_unit_blocks_and_counts(tables, agent_counts)
    person_counts = agent_counts.withColumns(
        {"sheet": F.lit(PERSON_TAB), "owner": F.col("agent_id").cast("string")}
    )
    blocks = union_by_name(
        [unit_blocks, build_person_blocks(tables["staff"], PERSON_TAB)]
    )
    cells = layout.cells(
        blocks, union_by_name([unit_counts, person_counts]), _FIRST_COLUMNS
    )
    published_cells = publish_tabs(Store(spark, out_dir), cells, book_id, UNIT_TABS)
    check_unit_totals(published_cells, layout)
    return published_cells.selectExpr(
        "sheet", "row_no", "col_no", "formatted", "double(raw) AS amount"
    )


def check_unit_totals(cells: DataFrame, layout: WeeklyLayout) -> None:
    """Validate that team, section and role actuals each sum to the company total."""
    sheet = F.col("sheet")
    is_first_block = layout.position() == 1
    level_filters = {
        "company": (sheet == COMPANY_TAB) & is_first_block,
        "roles": (sheet == COMPANY_TAB) & ~is_first_block,
        "sections": sheet == SECTION_TAB,
        "teams": sheet == TEAM_TAB,
    }
    level_totals = (
        unpivot_weekly_cells(cells)
        .filter(
            (F.col("measure") == "actual")
            & F.col("kpi").isin([kpi.name for kpi in WEEKLY_KPIS])
        )
        .groupBy("week_label", "kpi")
        .agg(
            *[
                total("amount", condition).alias(level)
                for level, condition in level_filters.items()
            ]
        )
    )
    if mismatch := level_totals.filter(
        F.least(*level_filters) != F.greatest(*level_filters)
    ).first():
        raise OutputValidationError(
            f"the published tabs do not add up: {mismatch.asDict()}"
        )


def _build_unit_blocks_and_counts(
    tables: Mapping[str, DataFrame], agent_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the org unit blocks and counts. A role's ``owner`` always sorts after the company's."""
    unit_columns = {
        "sheet": F.concat(F.lit("weekly_"), "level"),
        "owner": F.col("unit"),
        "name": F.col("unit"),
    }
    role_columns = {
        "sheet": F.lit(COMPANY_TAB),
        "owner": F.concat(F.lit("role "), "role"),
        "name": F.col("role"),
    }
    counts_by_role = (
        role_counts(agent_counts, tables["staff"])
        .filter("NOT is_total")
        .withColumns(role_columns)
    )
    counts = checkpoint(
        union_by_name(
            [
                roll_up_to_units(agent_counts, tables).withColumns(unit_columns),
                counts_by_role,
            ]
        )
    )
    company = agent_counts.sparkSession.range(1).selectExpr(
        "'company' AS level", f"'{ALL}' AS unit"
    )
    org_units = union_by_name(
        [
            explode_org_levels(tables["staff"].select("agent_id"), tables["staff"]),
            company,
        ]
    )
    owners = checkpoint(
        union_by_name([org_units.withColumns(unit_columns), counts])
        .select(*unit_columns)
        .distinct()
    )
    return running(owners, ["sheet"], ["owner"], sums={"position": F.lit(1)}), counts
