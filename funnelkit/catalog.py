"""Registry of all jobs by topic. A job takes a SparkSession and its input, and returns a DataFrame."""

from __future__ import annotations

from funnelkit.audits import (
    date_bounds,
    declines,
    error_cells,
    pasted_copies,
    ratio_references,
    reconciliation,
    records,
    recount,
    scorecards,
    spellings,
    weekly_blocks,
)
from funnelkit.forecasts import (
    business,
    close_probability,
    estimates,
    landing,
    landing_range,
    weekly_settings,
)
from funnelkit.funnel import staff
from funnelkit.jobs import (
    channel,
    daily_run,
    database_extracts,
    productivity,
    proposal_snapshots,
    proposals,
    scorecard_workbook,
    staging,
    staging_cache,
    weekly_kpis,
)
from funnelkit.plans import attainment, balancing, weekly
from funnelkit.reports import (
    calendars,
    cohort_curves,
    contacts,
    credit,
    pools,
    quarterly,
    scorecard,
    settings,
    weekly_views,
)
from funnelkit.sheets import (
    data_tabs,
    formula_drafts,
    org_tabs,
    publishing,
    ratio_repair,
    reading,
    scorecard_repair,
    typed,
    weekly_tab,
    writes,
)
from funnelkit.sources import export_ranges, exports
from funnelkit.streaming import (
    conversions,
    kpi_table,
    outreach_progress,
    people_set,
    workbooks,
)

JOBS_BY_TOPIC = {
    "Plan versus actual": (
        weekly.weekly_funnel_report,
        weekly.org_funnel_report,
        weekly.role_plan_vs_actual,
        attainment.plan_vs_actual,
        attainment.points_attainment,
        attainment.reconcile_unit_plans,
        balancing.balance_org_plans,
    ),
    "Daily jobs": (
        daily_run.run_daily,
        productivity.interview_cohorts,
        weekly_kpis.kpi_refresh,
        productivity.deal_unit_price,
        productivity.sales_productivity,
        channel.channel_candidates,
    ),
    "Loading": (
        staging.stage_funnel_extracts,
        staging_cache.refresh_staging,
        proposals.load_proposals,
        proposal_snapshots.compact_snapshot_store,
        database_extracts.land_database_query,
        database_extracts.copy_database_table,
        exports.ingest_exports,
        export_ranges.fetch_ranges,
    ),
    "Weekly and monthly views": (
        weekly_views.month_subtotals,
        weekly_views.active_week_average,
        weekly_views.role_weekly_daily_totals,
        weekly_views.route_conversion_rates,
        weekly_views.kpi_drilldown,
        pools.candidate_pool_balance,
        typed.ad_channel_metrics,
    ),
    "Quarterly views": (
        scorecard.productivity_scorecard,
        quarterly.scorecard_quarters_across,
        quarterly.compare_quarters,
        quarterly.funnel_yield,
        cohort_curves.cohort_conversion_curves,
        quarterly.volume_yield_decomposition,
        quarterly.kpis_by_income_band,
        settings.settings_person_grain,
        settings.settings_company_grain,
        settings.settings_by_origin_quarter,
        settings.company_development_report,
        pools.part_time_pool_report,
        settings.classify_sides,
        settings.custom_metrics,
    ),
    "Calendars": (
        calendars.label_reporting_periods,
        calendars.business_calendar,
        calendars.same_business_day_flags,
        calendars.per_business_day,
    ),
    "Records and credit": (
        staff.attach_staff_org,
        settings.attach_origin_interview,
        contacts.detect_renegotiation,
        contacts.renegotiation_due_list,
        contacts.outreach_response_attribution,
        proposals.proposal_status_history,
        credit.allocate_credit,
        credit.credited_points,
        credit.repeat_points,
    ),
    "Forecasts and estimates": (
        landing.landing_forecast,
        landing.landing_forecast_history,
        landing_range.landing_forecast_distribution,
        landing.grade_rate_backtest,
        close_probability.close_probability_model,
        close_probability.learned_landing_forecast,
        weekly_settings.weekly_settings_forecast,
        business.business_forecast_model,
        estimates.approx_outreach_reach,
        estimates.approx_stage_lead_times,
    ),
    "Why figures disagree": (
        reconciliation.reconcile_breakdown,
        reconciliation.reconcile_cutoffs,
        reconciliation.late_row_restatements,
        declines.diagnose_kpi_decline,
        declines.steepest_kpi_declines,
        records.audit_boundary_loss,
        records.audit_route_exclusivity,
        records.low_yield_matching_audit,
        spellings.audit_code_spellings,
    ),
    "Reading workbooks": (
        reading.sheet_range_read,
        reading.sheet_render_modes,
        reading.sheet_ranges_stack,
        reading.unpivot_weekly_report,
        typed.sheet_typed_ingest,
        typed.coerce_timestamps,
        typed.decode_serial_dates,
    ),
    "Writing and repairing workbooks": (
        writes.sheet_block_overwrite,
        writes.sheet_rows_append,
        writes.sheet_cell_patch,
        publishing.publish_scorecard_cells,
        weekly_tab.publish_weekly_report_tab,
        org_tabs.publish_org_report_tabs,
        data_tabs.publish_settings_tab,
        data_tabs.publish_scorecard_data_tabs,
        date_bounds.rewrite_inclusive_bounds,
        scorecard_repair.complete_scorecard_layout,
        scorecard_repair.backfill_scorecard_kpis,
        formula_drafts.draft_missing_formulas,
        ratio_repair.repair_ratio_references,
        scorecard_workbook.repair_scorecard_workbook,
    ),
    "Auditing workbooks": (
        date_bounds.audit_time_components,
        date_bounds.find_inclusive_bounds,
        date_bounds.inclusive_bound_impact,
        error_cells.audit_error_cells,
        error_cells.trace_error_origins,
        scorecards.missing_kpis,
        scorecards.audit_definition_drift,
        ratio_references.audit_ratio_references,
        weekly_blocks.audit_weekly_block_copies,
        scorecards.audit_report_shape,
        scorecards.reconcile_sheet_totals,
        recount.recount_scorecard_formulas,
        pasted_copies.reconcile_sheet_with_source,
    ),
    "Streaming": (
        kpi_table.follow_weekly_kpis,
        outreach_progress.follow_outreach_progress,
        conversions.follow_conversions,
        people_set.follow_people_set,
        workbooks.follow_sheet_writes,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
