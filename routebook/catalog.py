"""Registry of the jobs available from the CLI."""

from __future__ import annotations

from routebook.models.lapse import lapse_risk_model
from routebook.models.scores import adjusted_territory_scores
from routebook.models.segments import customer_segments
from routebook.models.themes import free_text_reason_themes
from routebook.models.visits import (
    expected_cases_model,
    route_volume_forecast,
    unserved_risk_model,
)
from routebook.plans.branches.loading import (
    csv_quarantine,
    load_calendar_workbooks,
    load_invoice_files,
    load_stop_files,
    load_survey_files,
    load_territory_workbooks,
)
from routebook.plans.branches.worksheets import (
    branch_preflight,
    branch_worksheets,
    worksheets_from_branch_folders,
)
from routebook.plans.customers.activity import (
    customer_coverage,
    customer_last_sale,
    dormant_customers,
)
from routebook.plans.customers.habits import (
    better_visit_day,
    buying_cadence,
    customer_volume_classes,
)
from routebook.plans.daily.corrections import corrected_outcomes
from routebook.plans.daily.follow_up import follow_up_list, worksheet_rule_audit
from routebook.plans.daily.from_files import worksheet_from_files
from routebook.plans.daily.landing import land_exports_by_day
from routebook.plans.daily.makeups import makeup_visit_plan
from routebook.plans.daily.profile import approx_input_profile
from routebook.plans.daily.summaries import lookback_sensitivity, outcome_rollup
from routebook.plans.daily.worksheet import (
    lookback_extract,
    stop_worksheet,
    worksheet_export,
)
from routebook.plans.history.backfill import worksheet_backfill
from routebook.plans.history.transitions import (
    long_run_outcome_shares,
    outcome_transitions,
)
from routebook.plans.history.trends import (
    customer_service_card,
    retention_after_misses,
    territory_weekly_service,
)
from routebook.plans.history.upsert import worksheet_history_upsert
from routebook.plans.invoices.anomalies import (
    misdated_invoices,
    quantity_outliers,
    reversed_sales,
)
from routebook.plans.invoices.estimates import (
    approx_lookback_buyers,
    approx_order_size_quantiles,
)
from routebook.plans.invoices.gaps import invoice_number_gaps
from routebook.plans.invoices.ledger import invoice_ledger_merge, resent_invoice_impact
from routebook.plans.invoices.volumes import daily_net_cases, region_daily_volume
from routebook.plans.reasons.conflicts import survey_sale_conflicts
from routebook.plans.reasons.mistyped import mistyped_survey_customers
from routebook.plans.reasons.wording import reason_breakdown, reason_spelling_map
from routebook.plans.schedule.audits import schedule_audit, territory_lookup_audit
from routebook.plans.schedule.balance import route_load, route_rebalance
from routebook.plans.schedule.call_lists import due_stops, run_day_slots
from routebook.plans.schedule.overlap import territory_overlap_groups
from routebook.plans.visits.log import service_cube, survey_callback_sample, visit_log
from routebook.plans.visits.timing import (
    late_invoice_restatements,
    makeup_delay,
    off_schedule_sales,
)
from routebook.plans.visits.unserved import (
    abandoned_routes,
    lost_cases_estimate,
    standstill_days,
    unserved_streaks,
)
from routebook.streaming.intake import stream_file_intake, stream_invoice_dedup
from routebook.streaming.progress import stream_route_progress
from routebook.streaming.recovery import stream_survey_recovery
from routebook.streaming.spells import stream_buying_spells
from routebook.streaming.totals import stream_arrival_monitor, stream_region_lookback
from routebook.streaming.worksheet import stream_worksheet

JOBS_BY_SUBJECT = {
    "The daily worksheet": (
        stop_worksheet,
        worksheet_export,
        lookback_extract,
        worksheet_from_files,
        outcome_rollup,
        lookback_sensitivity,
        follow_up_list,
        makeup_visit_plan,
        worksheet_rule_audit,
        corrected_outcomes,
        approx_input_profile,
        land_exports_by_day,
    ),
    "Branches": (
        branch_preflight,
        branch_worksheets,
        worksheets_from_branch_folders,
        load_stop_files,
        load_invoice_files,
        load_survey_files,
        load_calendar_workbooks,
        load_territory_workbooks,
        csv_quarantine,
    ),
    "Past worksheets": (
        worksheet_backfill,
        worksheet_history_upsert,
        territory_weekly_service,
        customer_service_card,
        retention_after_misses,
        outcome_transitions,
        long_run_outcome_shares,
    ),
    "Visits": (
        visit_log,
        service_cube,
        survey_callback_sample,
        unserved_streaks,
        abandoned_routes,
        standstill_days,
        lost_cases_estimate,
        late_invoice_restatements,
        makeup_delay,
        off_schedule_sales,
    ),
    "The schedule": (
        run_day_slots,
        due_stops,
        schedule_audit,
        territory_lookup_audit,
        route_load,
        route_rebalance,
        territory_overlap_groups,
    ),
    "Customers": (
        customer_last_sale,
        dormant_customers,
        customer_coverage,
        buying_cadence,
        better_visit_day,
        customer_volume_classes,
    ),
    "Invoices": (
        daily_net_cases,
        region_daily_volume,
        invoice_ledger_merge,
        resent_invoice_impact,
        reversed_sales,
        misdated_invoices,
        invoice_number_gaps,
        quantity_outliers,
        approx_lookback_buyers,
        approx_order_size_quantiles,
    ),
    "No-sale reasons": (
        reason_breakdown,
        reason_spelling_map,
        survey_sale_conflicts,
        mistyped_survey_customers,
    ),
    "Streams": (
        stream_worksheet,
        stream_file_intake,
        stream_invoice_dedup,
        stream_route_progress,
        stream_region_lookback,
        stream_arrival_monitor,
        stream_buying_spells,
        stream_survey_recovery,
    ),
    "Models": (
        unserved_risk_model,
        expected_cases_model,
        route_volume_forecast,
        lapse_risk_model,
        customer_segments,
        adjusted_territory_scores,
        free_text_reason_themes,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
