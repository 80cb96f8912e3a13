"""Registry of jobs that can be run by name."""

from cuadre.plans.audits import claims, links, reconciliation, staff_numbers
from cuadre.plans.chat import answers, guard, preview, screening
from cuadre.plans.closing import cleanup, month_end
from cuadre.plans.closing import landing as table_landing
from cuadre.plans.expenses import dataloads, lines, sketches
from cuadre.plans.expenses import summaries as expense_summaries
from cuadre.plans.ledger import balances, settlement, statements
from cuadre.plans.models import categories, forecast, rejection, segments
from cuadre.plans.staff import contracts, establishment, organization, workforce
from cuadre.plans.treasury import deposits
from cuadre.plans.treasury import summaries as deposit_summaries
from cuadre.plans.workorders import inspection, lineage, loads
from cuadre.plans.workorders import landing as sheet_landing
from cuadre.sources import reports
from cuadre.streaming import jobs as streams

_JOBS = (
    statements.account_statement,
    statements.account_statement_search,
    statements.account_statement_by_line,
    statements.account_statement_by_status,
    statements.account_statement_posted,
    statements.statement_totals,
    balances.balance_at_cutoff,
    balances.balance_at_cutoff_deduplicated,
    balances.ledger_employee_names,
    balances.month_end_balances,
    settlement.advance_expense_matching,
    settlement.advance_aging,
    deposits.deposit_contract_list,
    deposits.deposits_simple,
    deposits.deposits_with_levy,
    deposits.deposits_marked_for_payment,
    deposit_summaries.posted_deposits_per_employee,
    deposit_summaries.deposits_per_area,
    deposit_summaries.deposits_last_month,
    deposit_summaries.top_deposit_employees,
    lines.expense_lines_report,
    lines.expense_lines_short,
    dataloads.work_order_cost_detail,
    dataloads.work_order_cost_summary,
    dataloads.work_order_cost_refresh,
    dataloads.monthly_dataload,
    dataloads.monthly_dataload_for_period,
    expense_summaries.reports_per_month,
    expense_summaries.expense_total_per_employee,
    expense_summaries.expense_report_trend,
    expense_summaries.reports_over_threshold,
    expense_summaries.top_expenses_by_category,
    expense_summaries.expense_pivot,
    expense_summaries.cost_center_subtotals,
    expense_summaries.work_order_spend_vs_contract,
    sketches.approx_expense_quantiles,
    sketches.approx_distinct_travellers,
    sketches.approx_frequent_cost_objects,
    establishment.establishment_report,
    establishment.establishment_active,
    establishment.establishment_history,
    contracts.current_contract,
    contracts.hr_expiry_notices,
    contracts.report_contract_in_force,
    contracts.retired_employees_with_balance,
    workforce.monthly_headcount,
    workforce.payroll_cost_by_area,
    organization.reporting_chain,
    organization.manager_balance_rollup,
    organization.employee_record_clusters,
    sheet_landing.sheet_file_landing,
    loads.work_order_primary_load,
    loads.service_order_mapping,
    loads.work_order_master_load,
    loads.work_order_master_upsert,
    inspection.sheet_header_check,
    inspection.sheet_column_names,
    inspection.sheet_amount_audit,
    inspection.work_order_sheet_profile,
    inspection.work_order_status_counts,
    inspection.work_order_snapshot_diff,
    lineage.work_order_lineage,
    reconciliation.ledger_document_reconciliation,
    reconciliation.report_total_vs_lines,
    links.link_integrity_audit,
    staff_numbers.staff_number_audit,
    claims.duplicate_expense_claims,
    claims.expense_outliers,
    table_landing.erp_table_landing,
    month_end.month_end_close,
    cleanup.superseded_edition_cleanup,
    answers.ask,
    answers.erp_chat_answer,
    answers.chat_question_answers,
    guard.guarded_sql,
    screening.sql_guard_verdicts,
    preview.result_json_preview,
    rejection.report_rejection_model,
    categories.expense_category_model,
    forecast.deposit_demand_forecast,
    segments.traveller_segments,
    streams.stream_ledger_landing,
    streams.stream_employee_balances,
    streams.stream_daily_ledger_totals,
    streams.stream_deposit_levy,
    streams.stream_work_order_costs,
    streams.stream_new_service_orders,
    reports.export_csv,
)

JOBS = {job.__name__: job for job in _JOBS}
