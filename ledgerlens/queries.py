"""Named queries over a data folder.

Each function takes a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`) and returns the lazy result DataFrame of one
named query, with the defaults of that query. The logic lives in
`ledgerlens.plans`, `ledgerlens.operators`, `ledgerlens.sources` and
`ledgerlens.streaming`; these functions only bind tables to it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit, cashback, cleaning, generate, profiling, quality, reconcile, sampling, series, sketches, spelling, suggestions
from ledgerlens.plans import budgets, dashboard
from ledgerlens.plans import profile as P
from ledgerlens.plans import questions as Q
from ledgerlens.plans import reports as R
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import catalog, csv_files, export_calendar, export_reports, exports, tables

log = logging.getLogger(__name__)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.expenses(spark, data_dir)


# --- ledger questions -------------------------------------------------------


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_totals(_ledger(spark, data_dir))


def payment_mode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.payment_mode_totals(_ledger(spark, data_dir))


def total_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.total_cashback(_ledger(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_categories(_ledger(spark, data_dir))


def category_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_by_mode(_ledger(spark, data_dir))


def cashback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cashback_rows(_ledger(spark, data_dir))


def month_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.month_name_totals(_ledger(spark, data_dir))


def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_month_totals(_ledger(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.recurring_payments(_ledger(spark, data_dir))


def recurring_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.recurring_descriptions(_ledger(spark, data_dir))


def month_name_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.month_name_cashback(_ledger(spark, data_dir))


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.spending_trend(_ledger(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_trend(_ledger(spark, data_dir))


def category_month_trend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_month_trend_share(_ledger(spark, data_dir))


def category_month_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_month_anomalies(_ledger(spark, data_dir))


def description_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.description_price_changes(_ledger(spark, data_dir))


def late_posting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_posting_summary(_ledger(spark, data_dir))


def typical_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.typical_costs(_ledger(spark, data_dir))


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.weekend_split(_ledger(spark, data_dir))


def category_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_priority(_ledger(spark, data_dir))


def top_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_category_share(_ledger(spark, data_dir))


def category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_rows(_ledger(spark, data_dir))


def highest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.highest_transaction(_ledger(spark, data_dir))


def lowest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.lowest_transaction(_ledger(spark, data_dir))


def average_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.average_spending(_ledger(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_counts(_ledger(spark, data_dir))


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.large_transactions(_ledger(spark, data_dir))


def category_mode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_mode_totals(_ledger(spark, data_dir))


def weekend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.weekend_rows(_ledger(spark, data_dir))


def payment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.payment_modes(_ledger(spark, data_dir))


def category_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_cashback(_ledger(spark, data_dir))


def month_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.month_name_rows(_ledger(spark, data_dir))


def year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.year_rows(_ledger(spark, data_dir))


def category_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_total(_ledger(spark, data_dir))


def cashback_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cashback_count(_ledger(spark, data_dir))


def category_totals_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_totals_ignore_case(_ledger(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.head_rows(_ledger(spark, data_dir))


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.tail_rows(_ledger(spark, data_dir))


def distinct_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distinct_ledger(_ledger(spark, data_dir))


def month_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.month_mismatch_rows(_ledger(spark, data_dir))


# --- dashboard reports --------------------------------------------------------


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_month_matrix(_ledger(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_totals(_ledger(spark, data_dir))


def payment_mode_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mode_shares(_ledger(spark, data_dir))


def cashback_earned(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cashback_earned(_ledger(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_month(_ledger(spark, data_dir))


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_totals(_ledger(spark, data_dir))


def average_spent_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.average_spent_metric(_ledger(spark, data_dir))


def category_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_year_month(_ledger(spark, data_dir))


def mode_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mode_month_totals(_ledger(spark, data_dir))


def mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mode_counts(_ledger(spark, data_dir))


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_average(_ledger(spark, data_dir))


def mode_cashback_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mode_cashback_shares(_ledger(spark, data_dir))


def category_month_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_month_total(_ledger(spark, data_dir))


def date_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.date_range_totals(_ledger(spark, data_dir))


def food_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.food_by_month(_ledger(spark, data_dir))


def entertainment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.entertainment_by_month(_ledger(spark, data_dir))


def category_with_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_with_cashback(_ledger(spark, data_dir))


def category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_average(_ledger(spark, data_dir))


def top_categories_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_categories_in_month(_ledger(spark, data_dir))


def month_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_category_totals(_ledger(spark, data_dir))


def category_mode_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_mode_matrix(_ledger(spark, data_dir))


def mode_average_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mode_average_cashback(_ledger(spark, data_dir))


def monthly_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_cashback(_ledger(spark, data_dir))


def payment_mode_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mode_shift(_ledger(spark, data_dir))


def iso_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.iso_week_totals(_ledger(spark, data_dir))


def payment_mode_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mode_by_weekday(_ledger(spark, data_dir))


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_seasonality(_ledger(spark, data_dir))


def category_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_daily_totals(_ledger(spark, data_dir))


# --- statistical profile -------------------------------------------------------


def _tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.budget_tracker(spark, data_dir)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_shape(_tracker(spark, data_dir))


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_kinds(_tracker(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(_tracker(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_categorical(_tracker(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(_tracker(spark, data_dir))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram_bins(_tracker(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.density_curve(_tracker(spark, data_dir))


def pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_bins(_tracker(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(_tracker(spark, data_dir))


def z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.z_scores(_tracker(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.outlier_counts(_tracker(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_stats(_tracker(spark, data_dir))


def box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_fliers(_tracker(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(_tracker(spark, data_dir))


def null_share_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_share_by_range(_tracker(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_count(_tracker(spark, data_dir))


def variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.variability(_tracker(spark, data_dir))


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.budget_variance(_tracker(spark, data_dir))


def budget_variance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.budget_variance_histogram(_tracker(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_series(_tracker(spark, data_dir))


def category_mean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_mean_dedup(_tracker(spark, data_dir))


def category_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_box_stats(_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_amount_quantiles(_ledger(spark, data_dir))


def budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_overruns(_tracker(spark, data_dir))


def spending_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.spending_forecast_baseline(_ledger(spark, data_dir))


def budget_category_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_category_alignment(_tracker(spark, data_dir), _ledger(spark, data_dir))


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_vs_actual(_tracker(spark, data_dir), _ledger(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of the budget tracker and of the ledger as one long table."""
    tracker = P.profile_summary(_tracker(spark, data_dir), "budget_tracker", measures=["amount", "budget"], actual="amount", budget="budget")
    ledger = P.profile_summary(_ledger(spark, data_dir), "expenses", measures=["amount_paid", "cashback"])
    return tracker.unionByName(ledger)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all dashboard reports in the database `ledgerlens_dashboard`; one row per report."""
    return dashboard.refresh_dashboard(_ledger(spark, data_dir), "ledgerlens_dashboard", f"{checkpoint_dir(spark)}/dashboard")


def category_year_month_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_year_month_view(_ledger(spark, data_dir))


def mode_month_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mode_month_totals_view(_ledger(spark, data_dir))


def category_mode_matrix_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_mode_matrix_view(_ledger(spark, data_dir))


def category_daily_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_daily_totals_view(_ledger(spark, data_dir))


def description_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.description_spend_concentration(_ledger(spark, data_dir))


def category_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_box_fliers(_ledger(spark, data_dir))


def budget_variance_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.budget_variance_density(_tracker(spark, data_dir))


# --- cashback and vocabulary checks ------------------------------------------------


def apply_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashback.apply_cashback(_ledger(spark, data_dir), tables.cashback_rates(spark, data_dir))


def cashback_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashback.cashback_mismatches(
        _ledger(spark, data_dir), tables.cashback_rates(spark, data_dir)
    )


def unknown_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashback.unknown_modes(_ledger(spark, data_dir), tables.cashback_rates(spark, data_dir))


def cashback_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashback.cashback_rate_drift(_ledger(spark, data_dir), tables.cashback_rates(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vocabulary_coverage(_ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir))


def unused_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unused_descriptions(_ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir))


def category_cashback_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashback.category_cashback_efficiency(_ledger(spark, data_dir))


def vocabulary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vocabulary_violations(
        _ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir)
    )


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ledger(
        _ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir), tables.cashback_rates(spark, data_dir)
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested categories; how often such suggestions are right goes to the log."""
    for row in category_suggestion_accuracy(spark, data_dir).collect():
        log.info("suggested categories on rows kept out of learning: %s", row.asDict())
    return suggestions.suggest_categories(_ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir))


def category_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggestions.suggestion_accuracy(_ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir))


def match_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.match_descriptions(_ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir))


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sound and doubtful rows go to a new folder; what each rule found is returned."""
    _, doubtful = audit.store_audited(
        _ledger(spark, data_dir), tables.category_vocabulary(spark, data_dir), tables.cashback_rates(spark, data_dir), _scratch(spark, "audit")
    )
    return audit.audit_summary(doubtful)


def reconcile_budget_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile_budget_entries(tables.budget_tracker(spark, data_dir), _ledger(spark, data_dir))


def spending_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.spending_shifts(_ledger(spark, data_dir))


def forecast_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.forecast_spending(_ledger(spark, data_dir))


def distinct_descriptions_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_descriptions_by_period(_ledger(spark, data_dir))


def sample_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return sampling.estimate_totals(sampling.priority_sample(ledger), ledger)


def spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.spending_cube(_ledger(spark, data_dir))


def category_month_matrix_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_month_view(_ledger(spark, data_dir))


# --- sources and sinks -----------------------------------------------------------------


def _scratch(spark: SparkSession, kind: str) -> str:
    """A new folder for this run under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}/{uuid.uuid4().hex}"


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest exports into a new partitioned table; its rows with their line_id."""
    folder = _scratch(spark, "tables")
    table = f"exports_{uuid.uuid4().hex[:12]}"
    exports.load_exports_into_table(
        tables.expense_exports(spark, data_dir),
        table,
        database="ledgerlens",
        location=f"{folder}/{table}",
        database_location=f"{folder}/ledgerlens.db",
    )
    return catalog.read_ledger_table(spark, table, "ledgerlens").drop("year_month")


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_calendar.missing_exports(tables.expense_exports(spark, data_dir))


def export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_calendar.export_lag(tables.expense_exports(spark, data_dir))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_reports.export_changes(tables.expense_exports(spark, data_dir))


def ledger_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_reports.ledger_statements(tables.expense_exports(spark, data_dir))


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_reports.double_payments(tables.expense_exports(spark, data_dir))


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_reports.categories_bought_together(tables.expense_exports(spark, data_dir))


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.quarantine_export_lines(tables.expense_exports(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.quarantine_summary(tables.expense_exports(spark, data_dir))


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_history(tables.expense_exports(spark, data_dir))


def export_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to a new folder under the checkpoint folder; one row per file."""
    return csv_files.export_monthly_csv(_ledger(spark, data_dir), _scratch(spark, "csv-exports"))


def load_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger twice in overwrite mode into a new partitioned table; its content."""
    folder = _scratch(spark, "tables")
    table = f"ledger_{uuid.uuid4().hex[:12]}"
    for _ in range(2):
        catalog.write_ledger_table(
            _ledger(spark, data_dir),
            table,
            mode="overwrite",
            database="ledgerlens",
            location=f"{folder}/{table}",
            database_location=f"{folder}/ledgerlens.db",
        )
    return catalog.read_ledger_table(spark, table, "ledgerlens")


def generate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.generate_ledger(
        spark, tables.category_vocabulary(spark, data_dir), tables.cashback_rates(spark, data_dir)
    )
