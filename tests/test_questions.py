"""Ledger questions against their DuckDB twins, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from ledgerlens import queries
from ledgerlens.plans import questions as Q
from tests.compare import assert_same_rows, duck_rows

# (query, SQL twin, whether the row order is part of the result)
CASES = [
    ("category_totals", Q.CATEGORY_TOTALS_SQL, False),
    ("payment_mode_totals", Q.PAYMENT_MODE_TOTALS_SQL, False),
    ("total_cashback", Q.TOTAL_CASHBACK_SQL, True),
    ("top_categories", Q.TOP_CATEGORIES_SQL, True),
    ("category_by_mode", Q.CATEGORY_BY_MODE_SQL, False),
    ("cashback_rows", Q.CASHBACK_ROWS_SQL, False),
    ("month_name_totals", Q.MONTH_NAME_TOTALS_SQL, True),
    ("category_month_totals", Q.CATEGORY_MONTH_TOTALS_SQL, False),
    ("recurring_payments", Q.RECURRING_PAYMENTS_SQL, False),
    ("recurring_descriptions", Q.RECURRING_DESCRIPTIONS_SQL, True),
    ("month_name_cashback", Q.MONTH_NAME_CASHBACK_SQL, True),
    ("spending_trend", Q.SPENDING_TREND_SQL, True),
    ("category_trend", Q.CATEGORY_TREND_SQL, True),
    ("category_month_trend_share", Q.CATEGORY_MONTH_TREND_SHARE_SQL, True),
    ("category_month_anomalies", Q.CATEGORY_MONTH_ANOMALIES_SQL, True),
    ("description_price_changes", Q.DESCRIPTION_PRICE_CHANGES_SQL, True),
    ("typical_costs", Q.TYPICAL_COSTS_SQL, False),
    ("weekend_split", Q.WEEKEND_SPLIT_SQL, True),
    ("category_priority", Q.CATEGORY_PRIORITY_SQL, False),
    ("top_category_share", Q.TOP_CATEGORY_SHARE_SQL, True),
    ("category_rows", Q.CATEGORY_ROWS_SQL, False),
    ("highest_transaction", Q.HIGHEST_TRANSACTION_SQL, True),
    ("lowest_transaction", Q.LOWEST_TRANSACTION_SQL, True),
    ("average_spending", Q.AVERAGE_SPENDING_SQL, True),
    ("category_counts", Q.CATEGORY_COUNTS_SQL, False),
    ("large_transactions", Q.LARGE_TRANSACTIONS_SQL, False),
    ("category_mode_totals", Q.CATEGORY_MODE_TOTALS_SQL, False),
    ("weekend_rows", Q.WEEKEND_ROWS_SQL, False),
    ("payment_modes", Q.PAYMENT_MODES_SQL, False),
    ("category_cashback", Q.CATEGORY_CASHBACK_SQL, False),
    ("month_name_rows", Q.MONTH_NAME_ROWS_SQL, False),
    ("year_rows", Q.YEAR_ROWS_SQL, False),
    ("category_total", Q.CATEGORY_TOTAL_SQL, True),
    ("cashback_count", Q.CASHBACK_COUNT_SQL, True),
    ("category_totals_ignore_case", Q.CATEGORY_TOTALS_IGNORE_CASE_SQL, False),
    ("head_rows", Q.HEAD_ROWS_SQL, True),
    ("tail_rows", Q.TAIL_ROWS_SQL, True),
    ("distinct_ledger", Q.DISTINCT_LEDGER_SQL, False),
    ("month_mismatch_rows", Q.MONTH_MISMATCH_ROWS_SQL, False),
    ("late_posting_summary", Q.LATE_POSTING_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_question_matches_sql(spark, request, folder, name, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    got = getattr(queries, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_rows(data_dir, sql), ordered=ordered)


def test_recurring_descriptions_runs(spark):
    import datetime as dt
    from decimal import Decimal

    from ledgerlens.schema import LEDGER_SCHEMA

    # Made-up rows: a gym fee every month except April, a rent across a year end, a one-off.
    def row(y, m, desc, amount):
        return (dt.date(y, m, 3), "Bills", "UPI", desc, Decimal(amount), Decimal("0.00"), None)

    rows = [row(2023, m, "Gym", "30.00") for m in (1, 2, 3, 5, 6, 7, 8)]
    rows += [row(2023, 11, "Rent", "700.00"), row(2023, 12, "Rent", "700.00"), row(2024, 1, "Rent", "710.00")]
    rows += [row(2023, 12, "Rent", "5.00"), row(2023, 6, "Sofa", "400.00")]
    got = [tuple(r) for r in Q.recurring_descriptions(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()]
    assert [(r[0], r[1], r[2], r[3], r[4], str(r[5])) for r in got] == [
        ("Gym", "2023-05", "2023-08", 4, 4, "120.00"),
        ("Gym", "2023-01", "2023-03", 3, 3, "90.00"),
        ("Rent", "2023-11", "2024-01", 3, 4, "2115.00"),
    ]
    assert got[0][7] == 0.0
