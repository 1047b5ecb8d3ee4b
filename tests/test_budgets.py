"""Budget overrun report against its DuckDB twin and a hand-made tracker."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import budgets
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_overruns_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tracker = spark.read.parquet(f"{data_dir}/budget_tracker.parquet")
    got = budgets.budget_overruns(tracker).collect()
    assert_same_rows(got, duck_rows(data_dir, budgets.BUDGET_OVERRUNS_SQL))
    # Largest overrun first; double sums that tie may differ in their last bits.
    totals = [r.total_overrun for r in got if r.total_overrun is not None]
    assert all(a >= b - 1e-9 * max(1.0, abs(b)) for a, b in zip(totals, totals[1:]))
    assert all(r.total_overrun is None for r in got[len(totals):])


def test_overruns_hand_made(spark):
    # Made-up tracker entries: a whole-row copy, a NaN amount, a NULL budget and a NULL date.
    d = dt.date(2024, 3, 5)
    rows = [
        (1, d, "Food", 120.0, Decimal("100.00")),
        (1, d, "Food", 120.0, Decimal("100.00")),
        (2, d, "Food", 80.0, Decimal("100.00")),
        (3, d, "Food", float("nan"), Decimal("10.00")),
        (4, d, "Food", 50.0, None),
        (5, None, "Food", 30.0, Decimal("10.00")),
    ]
    df = spark.createDataFrame(rows, "entry_id bigint, date date, category string, amount double, budget decimal(12,2)")
    got = [tuple(r) for r in budgets.budget_overruns(df).collect()]
    assert got == [
        ("Food", None, 1, 1, 1, 20.0, 1.0),
        ("Food", "2024-03", 4, 2, 1, 20.0, 0.5),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_forecast_and_alignment_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ledger = spark.read.parquet(f"{data_dir}/expenses.parquet")
    tracker = spark.read.parquet(f"{data_dir}/budget_tracker.parquet")
    got = budgets.spending_forecast_baseline(ledger).collect()
    assert_same_rows(got, duck_rows(data_dir, budgets.SPENDING_FORECAST_BASELINE_SQL), ordered=True)
    got = budgets.budget_category_alignment(tracker, ledger).collect()
    assert_same_rows(got, duck_rows(data_dir, budgets.BUDGET_CATEGORY_ALIGNMENT_SQL), ordered=True, rel=1e-9)


def test_forecast_uses_the_latest_three_months(spark):
    from ledgerlens.schema import LEDGER_SCHEMA

    # Made-up rows: four months of Food, the oldest of which must not count; a December rollover.
    def row(y, m, amount):
        return (dt.date(y, m, 10), "Food", "UPI", "Lunch", Decimal(amount), Decimal("0.00"), None)

    rows = [row(2023, 9, "1000.00"), row(2023, 10, "10.00"), row(2023, 11, "20.00"), row(2023, 12, "60.00")]
    got = budgets.spending_forecast_baseline(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("Food", "2023-12", "2024-01", 3, 30.0, 20.0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_budget_vs_actual_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ledger = spark.read.parquet(f"{data_dir}/expenses.parquet")
    tracker = spark.read.parquet(f"{data_dir}/budget_tracker.parquet")
    got = budgets.budget_vs_actual(tracker, ledger).collect()
    assert_same_rows(got, duck_rows(data_dir, budgets.BUDGET_VS_ACTUAL_SQL), ordered=True)
