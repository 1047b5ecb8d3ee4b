"""Cashback and vocabulary checks against their DuckDB twins and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens import queries
from ledgerlens.operators import cashback, quality
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("apply_cashback", cashback.APPLY_CASHBACK_SQL),
    ("cashback_mismatches", cashback.CASHBACK_MISMATCHES_SQL),
    ("unknown_modes", cashback.UNKNOWN_MODES_SQL),
    ("cashback_rate_drift", cashback.CASHBACK_RATE_DRIFT_SQL),
    ("vocabulary_violations", quality.VOCABULARY_VIOLATIONS_SQL),
    ("vocabulary_coverage", quality.VOCABULARY_COVERAGE_SQL),
    ("unused_descriptions", quality.UNUSED_DESCRIPTIONS_SQL),
    ("category_cashback_efficiency", cashback.CATEGORY_CASHBACK_EFFICIENCY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_check_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    got = getattr(queries, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_rows(data_dir, sql))


def _ledger(spark, rows):
    schema = (
        "date date, category string, payment_mode string, description string, "
        "amount_paid decimal(12,2), cashback decimal(12,2), month string"
    )
    return spark.createDataFrame(rows, schema)


def test_rounding_and_unknown_modes(spark):
    rates = spark.createDataFrame(
        [("Cash", Decimal("0.1500")), ("UPI", Decimal("0.0500"))], "payment_mode string, rate decimal(5,4)"
    )
    d = dt.date(2023, 1, 1)
    # Made-up rows: a half-cent tie, a refund, an unknown spelling and a NULL mode.
    ledger = _ledger(
        spark,
        [
            (d, "Food", "Cash", "x", Decimal("10.10"), Decimal("1.51"), "January"),
            (d, "Food", "UPI", "x", Decimal("-10.10"), Decimal("-0.51"), "January"),
            (d, "Food", " UPI", "x", Decimal("20.00"), Decimal("1.00"), "January"),
            (d, "Food", None, "x", Decimal("20.00"), None, "January"),
        ],
    )
    out = [r.cashback for r in cashback.apply_cashback(ledger, rates).collect()]
    assert out == [Decimal("1.52"), Decimal("-0.51"), Decimal("0.00"), Decimal("0.00")]
    mism = cashback.cashback_mismatches(ledger, rates).collect()
    assert [r.expected_cashback for r in mism] == [Decimal("1.52")]
    unknown = {r.payment_mode: r.row_count for r in cashback.unknown_modes(ledger, rates).collect()}
    assert unknown == {" UPI": 1, None: 1}
    with pytest.raises(Exception):
        cashback.apply_cashback(ledger, rates, default_rate=None).collect()


def test_vocabulary(spark):
    vocab = spark.createDataFrame([("Taxi fare", "Transportation")], "description string, category string")
    d = dt.date(2023, 1, 1)
    ledger = _ledger(
        spark,
        [
            (d, "Transportation", "UPI", "Taxi fare", Decimal("1"), None, "January"),
            (d, "Food", "UPI", "Taxi fare", Decimal("1"), None, "January"),
            (d, "Food", "UPI", "taxi fare", Decimal("1"), None, "January"),
            (d, None, "UPI", "Taxi fare", Decimal("1"), None, "January"),
        ],
    )
    got = [(r.description, r.expected_category) for r in quality.vocabulary_violations(ledger, vocab).collect()]
    assert sorted(got, key=str) == sorted([("Taxi fare", "Transportation"), ("taxi fare", None)], key=str)


def test_rate_drift_shows_a_missed_rate_change(spark):
    rates = spark.createDataFrame([("UPI", Decimal("0.0500"))], "payment_mode string, rate decimal(5,4)")
    # Made-up rows: UPI paid 5% in January and 10% in February; Cash has no listed rate.
    ledger = _ledger(
        spark,
        [
            (dt.date(2023, 1, 3), "Food", "UPI", "Lunch", Decimal("100.00"), Decimal("5.00"), "January"),
            (dt.date(2023, 2, 3), "Food", "UPI", "Lunch", Decimal("100.00"), Decimal("10.00"), "February"),
            (dt.date(2023, 2, 4), "Food", "UPI", "Lunch", Decimal("50.00"), None, "February"),
            (dt.date(2023, 2, 5), "Food", "Cash", "Tea", Decimal("0.00"), Decimal("0.00"), "February"),
        ],
    )
    got = {(r.payment_mode, r.year_month): r for r in cashback.cashback_rate_drift(ledger, rates).collect()}
    assert got[("UPI", "2023-01")].drift == 0.0
    assert abs(got[("UPI", "2023-02")].drift - 0.05) < 1e-12 and got[("UPI", "2023-02")].transactions == 1
    cash = got[("Cash", "2023-02")]
    assert cash.effective_rate is None and cash.table_rate is None and cash.drift is None
