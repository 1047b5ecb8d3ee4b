"""Questions and reports on a few hand-written rows, with answers worked out by hand, in their order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import quality
from ledgerlens.plans import questions as Q
from ledgerlens.plans import reports as R
from ledgerlens.schema import LEDGER_SCHEMA

# Made-up rows: a duplicate, NULLs, a zero cashback, an outlier, tied totals, missing months, two years.
ROWS = """
2023-01-01,Groceries,UPI,Dairy products,100.00,5.00,January
2023-01-02,Groceries,Cash,Meat and fish,50.00,7.50,January
2023-02-04,Food,Online,Pizza order,100.00,10.00,February
2023-02-04,Food,Online,Pizza order,100.00,10.00,February
2023-05-10,Bills,Netbanking,Water utility bill,300.00,15.00,May
2023-10-03,Healthcare,CardTransaction,Health insurance premium,120.00,0.00,October
2023-12-26,Entertainment,Cash,Movie theater ticket,20.00,3.00,December
2023-12-27,Transportation,UPI,Taxi fare,40.00,2.00,December
2023-12-31,Travel,Online,Flight,5000.00,500.00,December
2023-12-31,,Cash,Unknown,20.00,,December
2023-12-31,Food,UPI,Coffee at cafe,,,December
2024-01-15,Food,UPI,Bakery purchase,50.00,2.50,January
"""


def rows_of(text: str) -> list[tuple]:
    out = []
    for line in text.strip().split("\n"):
        day, category, mode, description, amount, cashback, month = (x or None for x in line.split(","))
        out.append((day and dt.date.fromisoformat(day), category, mode, description, amount and Decimal(amount), cashback and Decimal(cashback), month))
    return out


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(rows_of(ROWS), LEDGER_SCHEMA).cache()


def answers(df) -> list[tuple]:
    """Rows in order, decimals as plain numbers."""
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()]


def test_totals_in_order(ledger):
    got = answers(Q.category_totals(ledger))
    assert got[:6] == [("Travel", 5000), ("Bills", 300), ("Food", 250), ("Groceries", 150), ("Healthcare", 120), ("Transportation", 40)]
    assert set(got[6:]) == {(None, 20), ("Entertainment", 20)}
    assert answers(Q.payment_mode_totals(ledger)) == [("Online", 5200), ("Netbanking", 300), ("UPI", 190), ("CardTransaction", 120), ("Cash", 90)]
    assert answers(Q.total_cashback(ledger)) == [(555.0,)] and answers(Q.cashback_count(ledger)) == [(9,)]
    assert [r[5] for r in answers(Q.cashback_rows(ledger))] == [500, 15, 10, 10, 7.5, 5, 3, 2.5, 2]


def test_trend_priority_and_share(ledger):
    got = [(r[0], r[1], r[-1]) for r in answers(Q.spending_trend(ledger))]
    assert got == [("January", 200, "Stable"), ("February", 200, "Stable"), ("May", 300, "Increasing"), ("October", 120, "Decreasing"), ("December", 5080, "Increasing")]
    assert [r[0] for r in answers(Q.category_priority(ledger)) if "High Priority" in r] == ["Travel"]
    share = answers(Q.top_category_share(ledger))[0]
    assert share[:2] == ("Travel", 5000) and share[2] == pytest.approx(84.745763, abs=1e-6)
    assert answers(Q.average_spending(ledger))[0][0] == pytest.approx(5900 / 11)


def test_filters(ledger):
    assert (Q.large_transactions(ledger).count(), Q.weekend_rows(ledger).count(), Q.year_rows(ledger).count()) == (3, 6, 1)
    assert answers(Q.category_total(ledger)) == [(None,)]


def test_reports(ledger):
    assert answers(R.peak_month(ledger)) == [(2023, 12, 5080)]
    assert [r[:2] for r in answers(R.weekday_totals(ledger))] == [("Monday", 100), ("Tuesday", 140), ("Wednesday", 340), ("Saturday", 200), ("Sunday", 5120)]
    assert answers(R.category_month_total(ledger)) == [(300, "$300.00")]
    got = answers(R.date_range_totals(ledger))
    assert got == [("Travel", 5000), ("Transportation", 40), (None, 20), ("Food", None)]


def test_one_row_and_none(spark, ledger):
    one, none = ledger.limit(1), ledger.limit(0)
    assert answers(Q.spending_trend(one))[0][-1] == "Stable" and "Low Priority" in answers(Q.category_priority(one))[0]
    assert answers(Q.total_cashback(none)) == [(None,)] and answers(Q.cashback_count(none)) == [(0,)]
    assert answers(Q.category_totals(none)) == [] and answers(R.category_month_total(none)) == [(None, "$0.00")]


def test_other_spellings_and_negative_cashback(spark):
    rows = rows_of("2023-01-05,food,UPI,a,1.00,-2.00,Jan\n2023-01-05,Food,UPI,a,2.00,3.00,January\n2023-01-05,Food,UPI,a,4.00,0.00,")
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    assert [r[0] for r in answers(Q.month_name_totals(ledger))] == [None, "Jan", "January"]
    assert answers(Q.category_totals(ledger)) == [("Food", 6), ("food", 1)] and len(answers(Q.category_totals_ignore_case(ledger))) == 1
    assert answers(Q.total_cashback(ledger)) == [(1,)] and answers(R.cashback_earned(ledger))[0][0] == 3


def test_standard_descriptions_left_out(spark, ledger):
    terms = spark.createDataFrame([("Pizza order", "Food"), ("Burger", "Food"), ("Flight", "Food"), ("Flight home", "Travel"), ("Toy", "Gifts")], "description string, category string")
    assert answers(quality.unused_descriptions(ledger, terms)) == [("Food", "Burger", 4), ("Food", "Flight", 4), ("Gifts", "Toy", 0), ("Travel", "Flight home", 1)]
    got = {r[:2]: r[2:] for r in answers(quality.vocabulary_coverage(ledger, terms))}
    assert got["Food", "2023-02"] == (3, 1, pytest.approx(100 / 3)) and got["Travel", "2023-12"] == (1, 0, 0)
