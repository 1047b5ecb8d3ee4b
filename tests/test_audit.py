"""Audited ledgers and samples of them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import audit, sampling
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_matches_sql_and_keeps_every_row(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    ledger, vocabulary, rates = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("expenses", "category_vocabulary", "cashback_rates"))
    sound, doubtful = audit.store_audited(ledger, vocabulary, rates, f"{scratch_dir}/audit")
    assert_same_rows(audit.audit_summary(doubtful).collect(), duck_rows(data_dir, audit.AUDIT_LEDGER_SQL))
    every = doubtful.selectExpr(*LEDGER_COLUMNS, "explode(sequence(1L, row_count)) AS n").drop("n").union(sound)
    assert every.exceptAll(ledger).isEmpty() and ledger.exceptAll(every).isEmpty()
    assert sound.count() == sound.distinct().count()


def test_rules_by_hand(spark, scratch_dir):
    # Made-up rows, each breaking the rules named beside it.
    day, D = dt.date(2023, 1, 5), Decimal
    rows = [
        ((day, "Food", "UPI", "Lunch", D(100), D(5), "January"), []),
        ((day, "Food", "UPI", "Lunch", D(100), D(5), "January"), ["repeated"]),
        ((day, "Food", "upi", "lunch", D(1), D(0), "Jan"), ["description", "payment_mode", "month"]),
        ((None, "Food", "UPI", "Lunch", D(10), None, "May"), ["missing_value", "cashback"]),
        ((None, "Food", "UPI", "Lunch", D(10), None, "May"), ["missing_value", "cashback", "repeated"]),
    ]
    terms = spark.createDataFrame([("Lunch", "Food")], "description string, category string")
    rates = spark.createDataFrame([("UPI", D("0.05"))], "payment_mode string, rate decimal(5,4)")
    sound, doubtful = audit.store_audited(spark.createDataFrame([r for r, _ in rows], LEDGER_SCHEMA), terms, rates, f"{scratch_dir}/audit")
    assert [tuple(r) for r in sound.collect()] == [rows[0][0]]
    assert sorted((r.rules, r.row_count) for r in doubtful.collect()) == sorted((rules, 1) for _, rules in rows[1:])
    summary = {r.rule: tuple(r)[1:] for r in audit.audit_summary(doubtful).collect()}
    assert summary["any"] == (4, D(121)) and summary["repeated"] == (2, D(110)) and summary["payment_mode"] == (1, D(1))
    empty = audit.store_audited(spark.createDataFrame([], LEDGER_SCHEMA), terms, rates, f"{scratch_dir}/empty")[1]
    assert {tuple(r)[1:] for r in audit.audit_summary(empty).collect()} == {(0, None)}


def test_estimates_hold_true_totals(spark, small_dir):
    ledger = spark.read.parquet(f"{small_dir}/expenses.parquet").where("date is not null and amount_paid is not null")
    true = {r[0]: (float(r[1]), float(r[2])) for r in ledger.selectExpr("date_format(date, 'yyyy-MM') AS m", "amount_paid").groupBy("m").agg({"*": "count", "amount_paid": "sum"}).selectExpr("m", "`sum(amount_paid)`", "`count(1)`").collect()}
    held = total = 0
    for seed in range(6):
        rows = sampling.estimate_totals(sampling.priority_sample(ledger.repartition(seed + 1), 1500, seed), ledger).collect()
        assert sum(r.sampled_rows for r in rows) == 1500 and len(rows) == len(true)
        held += sum(r.low <= true[r.year_month][0] <= r.high for r in rows)
        total += len(rows)
    assert held >= 0.9 * total
    again = [sampling.priority_sample(ledger.repartition(n), 200, 5).orderBy(*LEDGER_COLUMNS).collect() for n in (1, 7)]
    assert again[0] == again[1]
    whole = sampling.estimate_totals(sampling.priority_sample(ledger), ledger).collect()
    assert all(abs(r.estimated_total - true[r.year_month][0]) < 1e-6 and r.low == r.high and r.sampled_rows == true[r.year_month][1] for r in whole)
