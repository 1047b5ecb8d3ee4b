"""The stored dashboard tables."""

from __future__ import annotations

import datetime as dt
import uuid

from ledgerlens.plans import dashboard
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA


def test_refresh_stores_and_replaces_every_report(spark, small_dir, scratch_dir):
    ledger = spark.read.parquet(f"{small_dir}/expenses.parquet")
    database = f"dashboard_{uuid.uuid4().hex}"
    first = dashboard.refresh_dashboard(ledger, database, f"{scratch_dir}/tables").collect()
    assert [r.report for r in first] == list(dashboard.REPORTS) and len(first) == 27
    rows = {r.report: r for r in first}
    spent = ledger.selectExpr("sum(amount_paid)").first()[0]
    assert rows["payment_mode_shares"].row_count == ledger.select("payment_mode").distinct().count()
    assert rows["category_box_stats"].total is None and rows["monthly_totals"].total == spent
    empty = dashboard.refresh_dashboard(ledger.limit(0), database, f"{scratch_dir}/tables").collect()
    assert len(empty) == 27 and spark.table(f"{database}.mode_counts").count() == 0
    again = dashboard.refresh_dashboard(ledger, database, f"{scratch_dir}/tables").collect()
    assert again == first and spark.table(f"{database}.mode_counts").count() == rows["mode_counts"].row_count


# Made-up transactions: repeated rows, missing values, and cashback that is zero, negative or missing.
ROWS = [
    (day, category, mode, None, amount, cashback, None)
    for day in (None, dt.date(2023, 5, 1), dt.date(2023, 12, 30), dt.date(2024, 1, 2))
    for category in (None, "", "Food", "Bills", "Entertainment")
    for mode, amount, cashback in (
        ("UPI", "10.10", "1.00"), ("UPI", "10.10", "1.00"), ("UPI", "0.07", "0.00"), ("UPI", None, "2.50"),
        ("Cash", "99.99", "-3.00"), ("Cash", "1.01", "3.00"), ("Cash", None, None), (None, "-5.00", None),
    )
]


def test_each_stored_report_is_that_of_the_whole_ledger(spark, scratch_dir):
    text = spark.createDataFrame([tuple(None if x is None else str(x) for x in row) for row in ROWS], ", ".join(f"{c} string" for c in LEDGER_COLUMNS))
    ledger = text.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA])
    database = f"dashboard_{uuid.uuid4().hex}"
    for rows in (ledger, ledger.limit(0)):
        dashboard.refresh_dashboard(rows, database, f"{scratch_dir}/tables")
        for name, report in dashboard.REPORTS.items():
            function = getattr(report, "func", report)
            month = {"month": 1} if name == "top_categories_in_january" else {}
            want, got = function(rows, **month), spark.table(f"{database}.{name}")
            assert got.dtypes == want.dtypes
            assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr), name


def test_only_single_amounts_are_read_from_the_ledger_again(spark, small_dir, scratch_dir, monkeypatch):
    read = {}

    def noted(name, report):
        def run(rows):
            read[name] = rows.count()
            return report(rows)
        return run

    monkeypatch.setattr(dashboard, "REPORTS", {name: noted(name, report) for name, report in dashboard.REPORTS.items()})
    ledger = spark.read.parquet(f"{small_dir}/expenses.parquet")
    twice = ledger.union(ledger)
    dashboard.refresh_dashboard(twice, f"dashboard_{uuid.uuid4().hex}", f"{scratch_dir}/tables")
    assert {name for name, rows in read.items() if rows == twice.count()} == {"category_box_stats"}
    assert max(rows for name, rows in read.items() if name != "category_box_stats") <= ledger.count()
