"""CSV export round trips, the partitioned ledger table, and the generator's laws."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.operators.generate import generate_ledger
from ledgerlens.sources import catalog, csv_files, tables
from ledgerlens.sources.jdbc import month_predicates, month_starts
from ledgerlens.schema import LEDGER_COLUMNS


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_csv_round_trip_and_rerun(spark, odd_dir, scratch_dir):
    ledger = tables.expenses(spark, odd_dir)
    folder = os.path.join(scratch_dir, "csv")
    summary = {r.file_name: (r.row_count, r.total_amount) for r in csv_files.export_monthly_csv(ledger, folder).collect()}
    assert sum(c for c, _ in summary.values()) == ledger.count()
    assert "undated.csv" in summary and "January_2023.csv" in summary
    back = csv_files.read_monthly_csv(spark, folder)
    assert _sorted(back.collect()) == _sorted(ledger.select(*LEDGER_COLUMNS).collect())
    first = sorted(os.listdir(folder))
    # A rerun with only one month replaces that month's file and keeps the others.
    one = ledger.where("date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'").limit(3)
    csv_files.export_monthly_csv(one, folder)
    assert sorted(os.listdir(folder)) == first
    again = csv_files.read_monthly_csv(spark, folder)
    assert again.where("date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'").count() == 3
    part = [f for f in os.listdir(os.path.join(folder, "January_2023.csv")) if f.endswith(".csv")][0]
    with open(os.path.join(folder, "January_2023.csv", part), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "Date,Category,Payment Mode,Description,Amount Paid,Cashback,Month"


def test_ledger_table_overwrite_replaces_partitions(spark, small_dir, scratch_dir):
    ledger = tables.expenses(spark, small_dir)
    kw = dict(database="ledger_io_test", database_location=os.path.join(scratch_dir, "db"))
    catalog.write_ledger_table(ledger, "t", mode="overwrite", **kw)
    catalog.write_ledger_table(ledger, "t", mode="overwrite", **kw)
    def table():
        return catalog.read_ledger_table(spark, "t", "ledger_io_test")

    assert table().count() == ledger.count()
    assert tables.scan_table(spark, "ledger_io_test.t").count() == ledger.count()
    month = ledger.where("date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'")
    catalog.write_ledger_table(month.limit(1), "t", mode="overwrite", **kw)
    assert table().where("year_month = '2023-05'").count() == 1
    assert table().where("year_month = '2023-04'").count() == ledger.where(
        "date BETWEEN DATE '2023-04-01' AND DATE '2023-04-30'"
    ).count()
    catalog.write_ledger_table(month.limit(1), "t", mode="append", **kw)
    assert table().where("year_month = '2023-05'").count() == 2


def test_load_ledger_table_query(spark, small_dir):
    got = queries.load_ledger_table(spark, small_dir)
    ledger = tables.expenses(spark, small_dir)
    assert got.count() == ledger.count()
    assert got.columns == list(LEDGER_COLUMNS) + ["year_month"]


@pytest.mark.parametrize("year,n", [(2023, 28), (2024, 29), (2024, 30), (2023, 180)])
def test_generator_laws(spark, small_dir, year, n):
    vocab = tables.category_vocabulary(spark, small_dir)
    rates = tables.cashback_rates(spark, small_dir)
    rows = generate_ledger(spark, vocab, rates, year=year, rows_per_month=n, seed=7).collect()
    assert len(rows) == 12 * n
    pairs = {(r.description, r.category) for r in vocab.collect()}
    rate = {r.payment_mode: r.rate for r in rates.collect()}
    for r in rows:
        assert all(v is not None for v in r)
        assert r.date.year == year and calendar.month_name[r.date.month] == r.month
        assert (r.description, r.category) in pairs
        assert Decimal("10") <= r.amount_paid <= Decimal("500")
        assert r.cashback == (r.amount_paid * rate[r.payment_mode]).quantize(Decimal("0.01"), ROUND_HALF_UP)
    for m in range(1, 13):
        dates = [r.date for r in rows if r.date.month == m]
        assert len(dates) == n
        if n <= calendar.monthrange(year, m)[1]:
            assert len(set(dates)) == n


def test_generator_ignores_partitioning(spark, small_dir):
    vocab = tables.category_vocabulary(spark, small_dir)
    rates = tables.cashback_rates(spark, small_dir)
    a = generate_ledger(spark, vocab, rates, rows_per_month=40, seed=3, num_partitions=1).collect()
    b = generate_ledger(spark, vocab, rates, rows_per_month=40, seed=3, num_partitions=7).collect()
    c = generate_ledger(spark, vocab, rates, rows_per_month=40, seed=4, num_partitions=7).collect()
    assert _sorted(a) == _sorted(b)
    assert _sorted(a) != _sorted(c)
    assert dt.date(2023, 1, 1) <= min(r.date for r in a)


def test_month_predicates_cover_every_date_once():
    assert month_starts(dt.date(2023, 11, 30), dt.date(2024, 2, 1)) == [
        dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    ]
    preds = month_predicates("date", dt.date(2023, 11, 30), dt.date(2024, 2, 1))
    assert preds[0] == "date < DATE '2023-12-01'"
    assert preds[1] == "date >= DATE '2023-12-01' AND date < DATE '2024-01-01'"
    assert preds[-2] == "date >= DATE '2024-02-01'"
    assert preds[-1] == "date IS NULL"
    assert month_predicates("d", dt.date(2024, 5, 2), dt.date(2024, 5, 9)) == ["d IS NOT NULL", "d IS NULL"]


def test_month_predicates_partition_a_ledger(spark, small_dir):
    ledger = tables.expenses(spark, small_dir)
    lo, hi = ledger.agg(F.min("date"), F.max("date")).first()
    counts = [ledger.where(p).count() for p in month_predicates("date", lo, hi)]
    assert sum(counts) == ledger.count()


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, scratch_dir):
    from ledgerlens.schema import LEDGER_SCHEMA

    # Made-up texts that CSV files easily lose.
    texts = ['two\nlines', 'say "hi", twice', "", None, " spaces ", "\r\n", '"', "a,b\n\n"]
    rows = [(None, "Food", text, text, None, None, "January") for text in texts]
    csv_files.export_monthly_csv(spark.createDataFrame(rows, LEDGER_SCHEMA), scratch_dir + "/csv")
    assert _sorted(csv_files.read_monthly_csv(spark, scratch_dir + "/csv").collect()) == _sorted(rows)


def test_small_months_get_one_file_each(spark, small_dir, scratch_dir):
    ledger = tables.expenses(spark, small_dir).repartition(16)
    place = scratch_dir + "/table"
    catalog.write_ledger_table(ledger, "few_files", database="ledger_files_test", location=place, database_location=scratch_dir + "/db")
    files = [name for _, _, names in os.walk(place) for name in names if name.endswith(".parquet")]
    months = catalog.read_ledger_table(spark, "few_files", "ledger_files_test").select("year_month").distinct().count()
    assert len(files) <= months + 2
