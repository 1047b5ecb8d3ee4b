"""Export-line validation and loading, against a DuckDB twin and made-up lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.sources import export_reports, exports
from ledgerlens.sources.catalog import read_ledger_table
from tests.compare import assert_same_rows, duck_rows


def _lines(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/expense_exports.parquet")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_load_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = exports.load_csv_exports(_lines(spark, data_dir)).collect()
    assert_same_rows(got, duck_rows(data_dir, exports.LOAD_CSV_EXPORTS_SQL))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quarantine_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = exports.quarantine_export_lines(_lines(spark, data_dir)).collect()
    assert_same_rows(got, duck_rows(data_dir, exports.QUARANTINE_EXPORT_LINES_SQL))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quarantine_summary_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = exports.quarantine_summary(_lines(spark, data_dir)).collect()
    assert_same_rows(got, duck_rows(data_dir, exports.QUARANTINE_SUMMARY_SQL), ordered=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_export_history_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = exports.export_history(_lines(spark, data_dir)).collect()
    assert_same_rows(got, duck_rows(data_dir, exports.EXPORT_HISTORY_SQL), ordered=True)
    current = {r.export_id for r in got if r.is_current}
    newest = {r.export_id for r in exports.latest_exports(_lines(spark, data_dir)).collect()}
    assert current == newest


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_valid_and_quarantined_cover_newest_exports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = _lines(spark, data_dir)
    newest = exports.newest_export_lines(lines).where("line_no > 1").count()
    valid = exports.load_csv_exports(lines).count()
    bad = exports.quarantine_export_lines(lines)
    assert valid + bad.count() == newest
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= set(exports.REASONS)


def _made_up(spark, rows):
    # Made-up export lines of one file: an older export, a newer export with
    # every kind of broken line, and quoting.
    schema = "line_id bigint, export_id bigint, file_path string, exported_at timestamp_ntz, line_no int, line string"
    t1, t2 = dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)
    head = "Date,Category,Payment Mode,Description,Amount Paid,Cashback,Month"
    data = [(1, 1, "f.csv", t1, 1, head), (2, 1, "f.csv", t1, 2, "2023-01-05,Food,UPI,Old,1.00,0.05,January")]
    for i, line in enumerate([head] + rows, start=1):
        data.append((100 + i, 2, "f.csv", t2, i, line))
    return spark.createDataFrame(data, schema)


def test_rules_and_parsing(spark):
    lines = _made_up(
        spark,
        [
            '2023-01-31,Food,UPI,"Coffee, ""large""",12.345,0.6149,January\r',
            "2022-12-30, Food ,Wallet,Late,-3.005,0,January",
            "",
            "\r",
            "2023-01-02,Food,UPI,x,1.00,0.05",
            "2023-01-02,Food,UPI,x,1.00,0.05,January,extra",
            "2023-02-31,Food,UPI,x,1.00,0.05,January",
            "31/01/2023,Food,UPI,x,1.00,0.05,January",
            "2023-01-02 10:00,Food,UPI,x,1.00,0.05,January",
            "2023-01-02,Food,UPI,x,12,50,0.05,January",
            "2023-01-02,Food,UPI,x,N/A,0.05,January",
            "2023-01-02,Food,UPI,x,1e309,0.05,January",
            "2023-01-02,Food,UPI,x,99999999999.99,0.05,January",
            "2023-01-02,Food,UPI,x,1.00,,January",
            "2023-01-02,Food,UPI,x,1.00,abc,January",
            "2023-01-02,,UPI,,1.00,0.05,",
        ],
    )
    rows = exports.load_csv_exports(lines).orderBy("line_id").collect()
    assert [r.line_id for r in rows] == [102, 103, 117]
    first, second, last = rows
    assert first.description == 'Coffee, "large"' and first.amount_paid == Decimal("12.35")
    assert first.cashback == Decimal("0.61") and first.month == "January"
    assert second.category == " Food " and second.amount_paid == Decimal("-3.01")
    assert second.date == dt.date(2022, 12, 30)
    assert last.category is None and last.description is None and last.month is None
    reasons = {r.line_id: r.reason for r in exports.quarantine_export_lines(lines).collect()}
    assert reasons == {
        104: "empty", 105: "empty", 106: "field_count", 107: "field_count", 108: "bad_date",
        109: "bad_date", 110: "bad_date", 111: "field_count", 112: "bad_amount", 113: "bad_amount",
        114: "bad_amount", 115: "bad_cashback", 116: "bad_cashback",
    }


def test_load_into_table_is_idempotent(spark, scratch_dir):
    lines = _made_up(spark, ["2023-01-31,Food,UPI,a,1.00,0.05,January", "2022-12-30,Food,UPI,b,2.00,0.10,January"])
    for _ in range(2):
        exports.load_exports_into_table(lines, "export_load", database="ledger_exports_test", database_location=f"{scratch_dir}/db")
    table = read_ledger_table(spark, "export_load", "ledger_exports_test")
    got = sorted((r.description, r.year_month) for r in table.collect())
    assert got == [("a", "2023-01"), ("b", "2022-12")]


def test_a_very_long_quoted_field_loads(spark):
    text = 'x""' * 50_000
    rows = exports.load_csv_exports(_made_up(spark, [f'2023-01-31,Food,UPI,"{text}",1.00,0.05,January'])).collect()
    assert [r.description for r in rows] == [text.replace('""', '"')]


def test_a_month_that_only_a_replaced_export_had_goes(spark, scratch_dir):
    place = dict(database="ledger_replace_test", database_location=f"{scratch_dir}/db")
    old = _made_up(spark, ["2023-01-31,Food,UPI,a,1.00,0.05,January", "2022-12-30,Food,UPI,late,2.00,0.10,January"])
    new = _made_up(spark, ["2023-01-31,Food,UPI,a,1.50,0.05,January"]).selectExpr(
        "line_id + 1000 AS line_id", "export_id + 1 AS export_id", "file_path", "exported_at + INTERVAL 1 DAY AS exported_at", "line_no", "line"
    )
    for lines in (old, old.unionByName(new), old.unionByName(new)):
        exports.load_exports_into_table(lines, "replaced", **place)
    got = read_ledger_table(spark, "replaced", "ledger_replace_test").collect()
    assert [(r.description, str(r.amount_paid), r.year_month) for r in got] == [("a", "1.50", "2023-01")]


def test_export_months_by_hand(spark):
    import datetime as dt

    from ledgerlens.sources.export_calendar import export_lag, missing_exports

    files = [("l/January_2023.csv", 3), ("l/April_2023.csv", 5), ("March_2023.csv", 1), ("m/May_2023.csv", 31), ("m/notes.csv", 1), ("m/may_2023.csv", 1)]
    rows = [(path, i, dt.datetime(2023, 5, day, 23), k, "x") for i, (path, day) in enumerate(files) for k in (1, 2)]
    lines = spark.createDataFrame(rows, "file_path string, export_id long, exported_at timestamp_ntz, line_no int, line string")
    assert {(r.ledger, r.missing_month) for r in missing_exports(lines).collect()} == {
        ("l", "2023-02"), ("l", "2023-03"), ("l", "2023-05"), ("", "2023-04"), ("", "2023-05"),
    }
    lag = {r.file_path: (r.month_end, r.lag_days) for r in export_lag(lines).collect()}
    assert lag["l/April_2023.csv"] == (dt.date(2023, 4, 30), 5) and lag["m/May_2023.csv"] == (dt.date(2023, 5, 31), 0)
    assert lag["m/may_2023.csv"] == (None, None) and len(lag) == 6


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["export_changes", "ledger_statements"])
def test_export_reports_match_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(export_reports, name)(_lines(spark, data_dir)).collect()
    assert_same_rows(got, duck_rows(data_dir, getattr(export_reports, name.upper() + "_SQL")))


def test_a_corrected_amount_shows_as_two_changes(spark):
    lines = _made_up(spark, ["2023-01-05,Food,UPI,Old,2.00,0.05,January", "bad line"])
    got = {(str(r.amount_paid), r.previous_export_id, r.export_id, r.copies_change) for r in export_reports.export_changes(lines).collect()}
    assert got == {("1.00", 1, 2, -1), ("2.00", 1, 2, 1)}
    emptied = export_reports.export_changes(_made_up(spark, [])).collect()
    assert [(str(r.amount_paid), r.copies_change) for r in emptied] == [("1.00", -1)]


def test_statement_of_a_ledger_by_hand(spark):
    lines = _made_up(
        spark,
        ["2023-01-31,Food,UPI,a,5.00,0.10,January", "2023-01-30,Bills,UPI,b,5.00,0,January", "2023-02-01,,UPI,c,9.00,0,January", "2023-02-01,Food,UPI,d,-1.00,0,January", "2022-12-31,Food,UPI,e,2.00,0,January"],
    )
    got = [tuple(map(str, r)) for r in export_reports.ledger_statements(lines).orderBy("year_month").collect()]
    assert got == [
        ("", "2022-12", "1", "2.00", "0.00", "Food", "2.00"),
        ("", "2023-01", "2", "10.00", "0.10", "Bills", "10.00"),
        ("", "2023-02", "2", "8.00", "0.00", "None", "18.00"),
    ]


def test_quarantine_is_stored_with_its_reasons(spark, scratch_dir):
    lines = _made_up(spark, ["2023-01-31,Food,UPI,a,1.00,0.05,January", "2023-02-31,Food,UPI,b,2.00,0.10,January", "x"])
    place = dict(database="quarantine_test", database_location=f"{scratch_dir}/db", location=f"{scratch_dir}/rows")
    for _ in range(2):
        exports.load_exports_into_table(lines, "loaded", **place)
    got = spark.table("quarantine_test.loaded_quarantine").collect()
    assert sorted((r.line, r.reason) for r in got) == [("2023-02-31,Food,UPI,b,2.00,0.10,January", "bad_date"), ("x", "field_count")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_double_payments_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = export_reports.double_payments(_lines(spark, data_dir)).collect()
    assert_same_rows(got, duck_rows(data_dir, export_reports.DOUBLE_PAYMENTS_SQL))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_categories_bought_together_equal_counting_all_sets(spark, request, folder):
    import itertools
    from collections import Counter, defaultdict

    data_dir = request.getfixturevalue(folder)
    days = defaultdict(set)
    rows = duck_rows(data_dir, f"SELECT file_path, l.date, category FROM ({exports.LOAD_CSV_EXPORTS_SQL}) l JOIN expense_exports USING (line_id) WHERE category IS NOT NULL")
    for path, date, category in rows:
        days["/".join(path.split("/")[:-1]), date].add(category)
    counts = Counter(s for x in days.values() for n in range(1, len(x) + 1) for s in itertools.combinations(sorted(x), n))
    expected = {}
    for items, n in counts.items():
        if len(items) > 1 and n / len(days) >= 0.01:
            chance = 1.0
            for x in items:
                chance *= counts[x,] / len(days)
            expected[" + ".join(items)] = (len(items), n, n / len(days), n / len(days) / chance)
    got = {r.categories: tuple(r)[1:] for r in export_reports.categories_bought_together(_lines(spark, data_dir)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and got[k][2:] == pytest.approx(v[2:]) for k, v in expected.items())


def test_running_totals_follow_corrections(spark, scratch_dir):
    from ledgerlens.sources import running_totals

    def export(number, minute, *data):
        """A made-up export of one file."""
        rows = _made_up(spark, list(data) or ["x"]).where("export_id = 2")
        return rows.selectExpr(f"line_id + {number} * 1000 AS line_id", f"{number}L AS export_id", "file_path", f"exported_at + INTERVAL {minute} MINUTE AS exported_at", "line_no", "line")

    def totals(folder):
        return sorted((r.category, r.transactions, str(r.total_spent), r.cashback_transactions) for r in running_totals.read_totals(spark, folder).collect())

    food, bills = "2023-01-31,Food,UPI,a,1.00,0.05,January", "2023-01-31,Bills,UPI,b,7.00,0.00,January"
    first, late, newer, withdrawn = export(1, 5, food, food, bills), export(2, 1, bills), export(3, 6, food), export(4, 7)
    folder = f"{scratch_dir}/totals"
    for lines, expected in (
        (first, [("Bills", 1, "7.00", 0), ("Food", 2, "2.00", 2)]),
        (first, [("Bills", 1, "7.00", 0), ("Food", 2, "2.00", 2)]),
        (late, [("Bills", 1, "7.00", 0), ("Food", 2, "2.00", 2)]),
        (first.union(newer), [("Food", 1, "1.00", 1)]),
        (withdrawn, []),
    ):
        running_totals.take_in(lines, folder)
        assert totals(folder) == expected
    at_once = f"{scratch_dir}/at-once"
    running_totals.take_in(late.union(newer).union(first), at_once)
    assert totals(at_once) == [("Food", 1, "1.00", 1)]
    # A step that broke off before its totals were complete doesn't count, and is done again.
    import os

    os.remove(f"{at_once}/totals/version=1/_SUCCESS")
    assert totals(at_once) == []
    running_totals.take_in(late.union(newer).union(first), at_once)
    assert totals(at_once) == [("Food", 1, "1.00", 1)]
