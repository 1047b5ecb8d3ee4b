"""Dashboard reports against their DuckDB twins, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from ledgerlens import queries
from ledgerlens.plans import reports as R
from tests.compare import assert_same_rows, duck_rows

# (query, SQL twin, whether the row order is part of the result)
CASES = [
    ("category_month_matrix", R.CATEGORY_MONTH_MATRIX_SQL, False),
    ("monthly_totals", R.MONTHLY_TOTALS_SQL, True),
    ("payment_mode_shares", R.PAYMENT_MODE_SHARES_SQL, False),
    ("cashback_earned", R.CASHBACK_EARNED_SQL, True),
    ("peak_month", R.PEAK_MONTH_SQL, True),
    ("weekday_totals", R.WEEKDAY_TOTALS_SQL, True),
    ("average_spent_metric", R.AVERAGE_SPENT_METRIC_SQL, True),
    ("category_year_month", R.CATEGORY_YEAR_MONTH_SQL, False),
    ("mode_month_totals", R.MODE_MONTH_TOTALS_SQL, False),
    ("mode_counts", R.MODE_COUNTS_SQL, False),
    ("monthly_average", R.MONTHLY_AVERAGE_SQL, True),
    ("mode_cashback_shares", R.MODE_CASHBACK_SHARES_SQL, False),
    ("category_month_total", R.CATEGORY_MONTH_TOTAL_SQL, True),
    ("date_range_totals", R.DATE_RANGE_TOTALS_SQL, False),
    ("food_by_month", R.FOOD_BY_MONTH_SQL, True),
    ("entertainment_by_month", R.ENTERTAINMENT_BY_MONTH_SQL, True),
    ("category_with_cashback", R.CATEGORY_WITH_CASHBACK_SQL, False),
    ("category_average", R.CATEGORY_AVERAGE_SQL, False),
    ("top_categories_in_month", R.TOP_CATEGORIES_IN_MONTH_SQL, True),
    ("month_category_totals", R.MONTH_CATEGORY_TOTALS_SQL, False),
    ("category_mode_matrix", R.CATEGORY_MODE_MATRIX_SQL, False),
    ("mode_average_cashback", R.MODE_AVERAGE_CASHBACK_SQL, False),
    ("monthly_cashback", R.MONTHLY_CASHBACK_SQL, True),
    ("category_daily_totals", R.CATEGORY_DAILY_TOTALS_SQL, False),
    ("payment_mode_shift", R.PAYMENT_MODE_SHIFT_SQL, True),
    ("iso_week_totals", R.ISO_WEEK_TOTALS_SQL, True),
    ("payment_mode_by_weekday", R.PAYMENT_MODE_BY_WEEKDAY_SQL, True),
    ("category_seasonality", R.CATEGORY_SEASONALITY_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, name, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    got = getattr(queries, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_rows(data_dir, sql), ordered=ordered)


def _ledger_rows(spark, rows):
    from decimal import Decimal

    from ledgerlens.schema import LEDGER_SCHEMA

    filled = [(d, c, m, text, None if x is None else Decimal(x), Decimal(0), "January") for d, c, m, text, x in rows]
    return spark.createDataFrame(filled, LEDGER_SCHEMA)


def test_wide_views_keep_every_amount(spark):
    import datetime as dt
    from decimal import Decimal as D

    # Made-up transactions.
    day, later = dt.date(2023, 2, 1), dt.date(2023, 10, 3)
    ledger = _ledger_rows(spark, [
        (day, "Food", "UPI", "a", "1.10"), (day, "Food", "UPI", "a", "1.10"), (day, "food", "Cash", "b", "2.00"),
        (later, None, "Wallet", "c", "4.00"), (None, "Food", None, "d", "8.00"), (later, "Travel", "UPI", "e", None),
    ])
    months = {r.category: r for r in R.category_month_view(ledger).collect()}
    assert (months["Food"]["2"], months["Food"]["no_date"], months["food"]["2"]) == (D("2.20"), D("8.00"), D("2.00"))
    got = R.category_year_month_view(ledger).collect()
    assert [(r.year_month, r.Food, r.Travel, r.other) for r in got] == [
        (None, D("8.00"), None, None), ("2023-2", D("2.20"), None, D("2.00")), ("2023-10", None, None, D("4.00")),
    ]
    assert [(r.month, r.UPI, r.Cash, r.other) for r in R.mode_month_totals_view(ledger).collect()] == [
        (None, None, None, D("8.00")), (2, D("2.20"), D("2.00"), None), (10, None, None, D("4.00")),
    ]
    assert {r.category: (r.UPI, r.other) for r in R.category_mode_matrix_view(ledger).collect()} == {
        None: (None, D("4.00")), "Food": (D("2.20"), D("8.00")), "food": (None, None), "Travel": (None, None),
    }
    assert [r.spending_date for r in R.category_daily_totals_view(ledger).collect()] == [None, day, later]


def test_spending_concentration_by_hand(spark):
    rows = [(None, "Food", "UPI", name, x) for name, x in [("a", "6"), ("b", "3"), ("c", "1"), ("d", "-5"), (None, "0")]]
    got = {r.category: tuple(r)[1:] for r in R.description_spend_concentration(_ledger_rows(spark, rows + [(None, "Gifts", "UPI", "x", "-1")]), k=1).collect()}
    assert got["Food"][:2] == (3, 10) and abs(got["Food"][2] - 0.6) < 1e-12 and abs(got["Food"][3] - 0.46) < 1e-12
    assert got["Gifts"] == (0, None, None, None)


def test_points_beyond_a_categorys_box(spark):
    from decimal import Decimal as D

    from ledgerlens.operators.profiling import category_box_fliers

    # Quartiles 2 and 4 give the fences -1 and 7, which are no points themselves.
    rows = [(None, "Food", "UPI", "x", x) for x in ("-1", "2", "3", "4", "7", "7.01", "2", "4", "3")]
    ledger = _ledger_rows(spark, rows + [(None, "Flat", "UPI", "x", "5")] * 4)
    assert [(r.category, r.amount_paid) for r in category_box_fliers(ledger).collect()] == [("Food", D("7.01"))]


def test_iso_weeks_cross_year_ends(spark):
    import datetime as dt
    from decimal import Decimal

    from ledgerlens.schema import LEDGER_SCHEMA

    # Made-up rows on days whose ISO year differs from the calendar year.
    def row(d, amount):
        return (d, "Food", "UPI", "Lunch", Decimal(amount), Decimal("0.00"), None)

    rows = [row(dt.date(2024, 12, 30), "10.00"), row(dt.date(2025, 1, 4), "30.00"), row(dt.date(2021, 1, 3), "5.00")]
    got = [tuple(r) for r in R.iso_week_totals(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()]
    assert [(r[0], r[1], r[2], r[3], str(r[4]), str(r[5]), r[6]) for r in got] == [
        (2020, 53, dt.date(2020, 12, 28), 1, "5.00", "5.00", 100.0),
        (2025, 1, dt.date(2024, 12, 30), 2, "40.00", "30.00", 75.0),
    ]
