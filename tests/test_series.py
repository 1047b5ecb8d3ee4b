"""Monthly series, distinct-count summaries and the cube."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest

from ledgerlens.operators import series, sketches
from ledgerlens.plans import reports
from ledgerlens.schema import LEDGER_SCHEMA
from tests.compare import assert_same_rows, duck_rows


def cheapest(values: list[int], least: int) -> list[int]:
    """The best of all ways to cut a short series."""
    n = len(values)
    half = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0
    ways = []
    for k in range(n // least + 1):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if k and min(b - a for a, b in zip(edges, edges[1:])) < least:
                continue
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum(x * x for x in p) - sum(p) ** 2 / len(p) for p in parts) + 3 * math.log(n) * half * len(parts)
            ways.append((round(cost, 6), len(parts), edges[:-1]))
    return min(ways)[2]


def test_segmentation_equals_trying_all_cuts():
    draw = random.Random(7)
    for n in (1, 2, 3, 5, 6, 9, 12, 13):
        for spread in (0, 1, 5, 40):
            values = [draw.randint(0, spread) + 60 * (i > n // 2) + 30 * (i > 8) for i in range(n)]
            assert series.best_cuts(values) == cheapest(values, 3), values


def test_shifts_by_hand(spark):
    # Made-up rows: spending on Food doubles in July, January 2024 has none; one single payment without a category.
    rows = [(dt.date(2023, m, 3), "Food", None, None, Decimal(100 + m % 2 + 100 * (m > 6)), None, None) for m in range(1, 13)]
    rows += [(dt.date(2023, 5, 3), None, None, None, None, None, None), (None, "Food", None, None, Decimal(9), None, None)]
    got = {(r.category, r.first_month): tuple(r)[2:] for r in series.spending_shifts(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert got == {("Food", "2023-01"): ("2023-06", 6, 100.5, None), ("Food", "2023-07"): ("2023-12", 6, 200.5, 100.0), (None, "2023-05"): ("2023-05", 1, 0.0, None)}
    assert series.spending_shifts(spark.createDataFrame([], LEDGER_SCHEMA)).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_forecasts_beat_the_last_three_months(spark, request, folder):
    ledger = spark.read.parquet(f"{request.getfixturevalue(folder)}/expenses.parquet")
    got = series.forecast_spending(ledger).collect()
    first = {r.category: r for r in got}
    assert len(got) == 12 * len(first) and {r.year_month for r in got} == {f"2025-{m:02d}" for m in range(1, 13)}
    assert sum(r.backtest_error for r in first.values()) <= sum(r.baseline_error for r in first.values())


def test_forecasts_of_short_and_seasonal_ledgers(spark):
    # Made-up rows: heating is paid in winter only.
    rows = [(dt.date(2020 + m // 12, m % 12 + 1, 1), "Bills", None, None, Decimal(300 if m % 12 < 3 else 20), None, None) for m in range(48)]
    got = series.forecast_spending(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert got[0].year_month == "2024-01" and got[0].forecast > 1.5 * got[6].forecast and got[0].backtest_error < got[0].baseline_error
    short = series.forecast_spending(spark.createDataFrame(rows[:14], LEDGER_SCHEMA)).collect()
    assert len(short) == 12 and {(r.backtest_error, r.baseline_error) for r in short} == {(None, None)}
    assert series.forecast_spending(spark.createDataFrame([], LEDGER_SCHEMA)).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_descriptions_within_their_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck_rows(data_dir, """
        WITH e AS (SELECT date, description FROM expenses WHERE date IS NOT NULL)
        SELECT p, n FROM (SELECT strftime(date, '%Y-%m') AS p, count(DISTINCT description) AS n FROM e GROUP BY 1 UNION ALL
        SELECT strftime(date, '%Y'), count(DISTINCT description) FROM e GROUP BY 1 UNION ALL SELECT 'all', count(DISTINCT description) FROM e) WHERE n > 0"""))
    ledger = spark.read.parquet(f"{data_dir}/expenses.parquet")
    got = {r.period: r.distinct_descriptions for r in sketches.distinct_descriptions_by_period(ledger).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[p] - n) <= max(1, 0.05 * n) for p, n in exact.items())
    assert [tuple(r) for r in sketches.distinct_descriptions_by_period(ledger.limit(0)).collect()] == [("all", 0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cube_and_month_view_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ledger = spark.read.parquet(f"{data_dir}/expenses.parquet")
    assert_same_rows(reports.spending_cube(ledger).collect(), duck_rows(data_dir, reports.SPENDING_CUBE_SQL))
    assert_same_rows(reports.category_month_view(ledger).collect(), duck_rows(data_dir, reports.CATEGORY_MONTH_VIEW_SQL), ordered=True)
    assert [tuple(r) for r in reports.spending_cube(ledger.limit(0)).collect()] == [("", None, None, None, 0, None, None)]
