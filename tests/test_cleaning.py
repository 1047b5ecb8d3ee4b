"""Cleaning of names and suggested categories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens import queries
from ledgerlens.operators import cleaning, suggestions
from ledgerlens.schema import LEDGER_SCHEMA
from tests.compare import assert_same_rows, duck_rows

DAY = dt.date(2023, 1, 1)


def _ledger(spark, names):
    """Made-up rows of (category, payment_mode, description, month)."""
    return spark.createDataFrame([(DAY, c, p, d, Decimal(1), None, m) for c, p, d, m in names], LEDGER_SCHEMA)


def _vocabulary(spark):
    return spark.createDataFrame([("Taxi fare", "Travel"), ("Lunch", "Food"), ("Dinner", "Food")], "description string, category string")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_ledger_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(queries.clean_ledger(spark, data_dir).collect(), duck_rows(data_dir, cleaning.CLEAN_LEDGER_SQL))


def test_known_names_get_one_spelling(spark):
    rates = spark.createDataFrame([("UPI", Decimal("0.05"))], "payment_mode string, rate decimal(5,4)")
    names = [
        ("Travel", "UPI", "Taxi fare", "September"), (" tra vel", "u p i", "TAXI FARE", "sept"), ("Travels", "Wallet", "taxi  fares ", "Se"),
        (None, None, None, None), (None, None, None, None), ("food", "upi\n", "", "13"),
    ]
    clean = cleaning.clean_ledger(_ledger(spark, names), _vocabulary(spark), rates)
    got = {(r.category, r.payment_mode, r.description, r.month) for r in clean.collect()}
    assert got == {names[0], names[2], names[3], ("Food", "UPI", "", "13")} and clean.count() == 4
    again = cleaning.clean_ledger(clean, _vocabulary(spark), rates)
    assert sorted(again.collect(), key=str) == sorted(clean.collect(), key=str)


def test_suggestions_follow_the_vocabulary_then_the_ledger(spark):
    learned = [("travel", "UPI", "cab home", "May")] * 4 + [("Food", "UPI", "snack", "May")] * 9 + [("Food", "UPI", "Taxi fare", "May")] * 5 + [("Other", "UPI", "cab home", "May")] * 30
    asked = [(None, "UPI", d, "May") for d in ("Taxi fare", "Cab  home", "unheard of", None, None)]
    got = suggestions.suggest_categories(_ledger(spark, learned + asked), _vocabulary(spark)).collect()
    assert sorted(((r.description, r.suggested_category) for r in got), key=str) == sorted(
        [("Taxi fare", "Travel"), ("Cab  home", "Travel"), ("unheard of", "Food"), (None, "Food"), (None, "Food")], key=str
    )
    unlearned = suggestions.suggest_categories(_ledger(spark, asked), _vocabulary(spark)).collect()
    assert len(unlearned) == 5 and all(r.suggested_category for r in unlearned)


def test_suggestions_beat_the_most_frequent_category(spark, small_dir):
    ledger = spark.read.parquet(f"{small_dir}/expenses.parquet")
    assert queries.suggest_categories(spark, small_dir).count() == ledger.where("category is null").count()
    for row in queries.category_suggestion_accuracy(spark, small_dir).collect():
        assert row.row_count > 0 and row.accuracy >= row.most_frequent_accuracy - 0.05
