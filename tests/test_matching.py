"""Misspelled descriptions and reconciled budget entries, against going through all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators import reconcile, spelling
from ledgerlens.schema import LEDGER_SCHEMA

BUDGET = "entry_id long, date date, category string, amount double, budget decimal(12,2)"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(descriptions: Counter, vocabulary: dict[str, str], most: int) -> list[tuple]:
    out = []
    for text, n in descriptions.items():
        if text is not None and text not in vocabulary:
            count, standard = min((edits(text, s), s) for s in vocabulary if abs(len(s) - len(text)) <= most + 99)
            if count <= most:
                out.append((text, standard, vocabulary[standard], count, n))
    return sorted(out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_misspelled_descriptions_equal_comparing_all(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ledger, vocabulary = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("expenses", "category_vocabulary"))
    counted = Counter({r.description: r["count"] for r in ledger.groupBy("description").count().collect() if len(r.description or "") < 60})
    expected = nearest(counted, {r.description: r.category for r in vocabulary.distinct().collect()}, 2)
    got = spelling.match_descriptions(ledger, vocabulary)
    assert sorted(map(tuple, got.collect())) == expected


def test_made_up_misspellings(spark):
    draw = random.Random(3)
    vocabulary = {"Taxi": "Travel", "Taxis": "Travel", "é": "Food", "": "Food", "Müsli 🥣 bowl": "Food", "Coffee and cake": "Food", "ab" * 20: "Bills"}
    texts = [None, "a", "ab", "abc", "taxi ", "TAXI"]
    for word in vocabulary:
        for _ in range(60):
            changed = list(word)
            for _ in range(draw.randint(0, 4)):
                at = draw.randint(0, len(changed))
                changed[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "é", "🥣", " "])
            texts.append("".join(changed))
    rows = [(None, None, None, text, None, None, None) for text in texts + texts[:50]]
    terms = spark.createDataFrame(list(vocabulary.items()), "description string, category string")
    for most in (1, 2, 3):
        got = spelling.match_descriptions(spark.createDataFrame(rows, LEDGER_SCHEMA), terms, most)
        assert sorted(map(tuple, got.collect())) == nearest(Counter(texts + texts[:50]), vocabulary, most)


def test_pieces_of_texts_are_looked_up_as_they_are_cut(spark, small_dir):
    ledger, vocabulary = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("expenses", "category_vocabulary"))
    plan = spelling.match_descriptions(ledger, vocabulary)._jdf.queryExecution().executedPlan().toString()
    # Only whole descriptions are gathered in memory, below the step that cuts them into dozens of pieces.
    above, below = plan.split("Generate explode", 1)
    assert "HashAggregate" not in above and "HashAggregate" in below


def paired(entries: list[tuple], transactions: list[tuple]) -> list[tuple]:
    """Takes the best of all pairs, again and again."""
    free, by_key = Counter(transactions), defaultdict(list)
    for category, amount, date in free:
        by_key[category, amount].append(date)
    pairs = []
    for i, (entry_id, date, category, amount) in enumerate(entries):
        if date and category is not None and amount is not None:
            pairs += [(abs((x - date).days), entry_id, date, x, i) for x in by_key[category, amount] if abs((x - date).days) <= 3]
    taken = {}
    for _, _, date, x, i in sorted(pairs):
        key = (entries[i][2], entries[i][3], x)
        if i not in taken and free[key]:
            free[key] -= 1
            taken[i] = (x, (x - date).days)
    return sorted(((*e, *taken.get(i, (None, None))) for i, e in enumerate(entries)), key=str)


def check_pairs(budget, ledger):
    entries = [(r.entry_id, r.date, r.category, None if r.amount is None or math.isnan(r.amount) else r.amount) for r in budget.distinct().collect()]
    rows = [(r.category, float(r.amount_paid), r.date) for r in ledger.collect() if None not in (r.category, r.amount_paid, r.date)]
    got = [tuple(r) for r in reconcile.reconcile_budget_entries(budget, ledger).collect()]
    expected = paired(entries, rows)
    assert sorted(got, key=str) == expected
    return sum(x[4] is not None for x in expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reconciled_entries_equal_taking_one_pair_at_a_time(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_pairs(spark.read.parquet(f"{data_dir}/budget_tracker.parquet"), spark.read.parquet(f"{data_dir}/expenses.parquet"))


def test_entries_that_compete_for_transactions(spark):
    draw, day = random.Random(1), dt.date(2023, 12, 28)
    # Made-up entries and transactions of few amounts, so that most have rivals.
    entries = [(draw.randrange(90), day + dt.timedelta(draw.randrange(25)), "Food", float(draw.randrange(2)), None) for _ in range(150)]
    rows = [(day + dt.timedelta(draw.randrange(25)), "Food", None, None, Decimal(draw.randrange(2)), None, None) for _ in range(120)]
    assert check_pairs(spark.createDataFrame(entries, BUDGET), spark.createDataFrame(rows, LEDGER_SCHEMA)) > 80
    assert check_pairs(spark.createDataFrame(entries[:5], BUDGET), spark.createDataFrame([], LEDGER_SCHEMA)) == 0


def test_pairs_of_the_same_day_are_settled_where_they_meet(spark, monkeypatch):
    tables, day = [], dt.date(2024, 2, 28)
    monkeypatch.setattr(reconcile, "stored", lambda df: tables.append(df.localCheckpoint()) or tables[-1])
    # Made-up entries, each of which has a transaction of its day; the last amount is none that a ledger can hold.
    entries = [(i, day + dt.timedelta(i % 5), "Food", round(0.1 * (i % 7), 2), None) for i in range(70)] + [(99, day, "Food", 1e300, None)]
    rows = [(date, food, None, None, Decimal(f"{amount:.2f}"), None, None) for _, date, food, amount, _ in entries[:-1]]
    got = reconcile.reconcile_budget_entries(spark.createDataFrame(entries, BUDGET), spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert sorted((r.entry_id, r.days_apart) for r in got) == [*((i, 0) for i in range(70)), (99, None)]
    # The entries, and one round of pairs that holds numbers only.
    assert len(tables) == 2
    assert {kind for _, kind in tables[1].dtypes} <= {"bigint", "int", "boolean"}
