"""Property tests on made-up ledgers drawn by Hypothesis.

Laws that hold for any ledger: group totals add up to the grand total, shares
add up to 100, histogram bins hold every value once, a zero-filled grid keeps
the totals, and exact quantiles equal NumPy's linear interpolation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import profiling as P
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.plans import questions as Q
from ledgerlens.plans import reports as R
from ledgerlens.schema import LEDGER_SCHEMA

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

# Made-up ledger rows: few distinct keys so groups repeat; NULLs allowed.
row = st.tuples(
    st.one_of(st.none(), st.dates(dt.date(2022, 1, 1), dt.date(2024, 12, 31))),
    st.sampled_from(["Food", "Bills", "food", None]),
    st.sampled_from(["UPI", "Cash", None]),
    st.just("item"),
    st.one_of(st.none(), st.decimals(Decimal("-50.00"), Decimal("5000.00"), places=2)),
    st.one_of(st.none(), st.decimals(Decimal("0.00"), Decimal("50.00"), places=2)),
    st.sampled_from(["January", "May", None]),
)
ledgers = st.lists(row, min_size=1, max_size=40)


def _total(rows) -> Decimal:
    return sum((r[4] for r in rows if r[4] is not None), Decimal("0"))


@SETTINGS
@given(rows=ledgers)
def test_group_totals_add_up(spark, rows):
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    totals = Q.category_totals(ledger).collect()
    assert sum((r.total_expenses or Decimal(0)) for r in totals) == _total(rows)
    assert len(totals) == len({r[1] for r in rows})


@SETTINGS
@given(rows=ledgers)
def test_shares_add_up_to_100(spark, rows):
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    shares = [r.share_percent for r in R.payment_mode_shares(ledger).collect() if r.share_percent is not None]
    if _total(rows) != 0 and shares:
        assert abs(sum(shares) - 100.0) < 1e-6


@SETTINGS
@given(rows=ledgers)
def test_zero_filled_grid_keeps_totals(spark, rows):
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    grid = R.category_month_matrix(ledger).collect()
    kept = sum(
        (r[4] for r in rows if r[1] is not None and r[4] is not None), Decimal("0")
    )
    assert sum(Decimal(str(r.total_spent)) for r in grid) == kept


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6)), min_size=1, max_size=60))
def test_histogram_holds_every_value_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bins = P.histogram(df, ["x"]).collect()
    present = [v for v in values if v is not None]
    assert sum(b["count"] for b in bins) == len(present)


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000), min_size=1, max_size=60), parts=st.integers(1, 7))
def test_exact_quantiles_match_numpy(spark, values, parts):
    df = spark.createDataFrame([("k", float(v)) for v in values], "k string, v double")
    got = exact_quantiles(df, ["k"], "v", (0.0, 0.25, 0.5, 0.9, 1.0), ["a", "b", "c", "d", "e"], partitions=parts).first()
    want = np.quantile(np.array(values, dtype=float), [0.0, 0.25, 0.5, 0.9, 1.0])
    assert got.n == len(values)
    assert np.allclose([got.a, got.b, got.c, got.d, got.e], want, rtol=1e-12, atol=1e-9)
