"""Cashback rates: recompute cashback, find mismatches, unknown modes and rate drift.

The rate table has one row per payment mode. It is broadcast after a row
count proves it small, so the ledger is never shuffled for the lookup; a rate
table beyond the bound is joined by a shuffle instead. Modes are matched
exactly as stored, so ' UPI' or 'upi' have no rate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.calendar import year_month
from ledgerlens.functions.money import exact_total, round_cents
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schema import LEDGER_COLUMNS

# Most payment modes a rate table is expected to list before it is joined by a
# shuffle instead of a broadcast.
MAX_BROADCAST_RATES = 100_000


def _rates(rates: DataFrame) -> DataFrame:
    return broadcast_if_small(
        rates.select(F.col("payment_mode").alias("_mode"), F.col("rate").alias("_rate")),
        MAX_BROADCAST_RATES,
    )


def _with_rate(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    return ledger.join(_rates(rates), F.col("payment_mode") == F.col("_mode"), "left")


def expected_cashback(amount: str = "amount_paid", rate: str = "_rate"):
    """amount * rate rounded half away from zero to cents; NULL for a NULL amount."""
    return round_cents(F.col(amount) * F.col(rate))


def apply_cashback(
    ledger: DataFrame, rates: DataFrame, default_rate: Decimal | float | None = Decimal("0.0000")
) -> DataFrame:
    """Every ledger row with its cashback recomputed from its payment mode's rate.

    A mode without a rate (another spelling, unknown, or NULL) uses
    `default_rate`; with `default_rate=None` such a row fails the job.
    """
    joined = _with_rate(ledger, rates)
    if default_rate is None:
        rate = F.when(
            F.col("_rate").isNull(),
            F.raise_error(F.concat(F.lit("no cashback rate for payment mode "), F.coalesce(F.col("payment_mode"), F.lit("NULL")))),
        ).otherwise(F.col("_rate"))
    else:
        rate = F.coalesce(F.col("_rate"), F.lit(Decimal(str(default_rate))).cast("decimal(5,4)"))
    joined = joined.withColumn("_rate", rate)
    return joined.select(
        *[expected_cashback().alias("cashback") if c == "cashback" else F.col(c) for c in LEDGER_COLUMNS]
    )


APPLY_CASHBACK_SQL = """
SELECT e.date, e.category, e.payment_mode, e.description, e.amount_paid,
       CAST(round(e.amount_paid * coalesce(r.rate, 0.0000), 2) AS DECIMAL(12,2)) AS cashback,
       e.month
FROM expenses e LEFT JOIN cashback_rates r ON e.payment_mode = r.payment_mode
"""


def cashback_mismatches(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows whose recorded cashback is NULL or differs from amount * rate.

    Only rows with an amount and a payment mode that has a rate are checked.
    """
    joined = ledger.where(F.col("amount_paid").isNotNull()).join(
        _rates(rates), F.col("payment_mode") == F.col("_mode"), "inner"
    )
    expected = expected_cashback()
    return joined.where(F.col("cashback").isNull() | (F.col("cashback") != expected)).select(
        *LEDGER_COLUMNS, expected.alias("expected_cashback")
    )


CASHBACK_MISMATCHES_SQL = """
SELECT e.*, CAST(round(e.amount_paid * r.rate, 2) AS DECIMAL(12,2)) AS expected_cashback
FROM expenses e JOIN cashback_rates r ON e.payment_mode = r.payment_mode
WHERE e.amount_paid IS NOT NULL
  AND (e.cashback IS NULL OR e.cashback <> CAST(round(e.amount_paid * r.rate, 2) AS DECIMAL(12,2)))
"""


def unknown_modes(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Payment modes (NULL included) without a cashback rate, with rows and amounts.

    The ledger is aggregated per mode first, so the anti-join only sees one row
    per distinct mode.
    """
    per_mode = ledger.groupBy("payment_mode").agg(
        F.count(F.lit(1)).alias("row_count"), exact_total("amount_paid").alias("total_amount")
    )
    return per_mode.join(_rates(rates), F.col("payment_mode") == F.col("_mode"), "left_anti")


UNKNOWN_MODES_SQL = """
SELECT payment_mode, count(*) AS row_count, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_amount
FROM expenses e
WHERE NOT EXISTS (SELECT 1 FROM cashback_rates r WHERE r.payment_mode = e.payment_mode)
GROUP BY payment_mode
"""


def cashback_rate_drift(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Per payment mode and calendar year-month: the cashback rate paid next to the listed rate.

    Over rows with both an amount and a cashback: transactions, exact
    total_amount and total_cashback, effective_rate (total cashback over total
    amount, NULL when the amount sums to 0), the rate table's table_rate
    (NULL for a mode it does not list) and drift = effective_rate -
    table_rate. A rate change the table missed shows as drift in the months
    after it. The ledger is aggregated per mode and month before the rate
    lookup, so the join sees one row per group.
    """
    per_group = (
        ledger.where(F.col("amount_paid").isNotNull() & F.col("cashback").isNotNull())
        .groupBy("payment_mode", year_month("date").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            exact_total("amount_paid").alias("total_amount"),
            exact_total("cashback").alias("total_cashback"),
        )
    )
    effective = F.try_divide(F.col("total_cashback").cast("double"), F.col("total_amount").cast("double"))
    joined = per_group.join(_rates(rates), F.col("payment_mode") == F.col("_mode"), "left")
    return joined.select(
        "payment_mode",
        "year_month",
        "transactions",
        "total_amount",
        "total_cashback",
        effective.alias("effective_rate"),
        F.col("_rate").cast("double").alias("table_rate"),
        (effective - F.col("_rate").cast("double")).alias("drift"),
    ).orderBy(F.col("payment_mode").asc_nulls_first(), F.col("year_month").asc_nulls_first())


CASHBACK_RATE_DRIFT_SQL = """
WITH g AS (
  SELECT payment_mode, strftime(date, '%Y-%m') AS year_month, count(*) AS transactions,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_amount,
         CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback
  FROM expenses WHERE amount_paid IS NOT NULL AND cashback IS NOT NULL
  GROUP BY payment_mode, year_month
)
SELECT g.payment_mode, g.year_month, g.transactions, g.total_amount, g.total_cashback,
       CASE WHEN g.total_amount = 0 THEN NULL
            ELSE CAST(g.total_cashback AS DOUBLE) / CAST(g.total_amount AS DOUBLE) END AS effective_rate,
       CAST(r.rate AS DOUBLE) AS table_rate,
       CASE WHEN g.total_amount = 0 THEN NULL
            ELSE CAST(g.total_cashback AS DOUBLE) / CAST(g.total_amount AS DOUBLE) END
         - CAST(r.rate AS DOUBLE) AS drift
FROM g LEFT JOIN cashback_rates r ON g.payment_mode = r.payment_mode
ORDER BY g.payment_mode NULLS FIRST, g.year_month NULLS FIRST
"""


def category_cashback_efficiency(ledger: DataFrame) -> DataFrame:
    """Per category and payment mode: cashback earned per 100 spent, best mode first.

    Over rows with both an amount and a cashback: transactions, exact
    total_spent and total_cashback, cashback_per_100 (NULL when the spending
    sums to 0) and mode_rank (1 for the category's best mode; equal values
    share a rank). The ranking window runs on one row per category and mode.
    """
    groups = (
        ledger.where(F.col("amount_paid").isNotNull() & F.col("cashback").isNotNull())
        .groupBy("category", "payment_mode")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            exact_total("amount_paid").alias("total_spent"),
            exact_total("cashback").alias("total_cashback"),
        )
    )
    per_100 = F.try_divide(F.col("total_cashback").cast("double"), F.col("total_spent").cast("double")) * F.lit(100.0)
    ranked = groups.withColumn("cashback_per_100", per_100).withColumn(
        "mode_rank",
        F.dense_rank().over(Window.partitionBy("category").orderBy(F.col("cashback_per_100").desc_nulls_last())),
    )
    return ranked.orderBy(F.col("category").asc_nulls_first(), "mode_rank", F.col("payment_mode").asc_nulls_first())


CATEGORY_CASHBACK_EFFICIENCY_SQL = """
WITH g AS (
  SELECT category, payment_mode, count(*) AS transactions,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent,
         CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback
  FROM expenses WHERE amount_paid IS NOT NULL AND cashback IS NOT NULL
  GROUP BY category, payment_mode
), p AS (
  SELECT *, CASE WHEN total_spent = 0 THEN NULL
                 ELSE CAST(total_cashback AS DOUBLE) / CAST(total_spent AS DOUBLE) * 100 END AS cashback_per_100
  FROM g
)
SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY cashback_per_100 DESC NULLS LAST) AS mode_rank
FROM p ORDER BY category NULLS FIRST, mode_rank, payment_mode NULLS FIRST
"""
