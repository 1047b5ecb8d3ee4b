"""Dashboard reports: the tables behind each chart and metric.

Here `month` is the integer month (1 to 12) of the transaction date, years
merged, unless a report keeps years apart. Rows with a NULL date form one
group with a NULL month. Each report has a DuckDB twin `<NAME>_SQL` over a
view named `expenses`; the wide "view" helpers reshape a report for a chart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.calendar import (
    is_weekend,
    iso_week_start,
    iso_year,
    weekday_name,
    weekday_order,
    year_month,
)
from ledgerlens.functions.money import currency_label, exact_total, mean_as_double, percent_label
from ledgerlens.operators.aggregates import count_by, top_k, total_by, with_share
from ledgerlens.operators.reshape import complete_grid, pivot_wide, wide_totals
from ledgerlens.schema import MONEY_TOTAL

#: Columns of the wide tables, in the order of the charts' legends.
CATEGORIES = (
    "Food", "Groceries", "Transportation", "Bills", "Entertainment",
    "Subscriptions", "Healthcare", "Utilities", "Travel", "Gifts",
)
PAYMENT_MODES = ("UPI", "Online", "Cash", "CardTransaction", "Netbanking")

_WEEKDAYS_SQL = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"


def _month_of_date() -> F.Column:
    return F.month("date").alias("month")


def daily_totals(ledger: DataFrame) -> DataFrame:
    """The ledger added up per day, category, payment mode and whether cashback was earned.

    amount_paid and cashback hold exact totals, transactions says of how many rows, and amounts how many
    of these have an amount. Reports of totals give the same on these rows as on the ledger, and
    reports of counts and averages do if told the column that counts. Rows with cashback stay apart
    from the others, so `cashback > 0` still finds the same transactions.
    """
    earned = F.coalesce(F.col("cashback") > 0, F.lit(False))
    totals = ledger.groupBy("date", "category", "payment_mode", earned.alias("_earned")).agg(
        exact_total("amount_paid").alias("amount_paid"),
        exact_total("cashback").alias("cashback"),
        F.count(F.lit(1)).alias("transactions"),
        F.count("amount_paid").alias("amounts"),
    )
    return totals.drop("_earned")


def category_month_matrix(ledger: DataFrame) -> DataFrame:
    """Complete category x month grid of totals, zero-filled, for a stacked bar chart.

    Groups with a NULL category or a NULL total are dropped before the grid
    is built; the month is shown as text ('1' to '12', NULL stays NULL).
    """
    groups = (
        total_by(ledger, ["category", _month_of_date()], "amount_paid", "total_spent")
        .where(F.col("category").isNotNull() & F.col("total_spent").isNotNull())
        .withColumn("month", F.col("month").cast("string"))
    )
    domain = [F.lit(str(m)) for m in range(1, 13)] + [F.lit(None).cast("string")]
    return complete_grid(
        groups, "category", "month", "total_spent", domain, F.lit(0).cast(MONEY_TOTAL)
    )


CATEGORY_MONTH_MATRIX_SQL = """
WITH g AS (
  SELECT category, CAST(month(date) AS VARCHAR) AS month,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total
  FROM expenses GROUP BY category, month(date)
), k AS (SELECT * FROM g WHERE category IS NOT NULL AND total IS NOT NULL)
SELECT c.category, m.month, CAST(coalesce(k.total, 0) AS DECIMAL(22,2)) AS total_spent
FROM (SELECT DISTINCT category FROM k) c
CROSS JOIN (SELECT DISTINCT month FROM k) m
LEFT JOIN k ON k.category = c.category AND k.month IS NOT DISTINCT FROM m.month
"""


def category_month_view(ledger: DataFrame) -> DataFrame:
    """Wide form of `category_month_matrix`: one row per category, with columns 1 to 12 and no_date.

    A cell without spending is 0, also in months that the ledger doesn't have. The ledger is added up once.
    """
    def cell(month: Column, name: str) -> Column:
        return F.coalesce(exact_total(F.when(month, F.col("amount_paid"))), F.lit(0)).cast(MONEY_TOTAL).alias(name)

    months = [cell(F.month("date") == m, str(m)) for m in range(1, 13)]
    spent = ledger.where(F.col("category").isNotNull() & F.col("amount_paid").isNotNull())
    return spent.groupBy("category").agg(*months, cell(F.col("date").isNull(), "no_date")).orderBy("category")


CATEGORY_MONTH_VIEW_SQL = f"""
SELECT category, {", ".join(f'coalesce(sum(amount_paid) FILTER (WHERE month(date) = {m}), 0) AS "{m}"' for m in range(1, 13))},
       coalesce(sum(amount_paid) FILTER (WHERE date IS NULL), 0) AS no_date
FROM expenses WHERE category IS NOT NULL AND amount_paid IS NOT NULL GROUP BY category ORDER BY category
"""


def spending_cube(ledger: DataFrame) -> DataFrame:
    """Spending for every combination of category, payment mode and month, with all subtotals and the grand total.

    grouped_by names the keys of each row's level, so a missing key's own group differs from a subtotal. The
    ledger is read once: the finest level is added up first, and all others from it. An empty ledger has a grand total of 0 transactions.
    """
    keys = ("category", "payment_mode", "year_month")
    finest = ledger.groupBy("category", "payment_mode", year_month("date").alias("year_month")).agg(
        F.count("*").alias("transactions"), exact_total("amount_paid").alias("total_spent"), exact_total("cashback").alias("total_cashback")
    )
    sums = (
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
        exact_total("total_spent").alias("total_spent"),
        exact_total("total_cashback").alias("total_cashback"),
    )
    names = F.concat_ws(",", *[F.when(F.grouping(key) == 0, key) for key in keys]).alias("grouped_by")
    levels = finest.cube(*keys).agg(names, *sums).where("grouped_by != ''")
    total = finest.agg(*sums).select(F.lit("").alias("grouped_by"), *[F.lit(None).cast("string").alias(key) for key in keys], "transactions", "total_spent", "total_cashback")
    return levels.select("grouped_by", *keys, "transactions", "total_spent", "total_cashback").union(total)


SPENDING_CUBE_SQL = """
WITH e AS (SELECT *, strftime(date, '%Y-%m') AS year_month FROM expenses)
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(payment_mode) = 0 THEN 'payment_mode' END,
                 CASE WHEN grouping(year_month) = 0 THEN 'year_month' END) AS grouped_by,
       category, payment_mode, year_month, count(*) AS transactions, sum(amount_paid) AS total_spent, sum(cashback) AS total_cashback
FROM e GROUP BY CUBE (category, payment_mode, year_month)
"""


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Total per calendar month of the date, years merged, in month order."""
    return total_by(ledger, [_month_of_date()], "amount_paid", "total_spent").orderBy(
        F.col("month").asc_nulls_first()
    )


MONTHLY_TOTALS_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses GROUP BY month(date) ORDER BY month NULLS FIRST
"""


def payment_mode_shares(ledger: DataFrame) -> DataFrame:
    """Total per payment mode with its percentage share and a `12.3%` label."""
    totals = total_by(ledger, ["payment_mode"], "amount_paid", "total_spent")
    return with_share(totals, "total_spent").withColumn(
        "share_label", percent_label("share_percent")
    )


PAYMENT_MODE_SHARES_SQL = """
WITH g AS (
  SELECT payment_mode, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
  FROM expenses GROUP BY payment_mode
), s AS (SELECT sum(total_spent)::DOUBLE AS whole FROM g), p AS (
  SELECT payment_mode, total_spent, total_spent::DOUBLE / nullif(s.whole, 0) * 100 AS share_percent
  FROM g, s
)
SELECT payment_mode, total_spent, share_percent,
       CAST(round(share_percent, 1) AS DECIMAL(38,1))::VARCHAR || '%' AS share_label
FROM p
"""


def cashback_earned(ledger: DataFrame) -> DataFrame:
    """Total positive cashback, as a number and as a `$1,234.50` label."""
    total = ledger.where(F.col("cashback") > 0).agg(exact_total("cashback").alias("total_cashback"))
    return total.withColumn("display", currency_label("total_cashback"))


CASHBACK_EARNED_SQL = """
WITH t AS (
  SELECT CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback FROM expenses WHERE cashback > 0
)
SELECT total_cashback, '$' || format('{:,.2f}', CAST(total_cashback AS DECIMAL(38,2))) AS display
FROM t
"""


def peak_month(ledger: DataFrame) -> DataFrame:
    """The calendar year and month with the highest total; earlier months win ties."""
    totals = total_by(
        ledger, [F.year("date").alias("year"), _month_of_date()], "amount_paid", "total_spent"
    )
    return top_k(
        totals,
        [
            F.col("total_spent").desc_nulls_last(),
            F.col("year").asc_nulls_first(),
            F.col("month").asc_nulls_first(),
        ],
        1,
    )


PEAK_MONTH_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses GROUP BY year(date), month(date)
ORDER BY total_spent DESC NULLS LAST, year NULLS FIRST, month NULLS FIRST LIMIT 1
"""


def weekday_totals(ledger: DataFrame) -> DataFrame:
    """Total per weekday name, Monday to Sunday (the NULL day first)."""
    return total_by(
        ledger, [weekday_name("date").alias("day")], "amount_paid", "total_spent"
    ).orderBy(*weekday_order("day"))


WEEKDAY_TOTALS_SQL = f"""
SELECT strftime(date, '%A') AS day, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses GROUP BY day
ORDER BY coalesce(list_position({_WEEKDAYS_SQL}, day), 0), day NULLS FIRST
"""


def average_spent_metric(ledger: DataFrame, count: str | None = None) -> DataFrame:
    """Average amount per transaction, as a number and as a `$1,234.50` label."""
    avg = ledger.agg(mean_as_double("amount_paid", count).alias("avg_spent"))
    return avg.withColumn("display", currency_label("avg_spent"))


AVERAGE_SPENT_METRIC_SQL = """
WITH a AS (
  SELECT sum(amount_paid)::DOUBLE / nullif(count(amount_paid), 0) AS avg_spent FROM expenses
)
SELECT avg_spent, '$' || format('{:,.2f}', CAST(round(avg_spent, 2) AS DECIMAL(38,2))) AS display
FROM a
"""


def category_year_month(ledger: DataFrame) -> DataFrame:
    """Total per year, month and category, with an unpadded `2023-1` label."""
    totals = total_by(
        ledger,
        [F.year("date").alias("year"), _month_of_date(), "category"],
        "amount_paid",
        "total_spent",
    )
    label = F.when(
        F.col("year").isNotNull(),
        F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string")),
    )
    return totals.withColumn("year_month", label).orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


CATEGORY_YEAR_MONTH_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, category,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent,
       CASE WHEN year(date) IS NOT NULL THEN year(date)::VARCHAR || '-' || month(date)::VARCHAR END
         AS year_month
FROM expenses GROUP BY year(date), month(date), category
ORDER BY year NULLS FIRST, month NULLS FIRST
"""


def category_year_month_view(ledger: DataFrame) -> DataFrame:
    """Wide form: one row per year-month label, one column per category, in time order."""
    order = F.year("date") * 12 + F.month("date")
    label = F.concat(F.year("date").cast("string"), F.lit("-"), F.month("date").cast("string"))
    wide = wide_totals(ledger.withColumn("_order", order), [label.alias("year_month"), "_order"], "category", CATEGORIES, "amount_paid")
    return wide.orderBy(F.col("_order").asc_nulls_first()).drop("_order")


def mode_month_totals(ledger: DataFrame) -> DataFrame:
    """Total per calendar month and payment mode, for a stacked bar chart."""
    return total_by(
        ledger, [_month_of_date(), "payment_mode"], "amount_paid", "total_spent"
    ).orderBy(F.col("month").asc_nulls_first())


MODE_MONTH_TOTALS_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month, payment_mode,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses GROUP BY month(date), payment_mode ORDER BY month NULLS FIRST
"""


def mode_month_totals_view(ledger: DataFrame) -> DataFrame:
    """Wide form: one row per month, one column per payment mode."""
    wide = wide_totals(ledger, [_month_of_date()], "payment_mode", PAYMENT_MODES, "amount_paid")
    return wide.orderBy(F.col("month").asc_nulls_first())


def mode_counts(ledger: DataFrame, count: str | None = None) -> DataFrame:
    """Transactions per payment mode, most used first."""
    return count_by(ledger, ["payment_mode"], "transaction_count", count).orderBy(
        F.col("transaction_count").desc()
    )


MODE_COUNTS_SQL = """
SELECT payment_mode, count(*) AS transaction_count
FROM expenses GROUP BY payment_mode ORDER BY transaction_count DESC
"""


def monthly_average(ledger: DataFrame, count: str | None = None) -> DataFrame:
    """Average amount per transaction per calendar month, all categories."""
    return (
        ledger.groupBy(_month_of_date())
        .agg(mean_as_double("amount_paid", count).alias("avg_spent"))
        .orderBy(F.col("month").asc_nulls_first())
    )


MONTHLY_AVERAGE_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month,
       sum(amount_paid)::DOUBLE / nullif(count(amount_paid), 0) AS avg_spent
FROM expenses GROUP BY month(date) ORDER BY month NULLS FIRST
"""


def mode_cashback_shares(ledger: DataFrame) -> DataFrame:
    """Positive cashback per payment mode with its percentage share and label."""
    totals = total_by(
        ledger.where(F.col("cashback") > 0), ["payment_mode"], "cashback", "total_cashback"
    )
    return with_share(totals, "total_cashback").withColumn(
        "share_label", percent_label("share_percent")
    )


MODE_CASHBACK_SHARES_SQL = """
WITH g AS (
  SELECT payment_mode, CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback
  FROM expenses WHERE cashback > 0 GROUP BY payment_mode
), s AS (SELECT sum(total_cashback)::DOUBLE AS whole FROM g), p AS (
  SELECT payment_mode, total_cashback,
         total_cashback::DOUBLE / nullif(s.whole, 0) * 100 AS share_percent
  FROM g, s
)
SELECT payment_mode, total_cashback, share_percent,
       CAST(round(share_percent, 1) AS DECIMAL(38,1))::VARCHAR || '%' AS share_label
FROM p
"""


def category_month_total(ledger: DataFrame, category: str = "Bills", month: int = 5) -> DataFrame:
    """Total for one category in one calendar month of any year, with a label.

    A NULL total is shown as `$0.00`.
    """
    rows = ledger.where((F.col("category") == category) & (F.month("date") == month))
    total = rows.agg(exact_total("amount_paid").alias("total_spent"))
    return total.withColumn("display", currency_label("total_spent", null_as_zero=True))


CATEGORY_MONTH_TOTAL_SQL = """
WITH t AS (
  SELECT CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
  FROM expenses WHERE category = 'Bills' AND month(date) = 5
)
SELECT total_spent,
       '$' || format('{:,.2f}', CAST(coalesce(total_spent, 0) AS DECIMAL(38,2))) AS display
FROM t
"""


def date_range_totals(
    ledger: DataFrame,
    start: dt.date = dt.date(2023, 12, 27),
    end: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """Total per category within an inclusive date range, largest first."""
    rows = ledger.where(F.col("date").between(F.lit(start), F.lit(end)))
    return total_by(rows, ["category"], "amount_paid", "total_spent").orderBy(
        F.col("total_spent").desc_nulls_last()
    )


DATE_RANGE_TOTALS_SQL = """
SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses WHERE date BETWEEN DATE '2023-12-27' AND DATE '2023-12-31'
GROUP BY category ORDER BY total_spent DESC NULLS LAST
"""


def category_by_month(ledger: DataFrame, category: str, alias: str) -> DataFrame:
    """Total of one category per calendar month of the date; absent months stay absent."""
    rows = ledger.where(F.col("category") == category)
    return total_by(rows, [_month_of_date()], "amount_paid", alias).orderBy(
        F.col("month").asc_nulls_first()
    )


def food_by_month(ledger: DataFrame) -> DataFrame:
    """Food spending per calendar month of the date."""
    return category_by_month(ledger, "Food", "total_food_spent")


FOOD_BY_MONTH_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_food_spent
FROM expenses WHERE category = 'Food' GROUP BY month(date) ORDER BY month NULLS FIRST
"""


def entertainment_by_month(ledger: DataFrame) -> DataFrame:
    """Entertainment spending per calendar month of the date."""
    return category_by_month(ledger, "Entertainment", "total_entertainment_spent")


ENTERTAINMENT_BY_MONTH_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_entertainment_spent
FROM expenses WHERE category = 'Entertainment' GROUP BY month(date) ORDER BY month NULLS FIRST
"""


def category_with_cashback(ledger: DataFrame) -> DataFrame:
    """Spending and cashback per category over transactions that earned cashback."""
    return (
        ledger.where(F.col("cashback") > 0)
        .groupBy("category")
        .agg(
            exact_total("amount_paid").alias("total_spent"),
            exact_total("cashback").alias("total_cashback"),
        )
        .orderBy(F.col("total_spent").desc_nulls_last())
    )


CATEGORY_WITH_CASHBACK_SQL = """
SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent,
       CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback
FROM expenses WHERE cashback > 0 GROUP BY category ORDER BY total_spent DESC NULLS LAST
"""


def category_average(ledger: DataFrame, count: str | None = None) -> DataFrame:
    """Average amount per transaction in each category, highest first."""
    return (
        ledger.groupBy("category")
        .agg(mean_as_double("amount_paid", count).alias("avg_spent"))
        .orderBy(F.col("avg_spent").desc_nulls_last())
    )


CATEGORY_AVERAGE_SQL = """
SELECT category, sum(amount_paid)::DOUBLE / nullif(count(amount_paid), 0) AS avg_spent
FROM expenses GROUP BY category ORDER BY avg_spent DESC NULLS LAST
"""


def top_categories_in_month(ledger: DataFrame, month: int = 12, k: int = 5) -> DataFrame:
    """The `k` categories with the largest spending in one calendar month of any year."""
    totals = month_category_totals(ledger, month)
    return top_k(
        totals,
        [F.col("total_spent").desc_nulls_last(), F.col("category").asc_nulls_first()],
        k,
    )


TOP_CATEGORIES_IN_MONTH_SQL = """
SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses WHERE month(date) = 12 GROUP BY category
ORDER BY total_spent DESC NULLS LAST, category NULLS FIRST LIMIT 5
"""


def month_category_totals(ledger: DataFrame, month: int = 12) -> DataFrame:
    """Total per category within one calendar month of any year, largest first."""
    rows = ledger.where(F.month("date") == month)
    return total_by(rows, ["category"], "amount_paid", "total_spent").orderBy(
        F.col("total_spent").desc_nulls_last()
    )


MONTH_CATEGORY_TOTALS_SQL = """
SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses WHERE month(date) = 12 GROUP BY category ORDER BY total_spent DESC NULLS LAST
"""


def category_mode_matrix(ledger: DataFrame) -> DataFrame:
    """Total per (category, payment mode) pair present; absent pairs stay absent."""
    return total_by(
        ledger, ["category", "payment_mode"], "amount_paid", "total_spent"
    ).orderBy(F.col("category").asc_nulls_first())


CATEGORY_MODE_MATRIX_SQL = """
SELECT category, payment_mode, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses GROUP BY category, payment_mode ORDER BY category NULLS FIRST
"""


def category_mode_matrix_view(ledger: DataFrame) -> DataFrame:
    """Wide form: one row per category, one column per payment mode."""
    wide = wide_totals(ledger, ["category"], "payment_mode", PAYMENT_MODES, "amount_paid")
    return wide.orderBy(F.col("category").asc_nulls_first())


def mode_average_cashback(ledger: DataFrame, count: str | None = None) -> DataFrame:
    """Average positive cashback per payment mode, highest first."""
    return (
        ledger.where(F.col("cashback") > 0)
        .groupBy("payment_mode")
        .agg(mean_as_double("cashback", count).alias("avg_cashback"))
        .orderBy(F.col("avg_cashback").desc_nulls_last())
    )


MODE_AVERAGE_CASHBACK_SQL = """
SELECT payment_mode, sum(cashback)::DOUBLE / count(cashback) AS avg_cashback
FROM expenses WHERE cashback > 0 GROUP BY payment_mode ORDER BY avg_cashback DESC
"""


def monthly_cashback(ledger: DataFrame) -> DataFrame:
    """Positive cashback per calendar month of the date, years merged."""
    return total_by(
        ledger.where(F.col("cashback") > 0), [_month_of_date()], "cashback", "total_cashback"
    ).orderBy(F.col("month").asc_nulls_first())


MONTHLY_CASHBACK_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback
FROM expenses WHERE cashback > 0 GROUP BY month(date) ORDER BY month NULLS FIRST
"""


def category_daily_totals(ledger: DataFrame) -> DataFrame:
    """Total per day and category, the series behind a category-over-time chart."""
    return total_by(
        ledger, [F.col("date").alias("spending_date"), "category"], "amount_paid", "total_spent"
    ).orderBy(F.col("spending_date").asc_nulls_first())


CATEGORY_DAILY_TOTALS_SQL = """
SELECT date AS spending_date, category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses GROUP BY date, category ORDER BY spending_date NULLS FIRST
"""


def category_daily_totals_view(ledger: DataFrame) -> DataFrame:
    """Wide form: one row per day, one column per category."""
    wide = wide_totals(ledger, [F.col("date").alias("spending_date")], "category", CATEGORIES, "amount_paid")
    return wide.orderBy(F.col("spending_date").asc_nulls_first())


def payment_mode_shift(ledger: DataFrame) -> DataFrame:
    """Per calendar year-month and payment mode: shares of the month and their change.

    Columns: year_month, payment_mode, transactions, total_spent,
    transaction_share and spend_share (percent of the month's transactions
    and spending; spend_share NULL when the month's spending sums to 0 or
    NULL), and transaction_share_change and spend_share_change against the
    mode's previous month present. Rows without a date are left out. The
    month windows and the per-mode windows run on one row per month and mode.
    """
    dated = ledger.where(F.col("date").isNotNull())
    groups = dated.groupBy(year_month("date").alias("year_month"), "payment_mode").agg(
        F.count(F.lit(1)).alias("transactions"), exact_total("amount_paid").alias("total_spent")
    )
    month = Window.partitionBy("year_month")
    shares = groups.withColumn(
        "transaction_share",
        F.col("transactions").cast("double") / F.sum("transactions").over(month).cast("double") * F.lit(100.0),
    ).withColumn(
        "spend_share",
        F.try_divide(F.col("total_spent").cast("double"), F.sum("total_spent").over(month).cast("double"))
        * F.lit(100.0),
    )
    by_mode = Window.partitionBy("payment_mode").orderBy("year_month")
    return (
        shares.withColumn(
            "transaction_share_change", F.col("transaction_share") - F.lag("transaction_share").over(by_mode)
        )
        .withColumn("spend_share_change", F.col("spend_share") - F.lag("spend_share").over(by_mode))
        .orderBy("year_month", F.col("payment_mode").asc_nulls_first())
    )


PAYMENT_MODE_SHIFT_SQL = """
WITH g AS (
  SELECT strftime(date, '%Y-%m') AS year_month, payment_mode, count(*) AS transactions,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
  FROM expenses WHERE date IS NOT NULL GROUP BY year_month, payment_mode
), s AS (
  SELECT *,
         CAST(transactions AS DOUBLE) / sum(transactions) OVER (PARTITION BY year_month) * 100 AS transaction_share,
         CASE WHEN sum(total_spent) OVER (PARTITION BY year_month) = 0 THEN NULL
              ELSE CAST(total_spent AS DOUBLE)
                   / CAST(sum(total_spent) OVER (PARTITION BY year_month) AS DOUBLE) * 100 END AS spend_share
  FROM g
)
SELECT year_month, payment_mode, transactions, total_spent, transaction_share, spend_share,
       transaction_share - lag(transaction_share) OVER (PARTITION BY payment_mode ORDER BY year_month)
         AS transaction_share_change,
       spend_share - lag(spend_share) OVER (PARTITION BY payment_mode ORDER BY year_month) AS spend_share_change
FROM s ORDER BY year_month, payment_mode NULLS FIRST
"""


def iso_week_totals(ledger: DataFrame) -> DataFrame:
    """Spending per ISO year and week, with the weekend's part, for weekly budgeting.

    Columns: iso_year, iso_week, week_start (its Monday), transactions,
    total_spent, weekend_spent and weekend_share (percent of the week's
    spending on Saturday and Sunday; NULL when the week sums to 0 or NULL).
    Rows without a date are left out; weeks are in time order.
    """
    dated = ledger.where(F.col("date").isNotNull())
    weekend_amount = F.when(is_weekend("date"), F.col("amount_paid"))
    weeks = dated.groupBy(
        iso_year("date").alias("iso_year"),
        F.weekofyear("date").alias("iso_week"),
        iso_week_start("date").alias("week_start"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_total("amount_paid").alias("total_spent"),
        exact_total(weekend_amount).alias("weekend_spent"),
    )
    return weeks.withColumn(
        "weekend_share",
        F.try_divide(
            F.coalesce(F.col("weekend_spent"), F.lit(0)).cast("double"), F.col("total_spent").cast("double")
        )
        * F.lit(100.0),
    ).orderBy("week_start")


ISO_WEEK_TOTALS_SQL = """
SELECT isoyear(date) AS iso_year, weekofyear(date) AS iso_week,
       CAST(date_trunc('week', date) AS DATE) AS week_start,
       count(*) AS transactions,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent,
       CAST(sum(amount_paid) FILTER (WHERE dayofweek(date) IN (0, 6)) AS DECIMAL(22,2)) AS weekend_spent,
       CASE WHEN sum(amount_paid) = 0 THEN NULL
            ELSE CAST(coalesce(sum(amount_paid) FILTER (WHERE dayofweek(date) IN (0, 6)), 0) AS DOUBLE)
                 / CAST(sum(amount_paid) AS DOUBLE) * 100 END AS weekend_share
FROM expenses WHERE date IS NOT NULL
GROUP BY iso_year, iso_week, week_start
ORDER BY week_start
"""


def payment_mode_by_weekday(ledger: DataFrame) -> DataFrame:
    """Per weekday and payment mode: transactions, spending and the mode's share of the day.

    Columns: day (weekday name), payment_mode, transactions, total_spent and
    transaction_share (percent of the weekday's transactions). Rows without a
    date are left out; Monday to Sunday. The share window runs on one row per
    weekday and mode.
    """
    dated = ledger.where(F.col("date").isNotNull())
    groups = dated.groupBy(weekday_name("date").alias("day"), "payment_mode").agg(
        F.count(F.lit(1)).alias("transactions"), exact_total("amount_paid").alias("total_spent")
    )
    share = (
        F.col("transactions").cast("double")
        / F.sum("transactions").over(Window.partitionBy("day")).cast("double")
        * F.lit(100.0)
    )
    return groups.withColumn("transaction_share", share).orderBy(
        *weekday_order("day"), F.col("payment_mode").asc_nulls_first()
    )


PAYMENT_MODE_BY_WEEKDAY_SQL = f"""
WITH g AS (
  SELECT strftime(date, '%A') AS day, payment_mode, count(*) AS transactions,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
  FROM expenses WHERE date IS NOT NULL GROUP BY day, payment_mode
)
SELECT *, CAST(transactions AS DOUBLE) / sum(transactions) OVER (PARTITION BY day) * 100 AS transaction_share
FROM g
ORDER BY coalesce(list_position({_WEEKDAYS_SQL}, day), 0), day NULLS FIRST, payment_mode NULLS FIRST
"""


def category_seasonality(ledger: DataFrame) -> DataFrame:
    """Per category and month of the year (years merged): how that month compares with the rest.

    Columns: category, month (1 to 12), months_seen (year-months with a
    total), average_total (mean of those monthly totals), overall_average
    (mean of all the category's monthly totals) and seasonal_index
    (average_total / overall_average; NULL when that is 0). Rows without a
    date and months whose total is NULL are left out. Everything after the
    first aggregation runs on one row per category and year-month.
    """
    totals = (
        ledger.where(F.col("date").isNotNull())
        .groupBy("category", F.year("date").alias("_y"), F.month("date").alias("month"))
        .agg(exact_total("amount_paid").alias("_total"))
        .where(F.col("_total").isNotNull())
    )
    x = F.col("_total").cast("double")
    with_overall = totals.withColumn("overall_average", F.avg(x).over(Window.partitionBy("category")))
    by_month = with_overall.groupBy("category", "month", "overall_average").agg(
        F.count(F.lit(1)).alias("months_seen"), F.avg(x).alias("average_total")
    )
    return by_month.select(
        "category",
        "month",
        "months_seen",
        "average_total",
        "overall_average",
        F.try_divide(F.col("average_total"), F.col("overall_average")).alias("seasonal_index"),
    ).orderBy(F.col("category").asc_nulls_first(), "month")


CATEGORY_SEASONALITY_SQL = """
WITH t AS (
  SELECT category, year(date) AS y, month(date) AS m, sum(amount_paid) AS total
  FROM expenses WHERE date IS NOT NULL GROUP BY category, year(date), month(date)
  HAVING sum(amount_paid) IS NOT NULL
), o AS (
  SELECT *, avg(CAST(total AS DOUBLE)) OVER (PARTITION BY category) AS overall_average FROM t
)
SELECT category, m AS month, count(*) AS months_seen, avg(CAST(total AS DOUBLE)) AS average_total,
       overall_average,
       CASE WHEN overall_average = 0 THEN NULL ELSE avg(CAST(total AS DOUBLE)) / overall_average END
         AS seasonal_index
FROM o GROUP BY category, m, overall_average
ORDER BY category NULLS FIRST, m
"""


def description_spend_concentration(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Per category: the share of spending held by its k largest descriptions, and a concentration index.

    Only descriptions with a total above 0 take part. The index is the sum of their squared shares: 1 if one
    description has it all, 1 / descriptions if all have the same.
    """
    totals = ledger.groupBy("category", "description").agg(exact_total("amount_paid").alias("total"))
    totals = totals.withColumn("part", F.when(F.col("total") > 0, F.col("total")))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.col("part").desc_nulls_last(), "description"))
    total = F.sum("part")
    part = F.col("part").cast("double")
    return (
        totals.withColumn("rank", rank).groupBy("category")
        .agg(
            F.count("part").alias("descriptions"),
            total.cast(MONEY_TOTAL).alias("total_spent"),
            (F.sum(F.when(F.col("rank") <= k, F.col("part"))).cast("double") / total.cast("double")).alias("top_share"),
            (F.sum(part * part) / (total.cast("double") * total.cast("double"))).alias("concentration_index"),
        )
    )
