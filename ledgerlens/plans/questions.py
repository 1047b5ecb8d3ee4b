"""The ledger questions: totals, rankings, trends and row filters.

Each function takes the ledger DataFrame (seven columns, see
`ledgerlens.schema`) and returns a lazy DataFrame. Text keys are compared as
stored: case, spaces and Unicode matter, and a NULL key is a group of its own.
Totals are exact DECIMAL(22,2) sums; averages are exact sums divided by counts,
as doubles.

Each function has a DuckDB twin `<NAME>_SQL` over a view named `expenses`,
written independently of the Spark code, which the tests compare it with.

Filters are written on bare columns (equality, IN, ranges), so they reach the
Parquet scan as pushed filters; a calendar year is a date range for the same
reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.calendar import (
    calendar_order,
    in_year,
    is_weekend,
    month_name,
    year_month,
)
from ledgerlens.functions.money import exact_total, mean_as_double, share_percent
from ledgerlens.operators.aggregates import count_by, top_k, total_by
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.trends import with_trend
from ledgerlens.schema import LEDGER_COLUMNS, MONEY_TOTAL, MONTH_NAMES
from ledgerlens.session import freeze

_MONTH_FIELD = ", ".join(f"'{m}'" for m in MONTH_NAMES)
# DuckDB: 1-based position in the calendar, 0 for anything else.
_SQL_MONTH_POS = f"coalesce(list_position([{_MONTH_FIELD}], month), 0)"


def category_totals(ledger: DataFrame) -> DataFrame:
    """Total spent per category, largest first (NULL totals last)."""
    return total_by(ledger, ["category"], "amount_paid", "total_expenses").orderBy(
        F.col("total_expenses").desc_nulls_last()
    )


CATEGORY_TOTALS_SQL = """
SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses GROUP BY category ORDER BY total_expenses DESC NULLS LAST
"""


def payment_mode_totals(ledger: DataFrame) -> DataFrame:
    """Total spent per payment mode, largest first; unknown modes are ordinary groups."""
    return total_by(ledger, ["payment_mode"], "amount_paid", "total_expenses").orderBy(
        F.col("total_expenses").desc_nulls_last()
    )


PAYMENT_MODE_TOTALS_SQL = """
SELECT payment_mode, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses GROUP BY payment_mode ORDER BY total_expenses DESC NULLS LAST
"""


def total_cashback(ledger: DataFrame) -> DataFrame:
    """Sum of all recorded cashback, zero and negative values included."""
    return ledger.agg(exact_total("cashback").alias("total_cashback"))


TOTAL_CASHBACK_SQL = """
SELECT CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback FROM expenses
"""


def top_categories(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The `k` categories with the largest totals; ties go to the smaller name."""
    totals = total_by(ledger, ["category"], "amount_paid", "total_expenses")
    return top_k(
        totals,
        [F.col("total_expenses").desc_nulls_last(), F.col("category").asc_nulls_first()],
        k,
    )


TOP_CATEGORIES_SQL = """
SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses GROUP BY category
ORDER BY total_expenses DESC NULLS LAST, category ASC NULLS FIRST LIMIT 5
"""


def category_by_mode(ledger: DataFrame, category: str = "Transportation") -> DataFrame:
    """Spending on one category split by payment mode, largest first."""
    rows = ledger.where(F.col("category") == category)
    return total_by(rows, ["payment_mode"], "amount_paid", "total_expenses").orderBy(
        F.col("total_expenses").desc_nulls_last()
    )


CATEGORY_BY_MODE_SQL = """
SELECT payment_mode, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses WHERE category = 'Transportation'
GROUP BY payment_mode ORDER BY total_expenses DESC NULLS LAST
"""


def cashback_rows(ledger: DataFrame) -> DataFrame:
    """Transactions with cashback strictly above zero, largest cashback first.

    The other columns break ties, so that many equal cashbacks are sorted by several tasks.
    """
    return ledger.where(F.col("cashback") > 0).orderBy(F.col("cashback").desc(), *[c for c in LEDGER_COLUMNS if c != "cashback"])


CASHBACK_ROWS_SQL = """
SELECT * FROM expenses WHERE cashback > 0 ORDER BY cashback DESC
"""


def month_name_totals(ledger: DataFrame) -> DataFrame:
    """Total per stored month name (years merged), in calendar order."""
    return total_by(ledger, ["month"], "amount_paid", "total_expenses").orderBy(
        *calendar_order("month")
    )


MONTH_NAME_TOTALS_SQL = f"""
SELECT month, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses GROUP BY month
ORDER BY {_SQL_MONTH_POS}, CASE WHEN {_SQL_MONTH_POS} = 0 THEN month END NULLS FIRST
"""


def category_month_totals(
    ledger: DataFrame, categories: Sequence[str] = ("Travel", "Entertainment", "Gifts")
) -> DataFrame:
    """Per stored month, the spending of a few categories; every month is listed."""
    rows = ledger.where(F.col("category").isin(*categories))
    return total_by(rows, ["category", "month"], "amount_paid", "total_expenses").orderBy(
        F.col("category").asc_nulls_first(), F.col("total_expenses").desc_nulls_last()
    )


CATEGORY_MONTH_TOTALS_SQL = """
SELECT category, month, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses WHERE category IN ('Travel', 'Entertainment', 'Gifts')
GROUP BY category, month ORDER BY category, total_expenses DESC NULLS LAST
"""


def recurring_payments(
    ledger: DataFrame,
    descriptions: Sequence[str] = ("Health insurance premium", "Property tax payment"),
) -> DataFrame:
    """How often and how much named recurring payments occur per stored month."""
    rows = ledger.where(F.col("description").isin(*descriptions))
    return (
        rows.groupBy("description", "month")
        .agg(
            F.count(F.lit(1)).alias("occurrence_count"),
            exact_total("amount_paid").alias("total_expenses"),
        )
        .orderBy(
            F.col("description").asc_nulls_first(),
            F.col("occurrence_count").desc(),
            F.col("total_expenses").desc_nulls_last(),
        )
    )


RECURRING_PAYMENTS_SQL = """
SELECT description, month, count(*) AS occurrence_count,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses
WHERE description IN ('Health insurance premium', 'Property tax payment')
GROUP BY description, month
ORDER BY description, occurrence_count DESC, total_expenses DESC NULLS LAST
"""


# Largest month-to-run map (one row per description and month of a run)
# broadcast to the ledger rows; beyond it the rows are joined by a shuffle.
MAX_BROADCAST_RUN_MONTHS = 2_000_000


def _month_label(index: Column) -> Column:
    """yyyy-MM of a month index (year * 12 + month - 1)."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def recurring_descriptions(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Descriptions seen in at least `min_months` consecutive calendar months.

    One row per run of consecutive months: description, first_month,
    last_month (yyyy-MM), months, transactions, exact total_spent,
    average_amount and amount_stddev (sample) over the run's rows. Rows
    without a date or description are left out. Longest runs first.

    Runs are found on one row per (description, month) with a window per
    description (gaps and islands: month index minus its rank is constant
    along a run). The rows are then matched to their run through that
    month-to-run map, frozen and broadcast when a count proves it small, and
    aggregated per run.
    """
    dated = ledger.where(F.col("date").isNotNull() & F.col("description").isNotNull()).withColumn(
        "_m", F.year("date") * 12 + F.month("date") - 1
    )
    months = dated.groupBy("description", "_m").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("description").orderBy("_m")
    runs = months.withColumn("_run", F.col("_m") - F.row_number().over(order))
    spans = (
        runs.groupBy("description", "_run")
        .agg(F.count(F.lit(1)).alias("months"), F.min("_m").alias("_first"), F.max("_m").alias("_last"))
        .where(F.col("months") >= min_months)
    )
    month_to_run = freeze(
        runs.join(spans.select("description", "_run"), ["description", "_run"], "left_semi").select(
            "description", "_m", "_run"
        )
    )
    mapping = broadcast_if_small(month_to_run, MAX_BROADCAST_RUN_MONTHS)
    per_run = (
        dated.join(mapping, ["description", "_m"])
        .groupBy("description", "_run")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            exact_total("amount_paid").alias("total_spent"),
            mean_as_double("amount_paid").alias("average_amount"),
            F.stddev_samp(F.col("amount_paid").cast("double")).alias("amount_stddev"),
        )
    )
    return (
        per_run.join(spans, ["description", "_run"])
        .select(
            "description",
            _month_label(F.col("_first")).alias("first_month"),
            _month_label(F.col("_last")).alias("last_month"),
            "months",
            "transactions",
            "total_spent",
            "average_amount",
            "amount_stddev",
        )
        .orderBy(F.col("months").desc(), "description", "first_month")
    )


RECURRING_DESCRIPTIONS_SQL = """
WITH d AS (
  SELECT *, year(date) * 12 + month(date) - 1 AS m FROM expenses
  WHERE date IS NOT NULL AND description IS NOT NULL
), mon AS (SELECT DISTINCT description, m FROM d),
r AS (SELECT description, m, m - row_number() OVER (PARTITION BY description ORDER BY m) AS run FROM mon),
k AS (
  SELECT description, run, count(*) AS months, min(m) AS f, max(m) AS l
  FROM r GROUP BY description, run HAVING count(*) >= 3
)
SELECT k.description,
       printf('%04d-%02d', k.f // 12, k.f % 12 + 1) AS first_month,
       printf('%04d-%02d', k.l // 12, k.l % 12 + 1) AS last_month,
       k.months, count(*) AS transactions,
       CAST(sum(d.amount_paid) AS DECIMAL(22,2)) AS total_spent,
       CAST(avg(d.amount_paid) AS DOUBLE) AS average_amount,
       stddev_samp(CAST(d.amount_paid AS DOUBLE)) AS amount_stddev
FROM d JOIN r USING (description, m) JOIN k USING (description, run)
GROUP BY k.description, k.run, k.f, k.l, k.months
ORDER BY k.months DESC, k.description, first_month
"""


def month_name_cashback(ledger: DataFrame) -> DataFrame:
    """Total cashback per stored month name, in calendar order."""
    return total_by(ledger, ["month"], "cashback", "total_cashback").orderBy(
        *calendar_order("month")
    )


MONTH_NAME_CASHBACK_SQL = f"""
SELECT month, CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback
FROM expenses GROUP BY month
ORDER BY {_SQL_MONTH_POS}, CASE WHEN {_SQL_MONTH_POS} = 0 THEN month END NULLS FIRST
"""


def spending_trend(ledger: DataFrame) -> DataFrame:
    """Month-over-month trend over stored month names.

    Months are aggregated first (one partial row per month and task), then
    the window compares each month with the previous one present.
    """
    totals = month_name_totals(ledger)
    order = calendar_order("month")
    return with_trend(
        totals, "total_expenses", order, "previous_month_spent", "spending_trend"
    ).orderBy(*order)


SPENDING_TREND_SQL = f"""
WITH totals AS (
  SELECT month, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses,
         {_SQL_MONTH_POS} AS pos
  FROM expenses GROUP BY month
), ordered AS (
  SELECT month, total_expenses,
         lag(total_expenses) OVER (ORDER BY pos, CASE WHEN pos = 0 THEN month END NULLS FIRST)
           AS previous_month_spent,
         pos
  FROM totals
)
SELECT month, total_expenses, previous_month_spent,
       CASE WHEN total_expenses > previous_month_spent THEN 'Increasing'
            WHEN total_expenses < previous_month_spent THEN 'Decreasing'
            ELSE 'Stable' END AS spending_trend
FROM ordered ORDER BY pos, CASE WHEN pos = 0 THEN month END NULLS FIRST
"""


def category_trend(ledger: DataFrame) -> DataFrame:
    """Per category, each year-month's total against the previous one present.

    The window is partitioned by category, so series are spread over tasks and
    each holds one row per month, not the transactions.
    """
    dated = ledger.where(F.col("date").isNotNull())
    totals = total_by(
        dated, ["category", year_month("date").alias("year_month")], "amount_paid", "total_spent"
    )
    return with_trend(
        totals,
        "total_spent",
        [F.col("year_month").asc()],
        "previous_spent",
        "trend",
        partition_by=["category"],
    ).orderBy(F.col("category").asc_nulls_first(), "year_month")


CATEGORY_TREND_SQL = """
WITH totals AS (
  SELECT category, strftime(date, '%Y-%m') AS year_month,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
  FROM expenses WHERE date IS NOT NULL GROUP BY category, year_month
), prev AS (
  SELECT *, lag(total_spent) OVER (PARTITION BY category ORDER BY year_month) AS previous_spent
  FROM totals
)
SELECT category, year_month, total_spent, previous_spent,
       CASE WHEN total_spent > previous_spent THEN 'Increasing'
            WHEN total_spent < previous_spent THEN 'Decreasing'
            ELSE 'Stable' END AS trend
FROM prev ORDER BY category NULLS FIRST, year_month
"""


def category_month_trend_share(ledger: DataFrame) -> DataFrame:
    """Per category and year-month: spending, its share of the month, and the change in share.

    Columns: category, year_month, total_spent, month_total (all categories),
    share_percent (total_spent / month_total * 100, NULL when the month sums
    to 0 or NULL), previous_share (the category's share in its previous month
    present) and share_change. Both windows run on one row per category and
    month: the month total is partitioned by month, the previous share by
    category.
    """
    dated = ledger.where(F.col("date").isNotNull())
    totals = total_by(
        dated, ["category", year_month("date").alias("year_month")], "amount_paid", "total_spent"
    )
    month_total = F.sum("total_spent").over(Window.partitionBy("year_month"))
    shares = totals.withColumn("month_total", month_total.cast(MONEY_TOTAL)).withColumn(
        "share_percent",
        F.try_divide(F.col("total_spent").cast("double"), F.col("month_total").cast("double")) * F.lit(100.0),
    )
    previous = F.lag("share_percent").over(Window.partitionBy("category").orderBy("year_month"))
    return (
        shares.withColumn("previous_share", previous)
        .withColumn("share_change", F.col("share_percent") - F.col("previous_share"))
        .orderBy(F.col("category").asc_nulls_first(), "year_month")
    )


CATEGORY_MONTH_TREND_SHARE_SQL = """
WITH totals AS (
  SELECT category, strftime(date, '%Y-%m') AS year_month,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
  FROM expenses WHERE date IS NOT NULL GROUP BY category, year_month
), shares AS (
  SELECT *, CAST(sum(total_spent) OVER (PARTITION BY year_month) AS DECIMAL(22,2)) AS month_total
  FROM totals
), pct AS (
  SELECT *, CASE WHEN month_total = 0 THEN NULL
                 ELSE CAST(total_spent AS DOUBLE) / CAST(month_total AS DOUBLE) * 100 END AS share_percent
  FROM shares
)
SELECT category, year_month, total_spent, month_total, share_percent,
       lag(share_percent) OVER (PARTITION BY category ORDER BY year_month) AS previous_share,
       share_percent - lag(share_percent) OVER (PARTITION BY category ORDER BY year_month) AS share_change
FROM pct ORDER BY category NULLS FIRST, year_month
"""


# Modified z-score of Iglewicz and Hoaglin: 0.6745 * (x - median) / MAD, and
# the score beyond which they call a value an outlier.
MODIFIED_Z_FACTOR = 0.6745
MODIFIED_Z_OUTLIER = 3.5


def category_month_anomalies(ledger: DataFrame, threshold: float = MODIFIED_Z_OUTLIER) -> DataFrame:
    """Each category's calendar months scored against the category's typical month.

    Columns: category, year_month, total_spent, median_total (median of the
    category's monthly totals), mad (median absolute deviation from it),
    robust_score (0.6745 * (total - median) / mad; NULL when mad is 0) and
    is_anomaly (|robust_score| above `threshold`). Months whose total is
    NULL are left out.

    The medians are exact, over windows partitioned by category on one row
    per category and month, so a group never holds more values than the
    calendar has months, however many transactions there are.
    """
    dated = ledger.where(F.col("date").isNotNull())
    totals = total_by(
        dated, ["category", year_month("date").alias("year_month")], "amount_paid", "total_spent"
    ).where(F.col("total_spent").isNotNull())
    per_category = Window.partitionBy("category")
    x = F.col("total_spent").cast("double")
    scored = totals.withColumn("median_total", F.percentile(x, F.lit(0.5)).over(per_category))
    scored = scored.withColumn(
        "mad", F.percentile(F.abs(x - F.col("median_total")), F.lit(0.5)).over(per_category)
    )
    score = F.when(
        F.col("mad") != 0, F.lit(MODIFIED_Z_FACTOR) * (x - F.col("median_total")) / F.col("mad")
    )
    return (
        scored.withColumn("robust_score", score)
        .withColumn("is_anomaly", F.coalesce(F.abs(F.col("robust_score")) > F.lit(threshold), F.lit(False)))
        .orderBy(F.col("category").asc_nulls_first(), "year_month")
    )


CATEGORY_MONTH_ANOMALIES_SQL = """
WITH t AS (
  SELECT category, strftime(date, '%Y-%m') AS year_month,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
  FROM expenses WHERE date IS NOT NULL GROUP BY category, year_month
  HAVING sum(amount_paid) IS NOT NULL
), m AS (
  SELECT *, quantile_cont(CAST(total_spent AS DOUBLE), 0.5) OVER (PARTITION BY category) AS median_total FROM t
), d AS (
  SELECT *, quantile_cont(abs(CAST(total_spent AS DOUBLE) - median_total), 0.5)
              OVER (PARTITION BY category) AS mad FROM m
)
SELECT category, year_month, total_spent, median_total, mad,
       CASE WHEN mad <> 0 THEN 0.6745 * (CAST(total_spent AS DOUBLE) - median_total) / mad END AS robust_score,
       coalesce(abs(CASE WHEN mad <> 0 THEN 0.6745 * (CAST(total_spent AS DOUBLE) - median_total) / mad END) > 3.5,
                false) AS is_anomaly
FROM d ORDER BY category NULLS FIRST, year_month
"""


def description_price_changes(ledger: DataFrame, min_change: float = 0.1) -> DataFrame:
    """Months in which a description's average amount moved by more than `min_change`.

    Per description and calendar year-month, the average amount (exact sum
    over count); each month is compared with the description's previous
    month present. Columns: description, year_month, average_amount,
    previous_month, previous_average, change_ratio ((average - previous) /
    previous). Kept: |change_ratio| strictly above `min_change`. Rows
    without a date, description or amount are left out. The window runs on
    one row per description and month.
    """
    dated = ledger.where(
        F.col("date").isNotNull() & F.col("description").isNotNull() & F.col("amount_paid").isNotNull()
    )
    months = dated.groupBy("description", year_month("date").alias("year_month")).agg(
        mean_as_double("amount_paid").alias("average_amount")
    )
    order = Window.partitionBy("description").orderBy("year_month")
    compared = months.withColumn("previous_month", F.lag("year_month").over(order)).withColumn(
        "previous_average", F.lag("average_amount").over(order)
    )
    ratio = F.try_divide(F.col("average_amount") - F.col("previous_average"), F.col("previous_average"))
    return (
        compared.withColumn("change_ratio", ratio)
        .where(F.abs(F.col("change_ratio")) > F.lit(min_change))
        .orderBy("description", "year_month")
    )


DESCRIPTION_PRICE_CHANGES_SQL = """
WITH m AS (
  SELECT description, strftime(date, '%Y-%m') AS year_month,
         CAST(sum(amount_paid) AS DOUBLE) / count(amount_paid) AS average_amount
  FROM expenses
  WHERE date IS NOT NULL AND description IS NOT NULL AND amount_paid IS NOT NULL
  GROUP BY description, year_month
), c AS (
  SELECT *, lag(year_month) OVER (PARTITION BY description ORDER BY year_month) AS previous_month,
         lag(average_amount) OVER (PARTITION BY description ORDER BY year_month) AS previous_average
  FROM m
), r AS (
  SELECT *, CASE WHEN previous_average <> 0
                 THEN (average_amount - previous_average) / previous_average END AS change_ratio
  FROM c
)
SELECT * FROM r WHERE abs(change_ratio) > 0.1 ORDER BY description, year_month
"""


def typical_costs(ledger: DataFrame, category: str = "Travel") -> DataFrame:
    """Average, minimum, maximum and count of costs per description in one category."""
    rows = ledger.where(F.col("category") == category)
    return (
        rows.groupBy("description", "category")
        .agg(
            mean_as_double("amount_paid").alias("average_cost"),
            F.min("amount_paid").alias("minimum_cost"),
            F.max("amount_paid").alias("maximum_cost"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        .orderBy(F.col("category").asc_nulls_first(), F.col("average_cost").desc_nulls_last())
    )


TYPICAL_COSTS_SQL = """
SELECT description, category,
       sum(amount_paid)::DOUBLE / nullif(count(amount_paid), 0) AS average_cost,
       min(amount_paid) AS minimum_cost, max(amount_paid) AS maximum_cost,
       count(*) AS transaction_count
FROM expenses WHERE category = 'Travel'
GROUP BY description, category ORDER BY category, average_cost DESC NULLS LAST
"""


def weekend_split(ledger: DataFrame, category: str = "Groceries") -> DataFrame:
    """Weekend against weekday spending and counts for one category."""
    rows = ledger.where(F.col("category") == category)
    day_type = F.when(is_weekend("date"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (
        rows.groupBy(day_type.alias("day_type"))
        .agg(
            exact_total("amount_paid").alias("total_expenses"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        .orderBy(F.col("total_expenses").desc_nulls_last())
    )


WEEKEND_SPLIT_SQL = """
SELECT CASE WHEN isodow(date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses,
       count(*) AS transaction_count
FROM expenses WHERE category = 'Groceries'
GROUP BY day_type ORDER BY total_expenses DESC NULLS LAST
"""


def category_priority(ledger: DataFrame) -> DataFrame:
    """High or Low Priority by whether a category's total beats the mean total.

    The mean is taken over the non-NULL group totals. The comparison
    `total * groups > sum of totals` stays in exact decimals. The scalar is an
    uncorrelated subquery over the aggregated groups, whose exchange Spark
    reuses, so the ledger is scanned once.
    """
    groups = ledger.groupBy("category").agg(
        exact_total("amount_paid").alias("total_expenses"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    grand = groups.agg(F.sum("total_expenses")).scalar()
    n_totals = groups.agg(F.count("total_expenses")).scalar()
    above = F.col("total_expenses") * n_totals.cast("decimal(20,0)") > grand
    return groups.withColumn(
        "priority",
        F.when(above, F.lit("High Priority")).otherwise(F.lit("Low Priority")),
    ).orderBy(F.col("total_expenses").desc_nulls_last())


CATEGORY_PRIORITY_SQL = """
WITH g AS (
  SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses,
         count(*) AS transaction_count
  FROM expenses GROUP BY category
), m AS (SELECT sum(total_expenses) AS s, count(total_expenses) AS c FROM g)
SELECT category, total_expenses, transaction_count,
       CASE WHEN total_expenses * m.c > m.s THEN 'High Priority' ELSE 'Low Priority' END
         AS priority
FROM g, m ORDER BY total_expenses DESC NULLS LAST
"""


def top_category_share(ledger: DataFrame) -> DataFrame:
    """The category with the largest share of all spending, with its percentage."""
    groups = total_by(ledger, ["category"], "amount_paid", "total_expenses")
    grand = groups.agg(F.sum("total_expenses")).scalar()
    shares = groups.withColumn(
        "percentage_of_total", share_percent(F.col("total_expenses"), grand)
    )
    return top_k(
        shares,
        [F.col("percentage_of_total").desc_nulls_last(), F.col("category").asc_nulls_first()],
        1,
    )


TOP_CATEGORY_SHARE_SQL = """
WITH g AS (
  SELECT category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
  FROM expenses GROUP BY category
), t AS (SELECT sum(amount_paid)::DOUBLE AS grand FROM expenses)
SELECT category, total_expenses,
       total_expenses::DOUBLE / nullif(t.grand, 0) * 100 AS percentage_of_total
FROM g, t
ORDER BY percentage_of_total DESC NULLS LAST, category ASC NULLS FIRST LIMIT 1
"""


def category_rows(ledger: DataFrame, category: str = "Food") -> DataFrame:
    """All transactions of one category, matched exactly."""
    return ledger.where(F.col("category") == category)


CATEGORY_ROWS_SQL = """
SELECT * FROM expenses WHERE category = 'Food'
"""


def highest_transaction(ledger: DataFrame) -> DataFrame:
    """Largest single amount paid."""
    return ledger.agg(F.max("amount_paid").alias("highest_transaction"))


HIGHEST_TRANSACTION_SQL = """
SELECT max(amount_paid) AS highest_transaction FROM expenses
"""


def lowest_transaction(ledger: DataFrame) -> DataFrame:
    """Smallest single amount paid, refunds included."""
    return ledger.agg(F.min("amount_paid").alias("lowest_transaction"))


LOWEST_TRANSACTION_SQL = """
SELECT min(amount_paid) AS lowest_transaction FROM expenses
"""


def average_spending(ledger: DataFrame) -> DataFrame:
    """Average amount paid per transaction with an amount."""
    return ledger.agg(mean_as_double("amount_paid").alias("average_spending"))


AVERAGE_SPENDING_SQL = """
SELECT sum(amount_paid)::DOUBLE / nullif(count(amount_paid), 0) AS average_spending
FROM expenses
"""


def category_counts(ledger: DataFrame) -> DataFrame:
    """Transactions per category."""
    return count_by(ledger, ["category"], "total_transactions")


CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS total_transactions FROM expenses GROUP BY category
"""


def large_transactions(ledger: DataFrame, threshold: float = 100) -> DataFrame:
    """Transactions strictly above an amount threshold."""
    return ledger.where(F.col("amount_paid") > F.lit(threshold))


LARGE_TRANSACTIONS_SQL = """
SELECT * FROM expenses WHERE amount_paid > 100
"""


def category_mode_totals(ledger: DataFrame, category: str = "Entertainment") -> DataFrame:
    """Spending per payment mode within one category."""
    rows = ledger.where(F.col("category") == category)
    return total_by(rows, ["payment_mode"], "amount_paid", "total_spent")


CATEGORY_MODE_TOTALS_SQL = """
SELECT payment_mode, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses WHERE category = 'Entertainment' GROUP BY payment_mode
"""


def weekend_rows(ledger: DataFrame) -> DataFrame:
    """Transactions dated on a Saturday or Sunday."""
    return ledger.where(is_weekend("date"))


WEEKEND_ROWS_SQL = """
SELECT * FROM expenses WHERE isodow(date) IN (6, 7)
"""


def payment_modes(ledger: DataFrame) -> DataFrame:
    """Distinct payment modes as stored, NULL included."""
    return ledger.select("payment_mode").distinct()


PAYMENT_MODES_SQL = """
SELECT DISTINCT payment_mode FROM expenses
"""


def category_cashback(ledger: DataFrame) -> DataFrame:
    """Total cashback per category."""
    return total_by(ledger, ["category"], "cashback", "total_cashback")


CATEGORY_CASHBACK_SQL = """
SELECT category, CAST(sum(cashback) AS DECIMAL(22,2)) AS total_cashback
FROM expenses GROUP BY category
"""


def month_name_rows(ledger: DataFrame, month: str = "January") -> DataFrame:
    """Transactions whose stored month name equals `month`, whatever the date says."""
    return ledger.where(F.col("month") == month)


MONTH_NAME_ROWS_SQL = """
SELECT * FROM expenses WHERE month = 'January'
"""


def year_rows(ledger: DataFrame, year: int = 2024) -> DataFrame:
    """Transactions dated within one calendar year."""
    return ledger.where(in_year("date", year))


YEAR_ROWS_SQL = """
SELECT * FROM expenses WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def category_total(ledger: DataFrame, category: str = "Utilities") -> DataFrame:
    """Total spent on one category; one NULL row when nothing matches."""
    return ledger.where(F.col("category") == category).agg(
        exact_total("amount_paid").alias("total_spent")
    )


CATEGORY_TOTAL_SQL = """
SELECT CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
FROM expenses WHERE category = 'Utilities'
"""


def cashback_count(ledger: DataFrame) -> DataFrame:
    """Number of transactions with cashback strictly above zero."""
    return ledger.agg(F.count_if(F.col("cashback") > 0).alias("cashback_transactions"))


CASHBACK_COUNT_SQL = """
SELECT count(*) FILTER (WHERE cashback > 0) AS cashback_transactions FROM expenses
"""


def category_totals_ignore_case(ledger: DataFrame) -> DataFrame:
    """Category totals with categories that differ only in letter case merged.

    Spaces (no-break spaces included) still separate groups; each group is
    shown in lower case.
    """
    return total_by(
        ledger, [F.lower("category").alias("category")], "amount_paid", "total_expenses"
    ).orderBy(F.col("total_expenses").desc_nulls_last())


CATEGORY_TOTALS_IGNORE_CASE_SQL = """
SELECT lower(category) AS category, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_expenses
FROM expenses GROUP BY lower(category) ORDER BY total_expenses DESC NULLS LAST
"""


def head_rows(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows in the total order of all seven columns, NULLs first."""
    order = [F.col(c).asc_nulls_first() for c in LEDGER_COLUMNS]
    return top_k(ledger, order, n)


HEAD_ROWS_SQL = """
SELECT * FROM expenses
ORDER BY date NULLS FIRST, category NULLS FIRST, payment_mode NULLS FIRST,
         description NULLS FIRST, amount_paid NULLS FIRST, cashback NULLS FIRST,
         month NULLS FIRST
LIMIT 5
"""


def tail_rows(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The last `n` rows in the same total order, presented ascending.

    Planned as a top-k on the reversed order (each task keeps `n` rows), then
    the `n` survivors are sorted ascending again.
    """
    reverse = [F.col(c).desc_nulls_last() for c in LEDGER_COLUMNS]
    ascending = [F.col(c).asc_nulls_first() for c in LEDGER_COLUMNS]
    return top_k(ledger, reverse, n).orderBy(*ascending)


TAIL_ROWS_SQL = """
SELECT * FROM (
  SELECT * FROM expenses
  ORDER BY date DESC NULLS LAST, category DESC NULLS LAST, payment_mode DESC NULLS LAST,
           description DESC NULLS LAST, amount_paid DESC NULLS LAST,
           cashback DESC NULLS LAST, month DESC NULLS LAST
  LIMIT 5
) ORDER BY date NULLS FIRST, category NULLS FIRST, payment_mode NULLS FIRST,
           description NULLS FIRST, amount_paid NULLS FIRST, cashback NULLS FIRST,
           month NULLS FIRST
"""


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal."""
    return ledger.distinct()


DISTINCT_LEDGER_SQL = """
SELECT DISTINCT * FROM expenses
"""


def month_mismatch_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose stored month name is not the month of their date.

    Typical for late-posted transactions, and for other spellings such as `Jan`.
    """
    date_month = month_name("date")
    return ledger.where(
        F.col("date").isNotNull() & F.col("month").isNotNull() & (F.col("month") != date_month)
    ).withColumn("date_month", date_month)


MONTH_MISMATCH_ROWS_SQL = """
SELECT *, strftime(date, '%B') AS date_month FROM expenses
WHERE date IS NOT NULL AND month IS NOT NULL AND month <> strftime(date, '%B')
"""


def late_posting_summary(ledger: DataFrame) -> DataFrame:
    """Rows whose stored month name is not their date's month, counted per pair of months.

    Columns: year_month (of the date), date_month (its month name), month
    (the stored name), rows and exact total_amount; in time order. The same
    rows as `month_mismatch_rows`, reduced by one aggregation.
    """
    mismatched = month_mismatch_rows(ledger)
    return (
        mismatched.groupBy(year_month("date").alias("year_month"), "date_month", "month")
        .agg(F.count(F.lit(1)).alias("rows"), exact_total("amount_paid").alias("total_amount"))
        .orderBy("year_month", "month")
    )


LATE_POSTING_SUMMARY_SQL = """
SELECT strftime(date, '%Y-%m') AS year_month, strftime(date, '%B') AS date_month, month,
       count(*) AS rows, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_amount
FROM expenses
WHERE date IS NOT NULL AND month IS NOT NULL AND month <> strftime(date, '%B')
GROUP BY 1, 2, 3 ORDER BY year_month, month
"""
