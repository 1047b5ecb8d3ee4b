"""Budget reports: overruns of a budget tracker, forecast baselines, category alignment.

A budget tracker has entry_id, date, category, amount and budget.

The tracker can export an entry twice, so whole-row copies are removed first.
An amount that is NULL or NaN, or a NULL budget, leaves the entry out of the
comparison but not out of the entry count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.calendar import year_month
from ledgerlens.functions.money import exact_total
from ledgerlens.operators.profiling import measure


def budget_overruns(tracker: DataFrame) -> DataFrame:
    """Per category and calendar year-month: how often and by how much spending beat the budget.

    Columns: category, year_month (yyyy-MM of the date; NULL dates form one
    group, as do NULL categories), entries, compared (entries with both an
    amount and a budget), over_budget (amount strictly above budget),
    total_overrun (sum of amount - budget over those, NULL if none) and
    overrun_share (over_budget / compared, NULL when nothing was compared).
    Largest total overrun first. One partial aggregate per task and one
    shuffle on (category, year_month).
    """
    rows = tracker.distinct()
    amount = measure(rows, "amount")
    budget = F.col("budget").cast("double")
    both = amount.isNotNull() & budget.isNotNull()
    over = both & (amount > budget)
    totals = rows.groupBy("category", year_month("date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(both).alias("compared"),
        F.count_if(over).alias("over_budget"),
        F.sum(F.when(over, amount - budget)).alias("total_overrun"),
    )
    return totals.withColumn(
        "overrun_share", F.try_divide(F.col("over_budget").cast("double"), F.col("compared"))
    ).orderBy(
        F.col("total_overrun").desc_nulls_last(),
        F.col("category").asc_nulls_first(),
        F.col("year_month").asc_nulls_first(),
    )


BUDGET_OVERRUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM budget_tracker),
r AS (
  SELECT category, strftime(date, '%Y-%m') AS year_month,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a, CAST(budget AS DOUBLE) AS b
  FROM d
)
SELECT category, year_month, count(*) AS entries,
       count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS compared,
       count(*) FILTER (WHERE a > b) AS over_budget,
       sum(a - b) FILTER (WHERE a > b) AS total_overrun,
       CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE a > b))::DOUBLE
                 / count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) END AS overrun_share
FROM r GROUP BY category, year_month
ORDER BY total_overrun DESC NULLS LAST, category NULLS FIRST, year_month NULLS FIRST
"""


# Number of most recent months a forecast baseline averages.
FORECAST_MONTHS = 3


def spending_forecast_baseline(ledger: DataFrame, months: int = FORECAST_MONTHS) -> DataFrame:
    """Per category, next month's expected spending from its latest monthly totals.

    Columns: category, last_month (latest year-month with a total),
    forecast_month (the month after it), months_used (at most `months`),
    mean_forecast and median_forecast (mean and median of those totals). Rows
    without a date, and months whose total is NULL, are left out. Windows run
    on one row per category and month; the median sees at most `months`
    values.
    """
    totals = (
        ledger.where(F.col("date").isNotNull())
        .groupBy("category", year_month("date").alias("year_month"))
        .agg(exact_total("amount_paid").alias("total_spent"))
        .where(F.col("total_spent").isNotNull())
    )
    latest = totals.withColumn(
        "_recent", F.row_number().over(Window.partitionBy("category").orderBy(F.col("year_month").desc()))
    ).where(F.col("_recent") <= months)
    x = F.col("total_spent").cast("double")
    baseline = latest.groupBy("category").agg(
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).alias("months_used"),
        F.avg(x).alias("mean_forecast"),
        F.percentile(x, F.lit(0.5)).alias("median_forecast"),
    )
    next_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("last_month"), F.lit("-01"))), 1), "yyyy-MM")
    return baseline.select(
        "category", "last_month", next_month.alias("forecast_month"), "months_used", "mean_forecast", "median_forecast"
    ).orderBy(F.col("category").asc_nulls_first())


SPENDING_FORECAST_BASELINE_SQL = """
WITH t AS (
  SELECT category, strftime(date, '%Y-%m') AS year_month, sum(amount_paid) AS total_spent
  FROM expenses WHERE date IS NOT NULL GROUP BY category, year_month
  HAVING sum(amount_paid) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY year_month DESC) AS recent FROM t
)
SELECT category, max(year_month) AS last_month,
       strftime(CAST(max(year_month) || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS forecast_month,
       count(*) AS months_used,
       avg(CAST(total_spent AS DOUBLE)) AS mean_forecast,
       quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS median_forecast
FROM r WHERE recent <= 3 GROUP BY category ORDER BY category NULLS FIRST
"""


def budget_category_alignment(tracker: DataFrame, ledger: DataFrame) -> DataFrame:
    """Categories used by only one of the budget tracker and the ledger.

    Columns: category, in_tracker, in_ledger, tracker_rows, tracker_amount
    (sum of non-missing amounts), ledger_rows, ledger_amount (exact). NULL
    categories are left out. Both sides are reduced to one row per category
    before the full outer join.
    """
    t = tracker.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("tracker_rows"), F.sum(measure(tracker, "amount")).alias("tracker_amount")
    )
    led = ledger.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("ledger_rows"), exact_total("amount_paid").alias("ledger_amount")
    )
    joined = t.join(led, "category", "full_outer")
    return (
        joined.select(
            "category",
            F.col("tracker_rows").isNotNull().alias("in_tracker"),
            F.col("ledger_rows").isNotNull().alias("in_ledger"),
            F.coalesce(F.col("tracker_rows"), F.lit(0)).alias("tracker_rows"),
            "tracker_amount",
            F.coalesce(F.col("ledger_rows"), F.lit(0)).alias("ledger_rows"),
            "ledger_amount",
        )
        .where(~(F.col("in_tracker") & F.col("in_ledger")))
        .orderBy("category")
    )


BUDGET_CATEGORY_ALIGNMENT_SQL = """
WITH t AS (
  SELECT category, count(*) AS tracker_rows,
         sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS tracker_amount
  FROM budget_tracker WHERE category IS NOT NULL GROUP BY category
), l AS (
  SELECT category, count(*) AS ledger_rows, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS ledger_amount
  FROM expenses WHERE category IS NOT NULL GROUP BY category
)
SELECT coalesce(t.category, l.category) AS category,
       t.category IS NOT NULL AS in_tracker, l.category IS NOT NULL AS in_ledger,
       coalesce(t.tracker_rows, 0) AS tracker_rows, t.tracker_amount,
       coalesce(l.ledger_rows, 0) AS ledger_rows, l.ledger_amount
FROM t FULL OUTER JOIN l ON t.category = l.category
WHERE t.category IS NULL OR l.category IS NULL
ORDER BY category
"""


def budget_vs_actual(tracker: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per category and calendar year-month: the tracker's budget next to the ledger's spending.

    Columns: category, year_month, budget_total (exact sum of budgets of the
    de-duplicated tracker), ledger_spent (exact sum of amount_paid), gap
    (ledger_spent - budget_total, NULL when either is missing) and
    over_budget (gap above 0). Rows without a date or category are left out
    on both sides; a month present on one side only still appears. An entry's
    budget is what was planned for one such entry, the same for all of its category
    and month, so budgets add up over the entries as amounts do. Each side
    is reduced to one row per category and month before the full outer join.
    """
    planned = (
        tracker.distinct()
        .where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", year_month("date").alias("year_month"))
        .agg(exact_total("budget").alias("budget_total"))
    )
    spent = (
        ledger.where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", year_month("date").alias("year_month"))
        .agg(exact_total("amount_paid").alias("ledger_spent"))
    )
    gap = (F.col("ledger_spent") - F.col("budget_total")).cast("decimal(23,2)")
    return (
        planned.join(spent, ["category", "year_month"], "full_outer")
        .withColumn("gap", gap)
        .withColumn("over_budget", F.coalesce(F.col("gap") > 0, F.lit(False)))
        .orderBy("category", "year_month")
    )


BUDGET_VS_ACTUAL_SQL = """
WITH b AS (
  SELECT category, strftime(date, '%Y-%m') AS year_month, CAST(sum(budget) AS DECIMAL(22,2)) AS budget_total
  FROM (SELECT DISTINCT * FROM budget_tracker) d
  WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY category, year_month
), s AS (
  SELECT category, strftime(date, '%Y-%m') AS year_month, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS ledger_spent
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY category, year_month
)
SELECT coalesce(b.category, s.category) AS category, coalesce(b.year_month, s.year_month) AS year_month,
       b.budget_total, s.ledger_spent,
       CAST(s.ledger_spent - b.budget_total AS DECIMAL(23,2)) AS gap,
       coalesce(s.ledger_spent - b.budget_total > 0, false) AS over_budget
FROM b FULL OUTER JOIN s ON b.category = s.category AND b.year_month = s.year_month
ORDER BY category, year_month
"""
