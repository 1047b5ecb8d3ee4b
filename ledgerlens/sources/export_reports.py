"""What monthly exports say about their ledgers, and what a repeated export corrected."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schema import LEDGER_COLUMNS, MONEY_TOTAL
from ledgerlens.session import stored
from ledgerlens.sources.exports import _SQL_PARSED, _SQL_PARSED_ALL, MAX_BROADCAST_EXPORTS, newest_export_lines, parsed_lines


def ledger_of_file() -> Column:
    """The ledger that an exported file belongs to: its folder, empty text if it has none."""
    return F.regexp_extract("file_path", r"(?s)^(.*)/[^/]*\z", 1).alias("ledger")


def current_rows(lines: DataFrame) -> DataFrame:
    """Valid rows of every file's newest export, with file_path and line_id."""
    return parsed_lines(newest_export_lines(lines)).where("reason is null")


def export_changes(lines: DataFrame) -> DataFrame:
    """Rows that each repeated export of a file added or withdrew against the export before it.

    Exports of a file are ordered by exported_at, then export_id. copies_change is the number of
    copies of a row in this export minus that in the previous one; rows without a change are left out.

    Every valid line counts once for its own export and once against the next, so a single
    aggregation compares all exports, and no export is gathered in one place.
    """
    order = Window.partitionBy("file_path").orderBy("exported_at", "export_id")
    of_file = lines.groupBy("export_id").agg(F.first("file_path").alias("file_path"), F.max("exported_at").alias("exported_at"))
    neighbours = of_file.select(
        "export_id", F.lag("export_id").over(order).alias("_before"), F.lead("export_id").over(order).alias("_after")
    ).where("_before is not null or _after is not null")
    sides = F.array(
        F.struct(F.col("export_id").alias("export_id"), F.col("_before").alias("previous_export_id"), F.lit(1).alias("_copies")),
        F.struct(F.col("_after").alias("export_id"), F.col("export_id").alias("previous_export_id"), F.lit(-1).alias("_copies")),
    )
    valid = parsed_lines(lines).where("reason is null").select("export_id", "file_path", *LEDGER_COLUMNS)
    compared = (
        valid.join(broadcast_if_small(neighbours, MAX_BROADCAST_EXPORTS), "export_id")
        .select("file_path", *LEDGER_COLUMNS, F.inline(sides))
        .where("export_id is not null and previous_export_id is not null")
    )
    return (
        compared.groupBy("file_path", "export_id", "previous_export_id", *LEDGER_COLUMNS)
        .agg(F.sum("_copies").alias("copies_change")).where("copies_change != 0")
        .select("file_path", "export_id", "previous_export_id", *LEDGER_COLUMNS, "copies_change")
    )


EXPORT_CHANGES_SQL = _SQL_PARSED_ALL + """
, x AS (SELECT file_path, export_id, lag(export_id) OVER (PARTITION BY file_path ORDER BY exported_at, export_id) AS previous_export_id
        FROM (SELECT DISTINCT file_path, export_id, exported_at FROM expense_exports)),
g AS (SELECT export_id, CAST(d AS DATE) AS date, nullif(v[2], '') AS category, nullif(v[3], '') AS payment_mode,
             nullif(v[4], '') AS description, a AS amount_paid, c AS cashback, nullif(v[7], '') AS month, count(*) AS n
      FROM r WHERE reason IS NULL GROUP BY ALL),
b AS (SELECT x.*, g.* EXCLUDE (export_id, n), g.n AS now, 0 AS old FROM x JOIN g USING (export_id)
      UNION ALL
      SELECT x.*, g.* EXCLUDE (export_id, n), 0, g.n FROM x JOIN g ON g.export_id = x.previous_export_id)
SELECT file_path, export_id, previous_export_id, date, category, payment_mode, description, amount_paid, cashback, month,
       CAST(sum(now) - sum(old) AS BIGINT) AS copies_change
FROM b WHERE previous_export_id IS NOT NULL GROUP BY ALL HAVING sum(now) <> sum(old)
"""


def ledger_statements(lines: DataFrame) -> DataFrame:
    """Per exported ledger and month: transactions, spending, cashback, largest category, spending so far that year.

    A ledger is the folder of its files. Only each file's newest export counts. Lines are added up by
    ledger, month and category first; all later steps see these totals alone.
    """
    rows = parsed_lines(newest_export_lines(lines)).where("reason is null")
    ledger = F.regexp_extract("file_path", r"(?s)^(.*)/[^/]*\z", 1)
    by_category = rows.groupBy(ledger.alias("ledger"), year_month("date").alias("year_month"), "category").agg(
        F.count("*").alias("n"), F.sum("amount_paid").alias("spent"), F.sum("cashback").alias("cashback")
    )
    largest = F.min(F.struct((-F.col("spent")).alias("k"), F.col("category").isNull().alias("unnamed"), "category"))
    so_far = Window.partitionBy("ledger", F.substring_index("year_month", "-", 1)).orderBy("year_month")
    return (
        by_category.groupBy("ledger", "year_month")
        .agg(
            F.sum("n").alias("transactions"), F.sum("spent").cast(MONEY_TOTAL).alias("total_spent"),
            F.sum("cashback").cast(MONEY_TOTAL).alias("total_cashback"), largest["category"].alias("top_category"),
        )
        .withColumn("spent_year_to_date", F.sum("total_spent").over(so_far).cast(MONEY_TOTAL))
    )


LEDGER_STATEMENTS_SQL = _SQL_PARSED + r"""
, g AS (SELECT regexp_extract(file_path, '(?s)^(.*)/[^/]*$', 1) AS ledger, strftime(d, '%Y-%m') AS year_month,
               nullif(v[2], '') AS category, count(*) AS n, sum(a) AS spent, sum(c) AS cashback
        FROM r WHERE reason IS NULL GROUP BY ALL),
t AS (SELECT DISTINCT ON (ledger, year_month) ledger, year_month, category AS top_category
      FROM g ORDER BY ledger, year_month, spent DESC, category NULLS LAST),
s AS (SELECT ledger, year_month, sum(n) AS transactions, sum(spent) AS total_spent, sum(cashback) AS total_cashback
      FROM g GROUP BY ledger, year_month)
SELECT ledger, year_month, CAST(transactions AS BIGINT) AS transactions, total_spent, total_cashback, top_category,
       sum(total_spent) OVER (PARTITION BY ledger, left(year_month, 4) ORDER BY year_month) AS spent_year_to_date
FROM s JOIN t USING (ledger, year_month)
"""


def double_payments(lines: DataFrame) -> DataFrame:
    """Payments that repeat an earlier one of the same ledger, description and amount, from the same or the day before.

    repeats_line_id is the latest such payment. Within a day it is the one just before; the first of a day is compared with the last of
    the day before. So no window holds more than the equal payments of a single day.
    """
    same = ("ledger", "description", "amount_paid")
    paid = current_rows(lines).where("description is not null and amount_paid > 0").select("line_id", ledger_of_file(), "date", "description", "payment_mode", "amount_paid")
    in_order = paid.withColumn("earlier", F.lag("line_id").over(Window.partitionBy(*same, "date").orderBy("line_id")))
    last = paid.groupBy(*same, F.date_add("date", 1).alias("date")).agg(F.max("line_id").alias("day_before"))
    first_of_day = in_order.where("earlier is null").join(last, [*same, "date"])
    wanted = ("line_id", "ledger", "date", "description", "payment_mode", "amount_paid")
    return in_order.where("earlier is not null").select(*wanted, F.col("earlier").alias("repeats_line_id")).union(
        first_of_day.select(*wanted, F.col("day_before").alias("repeats_line_id"))
    )


DOUBLE_PAYMENTS_SQL = _SQL_PARSED + r"""
, paid AS (SELECT line_id, regexp_extract(file_path, '(?s)^(.*)/[^/]*$', 1) AS ledger, CAST(d AS DATE) AS date,
               nullif(v[4], '') AS description, nullif(v[3], '') AS payment_mode, a AS amount_paid
        FROM r WHERE reason IS NULL AND a > 0 AND v[4] <> '')
SELECT x.*, arg_max(y.line_id, (y.date, y.line_id)) AS repeats_line_id
FROM paid x JOIN paid y ON x.ledger = y.ledger AND x.description = y.description AND x.amount_paid = y.amount_paid
  AND (y.date = x.date - 1 OR (y.date = x.date AND y.line_id < x.line_id))
GROUP BY ALL
"""


def categories_bought_together(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of categories that one ledger spends on within a day, in at least `min_support` of all such days.

    lift compares how often that happens with how often it would by chance: above 1, the categories attract each other. Sets of
    any size are found by frequent-pattern growth over the days' sets of categories.
    """
    days = current_rows(lines).where("category is not null").groupBy(ledger_of_file(), "date").agg(F.collect_set("category").alias("items"))
    days = stored(days.select("items"))
    total = days.count()
    # One day less than asked for, so that rounding can't lose a set; the exact bound follows.
    found = FPGrowth(minSupport=max(0.0, min_support - 1 / max(1, total))).fit(days).freqItemsets.withColumn("support", F.col("freq") / F.lit(float(total)))
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("category"), F.log("support").alias("chance"))
    sets = found.where((F.size("items") > 1) & (F.col("support") >= min_support)).withColumn("items", F.array_sort("items"))
    chance = sets.select("items", F.explode("items").alias("category")).join(single, "category").groupBy("items").agg(F.exp(F.sum("chance")).alias("chance"))
    return sets.join(chance, "items").select(
        F.array_join("items", " + ").alias("categories"), F.size("items").alias("size"), F.col("freq").alias("baskets"), "support", (F.col("support") / F.col("chance")).alias("lift")
    )
