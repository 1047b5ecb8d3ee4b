"""Audit a ledger: set doubtful rows apart with every rule that they break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import month_name
from ledgerlens.functions.money import exact_total
from ledgerlens.operators.cashback import expected_cashback
from ledgerlens.schema import LEDGER_COLUMNS

RULES = ("missing_value", "description", "payment_mode", "month", "cashback", "repeated")


def _broken() -> list[Column]:
    """Whether a row breaks each rule but the last, given the category of its description and the rate of its mode."""
    known = F.col("category").isNotNull() & F.col("description").isNotNull()
    missing = F.lit(False)
    for name in LEDGER_COLUMNS:
        missing = missing | F.col(name).isNull()
    recorded = F.col("amount_paid").isNotNull() & F.col("_rate").isNotNull()
    return [
        missing,
        known & ~F.col("_category").eqNullSafe(F.col("category")),
        F.col("payment_mode").isNotNull() & F.col("_rate").isNull(),
        F.col("month") != month_name("date"),
        recorded & ~F.col("cashback").eqNullSafe(expected_cashback()),
    ]


def store_audited(ledger: DataFrame, vocabulary: DataFrame, rates: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the ledger's rows to `folder`, sound and doubtful ones apart; returns both tables.

    Equal rows are checked once. The first of them may be sound, the others break the rule `repeated`. Doubtful rows have
    `rules`, all that they break, and `row_count`, how many ledger rows they stand for. So a row that was loaded a million times
    takes two rows. One pass over the ledger writes both tables.
    """
    distinct = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count("*").alias("_copies"))
    terms = vocabulary.groupBy(F.col("description").alias("_description")).agg(F.first("category").alias("_category"))
    modes = rates.groupBy(F.col("payment_mode").alias("_mode")).agg(F.first("rate").alias("_rate"))
    joined = distinct.join(terms, F.col("description") == F.col("_description"), "left").join(modes, F.col("payment_mode") == F.col("_mode"), "left")
    rules = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in zip(RULES, _broken())]))
    groups = F.array(
        F.struct(F.col("_rules").alias("rules"), F.lit(1).cast("long").alias("row_count")),
        F.struct(F.array_append("_rules", "repeated").alias("rules"), (F.col("_copies") - 1).alias("row_count")),
    )
    checked = joined.withColumn("_rules", rules).select(*LEDGER_COLUMNS, F.inline(groups)).where("row_count > 0")
    checked.withColumn("doubtful", F.size("rules") > 0).write.mode("overwrite").partitionBy("doubtful").parquet(folder)
    schema = T.StructType([*checked.schema.fields, T.StructField("doubtful", T.BooleanType())])
    stored = ledger.sparkSession.read.schema(schema).parquet(folder)
    return stored.where("not doubtful").select(*LEDGER_COLUMNS), stored.where("doubtful").drop("doubtful")


def audit_summary(doubtful: DataFrame) -> DataFrame:
    """Rows and exact amount per rule, and for `any` of them; rules that nothing breaks are listed too."""
    rule = F.explode(F.array_append("rules", "any")).alias("rule")
    amount = F.col("amount_paid") * F.col("row_count").cast("decimal(19,0)")
    found = doubtful.select(rule, "row_count", amount.alias("amount")).groupBy("rule").agg(F.sum("row_count").alias("n"), exact_total("amount").alias("total_amount"))
    every = doubtful.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, (*RULES, "any")))).alias("rule"))
    return every.join(found, "rule", "left").select("rule", F.coalesce("n", F.lit(0)).alias("broken_rows"), "total_amount")


AUDIT_LEDGER_SQL = """
WITH e AS (
  SELECT e.*, v.category AS c, r.rate,
         row_number() OVER (PARTITION BY date, e.category, e.payment_mode, e.description, amount_paid, cashback, month) > 1 AS repeated
  FROM expenses e LEFT JOIN category_vocabulary v ON v.description = e.description LEFT JOIN cashback_rates r ON r.payment_mode = e.payment_mode
), f AS (
  SELECT amount_paid, unnest([
    {'rule': 'missing_value', 'hit': date IS NULL OR category IS NULL OR payment_mode IS NULL OR description IS NULL OR amount_paid IS NULL OR cashback IS NULL OR month IS NULL},
    {'rule': 'description', 'hit': category IS NOT NULL AND description IS NOT NULL AND c IS DISTINCT FROM category},
    {'rule': 'payment_mode', 'hit': payment_mode IS NOT NULL AND rate IS NULL},
    {'rule': 'month', 'hit': coalesce(month <> strftime(date, '%B'), false)},
    {'rule': 'cashback', 'hit': amount_paid IS NOT NULL AND rate IS NOT NULL AND cashback IS DISTINCT FROM CAST(round(amount_paid * rate, 2) AS DECIMAL(12,2))},
    {'rule': 'repeated', 'hit': repeated}]) AS x, row_number() OVER () AS id
  FROM e
), g AS (SELECT x.rule AS rule, x.hit AS hit, amount_paid FROM f UNION ALL SELECT 'any', bool_or(x.hit), any_value(amount_paid) FROM f GROUP BY id)
SELECT rule, count(*) FILTER (WHERE hit) AS broken_rows, sum(amount_paid) FILTER (WHERE hit) AS total_amount FROM g GROUP BY rule
"""
