"""Ledger data-quality checks against the category vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schema import LEDGER_COLUMNS

# Most standard descriptions a vocabulary is expected to hold before it is
# joined by a shuffle instead of a broadcast.
MAX_BROADCAST_VOCABULARY = 1_000_000


def vocabulary_violations(ledger: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rows whose description is not a standard description of their category.

    Both texts are compared exactly. `expected_category` is the vocabulary's
    category for the description, NULL when the description is not standard
    (free text or another spelling). Rows with a NULL category or description
    are not checked.
    """
    vocab = broadcast_if_small(
        vocabulary.select(F.col("description").alias("_desc"), F.col("category").alias("expected_category")),
        MAX_BROADCAST_VOCABULARY,
    )
    checked = ledger.where(F.col("category").isNotNull() & F.col("description").isNotNull())
    joined = checked.join(vocab, F.col("description") == F.col("_desc"), "left")
    passes = F.col("expected_category").isNotNull() & (F.col("expected_category") == F.col("category"))
    return joined.where(~passes).select(*LEDGER_COLUMNS, "expected_category")


VOCABULARY_VIOLATIONS_SQL = """
SELECT e.*, v.category AS expected_category
FROM expenses e LEFT JOIN category_vocabulary v ON e.description = v.description
WHERE e.category IS NOT NULL AND e.description IS NOT NULL
  AND (v.category IS NULL OR v.category <> e.category)
"""


def vocabulary_coverage(ledger: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per category and calendar year-month: how much of the category's vocabulary was used.

    Columns: category, year_month, standard_descriptions (the category's
    entries in the vocabulary), used_descriptions (distinct standard
    descriptions of the category that occur that month under that category)
    and coverage_percent. Only categories the vocabulary knows, and rows with
    a date, category and description, are counted. The ledger is reduced to
    distinct (category, month, description) triples before the vocabulary
    lookup, which is broadcast after a size check.
    """
    triples = (
        ledger.where(F.col("date").isNotNull() & F.col("category").isNotNull() & F.col("description").isNotNull())
        .select("category", year_month("date").alias("year_month"), "description")
        .distinct()
    )
    vocab = broadcast_if_small(
        vocabulary.select(F.col("category").alias("_cat"), F.col("description").alias("_desc")).distinct(),
        MAX_BROADCAST_VOCABULARY,
    )
    used = triples.join(vocab, (F.col("category") == F.col("_cat")) & (F.col("description") == F.col("_desc")), "left")
    standard = vocabulary.groupBy("category").agg(F.count(F.lit(1)).alias("standard_descriptions"))
    return (
        used.groupBy("category", "year_month")
        .agg(F.count("_desc").alias("used_descriptions"))
        .join(standard, "category")
        .select("category", "year_month", "standard_descriptions", "used_descriptions")
        .withColumn(
            "coverage_percent",
            F.col("used_descriptions").cast("double") / F.col("standard_descriptions").cast("double") * F.lit(100.0),
        )
        .orderBy("category", "year_month")
    )


VOCABULARY_COVERAGE_SQL = """
WITH t AS (
  SELECT DISTINCT category, strftime(date, '%Y-%m') AS year_month, description FROM expenses
  WHERE date IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL
), s AS (SELECT category, count(*) AS standard_descriptions FROM category_vocabulary GROUP BY category),
u AS (
  SELECT t.category, t.year_month, count(*) AS used_descriptions
  FROM t JOIN category_vocabulary v ON t.category = v.category AND t.description = v.description
  GROUP BY t.category, t.year_month
), m AS (SELECT DISTINCT category, year_month FROM t)
SELECT m.category, m.year_month, s.standard_descriptions, coalesce(u.used_descriptions, 0) AS used_descriptions,
       CAST(coalesce(u.used_descriptions, 0) AS DOUBLE) / s.standard_descriptions * 100 AS coverage_percent
FROM m JOIN s USING (category) LEFT JOIN u USING (category, year_month)
ORDER BY m.category, m.year_month
"""


def unused_descriptions(ledger: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Standard descriptions that never occur in the ledger under their category.

    Columns: category, description, category_rows (ledger rows of that
    category; 0 when the category never occurs). The ledger is reduced to its
    (category, description) pairs, with their counts, before it meets the vocabulary,
    and is read once.
    """
    standard = vocabulary.select("category", "description").distinct()
    pairs = ledger.where(F.col("category").isNotNull()).groupBy("category", "description").agg(F.count(F.lit(1)).alias("_rows"))
    known = standard.withColumn("_known", F.lit(True))
    # Per category: its rows, and those of its standard descriptions that occur.
    seen = pairs.join(known, ["category", "description"], "left").groupBy("category").agg(
        F.sum("_rows").alias("category_rows"), F.collect_set(F.when(F.col("_known"), F.col("description"))).alias("_used")
    )
    return (
        vocabulary.select("category", "description").join(seen, "category", "left")
        .where(~F.coalesce(F.array_contains("_used", F.col("description")), F.lit(False)))
        .select("category", "description", F.coalesce(F.col("category_rows"), F.lit(0)).alias("category_rows"))
        .orderBy("category", "description")
    )


UNUSED_DESCRIPTIONS_SQL = """
SELECT v.category, v.description, coalesce(c.n, 0) AS category_rows
FROM category_vocabulary v
LEFT JOIN (SELECT category, count(*) AS n FROM expenses WHERE category IS NOT NULL GROUP BY category) c
  ON v.category = c.category
WHERE NOT EXISTS (
  SELECT 1 FROM expenses e WHERE e.category = v.category AND e.description = v.description
)
ORDER BY v.category, v.description
"""
