"""One spelling per known name, and no repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schema import LEDGER_COLUMNS, MONTH_NAMES

# A month may be written as the first letters of its name, at least this many.
SHORTEST_MONTH = 3


def bare(text: Column) -> Column:
    """`text` in lower case without any white space, no-break spaces included."""
    return F.lower(F.regexp_replace(text, r"(?U)\s+", ""))


def spellings(known: DataFrame, column: str) -> DataFrame:
    """The known names of `column` by their bare form: columns _bare and _name."""
    names = known.where(F.col(column).isNotNull()).groupBy(bare(F.col(column)).alias("_bare")).agg(F.min(column).alias("_name"))
    return broadcast_if_small(names)


def full_month(text: Column) -> Column:
    """The month name that `text` stands for, or `text` itself."""
    starts = {name[:size].lower(): name for name in MONTH_NAMES for size in range(SHORTEST_MONTH, len(name) + 1)}
    names = F.create_map(*[F.lit(part) for pair in starts.items() for part in pair])
    return F.coalesce(F.try_element_at(names, bare(text)), text)


def clean_ledger(ledger: DataFrame, vocabulary: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct ledger rows with known names in their standard spelling.

    Categories and descriptions are known from `vocabulary`, payment modes from `rates`, months by
    their English names or the first letters of these. A text that differs from a known name
    only in white space and letter case becomes that name; any other text stays as it is, and so does NULL.
    Rows equal in all seven columns are then kept once. Cleaning a clean ledger changes nothing.
    """
    rows = ledger.select(*LEDGER_COLUMNS).withColumn("month", full_month(F.col("month")))
    for column, known in (("category", vocabulary), ("description", vocabulary), ("payment_mode", rates)):
        rows = (
            rows.join(spellings(known, column), bare(F.col(column)) == F.col("_bare"), "left")
            .withColumn(column, F.coalesce("_name", column))
            .drop("_bare", "_name")
        )
    return rows.distinct()


_BARE_SQL = r"lower(regexp_replace({}, '[\s\x0B\x{{85}}\p{{Z}}]+', '', 'g'))"

CLEAN_LEDGER_SQL = f"""
WITH c AS (SELECT {_BARE_SQL.format("category")} AS k, min(category) AS name FROM category_vocabulary GROUP BY k),
d AS (SELECT {_BARE_SQL.format("description")} AS k, min(description) AS name FROM category_vocabulary GROUP BY k),
p AS (SELECT {_BARE_SQL.format("payment_mode")} AS k, min(payment_mode) AS name FROM cashback_rates GROUP BY k),
m AS (SELECT strftime(make_date(2023, CAST(i AS INT), 1), '%B') AS name FROM range(1, 13) t(i))
SELECT DISTINCT e.date, coalesce(c.name, e.category) AS category, coalesce(p.name, e.payment_mode) AS payment_mode,
       coalesce(d.name, e.description) AS description, e.amount_paid, e.cashback, coalesce(m.name, e.month) AS month
FROM expenses e
LEFT JOIN c ON c.k = {_BARE_SQL.format("e.category")}
LEFT JOIN d ON d.k = {_BARE_SQL.format("e.description")}
LEFT JOIN p ON p.k = {_BARE_SQL.format("e.payment_mode")}
LEFT JOIN m ON length({_BARE_SQL.format("e.month")}) >= 3 AND starts_with(lower(m.name), {_BARE_SQL.format("e.month")})
"""
