"""Long-to-wide reshaping behind the dashboard charts.

Pivot columns are passed explicitly whenever they are known (months, payment
modes), so Spark skips the extra job that discovers them and the number of
output columns is bounded by the caller, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_total


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    values: Sequence | None = None,
) -> DataFrame:
    """One row per index, one column per pivot value; missing cells stay NULL."""
    grouped = df.groupBy(*index)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(F.sum(value))


def wide_totals(df: DataFrame, index: Sequence[str | Column], column: str, names: Sequence[str], value: str) -> DataFrame:
    """One row per index with the exact total of `value` per name in `column`, and of all else in `other`.

    Names are compared exactly; a cell without any value is NULL. One aggregation of fixed width makes the table.
    """
    known = F.coalesce(F.col(column).isin(*names), F.lit(False))
    cells = [exact_total(F.when(F.col(column) == name, F.col(value))).alias(name) for name in names]
    return df.groupBy(*index).agg(*cells, exact_total(F.when(~known, F.col(value))).alias("other"))


def complete_grid(
    df: DataFrame,
    row_key: str,
    column_key: str,
    value: str,
    column_domain: Sequence[Column],
    fill: Column,
) -> DataFrame:
    """Every pair of a present row key and a present column key, gaps filled.

    `column_domain` lists every value the column key can take (a small, fixed
    set such as the twelve months and NULL). Each row key is expanded over that
    domain with `explode`, the pairs are narrowed to the column keys present in
    `df` (at most `len(column_domain)` rows, broadcast), and the values are
    joined back null-safely. No cross join is needed.
    """
    present_columns = df.select(column_key).distinct()
    rows = df.select(row_key).distinct()
    grid = rows.select(row_key, F.explode(F.array(*column_domain)).alias(column_key))
    grid = grid.join(
        F.broadcast(present_columns).withColumnRenamed(column_key, "_present"),
        F.col(column_key).eqNullSafe(F.col("_present")),
        "left_semi",
    )
    values = df.select(
        F.col(row_key).alias("_row"), F.col(column_key).alias("_column"), F.col(value).alias("_value")
    )
    joined = grid.join(
        values,
        (F.col(row_key) == F.col("_row")) & F.col(column_key).eqNullSafe(F.col("_column")),
        "left",
    )
    return joined.select(row_key, column_key, F.coalesce(F.col("_value"), fill).alias(value))
