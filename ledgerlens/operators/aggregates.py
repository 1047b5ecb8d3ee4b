"""Grouped aggregates, rankings and shares.

Every grouped aggregate here is planned by Spark as a partial (map-side)
aggregate, a hash shuffle on the group keys and a final aggregate, so only
one partial row per key and task crosses the network. A hot key therefore
costs one row per task in the shuffle, not one row per transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.money import exact_total, share_percent

Key = str | Column


def total_by(df: DataFrame, keys: Sequence[Key], value: str, alias: str) -> DataFrame:
    """One row per key combination with the exact total of `value`.

    NULL keys form their own group; a group without values totals NULL.
    """
    return df.groupBy(*keys).agg(exact_total(value).alias(alias))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first `k` rows in a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def with_share(df: DataFrame, value: str, alias: str = "share_percent") -> DataFrame:
    """Add each row's percentage of the sum of `value` over all rows.

    The input is an aggregate with one row per group, so the unpartitioned
    window only sees the group totals, never the raw transactions.
    """
    whole = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(alias, share_percent(F.col(value), whole))


def count_by(df: DataFrame, keys: Sequence[Key], alias: str, count: str | None = None) -> DataFrame:
    """Rows per key combination, NULL values and repeated rows included.

    If each row stands for several, `count` is the column that says for how many.
    """
    return df.groupBy(*keys).agg((F.sum(count) if count else F.count(F.lit(1))).alias(alias))
