"""Period-over-period comparisons.

`with_trend` compares each period's value with the previous period present in
the data. It runs on aggregated periods, never on raw transactions: with a
`partition_by` key the window is split across tasks per series; without one the
window sees one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def trend_label(value: Column, previous: Column) -> Column:
    """`Increasing`, `Decreasing`, or `Stable` (equal, first, or NULL on a side)."""
    return (
        F.when(value > previous, F.lit("Increasing"))
        .when(value < previous, F.lit("Decreasing"))
        .otherwise(F.lit("Stable"))
    )


def with_trend(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    previous_alias: str,
    trend_alias: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the previous period's value and the trend label.

    The previous period is the row just before in `order` within the same
    `partition_by` series; missing periods are skipped, the first has NULL.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order)
    previous = F.lag(F.col(value)).over(window)
    return df.withColumn(previous_alias, previous).withColumn(
        trend_alias, trend_label(F.col(value), F.col(previous_alias))
    )
