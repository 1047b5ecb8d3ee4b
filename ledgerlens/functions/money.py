"""Money expressions: exact totals, averages, rounding and display labels.

Money is DECIMAL(12,2) and is summed as a decimal, so totals are exact and do
not depend on the order in which partial sums are merged. Averages divide the
exact sum by the count once, as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY, MONEY_TOTAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(c: Column | str) -> Column:
    """Exact sum of the non-NULL values as DECIMAL(22,2); NULL when none."""
    return F.sum(_col(c)).cast(MONEY_TOTAL)


def mean_as_double(c: Column | str, count: Column | str | None = None) -> Column:
    """Sum of the non-NULL values divided by their count, as a double.

    If `c` holds sums already, `count` says how many values are in each.
    """
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x) if count is None else F.sum(_col(count)))


def round_cents(c: Column | str) -> Column:
    """Round to cents, half away from zero, as DECIMAL(12,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def currency_label(c: Column | str, null_as_zero: bool = False) -> Column:
    """`$1,234.50`: comma thousands separators, two decimals rounded half up.

    NULL stays NULL unless `null_as_zero` shows it as `$0.00`.
    """
    x = _col(c)
    if null_as_zero:
        x = F.coalesce(x.cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    # Round half up first (a double rounds on its shortest decimal form), so
    # the formatter, which would round half to even, never has to round.
    cents = F.round(x, 2).cast("decimal(38,2)")
    return F.when(cents.isNotNull(), F.concat(F.lit("$"), F.format_number(cents, 2)))


def percent_label(c: Column | str) -> Column:
    """`12.3%`: one decimal rounded half up, then a percent sign; NULL for NULL."""
    x = _col(c)
    rounded = F.round(x, 1).cast("decimal(38,1)").cast("string")
    return F.when(x.isNotNull(), F.concat(rounded, F.lit("%")))


def share_percent(part: Column | str, whole: Column | str) -> Column:
    """`part / whole * 100` as a double; NULL when either is NULL or whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
