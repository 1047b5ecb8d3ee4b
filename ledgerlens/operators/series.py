"""Monthly series per category: lasting shifts in spending, and a forecast.

The ledger is added up by category and month first. What is left per category is bounded by the calendar, so each
series is handled whole, many of them side by side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_MONTHS = 3
HORIZON = 12
BACKTEST = 12
#: How fast older months lose weight in the level that forecasts build on.
SMOOTHING = 0.05


def _label(month: int) -> str:
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def _monthly(ledger: DataFrame) -> DataFrame:
    """category, month (counted from year 0) and exact total, 0 for a month of NULL amounts."""
    total = F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("decimal(22,2)").alias("total")
    month = F.year("date") * 12 + F.month("date") - 1
    return ledger.where("date is not null").groupBy("category", month.alias("month")).agg(total)


def _filled(rows: pd.DataFrame, first: int, last: int) -> list[int]:
    """A category's totals in cents for every month from `first` to `last`."""
    totals = dict(zip(rows["month"], rows["total"]))
    return [int(totals.get(month, Decimal(0)) * 100) for month in range(first, last + 1)]


def best_cuts(series: Sequence[int], min_months: int = MIN_MONTHS) -> list[int]:
    """Where the segments of the cheapest segmentation start.

    The cost is the squared differences from each segment's mean plus a penalty per segment, which grows with how much neighbouring months
    differ. Dynamic programming: the best way to cut the months up to one builds on the best ways for all earlier ones. Costs are exact
    fractions, so ties are real ones: they go to fewer segments, then to earlier cuts.
    """
    n = len(series)
    steps = sum((b - a) ** 2 for a, b in zip(series, series[1:]))
    penalty = Fraction(3 * math.log(n)) * Fraction(steps, 2 * (n - 1)) if n > 1 else Fraction(0)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)

    def cost(a: int, b: int) -> Fraction:
        return squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a) + penalty

    best: list[tuple[Fraction, int, list[int]] | None] = [(Fraction(0), 0, [])] + [None] * n
    for end in range(1, n + 1):
        starts = [a for a in range(end - min_months + 1) if best[a]] if n >= min_months else [0]
        best[end] = min(((best[a][0] + cost(a, end), best[a][1] + 1, best[a][2] + [a]) for a in starts), default=None)
    return best[n][2]


def spending_shifts(ledger: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Each category's monthly spending as segments of at least `min_months` months on one level.

    Columns: category, first_month, last_month, months, average_total and change, the difference from the segment before. One unusual month
    makes no segment; a lasting change does. Months without spending count as 0, rows without a date are left out.
    """

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["month"].min()), int(rows["month"].max())
        series = _filled(rows, first, last)
        cuts = best_cuts(series, min_months)
        out, before = [], None
        for a, b in zip(cuts, [*cuts[1:], len(series)]):
            mean = sum(series[a:b]) / (b - a) / 100
            out.append((rows["category"].iloc[0], _label(first + a), _label(first + b - 1), b - a, mean, None if before is None else mean - before))
            before = mean
        return pd.DataFrame(out, columns=["category", "first_month", "last_month", "months", "average_total", "change"])

    return _monthly(ledger).groupBy("category").applyInPandas(
        segments, "category string, first_month string, last_month string, months int, average_total double, change double"
    )


def expected_total(past: np.ndarray, ahead: int) -> float:
    """The total to expect `ahead` months after these: their smoothed level, moved by the season as far as the past bears it out.

    A month of the year is set against the level of its own year. With y years seen, its deviation counts y / (y + 4) of
    itself, since a single year can't tell season from chance.
    """
    weights = (1 - SMOOTHING) ** np.arange(len(past))[::-1]
    level = float(past @ weights / weights.sum())
    same = past[len(past) + ahead - 1 - 12 :: -12] if len(past) + ahead > 12 else past[:0]
    years = len(same)
    return level + (float(same.mean()) - float(past.mean())) * years / (years + 4) * (years > 1)


def forecast_spending(ledger: DataFrame, months: int = HORIZON) -> DataFrame:
    """Each category's expected spending in the months after the ledger's last, with the error to expect.

    backtest_error is the mean absolute error over the last 12 months, each forecast from earlier months alone, and
    baseline_error that of the mean of the three months before. Both are NULL for ledgers of fewer than 15 months.
    """
    monthly = _monthly(ledger)
    first, last = monthly.agg(F.min("month"), F.max("month")).first()

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.array(_filled(rows, first, last)) / 100
        tested = range(len(series) - BACKTEST, len(series)) if len(series) >= BACKTEST + 3 else ()
        own = np.mean([abs(expected_total(series[:i], 1) - series[i]) for i in tested]) if tested else None
        base = np.mean([abs(series[i - 3 : i].mean() - series[i]) for i in tested]) if tested else None
        out = [(rows["category"].iloc[0], _label(last + ahead), expected_total(series, ahead), own, base) for ahead in range(1, months + 1)]
        return pd.DataFrame(out, columns=["category", "year_month", "forecast", "backtest_error", "baseline_error"])

    return monthly.groupBy("category").applyInPandas(
        forecast, "category string, year_month string, forecast double, backtest_error double, baseline_error double"
    )
