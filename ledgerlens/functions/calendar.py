"""Calendar expressions: month and weekday names, calendar ordering, periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONTH_NAMES, WEEKDAY_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(d: Column | str) -> Column:
    """Full English month name of a date (`January`), NULL for NULL."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name of a date (`Monday`), NULL for NULL."""
    return F.date_format(_col(d), "EEEE")


def list_position(c: Column | str, values: Sequence[str]) -> Column:
    """1-based position of `c` in `values`; 0 when absent or NULL."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(v) for v in values]), _col(c)).cast("int"),
        F.lit(0),
    )


def calendar_order(c: Column | str, names: Sequence[str] = MONTH_NAMES) -> list[Column]:
    """Sort keys placing `names` in their order, after every other value.

    Values outside the list, NULL first, come before the first listed name and
    are ordered among themselves by value.
    """
    position = list_position(c, names)
    other = F.when(position == 0, _col(c))
    return [position.asc(), other.asc_nulls_first()]


def weekday_order(c: Column | str) -> list[Column]:
    """Monday to Sunday, NULL (and any other value) first."""
    return calendar_order(c, WEEKDAY_NAMES)


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday; `dayofweek` counts Sunday as 1."""
    return F.dayofweek(_col(d)).isin(1, 7)


def year_month(d: Column | str) -> Column:
    """`yyyy-MM` period of a date, NULL for NULL."""
    return F.date_format(_col(d), "yyyy-MM")


def in_year(d: Column | str, year: int) -> Column:
    """Dates within one calendar year, written as a range so Parquet can prune."""
    return _col(d).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def iso_weekday(d: Column | str) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    return (F.dayofweek(_col(d)) + 5) % 7 + 1


def iso_week_start(d: Column | str) -> Column:
    """The Monday of the date's ISO week."""
    return F.date_sub(_col(d), (iso_weekday(d) - 1).cast("int"))


def iso_year(d: Column | str) -> Column:
    """ISO week-numbering year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(iso_week_start(d), 3))
