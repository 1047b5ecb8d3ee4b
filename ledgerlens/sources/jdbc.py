"""Ledger rows to and from an external relational database over JDBC.

`write_ledger_jdbc` appends ledger rows to a database table. Rows are
hash-partitioned on their calendar month, so every month is written by one
task inside one transaction (Spark's JDBC writer commits once per task when
the database supports transactions): a failed or retried task leaves no
partial month behind, and a month is never split over two commits. Several
months can share a task; the number of tasks is the number of concurrent
connections the database sees.

`read_ledger_jdbc` reads a table or the result of a query in parallel, one
partition per calendar month of the date column (plus one partition for rows
without a date), so each database connection scans one date range. The range
of months comes from one MIN/MAX query pushed to the database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.schema import LEDGER_COLUMNS


def write_ledger_jdbc(
    ledger: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    connections: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Append the ledger's rows to `table`, each calendar month in one transaction.

    `connections` bounds how many tasks write at once; `batch_size` is the
    number of rows sent per JDBC batch.
    """
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    props.update(properties or {})
    rows = ledger.select(*LEDGER_COLUMNS).repartition(connections, year_month("date"))
    rows.write.jdbc(url, table, mode="append", properties=props)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First day of every calendar month from `first`'s month to `last`'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_predicates(column: str, first: dt.date, last: dt.date) -> list[str]:
    """WHERE clauses that split rows by calendar month of `column`, NULL dates included.

    The clauses are disjoint and together cover every row: the first and last
    are open-ended, so no row outside [first, last] is lost.
    """
    starts = month_starts(first, last)
    preds = []
    for i, start in enumerate(starts):
        lower = f"{column} >= DATE '{start.isoformat()}'" if i > 0 else None
        upper = (
            f"{column} < DATE '{starts[i + 1].isoformat()}'" if i + 1 < len(starts) else None
        )
        parts = [p for p in (lower, upper) if p]
        preds.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def _source(table_or_query: str) -> str:
    text = table_or_query.strip()
    if text.lower().startswith("select") or text.lower().startswith("with"):
        return f"({text}) ledger_source"
    return text


def read_ledger_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    date_column: str = "date",
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table (or a SELECT) with one parallel partition per calendar month."""
    props = {"fetchsize": str(fetch_size)}
    props.update(properties or {})
    source = _source(table_or_query)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({date_column}) AS lo, MAX({date_column}) AS hi FROM {source}) ledger_bounds",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, source, properties=props)
    lo, hi = bounds["lo"], bounds["hi"]
    lo = lo.date() if isinstance(lo, dt.datetime) else lo
    hi = hi.date() if isinstance(hi, dt.datetime) else hi
    df = spark.read.jdbc(url, source, predicates=month_predicates(date_column, lo, hi), properties=props)
    return df.withColumn(date_column, F.col(date_column).cast("date"))
