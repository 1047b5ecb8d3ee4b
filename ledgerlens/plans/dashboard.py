"""Refresh all dashboard tables from one state of the ledger."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans import profile, questions, reports
from ledgerlens.session import stored
from ledgerlens.sources.catalog import qualified

#: Reports that read `reports.daily_totals`, but for those in OF_TRANSACTIONS.
REPORTS = {
    "category_month_matrix": reports.category_month_matrix,
    "monthly_totals": reports.monthly_totals,
    "payment_mode_shares": reports.payment_mode_shares,
    "cashback_earned": reports.cashback_earned,
    "top_categories": questions.top_categories,
    "peak_month": reports.peak_month,
    "weekday_totals": reports.weekday_totals,
    "average_spent_metric": functools.partial(reports.average_spent_metric, count="amounts"),
    "category_year_month": reports.category_year_month,
    "mode_month_totals": reports.mode_month_totals,
    "category_box_stats": profile.category_box_stats,
    "mode_counts": functools.partial(reports.mode_counts, count="transactions"),
    "monthly_average": functools.partial(reports.monthly_average, count="amounts"),
    "mode_cashback_shares": reports.mode_cashback_shares,
    "category_month_total": reports.category_month_total,
    "date_range_totals": reports.date_range_totals,
    "food_by_month": reports.food_by_month,
    "category_with_cashback": reports.category_with_cashback,
    "entertainment_by_month": reports.entertainment_by_month,
    "category_average": functools.partial(reports.category_average, count="amounts"),
    "top_categories_in_month": reports.top_categories_in_month,
    "top_categories_in_january": functools.partial(reports.top_categories_in_month, month=1),
    "category_mode_matrix": reports.category_mode_matrix,
    "mode_average_cashback": functools.partial(reports.mode_average_cashback, count="transactions"),
    "monthly_cashback": reports.monthly_cashback,
    "month_category_totals": reports.month_category_totals,
    "category_daily_totals": reports.category_daily_totals,
}
#: Reports that need the single amounts.
OF_TRANSACTIONS = {"category_box_stats"}
#: Ledger columns that reports read.
COLUMNS = ("date", "category", "payment_mode", "amount_paid", "cashback")


def _point_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Let the catalog table `name` show the files in `path`, whatever it showed before."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def refresh_dashboard(ledger: DataFrame, database: str, location: str) -> DataFrame:
    """Store every report as a table of `database`; per report its name, row_count and total.

    total is the exact sum of the report's first decimal column, NULL if it has none. The reports rest on
    one copy of their columns of `ledger`, made first, so rows that arrive meanwhile are in none of them. The copy
    is added up by day once, and all reports but those of single amounts read these few rows. Each run
    writes to a new folder under `location`. Tables change over to it once all reports are written, so
    a failed run leaves the dashboard as it was.
    """
    spark = ledger.sparkSession
    state = stored(ledger.select(*COLUMNS))
    totals = stored(reports.daily_totals(state))
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    written: dict[str, T.StructType] = {}
    for name, report in REPORTS.items():
        table = report(state if name in OF_TRANSACTIONS else totals)
        table.write.parquet(f"{folder}/{name}")
        written[name] = table.schema
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, schema in written.items():
        _point_table(spark, qualified(name, database), schema, f"{folder}/{name}")

    def summary(name: str, schema: T.StructType) -> DataFrame:
        money = next((f.name for f in schema if isinstance(f.dataType, T.DecimalType)), None)
        total = F.sum(money) if money else F.lit(None)
        rows = spark.read.schema(schema).parquet(f"{folder}/{name}")
        return rows.agg(F.count("*").alias("row_count"), total.cast("decimal(38,2)").alias("total")).select(F.lit(name).alias("report"), "row_count", "total")

    return functools.reduce(DataFrame.unionByName, [summary(*of) for of in written.items()])
