"""Readers for the tables a ledger workload uses.

Each table is one Parquet dataset named `<name>.parquet` inside a data folder.
Readers stay lazy: Catalyst prunes unread columns and pushes filters on bare
columns (equality, IN, ranges) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger: one row per spending transaction, seven nullable columns."""
    return read_table(spark, data_dir, "expenses")


def budget_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget tracker entries: entry_id, date, category, amount, budget."""
    return read_table(spark, data_dir, "budget_tracker")


def expense_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the monthly CSV export files, one row per line."""
    return read_table(spark, data_dir, "expense_exports")


def cashback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashback rate per payment mode (payment_mode, rate)."""
    return read_table(spark, data_dir, "cashback_rates")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard descriptions and the category each belongs to."""
    return read_table(spark, data_dir, "category_vocabulary")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by bare (`expenses`) or qualified (`db.expenses`) name."""
    return spark.table(name)
