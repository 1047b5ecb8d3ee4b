"""Catalog tables of ledger rows, partitioned by year and month.

The ledger table holds the seven ledger columns plus `year_month` (yyyy-MM
of the date, NULL for a NULL date) as its partition column. Loading in
`overwrite` mode replaces only the year_month partitions present in the input
(dynamic partition overwrite), so reloading a month replaces it instead of
adding it twice, and a load that is stopped and rerun ends with the same
table. `append` mode adds rows. `replace` mode makes the input the table's whole
content, so months that it lacks go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.schema import LEDGER_COLUMNS

LEDGER_TABLE_DDL = """
  date DATE, category STRING, payment_mode STRING, description STRING,
  amount_paid DECIMAL(12,2), cashback DECIMAL(12,2), month STRING
"""


def qualified(table: str, database: str | None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def create_ledger_table(
    spark: SparkSession,
    table: str,
    database: str | None = None,
    location: str | None = None,
    database_location: str | None = None,
    with_line_id: bool = False,
) -> str:
    """Create the database and the partitioned ledger table when absent."""
    if database:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    name = qualified(table, database)
    where = f" LOCATION '{location}'" if location else ""
    line_id = ", line_id BIGINT" if with_line_id else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({LEDGER_TABLE_DDL}{line_id}, year_month STRING) USING parquet "
        f"PARTITIONED BY (year_month){where}"
    )
    return name


def with_partition(ledger: DataFrame) -> DataFrame:
    """The seven ledger columns, line_id if there is one, and their year_month partition value."""
    line_id = ["line_id"] if "line_id" in ledger.columns else []
    return ledger.select(*LEDGER_COLUMNS, *line_id, year_month("date").alias("year_month"))


def write_ledger_table(
    ledger: DataFrame,
    table: str,
    mode: str = "overwrite",
    database: str | None = None,
    location: str | None = None,
    database_location: str | None = None,
) -> str:
    """Load ledger rows into the partitioned table, creating it when absent.

    `overwrite` replaces only the partitions present in `ledger`; `append`
    adds rows; `replace` replaces the whole table. Rows are first brought together by
    month, large months in several parts, so each month gets few files.
    """
    if mode not in ("overwrite", "append", "replace"):
        raise ValueError("mode must be 'overwrite', 'append' or 'replace'")
    spark = ledger.sparkSession
    name = create_ledger_table(spark, table, database, location, database_location, "line_id" in ledger.columns)
    rows = with_partition(ledger).hint("rebalance", "year_month")
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "static" if mode == "replace" else "dynamic")
    try:
        rows.write.insertInto(name, overwrite=(mode != "append"))
    finally:
        spark.conf.set(key, previous)
    return name


def read_ledger_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """The table's rows; filters on year_month prune partitions."""
    return spark.table(qualified(table, database))


LOAD_LEDGER_TABLE_SQL = """
SELECT *, strftime(date, '%Y-%m') AS year_month FROM expenses
"""
