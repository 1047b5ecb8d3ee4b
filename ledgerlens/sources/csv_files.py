"""Monthly CSV export of a ledger.

Every row goes to the file of the calendar month of its date,
`<Month>_<Year>.csv` (rows without a date to `undated.csv`), with the header
`Date,Category,Payment Mode,Description,Amount Paid,Cashback,Month`, fields
quoted only when needed (doubled quotes inside), NULL as an empty field and
dates as yyyy-MM-dd.

On distributed storage each file is a folder of part files written in
parallel (each part starts with the header), laid out as
`<folder>/<Month>_<Year>.csv/part-*.csv`, so a month of any size is
written by many tasks. The ledger is split by month once, then each month is written
from its own part. A rerun replaces the files of the months it writes and leaves the others as they are.
Reading the folder back with the same options gives the ledger rows again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_name
from ledgerlens.functions.money import exact_total
from ledgerlens.schema import CSV_HEADER, LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerlens.session import checkpoint_dir

#: A part that holds line breaks inside fields is read by one task, so parts stay small.
MAX_PART_ROWS = 1_000_000
#: Stands for quoted empty text while reading, to tell it from NULL.
_EMPTY = "\x01"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def file_name(date_col: str = "date"):
    """`<Month>_<Year>.csv` of a date, `undated.csv` for NULL."""
    d = F.col(date_col)
    return F.when(
        d.isNotNull(), F.concat(month_name(d), F.lit("_"), F.year(d).cast("string"), F.lit(".csv"))
    ).otherwise(F.lit("undated.csv"))


def export_monthly_csv(ledger: DataFrame, folder: str) -> DataFrame:
    """Write one CSV per calendar month and return (file_name, row_count, total_amount)."""
    spark = ledger.sparkSession
    split = f"{checkpoint_dir(spark)}/months-{uuid.uuid4()}"
    named = ledger.select(*LEDGER_COLUMNS, file_name().alias("file_name"))
    named.hint("rebalance", "file_name").write.partitionBy("file_name").parquet(split)
    months = spark.read.schema(named.schema).parquet(split)

    def write(name: str) -> None:
        rows = months.where(F.col("file_name") == name)
        renamed = rows.select(*[F.col(c).alias(h) for c, h in zip(LEDGER_COLUMNS, CSV_HEADER)])
        renamed.write.mode("overwrite").option("maxRecordsPerFile", MAX_PART_ROWS).options(**CSV_OPTIONS).csv(f"{folder}/{name}")

    summary = months.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"), exact_total("amount_paid").alias("total_amount")
    )
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, [row.file_name for row in summary.select("file_name").collect()]))
    return summary


def read_monthly_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported folder back as ledger rows, line breaks, empty text and NULL included."""
    texts = {f.name for f in LEDGER_SCHEMA.fields if f.dataType.simpleString() == "string"}
    schema = ", ".join(f"`{h}` {f.dataType.simpleString()}" for h, f in zip(CSV_HEADER, LEDGER_SCHEMA.fields))
    raw = (
        spark.read.options(**(CSV_OPTIONS | {"emptyValue": _EMPTY, "multiLine": "true"}))
        .schema(schema)
        .csv(f"{folder}/*.csv")
    )
    columns = {c: F.col(f"`{h}`") for h, c in zip(CSV_HEADER, LEDGER_COLUMNS)}
    return raw.select(*[(F.when(x == _EMPTY, "").otherwise(x) if c in texts else x).alias(c) for c, x in columns.items()])


EXPORT_MONTHLY_CSV_SQL = """
SELECT CASE WHEN date IS NULL THEN 'undated.csv'
            ELSE strftime(date, '%B') || '_' || CAST(year(date) AS VARCHAR) || '.csv' END AS file_name,
       count(*) AS row_count, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_amount
FROM expenses GROUP BY 1
"""
