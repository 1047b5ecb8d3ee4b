"""Structured Streaming loaders for CSV export lines.

Both jobs read a stream of raw export lines (the columns of the
`expense_exports` table) and survive stops, restarts and lost executors:
progress is kept in the query's checkpoint folder, and every micro-batch
writes only to its own `batch_id=<n>` folder, replacing it if the batch is
replayed after a failure. A replayed batch reads the same offsets (and, for
the stateful job, the same state version), so it writes the same files and no
row is lost or counted twice.

`start_export_loader` keeps every parsed line of every export (valid rows,
quarantined lines, and the export's identity). A newer export of a file
replaces the older one when the output is read: `loaded_rows` keeps only the
rows of each file's newest export seen so far (greatest exported_at, ties to
the greater export_id), even when exports arrive out of order.

`start_monthly_totals` maintains spending per calendar month of the row's
date. Each batch reduces its lines to one row per export and month (exact
spend, rows) with a Spark aggregation and stores it beside the identities of
the exports it saw; `monthly_totals` adds up the months of each file's newest
export, withdrawing a replaced export's share. The stored sums are the job's
state: small (exports times months), written once per batch, and replayed
batches replace rather than add to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.calendar import year_month
from ledgerlens.functions.money import exact_total
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, MONEY_TOTAL
from ledgerlens.sources.export_reports import ledger_of_file
from ledgerlens.sources.exports import parsed_lines

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

_ROWS_SCHEMA = T.StructType(
    list(LEDGER_SCHEMA.fields)
    + [
        T.StructField("line_id", T.LongType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _batch_path(root: str, part: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{part}/batch_id={batch_id}"


# --- loader -------------------------------------------------------------------


def _write_loader_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        exports_seen = batch.groupBy("export_id").agg(
            F.first("file_path").alias("file_path"), F.max("exported_at").alias("exported_at")
        )
        parsed = parsed_lines(batch).persist()
        try:
            valid = parsed.where(F.col("reason").isNull()).select(*LEDGER_COLUMNS, "line_id", "export_id")
            bad = parsed.where(F.col("reason").isNotNull()).select(
                "line_id", "export_id", "file_path", "line_no", "line", "reason"
            )
            valid.write.mode("overwrite").parquet(_batch_path(root, "rows", batch_id))
            bad.write.mode("overwrite").parquet(_batch_path(root, "quarantine", batch_id))
            exports_seen.write.mode("overwrite").parquet(_batch_path(root, "exports", batch_id))
        finally:
            parsed.unpersist()

    return write


def start_export_loader(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start loading a stream of export lines into `output`.

    `checkpoint` keeps the stream's progress; restarting with the same folder
    resumes after the last committed batch. With `available_now` the query
    processes what is available and stops.
    """
    writer = (
        lines.writeStream.foreachBatch(_write_loader_batch(output))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _newest_exports(spark: SparkSession, output: str) -> DataFrame:
    seen = spark.read.schema(_EXPORTS_SCHEMA).parquet(f"{output.rstrip('/')}/exports")
    per_file = seen.groupBy("file_path").agg(F.max(F.struct("exported_at", "export_id")).alias("_w"))
    return per_file.select(F.col("_w.export_id").alias("export_id"), "file_path")


def loaded_rows(spark: SparkSession, output: str) -> DataFrame:
    """Ledger rows (with line_id) of each file's newest export loaded so far."""
    rows = spark.read.schema(_ROWS_SCHEMA).parquet(f"{output.rstrip('/')}/rows")
    newest = _newest_exports(spark, output)
    return rows.join(newest, "export_id", "left_semi").select(*LEDGER_COLUMNS, "line_id")


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Invalid data lines of each file's newest export loaded so far, with reasons."""
    bad = spark.read.schema(_QUARANTINE_SCHEMA).parquet(f"{output.rstrip('/')}/quarantine")
    newest = _newest_exports(spark, output)
    return bad.join(newest, "export_id", "left_semi").drop("batch_id")


# --- running monthly totals ----------------------------------------------------------

_MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("spent", MONEY_TOTAL),
        T.StructField("amounts", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def month_contributions(lines: DataFrame) -> DataFrame:
    """Per export and year_month of the row's date: exact spend, amounts and rows.

    Valid data lines are reduced by a Spark aggregation (partial sums per task,
    then one shuffle on the export and month), so one file or export holding
    most lines is still spread over every task of the batch.
    """
    valid = parsed_lines(lines).where(F.col("reason").isNull())
    return valid.groupBy("export_id", year_month("date").alias("year_month")).agg(
        exact_total("amount_paid").alias("spent"),
        F.count("amount_paid").alias("amounts"),
        F.count(F.lit(1)).alias("rows"),
    )


def _write_month_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        exports_seen = batch.groupBy("export_id").agg(
            F.first("file_path").alias("file_path"), F.max("exported_at").alias("exported_at")
        )
        month_contributions(batch).write.mode("overwrite").parquet(_batch_path(root, "months", batch_id))
        exports_seen.write.mode("overwrite").parquet(_batch_path(root, "exports", batch_id))

    return write


def start_monthly_totals(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start maintaining per-month spending from a stream of export lines.

    Every batch stores, per export it saw, the export's identity and its
    spending per month. `monthly_totals` adds up the months of each file's
    newest export, so a newer export withdraws the older one's share whichever
    order they arrive in.
    """
    writer = lines.writeStream.foreachBatch(_write_month_batch(output)).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current spending per year_month: total_spent and transaction_count.

    Reads only the per-export month sums (one row per export and month), never
    the lines, so keeping the totals current costs little however many rows
    were loaded.
    """
    months = spark.read.schema(_MONTHS_SCHEMA).parquet(f"{output.rstrip('/')}/months")
    current = months.join(_newest_exports(spark, output), "export_id", "left_semi")
    totals = current.groupBy("year_month").agg(
        F.sum("spent").alias("_spent"),
        F.sum("amounts").alias("_amounts"),
        F.sum("rows").alias("transaction_count"),
    )
    return totals.select(
        "year_month",
        F.when(F.col("_amounts") > 0, F.col("_spent")).cast(MONEY_TOTAL).alias("total_spent"),
        "transaction_count",
    )


def batch_monthly_totals(rows: DataFrame) -> DataFrame:
    """The same totals computed in batch from loaded ledger rows."""
    return rows.groupBy(year_month("date").alias("year_month")).agg(
        exact_total("amount_paid").alias("total_spent"), F.count(F.lit(1)).alias("transaction_count")
    )


# --- spending streaks ------------------------------------------------------------------

_DAYS_SCHEMA = "export_id bigint, category string, date date, transactions bigint, spent decimal(22,2), batch_id bigint"


def _write_day_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        exports_seen = batch.groupBy("export_id").agg(
            F.first("file_path").alias("file_path"), F.max("exported_at").alias("exported_at")
        )
        days = parsed_lines(batch).where("reason is null").groupBy("export_id", "category", "date").agg(
            F.count("*").alias("transactions"), exact_total("amount_paid").alias("spent")
        )
        days.write.mode("overwrite").parquet(_batch_path(root, "days", batch_id))
        exports_seen.write.mode("overwrite").parquet(_batch_path(root, "exports", batch_id))

    return write


def start_spending_days(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Start keeping what each export spends per category and day, from a stream of export lines.

    It takes in what is available and stops; `checkpoint` keeps the progress, and a batch that runs again replaces its own sums.
    """
    return lines.writeStream.foreachBatch(_write_day_batch(output)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def spending_streaks(spark: SparkSession, output: str) -> DataFrame:
    """Runs of consecutive days on which a ledger spent on a category, from the sums kept so far.

    A ledger is the folder of its files. Only the newest export of each file counts, so a correction may end a streak, and a late
    row may start, extend or join streaks. The windows see one row per day.
    """
    days = spark.read.schema(_DAYS_SCHEMA).parquet(f"{output.rstrip('/')}/days").join(_newest_exports(spark, output), "export_id")
    daily = days.groupBy(ledger_of_file(), "category", "date").agg(F.sum("transactions").alias("n"), F.sum("spent").alias("spent"))
    order = Window.partitionBy("ledger", "category").orderBy("date")
    # Days of one run have the same distance to their number.
    run = F.date_sub("date", F.row_number().over(order)).alias("run")
    return daily.select("*", run).groupBy("ledger", "category", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.sum("n").alias("transactions"), exact_total("spent").alias("total_spent"),
    ).drop("run")
