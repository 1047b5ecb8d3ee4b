"""Dashboard totals that stay current as monthly exports arrive and correct each other.

The totals are a stored view: one row per date, category and payment mode. Exports that arrive are
reduced to sums of their own, which are added. What an export contributed is stored beside the totals, so
when a newer export of the same file arrives, the older one's sums are taken off again. Neither earlier exports nor the ledger are read for it.

Each step writes a new version of the view and never changes an earlier one. A version counts once its totals are complete, so a run that
breaks off leaves the last version in force, and running it again replaces what it had begun:

    <folder>/exports/version=<n>         exports taken in, with the file and time of each
    <folder>/contributions/version=<n>   what these exports contributed
    <folder>/totals/version=<n>          all totals after this step
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY_TOTAL
from ledgerlens.sources.exports import _SQL_PARSED, parsed_lines

KEYS = ("date", "category", "payment_mode")
COUNTS = ("transactions", "cashback_transactions")
SUMS = ("total_spent", "total_cashback", "cashback_spent", "cashback_earned")

_TOTALS = """
date date, category string, payment_mode string, transactions bigint, total_spent decimal(22,2), total_cashback decimal(22,2),
cashback_transactions bigint, cashback_spent decimal(22,2), cashback_earned decimal(22,2)"""
_EXPORTS = "export_id bigint, file_path string, exported_at timestamp_ntz"


def _path(folder: str, kind: str, version: int | None = None) -> str:
    return f"{folder.rstrip('/')}/{kind}" + ("" if version is None else f"/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int:
    """Number of the newest complete version, 0 if there is none."""
    root = spark._jvm.org.apache.hadoop.fs.Path(_path(folder, "totals"))
    system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(root):
        return 0
    done = [x.getPath() for x in system.listStatus(root)]
    complete = [int(p.getName().split("=")[1]) for p in done if system.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max(complete, default=0)


def _stored(spark: SparkSession, folder: str, kind: str, schema: str, upto: int) -> DataFrame:
    """All rows of a kind up to a version."""
    if not upto:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, version int").parquet(_path(folder, kind)).where(F.col("version") <= upto).drop("version")


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals: the newest complete version."""
    version = latest_version(spark, folder)
    return spark.read.schema(_TOTALS).parquet(_path(folder, "totals", version)) if version else spark.createDataFrame([], _TOTALS)


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def contributions(lines: DataFrame) -> DataFrame:
    """What each export in `lines` adds to the totals: sums per export, date, category and payment mode."""
    earned = F.col("cashback") > 0
    return parsed_lines(lines).where("reason is null").groupBy("export_id", *KEYS).agg(
        F.count("*").alias("transactions"),
        _money(F.sum("amount_paid")).alias("total_spent"),
        _money(F.sum("cashback")).alias("total_cashback"),
        F.count_if(earned).alias("cashback_transactions"),
        _money(F.sum(F.when(earned, F.col("amount_paid")))).alias("cashback_spent"),
        _money(F.sum(F.when(earned, F.col("cashback")))).alias("cashback_earned"),
    )


def take_in(lines: DataFrame, folder: str) -> DataFrame:
    """Bring the totals in `folder` up to date with the exports in `lines`; returns the totals.

    `lines` holds whole exports. Exports taken in before are left out, so a repeated delivery changes nothing. Of each
    file only the newest export counts, by exported_at and then export_id, in whichever order they arrive.
    """
    spark = lines.sparkSession
    version = latest_version(spark, folder)
    known = _stored(spark, folder, "exports", _EXPORTS, version)
    arrived = lines.groupBy("export_id").agg(F.first("file_path").alias("file_path"), F.max("exported_at").cast("timestamp_ntz").alias("exported_at"))
    new = arrived.join(known, "export_id", "left_anti")
    new.write.mode("overwrite").parquet(_path(folder, "exports", version + 1))
    new = spark.read.schema(_EXPORTS).parquet(_path(folder, "exports", version + 1))
    if new.isEmpty():
        return read_totals(spark, folder)

    fresh = contributions(lines.join(new.select("export_id"), "export_id", "left_semi"))
    fresh.write.mode("overwrite").parquet(_path(folder, "contributions", version + 1))

    # An export's sign: +1 if it becomes the current one of its file, -1 if it was and no longer is.
    export = F.struct("exported_at", "export_id")
    before = known.groupBy("file_path").agg(F.max(export)["export_id"].alias("before"))
    after = known.union(new).groupBy("file_path").agg(F.max(export)["export_id"].alias("after"))
    moved = after.join(before, "file_path", "left").where("before is null or before != after")
    signs = moved.select(F.inline(F.array(
        F.struct(F.col("after").alias("export_id"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("export_id"), F.lit(-1).alias("sign"))
    ))).where("export_id is not null")
    every = _stored(spark, folder, "contributions", f"export_id bigint, {_TOTALS}", version + 1)
    changes = every.join(signs, "export_id").select(*KEYS, *[(F.col(name) * F.col("sign")).alias(name) for name in COUNTS + SUMS])
    totals = read_totals(spark, folder).select(*KEYS, *COUNTS, *SUMS).union(changes).groupBy(*KEYS).agg(
        *[F.sum(name).alias(name) for name in COUNTS], *[F.sum(name).cast(MONEY_TOTAL).alias(name) for name in SUMS]
    )
    current = totals.where("transactions > 0").select(*spark.createDataFrame([], _TOTALS).columns)
    current.write.mode("overwrite").parquet(_path(folder, "totals", version + 1))
    return read_totals(spark, folder)


UPDATE_DASHBOARD_TOTALS_SQL = _SQL_PARSED + """
SELECT CAST(d AS DATE) AS date, nullif(v[2], '') AS category, nullif(v[3], '') AS payment_mode, count(*) AS transactions,
       sum(a) AS total_spent, sum(c) AS total_cashback, count(*) FILTER (WHERE c > 0) AS cashback_transactions,
       coalesce(sum(a) FILTER (WHERE c > 0), 0) AS cashback_spent, coalesce(sum(c) FILTER (WHERE c > 0), 0) AS cashback_earned
FROM r WHERE reason IS NULL GROUP BY 1, 2, 3
"""
