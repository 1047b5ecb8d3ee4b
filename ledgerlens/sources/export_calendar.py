"""Which months a ledger's export files cover, and how late they came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_NAME = rf"(?s)^(?:.*/)?({_MONTHS})_([0-9]{{4}})\.csv\z"


def covered_month(path: Column) -> Column:
    """First day of the month that `<Month>_<Year>.csv` at the end of a path names, else NULL."""
    names = F.array(*[F.lit(name) for name in _MONTHS.split("|")])
    number = F.array_position(names, F.regexp_extract(path, _NAME, 1)).cast("int")
    return F.when(path.rlike(_NAME), F.make_date(F.regexp_extract(path, _NAME, 2).try_cast("int"), number, F.lit(1)))


def export_lag(lines: DataFrame) -> DataFrame:
    """Per export: the last day of its file's month, and the days from then to the export."""
    exports = lines.select("file_path", "export_id", "exported_at").distinct()
    month_end = F.last_day(covered_month(F.col("file_path")))
    return exports.withColumn("month_end", month_end).withColumn("lag_days", F.datediff(F.to_date("exported_at"), "month_end"))


def missing_exports(lines: DataFrame) -> DataFrame:
    """Months without a file, per ledger, from its own first month to the latest of any ledger."""
    ledger = F.regexp_extract("file_path", r"(?s)^(.*)/[^/]*\z", 1)
    files = lines.select("file_path").distinct().select(ledger.alias("ledger"), covered_month(F.col("file_path")).alias("month"))
    covered = files.where("month is not null").groupBy("ledger").agg(F.collect_set("month").alias("months"))
    latest = covered.agg(F.max(F.array_max("months"))).first()[0]
    due = F.sequence(F.array_min("months"), F.lit(latest).cast("date"), F.expr("interval 1 month"))
    missing = covered.select("ledger", F.explode(F.array_except(due, "months")).alias("month"))
    return missing.select("ledger", F.date_format("month", "yyyy-MM").alias("missing_month"))
