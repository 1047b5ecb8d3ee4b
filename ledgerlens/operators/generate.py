"""Synthetic ledgers of any size, generated in parallel from `spark.range`.

For a year and `n` rows per month, row `id` belongs to month `id // n + 1`.
Every random choice is a uniform number in [0, 1) hashed from
(seed, id, tag) with xxhash64, so the same seed gives the same rows whatever
the number of partitions or workers.

- Dates: when `n` is at most the days of the month, the days are put in a
  random order per month (ranked by a hash of the day) and row k of the month
  takes the k-th day, so the month's dates are all distinct; otherwise each
  row draws a day uniformly.
- Category and payment mode are drawn uniformly from the vocabulary's
  categories and the rate table's modes; the description uniformly from the
  chosen category's descriptions.
- Amounts are uniform cents in [10.00, 500.00]; cashback is amount * rate
  rounded half up to cents; month is the full month name.

The vocabulary, the rate table and the calendar (at most 372 days) are small
lookup tables, broadcast after a count proves them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.calendar import month_name
from ledgerlens.functions.money import round_cents
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schema import LEDGER_COLUMNS, MONEY

_TWO_53 = float(2**53)
MAX_LOOKUP_ROWS = 1_000_000


def uniform(seed: int, key: Column, tag: str) -> Column:
    """Uniform double in [0, 1) determined by (seed, key, tag)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(tag))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _pick(u: Column, size: Column) -> Column:
    """0-based index drawn uniformly from `size` choices."""
    return F.least(F.floor(u * size).cast("int"), size - 1)


def generate_ledger(
    spark: SparkSession,
    vocabulary: DataFrame,
    rates: DataFrame,
    year: int = 2023,
    rows_per_month: int = 180,
    seed: int = 42,
    lo: float = 10.0,
    hi: float = 500.0,
    num_partitions: int | None = None,
) -> DataFrame:
    """12 * rows_per_month ledger rows for one year, nothing NULL.

    `num_partitions` only changes how the work is split, never the rows.
    """
    n = rows_per_month
    cats = vocabulary.groupBy("category").agg(F.array_sort(F.collect_list("description")).alias("_descs"))
    cats = cats.withColumn("_ci", F.row_number().over(Window.orderBy("category")) - 1)
    n_cats = cats.agg(F.count(F.lit(1))).scalar()
    modes = rates.select("payment_mode", "rate").withColumn(
        "_mi", F.row_number().over(Window.orderBy("payment_mode")) - 1
    )
    n_modes = modes.agg(F.count(F.lit(1))).scalar()

    days = (
        spark.range(1, 13)
        .select(F.col("id").cast("int").alias("_m"))
        .withColumn("_first", F.make_date(F.lit(year), F.col("_m"), F.lit(1)))
        .withColumn("_days", F.dayofmonth(F.last_day("_first")))
        .select("_m", "_days", F.explode(F.sequence(F.lit(1), F.col("_days"))).alias("_day"))
        .withColumn("_rank", F.row_number().over(
            Window.partitionBy("_m").orderBy(uniform(seed, F.col("_m") * 100 + F.col("_day"), "day-order"), "_day")
        ) - 1)
    )

    rows = spark.range(0, 12 * n, 1, num_partitions).select(
        F.col("id"),
        (F.floor(F.col("id") / n) + 1).cast("int").alias("_m"),
        (F.col("id") % n).alias("_k"),
    )
    month_len = F.dayofmonth(F.last_day(F.make_date(F.lit(year), F.col("_m"), F.lit(1))))
    rows = rows.withColumn("_len", month_len)
    rows = rows.join(
        broadcast_if_small(days.select("_m", "_rank", "_day"), MAX_LOOKUP_ROWS),
        (rows["_m"] == days["_m"]) & (rows["_k"] == days["_rank"]),
        "left",
    ).drop(days["_m"])
    random_day = _pick(uniform(seed, F.col("id"), "day"), F.col("_len")) + 1
    day = F.when(F.lit(n) <= F.col("_len"), F.col("_day")).otherwise(random_day)
    rows = rows.withColumn("date", F.make_date(F.lit(year), F.col("_m"), day))
    rows = rows.withColumn("_ci", _pick(uniform(seed, F.col("id"), "category"), n_cats.cast("int")))
    rows = rows.withColumn("_mi", _pick(uniform(seed, F.col("id"), "mode"), n_modes.cast("int")))
    rows = rows.join(broadcast_if_small(cats, MAX_LOOKUP_ROWS), "_ci").join(
        broadcast_if_small(modes, MAX_LOOKUP_ROWS), "_mi"
    )
    desc_i = _pick(uniform(seed, F.col("id"), "description"), F.size("_descs")) + 1
    span = int(round((hi - lo) * 100)) + 1
    cents = F.lit(int(round(lo * 100))) + _pick(uniform(seed, F.col("id"), "amount"), F.lit(span))
    amount = (cents.cast("decimal(14,0)") / F.lit(100)).cast(MONEY)
    rows = rows.select(
        "id",
        "date",
        "category",
        "payment_mode",
        F.element_at("_descs", desc_i).alias("description"),
        amount.alias("amount_paid"),
        "rate",
    )
    rows = rows.withColumn("cashback", round_cents(F.col("amount_paid") * F.col("rate"))).withColumn(
        "month", month_name("date")
    )
    return rows.select(*LEDGER_COLUMNS)
