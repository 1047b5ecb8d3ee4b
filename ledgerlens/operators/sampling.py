"""A small sample of a huge ledger from which any total can be estimated, with error bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import stored

SAMPLED = 10_000
SEED = 1
#: Standard errors on either side of an estimate that make a 95% interval.
WIDTH = 1.96


def priority_sample(ledger: DataFrame, k: int = SAMPLED, seed: int = SEED) -> DataFrame:
    """k different rows with `weight`, what each stands for in a total, and `variance`, what it adds to the total's variance.

    Priority sampling: a row's priority is its absolute amount divided by a random number, and the k highest stay. Large payments are nearly
    always in, and a small one stands for others like it, so that the weights of any rows add up to their total without bias. The random
    number is a hash of the row, of its number among equal rows and of the seed, so partitions don't matter. Each task
    keeps no more than k + 1 rows.
    """
    equal = ledger.where("date is not null and amount_paid is not null").groupBy(*LEDGER_COLUMNS).agg(F.count("*").alias("copies"))
    rows = equal.select(*LEDGER_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    random = F.xxhash64(F.lit(seed), *LEDGER_COLUMNS, "copy")
    uniform = (F.shiftrightunsigned(random, 11) + 1) / F.lit(float(1 << 53))
    size = F.abs("amount_paid").cast("double")
    best = stored(rows.select("*", (size / uniform).alias("priority"), random.alias("draw")).orderBy(F.desc("priority"), "draw", "copy").limit(k + 1))
    least = best.agg(F.min("priority")).first()[0] if best.count() > k else 0.0
    kept = best.orderBy(F.desc("priority"), "draw", "copy").limit(k)
    weight = F.signum("amount_paid") * F.greatest(size, F.lit(least))
    variance = least * F.greatest(F.lit(0.0), least - size)
    return stored(kept.select(*LEDGER_COLUMNS, weight.alias("weight"), variance.alias("variance")))


def estimate_totals(sample: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month of the ledger: rows drawn, estimated total, and the bounds of its 95% interval."""
    found = sample.groupBy(year_month("date").alias("year_month")).agg(
        F.count("*").alias("n"), F.sum("weight").alias("total"), F.sqrt(F.sum("variance")).alias("error")
    )
    months = ledger.where("date is not null and amount_paid is not null").select(year_month("date").alias("year_month")).distinct()
    total, error = F.coalesce("total", F.lit(0.0)), WIDTH * F.coalesce("error", F.lit(0.0))
    return months.join(found, "year_month", "left").select(
        "year_month", F.coalesce("n", F.lit(0)).alias("sampled_rows"), total.alias("estimated_total"), (total - error).alias("low"), (total + error).alias("high")
    )
