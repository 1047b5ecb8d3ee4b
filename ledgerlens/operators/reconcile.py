"""Pair entries of a budget tracker with the ledger transactions that they record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored

MAX_DAYS = 3


def _take(pairs: DataFrame, best: Column, *place: str) -> DataFrame:
    """Pairs taken in this round, and those whose place has transactions left.

    A pair is taken if it is the `best` of its entry and fewer better ones compete for the transactions of its place than are free.
    """
    rivals = Window.partitionBy(*place)
    rank = F.row_number().over(rivals.orderBy(F.abs("days_apart"), "entry", "days_apart"))
    marked = pairs.withColumn("taken", best & (rank <= F.col("free")))
    left = marked.withColumn("free", F.col("free") - F.count_if("taken").over(rivals)).where("taken or free > 0")
    return stored(left.select("entry", "slot", "days_apart", "free", "taken"))


def reconcile_budget_entries(budget: DataFrame, ledger: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Every distinct budget entry with the date of its ledger transaction and the days between them, NULL if it has none.

    An entry fits a transaction of the same category and amount, dated at most `max_days` apart. Each is used once. The best pair
    of all goes first: fewest days apart, then smallest entry_id, earliest entry, earliest transaction.

    Going through all pairs in that order would take one task. But a pair is sure to be taken as soon as it is the best of its entry, and fewer
    better ones compete for its transactions than there are. All such pairs are taken at once, round after round, until none is left. Equal
    transactions of a day are kept as one row with their number, and each entry is sent to the few dates around its own.

    Entries are numbered in their order and transactions as they are met, so that pairs are a few numbers each. No pair is better
    than one of the same day, so these are settled where entries and transactions meet.
    """
    finite = F.when(~F.isnan("amount"), F.col("amount"))
    ordered = budget.distinct().orderBy("entry_id", "date", *[name for name in budget.columns if name not in ("entry_id", "date")])
    entries = stored(ordered.select("entry_id", "date", "category", finite.alias("amount"), F.monotonically_increasing_id().alias("entry")))
    place = ("category", "amount_paid", "ledger_date")
    slots = ledger.withColumnRenamed("date", "ledger_date").dropna(subset=[*place]).groupBy(*place).agg(F.count("*").alias("free"))
    slots = slots.withColumn("slot", F.monotonically_increasing_id())

    # Money amounts are exact as doubles too, so both sides can meet by the ledger's own type, whose rows need no second shuffle.
    paid = F.col("amount").try_cast(ledger.schema["amount_paid"].dataType)
    days = F.explode(F.sequence(F.lit(-max_days), F.lit(max_days))).alias("days_apart")
    near = entries.where("date is not null").where(paid.cast("double") == F.col("amount")).select("entry", "date", "category", paid.alias("amount_paid"), days)
    met = near.withColumn("ledger_date", F.date_add("date", F.col("days_apart"))).drop("date").join(slots, [*place])

    pairs = _take(met, F.col("days_apart") == 0, *place)
    taken = pairs.where("taken")
    own = Window.partitionBy("entry")
    while not pairs.where("not taken").isEmpty():
        unpaired = pairs.withColumn("paired", F.bool_or("taken").over(own)).where("not paired")
        first = F.row_number().over(own.orderBy(F.abs("days_apart"), "days_apart"))
        pairs = _take(unpaired.withColumn("first", first), F.col("first") == 1, "slot")
        taken = taken.union(pairs.where("taken"))
    found = entries.join(taken.select("entry", "days_apart"), "entry", "left")
    return found.select("entry_id", "date", "category", "amount", F.date_add("date", F.col("days_apart")).alias("ledger_date"), "days_apart")
