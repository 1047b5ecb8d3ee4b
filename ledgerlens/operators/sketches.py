"""Distinct descriptions of any period, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import year_month
from ledgerlens.session import stored

#: log2 of a sketch's buckets. 2^14 give a standard error below 1%.
SKETCH_BITS = 14


def daily_sketches(ledger: DataFrame) -> DataFrame:
    """date and sketch: a mergeable summary of the day's descriptions, for every date that has one. Reads the ledger once."""
    named = ledger.where("date is not null and description is not null")
    return named.groupBy("date").agg(F.hll_sketch_agg("description", SKETCH_BITS).alias("sketch"))


def distinct_descriptions(sketches: DataFrame, *period: Column) -> DataFrame:
    """How many different descriptions each period has. A description of several days counts once."""
    return sketches.groupBy(*period).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_descriptions"))


def distinct_descriptions_by_period(ledger: DataFrame) -> DataFrame:
    """Estimates per calendar month, per year, and for `all` dates. The summaries are stored, and all estimates come from them."""
    sketches = stored(daily_sketches(ledger))
    periods = [distinct_descriptions(sketches, of.alias("period")) for of in (year_month("date"), F.date_format("date", "yyyy"))]
    every = distinct_descriptions(sketches).select(F.lit("all").alias("period"), F.coalesce("distinct_descriptions", F.lit(0)).alias("distinct_descriptions"))
    return periods[0].union(periods[1]).union(every)
