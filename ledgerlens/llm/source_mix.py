"""Mix sources to target weights, to the word.

Documents get hash-random keys. Within a source they are taken in key order
until the source's budget is met, whole rounds first. Where a source is cut
follows from distributed prefix sums: the keys are range-partitioned, each
slice's words are summed, and only the slice that holds the cut is read in
order. Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.keys import free_name
from ledgerlens.session import stored


WEIGHTS = (5, 2, 1)
SHARE = 1.5
ROUNDS = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and \\t..\\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, rounds: int) -> DataFrame:
    """Words that each source gives to the mix: columns source, source_size, target.

    `weights` go to the sources in order of code points, null last, and repeat. The mix holds `share` times
    all words. No source gives more than `rounds` times its own; what it can't give goes to the others by
    weight. So every target is the smaller of the source's limit and its weight times one common level.
    With the sources in the order in which they reach their limits, that level is the largest
    of (words left to give) / (weight left). There is one row per source here, never one per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    limit = F.col("source_size") * float(rounds)
    everything = Window.partitionBy()
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(everything) * float(share) - (F.sum(limit).over(filling) - limit)
    weight_left = F.sum("weight").over(everything) - (F.sum("weight").over(filling) - F.col("weight"))
    return (
        ranked.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    rounds: int = ROUNDS,
    seed: int = 7,
) -> DataFrame:
    """`docs` with a struct `mix`: size, source_size, target and taken (words of the document in the mix).

    A document at a source's cut gives only as many words as are missing, so each source meets its
    target to the word, or as near as equal rows at the cut allow. Keys come from the id, the text and `seed`, so that reruns agree; rows equal in
    both share a key, and a cut through them takes the same part of each. A null text has no words. Null
    is a source of its own. Empty tables stay empty; other columns pass through, but a column `mix` is replaced.
    """
    own = free_name(docs, "_plan")
    key = F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed))
    keyed = docs.select(F.col(source).alias("source"), key.alias("key"), word_count(F.col(text)).alias("size"))
    slices = stored(
        keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
        .repartitionByRange("source", "key").withColumn("slice", F.spark_partition_id())
    )
    totals = slices.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    sizes = totals.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, rounds).withColumn(
        "whole_rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    ).withColumn("rest", F.col("target") - F.col("whole_rounds") * F.col("source_size"))
    targets = stored(targets)

    wanted = (
        offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .where("offset <= rest and rest < offset + slice_size")
        .select(F.col("o.source").alias("of_source"), F.col("slice").alias("of_slice"), "offset", "rest")
    )
    in_order = Window.partitionBy("source", "slice").orderBy("key")
    cuts = (
        slices.join(wanted, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("before", F.col("offset") + F.sum("size").over(in_order) - F.col("size"))
        .where("before <= rest and rest < before + size")
        .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_part"))
    )
    plan = stored(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select(F.struct("source", "source_size", "target", "whole_rounds", "cut_key", "cut_part").alias(own))
    )
    size, of = word_count(F.col(text)), F.col(own)
    partly = F.when(key < of["cut_key"], size).when(key == of["cut_key"], F.round(size * of["cut_part"]).cast("long")).otherwise(0)
    return (
        docs.join(plan, F.col(source).eqNullSafe(of["source"]))
        .withColumn("mix", F.struct(size.alias("size"), of["source_size"].alias("source_size"), of["target"].alias("target"), (of["whole_rounds"] * size + partly).cast("long").alias("taken")))
        .drop(own)
    )


def take_mix(mixed: DataFrame, text: str = "text", whole: bool = False) -> DataFrame:
    """The mix itself: each document as often as it is taken, without the column `mix`.

    The copy at a source's cut ends after the last word that the budget has room for. With `whole` no text is
    cut: that copy is taken in full or not at all, whichever is nearer to the budget.
    """
    size, taken = F.col("mix.size"), F.col("mix.taken")
    if whole:
        taken = (F.round(F.try_divide(taken, size)) * size).cast("long")
    rest, words = taken % size, free_name(mixed, "_words")
    copies = F.concat(F.array_repeat(size, (taken / size).cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    parts = F.split(F.col(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(F.col(text).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(parts, F.lit(1), (F.col(words) + leading).cast("int")), "")
    return (
        mixed.where(taken > 0).withColumn(words, F.explode(copies))
        .withColumn(text, F.when(F.col(words) < size, cut).otherwise(F.col(text)))
        .drop("mix", words)
    )
