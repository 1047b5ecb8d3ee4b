"""Exact and approximate quantiles per group, without gathering any group.

`exact_quantiles` gives linearly interpolated quantiles (the p-quantile of n
sorted values sits at 0-based position p*(n-1)) for every group, including a
group that holds most of the rows. It never collects a group into one task
or the driver:

1. Count each distinct (key, value) pair. Partial aggregation collapses
   repeated values before the shuffle.
2. Range-partition those pairs on (key, value), so one large group is cut into
   many ordered slices, and record each slice's partition id. The result is
   frozen with a reliable checkpoint so that every later step (and any task
   re-run after a lost executor) sees the same slices.
3. Per (slice, key), the number of values gives the rank at which each slice
   starts (a window over at most one row per slice).
4. Each target rank is routed to the one slice that holds it; a running count
   within that slice (a window partitioned by slice and key) finds the value.

Only the distinct-value table is shuffled; the group-level tables are one row
per slice or per target rank.

`approximate_quantiles` uses Spark's `percentile_approx` sketch, whose memory
per group is bounded by the accuracy, for tables where exact ranks are not
needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import freeze, shuffle_partitions


def _keys_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Per key combination: `n` and one double column per probability.

    `value` must be numeric; NULL values are ignored. Groups without values do
    not appear. `names` gives the output column of each probability. At least
    one key is required (use a constant column for a single group).
    """
    keys = list(keys)
    if not keys:
        raise ValueError("exact_quantiles needs at least one key column")
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)

    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    sliced = freeze(
        counts.repartitionByRange(n_parts, *keys, "_v").withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    # Rank at which each (slice, key) segment starts.
    by_key = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = (
        sliced.groupBy("_slice", *keys)
        .agg(F.sum("_c").alias("_seg_n"))
        .withColumn("_seg_end", F.sum("_seg_n").over(by_key))
        .withColumn("_seg_start", F.col("_seg_end") - F.col("_seg_n"))
    )
    totals = segments.groupBy(*keys).agg(F.sum("_seg_n").alias("n"))

    # Target ranks: floor and ceiling of p*(n-1) for every probability.
    prob_array = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]
    )
    targets = (
        totals.select(*keys, "n", F.explode(prob_array).alias("_q"))
        .withColumn("_pos", F.col("_q.p") * (F.col("n") - 1))
        .withColumn("_lo", F.floor("_pos").cast("long"))
        .withColumn("_hi", F.least(F.ceil("_pos").cast("long"), F.col("n") - 1))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
        .select(
            *keys,
            F.col("_q.i").alias("_i"),
            "_frac",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("side"), F.col("_lo").alias("rank")),
                    F.struct(F.lit(1).alias("side"), F.col("_hi").alias("rank")),
                )
            ).alias("_t"),
        )
        .select(*keys, "_i", "_frac", F.col("_t.side").alias("_side"), F.col("_t.rank").alias("_rank"))
    )
    seg = segments.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_slice", "_seg_start", "_seg_n")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    routed = targets.join(
        seg,
        cond
        & (F.col("_rank") >= F.col("_seg_start"))
        & (F.col("_rank") < F.col("_seg_start") + F.col("_seg_n")),
        "inner",
    ).select(*keys, "_i", "_frac", "_side", "_slice", (F.col("_rank") - F.col("_seg_start")).alias("_local"))
    # A few rows per key, needed twice below.
    routed = freeze(routed)

    # Only slices that hold a wanted rank are put in order.
    # Running count within each slice of a key; the value whose range covers
    # the local rank is the answer.
    in_slice = Window.partitionBy("_slice", *keys).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    wanted = routed.select(F.col("_slice").alias("_wanted")).distinct()
    ranked = sliced.join(wanted, F.col("_slice") == F.col("_wanted"), "left_semi").withColumn("_end", F.sum("_c").over(in_slice)).select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col("_slice").alias("_r_slice"),
        "_v",
        (F.col("_end") - F.col("_c")).alias("_start"),
        "_end",
    )
    cond = F.col("_slice") == F.col("_r_slice")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    hits = routed.join(
        ranked,
        cond & (F.col("_local") >= F.col("_start")) & (F.col("_local") < F.col("_end")),
        "inner",
    )

    per_prob = hits.groupBy(*keys, "_i").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi_v"),
        F.max("_frac").alias("_frac"),
    )
    per_prob = per_prob.withColumn(
        "_q", F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")
    )
    wide = per_prob.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
    t = totals.alias("t")
    w = wide.alias("w")
    joined = t.join(w, _keys_equal(t, w, keys), "left")
    return joined.select(*[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.n"), *[F.col(f"w.{n}") for n in names])


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per key combination: exact `n` and approximate quantiles as doubles.

    Each returned quantile is a value of the group whose rank is within
    `n / accuracy` of the exact rank; memory per group is bounded by
    `accuracy`, and partial sketches merge before the shuffle.
    """
    v = F.col(value).cast("double")
    qs = F.percentile_approx(v, list(probs), accuracy)
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs"))
    )
    return agg.select(*keys, "n", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
