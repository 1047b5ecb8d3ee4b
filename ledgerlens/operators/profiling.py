"""Statistical profile of any flat table.

Every operator accepts any DataFrame. Columns of integer, floating or
decimal type are *numeric* (measures, taken as doubles, NaN counted as
missing); every other column (strings, dates, booleans) is *categorical*.
Multi-column results are in long form keyed by `column_name`.

Scale notes:
- Per-column statistics are computed in one aggregate over the wide table, so
  the table is scanned once for all columns.
- Quantiles use `exact_quantiles`, which never gathers a column into one task.
- Statistics are brought back to the rows either as scalar subqueries (Spark
  merges those over the same aggregate into one) or as a broadcast of one row
  per column, a bound fixed by the schema.
- The density curve and histograms count per distinct value before fanning
  out to grid points or bins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.session import freeze

QUARTILES = (0.25, 0.5, 0.75)


# --- column classification ----------------------------------------------------


def is_numeric(dtype: T.DataType) -> bool:
    """Integer, floating and decimal types are numeric."""
    return isinstance(dtype, T.NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not is_numeric(f.dataType)]


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def measure(df: DataFrame, name: str) -> Column:
    """A column as a double, with NaN turned into NULL (missing)."""
    c = F.col(name)
    if isinstance(_dtype(df, name), (T.FloatType, T.DoubleType)):
        c = F.nanvl(c, F.lit(None).cast("double"))
    return c.cast("double")


def missing(df: DataFrame, name: str) -> Column:
    """True where a value is NULL, or NaN in a floating column."""
    c = F.col(name)
    if isinstance(_dtype(df, name), (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_text(df: DataFrame, name: str) -> Column:
    """A categorical column as text; dates as yyyy-MM-dd."""
    if isinstance(_dtype(df, name), T.DateType):
        return F.date_format(F.col(name), "yyyy-MM-dd")
    return F.col(name).cast("string")


def long_measures(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(extra..., column_name, value) for every present value of `cols`."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), measure(df, c).alias("value")) for c in cols]
    )
    return (
        df.select(*extra, F.explode(pairs).alias("_p"))
        .select(*extra, "_p.column_name", "_p.value")
        .where(F.col("value").isNotNull())
    )


def _column_list(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per requested column name, in order (bounded by the schema)."""
    return df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(cols)], "column_name string, _ord int"
    )


def _long_from_row(row_df: DataFrame, cols: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with `<col>__<field>` columns into long form."""
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("_ord"),
                *[F.col(f"`{c}__{f}`").cast(t).alias(f) for f, t in fields.items()],
            )
            for i, c in enumerate(cols)
        ]
    )
    return row_df.select(F.explode(items).alias("_r")).select("_r.*")


# --- shape, kinds, missing values, duplicates ------------------------------------


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeated rows included) and column count."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_kinds(df: DataFrame) -> DataFrame:
    """Each column's type, numeric or categorical kind, and non-missing count."""
    counts = df.agg(*[F.count_if(~missing(df, c)).alias(f"{c}__n") for c in df.columns])
    long = _long_from_row(counts, df.columns, {"n": "bigint"})
    kinds = df.sparkSession.createDataFrame(
        [
            (f.name, f.dataType.simpleString(), "numeric" if is_numeric(f.dataType) else "categorical")
            for f in df.schema.fields
        ],
        "column_name string, data_type string, kind string",
    )
    return (
        kinds.join(F.broadcast(long), "column_name")
        .orderBy("_ord")
        .select("column_name", "data_type", "kind", F.col("n").alias("non_null_count"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating columns)."""
    counts = df.agg(*[F.count_if(missing(df, c)).alias(f"{c}__n") for c in df.columns])
    return (
        _long_from_row(counts, df.columns, {"n": "bigint"})
        .orderBy("_ord")
        .select("column_name", F.col("n").alias("null_count"))
    )


def null_share_by_range(df: DataFrame, key: str, bucket_width: int = 100_000) -> DataFrame:
    """Share of missing values per column within ranges of a numeric row key.

    A bounded summary of a row-by-column missing-value map: one row per
    (bucket, column) instead of one per (row, column).
    """
    cols = [c for c in df.columns if c != key]
    bucket = (F.floor(F.col(key) / F.lit(bucket_width)) * F.lit(bucket_width)).cast("bigint")
    per_bucket = df.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(df, c)).alias(f"{c}__m") for c in cols],
    )
    items = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__m`").alias("m")) for c in cols]
    )
    return per_bucket.select("bucket_start", "_rows", F.explode(items).alias("_i")).select(
        "bucket_start",
        F.col("_i.column_name").alias("column_name"),
        (F.col("_i.m") / F.col("_rows")).cast("double").alias("missing_share"),
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Copies after each row's first occurrence, and the number of distinct rows.

    Rows are equal when every column is equal; NULLs (and NaNs) compare equal.
    Partial aggregation collapses copies of a hot row before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count(F.lit(1)).alias("rows_left"),
    )


# --- summaries ---------------------------------------------------------------------


def column_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact quartiles of each column: column_name, n, q1, median, q3.

    Frozen, so sections that share them (numeric summary, boxes) compute
    them once.
    """
    return freeze(exact_quantiles(long_measures(df, cols), ["column_name"], "value", QUARTILES, ["q1", "median", "q3"]))


def describe_numeric(
    df: DataFrame, cols: Sequence[str] | None = None, quartiles: DataFrame | None = None
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column.

    `quartiles` (from `column_quartiles`, covering `cols`) is reused when given.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for c in cols:
        m = measure(df, c)
        aggs += [
            F.count(m).alias(f"{c}__count"),
            F.avg(m).alias(f"{c}__mean"),
            F.stddev_samp(m).alias(f"{c}__std"),
            F.min(m).alias(f"{c}__min"),
            F.max(m).alias(f"{c}__max"),
        ]
    basic = _long_from_row(
        df.agg(*aggs),
        cols,
        {"count": "bigint", "mean": "double", "std": "double", "min": "double", "max": "double"},
    )
    if quartiles is None:
        quart = exact_quantiles(
            long_measures(df, cols), ["column_name"], "value", QUARTILES, ["q25", "q50", "q75"]
        ).drop("n")
    else:
        quart = quartiles.select(
            "column_name", F.col("q1").alias("q25"), F.col("median").alias("q50"), F.col("q3").alias("q75")
        )
    return (
        basic.join(F.broadcast(quart), "column_name", "left")
        .orderBy("_ord")
        .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per distinct non-NULL value of each categorical column, most frequent first."""
    cols = list(cols) if cols is not None else categorical_columns(df)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in cols]
    )
    long = df.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "column_name", "value")
    )


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest) and its count."""
    cols = list(cols) if cols is not None else categorical_columns(df)
    counts = value_counts(df, cols)
    summary = counts.groupBy("column_name").agg(
        F.sum("count").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("count")).alias("k"), F.col("value").alias("v"))).alias("_top"),
    )
    listed = _column_list(df, cols)
    return (
        listed.join(F.broadcast(summary), "column_name", "left")
        .orderBy("_ord")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            F.col("_top.v").alias("top"),
            (-F.col("_top.k")).cast("bigint").alias("freq"),
        )
    )


def variability(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation (std / mean * 100)."""
    aggs = []
    for c in cols:
        m = measure(df, c)
        aggs += [F.avg(m).alias(f"{c}__mean"), F.stddev_samp(m).alias(f"{c}__std")]
    long = _long_from_row(df.agg(*aggs), cols, {"mean": "double", "std": "double"})
    return long.orderBy("_ord").select(
        "column_name",
        "mean",
        "std",
        (F.try_divide(F.col("std"), F.col("mean")) * F.lit(100.0)).alias("cv"),
    )


# --- standard scores and outliers ------------------------------------------------------


def _mean_and_deviation(df: DataFrame, c: str) -> tuple[Column, Column]:
    """Column mean and population deviation as (merged) scalar subqueries."""
    m = measure(df, c)
    stats = df.agg(F.avg(m).alias("mean"), F.stddev_pop(m).alias("sd"))
    return stats.select("mean").scalar(), stats.select("sd").scalar()


def z_scores(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Each row's standard score per column, against the population deviation.

    NULL when the value is missing or the deviation is 0 or NULL. Missing
    values in other rows do not change a row's score.
    """
    out = [F.col(id_col)]
    zs = []
    for c in cols:
        mean, sd = _mean_and_deviation(df, c)
        v = measure(df, c)
        out.append(v.alias(c))
        zs.append(F.try_divide(v - mean, sd).alias(f"z_{c}"))
    return df.select(*out, *zs)


def outlier_counts(df: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Rows per column whose standard score lies strictly beyond +/- threshold."""
    aggs = []
    for c in cols:
        mean, sd = _mean_and_deviation(df, c)
        z = F.try_divide(measure(df, c) - mean, sd)
        aggs.append(F.count_if(F.abs(z) > F.lit(threshold)).alias(f"{c}__n"))
    return (
        _long_from_row(df.agg(*aggs), cols, {"n": "bigint"})
        .orderBy("_ord")
        .select("column_name", F.col("n").alias("outliers"))
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    NULL, never an error, for fewer than two pairs or a constant column.
    One aggregate computes every pair in a single scan.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        ma, mb = measure(df, a), measure(df, b)
        tag = f"{a}__{b}"
        aggs += [
            F.count_if(ma.isNotNull() & mb.isNotNull()).alias(f"{tag}__n"),
            F.regr_sxy(ma, mb).alias(f"{tag}__sxy"),
            F.regr_sxx(ma, mb).alias(f"{tag}__sxx"),
            F.regr_syy(ma, mb).alias(f"{tag}__syy"),
        ]
    row = df.agg(*aggs)
    items = []
    for a, b in pairs:
        tag = f"{a}__{b}"
        n = F.col(f"`{tag}__n`")
        sxx, syy, sxy = F.col(f"`{tag}__sxx`"), F.col(f"`{tag}__syy`"), F.col(f"`{tag}__sxy`")
        if a == b:
            corr = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
        else:
            corr = F.when(n >= 2, F.try_divide(sxy, F.sqrt(sxx * syy)))
        for x, y in {(a, b), (b, a)}:
            items.append(
                F.struct(
                    F.lit(x).alias("column_a"),
                    F.lit(y).alias("column_b"),
                    corr.cast("double").alias("correlation"),
                    n.cast("bigint").alias("n_pairs"),
                )
            )
    return row.select(F.explode(F.array(*items)).alias("_c")).select("_c.*")


# --- boxes -------------------------------------------------------------------------------


def _box_limits(quart: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quart.withColumn("lower_fence", F.col("q1") - F.lit(1.5) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(1.5) * iqr
    )


def _box_summary(values: DataFrame, limits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whiskers and flier counts from values joined to their group's fences."""
    v = F.col("value")
    joined = values.join(limits.select(*keys, "lower_fence", "upper_fence"), list(keys))
    return joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_high"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("n_fliers"),
    )


def box_stats(df: DataFrame, cols: Sequence[str], quartiles: DataFrame | None = None) -> DataFrame:
    """Quartiles, fences, whiskers and flier count of each column.

    Whiskers end at the most extreme value within the fences, but never inside
    the box. The fences (one row per column) are broadcast back to the values.
    `quartiles` (from `column_quartiles`, covering `cols`) is reused when given.
    """
    values = long_measures(df, cols)
    if quartiles is None:
        quart = exact_quantiles(values, ["column_name"], "value", QUARTILES, ["q1", "median", "q3"])
        limits = freeze(_box_limits(quart))
    else:
        limits = _box_limits(quartiles.where(F.col("column_name").isin(list(cols))))
    summary = _box_summary(values, F.broadcast(limits), ["column_name"])
    result = limits.join(F.broadcast(summary), "column_name", "left")
    listed = _column_list(df, cols)
    return (
        listed.join(F.broadcast(result), "column_name", "left")
        .orderBy("_ord")
        .select(
            "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "q1",
            "median",
            "q3",
            "lower_fence",
            "upper_fence",
            F.least(F.col("_low"), F.col("q1")).alias("lower_whisker"),
            F.greatest(F.col("_high"), F.col("q3")).alias("upper_whisker"),
            F.when(F.col("n").isNotNull(), F.coalesce(F.col("n_fliers"), F.lit(0)))
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("n_fliers"),
        )
    )


def box_fliers(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """The individual values beyond the box fences, with their row id."""
    values = long_measures(df, cols, extra=[id_col])
    quart = exact_quantiles(values, ["column_name"], "value", (0.25, 0.75), ["q1", "q3"])
    limits = freeze(_box_limits(quart))
    joined = values.join(F.broadcast(limits), "column_name")
    return joined.where(
        (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    ).select("column_name", id_col, "value")


def box_stats_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Box statistics of `value` per group of `key` (rows with a NULL key or value ignored).

    The per-group fences are frozen and counted; they are broadcast only when
    the count proves them small, else joined by a shuffle with adaptive skew
    splitting.
    """
    values = df.where(F.col(key).isNotNull()).select(
        key, measure(df, value).alias("value")
    ).where(F.col("value").isNotNull())
    quart = exact_quantiles(values, [key], "value", QUARTILES, ["q1", "median", "q3"])
    limits = freeze(_box_limits(quart))
    summary = _box_summary(values, broadcast_if_small(limits), [key])
    joined = limits.join(summary, key, "left")
    return joined.select(
        key,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("_low"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_high"), F.col("q3")).alias("upper_whisker"),
        F.coalesce(F.col("n_fliers"), F.lit(0)).cast("bigint").alias("n_fliers"),
    )


def category_box_fliers(df: DataFrame, key: str = "category", value: str = "amount_paid") -> DataFrame:
    """The rows of `df` whose value lies beyond the fences of its group's box plot, unchanged.

    Quartiles of money amounts have at most four decimals, so they and the fences are exact decimals.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    quart = exact_quantiles(rows.select(key, F.col(value).cast("double").alias("value")), [key], "value", [0.25, 0.75], ["q1", "q3"])
    q1, q3 = (F.round(F.col(x), 4).cast("decimal(20,4)") for x in ("q1", "q3"))
    reach = (q3 - q1) * F.lit("1.5").cast("decimal(2,1)")
    fences = quart.select(F.col(key).alias("_key"), (q1 - reach).alias("_low"), (q3 + reach).alias("_high"))
    beyond = (F.col(value) < F.col("_low")) | (F.col(value) > F.col("_high"))
    return rows.join(fences, F.col(key) == F.col("_key")).where(beyond).select(*df.columns)


# --- distributions -------------------------------------------------------------------------


def _bin_plan(values: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Per column: n, min, max, the automatic bin count k and the bin width.

    width = min(max(2*IQR*n^(-1/3), R/(2*sqrt(n))), R/(log2(n)+1)) and
    k = ceil(R/width) with R = max - min; a constant column gets one bin.
    """
    basic = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    if quartiles is None:
        quart = exact_quantiles(values, ["column_name"], "value", (0.25, 0.75), ["q25", "q75"]).drop("n")
    else:
        quart = quartiles.select("column_name", F.col("q1").alias("q25"), F.col("q3").alias("q75"))
    plan = basic.join(F.broadcast(quart), "column_name")
    r = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    fd = F.lit(2.0) * (F.col("q75") - F.col("q25")) * F.pow(n, F.lit(-1.0 / 3.0))
    sq = r / (F.lit(2.0) * F.sqrt(n))
    sturges = r / (F.log2(n) + F.lit(1.0))
    width = F.least(F.greatest(fd, sq), sturges)
    k = F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width).cast("int"))
    return plan.withColumn("k", k).withColumn("step", r / F.col("k"))


def _edge(i: Column) -> Column:
    """Left edge of bin i: i * step + min, the last edge being exactly max."""
    return F.when(i >= F.col("k"), F.col("hi")).otherwise(i * F.col("step") + F.col("lo"))


def histogram(df: DataFrame, cols: Sequence[str], quartiles: DataFrame | None = None) -> DataFrame:
    """Equal-width bins of each column with the automatic bin-count rule.

    Every bin is listed, empty ones with count 0; bins are closed on the left
    and the last also holds the maximum. Values are counted per distinct value
    before being placed in bins. `quartiles` are those of `column_quartiles`, if the caller has them.
    """
    values = long_measures(df, cols)
    plan = freeze(_bin_plan(values, quartiles))
    distinct = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    placed = distinct.join(F.broadcast(plan), "column_name")
    v = F.col("value")
    guess = F.least(
        ((v - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.col("k")).cast("int"), F.col("k") - 1
    )
    guess = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(guess)
    placed = placed.withColumn("_b", guess)
    placed = placed.withColumn(
        "_b", F.when(v < _edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b"))
    )
    placed = placed.withColumn(
        "_b",
        F.when(
            (v >= _edge(F.col("_b") + 1)) & (F.col("_b") != F.col("k") - 1), F.col("_b") + 1
        ).otherwise(F.col("_b")),
    )
    counts = placed.groupBy("column_name", F.col("_b").alias("bin")).agg(F.sum("_c").alias("_n"))
    bins = plan.select(
        "column_name", "lo", "hi", "k", "step", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin")
    )
    constant = F.col("hi") == F.col("lo")
    i = F.col("bin")
    return (
        bins.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            F.when(constant, F.col("lo") - 0.5).otherwise(_edge(i)).alias("bin_start"),
            F.when(constant, F.col("hi") + 0.5).otherwise(_edge(i + 1)).alias("bin_end"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("column_name", "bin")
    )


# exp(-u * u / 2) is 0 in double precision for every u beyond this.
KERNEL_REACH = 39.0


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column on evenly spaced points.

    Bandwidth is Scott's rule, h = s * n^(-1/5) with the sample deviation s.
    Each distinct value is counted once, weighted by its count, and added to the points
    within KERNEL_REACH bandwidths, beyond which it adds exactly 0. A column with fewer than 2 values or s = 0 has no rows.
    """
    values = long_measures(df, cols)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    stats = freeze(
        stats.where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    )
    distinct = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.floor((F.col("value") - reach - F.col("lo")) / F.col("step")))
    last = F.least(F.lit(points - 1), F.ceil((F.col("value") + reach - F.col("lo")) / F.col("step")))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    u = (x - F.col("value")) / F.col("h")
    sums = (
        distinct.join(F.broadcast(stats), "column_name")
        .withColumn("point", F.explode(F.sequence(first, last)))
        .groupBy("column_name", "point")
        .agg(F.sum(F.col("_c") * F.exp(F.lit(-0.5) * u * u)).alias("_s"))
    )
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return (
        stats.withColumn("point", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))))
        .join(sums, ["column_name", "point"], "left")
        .select(
            "column_name",
            F.col("point").cast("int").alias("point"),
            x.alias("x"),
            (F.coalesce("_s", F.lit(0.0)) / norm).alias("density"),
        )
        .orderBy("column_name", "point")
    )


def pair_bins(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """2-D bin counts for each pair of columns over rows where both are present.

    Each axis is cut into `bins` equal-width bins between the column's min and
    max over those rows; the max falls in the last bin, a constant axis in bin 0.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    items = F.array(
        *[
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                measure(df, a).alias("va"),
                measure(df, b).alias("vb"),
            )
            for a, b in pairs
        ]
    )
    rows = (
        df.select(F.explode(items).alias("_p"))
        .select("_p.*")
        .where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    )
    stats = rows.groupBy("column_a", "column_b").agg(
        F.min("va").alias("a_lo"), F.max("va").alias("a_hi"), F.min("vb").alias("b_lo"), F.max("vb").alias("b_hi")
    )
    joined = rows.join(F.broadcast(stats), ["column_a", "column_b"])

    def _bin(v: str, lo: str, hi: str) -> Column:
        raw = F.floor((F.col(v) - F.col(lo)) / (F.col(hi) - F.col(lo)) * F.lit(bins)).cast("int")
        return F.when(F.col(hi) == F.col(lo), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))

    return (
        joined.groupBy(
            "column_a",
            "column_b",
            _bin("va", "a_lo", "a_hi").alias("bin_a"),
            _bin("vb", "b_lo", "b_hi").alias("bin_b"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("column_a", "column_b", "bin_a", "bin_b")
    )


# --- budgets and periods -----------------------------------------------------------------------


def budget_variance(
    df: DataFrame, actual: str = "amount", budget: str = "budget", keep: Sequence[str] = ("entry_id", "date", "category")
) -> DataFrame:
    """Per row, `difference = actual - budget` (positive means overspending)."""
    a = measure(df, actual)
    b = measure(df, budget)
    return df.select(*keep, a.alias(actual), b.alias(budget), (a - b).alias("difference"))


def budget_variance_histogram(df: DataFrame, actual: str = "amount", budget: str = "budget") -> DataFrame:
    """Histogram of the spent-minus-budget differences with the automatic bin rule."""
    diffs = budget_variance(df, actual, budget, keep=()).select("difference")
    return histogram(diffs, ["difference"]).drop("column_name")


def budget_variance_density(df: DataFrame, actual: str = "amount", budget: str = "budget") -> DataFrame:
    """Kernel density curve of the spent-minus-budget differences, by point."""
    diffs = budget_variance(df, actual, budget, keep=()).select("difference")
    return density_curve(diffs, ["difference"]).drop("column_name").orderBy("point")


def monthly_series(df: DataFrame, date_col: str = "date", value_col: str = "amount") -> DataFrame:
    """Total of a measure per year-month of a date, in time order.

    Rows with a NULL date are dropped; a period whose values are all missing
    totals 0; periods without rows are absent.
    """
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(F.date_format(F.col(date_col), "yyyy-MM").alias("period"))
        .agg(F.coalesce(F.sum(measure(df, value_col)), F.lit(0.0)).alias("total"))
        .orderBy("period")
    )


def category_mean_dedup(df: DataFrame, key: str = "category", value_col: str = "amount") -> DataFrame:
    """Mean of a measure per group after removing whole-row duplicates and NULL keys."""
    distinct = df.distinct().where(F.col(key).isNotNull())
    return (
        distinct.groupBy(key)
        .agg(F.avg(measure(distinct, value_col)).alias(f"mean_{value_col}"))
        .orderBy(key)
    )
