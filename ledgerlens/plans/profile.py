"""The statistical profile, applied to a budget tracker export and to the ledger.

`profile(df, ...)` returns every section of the profile as a dict of lazy
DataFrames; `profile_summary` flattens the scalar sections into one long
table. The single-section functions below bind the profile operators to a
budget tracker table (`entry_id, date, category, amount, budget`) and carry
DuckDB twins (`<NAME>_SQL`, over a view named `budget_tracker`) that state
their results independently.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import profiling as P
from ledgerlens.operators.quantiles import approximate_quantiles
from ledgerlens.session import freeze, stored

MEASURES = ("amount", "budget")
ROW_ID = "entry_id"

# DuckDB: the measure columns as doubles with NaN as NULL, in long form.
_SQL_AMOUNT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
_SQL_LONG_MEASURES = f"""
  SELECT 'amount' AS column_name, entry_id, {_SQL_AMOUNT} AS value FROM budget_tracker
  UNION ALL
  SELECT 'budget', entry_id, budget::DOUBLE FROM budget_tracker
"""


def table_shape(tracker: DataFrame) -> DataFrame:
    return P.table_shape(tracker)


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM budget_tracker
"""


def column_kinds(tracker: DataFrame) -> DataFrame:
    return P.column_kinds(tracker)


COLUMN_KINDS_SQL = f"""
SELECT 'entry_id' AS column_name, 'bigint' AS data_type, 'numeric' AS kind,
       count(entry_id) AS non_null_count FROM budget_tracker
UNION ALL SELECT 'date', 'date', 'categorical', count(date) FROM budget_tracker
UNION ALL SELECT 'category', 'string', 'categorical', count(category) FROM budget_tracker
UNION ALL SELECT 'amount', 'double', 'numeric', count({_SQL_AMOUNT}) FROM budget_tracker
UNION ALL SELECT 'budget', 'decimal(12,2)', 'numeric', count(budget) FROM budget_tracker
"""


def describe_numeric(tracker: DataFrame) -> DataFrame:
    return P.describe_numeric(tracker)


DESCRIBE_NUMERIC_SQL = f"""
WITH v AS (
  SELECT 'entry_id' AS column_name, entry_id::DOUBLE AS value FROM budget_tracker
  UNION ALL SELECT column_name, value FROM ({_SQL_LONG_MEASURES})
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v GROUP BY column_name
"""


def describe_categorical(tracker: DataFrame) -> DataFrame:
    return P.describe_categorical(tracker)


_SQL_CATEGORICAL_COUNTS = """
  SELECT column_name, value, count(*) AS n FROM (
    SELECT 'date' AS column_name, strftime(date, '%Y-%m-%d') AS value FROM budget_tracker
    UNION ALL SELECT 'category', category FROM budget_tracker
  ) WHERE value IS NOT NULL GROUP BY column_name, value
"""

DESCRIBE_CATEGORICAL_SQL = f"""
WITH c AS ({_SQL_CATEGORICAL_COUNTS}),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS unique,
       max(value) FILTER (WHERE rk = 1) AS top, max(n) FILTER (WHERE rk = 1) AS freq
FROM r GROUP BY column_name
"""


def value_counts(tracker: DataFrame) -> DataFrame:
    return P.value_counts(tracker)


VALUE_COUNTS_SQL = f"""
SELECT column_name, value, n AS count FROM ({_SQL_CATEGORICAL_COUNTS}) ORDER BY count DESC
"""


def histogram_bins(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.histogram(tracker, cols)


def density_curve(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.density_curve(tracker, cols)


DENSITY_CURVE_SQL = f"""
WITH v AS (SELECT column_name, value FROM ({_SQL_LONG_MEASURES}) WHERE value IS NOT NULL),
s AS (
  SELECT column_name, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
  FROM v GROUP BY column_name HAVING count(*) >= 2 AND stddev_samp(value) > 0
), g AS (
  SELECT column_name, n, lo, hi, s * pow(n::DOUBLE, -0.2) AS h, p.point::INTEGER AS point,
         lo + p.point * (hi - lo) / 199.0 AS x
  FROM s, range(200) AS p(point)
)
SELECT g.column_name, g.point, g.x,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)))
         / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.column_name = g.column_name
GROUP BY g.column_name, g.point, g.x, g.n, g.h
"""


def pair_bins(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.pair_bins(tracker, cols)


PAIR_BINS_SQL = f"""
WITH r AS (
  SELECT {_SQL_AMOUNT} AS a, budget::DOUBLE AS b FROM budget_tracker
), c AS (SELECT * FROM r WHERE a IS NOT NULL AND b IS NOT NULL),
s AS (SELECT min(a) AS alo, max(a) AS ahi, min(b) AS blo, max(b) AS bhi FROM c)
SELECT 'amount' AS column_a, 'budget' AS column_b,
       CASE WHEN ahi = alo THEN 0 ELSE least(floor((a - alo) / (ahi - alo) * 20), 19) END::INTEGER
         AS bin_a,
       CASE WHEN bhi = blo THEN 0 ELSE least(floor((b - blo) / (bhi - blo) * 20), 19) END::INTEGER
         AS bin_b,
       count(*) AS count
FROM c, s GROUP BY bin_a, bin_b
"""


def correlation_matrix(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.correlation_matrix(tracker, cols)


CORRELATION_MATRIX_SQL = f"""
WITH r AS (SELECT {_SQL_AMOUNT} AS a, budget::DOUBLE AS b FROM budget_tracker),
s AS (
  SELECT count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n_ab, corr(a, b) AS c_ab,
         count(a) AS n_a, var_pop(a) AS v_a, count(b) AS n_b, var_pop(b) AS v_b
  FROM r
), o AS (
  SELECT CASE WHEN n_ab >= 2 AND NOT isnan(c_ab) THEN c_ab END AS c, * FROM s
)
SELECT 'amount' AS column_a, 'amount' AS column_b,
       CASE WHEN n_a >= 2 AND v_a > 0 THEN 1.0 END AS correlation, n_a AS n_pairs FROM o
UNION ALL SELECT 'amount', 'budget', c, n_ab FROM o
UNION ALL SELECT 'budget', 'amount', c, n_ab FROM o
UNION ALL SELECT 'budget', 'budget', CASE WHEN n_b >= 2 AND v_b > 0 THEN 1.0 END, n_b FROM o
"""


def z_scores(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.z_scores(tracker, cols, ROW_ID)


Z_SCORES_SQL = f"""
WITH r AS (SELECT entry_id, {_SQL_AMOUNT} AS amount, budget::DOUBLE AS budget FROM budget_tracker)
SELECT entry_id, amount, budget,
       (amount - avg(amount) OVER ()) / nullif(stddev_pop(amount) OVER (), 0) AS z_amount,
       (budget - avg(budget) OVER ()) / nullif(stddev_pop(budget) OVER (), 0) AS z_budget
FROM r
"""


def outlier_counts(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.outlier_counts(tracker, cols, threshold=3.0)


OUTLIER_COUNTS_SQL = f"""
WITH z AS (
  SELECT column_name,
         (value - avg(value) OVER (PARTITION BY column_name))
           / nullif(stddev_pop(value) OVER (PARTITION BY column_name), 0) AS z
  FROM ({_SQL_LONG_MEASURES})
)
SELECT column_name, count(*) FILTER (WHERE abs(z) > 3) AS outliers FROM z GROUP BY column_name
"""


def box_stats(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.box_stats(tracker, cols)


_SQL_FENCES = f"""
  v AS (SELECT column_name, entry_id, value FROM ({_SQL_LONG_MEASURES}) WHERE value IS NOT NULL),
  q AS (
    SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM v GROUP BY column_name
  ),
  f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""

BOX_STATS_SQL = f"""
WITH {_SQL_FENCES}
SELECT f.column_name, f.n, q1, median, q3, lower_fence, upper_fence,
       least(min(value) FILTER (WHERE value >= lower_fence), q1) AS lower_whisker,
       greatest(max(value) FILTER (WHERE value <= upper_fence), q3) AS upper_whisker,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_fliers
FROM f JOIN v USING (column_name)
GROUP BY f.column_name, f.n, q1, median, q3, lower_fence, upper_fence
"""


def box_fliers(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.box_fliers(tracker, cols, ROW_ID)


BOX_FLIERS_SQL = f"""
WITH {_SQL_FENCES}
SELECT v.column_name, v.entry_id, v.value FROM v JOIN f USING (column_name)
WHERE v.value < lower_fence OR v.value > upper_fence
"""


def null_counts(tracker: DataFrame) -> DataFrame:
    return P.null_counts(tracker)


NULL_COUNTS_SQL = f"""
SELECT 'entry_id' AS column_name, count(*) FILTER (WHERE entry_id IS NULL) AS null_count
FROM budget_tracker
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM budget_tracker
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM budget_tracker
UNION ALL SELECT 'amount', count(*) FILTER (WHERE {_SQL_AMOUNT} IS NULL) FROM budget_tracker
UNION ALL SELECT 'budget', count(*) FILTER (WHERE budget IS NULL) FROM budget_tracker
"""


def null_share_by_range(tracker: DataFrame, bucket_width: int = 100_000) -> DataFrame:
    return P.null_share_by_range(tracker, ROW_ID, bucket_width)


NULL_SHARE_BY_RANGE_SQL = f"""
WITH b AS (
  SELECT (floor(entry_id / 100000) * 100000)::BIGINT AS bucket_start, count(*) AS n,
         count(*) FILTER (WHERE date IS NULL) AS m_date,
         count(*) FILTER (WHERE category IS NULL) AS m_category,
         count(*) FILTER (WHERE {_SQL_AMOUNT} IS NULL) AS m_amount,
         count(*) FILTER (WHERE budget IS NULL) AS m_budget
  FROM budget_tracker GROUP BY 1
)
SELECT bucket_start, 'date' AS column_name, m_date / n AS missing_share FROM b
UNION ALL SELECT bucket_start, 'category', m_category / n FROM b
UNION ALL SELECT bucket_start, 'amount', m_amount / n FROM b
UNION ALL SELECT bucket_start, 'budget', m_budget / n FROM b
"""


def duplicate_count(tracker: DataFrame) -> DataFrame:
    return P.duplicate_count(tracker)


DUPLICATE_COUNT_SQL = """
WITH g AS (
  SELECT entry_id, date, category, amount, budget, count(*) AS c
  FROM budget_tracker GROUP BY ALL
)
SELECT coalesce(sum(c - 1), 0)::BIGINT AS duplicates, count(*) AS rows_left FROM g
"""


def variability(tracker: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return P.variability(tracker, cols)


VARIABILITY_SQL = f"""
SELECT column_name, avg(value) AS mean, stddev_samp(value) AS std,
       stddev_samp(value) / nullif(avg(value), 0) * 100 AS cv
FROM ({_SQL_LONG_MEASURES}) GROUP BY column_name
"""


def budget_variance(tracker: DataFrame) -> DataFrame:
    return P.budget_variance(tracker)


BUDGET_VARIANCE_SQL = f"""
SELECT entry_id, date, category, {_SQL_AMOUNT} AS amount, budget::DOUBLE AS budget,
       {_SQL_AMOUNT} - budget::DOUBLE AS difference
FROM budget_tracker
"""


def budget_variance_histogram(tracker: DataFrame) -> DataFrame:
    return P.budget_variance_histogram(tracker)


def monthly_series(tracker: DataFrame) -> DataFrame:
    return P.monthly_series(tracker, "date", "amount")


MONTHLY_SERIES_SQL = f"""
SELECT strftime(date, '%Y-%m') AS period, coalesce(sum({_SQL_AMOUNT}), 0.0) AS total
FROM budget_tracker WHERE date IS NOT NULL GROUP BY period ORDER BY period
"""


def category_mean_dedup(tracker: DataFrame) -> DataFrame:
    return P.category_mean_dedup(tracker, "category", "amount")


CATEGORY_MEAN_DEDUP_SQL = f"""
SELECT category, avg({_SQL_AMOUNT}) AS mean_amount
FROM (SELECT DISTINCT * FROM budget_tracker) WHERE category IS NOT NULL
GROUP BY category ORDER BY category
"""


# --- the ledger ---------------------------------------------------------------------------


def category_box_stats(ledger: DataFrame) -> DataFrame:
    """Box statistics of amount paid per category, behind the per-category box plot."""
    return P.box_stats_by(ledger, "category", "amount_paid")


CATEGORY_BOX_STATS_SQL = """
WITH v AS (
  SELECT category, amount_paid::DOUBLE AS value FROM expenses
  WHERE category IS NOT NULL AND amount_paid IS NOT NULL
), q AS (
  SELECT category, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY category
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.category, f.n, q1, median, q3,
       least(min(value) FILTER (WHERE value >= lf), q1) AS lower_whisker,
       greatest(max(value) FILTER (WHERE value <= uf), q3) AS upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > uf) AS n_fliers
FROM f JOIN v USING (category) GROUP BY f.category, f.n, q1, median, q3
"""


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of amount paid per category, with exact counts.

    Rank error is at most n / accuracy per category; memory per category is
    bounded by the accuracy however many rows the category holds.
    """
    rows = ledger.where(F.col("category").isNotNull())
    return approximate_quantiles(
        rows, ["category"], "amount_paid", (0.25, 0.5, 0.75), ["q25", "q50", "q75"], accuracy
    )


# --- the whole profile ----------------------------------------------------------------------


def profile(
    df: DataFrame,
    measures: Sequence[str] | None = None,
    row_id: str | None = None,
    actual: str | None = None,
    budget: str | None = None,
    date_col: str | None = None,
    key: str | None = None,
    only: Collection[str] | None = None,
    distinct: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every section of the profile of a flat table, as lazy DataFrames.

    Duplicates are counted on the table as given; the later sections run on
    the de-duplicated table (`distinct` when the caller has it already).
    Sections whose columns are absent are skipped; with `only`, just the
    named sections are built.
    """
    measures = list(measures) if measures is not None else P.numeric_columns(df)
    distinct = distinct if distinct is not None else df.distinct()
    numeric = P.numeric_columns(distinct)
    wanted_names = set(only) if only is not None else None
    shared: dict[str, DataFrame] = {}

    def quartiles() -> DataFrame | None:
        """Quartiles shared by the numeric summary and the boxes when both are built."""
        if wanted_names is not None and not {"describe_numeric", "box_stats"} <= wanted_names:
            return None
        if "q" not in shared:
            shared["q"] = P.column_quartiles(distinct, list(dict.fromkeys(numeric + measures)))
        return shared["q"]

    builders: dict[str, Callable[[], DataFrame]] = {
        "duplicate_count": lambda: P.duplicate_count(df),
        "null_counts": lambda: P.null_counts(df),
        "table_shape": lambda: P.table_shape(distinct),
        "column_kinds": lambda: P.column_kinds(distinct),
        "describe_numeric": lambda: P.describe_numeric(distinct, quartiles=quartiles()),
        "describe_categorical": lambda: P.describe_categorical(distinct),
        "value_counts": lambda: P.value_counts(distinct),
    }
    if measures:
        builders.update(
            histogram_bins=lambda: P.histogram(distinct, measures),
            density_curve=lambda: P.density_curve(distinct, measures),
            correlation_matrix=lambda: P.correlation_matrix(distinct, measures),
            outlier_counts=lambda: P.outlier_counts(distinct, measures),
            box_stats=lambda: P.box_stats(distinct, measures, quartiles=quartiles()),
            variability=lambda: P.variability(distinct, measures),
        )
        if len(measures) > 1:
            builders["pair_bins"] = lambda: P.pair_bins(distinct, measures)
        if row_id and row_id in df.columns:
            builders["z_scores"] = lambda: P.z_scores(distinct, measures, row_id)
            builders["null_share_by_range"] = lambda: P.null_share_by_range(distinct, row_id)
    if actual in df.columns and budget in df.columns:
        builders["budget_variance"] = lambda: P.budget_variance(
            distinct, actual, budget, keep=[c for c in distinct.columns if c not in (actual, budget)]
        )
        builders["budget_variance_histogram"] = lambda: P.budget_variance_histogram(distinct, actual, budget)
    if date_col in df.columns and actual in df.columns:
        builders["monthly_series"] = lambda: P.monthly_series(distinct, date_col, actual)
    if key in df.columns and actual in df.columns:
        builders["category_mean"] = lambda: P.category_mean_dedup(df, key, actual)
    wanted = [name for name in builders if only is None or name in only]
    return {name: builders[name]() for name in wanted}


# Sections of the summary and their metrics: "num" metrics land in `value`,
# "text" metrics in `text`.
# A section with several rows per column names in _ITEMS the field that tells them apart.
_SUMMARY_METRICS: dict[str, tuple[str | None, dict[str, str]]] = {
    "table_shape": (None, {"n_rows": "num", "n_columns": "num"}),
    "duplicate_count": (None, {"duplicates": "num", "rows_left": "num"}),
    "null_counts": ("column_name", {"null_count": "num"}),
    "column_kinds": ("column_name", {"data_type": "text", "kind": "text", "non_null_count": "num"}),
    "describe_numeric": (
        "column_name",
        {m: "num" for m in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")},
    ),
    "describe_categorical": ("column_name", {"count": "num", "unique": "num", "top": "text", "freq": "num"}),
    "variability": ("column_name", {"mean": "num", "std": "num", "cv": "num"}),
    "outlier_counts": ("column_name", {"outliers": "num"}),
    "box_stats": (
        "column_name",
        {m: "num" for m in ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_fliers")},
    ),
    "value_counts": ("column_name", {"count": "num"}),
    "histogram_bins": ("column_name", {"bin_start": "num", "bin_end": "num", "count": "num"}),
    "density_curve": ("column_name", {"x": "num", "density": "num"}),
    "correlation_matrix": ("column_a", {"correlation": "num", "n_pairs": "num"}),
    "budget_variance_histogram": (None, {"bin_start": "num", "bin_end": "num", "count": "num"}),
    "budget_variance_density": (None, {"x": "num", "density": "num"}),
}
_ITEMS = {
    "value_counts": "value", "histogram_bins": "bin", "density_curve": "point", "correlation_matrix": "column_b",
    "budget_variance_histogram": "bin", "budget_variance_density": "point",
}


def _long_cells(frame: DataFrame, table_name: str, section: str) -> DataFrame:
    """One section frame as (table_name, section, column_name, item, metric, value, text) rows."""
    key, metrics = _SUMMARY_METRICS[section]
    cells = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                (F.col(metric).cast("double") if kind == "num" else F.lit(None).cast("double")).alias("value"),
                (F.col(metric).cast("string") if kind == "text" else F.lit(None).cast("string")).alias("text"),
            )
            for metric, kind in metrics.items()
        ]
    )
    return frame.select(
        F.lit(table_name).alias("table_name"),
        F.lit(section).alias("section"),
        (F.col(key) if key else F.lit(None)).cast("string").alias("column_name"),
        (F.col(_ITEMS[section]) if section in _ITEMS else F.lit(None)).cast("string").alias("item"),
        F.inline(cells),
    )


def summary_sections(
    df: DataFrame, measures: Sequence[str] | None = None, actual: str | None = None, budget: str | None = None
) -> dict[str, DataFrame]:
    """The profile sections computed together, in few passes over the table.

    1. The table is grouped on all its columns once, with each row's number
       of copies, and stored by columns: it is the de-duplicated table, and weighting by
       the copies gives the raw row and missing-value counts.
    2. One aggregate over it (frozen, one row) holds the shape, missing and
       non-missing counts per column, and count, mean, deviations, min and max
       per numeric column.
    3. Exact quartiles of the numeric columns, computed once and shared.
    4. One pass over the measure values, joined to per-column fences and
       moments (one row per column, broadcast), counts whiskers, fliers and
       outliers.
    5. Value counts, bins, density, correlation and, with `actual` and `budget`,
       their difference each take a pass over the columns that they need.
    """
    cols = list(df.columns)
    numeric = P.numeric_columns(df)
    measures = list(measures) if measures is not None else numeric
    stat_cols = list(dict.fromkeys(numeric + measures))
    copies = "_ledgerlens_copies"
    grouped = stored(df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies)))
    distinct = grouped.drop(copies)
    w = F.col(copies)

    aggs = [F.sum(w).alias("_raw_rows"), F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.when(P.missing(grouped, c), w).otherwise(F.lit(0))).alias(f"_null_{i}"))
        aggs.append(F.count_if(~P.missing(grouped, c)).alias(f"_nn_{i}"))
    for i, c in enumerate(stat_cols):
        m = P.measure(grouped, c)
        aggs += [
            F.count(m).alias(f"_count_{i}"),
            F.avg(m).alias(f"_mean_{i}"),
            F.stddev_samp(m).alias(f"_std_{i}"),
            F.stddev_pop(m).alias(f"_pstd_{i}"),
            F.min(m).alias(f"_min_{i}"),
            F.max(m).alias(f"_max_{i}"),
        ]
    stats = freeze(grouped.agg(*aggs))

    kinds = {f.name: f.dataType for f in df.schema.fields}
    per_column = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).alias("_ord"),
                        F.lit(kinds[c].simpleString()).alias("data_type"),
                        F.lit("numeric" if P.is_numeric(kinds[c]) else "categorical").alias("kind"),
                        F.coalesce(F.col(f"_null_{i}"), F.lit(0)).cast("bigint").alias("null_count"),
                        F.col(f"_nn_{i}").cast("bigint").alias("non_null_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    sections: dict[str, DataFrame] = {
        "table_shape": stats.select(
            F.col("_rows").alias("n_rows"), F.lit(len(cols)).cast("int").alias("n_columns")
        ),
        "duplicate_count": stats.select(
            F.coalesce(F.col("_raw_rows") - F.col("_rows"), F.lit(0)).cast("bigint").alias("duplicates"),
            F.col("_rows").alias("rows_left"),
        ),
        "null_counts": per_column.select("column_name", "null_count"),
        "column_kinds": per_column.select("column_name", "data_type", "kind", "non_null_count"),
    }
    categorical = P.categorical_columns(df)
    if categorical:
        sections["describe_categorical"] = P.describe_categorical(distinct, categorical)
        sections["value_counts"] = P.value_counts(distinct, categorical)
    if not stat_cols:
        return sections

    quart = P.column_quartiles(distinct, stat_cols)
    moments = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_count_{i}").alias("count"),
                        F.col(f"_mean_{i}").alias("mean"),
                        F.col(f"_std_{i}").alias("std"),
                        F.col(f"_pstd_{i}").alias("pstd"),
                        F.col(f"_min_{i}").alias("min"),
                        F.col(f"_max_{i}").alias("max"),
                    )
                    for i, c in enumerate(stat_cols)
                ]
            )
        )
    ).join(F.broadcast(quart), "column_name", "left")
    if numeric:
        sections["describe_numeric"] = moments.where(F.col("column_name").isin(numeric)).select(
            "column_name", "count", "mean", "std", "min",
            F.col("q1").alias("q25"), F.col("median").alias("q50"), F.col("q3").alias("q75"), "max",
        )
    if measures:
        iqr = F.col("q3") - F.col("q1")
        limits = (
            moments.where(F.col("column_name").isin(measures))
            .withColumn("lower_fence", F.col("q1") - F.lit(1.5) * iqr)
            .withColumn("upper_fence", F.col("q3") + F.lit(1.5) * iqr)
        )
        v = F.col("value")
        z = F.try_divide(v - F.col("mean"), F.col("pstd"))
        tallies = (
            P.long_measures(distinct, measures)
            .join(F.broadcast(limits.select("column_name", "mean", "pstd", "lower_fence", "upper_fence")), "column_name")
            .groupBy("column_name")
            .agg(
                F.min(F.when(v >= F.col("lower_fence"), v)).alias("_low"),
                F.max(F.when(v <= F.col("upper_fence"), v)).alias("_high"),
                F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("_fliers"),
                F.count_if(F.abs(z) > F.lit(3.0)).alias("_outliers"),
            )
        )
        boxes = limits.join(F.broadcast(tallies), "column_name", "left")
        sections["variability"] = limits.select(
            "column_name", "mean", "std", (F.try_divide(F.col("std"), F.col("mean")) * F.lit(100.0)).alias("cv")
        )
        sections["outlier_counts"] = boxes.select(
            "column_name", F.coalesce(F.col("_outliers"), F.lit(0)).cast("bigint").alias("outliers")
        )
        sections["box_stats"] = boxes.select(
            "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "q1",
            "median",
            "q3",
            F.least(F.col("_low"), F.col("q1")).alias("lower_whisker"),
            F.greatest(F.col("_high"), F.col("q3")).alias("upper_whisker"),
            F.when(F.col("n").isNotNull(), F.coalesce(F.col("_fliers"), F.lit(0)))
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("n_fliers"),
        )
        sections["histogram_bins"] = P.histogram(distinct, measures, quart)
        sections["density_curve"] = P.density_curve(distinct, measures)
        sections["correlation_matrix"] = P.correlation_matrix(distinct, measures)
    if actual and budget:
        sections["budget_variance_histogram"] = P.budget_variance_histogram(distinct, actual, budget)
        sections["budget_variance_density"] = P.budget_variance_density(distinct, actual, budget)
    return sections


def profile_summary(df: DataFrame, table_name: str, **options) -> DataFrame:
    """The sections of the profile flattened into one long table.

    Columns: table_name, section, column_name, item, metric, value (double), text. `item` says which value, bin,
    point or other column a row of a section is about.
    The sections come from `summary_sections`, which reads the table a few
    times in all rather than once or more per section.
    """
    sections = summary_sections(df, **options)
    parts = [_long_cells(frame, table_name, name) for name, frame in sections.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
