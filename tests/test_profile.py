"""Profile operators against DuckDB twins, NumPy, and hand-made edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens import queries
from ledgerlens.operators import profiling as P
from ledgerlens.plans import profile as PP
from tests.compare import assert_same_rows, duck_rows

CASES = [
    "table_shape", "column_kinds", "describe_numeric", "describe_categorical", "value_counts",
    "density_curve", "pair_bins", "correlation_matrix", "z_scores", "outlier_counts", "box_stats",
    "box_fliers", "null_counts", "null_share_by_range", "duplicate_count", "variability",
    "budget_variance", "monthly_series", "category_mean_dedup", "category_box_stats",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profile_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(queries, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_rows(data_dir, getattr(PP, name.upper() + "_SQL")), rel=1e-7)


def _numpy_hist(values: np.ndarray):
    """Bins by the stated rule, then counted with NumPy's own binning."""
    n = values.size
    lo, hi = values.min(), values.max()
    r = hi - lo
    if r == 0:
        return [(lo - 0.5, lo + 0.5, n)]
    q25, q75 = np.quantile(values, [0.25, 0.75])
    width = min(max(2.0 * (q75 - q25) * n ** (-1.0 / 3.0), r / (2.0 * math.sqrt(n))), r / (math.log2(n) + 1.0))
    k = int(math.ceil(r / width))
    counts, edges = np.histogram(values, bins=k, range=(lo, hi))
    return [(edges[i], edges[i + 1], int(counts[i])) for i in range(k)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_histogram_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tracker = spark.read.parquet(f"{data_dir}/budget_tracker.parquet")
    got = PP.histogram_bins(tracker).collect()
    pdf = tracker.select("amount", "budget").toPandas()
    for col in ("amount", "budget"):
        vals = pdf[col].astype(float).dropna().to_numpy()
        exp = _numpy_hist(vals)
        mine = [(r.bin_start, r.bin_end, r["count"]) for r in got if r.column_name == col]
        assert [c for _, _, c in mine] == [c for _, _, c in exp]
        assert sum(c for _, _, c in mine) == vals.size
        for (a, b, _), (x, y, _) in zip(mine, exp):
            assert math.isclose(a, x, rel_tol=1e-12, abs_tol=1e-9)
            assert math.isclose(b, y, rel_tol=1e-12, abs_tol=1e-9)


def test_variance_histogram_matches_numpy(spark, small_dir):
    tracker = spark.read.parquet(f"{small_dir}/budget_tracker.parquet")
    got = PP.budget_variance_histogram(tracker).collect()
    pdf = tracker.select("amount", "budget").toPandas()
    diffs = (pdf["amount"].astype(float) - pdf["budget"].astype(float)).dropna().to_numpy()
    exp = _numpy_hist(diffs)
    assert [r["count"] for r in got] == [c for _, _, c in exp]
    assert [r.bin for r in got] == list(range(len(exp)))


def test_edge_cases(spark):
    # Made-up rows: a constant column, a single row, NaN and NULL values.
    df = spark.createDataFrame(
        [(1, 5.0, 2.0), (2, 5.0, float("nan")), (3, 5.0, None), (4, 5.0, 4.0)],
        "id bigint, c double, x double",
    )
    corr = {(r.column_a, r.column_b): r.correlation for r in P.correlation_matrix(df, ["c", "x"]).collect()}
    assert corr[("c", "x")] is None and corr[("c", "c")] is None and corr[("x", "x")] == 1.0
    z = P.z_scores(df, ["c"], "id").collect()
    assert all(r.z_c is None for r in z)
    hist = P.histogram(df, ["c"]).collect()
    assert [(r.bin_start, r.bin_end, r["count"]) for r in hist] == [(4.5, 5.5, 4)]
    assert P.density_curve(df, ["c"]).count() == 0
    nulls = {r.column_name: r.null_count for r in P.null_counts(df).collect()}
    assert nulls == {"id": 0, "c": 0, "x": 2}
    one = df.where("id = 1")
    assert P.variability(one, ["c"]).first().std is None
    assert P.outlier_counts(df, ["c"]).first().outliers == 0
    dup = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,), (None,)], "v double")
    assert tuple(P.duplicate_count(dup).first()) == (2, 3)


def test_hand_ledger_profile(spark):
    # Made-up ledger amounts with a duplicate, an outlier and a missing value.
    amounts = [100, 50, 100, 100, 300, 120, 20, 40, 5000, 20, None, 50]
    df = spark.createDataFrame([(float(a) if a is not None else None,) for a in amounts], "amount_paid double")
    d = P.describe_numeric(df).first()
    assert d["count"] == 11 and math.isclose(d.std, 1482.472750, rel_tol=1e-9)
    assert (d.q25, d.q50, d.q75) == (45.0, 100.0, 110.0)
    b = P.box_stats(df, ["amount_paid"]).first()
    assert (b.lower_fence, b.upper_fence, b.lower_whisker, b.upper_whisker, b.n_fliers) == (
        -52.5, 207.5, 20.0, 120.0, 2,
    )
    z = max(r.z_amount_paid for r in P.z_scores(df.withColumn("id", df.amount_paid), ["amount_paid"], "id").collect() if r.z_amount_paid is not None)
    assert math.isclose(z, 3.157900, rel_tol=1e-6)
    assert P.outlier_counts(df, ["amount_paid"]).first().outliers == 1
    assert math.isclose(P.variability(df, ["amount_paid"]).first().cv, 276.393225, rel_tol=1e-8)


def test_approx_quantiles_rank_error(spark, small_dir):
    got = queries.approx_amount_quantiles(spark, small_dir).collect()
    pdf = spark.read.parquet(f"{small_dir}/expenses.parquet").select("category", "amount_paid").toPandas()
    pdf = pdf.dropna()
    for r in got:
        vals = np.sort(pdf[pdf.category == r.category].amount_paid.astype(float).to_numpy())
        assert r.n == vals.size
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = np.nonzero(np.isclose(vals, q))[0] + 1
            assert ranks.size, (r.category, q)
            slack = max(1, 0.01 * vals.size)
            assert np.min(np.abs(ranks - p * vals.size)) <= slack


def test_profile_table_runs(spark, small_dir):
    rows = queries.profile_table(spark, small_dir).collect()
    sections = {(r.table_name, r.section) for r in rows}
    assert ("budget_tracker", "box_stats") in sections and ("expenses", "describe_numeric") in sections


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fused_summary_equals_sections(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tracker = spark.read.parquet(f"{data_dir}/budget_tracker.parquet")
    ledger = spark.read.parquet(f"{data_dir}/expenses.parquet")
    for df, measures in ((tracker, ["amount", "budget"]), (ledger, ["amount_paid", "cashback"])):
        got = PP.profile_summary(df, "t", measures=measures).collect()
        sections = PP.profile(df, measures=measures, only=set(PP._SUMMARY_METRICS))
        parts = [PP._long_cells(frame, "t", name) for name, frame in sections.items()]
        expected = parts[0]
        for p in parts[1:]:
            expected = expected.unionByName(p)
        assert_same_rows(got, expected.collect())


def test_profile_has_all_sections(spark):
    # Made-up tracker: one repeated row and a missing budget.
    rows = [("Food", 10.0, 8.0), ("Food", 10.0, 8.0), ("Food", 20.0, 25.0), ("Bills", 30.0, 27.0), ("Bills", 40.0, None)]
    df = spark.createDataFrame(rows, "category string, amount double, budget double")
    cells = {(r.section, r.column_name, r.item, r.metric): r.value for r in PP.profile_summary(df, "t", actual="amount", budget="budget").collect()}
    assert {section for section, *_ in cells} == set(PP._SUMMARY_METRICS)
    assert cells["duplicate_count", None, None, "duplicates"] == 1
    assert cells["value_counts", "category", "Food", "count"] == 2
    bins = [value for (section, column, _, metric), value in cells.items() if (section, column, metric) == ("histogram_bins", "amount", "count")]
    assert sum(bins) == 4
    assert math.isclose(cells["correlation_matrix", "amount", "budget", "correlation"], np.corrcoef([10, 20, 30], [8, 25, 27])[0, 1])
    gaps = [value for (section, _, _, metric), value in cells.items() if (section, metric) == ("budget_variance_histogram", "count")]
    assert sum(gaps) == 3 and cells["budget_variance_histogram", None, "0", "bin_start"] == -5
    assert cells["density_curve", "amount", "0", "x"] == 10 and cells["budget_variance_density", None, "199", "x"] == 3


def test_density_far_from_all_values_is_zero(spark):
    # A lone outlier leaves a wide gap without any value.
    values = [float(i % 7) for i in range(20000)] + [1e6]
    got = P.density_curve(spark.createDataFrame([(v,) for v in values], "v double"), ["v"]).collect()
    h = np.std(values, ddof=1) * len(values) ** -0.2
    x = np.linspace(0, 1e6, 200)
    want = np.exp(-0.5 * ((x[:, None] - np.array(values)) / h) ** 2).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert [r.point for r in got] == list(range(200)) and np.allclose([r.density for r in got], want, rtol=1e-9, atol=0)
    assert got[100].density == 0
