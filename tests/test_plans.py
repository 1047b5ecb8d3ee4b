"""Physical-plan checks: filters reach the Parquet scan, scans read only the
columns a query needs, no Python runs in a batch query, and no window reads
the raw ledger rows through a single partition."""

from __future__ import annotations

import re

import pytest

from ledgerlens import queries

# These handle each category's series of monthly totals in Python.
MONTHLY_SERIES = {"forecast_spending", "spending_shifts"}

# Every other batch query over the ledger and profile tables (streams and writers excluded).
BATCH = [
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
    and name not in {"export_monthly_csv", "load_ledger_table", "generate_ledger"} | MONTHLY_SERIES
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"


@pytest.mark.parametrize("name", sorted(MONTHLY_SERIES))
def test_python_sees_monthly_totals_only(spark, small_dir, name):
    nodes = [line.strip(" +-:").split("(")[0].split(" ")[0] for line in _plan(getattr(queries, name)(spark, small_dir)).splitlines()]
    python = [node for node in nodes if "Python" in node or "Pandas" in node or "Arrow" in node]
    # The ledger is aggregated, partly before and wholly after a shuffle, below the one node that runs Python.
    assert python == ["FlatMapGroupsInPandas"]
    assert nodes[nodes.index(python[0]) :].count("HashAggregate") == 2


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("category_rows", r"EqualTo\(category,Food\)"),
        ("category_by_mode", r"EqualTo\(category,Transportation\)"),
        ("large_transactions", r"GreaterThan\(amount_paid,100(\.00)?\)"),
        ("year_rows", r"GreaterThanOrEqual\(date,2024-01-01\)"),
        ("date_range_totals", r"GreaterThanOrEqual\(date,2023-12-27\)"),
        ("month_name_rows", r"EqualTo\(month,January\)"),
        ("category_total", r"EqualTo\(category,Utilities\)"),
    ],
)
def test_filters_reach_the_scan(spark, small_dir, name, pushed):
    scans = _scans(_plan(getattr(queries, name)(spark, small_dir)))
    assert scans and all(re.search(pushed, s) for s in scans), scans


@pytest.mark.parametrize(
    "name, columns",
    [
        ("category_totals", {"category", "amount_paid"}),
        ("payment_mode_totals", {"payment_mode", "amount_paid"}),
        ("total_cashback", {"cashback"}),
        ("monthly_totals", {"date", "amount_paid"}),
        ("weekday_totals", {"date", "amount_paid"}),
    ],
)
def test_scans_read_only_needed_columns(spark, small_dir, name, columns):
    scans = _scans(_plan(getattr(queries, name)(spark, small_dir)))
    assert scans
    for s in scans:
        read = set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)))
        assert read <= columns, (name, read)


@pytest.mark.parametrize("name", BATCH)
def test_no_single_partition_window_over_raw_rows(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i + 1 < len(lines):
            if "Aggregate" in lines[i + 1]:
                continue  # partial aggregates, one row per task
            below = "\n".join(lines[i + 1 : i + 4])
            assert "FileScan" not in below, f"{name} moves raw rows to one partition:\n{below}"
