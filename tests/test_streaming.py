"""Streaming export loader and running monthly totals against the batch load.

Export lines arrive as Parquet files appended to a folder, one arrival at a
time. The streams are stopped and restarted from their checkpoint, a
committed batch is replayed, exports arrive out of order, and a header-only
export replaces a file's rows; the streamed results must equal the batch
load of all lines.
"""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens.sources.exports import load_csv_exports
from ledgerlens.streaming import exports as S
from tests.compare import assert_same_rows

HEADER = "Date,Category,Payment Mode,Description,Amount Paid,Cashback,Month"


def _export(export_id, file_path, minute, data_lines, first_line_id):
    at = dt.datetime(2024, 1, 1, 0, minute)
    lines = [HEADER] + data_lines
    return [
        (first_line_id + i, export_id, file_path, at, i + 1, text) for i, text in enumerate(lines)
    ]


# Made-up exports, listed in arrival order.
ARRIVALS = [
    _export(1, "a.csv", 1, [
        "2023-01-05,Food,UPI,Lunch,10.50,0.50,January",
        "2023-02-01,Food,UPI,Dinner,20.25,0.00,January",  # late-posted row
        "2023-01-07,Food,UPI,Lunch,not a number,0.00,January",
        "",
    ], 100),
    _export(2, "b.csv", 2, [
        "2023-03-01,Bills,Cash,Rent,700.00,0.00,March",
        '2023-03-02,Bills,Cash,"Water, sewer",30.005,1.00,March',
    ], 200),
    _export(3, "a.csv", 3, ["2023-01-09,Food,Card,Snack,3.00,0.10,January"], 300),
    _export(6, "c.csv", 6, ["2023-04-04,Travel,Card,Bus,2.00,0.00,April"], 600),
    _export(4, "b.csv", 2, [], 400),  # same time as export 2 of b.csv; greater id wins
    _export(5, "c.csv", 5, ["2023-04-05,Travel,Card,Train,9.00,0.00,April"], 500),  # older, arrives late
]


def _append(spark, folder, arrival):
    spark.createDataFrame(arrival, S.EXPORT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, output, checkpoint, start):
    stream = spark.readStream.schema(S.EXPORT_LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    start(stream, output, checkpoint).awaitTermination()


def _replay_last_batch(checkpoint):
    """Forget the last committed batch, as if the job died before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


def _all_lines(spark):
    return spark.createDataFrame([r for a in ARRIVALS for r in a], S.EXPORT_LINE_SCHEMA)


def test_loader_restart_replay_and_replacement(spark, scratch_dir):
    folder, output, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "chk"))
    for arrival in ARRIVALS[:3]:
        _append(spark, folder, arrival)
    _run(spark, folder, output, checkpoint, S.start_export_loader)
    replayed = _replay_last_batch(checkpoint)
    for arrival in ARRIVALS[3:]:
        _append(spark, folder, arrival)
    _run(spark, folder, output, checkpoint, S.start_export_loader)
    _run(spark, folder, output, checkpoint, S.start_export_loader)  # nothing new: no change

    got = S.loaded_rows(spark, output).collect()
    expected = load_csv_exports(_all_lines(spark)).collect()
    assert_same_rows(got, expected)
    assert sorted(r.line_id for r in got) == [301, 601]
    assert replayed >= 0

    bad = S.quarantined_lines(spark, output).collect()
    assert bad == []  # a.csv's bad lines belonged to the replaced export


def test_monthly_totals_restart_replay_and_retraction(spark, scratch_dir):
    folder, output, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "chk"))
    _append(spark, folder, ARRIVALS[0])
    _append(spark, folder, ARRIVALS[1])
    _run(spark, folder, output, checkpoint, S.start_monthly_totals)
    first = {r.year_month: (r.total_spent, r.transaction_count) for r in S.monthly_totals(spark, output).collect()}
    assert first["2023-01"][1] == 1 and first["2023-02"][1] == 1 and first["2023-03"][1] == 2
    assert str(first["2023-03"][0]) == "730.01"

    _replay_last_batch(checkpoint)
    for arrival in ARRIVALS[2:]:
        _append(spark, folder, arrival)
    _run(spark, folder, output, checkpoint, S.start_monthly_totals)

    got = S.monthly_totals(spark, output).collect()
    expected = S.batch_monthly_totals(load_csv_exports(_all_lines(spark))).collect()
    assert_same_rows(got, expected)
    assert {r.year_month: r.transaction_count for r in got} == {"2023-01": 1, "2023-04": 1}


def test_single_batch_equals_many(spark, scratch_dir):
    folder, output, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "chk"))
    _all_lines(spark).coalesce(1).write.parquet(folder)
    _run(spark, folder, output, checkpoint, S.start_monthly_totals)
    got = S.monthly_totals(spark, output).collect()
    expected = S.batch_monthly_totals(load_csv_exports(_all_lines(spark))).collect()
    assert_same_rows(got, expected)
