from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, label string, copies string"


def made_up_vectors(size: int, count: int, seed: int) -> list[tuple]:
    """Random directions, pairs around the threshold, a group of near copies, exact copies, and vectors that can't be compared."""
    draw = np.random.default_rng(seed)
    points = draw.standard_normal((count, size))
    points[count // 2 : -50] = points[: count // 2 - 50] + draw.standard_normal((count // 2 - 50, size)) * draw.uniform(0.1, 0.3, (count // 2 - 50, 1))
    points[-50:] = points[0] + draw.standard_normal((50, size)) * 0.12
    points *= draw.uniform(0.1, 9, (count, 1))
    rows = [(i * 3, x, f"l{i % 7 // 5}", None) for i, x in enumerate(points.astype(np.float32).tolist())]
    rows += [(90_001, rows[5][1], rows[5][2], "x"), (90_002, rows[5][1], rows[5][2], "x"), (90_002, rows[5][1], rows[5][2], "x"), (None, rows[6][1], rows[6][2], None)]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0, 2.0], [2.0, 4.0]]
    return rows + [(91_000 + i, x, "l0", None) for i, x in enumerate(odd)] + [(92_000, rows[0][1], None, None), (92_001, rows[0][1], None, None)]


def expected(rows: list[tuple]) -> list[tuple]:
    """Every vector compared with all others."""
    def fits(x):
        return bool(x) and None not in x and np.isfinite(x).all() and any(x)

    near = [{i} for i in range(len(rows))]
    for size in {len(r[1]) for r in rows if fits(r[1])}:
        at = [i for i, r in enumerate(rows) if fits(r[1]) and len(r[1]) == size and r[2] is not None]
        points = np.array([rows[i][1] for i in at], dtype=np.float32).astype(float)
        points /= np.linalg.norm(points, axis=1)[:, None]
        for a, b in np.argwhere(points @ points.T >= 0.98):
            if rows[at[a]][2] == rows[at[b]][2]:
                near[at[a]].add(at[b])
    out, seen = {}, set()
    for i in range(len(rows)):
        group, ahead = set(), [i]
        while ahead and i not in seen:
            x = ahead.pop()
            if x not in group:
                group.add(x)
                ahead += near[x]
        seen |= group
        smallest = min((rows[x][0] for x in group if rows[x][0] is not None), default=None)
        for x in group:
            out[x] = (rows[x][0], len(near[x]) - 1, smallest, rows[x][0] is not None and rows[x][0] == smallest)
    return sorted(out.values(), key=str)


@pytest.mark.parametrize(("size", "cell", "chunk"), [(24, 8192, 16384), (24, 20, 70), (5, 40, 50)])
def test_links_equal_comparing_all(spark, monkeypatch, size, cell, chunk):
    monkeypatch.setattr(vector_copies, "CELL", cell)
    monkeypatch.setattr(vector_copies, "CHUNK", chunk)
    rows = made_up_vectors(size, 700, size)
    got = vector_copies.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_no_vectors(spark):
    assert vector_copies.near_copies(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert vector_copies.near_copies(spark.createDataFrame([(1, None, "a", None)], SCHEMA)).collect() == [(1, 0, 1, True)]
