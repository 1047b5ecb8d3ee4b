"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c. All are turned by one random rotation, which spreads
differences evenly, and cut into blocks of a few dimensions. At least one block of a close pair then differs by no more
than its share of that distance. So each block is range-joined on its own: a tree splits its space
at medians, and vectors near a border are also sent across it. Pairs within the share are verified on
the whole vectors. A pair that fits several blocks counts in the first of them only.

Tasks return link counts and stars, never pairs, so large groups of near copies give no more rows than vectors. A cell of
the tree that is too large for one task is dealt as pairs of chunks, so that all of it is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components, merge_labels
from ledgerlens.session import stored

COSINE = 0.98
BLOCK = 8
#: Vectors that a cell should hold, the most that one chunk of a larger cell may, and pairs that are compared at once.
CELL, CHUNK, PAIRS = 8192, 16384, 1 << 21
#: Vectors drawn per cell to place the borders, and the most cells. They shape the work, never the result.
SAMPLED, MOST_CELLS = 8, 1 << 16
#: What rounding may add to a squared distance.
SLACK = 1e-12

CELL_SCHEMA = "size long, label {label}, block long, cell long, low long, high long, chunk long, own boolean, node long, copies long, embedding array<{kind}>"


class Split(NamedTuple):
    """A border across one coordinate, and the trees (or cell numbers) below and above it."""

    axis: int
    border: float
    low: "Split | int"
    high: "Split | int"


def plant(sample: np.ndarray, cells: int, reach: float) -> Split | int:
    """A tree with up to `cells` cells, numbered from 0. Where most vectors lie near any border, it stops splitting."""
    numbers = iter(range(1 << 30))

    def grow(points: np.ndarray, cells: int) -> Split | int:
        if cells > 1 and len(points) > 3:
            axis = int(np.argmax(points.std(axis=0)))
            border = float(np.median(points[:, axis]))
            if np.mean(np.abs(points[:, axis] - border) <= reach) < 0.6:
                below = points[:, axis] <= border
                return Split(axis, border, grow(points[below], (cells + 1) // 2), grow(points[~below], cells // 2))
        return next(numbers)

    return grow(sample, cells)


def route(tree: Split | int, points: np.ndarray, rows: np.ndarray, own: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cells with their rows, and whether each lies in the cell or only near it.

    Of two close vectors on different sides of a border, the upper one is sent down, so they meet as one that lies in the cell
    and one that doesn't, and only there.
    """
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows, own
        return
    at = points[rows, tree.axis] - tree.border
    low, high = at <= reach, np.where(own, at > 0, at > -reach)
    yield from route(tree.low, points, rows[low], (own & (at <= 0))[low], reach)
    yield from route(tree.high, points, rows[high], own[high], reach)


def units(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors at length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def rotation(size: int) -> np.ndarray:
    """The same random rotation wherever it is asked for."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, max(1, -(-size // BLOCK)) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _shares(size: int, cosine: float) -> np.ndarray:
    """Each block's part of the squared distance, by its number of dimensions."""
    return np.array([(2 - 2 * cosine) * (b.stop - b.start) / size for b in _blocks(size)]) + SLACK


def close_pairs(vectors: np.ndarray, turned: np.ndarray, own: np.ndarray, chunk: np.ndarray, block: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows to count in this block, in parts. Of two chunks, only pairs between them are taken."""
    of, shares = _blocks(vectors.shape[1]), _shares(vectors.shape[1], cosine)
    part = turned[:, of[block]]
    squares = np.einsum("ij,ij->i", part, part)
    order, apart = np.arange(len(part)), bool((chunk != chunk[0]).any())
    strip = max(1, PAIRS // len(part))
    for start in range(0, len(part), strip):
        rows = slice(start, start + strip)
        near = squares[rows, None] + squares[None, :] - 2 * part[rows] @ part.T <= shares[block] + 1e-9
        near &= (order[rows, None] < order) & (own[rows, None] | own)
        if apart:
            near &= chunk[rows, None] != chunk
        found = np.argwhere(near)
        for at in range(0, len(found), PAIRS // 64):
            a, b = found[at : at + PAIRS // 64].T
            a = a + start
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
            a, b = a[linked], b[linked]
            gaps = np.add.reduceat((turned[a] - turned[b]) ** 2, [x.start for x in of], axis=1)
            first = np.argmax(gaps <= shares, axis=1) == block
            yield a[first], b[first]


def _linked(key: tuple[pa.Scalar, ...], rows: pa.Table, cosine: float) -> pa.Table:
    """Per vector of a cell with a link: how many rows it links to here, and the smallest row number's node that links reach."""
    rows = rows.sort_by([("node", "ascending")])
    vectors = units(rows["embedding"], key[0].as_py())
    own, chunk, copies, node = (rows[name].to_numpy() for name in ("own", "chunk", "copies", "node"))
    links, label = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for a, b in close_pairs(vectors, vectors @ rotation(vectors.shape[1]), own, chunk, key[2].as_py(), cosine):
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        label = merge_labels(label, a, b)
    found = links > 0
    return pa.table({"node": node[found], "links": links[found], "root": node[label[found]]})


def _cells(nodes: DataFrame, cosine: float) -> DataFrame:
    """Every vector in each cell, and pair of chunks, where it may meet a close one."""
    sizes = nodes.groupBy("size", "label").count().groupBy("size").agg(F.max("count").alias("most")).collect()
    trees: dict[int, list[Split | int]] = {}
    for size, most in sizes:
        cells = min(MOST_CELLS, -(-most // CELL))
        sample = np.zeros((0, size))
        if cells > 1:
            drawn = nodes.where(F.col("size") == size).orderBy(F.xxhash64("node")).limit(SAMPLED * cells).select("embedding").toArrow()
            sample = units(drawn["embedding"], size) @ rotation(size)
        trees[size] = [plant(sample[:, b], cells, np.sqrt(share)) for b, share in zip(_blocks(size), _shares(size, cosine))]

    def routed(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
        every = batch["size"].to_numpy()
        for size in np.unique(every).tolist():
            of = np.flatnonzero(every == size)
            turned = units(batch["embedding"].take(pa.array(of)), size) @ rotation(size)
            for block, (tree, part, share) in enumerate(zip(trees[size], _blocks(size), _shares(size, cosine))):
                for cell, rows, own in route(tree, turned[:, part], np.arange(len(of)), np.ones(len(of), dtype=bool), np.sqrt(share) + 1e-9):
                    yield size, block, cell, of[rows], own

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, block, cell, rows, _ in routed(batch):
                labels = batch["label"].take(pa.array(rows)).value_counts()
                n = len(labels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * n), labels.field("values"), pa.array([block] * n), pa.array([cell] * n), labels.field("counts")], ["size", "label", "block", "cell", "count"]
                )

    label, kind = nodes.schema["label"].dataType.simpleString(), nodes.schema["embedding"].dataType.elementType.simpleString()
    counts = nodes.select("size", "label", "embedding").mapInArrow(count, f"size long, label {label}, block long, cell long, count long")
    counts = counts.groupBy("size", "label", "block", "cell").agg(F.sum("count").alias("count")).where(F.col("count") > CHUNK)
    # At most one for each CHUNK vectors sent.
    large = {tuple(row)[:4]: -(-row["count"] // CHUNK) for row in counts.collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, nodes_ = batch["label"].to_pylist(), batch["node"].to_numpy()
            for size, block, cell, rows, own in routed(batch):
                chunks = np.array([large.get((size, labels[i], block, cell), 1) for i in rows]) if large else np.ones(len(rows), dtype=np.int64)
                mine = (nodes_[rows].view(np.uint64) >> np.uint64(20)).astype(np.int64) % chunks
                for other in range(chunks.max()):
                    to = np.flatnonzero(other < chunks)
                    sent = batch.select(["node", "copies", "embedding", "label"]).take(pa.array(rows[to]))
                    n = len(to)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, size)), sent["label"], pa.array(np.full(n, block)), pa.array(np.full(n, cell)), pa.array(np.minimum(mine[to], other)), pa.array(np.maximum(mine[to], other)),
                         pa.array(mine[to]), pa.array(own[to]), sent["node"], sent["copies"], sent["embedding"]],
                        ["size", "label", "block", "cell", "low", "high", "chunk", "own", "node", "copies", "embedding"],
                    )

    return nodes.mapInArrow(deal, CELL_SCHEMA.format(label=label, kind=kind))


def near_copies(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """Per row: vec_id, n_links (other rows linked to it), component_id (the smallest vec_id that links reach), and kept.

    Rows link if their labels are equal and not null and their cosine is at least `cosine`. Vectors that are null, empty, zero, or hold
    null or non-finite components link with nothing, nor do vectors of different lengths. Equal vectors are compared once and count as often as they
    occur, repeated rows too. kept marks the row that stands for its component, all rows with that id if it is repeated. Rows without
    an id take part; among themselves they have no component_id and none is kept.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable).withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "embedding")).otherwise(F.xxhash64("vec_id")))
    grouped = rows.where("usable").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first(F.struct("label", "embedding")).alias("of"))
    nodes = stored(grouped.select("node", "copies", "first_id", "of.*", F.size("of.embedding").cast("long").alias("size")))

    cells = _cells(nodes, cosine).groupBy("size", "label", "block", "cell", "low", "high")
    found = stored(cells.applyInArrow(lambda key, table: _linked(key, table, cosine), "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select("node", "root"), "node", "root")
    linked = nodes.select("node", "first_id").join(groups, "node")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.select("node", "component").join(smallest, "component").select("node", "component_id", F.lit(True).alias("moved"))
    each = nodes.select("node", "copies", "first_id").join(links, "node", "left").join(moved, "node", "left").select(
        F.col("node").alias("of"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("moved"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"),
    )
    joined = rows.select("vec_id", "node", "usable").join(each, F.col("usable") & (F.col("node") == F.col("of")), "left")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )
