"""Nearest neighbours by inner product with one small-world graph per shard.

Vectors are dealt into shards by hash. Each shard builds a hierarchical navigable small-world (HNSW)
graph, kept as flat arrays: `neighbours[level][node]` holds node numbers, -1 for none. The
queries are then sent to every shard, and the shards' best are merged.

Equal vectors share a node, which keeps only as many ids as a query can ask for. So
a vector that a third of all rows repeat neither fills a shard nor cuts its graph apart.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored


NEAREST = 20
SHARD_ROWS = 8192
#: Queries that pass one copy of a shard. They stream by, so a block far larger than a shard costs no memory,
#: and copies of the index stay a small part of what is shuffled.
QUERY_BLOCK = 1 << 16
LINKS = 16
BUILD_WIDTH = 48
#: Nodes that a search keeps in view. A full shard of text embeddings then gives 96% of its true nearest; random vectors
#: of unequal lengths, which have no neighbourhoods to follow, give 82%, and 93% at a width of 256.
SEARCH_WIDTH = 128


class Graph:
    """An HNSW graph over unit-like vectors, nearness being the largest inner product.

    Vectors get one more component that makes all their lengths equal. The largest inner product
    with a query is then also the smallest distance, as the graph needs; queries have 0 there.
    """

    def __init__(self, vectors: np.ndarray, neighbours: list[np.ndarray], entry: int) -> None:
        # Searches index arrays with the links all the time, which goes fastest with numbers of this type.
        self.neighbours, self.entry = [x.astype(np.intp) for x in neighbours], entry
        squares = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        self.points = np.hstack([vectors, rest[:, None]]).astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Insert the vectors one by one. Levels follow from the node's number, so reruns give the same graph."""
        count = len(vectors)
        draw = np.random.default_rng(count).random(count)
        levels = np.minimum((-np.log1p(-draw) / np.log(LINKS)).astype(int), 8)
        graph = cls(vectors, [np.full((count, 2 * LINKS if level == 0 else LINKS), -1, dtype=np.int32) for level in range(levels.max(initial=0) + 1)], 0)
        for node in range(1, count):
            graph._insert(node, levels[node], levels[graph.entry])
        return graph

    def _insert(self, node: int, level: int, top: int) -> None:
        point, start = self.points[node], [self.entry]
        for at in range(top, -1, -1):
            found = self._search(point, start, BUILD_WIDTH if at <= level else 1, at)
            start = [x for _, x in found]
            if at <= level:
                chosen = self._diverse(point[None], np.array([start]), LINKS)[0]
                self.neighbours[at][node, : len(chosen)] = chosen
                self._link(chosen, node, at)
        if level > top:
            self.entry = node

    def _link(self, nodes: np.ndarray, new: int, level: int) -> None:
        """Add `new` to the links of all `nodes`; those without a free place choose anew, all at once."""
        links = self.neighbours[level]
        rows = links[nodes]
        full = rows[:, -1] >= 0
        free = nodes[~full]
        links[free, (rows[~full] >= 0).sum(axis=1)] = new
        nodes = nodes[full]
        if len(nodes):
            near = np.hstack([rows[full], np.full((len(nodes), 1), new)])
            products = (self.points.take(near, axis=0) @ self.points[nodes][:, :, None])[:, :, 0]
            near = near[np.arange(len(near))[:, None], (-products).argsort(axis=1, kind="stable")]
            links[nodes] = self._diverse(self.points[nodes], near, links.shape[1])

    def _diverse(self, points: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """For each point, of its row of candidates, nearest first, those that are nearer to it than to a chosen one; then the nearest others."""
        vectors = self.points.take(near, axis=0)
        own = (vectors @ points[:, :, None])[:, :, 0]
        among = vectors @ self.points.take(near, axis=0).transpose(0, 2, 1)
        return np.array([row[_spread(closer, most)] for row, closer in zip(near, among > own[:, None])])

    def _search(self, point: np.ndarray, start: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The best `width` nodes met on `level`, nearest first, as (-inner product, node)."""
        links, points = self.neighbours[level], self.points
        # One place more than there are nodes: absent links are -1 and find it.
        unseen = np.ones(len(points) + 1, dtype=bool)
        unseen[start] = unseen[-1] = False
        best = list(zip((points[start] @ point).tolist(), start))
        ahead = [(-p, x) for p, x in best]
        heapq.heapify(ahead)
        best += [(-np.inf, -1)] * (width - len(best))
        heapq.heapify(best)
        while ahead:
            distance, node = heapq.heappop(ahead)
            worst = best[0][0]
            if -distance < worst:
                break
            near = links[node]
            near = near[unseen[near]]
            if not len(near):
                continue
            unseen[near] = False
            for p, x in zip(points.take(near, axis=0).dot(point).tolist(), near.tolist()):
                if p > worst:
                    heapq.heapreplace(best, (p, x))
                    heapq.heappush(ahead, (-p, x))
                    worst = best[0][0]
        return sorted((-p, x) for p, x in best if x >= 0)

    def nearest(self, query: np.ndarray, count: int, width: int = SEARCH_WIDTH) -> list[int]:
        """About the `count` nodes with the largest inner product."""
        point, start = np.append(query, 0).astype(np.float32), [self.entry]
        for level in range(len(self.neighbours) - 1, 0, -1):
            start = [self._search(point, start, 1, level)[0][1]]
        return [x for _, x in self._search(point, start, max(width, count), 0)]


def _spread(closer: np.ndarray, most: int) -> list[int]:
    """Up to `most` candidates: first those that no earlier one of them covers, then the others. closer[i] says which ones i covers."""
    covered = np.zeros(len(closer), dtype=bool)
    chosen: list[int] = []
    for i, others in enumerate(closer):
        if not covered[i]:
            chosen.append(i)
            if len(chosen) == most:
                return chosen
            covered |= others
    taken = set(chosen)
    return (chosen + [i for i in range(len(closer)) if i not in taken])[:most]


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten(), dtype=np.float64).reshape(-1, size)


def build_index(vectors: DataFrame, nearest: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: size (components), shard, its vectors and ids, and the graph's flat arrays.

    `vectors` has vec_id and embedding. Vectors that are null, zero, or hold a null or non-finite component are left out.
    """
    ids = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = usable(vectors).withColumn("_copy", ids).where(F.col("_copy") <= nearest + 1)
    nodes = stored(copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = max(1, -(-nodes.count() // shard_rows))

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending")])
        size = key[0].as_py()
        graph = Graph.build(_matrix(rows["embedding"], size))
        return pa.table({
            "size": [size], "shard": [key[1].as_py()],
            "embeddings": [_matrix(rows["embedding"], size).tobytes()],
            "ids": pa.array([rows["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "levels": pa.array([[x.astype(np.int32).tobytes() for x in graph.neighbours]], pa.list_(pa.binary())),
            "entry": pa.array([graph.entry], pa.int32()),
        })

    order = F.xxhash64("embedding")
    dealt = nodes.select(F.size("embedding").cast("long").alias("size"), F.pmod(order, F.lit(shards)).alias("shard"), order.alias("order"), "embedding", "ids")
    return stored(dealt.groupBy("size", "shard").applyInArrow(build, "size long, shard long, embeddings binary, ids array<array<long>>, levels array<binary>, entry int"))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of the vectors that can be compared."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return doubles.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _hits(graph: Graph, vectors: np.ndarray, ids: list[list[int]], queries: pa.RecordBatch, nearest: int, width: int) -> pa.RecordBatch:
    """What one shard has for each query: query_id, vec_id and the exact score."""
    found: list[tuple[int, int, float]] = []
    for query, vector in zip(queries["query_id"].to_pylist(), _matrix(queries["query"], vectors.shape[1])):
        nodes = graph.nearest(vector, nearest + 1, width)
        scores = np.einsum("ij,j->i", vectors[nodes], vector).tolist()
        hits = sorted((-s, i) for s, node in zip(scores, nodes) for i in ids[node] if i != query)
        found += [(query, i, -s) for s, i in hits[:nearest]]
    columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
    return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def search(index: DataFrame, queries: DataFrame, nearest: int = NEAREST, width: int = SEARCH_WIDTH) -> DataFrame:
    """Each query's nearest vectors but itself: query_id, rank (from 1), vec_id, score.

    The score is the inner product in double precision; ties go to the smaller id. Only vectors with as many
    components as the query are compared. Repeated query rows give one result. A larger `width` finds more of
    the true nearest and takes longer.
    """
    rows = usable(queries).dropDuplicates().withColumn("size", F.size("embedding").cast("long"))
    blocks = max(1, -(-rows.count() // QUERY_BLOCK))
    keys = ["size", "shard", "block"]
    asked = rows.join(index.select("size", "shard"), "size").select(
        "size", "shard", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")
    )
    visited = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    met = visited.unionByName(asked, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys, F.col("query_id").asc_nulls_first())

    def visit(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, waiting = None, []
        for batch in batches:
            is_query = batch["query_id"].is_valid()
            for shard in batch.filter(pc.invert(is_query)).to_pylist():
                vectors = np.frombuffer(shard["embeddings"]).reshape(-1, shard["size"])
                levels = [np.frombuffer(x, dtype=np.int32).reshape(len(vectors), -1) for x in shard["levels"]]
                graph, ids = Graph(vectors, levels, shard["entry"]), shard["ids"]
            # The shard comes first, as sorted; were it not so, its queries would wait for it.
            waiting.append(batch.filter(is_query).select(["query_id", "query"]))
            if graph:
                yield from (_hits(graph, vectors, ids, part, nearest, width) for part in waiting)
                waiting = []

    hits = met.groupBy(*keys).applyInArrow(visit, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
