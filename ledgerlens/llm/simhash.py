"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A fingerprint's 64 bits are majority votes of its shingles' hashes, so that
similar texts differ in few bits. Fingerprints within a number of bits of each
other are found exactly: a tree of vantage points splits them by Hamming distance
into shards. By the triangle inequality, two near fingerprints lie at nearly the same
distance from any vantage point, so one that lies near a split's radius is also sent across it, and every
close pair meets in some shard. The same tree goes on inside a shard until few enough are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.keys import document_key, free_name
from ledgerlens.llm.words import LOWER
from ledgerlens.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints that a shard should hold, and that are compared at once inside it.
SHARD = 50_000
LEAF = 512
#: Fingerprints drawn per shard to place the vantage points. They shape the shards, never the result.
SAMPLED = 64


def fingerprint_of(text: str, words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The SimHash of one text: bit i is set if it is set in over half of its shingles' hashes."""
    found = text.encode().translate(LOWER.tobytes()).split()
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    """SimHash of the whole `text` as a long. Null and wordless texts give 0; shorter ones than a shingle are one."""

    @F.arrow_udf("long")
    def hashed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = (fingerprint_of(x.as_py() or "", words, seed) for x in column)
            yield pa.array(np.fromiter(found, dtype=np.uint64, count=len(column)).view(np.int64))

    return hashed(text)


class Split(NamedTuple):
    """A vantage point, its radius, and the trees (or shard numbers) within and beyond it."""

    point: np.uint64
    radius: int
    near: "Split | int"
    far: "Split | int"


def _distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def _radius(distances: np.ndarray) -> int:
    """The median, or the nearest value that leaves something on either side."""
    return int(min(np.median(distances), distances.max() - 1))


def plant(sample: np.ndarray, shards: int) -> Split | int:
    """A tree over the sample with about `shards` leaves, numbered from 0."""
    numbers = iter(range(1 << 30))

    def grow(prints: np.ndarray, leaves: int) -> Split | int:
        if leaves < 2 or len(prints) < 4:
            return next(numbers)
        point = prints[len(prints) // 2]
        distances = _distances(prints, point)
        near = distances <= (radius := _radius(distances))
        return Split(point, radius, grow(prints[near], (leaves + 1) // 2), grow(prints[~near], leaves // 2))

    return grow(np.unique(sample), shards)


def route(tree: Split | int, prints: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shards, each with the fingerprints that belong to it or lie within `bits` beyond its border."""
    if not len(prints):
        return
    if isinstance(tree, int):
        yield tree, prints
        return
    distances = _distances(prints, tree.point)
    yield from route(tree.near, prints[distances <= tree.radius], bits)
    yield from route(tree.far, prints[distances > tree.radius - bits], bits)


def close_pairs(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of distinct fingerprints within `bits`, some of them more than once, in parts."""
    if len(prints) > LEAF:
        point = prints[len(prints) // 2]
        distances = _distances(prints, point)
        radius = _radius(distances)
        near, far = prints[distances <= radius], prints[distances > radius - bits]
        if max(len(near), len(far)) < 0.9 * len(prints):
            yield from close_pairs(near, bits)
            yield from close_pairs(far, bits)
            return
    for start in range(0, len(prints), LEAF):
        part = prints[start : start + LEAF]
        for other in range(start, len(prints), 8 * LEAF):
            rest = prints[other : other + 8 * LEAF]
            a, b = np.nonzero(np.bitwise_count(part[:, None] ^ rest[None, :]) <= bits)
            keep = part[a] != rest[b]
            yield part[a[keep]], rest[b[keep]]


def _stars(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint of a shard with the smallest that it reaches there; at most one link per fingerprint."""
    prints = np.unique(prints)
    label = np.arange(len(prints))
    for a, b in close_pairs(prints, bits):
        a, b = np.searchsorted(prints, a), np.searchsorted(prints, b)
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(label, high[apart], low[apart])
            while (label[label] != label).any():
                label = label[label]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def near_prints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of the long column `print` within `bits` of each other.

    A shard returns one link per fingerprint, however many are close, so large groups of near copies give no pairs.
    """
    count = prints.count()
    shards = -(-count // SHARD)
    sample = [x[0] for x in prints.orderBy(F.xxhash64("print")).limit(SAMPLED * shards).collect()] if shards > 1 else []
    tree = plant(np.array(sample, dtype=np.int64).view(np.uint64), shards)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, found in route(tree, batch.column(0).to_numpy().view(np.uint64), bits):
                yield pa.record_batch({"shard": np.full(len(found), shard), "print": found.view(np.int64)})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate([batch.column("print").to_numpy() for batch in batches])
        a, b = _stars(found.view(np.uint64), bits)
        yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.mapInArrow(spread, "shard long, print long").groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Each row's doc_id, fingerprint (16 hex digits), component_id, the smallest doc_id that links reach, and two keys.

    Texts link if their fingerprints differ in at most `bits` bits. Copies share a fingerprint and are searched
    once. Wordless and null texts have fingerprint 0, which links like any other. Rows without an id take part;
    a component of such rows alone has no id. Repeated rows stay. `component` identifies the component even then, and
    `document` is `document_key` of the row.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("document"), fingerprint(F.col(text), words).alias("print")))
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_prints(distinct.select("print"), bits), "a", "b").withColumnRenamed("node", "print")
    linked = distinct.join(groups, "print")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.select("print", "component").join(smallest, "component")
    ids = distinct.join(moved, "print", "left").select(
        "print",
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "print").alias("component"),
    )
    return prints.join(ids, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component", "document")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; rows without an id come last."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "document")
    first = near_duplicates(docs, doc_id, text, words, bits).groupBy("component").agg(F.min(order).alias("of"))
    key = free_name(docs, "_document")
    stay = docs.withColumn(key, document_key(doc_id, text)).join(first.select(F.col("of.document").alias(key)), key, "left_semi")
    return stay.dropDuplicates([key]).select(*docs.columns)
