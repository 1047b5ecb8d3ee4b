"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inside a task: `label`, each row's smallest known row of its component, after linking rows `a` with `b`."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node that it can reach: columns node, component.

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest
    one that it knows, then its smaller neighbours. A component ends as a star around its smallest node, after a number
    of rounds that grows with the logarithm of its size. Links are stored after each round, and only sums
    reach the driver.
    """
    pairs = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a != b").distinct()
    pairs, before = stored(pairs), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        pairs = stored(
            small.select("a", F.col("low").alias("b")).union(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        )
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        before = state
