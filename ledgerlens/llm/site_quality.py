"""Document quality from the text and from the site that it comes from.

A classifier turns each text into evidence: the log odds by which its shape favours a good document. Sites
add what their documents have in common. Hosts get a rate of good documents, shrunk
towards the global one, and the paths of a host one shrunk towards the host's. How strongly
follows from how much the rates really differ (empirical Bayes), so a site
with few documents says little. The verdict joins the path's rate with the text's evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import quality_rules
from ledgerlens.session import stored

#: The classifier is fitted on at most this many labelled documents, chosen by hash.
SAMPLE = 20_000
FEATURES = 8


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shape of each text, block by block, as FEATURES numbers."""
    for x in quality_rules.measure(texts):
        words, chars, lines = (np.maximum(x[name], 1) for name in ("n_words", "word_chars", "n_lines"))
        yield np.column_stack([
            np.ones(len(words)),
            np.log1p(x["n_words"]),
            np.minimum(x["word_chars"] / words, 30) / 10,
            np.minimum(x["n_symbols"] / words, 1),
            np.minimum(x["n_marks"] / words, 1),
            x["n_capitals"] / chars,
            x["n_repeat_words"] / words,
            x["n_dup_lines"] / lines,
        ])


def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method with a ridge penalty. Without both classes, all weights are 0."""
    weights = np.zeros(rows.shape[1])
    if not 0 < good.sum() < len(good):
        return weights
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (good - chance) - ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def shaped(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = np.concatenate([*features(column), np.zeros((0, FEATURES))])
            yield pa.ListArray.from_arrays(np.arange(0, rows.size + 1, FEATURES, dtype=np.int32), rows.ravel())

    return shaped(text)


def _evidence(text: Column, weights: np.ndarray, prior: float) -> Column:
    """The text's log odds beyond the prior ones."""

    @F.arrow_udf("double")
    def weighed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate([*(rows @ weights - prior for rows in features(column)), np.zeros(0)]))

    return weighed(text)


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _strength(groups: DataFrame, rate: float) -> float:
    """How many documents the parent's rate is worth: large if the groups' rates differ no more than by chance.

    The method of moments for a beta distribution of rates, over all groups with two documents or more.
    """
    share = F.col("good") / F.col("n")
    x = groups.where("n > 1").agg(F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * (share - rate) ** 2).alias("spread"), F.sum(F.col("n") ** 2).alias("squares")).first()
    noise = rate * (1 - rate)
    if not x["n"] or noise <= 0:
        return 1.0
    between = (x["spread"] - noise * x["groups"]) / x["n"]
    return float(np.clip(noise / max(between, 1e-9) - 1, 1.0, 1e6))


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` with evidence, host_rate, path_rate, quality (the chance that the document is good) and kept.

    `labels` has doc_id and quality (1 good, 0 bad); null and repeated labels don't count. Of rows that share a
    labelled id, one is learned from. A path belongs to its host; null is a host or path of its own. Each document's own part is taken out of
    its site's rates, so that it never speaks for itself twice. Null texts count as empty. Rows stay as many as they are.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("good"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy("doc_id", "good").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    rows = sample.select("good", _features(F.col("text")).alias("row")).toArrow()
    good = rows["good"].to_numpy()
    table = np.array(rows["row"].to_pylist(), dtype=float).reshape(-1, FEATURES)
    rate = float((good.sum() + 1) / (len(good) + 2))
    prior = float(np.log(rate / (1 - rate)))
    weights = fit(table, good)
    if not weights.any():
        weights[0] = prior

    seen = docs.select(F.col(doc_id).alias("doc_id"), host.alias("host"), path.alias("path"), _evidence(F.col(text), weights, prior).alias("evidence"))
    seen = stored(seen.withColumn("own", 1 / (1 + F.exp(-(F.col("evidence") + prior)))))
    paths = stored(seen.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg((F.sum("good") / F.sum("n")).alias("rate")).first()["rate"]
    overall = min(max(overall if overall is not None else rate, 1e-6), 1 - 1e-6)
    by_host, by_path = _strength(hosts, overall), _strength(paths, overall)

    sites = paths.select("host", "path", F.col("n").alias("path_n"), F.col("good").alias("path_good")).alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host")))
    sites = stored(sites.select(F.struct("p.host", "path", "path_n", "path_good", "n", "good").alias("site")))
    joined = seen.join(sites, F.col("host").eqNullSafe(F.col("site.host")) & F.col("path").eqNullSafe(F.col("site.path")))
    host_rate = (F.col("site.good") - F.col("own") + by_host * overall) / (F.col("site.n") - 1 + by_host)
    path_rate = (F.col("site.path_good") - F.col("own") + by_path * F.col("host_rate")) / (F.col("site.path_n") - 1 + by_path)
    bounded = F.greatest(F.least(F.col("path_rate"), F.lit(1 - 1e-6)), F.lit(1e-6))
    scored = joined.withColumn("host_rate", host_rate).withColumn("path_rate", path_rate)
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _odds(bounded))))
    return scored.select("doc_id", "evidence", "host_rate", "path_rate", quality.alias("quality"), (quality >= 0.5).alias("kept"))
