"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, folder of tables) and returns the documents that go on.
`run` writes every stage's result into the shared folder of checkpoints, so that a
later failure costs no earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import line_dedup, quality_rules, queries, simhash, source_mix
from ledgerlens.llm.keys import free_name
from ledgerlens.session import stored


def _beside(docs: DataFrame, column: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `stage` makes of the documents, while a column of theirs with the name that it uses goes by another one."""
    other = free_name(docs, column)
    return stage(docs.withColumnRenamed(column, other)).withColumnRenamed(other, column).select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return _beside(docs, "quality", lambda rows: quality_rules.ledger(rows).where(quality_rules.passes("v1")).drop("quality"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions, to the nearest whole document; a document may appear twice."""
    return _beside(docs, "mix", lambda rows: source_mix.take_mix(source_mix.mix_sources(rows), whole=True))


def segment(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document's pieces."""
    return queries.segmented(docs)


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicates", near_copies), ("source mix", mix), ("pieces", segment)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
