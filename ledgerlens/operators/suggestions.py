"""Suggest categories for transactions that were recorded without one.

A standard description names its category. For any other text, the ledger's own rows with the same
text (white space and letter case aside) vote; a few votes count less than what such rows are
mostly spent on. What is learned is one row per text and category, however often a text occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import bare, spellings
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import stored

# How many votes the general shares of the categories are worth.
PRIOR_VOTES = 3.0
# One row in so many is kept out of learning to measure the suggestions.
HELD_OUT = 10


def _standard(vocabulary: DataFrame) -> DataFrame:
    """Standard descriptions with their category."""
    names = vocabulary.groupBy(F.col("description").alias("_standard")).agg(F.min("category").alias("_category"))
    return broadcast_if_small(names)


def _learn(rows: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, str | None]:
    """The best category by bare description (columns _text, _best), and the one for all other rows."""
    known = rows.join(spellings(vocabulary, "category"), bare(F.col("category")) == F.col("_bare"))
    votes = stored(
        known.join(_standard(vocabulary), F.col("description") == F.col("_standard"), "left")
        .groupBy(bare(F.col("description")).alias("_text"), "_name")
        .agg(F.count("*").alias("_votes"), F.count_if(F.col("_standard").isNull()).alias("_free"))
    )
    listed = vocabulary.select(F.col("category").alias("_name")).distinct()
    general = listed.join(votes.groupBy("_name").agg(F.sum("_free").alias("_free"), F.sum("_votes").alias("_all")), "_name", "left").na.fill(0)
    first = general.orderBy(F.desc("_free"), F.desc("_all"), "_name").first()
    total = general.agg(F.sum("_free")).first()[0] or 1
    shares = broadcast_if_small(general.select("_name", (F.col("_free") * (PRIOR_VOTES / total)).alias("_prior")))
    score = F.struct(F.col("_votes") + F.col("_prior"), "_name")
    best = votes.where("_text is not null").join(shares, "_name").groupBy("_text").agg(F.max(score)["_name"].alias("_best"))
    return best, first["_name"] if first else None


def _suggest(rows: DataFrame, vocabulary: DataFrame, best: DataFrame, other: str | None) -> DataFrame:
    """`rows` with suggested_category, and _standard, the standard description that a row has."""
    joined = rows.join(_standard(vocabulary), F.col("description") == F.col("_standard"), "left")
    joined = joined.join(best, bare(F.col("description")) == F.col("_text"), "left")
    return joined.withColumn("suggested_category", F.coalesce("_category", "_best", F.lit(other))).drop("_category", "_best", "_text")


def suggest_categories(ledger: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The rows without a category, each with a suggested one of `vocabulary`; repeated rows stay.

    Ties go to the later name, so the same ledger gives the same suggestions. Only an empty
    vocabulary leaves them NULL.
    """
    best, other = _learn(ledger.where("category is not null"), vocabulary)
    found = _suggest(ledger.where("category is null"), vocabulary, best, other)
    return found.select(*[c for c in LEDGER_COLUMNS if c != "category"], "suggested_category")


def suggestion_accuracy(ledger: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often suggestions are right on rows that were kept out of learning.

    One row each for rows with and without a standard description: row_count, right_count, accuracy, and
    most_frequent_accuracy, what always naming the most frequent category would reach. One row in HELD_OUT is kept
    out, by a hash of all its columns, so that copies of a row are on the same side. Rows of categories
    that the vocabulary lacks aren't judged.
    """
    out = F.pmod(F.xxhash64(*LEDGER_COLUMNS), F.lit(HELD_OUT)) == 0
    labelled = ledger.where("category is not null")
    best, other = _learn(labelled.where(~out), vocabulary)
    judged = labelled.where(out).join(spellings(vocabulary, "category"), bare(F.col("category")) == F.col("_bare"))
    right = F.count_if(F.col("suggested_category") == F.col("_name"))
    return (
        _suggest(judged, vocabulary, best, other)
        .groupBy(F.col("_standard").isNotNull().alias("standard_description"))
        .agg(
            F.count("*").alias("row_count"), right.alias("right_count"), (right / F.count("*")).alias("accuracy"),
            (F.count_if(F.col("_name") == F.lit(other)) / F.count("*")).alias("most_frequent_accuracy"),
        )
    )
