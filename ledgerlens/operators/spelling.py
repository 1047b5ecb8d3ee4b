"""Find the standard description that a misspelled one was meant to be.

Comparing every description with every standard one would cost their product. Instead, each standard description is cut into
one part more than the edits allowed. Some part is then free of edits, and stands in the misspelled text, moved by no more places than
there are edits. So both sides meet in an equi-join on such parts, and only pairs that do are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _part(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and end of one of the parts of a text of this length."""
    return F.floor(length * number / parts).cast("int"), F.floor(length * (number + 1) / parts).cast("int")


def match_descriptions(ledger: DataFrame, vocabulary: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """description, standard_description, category, edits and transactions of every misspelled description.

    An edit inserts, deletes or replaces one character; case and spaces count. A description is listed if it is no standard one and at
    most `max_edits` edits from one. The nearest is taken, of equally near ones the first by code point. The ledger is reduced to its
    distinct descriptions first, so a very frequent one is looked up once.
    """
    parts = max_edits + 1
    counted = ledger.where("description is not null").groupBy("description").agg(F.count("*").alias("transactions"))
    standard = vocabulary.select(F.col("description").alias("standard_description"), "category").withColumn("length", F.length("standard_description"))
    unknown = counted.join(standard, F.col("description") == F.col("standard_description"), "left_anti")

    number = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    start, end = _part(F.col("length"), F.col("part"), parts)
    keys = standard.select("*", number).withColumn("piece", F.col("standard_description").substr(start + 1, end - start))

    # Where each part of a standard description of any near length may stand in the text.
    size = F.length("description")
    length = F.explode(F.sequence(F.greatest(F.lit(0), size - max_edits), size + max_edits)).alias("length")
    moved = F.explode(F.sequence(F.greatest(F.lit(-max_edits), -start), F.lit(max_edits))).alias("moved")
    texts = unknown.select("description", "transactions", length).select("*", number).select("*", start.alias("start"), (end - start).alias("size"), moved)
    fits = F.col("start") + F.col("moved") + F.col("size") <= size
    pieces = texts.where(fits).withColumn("piece", F.col("description").substr(F.col("start") + F.col("moved") + 1, F.col("size")))

    # A text has dozens of pieces, so they go straight into the join. Pairs that meet in several of them do no harm to a minimum.
    met = pieces.select("description", "transactions", "length", "part", "piece").join(keys, ["length", "part", "piece"])
    edits = F.levenshtein("description", "standard_description", max_edits)
    nearest = F.min(F.struct("edits", "standard_description", "category")).alias("to")
    best = met.withColumn("edits", edits).where("edits >= 0").groupBy("description", "transactions").agg(nearest)
    return best.select("description", "to.standard_description", "to.category", "to.edits", "transactions")
