"""One function per named query: (spark, folder of tables) -> DataFrame.

Each binds an operator of this package to the tables `<folder>/<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import infilling, language_model, line_dedup, phrases, pieces, quality_rules, secrets, simhash, site_quality, source_mix, token_counts, vector_copies, vector_search

#: File of the TOKENIZER_DIR folder that token counts and segmentation use.
VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = source_mix.mix_sources(_documents(spark, folder, "doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source")


def piece_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's best segmentation into vocabulary pieces with the runners-up, and whether decoding gives it back."""
    docs = _documents(spark, folder, "doc_id", "text")
    return segmented(docs)


def segmented(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens and tokenizer_ids, as the tokenizer cuts the texts of `docs`, and ids, score, alternatives and round_trip of the best segmentation."""
    path = vocabulary_path()
    coded = docs.select("doc_id", "text", pieces.encode(F.col("text"), path).alias("coded"))
    same = pieces.decode(F.col("coded.ids"), path) == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("coded.tokenizer_ids").cast("long").alias("n_tokens"), "coded.tokenizer_ids", "coded.ids", "coded.score", "coded.alternatives", same.alias("round_trip"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, the rules that it breaks, and the verdicts of the base rules and of all."""
    ledger = quality_rules.ledger(_documents(spark, folder, "doc_id", "text"))
    return ledger.select(
        "doc_id",
        *[f"quality.{name}" for name in quality_rules.MEASURES[:5]],
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "quality.failed",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of TOKEN_LIMIT tokens."""
    docs = _documents(spark, folder, "doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.count_tokens(F.col("text"), vocabulary_path()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_documents(spark, folder, "doc_id", "text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secrets.scan_secrets(_documents(spark, folder, "doc_id", "text"))
    return found.select(
        "doc_id",
        "secrets.n_assign",
        "secrets.n_access",
        "secrets.n_hex",
        F.sha2(secrets.spans_text(secrets.KINDS[:3]), 256).alias("base_sha256"),
        secrets.spans_text().alias("spans"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat no earlier line, exactly or nearly, and how many do."""
    return line_dedup.line_report(_documents(spark, folder, "doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return vector_search.search(vector_search.build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model that one document in seven has no part in."""
    docs = _documents(spark, folder, "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = language_model.score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "model.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, from its text, its source, and that source's pages in its language."""
    docs = _documents(spark, folder, "doc_id", "text", "source", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return site_quality.score_quality(docs, labels, F.col("source"), F.col("lang"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every vector has among those of its label, and which one stands for them."""
    return vector_copies.near_copies(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and proof that the first text can be rebuilt."""
    docs = _documents(spark, folder, "doc_id", "text")
    made = docs.select("doc_id", infilling.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    back = infilling.restored(F.col("made.text"), F.col("made.form"))
    return made.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars", F.col("made.sha256").alias("output_sha256"), back["sha256"].alias("restored_sha256")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most, by their counts over all documents."""
    return phrases.collocations(phrases.frequent_phrases(_documents(spark, folder, "text", "lang")))
