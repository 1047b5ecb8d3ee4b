from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import language_model, source_mix
from tests.llm.rows import prose


def test_the_mix_holds_whole_documents_only(spark):
    rows = [(i, prose(i, 50 + 40 * i), f"s{i % 3}") for i in range(24)] + [(90, None, "s1"), (91, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    texts = {i: text for i, text, _ in rows}
    assert mixed and all(x.text == texts[x.doc_id] for x in mixed)
    targets = {x.source: x.target for x in source_mix.mix_sources(docs).select("source", "mix.target").distinct().collect()}
    for source in ("s0", "s1", "s2"):
        longest = max(len(text.split()) for _, text, of in rows if of == source and text)
        assert abs(sum(len(x.text.split()) for x in mixed if x.source == source) - targets[source]) <= longest / 2 + 1


def test_stages_hand_on_the_columns_of_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, prose(i % 30, 80), "en", f"s{i % 3}", 1) for i in range(45)] + [(90, None, None, None, None), (91, "too short", "en", None, 9)]
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    quality = corpus_pipeline.quality(spark, docs, str(tmp_path))
    assert {x.doc_id for x in quality.collect()} == set(range(45))
    assert quality.columns == docs.columns
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {x.doc_id for x in final.collect()} <= set(range(30)) and final.where("not round_trip").count() == 0


def test_stages_keep_columns_whatever_their_names(spark):
    names = ("quality", "mix", "_document", "_lines", "_plan", "_words", "_text", "row")
    rows = [(i, prose(i % 20, 80), f"s{i % 3}", *(f"{name}{i}" for name in names)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in names))
    for stage in (corpus_pipeline.quality, corpus_pipeline.lines, corpus_pipeline.near_copies, corpus_pipeline.mix):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(x[name] == f"{name}{x.doc_id}" for x in found for name in names)
    scored = language_model.score_texts(docs, F.lit(True))
    assert scored.columns == [*docs.columns, "model"] and all(x[name] == f"{name}{x.doc_id}" for x in scored.collect() for name in names)
