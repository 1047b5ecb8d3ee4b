from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from ledgerlens.llm import language_model, pieces, site_quality, vector_search
from tests.llm.rows import SCHEMA, documents, prose


def all_paths(vocabulary: pieces.Vocabulary, word: str) -> list[tuple[float, tuple[int, ...]]]:
    if not word:
        return [(0.0, ())]
    found = []
    for end in range(1, len(word) + 1):
        piece = vocabulary.pieces.get(word[:end])
        if not piece and end == 1:
            piece = (tuple(vocabulary.bytes[b] for b in word[0].encode()), vocabulary.unknown)
        if piece:
            found += [(score + piece[1], piece[0] + ids) for score, ids in all_paths(vocabulary, word[end:])]
    return found


def test_segmentations_are_the_n_best_of_all(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.Vocabulary(path)
    for text in ("the rivers", "of 市場 x", "aaa aaa", "\nnorth😀"):
        best, others = None, None
        [(ids, score, others, _)] = pieces.Segmenter(path, 4).segment([text])
        best = tuple(np.frombuffer(ids, dtype=np.int32).tolist())
        built = [(score, best)]
        for s, edits in others:
            changed = list(best)
            for at, length, new in sorted(edits, reverse=True):
                changed[at : at + length] = new
            built.append((s, tuple(changed)))
        every = sorted(all_paths(vocabulary, " " + text), reverse=True)
        assert np.allclose([s for s, _ in built], [s for s, _ in every[:4]])
        scores = dict((ids, s) for s, ids in every)
        assert len({ids for _, ids in built}) == 4 and all(abs(scores[ids] - s) < 1e-6 for s, ids in built)


def test_decoding_gives_texts_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame(documents() + [(70, " ▁ lead\t😀  two\n\n ", None, None, None)], SCHEMA)
    back = docs.select("text", pieces.encode(docs.text, path).alias("c")).select("text", "c.ids", pieces.decode(F.col("c.ids"), path).alias("back"))
    for text, ids, decoded in back.collect():
        assert decoded == (text or "") and (ids == []) == (not text)


def test_the_tokenizers_own_ids_are_those_of_its_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["\n", " ", "a\nthe  end \n\n\tx", "▁ b▁▁c", "<s> </s> <unk> <0x0A>", "é😀 ﬁ\u00a0x\r\n", "x" * 5000, "   lead", "trail   ", "\0 a"]
    rows = documents() + [(100 + i, text, None, None, None) for i, text in enumerate(odd + [prose(i, 300) for i in range(20)])]
    docs = spark.createDataFrame(rows + rows[-2:], SCHEMA)
    got = docs.select("text", pieces.encode(docs.text, path).alias("c")).select("text", "c.tokenizer_ids").collect()
    assert len(got) == len(rows) + 2
    for text, ids in got:
        assert ids == library.encode(text or ""), text
    assert docs.limit(0).select(pieces.encode(docs.text, path)).count() == 0


def test_many_words_at_once_match_one_at_a_time():
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = sorted({" " + w for w in prose(1, 800).split()} | {"é😀", " " * 5, "x" * 60})
    for word, (ids, score, lost) in vocabulary.best_of(words):
        own = vocabulary.best(word)
        assert ids == own[0] and math.isclose(score, own[1]) and (lost == own[2] or math.isclose(lost, own[2], abs_tol=1e-9))


def test_results_are_handed_on_before_a_batch_ends(monkeypatch):
    monkeypatch.setattr(pieces, "RUN_CHARS", 1000)
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda function: lambda column: function)
    function = pieces.encode(None, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    made = [len(part) for part in function(iter([pa.array([prose(i, 300) for i in range(5)])]))]
    assert made == [1] * 5


def test_decoding_a_large_batch_takes_little_memory(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda function: lambda column: function)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = np.array(pieces._vocabulary(path).model.encode(prose(5, 2000)), dtype=np.int32)
    rows = pa.array([ids] * (1_000_000 // len(ids)), pa.list_(pa.int32()))
    tracemalloc.start()
    assert sum(len(part) for part in pieces.decode(None, path)(iter([rows]))) == len(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_words_that_recur_stay_known(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(pieces, "REMEMBERED", 300)
    texts = ["again and again " + prose(i, 200) for i in range(8)]
    kept = pieces.Segmenter(path, 3)
    searched = []
    best_of = pieces.Vocabulary.best_of
    monkeypatch.setattr(pieces.Vocabulary, "best_of", lambda self, words: searched.extend(words) or best_of(self, words))
    for text in texts:
        found = list(kept.segment([text]))
        before = len(searched)
        assert found == list(pieces.Segmenter(path, 3).segment([text]))
        del searched[before:]
    assert searched.count(" again") == 1


def test_neighbours_are_nearly_all_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 16)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(900, 12)) * draw.uniform(0.5, 2, size=(900, 1))
    vectors[100:400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] + [1.0] * 11), (9004, [1.0, 2.0]), (9020, []), (20, rows[20][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    index = vector_search.build_index(table, nearest=10, shard_rows=250)
    got = vector_search.search(index, table.where("vec_id % 20 = 0"), nearest=10).collect()
    found: dict[int, list] = {}
    for x in sorted(got, key=lambda x: (x.query_id, x.rank)):
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    assert sorted(found) == list(range(0, 900, 20))
    hits = 0
    for q, near in found.items():
        scores = vectors @ vectors[q]
        want = sorted((i for i in range(900) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        assert len(near) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in near)
        hits += len({i for i, _ in near} & set(want))
    assert hits >= 0.95 * 10 * len(found)
    assert vector_search.search(vector_search.build_index(table.limit(0)), table.limit(0)).count() == 0


def test_a_full_shard_finds_nine_in_ten_of_the_nearest():
    draw = np.random.default_rng(11)
    vectors = draw.normal(size=(vector_search.SHARD_ROWS, 32)) * draw.uniform(0.5, 2, size=(vector_search.SHARD_ROWS, 1))
    graph = vector_search.Graph.build(vectors)
    queries = vectors[::64]
    want = np.argsort(-(queries @ vectors.T), axis=1)[:, : vector_search.NEAREST]
    hits = sum(len(set(graph.nearest(q, vector_search.NEAREST, width=256)) & set(w.tolist())) for q, w in zip(queries, want))
    assert hits >= 0.9 * want.size


def test_full_neighbours_choose_anew_together(monkeypatch):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(90, 6)) * draw.uniform(0.5, 2, size=(90, 1))
    graph = vector_search.Graph(vectors, [np.full((90, 8), -1, dtype=np.int32)], 0)
    links = graph.neighbours[0]
    for node in range(0, 12):
        links[node, : 8 - node % 3] = 20 + draw.permutation(60)[: 8 - node % 3]
    before = links.copy()
    calls = []
    spread = graph._diverse
    monkeypatch.setattr(graph, "_diverse", lambda *a: calls.append(a) or spread(*a))
    graph._link(np.arange(12), 85, 0)
    assert len(calls) == 1
    inner = graph.points.astype(float) @ graph.points.astype(float).T
    for node in range(12):
        near = [x for x in before[node] if x >= 0] + [85]
        if len(near) > 8:
            near.sort(key=lambda x: -inner[node, x])
            chosen = []
            for x in near:
                if all(inner[x, c] <= inner[node, x] for c in chosen):
                    chosen.append(x)
            near = (chosen + [x for x in near if x not in chosen])[:8]
        assert links[node].tolist() == near + [-1] * (8 - len(near))
    assert (links[12:] == before[12:]).all()


def test_a_shard_and_its_queries_share_one_shuffle(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    found = vector_search.search(vector_search.build_index(table, shard_rows=10), table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    visit = plan[plan.index("FlatMapGroupsInArrow") :].splitlines()[1:4]
    assert sum("Sort [" in line for line in visit) == 1 and "Exchange hashpartitioning" in "".join(visit)


def test_base_scores_are_exact_and_the_model_learns(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 40)
    rows = [(i, prose(i % 30, 120), "s", None, None) for i in range(120)] + documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    training = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    got = language_model.score_texts(docs, training).select("doc_id", "text", "model.*").collect()
    assert len(got) == len(rows)
    tokens = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    counts = Counter(t for i, text, *_ in rows if i is None or i % 4 != 1 for t in tokens(text))
    total = sum(counts.values())
    for x in got:
        own = tokens(x.text)
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(x.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-9)
        assert x.score <= 0
    held = [x for x in got if x.doc_id is not None and x.doc_id % 4 == 1 and x.n_tokens > 100]
    assert sum(x.score for x in held) > sum(x.base_score for x in held)
    assert {x.model.base_score for x in language_model.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_pairs_beyond_the_filter_are_joined(spark, monkeypatch):
    rows = [(i, prose(i % 40, 120), "s", None, None) for i in range(120)] + documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    training = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    tokens = lambda text: [None] + [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    learned = [tokens(text) for i, text, *_ in rows if i is None or i % 4 != 1]
    words, pairs = Counter(t for x in learned for t in x[1:]), Counter(p for x in learned for p in zip(x, x[1:]))
    total = sum(words.values()) + len(words) + 1
    middle = lambda count: float(language_model.counts_of(np.array([count.bit_length()]))[0])

    def expected(text: str | None) -> float:
        own, score = tokens(text), 0.0
        for before, word in zip(own, own[1:]):
            follows = min(middle(pairs[before, word]), middle(words[before])) / max(middle(words[before]), 1)
            score += math.log10(0.9 * (words[word] + 1) / total) + math.log10(1 + follows * total / 9 / (middle(words[word]) + 1))
        return score

    for common, bits in ((40, 1 << 10), (1 << 18, 1 << 10), (5, 1 << 13)):
        monkeypatch.setattr(language_model, "COMMON_WORDS", common)
        monkeypatch.setattr(language_model, "FILTER_BITS", bits)
        for x in language_model.score_texts(docs, training).select("text", "model.score").collect():
            assert math.isclose(x.score, expected(x.text), rel_tol=1e-4)


def test_a_pair_seen_once_counts_for_more_than_none(spark):
    rows = [(i, f"{a} {b}") for i, (a, b) in enumerate(zip("abcdefgh", "stuvwxyz"))]
    held = [(100, "a s"), (101, "a t")]
    docs = spark.createDataFrame(rows + held, "doc_id long, text string")
    score = {x.doc_id: x.model.score for x in language_model.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 0.1


def test_filter_reads_back_every_level():
    grams = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64))
    levels = np.arange(len(grams)) % 9 + 1
    parts = np.zeros((2, language_model.PART_BITS), dtype=np.uint8)
    for level in range(1, 10):
        chosen = grams[levels >= level]
        for bit in language_model._bits(chosen, level):
            parts[(chosen >> np.uint64(40)) % np.uint64(2), bit] = 1
    read = language_model.Filter(np.packbits(parts, axis=1, bitorder="little")).levels(grams)
    assert (read >= levels).all() and (read == levels).mean() > 0.98


def test_grams_that_fail_at_one_bit_are_read_no_further(monkeypatch):
    read = []
    bit = language_model._bit
    monkeypatch.setattr(language_model, "_bit", lambda drawn, probe: read.append(len(drawn)) or bit(drawn, probe))
    empty = language_model.Filter(np.zeros((2, language_model.PART_BITS // 8), dtype=np.uint8))
    assert not empty.levels(np.arange(1000, dtype=np.uint64)).any()
    assert sum(read) == 1000


def test_quality_learns_from_one_row_per_labelled_id(spark, monkeypatch):
    learned, fit = [], site_quality.fit
    monkeypatch.setattr(site_quality, "fit", lambda table, good: learned.append(len(table)) or fit(table, good))
    rows = [(i, prose(i, 40), "h", "p") for i in range(20)] + [(3, prose(100 + i, 40), "h", "p") for i in range(50)] + [(4, None, "h", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    assert site_quality.score_quality(docs, labels, F.col("host"), F.col("path")).count() == len(rows)
    assert learned == [10]


def test_quality_on_held_out_labels(spark):
    good = [(i, prose(i, 150), f"h{i % 4}", None, None) for i in range(200)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i, 90).split()), f"h{i % 4}", None, None) for i in range(60)]
    docs = spark.createDataFrame(good + bad + documents(), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in good + bad if i % 2] + [(None, 1), (2, None)], "doc_id long, quality int")
    scored = site_quality.score_quality(docs, labels, F.col("source"), F.col("mix")).collect()
    assert len(scored) == 260 + len(documents()) and all(0 <= x.quality <= 1 for x in scored)
    kept = {x.doc_id: x.kept for x in scored}
    assert all(kept[i] for i in range(20, 200, 2)) and not any(kept[1000 + i] for i in range(0, 60, 2))
    assert site_quality.score_quality(docs.limit(0), labels.limit(0), F.col("source"), F.col("mix")).count() == 0
