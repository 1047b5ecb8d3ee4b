"""Frequent phrases and collocations by dynamic itemset counting.

The corpus is dealt into a few shards that are scanned in turn, round after round. Single words are counted
from the first shard on. As soon as both parts of a longer phrase (all but its last word, and all but its first) have reached
the threshold, that phrase is counted too, starting with the next shard. So phrases of all
lengths are counted side by side. Each is done once it has seen every shard once, and most phrases are never counted at all.

Workers learn from a table of slots since when a phrase has been frequent. Phrases may share a slot. Some are then counted
for nothing, none is missed. So the table's size has a fixed limit, which decides only how much is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import words as W
from ledgerlens.session import discard, stored

MIN_COUNT = 30
MAX_WORDS = 4
SHARDS = 3
TOP = 2000
#: A phrase gives way to a longer one around it that has at least this percentage of its count.
ABSORBED = 80
#: Slots for each word that is frequent in the first shard, and the limits of their number.
SLOTS_PER_WORD, FEWEST_SLOTS, MOST_SLOTS = 128, 1 << 16, 1 << 28
NEVER = 255

_BLOCK = 8 << 20
_LATELY = 1 << 20
_STEP = np.uint64(0x9FB21C651E98DF25)
#: Lower case, with all marks that end a piece turned into line feeds.
_FOLD = W.LOWER.copy()
_FOLD[[ord(c) for c in ".,;:!?\v\f\r"]] = ord("\n")


class Phrases(NamedTuple):
    """All phrases of one length: the word at which each starts, its hash, and the step from which it is counted."""

    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray


def _languages(column: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    coded = column.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()], dtype=np.uint64)
    return hashes[coded.indices.to_numpy()]


def _since(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return slots[hashes & np.uint64(len(slots) - 1)]


def find_phrases(data: np.ndarray, found: W.Words, languages: np.ndarray, slots: np.ndarray, longest: int) -> Iterator[Phrases]:
    """The phrases that may be frequent by their parts: single words first, then longer ones up to `longest` words."""
    counts = np.diff(found.bounds)
    piece = np.searchsorted(np.flatnonzero(data == ord("\n")), found.starts) + np.repeat(np.arange(len(counts)), counts)
    words = W.mix(W.hash_words(data, found) ^ np.repeat(languages, counts))
    phrases = Phrases(np.arange(len(words)), words, np.zeros(len(words), dtype=np.uint8))
    yield phrases
    for length in range(2, longest + 1):
        since = _since(slots, phrases.hashes)
        # Of two neighbouring phrases that both are frequent, the second adds one word to the first.
        pair = (since[:-1] != NEVER) & (since[1:] != NEVER) & (np.diff(phrases.first) == 1)
        at = np.flatnonzero(pair)
        first = phrases.first[at]
        same = piece[first] == piece[first + length - 1]
        at, first = at[same], first[same]
        hashes = W.mix(phrases.hashes[at] * _STEP + words[first + length - 1] + np.uint64(length))
        # A part that only shares a slot may seem frequent before it is counted itself.
        known = np.maximum(since, phrases.start)
        phrases = Phrases(first, hashes, np.maximum(known[at], known[at + 1]))
        yield phrases


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, W.Words, np.ndarray]]:
    """Per run of texts: its first row, folded bytes, words, and languages."""
    languages = _languages(batch["lang"])
    for first, offsets, data in W.blocks(batch["text"], _BLOCK):
        data = _FOLD[data]
        yield first, data, W.find_words(data, offsets), languages[first : first + len(offsets) - 1]


def _count(shard: DataFrame, slots: Broadcast | None, step: int, shards: int, longest: int) -> DataFrame:
    """How often the phrases occur here whose turn it is. Length 0 stands for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = slots.value if slots else np.full(1, NEVER, dtype=np.uint8)
        for batch in batches:
            for _, data, found, languages in _blocks(batch):
                if step < shards:
                    of, at = np.unique(languages, return_inverse=True)
                    yield _counted(of, 0, 0, np.bincount(at, np.diff(found.bounds), len(of)).astype(np.int64))
                for length, phrases in enumerate(find_phrases(data, found, languages, known, longest), 1):
                    for start in range(max(0, step - shards + 1), step + 1 if length > 1 else 1):
                        due = phrases.hashes[phrases.start == start]
                        if len(due):
                            of, counts = np.unique(due, return_counts=True)
                            yield _counted(of, length, start, counts)

    return shard.mapInArrow(count, "phrase long, length byte, start short, count long")


def _counted(phrases: np.ndarray, length: int, start: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({
        "phrase": phrases.view(np.int64), "length": np.full(len(phrases), length, dtype=np.int8),
        "start": np.full(len(phrases), start, dtype=np.int16), "count": counts,
    })


def _take_slots(slots: np.ndarray, phrases: DataFrame, start: int) -> None:
    """Note that longer phrases around these are counted from step `start` on."""
    slot = F.col("phrase").bitwiseAND(F.lit(len(slots) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    rows = phrases.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    set_ = np.unpackbits(rows["bits"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(set_)
    found = rows["at"].to_numpy()[row] * 64 + bit
    slots[found] = np.minimum(slots[found], start)


def _named(docs: DataFrame, slots: Broadcast, longest: int) -> DataFrame:
    """The language and words of all phrases here that have a slot."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Phrases named lately, so that the next texts don't repeat them.
        lately = np.zeros(_LATELY, dtype=np.uint64)
        for batch in batches:
            for row, data, found, languages in _blocks(batch):
                text = data.tobytes()
                of, at = np.unique(languages, return_index=True)
                yield _names(of, batch["lang"].take(pa.array(row + at)), [b""] * len(of))
                for length, phrases in enumerate(find_phrases(data, found, languages, slots.value[0], longest), 1):
                    place = phrases.hashes & np.uint64(_LATELY - 1)
                    new = np.flatnonzero((_since(slots.value[1], phrases.hashes) != NEVER) & (lately[place] != phrases.hashes))
                    lately[place[new]] = phrases.hashes[new]
                    hashes, at = np.unique(phrases.hashes[new], return_index=True)
                    first = phrases.first[new[at]]
                    spans = zip(found.starts[first].tolist(), found.ends[first + length - 1].tolist())
                    texts = row + np.searchsorted(found.bounds, first, "right") - 1
                    yield _names(hashes, batch["lang"].take(pa.array(texts)), [b" ".join(text[a:b].split()) for a, b in spans])

    return docs.mapInArrow(name, "phrase long, lang string, words string")


def _names(phrases: np.ndarray, lang: pa.Array, words: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), lang, pa.array(words, pa.binary()).cast(pa.string())], ["phrase", "lang", "words"])


def _with_names(counts: DataFrame, dealt: DataFrame, slots: np.ndarray, shards: int, longest: int) -> DataFrame:
    """The counted phrases with language and words. Nearly all are found in the first shard, and later ones are asked for the rest."""
    context, named = dealt.sparkSession.sparkContext, None
    for shard in range(shards):
        wanted = np.full(len(slots), NEVER, dtype=np.uint8)
        _take_slots(wanted, counts, 0)
        sent = context.broadcast((slots, wanted))
        names = _named(dealt.where(F.col("shard") == shard).select("lang", "text"), sent, longest)
        found = stored(counts.join(names, "phrase").dropDuplicates(["phrase"]).select("phrase", "lang", "words", "length", "count"))
        named = found if named is None else named.union(found)
        counts = stored(counts.join(found, "phrase", "left_anti"))
        sent.unpersist()
        if counts.isEmpty():
            break
    return named.select("lang", F.col("words").alias("phrase"), "length", "count")


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS) -> DataFrame:
    """lang, phrase, length (words) and count of all phrases of up to `max_words` words that occur at least `min_count` times.

    A-Z are lower-cased. Phrases don't cross any of `.,;:!?` or a line break, and their words, runs of other
    characters than space and tab, are joined by one space. Everything is counted per language, null being `und`. The phrase of no
    words counts all words of its language. Overlapping occurrences and repeated rows all count; null and
    empty texts have no words. Phrases are told apart by 64-bit hashes.
    """
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    dealt = stored(rows.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int")), "shard")
    context = docs.sparkSession.sparkContext
    slots: np.ndarray | None = None
    sent: Broadcast | None = None
    totals: DataFrame | None = None
    done: list[DataFrame] = []
    step, last = 0, shards
    while step < last:
        found = _count(dealt.where(F.col("shard") == step % shards).select("lang", "text"), sent, step, shards, max_words)
        found = found.withColumn("before", F.lit(0).cast("long"))
        if totals is not None:
            found = found.union(totals.select("phrase", "length", "start", "count", F.col("count").alias("before")))
        merged = stored(found.groupBy("phrase").agg(F.first("length").alias("length"), F.first("start").alias("start"), F.sum("count").alias("count"), F.sum("before").alias("before")))
        if totals is not None:
            discard(totals)
        risen = merged.where((F.col("count") >= min_count) & (F.col("before") < min_count))
        if slots is None:
            wanted = max(FEWEST_SLOTS, min(MOST_SLOTS, SLOTS_PER_WORD * risen.count()))
            slots = np.full(1 << (wanted - 1).bit_length(), NEVER, dtype=np.uint8)
        _take_slots(slots, risen, step + 1)
        if sent:
            sent.unpersist()
        sent = context.broadcast(slots)
        if not risen.where(F.col("length").between(1, max_words - 1)).isEmpty():
            last = max(last, step + 1 + shards)
        # Phrases that have seen all shards leave the running totals.
        ended = F.col("start") + shards - 1 <= step
        done.append(stored(merged.where(ended & (F.col("count") >= min_count)).select("phrase", "length", "count")))
        totals = merged.where(~ended)
        step += 1
    counts = done[0]
    for more in done[1:]:
        counts = counts.union(more)
    return _with_names(counts, dealt, slots, shards, max_words)


def collocations(phrases: DataFrame, top: int = TOP, absorbed: int = ABSORBED) -> DataFrame:
    """The phrases of several words whose words belong together most, from the result of `frequent_phrases`.

    Each phrase is cut in two where its score, 2,000,000 * a / (l + r) rounded down, is lowest: a is its count, l and r those of its
    parts; of equal cuts the first is taken. Phrases inside a longer one that has `absorbed` percent of their count are left out.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score for the first `top` of each
    language by score, count and the phrase's bytes. Languages without such a phrase have no rows.
    """
    whole = phrases.where("length >= 2").select("lang", "phrase", "length", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start: Column, length: Column) -> Column:
        return F.concat_ws(" ", F.slice("words", start, length))

    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")
    cuts = whole.select("lang", "phrase", "a", "words", "length", cut)
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    score = F.call_function("div", wide["a"] * F.lit(2_000_000).cast("decimal(7,0)"), wide["l"] + wide["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("cut"))

    inside = whole.where("length > 2").select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inside = inside.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    around = inside.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    covers = F.col("around").cast("decimal(19,0)") * 100 >= F.col("cut.a").cast("decimal(19,0)") * absorbed
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covers, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.a").desc(), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    all_words = phrases.where("length = 0").select("lang", F.col("count").alias("n"))
    return best.join(all_words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
