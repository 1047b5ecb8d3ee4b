"""Score texts with word-pair statistics held in a log-frequency Bloom filter.

Counts of words and neighbouring pairs are gathered over the whole training corpus and kept as levels:
level j stands for counts from 2^(j-1). A gram of level j is put into the filter j times, once with
each number up to j. To read its count, a worker asks for 1, 2, 3, ... until the answer is no. The filter is
sent to every worker, so its size has a fixed limit. If more grams come than it holds at half its bits set, the
lowest levels stay out, those of pairs first. A join with the stored counts finds them. Where only pairs seen once stay out,
training texts need no join: a pair that the filter doesn't hold was seen in that text.

The score of a text is a sum: what its single words give, and for each known pair what the pair adds to that.
So pairs can be looked up in either place, in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bitmaps
from ledgerlens.llm import words as W
from ledgerlens.session import stored

#: The largest filter, and its independent parts: each gram's bits lie in one part.
FILTER_BITS = 1 << 28
PART_BITS = 1 << 18
PROBES = 3
#: Weight of the pair's own frequency against that of the single word.
PAIR_WEIGHT = 0.1
#: Exact counts of at most so many frequent words are sent to every worker; the others are joined.
COMMON_WORDS = 1 << 18
#: The token that ends every text, and stands before its first word.
END = np.uint64(0x6C62272E07BB0142)
_COUNT_BLOCK = 8 << 20
#: Texts are scored in runs of about this many bytes: the longer, the fewer grams are looked up twice.
_SCORE_BLOCK = 2 << 20
#: A pair to join, the hashes of its words if their levels aren't told yet, and these levels.
LOW = "gram: long, word: long, before: long, word_level: byte, before_level: byte"


def _tokens(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Even 64-bit hashes of the lower-cased words of each text, each followed by END, and the texts' ranges."""
    data = W.LOWER[block.data]
    found = W.find_words(data, block.offsets)
    tokens = np.insert(W.hash_words(data, found), found.bounds[1:], END) & ~np.uint64(1)
    return tokens, found.bounds + np.arange(len(found.bounds))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Odd hashes of each token with the one before it; a text's first word follows END."""
    before = np.append(END & ~np.uint64(1), tokens[:-1])
    return W.mix(before * np.uint64(0x9FB21C651E98DF25) + tokens) | np.uint64(1)


def count_grams(texts: DataFrame) -> DataFrame:
    """gram (even: a word, odd: a pair) and count over all rows of the column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"], _COUNT_BLOCK):
                tokens, _ = _tokens(block)
                for grams in (tokens, _pairs(tokens)):
                    gram, counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch({"gram": gram.view(np.int64), "count": counts})

    return stored(texts.mapInArrow(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count")))


def _level(count: Column) -> Column:
    return F.length(F.bin(count))


def _lowest_level(sizes: dict[int, int], limit: float) -> int:
    """The lowest level from which on all sizes add up to no more than the limit."""
    level, total = max(sizes, default=0) + 1, 0
    while level > 1 and total + sizes.get(level - 1, 0) <= limit:
        level -= 1
        total += sizes.get(level, 0)
    return level


def _drawn(grams: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    """What the positions of these grams at a level are taken from."""
    return W.mix(grams + np.asarray(level, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _bit(drawn: np.ndarray, probe: int) -> np.ndarray:
    """One of the PROBES positions, within their part, that stand for grams at a level."""
    return (drawn >> np.uint64(18 * probe)) & np.uint64(PART_BITS - 1)


def _bits(grams: np.ndarray, level: int | np.ndarray) -> Iterator[np.ndarray]:
    """All positions, within their part, that stand for these grams at a level."""
    drawn = _drawn(grams, level)
    return (_bit(drawn, probe) for probe in range(PROBES))


class Filter(NamedTuple):
    """Rows of `parts` hold one bit per position. Pairs below the level `lowest` aren't in it, nor words below `lowest_word`."""

    parts: np.ndarray
    lowest: int = 1
    lowest_word: int = 1

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Each gram's level, 0 if it isn't held: membership is asked for one level after the other."""
        found = np.zeros(len(grams), dtype=np.int64)
        bits = self.parts.reshape(-1)
        first_bit = (grams >> np.uint64(40)) % np.uint64(len(self.parts)) * np.uint64(PART_BITS)
        left, level = np.arange(len(grams)), 1
        while len(left):
            drawn = _drawn(grams[left], level)
            # Most grams that aren't held fail at the first bit, so the next ones are only read for the others.
            for probe in range(PROBES):
                bit = first_bit[left] + _bit(drawn, probe)
                held = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                left, drawn = left[held], drawn[held]
            found[left] = level
            level += 1
        found[found < np.where(grams & np.uint64(1), self.lowest, self.lowest_word)] = 0
        return found


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The middle, on a log scale, of the counts that a level stands for; 0 for level 0."""
    low = 2.0 ** (levels - 1)
    return np.where(levels > 0, np.sqrt(low * (2 * low - 1)), 0.0)


def _middle(level: Column) -> Column:
    """`counts_of` for a column of levels from 1."""
    low = F.pow(F.lit(2.0), level - 1)
    return F.sqrt(low * (2 * low - 1))


def build_filter(grams: DataFrame) -> Filter:
    """The filter of the counted grams, words before pairs and whole levels from the highest down. Its size follows their number, up to FILTER_BITS."""
    level, odd = _level(F.col("count")), F.col("gram").bitwiseAND(F.lit(1))
    sizes: tuple[dict[int, int], dict[int, int]] = ({}, {})
    for x in grams.groupBy(odd.alias("odd"), level.alias("level")).count().collect():
        sizes[x["odd"]][x["level"]] = x["level"] * x["count"]
    room = math.log(2) / PROBES
    lowest_word = _lowest_level(sizes[0], FILTER_BITS * room)
    entries = sum(n for of, n in sizes[0].items() if of >= lowest_word)
    # No pair is as frequent as its words, so a pair whose word isn't held is left to the join as well.
    lowest = max(lowest_word, _lowest_level(sizes[1], FILTER_BITS * room - entries))
    entries += sum(n for of, n in sizes[1].items() if of >= lowest)
    parts = 1 << max(0, math.ceil(math.log2(max(entries, 1) / room / PART_BITS)))

    def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        gram, levels = rows["gram"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        held = np.zeros(PART_BITS, dtype=bool)
        for level in range(1, int(levels.max()) + 1):
            for bit in _bits(gram[levels >= level], level):
                held[bit] = True
        return pa.table({"part": [key[0].as_py()], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    part = F.shiftrightunsigned("gram", 40) % parts
    kept = grams.select(part.alias("part"), "gram", level.alias("level")).where(F.col("level") >= F.when(odd == 1, lowest).otherwise(lowest_word))
    filled = kept.groupBy("part").applyInArrow(fill, "part long, bits binary").toArrow()
    bits = np.zeros((parts, PART_BITS // 8), dtype=np.uint8)
    for at, row in zip(filled["part"].to_pylist(), filled["bits"].to_pylist()):
        bits[at] = np.frombuffer(row, dtype=np.uint8)
    return Filter(bits, lowest, lowest_word)


def _common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and exact counts of the most frequent words, whole levels of them."""
    level = _level(F.col("count"))
    sizes = {x["level"]: x["count"] for x in words.groupBy(level.alias("level")).count().collect()}
    rows = words.where(level >= _lowest_level(sizes, COMMON_WORDS)).toArrow()
    gram, count = rows["gram"].to_numpy().view(np.uint64), rows["count"].to_numpy()
    order = np.argsort(gram)
    return gram[order], count[order]


def _joined_pairs(low: DataFrame, grams: DataFrame, held: Filter, total: int) -> DataFrame:
    """_text and _score, what each known pair of `low` adds: pairs that the filter doesn't hold.

    A word whose level the worker could not tell is looked up first. Where only one word of a pair is
    such, the pair's own hash stands for the other: it is no word, and unlike null it spreads over all tasks.
    """
    level = _level(F.col("count")).alias("level")
    odd = F.col("gram").bitwiseAND(F.lit(1))
    words = grams.where((odd == 0) & (level < held.lowest_word)).select("gram", level)
    wanted_pairs = bitmaps.bitmap(low, "gram")

    @F.arrow_udf("boolean")
    def wanted_pair(grams: pa.Array) -> pa.Array:
        return pa.array(bitmaps.passes(wanted_pairs, grams.to_numpy().view(np.uint64)))

    pairs = grams.where((odd == 1) & (level < held.lowest)).where(wanted_pair("gram")).select("gram", level)
    told = F.col("word").isNull() & F.col("before").isNull()
    open_ = low.where(~told)
    for name in ("word", "before") if held.lowest_word > 1 else ():
        of = words.select(F.col("gram").alias("_gram"), F.col("level").alias("_level"))
        open_ = open_.join(of, F.coalesce(name, "gram") == F.col("_gram"), "left")
        open_ = open_.withColumn(f"{name}_level", F.coalesce(F.col("_level").cast("byte"), f"{name}_level")).drop("_gram", "_level")
    wanted = ("_text", "gram", "word_level", "before_level")
    known = low.where(told).select(*wanted).union(open_.select(*wanted)).join(pairs, "gram")
    word, before = _middle(F.col("word_level")), _middle(F.col("before_level"))
    follows = F.least(_middle(F.col("level")), before) / before
    return known.select("_text", F.log10(1 + PAIR_WEIGHT / (1 - PAIR_WEIGHT) * follows * total / (word + 1)).alias("_score"))


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """`docs` with a struct `model`, learning from the rows for which `training` is true.

    Tokens are the lower-cased (A-Z) words of the whole text and one end. n_tokens counts them, n_known
    those seen in training, train_tokens all training tokens. base_score is the log10 probability of the text under exact
    add-one word frequencies, score that under these mixed with pair frequencies, known to their level. A null text counts as
    empty, and repeated rows are scored each. Without training rows nothing is known and base_score is 0.
    """
    grams = count_grams(docs.where(training).select(F.col(text).alias("text")))
    words = grams.where(F.col("gram").bitwiseAND(F.lit(1)) == 0)
    seen = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    total = seen["tokens"] + seen["distinct"] + 1
    context = docs.sparkSession.sparkContext
    held = build_filter(grams)
    filter_, common = context.broadcast(held), context.broadcast(_common_words(words))

    @F.arrow_udf(f"n_tokens long, n_known long, logs double, score double, rare array<long>, low array<struct<{LOW}>>")
    def scored(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, learned in columns:
            parts = [
                _score_block(block, learned.slice(block.first, len(block.offsets) - 1).to_numpy(zero_copy_only=False), filter_.value, *common.value, total)
                for block in W.blocks(texts, _SCORE_BLOCK)
            ]
            nothing = W.Block(0, np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8))
            yield pa.concat_arrays(parts or [_score_block(nothing, np.zeros(0, dtype=bool), filter_.value, *common.value, total)])

    # Equal texts have equal scores. So a text is known by its hash from here on, and the sums of its copies are shared out among them.
    key = F.xxhash64(F.coalesce(text, F.lit("")))
    table = stored(docs.select(key.alias("_text"), scored(F.col(text), F.coalesce(training, F.lit(False))).alias("_model")))
    rare = table.select("_text", F.explode("_model.rare").alias("gram")).join(words, "gram")
    found = rare.select("_text", F.lit(1).alias("n_known"), F.log10(F.col("count") + 1).alias("logs"), F.lit(0.0).alias("score"))
    if held.lowest > 1:
        pairs = _joined_pairs(table.select("_text", F.inline("_model.low")), grams, held, total)
        found = found.union(pairs.select("_text", F.lit(0), F.lit(0.0), "_score"))
    none = F.lit(0).cast("long")
    each = table.select("_text", F.lit(1).alias("copies"), "_model.n_tokens", "_model.n_known", "_model.logs", "_model.score")
    each = each.union(found.select("_text", none, none, "n_known", "logs", "score")).groupBy("_text")
    sums = each.agg(*[F.sum(name).alias(name) for name in ("copies", "n_tokens", "n_known", "logs", "score")])
    n_tokens, n_known = ((F.col(name) / F.col("copies")).cast("long") for name in ("n_tokens", "n_known"))
    base = F.col("logs") / F.col("copies") - n_tokens * math.log10(total)
    model = F.struct(
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(seen["tokens"]).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + n_tokens * math.log10(1 - PAIR_WEIGHT) + F.col("score") / F.col("copies")).alias("score"),
    )
    kept = [name for name in docs.columns if name != "model"]
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("_text"))
    return rows.join(sums.select("_text", model.alias("model")), "_text").select("row.*", "model")


def _score_block(block: W.Block, learned: np.ndarray, filter_: Filter, common: np.ndarray, counts: np.ndarray, total: int) -> pa.StructArray:
    """Per text: tokens, common words' known tokens and log10(count + 1), what the filter's pairs add, the hashes of all rarer tokens, and the pairs to join."""
    tokens, bounds = _tokens(block)
    distinct, which = np.unique(tokens, return_inverse=True)
    at = np.minimum(np.searchsorted(common, distinct), max(len(common) - 1, 0))
    known = common[at] == distinct if len(common) else np.zeros(len(distinct), dtype=bool)
    logs = np.zeros(len(distinct))
    logs[known] = np.log10(counts[at[known]] + 1.0)

    levels = filter_.levels(distinct)
    levels[known] = np.frexp(counts[at[known]].astype(float))[1]
    word = levels[which]
    # Every text ends with END, so the last token is also the one before the first.
    before = np.roll(word, 1)
    pairs, pair = np.unique(_pairs(tokens), return_inverse=True)
    both = (word > 0) & (before > 0)
    together = np.where(both, filter_.levels(pairs)[pair], 0)
    if filter_.lowest == 2:
        together[both & (together == 0) & np.repeat(learned, np.diff(bounds))] = 1
    follows = np.minimum(counts_of(together), counts_of(before)) / np.maximum(counts_of(before), 1)
    gain = np.log10(1 + PAIR_WEIGHT / (1 - PAIR_WEIGHT) * follows * total / (counts_of(word) + 1))

    rare = ~known[which]
    low = (together == 0) & (filter_.lowest > 1) & (both | (filter_.lowest_word > 1))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), pa.array(W.per_text((~rare).astype(np.int64), bounds)), pa.array(W.per_text(logs[which], bounds)), pa.array(W.per_text(gain, bounds)),
         _chosen(rare, bounds, pa.array(tokens.view(np.int64))),
         _chosen(low, bounds, pa.StructArray.from_arrays(
             [pa.array(pairs[pair].view(np.int64)), pa.array(tokens.view(np.int64), mask=word > 0), pa.array(np.roll(tokens, 1).view(np.int64), mask=before > 0),
              pa.array(word.astype(np.int8)), pa.array(before.astype(np.int8))],
             ["gram", "word", "before", "word_level", "before_level"],
         ))],
        ["n_tokens", "n_known", "logs", "score", "rare", "low"],
    )


def _chosen(keep: np.ndarray, bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Per text, the values of its chosen tokens."""
    ends = np.append(0, np.cumsum(keep))[bounds]
    return pa.ListArray.from_arrays(ends.astype(np.int32), values.filter(pa.array(keep)))
