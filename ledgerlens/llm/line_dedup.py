"""Remove lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join with prefix filtering. A line's tokens are its shingles of
five words, put in one order over the whole corpus, rare ones first. Two lines with a Jaccard
similarity of at least 0.8 share a token among the first fifth of their tokens, so
only these meet in a join; lengths and positions rule out most pairs that do, and the rest
are verified on their full token sets.

Equal lines are counted as one before the join. Of lines that share a token, each is first compared with the
earliest and the most frequent. Most near copies are settled by that, and only what is left
meets all others, so a large group of near copies doesn't make all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bitmaps
from ledgerlens.llm import words as W
from ledgerlens.llm.keys import document_key, free_name
from ledgerlens.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A token is a hash of this many bits, so that the number of its line fits above it and one plain sort orders the tokens of many lines.
TOKEN_BITS = 54
_TOKEN = np.uint64(TOKEN_BITS)
#: Tokens are counted in this many bins, by their first bits. Shared bins only blur the order, which any fixed order may replace.
BINS = 1 << 16
_IN_BIN = np.uint64(TOKEN_BITS - 16)
#: So many texts are put together again at a time.
ROWS = 500


class Lines(NamedTuple):
    """All lines of a run of texts, which lie end to end: row and number (from 0) of each, and their ranges of `data`."""

    row: np.ndarray
    number: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def places(self, documents: np.ndarray) -> np.ndarray:
        """A hash of the place, document and number, where each line stands."""
        return W.mix(documents[self.row].view(np.uint64) ^ W.mix(self.number.astype(np.uint64)))

    def only(self, wanted: np.ndarray) -> Lines:
        """The lines for which `wanted` is true."""
        size = np.diff(self.offsets)
        return Lines(self.row[wanted], self.number[wanted], self.data[np.repeat(wanted, size)], np.append(0, np.cumsum(size[wanted])))

    def shingles(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of the shingles, repeats included, and each line's range of them.

        A line of fewer than `words` words has its whole word sequence for its one shingle, and one without words has none.
        """
        found = W.find_words(self.data, self.offsets)
        return W.shingles(W.hash_words(self.data, found), found.bounds, words)


def find_lines(texts: pa.Array) -> Iterator[Lines]:
    """The lines of these texts, some texts at a time."""
    for first, offsets, data in W.blocks(texts):
        breaks = np.flatnonzero(data == ord("\n"))
        count = np.diff(np.searchsorted(breaks, offsets)) + 1
        row = np.repeat(np.arange(len(count)), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        starts = np.empty(len(row) + 1, dtype=np.int64)
        starts[:-1][number == 0] = offsets[:-1]
        starts[:-1][number > 0] = breaks + 1
        starts[-1] = len(data)
        yield Lines(first + row, number, data, starts)


def _distinct(tokens: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct tokens in order, and their ranges."""
    tokens = (np.repeat(np.arange(len(ranges) - 1, dtype=np.uint64), np.diff(ranges)) << _TOKEN) | tokens
    # The bits above a token number so many lines; further ones are sorted by themselves.
    for first in range(0, len(ranges) - 1, 1 << (64 - TOKEN_BITS)):
        tokens[ranges[first] : ranges[min(first + (1 << (64 - TOKEN_BITS)), len(ranges) - 1)]].sort()
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = tokens[1:] != tokens[:-1]
    return tokens[new] & np.uint64((1 << TOKEN_BITS) - 1), np.append(0, np.cumsum(new))[ranges]


def _needed(size: np.ndarray, similarity: float) -> np.ndarray:
    return np.ceil(similarity * size - 1e-9).astype(np.int64)


def _order(docs: DataFrame, words: int) -> np.ndarray:
    """The place of each bin in the order of tokens: those with few tokens in all lines come first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, dtype=np.int64)
        for batch in batches:
            for lines in find_lines(batch["text"]):
                total += np.bincount((lines.shingles(words)[0] >> np.uint64(48)).view(np.int64), minlength=BINS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bin": used, "count": total[used]})

    sums = docs.select("text").mapInArrow(count, "bin long, count long").groupBy("bin").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(BINS, dtype=np.int64)
    total[sums["bin"].to_numpy()] = sums["count"].to_numpy()
    order = np.empty(BINS, dtype=np.uint64)
    order[np.argsort(total, kind="stable")] = np.arange(BINS, dtype=np.uint64)
    return order


def _distinct_lines(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """One row per distinct line: its first place `at`, copies, size and rarest tokens (64-bit integers, end to end)."""
    order = _order(docs, words)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch["document"].to_numpy()
            for found in find_lines(batch["text"]):
                shingles, ranges = found.shingles(words)
                full = np.flatnonzero(np.diff(ranges))
                if not len(full):
                    continue
                ranges = np.append(ranges[full], len(shingles))
                least = np.minimum.reduceat(shingles, ranges[:-1])
                shingles >>= np.uint64(64 - TOKEN_BITS)
                tokens, ranges = _distinct((order[shingles >> _IN_BIN] << _IN_BIN) | (shingles & np.uint64((1 << (TOKEN_BITS - 16)) - 1)), ranges)
                size = np.diff(ranges)
                # Small sets are similar to no other: one token more or less is too much.
                count = np.where(size >= similarity * (size + 1) - 1e-9, size - _needed(size, similarity) + 1, 0)
                rare = np.arange(len(tokens)) - np.repeat(ranges[:-1], size) < np.repeat(count, size)
                prefix = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, 8 * np.cumsum(count)).astype(np.int32)), pa.py_buffer(tokens[rare])])
                line = W.mix(np.add.reduceat(W.mix(tokens), ranges[:-1]) ^ least)
                row = pa.array(found.row[full])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line.view(np.int64)), batch["doc_id"].take(row), batch["document"].take(row), pa.array(found.number[full].astype(np.int32)), pa.array(found.places(documents)[full].view(np.int64)), pa.array(size.astype(np.int32)), prefix],
                    ["line", "doc_id", "document", "number", "place", "size", "prefix"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(lines, f"line long, doc_id {kind}, document long, number int, place long, size int, prefix binary")
    first = F.min(F.struct("doc_id", "document", "number", "place")).alias("at")
    return stored(found.groupBy("line").agg(first, F.count("*").alias("copies"), F.first("size").alias("size"), F.first("prefix").alias("prefix")))


def _integers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit integers of a binary column, end to end, and how many each row has."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]].view(np.uint64), np.diff(offsets).astype(np.int64) // 8


def _postings(lines: DataFrame) -> DataFrame:
    """Rare tokens that several lines share, one row per token and line, with the token's position in the line."""
    shared = bitmaps.repeated(lines.select("prefix"), lambda batch: _integers(batch["prefix"])[0])

    @F.arrow_udf("array<struct<token: long, position: int>>")
    def shared_tokens(prefixes: pa.Array) -> pa.Array:
        tokens, size = _integers(prefixes)
        position = np.arange(len(tokens)) - np.repeat(np.cumsum(size) - size, size)
        keep = bitmaps.passes(shared, tokens)
        ends = np.append(0, np.cumsum(keep))[np.append(0, np.cumsum(size))]
        kept = pa.StructArray.from_arrays([pa.array(tokens[keep].view(np.int64)), pa.array(position[keep].astype(np.int32))], ["token", "position"])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), kept)

    return stored(lines.select("at", "copies", "size", F.explode(shared_tokens("prefix")).alias("of")).select("of.token", "at", "copies", "size", "of.position"))


def _candidates(later: DataFrame, earlier: DataFrame, similarity: float) -> DataFrame:
    """Pairs of places that share a rare token and can be similar by their lengths and the token's positions."""
    a, b = F.col("a.size"), F.col("b.size")
    overlap = F.least(a - F.col("a.position"), b - F.col("b.position"))
    return (
        later.alias("a").join(earlier.alias("b"), "token")
        .where((F.col("b.at") < F.col("a.at")) & (F.least(a, b) >= similarity * F.greatest(a, b) - 1e-9))
        .where(overlap >= similarity / (1 + similarity) * (a + b) - 1e-9)
        .select(F.col("a.at.place").alias("later"), F.col("b.at.place").alias("earlier")).distinct()
    )


def _token_sets(docs: DataFrame, places: DataFrame, words: int) -> DataFrame:
    """The full token sets of the lines at these places."""
    wanted = bitmaps.bitmap(places, "place")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch["document"].to_numpy()
            for found in find_lines(batch["text"]):
                place = found.places(documents)
                keep = bitmaps.passes(wanted, place)
                if keep.any():
                    shingles, ranges = found.only(keep).shingles(words)
                    tokens, ranges = _distinct(shingles >> np.uint64(64 - TOKEN_BITS), ranges)
                    yield pa.record_batch({"place": place[keep].view(np.int64), "tokens": pa.ListArray.from_arrays(ranges.astype(np.int32), tokens.view(np.int64))})

    found = docs.select("document", "text").mapInArrow(sets, "place long, tokens array<long>")
    return stored(found.join(places, "place", "left_semi").dropDuplicates(["place"]))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Places of later lines whose Jaccard similarity with the earlier one is high enough."""
    both = pairs.join(sets.toDF("later", "a"), "later").join(sets.toDF("earlier", "b"), "earlier")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9).select(F.col("later").alias("place")).distinct()


def _near_copies(docs: DataFrame, lines: DataFrame, words: int, similarity: float) -> DataFrame:
    """Places of distinct lines that are similar to an earlier one."""
    postings = _postings(lines)
    one = F.struct("at", "size", "position")
    heads = postings.groupBy("token").agg(F.min(one).alias("first"), F.max_by(one, F.struct("copies", "at")).alias("frequent"), F.count("*").alias("count")).where("count > 1")
    heads = stored(heads)
    sets = _token_sets(docs, stored(postings.join(heads, "token", "left_semi").select("at.place").distinct()), words)
    heads = heads.select("token", F.explode(F.array_distinct(F.array("first", "frequent"))).alias("of")).select("token", "of.*")
    settled = stored(_verified(_candidates(postings, heads, similarity), sets, similarity))
    open_lines = postings.join(settled, F.col("at.place") == F.col("place"), "left_anti")
    return settled.union(_verified(_candidates(open_lines, postings, similarity), sets, similarity))


def first_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Which lines stay: columns document (a hash of id and text), lines (their numbers from 0, sorted).

    A line goes if an earlier one, by id and number, has a Jaccard similarity of at least `similarity`. Lines of fewer than
    `words` words go only if their words are equal. Lines without words are no matter of this operator and aren't listed,
    nor are documents that keep none. Null texts have no lines, null ids come first, and rows equal in id and text are one document.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("document"), F.col(text).alias("text"))
    lines = _distinct_lines(docs, words, similarity)
    near = _near_copies(docs, lines, words, similarity)
    stay = lines.join(near, F.col("at.place") == F.col("place"), "left_anti")
    return stay.groupBy("at.document").agg(F.sort_array(F.collect_list("at.number")).alias("lines"))


def line_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, its lines that hold a word, how many of them repeat earlier ones, and the numbers of the others."""
    with_word = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D][^\n]*"))
    slim = docs.select(F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("document"), F.coalesce(with_word, F.lit(0)).cast("long").alias("n_lines"))
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    joined = slim.join(first_lines(docs, doc_id, text), "document", "left")
    return joined.select("doc_id", "n_lines", (F.col("n_lines") - F.size(lines)).alias("n_removed"), lines.alias("lines"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` whose texts have lost the lines that repeat earlier ones.

    Every row stays, with an empty text if nothing is left of it; a null text stays null.
    """
    key, numbers = free_name(docs, "_document"), free_name(docs, "_lines")
    first = first_lines(docs, doc_id, text).select(F.col("document").alias(key), F.col("lines").alias(numbers))

    @F.arrow_udf("string")
    def kept(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Some rows at a time, so that a worker never holds the results of a whole batch.
        for texts, lines in columns:
            for at in range(0, len(texts), ROWS):
                yield pa.array([_keep(x.as_py(), set(y.as_py() or ())) for x, y in zip(texts[at : at + ROWS], lines[at : at + ROWS])], pa.string())

    joined = docs.withColumn(key, document_key(doc_id, text)).join(first, key, "left")
    return joined.withColumn(text, kept(text, numbers)).select(*docs.columns)


def _keep(text: str | None, lines: set[int]) -> str | None:
    """The wordless lines of a text, and those with these numbers."""
    if text is None:
        return None
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i in lines or not line.strip(" \t\r\v\f"))
