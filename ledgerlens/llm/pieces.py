"""Segment texts into the pieces of a SentencePiece vocabulary, and back.

The n most probable segmentations of a text are found on its piece lattice.
A forward Viterbi pass gives the best score from the start to every position.
These scores are the exact remaining cost of a search from the end backwards,
so that an A* search meets complete paths in order of their score.

No piece crosses the start of a word, so a text's lattice falls apart into
words, which are searched once and remembered. The best segmentations of the
text then combine those of the words that cost least to change.

The tokenizer that a vocabulary file belongs to may cut words otherwise: one with merge ranks (BPE) joins
neighbours in their order and knows no probabilities. Its own ids are therefore given beside the best ones.
Models are trained on the tokenizer's ids; the n best vary them.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm import words as W

N_BEST = 3
#: Words that a worker remembers at a time, and those of them whose n best segmentations it remembers.
REMEMBERED = 200_000
RANKED = 20_000
#: Texts are segmented in runs of about this many characters, so that new words are searched together, and ids decoded in runs of as many.
RUN_CHARS = 1 << 18
#: Longer words, and those with characters outside the vocabulary, are searched one by one.
TABLED = 40
_BASE = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = "tokenizer_ids array<int>, ids array<int>, score double, alternatives array<struct<score: double, edits: array<struct<at: int, length: int, ids: array<int>>>>>"


class Edge(NamedTuple):
    """A piece that ends at some position of a word: where it starts, its ids and its log probability."""

    start: int
    ids: tuple[int, ...]
    score: float


class Vocabulary:
    """Pieces of a `.model` file with log probabilities, and byte pieces for all other characters.

    Files of merge-ranked (BPE) vocabularies hold ranks for scores; by Zipf's law the piece of
    rank r has a probability in proportion to 1 / (r + 1).
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        names = {i: model.id_to_piece(i).replace("▁", " ") for i in ids if i not in special and not model.is_byte(i)}
        scores = {i: model.get_score(i) for i in names}
        if all(x == int(x) for x in scores.values()):
            total = math.log(sum(1 / (r + 1) for r in range(len(names))))
            scores = {i: -math.log(1 - min(x, 0.0)) - total if x > -len(ids) else -math.log(len(ids)) - total for i, x in scores.items()}
        self.pieces = {name: ((i,), scores[i]) for i, name in names.items()}
        self.longest = max(map(len, self.pieces))
        self.unknown = min(scores.values()) - 10
        self.text = [b""] * len(ids)
        for i, name in names.items():
            self.text[i] = name.encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        if any(" " in name.lstrip(" ") for name in self.pieces):
            raise ValueError("a piece of this vocabulary crosses the start of a word")
        spelled = {name: np.uint64(0) for name in self.pieces}
        with np.errstate(over="ignore"):
            for name in spelled:
                for char in name:
                    spelled[name] = (spelled[name] + np.uint64(ord(char))) * _BASE
        by_hash = sorted(spelled, key=spelled.__getitem__)
        self.hashes = np.array([spelled[name] for name in by_hash], dtype=np.uint64)
        self.hashed_ids = np.array([self.pieces[name][0][0] for name in by_hash], dtype=np.int32)
        self.hashed_scores = np.array([self.pieces[name][1] for name in by_hash])
        # Hashes with the same first bits stand together, from `slots` on and no more than `deepest` of them; -1 is none.
        bits, first, count = np.unique(self.hashes >> np.uint64(44), return_index=True, return_counts=True)
        self.slots = np.full(1 << 20, -1, dtype=np.int32)
        self.slots[bits], self.deepest = first, int(count.max())
        self.alone = [ord(c) for c in "\n\t\r" if not any(c in name for name in self.pieces if len(name) > 1)]
        self.model, self.break_ = model, chr((self.alone or [ord("\n")])[0])
        self.text_sizes = np.array([len(x) for x in self.text])
        self.text_starts, self.all_text = np.cumsum(self.text_sizes) - self.text_sizes, np.frombuffer(b"".join(self.text), dtype=np.uint8)

    def cut(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start in texts that lie end to end: only where no piece joins the neighbours.

        That is before a word's spaces, and around the characters that are in no longer piece.
        """
        space, alone = codes == ord(" "), np.isin(codes, self.alone)
        start = alone | space
        start[1:] &= alone[1:] | ~space[:-1]
        start[1:] |= alone[:-1]
        start[bounds[:-1][np.diff(bounds) > 0]] = True
        return np.flatnonzero(start)

    def lattice(self, word: str) -> tuple[list[list[Edge]], list[float]]:
        """The edges that end at each position, and the best score from the start to it."""
        edges: list[list[Edge]] = [[]]
        best = [0.0]
        get, longest = self.pieces.get, self.longest
        for end in range(1, len(word) + 1):
            here = [Edge(start, *piece) for start in range(max(0, end - longest), end) if (piece := get(word[start:end]))]
            if not here or here[-1].start != end - 1:
                here.append(Edge(end - 1, tuple(self.bytes[b] for b in word[end - 1].encode()), self.unknown))
            edges.append(here)
            best.append(max(best[e.start] + e.score for e in here))
        return edges, best

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations, best first: A* from the end to the start.

        Of paths with equal scores, up to rounding, the one nearest to the start goes on first, so that ties in long
        words don't hold each other up.
        """
        edges, best = self.lattice(word)
        number = itertools.count()
        open_paths: list[tuple[float, int, int, float, tuple]] = [(-round(best[-1], 6), len(word), next(number), 0.0, ())]
        found = []
        while open_paths and len(found) < n:
            _, at, _, done, path = heapq.heappop(open_paths)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((done, tuple(ids)))
                continue
            for e in edges[at]:
                score = done + e.score
                heapq.heappush(open_paths, (-round(best[e.start] + score, 6), e.start, next(number), score, (e.ids, path)))
        return found

    def best(self, word: str) -> tuple[bytes, float, float]:
        """The best segmentation's ids as 32-bit integers, its score, and what the second best lacks of it.

        The second best uses some piece that the best one doesn't: it is the best path through any of these.
        """
        edges, best = self.lattice(word)
        ids: list[tuple[int, ...]] = []
        after = [-math.inf] * len(word) + [0.0]
        second, at = -math.inf, len(word)
        for end in range(len(word), 0, -1):
            taken = max(edges[end], key=lambda e: best[e.start] + e.score) if end == at else None
            for e in edges[end]:
                through = after[end] + e.score
                if through > after[e.start]:
                    after[e.start] = through
                if e is not taken and best[e.start] + through > second:
                    second = best[e.start] + through
            if taken:
                ids.append(taken.ids)
                at = taken.start
        return np.array([i for piece in reversed(ids) for i in piece], dtype=np.int32).tobytes(), best[-1], best[-1] - second

    def best_of(self, words: list[str]) -> Iterator[tuple[str, tuple[bytes, float, float]]]:
        """`best` of many words, most of them searched together."""
        short = sorted((word for word in words if len(word) <= TABLED), key=len, reverse=True)
        for start in range(0, len(short), 1 << 14):
            part = short[start : start + (1 << 14)]
            found, known = self._tabled(part)
            yield from ((word, x if ok else self.best(word)) for word, x, ok in zip(part, found, known))
        yield from ((word, self.best(word)) for word in words if len(word) > TABLED)

    def _edges(self, words: list[str], lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start and size of pieces in `words`, the longest first, with the words that have one there and its number."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        begins = np.cumsum(lengths) - lengths
        reach = [int(np.searchsorted(-lengths, -size, "right")) for size in range(lengths[0] + 1)]
        columns = [codes[begins[: reach[at + 1]] + at] for at in range(lengths[0])]
        for start in range(lengths[0]):
            spelled = np.zeros(reach[start + 1], dtype=np.uint64)
            for size in range(1, min(self.longest, lengths[0] - start) + 1):
                char = columns[start + size - 1]
                spelled = (spelled[: len(char)] + char) * _BASE
                at = self.slots[spelled >> np.uint64(44)]
                word = np.flatnonzero(at >= 0)
                at, wanted = at[word], spelled[word]
                for _ in range(self.deepest - 1):
                    at = np.minimum(at + (self.hashes[at] < wanted), len(self.hashes) - 1)
                hit = self.hashes[at] == wanted
                yield start, size, word[hit], at[hit]

    def _tabled(self, words: list[str]) -> tuple[list[tuple[bytes, float, float]], np.ndarray]:
        """`best` of words in order of their length, the longest first, and whether the vocabulary has all of a word's characters."""
        count, lengths = len(words), np.array([len(word) for word in words])
        length = int(lengths[0])
        ending: list[list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]] = [[] for _ in range(length + 1)]
        singles = np.zeros(count, dtype=np.int64)
        for start, size, word, piece in self._edges(words, lengths):
            ending[start + size].append((size, word, piece, self.hashed_scores[piece]))
            if size == 1:
                singles[word] += 1
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        taken, last = np.zeros((length + 1, count), dtype=np.int64), np.zeros((length + 1, count), dtype=np.int32)
        for end in range(1, length + 1):
            # Starts go up, so of equal totals the longest last piece stays.
            for size, word, piece, score in ending[end]:
                totals = best[end - size][word] + score
                more = np.flatnonzero(totals > best[end][word])
                word = word[more]
                best[end][word], taken[end][word], last[end][word] = totals[more], size, piece[more]
        after = np.full((length + 1, count), -np.inf)
        after[lengths, np.arange(count)] = 0
        ids = np.zeros((count, length), dtype=np.int32)
        at, sizes, second = lengths.copy(), np.zeros(count, dtype=np.int64), np.full(count, -np.inf)
        for end in range(length, 0, -1):
            here = np.flatnonzero(at == end)
            sizes[here] += 1
            ids[here, length - sizes[here]] = self.hashed_ids[last[end][here]]
            at[here] -= taken[end, here]
            on_path = np.zeros(count, dtype=np.int64)
            on_path[here] = taken[end, here]
            for size, word, _, score in ending[end]:
                through = after[end][word] + score
                before = after[end - size]
                before[word] = np.maximum(before[word], through)
                through += best[end - size][word]
                through[on_path[word] == size] = -np.inf
                second[word] = np.maximum(second[word], through)
        known = singles == lengths
        total = np.where(known, best[lengths, np.arange(count)], 0)
        flat, ends = ids[np.arange(length) >= length - sizes[:, None]].tobytes(), (4 * np.cumsum(sizes)).tolist()
        cut = (flat[a:b] for a, b in zip([0, *ends], ends))
        return list(zip(cut, total.tolist(), (total - second).tolist())), known

    def tokenized(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids that the tokenizer gives each word inside a text, as 32-bit integers.

        It puts a space before every text, so the words are encoded behind a break, whose ids are cut off again.
        Words that hold no break themselves are encoded many at a time.
        """
        skipped = self.model.encode(self.break_)
        many = [word for word in words if self.break_ not in word]
        for start in range(0, len(many), 4096):
            part = many[start : start + 4096]
            lines = [self.break_ + self.break_.join(part[i : i + 32]) for i in range(0, len(part), 32)]
            found = (x[len(skipped) - 1 :] for x in self.model.encode(lines, num_threads=1))
            ids = np.fromiter(itertools.chain.from_iterable(found), dtype=np.int32)
            breaks = np.flatnonzero(ids == skipped[-1])
            if len(breaks) == len(part):
                flat, ends = ids.tobytes(), (4 * np.append(breaks[1:], len(ids))).tolist()
                yield from ((word, flat[a:b]) for word, a, b in zip(part, (4 * breaks + 4).tolist(), ends))
            else:
                yield from map(self._tokenized_alone, part)
        yield from (self._tokenized_alone(word) for word in words if self.break_ in word)

    def _tokenized_alone(self, word: str) -> tuple[str, bytes]:
        ids = self.model.encode(self.break_ + word)[len(self.model.encode(self.break_)) :]
        return word, np.array(ids, dtype=np.int32).tobytes()

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of these ids, one per range; the space before the first word is none of it."""
        sizes = self.text_sizes[ids]
        data = _gather(self.all_text, self.text_starts[ids], sizes)
        ends = np.append(0, np.cumsum(sizes))[bounds]
        keep = np.ones(len(data), dtype=bool)
        keep[ends[:-1][np.diff(ends) > 0]] = False
        ends -= np.append(0, np.cumsum(np.diff(ends) > 0))
        texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.as_py().decode("utf-8", "replace") for x in texts], pa.string())


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of `values` that begin at `starts`, end to end."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@functools.lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    """A worker reads the vocabulary once and keeps it from task to task."""
    return Vocabulary(path)


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Where the `count` smallest values are; of equal ones the first."""
    few = np.flatnonzero(values <= np.partition(values, count - 1)[count - 1]) if 0 < count < len(values) else np.arange(len(values))
    return few[np.argsort(values[few], kind="stable")[:count]]


class Remembered:
    """Ids of words, end to end."""

    def __init__(self, ids: np.ndarray = np.zeros(0, dtype=np.int32), ends: np.ndarray = np.zeros(1, dtype=np.int64)) -> None:
        self.ids, self.ends = ids, ends

    def add(self, words: list[bytes]) -> None:
        self.ids = np.append(self.ids, np.frombuffer(b"".join(words), dtype=np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) // 4 for x in words]))

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words, and where each word's begin, with the end of the last."""
        sizes = self.ends[words + 1] - self.ends[words]
        return _gather(self.ids, self.ends[words], sizes), np.append(0, np.cumsum(sizes))


class Segmenter:
    """n-best segmentation of whole texts, remembering words between them.

    Words are known by their hashes, and what is remembered of them lies in arrays, which take a fraction of the memory of objects.
    """

    def __init__(self, path: str, n: int) -> None:
        self.vocabulary, self.n = _vocabulary(path), n
        self.ranked: dict[str, list[tuple[float, list[int]]]] = {}
        #: Hashes of the known words in order, and their numbers.
        self.hashes, self.numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        #: By number: score, what the second best lacks of it, and whether the word came up again.
        self.scores, self.losses, self.again = np.zeros(0), np.zeros(0), np.zeros(0, dtype=bool)
        self.best, self.own = Remembered(), Remembered()

    def _forget(self) -> None:
        """Keep only the words that came up again since the last time."""
        keep = self.again[self.numbers]
        self.hashes, kept = self.hashes[keep], self.numbers[keep]
        self.best, self.own = Remembered(*self.best.of(kept)), Remembered(*self.own.of(kept))
        self.scores, self.losses, self.again = self.scores[kept], self.losses[kept], np.zeros(len(kept), dtype=bool)
        self.numbers = np.arange(len(kept))

    def _look_up(self, text: str, words: W.Words, hashes: np.ndarray) -> np.ndarray:
        """The number of every word of `text`. New ones are searched together."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        self.again[self.numbers[at[~new]]] = True
        if new.any():
            spelled = [text[a:b] for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
            found, own = dict(self.vocabulary.best_of(spelled)), dict(self.vocabulary.tokenized(spelled))
            ids, scores, losses = zip(*map(found.__getitem__, spelled))
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.numbers = np.insert(self.numbers, at[new], len(self.scores) + np.arange(len(spelled)))
            self.scores, self.losses = np.append(self.scores, scores), np.append(self.losses, losses)
            self.again = np.append(self.again, np.zeros(len(spelled), dtype=bool))
            self.best.add(list(ids))
            self.own.add([own[word] for word in spelled])
            at = np.searchsorted(self.hashes, distinct)
        return self.numbers[at][which]

    def segment(self, texts: list[str]) -> Iterator[tuple[bytes, float, list[tuple[float, list[tuple[int, int, list[int]]]]], bytes]]:
        """Per text the best ids (as bytes), their score, the next n - 1 segmentations as edits of the best, and the tokenizer's ids."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        if len(self.ranked) > RANKED:
            self.ranked.clear()
        joined = "".join([" " + text for text in texts if text])
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        bounds = np.append(0, np.cumsum([len(text) + 1 if text else 0 for text in texts]))
        starts = self.vocabulary.cut(codes, bounds)
        words = W.Words(starts, np.append(starts[1:], len(codes))[: len(starts)], np.searchsorted(starts, bounds))
        numbers = self._look_up(joined, words, W.hash_words(codes, words))
        (ids, begins), (own, own_begins) = self.best.of(numbers), self.own.of(numbers)
        scores, losses = self.scores[numbers], self.losses[numbers]
        for text, a, b in zip(texts, words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            score = math.fsum(scores[a:b].tolist())
            cheap = (a + np.sort(_smallest(losses[a:b], self.n - 1))).tolist()
            changes = [
                [(lost, (int(begins[i] - begins[a]), int(begins[i + 1] - begins[i]), other)) for lost, other in self._others(joined[words.starts[i] : words.ends[i]], ids[begins[i] : begins[i + 1]], numbers[i])]
                for i in cheap
            ]
            # The tokenizer takes this character for a space, so words that hold it are not cut apart as it would.
            cut = np.array(self.vocabulary.model.encode(text), dtype=np.int32) if "▁" in text else own[own_begins[a] : own_begins[b]]
            yield ids[begins[a] : begins[b]].tobytes(), score, self._alternatives(changes, score), cut.tobytes()

    def _others(self, word: str, best: np.ndarray, number: int) -> list[tuple[float, list[int]]]:
        """The word's n best segmentations but for the best one, with what they add to its score."""
        if word not in self.ranked:
            taken, top = tuple(best.tolist()), float(self.scores[number])
            self.ranked[word] = [(score - top, list(ids)) for score, ids in self.vocabulary.n_best(word, self.n) if ids != taken]
        return self.ranked[word]

    def _alternatives(self, changes: list[list[tuple[float, tuple[int, int, list[int]]]]], score: float) -> list:
        """None of the n best changes a word beyond the n - 1 that cost least to change, so the changes of these are combined."""
        choices = [[(0.0, None), *of] for of in changes]
        combined = [(sum(c[0] for c in pick), [c[1] for c in pick if c[1]]) for pick in itertools.product(*choices)]
        ranked = sorted((c for c in combined if c[1]), key=lambda c: (-c[0], c[1]))
        return [(score + lost, edits) for lost, edits in ranked[: self.n - 1]]


@functools.lru_cache(maxsize=1)
def _segmenter(path: str, n: int) -> Segmenter:
    """A worker goes on with the words that it knows from task to task."""
    return Segmenter(path, n)


def _runs(column: pa.Array) -> Iterator[list[str]]:
    run, size = [], 0
    for text in column:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def _give_back() -> None:
    """Workers live on after a task, so what Arrow holds of its batches goes back to the system, for the work that follows."""
    pa.default_memory_pool().release_unused()


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def encode(text: Column, path: str, n: int = N_BEST) -> Column:
    """The tokenizer's own ids of `text`, and its n best segmentations: ids and score of the best, and the others.

    An alternative replaces, for each of its edits, `length` ids of the best from position `at` on. Whole texts
    are segmented, white space included, and `decode` gives them back exactly. Null and empty texts have no ids.
    Repeated rows get equal results, and an empty table an empty one.
    """

    @F.arrow_udf(SCHEMA)
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = _segmenter(path, n)
        edit = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
        others = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))
        # Each run is handed on by itself, so that a worker never holds the results of a whole batch.
        for run in itertools.chain.from_iterable(map(_runs, columns)):
            found = list(segmenter.segment(run))
            scores, ranked = pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], others)
            yield pa.StructArray.from_arrays([_lists([x[3] for x in found]), _lists([x[0] for x in found]), scores, ranked], ["tokenizer_ids", "ids", "score", "alternatives"])
        _give_back()

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text that `encode` gave these ids for. Null ids give null."""

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(path)
        for column in columns:
            sizes = pc.fill_null(column.value_lengths(), 0).to_numpy()
            ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
            flat, first = column.flatten().to_numpy(), 0
            while first < len(column):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_CHARS, "right")) - 1)
                texts = vocabulary.decode(flat[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
                yield pc.if_else(column.slice(first, last - first).is_valid(), texts, None)
                first = last
        _give_back()

    return decoded(ids)
