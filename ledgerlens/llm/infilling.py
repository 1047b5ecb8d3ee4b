"""Rearrange documents so that a model learns to fill in their middle.

A document is a piece table: a list of descriptors (buffer, start, end) over bytes that never change, those of the text and
those of the three sentinels. Cutting splits a descriptor, an arrangement permutes descriptors, and the inverse
permutation restores the text. Bytes are copied once, when a text is written out, and hashes read them in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm import words as W

SENTINELS = (b"<P>", b"<S>", b"<M>")
#: Percent of texts that stay plain, and percent of the others that start with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Order of the pieces prefix, middle and suffix (0 to 2) and the sentinels P, S and M (3 to 5).
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

ARRANGED = "n long, form string, prefix_chars long, middle_chars long, text string, sha256 string"
RESTORED = "text string, sha256 string"
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class Piece(NamedTuple):
    """Bytes `start` to `end` of a buffer."""

    buffer: memoryview
    start: int
    end: int


def cut(piece: Piece, *places: int) -> list[Piece]:
    """The descriptors that a piece falls into at these places, given in order."""
    edges = (piece.start, *places, piece.end)
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def written(pieces: list[Piece]) -> str:
    return b"".join(p.buffer[p.start : p.end] for p in pieces).decode()


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces say, in hex."""
    total = hashlib.sha256()
    for p in pieces:
        total.update(p.buffer[p.start : p.end])
    return total.hexdigest()


def _sentinels() -> list[Piece]:
    return [Piece(memoryview(x), 0, len(x)) for x in SENTINELS]


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of `form`, each behind its sentinel."""
    every = [*pieces, *_sentinels()]
    return [every[i] for i in ARRANGEMENTS[form]]


def restore(text: Piece, form: str) -> list[Piece]:
    """Prefix, middle and suffix of an arranged text, in their first order."""
    order = ARRANGEMENTS[form]
    whole, places = bytes(text.buffer[text.start : text.end]), []
    for i in order[::2]:
        # The text itself holds no sentinel, so the next one found is the one that was put in.
        at = whole.index(SENTINELS[i - 3], places[-1] if places else 0)
        places += [at, at + len(SENTINELS[i - 3])]
    found = cut(text, *(text.start + at for at in places))[1:]
    return [found[order.index(i)] for i in range(3)]


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit starts, a run of A-Z and a-z or one other character, and each text's range of units."""
    letter, first = _LETTERS[data], data & 0xC0 != 0x80
    run = np.zeros(len(data), dtype=bool)
    run[1:] = letter[1:] & letter[:-1]
    run[offsets[:-1][np.diff(offsets) > 0]] = False
    starts = np.flatnonzero(first & ~run)
    return starts, np.searchsorted(starts, offsets)


def _draws(seed: int, key: int | None) -> list[int]:
    """Four numbers that depend on the seed and the row's key alone."""
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]


def _characters(piece: Piece) -> int:
    data = np.frombuffer(piece.buffer[piece.start : piece.end], dtype=np.uint8)
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def fill_in_middle(text: Column, key: Column, seed: int = 1) -> Column:
    """A struct: n (units of the whole text), form, prefix_chars, middle_chars, text (rearranged) and its sha256.

    Both cuts fall between units, any place as likely as any other. Form is `psm`, `spm`, or `plain` where the text stays as it is:
    for a share of texts, and for those that are empty or hold a sentinel. `key` is a number; equal keys
    draw alike, so repeated rows and reruns agree. Null texts count as empty, and all null keys draw alike.
    """

    @F.arrow_udf(ARRANGED)
    def arranged(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fields = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("text", pa.string()), ("sha256", pa.string())])
        for texts, keys in columns:
            rows = []
            for first, offsets, data in W.blocks(texts):
                buffer = memoryview(data)
                starts, bounds = _units(data, offsets)
                for i, key in enumerate(keys.slice(first, len(offsets) - 1).to_pylist()):
                    whole = Piece(buffer, int(offsets[i]), int(offsets[i + 1]))
                    places = np.append(starts[bounds[i] : bounds[i + 1]], offsets[i + 1])
                    rows.append(_arranged(whole, places, *_draws(seed, key)))
            yield pa.array(rows, fields)

    return arranged(text, key.cast("long"))


def _arranged(whole: Piece, places: np.ndarray, one: int, other: int, plain: int, suffix_first: int) -> tuple:
    n = len(places) - 1
    held = bytes(whole.buffer[whole.start : whole.end])
    if not held or plain % 100 >= 100 - PLAIN_PERCENT or any(x in held for x in SENTINELS):
        return n, "plain", None, None, held.decode(), digest([whole])
    low, high = sorted((one % (n + 1), other % (n + 1)))
    pieces = cut(whole, int(places[low]), int(places[high]))
    form = "spm" if suffix_first % 100 < SUFFIX_FIRST_PERCENT else "psm"
    result = arrange(pieces, form)
    return n, form, _characters(pieces[0]), _characters(pieces[1]), written(result), digest(result)


def restored(text: Column, form: Column) -> Column:
    """A struct of the first text, rebuilt from what `fill_in_middle` made of it, and its sha256."""

    @F.arrow_udf(RESTORED)
    def rebuilt(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms in columns:
            rows = []
            for of, form in zip(texts, forms.to_pylist()):
                held = of.as_buffer() if of.is_valid else b""
                whole = Piece(memoryview(held), 0, len(held) if of.is_valid else 0)
                pieces = [whole] if form not in ARRANGEMENTS else restore(whole, form)
                rows.append((written(pieces), digest(pieces)))
            yield pa.array(rows, pa.struct([("text", pa.string()), ("sha256", pa.string())]))

    return rebuilt(text, form)
