"""Words of whole texts as NumPy arrays, for operators that run inside Arrow tasks.

A word is a run of bytes other than space and \\t..\\r. UTF-8 never uses these
byte values inside a character, so texts are cut without decoding them. Many
texts are handled at a time: an Arrow string column is one buffer of bytes, and
each step below is one NumPy call over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Texts are handled in runs of about this many bytes, to bound a task's memory.
BLOCK_BYTES = 1 << 19
#: Longer words are hashed one by one.
LONG_WORD = 1024
_SPAN = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SHINGLE = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(16)], dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(_SPAN + LONG_WORD + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Block(NamedTuple):
    """Some whole texts: row `first + i` is `data[offsets[i]:offsets[i + 1]]`."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words, and per text the range of its words: `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole texts of about `size` bytes. Null counts as empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie end to end in `data`; a text's edge always ends a word."""
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes modulo 2^64, mixed.

    Running sums give the polynomial of every word of a span at once; the power
    at which a word starts is divided out.
    """
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        upto = int(np.searchsorted(words.starts, low + _SPAN, "left"))
        part = data[low : min(words.ends[upto - 1], low + _SPAN + LONG_WORD)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(part)], out=sums[1:])
        starts = words.starts[at:upto] - low
        ends = np.minimum(words.ends[at:upto] - low, len(part))
        out[at:upto] = (sums[ends] - sums[starts]) * _INVERSES[starts]
        at = upto
    for i in np.flatnonzero(words.ends - words.starts > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[words.starts[i] : words.ends[i]].tobytes())
    return mix(out)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words per text, and each text's range of them.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    counts = np.diff(bounds)
    total = hashes * _SHINGLE[0]
    for k in range(1, min(size, len(hashes))):
        total[:-k] += hashes[k:] * _SHINGLE[k]
    short = (counts > 0) & (counts < size)
    first, words = bounds[:-1][short], counts[short]
    total[first] = hashes[first] * _SHINGLE[0]
    for k in range(1, size - 1):
        more = words > k
        total[first[more]] += hashes[first[more] + k] * _SHINGLE[k]
    per_text = np.where(short, 1, np.maximum(counts - size + 1, 0))
    ranges = np.append(0, np.cumsum(per_text))
    return mix(total[np.repeat(bounds[:-1] - ranges[:-1], per_text) + np.arange(ranges[-1])]), ranges


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` over each text's range."""
    sums = np.concatenate([np.zeros(1, dtype=np.result_type(values.dtype, np.int64)), np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
