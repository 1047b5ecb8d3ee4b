"""Bitmaps of fixed size that keep rows of no use out of a shuffle.

A bitmap has one bit for each value that a column of 64-bit hashes can have modulo its
size. It may let other rows through, never hold back a right one, so an exact join
follows. However many values go in, the driver gets no more than BITS / 64 rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
#: Hashes are counted in so many parts of the bitmap, each by itself.
PARTS = 1 << 10


def bitmap(values: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a long column as 64-bit words."""
    bit = F.col(column).bitwiseAND(F.lit(BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    rows = values.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    words = np.zeros(BITS // 64, dtype=np.int64)
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint64)


def repeated(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The bitmap of the hashes that occur more than once in all rows. `hashes` gives those of a batch of rows.

    They are shuffled as arrays, one for each part of the bitmap, which takes far less than a row for each.
    """
    low = np.uint64(BITS.bit_length() - 1)
    high, part_shift = np.uint64(64) - low, np.uint64(64 - PARTS.bit_length() + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Turned around, hashes sort by the bit that they have. Two of a kind say as much as many.
            turned = hashes(batch)
            turned = np.sort((turned << high) | (turned >> low))
            more = np.ones(len(turned), dtype=bool)
            more[2:] = turned[2:] != turned[:-2]
            turned = turned[more]
            ends = np.searchsorted(turned >> part_shift, np.arange(PARTS + 1, dtype=np.uint64))
            data = pa.Array.from_buffers(pa.binary(), PARTS, [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(turned)])
            yield pa.record_batch({"part": np.arange(PARTS, dtype=np.int32), "hashes": data}).filter(pa.array(np.diff(ends) > 0))

    def count(part: pa.Table) -> pa.Table:
        turned = np.sort(np.frombuffer(b"".join(part["hashes"].to_pylist()), dtype=np.uint64))
        bits = np.zeros(BITS // PARTS, dtype=np.uint8)
        bits[(turned[1:][turned[1:] == turned[:-1]] >> high) & np.uint64(BITS // PARTS - 1)] = 1
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = rows.mapInArrow(deal, "part int, hashes binary").groupBy("part").applyInArrow(count, "part int, bits binary").toArrow()
    words = np.zeros((PARTS, BITS // PARTS // 64), dtype=np.uint64)
    for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        words[part] = np.frombuffer(bits, dtype=np.uint64)
    return words.ravel()


def passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the bitmap."""
    bit = hashes & np.uint64(BITS - 1)
    return (words[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
