"""Token counts of whole texts under a public tokenizer.

Only lengths leave the Python workers. Texts are encoded in batches of about
equal bytes, and long texts in pieces that end where no token can cross.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 18
PIECE_CHARS = 1 << 14


def _split_points(text: str, size: int) -> Iterator[str]:
    """Cut `text` at single spaces between other characters, about every `size` characters.

    SentencePiece marks a word's start with the space before it and puts such a mark before every
    text. No piece has the mark after another character, so none crosses such a space, and the rest
    of the text, without the space, is encoded as it would be in place.
    """
    start = 0
    single = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")
    while len(text) - start > size and (cut := single.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def _sentencepiece(path: str) -> Callable[[list[str]], list[int]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    splits = not any("▁" in name.lstrip("▁") for name in names)

    def lengths(texts: list[str]) -> list[int]:
        pieces = [list(_split_points(x, PIECE_CHARS)) if splits else [x] for x in texts]
        encoded = iter(model.encode([piece for of in pieces for piece in of], num_threads=1))
        return [sum(len(next(encoded)) for _ in of) for of in pieces]

    return lengths


def _tokenizers(path: str) -> Callable[[list[str]], list[int]]:
    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]


def _batches(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of `text`, a null one counting as empty.

    `path` names a SentencePiece `.model` or a `.json` of the tokenizers library; each worker reads
    it once. No begin, end or other special tokens are added, and nothing is truncated.
    """

    @F.arrow_udf("long")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = (_sentencepiece if path.endswith(".model") else _tokenizers)(path)
        for column in columns:
            found: list[int] = []
            for start in range(0, len(column), 256):
                for batch in _batches([x or "" for x in column.slice(start, 256).to_pylist()]):
                    found += lengths(batch)
            yield pa.array(np.array(found, dtype=np.int64))

    return counted(text)
