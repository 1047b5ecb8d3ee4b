"""Quality rules as a bitmask ledger.

Every document is measured once. Each rule that it breaks sets one bit of
`failed`. A policy is a named mask of rules, so a new policy, or the question
what one rule costs, needs only the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm import words as W

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
WINDOW = 8
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b"!?")] = True
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[ord("A") : ord("Z") + 1] = True

#: Bit by bit: a rule's name and the SQL condition under which a document breaks it.
RULES = (
    ("too_short", "n_words < 20"),
    ("repeats_itself", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("shouting", "100 * n_capitals > 35 * word_chars"),
    ("many_marks", "2 * n_marks > n_words"),
    ("odd_word_length", "word_chars > 20 * n_words"),
)
#: Policies by version: the rules that a document must pass.
POLICIES = {
    "base": ("too_short", "repeats_itself"),
    "v1": tuple(name for name, _ in RULES),
}


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of WINDOW words which occurs twice or more in it."""
    counts = np.diff(bounds)
    full = np.repeat(counts >= WINDOW, counts)
    runs, _ = W.shingles(hashes, bounds, WINDOW)
    text = np.repeat(np.arange(len(counts)), np.where(counts >= WINDOW, counts - WINDOW + 1, np.minimum(counts, 1)))
    at = np.arange(len(hashes))
    at = at[full & (np.repeat(bounds[1:], counts) - at >= WINDOW)]
    long_text = counts[text] >= WINDOW
    runs = W.mix(runs[long_text] + text[long_text].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(len(runs), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + WINDOW, -1)
    return W.per_text(np.cumsum(cover[:-1]) > 0, bounds)


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def measure(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    """All MEASURES of a string column, block by block."""
    for _, offsets, data in W.blocks(texts):
        found = W.find_words(data, offsets)
        whole = data.tobytes()
        lines = np.array([_line_counts(whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.int64)
        yield {
            "n_words": np.diff(found.bounds),
            "word_chars": W.per_text(~W.SPACES[data] & (data & 0xC0 != 0x80), offsets),
            "n_symbols": W.per_text(_SYMBOLS[data], offsets),
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": _repeated_words(W.hash_words(data, found), found.bounds),
            "n_lines": lines[:, 0],
            "n_capitals": W.per_text(_CAPITALS[data], offsets),
            "n_marks": W.per_text(_MARKS[data], offsets),
        }


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a struct `quality`: all MEASURES, and the bits of the broken RULES in `failed`.

    Words are runs of characters other than space and \\t..\\r. A null text
    has no words and so is too short. All other columns pass through as they are,
    but a column `quality` is replaced; repeated rows are measured each. A text that breaks no rule has
    `failed` 0.
    """
    measures = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

    @F.arrow_udf(measures)
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            found = list(measure(part))
            columns = [np.concatenate([x[name] for x in found] or [np.zeros(0)]).astype(np.int64) for name in MEASURES]
            yield pa.StructArray.from_arrays([pa.array(x) for x in columns], list(MEASURES))

    failed = " | ".join(f"if({_of_struct(rule)}, {1 << bit}L, 0L)" for bit, (_, rule) in enumerate(RULES))
    return docs.withColumn("quality", measured(F.col(text))).withColumn(
        "quality", F.col("quality").withField("failed", F.expr(failed))
    )


def _of_struct(rule: str) -> str:
    return " ".join(f"quality.{word}" if word in MEASURES else word for word in rule.split())


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger's document keeps every rule of `policy`."""
    return F.col("quality.failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(measured: DataFrame, policy: str) -> DataFrame:
    """What each rule of `policy` costs: documents that break it, and those that it alone rejects.

    The ledger is first counted by its bits, so that at most 2^rules rows are compared with the rules.
    An empty ledger gives no rows.
    """
    bits = F.col("quality.failed").bitwiseAND(F.lit(mask(policy))).alias("bits")
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << b).cast("long").alias("bit")) for b, (n, _) in enumerate(RULES) if n in POLICIES[policy]])
    return (
        measured.groupBy(bits).count()
        .select("bits", "count", F.explode(rules).alias("of"))
        .groupBy("of.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("of.bit")) != 0, F.col("count")).otherwise(0)).alias("broken"),
            F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
        )
    )
