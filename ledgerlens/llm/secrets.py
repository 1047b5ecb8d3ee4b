"""Secrets in whole texts: known shapes, and strings too random to be words.

Three patterns find credentials by their shape. Beside them, every long run of
key-like characters is read through a sliding window, whose Shannon entropy is
compared with a threshold for the run's character class. A name, prefix or path may be attached
to a key, so the parts of a run between separators are read on their own too. Runs and parts on the
allow-list (identifiers that look random but open nothing) are left alone.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes from narrow to wide, with the entropy in bits per character that a window must reach.
CLASSES = (
    ("hex_entropy", re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+"), 3.1),
    ("alnum_entropy", re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[0-9A-Za-z]+"), 3.8),
    ("base64_entropy", re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+"), 3.9),
    # One letter case in groups. Words with dashes reach the same entropy, but seldom change between letters and digits five times.
    ("grouped_entropy", re.compile(r"(?!.*[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-)(?=(?>.*?(?:[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z]))){5})[0-9A-Za-z_-]+"), 3.5),
)
#: Parts of a run that may be keys of their own, from wide to narrow.
PARTS = (re.compile(r"[^+/=]+"), re.compile(r"[0-9A-Za-z]+"))
#: Runs that are no secrets: UUIDs, and spelled-out alphabets as in sample code.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r".*(abcdefghijklm|ABCDEFGHIJKLM|0123456789).*",
)
KINDS = ("assign", "access", "hex", *(name for name, _, _ in CLASSES))
#: What a count of c adds to a window's sum of c * log2(c).
_TERM = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]

SCHEMA = "n_assign long, n_access long, n_hex long, spans array<struct<kind string, start int, end int>>"


def random_parts(run: str, threshold: float) -> Iterator[tuple[int, int]]:
    """Ranges of `run` covered by windows whose entropy reaches `threshold`.

    Moving the window by one character changes two counts, and only their terms of the sum.
    """
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(run):
        count = counts.get(char, 0)
        total += _TERM[count + 1] - _TERM[count] if count < WINDOW else 0.0
        counts[char] = count + 1
        if i + 1 < WINDOW:
            continue
        if math.log2(WINDOW) - total / WINDOW >= threshold:
            if i + 1 - WINDOW > end:
                if start >= 0:
                    yield start, end
                start = i + 1 - WINDOW
            end = i + 1
        gone = run[i + 1 - WINDOW]
        total += _TERM[counts[gone] - 1] - _TERM[counts[gone]]
        counts[gone] -= 1
    if start >= 0:
        yield start, end


def random_ranges(run: str, allowed: re.Pattern[str]) -> Iterator[tuple[int, int, int]]:
    """(start, class, end) of what is random in `run` or in a part of it, each by the class of its own characters."""
    parts = {(0, len(run)): None} | {m.span(): None for shape in PARTS for m in shape.finditer(run)}
    for at, upto in parts:
        part = run[at:upto]
        if len(part) < WINDOW or allowed.fullmatch(part):
            continue
        kind = next((k for k, (_, shape, _) in enumerate(CLASSES) if shape.fullmatch(part)), None)
        if kind is not None:
            yield from ((at + start, kind, at + end) for start, end in random_parts(part, CLASSES[kind][2]))


def _overlapping(spans: list[tuple[int, ...]], start: int, end: int) -> slice:
    """Where in `spans`, which lie apart and in order, those lie that share a character with this range."""
    return slice(bisect_right(spans, start, key=itemgetter(1)), bisect_left(spans, end, key=itemgetter(0)))


def find_secrets(text: str, allowed: re.Pattern[str]) -> list[tuple[int, int, int]]:
    """(start, kind's index, end) of each secret in order; entropy never reports what a pattern has found."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    shaped: list[tuple[int, int]] = []
    for start, _, end in sorted(found):
        if shaped and start < shaped[-1][1]:
            shaped[-1] = shaped[-1][0], max(end, shaped[-1][1])
        else:
            shaped.append((start, end))
    for m in CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        # Apart and in order: start, end, number and class.
        spans: list[tuple[int, int, int, int]] = []
        for number, (start, kind, end) in enumerate(random_ranges(m[0], allowed)):
            start, end = start + m.start(), end + m.start()
            if shaped[_overlapping(shaped, start, end)]:
                continue
            # Ranges that overlap are one secret, of the class that was there first: that of the widest part.
            place = _overlapping(spans, start, end)
            same = spans[place]
            _, kind = min((s[2:] for s in same), default=(number, 3 + kind))
            spans[place] = [(min([start, *(s[0] for s in same)]), max([end, *(s[1] for s in same)]), number, kind)]
        found += [(start, kind, end) for start, end, _, kind in spans]
    return sorted(found)


def scan_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """`docs` with a struct `secrets`: counts by pattern, and all spans.

    Spans count code points from 0, end exclusive, in order of start, then kind as in KINDS. The patterns
    match from left to right without overlaps within a kind. A null or empty text has none, an empty table stays empty. All other
    columns and repeated rows pass through, but a column `secrets` is replaced.
    """

    @F.arrow_udf(SCHEMA)
    def scanned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        skip = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)")
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for column in columns:
            found = [find_secrets(x.as_py() or "", skip) for x in column]
            counts = [pa.array([sum(s[1] == kind for s in of) for of in found], pa.int64()) for kind in range(3)]
            spans = pa.array([[(KINDS[k], a, b) for a, k, b in of] for of in found], pa.list_(span))
            yield pa.StructArray.from_arrays([*counts, spans], ["n_assign", "n_access", "n_hex", "spans"])

    return docs.withColumn("secrets", scanned(F.col(text)))


def spans_text(kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of these kinds as `kind:start:end`, comma-joined."""
    wanted = F.filter("secrets.spans", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
