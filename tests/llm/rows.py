"""Small made-up documents with the odd cases that every operator has to bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, mix string, _row string"
WORDS = ["the", "of", "and", "River", "stone", "Élan", "water", "ninety", "glass", "über", "line", "paper", "cloud", "市場", "seven", "north"]


def prose(seed: int, words: int, breaks: int = 17) -> str:
    """Invented words in lines of `breaks` words."""
    draw = random.Random(seed)
    found = [draw.choice(WORDS) + draw.choice(["", "s", "ing", "x%d" % draw.randrange(300)]) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + breaks]) for i in range(0, words, breaks))


def documents() -> list[tuple]:
    """Nulls in every column, empty, blank and long texts, copies, near copies, repeated ids and rows; two columns with clashing names."""
    texts = [None, "", " \n\t ", "one", "one", "Two words", prose(1, 60), prose(1, 60), prose(1, 60) + " more", prose(2, 5000), prose(3, 400), "z" * 5000, "same line\nsame line\nother", "\x0b tab\x0cform \x85 no break\r\nend "]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "clash", None) for i, text in enumerate(texts)]
    return rows + [rows[6], (3, "another text under a used id", "s1", None, "x"), (None, prose(4, 30), None, None, None), (None, None, None, None, None)]
