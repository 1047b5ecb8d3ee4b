from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import phrases
from tests.llm.rows import SCHEMA, documents, prose


def counted(rows: list[tuple[str | None, str | None]], longest: int) -> Counter:
    """(lang, words) of all phrases, one by one."""
    found: Counter = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for length in range(longest + 1):
                for i in range(len(words) if length == 0 else len(words) - length + 1):
                    found[lang or "und", tuple(words[i : i + length])] += 1
    return found


def best(found: Counter, least: int, top: int) -> list[tuple]:
    """The collocations by their definition."""
    whole = {k: a for k, a in found.items() if len(k[1]) > 1 and a >= least}
    hidden = set()
    for (lang, words), a in whole.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                inner = (lang, words[i:j])
                if j - i < len(words) and 100 * a >= 80 * whole[inner]:
                    hidden.add(inner)
    listed = defaultdict(list)
    for (lang, words), a in whole.items():
        if (lang, words) not in hidden:
            score, _, l, r = min((2000000 * a // (found[lang, words[:k]] + found[lang, words[k:]]), k, found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words)))
            listed[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, found[lang, ()], -s) for lang, of in listed.items() for rank, (s, a, p, l, r) in enumerate(sorted(of)[:top], 1))


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_counting_everything(spark, shards):
    texts = [(prose(i, 40 + i * 7 % 90).replace("x", ", " if i % 4 else "\t"), "en" if i % 3 else None) for i in range(90)]
    texts += [("Red tape. red  tape\tcut; the red tape cut", "en")] * 9 + [("one two three four five", "x")] * 8 + [(None, "en"), ("", None), ("...", "y")]
    found = counted(texts, 4)
    got = phrases.frequent_phrases(spark.createDataFrame(texts, "text string, lang string"), min_count=6, shards=shards)
    assert sorted((r[0], tuple(r[1].split()), r[3]) for r in got.collect()) == sorted((k[0], k[1], a) for k, a in found.items() if a >= 6)
    assert sorted(map(tuple, phrases.collocations(got, top=40).collect())) == best(found, 6, 40)


def test_shared_slots_lose_no_count(spark, monkeypatch):
    for name in ("FEWEST_SLOTS", "MOST_SLOTS"):
        monkeypatch.setattr(phrases, name, 256)
    texts = [(" ".join([f"w{i % 23}"] * (i % 9) + prose(i, 60, 60).split()), "en") for i in range(120)]
    got = phrases.frequent_phrases(spark.createDataFrame(texts, "text string, lang string"), min_count=5)
    assert sorted((tuple(r[1].split()), r[3]) for r in got.collect()) == sorted((k[1], a) for k, a in counted(texts, 4).items() if a >= 5)


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    got = phrases.frequent_phrases(docs, lang="source", min_count=2)
    assert sorted((r[0], tuple(r[1].split()), r[3]) for r in got.collect()) == sorted((k[0], k[1], a) for k, a in counted([(d[1], d[2]) for d in documents()], 4).items() if a >= 2)
    assert phrases.collocations(phrases.frequent_phrases(docs.limit(0), lang="source")).isEmpty()
