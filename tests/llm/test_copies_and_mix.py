from __future__ import annotations

import re

import numpy as np
import xxhash

from ledgerlens.llm import bitmaps, line_dedup, simhash, source_mix
from tests.llm.rows import SCHEMA, documents, prose


def plain_print(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closure(nodes: list[int], linked) -> dict[int, int]:
    group = {x: x for x in nodes}
    while True:
        new = {x: min(group[y] for y in nodes if linked(x, y)) for x in nodes}
        if new == group:
            return group
        group = new


def test_simhash_groups_match_all_pairs(spark):
    rows = documents() + [(100 + i, " ".join(prose(7, 300).split()[: 300 - i]), "s", None, None) for i in range(12)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = {text: plain_print(text) for _, text, *_ in rows}
    group = closure(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest: dict[int, int] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[group[prints[text]]] = min(doc_id, smallest.get(group[prints[text]], doc_id))
    want = sorted(((i, f"{prints[t]:016x}", smallest.get(group[prints[t]])) for i, t, *_ in rows), key=str)
    assert sorted(((x.doc_id, x.fingerprint, x.component_id) for x in got), key=str) == want


def test_vantage_points_lose_no_pair(spark, monkeypatch):
    import random

    monkeypatch.setattr(simhash, "SHARD", 300)
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(900)]
    prints = sorted({x for b in base for x in (b, b ^ 1 << draw.randrange(64), b ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))})
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    links = simhash.near_prints(spark.createDataFrame(signed, "print long")).collect()
    joined: dict[int, int] = {x: x for x, in signed}

    def root(x: int) -> int:
        while joined[x] != x:
            x = joined[x]
        return x

    for a, b in links:
        joined[root(a)] = root(b)
    for i, (a,) in enumerate(signed):
        for b, in signed[i + 1 :]:
            if (a ^ b).bit_count() <= 2 if a >= 0 and b >= 0 else ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                assert root(a) == root(b)
    assert len({root(x) for x, in signed}) >= 850


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    kept = simhash.one_per_group(spark.createDataFrame(rows, SCHEMA))
    groups = {x.component for x in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept.columns == [x.split()[0] for x in SCHEMA.split(", ")] and kept.count() == len(groups)
    assert simhash.one_per_group(kept.limit(0)).count() == 0


def similar(a: str, b: str) -> bool:
    def tokens(line: str) -> set[tuple[str, ...]]:
        w = re.findall(r"[^\x20\x09-\x0D]+", line)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    a, b = tokens(a), tokens(b)
    return 5 * len(a & b) >= 4 * len(a | b)


def test_later_similar_lines_go(spark):
    long_line = " ".join(prose(11, 80, 80).split())
    variants = [" ".join(["Edited" if k == i else w for k, w in enumerate(long_line.split())]) for i in range(0, 80, 7)]
    rows = [x for x in documents() if x[4] != "x"] + [(50, long_line + "\nunique ending here now yes\n", None, "m", None)] + [(51 + i, f"{v}\nshort\n\n{prose(i, 9)}", None, "m", None) for i, v in enumerate(variants)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    seen: list[str] = []
    want = {}
    for doc_id, text, *_ in sorted({(x[0] if x[0] is not None else -1, x[1]) for x in rows if x[1] is not None}, key=lambda x: x[0]):
        kept = []
        for line in text.split("\n"):
            if not line.strip(" \t\r\v\f"):
                kept.append(line)
                continue
            if not any(similar(line, x) for x in seen):
                kept.append(line)
            seen.append(line)
        want[doc_id] = "\n".join(kept)
    for row in got:
        if row.text is not None:
            assert row.text == want[-1 if row.doc_id is None else row.doc_id]
    report = line_dedup.line_report(spark.createDataFrame(rows, SCHEMA))
    assert report.count() == len(rows) and line_dedup.line_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_among_thousands_of_lines_of_one_text(spark):
    long_line = " ".join(prose(21, 80, 80).split())
    lines = [f"entry {i}" for i in range(3000)] + [long_line, "entry 7", "", long_line + " more", "entry 3000"]
    [(_, n_lines, n_removed, kept)] = line_dedup.line_report(spark.createDataFrame([(1, "\n".join(lines), None, None, None)], SCHEMA)).collect()
    assert (n_lines, n_removed) == (3004, 2) and kept == [*range(3001), 3004]


def test_hashes_that_repeat_are_marked(spark):
    hashes = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 5000)
    rows = spark.createDataFrame([(int(x),) for x in [*hashes, *hashes[:100], *hashes[:50]]], "hash long").repartition(3)
    marked = bitmaps.repeated(rows, lambda batch: batch["hash"].to_numpy().view(np.uint64))
    bits = {int(x) & bitmaps.BITS - 1 for x in hashes[:100]}
    assert bitmaps.passes(marked, hashes[:100].view(np.uint64)).all() and int(np.bitwise_count(marked).sum()) == len(bits)


def water_level(sizes: dict, weights: dict, total: float) -> dict:
    """Targets by repeated resharing, as a check on the closed form."""
    target = {s: 0.0 for s in sizes}
    free = set(sizes)
    while free and total > 1e-9:
        share = total / sum(weights[s] for s in free)
        total = 0.0
        for s in list(free):
            target[s] += share * weights[s]
            if target[s] >= 2 * sizes[s]:
                total += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


def test_sources_meet_their_targets(spark):
    rows = [(i, prose(i, 20 + 13 * i), ["a", "b", "c", "d", None][min(i % 9, 4)], None, None) for i in range(90)] + documents()
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA))
    got = mixed.select("doc_id", "source", "mix.*").collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for x in got:
        sizes[x.source] = sizes.get(x.source, 0) + x.size
        assert 0 <= x.taken <= 2 * x.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = water_level(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()))
    for s in names:
        own = [x for x in got if x.source == s]
        assert abs(own[0].target - want[s]) < 1e-6 and own[0].source_size == sizes[s]
        assert abs(sum(x.taken for x in own) - want[s]) <= 2
    taken = source_mix.take_mix(mixed)
    words = taken.select(source_mix.word_count(taken.text).alias("n")).groupBy().sum("n").first()[0]
    assert words == sum(x.taken for x in got)
    assert source_mix.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
