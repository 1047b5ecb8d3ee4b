from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ledgerlens.llm import infilling
from tests.llm.rows import SCHEMA, documents, prose


def expected(text: str, key: int | None) -> tuple:
    """One text cut and rearranged as plain strings."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    one, other, plain, first = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or plain % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if first % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts_and_back(spark):
    more = [prose(i, 30) + " <S" * (i % 3) + "<P>" * (i % 11 == 0) + "é😀\x85" for i in range(150)] + ["word " * 600_000, "<", "<<M", "S>"]
    rows = documents() + [(100 + i, text, None, "clash", None) for i, text in enumerate(more)]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = docs.withColumn("made", infilling.fill_in_middle(F.col("text"), F.col("doc_id")))
    forms = set()
    for row in made.withColumn("back", infilling.restored(F.col("made.text"), F.col("made.form"))).collect():
        text = row["text"] or ""
        assert tuple(row["made"])[:5] == expected(text, row["doc_id"])
        assert row["made"]["sha256"] == hashlib.sha256(row["made"]["text"].encode()).hexdigest()
        assert tuple(row["back"]) == (text, hashlib.sha256(text.encode()).hexdigest())
        forms.add(row["made"]["form"])
    assert forms == {"plain", "psm", "spm"}
    assert made.limit(0).count() == 0
