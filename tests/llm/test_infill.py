"""Rearranged texts against a plain restatement, and back again."""

import hashlib
import re

from pyspark.sql import functions as F

from clickpulse.llm import infill

TEXTS = [
    None, "", "\n", "no line end", "a\nb\n", "\n\n\n", "é🎉\n日本\r\nlast ", "holds <S> a mark", "dollar $1 and \\ back\nslash\n",
    "x" * 300_000 + "\n" + "y" * 10, "short\n" * 50_000, "a\nb\n",
]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, keep, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or keep % 100 >= 90:
        return len(units), "plain", text, None, None
    if order % 100 < 50:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_rearranged_texts_equal_a_plain_restatement_and_can_be_restored(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "null\nid\n"), (4, "a\nb\n"), *((100 + i, f"{i}\n" * (i % 7)) for i in range(60))]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, n int, form string")
    found = infill.fill_in_middle(docs, rate=90)
    prefix, middle = infill.part_lengths(F.col("output"), F.col("form"))
    found = found.select("doc_id", "text", "n", "form", "output", prefix.alias("p"), middle.alias("m"), infill.restore(F.col("output"), F.col("form")).alias("back")).collect()
    key = lambda r: str(r)
    assert sorted((tuple(r[:7]) for r in found), key=key) == sorted(((i, t or "", *expected(i, t)) for i, t in rows), key=key)
    assert all(r.back == r.text for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).collect() == []
