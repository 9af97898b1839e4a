"""Rearranged texts against a plain-Python cut and an exact round trip."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from mailyard.llm.fill_in_middle import fill_in_middle, restored
from tests.llm.rows import odd_texts, prose, table


def rearranged(doc_id: int | None, text: str | None, seed: int = 1) -> tuple:
    """Form, length, lengths of prefix and middle, and output, by string slices."""
    text = text or ""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", len(text), None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", len(text), a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(text), a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_parts_and_round_trip(spark):
    texts = [*odd_texts(), *(prose(20 + i, i) for i in range(60)), "😀𝒳" * 700 + "\r\n ", "a<P>b", "<S>", "$1 \\ {2}+ (?s)", "\n", "x" * 1024, "é" * 2049]
    rows = fill_in_middle(table(spark, texts)).withColumn("back", restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        fim = r["fim"]
        assert (fim["form"], fim["n"], fim["prefix_chars"], fim["middle_chars"], fim["output"]) == rearranged(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == (texts[r["doc_id"]] or "")
    assert {r["fim"]["form"] for r in rows} == {"plain", "psm", "spm"}


def test_shares_and_other_columns(spark):
    docs = table(spark, [prose(9, i) for i in range(40)])
    assert fill_in_middle(docs).columns == [*docs.columns, "fim"]
    again = fill_in_middle(fill_in_middle(docs), seed=2, plain_percent=0, suffix_first_percent=100)
    assert again.columns == [*docs.columns, "fim"]
    assert {r["form"] for r in again.select("fim.form").collect()} == {"spm"}
    assert fill_in_middle(docs, plain_percent=100).where("fim.form != 'plain'").count() == 0


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = prose(30, 1)
    docs = spark.createDataFrame([(None, text), (None, text), (7, None)], "doc_id long, text string")
    got = [tuple(r["fim"]) for r in fill_in_middle(docs).orderBy(F.desc("text")).collect()]
    form, n, prefix, middle, output = rearranged(None, text)
    assert got == [(form, n, prefix, middle, output)] * 2 + [("plain", 0, None, None, "")]
    assert fill_in_middle(docs.limit(0)).count() == 0
