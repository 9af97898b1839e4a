"""Context-tree scores against the definition: how much likelier the learnt bits become with one bit more."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import exp, lgamma, log, log1p, log10, pi

import pytest
from pyspark.sql import functions as F

from mailyard.llm.text_scoring import score_texts
from tests.llm.rows import odd_texts, prose, table

DEPTH = 3


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def bits(text: str | None):
    """Context bytes, bits before and the bit, for all bits of a text."""
    data = (" ".join(tokens(text)[:-1]) + "\n").encode()
    padded = b"\n" * DEPTH + data
    for i, byte in enumerate(data):
        for b in range(8):
            yield padded[i:i + DEPTH], (1 << b) | (byte >> (8 - b)), byte >> (7 - b) & 1


class ContextTrees:
    """The weighted probability of all bits learnt, by plain recursion over the definition."""

    def __init__(self, texts):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, node, bit in bits(text):
                for length in range(DEPTH + 1):
                    self.counts[context[DEPTH - length:], node][bit] += 1
                    if length:
                        self.longer[context[DEPTH - length + 1:], node].add(context[DEPTH - length:])
        self.known = {}
        for length in range(DEPTH, -1, -1):
            for context, node in [key for key in self.counts if len(key[0]) == length]:
                self.known[context, node] = self.weighted(context, node, *self.counts[context, node])

    def weighted(self, context, node, zeros, ones, changed=None):
        own = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - log(pi) - lgamma(zeros + ones + 1)
        if len(context) == DEPTH:
            return own
        below = sum(self.known[c, node] for c in self.longer.get((context, node), ()) if not changed or c != changed[0])
        below += changed[1] if changed else 0
        return max(own, below) + log1p(exp(-abs(own - below))) - log(2)

    def score(self, text):
        total = 0.0
        for context, node, bit in bits(text):
            changed = None
            for length in range(DEPTH, -1, -1):
                place = context[DEPTH - length:]
                zeros, ones = self.counts.get((place, node), (0, 0))
                changed = place, self.weighted(place, node, zeros + (bit == 0), ones + bit, changed)
            total += (changed[1] - self.known.get((b"", node), 0.0)) / log(10)
        return total


def test_scores_equal_the_definition(spark):
    texts = [*(t for t in odd_texts() if t is None or len(t) < 5000), *(prose(40, i) for i in range(20)), "Ärger Ä z", "the the"]
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 3 != 0, DEPTH).collect()}
    learnt = [t for i, t in enumerate(texts) if i % 3]
    trees, counts = ContextTrees(learnt), Counter(w for t in learnt for w in tokens(t))
    n, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, words = got[i], tokens(text)
        assert (row["learnt"], row["n_tokens"], row["train_tokens"]) == (i % 3 != 0, len(words), n)
        assert row["n_known"] == sum(w in counts for w in words)
        assert row["base_score"] == pytest.approx(sum(log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in words), rel=1e-9)
        assert row["score"] == pytest.approx(trees.score(text), rel=1e-9)
        assert row["bits_per_byte"] == pytest.approx(-row["score"] / log10(2) / len((" ".join(words[:-1]) + "\n").encode()))


def test_similar_text_scores_higher(spark):
    known, other = prose(3000, 1), "xyzzy quux vwxj kkqz " * 5
    docs = spark.createDataFrame([(1, known, True), (2, " ".join(known.split()[100:200]), False), (3, other, None)],
                                 "doc_id long, text string, use boolean")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("use")).collect()}
    assert got[2]["bits_per_byte"] < 3 < 6 < got[3]["bits_per_byte"]
    assert got[3]["learnt"] is False


def test_nothing_to_learn_or_score_and_repeated_ids(spark):
    assert score_texts(table(spark, []), F.lit(True)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None), (1, "c")], "doc_id long, text string")
    blank = score_texts(rows, F.lit(False)).collect()
    assert len(blank) == 4 and all(r["bits_per_byte"] == pytest.approx(8) and r["n_known"] == r["train_tokens"] == 0 for r in blank)
    assert score_texts(rows, F.lit(True)).groupBy().agg(F.max("train_tokens")).first()[0] == 9
