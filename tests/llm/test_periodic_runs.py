"""Periodic runs against a comparison of every text with itself at every distance."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from mailyard.llm.periodic_runs import find_runs, periodic_runs, run_digest
from mailyard.llm.word_hashes import mix
from tests.llm.rows import odd_texts, prose, table


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci_word(n: int) -> list[int]:
    """A sequence with very many runs inside runs."""
    short, long = [0], [0, 1]
    while len(long) < n:
        short, long = long, long + short
    return long[:n]


def made_up_sequences() -> list[list[int]]:
    rng = random.Random(5)
    out = [[], [1], [3] * 11, [3] * 12, [1] * 400, [1, 2] * 150 + [2, 1] * 150, fibonacci_word(600)]
    for period in (5, 31, 32, 33, 64, 100, 127, 128, 200):
        part = [rng.randrange(4) for _ in range(period)]
        out += [part * 2, [9, *part * 3, *part[:period // 3], 8], part + part[:-1]]
    for _ in range(60):
        pieces = [[rng.randrange(3) for _ in range(rng.randint(1, 12))] * rng.randint(1, 20) for _ in range(6)]
        out.append(sum(pieces, []))
    return out


def test_runs_equal_those_of_every_period_at_every_place():
    texts = made_up_sequences()
    first = np.cumsum([0] + [len(t) for t in texts])
    got = find_runs(mix(np.array(sum(texts, []), np.uint64)), first).T.tolist()
    expected = [[int(at) + s, length, period] for at, text in zip(first, texts) for s, length, period in plain_runs(text)]
    assert got == expected and len(got) > 300


def odd_and_repeated() -> list[str | None]:
    line = prose(9, 11)
    return [*odd_texts(), " ".join([line] * 40), f"{prose(50, 1)}\n" + "\t\r\n".join([prose(70, 2)] * 3) + "\x0b", "A a " * 9, "日 本 " * 8 + "語"]


def test_odd_texts(spark):
    texts = odd_and_repeated()
    got = {r["doc_id"]: r for r in periodic_runs(table(spark, texts)).collect()}
    digest = {r["doc_id"]: r for r in run_digest(table(spark, texts)).collect()}
    assert len(got) == len(digest) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (got[i]["n_words"], [tuple(r) for r in got[i]["runs"]], got[i]["collapsed"]) == (len(words), runs, kept)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        assert tuple(digest[i])[1:5] == (len(runs), *best)
        assert digest[i]["exponent_milli"] == (best[0] if best[0] is None else 1000 * best[1] // best[2])
        assert digest[i]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert digest[i]["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_no_rows_and_repeated_ids(spark):
    assert periodic_runs(table(spark, [])).count() == 0
    rows = [(None, "a " * 20), (None, "a " * 20), (3, None), (3, "b")]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), len(r["runs"])) for r in got) == [("3", 0), ("3", 0), ("None", 1), ("None", 1)]


@pytest.mark.parametrize("words", [1, 2])
def test_a_word_said_very_often_is_one_run(words):
    n = 300_000
    runs = find_runs(mix(np.arange(n, dtype=np.uint64) % np.uint64(words)), np.array([0, n]))
    assert runs.T.tolist() == [[0, n, words]]
