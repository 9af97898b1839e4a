"""Similarity joins, shared passages and near-duplicate vectors against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from mailyard.llm import ngram_join
from mailyard.llm.embedding_dedup import near_duplicates
from mailyard.llm.ngram_join import similar_documents
from mailyard.llm.substring_dedup import compact_windows, repeated_passages, shared_passages, stretch_hashes, stretches_around
from mailyard.operators.graph import components
from tests.llm.rows import odd_texts, prose, table


def lowest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    nodes = {n for link in links for n in link}
    assert got == lowest_reachable(nodes, links)


def variants() -> list[str]:
    """Texts of 1 to 60 words with up to five words changed, so that some pairs lie just on either side of the threshold."""
    rng, out = np.random.default_rng(5), []
    for n in (1, 2, 4, 8, 10, 16, 17, 30, 60):
        words = prose(n, n).split()
        for change in range(5):
            copy = list(words)
            if change:
                copy[-change:] = [f"x{change}{i}" for i in range(change)][:len(copy)]
            if change == 4:
                copy.insert(int(rng.integers(0, n)), "more")
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize(("size", "part", "whole"), [(4, 85, 100), (5, 4, 5), (1, 1, 2)])
def test_similar_documents_equal_brute_force(spark, size, part, whole):
    texts = odd_texts() + variants()
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b])]
    low = lowest_reachable(sets, links)
    got = sorted(similar_documents(table(spark, texts), size, part, whole).collect())
    assert [tuple(r) for r in got] == [(i, len(s), low[i]) for i, s in sets.items()]


def test_a_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    rng, words = np.random.default_rng(3), prose(150, 4).split()
    texts = []
    for i in range(300):
        copy = list(words)
        for k, place in enumerate(rng.choice(150, int(rng.integers(2, 4)), replace=False)):
            copy[place] = f"changed{i}x{k}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[k:k + 4]) for k in range(147)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in combinations(range(300), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    compared, verified = [], ngram_join._verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(ngram_join, "_verified", counted)
    low = lowest_reachable(range(300), links)
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(table(spark, texts), 4, 85, 100).collect()} == low
    assert sum(compared) < 10 * len(texts)


def test_sketches_differ_in_no_more_bits_than_sets_in_members():
    rng = np.random.default_rng(8)
    for size in (1, 20, 3000):
        members = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
        other = np.unique(np.concatenate([members[size // 9:], rng.integers(0, 1 << 64, size // 7, np.uint64)]))
        bits = np.bitwise_count(ngram_join.set_sketch(members) ^ ngram_join.set_sketch(other)).sum()
        assert bits <= len(np.setxor1d(members, other))


def test_similar_documents_of_no_documents(spark):
    assert similar_documents(table(spark, []), 4, 85, 100).count() == 0


@pytest.mark.parametrize("values", [7, 10 ** 9])
def test_compact_windows_are_the_wide_nodes_of_the_tree(values):
    rng = np.random.default_rng(values)
    for _ in range(50):
        offsets = np.concatenate([[0], np.cumsum(rng.integers(0, 25, 4))])
        hashes = rng.integers(1, values, offsets[-1]).astype(np.uint64)
        least, expected = int(rng.integers(1, 9)), set()
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            for c in range(a, b):
                left = next((k + 1 for k in range(c - 1, a - 1, -1) if hashes[k] <= hashes[c]), a)
                right = next((k - 1 for k in range(c + 1, b) if hashes[k] < hashes[c]), b - 1)
                if right - left + 1 >= least:
                    expected.add((c, left, right))
        assert set(zip(*(x.tolist() for x in compact_windows(hashes, offsets, least)), strict=True)) == expected


def test_repeated_passages(spark):
    texts = odd_texts()
    rows = {(r["doc_id"], r["source_doc_id"]): r for r in repeated_passages(table(spark, texts)).collect()}
    assert set(rows) == {(6, 5), (7, 5), (13, 5)}
    assert (rows[6, 5]["start_word"], rows[6, 5]["end_word"], rows[6, 5]["similarity"]) == (0, 120, 1.0)
    assert (rows[13, 5]["start_word"], rows[13, 5]["end_word"], rows[13, 5]["source_start_word"]) == (80, 150, 0)
    assert repeated_passages(table(spark, [])).count() == 0


@pytest.mark.parametrize(("shared", "parts"), [(60, 0), (60, 30), (60, 45), (80, 45)])
def test_passages_whose_parts_stand_in_older_documents(spark, shared, parts):
    older, later = [], []
    for i in range(200):
        passage = prose(shared, 10_000 + i).split()
        if parts:
            older += [f"{prose(70, 20_000 + 2 * i + k)} {' '.join(part)} {prose(70, 30_000 + 2 * i + k)}"
                      for k, part in enumerate((passage[:parts], passage[-parts:]))]
        later += [f"{prose(80, 40_000 + 2 * i + k)} {' '.join(passage)} {prose(80, 50_000 + 2 * i + k)}" for k in (0, 1)]
    found = {(r["source_doc_id"], r["doc_id"]) for r in repeated_passages(table(spark, older + later)).collect()}
    pairs = {(len(older) + 2 * i, len(older) + 2 * i + 1) for i in range(200)}
    assert len(found & pairs) >= 190 and found <= pairs


def test_every_passage_repeated_word_for_word_is_covered(spark):
    texts = []
    for i in range(40):
        passage = prose(50, 60_000 + i).split()
        # Older documents hold all of the passage but its first or last word.
        texts += [f"{prose(70, 70_000 + 2 * i + k)} {' '.join(part)} {prose(70, 80_000 + 2 * i + k)}" for k, part in enumerate((passage[1:], passage[:-1]))]
        texts += [f"{prose(60 + i, 90_000 + 2 * i + k)} {' '.join(passage)} {prose(60, 100_000 + 2 * i + k)}" for k in (0, 1)]
    longer = prose(120, 5).split()
    texts += [f"{prose(80, 110_000 + k)} {' '.join(longer[:end])} {prose(80, 120_000 + k)}" for k, end in enumerate((60, 120, 120))]
    texts += [f"{prose(60, 130_000 + k)} {'again ' * 70}{prose(60, 140_000 + k)}" for k in (0, 1)]
    covered, seen = {}, {}
    for r in repeated_passages(table(spark, texts)).collect():
        assert r["source_doc_id"] < r["doc_id"]
        covered.setdefault(r["doc_id"], []).append((r["start_word"], r["end_word"]))
    repeats = 0
    for i, text in enumerate(texts):
        words = text.lower().split()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) != i:
                repeats += 1
                assert any(first <= at and at + 50 <= end for first, end in covered.get(i, [])), (i, at)
    assert repeats > 100


def test_each_passage_around_a_centre_holds_a_stretch():
    rng = np.random.default_rng(2)
    for least in (5, 16, 46, 47):
        shingles = rng.integers(0, 1 << 60, 4 * least).astype(np.uint64)
        for first in range(least):
            other = rng.integers(0, 1 << 60, 4 * least).astype(np.uint64)
            centre = 2 * least
            other[centre - first:centre - first + least] = shingles[centre - first:centre - first + least]
            a, b = (int(stretches_around(stretch_hashes(x, np.array([0, len(x)]), least), np.array([centre]), least)[0]) for x in (shingles, other))
            assert any(a >> 12 * k & 4095 == b >> 12 * k & 4095 > 0 for k in range(5))


def test_no_stretch_leaves_its_text():
    offsets = np.array([0, 3, 3, 60, 160])
    shingles = np.arange(1, 161).astype(np.uint64)
    found = stretches_around(stretch_hashes(shingles, offsets, 46), np.arange(160), 46)
    for centre in range(160):
        text = np.searchsorted(offsets, centre, "right") - 1
        inside = [offsets[text] <= centre + 1 + 9 * k - 37 and centre + 1 + 9 * k <= offsets[text + 1] for k in range(5)]
        assert [int(found[centre]) >> 12 * k & 4095 > 0 for k in range(5)] == inside


def test_earlier_repeats_do_not_break_a_passage():
    passage, other = np.arange(1, 57), np.arange(1000, 2000)
    source = np.concatenate([other[:50], passage[28:29], other[50:150], passage[40:42], other[150:200], passage, other[200:300]]).astype(np.uint64)
    text = np.concatenate([other[500:540], passage, other[600:700]]).astype(np.uint64)
    assert shared_passages(text, source, 46, 0.8) == [(40, 95, 203, 258, 1.0)]
    assert shared_passages(text, other[700:].astype(np.uint64), 46, 0.8) == []


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    x = np.concatenate([c + 0.12 * rng.standard_normal((n, 16)) for c, n in zip(centres, [300, *[3] * 39], strict=True)] + [centres[:5]] * 4)
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x.astype(np.float32))] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    low = lowest_reachable(range(len(x)), np.argwhere(np.triu(close, 1)).tolist())
    for i in range(len(x)):
        assert tuple(got[i]) == (i, close[i].sum() - 1, low[i], low[i] == i)
    for i in range(len(odd)):
        assert tuple(got[1000 + i]) == (1000 + i, 0, 1000 + i, True)


def test_isolated_pairs_are_linked_beside_a_large_group(spark):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    group = unit(rng.standard_normal((1, 32))) + 0.02 * rng.standard_normal((3000, 32))
    first, single = unit(rng.standard_normal((1500, 32))), unit(rng.standard_normal((9000, 32)))
    second = first + 0.28 * unit(rng.standard_normal((1500, 32)))
    x = np.concatenate([first, second, group, single]).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    component = {r["vec_id"]: r["component_id"] for r in near_duplicates(vectors).collect()}
    close = (unit(x[:1500].astype(float)) * unit(x[1500:3000].astype(float))).sum(axis=1) >= 0.95
    assert close.sum() > 1000
    assert np.mean([component[1500 + i] == i for i in np.flatnonzero(close)]) >= 0.995


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
