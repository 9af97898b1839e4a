"""Sentence vectors, the neural classifier on them, and the paired test of two classifiers."""

from __future__ import annotations

import os
import random
from math import comb

import numpy as np
import pytest
from mailyard.operators.spam import paired_comparison

# The subjects and their words are made up.
SUBJECTS = ["ship sail wind harbour anchor rope deck tide".split(), "bread oven flour yeast dough crust salt bake".split()]


def sentences(n: int, seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    filler = "the of and to a".split()
    return [(i % 2, " ".join(rng.choice(filler if rng.random() < 0.5 else SUBJECTS[i % 2]) for _ in range(14))) for i in range(n)]


def test_paired_comparison_equals_hand_made_cases(spark):
    rows = ([("spam", "ham", "spam")] * 9 + [("spam", "spam", None)] * 2 + [("spam", "spam", "spam")] * 5 + [("spam", None, "ham")]
            + [("ham", "ham", "ham")] * 3 + [("other", None, "other")] * 1500 + [("other", "other", "x")] * 1500)
    got = {r["label"]: tuple(r)[1:] for r in paired_comparison(spark.createDataFrame(rows, "label string, old string, new string")).collect()}
    assert got["spam"] == (17, 2, 9, pytest.approx(2 * sum(comb(11, k) for k in range(3)) / 2 ** 11))
    assert got["ham"] == (3, 0, 0, 1.0) and got["other"] == (3000, 1500, 1500, pytest.approx(1))
