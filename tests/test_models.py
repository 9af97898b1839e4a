"""Spam flags and ratios, the spam classifier, and language detection."""

from __future__ import annotations

import os
from mailyard.operators.spam import flags_from_scores, recall_by_label, spam_ratio

SCORES = ("id long, category array<struct<annotatorType:string,begin:int,end:int,result:string,"
          "metadata:array<struct<_1:string,_2:string>>>>")


def _ann(result):
    return ("category", 0, 1, result, [])


def test_flags_take_the_first_annotation(spark):
    rows = [(1, [_ann("spam"), _ann("ham")]), (2, [_ann("ham")]), (3, []), (4, None), (5, [_ann("Spam")]),
            (6, [_ann(None)])]
    got = {r.id: r.is_spam for r in flags_from_scores(spark.createDataFrame(rows, SCORES)).collect()}
    assert got == {1: True, 2: False, 3: None, 4: None, 5: False, 6: False}


def test_ratio_counts_null_flags_and_is_null_without_rows(spark):
    flags = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, is_spam boolean")
    assert spam_ratio(flags).collect()[0].ratio == 1 / 3
    assert spam_ratio(flags.limit(0)).collect()[0].ratio is None


def test_recall_counts_null_predictions_as_wrong(spark):
    preds = spark.createDataFrame([("spam", "spam"), ("spam", None), ("ham", "ham")], "label string, prediction string")
    assert {r.label: r.ratio for r in recall_by_label(preds).collect()} == {"spam": 0.5, "ham": 1.0}
