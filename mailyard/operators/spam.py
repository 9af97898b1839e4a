"""Spam flags from classifier annotations, and spam ratios."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def first_result(annotations: Column) -> Column:
    """``result`` of the first annotation, null when the array is null or empty."""
    return F.try_element_at(annotations, F.lit(1))["result"]


def spam_flag(annotations: Column) -> Column:
    """True when the first annotation says exactly 'spam', false for anything else, null
    when there is no annotation."""
    has_any = F.coalesce(F.size(annotations), F.lit(-1)) > 0
    return F.when(has_any, F.coalesce(first_result(annotations) == F.lit("spam"), F.lit(False)))


def flags_from_scores(scores: DataFrame, annotations: str = "category") -> DataFrame:
    """One (id, is_spam) row per classifier output row."""
    return scores.select("id", spam_flag(F.col(annotations)).alias("is_spam"))


def spam_ratio(flags: DataFrame) -> DataFrame:
    """True flags divided by all rows, null flags included; null when there are no rows."""
    return flags.agg(
        F.try_divide(F.count_if(F.col("is_spam")).cast("double"), F.count(F.lit(1)).cast("double")).alias("ratio")
    )


def flag_per_message(flags: DataFrame) -> DataFrame:
    """One flag per id: true if any row is true, else false if any is false, else null."""
    return flags.groupBy("id").agg(F.max("is_spam").alias("is_spam"))


def recall_by_label(predictions: DataFrame, ratio: str = "ratio") -> DataFrame:
    """Per true label: rows whose prediction equals the label / rows; null predictions are wrong."""
    hit = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return predictions.groupBy("label").agg(
        (F.count_if(hit) / F.count(F.lit(1))).cast("double").alias(ratio)
    )


@F.pandas_udf(DoubleType())
def sign_test(a: pd.Series, b: pd.Series) -> pd.Series:
    """Chance that a fair coin, thrown a + b times, falls at least as unevenly as a to b (both sides count)."""

    def chance(a: int, b: int) -> float:
        n, least = a + b, min(a, b)
        k = np.arange(1, least + 1)
        ways = np.concatenate([[0.0], np.cumsum(np.log((n - k + 1) / k))])
        return min(1.0, 2 * float(np.exp(ways - n * np.log(2)).sum()))

    return pd.Series([chance(int(x), int(y)) for x, y in zip(a, b, strict=True)], dtype=float)


def paired_comparison(predictions: DataFrame) -> DataFrame:
    """Per true label: how two classifiers differ on the same rows (label, old, new), and how likely chance explains it.

    Returns label, n, only_old and only_new (rows that one of them alone gets right) and p_value, the
    exact McNemar test on these two counts. Null predictions are wrong; without a difference p_value is 1.
    """
    old, new = (F.coalesce(F.col(c) == F.col("label"), F.lit(False)) for c in ("old", "new"))
    counts = predictions.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(old & ~new).alias("only_old"), F.count_if(new & ~old).alias("only_new"))
    return counts.withColumn("p_value", sign_test("only_old", "only_new"))
