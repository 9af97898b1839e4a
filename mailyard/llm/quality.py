"""Score the quality of documents with a classifier learnt from good examples only.

Trusted good documents are positives; the rest of the web is unlabelled, a mixture of good
and bad. The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning: the bad part of the unlabelled loss is what remains after taking away the share
that good documents explain, given the estimated share of good documents (the class prior),
and it is never let below zero, which is what overfitting would do.

Features are 31 measures of a whole text's characters, words and lines, so they work in any
language. Fitting takes a bounded sample; scoring is one pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from mailyard.llm.staging import small_batches
from mailyard.llm.word_hashes import hash_words, mix

#: Bytes that are counted together.
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".", ",", "!", "?:;", "'\"()-",
           "|", "#", "$", "%", "&", "*", "<>{}[]=/\\", "@_~^`+", "\n", " \t\r"]
#: Rows of each kind that fitting learns from.
SAMPLE = 10_000


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measures per text; a text without words gets zeros."""
    words = hash_words(texts, lower=False)
    n = np.diff(words.first)
    text_of = np.repeat(np.arange(len(n)), n)
    per_word = np.maximum(n, 1)
    total = lambda x: np.bincount(text_of, x, len(n))
    data, starts, ends = words.data, words.starts, words.ends
    kind = np.full(256, len(CLASSES), np.uint8)
    for i, chars in enumerate(CLASSES):
        kind[np.frombuffer(chars.encode(), np.uint8)] = i
    kinds = kind[data]
    edges = np.concatenate([starts[words.first[:-1][n > 0]], [len(data)]])
    counts = np.zeros((len(n), len(CLASSES) + 1))
    for row, a, b in zip(np.flatnonzero(n > 0), edges[:-1], edges[1:], strict=True):
        counts[row] = np.bincount(kinds[a:b], minlength=len(CLASSES) + 1)
    size = np.maximum(counts.sum(1), 1)
    if not len(starts):
        return np.zeros((len(n), len(CLASSES) + 13))
    length = ends - starts
    first, last = kinds[starts], kinds[ends - 1]
    distinct = text_of[np.unique(mix(words.hashes + mix(text_of.astype(np.uint64))), return_index=True)[1]]
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1]))
    shapes = [
        total(length) / per_word / 10, np.sqrt(total(length ** 2) / per_word) / 10, np.log1p(n) / 10,
        np.bincount(distinct, minlength=len(n)) / per_word, total(again) / per_word, total(first == 0) / per_word,
        total((first == 0) & (last == 0)) / per_word, total((last >= 5) & (last <= 15)) / per_word, total(last == 3) / per_word,
        total(length == 1) / per_word, total(length > 14) / per_word, (n > 0) * 1.0,
    ]
    return np.column_stack([np.sqrt(counts / size[:, None]), *shapes])


@dataclass
class QualityModel:
    """A logistic model over standardised measures and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        return np.column_stack([x, x * x, np.ones(len(x))])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss, by Adam on all rows."""
    model = QualityModel(unlabelled.mean(0), unlabelled.std(0) + 1e-3, np.zeros(0))
    p, u = model.inputs(positive), model.inputs(unlabelled)
    w, m, v = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        good_grad = -prior * p.T @ sigmoid(-zp) / len(p)
        bad_grad = u.T @ sigmoid(zu) / len(u) - prior * p.T @ sigmoid(zp) / len(p)
        grad = (good_grad + bad_grad if bad >= 0 else -bad_grad) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        w = w - 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.weights = w
    return model


def _sample_features(documents: DataFrame) -> np.ndarray:
    """Measures of about SAMPLE documents (doc_id, text), or of all if there are fewer."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(text_features(batch["text"])), pa.list_(pa.float64()))], names=["x"])

    share = SAMPLE / max(1, documents.select("doc_id").count())
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30)))
    x = chosen.select("text").mapInArrow(measure, "x array<double>").toArrow()["x"].combine_chunks()
    return x.flatten().to_numpy().reshape(len(x), -1) if len(x) else np.zeros((0, 1))


def undecided() -> QualityModel:
    """A model that gives every text one half, for when there is nothing to learn from."""
    size = text_features(pa.array([""])).shape[1]
    return QualityModel(np.zeros(size), np.ones(size), np.zeros(2 * size + 1))


def fit_quality(positives: DataFrame, unlabelled: DataFrame, prior: float) -> QualityModel:
    """Fit on texts known to be good and on texts of unknown quality (doc_id, text); without either, ``undecided``."""
    good, rest = _sample_features(positives), _sample_features(unlabelled)
    return fit_positive_unlabelled(good, rest, prior) if len(good) and len(rest) else undecided()


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(text_features(batch["text"])))],
                                             names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns; null counts as an empty text.

    Only texts go to Python, and only decisions come back.
    """

    @F.arrow_udf(BooleanType())
    def good(texts: pa.Array) -> pa.Array:
        parts = small_batches(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
        return pa.concat_arrays([pa.array(model.score(text_features(part["text"])) >= least) for part in parts] or [pa.array([], pa.bool_())])

    return documents.where(good("text"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of all documents, chosen by their id, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_from_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled good documents that are not held out, and on all unlabelled ones.

    The prior is the share of good documents among the labelled ones that are not held out. If all
    documents have labels, all of them stand for the mixture, labels unseen. Without any good
    document, the model is ``undecided``.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return undecided()
    good = documents.select("doc_id", "text").join(known.where("quality = 1"), "doc_id", "left_semi")
    rest = documents.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_anti")
    return fit_quality(good, documents if rest.isEmpty() else rest, prior)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of one half."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_from_labels(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
