"""Saved models, keyed by the training data they were fitted on.

Training and scoring are separate jobs: training saves a fitted pipeline, scoring loads it.
A model is published under ``<checkpoint>/models/<kind>-<fingerprint>``, where the
fingerprint covers the training table's files (paths, sizes and modification times), so a
changed table gets a new model. Publishing saves to a new folder and renames it into
place, so a reader never sees a half-written model; when two jobs race, the first rename
wins and the other keeps its own copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ..session import checkpoint_root, fresh_folder
from ..store import hadoop_fs, path_exists


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the (path, size, modification time) of every file below ``path``."""
    fs, hpath = hadoop_fs(spark, path)
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def registry_path(spark: SparkSession, kind: str, training_path: str) -> str:
    return f"{checkpoint_root(spark)}/models/{kind}-{fingerprint(spark, training_path)}"


def publish(spark: SparkSession, model: PipelineModel, target: str) -> str:
    """Save ``model`` and move it to ``target`` unless a model is already there."""
    if path_exists(spark, f"{target}/metadata"):
        return target
    staged = fresh_folder(spark, "model-staging")
    model.write().save(staged)
    fs, src = hadoop_fs(spark, staged)
    dst = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(dst.getParent())
    return target if fs.rename(src, dst) else staged


def load_or_fit(spark: SparkSession, kind: str, training_path: str,
                fit: Callable[[], PipelineModel]) -> tuple[PipelineModel, str]:
    """The published model for this training data, fitting and publishing it when absent."""
    target = registry_path(spark, kind, training_path)
    if path_exists(spark, f"{target}/metadata"):
        return PipelineModel.load(target), target
    model = fit()
    return model, publish(spark, model, target)
