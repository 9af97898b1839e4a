"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.rows import prose


def test_stages_keep_columns_and_end_in_sequences(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.count()
        assert before / 2 < rows <= before
        docs, before = kept, rows
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_copies_are_dropped_by_row_and_not_by_doc_id(spark):
    a, b, c, d, e = (prose(60, i) for i in range(5))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, d), (None, e), (None, d), (None, prose(60, 9)), (None, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    expected = [(1, a), (2, b), (3, c), (3, d), (None, e), (None, prose(60, 9)), (None, None), (4, None)]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, expected))


def test_leaks_are_dropped_by_row_and_not_by_doc_id(spark, tmp_path):
    item, other = prose(40, 1), prose(60, 2)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, item), (1, other), (None, f"{other} {item}"), (None, other), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [(1, other), (None, other), (2, None)]))


def test_empty_tables(spark, tmp_path, data_root):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
