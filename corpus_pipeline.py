"""Turn a table of documents into packed training sequences.

Each stage reads what the one before it kept, written as Parquet. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import quality
from mailyard.llm.decontamination import contaminated
from mailyard.llm.ngram_join import similar_documents
from mailyard.llm.packing import pack
from mailyard.llm.pii import pseudonymise
from mailyard.llm.token_ids import default_tokenizer
from mailyard.session import fresh_folder, staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    fit = quality.fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, fit)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more over five-word n-grams, keep the smallest doc_id.

    Rows are told apart by doc_id and text together, as a doc_id can be missing or stand for several texts.
    """
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = similar_documents(rows.select(F.col("row_key").alias("doc_id"), "text"), size=5, part=4, whole=5)
    members = staged(groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
                     .join(rows.select("row_key", "doc_id").distinct(), "row_key"), "similar-rows")
    firsts = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    copies = members.join(firsts, "component_id").where("row_key != first.row_key").select("row_key")
    return rows.join(copies, "row_key", "left_anti").dropDuplicates(["row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question; as above, rows are told apart by doc_id and text."""
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    leaks = contaminated(rows.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymise(docs, key="corpus")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences that keep the mixture of sources."""
    return pack(docs, default_tokenizer(), end_id=2, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
