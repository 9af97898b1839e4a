"""Language jobs and reports.

``run_add_language`` reads only ``id`` and the body prefix, detects a language per message
and replaces the store's ``language`` table (readers keep the previous table until the
write commits). The detector is trained from any table of texts with known languages.
"""

from __future__ import annotations

import argparse

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import body_prefix, clean_text, mailbox_of
from ..operators.classify import load_model, save_model, train_test_split
from ..operators.language import detect_language, fit_language_model
from ..session import build_session, fresh_folder
from ..sources.tables import read_table, table_path
from ..store import TableStore
from .models import load_or_fit


def language_model_of_tables(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The detector for the folder's ``documents`` (text, lang), fitted once and then loaded."""
    documents = table_path(source_dir, "documents")
    model, _ = load_or_fit(
        spark, "language-two-forms", documents,
        lambda: fit_language_model(read_table(spark, source_dir, "documents").select("text", "lang")),
    )
    return model


def languages_of(emails: DataFrame, model: PipelineModel) -> DataFrame:
    """(id, language) of every stored message, from its body prefix."""
    prefixes = emails.select("id", body_prefix("body").alias("text"))
    return detect_language(model, prefixes).select("id", "language")


def run_add_language(emails: DataFrame, model: PipelineModel, store: TableStore) -> DataFrame:
    """Replace the store's ``language`` table; returns the written table."""
    store.overwrite("language", languages_of(emails, model))
    return store.read("language")


def train_detector(samples: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the train side of (doc_id, text, lang), save the model, and report its recall.

    Per ``lang`` of the test side: its texts, and the share detected right as written and as
    the store would hold them.
    """
    sides = train_test_split(samples.select("doc_id", "text", "lang"), key="doc_id")
    save_model(fit_language_model(sides.filter("split = 'train'")), model_dir)
    model = load_model(model_dir)
    test = sides.filter("split = 'test'").select("lang", "text", clean_text("text").alias("stored"))
    written = detect_language(model, test).withColumnRenamed("language", "as_written")
    both = detect_language(model, written.drop("text"), "stored")

    def recall(detected: str):
        return F.avg((F.col(detected) == F.col("lang")).cast("double"))

    return both.groupBy("lang").agg(F.count("*").alias("texts"), recall("as_written").alias("recall_written"),
                                    recall("language").alias("recall_stored"))


def train_language_detector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out recall of a detector trained on the folder's ``language_samples`` and saved."""
    return train_detector(read_table(spark, source_dir, "language_samples"), fresh_folder(spark, "language-model"))


def _language_store(spark: SparkSession, source_dir: str) -> tuple[TableStore, DataFrame]:
    store = TableStore(spark, fresh_folder(spark, "language"))
    written = run_add_language(read_table(spark, source_dir, "emails"),
                               language_model_of_tables(spark, source_dir), store)
    return store, written


def add_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language table written for the folder's ``emails``."""
    return _language_store(spark, source_dir)[1]


# Messages per language over the language table registered as a view, most frequent first.
LANGUAGE_COUNTS_SQL = """
SELECT language, count(*) AS n FROM {view} GROUP BY language ORDER BY n DESC, language ASC
"""


def count_languages(language: DataFrame, view: str = "language") -> DataFrame:
    """Messages per language, most frequent first (ties by language), in SQL over a view."""
    language.createOrReplaceTempView(view)
    return language.sparkSession.sql(LANGUAGE_COUNTS_SQL.format(view=view))


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per detected language of the folder's ``emails``, most frequent first."""
    return count_languages(add_language(spark, source_dir))


def emails_with_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored message with its detected language (inner join on id)."""
    return read_table(spark, source_dir, "emails").join(add_language(spark, source_dir), "id", "inner")


def language_by_mailbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per mailbox and detected language (null when a message has none)."""
    emails = read_table(spark, source_dir, "emails").select("id", "filepath")
    joined = emails.join(add_language(spark, source_dir), "id", "left")
    return joined.groupBy(mailbox_of("filepath").alias("mailbox"), "language").agg(
        F.count(F.lit(1)).alias("messages")
    )


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Detect the language of every stored message.")
    ap.add_argument("--store", required=True)
    model_from = ap.add_mutually_exclusive_group(required=True)
    model_from.add_argument("--training", help="Parquet table with text and lang columns")
    model_from.add_argument("--model-dir", help="folder of a detector saved by train-language")
    args = ap.parse_args(argv)
    spark = build_session("mailyard-language")
    store = TableStore(spark, args.store)
    if args.model_dir:
        model = load_model(args.model_dir)
    else:
        model = fit_language_model(spark.read.parquet(args.training).select("text", "lang"))
    count_languages(run_add_language(store.read("emails"), model, store)).show()


def train_main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Train and save a language detector; report held-out recall.")
    ap.add_argument("--training", required=True, help="Parquet table with doc_id, text and lang columns")
    ap.add_argument("--model-dir", required=True, help="new folder for the detector")
    args = ap.parse_args(argv)
    train_detector(build_session("mailyard-train-language").read.parquet(args.training), args.model_dir).show()


if __name__ == "__main__":
    main()
