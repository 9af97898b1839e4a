"""Take newly arrived mail from raw files to stored and analysed messages in one run.

Each run adds one segment to ``emails``, whose tag it first notes in ``new_mail_runs``. Once all
its messages are analysed, ``analysed_segments`` names it too. So a run also completes what a
stopped run had stored, and never touches other mail.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.classify import load_model
from ..operators.entities import flatten_annotations, pivot_mentions
from ..operators.tagger import gazetteer_from_mentions, tag_bodies
from ..session import build_session, fresh_folder
from ..sources.tables import mail_file_listing, read_table, table_path
from ..store import TableStore, glob_literal
from .ingest import directory_files, ingest_files
from .language import language_model_of_tables, languages_of
from .spam import spam_flags_of, spam_model_of_tables
from .views import enriched

RUNS, ANALYSED = "tag string", "segment string"


def _lacking(messages: DataFrame, store: TableStore, table: str) -> DataFrame:
    return messages.join(store.read(table).select("id"), "id", "left_anti")


def ingest_and_analyse(spark: SparkSession, files: DataFrame, store: TableStore, language: PipelineModel,
                       spam: PipelineModel, gazetteer: DataFrame) -> DataFrame:
    """Store the new files of a listing, analyse them, and return them with their analyses."""
    tag = uuid.uuid4().hex[:12]
    store.append("new_mail_runs", spark.createDataFrame([(tag,)], RUNS))
    ingest_files(spark, files, store, tag)
    runs = {r["tag"] for r in store.read("new_mail_runs", RUNS).collect()}
    done = {r["segment"] for r in store.read("analysed_segments", ANALYSED).collect()} \
        if store.exists("analysed_segments") else set()
    segments = [s.path for s in store.segments("emails")
                if s.complete and s.path.rsplit("-", 1)[-1] in runs and s.path.rsplit("/", 1)[-1] not in done]
    messages = spark.read.schema(schemas.EMAILS).parquet(*[glob_literal(p) for p in segments])

    store.append("language", languages_of(_lacking(messages, store, "language"), language))
    store.append("is_spam", spam_flags_of(_lacking(messages, store, "is_spam"), spam))
    store.append("temp_entities", tag_bodies(_lacking(messages, store, "temp_entities"), gazetteer, text="body"))
    mentions = store.read("temp_entities").join(_lacking(messages, store, "entities").select("id"), "id", "left_semi")
    store.append("entities", pivot_mentions(mentions))
    names = [(p.rsplit("/", 1)[-1],) for p in segments]
    store.append("analysed_segments", spark.createDataFrame(names, ANALYSED))

    view = enriched(messages, store.read("language"), store.read("is_spam"), store.read("entities"))
    return view.select("filepath", "date", "from", "subject", "body", "language", "is_spam", "loc", "org", "per")


def process_new_mail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The messages of the folder's ``mail_files`` that its ``emails`` lack, stored and analysed."""
    store = TableStore(spark, fresh_folder(spark, "new-mail"), {"emails": table_path(source_dir, "emails")})
    spam, _ = spam_model_of_tables(spark, source_dir)
    names = gazetteer_from_mentions(flatten_annotations(read_table(spark, source_dir, "ner_output")))
    return ingest_and_analyse(spark, mail_file_listing(spark, source_dir), store,
                              language_model_of_tables(spark, source_dir), spam, names)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Store and analyse the new files of a mail directory.")
    ap.add_argument("--mail-dir", required=True)
    ap.add_argument("--store", required=True)
    ap.add_argument("--language-model", required=True)
    ap.add_argument("--spam-model", required=True)
    ap.add_argument("--gazetteer-from", required=True, help="Parquet tagger output to learn names from")
    args = ap.parse_args(argv)
    spark = build_session("mailyard-new-mail")
    names = gazetteer_from_mentions(flatten_annotations(spark.read.parquet(args.gazetteer_from)))
    print(ingest_and_analyse(spark, directory_files(spark, args.mail_dir), TableStore(spark, args.store), load_model(args.language_model),
                             load_model(args.spam_model), names).count())
