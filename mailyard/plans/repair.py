"""Clean a store after repeated loads of the same files.

Of all loads of a file the one with the smallest id stays. It takes over each kind of analysis
from the smallest id among the loads that has any. The analyses are written before the
messages, so a run stopped in between leaves readable tables and can simply be repeated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.entities import flatten_annotations, pivot_mentions
from ..operators.spam import flag_per_message, flags_from_scores
from ..session import build_session, fresh_folder, staged
from ..sources.tables import read_table, table_path
from ..store import TableStore


def carried_over(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows of an analysis under the kept ids of ``loads`` (id, kept); those of other ids go."""
    known = rows.join(loads, "id")
    source = known.groupBy("kept").agg(F.min("id").alias("id"))
    return rows.join(source, "id").withColumn("id", F.col("kept")).drop("kept")


def repair(store: TableStore, tagged: DataFrame | None = None) -> DataFrame:
    """Rewrite ``emails``, ``is_spam``, ``entities`` and ``language`` with one load per file.

    With ``tagged``, raw tagger output, ``entities`` is rebuilt from it; otherwise the stored
    rows are carried over. Returns (id, filepath, loads, is_spam, loc, org, per) of the kept
    messages, ``loads`` as before the repair.
    """
    emails = store.read("emails")
    files = staged(emails.groupBy("filepath").agg(F.min("id").alias("kept"), F.count("*").alias("loads")), "loads")
    loads = staged(emails.select("id", "filepath").join(files, "filepath").select("id", "kept"), "load-ids")
    if tagged is None:
        entities = carried_over(store.read("entities"), loads)
    else:
        entities = pivot_mentions(flatten_annotations(carried_over(tagged, loads)))
    store.overwrite("entities", entities)
    store.overwrite("is_spam", carried_over(store.read("is_spam"), loads))
    if store.exists("language"):
        store.overwrite("language", store.read("language").join(files.select(F.col("kept").alias("id")), "id", "left_semi"))
    store.overwrite("emails", emails.join(files.select(F.col("kept").alias("id")), "id", "left_semi"))
    return (
        files.select(F.col("kept").alias("id"), "filepath", "loads")
        .join(flag_per_message(store.read("is_spam")), "id", "left")
        .join(store.read("entities"), "id", "left")
    )


def repair_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's ``emails`` and their analyses, repaired in a new store."""
    store = TableStore(spark, fresh_folder(spark, "repair"), {"emails": table_path(source_dir, "emails")})
    store.overwrite("is_spam", flags_from_scores(read_table(spark, source_dir, "spam_scores")))
    return repair(store, read_table(spark, source_dir, "ner_output"))


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Keep one load of each file in a store, with its analyses.")
    ap.add_argument("--store", required=True)
    ap.add_argument("--tagger-output", help="Parquet tagger output to rebuild entities from")
    args = ap.parse_args(argv)
    spark = build_session("mailyard-repair")
    tagged = spark.read.parquet(args.tagger_output) if args.tagger_output else None
    repair(TableStore(spark, args.store), tagged).groupBy("loads").count().orderBy("loads").show()
