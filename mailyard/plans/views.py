"""The combined view: each stored message with all its analyses.

Analyses are written at different times, so the view left-joins each one on ``id``: a
message newer than every analysis stays, with null analysis columns, and analysis rows of
ids not in ``emails`` drop out. All joins are on ``id``; after the first shuffle of
``emails`` the later joins reuse its partitioning and shuffle only the narrow analysis
side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.entities import flatten_annotations
from ..operators.spam import flag_per_message, flags_from_scores
from ..session import fresh_folder
from ..sources.tables import read_table
from ..store import TableStore
from .entities import build_entities
from .language import language_model_of_tables, run_add_language

VIEW_NAME = "enriched_view"


def enriched(emails: DataFrame, language: DataFrame, is_spam: DataFrame, entities: DataFrame) -> DataFrame:
    """Messages with language, combined spam flag and entity lists."""
    return (
        emails.join(language.select("id", "language"), "id", "left")
        .join(flag_per_message(is_spam), "id", "left")
        .join(entities.select("id", "loc", "org", "per"), "id", "left")
        .select(*schemas.EMAIL_COLUMNS, "language", "is_spam", "loc", "org", "per")
    )


def enriched_from_store(store: TableStore, view: str | None = VIEW_NAME) -> DataFrame:
    df = enriched(store.read("emails"), store.read("language"), store.read("is_spam"), store.read("entities"))
    if view:
        df.createOrReplaceTempView(view)
    return df


def analysed_store(spark: SparkSession, source_dir: str) -> TableStore:
    """A new store over the folder's ``emails`` with the three analyses written into it."""
    store = TableStore(spark, fresh_folder(spark, "view"), {"emails": f"{source_dir.rstrip('/')}/emails.parquet"})
    run_add_language(store.read("emails"), language_model_of_tables(spark, source_dir), store)
    store.overwrite("is_spam", flags_from_scores(read_table(spark, source_dir, "spam_scores")))
    build_entities(flatten_annotations(read_table(spark, source_dir, "ner_output")), store)
    return store


def register_views(store: TableStore, names: tuple[str, ...] = ("emails", "language", "is_spam", "entities")) -> None:
    """Expose store tables as temporary views of the same names for SQL users."""
    for name in names:
        store.read(name).createOrReplaceTempView(name)


def enriched_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined view of the folder's tables, also registered as the ``enriched_view`` view."""
    return enriched_from_store(analysed_store(spark, source_dir))


def summarise_by_language(view: DataFrame) -> DataFrame:
    """Per language: messages, spam ratio, messages with entities and mention totals."""
    def total(c: str):
        return F.sum(F.coalesce(F.size(F.col(c)), F.lit(0))).cast("long")

    has_entities = F.col("loc").isNotNull() | F.col("org").isNotNull() | F.col("per").isNotNull()
    return view.groupBy("language").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_if(F.col("is_spam")) / F.count(F.lit(1))).cast("double").alias("spam_ratio"),
        F.count_if(has_entities).alias("with_entities"),
        total("per").alias("per_mentions"),
        total("org").alias("org_mentions"),
        total("loc").alias("loc_mentions"),
    )


def language_spam_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarise_by_language(enriched_view(spark, source_dir))
