"""Streaming versions of the store jobs.

* ``start_ingest``: mail files landing as listings are ingested batch by batch; the end
  state equals one batch ingest of everything (paths already stored are skipped).
* ``start_spam_flags``: classifier output is flagged and appended to ``is_spam``; after each
  batch the running spam ratio (the newest log row's totals plus the batch) is appended to
  ``spam_ratio_log``.
* ``start_entities``: tagger output is flattened and appended to ``temp_entities``; each
  message's mentions are kept in streaming state, which ``current_entities`` reads.
* ``start_language``: newly stored messages get a language row each.
* ``start_hourly_arrivals``: files and bytes per hour of file time, counting each path
  once and dropping nothing for arriving late; the ``hourly_arrivals`` table is updated
  per batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from .. import schemas
from ..functions import hour_of
from ..operators.entities import ENTITY_TYPES, flatten_annotations
from ..operators.spam import flags_from_scores
from ..plans.ingest import ingest_files
from ..plans.language import languages_of
from ..store import TableStore, glob_literal
from .common import batch_tag, landing_stream, start, use_disk_state

SPAM_RATIO_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("flagged", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
])

HOURLY_ARRIVALS = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("files", T.LongType()),
    T.StructField("bytes", T.LongType()),
])


def start_ingest(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = False):
    """Ingest mail file listings (path, modification_time, length, content) as they land.

    Each row carries its file and row position, so a batch is de-duplicated on narrow keys
    like a batch ingest.
    """
    stream = landing_stream(spark, landing_dir, schemas.MAIL_FILES, files_per_batch).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_files(batch.sparkSession, batch, store)

    return start(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def start_spam_flags(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = False):
    """Flag classifier output as it lands and keep a running spam ratio."""
    stream = landing_stream(spark, landing_dir, schemas.SPAM_SCORES, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = store.committed_tag("spam_ratio_log", batch_tag(checkpoint, batch_id, 1))
        if done:
            return
        flags_path = store.append("is_spam", flags_from_scores(batch), batch_tag(checkpoint, batch_id, 0))
        counts = session.read.schema(schemas.IS_SPAM).parquet(glob_literal(flags_path)).agg(
            F.count_if(F.col("is_spam")).alias("flagged"), F.count(F.lit(1)).alias("rows")
        )
        log_paths = store.paths("spam_ratio_log")
        totals = counts
        if log_paths:
            newest = session.read.schema(SPAM_RATIO_LOG).parquet(glob_literal(log_paths[-1])).orderBy(
                F.desc("batch_id")).limit(1).select("flagged", "rows")
            totals = counts.unionByName(newest)
        totals = totals.agg(F.sum("flagged").alias("flagged"), F.sum("rows").alias("rows"))
        row = totals.select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.col("flagged").cast("long"), F.col("rows").cast("long"),
            F.try_divide(F.col("flagged").cast("double"), F.col("rows").cast("double")).alias("ratio"),
        )
        store.append("spam_ratio_log", row, batch_tag(checkpoint, batch_id, 1))

    return start(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


#: What a stream keeps of each message: its mentions, as three lists of equal length.
KEPT_MENTIONS = "pos array<int>, entity_type array<string>, chunk array<string>"


def _keep_mentions(key, batches, state):
    """Add a message's new mentions to those kept; nothing goes on to the sink."""
    pos, types, chunks = (list(x) for x in state.get) if state.exists else ([], [], [])
    for pdf in batches:
        pos += pdf["pos"].tolist()
        types += [t if isinstance(t, str) else None for t in pdf["entity_type"]]
        chunks += [c if isinstance(c, str) else None for c in pdf["finished_ner_chunk"]]
    state.update((pos, types, chunks))
    yield from ()


def start_entities(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                   files_per_batch: int | None = None, available_now: bool = False):
    """Follow tagger output as it lands; returns two streaming queries.

    One appends each batch's mentions to ``temp_entities``. The other keeps every message's
    mentions in streaming state (on disk, keyed by id), from which ``current_entities`` reads the
    entities as of the last finished batch. Work per batch follows the batch, not the table.
    """
    use_disk_state(spark)
    stream = landing_stream(spark, landing_dir, schemas.NER_OUTPUT, files_per_batch)
    mentions = flatten_annotations(stream)

    def stage(batch: DataFrame, batch_id: int) -> None:
        store.append("temp_entities", batch, batch_tag(f"{checkpoint}/mentions", batch_id, 0))

    kept = mentions.groupBy("id").applyInPandasWithState(
        _keep_mentions, "id long", KEPT_MENTIONS, "update", GroupStateTimeout.NoTimeout,
    )
    return [
        start(mentions.writeStream.foreachBatch(stage), f"{checkpoint}/mentions", available_now),
        start(kept.writeStream.outputMode("update").format("noop"), f"{checkpoint}/entities", available_now),
    ]


def current_entities(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The ``entities`` rows of all tagger output that the streams of ``start_entities`` have finished.

    Spark's own state reader gives one row per message, so nothing is shuffled or merged. It can
    run beside the streams.
    """
    kept = F.col("value.groupState")
    mentions = F.arrays_zip(kept["pos"].alias("pos"), kept["chunk"].alias("chunk"), kept["entity_type"].alias("entity_type"))

    def chunks_of(label: str) -> Column:
        named = F.filter("mentions", lambda m: (m["entity_type"] == label) & m["chunk"].isNotNull())
        return F.transform(F.array_sort(named), lambda m: m["chunk"])

    state = spark.read.format("statestore").load(f"{checkpoint}/entities")
    return state.select(F.col("key.id").alias("id"), mentions.alias("mentions")).select(
        "id", *[chunks_of(label).alias(column) for label, column in ENTITY_TYPES])


def start_language(spark: SparkSession, landing_dir: str, model: PipelineModel, store: TableStore,
                   checkpoint: str, files_per_batch: int | None = None, available_now: bool = False):
    """Detect the language of stored messages as they land; one row per id.

    Ids already seen are dropped by the stream's own state (on disk, keyed by id), so a
    batch's work follows the batch and never rereads the language table.
    """
    use_disk_state(spark)
    stream = landing_stream(spark, landing_dir, schemas.EMAILS, files_per_batch) \
        .select("id", "body").dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append("language", languages_of(batch, model), batch_tag(checkpoint, batch_id, 0))

    return start(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def start_hourly_arrivals(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = False):
    """Files and bytes per hour of file time, each path counted once, none dropped as late."""
    use_disk_state(spark)
    stream = landing_stream(spark, landing_dir, schemas.MAIL_FILES, files_per_batch) \
        .select("path", "modification_time", "length")
    hourly = (
        stream.dropDuplicates(["path"])
        .groupBy(hour_of("modification_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = store.read("hourly_arrivals", HOURLY_ARRIVALS)
        updated = current.join(batch.select("hour"), "hour", "left_anti").unionByName(
            batch.select("hour", F.col("files").cast("long"), F.col("bytes").cast("long"))
        )
        store.overwrite("hourly_arrivals", updated, batch_tag(checkpoint, batch_id, 0))

    return start(hourly.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)
