"""Entity mentions: flatten tagger output, pivot per message, and rank and pair mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import staged

# Entity types the store keeps, as (tagger label, entities column).
ENTITY_TYPES = [("LOC", "loc"), ("ORG", "org"), ("PER", "per")]
KEPT_TYPES = [t for t, _ in ENTITY_TYPES]


def entity_types_of(metadata: Column) -> Column:
    """The ``_2`` values of metadata pairs whose ``_1`` is exactly 'entity', in order."""
    pairs = F.coalesce(metadata, F.array().cast("array<struct<_1:string,_2:string>>"))
    return F.transform(F.filter(pairs, lambda p: p["_1"] == F.lit("entity")), lambda p: p["_2"])


def flatten_annotations(tagged: DataFrame, chunks: str = "finished_ner_chunk",
                        metadata: str = "finished_ner_chunk_metadata") -> DataFrame:
    """One mention row per chunk: (id, pos, finished_ner_chunk, entity_type).

    The k-th chunk pairs with the k-th entity type; the shorter list is padded with null and
    a null array counts as empty. Runs within each row, without a shuffle.
    """
    chunk_list = F.coalesce(F.col(chunks), F.array().cast("array<string>"))
    type_list = entity_types_of(F.col(metadata))
    n = F.greatest(F.size(chunk_list), F.size(type_list))
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return (
        tagged.select("id", chunk_list.alias("_chunks"), type_list.alias("_types"), F.explode(positions).alias("pos"))
        .select(
            "id",
            F.col("pos").cast("int").alias("pos"),
            F.try_element_at("_chunks", F.col("pos") + 1).alias("finished_ner_chunk"),
            F.try_element_at("_types", F.col("pos") + 1).alias("entity_type"),
        )
    )


def pivot_mentions(mentions: DataFrame) -> DataFrame:
    """One row per id with mentions: loc, org and per chunk lists in text order.

    Null chunks are left out and a type without mentions gives []. The type list is fixed,
    so Spark needs no job to discover pivot values.
    """
    def chunks_of(label: str) -> Column:
        picked = F.when((F.col("entity_type") == label) & F.col("finished_ner_chunk").isNotNull(),
                        F.struct("pos", "finished_ner_chunk"))
        return F.transform(F.array_sort(F.collect_list(picked)), lambda s: s["finished_ner_chunk"])

    return mentions.groupBy("id").agg(*[chunks_of(label).alias(col) for label, col in ENTITY_TYPES]) \
        .select("id", "loc", "org", "per")


def store_mentions(mentions: DataFrame, emails: DataFrame) -> DataFrame:
    """Mentions of PER, ORG or LOC with a chunk, of messages present in ``emails``."""
    ids = emails.select("id")
    return (
        mentions.filter(F.col("finished_ner_chunk").isNotNull() & F.col("entity_type").isin(KEPT_TYPES))
        .join(ids, "id", "left_semi")
    )


def top_chunks(mentions: DataFrame, k: int = 20) -> DataFrame:
    """Per type, the ``k`` chunks with most mentions (ties by chunk in code-point order).

    Counting is partially aggregated before the shuffle, and the rank filter becomes a
    per-partition group limit, so a hot chunk or a type with many chunks stays cheap.
    """
    counts = mentions.groupBy("entity_type", F.col("finished_ner_chunk").alias("chunk")).agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("id").alias("messages")
    )
    w = Window.partitionBy("entity_type").orderBy(F.desc("mentions"), F.asc("chunk"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("entity_type", F.col("rank").cast("int"), "chunk", "mentions", "messages")
    )


def person_org_pairs(mentions: DataFrame, min_messages: int = 2) -> DataFrame:
    """(person, organisation) pairs named together in at least ``min_messages`` messages.

    The distinct names of each message are written once, and the mentions are not read again. A
    name seen in fewer messages cannot be in such a pair, so rare names are pruned before the join
    on id that forms pairs; adaptive execution splits a message with many names.
    """
    names = staged(mentions.filter(F.col("entity_type").isin("PER", "ORG"))
                   .select("id", "entity_type", F.col("finished_ner_chunk").alias("name")).distinct(), "message-names")
    frequent = names.groupBy("entity_type", "name").count().filter(F.col("count") >= min_messages).drop("count")
    paired = staged(names.join(frequent, ["entity_type", "name"], "left_semi"), "frequent-names")

    def named(label: str, column: str) -> DataFrame:
        return paired.filter(F.col("entity_type") == label).select("id", F.col("name").alias(column))

    return (
        named("PER", "person").join(named("ORG", "organisation"), "id")
        .groupBy("person", "organisation")
        .agg(F.count(F.lit(1)).alias("messages"))
        .filter(F.col("messages") >= min_messages)
    )


def messages_mentioning(mentions: DataFrame, emails: DataFrame, name: str) -> DataFrame:
    """Stored messages with a mention equal to ``name`` after trimming and lower-casing."""
    from ..functions import trim_space

    wanted = F.lower(trim_space(F.lit(name)))
    hits = (
        mentions.filter(F.lower(trim_space("finished_ner_chunk")) == wanted)
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("entity_type")).alias("entity_types"))
    )
    return emails.select("id", "date", "subject").join(hits, "id")
