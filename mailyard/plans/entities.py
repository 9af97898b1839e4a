"""Entity jobs and reports.

* ``build_entities``: stage tagger mentions as ``temp_entities``, then rebuild ``entities``
  from the stored mentions, so tagging never runs twice.
* ``run_add_entities``: tag stored message bodies with a gazetteer and build both tables.
* Reports: most mentioned names, mentions per month, person-organisation pairs, and the
  messages mentioning a name.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from pydoc import locate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_of
from ..operators.entities import (
    flatten_annotations,
    messages_mentioning,
    person_org_pairs,
    pivot_mentions,
    store_mentions,
    top_chunks,
)
from ..operators.tagger import capitalised_names, gazetteer_from_mentions, mentions_by, tag_bodies
from ..session import build_session, fresh_folder
from ..sources.tables import read_table
from ..store import TableStore


def build_entities(mentions: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite ``temp_entities`` with the mentions, then ``entities`` from the stored copy."""
    store.overwrite("temp_entities", mentions)
    store.overwrite("entities", pivot_mentions(store.read("temp_entities")))
    return store.read("entities")


def run_add_entities(spark: SparkSession, emails: DataFrame, gazetteer: DataFrame, store: TableStore) -> DataFrame:
    """Tag every stored body and write ``temp_entities`` and ``entities``."""
    texts = emails.select("id", F.col("body").alias("text"))
    return build_entities(tag_bodies(texts, gazetteer), store)


def _mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_annotations(read_table(spark, source_dir, "ner_output"))


def _store_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_mentions(_mentions(spark, source_dir), read_table(spark, source_dir, "emails"))


def flatten_annotations_of_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the folder's tagger output as ``temp_entities`` in a new store and return it."""
    store = TableStore(spark, fresh_folder(spark, "entities"))
    store.overwrite("temp_entities", _mentions(spark, source_dir))
    return store.read("temp_entities")


def entities_from_tagger_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """``entities`` built from the folder's tagger output, via a staged ``temp_entities``."""
    store = TableStore(spark, fresh_folder(spark, "entities"))
    return build_entities(_mentions(spark, source_dir), store)


def add_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag stored bodies with a gazetteer learnt from the folder's tagger output."""
    store = TableStore(spark, fresh_folder(spark, "entities"))
    gazetteer = gazetteer_from_mentions(_mentions(spark, source_dir))
    emails = read_table(spark, source_dir, "emails")
    return run_add_entities(spark, emails, gazetteer, store)


def tag_with_own_model(spark: SparkSession, source_dir: str,
                       tagger: Callable[[str], list[tuple[str, str]]] = capitalised_names) -> DataFrame:
    """Tag the folder's stored bodies with a user's tagger and build both tables from it."""
    store = TableStore(spark, fresh_folder(spark, "entities"))
    return build_entities(mentions_by(read_table(spark, source_dir, "emails"), tagger, "body"), store)


def top_entities(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned names per type among stored messages."""
    return top_chunks(_store_mentions(spark, source_dir), k)


def entity_mentions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mentions and messages per sent month and entity type."""
    dated = _store_mentions(spark, source_dir).join(
        read_table(spark, source_dir, "emails").select("id", "date"), "id"
    )
    return dated.groupBy(month_of("date").alias("month"), "entity_type").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("id").alias("messages")
    )


def entity_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person-organisation pairs named together in at least two stored messages."""
    return person_org_pairs(_store_mentions(spark, source_dir))


def most_mentioned(spark: SparkSession, source_dir: str, entity_type: str = "ORG") -> str | None:
    """The most mentioned chunk of a type (ties by code-point order)."""
    top = top_entities(spark, source_dir, 1).filter(F.col("entity_type") == entity_type).select("chunk").collect()
    return top[0]["chunk"] if top else None


def messages_mentioning_top_org(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Stored messages mentioning ``name`` (default: the most mentioned organisation)."""
    if name is None:
        name = most_mentioned(spark, source_dir, "ORG") or ""
    emails = read_table(spark, source_dir, "emails")
    mentions = _mentions(spark, source_dir).join(emails.select("id"), "id", "left_semi")
    return messages_mentioning(mentions, emails, name)


# Check SQL (DuckDB) over the tables as views: the tests compare these jobs with it.

# One mention per chunk of the tagger output, as ``flatten_annotations`` computes it.
FLATTEN_ANNOTATIONS_SQL = """
WITH typed AS (
  SELECT id, coalesce(finished_ner_chunk, []) AS chunks,
         list_transform(list_filter(coalesce(finished_ner_chunk_metadata, []), lambda p: p._1 = 'entity'),
                        lambda p: p._2) AS types
  FROM ner_output
), positions AS (
  SELECT id, chunks, types, unnest(range(0, greatest(len(chunks), len(types)))) AS pos FROM typed
)
SELECT id, CAST(pos AS INTEGER) AS pos, chunks[pos + 1] AS finished_ner_chunk, types[pos + 1] AS entity_type
FROM positions
"""

# Mentions of PER, ORG or LOC with a chunk, of messages present in emails.
_STORE_MENTIONS_SQL = f"""
store_mentions AS (
  SELECT m.* FROM ({FLATTEN_ANNOTATIONS_SQL}) m
  WHERE m.finished_ner_chunk IS NOT NULL AND m.entity_type IN ('PER', 'ORG', 'LOC')
    AND EXISTS (SELECT 1 FROM emails e WHERE e.id = m.id)
)"""

ENTITIES_FROM_TAGGER_OUTPUT_SQL = f"""
SELECT id,
  coalesce(list(finished_ner_chunk ORDER BY pos, finished_ner_chunk)
           FILTER (WHERE entity_type = 'LOC' AND finished_ner_chunk IS NOT NULL), []) AS loc,
  coalesce(list(finished_ner_chunk ORDER BY pos, finished_ner_chunk)
           FILTER (WHERE entity_type = 'ORG' AND finished_ner_chunk IS NOT NULL), []) AS org,
  coalesce(list(finished_ner_chunk ORDER BY pos, finished_ner_chunk)
           FILTER (WHERE entity_type = 'PER' AND finished_ner_chunk IS NOT NULL), []) AS per
FROM ({FLATTEN_ANNOTATIONS_SQL}) GROUP BY id
"""

TOP_ENTITIES_SQL = f"""
WITH {_STORE_MENTIONS_SQL},
counts AS (
  SELECT entity_type, finished_ner_chunk AS chunk, count(*) AS mentions, count(DISTINCT id) AS messages
  FROM store_mentions GROUP BY entity_type, finished_ner_chunk
)
SELECT entity_type, CAST(rank AS INTEGER) AS rank, chunk, mentions, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY mentions DESC, chunk ASC) AS rank FROM counts
) WHERE rank <= 20
"""

ENTITY_MENTIONS_BY_MONTH_SQL = f"""
WITH {_STORE_MENTIONS_SQL}
SELECT date_trunc('month', e.date) AS month, m.entity_type, count(*) AS mentions, count(DISTINCT m.id) AS messages
FROM store_mentions m JOIN emails e ON e.id = m.id
GROUP BY ALL
"""

ENTITY_COOCCURRENCE_SQL = f"""
WITH {_STORE_MENTIONS_SQL},
people AS (SELECT DISTINCT id, finished_ner_chunk AS person FROM store_mentions WHERE entity_type = 'PER'),
orgs AS (SELECT DISTINCT id, finished_ner_chunk AS organisation FROM store_mentions WHERE entity_type = 'ORG')
SELECT person, organisation, count(*) AS messages
FROM people JOIN orgs USING (id)
GROUP BY person, organisation HAVING count(*) >= 2
"""

MESSAGES_MENTIONING_SQL = f"""
WITH {_STORE_MENTIONS_SQL},
top_org AS (
  SELECT finished_ner_chunk AS name FROM store_mentions WHERE entity_type = 'ORG'
  GROUP BY finished_ner_chunk ORDER BY count(*) DESC, finished_ner_chunk ASC LIMIT 1
),
mentions AS (
  SELECT m.* FROM ({FLATTEN_ANNOTATIONS_SQL}) m WHERE EXISTS (SELECT 1 FROM emails e WHERE e.id = m.id)
),
hits AS (
  SELECT id, list_sort(list_distinct(list(entity_type))) AS entity_types FROM mentions
  WHERE lower(regexp_replace(finished_ner_chunk, '^\\s+|\\s+$', '', 'g'))
      = lower(regexp_replace((SELECT name FROM top_org), '^\\s+|\\s+$', '', 'g'))
  GROUP BY id
)
SELECT e.id, e.date, e.subject, h.entity_types FROM emails e JOIN hits h ON h.id = e.id
"""


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Build the entities table of a store.")
    ap.add_argument("--store", required=True)
    ap.add_argument("--tagger-output", help="Parquet tagger output (id, chunks, metadata) to flatten")
    ap.add_argument("--gazetteer-from", help="Parquet tagger output to learn a gazetteer from; "
                                             "then the store's emails bodies are tagged")
    ap.add_argument("--tagger", help="package.module.function that turns a text into (chunk, type) pairs; "
                                     "the store's emails bodies are tagged with it")
    args = ap.parse_args(argv)
    spark = build_session("mailyard-entities")
    store = TableStore(spark, args.store)
    if args.tagger_output:
        build_entities(flatten_annotations(spark.read.parquet(args.tagger_output)), store)
    elif args.tagger:
        build_entities(mentions_by(store.read("emails"), locate(args.tagger), "body"), store)
    else:
        gazetteer = gazetteer_from_mentions(flatten_annotations(spark.read.parquet(args.gazetteer_from)))
        run_add_entities(spark, store.read("emails"), gazetteer, store)


if __name__ == "__main__":
    main()
