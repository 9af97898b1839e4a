"""Gazetteer entity tagger: find known names in cleaned message bodies.

The gazetteer is a table of (phrase, entity_type), for example the names an earlier model
tagged. Its names form a trie over tokens, and each body is walked once: only where a token
begins some name does the walk follow the trie. Bodies are never copied or shuffled; of the
names found, overlaps are resolved per message leftmost first, then longest. Executors hold
at most NAMES_PER_TRIE names at a time, and a larger gazetteer is walked in several tries.

Only names present in the gazetteer are found. A statistical tagger can be plugged in with
``mentions_by`` (one text at a time) or ``tag_with``, which runs it on Arrow batches of texts and
returns its raw output for ``operators.entities.flatten_annotations``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..functions import clean_text, trim_space
from .entities import KEPT_TYPES

_CANDIDATE = "struct<start:int,n:int,phrase:string,entity_type:string>"
#: Names that a trie holds at most, about 200 MB in a Python worker.
NAMES_PER_TRIE = 500_000


def phrase_key(text) -> F.Column:
    """Normalised phrase: cleaned like a stored body, single-spaced, trimmed."""
    return trim_space(clean_text(text))


def gazetteer_from_mentions(mentions: DataFrame) -> DataFrame:
    """(phrase, entity_type, n) from mentions; a phrase seen with several types takes its
    most frequent type (ties by type name)."""
    phrases = (
        mentions.filter(F.col("entity_type").isin(KEPT_TYPES))
        .select(phrase_key(F.col("finished_ner_chunk")).alias("phrase"), "entity_type")
        .filter(F.col("phrase") != "")
        .withColumn("n", F.size(F.split("phrase", " ")))
        .groupBy("phrase", "entity_type", "n").count()
    )
    return phrases.groupBy("phrase", "n").agg(
        F.max_by("entity_type", F.struct(F.col("count"), F.expr("-ascii(entity_type)"))).alias("entity_type")
    )


def name_trie(names: Iterable[tuple[str, str]]) -> dict:
    """Nested dictionaries from token to token; a name's type stands under the empty token at its end.

    A name given with several types keeps the first by name.
    """
    trie: dict = {}
    for phrase, entity_type in names:
        node = trie
        for token in phrase.split(" "):
            node = node.setdefault(token, {})
        node[""] = min(entity_type, node.get("", entity_type))
    return trie


@lru_cache(maxsize=1)
def _worker_trie(names: Broadcast) -> dict:
    """The trie of a worker's latest names, built once for all its tasks."""
    return name_trie(names.value)


def names_in(text: str, trie: dict) -> Iterator[tuple[int, int, str, str]]:
    """(start, number of tokens, phrase, entity_type) of every name in a single-spaced text, overlaps included."""
    tokens = text.split(" ")
    for start in [i for i, token in enumerate(tokens) if token in trie]:
        node, end = trie, start
        while end < len(tokens) and tokens[end] and tokens[end] in node:
            node, end = node[tokens[end]], end + 1
            if "" in node:
                yield start, end - start, " ".join(tokens[start:end]), node[""]


def _candidates(texts: DataFrame, names: Broadcast) -> DataFrame:
    """One row per name found in (id, text): id, start, n, phrase, entity_type."""
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_CANDIDATE.removeprefix("struct<").removesuffix(">")).fields])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _worker_trie(names)
        for batch in batches:
            found = [(row, *name) for row, text in enumerate(batch["text"].to_pylist()) for name in names_in(text, trie)]
            rows, starts, sizes, phrases, types = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int32())), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()),
                 pa.array(phrases, pa.string()), pa.array(types, pa.string())], names=schema.names)

    return texts.mapInArrow(walk, schema)


def tag_bodies(texts: DataFrame, gazetteer: DataFrame, text: str = "text") -> DataFrame:
    """Mentions (id, pos, finished_ner_chunk, entity_type) of gazetteer phrases in texts.

    A null text has no mentions, and rows that share an id count as one message.
    """
    names = gazetteer.select("phrase", "entity_type").filter("phrase != '' and entity_type is not null")
    tries = max(1, -(-names.count() // NAMES_PER_TRIE))
    piece = F.pmod(F.xxhash64("phrase"), F.lit(tries))
    bodies = texts.select("id", phrase_key(F.col(text)).alias("text")).filter("text is not null")
    context = texts.sparkSession.sparkContext
    candidates = reduce(DataFrame.unionAll, [
        _candidates(bodies, context.broadcast([tuple(r) for r in names.filter(piece == i).collect()])) for i in range(tries)])
    ordered = F.array_sort(
        F.collect_list(F.struct("start", F.col("n") * -1, "n", "phrase", "entity_type")),
    )
    empty = F.array().cast(f"array<{_CANDIDATE}>")
    kept = F.aggregate(
        F.transform(ordered, lambda c: F.struct(c["start"].alias("start"), c["n"].alias("n"),
                                                c["phrase"].alias("phrase"), c["entity_type"].alias("entity_type"))),
        F.struct(F.lit(0).alias("end"), empty.alias("kept")),
        lambda acc, c: F.when(
            c["start"] >= acc["end"],
            F.struct((c["start"] + c["n"]).alias("end"), F.concat(acc["kept"], F.array(c)).alias("kept")),
        ).otherwise(acc),
    )["kept"]
    return (
        candidates.groupBy("id").agg(kept.alias("kept"))
        .select("id", F.posexplode("kept").alias("pos", "m"))
        .select("id", F.col("pos").cast("int"), F.col("m.phrase").alias("finished_ner_chunk"),
                F.col("m.entity_type").alias("entity_type"))
    )


def capitalised_names(text: str) -> list[tuple[str, str]]:
    """A simple tagger: runs of capitalised words, PER for two, ORG for three, LOC for more."""
    found, run = [], []
    for word in [*filter(None, text.split(" ")), ""]:
        if "A" <= word[:1] <= "Z":
            run.append(word)
            continue
        if len(run) > 1:
            found.append((" ".join(run), {2: "PER", 3: "ORG"}.get(len(run), "LOC")))
        run = []
    return found


def mentions_by(texts: DataFrame, tagger: Callable[[str], list[tuple[str, str]]], text: str = "text") -> DataFrame:
    """Mentions (id, pos, finished_ner_chunk, entity_type) that a user's tagger finds in each text.

    ``tagger`` turns one text into (chunk, type) pairs and runs inside the executors; a null
    text has no mentions.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, pos, chunk, kind) for i, t in zip(batch["id"], batch["text"])
                    for pos, (chunk, kind) in enumerate(tagger(t))]
            yield pd.DataFrame(rows, columns=schemas.TEMP_ENTITIES.fieldNames())

    known = texts.select("id", F.col(text).alias("text")).filter(F.col("text").isNotNull())
    return known.mapInPandas(run, schemas.TEMP_ENTITIES)


def tag_with(texts: DataFrame, tagger: Callable[[pd.DataFrame], pd.DataFrame], text: str = "text") -> DataFrame:
    """Run a user's tagger on batches of (id, text) and return its raw output.

    ``tagger`` maps a pandas frame with ``id`` and ``text`` to one with ``id``,
    ``finished_ner_chunk`` (list of chunks) and ``finished_ner_chunk_metadata`` (list of
    (key, value) pairs, with ('entity', type) per chunk). It runs inside the executors on
    Arrow batches, so a model loaded once per Python worker tags many messages per call.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield tagger(batch)

    return texts.select("id", text).withColumnRenamed(text, "text").mapInPandas(run, schemas.NER_OUTPUT)
