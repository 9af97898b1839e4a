"""Fixed schemas of the store's tables and of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_STRINGS = T.ArrayType(T.StringType())

# The message store: one row per loaded mail file.
EMAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("from", _S),
    T.StructField("to", _STRINGS),
    T.StructField("cc", _STRINGS),
    T.StructField("bcc", _STRINGS),
    T.StructField("subject", _S),
    T.StructField("body", _S),
    T.StructField("filepath", _S),
    T.StructField("mime_version", _S),
    T.StructField("x_filename", _S),
])

EMAIL_COLUMNS = [f.name for f in EMAILS.fields]

# Files the ingest could not load, with the reason.
REJECTS = T.StructType([
    T.StructField("filepath", _S),
    T.StructField("reason", _S),
])

LANGUAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("language", _S),
])

IS_SPAM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("is_spam", T.BooleanType()),
])

# Staged entity mentions, one per tagged chunk.
TEMP_ENTITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("finished_ner_chunk", _S),
    T.StructField("entity_type", _S),
])

ENTITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("loc", _STRINGS),
    T.StructField("org", _STRINGS),
    T.StructField("per", _STRINGS),
])

# A mail directory as read by Spark's binaryFile source, one row per file.
MAIL_FILES = T.StructType([
    T.StructField("path", _S),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Raw tagger output, one row per tagged message.
_PAIRS = T.ArrayType(T.StructType([T.StructField("_1", _S), T.StructField("_2", _S)]))
NER_OUTPUT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("finished_ner_chunk", _STRINGS),
    T.StructField("finished_ner_chunk_metadata", _PAIRS),
])

# Annotations of a text classifier.
ANNOTATIONS = T.ArrayType(T.StructType([
    T.StructField("annotatorType", _S),
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("result", _S),
    T.StructField("metadata", _PAIRS),
]))

SPAM_SCORES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", ANNOTATIONS),
])

INGEST_REPORT = T.StructType([
    T.StructField("metric", _S),
    T.StructField("count", T.LongType()),
])

TABLES = {
    "emails": EMAILS,
    "rejects": REJECTS,
    "language": LANGUAGE,
    "is_spam": IS_SPAM,
    "temp_entities": TEMP_ENTITIES,
    "entities": ENTITIES,
    "mail_files": MAIL_FILES,
    "ner_output": NER_OUTPUT,
    "spam_scores": SPAM_SCORES,
}
