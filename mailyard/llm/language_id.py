"""Tell the language of a text by which language's dictionary compresses it best.

For each language, texts known to be in it form a raw-content dictionary for zstandard. A
text is encoded with every dictionary, in chunks so that it cannot live off its own
beginning, and belongs to the language that gives the fewest bytes. The margin to the next
language is the score; below a least margin the answer counts as not certain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.staging import small_batches

#: Known texts that a language's dictionary is made of at most, the characters taken from each, and its bytes.
SAMPLE, SAMPLE_CHARS, DICTIONARY_BYTES = 200, 20_000, 100_000
CHUNK = 2048
LEAST_MARGIN = 0.02
#: Matches of four bytes count: most words are short, and longer matches would miss them.
SEARCH = zstandard.ZstdCompressionParameters(
    window_log=18, hash_log=16, chain_log=16, search_log=4, min_match=4, target_length=32,
    strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False)
_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The words of a text in lower case, without marks and digits, which say little about its language."""
    return _OTHERS.sub(" ", text.lower()).strip()


def language_dictionaries(texts: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` from a bounded sample of its texts, chosen by a hash of the text.

    Texts over SAMPLE_CHARS characters come last and give only so many of them. Rows without a
    language or text teach nothing, and repeated rows count each.
    """
    start = F.substring("text", 1, SAMPLE_CHARS)
    order = Window.partitionBy("lang").orderBy("long", "drawn", "text")
    known = texts.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", start.alias("text"), (F.length("text") > SAMPLE_CHARS).alias("long"), F.xxhash64("text").alias("drawn"))
    rows = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE).orderBy("lang", "place").collect()
    joined: dict[str, list[str]] = {}
    for row in rows:
        joined.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: " ".join(parts).encode()[:DICTIONARY_BYTES] for lang, parts in joined.items()}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            data = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=SEARCH)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=data, compression_params=SEARCH))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the relative margin to the next one; ``und`` and 0 for a text without letters."""
        words = letters(text or "")
        if not self.languages or not any(map(str.isalpha, words)):
            return "und", 0.0
        raw = words.encode()
        chunks = [raw[i:i + CHUNK] for i in range(0, len(raw), CHUNK)]
        sizes = [sum(len(c.compress(x)) for x in chunks) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = [s for i, s in enumerate(sizes) if i != best]
        return self.languages[best], 1 - sizes[best] / min(others) if others else 1.0


def detect_languages(documents: DataFrame, dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """doc_id, lang_pred, score (the margin, 0 to 1) and certain (whether it reaches ``least_margin``), row by row.

    A text that is null, empty or without letters gets ``und`` and 0.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in small_batches(batches):
            found = [classifier.predict(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64()),
                 pa.array([s >= least_margin for _, s in found], pa.bool_())], names=["doc_id", "lang_pred", "score", "certain"])

    return documents.select("doc_id", "text").mapInArrow(detect, "doc_id long, lang_pred string, score double, certain boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = detect_languages(documents, language_dictionaries(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
