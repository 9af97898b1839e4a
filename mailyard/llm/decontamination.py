"""Find benchmark questions in a corpus, also with other numbers, names or units.

Texts become templates: numbers, units after numbers, and capitalised words turn into typed
placeholders, and a run of one type into a single one, so that a value may have any number of
words. A second template of each text has placeholders for numbers only, which finds copies in
lower or upper case. Windows of eight template words are joined by their hash between
documents and benchmark items. An occurrence of an item counts when enough of the item's
windows match at one place, give or take a few words, and when its slots are consistent: one
value in the item stands for one value in the document everywhere, as it does when a question
has only been given new parameters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.staging import small_batches
from mailyard.llm.word_hashes import hash_spans, hash_words, mix, text_bytes
from mailyard.session import staged

#: Words in a window, and how many of them must be plain words.
WIDTH, PLAIN = 8, 4
#: Words added or left out by which the windows of one occurrence may be shifted against each other.
SHIFT = 4
#: Bits of the table that tells a scan which windows can be in the benchmark.
FILTER_BITS = 1 << 22
NUMBER, UNIT, NAME = 1, 2, 3
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz t ml l gal s sec min h hr day days week weeks month months year years second "
         "seconds minute minutes hour hours meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot "
         "feet inch inches gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
         "dollar dollars euro euros cent cents percent % $ € £ °c °f mph km/h").split()
WINDOW = "hash long, place int, slots array<long>, names boolean"


def typed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number, value and slot type (0 for a plain word) of every word."""
    words = hash_words(texts)
    starts, ends, data = words.starts, words.ends.copy(), words.data
    mark = np.zeros(256, bool)
    mark[np.frombuffer(b".,;:!?\"'()[]", np.uint8)] = True
    starts = starts + (mark[data[starts]] & (ends - starts > 1))
    for _ in range(2):
        ends -= mark[data[ends - 1]] & (ends - starts > 1)
    value = hash_spans(data, starts, ends)
    raw = text_bytes(texts)[0]
    second = raw[np.minimum(starts + 1, max(0, len(raw) - 1))]
    upper = lambda b: (b >= 65) & (b <= 90)
    # In UTF-8, capital letters with accents are the byte C3 and one from 80 to 9E.
    name = np.where(raw[starts] == 0xC3, (second >= 0x80) & (second <= 0x9E), upper(raw[starts]) & ~upper(second))
    digit = lambda b: (b >= 48) & (b <= 57)
    number = digit(raw[starts]) | digit(second) & mark_sign(raw[starts])
    known = np.sort(hash_words(pa.array(UNITS)).hashes)
    unit = np.append(False, number[:-1]) & (known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value)
    slot = np.select([number, unit, name], [NUMBER, UNIT, NAME], 0)
    return np.repeat(np.arange(len(texts)), np.diff(words.first)), value, slot


def template_windows(text_of: np.ndarray, value: np.ndarray, slot: np.ndarray,
                     names: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every usable window: text number, first template word, hash, and all template words' values and slot types.

    Without ``names``, only numbers are placeholders.
    """
    slot = slot if names else np.where(slot == NUMBER, slot, 0)
    again = np.append(False, (slot[1:] == slot[:-1]) & (slot[1:] > 0) & (text_of[1:] == text_of[:-1]))[:len(slot)]
    if again.any():
        start = np.flatnonzero(~again)
        order = np.arange(len(slot)) - np.repeat(start, np.diff(np.append(start, len(slot))))
        value = np.add.reduceat(np.where(order > 0, mix(value + order.astype(np.uint64)), value), start)
        text_of, slot = text_of[start], slot[start]
    form = np.where(slot > 0, mix(slot.astype(np.uint64)), value)
    count = max(0, len(form) - WIDTH + 1)
    weights = mix(np.arange(101, 101 + WIDTH, dtype=np.uint64)) | np.uint64(1)
    total, plain = np.full(count, int(names), np.uint64), np.zeros(count, int)
    for k in range(WIDTH):
        total += form[k:k + count] * weights[k]
        plain += slot[k:k + count] == 0
    at = np.flatnonzero((text_of[:count] == text_of[WIDTH - 1:][:count]) & (plain >= PLAIN))
    return text_of[at], at, mix(total[at]), value, slot


def mark_sign(byte: np.ndarray) -> np.ndarray:
    """Signs that may stand before a number."""
    return (byte == ord("$")) | (byte == ord("-")) | (byte == ord("+"))


def _windows(texts: DataFrame, key: str, only: np.ndarray | None = None) -> DataFrame:
    """The windows of each text with their slot values; ``only`` marks the hashes worth keeping."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = typed_words(batch["text"])
            for names in (True, False):
                text_of, at, hashes, value, slot = template_windows(*words, names)
                if only is not None:
                    keep = only[hashes % np.uint64(FILTER_BITS)]
                    text_of, at, hashes = text_of[keep], at[keep], hashes[keep]
                slots = [value[a:a + WIDTH][slot[a:a + WIDTH] > 0].view(np.int64) for a in at]
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(text_of)), pa.array(hashes.view(np.int64)), pa.array(at, pa.int32()),
                     pa.array(slots, pa.list_(pa.int64())), pa.array(np.full(len(at), names))],
                    names=[key, "hash", "place", "slots", "names"])

    return texts.select(key, "text").mapInArrow(find, f"{key} long, {WINDOW}")


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5, consistency: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id) of documents that hold a benchmark item.

    ``coverage`` is the share of an item's windows that must match at one place,
    ``consistency`` the share of slot values that must map one to one. More columns: matched
    (share of windows) and changed (whether any slot has another value than in the item, or,
    for copies found only by their plain words, any word).
    Null and empty texts match nothing. Items shorter than a window are not searched.
    """
    items = staged(_windows(benchmark, "item_id"), "benchmark-windows")
    only = np.zeros(FILTER_BITS, bool)
    bits = F.col("hash").bitwiseAND(FILTER_BITS - 1)
    for row in items.select(bits.alias("bit")).distinct().toLocalIterator():
        only[row["bit"]] = True
    usable = items.groupBy("item_id", "names").agg(F.countDistinct("place").alias("windows"))
    found = _windows(documents, "doc_id", only).select("doc_id", "hash", F.col("place").alias("at"), F.col("slots").alias("values"))
    # Offsets that differ by up to SHIFT share one of two overlapping ranges; the exact offset counts by itself too.
    offset = F.col("at") - F.col("place")
    ranges = [F.struct(F.lit(i).alias("kind"), F.floor((offset + add) / wide).alias("number")) for i, (add, wide) in enumerate(
        [(0, 1), (0, 2 * SHIFT + 2), (SHIFT + 1, 2 * SHIFT + 2)])]
    met = staged(found.join(items, "hash").withColumn("from", F.explode(F.array(*ranges))), "matched-windows")
    spot = ["doc_id", "item_id", "names", "from"]
    places = met.groupBy(spot).agg(F.countDistinct("place").alias("met"))
    pairs = met.select(*spot, F.explode(F.arrays_zip("slots", "values")).alias("s")).select(*spot, "s.slots", "s.values").distinct()
    slots = pairs.groupBy(spot).agg(
        F.count("*").alias("pairs"), F.least(F.countDistinct("slots"), F.countDistinct("values")).alias("values"),
        F.max(F.col("slots") != F.col("values")).alias("changed"))
    changed = F.coalesce("changed", F.lit(False)) | (~F.col("names") & (F.col("met") < F.col("windows")))
    return (
        places.join(usable, ["item_id", "names"]).join(slots, spot, "left")
        .where((F.col("met") >= coverage * F.col("windows"))
               & (F.coalesce(F.col("values") / F.col("pairs"), F.lit(1.0)) >= consistency))
        .groupBy("doc_id", "item_id").agg(F.max(F.col("met") / F.col("windows")).alias("matched"), F.min(changed).alias("changed"))
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
