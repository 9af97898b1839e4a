"""Find passages that several documents share, exactly or nearly.

Passages are compared by the min-hashes of their five-word shingles. For one hash function, a
*compact window* is a shingle with the widest range of shingles around it in which its hash is
the smallest; all passages inside that range that contain the shingle have the same min-hash.
The windows of a text are nodes of the Cartesian tree over its hashes, and only those wide
enough for a passage of the least length are kept, about two per such length.

Windows with equal min-hashes are tied to the window of the smallest document that has that
min-hash. Pairs of documents with enough ties are candidates; their shingles are then compared, and
passages with a Jaccard similarity at or above the threshold are reported. A passage that
thousands of documents share thus costs one comparison for each of them.

That smallest document may hold only a part of what two later ones share. So windows whose centre
no passage explains are tied once more, now to the smallest document that has the same shingles in
one of five long stretches around the centre: whatever passage of the least length holds the
centre also holds one of the stretches.

A stretch may still be owned by a document that ends with it. So at last every run of the least
length that no passage covers is looked up whole: if an earlier document has the same words, they
are reported as a passage. Equal passages are thus always found, similar ones with a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.staging import sized, small_batches
from mailyard.llm.word_hashes import hash_spans, hash_words, mix, shingle_hashes
from mailyard.session import staged

SHINGLE, HASHES, AGREEING = 5, 4, 2
#: Shingles without a match that end a passage.
FAR = 25
#: Places in the other text at which one shingle is looked up. Further ones only leave holes in a passage.
PLACES = 32
#: Stretches around a centre, and the bits of each one's hash.
STRETCHES, STRETCH_BITS = 5, 12
STRETCH = ["min_hash", "k", "short"]
WINDOW = "doc_id long, min_hash long, centre int, left int, right int, around long"
PASSAGE = ("doc_id long, start_word long, end_word long, source_doc_id long, source_start_word long, "
           "source_end_word long, similarity double")


def _over_runs(values: np.ndarray, length: int, better: np.ufunc) -> np.ndarray:
    """The smallest or largest value of every run of ``length`` values, by doubling."""
    out, width = values, 1
    while width * 2 <= length:
        out = better(out[:-width], out[width:])
        width *= 2
    runs = len(values) - length + 1
    return better(out[:runs], out[length - width:length - width + runs])


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, left and right end of every compact window of at least ``least`` shingles.

    ``offsets`` bound the texts in ``hashes``. Windows are found as the smallest hashes of some
    run of ``least`` shingles; the neighbours of such a centre in the Cartesian tree are
    centres themselves, so only centres need to be searched for them.
    """
    usable = np.maximum(0, np.diff(offsets) - least + 1)
    if not usable.sum():
        return (np.zeros(0, np.int64),) * 3
    lowest = _over_runs(hashes, least, np.minimum)
    inside = np.zeros(len(lowest) + 1, np.int64)
    np.add.at(inside, offsets[:-1][usable > 0], 1)
    np.add.at(inside, (offsets[:-1] + usable)[usable > 0], -1)
    lowest[np.cumsum(inside[:-1]) == 0] = 0  # such runs would lie in two texts
    edge = np.zeros(least - 1, np.uint64)
    centres = np.flatnonzero(_over_runs(np.concatenate([edge, lowest, edge]), least, np.maximum) == hashes)
    text = np.searchsorted(offsets, centres, "right") - 1
    value = hashes[centres]

    def next_smaller(value: np.ndarray, text: np.ndarray, ties: bool) -> np.ndarray:
        """The next centre of the text with a smaller hash, or the number of centres."""
        m = len(value)
        at = np.append(np.arange(1, m + 1), m)
        padded, texts = np.append(value, 0), np.append(text, -1)
        searching = np.arange(m)
        while len(searching):
            to = at[searching]
            larger = (texts[to] == text[searching]) & ((padded[to] > value[searching]) | (ties & (padded[to] == value[searching])))
            searching = searching[larger]
            at[searching] = at[to[larger]]
        return np.where(texts[at[:m]] == text, at[:m], m)

    after = next_smaller(value, text, True)
    before = len(value) - 1 - next_smaller(value[::-1], text[::-1], False)[::-1]
    padded = np.append(centres, 0)
    right = np.where(after < len(centres), padded[after] - 1, offsets[text + 1] - 1)
    left = np.where(before >= 0, padded[before] + 1, offsets[text])
    wide = right - left + 1 >= least  # of equal hashes in a run, only the first has one
    return centres[wide], left[wide], right[wide]


def stretch_hashes(shingles: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """A short hash of the stretch of shingles that begins at each place; 0 where it would leave the text.

    As many zeros as a stretch has shingles stand before the first place.
    """
    length = (4 * least + 5) // 5
    out = np.zeros(length + len(shingles), np.uint64)
    if len(shingles) >= length:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        short = ((sums[length:] - sums[:-length]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - STRETCH_BITS)
        last = np.repeat(offsets[1:] - length, np.diff(offsets))[:len(short)]
        out[length:length + len(short)] = np.maximum(short, np.uint64(1)) * (np.arange(len(short)) <= last)
    return out


def stretches_around(stretches: np.ndarray, centre: np.ndarray, least: int) -> np.ndarray:
    """The hashes of five stretches around each centre, side by side in one number.

    They begin so far apart that every run of ``least`` shingles with the centre in it holds one of
    them whole. ``stretches`` are the ``stretch_hashes`` of the texts.
    """
    length = (4 * least + 5) // 5
    around = np.zeros(len(centre), np.uint64)
    for k in range(STRETCHES):
        around |= stretches[centre + 1 + k * (length - 1) // (STRETCHES - 1)] << np.uint64(STRETCH_BITS * k)
    return around


def _windows(documents: DataFrame, least: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, offsets = shingle_hashes(hash_words(batch["text"]), SHINGLE)
            stretches = stretch_hashes(shingles, offsets, least)
            for k in range(HASHES):
                hashes = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % (1 << 64)))
                centre, left, right = compact_windows(hashes, offsets, least)
                text = np.searchsorted(offsets, centre, "right") - 1
                # The lowest bits tell the hash functions apart.
                key = (hashes[centre] & ~np.uint64(7)) | np.uint64(k)
                # No passage of the least length reaches further from the centre.
                before, after = (np.minimum(x, least - 1).astype(np.int32) for x in (centre - left, right - centre))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text)), pa.array(key.view(np.int64)),
                     pa.array((centre - offsets[text]).astype(np.int32)), pa.array(before), pa.array(after),
                     pa.array(stretches_around(stretches, centre, least).view(np.int64))],
                    names=["doc_id", "min_hash", "centre", "left", "right", "around"])

    return documents.select("doc_id", "text").mapInArrow(find, WINDOW)


def _chains(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (in a, in b) of equal shingles and the number of their chain.

    A chain keeps one offset between the texts and has no holes of more than ``FAR`` shingles.
    Places are sorted by chain, then by place.
    """
    order = np.argsort(b, kind="stable")
    low, high = (np.searchsorted(b[order], a, side) for side in ("left", "right"))
    times = np.minimum(high - low, PLACES)
    i = np.repeat(np.arange(len(a)), times)
    j = order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(i))]
    along = np.lexsort((i, j - i))
    i, j = i[along], j[along]
    return i, j, np.cumsum(np.append(True, (np.diff(j - i) != 0) | (np.diff(i) > FAR))[:len(i)]) - 1


def shared_passages(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Ranges of shingles (first, last in a; first, last in b) that are similar enough.

    Each shingle of ``a`` is first taken at the place in ``b`` with the longest chain, so that
    chains joined by added or missing words make one passage. Long chains that this leaves out
    are then looked at alone.
    """
    i, j, chain = _chains(a, b)
    if not len(i):
        return []
    size = np.bincount(chain)
    best = np.lexsort((j, -size[chain], i))
    best = best[np.append(True, np.diff(i[best]) > 0)]
    place = np.zeros(len(a), np.int64)
    place[i[best]] = j[best]
    found = _similar_ranges(a, b, i[best], place, least, similarity)
    starts = np.append(np.flatnonzero(np.append(True, np.diff(chain) > 0)), len(i))
    for c in np.flatnonzero(size >= least * similarity / 2):
        hit = i[starts[c]:starts[c + 1]]
        if hit[-1] - hit[0] + 1 >= least and not any(first <= hit[0] and hit[-1] <= last for first, last, *_ in found):
            place[hit] = j[starts[c]:starts[c + 1]]
            found += [new for new in _similar_ranges(a, b, hit, place, least, similarity)
                      if not any(first <= new[0] and new[1] <= last for first, last, *_ in found)]
    return found


def _similar_ranges(a: np.ndarray, b: np.ndarray, hit: np.ndarray, place: np.ndarray, least: int,
                    similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Split the shingles ``hit`` of a, found at ``place`` in b, until each part is similar enough or too short."""
    found, parts = [], [hit]
    while parts:
        part = parts.pop()
        if not len(part) or part[-1] - part[0] + 1 < least:
            continue
        first, last, low, high = int(part[0]), int(part[-1]), int(place[part].min()), int(place[part].max())
        # What lies between two hits, in either text, only lowers the similarity.
        gaps = np.maximum(np.diff(part), np.abs(np.diff(place[part])))
        if not len(gaps) or gaps.max() <= FAR:
            x, y = np.unique(a[first:last + 1]), np.unique(b[low:high + 1])
            both = len(np.intersect1d(x, y, assume_unique=True))
            score = both / (len(x) + len(y) - both)
            if score >= similarity or not len(gaps):
                found += [(first, last, low, high, score)] if score >= similarity else []
                continue
        cut = int(gaps.argmax()) + 1
        if gaps[cut - 1] > FAR:
            parts += np.split(part, np.flatnonzero(gaps > FAR) + 1)
        else:
            parts += [part[:cut], part[cut:]]
    return found


def _stretches(windows: DataFrame) -> DataFrame:
    """One row for each stretch around a window's centre: doc_id and the columns STRETCH."""
    short = F.array(*(F.shiftright("around", STRETCH_BITS * k).bitwiseAND((1 << STRETCH_BITS) - 1) for k in range(STRETCHES)))
    return windows.select("doc_id", "min_hash", F.posexplode(short).alias("k", "short")).where("short > 0")


def _compared(documents: DataFrame, ties: DataFrame, least: int, similarity: float) -> DataFrame:
    """The passages shared by the pairs (doc_id, source) with enough ties."""
    pairs = staged(ties.where(F.col("agreeing") >= AGREEING).select("doc_id", "source"), "passage-candidates")
    wanted = staged(pairs.select(F.explode(F.array("doc_id", "source")).alias("doc_id")).distinct(), "compared-documents")
    texts = staged(documents.select("doc_id", "text").join(sized(wanted), "doc_id").dropDuplicates(["doc_id"]), "compared-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            (a, a_at), (b, b_at) = (shingle_hashes(hash_words(batch[c]), SHINGLE) for c in ("text", "source_text"))
            rows = []
            for i, (doc, source) in enumerate(zip(batch["doc_id"].to_pylist(), batch["source"].to_pylist(), strict=True)):
                for first, last, low, high, score in shared_passages(a[a_at[i]:a_at[i + 1]], b[b_at[i]:b_at[i + 1]], least, similarity):
                    rows.append((doc, first, last + SHINGLE, source, low, high + SHINGLE, score))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if i == 6 else pa.int64()) for i, c in enumerate(columns)],
                                             names=["doc_id", "start_word", "end_word", "source_doc_id", "source_start_word", "source_end_word", "similarity"])

    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("source"), F.col("text").alias("source_text")), "source")
    return both.select("doc_id", "source", "text", "source_text").mapInArrow(compare, PASSAGE)


def _spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each span in a batch, and its first and last place."""
    row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["spans"]).to_numpy())
    return row, *(batch["spans"].flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))


def _common_spans(shared: DataFrame, least: int) -> DataFrame:
    """Where a document's runs of ``least`` shingles begin that lie in a shared window of every hash function."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, low, high = _spans(batch)
            row, place, step = np.tile(row, 2), np.concatenate([low, high + 1]), np.repeat([1, -1], len(low))
            order = np.lexsort((place, row))
            row, place, held = row[order], place[order], np.cumsum(step[order])
            last = np.append((np.diff(row) != 0) | (np.diff(place) != 0), True)[:len(row)]
            row, place, inside = row[last], place[last], held[last] >= HASHES
            edge = np.diff(inside.astype(np.int8), prepend=0)
            spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (place[edge > 0], place[edge < 0] - 1)], ["low", "high"])
            at = np.searchsorted(row[edge > 0], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(at), spans)], names=["doc_id", "spans"])

    span = F.struct((F.col("centre") - F.col("left")).alias("low"), (F.col("centre") + F.col("right") - least + 1).alias("high"))
    grouped = shared.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    return grouped.mapInArrow(merge, "doc_id long, spans array<struct<low: int, high: int>>").where(F.size("spans") > 0)


def _runs(documents: DataFrame, shared: DataFrame, least: int) -> DataFrame:
    """doc_id, place and hash of each run of ``least`` shingles that another document may have as well.

    Equal runs have equal min-hashes under every hash function, which rules out most others.
    """
    spans = staged(_common_spans(shared, least), "common-spans")
    texts = documents.select("doc_id", "text").join(sized(spans), "doc_id").dropDuplicates(["doc_id"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, offsets = shingle_hashes(hash_words(batch["text"]), SHINGLE)
            text, low, high = _spans(batch)
            count = np.maximum(0, np.minimum(high, np.diff(offsets)[text] - least) - low + 1)
            text, place = np.repeat(text, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            start = offsets[text] + place
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), pa.array(place.astype(np.int32)),
                 pa.array(hash_spans(shingles, start, start + least).view(np.int64))], names=["doc_id", "place", "run"])

    return staged(texts.mapInArrow(find, "doc_id long, place int, run long"), "runs")


def _equal_passages(documents: DataFrame, shared: DataFrame, found: DataFrame, least: int) -> DataFrame:
    """The passages that an earlier document has word for word and that ``found`` does not cover."""
    known = found.select(F.col("doc_id").alias("of"), F.col("start_word").alias("from"), (F.col("end_word") - SHINGLE - least + 1).alias("to"))
    runs = _runs(documents, shared, least)
    firsts = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
              .where("first.doc_id != last").select("run", "first"))
    equal = (runs.join(firsts, "run").where("doc_id != first.doc_id").join(known, (F.col("doc_id") == F.col("of")) & F.col("place").between(F.col("from"), F.col("to")), "left_anti")
             .select("doc_id", F.col("first.doc_id").alias("source"), "place", F.col("first.place").alias("there")))
    along = Window.partitionBy("doc_id", "source").orderBy("place")
    apart = (F.col("place") - F.lag("place").over(along) > 1) | (F.abs(F.col("there") - F.lag("there").over(along)) > FAR)
    return (equal.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("part", F.sum("apart").over(along))
            .groupBy("doc_id", "source", "part").agg(*(f(c).cast("long").alias(f"{name}_{c}") for c in ("place", "there") for name, f in (("low", F.min), ("high", F.max))))
            .select("doc_id", F.col("low_place").alias("start_word"), (F.col("high_place") + least + SHINGLE - 1).alias("end_word"),
                    F.col("source").alias("source_doc_id"), F.col("low_there").alias("source_start_word"),
                    (F.col("high_there") + least + SHINGLE - 1).alias("source_end_word"), F.lit(1.0).alias("similarity")))


def repeated_passages(documents: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with one of a smaller doc_id.

    One row per passage: doc_id, start_word and end_word (exclusive), the same for the other
    document (source_...), and the similarity. Equal texts are compared once; each later copy
    gets a row for its whole text. Null, empty and short texts share nothing.
    """
    least = least_words - SHINGLE + 1
    whole = documents.select("doc_id", F.xxhash64("text").alias("one"), F.hash("text").alias("two"), F.length("text").alias("size")).where("size > 0")
    whole = staged(whole, "text-hashes")
    firsts = whole.groupBy("one", "two", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = staged(whole.join(firsts, ["one", "two", "size"]).where("doc_id != first").select("doc_id", "first"), "copies")

    windows = staged(_windows(documents.join(sized(copies), "doc_id", "left_anti"), least), "compact-windows")
    hubs = windows.groupBy("min_hash").agg(F.min(F.struct("doc_id", "left", "right")).alias("hub"), F.max("doc_id").alias("last")).where("hub.doc_id != last")
    overlap = F.least("left", "hub.left") + F.least("right", "hub.right") + 1
    shared = staged(windows.join(hubs, "min_hash"), "shared-windows")
    tied = (shared.where((F.col("doc_id") != F.col("hub.doc_id")) & (overlap >= least))
            .groupBy("doc_id", F.col("hub.doc_id").alias("source")).agg(F.countDistinct(F.col("min_hash").bitwiseAND(7)).alias("agreeing")))
    found = staged(_compared(documents, tied, least, similarity), "passages")

    known = found.select(F.col("doc_id").alias("of"), "start_word", (F.col("end_word") - SHINGLE).alias("last_shingle"))
    unexplained = staged(shared.join(known, (F.col("doc_id") == F.col("of")) & F.col("centre").between(F.col("start_word"), F.col("last_shingle")),
                                     "left_anti").select("doc_id", "min_hash", "around"), "unexplained-windows")
    owners = _stretches(shared.join(unexplained.select("min_hash").distinct(), "min_hash", "left_semi")).groupBy(*STRETCH).agg(
        F.min("doc_id").alias("source"))
    again = (_stretches(unexplained).join(owners, STRETCH).where("doc_id != source").groupBy("doc_id", "source").agg(F.count("*").alias("agreeing"))
             .join(tied.where(F.col("agreeing") >= AGREEING).select("doc_id", "source"), ["doc_id", "source"], "left_anti"))
    found = found.union(staged(_compared(documents, again, least, similarity), "further-passages"))
    found = found.union(_equal_passages(documents, shared, found, least))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = pa.array(np.diff(hash_words(batch["text"]).first))
            zero = pa.array(np.zeros(len(batch), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], zero, words, batch["first"], zero, words, pa.array(np.ones(len(batch)))],
                names=["doc_id", "start_word", "end_word", "source_doc_id", "source_start_word", "source_end_word", "similarity"])

    equal = documents.select("doc_id", "text").join(sized(copies), "doc_id").mapInArrow(measure, PASSAGE)
    return found.union(equal.where(F.col("end_word") >= least_words))


def passages_shared_by_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from others."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
