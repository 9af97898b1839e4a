"""Find every stretch of a text that repeats itself word by word, and keep one period of it.

A run is a stretch of words with smallest period q (words q apart are equal) that holds at
least two periods and that neither neighbouring word prolongs. Short periods are found by
comparing the text with itself, moved by each period. Longer ones go by scale: for periods
from 2^s to 2^(s+1), a minimizer is the run of 2^(s-1) words with the least hash among 2^(s-1)
neighbouring ones. Two windows one period apart hold the same words, so they have the same
minimizer, one period apart. Each pair of equal minimizers at such a distance is a seed that
is extended both ways; what it reaches is a run if it covers two periods.

Equal minimizers at one short, steady distance lie in a run of a shorter period. They form a
progression, and only pairs of different progressions are seeds, each distance once. So a word
said a million times costs no more than other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.staging import small_batches
from mailyard.llm.word_hashes import hash_words, joined_words, mix

#: Runs have at least this many words.
LEAST_WORDS = 12
#: The first scale that minimizers cover, as a power of two; shorter periods are scanned.
FIRST_SCALE = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NO_RUNS = np.zeros((3, 0), np.int64)


def _power_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each place; places too near the end get values of their own."""
    levels = [words]
    while 2 << (len(levels) - 1) <= longest:
        half, below = 1 << (len(levels) - 1), levels[-1]
        level = mix(np.arange(len(words), dtype=np.uint64) + np.uint64(len(levels) << 48))
        whole = max(0, len(words) - 2 * half + 1)
        level[:whole] = mix(below[:whole] * _ODD + below[half:half + whole])
        levels.append(level)
    return levels


def _short_periods(words: np.ndarray, periods: range) -> np.ndarray:
    """Runs (start, length, period) found by comparing all words with those one period before."""
    found = [_NO_RUNS]
    for q in periods:
        same = np.flatnonzero(words[q:] == words[:-q])
        if len(same):
            cut = np.flatnonzero(np.diff(same) > 1)
            start, end = same[np.append(0, cut + 1)], same[np.append(cut, len(same) - 1)] + 1
            keep = end - start >= max(LEAST_WORDS - q, q)
            found.append(np.stack([start, end - start + q, np.full(len(start), q)])[:, keep])
    return np.concatenate(found, 1)


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the least hash among each ``width`` neighbours, the leftmost of equal ones."""
    bits = np.uint64(len(hashes).bit_length())
    keys = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    keys[:len(hashes)] = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(after[:len(hashes) - width + 1], before[width - 1:len(hashes)])
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.append(True, places[1:] != places[:-1])]


def _seeds(hashes: np.ndarray, places: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal minimizers 2^scale to 2^(scale+1) - 1 words apart: the left place and the distance."""
    order = np.argsort(hashes, kind="stable")
    hashes, places = hashes[order], places[order]
    same = np.append(False, hashes[1:] == hashes[:-1])
    repeated = same | np.append(same[1:], False)
    same, places = same[repeated], places[repeated]
    if not len(places):
        return places, places
    gap = np.where(same, np.diff(places, prepend=places[0]), 0)
    steady = same & (gap <= 1 << (scale - 2)) & (gap == np.append(0, gap[:-1]))
    head = np.flatnonzero(~steady)
    first, last = places[head], places[np.append(head[1:], len(places)) - 1]
    group = np.cumsum(~same)[head]
    step = np.where(last > first, gap[np.minimum(head + 1, len(gap) - 1)], 0)
    low, high = 1 << scale, (2 << scale) - 1
    found = []
    left = np.arange(len(head))
    for ahead in range(1, len(head)):
        left = left[left + ahead < len(head)]
        right = left + ahead
        near = (group[left] == group[right]) & (first[right] - last[left] <= high)
        left, right = left[near], right[near]
        if not len(left):
            break
        by = np.gcd(step[left], step[right])
        by[by == 0] = 1 << 62
        least = first[right] - last[left]
        least = least + np.where(least < low, -(-(low - least) // by) * by, 0)
        most = np.minimum(last[right] - first[left], high)
        count = np.maximum(0, (most - least) // by + 1)
        each = np.repeat(np.arange(len(left)), count)
        distance = least[each] + by[each] * (np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count))
        found.append(np.stack([np.maximum(first[left][each], first[right][each] - distance), distance]))
    return tuple(np.concatenate(found, 1)) if found else (places[:0], places[:0])


def _extend(levels: list[np.ndarray], place: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) around pairs of places, as far as words ``distance`` apart are equal."""
    end, start = place.copy(), place.copy()
    n = len(levels[0])
    for power in range(len(levels) - 1, -1, -1):
        level, size = levels[power], 1 << power
        fits = np.flatnonzero(end + distance + size <= n)
        fits = fits[level[end[fits]] == level[end[fits] + distance[fits]]]
        end[fits] += size
        fits = np.flatnonzero(start >= size)
        fits = fits[level[start[fits] - size] == level[start[fits] - size + distance[fits]]]
        start[fits] -= size
    keep = end - start >= distance
    return np.stack([start, end - start + distance, distance])[:, keep]


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs in texts whose words ``first`` divides, by start, then period."""
    sizes = np.diff(first)
    if not len(hashes) or sizes.max() < LEAST_WORDS:
        return _NO_RUNS
    # The number of the text goes into each hash, so that no run reaches over the end of a text.
    words = mix(hashes + np.repeat(mix(np.arange(1, len(sizes) + 1, dtype=np.uint64)), sizes))
    longest = int(sizes.max())
    found = [_short_periods(words, range(1, min(1 << FIRST_SCALE, longest // 2 + 1)))]
    if longest >= 2 << FIRST_SCALE:
        levels = _power_hashes(words, longest)
        for scale in range(FIRST_SCALE, longest.bit_length() - 1):
            inside = np.flatnonzero(np.repeat(sizes >= 2 << scale, sizes))
            hashed = levels[scale - 1][inside]
            places = _minimizers(hashed, 1 << (scale - 1))
            place, distance = _seeds(hashed[places], inside[places], scale)
            found.append(_extend(levels, place, distance))
    start, length, period = np.concatenate(found, 1)
    # Whole multiples of the smallest period reach equally far.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return np.stack([start, length, period])[:, order]


def _repeated(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words a run holds after its first period."""
    start, length, period = runs
    depth = np.bincount(start + period, minlength=n + 1)[:n + 1] - np.bincount(start + length, minlength=n + 1)[:n + 1]
    return np.cumsum(depth)[:n] > 0


def periodic_runs(documents: DataFrame) -> DataFrame:
    """All runs of every whole text, and the text without their repetitions.

    Returns one row per row of ``documents`` (doc_id, text): doc_id, n_words, runs (start as a word
    number from 0, length and period in words; by start, then period) and collapsed (the words that
    no run holds after its first period, joined by one space). A word is a run of bytes other than
    space and the control characters 9 to 13, and case counts. A null or empty text has no words,
    no runs and an empty collapsed text. Repeated rows and doc_ids are kept apart.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = hash_words(batch["text"], lower=False)
            runs = find_runs(words.hashes, words.first)
            text_of = np.searchsorted(words.first, runs[0], "right") - 1
            data, offsets = joined_words(words, ~_repeated(runs, len(words.hashes)))
            entries = pa.StructArray.from_arrays(
                [pa.array(runs[0] - words.first[text_of]), pa.array(runs[1]), pa.array(runs[2])], names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(batch.num_rows + 1)), pa.int32()), entries)
            collapsed = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.first)), lists, collapsed.cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digest(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text, per document.

    Of equally long runs the first counts, then the one with the smaller period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("below"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(documents).withColumn("longest", longest)
    start, length, period = (F.col("longest")[name] for name in ("start", "length", "period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
