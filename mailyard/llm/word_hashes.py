"""Hash the words and word shingles of many texts at once with numpy.

A word is a run of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased. Each word gets a 64-bit polynomial hash taken from running sums over the
bytes, so the cost per byte is a few array operations and no Python loop runs over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CHUNK = 1 << 18


@dataclass
class WordBatch:
    """Words of a batch of texts: text i has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that their order looks random."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    up = down = np.zeros(0, np.uint64)
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        if high - low > len(up):
            size = max(_CHUNK, high - low)
            up, down = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def hash_words(texts: pa.Array, lower: bool = True) -> WordBatch:
    """Find and hash the words of every text."""
    data, at = text_bytes(texts)
    if lower:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.append(inside, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return WordBatch(hash_spans(data, starts, ends), np.searchsorted(starts, at), starts, ends, data)


def joined_words(words: WordBatch, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words of each text joined by one space, all or those that ``keep`` marks, and the texts' offsets."""
    chosen = np.arange(len(words.starts)) if keep is None else np.flatnonzero(keep)
    text_of = np.searchsorted(words.first, chosen, "right") - 1
    last = np.append(text_of[1:] != text_of[:-1], True)[:len(chosen)]
    sizes = words.ends[chosen] - words.starts[chosen] + ~last
    at = np.concatenate([[0], np.cumsum(sizes)])
    out = words.data[np.repeat(words.starts[chosen] - at[:-1], sizes) + np.arange(at[-1])] if at[-1] else np.zeros(0, np.uint8)
    out[at[1:][~last] - 1] = 32
    return out, at[np.searchsorted(text_of, np.arange(len(words.first)))]


def shingle_hashes(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the offsets of each text's runs.

    A text with fewer words is one run of all its words; a text without words has none.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(h), np.uint64)
    for k in range(size):
        total[:max(0, len(h) - k)] += h[k:] * weights[k]
    keep = np.ones(len(h), bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    tails = first[1:][counts >= size]
    for k in range(1, size):
        keep[tails - k] = False
    for i in short:
        a, b = int(first[i]), int(first[i + 1])
        total[a] = (h[a:b] * weights[:b - a]).sum() + np.uint64(b - a)
        keep[a + 1:b] = False
    return mix(total[keep]), offsets


def distinct_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
