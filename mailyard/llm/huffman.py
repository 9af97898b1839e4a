"""Canonical, length-limited Huffman codes for integer ids, coded and decoded with numpy."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; a decoding table of 2**16 entries covers every code.
MAX_BITS = 16
#: Ids between two checkpoints. A decoder can start at any checkpoint.
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` by package-merge; 0 for ids never seen."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} distinct ids need codes of more than {max_bits} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < len(leaves))
        weights = weights[rank]
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Coder:
    """Codes in canonical order: shorter first, then by id, so lengths alone define them."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.lengths, self.max_bits = lengths.astype(np.int64), max_bits
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = 1 << (max_bits - self.lengths[order])
        first = np.concatenate([[0], np.cumsum(spans)])[:-1]
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = first >> (max_bits - self.lengths[order])
        table = np.repeat(order, spans)
        self.table = np.zeros(1 << max_bits, np.uint32)
        self.table[:len(table)] = table

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """Code runs of ``counts`` ids each, every run starting on a whole byte.

        Returns the packed bytes, the byte offsets of the runs (one more than runs), the bit
        offsets within its run of every ``STRIDE``-th id, and how many of those each run has.
        """
        sizes = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        edges = np.concatenate([[0], np.cumsum(counts)])
        starts = np.concatenate([[0], np.cumsum((np.diff(ends[edges]) + 7) >> 3)])
        local = ends[:-1] - np.repeat(ends[edges[:-1]], counts)
        at = local + np.repeat(starts[:-1] * 8, counts)
        window = self.codes[ids] << (24 - (at & 7) - sizes)
        byte, n = at >> 3, int(starts[-1]) + 3
        packed = np.zeros(n)
        for k in range(3) if len(ids) else ():
            packed += np.bincount(byte + k, (window >> (16 - 8 * k)) & 255, n)
        marks = (np.arange(len(ids)) - np.repeat(edges[:-1], counts)) % STRIDE == 0
        return packed.astype(np.uint8).tobytes(), starts, local[marks], -(-counts // STRIDE)

    def decode(self, payload: bytes, checkpoints: np.ndarray, lane_ids: np.ndarray) -> np.ndarray:
        """Decode all stretches between checkpoints side by side, one table look-up per id.

        ``lane_ids`` is the number of ids that follow each checkpoint.
        """
        raw = np.frombuffer(payload + b"\0\0\0\0", np.uint8).astype(np.uint32)
        words = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
        where = np.concatenate([[0], np.cumsum(lane_ids)]).astype(np.int64)
        out = np.empty(where[-1], np.uint32)
        order = np.argsort(-lane_ids, kind="stable")
        at, to, left = checkpoints[order].astype(np.int64), where[:-1][order], lane_ids[order]
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, "left"))
            at, to = at[:live], to[:live]
            peek = (words[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & np.uint32(0xFFFF)
            ids = self.table[peek]
            out[to + step] = ids
            at = at + self.lengths[ids]
        return out
