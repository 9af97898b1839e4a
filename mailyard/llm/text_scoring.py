"""Score texts with a context-tree weighting model of their bytes.

Texts are lower-cased (A-Z), their words joined by one space and closed by an end mark. Each byte
is eight binary decisions. For each decision there is a tree of contexts, from none to the
``depth`` bytes before. Every node counts the bits that followed it in the texts to learn from,
with the Krichevsky-Trofimov estimate, and context-tree weighting mixes the estimates of all
depths: a node's weight against its longer contexts is the ratio of what both make of the bits
seen. The code length of a text is the sum over its bits.

Everything that the model holds grows with the texts and stays distributed. A byte's probability
depends on the bytes before it only, so it is worked out once for each distinct string of
``depth + 1`` bytes. Strings that end in the same two bytes of context form a subtree, which one
task handles; above it are at most 65,535 nodes. Texts are cut into chunks, each chunk asks for
the strings that it holds, and the answers meet its texts in one task.

Beside it stands the usual baseline, a unigram model of words with additive smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.staging import small_batches
from mailyard.llm.word_hashes import hash_words, joined_words
from mailyard.session import staged

DEPTH = 5
#: Bytes of text in a chunk, and distinct strings that one task weighs at a time.
CHUNK_BYTES, TASK_STRINGS = 32 << 20, 1 << 19
#: Bytes of text that are compressed together.
PACK_BYTES = 1 << 18
_END = 10
#: Words have negative keys, strings of bytes positive ones; the end mark is a word too.
_WORD = np.uint64(1 << 63)
_END_WORD = np.int64(-1)


def _keys(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and byte strings, and where those of each text begin.

    A string's key holds its context, the latest byte first, and in the lowest byte what follows.
    """
    words = hash_words(texts)
    data, at = joined_words(words)
    sizes = np.diff(at)
    n = len(sizes)
    # Each text stands behind ``depth`` end marks and before one.
    strings_at = np.arange(n + 1) + at
    padded = np.full(int(at[-1]) + n * (depth + 1), _END, np.uint8)
    padded[np.arange(at[-1]) + np.repeat((np.arange(n) + 1) * depth + np.arange(n), sizes)] = data
    place = np.arange(strings_at[-1]) + np.repeat((np.arange(n) + 1) * depth, sizes + 1)
    strings = padded[place].astype(np.int64)
    for back in range(1, depth + 1):
        strings |= padded[place - back].astype(np.int64) << (8 * (depth + 1 - back))
    return (words.hashes | _WORD).view(np.int64), words.first, strings, strings_at


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(keys: np.ndarray, learnt: bool) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(keys, return_counts=True)
    return keys, counts if learnt else np.zeros(len(keys), np.int64)


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: pa.Array | pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    for value in packed:
        yield from pa.ipc.open_stream(value.as_buffer())


def _chunks(documents: DataFrame) -> DataFrame:
    """chunk and texts: neighbouring rows, compressed together, in chunks of about CHUNK_BYTES."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, waiting, size = TaskContext.get().partitionId() << 24, 0, [], 0

        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([_packed(rows)], pa.binary())], names=["chunk", "texts"])

        for batch in small_batches(batches):
            waiting.append(batch)
            size += batch.nbytes
            if size >= PACK_BYTES:
                yield packed()
                held, waiting, size = held + size, [], 0
                if held >= CHUNK_BYTES:
                    chunk, held = chunk + 1, 0
        if waiting:
            yield packed()

    return documents.mapInArrow(pack, "chunk long, texts binary")


def _contents(texts: DataFrame, depth: int) -> DataFrame:
    """chunk, key and count of the distinct words and strings of each chunk; only texts to learn from count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts = None, []

        def total() -> tuple[np.ndarray, np.ndarray]:
            return _summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))

        def counted() -> pa.RecordBatch:
            keys, counts = total()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), chunk)), pa.array(keys), pa.array(counts)], names=["chunk", "key", "n"])

        for batch in batches:
            for i, value in enumerate(batch["chunk"].to_pylist()):
                if value != chunk and parts:
                    yield counted()
                    parts = []
                chunk = value
                for rows in _unpacked(batch["texts"][i:i + 1]):
                    for learnt in (True, False):
                        some = rows.filter(pc.equal(rows["learnt"], learnt))
                        if some.num_rows:
                            words, _, strings, _ = _keys(some["text"], depth)
                            parts += [_counted(words, learnt), _counted(strings, learnt), _counted(np.full(some.num_rows, _END_WORD), learnt)]
                if len(parts) > 60:
                    parts = [total()]
        if parts:
            yield counted()

    return texts.mapInArrow(count, "chunk long, key long, n long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, used ten above ``x``, where its error is below 1e-12."""
    below = np.ones(len(x))
    for _ in range(10):
        below *= x
        x = x + 1
    series = 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - 1 / (1680 * x ** 7)
    return (x - 0.5) * np.log(x) - x + np.log(2 * np.pi) / 2 + series - np.log(below)


def krichevsky_trofimov(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimate gives to a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _mixed(own: np.ndarray, weight: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Prediction of a node from its own estimate and that of longer contexts; ``weight`` is the log of their ratio."""
    share = 1 / (1 + np.exp(-np.clip(weight, -700, 700)))
    return share * own + (1 - share) * longer


def _subtrees(keys: np.ndarray, counts: np.ndarray, depth: int, bit: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """For one of the eight bits: each string's prediction by the contexts of two bytes and more.

    Also returns the nodes of these two-byte contexts: their key, zeros, ones and log probability.
    ``keys`` must hold all strings of each two-byte context, in ascending order.
    """
    entries = keys >> (7 - bit)
    first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
    of_string = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(entries))))
    entries, n = entries[first], np.add.reduceat(counts, first).astype(float)
    levels = []
    below = None
    for length in range(depth, 1, -1):
        nodes, node_of = np.unique(entries >> 1, return_inverse=True)
        one = (entries & 1).astype(bool)
        ones, total = np.bincount(node_of, n * one, len(nodes)), np.bincount(node_of, n, len(nodes))
        own = krichevsky_trofimov(total - ones, ones)
        weight, seen = None, own
        if below is not None:
            longer = np.bincount(np.searchsorted(nodes, below[0]), below[1], len(nodes))
            weight, seen = own - longer, np.logaddexp(own, longer) - np.log(2)
        levels.append((of_string, (n + 0.5) / (total[node_of] + 1), None if weight is None else weight[node_of]))
        if length > 2:
            # Drop the earliest byte of the context, which stands right before the bits.
            shorter = (entries >> (bit + 9) << (bit + 1)) | (entries & ((1 << (bit + 1)) - 1))
            below = (nodes >> (bit + 8) << bit) | (nodes & ((1 << bit) - 1)), seen
            entries, place = np.unique(shorter, return_inverse=True)
            n = np.bincount(place, n)
            of_string = place[of_string]
    likely = None
    for of_entry, own, weight in levels:
        likely = own[of_entry] if weight is None else _mixed(own[of_entry], weight[of_entry], likely)
    return likely, (nodes, total - ones, ones, seen)


def _weigh_subtrees(strings: DataFrame, depth: int) -> DataFrame:
    """key and values: for each string its eight predictions; below zero, sums over nodes for the contexts of one byte."""
    pieces = max(1, -(-strings.count() // TASK_STRINGS))

    def weigh(table: pa.Table) -> pa.Table:
        order = np.argsort(table["key"].to_numpy())
        keys, counts = table["key"].to_numpy()[order], table["n"].to_numpy()[order]
        likely = np.empty((len(keys), 8))
        out_keys, out_values = [keys], [likely]
        for bit in range(8):
            likely[:, bit], (nodes, zeros, ones, seen) = _subtrees(keys, counts, depth, bit)
            # Node of the one-byte context: its byte, then a 1 and the bits before this one.
            above = (nodes >> (bit + 8) << 8) | (1 << bit) | (nodes & ((1 << bit) - 1))
            above, place = np.unique(above, return_inverse=True)
            sums = np.zeros((len(above), 8))
            for column, values in enumerate((zeros, ones, seen)):
                sums[:, column] = np.bincount(place, values)
            out_keys.append(-1 - above)
            out_values.append(sums)
        values = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(out_values).ravel()), 8)
        return pa.table({"key": np.concatenate(out_keys), "values": values.cast(pa.list_(pa.float64()))})

    two_bytes = F.shiftright("key", 8 * (depth - 1))
    return strings.groupBy(F.pmod(F.xxhash64(two_bytes), F.lit(pieces)).alias("piece")).applyInArrow(weigh, "key long, values array<double>")


def _top_of_tree(weighed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a one and log weight of the nodes without context (row 256) and with one byte (rows 0 to 255).

    At most 255 nodes for each of 256 bytes come to the driver, whatever the number of texts.
    """
    sums = weighed.where("key < 0").groupBy("key").agg(*(F.sum(F.col("values")[i]).alias(f"v{i}") for i in range(3))).toArrow()
    node = -1 - sums["key"].to_numpy()
    zeros, ones, longer = np.zeros((3, 257, 256))
    for grid, name in ((zeros, "v0"), (ones, "v1"), (longer, "v2")):
        grid[node >> 8, node & 255] = sums[name].to_numpy()
    own = krichevsky_trofimov(zeros.ravel(), ones.ravel()).reshape(zeros.shape)
    zeros[256], ones[256] = zeros[:256].sum(0), ones[:256].sum(0)
    longer[256] = (np.logaddexp(own, longer) - np.log(2))[:256].sum(0)
    own[256] = krichevsky_trofimov(zeros[256], ones[256])
    return (ones + 0.5) / (zeros + ones + 1), own - longer


def _byte_scores(weighed: DataFrame, depth: int) -> DataFrame:
    """key and value: the log10 probability of each string's last byte after the bytes before it."""
    one, weight = _top_of_tree(weighed)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            likely = batch["values"].flatten().to_numpy().reshape(-1, 8)
            value = np.zeros(len(keys))
            for bit in range(8):
                node = (1 << bit) | ((keys & 255) >> (8 - bit))
                is_one = (keys >> (7 - bit) & 1).astype(bool)
                p = likely[:, bit]
                for context in (keys >> (8 * depth), np.full(len(keys), 256)):
                    own = one[context, node]
                    p = _mixed(np.where(is_one, own, 1 - own), weight[context, node], p)
                value += np.log10(p)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(value)], names=["key", "value"])

    return weighed.where("key >= 0").mapInArrow(finish, "key long, value double")


def score_texts(documents: DataFrame, learnt: Column, depth: int = DEPTH) -> DataFrame:
    """Score every whole text with models learnt from the rows where ``learnt`` is true.

    Returns one row per row of ``documents`` (doc_id, text): doc_id, learnt, n_tokens (words and the
    end), n_known (tokens seen in learning), train_tokens (all tokens learnt from), base_score (log10
    probability by the word model), score (log10 probability by the context trees) and
    bits_per_byte (code length by the context trees). A null text counts as empty, which is the end
    mark alone; a null ``learnt`` counts as false. Repeated rows are scored, and learnt, each. With
    nothing to learn from, each bit has probability one half. ``depth`` may be 2 to 6 bytes.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be 2 to 6")
    texts = staged(_chunks(documents.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))), "scored-texts")
    contents = staged(_contents(texts, depth), "text-contents")
    counts = staged(contents.groupBy("key").agg(F.sum("n").alias("n")), "text-counts")
    tokens, kinds = counts.where("key < 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    weighed = staged(_weigh_subtrees(counts.where("key >= 0"), depth), "context-trees")
    known = _byte_scores(weighed, depth).unionByName(counts.where("key < 0").select("key", F.col("n").cast("double").alias("value")))
    answers = contents.select("chunk", "key").join(known, "key")

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["key"].to_numpy())
        keys, values = answers["key"].to_numpy()[order], answers["value"].to_numpy()[order]
        base = np.log10((np.where(keys < 0, values, 0) + 0.1) / (tokens + 0.1 * (kinds + 1)))
        end = int(np.searchsorted(keys, _END_WORD))
        parts = []
        for batch in _unpacked(texts["texts"]):
            words, first, strings, strings_at = _keys(batch["text"], depth)
            word, string = np.searchsorted(keys, words), np.searchsorted(keys, strings)
            known_before = np.append(0, np.cumsum(values[word] > 0))
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(first))
            total = np.add.reduceat(values[string], strings_at[:-1])
            parts.append(pa.table({
                "doc_id": batch["doc_id"], "learnt": batch["learnt"], "n_tokens": np.diff(first) + 1,
                "n_known": np.diff(known_before[first]) + int(values[end] > 0), "train_tokens": np.full(batch.num_rows, tokens),
                "base_score": np.bincount(text_of, base[word], batch.num_rows) + base[end], "score": total,
                "bits_per_byte": -total / np.log10(2) / np.diff(strings_at)}))
        return pa.concat_tables(parts)

    schema = ("doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double, bits_per_byte double")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from the nine tenths whose crc32(doc_id) is no multiple of 10."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 10 != 0).withColumnRenamed(
        "learnt", "held_out").withColumn("held_out", ~F.col("held_out"))
