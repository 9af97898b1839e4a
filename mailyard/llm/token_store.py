"""Write a corpus as entropy-coded token ids and read it back.

The file format is a Parquet folder of independent blocks. A block holds whole documents:

* ``part``, ``block``: its place in the corpus, whose documents ascend by ``doc_id``
* ``doc_ids``, ``doc_tokens``: its documents and how many ids each has, end id included
* ``payload``: the ids as canonical Huffman codes, each document starting on a whole byte
* ``checkpoints``: the bit offset of every 256th id of each document

A ``code`` folder beside the blocks holds the code length of each id; lengths alone define
a canonical code. Lengths come from the counts of all ids in the corpus, so frequent ids
take few bits, and no code is longer than 16 bits, so one table look-up decodes any id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.huffman import MAX_BITS, STRIDE, Coder, code_lengths
from mailyard.llm.staging import small_batches, with_fields
from mailyard.llm.token_ids import default_tokenizer, worker_encoder
from mailyard.session import fresh_folder, staged

#: Ids after which a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 16
CODED = "doc_id long, n int, payload binary, checkpoints array<long>"
BLOCK = "part int, block int, doc_ids array<long>, doc_tokens array<int>, payload binary, checkpoints array<long>"
READ = "part int, block int, place int, doc_id long, n_tokens long, ids_crc32 long"


def token_ids(documents: DataFrame, tokenizer: str, end_id: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Packed ids of every whole text with ``end_id`` after them: doc_id, ``extra`` columns, n, ids.

    A null text counts as empty.
    """
    fields = documents.select("doc_id", *extra).schema
    names = fields.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in small_batches(batches):
            ids = [encoder.encode(t or "") + end for t in batch.column("text").to_pylist()]
            n = pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int32())
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, n, pa.array(ids, pa.binary())],
                                             names=[*names, "n", "ids"])

    return documents.select("doc_id", *extra, "text").mapInArrow(encode, with_fields(fields, "n int, ids binary"))


def id_type(tokenizer: str) -> np.dtype:
    return worker_encoder(tokenizer).dtype


def flat_ids(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """All ids of a batch in a row, without a copy."""
    column = batch.column("ids")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]].view(dtype)


def count_ids(ids: DataFrame, dtype: np.dtype, size: int) -> np.ndarray:
    """How often each id occurs in the whole corpus. The result has one number per id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(flat_ids(batch, dtype), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    out = np.zeros(size, np.int64)
    counted = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in counted.toLocalIterator():
        out[row["id"]] = row["n"]
    return out


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document and write the blocks in ascending ``doc_id`` order below ``path``."""
    spark = documents.sparkSession
    dtype = id_type(tokenizer)
    size = max(worker_encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    ids = staged(token_ids(documents, tokenizer, end_id), "token-ids")
    lengths = code_lengths(count_ids(ids, dtype, size))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in small_batches(batches, "ids"):
            n = batch["n"].to_numpy().astype(np.int64)
            payload, starts, marks, lanes = coder.encode(flat_ids(batch, dtype), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n"),
                 pa.array([payload[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lanes)]), pa.int32()), pa.array(marks, pa.int64()))],
                names=["doc_id", "n", "payload", "checkpoints"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, held, docs = TaskContext.get().partitionId(), 0, 0, []

        def flush() -> pa.RecordBatch:
            starts = np.cumsum([0, *(len(d[2]) for d in docs)])
            marks = np.concatenate([np.asarray(d[3], np.int64) + 8 * s for d, s in zip(docs, starts, strict=False)])
            row = {"part": part, "block": number, "doc_ids": [d[0] for d in docs], "doc_tokens": [d[1] for d in docs],
                   "payload": b"".join(d[2] for d in docs), "checkpoints": marks}
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

        for batch in batches:
            for i in range(batch.num_rows):
                docs.append((batch["doc_id"][i].as_py(), batch["n"][i].as_py(), batch["payload"][i].as_py(),
                             batch["checkpoints"][i].values.to_numpy()))
                held += docs[-1][1]
                if held >= BLOCK_IDS:
                    yield flush()
                    number, held, docs = number + 1, 0, []
        if docs:
            yield flush()

    parts = max(1, min(ids.rdd.getNumPartitions(), 10_000))
    cuts = ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(cuts, np.int64))
    part_of = F.size(F.filter(F.array(*map(F.lit, bounds.tolist())), lambda b: b <= F.col("doc_id"))) if len(bounds) else F.lit(0)
    coded = ids.mapInArrow(encode, CODED)
    ordered = coded.repartitionById(len(bounds) + 1, part_of).sortWithinPartitions("doc_id", "n")
    ordered.mapInArrow(block, BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray]:
    """The blocks of a store, and the code lengths that decode them."""
    lengths = np.frombuffer(spark.read.schema("lengths binary").parquet(f"{path}/code").first()["lengths"], np.uint8)
    return spark.read.schema(BLOCK).parquet(f"{path}/blocks"), lengths


def decode_block(coder: Coder, doc_tokens: np.ndarray, payload: bytes, checkpoints: np.ndarray) -> list[np.ndarray]:
    """The ids of each document of one block."""
    lanes = -(-doc_tokens // STRIDE)
    lane_ids = np.full(lanes.sum(), STRIDE)
    last = np.cumsum(lanes) - 1
    lane_ids[last[lanes > 0]] = (doc_tokens - (lanes - 1) * STRIDE)[lanes > 0]
    return np.split(coder.decode(payload, checkpoints, lane_ids), np.cumsum(doc_tokens)[:-1])


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: each document's place in the id stream, its length and its checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers its ids as
    little-endian unsigned 32-bit integers.
    """
    blocks, lengths = read_ids(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                tokens = batch["doc_tokens"][i].values.to_numpy().astype(np.int64)
                docs = decode_block(coder, tokens, batch["payload"][i].as_py(), batch["checkpoints"][i].values.to_numpy())
                n = len(docs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["part"][i].as_py()] * n, pa.int32()), pa.array([batch["block"][i].as_py()] * n, pa.int32()),
                     pa.array(range(n), pa.int32()), batch["doc_ids"][i].values, pa.array(tokens),
                     pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in docs], pa.int64())],
                    names=["part", "block", "place", "doc_id", "n_tokens", "ids_crc32"])

    sizes = blocks.select("part", "block", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    by_part = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_start = by_part.select("part", F.coalesce(F.sum("ids").over(ahead), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = sizes.select("part", "block", F.coalesce(F.sum("ids").over(within), F.lit(0)).alias("block_start"))
    before = Window.partitionBy("part", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.mapInArrow(decode, READ)
        .join(block_start, ["part", "block"]).join(part_start, "part")
        .select("doc_id", (F.col("part_start") + F.col("block_start")
                           + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).alias("start"),
                "n_tokens", "ids_crc32")
    )


def stored_token_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as coded ids, each closed by id 1, and return what reading them gives."""
    path = fresh_folder(spark, "token-store")
    write_token_store(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, default_tokenizer(), end_id=1)
    return token_digest(spark, path)
