"""Pack documents into training sequences that keep the corpus's mixture of sources.

Every source is a queue of token ids. A deficit round-robin serves the queues: a window of
tokens is owed to the sources in proportion to their totals, what a source has been owed
but not given is its deficit, and each next token goes to the source that is furthest
behind. Deficits carry over from window to window. Token i of a source with T tokens is
due at (i + 1/2) / T of the whole run, so the state of all queues after any window follows
from the totals alone; every task computes it for its own windows, and nothing runs in one
place. Documents are cut where a source's share of a window ends.

All windows are full. What remains at the end is cut into windows whose sizes are powers of
two, so no sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.staging import small_batches, with_fields
from mailyard.llm.token_ids import default_tokenizer
from mailyard.llm.token_store import id_type, token_ids
from mailyard.session import staged

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long, source string")
PIECE_IDS = f"{PIECE}, ids array<int>"


class Mixture:
    """How many tokens of each source are served by the end of each window."""

    def __init__(self, totals: np.ndarray, size: int):
        self.totals, self.size = totals.astype(np.int64), size
        self.tokens = int(totals.sum())
        full, rest = divmod(self.tokens, size)
        tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        self.full, self.windows = full, full + len(tail)
        self.tail = np.cumsum([full * size, *tail])

    def end(self, windows: np.ndarray) -> np.ndarray:
        """Tokens in all sequences before each window."""
        return np.where(windows <= self.full, windows * self.size,
                        self.tail[np.clip(windows - self.full, 0, len(self.tail) - 1)])

    def served(self, windows: np.ndarray) -> np.ndarray:
        """Tokens of each source (columns) before each window (rows); rows sum to ``end``."""
        goal = self.end(windows)
        due = lambda share: np.clip(np.ceil(share[:, None] * self.totals - 0.5), 0, self.totals).astype(np.int64)
        low, high = np.zeros(len(goal)), np.full(len(goal), 2.0)
        for _ in range(80):
            middle = (low + high) / 2
            under = due(middle).sum(1) <= goal
            low, high = np.where(under, middle, low), np.where(under, high, middle)
        given = due(low)
        spare = due(high) - given  # sources that are equally far behind are served in their order
        before = np.cumsum(spare, 1) - spare
        return given + np.clip((goal - given.sum(1))[:, None] - before, 0, spare)


def pack(documents: DataFrame, tokenizer: str, end_id: int, size: int = 4096, with_ids: bool = False) -> DataFrame:
    """Cut all documents into pieces and give each piece its place in a sequence.

    Returns doc_id, start and length of the piece among the document's ids, their checksum,
    the document's ids in all (``end_id`` included), sequence_id, offset there and source;
    ``with_ids`` adds the ids themselves. Null texts count as empty, a null source is a
    source of its own, and repeated rows are packed as often as they occur. The number of
    sources must be small enough for the totals of all to fit in a task.
    """
    spark = documents.sparkSession
    dtype = id_type(tokenizer)
    tokens = staged(_queued(token_ids(documents.select("doc_id", "text", F.col("source").cast("string").alias("source")),
                                      tokenizer, end_id, ("source",))), "packing-ids")
    by_part = tokens.groupBy("source", "part").agg(F.sum(F.col("n").cast("long")).alias("ids"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Staged, so that Spark knows its size and broadcasts it only if it is small.
    starts = staged(by_part.select(F.col("source").alias("queue"), F.col("part").alias("queue_part"),
                            F.coalesce(F.sum("ids").over(ahead), F.lit(0)).alias("part_start")), "packing-starts")
    totals = {r["source"]: r["ids"] for r in by_part.groupBy("source").agg(F.sum("ids").alias("ids")).collect()}
    names = sorted(totals, key=lambda s: (s is not None, s or ""))
    mixture = Mixture(np.array([totals[s] for s in names], np.int64), size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = {s: i for i, s in enumerate(names)}
        for batch in small_batches(batches, "ids", 1 << 20):
            yield _pieces(batch, mixture, column, dtype, with_ids)

    placed = tokens.join(starts, (F.col("source").eqNullSafe(F.col("queue"))) & (F.col("part") == F.col("queue_part")))
    placed = placed.select("doc_id", "source", "n", "ids", (F.col("part_start") + F.col("queued")).alias("at"))
    return placed.mapInArrow(cut, PIECE_IDS if with_ids else PIECE)


def _queued(ids: DataFrame) -> DataFrame:
    """Add the task that wrote each row and the ids of its source before it in that task."""

    def queue(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, ahead = TaskContext.get().partitionId(), {}
        for batch in batches:
            queued = []
            for source, n in zip(batch["source"].to_pylist(), batch["n"].to_pylist(), strict=True):
                queued.append(ahead.get(source, 0))
                ahead[source] = queued[-1] + n
            more = [pa.array([part] * batch.num_rows, pa.int32()), pa.array(queued, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, "part", "queued"])

    return ids.mapInArrow(queue, with_fields(ids.schema, "part int, queued long"))


def _pieces(batch: pa.RecordBatch, mixture: Mixture, column: dict, dtype: np.dtype, with_ids: bool) -> pa.RecordBatch:
    """The pieces of one batch of documents."""
    sources = batch["source"].to_pylist()
    queue = np.array([column[s] for s in sources])
    at, n = batch["at"].to_numpy(), batch["n"].to_numpy().astype(np.int64)
    # A source's share of a window can run ahead or behind by less than a token per source.
    slack = 2 + len(mixture.totals) / mixture.size
    share = mixture.tokens / mixture.size / mixture.totals[queue]
    first = np.clip(np.floor(at * share - slack), 0, mixture.full).astype(np.int64)
    last = np.ceil((at + n) * share + slack).astype(np.int64)
    last = np.where(last >= mixture.full, mixture.windows, last)
    windows = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last, strict=True)]))
    served = mixture.served(windows)
    rows: list[tuple] = []
    for i, ids in enumerate(batch["ids"]):
        s, a, b = queue[i], int(at[i]), int(at[i] + n[i])
        lo, hi = np.searchsorted(windows, [first[i], last[i]])
        edges = served[lo:hi + 1, s]
        k = lo + int(np.searchsorted(edges, a, "right")) - 1
        full = np.frombuffer(ids.as_buffer(), dtype).astype("<u4")
        while a < b:
            end = min(b, int(served[k + 1, s]))
            if end > a:
                offset = int((served[k + 1, :s] - served[k, :s]).sum()) + a - int(served[k, s])
                piece = full[a - int(at[i]):end - int(at[i])]
                rows.append((i, a - int(at[i]), end - a, zlib.crc32(piece.tobytes()), int(windows[k]), offset,
                             piece if with_ids else None))
                a = end
            k += 1
    of, start, length, crc, window, offset, ids = zip(*rows, strict=True)
    take = pa.array(of)
    columns = [batch["doc_id"].take(take), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
               pa.array(n).take(take), pa.array(window, pa.int64()), pa.array(offset, pa.int64()), batch["source"].take(take)]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]
    if with_ids:
        columns, names = [*columns, pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))], [*names, "ids"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, each closed by id 2, into sequences of 4,096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer(), end_id=2)
