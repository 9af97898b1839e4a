"""Find near-duplicate embeddings by NN-descent.

A neighbour graph starts from vectors that fall close together in a few random orders. It is
then refined: the neighbours of each vector are compared with each other, because a
neighbour's neighbour is likely a neighbour. After each refinement the edges that reach the
threshold are joined to components. An audit compares a sample of vectors with all others, and
each round brings new random orders. Refining stops when the components hold nearly all links of
the audited vectors, also of those in small groups, and new orders join hardly anything more.

A fixed number of neighbours is saturated in a large group of near duplicates. Every link lies
inside a component, so lists are enlarged to the whole component, whose members are
compared block by block. Equal vectors are one node with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.operators.graph import components
from mailyard.session import staged

NEIGHBOURS, ORDERS, GROUP = 8, 4, 256
#: Vectors in a block of the final comparison.
BLOCK = 256
#: The audit goes on until it has met so many linked vectors of small groups or compared so many
#: vectors; links rarer than that are judged by what new orders still find.
AUDITED, COMPARED = 200, 1 << 15
#: Share of an audited vector's links, on average, at which refining stops.
RECALL = 0.995
EDGE = "a long, b long, sim double"


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from an array of equally long lists."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _closest(ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k closest others of each of a few vectors."""
    sims = x @ x.T
    np.fill_diagonal(sims, -2)
    k = min(k, len(ids) - 1)
    near = np.argpartition(-sims, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    return np.repeat(ids, k), ids[near.ravel()], np.take_along_axis(sims, near, 1).ravel()


def _edges(parts: list[tuple]) -> pa.RecordBatch:
    a, b, sim = (np.concatenate(x) for x in zip(*parts, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sim)], names=["a", "b", "sim"])


def _near_in_orders(vectors: DataFrame, dims: int, turn: int, neighbours: int) -> DataFrame:
    """Compare vectors that are close in orders made by the signs of random projections, new ones each turn."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), GROUP):
                part = batch.slice(max(0, min(i, len(batch) - GROUP)), GROUP)
                yield _edges([_closest(part["id"].to_numpy(), _matrix(part["v"]), neighbours)])

    graph = None
    for order in range(turn * ORDERS, (turn + 1) * ORDERS):
        planes = np.random.default_rng(order).standard_normal((24, dims))

        def code(batches: Iterator[pa.RecordBatch], planes: np.ndarray = planes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    bits = (_matrix(batch["v"]) @ planes.T > 0) @ (1 << np.arange(23, -1, -1))
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits)], names=[*batch.schema.names, "code"])

        coded = vectors.select("id", "v").mapInArrow(code, "id long, v array<float>, code long")
        edges = coded.repartitionByRange("code", "id").sortWithinPartitions("code", "id").select("id", "v").mapInArrow(compare, EDGE)
        graph = edges if graph is None else graph.union(edges)
    return graph


def _best(edges: DataFrame, neighbours: int) -> DataFrame:
    """Keep the closest neighbours of each vector."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sim"), "b"))
    return staged(edges.dropDuplicates(["a", "b"]).withColumn("place", place).where(F.col("place") <= neighbours).drop("place"), "graph")


def _refined(graph: DataFrame, vectors: DataFrame, neighbours: int) -> DataFrame:
    """Compare each vector's neighbours, in both directions, with each other and itself."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for near in batch["near"]:
                ids, first = np.unique(near.values.field("b").to_numpy(), return_index=True)
                if len(ids) > 1:
                    parts.append(_closest(ids, _matrix(near.values.field("v"))[first], neighbours // 2))
            if parts:
                yield _edges(parts)

    back = graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "sim")
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("a", "b")))
    back = back.withColumn("place", place).where(F.col("place") <= neighbours).drop("place")
    pairs = graph.union(back).select("a", "b").distinct().union(vectors.select("id", "id"))
    lists = pairs.join(vectors.select(F.col("id").alias("b"), "v"), "b").groupBy("a").agg(F.collect_list(F.struct("b", "v")).alias("near"))
    return _best(graph.union(lists.select("near").mapInArrow(compare, EDGE)), neighbours)


def _links_of(sample: pa.Table, vectors: DataFrame, threshold: float) -> DataFrame:
    """The links of a few vectors, found by comparing them with every other one.

    Of a vector with many links, each block of others gives only the first few.
    """
    ids, x = sample["id"].to_numpy(), _matrix(sample["v"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, len(batch), 1024)):
                others = part["id"].to_numpy()
                sims = x @ _matrix(part["v"]).T
                i, j = np.nonzero((sims >= threshold) & (ids[:, None] != others))
                few = np.arange(len(i)) - np.searchsorted(i, i) <= NEIGHBOURS
                yield _edges([(ids[i[few]], others[j[few]], sims[i[few], j[few]])])

    return staged(vectors.select("id", "v").mapInArrow(compare, EDGE), "audit")


def _audit(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links of random vectors, with ``small`` telling whether the vector has few of them."""
    placed = vectors.select("id", "v", F.xxhash64("id").alias("place"))
    found, small, compared, size, rest = None, 0, 0, 512, placed
    while small < AUDITED and compared < COMPARED:
        sample = rest.orderBy("place").limit(size).toArrow()
        if not len(sample):
            break
        links = _links_of(sample, vectors, threshold)
        found = links if found is None else found.union(links)
        small += links.groupBy("a").count().where(F.col("count") <= NEIGHBOURS).count()
        compared += len(sample)
        rest, size = placed.where(F.col("place") > sample["place"][-1].as_py()), min(2 * size, 4096)
    counts = found.groupBy("a").agg((F.count("*") <= NEIGHBOURS).alias("small"))
    return staged(found.select("a", "b").join(counts, "a"), "audited-links")


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of at least ``threshold``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links lead to) and kept (whether that is the vector itself). Vectors that are
    null, empty, zero or hold null or non-finite numbers link with nothing, and so do those
    of another length than the most frequent one.
    """
    v = F.col("embedding").cast("array<float>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, v).alias("v"))
    common = rows.where("v is not null").groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.withColumn("v", F.when(F.size("v") == common["dims"], F.col("v")))
    nodes = staged(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "vectors")

    truth, neighbours, turn, joined = _audit(nodes, threshold), NEIGHBOURS, 0, None
    graph = groups = None
    while True:
        near = _near_in_orders(nodes, common["dims"], turn, neighbours)
        graph = _refined(_best(near if graph is None else graph.union(near), neighbours), nodes, neighbours)
        close = graph.where(F.col("sim") >= threshold).select("a", "b")
        groups = staged(components(close if groups is None else close.union(groups)), "groups")
        a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"{x}_group")) for x in "ab")
        together = F.coalesce(F.col("a_group") == F.col("b_group"), F.lit(False)).cast("int")
        by_vector = truth.join(a, "a", "left").join(b, "b", "left").groupBy("a", "small").agg(F.avg(together).alias("found"))
        recall = min((r["found"] for r in by_vector.groupBy("small").agg(F.avg("found").alias("found")).collect()), default=1.0)
        others = F.col("count") - 1
        sizes = groups.groupBy("component").count().agg(
            F.coalesce(F.sum(others), F.lit(0)), F.coalesce(F.sum(F.when(others <= NEIGHBOURS, others)), F.lit(0))).first()
        settled = joined is not None and sizes[0] - joined <= (1 - RECALL) * sizes[1]
        if settled and recall >= RECALL:
            break
        # What new orders do not find lies beyond the closest neighbours.
        neighbours *= 2 if settled else 1
        turn, joined = turn + 1, sizes[0]
    if recall < 1:
        groups = staged(components(groups.select("node", "component").toDF("a", "b").union(truth.select("a", "b"))), "groups")
    links = _all_links(nodes.join(groups, F.col("id") == F.col("node")), threshold)
    by_node = nodes.join(groups, F.col("id") == F.col("node"), "left").join(links, "id", "left").select(
        "v", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return rows.join(by_node, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _all_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count the links of every vector to the other members of its component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = [], []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                a, b = left.values, right.values
                close = _matrix(a.field("v")) @ _matrix(b.field("v")).T >= threshold
                close &= a.field("id").to_numpy()[:, None] != b.field("id").to_numpy()
                ids.append(a.field("id").to_numpy())
                links.append(close @ b.field("weight").to_numpy())
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(links))], names=["id", "links"])

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = staged(members.join(sizes, "component").groupBy("component", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
                    .agg(F.collect_list(F.struct("id", "weight", "v")).alias("left")), "blocks")
    pairs = blocks.select("component", "left").join(blocks.select("component", F.col("left").alias("right")), "component")
    return pairs.select("left", "right").mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more, whatever their labels."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
