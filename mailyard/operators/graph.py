"""Operators on tables of links: connected components and link rank.

Both work in rounds. Each round's table is written before the next one starts, so plans stay
short and a lost executor costs one round's tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Attach to each link (a, b) the smallest b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of the links (a, b): the smallest node it reaches.

    Every round replaces links by links to the smallest neighbour, once among larger and once
    among smaller neighbours, so paths shrink by about half and no node's neighbours are ever
    gathered in one place. Nodes without links have no row; links in either direction or
    repeated count once.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = staged(ordered.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = _to_smallest(large)
        now = staged(small.select("a", F.col("low").alias("b"))
                     .union(small.where("b != low").select("b", "low")).distinct(), "links")


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """(node, score) of every distinct node: its share of visits by a reader who follows links by
    weight and, one time in 1 / (1 - damping) and at nodes without links, jumps anywhere.

    ``links`` are (source, target, weight). Jumps reach all nodes alike, so they only scale the
    scores: each round computes 1 + damping * what flows in, until no score changes by more than
    ``tolerance`` of itself, and the scores are divided by their sum at the end.
    """
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = staged(links.join(totals, "source")
                    .select("source", "target", (F.col("weight") / F.col("total")).alias("share")), "shares")
    scores = staged(nodes.select("node", F.lit(1.0).alias("score")), "rank")
    while True:
        inflow = (shares.join(scores, F.col("source") == F.col("node"))
                  .groupBy("target").agg(F.sum(F.col("share") * F.col("score")).alias("inflow")))
        scores = staged(
            scores.join(inflow, F.col("node") == F.col("target"), "left")
            .select("node", F.col("score").alias("last"), (1 + damping * F.coalesce("inflow", F.lit(0.0))).alias("score")),
            "rank")
        change, total = scores.agg(F.max(F.abs(F.col("score") - F.col("last")) / F.col("score")), F.sum("score")).first()
        if change is None or change <= tolerance:
            return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
