"""Rank correspondents by influence: who gets mail from people who themselves get much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import link_rank
from ..session import staged
from .reports import correspondence_edges


def rank_correspondents(edges: DataFrame) -> DataFrame:
    """(address, score, received) over (sender, recipient, messages) edges.

    Mail to oneself is no link, but its address is ranked; ``received`` counts mail from others.
    """
    nodes = edges.select(F.col("sender").alias("node")).union(edges.select("recipient")).distinct()
    links = edges.where("sender != recipient").select(
        F.col("sender").alias("source"), F.col("recipient").alias("target"), F.col("messages").alias("weight"))
    received = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("received"))
    return link_rank(nodes, links).join(received, "node", "left").select(
        F.col("node").alias("address"), "score", F.coalesce("received", F.lit(0)).cast("long").alias("received"))


def correspondent_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's correspondents with their rank score and the mail they received."""
    return rank_correspondents(staged(correspondence_edges(spark, source_dir), "edges"))
