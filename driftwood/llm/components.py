"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.storage import stored


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that links lead to, for each row of a small square matrix of links."""
    low, before = ids, None
    while before is None or (low != before).any():
        before = low
        low = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    return low


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (component_id) for each node of ``edges`` (columns a and b).

    Each round ties every neighbour of a node to the smallest one, first the
    larger neighbours, then the smaller ones, until all edges lead to the
    smallest node of their component. The number of rounds grows with the
    logarithm of the size; a node with very many neighbours is never gathered
    in one place. Edges with a null end or from a node to itself add nothing.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "edges"
    )
    before, state = None, _checksum(now)
    while state != before:
        lowest = now.select("low", "node").union(now.select("node", "low")).toDF("node", "other")
        lowest = lowest.groupBy("node").agg(F.min("other").alias("least")).select(F.col("node").alias("hub"), F.least("node", "least").alias("least"))
        larger = now.join(lowest, now["low"] == lowest["hub"]).select("node", F.col("least").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        now = stored(smaller.union(least).distinct(), "edges")
        before, state = state, _checksum(now)
    return now.select("node", F.col("low").alias("component_id")).union(now.select("low", "low").distinct())
