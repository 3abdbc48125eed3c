"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstack.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has the integer columns ``a`` and ``b``. Each step hangs all larger neighbours
    of a node on its smallest one, then all its smaller neighbours, which at least halves
    the paths to the smallest node; it ends when nothing changes. Links stay in files and
    are reduced per node before they are joined, so no node's neighbours meet in one task.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("hi"), F.col("m").alias("lo")).distinct())
        larger = stage(larger, "links")
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = stage(smaller.union(least).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    node = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return node.union(links.select("lo", "lo").distinct())


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a`` and ``b``, index by index; every entry then holds its tree's smallest index."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root = root[root]
