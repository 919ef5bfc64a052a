"""Connected components of links, on arrays within a task and on tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links (a, b) reach."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label != label[label]).any():
            label = label[label]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, itself included.

    ``links`` has two columns of one orderable type; the result has ``node`` and
    ``component``.  Each round moves the links of a node to its smallest
    neighbour, first those to larger nodes, then those to smaller ones, until
    every component is a star.  The links are written to the shared checkpoint
    folder after each round, so lost executors cost one round at most.
    Each shuffle holds a thread on the driver for a minute, so a round has few.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a != b").distinct().checkpoint())
    while not _all_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        # A node and its larger neighbours go to the smallest of its neighbours and itself.
        large = (both.join(least, "a").select(F.greatest("a", "b").alias("a"), F.least("a", "m").alias("b"))
                 .where("a != b").distinct())
        # Smaller neighbours of a node go to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a")
                 .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("m").alias("b")))
        edges = small.where("a != b").distinct().checkpoint()
    roots = edges.select("b").distinct()
    return (edges.unionAll(roots.select(F.col("b").alias("a"), "b"))
            .select(F.col("a").alias("node"), F.col("b").alias("component")))


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour and no larger one, or larger ones only."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller")))).alias("end"))
    return (ends.groupBy("end.node").agg(F.sum("end.smaller").alias("smaller"), F.count("*").alias("all"))
            .where("smaller > 0 and all > 1").isEmpty())
