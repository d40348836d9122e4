"""Shared last step of the similarity joins: from the links found by many tasks to one group per item."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpulse.operators.graph import connected_components


class Forest:
    """Groups of linked rows within one task; each row knows the first row of its group."""

    def __init__(self, rows: int):
        self.first = np.arange(rows)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.first[a], self.first[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.first, np.maximum(a, b), np.minimum(a, b))
            while (self.first[self.first] != self.first).any():
                self.first = self.first[self.first]


def gather_links(found: DataFrame) -> DataFrame:
    """``(id, links, root)`` per item from task results ``(id, links, root)``.

    A task reports for each of its items the links it counted and one item of
    the same group; the result has the sum and the smallest id of the whole group.
    """
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.where("root != id").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    return links.join(connected_components(ends, edges), "id", "left").select(
        "id", "links", F.coalesce("component", "id").alias("root"))
