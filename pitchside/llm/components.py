"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.workspace import staged


def _to_least(edges: DataFrame) -> DataFrame:
    """Each node's smaller neighbours, and itself, linked to the least of them."""
    least = edges.groupBy("node").agg(F.min("smaller").alias("least"))
    near = edges.join(least, "node")
    ends = F.explode(F.array("node", "smaller")).alias("node")
    return near.select(ends, F.col("least").alias("smaller")).where("node <> smaller").distinct()


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to the node's least neighbour, or to the node if it has none below."""
    below = edges.groupBy("node").agg(F.min("smaller").alias("below")).withColumnRenamed("node", "smaller")
    return edges.join(below, "smaller", "left").select("node", F.coalesce("below", "smaller").alias("smaller")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component_id``) for every node of an edge, the least node reachable.

    ``edges`` has two long columns ``a`` and ``b``; order, repeats and self-links do not
    matter. Every round rewires nodes to the least node nearby, until all components are
    stars; the number of rounds grows with the logarithm of the longest path. Rounds are
    written to the shared checkpoint folder, and nothing is collected but two counts.
    """
    ends = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("smaller"))
    now = staged(ends.where("node <> smaller").distinct())
    while True:
        # In a forest of stars every node has one link, and no centre has a link of its own.
        counts = now.agg(F.count("*").alias("links"), F.count_distinct("node").alias("nodes")).first()
        centres = now.select(F.col("smaller").alias("node")).distinct()
        if counts["links"] == counts["nodes"] and centres.join(now, "node", "left_semi").isEmpty():
            break
        now = staged(_to_least(_larger_to_least(now)))
    linked = now.select("node", F.col("smaller").alias("component_id"))
    centres = now.select(F.col("smaller").alias("node")).distinct()
    return linked.union(centres.select("node", F.col("node").alias("component_id")))
