"""Choosing documents so that groups of them reach target shares of all words.

Groups form a tree, such as domains, their languages and their sources. The budget of words is
handed down from the root by weight. A group that has too few words leaves its rest to its
siblings, and only what all of them cannot use goes to the siblings of their parent. Each leaf
then gives whole epochs of its documents and the beginning of one more, in an order that a
seed decides.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.stages import join_lookup
from pitchside.workspace import staged

#: Bits of a place in the order by which a leaf is cut down in one step.
STEP = 12


def word_count(text: Column) -> Column:
    """Words between white space; none for a null text."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+", "")
    return F.when(words == "", 0).otherwise(F.size(F.split(F.rtrim(words), r"\s+"))).cast("long")


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[str, float], share: float, epochs: int) -> DataFrame:
    """Adds ``budget`` to ``leaves``, which have ``path`` (an array of ``depth`` names) and ``words``.

    The root's budget is ``share`` of all words; a leaf can give its words ``epochs`` times. ``weights``
    holds the weight of a group among its siblings by its path joined with "/", or by its name; 1 if it
    has neither.
    """
    known = F.create_map(*(F.lit(x) for item in weights.items() for x in item)) if weights else F.create_map().cast("map<string,double>")
    above = leaves.agg((F.sum("words") * F.lit(float(share))).alias("given")).withColumn("parent", F.array().cast("array<string>"))
    for level in range(1, depth + 1):
        path = F.slice("path", 1, level)
        groups = leaves.groupBy(path.alias("group")).agg((F.sum("words") * F.lit(float(epochs))).alias("most"))
        weight = F.coalesce(F.try_element_at(known, F.array_join("group", "/")), F.try_element_at(known, F.element_at("group", -1)), F.lit(1.0))
        groups = groups.select("group", "most", weight.alias("weight"), F.slice("group", 1, level - 1).alias("parent")).join(above, "parent")
        # With the groups of least room per weight first, the budget per weight that all others share is the highest one met.
        order = Window.partitionBy("parent").orderBy(F.try_divide("most", "weight").asc_nulls_last(), "group")
        before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        behind = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        groups = groups.withColumn("rate", F.try_divide(F.col("given") - before, behind))
        rate = F.max("rate").over(Window.partitionBy("parent"))
        above = groups.select(F.col("group").alias("parent"), F.least("most", F.col("weight") * F.coalesce(rate, F.lit(0.0))).alias("given"))
    return leaves.join(above.select(F.col("parent").alias("path"), F.col("given").alias("budget")), "path")


def last_places(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaf`` and ``last``: the place up to which a leaf's documents hold at most ``rest`` words.

    ``rows`` have ``leaf``, ``place`` (a 62-bit hash) and ``words``. The words are added up by ranges of
    places: first for wide ranges, then inside the one in which the limit falls, and last for single
    places. No task sees more of a leaf than such ranges. A leaf without any fitting document is left out.
    """
    open_range = leaves.select("leaf", "rest", F.lit(0).cast("long").alias("begin"), F.lit(0).cast("long").alias("held"))
    shifts = [62 - done for done in accumulate([STEP, STEP])] + [0]
    found = None
    width = 62
    for shift in shifts:
        inside = rows.join(open_range, "leaf").where(
            (F.col("place") >= F.col("begin")) & (F.col("place") - F.col("begin") < F.lit(1 << width)))
        start = F.shiftleft(F.shiftright("place", shift), shift)
        sums = inside.groupBy("leaf", "rest", "held", start.alias("start")).agg(F.sum("words").alias("words"))
        running = F.sum("words").over(Window.partitionBy("leaf").orderBy("start"))
        sums = staged(sums.withColumn("until", F.col("held") + running))
        fitting = sums.where("until <= rest").groupBy("leaf").agg(F.max(F.col("start") + F.lit((1 << shift) - 1)).alias("last"))
        found = fitting if found is None else found.unionByName(fitting)
        over = sums.where("until > rest").groupBy("leaf", "rest").agg(F.min(F.struct("start", (F.col("until") - F.col("words")).alias("held"))).alias("first"))
        open_range = over.select("leaf", "rest", F.col("first.start").alias("begin"), F.col("first.held").alias("held"))
        width = shift
    return found.groupBy("leaf").agg(F.max("last").alias("last"))


def mix(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], share: float = 1.0, epochs: int = 4,
    seed: int = 3, id_col: str = "doc_id", text_col: str = "text", epoch_col: str | None = "epoch",
) -> DataFrame:
    """Rows of ``docs`` that together hold ``share`` times their words, divided by ``weights`` over the tree of ``levels``.

    ``levels`` names the tree's levels from the top, each with the column of its group; nulls are a
    group of their own, "". ``weights`` are read as in ``leaf_budgets``. A document comes once for each
    epoch that takes it, at most ``epochs`` times, with the epoch's number from 1 in ``epoch_col``
    (left out if None). The last epoch of a leaf ends before the document that would exceed its budget.

    Documents without words come with the full epochs and the part of the last one that they fall in.
    Repeated rows are taken or left together. An empty table gives an empty result.
    """
    leaf = F.array(*(F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()))
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = staged(docs.select(leaf.alias("leaf"), order.alias("order"), word_count(F.col(text_col)).alias("words")))
    leaves = rows.groupBy("leaf").agg(F.sum("words").alias("words")).withColumnRenamed("leaf", "path")
    whole = F.floor(F.try_divide("budget", "words") + 1e-9)
    budgets = leaf_budgets(leaves, len(levels), weights, share, epochs).select(
        F.col("path").alias("leaf"), F.coalesce(whole, F.lit(1)).cast("int").alias("whole"),
        (F.col("budget") - F.coalesce(whole, F.lit(0)) * F.col("words")).alias("rest"))
    budgets = staged(budgets)
    count = budgets.count()
    place = F.shiftrightunsigned(F.xxhash64("order", F.lit(seed), "whole"), 2)
    placed = join_lookup(rows, budgets.select("leaf", "whole"), "leaf", count).select("leaf", place.alias("place"), "words")
    ends = staged(budgets.join(last_places(placed, budgets), "leaf", "left").select("leaf", "whole", "last"))
    taken = F.col("whole") + F.when(place <= F.col("last"), 1).otherwise(0)
    chosen = join_lookup(docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), order.alias("order")), ends, "leaf", count)
    copies = F.when(taken > 0, F.sequence(F.lit(1), taken)).otherwise(F.array().cast("array<int>"))
    chosen = chosen.select("row", F.explode(copies).alias("epoch"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != epoch_col]
    return chosen.select(*kept, *([F.col("epoch").alias(epoch_col)] if epoch_col else []))
