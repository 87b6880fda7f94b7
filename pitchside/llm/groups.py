"""Comparing the members of groups of any size inside bounded tasks.

A group that is small meets in one block. A larger one is cut into parts, and each pair
of parts meets in a block of its own, so no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_KEYS = ["group_key", "part_low", "part_high"]


def pair_blocks(rows: DataFrame, member: str, limit: int, weight: Column | None = None) -> DataFrame:
    """Deals ``rows`` of (``group_key`` long, ...) to blocks in which any two rows of a group meet.

    Adds ``part``, ``part_low`` and ``part_high``. Rows of one part are to be compared with
    each other only where ``part_low = part_high``. Groups of one row are left out: they have
    nobody to meet. ``limit`` bounds the total ``weight`` (one per row by default) of a part.
    """
    weight = F.lit(1) if weight is None else weight
    sizes = (
        rows.groupBy("group_key")
        .agg(F.count("*").alias("members"), F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("parts"))
        .where("members > 1")
        .select("group_key", F.greatest("parts", F.lit(1)).alias("parts"))
    )
    part = F.pmod(F.xxhash64(F.col(member), F.lit(17)), F.col("parts")).cast("int")
    dealt = rows.join(sizes, "group_key").withColumn("part", part)
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    return (
        dealt.withColumn("other", other)
        .withColumn("part_low", F.least("part", "other"))
        .withColumn("part_high", F.greatest("part", "other"))
        .drop("other", "parts")
    )


def by_block(rows: DataFrame, keys: Sequence[str] = BLOCK_KEYS, order: Sequence[str] = ()) -> DataFrame:
    """Brings the rows of each block together, block after block within a partition."""
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def blocks(batches: Iterable[pa.RecordBatch], keys: Sequence[str] = BLOCK_KEYS, least: int = 2) -> Iterator[pa.Table]:
    """Tables of equal ``keys`` (integers, sorted) with at least ``least`` rows, from a partition's batches."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        changed = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        sizes = np.diff(np.append(starts, table.num_rows))
        for i in np.flatnonzero(sizes[:-1] >= least):
            yield table.slice(starts[i], sizes[i])
        held = table.slice(starts[-1])
    if held is not None and held.num_rows >= least:
        yield held


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it can reach."""
    found = np.arange(len(linked))
    todo = np.ones(len(linked), bool)
    for i in range(len(linked)):
        if not todo[i]:
            continue
        front = np.zeros(len(linked), bool)
        front[i] = True
        todo[i] = False
        while front.any():
            found[front] = i
            front = linked[front].any(axis=0) & todo
            todo &= ~front
    return found


def reached(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` rows the first row that it can reach, where ``near(i, others)`` tells the neighbours of i.

    Each row is compared only with rows that have not been reached yet, so a group of rows
    that are all alike costs little more than one comparison for each.
    """
    found, left = np.arange(count), np.arange(count)
    while len(left):
        first, left = int(left[0]), left[1:]
        front = [first]
        while front and len(left):
            close = near(front.pop(), left)
            found[left[close]] = first
            front += left[close].tolist()
            left = left[~close]
    return found
