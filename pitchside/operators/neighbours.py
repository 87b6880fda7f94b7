"""Missing values filled from the most similar complete rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.workspace import staged

#: Rows that choose where cells are cut, about, and the most cells. Both only decide the speed, not the result.
SAMPLE, CELLS = 100_000, 4096
#: Complete rows in a cell where there are few, and rows to fill that meet a cell in one task.
CELL_ROWS, BLOCK_ROWS = 64, 4096
#: Differences that a task works out at once.
TASK_VALUES = 1 << 20
#: Distances count as equal where they agree to this many decimals.
DIGITS = 9


def cut_points(rows: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level of a binary tree, each node's column and value to cut at: the median of the widest column."""
    nodes, levels = [rows], []
    for _ in range(depth):
        columns = [int(np.ptp(n, axis=0).argmax()) if len(n) else 0 for n in nodes]
        values = [float(np.median(n[:, c])) if len(n) else 0.0 for n, c in zip(nodes, columns)]
        levels.append((np.array(columns), np.array(values)))
        nodes = [part for n, c, v in zip(nodes, columns, values) for part in (n[n[:, c] <= v], n[n[:, c] > v])]
    return levels


def cells_of(rows: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The leaf that each row falls into."""
    at = np.zeros(len(rows), np.int64)
    for columns, values in levels:
        at = 2 * at + (rows[np.arange(len(rows)), columns[at]] > values[at])
    return at


def near_cells(row: np.ndarray, low: np.ndarray, high: np.ndarray, held: np.ndarray, k: int, sample: np.ndarray) -> np.ndarray:
    """Which boxes may hold one of the ``k`` rows nearest to ``row``, whose missing values are NaN.

    The k-th is no farther than the k-th of a ``sample`` of the rows (a row per column), nor than the
    far ends of boxes that hold ``k`` rows between them; boxes wholly beyond that are out.
    """
    least = np.nansum(np.maximum(np.maximum(low - row, row - high), 0) ** 2, axis=1)
    most = np.nansum(np.maximum(np.abs(row - low), np.abs(row - high)) ** 2, axis=1)
    order = np.argsort(most)
    reach = most[order[min(int(np.searchsorted(np.cumsum(held[order]), k)), len(order) - 1)]]
    if sample.shape[1] >= k:
        far = np.zeros(sample.shape[1])
        for i in np.flatnonzero(~np.isnan(row)):
            far += (sample[i] - row[i]) ** 2
        reach = min(reach, np.partition(far, k - 1)[k - 1])
    return np.flatnonzero(np.sqrt(least) <= np.sqrt(reach) + 2 * 10.0**-DIGITS)


def fill_from_neighbours(complete: DataFrame, target: DataFrame, cols: Sequence[str], k: int = 10, id_col: str = "id") -> DataFrame:
    """``id_col``, ``cols`` and ``n_filled`` of ``target``, with each null in ``cols`` the mean over the ``k`` nearest rows of ``complete``.

    Distance is Euclidean over the values that a row has, each divided by its sample standard deviation in
    ``complete``; a column that does not vary is left out. Ties go to the smaller id as text. Without rows
    in ``complete`` nulls stay. ``complete`` has no nulls in ``cols``; ids are unique in both tables.

    Complete rows are dealt to cells of similar rows. The cells' boxes tell which of them can hold a
    neighbour, so each row to fill meets only those, and the result is that of comparing it with all.
    """
    cols, size = list(cols), len(cols)
    values = lambda df: df.select(F.col(id_col).cast("string").alias("id"), F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))
    # Of equal rows only the k smallest ids can be neighbours, however many there are.
    equal = Window.partitionBy("x").orderBy("id")
    donors = staged(values(complete).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k).drop("place"))
    spread = complete.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    scale = np.array([1 / s if s and np.isfinite(s) else 0.0 for s in spread])
    count = donors.count()
    rows = values(target)
    n_null = F.size(F.filter("x", lambda v: v.isNull()))
    named = [F.get("x", F.lit(i)).alias(c) for i, c in enumerate(cols)]
    if not count:
        return rows.select(F.col("id").alias(id_col), *named, F.lit(0).alias("n_filled"))

    scaled = lambda column: np.array(column.tolist(), float).reshape(-1, size) * scale
    sample = donors.sample(min(1.0, SAMPLE / count), seed=7).select("x").toPandas()
    sample = scaled(sample["x"])
    levels = cut_points(sample, int(np.log2(min(CELLS, max(1, count // CELL_ROWS)))))
    cell = F.pandas_udf(lambda x: pd.Series(cells_of(scaled(x), levels)), "long")
    donors = staged(donors.withColumn("cell", cell("x")))
    bounds = [f(F.get("x", F.lit(i))).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(size)]
    # One row per cell.
    boxes = donors.groupBy("cell").agg(F.count("*").alias("held"), *bounds).toPandas()
    low, high = (boxes[[f"{n}{i}" for i in range(size)]].to_numpy(float) * scale for n in ("low", "high"))
    names, held = boxes["cell"].to_numpy(), boxes["held"].to_numpy()

    sample = np.ascontiguousarray(sample.T)
    near = F.pandas_udf(lambda x: pd.Series([names[near_cells(row, low, high, held, k, sample)] for row in scaled(x)]), "array<long>")
    # Equal rows have the same neighbours, so each is looked up once.
    gaps = staged(rows.where(n_null > 0).select("x").distinct().withColumn("id", F.monotonically_increasing_id().cast("string")))
    block = F.pmod(F.xxhash64("id"), F.lit(gaps.count() // BLOCK_ROWS + 1))
    asked = staged(gaps.withColumn("block", block).withColumn("cell", F.explode(near("x"))))
    blocks = asked.select("cell", "block").distinct().toDF("cell", "block")

    def nearest(ask: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        # In order of ids, so that a stable sort by distance leaves equal distances in that order.
        held = held.sort_values("id")
        theirs, asked, last = scaled(held["x"]), scaled(ask["x"]), min(k, len(held)) - 1
        known, at, gap = ~np.isnan(asked), [], []
        asked = np.where(known, asked, 0.0)
        step = max(1, TASK_VALUES // theirs.size)
        for start in range(0, len(asked), step):
            part = slice(start, start + step)
            far = np.sqrt((((theirs - asked[part, None]) * known[part, None]) ** 2).sum(axis=2)).round(DIGITS)
            for row, reach in zip(far, np.partition(far, last, axis=1)[:, last]):
                close = np.flatnonzero(row <= reach)
                at.append(close[row[close].argsort(kind="stable")][: last + 1])
                gap.append(row[at[-1]])
        found = held[["id", "x"]].iloc[np.concatenate(at)]
        return pd.DataFrame({"row": np.repeat(ask["id"].to_numpy(), last + 1), "far": np.concatenate(gap), "id": found["id"].to_numpy(), "x": found["x"].to_numpy()})

    meeting = donors.join(blocks, "cell").groupBy("cell", "block")
    pairs = asked.groupBy("cell", "block").cogroup(meeting).applyInPandas(nearest, "row string, far double, id string, x array<double>")
    ranked = pairs.withColumn("place", F.row_number().over(Window.partitionBy("row").orderBy("far", "id"))).where(F.col("place") <= k)
    means = ranked.groupBy(F.col("row").alias("id")).agg(F.array(*[F.avg(F.get("x", F.lit(i))) for i in range(size)]).alias("mean"))
    filled = rows.join(gaps.join(means, "id").drop("id"), "x", "left")
    return filled.select(
        F.col("id").alias(id_col), *[F.coalesce(F.get("x", F.lit(i)), F.get("mean", F.lit(i))).alias(c) for i, c in enumerate(cols)], n_null.alias("n_filled"))
