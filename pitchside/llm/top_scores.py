"""Exact top-k search by inner product, one slice of dimensions after another.

Candidates lie in vertical layout: a row of memory per dimension. Scores grow slice by
slice. After each slice, the norms of what is left of query and candidate bound how much a
score can still change, and candidates that can no longer reach the k best are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.groups import blocks, by_block
from pitchside.llm.vectors import matrix, usable
from pitchside.workspace import staged

#: Dimensions that are added up between two removals.
SLICE = 8
#: Queries and candidates that meet in a block.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0**53


def best_of_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of one query, ties to smaller ids.

    ``columns`` has a row per dimension and ``rest`` the norms of what each slice and those
    after it hold, a row per slice. ``own`` is the id that is no candidate.
    """
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), query.dtype)
    query_rest = np.sqrt(np.cumsum(query[::-1].astype(float) ** 2)[::-1])
    for i, start in enumerate(range(0, len(query), SLICE)):
        if len(alive) > k and i:
            open_part = query_rest[start] * rest[i, alive] * (1 + 1e-12)
            floor = np.partition(scores - open_part, len(alive) - k)[len(alive) - k]
            stay = scores + open_part >= floor
            if stay.mean() < 0.9:
                alive, scores = alive[stay], scores[stay]
        scores = scores + query[start : start + SLICE] @ columns[start : start + SLICE, alive]
    if len(alive) > k:
        stay = scores >= np.partition(scores, len(alive) - k)[len(alive) - k]
        alive, scores = alive[stay], scores[stay]
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[order]], scores[order]


def top_scores(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, scale: int = 64
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Components x count as floor(``scale`` * x). Returns ``query_id``, ``rank`` int from 1,
    ``vec_id`` and ``score`` long, ties to the smaller id; fewer than ``k`` rows where there
    are fewer candidates. A query is no candidate of its own: rows with its id are skipped.

    Vectors that are null, empty or hold null or non-finite components take no part. A shorter
    vector counts as filled up with zeros. Candidates that repeat an id are candidates of their
    own. An empty table gives an empty result. Scores must fit a long.
    """
    vector = F.col(vector_col)

    def rows(df: DataFrame) -> DataFrame:
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
        return df.where(usable(vector)).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))

    candidates, asked = staged(rows(vectors)), rows(queries)
    total, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    many, wide = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, wide or 1)
    parts, groups = -(-total // CANDIDATE_ROWS) or 1, -(-many // QUERY_ROWS) or 1

    # Every block of queries meets every block of candidates.
    def dealt(df: DataFrame, own: str, count: int, other: str, others: int, is_query: bool) -> DataFrame:
        return df.select(
            "id", "vector", F.lit(is_query).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    met = dealt(candidates, "part", parts, "asked", groups, False).unionByName(dealt(asked, "asked", groups, "part", parts, True))

    def search(batches):
        for block in blocks(batches, ["asked", "part"]):
            ids, is_query = block.column("id").to_numpy(), block.column("is_query").to_numpy()
            values = matrix(block.column("vector"), width)
            sure = np.abs(values[is_query]).max(initial=0) * np.abs(values[~is_query]).max(initial=0) * width < EXACT
            if not sure:
                # Such scores are computed in whole numbers; a slice's bound would not be exact.
                values = values.astype(np.int64)
            columns, others = np.ascontiguousarray(values[~is_query].T), ids[~is_query]
            squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, width, SLICE), axis=0)
            rest = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) if sure else np.full((len(squares), len(others)), np.inf)
            found = [best_of_block(q, columns, rest, others, own, k) for q, own in zip(values[is_query], ids[is_query])]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[is_query], [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

    best = by_block(met, ["asked", "part"]).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
