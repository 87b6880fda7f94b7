"""Clustering vectors around centroids, with few full distances.

Vectors are rotated to their principal axes once. What is kept of the rotation is the leading
coordinates and the length of the rest. Between a vector and a centroid, the distance along the
leading axes and the difference of the two rests give a distance that the true one can't be
below. Only centroids that this bound leaves open are compared in full, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.vectors import matrix, usable
from pitchside.workspace import staged

#: Principal axes whose coordinates are kept.
LEADING = 12
#: Share of the squared lengths by which bounds may be off through rounding.
SLACK = 1e-9


def leading_axes(rows: DataFrame, width: int, keep: int) -> np.ndarray:
    """The ``keep`` principal axes of ``vector`` as columns; plain axes where there are fewer than two rows."""
    if len(rows.take(2)) < 2:
        return np.eye(width)[:, :keep]
    fitted = PCA(k=keep, inputCol="point", outputCol="leading").fit(rows.select(array_to_vector(F.col("vector").cast("array<double>")).alias("point")))
    axes = fitted.pc.toArray()
    return axes if np.isfinite(axes).all() else np.eye(width)[:, :keep]


def nearest(whole: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and the squared distance, both exact."""
    centre = centroids @ axes
    squares = (centroids.astype(float) ** 2).sum(axis=1)
    centre_rest = np.sqrt(np.maximum(squares - (centre**2).sum(axis=1), 0))
    least = ((leading[:, None] - centre) ** 2).sum(axis=2) + (rest[:, None] - centre_rest) ** 2
    least -= SLACK * ((leading**2).sum(axis=1) + rest**2)[:, None] + SLACK * squares + SLACK
    found = least.argmin(axis=1)
    distance = ((whole - centroids[found]) ** 2).sum(axis=1)
    for number in range(len(centroids)):
        open_rows = np.flatnonzero((least[:, number] <= distance) & (found != number))
        exact = ((whole[open_rows] - centroids[number]) ** 2).sum(axis=1)
        closer = (exact < distance[open_rows]) | ((exact == distance[open_rows]) & (number < found[open_rows]))
        found[open_rows[closer]], distance[open_rows[closer]] = number, exact[closer]
    return found, distance


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, width: int = 64, scale: int = 64,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assigns every vector to one of ``clusters`` centroids; returns the assignments and the centroids.

    Components x count as floor(``scale`` * x). The first centroids are the vectors whose ids,
    behind ``seed``, have the smallest SHA-256. Each round assigns all vectors to the nearest
    centroid by squared Euclidean distance and moves each centroid to the floor of its vectors'
    mean; one without vectors stays. A last assignment gives ``vec_id``, ``cluster`` int and
    ``distance`` long, exact, ties to the smaller cluster.

    Vectors of another width than ``width``, null ones and those with null or non-finite
    components are left out. Rows that repeat an id are vectors of their own. Fewer usable
    vectors than ``clusters`` give fewer centroids, none give an empty result. Squared distances
    must fit a long.
    """
    vector = F.col(vector_col)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = staged(
        vectors.where(usable(vector) & (F.size(vector) == width))
        .select(F.col(id_col).cast("long").alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), key.alias("key")))
    first = rows.orderBy("key", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), width)
    axes = leading_axes(rows, width, min(LEADING, width))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"), width)
            leading = values @ axes
            rest = np.sqrt(np.maximum((values**2).sum(axis=1) - (leading**2).sum(axis=1), 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(list(leading), pa.list_(pa.float64())), pa.array(rest)],
                ["vec_id", "vector", "leading", "rest"])

    rotated = staged(rows.select("vec_id", "vector").mapInArrow(rotate, "vec_id long, vector array<long>, leading array<double>, rest double"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = batch.column("vector").flatten().to_numpy().reshape(-1, width)
        leading = matrix(batch.column("leading"), axes.shape[1])
        return whole, *nearest(whole, leading, batch.column("rest").to_numpy(), centroids, axes)

    def totals(centroids: np.ndarray) -> DataFrame:
        """Vectors and component sums of each cluster; a task hands on one row for each."""
        def add(batches):
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                whole, found, _ = assigned(batch, centroids)
                counts += np.bincount(found, minlength=len(centroids))
                for number in np.unique(found):
                    sums[number] += whole[found == number].sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "members", "sums"])

        parts = rotated.mapInArrow(add, "cluster long, members long, sums array<long>")
        return parts.groupBy("cluster").agg(F.sum("members").alias("members"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))

    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for row in totals(centroids).where("members > 0").collect():
            moved[row.cluster] = np.array(row.sums, np.int64) // row.members
        centroids = moved

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                _, found, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return rotated.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
