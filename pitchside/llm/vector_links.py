"""Near-duplicate vectors, found with binary codes of randomly rotated vectors.

Each vector is turned by seeded random rotations and reduced to the signs of its
coordinates. Groups of signs serve as keys that bring likely pairs together. For a pair
that meets, the code of one vector and the stored correction factor give an unbiased
estimate of the inner product with the other, and a bound on its error. Only pairs that
may reach the threshold within that bound are computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.components import components
from pitchside.llm.groups import blocks, by_block, pair_blocks, roots
from pitchside.llm.vectors import matrix, usable
from pitchside.workspace import staged

#: Share of links at exactly the threshold that may miss each other in all keys; closer pairs miss far more rarely.
MISS_RATE = 1e-6
#: Standard errors allowed between an estimate and the threshold before a pair is dropped.
ERRORS = 6.0
#: Vectors of a block's part.
PART_ROWS = 1000


def rotations(width: int, count: int, seed: int) -> np.ndarray:
    """``count`` random orthogonal matrices, the same for the same seed on every machine."""
    draws = np.random.Generator(np.random.PCG64(seed)).standard_normal((count, width, width))
    return np.stack([np.linalg.qr(d)[0] for d in draws])


def key_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs per key and number of keys for so many vectors.

    A key has about log2(vectors) signs, so that unrelated vectors rarely share it, and there
    are enough keys for two vectors at the threshold to share one but for ``MISS_RATE``.
    """
    signs = min(60, max(8, math.ceil(math.log2(max(vectors, 2)))))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(MISS_RATE) / math.log1p(-min(together, 1 - 1e-9))))


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def vector_links(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    seed: int = 7,
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold`` (0 < threshold < 1).

    Returns a row for each input row: ``id_col``, ``n_links`` long (other vectors linked to it
    directly), ``component_id`` (smallest id reachable through links, its own included) and
    ``kept`` boolean (it has that smallest id). Cosines of all links are checked in double
    precision.

    Vectors that are null, empty, all zero or hold null or non-finite components, and rows with
    a null label, link with nothing. Vectors of different lengths do not link. Repeated rows are
    vectors of their own. An empty table gives an empty result; other columns are ignored.
    """
    vector, label = F.col(vector_col), F.col(label_col)
    good = usable(vector) & label.isNotNull() & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.when(good, label).alias("label"), F.when(good, vector).alias("vector"))

    # Equal vectors are compared once, with the number of their copies.
    distinct = staged(
        rows.where("vector is not null").groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    total, longest = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    signs, keys = key_shape(total, threshold)
    width = 64 * math.ceil((longest or 1) / 64)
    turns = math.ceil(signs * keys / width)

    def encode(batches):
        turned = rotations(width, turns, seed)
        powers = 1 << np.arange(signs, dtype=np.int64)
        for batch in batches:
            units = _units(matrix(batch.column("vector"), width))
            bits = np.concatenate([units @ t for t in turned], axis=1) > 0
            codes = bits[:, : signs * keys].reshape(len(units), keys, signs) @ powers
            yield pa.RecordBatch.from_arrays(
                [batch.column("first_id"), batch.column("label_key"), pa.array(list(codes), pa.list_(pa.int64()))],
                ["first_id", "label_key", "codes"])

    # The label key also tells vectors of different lengths apart.
    label_key = F.xxhash64("label", F.size("vector")).alias("label_key")
    coded = staged(
        distinct.select("first_id", "vector", label_key)
        .mapInArrow(encode, "first_id long, label_key long, codes array<long>"))
    keyed = coded.select("first_id", "label_key", F.posexplode("codes").alias("band", "code")).select(
        F.xxhash64("label_key", "band", "code").alias("group_key"), "band", "first_id")
    met = (
        pair_blocks(keyed, "first_id", PART_ROWS)
        .join(coded, "first_id")
        .join(distinct.select("first_id", "vector", "copies"), "first_id"))

    def compare(batches):
        turned = rotations(width, 1, seed)[0]
        for block in blocks(batches):
            ids, part = block.column("first_id").to_numpy(), block.column("part").to_numpy()
            band = block.column("band")[0].as_py()
            codes = np.stack(block.column("codes").to_numpy())
            units = _units(matrix(block.column("vector"), width))
            spun = units @ turned
            code = np.where(spun > 0, 1.0, -1.0) / math.sqrt(width)
            factor = np.einsum("ij,ij->i", code, spun)
            estimate = (code @ spun.T) / factor[:, None]
            spread = math.sqrt(1 - threshold**2) * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(width - 1)
            likely = np.triu(estimate >= threshold - ERRORS * spread[:, None] - 1e-9, 1)
            if block.column("part_low")[0] != block.column("part_high")[0]:
                likely &= part[:, None] != part
            one, two = np.nonzero(likely)
            # A pair counts in the first key that it shares.
            new = ~(codes[one, :band] == codes[two, :band]).any(axis=1)
            close = np.einsum("ij,ij->i", units[one], units[two]) >= threshold
            linked = np.zeros(likely.shape, bool)
            linked[one[close], two[close]] = True
            linked |= linked.T
            counted, copies = close & new, block.column("copies").to_numpy()
            links = np.bincount(one[counted], copies[two[counted]], len(ids)) + np.bincount(two[counted], copies[one[counted]], len(ids))
            some = linked.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[roots(linked)][some])], ["id", "links", "other"])

    found = staged(by_block(met).mapInArrow(compare, "id long, links long, other long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = (
        distinct.join(links, distinct.first_id == links.id, "left").drop("id")
        .join(classes, F.col("first_id") == F.col("node"), "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
