"""Files of token ids at a fixed width of bits, in order of document id.

A folder of such files holds two tables. In ``blocks``, a row packs the ids of a run of whole
documents at ``bits`` bits each, lowest bit first, with the place of every document in it. In
``index``, a row tells where a block starts in the stream of all ids. A block is found by its
first and last document, and any document is unpacked from its own bytes alone. Both tables
are Parquet: Spark commits them as a whole, and they lie on any storage that Spark writes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.token_ids import encoder, vocabulary_size

#: Ids after which a block ends at the next document.
BLOCK_IDS = 1 << 16
BLOCKS = ("shard int, block int, bits int, n_ids long, first_doc long, last_doc long, "
          "doc_ids array<long>, ends array<long>, packed binary")


def bits_for(size: int) -> int:
    """The least width that holds every id below ``size``."""
    return max(1, (size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids of 32 bits at ``bits`` bits each."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (not included), reading only the bytes that hold them."""
    first = start * bits // 8
    part = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    skip = start * bits - 8 * first
    flat = np.unpackbits(part, bitorder="little")[skip : skip + (stop - start) * bits]
    spread = np.zeros((stop - start, 32), np.uint8)
    spread[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text whole, appends ``end_id`` and writes all ids to ``path`` in ascending order of ``id_col``.

    ``tokenizer`` is a tokenizer as JSON (see ``token_ids.tokenizer_json``). A null or empty text
    is its end id alone. Rows with a null id come first; rows that repeat an id follow each other.
    An empty table gives files without rows. ``path`` must not exist yet.
    """
    bits = bits_for(max(vocabulary_size(tokenizer), end_id + 1))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        shard, block = TaskContext.get().partitionId(), 0
        known = encoder(tokenizer)
        doc_ids: list[int | None] = []
        parts: list[bytes] = []

        def written():
            ids = np.frombuffer(b"".join(parts), "<u4")
            ends = np.cumsum([len(p) // 4 for p in parts])
            row = [shard, block, bits, len(ids), doc_ids[0], doc_ids[-1], doc_ids, ends, pack_ids(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                parts.append(known(text or "") + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield written()
                    doc_ids, parts, held, block = [], [], 0, block + 1
        if parts:
            yield written()

    long, integer = pa.int64(), pa.int32()
    types = [integer, integer, integer, long, long, long, pa.list_(long), pa.list_(long), pa.binary()]
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")

    blocks = docs.sparkSession.read.schema(BLOCKS).parquet(f"{path}/blocks").select("shard", "block", "n_ids")
    # One row per shard: there are as many as the write had tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("shard_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))
    blocks.join(shards, "shard").select("shard", "block", start.alias("block_start")).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers, the end id included. A filter on
    ``blocks`` by ``first_doc`` and ``last_doc`` reads single documents (see ``read_document``).
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    index = spark.read.schema("shard int, block int, block_start long").parquet(f"{path}/index")

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                data = unpack_ids(row["packed"], row["bits"], 0, row["n_ids"]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["block_start"]), pa.array(ends - starts),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(index, ["shard", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, from its own bytes of the block that holds it; one array per row with that id."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    found = []
    for row in blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)).toLocalIterator():
        for i, held in enumerate(row.doc_ids):
            if held == doc_id:
                found.append(unpack_ids(bytes(row.packed), row.bits, row.ends[i - 1] if i else 0, row.ends[i]))
    return found
