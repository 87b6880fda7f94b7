"""Near-duplicate documents, found with b-bit MinHash signatures and confirmed on full sets.

A document is the set of its word shingles. Of the minima of many hash functions, bands of
whole minima bring likely pairs together; only the low bits of each minimum are kept, packed
into a signature. Where two documents meet, the share of equal low bits, corrected for chance
collisions, estimates their similarity and rules out most pairs. Documents that may be similar
then meet once more with their full sets, which decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.components import components
from pitchside.llm.groups import blocks, by_block, pair_blocks, reached
from pitchside.llm.words import WordHashes, mixed, runs_of
from pitchside.workspace import staged

#: Low bits kept of each minimum.
BITS = 4
#: Minima in a band.
BAND = 4
#: Share of pairs at exactly the threshold that may miss each other in all bands.
MISS_RATE = 1e-6
#: Standard errors allowed between an estimate and the threshold before a pair is dropped.
ERRORS = 5.0
#: Signatures, and shingles, of a block's part.
PART_ROWS, PART_SHINGLES = 20_000, 1 << 21
CODED = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text as hashes; a shorter text is one shingle, one without words none."""
    return np.unique(runs_of(words, min(size, len(words)))) if len(words) else words


def bands_for(threshold: float) -> int:
    """Bands after which two documents at the threshold share one but for ``MISS_RATE``; an even number."""
    return 4 * math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**BAND)) / 4)


def minima(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 256):
        np.minimum(least, (factors[:, None] * found[start : start + 256]).min(axis=1), out=least)
    return least


def estimates(one: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Similarity of a packed signature with others, corrected for low bits that agree by chance."""
    apart = one ^ others
    apart |= apart >> np.uint64(2)
    apart |= apart >> np.uint64(1)
    differing = np.bitwise_count(apart & np.uint64(0x1111111111111111)).sum(axis=1)
    chance = 2.0**-BITS
    return (1 - differing / count - chance) / (1 - chance)


def near_documents(
    docs: DataFrame, size: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text", seed: int = 11
) -> DataFrame:
    """Classes of documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Shingles are runs of ``size`` words; words are what stands between ASCII white space, with
    A-Z in lower case. A document of fewer words is one shingle as a whole.

    Returns a row for each input row: ``doc_id``, ``n_shingles`` long (size of its set),
    ``component_id`` (smallest id reachable through similar documents, its own included) and
    ``kept`` boolean (it has that smallest id). Null and empty texts have an empty set, similar
    to nothing. Rows that repeat an id and text are copies; rows that repeat an id with another
    text count as similar to each other. Rows with a null id are kept and have no class. An
    empty table gives an empty result; other columns are ignored.
    """
    bands = bands_for(threshold)
    count = bands * BAND
    factors = np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))[None, :]

    def encode(batches):
        known = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(known.of(text.as_py()), size)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                least = mixed(minima(found, factors))
                keys = mixed(np.bitwise_xor.reduce(least.reshape(bands, BAND) * factors[:BAND], axis=1)).view(np.int64)
                low = (least & np.uint64(2**BITS - 1)).reshape(-1, 64 // BITS)
                packed = np.bitwise_or.reduce(low << shifts, axis=1).astype("<u8").tobytes()
                whole = np.array([mixed(found).sum(), np.bitwise_xor.reduce(found), len(found)], "<u8").tobytes()
                rows.append((len(found), whole, keys, packed))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], [c.split()[0] for c in CODED.split(", ")])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    coded = staged(texts.mapInArrow(encode, CODED))
    # Equal sets are one class from the start, and only its first document is compared.
    firsts = staged(
        coded.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands"), F.first("signature").alias("signature")))

    margin = ERRORS * math.sqrt(threshold * (1 - threshold) / count) / (1 - 2.0**-BITS)

    def likely(batches):
        for block in blocks(batches):
            ids = block.column("first_id").to_numpy()
            packed = np.frombuffer(b"".join(block.column("signature").to_pylist()), "<u8").reshape(len(ids), -1)
            yield linked(ids, reached(len(ids), lambda i, others: estimates(packed[i], packed[others], count) >= threshold - margin))

    keyed = firsts.select("first_id", "signature", F.posexplode("bands").alias("band", "code")).select(
        F.xxhash64("band", "code").alias("group_key"), "first_id", "signature")
    maybe = by_block(pair_blocks(keyed, "first_id", PART_ROWS)).mapInArrow(likely, "a long, b long")
    candidates = components(maybe).select(F.col("node").alias("first_id"), F.col("component_id").alias("group_key"))

    def confirm(batches):
        known = WordHashes()
        for block in blocks(batches):
            sets = [shingles(known.of(t.as_py()), size) for t in block.column("text")]
            sizes = np.array([len(s) for s in sets])
            # Another row with the same id may have no words.
            ids, sizes = block.column("doc_id").to_numpy()[sizes > 0], sizes[sizes > 0]
            starts = np.cumsum(sizes) - sizes
            distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
            mark = np.zeros(len(distinct), bool)

            def near(i, others):
                mark[codes[starts[i] : starts[i] + sizes[i]]] = True
                if 4 * len(others) > len(ids):
                    common = np.add.reduceat(mark[codes], starts, dtype=np.int64)[others]
                else:
                    common = np.array([np.count_nonzero(mark[codes[starts[j] : starts[j] + sizes[j]]]) for j in others])
                mark[codes[starts[i] : starts[i] + sizes[i]]] = False
                # Whole numbers decide, so that a pair at exactly the threshold links.
                return common * scale >= share * (sizes[i] + sizes[others] - common)

            yield linked(ids, reached(len(ids), near))

    scale = 10**6
    share = round(threshold * scale)
    grouped = firsts.select("first_id", "n_shingles").join(candidates, "first_id")
    dealt = pair_blocks(grouped, "first_id", PART_SHINGLES, F.col("n_shingles"))
    met = texts.join(dealt.withColumnRenamed("first_id", "doc_id"), "doc_id")
    links = by_block(met).mapInArrow(confirm, "a long, b long")
    classes = components(links)
    known = firsts.join(classes, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return coded.select("doc_id", "n_shingles", "set_key").join(known, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def linked(ids: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
    """Links from each row to the row that it was reached from, without those to itself."""
    some = firsts != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[firsts[some]]), pa.array(ids[some])], ["a", "b"])
