"""Language-model scores of documents by stupid backoff, against counts of the other documents.

Documents are gathered into runs. A run sends each n-gram that it holds once, with its count,
to the partition of the count table that the n-gram's hash names. There the counts of all
runs are joined and added up, and every run gets the totals of its own n-grams back. Frequent
n-grams thus travel once per run, not once per occurrence. Scores are summed per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.groups import blocks, by_block
from pitchside.llm.words import SPREAD, WordHashes, mixed
from pitchside.workspace import staged

#: Words after which a run ends at the next document.
RUN_WORDS = 1 << 20
#: N-grams in a partition of the count table, about.
TABLE_ROWS = 1 << 20
RUN = "run long, part long, doc_ids array<long>, lengths array<long>, first binary, second binary"
SCORES = "doc_id long, n_words long, log_score double"


def to_planes(values: np.ndarray) -> bytes:
    """Unsigned integers as bytes: their width, then the lowest byte of all, the next of all, and so on."""
    values = values.astype("<u8")
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view("<u8").ravel()


def grams(words: np.ndarray, lengths: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``: the positions where an n-gram ends within its document, and its hash."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found, hashes = [], words
    for n in range(1, order + 1):
        if n > 1:
            hashes = np.concatenate([[np.uint64(0)], hashes[:-1]]) * SPREAD + words
        ends = np.flatnonzero(place >= n - 1)
        found.append((ends, mixed(hashes[ends] + np.uint64(n))))
    return found


def run_scores(words: np.ndarray, lengths: np.ndarray, order: int, totals: np.ndarray, corpus: int, backoff: float) -> np.ndarray:
    """Sum of log scores of each document. ``totals`` follows the run's distinct n-grams in order of hash."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    levels = grams(words, lengths, order)
    known = np.unique(np.concatenate([h for _, h in levels]))
    others = np.maximum(corpus - lengths, 1)[owner].astype(float)
    score, shorter = np.zeros(len(words)), others
    for n, (ends, hashes) in enumerate(levels, 1):
        at = np.searchsorted(known, hashes)
        _, which, own = np.unique(owner[ends] * len(known) + at, return_inverse=True, return_counts=True)
        counts, given_up = np.zeros(len(words)), np.zeros(len(words))
        counts[ends] = totals[at] - own[which]
        if n == 1:
            context, counts = others, np.maximum(counts, 1)
        else:
            # The context of an n-gram is the (n-1)-gram that ends a word before it.
            context = np.concatenate([[1.0], shorter[:-1]])
            given_up[ends] = math.log(backoff)
        seen = counts > 0
        score = np.where(seen, np.log(np.where(seen, counts, 1) / np.where(seen, context, 1)), score + given_up)
        shorter = counts
    return np.bincount(owner, score, len(lengths))


def ngram_scores(docs: DataFrame, order: int = 2, backoff: float = 0.4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the rest of ``docs`` predicts each document, by n-grams of up to ``order`` words.

    Returns ``doc_id``, ``n_words`` long, ``log_score`` (sum over words of the log of the backoff
    score) and ``mean_log_score`` double, for each input row. A word scores count(n-gram) /
    count(n-gram without the word) for the longest n-gram that other documents hold, times
    ``backoff`` for each word of context given up. A document's own counts are taken off first.
    A word that no other document holds counts as seen once.

    Null and empty texts have no words, score 0 and a null mean. Rows that repeat an id are
    documents of their own, and copies predict each other. An empty table gives an empty result.
    """

    def gather(batches):
        known, number = WordHashes(), TaskContext.get().partitionId() << 32
        ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                held.append(known.of(text.as_py()))
                size += len(held[-1])
                if size >= RUN_WORDS:
                    yield run(number, ids, held)
                    ids, held, size, number = [], [], 0, number + 1
        if ids:
            yield run(number, ids, held)

    def run(number, ids, held):
        distinct, places = np.unique(np.concatenate(held), return_inverse=True)
        return record(RUN, [number], [-1], [ids], [[len(h) for h in held]], [to_planes(places)], [to_planes(np.diff(distinct, prepend=np.uint64(0)))])

    runs = staged(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(gather, RUN))
    corpus = runs.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    parts = max(1, math.ceil(corpus * order / TABLE_ROWS))
    edges = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, lengths = words_of(row)
                hashes, counts = np.unique(np.concatenate([h for _, h in grams(words, lengths, order)]), return_counts=True)
                cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        yield record(RUN, [row["run"]], [part], [None], [None], [to_planes(np.diff(hashes[a:b], prepend=np.uint64(0)))], [to_planes(counts[a:b])])

    def add_up(batches):
        for block in blocks(batches, ["part"], 1):
            hashes = [np.cumsum(from_planes(x.as_py()), dtype=np.uint64) for x in block.column("first")]
            counts = np.concatenate([from_planes(x.as_py()) for x in block.column("second")])
            cuts = np.cumsum([0, *map(len, hashes)]).tolist()
            _, which = np.unique(np.concatenate(hashes), return_inverse=True)
            totals = np.bincount(which, counts).astype(np.uint64)[which] - counts
            for run, part, a, b in zip(block.column("run").to_pylist(), block.column("part").to_pylist(), cuts, cuts[1:]):
                yield record(RUN, [run], [part], [None], [None], [to_planes(totals[a:b])], [None])

    def score(batches):
        for block in blocks(batches, ["run"], 1):
            rows = block.to_pylist()
            words, lengths = words_of(rows[0])
            _, own = np.unique(np.concatenate([h for _, h in grams(words, lengths, order)]), return_counts=True)
            others = np.concatenate([from_planes(r["first"]) for r in rows[1:]] or [np.zeros(0, np.uint64)])
            sums = run_scores(words, lengths, order, (own + others).astype(float), corpus, backoff)
            yield record(SCORES, rows[0]["doc_ids"], lengths, sums)

    answers = by_block(runs.mapInArrow(ask, RUN), ["part"], ["run"]).mapInArrow(add_up, RUN)
    scored = by_block(runs.unionByName(answers), ["run"], ["part"]).mapInArrow(score, SCORES)
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def words_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    distinct = np.cumsum(from_planes(row["second"]), dtype=np.uint64)
    return distinct[from_planes(row["first"]).astype(np.int64)], np.array(row["lengths"], np.int64)


def record(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "double": pa.float64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)
