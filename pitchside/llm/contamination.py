"""Finding passages of benchmark items in documents, through an index of the documents' words.

Documents are indexed once, a run of them to a row. Searching reads the index instead of the
texts: phrases of the items are followed backwards through it, and only places where a whole
phrase occurs are looked up. Overlapping finds are merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.terms import DIGITS, LETTERS, splitter
from pitchside.llm.word_index import WordIndex
from pitchside.workspace import staged

#: Words and documents after which an index row ends at the next document.
SHARD_WORDS, SHARD_DOCS = 1 << 20, 1 << 17
#: Bytes of item texts that are searched for in one pass over the index.
PASS_BYTES = 1 << 24
INDEX = ("shard long, doc_ids array<long>, n_words array<int>, words int, vocabulary binary, "
         "levels binary, marked binary, sampled binary, ends binary")

_words = splitter(LETTERS + DIGITS)


class _Numbers(dict):
    """Numbers of words from 1, in order of their first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self) + 1
        return found


def index_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An index of whole texts, one row (see ``INDEX``) per run of about a million words.

    Words are runs of letters and digits, A-Z in lower case. Null and empty texts are held
    without words. Documents are read where they lie; nothing is shuffled.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        numbers, doc_ids, codes, held = _Numbers(), [], [], 0

        def row() -> pa.RecordBatch:
            sizes = np.array([len(c) for c in codes])
            flat = np.concatenate([np.append(c, 0) for c in codes])
            ends = np.cumsum(sizes + 1) - 1
            found = WordIndex.of(flat, ends, len(numbers))
            values = [part << 33 | made, doc_ids, sizes, len(numbers), b" ".join(numbers), found.levels.tobytes(),
                      found.marked.tobytes(), found.sampled.tobytes(), ends.astype("<i4").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = _words(text.as_py())
                if codes and (held + len(words) > SHARD_WORDS or len(codes) >= SHARD_DOCS):
                    yield row()
                    numbers, doc_ids, codes, held, made = _Numbers(), [], [], 0, made + 1
                doc_ids.append(doc_id)
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                held += len(words)
        if codes:
            yield row()

    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 5]
    names = [c.split()[0] for c in INDEX.split(", ")]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(index, INDEX)


def phrases_of(texts: list[bytes | None], size: int, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases of ``size`` words that ``numbers`` knows, their lengths, and pairs (phrase, text) that say where each is from.

    A text of fewer words, but not none, is one phrase.
    """
    found, lengths, owners = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, text in enumerate(texts):
        codes = np.array([numbers.get(w, 0) for w in _words(text)], np.int64)
        length = min(size, len(codes))
        if length:
            phrases = np.lib.stride_tricks.sliding_window_view(codes, length)
            phrases = phrases[(phrases > 0).all(axis=1)]
            found.append(np.pad(phrases, ((0, 0), (0, size - length))))
            lengths.append(np.full(len(phrases), length))
            owners.append(np.full(len(phrases), i))
    unique, which = np.unique(np.column_stack([np.concatenate(lengths), np.concatenate(found)]), axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([which.ravel(), np.concatenate(owners)]), axis=0)
    return unique[:, 1:], unique[:, 0], pairs[:, 0], pairs[:, 1]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def search(index: DataFrame, items: list[tuple[str, bytes | None]], size: int) -> DataFrame:
    """One pass: (``shard``, ``at``, ``spans``, ``items``) of the documents that hold a phrase of ``items``."""
    names, texts = [i for i, _ in items], [t for _, t in items]

    def find(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.frombuffer(row["ends"], "<i4").astype(np.int64)
                levels = np.frombuffer(row["levels"], "<u8").reshape(max(1, row["words"].bit_length()), -1)
                held = WordIndex(int(ends[-1]) + 1, len(ends), row["words"], levels,
                                 np.frombuffer(row["marked"], "<u8"), np.frombuffer(row["sampled"], "<i4"))
                numbers = {w: i for i, w in enumerate(row["vocabulary"].split(), 1)}
                phrases, lengths, phrase, owner = phrases_of(texts, size, numbers)
                low, high = held.find(phrases, lengths)
                counts = np.maximum(high - low, 0)
                places, which = held.places(_ranges(low, counts)), np.repeat(np.arange(len(phrases)), counts)
                if not len(places):
                    continue
                doc = np.searchsorted(ends, places)
                # Phrases are sorted by place; a span ends where the next begins behind all before it.
                order = np.argsort(places, kind="stable")
                start, stop = places[order], np.maximum.accumulate((places + lengths[which])[order])
                new = np.concatenate([[True], start[1:] > stop[:-1]])
                last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
                start, stop = start[new], stop[last]
                span_doc = np.searchsorted(ends, start)
                begin = np.concatenate([[0], ends[:-1] + 1])[span_doc]
                # Each phrase that a document holds names the items it is from.
                seen = np.unique(np.column_stack([doc, which]), axis=0)
                first = np.searchsorted(phrase, np.arange(len(phrases) + 1))
                each = np.diff(first)[seen[:, 1]]
                from_items = np.unique(np.column_stack([np.repeat(seen[:, 0], each), owner[_ranges(first[seen[:, 1]], each)]]), axis=0)
                docs = np.unique(span_doc)
                spans_to, items_to = np.searchsorted(span_doc, docs, "right"), np.searchsorted(from_items[:, 0], docs, "right")
                spans = pa.StructArray.from_arrays([pa.array((start - begin).astype(np.int32)), pa.array((stop - begin).astype(np.int32))], ["start", "stop"])
                lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], to]).astype(np.int32)), values)
                         for to, values in ((spans_to, spans), (items_to, pa.array(names, pa.string()).take(pa.array(from_items[:, 1]))))]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), row["shard"])), pa.array(docs.astype(np.int32)), *lists], ["shard", "at", "spans", "items"])

    return index.drop("doc_ids", "n_words").mapInArrow(find, "shard long, at int, spans array<struct<start int, stop int>>, items array<string>")


def contaminated_spans(
    docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Where documents repeat ``size`` consecutive words of an item, or a whole item of fewer words.

    Returns a row per document: ``doc_id``, ``n_words`` int, ``spans`` (from word ``start`` to
    word ``stop``, not included, apart from each other and in order) and ``items``, the ids of
    the items found, sorted as text. Both lists are empty for clean documents.

    Null and empty texts have no words and find nothing, on either side. An item with a null id
    is searched for under the id ''. Rows that repeat a document id are documents of their own;
    items that repeat an id count as one. Empty tables are valid on either side.

    Item texts pass through the driver, ``PASS_BYTES`` at a time; each part searches the whole index.
    """
    index = staged(index_words(docs, id_col, text_col))
    found, part, size_of_part = [], [], 0
    asked = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    for row in asked.where("length(text) > 0").toLocalIterator():
        part.append((row.item, bytes(row.text)))
        size_of_part += len(row.text)
        if size_of_part >= PASS_BYTES:
            found.append(staged(search(index, part, size)))
            part, size_of_part = [], 0
    if part or not found:
        found.append(staged(search(index, part, size)))
    hits = reduce(DataFrame.unionByName, found)
    if len(found) > 1:
        hits = joined_passes(hits)
    rows = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("at", "doc"))
    hits = hits.withColumn("items", F.array_sort(F.array_distinct("items")))
    return rows.join(hits, ["shard", "at"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start int, stop int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def joined_passes(hits: DataFrame) -> DataFrame:
    """Finds of several passes, with overlapping spans of a document made one."""
    spans = hits.select("shard", "at", F.explode("spans").alias("span")).select("shard", "at", "span.*")
    before = Window.partitionBy("shard", "at").orderBy("start", "stop")
    new = F.coalesce(F.col("start") > F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spans = spans.withColumn("new", new.cast("int")).withColumn("number", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("shard", "at", "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    spans = spans.groupBy("shard", "at").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    items = hits.groupBy("shard", "at").agg(F.flatten(F.collect_list("items")).alias("items"))
    return spans.join(items, ["shard", "at"])
