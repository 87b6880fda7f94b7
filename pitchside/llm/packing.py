"""Packing documents into training sequences of equal length with little padding.

Short documents are joined to bundles. Documents of more than one sequence are cut into full
sequences and a rest. Rests and bundles are counted by length, and a cutting-stock plan over
that histogram says which lengths share a sequence. Documents take their places by rank among those of their length. Where the plan
leaves gaps, its worst sequences are given up and their documents are cut to fill the gaps
of the others, so padding stays small even where lengths do not go together.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.cutting_stock import fill_patterns
from pitchside.llm.token_files import bits_for, pack_ids, unpack_ids
from pitchside.llm.token_ids import encoder, vocabulary_size
from pitchside.workspace import staged

#: Ids per unit of length in the plan; a rest counts as its next full unit.
UNIT = 8
#: Documents of fewer ids travel in bundles of at least so many, so rounding to units costs them little.
SHORT = 512


@dataclass
class Plan:
    """Where the rests of each length go. Lengths, gaps and positions are in units.

    ``slots[u]`` lists (ranks before, items per sequence, first sequence) of the patterns that
    hold length u, and ``placed[u]`` how many find a place there. Later ranks are cut: laid end
    to end from ``loose[u]``, they fill ``gaps``, listed as (position, gap, first sequence).
    """

    slots: dict[int, list[tuple[int, int, int]]]
    placed: dict[int, int]
    loose: dict[int, int]
    gaps: list[tuple[int, int, int]]
    sequences: int

    def pieces(self, units: int, rank: int) -> list[tuple[int, int]]:
        """(sequence, units) of the pieces of the rest with this length and rank."""
        placed = self.placed.get(units, 0)
        if rank < placed:
            before, per, first = self.slots[units][bisect_right(self.slots[units], rank, key=lambda s: s[0]) - 1]
            return [(first + (rank - before) // per, units)]
        at, left, out = self.loose[units] + (rank - placed) * units, units, []
        while left:
            start, gap, first = self.gaps[bisect_right(self.gaps, at, key=lambda g: g[0]) - 1]
            copy, inside = divmod(at - start, gap)
            took = min(left, gap - inside)
            out.append((first + copy, took))
            at, left = at + took, left - took
        return out


def plan_sequences(counts: dict[int, int], room: int) -> Plan:
    """A plan for so many rests of each length in units, in sequences of ``room`` units.

    Rests below a quarter of a sequence stay out of the patterns: they are ends of longer
    documents, so they fill the gaps that patterns leave, cut where that helps.
    """
    sizes = np.array(sorted(counts), np.int64)
    held = np.array([counts[u] for u in sizes.tolist()], np.int64)
    large = sizes >= room // 4
    patterns = [(np.concatenate([np.zeros((~large).sum(), np.int64), p]), times) for p, times in fill_patterns(sizes[large], held[large], room)]
    patterns = sorted(((int(p @ sizes), p, times) for p, times in patterns), key=lambda x: -x[0])
    gap = sum((room - filled) * times for filled, _, times in patterns)
    loose = int(sizes[~large] @ held[~large])
    while patterns:
        # Giving up a sequence frees its documents to fill gaps, and takes its own gap away.
        filled, pattern, times = patterns[-1]
        given = min(times, (gap - loose) // room)
        if given <= 0:
            break
        gap, loose = gap - given * (room - filled), loose + given * filled
        patterns[-1] = (filled, pattern, times - given)
        if given == times:
            patterns.pop()
    slots: dict[int, list[tuple[int, int, int]]] = {}
    placed: dict[int, int] = {}
    gaps, at, sequence = [], 0, 0
    for filled, pattern, times in patterns:
        for i in np.flatnonzero(pattern):
            u = int(sizes[i])
            slots.setdefault(u, []).append((placed.get(u, 0), int(pattern[i]), sequence))
            placed[u] = placed.get(u, 0) + int(pattern[i]) * times
        if filled < room:
            gaps.append((at, room - filled, sequence))
            at += (room - filled) * times
        sequence += times
    gaps.append((at, room, sequence))
    starts, position = {}, 0
    for u in sizes.tolist():
        starts[u] = position
        position += (counts[u] - placed.get(u, 0)) * u
    return Plan(slots, placed, starts, gaps, sequence + max(0, -(-(position - at) // room)))


def planned(counts: DataFrame, room: int) -> Plan:
    """The plan for a table (``units``, ``held``) of at most ``room`` lengths, solved in one task."""
    def solve(batches):
        held = {r["units"]: r["held"] for batch in batches for r in batch.to_pylist()}
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(plan_sequences(held, room))])], ["plan"])

    found = counts.select("units", "held").coalesce(1).mapInArrow(solve, "plan binary").first()
    return pickle.loads(found.plan) if found else plan_sequences({}, room)


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All texts as pieces of sequences of at most ``length`` ids (a multiple of 8).

    A document is its text's ids and ``end_id``; a null or empty text is that id alone. Returns a
    row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (binary, little-endian unsigned 32-bit integers), ``doc_tokens`` and ``sequence_id``. Each id
    lies in exactly one piece. Rows that repeat an id are documents of their own. ``in_order`` adds
    each piece's place in its sequence.

    Only the histogram of lengths (at most ``length`` / 8 rows) goes through the driver.
    """
    room, full = length // UNIT, length
    bits = bits_for(max(vocabulary_size(tokenizer), end_id + 1))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        known, shard = encoder(tokenizer), TaskContext.get().partitionId()
        seen, whole = np.zeros(room + 1, np.int64), 0  # rests of each length and full sequences so far
        doc_ids: list[int | None] = []
        parts: list[bytes] = []  # short documents that wait for others
        waiting = 0

        def row(ids_of, texts):
            nonlocal whole
            ids = np.frombuffer(b"".join(texts), "<u4")
            units = -(-(len(ids) % full) // UNIT)
            found = (ids_of, np.cumsum([len(t) // 4 for t in texts]), shard, len(ids), units, int(seen[units]), whole, pack_ids(ids, bits))
            seen[units] += 1
            whole += len(ids) // full
            return found

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = known(text or "") + end
                if len(ids) // 4 >= SHORT:
                    rows.append(row([doc_id], [ids]))
                    continue
                doc_ids.append(doc_id)
                parts.append(ids)
                waiting += len(ids) // 4
                # A bundle ends at a full unit, or when it would grow too long.
                if waiting >= SHORT and (waiting % UNIT == 0 or waiting >= 2 * SHORT):
                    rows.append(row(doc_ids, parts))
                    doc_ids, parts, waiting = [], [], 0
            if rows:
                yield table(rows)
        if parts:
            yield table([row(doc_ids, parts)])

    long, integer = pa.int64(), pa.int32()
    kinds = [pa.list_(long), pa.list_(long), integer, long, integer, long, long, pa.binary()]
    names = ["doc_ids", "ends", "shard", "n_ids", "units", "rank", "whole", "packed"]
    encoded = staged(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            encode, "doc_ids array<long>, ends array<long>, shard int, n_ids long, units int, rank long, whole long, packed binary"))

    # What earlier shards hold of each length, and of full sequences (as length 0), turns ranks in a shard into global ones.
    rests = encoded.groupBy("shard", "units").agg(F.count("*").alias("held"))
    wholes = encoded.groupBy("shard").agg(F.sum(F.floor(F.col("n_ids") / full)).alias("held"))
    held = rests.where("units > 0").unionByName(wholes.withColumn("units", F.lit(0)))
    before = Window.partitionBy("units").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    held = staged(held.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))))
    plan = planned(held.where("units > 0").groupBy("units").agg(F.sum("held").alias("held")), room)
    offsets = held.groupBy("shard").agg(
        F.map_from_entries(F.collect_list(F.struct("units", "before"))).alias("before"))

    def cut(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                n, start = row["n_ids"], 0
                ids = unpack_ids(row["packed"], bits, 0, n).tobytes()
                pieces = [(plan.sequences + row["whole_before"] + row["whole"] + i, room) for i in range(n // full)]
                if row["units"]:
                    pieces += plan.pieces(row["units"], row["rank_before"] + row["rank"])
                held = iter(zip(row["doc_ids"], [0, *row["ends"]], row["ends"]))
                doc_id, first, last = next(held)
                for sequence, units in pieces:
                    stop = min(n, start + units * UNIT)
                    while start < stop:
                        if start == last:
                            doc_id, first, last = next(held)
                        to = min(stop, last)
                        out.append((doc_id, start - first, to - start, ids[4 * start : 4 * to], last - first, sequence))
                        start = to
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"])

    ranked = encoded.join(offsets, "shard").select(
        "doc_ids", "ends", "n_ids", "units", "rank", "whole", "packed",
        F.coalesce(F.try_element_at("before", F.col("units")), F.lit(0)).alias("rank_before"),
        F.try_element_at("before", F.lit(0)).alias("whole_before"))
    return ranked.mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long")


def in_order(pieces: DataFrame) -> DataFrame:
    """Adds ``offset``, the place of each piece in its sequence, gapless from 0."""
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
