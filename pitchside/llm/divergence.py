"""How far the sources of a language differ in the terms they use, and which terms set each apart.

Terms of a language are dealt to blocks and numbered. In a block, every source is an array of
term numbers with their counts, and so is the language as a whole. Each unordered pair of arrays
is merged once: terms of both, of either one, and the many terms of neither, which all have the
same price.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.groups import blocks, by_block, pair_blocks
from pitchside.llm.terms import LETTERS, splitter
from pitchside.workspace import staged

#: Terms of a language that share a block.
BLOCK_TERMS = 1 << 16
#: Counts of sources that meet in a task.
PART_COUNTS = 1 << 21
#: Counts that a task holds before it hands them on.
HELD_COUNTS = 1 << 20
#: Shares are whole numbers of this part.
WHOLE = 1_000_000_000
#: Digits of a share that are found at once, so products fit 64 bits.
STEP = 1000


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * terms)), exact for totals below 9e15."""
    left, found, size = counts.astype(np.int64) + 2, np.zeros(len(counts), np.int64), total + 2 * terms
    for _ in range(3):
        digit, left = np.divmod(left * STEP, size)
        found = found * STEP + digit
    return found + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much two shares of a term differ; the same both ways."""
    return (p - q) ** 2 // (p + q)


def term_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``count``, ``docs``) of rows (``lang``, ``source``, ``text`` binary)."""
    terms_of = splitter(LETTERS)
    kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]

    def count(batches):
        counts, holders = defaultdict(Counter), defaultdict(Counter)

        def rows():
            for (lang, source), found in counts.items():
                held = holders[lang, source]
                columns = [[lang] * len(found), [source] * len(found), list(found), list(found.values()), [held[t] for t in found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "count", "docs"])
            counts.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                terms = terms_of(text)
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_COUNTS:
                yield from rows()
        yield from rows()

    found = docs.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """For each language and source: its distance to every other source, and the terms it favours most.

    Terms are runs of letters, A-Z in lower case; a language keeps those in at least
    ``least_docs`` of its documents. Rows have ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``. In part ``pair``, ``item`` is another source of the language and ``value`` the
    differences of all kept terms added up. In part ``term``, ``item`` is one of the ``top``
    terms that are more frequent here than in the language. Equal values rank by item.

    Null ``lang``, ``source`` and ``text`` count as empty. A source without kept terms is
    compared like the others; a language without any has distances of 0. Rows that repeat
    count as often as they occur. An empty table gives an empty result.
    """
    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.col("text").cast("binary").alias("text"))
    counts = staged(term_counts(named))
    groups = named.select("lang", "source").distinct()

    # Kept terms, numbered within blocks of their language in the order of their letters.
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = staged(kept.select("lang", "term", "count"))
    langs = groups.select("lang").distinct().join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    langs = staged(langs.select(
        "lang", F.row_number().over(Window.orderBy("lang")).alias("lang_no"), F.coalesce("terms", F.lit(0)).alias("terms"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("int")))
    dealt = kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int"))
    in_block = Window.partitionBy("lang_no", "block")
    numbered = staged(dealt.select("lang", "lang_no", "block", "term", "count", F.row_number().over(in_block.orderBy("term")).alias("number")))

    # Each source, and the language itself as source null, as sorted arrays.
    own = counts.select("lang", "source", "term", "count").join(numbered.drop("count"), ["lang", "term"])
    whole = numbered.withColumn("source", F.lit(None).cast("string"))
    columns = ["lang_no", "source", "block", "number", "count"]
    entries = own.select(*columns).unionByName(whole.select(*columns))
    arrays = entries.groupBy("lang_no", "source", "block").agg(F.array_sort(F.collect_list(F.struct("number", "count"))).alias("held"))
    arrays = staged(arrays)
    totals = arrays.groupBy("lang_no", "source").agg(F.sum(F.expr("aggregate(held, 0L, (s, x) -> s + x.count)")).alias("total"))
    sizes = numbered.groupBy("lang_no", "block").agg(F.count("*").alias("block_terms"))
    members = groups.unionByName(langs.select("lang", F.lit(None).cast("string").alias("source"))).join(langs, "lang")
    same = lambda other: (F.col("m.lang_no") == other["lang_no"]) & F.col("m.source").eqNullSafe(other["source"])
    members = members.alias("m").join(totals, same(totals), "left").select("m.*", F.coalesce("total", F.lit(0)).alias("total"))
    members = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.alias("m").join(arrays, same(arrays) & (F.col("m.block") == arrays["block"]), "left").select("m.*", "held")
    members = members.join(sizes, ["lang_no", "block"], "left").select(
        (F.shiftleft(F.col("lang_no").cast("long"), 32) + F.col("block")).alias("group_key"), "source", "total", "terms",
        F.coalesce("block_terms", F.lit(0)).alias("block_terms"), F.col("held.number").alias("numbers"), F.col("held.count").alias("counts"))

    def price(batches):
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.struct([("number", pa.int32()), ("value", pa.int64())]))]
        for block in blocks(batches):
            rows = [Held(*r) for r in zip(*(block.column(c).to_pylist() for c in ("source", "total", "terms", "numbers", "counts", "part")))]
            (key, one_part, size), out = (block.column(c)[0].as_py() for c in ("group_key", "part_low", "block_terms")), []
            one_part = one_part == block.column("part_high")[0].as_py()
            for i, a in enumerate(rows):
                for b in rows[i + 1 :]:
                    if not one_part and a.part == b.part:
                        continue
                    a_, b_ = (b, a) if a.source is None else (a, b)
                    value, best = merged(a_, b_, size, top)
                    out.append((key, a_.source, b_.source, value, best))
                    if len(out) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], PRICED)
                        out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], PRICED)

    met = by_block(pair_blocks(members, "source", PART_COUNTS, F.coalesce(F.size("numbers"), F.lit(0)) + 1))
    priced = staged(met.mapInArrow(price, "group_key long, source string, other string, value long, best array<struct<number int, value long>>"))
    priced = priced.withColumn("lang_no", F.shiftright("group_key", 32).cast("int")).withColumn("block", F.col("group_key").bitwiseAND(0xFFFFFFFF).cast("int"))

    # Blocks may hold the sources of a pair in either order.
    pairs = priced.where("other is not null").groupBy("lang_no", F.least("source", "other").alias("source"), F.greatest("source", "other").alias("other"))
    pairs = pairs.agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang_no", F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))).alias("x"), "value")
    pairs = pairs.select("lang_no", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    terms = priced.where("other is null").select("lang_no", "block", "source", F.explode("best").alias("x")).select("lang_no", "block", "source", "x.*")
    terms = terms.join(numbered, ["lang_no", "block", "number"]).select(
        "lang_no", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    order = Window.partitionBy("lang_no", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
    return ranked.join(langs.select("lang_no", "lang"), "lang_no").select("lang", "source", "part", "item", "value", "rank")


PRICED = ["group_key", "source", "other", "value", "best"]


class Held:
    """A source's counts in one block, with the shares they amount to."""

    def __init__(self, source: str | None, total: int, terms: int, numbers: list[int] | None, counts: list[int] | None, part: int):
        self.source, self.part = source, part
        self.numbers, self.counts = np.array(numbers or [], np.int64), np.array(counts or [], np.int64)
        self.shares = shares(self.counts, total, terms)
        self.none = shares(np.zeros(1, np.int64), total, terms) if terms else np.ones(1, np.int64)


def merged(a: Held, b: Held, size: int, top: int) -> tuple[int, list[tuple[int, int]]]:
    """The differences of all ``size`` terms of a block, and, where ``b`` is the language, the ``top`` terms that ``a`` favours."""
    short, long = (a, b) if len(a.numbers) <= len(b.numbers) else (b, a)
    # The shorter array looks up its terms in the longer one by halving what is left.
    at = np.searchsorted(long.numbers, short.numbers)
    both = np.zeros(len(at), bool)
    inside = at < len(long.numbers)
    both[inside] = long.numbers[at[inside]] == short.numbers[inside]
    alone = np.ones(len(long.numbers), bool)
    alone[at[both]] = False
    shared = np.full(len(at), long.none[0])
    shared[both] = long.shares[at[both]]
    differences = gap(short.shares, shared)
    value = int(differences.sum()) + int(gap(long.shares[alone], short.none).sum())
    value += (size - len(short.numbers) - int(alone.sum())) * int(gap(a.none, b.none)[0])
    if b.source is not None:
        return value, []
    # All terms of a source are terms of its language, which therefore is never shorter.
    own = np.flatnonzero(a.shares > shared)
    best = own[np.lexsort((a.numbers[own], -differences[own]))[:top]]
    return value, list(zip(a.numbers[best].tolist(), differences[best].tolist()))
