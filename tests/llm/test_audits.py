import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchside.llm import contamination, divergence
from pitchside.llm.centroids import centroid_digest, cluster_vectors
from pitchside.llm.contamination import contaminated_spans
from pitchside.llm.divergence import shares, source_divergence
from pitchside.llm.word_index import WordIndex

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, spans int, held string"


def sentences(count, seed=4, words=40):
    """Made-up texts over few words, so phrases repeat by chance."""
    draw = np.random.default_rng(seed)
    return [" ".join(f"w{x}" for x in draw.integers(0, 7, draw.integers(0, words))) for _ in range(count)]


def test_index_finds_every_place():
    draw = np.random.default_rng(0)
    for _ in range(40):
        words = int(draw.integers(1, 6))
        codes = np.concatenate([np.append(draw.integers(1, words + 1, draw.integers(0, 30)), 0) for _ in range(draw.integers(1, 8))])
        index = WordIndex.of(codes, np.flatnonzero(codes == 0), words)
        phrases, lengths = draw.integers(1, words + 1, (20, 4)), draw.integers(1, 5, 20)
        for phrase, n, low, high in zip(phrases, lengths, *index.find(phrases, lengths)):
            want = [i for i in range(len(codes)) if codes[i : i + n].tolist() == phrase[:n].tolist()]
            assert sorted(index.places(np.arange(low, max(low, high))).tolist()) == want


def plain_spans(docs, items, size):
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    out = []
    for doc_id, text, *_ in docs:
        words, hit, names = split(text), set(), set()
        for item, item_text, _ in items:
            wanted = split(item_text)
            n = min(size, len(wanted))
            for phrase in {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else ():
                for i in range(len(words) - n + 1):
                    if tuple(words[i : i + n]) == phrase:
                        hit |= {(i, i + n)}
                        names.add(item or "")
        spans = []
        for start, stop in sorted(hit):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(stop, spans[-1][1])
            else:
                spans.append([start, stop])
        out.append((doc_id, len(words), spans, sorted(names)))
    return out


@pytest.mark.parametrize("limits", [(1 << 20, 1 << 24), (60, 30)])
def test_spans_equal_plain_search(table, monkeypatch, limits):
    monkeypatch.setattr(contamination, "SHARD_WORDS", limits[0])
    monkeypatch.setattr(contamination, "PASS_BYTES", limits[1])
    texts = [*sentences(25), None, "", "…", "W1-w2, W3\nw4;É w5", "w1 " * 500]
    docs = [(i // 2, t, "x", "y", 1, "z") for i, t in enumerate(texts)]
    items = [("b", "w1 w2 w3", 1), ("a", None, 1), ("c", "é W5", 1), (None, sentences(1, 9)[0], 1), ("d", "", 1), ("b", sentences(1, 8)[0], 1), ("e", "absent", 1)]
    got = contaminated_spans(table(docs, DOCS).repartition(2), table(items, "item_id string, text string, spans int"), size=4).collect()
    got = [(r.doc_id, r.n_words, [[s.start, s.stop] for s in r.spans], list(r["items"])) for r in got]
    assert sorted(got) == sorted(plain_spans(docs, items, 4))
    assert any(len(spans) > 1 for _, _, spans, _ in got)


def test_spans_of_empty_tables(table):
    docs, items = table([(1, "a b", "x", "y", 1, "z")], DOCS), table([("b", "a b", 1)], "item_id string, text string, spans int")
    assert contaminated_spans(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in contaminated_spans(docs, items.limit(0)).collect()] == [(1, 2, [], [])]


def test_shares_are_exact_for_large_counts():
    counts = [0, 1, 7, 10**12, 10**15 - 1, 10**15]
    total = sum(counts)
    assert shares(np.array(counts), total, 6).tolist() == [1 + 10**9 * (c + 2) // (total + 12) for c in counts]
    assert shares(np.array([5]), 5, 1).tolist() == [10**9 + 1]


def plain_divergence(docs, least, top):
    holders, counts, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        holders[lang].update(set(terms))
        counts[lang, source].update(terms)
        whole[lang].update(terms)
    gap, out = lambda p, q: (p - q) ** 2 // (p + q), []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        sources, q = {s: share(c) for (g, s), c in counts.items() if g == lang}, share(whole[lang])
        for s, p in sources.items():
            pairs = sorted((-sum(gap(p[t], other[t]) for t in kept), o.encode()) for o, other in sources.items() if o != s)
            terms = sorted((-gap(p[t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > q[t])[:top]
            out += [(lang, s, part, item.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("limits", [(1 << 16, 1 << 21, 1 << 20), (3, 12, 10)])
def test_divergence_equals_plain_counting(table, monkeypatch, limits):
    for name, limit in zip(["BLOCK_TERMS", "PART_COUNTS", "HELD_COUNTS"], limits):
        monkeypatch.setattr(divergence, name, limit)
    letters = str.maketrans("0123456", "abCdéFg")
    docs = [(i, t.translate(letters), ["en", "de", None][i % 3], ["s", "t", "u", None, "v"][i % 5], 1, "x") for i, t in enumerate(sentences(90, words=12))]
    docs += [(90, None, "en", "empty", 1, "x"), (91, "word", "xx", "one", 1, "x"), (92, "word", "xx", "two", 1, "x"), docs[0]]
    got = source_divergence(table(docs, DOCS), least_docs=4, top=3).collect()
    assert sorted(map(tuple, got)) == plain_divergence(docs, 4, 3)


def test_distances_add_up_where_blocks_list_sources_in_another_order(spark, table, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    letters = str.maketrans("0123456", "abcdefg")
    docs = [(i, t.translate(letters), "en", f"s{i % 7}", 1, "x") for i, t in enumerate(sentences(90, words=12))]
    # Large tables are joined and dealt like this.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = source_divergence(table(docs, DOCS), least_docs=4, top=3).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, got)) == plain_divergence(docs, 4, 3)


def test_divergence_of_no_documents(table):
    assert source_divergence(table([], DOCS)).collect() == []


def test_clusters_equal_plain_assignment(table):
    draw = np.random.default_rng(6)
    rows = [(i // 2, (draw.standard_normal(64) * 0.2 + i % 5).tolist(), "x", "y") for i in range(300)]
    rows += [(i, rows[0][1], "x", "y") for i in range(900, 904)]
    odd = [(500, None, "x", "y"), (501, [1.0] * 63, "x", "y"), (502, [None] + [1.0] * 63, "x", "y"), (503, [float("nan")] * 64, "x", "y"), (504, [float("inf")] * 64, "x", "y")]
    frame = table(rows + odd, "vec_id long, embedding array<double>, vector string, rest string")
    found, centroids = cluster_vectors(frame)
    whole = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64)
    key = lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), whole[i].tolist())
    want = whole[sorted(range(len(rows)), key=key)[:16]]
    for turn in range(4):
        distances = ((whole[:, None] - want) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < 3:
            want = np.array([whole[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else want[k] for k in range(16)])
    assert (centroids == want).all()
    got = sorted(map(tuple, found.collect()))
    assert got == sorted((r[0], int(k), int(d)) for r, k, d in zip(rows, nearest, distances.min(axis=1)))
    assert centroid_digest(np.array([-1, 20])) == hashlib.sha256(b"-1,20").hexdigest()


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_vectors_give_few_clusters(table, count):
    frame = table([(i, [float(i)] * 64) for i in range(count)], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(frame)
    assert len(centroids) == count and sorted(r.distance for r in found.collect()) == [0] * count
