import math
import random
from collections import Counter

import pytest

from pitchside.llm import near_documents as near_module
from pitchside.llm import ngram_scores as ngram_module
from pitchside.llm.near_documents import near_documents
from pitchside.llm.ngram_scores import ngram_scores
from pitchside.llm.queries import scored_documents
from pitchside.llm.words import WordHashes
from pitchside.sources.tables import read_table

SCHEMA = "doc_id long, text string, n_shingles string, part int"
ODD = [None, "", " \t\n", "one", "One\x0b", "two words", "TWO  words", "é É", "É É"]


def edited(seed=4, groups=5, size=14, length=120):
    """Made-up texts in groups that share most of their words."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(groups):
        base = draw.choices(words, k=length)
        for i in range(size):
            text = list(base)
            for _ in range(i % 6):
                text[draw.randrange(length)] = draw.choice(words)
            rows.append(" ".join(text))
    return rows


def brute_classes(rows, size, per_cent):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if words else set()
    root = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += [k for k in sets if sets[j] and 100 * len(sets[j] & sets[k]) >= per_cent * len(sets[j] | sets[k])]
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("part", [None, 300])
def test_near_documents_equal_brute_force(table, monkeypatch, part):
    if part:  # groups are cut into several parts
        monkeypatch.setattr(near_module, "PART_ROWS", 5)
        monkeypatch.setattr(near_module, "PART_SHINGLES", part)
    rows = [(i * 3 % 1001, t, "x", 1) for i, t in enumerate(edited() + ODD)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_documents(table(rows, SCHEMA), 4).collect()}
    want = brute_classes(rows, 4, 80)
    assert 5 < len({c for _, c, _ in want.values()}) < len(rows)
    assert got == want


def test_repeated_rows_and_null_ids(table):
    rows = [(3, "a b c d e f", "x", 1), (3, "a b c d e f", "x", 1), (2, "a b c d e f", "x", 1), (None, "a b c d e f", "x", 1), (None, None, "x", 1)]
    got = sorted((tuple(r) for r in near_documents(table(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(3, 2, 2, False)] * 2 + [(2, 2, 2, True), (None, 2, None, True), (None, 0, None, True)], key=str)
    assert near_documents(table([], SCHEMA)).collect() == []


def brute_scores(texts, order, backoff):
    words = [(t or "").encode().lower().split() for t in texts]
    grams = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total = sum(grams, Counter())

    def log_score(gram, others, size):
        if len(gram) == 1:
            return math.log(max(others(gram), 1) / max(size, 1))
        if others(gram):
            return math.log(others(gram) / others(gram[:-1]))
        return math.log(backoff) + log_score(gram[1:], others, size)

    size = sum(map(len, words))
    return [(len(w), sum(log_score(tuple(w[max(0, i - order + 1) : i + 1]), lambda g: total[g] - own[g], size - len(w)) for i in range(len(w))))
            for w, own in zip(words, grams)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force(table, monkeypatch, order):
    monkeypatch.setattr(ngram_module, "RUN_WORDS", 500)
    monkeypatch.setattr(ngram_module, "TABLE_ROWS", 2000)
    texts = edited(groups=3, size=5, length=60) + ODD + ["a a a a b"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in ngram_scores(table(rows, SCHEMA).repartition(3), order).collect()}
    assert len(got) == len(rows)
    for i, (n, score) in enumerate(brute_scores(texts, order, 0.4)):
        assert got[i].n_words == n and got[i].log_score == pytest.approx(score, abs=1e-9)
        assert got[i].mean_log_score == (pytest.approx(score / n) if n else None)
    assert ngram_scores(table([], SCHEMA)).collect() == []


def test_words_are_cut_at_ascii_white_space_alone():
    known = WordHashes()
    assert (known.of("A\x0bb\x85c \xa0D") == known.of("a b\x85c \xa0d")).all()
    assert len(known.of("A\x0bb\x85c \xa0D")) == 3


def test_documents_are_scored_with_two_words_of_context(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    scores = lambda found: {r.doc_id: round(r.log_score, 6) for r in found.collect()}
    assert scores(scored_documents(spark, small_dir)) == scores(ngram_scores(docs, order=3)) != scores(ngram_scores(docs, order=2))
