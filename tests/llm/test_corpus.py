import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.llm import toxicity
from pitchside.llm.mixing import leaf_budgets, mix
from pitchside.llm.private_details import replace_details
from pitchside.llm.toxicity import fit_chain, with_toxicity
from pitchside.sources.tables import read_table

SCHEMA = "doc_id long, text string, row string, found int, text_key string"


def replaced(table, texts, key="k"):
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    out = replace_details(table(rows, SCHEMA), key, count_col="n").orderBy("doc_id").collect()
    assert [(r.doc_id, r.row, r.found, r.text_key) for r in out] == [(r[0], *r[2:]) for r in rows]
    return [r.text for r in out], [r.n for r in out]


def test_details_keep_their_form_and_stay_the_same(table):
    # All personal details here are made up for the test.
    texts = ["Mr John Smith, +1 (017) 555-7713; card 4845-1681-1440-7329.", "MAIL A.B@HOST.EXAMPLE.COM or a.b@host.example.com",
             "Mrs. Smith at 97.51.17.173. card 4845168114407329", "Госпожа Мария Иванова", None, "", "plain 2020-04-18 15:30 v1.2.3 text"]
    got, counts = replaced(table, texts)
    assert counts == [3, 2, 3, 1, 0, 0, 0] and got[4:] == texts[4:]
    first = re.fullmatch(r"Mr ([A-Z][a-z]+) ([A-Z][a-z]+), \+\d \(\d{3}\) \d{3}-\d{4}; card (\d{4}-\d{4}-\d{4}-\d{4})\.", got[0])
    third = re.fullmatch(r"Mrs\. ([A-Z][a-z]+) at (\d+\.){3}\d+\. card (\d{16})", got[2])
    assert first[2] == third[1] != "Smith" and first[3].replace("-", "") == third[3] != "4845168114407329"
    upper, lower = got[1].removeprefix("MAIL ").split(" or ")
    assert upper == upper.upper() and upper.lower() == lower != "a.b@host.example.com"
    assert re.fullmatch("Госпожа [А-Я][а-я]+ [А-Я][а-я]+", got[3])
    assert replaced(table, texts)[0] == got != replaced(table, texts, "other")[0]


def test_surrogates_of_many_details_stay_distinct(table):
    # Made-up names: more of them than two syllables can tell apart.
    names = [f"Dr {a}{b}{c}{d} Xan" for a in "ABCDEFGHIJ" for b in "aeiou" for c in "bcdfg" for d in "aei"]
    got, _ = replaced(table, names)
    assert len(set(got)) == len(names) and not set(got) & set(names)


def test_budgets_go_to_siblings_first(table):
    leaves = table([(["a", "x"], 100), (["a", "y"], 1000), (["b", "x"], 1000), (["b", "z"], 10)], "path array<string>, words long")
    got = {"/".join(r.path): round(r.budget, 6) for r in leaf_budgets(leaves, 2, {"a": 3.0, "b/x": 1.0, "b/z": 3.0}, 0.5, 1).collect()}
    # 1055 words: 791.25 to a, where x gives all it has; 263.75 to b, where z does.
    assert got == {"a/x": 100, "a/y": 691.25, "b/x": 253.75, "b/z": 10}
    short = {"/".join(r.path): r.budget for r in leaf_budgets(leaves, 2, {}, 10, 2).collect()}
    assert short == {"a/x": 200, "a/y": 2000, "b/x": 2000, "b/z": 20}


def test_mix_takes_whole_epochs_and_a_beginning(table):
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 11 else None, i, "z") for i in range(400)] + [(1000, None, "a", 1, "z")]
    docs = table(rows, SCHEMA)
    words = defaultdict(int)
    for r in rows:
        words[r[2] or ""] += len((r[1] or "").split())
    budget = {r.path[0]: r.budget for r in leaf_budgets(table([([k], n) for k, n in words.items()], "path array<string>, words long"),
                                                        1, {"a": 5.0, "b": 0.0}, 1.0, 3).collect()}
    out = mix(docs, {"row": F.col("row")}, {"a": 5.0, "b": 0.0}, epochs=3).collect()
    taken, copies = Counter(), Counter((r.doc_id, r.epoch) for r in out)
    assert set(copies.values()) == {1}
    for r in out:
        taken[r.row or ""] += len((r.text or "").split())
        assert r.epoch == 1 or (r.doc_id, r.epoch - 1) in copies
    for k, most in budget.items():
        assert most - 7 < taken[k] <= most + 1e-6
    assert mix(table([], SCHEMA), {"row": F.col("row")}, {}).collect() == []


def test_toxic_documents_are_told_apart(spark, small_dir, table, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 15)
    folder = small_dir.replace("sf0.001", "sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    unseen = F.col("doc_id") % 4 == 0
    chain = fit_chain(docs, labels.where(~unseen), ["quality", "toxic"])
    rows = docs.join(labels.where(unseen), "doc_id").where("lang = 'en'").collect()
    right = sum((chain.probabilities(r.text)[1] >= chain.thresholds[1]) == bool(r.toxic) for r in rows)
    assert right >= 0.95 * len(rows)


def test_toxicity_of_odd_rows(table, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 5)
    # Made-up texts; "vile" stands for an insult.
    rows = [(i, "vile words" if i % 3 == 0 else "kind words", "x", 1, "y") for i in range(30)] + [(90, None, "x", 1, "y"), (91, "", "x", 1, "y")]
    labels = table([(i, 1, int(i % 3 == 0)) for i in range(30)] + [(None, 1, 1), (91, None, 0)], "doc_id long, quality int, toxic int")
    docs = table(rows, SCHEMA)
    out = {r.doc_id: r for r in with_toxicity(docs, labels).collect()}
    assert {i for i, r in out.items() if r.rejected} == set(range(0, 30, 3))
    assert with_toxicity(docs, labels.limit(0)).where("rejected or toxic_probability is not null").isEmpty()
    assert with_toxicity(docs.limit(0), labels).collect() == []


@pytest.mark.parametrize("epoch_col", [None, "row"])
def test_mix_keeps_columns(table, epoch_col):
    docs = table([(1, "a b", "x", 1, "y")], SCHEMA)
    out = mix(docs, {"row": F.col("row")}, {}, epoch_col=epoch_col)
    assert sorted(out.columns) == sorted(docs.columns) and out.count() == 1
