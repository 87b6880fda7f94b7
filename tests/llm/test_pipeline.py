import re

import corpus_pipeline
from pitchside.llm import toxicity
from pitchside.sources.tables import read_table

PRIVATE = re.compile(r"[\w.]+@mail\d+\.example\.com|\b\d{16}\b")


def test_stages_hand_on_documents(spark, small_dir, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 15)
    docs = read_table(spark, small_dir, "documents")
    before, kept = {r.doc_id: r for r in docs.collect()}, None
    private = {m for r in before.values() for m in PRIVATE.findall(r.text)}
    assert private
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir))
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        now = docs.collect()
        assert now and {r.doc_id for r in now} <= set(before if kept is None else kept)
        kept = {r.doc_id for r in now}
        if name == "personal details":
            assert not private & {m for r in now for m in PRIVATE.findall(r.text)}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert {r.doc_id for r in pieces} == kept


def test_whole_pipeline_gives_full_sequences(spark, small_dir, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 5)
    lengths = corpus_pipeline.run(spark, small_dir).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in lengths) >= 0.97 * 2048 * (len(lengths) - 1)


def test_one_row_of_each_class_stays(spark, table):
    one, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(5, one), (3, one), (3, one), (None, one), (None, other), (None, other), (7, "")]
    kept = corpus_pipeline.without_near_duplicates(spark, table(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other), (3, one), (7, "")]


def test_columns_of_any_name_pass_through(spark, table):
    text = " ".join(f"w{i}" for i in range(40))
    rows = table([(1, text, 7, "x"), (2, text, 8, "y"), (3, None, 9, "z")], "doc_id long, text string, row_id int, component_id string")
    kept = corpus_pipeline.without_near_duplicates(spark, rows, "")
    assert kept.columns == rows.columns and sorted((r.doc_id, r.row_id, r.component_id) for r in kept.collect()) == [(1, 7, "x"), (3, 9, "z")]
    hidden = corpus_pipeline.without_personal_details(spark, kept, "")
    assert sorted((r.doc_id, r.row_id) for r in hidden.collect()) == [(1, 7), (3, 9)]
    assert corpus_pipeline.without_near_duplicates(spark, rows.limit(0), "").collect() == []


def test_rejected_documents_go_and_labels_stay(spark, small_dir, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 5)
    docs = read_table(spark, small_dir, "documents").selectExpr("*", "doc_id AS rejected", "'x' AS toxic_probability")
    kept = corpus_pipeline.without_toxic(spark, docs, small_dir)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count() and kept.where("rejected <> doc_id").isEmpty()
