"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the same
columns; the last returns pieces of sequences. ``folder`` holds the other tables as
``{name}.parquet``. Documents travel whole beside what a stage adds, so columns of any name
pass through unchanged. Null and empty texts are neither toxic nor near duplicates of anything,
and an empty table stays empty in every stage. ``run`` writes each stage's result to the shared checkpoint folder and
reads it back, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.near_documents import near_documents
from pitchside.llm.packing import in_order, pack_documents
from pitchside.llm.private_details import replace_details
from pitchside.llm.queries import balanced, surrogate_key
from pitchside.llm.token_ids import tokenizer_json
from pitchside.llm.toxicity import with_toxicity
from pitchside.sources.tables import read_table
from pitchside.workspace import staged


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier, trained on the labelled ones, rejects."""
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    kept = with_toxicity(rows, read_table(spark, folder, "labels")).where(~F.col("rejected"))
    return kept.select("text", "others.*").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each class of near duplicates, also where rows repeat an id or have none."""
    rows = staged(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_id")))
    classes = near_documents(rows.select("row_id", "document.text"), id_col="row_id").select(F.col("doc_id").alias("row_id"), "component_id")
    # The smallest id stays; rows without one come last.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    kept = rows.select("row_id", "document.doc_id").join(classes, "row_id").groupBy("component_id").agg(F.min_by("row_id", order).alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("document.*")


def without_personal_details(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal details by surrogates."""
    replaced = replace_details(docs, surrogate_key(spark))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def in_target_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Chooses and repeats documents to reach the target weights of forms, languages and sources."""
    return balanced(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 token ids."""
    return in_order(pack_documents(docs, tokenizer_json()))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal details", without_personal_details),
    ("target shares", in_target_shares),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, from the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
