"""Run records kept in the store: feature builds, selections, experiments and
submissions, appended by the jobs that produce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.workspace import store_path

KINDS = {
    "build": ("build_runs", "id_data"),
    "selection": ("selection_runs", "id_selection"),
    "experiment": ("experiment_runs", "id_modeling"),
    "submission": ("submission_runs", "id_modeling"),
}


def load_records(spark: SparkSession, kind: str, record_id: str | None = None, id_data: str | None = None) -> DataFrame:
    """All records of one kind, or one record by id, or those of one build."""
    table, key = KINDS[kind]
    records = spark.read.parquet(store_path(spark, table))
    if record_id is not None:
        records = records.where(F.col(key) == record_id)
    if id_data is not None and "id_data" in records.columns:
        records = records.where(F.col("id_data") == id_data)
    return records
