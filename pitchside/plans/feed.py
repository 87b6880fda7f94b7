"""New files of the raw feed scored with what earlier jobs have fitted."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.outcome_models import OutcomeModel
from pitchside.plans.build import apply_build, build_inputs, feature_pipeline
from pitchside.plans.ingest import faulty_records, typed_matches
from pitchside.schema import FEATURES, LABELS
from pitchside.sources.tables import read_table
from pitchside.workspace import staged, store_path


def store_best_model(spark: SparkSession, folder: str, path: str) -> None:
    """Fits the feature build and the recorded experiment with the lowest loss on all finished matches, and saves both below ``path``."""
    runs = read_table(spark, folder, "experiment_runs")
    best = runs.orderBy("best_score_cv", "id_modeling").select(
        "clf_name", "clf_params", F.transform("feature_importances", lambda f: f["feature"]).alias("features"),
        F.array_contains("pipeline_train_stages", "UndersamplingTransformer").alias("balanced")).first()
    if best is None:
        raise ValueError("no experiment is recorded, so there is no best model")
    history, splits, train, upcoming = build_inputs(spark, folder)
    build = feature_pipeline().fit(train)
    build.save(f"{path}/build")
    rows = apply_build(build, history, splits, upcoming.limit(0))
    OutcomeModel.fit(rows, best.clf_name, {p["name"]: p["value"] for p in best.clf_params}, best.features, best.balanced).save(spark, f"{path}/outcome")


def score_feed(spark: SparkSession, files: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Features and chances of each record in ``lines`` whose file has a header, by the build and model saved below ``path``.

    Nothing is fitted here, so a record's row depends on its own fields alone. Fields that are missing
    or can't be read are null; a missing feature counts as its median in training.
    """
    build, model = PipelineModel.load(f"{path}/build"), OutcomeModel.load(spark, f"{path}/outcome")
    headed = files.where("header IS NOT NULL")
    matches = typed_matches(headed, lines.join(headed.select("file_id"), "file_id", "left_semi"))
    # The last stage keeps the columns of a feature table, which has no line numbers.
    features = staged(PipelineModel(build.stages[:-1]).transform(matches).select("line_id", "id", *FEATURES))
    chances = model.predict(features, "line_id").withColumn("line_id", F.col("line_id").cast("long"))
    return features.join(chances, "line_id").select("line_id", "id", *FEATURES, *LABELS)


def feed_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``line_id``, ``file_id`` and ``fault`` of records without a header, cut off, or with a value that can't be read."""
    headless = lines.join(files.where("header IS NOT NULL").select("file_id"), "file_id", "left_anti")
    fault = F.when(F.col("missing") > 0, "cut off").otherwise(F.concat(F.lit("unreadable: "), F.array_join("misfits", ", ")))
    return faulty_records(files, lines).select("line_id", "file_id", fault.alias("fault")).unionByName(
        headless.select("line_id", "file_id", F.lit("no header").alias("fault")))


def predict_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of newly delivered files with its features and chances of home win, draw and away win.

    The fitted build and model are stored, then loaded to score the feed. Faulty records are also
    listed apart, in ``rejects`` beside them.
    """
    path = store_path(spark, "feed-scores", str(uuid.uuid4()))
    files, lines = read_table(spark, folder, "feed_files"), read_table(spark, folder, "feed_lines")
    feed_rejects(files, lines).write.parquet(f"{path}/rejects")
    store_best_model(spark, folder, path)
    return score_feed(spark, files, lines, path)
