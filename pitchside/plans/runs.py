"""Queries over the run records: feature builds, feature selections and experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.ranking import global_row_number
from pitchside.sources.tables import read_table


def _experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct experiment records; a record appended twice is an identical copy."""
    runs = read_table(spark, folder, "experiment_runs")
    # Array and struct columns cannot be hashed for a distinct; keep the first copy per id.
    return runs.dropDuplicates(["id_modeling"])


def latest_builds(spark: SparkSession, folder: str) -> DataFrame:
    """The newest feature build; on equal times the larger build id wins."""
    builds = read_table(spark, folder, "build_runs")
    newest = builds.agg(F.max_by(F.struct("id_data", "datetime", "use_features"), F.struct("datetime", "id_data")).alias("b"))
    return newest.select("b.id_data", "b.datetime", "b.use_features", F.size("b.use_features").alias("n_features")).where(
        F.col("id_data").isNotNull()
    )


LATEST_BUILDS_SQL = """
SELECT id_data, CAST(datetime AS TIMESTAMP) AS datetime, use_features, CAST(len(use_features) AS INTEGER) AS n_features
FROM build_runs ORDER BY datetime DESC, id_data DESC LIMIT 1
"""


def latest_selections(spark: SparkSession, folder: str) -> DataFrame:
    """The newest feature selection of each build; on equal times the larger selection id wins."""
    sel = read_table(spark, folder, "selection_runs")
    newest = sel.groupBy("id_data").agg(
        F.max_by(
            F.struct("id_selection", "datetime", "mutual_corr_max_treshold", "cols_to_remove"),
            F.struct("datetime", "id_selection"),
        ).alias("s")
    )
    return newest.select("id_data", "s.id_selection", "s.datetime", "s.mutual_corr_max_treshold", "s.cols_to_remove")


LATEST_SELECTIONS_SQL = """
SELECT id_data, id_selection, CAST(datetime AS TIMESTAMP), mutual_corr_max_treshold, cols_to_remove
FROM selection_runs QUALIFY row_number() OVER (PARTITION BY id_data ORDER BY datetime DESC, id_selection DESC) = 1
"""


def run_records_by_build(spark: SparkSession, folder: str) -> DataFrame:
    """Per build: distinct selections, distinct experiments and the best CV loss among them."""
    builds = read_table(spark, folder, "build_runs").select("id_data")
    sel = read_table(spark, folder, "selection_runs").groupBy("id_data").agg(
        F.count_distinct("id_selection").alias("n_selections")
    )
    exp = read_table(spark, folder, "experiment_runs").groupBy("id_data").agg(
        F.count_distinct("id_modeling").alias("n_experiments"), F.min("best_score_cv").alias("best_score_cv")
    )
    out = builds.join(sel, "id_data", "left").join(exp, "id_data", "left")
    return out.select(
        "id_data",
        F.coalesce("n_selections", F.lit(0)).alias("n_selections"),
        F.coalesce("n_experiments", F.lit(0)).alias("n_experiments"),
        "best_score_cv",
    )


RUN_RECORDS_BY_BUILD_SQL = """
SELECT b.id_data, COALESCE(s.n, 0), COALESCE(e.n, 0), e.best
FROM build_runs b
LEFT JOIN (SELECT id_data, COUNT(DISTINCT id_selection) AS n FROM selection_runs GROUP BY id_data) s ON b.id_data = s.id_data
LEFT JOIN (SELECT id_data, COUNT(DISTINCT id_modeling) AS n, MIN(best_score_cv) AS best FROM experiment_runs GROUP BY id_data) e
  ON b.id_data = e.id_data
"""


def experiment_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """All experiments ranked by ascending CV log loss (ties by run id), with the balancing
    flag and the trained feature list."""
    runs = _experiments(spark, folder).select(
        "id_modeling", "id_data", "clf_name",
        F.array_contains("pipeline_train_stages", "UndersamplingTransformer").alias("balanced"),
        "best_score_cv", "best_score_cv_train",
        F.transform("feature_importances", lambda f: f["feature"]).alias("features"),
    ).withColumn("n_features", F.size("features"))
    ranked = global_row_number(runs, [F.col("best_score_cv").asc(), F.col("id_modeling").asc()], key="best_score_cv")
    return ranked.select("rank", "id_modeling", "id_data", "clf_name", "balanced", "best_score_cv", "best_score_cv_train", "features", "n_features")


EXPERIMENT_LEADERBOARD_SQL = """
WITH r AS (SELECT DISTINCT ON (id_modeling) * FROM experiment_runs)
SELECT CAST(row_number() OVER (ORDER BY best_score_cv, id_modeling) AS INTEGER), id_modeling, id_data, clf_name,
       list_contains(pipeline_train_stages, 'UndersamplingTransformer'), best_score_cv, best_score_cv_train,
       [f.feature FOR f IN feature_importances], CAST(len(feature_importances) AS INTEGER)
FROM r
"""


def _candidates(runs: DataFrame) -> DataFrame:
    return runs.select("id_modeling", "clf_name", F.inline("candidates"))


def top_candidates(spark: SparkSession, folder: str, ids: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` grid points with the lowest CV loss across the chosen runs (default all)."""
    runs = _experiments(spark, folder)
    if ids is not None:
        runs = runs.where(F.col("id_modeling").isin(list(ids)))
    cands = _candidates(runs)
    order = [F.col("log_loss_cv").asc(), F.col("id_modeling").asc(), F.col("candidate").asc()]
    top = cands.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id_modeling", "clf_name", "candidate", "params", "log_loss_cv", "log_loss_train",
    )


TOP_CANDIDATES_SQL = """
WITH c AS (SELECT id_modeling, clf_name, unnest(candidates, recursive := false) AS c FROM (SELECT DISTINCT ON (id_modeling) * FROM experiment_runs))
SELECT CAST(row_number() OVER (ORDER BY c.log_loss_cv, id_modeling, c.candidate) AS INTEGER) AS rank, id_modeling, clf_name,
       c.candidate, c.params, c.log_loss_cv, c.log_loss_train
FROM c QUALIFY rank <= 5
"""


def parameter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Mean train and CV loss for each value of each hyper-parameter, by model family."""
    cands = _candidates(_experiments(spark, folder))
    per_param = cands.select("clf_name", "log_loss_train", "log_loss_cv", F.inline("params"))
    return per_param.groupBy("clf_name", F.col("name").alias("param"), "value").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.avg("log_loss_train").alias("mean_log_loss_train"),
        F.avg("log_loss_cv").alias("mean_log_loss_cv"),
    )


PARAMETER_EFFECTS_SQL = """
WITH c AS (SELECT clf_name, unnest(candidates, recursive := false) AS c FROM (SELECT DISTINCT ON (id_modeling) * FROM experiment_runs)),
p AS (SELECT clf_name, c.log_loss_train AS lt, c.log_loss_cv AS lc, unnest(c.params, recursive := false) AS p FROM c)
SELECT clf_name, p.name, p.value, COUNT(*), AVG(lt), AVG(lc) FROM p GROUP BY clf_name, p.name, p.value
"""


def feature_importance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model family and feature: runs listing it, mean importance, and runs where it
    is the most important feature (ties all count)."""
    runs = _experiments(spark, folder).select(
        "id_modeling", "clf_name", "feature_importances",
        F.array_max(F.transform("feature_importances", lambda f: f["importance"])).alias("_top"),
    )
    per_feature = runs.select("clf_name", "_top", F.inline("feature_importances"))
    return per_feature.groupBy("clf_name", "feature").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("importance").alias("mean_importance"),
        F.count_if(F.col("importance") == F.col("_top")).alias("top_runs"),
    )


FEATURE_IMPORTANCE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (id_modeling) * FROM experiment_runs),
f AS (SELECT clf_name, list_max([x.importance FOR x IN feature_importances]) AS top,
             unnest(feature_importances, recursive := false) AS f FROM r)
SELECT clf_name, f.feature, COUNT(*), AVG(f.importance), COUNT(*) FILTER (WHERE f.importance = top) FROM f
GROUP BY clf_name, f.feature
"""
