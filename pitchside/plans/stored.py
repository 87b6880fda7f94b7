"""Jobs that save what they fitted and load it again before use, as separate training and
scoring jobs do."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.model_stages import (
    ClassBalanceTransformer,
    CompleteRowsTransformer,
    PredictedResultTransformer,
    ProbabilityFillEstimator,
    load_in_new_session,
)
from pitchside.operators.stages import join_lookup
from pitchside.plans.build import feature_rows, run_key
from pitchside.plans.features import LEAGUE_FACTORS_SQL, league_factors, load_league_factors
from pitchside.plans.matches import split_matches
from pitchside.plans.probas import FILL_MISSING_PROBAS_SQL
from pitchside.plans.sqlgen import SQL_FEATURE_ROWS
from pitchside.schema import LABELS, TRAINING_FEATURES
from pitchside.sources.tables import finished_matches, read_match_probas, upcoming_matches
from pitchside.workspace import staged, store_path


def upcoming_league_factors(spark: SparkSession, folder: str, n_matches_min: int = 6) -> DataFrame:
    """Upcoming matches with the home and draw factors of their league over all finished matches.

    The factors come from the stored lookup. Matches without a league, or with one of fewer
    than ``n_matches_min`` finished matches, have null factors."""
    league_factors(spark, folder, n_matches_min)
    lookup = load_league_factors(spark, folder, n_matches_min)
    joined = join_lookup(upcoming_matches(spark, folder, ["league_id"]), lookup, "league_id", lookup.count())
    return joined.select("id", "league_id", "n_matches", "home_factor", "draw_factor")


UPCOMING_LEAGUE_FACTORS_SQL = f"""
SELECT u.id, u.league_id, f.n_matches, f.home_factor, f.draw_factor
FROM (SELECT DISTINCT id, league_id FROM match_upcoming) u
LEFT JOIN ({LEAGUE_FACTORS_SQL}) f ON u.league_id = f.league_id AND f.n_matches >= 6
"""


def training_stages_roundtrip(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The complete, class-balanced training set, prepared by stages that were saved and loaded again.

    One row per match kept: ``id``, ``target``, ``target_indexed`` (home 0, draw 1, away 2) and
    ``features``, the values of the training features in order."""
    stages = [
        CompleteRowsTransformer(columns=["target", *TRAINING_FEATURES]),
        ClassBalanceTransformer(seed=seed),
        StringIndexerModel.from_labels(list(LABELS), inputCol="target", outputCol="target_indexed"),
        VectorAssembler(inputCols=list(TRAINING_FEATURES), outputCol="features"),
    ]
    path = store_path(spark, "models", "training_stages", run_key(folder, seed))
    PipelineModel(stages).write().overwrite().save(path)
    fresh, loaded = load_in_new_session(spark, path)
    # Balancing counts the rows before it chooses among them: they are built once.
    rows = staged(feature_rows(fresh, folder).where(F.col("split").isin("train", "valid")).select("id", "target", *TRAINING_FEATURES))
    return loaded.transform(rows).select("id", "target", "target_indexed", vector_to_array("features").alias("features"))


TRAINING_STAGES_ROUNDTRIP_SQL = f"""
WITH t AS (
  SELECT id, target, [{', '.join(TRAINING_FEATURES)}] AS features FROM ({SQL_FEATURE_ROWS})
  WHERE split IN ('train', 'valid') AND target IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in TRAINING_FEATURES)}
),
h AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY CAST(('0x' || substr(md5('42:' || id), 1, 15)) AS UBIGINT), id) AS pos FROM t)
SELECT id, target, CAST(CASE target WHEN 'home' THEN 0 WHEN 'draw' THEN 1 ELSE 2 END AS DOUBLE) AS target_indexed, features
FROM h WHERE pos <= (SELECT LEAST(COUNT(*) FILTER (WHERE target = 'home'), COUNT(*) FILTER (WHERE target = 'draw'),
                                  COUNT(*) FILTER (WHERE target = 'away')) FROM t)
"""


def prediction_stages_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Complete predictions from raw model outputs, by fitted stages that were saved and loaded again.

    Missing outputs are filled with the league shares of the training matches, or equal shares
    for unknown leagues; ``predicted`` names the likeliest result."""
    train = split_matches(spark, folder, ("league_id", "target")).where("split = 'train' AND target IS NOT NULL")
    path = store_path(spark, "models", "prediction_stages", run_key(folder))
    PipelineModel([ProbabilityFillEstimator().fit(train), PredictedResultTransformer()]).write().overwrite().save(path)
    fresh, loaded = load_in_new_session(spark, path)
    probas = read_match_probas(fresh, folder)
    leagues = finished_matches(fresh, folder, ["league_id"]).unionByName(upcoming_matches(fresh, folder, ["league_id"]))
    # Only rows without an output need their league.
    missing = probas.where(F.col("proba").isNull()).join(leagues, "id", "left")
    present = probas.where(F.col("proba").isNotNull()).withColumn("league_id", F.lit(None).cast("string"))
    return loaded.transform(present.unionByName(missing)).select("id", "model_id", *LABELS, "predicted", "predicted_index")


PREDICTION_STAGES_ROUNDTRIP_SQL = f"""
WITH f(id, model_id, home, draw, away, source) AS ({FILL_MISSING_PROBAS_SQL}),
p AS (SELECT *, CASE WHEN home >= draw AND home >= away THEN 0 WHEN draw >= away THEN 1 ELSE 2 END AS i FROM f)
SELECT id, model_id, home, draw, away, ['home', 'draw', 'away'][i + 1] AS predicted, i AS predicted_index FROM p
"""
