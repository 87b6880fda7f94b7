"""Priors, baselines, model probabilities and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import argmax_label
from pitchside.operators.metrics import classification_metrics
from pitchside.operators.priors import UNIFORM, league_prior_table, with_prior
from pitchside.operators.sampling import balanced_by_class
from pitchside.operators.stages import join_lookup
from pitchside.plans.matches import split_matches
from pitchside.plans.sqlgen import SQL_SPLIT
from pitchside.schema import LABELS
from pitchside.sources.tables import distinct_by_id, finished_rows, read_match_probas, upcoming_rows


def _labelled_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = split_matches(spark, folder, ("league_id", "target"))
    return rows.where(F.col("target").isNotNull())


def league_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-league shares of each result on training matches, plus the uniform fallback
    (league_id null) for leagues unseen in training."""
    train = _labelled_split(spark, folder).where(F.col("split") == "train")
    return league_prior_table(train).select("league_id", *LABELS)


_SQL_TRAIN = f"""
  SELECT DISTINCT m.id, m.league_id, m.target, s.split
  FROM (SELECT DISTINCT id, league_id, target FROM match_history) m JOIN ({SQL_SPLIT}) s ON m.id = s.id
  WHERE s.split IS NOT NULL AND m.target IS NOT NULL
"""

LEAGUE_PRIORS_SQL = f"""
SELECT league_id,
       CAST(COUNT(*) FILTER (WHERE target = 'home') AS DOUBLE) / COUNT(*) AS home,
       CAST(COUNT(*) FILTER (WHERE target = 'draw') AS DOUBLE) / COUNT(*) AS draw,
       CAST(COUNT(*) FILTER (WHERE target = 'away') AS DOUBLE) / COUNT(*) AS away
FROM ({_SQL_TRAIN}) WHERE split = 'train' AND league_id IS NOT NULL GROUP BY league_id
UNION ALL SELECT NULL, {UNIFORM[0]}, {UNIFORM[1]}, {UNIFORM[2]}
"""


def score_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and log loss of the uniform, global and league priors on validation matches."""
    rows = _labelled_split(spark, folder)
    train = rows.where(F.col("split") == "train")
    valid = rows.where(F.col("split") == "valid").select("id", "league_id", "target")
    scored = [
        with_prior(valid, name, train).withColumn("baseline", F.lit(name))
        for name in ("uniform", "global", "league")
    ]
    stacked = scored[0].unionByName(scored[1]).unionByName(scored[2])
    return classification_metrics(stacked, ["baseline"], per_class=False).select("baseline", "accuracy", "log_loss")


SCORE_BASELINES_SQL = f"""
WITH r AS ({_SQL_TRAIN}),
t AS (SELECT * FROM r WHERE split = 'train'), v AS (SELECT * FROM r WHERE split = 'valid'),
g AS (SELECT CAST(COUNT(*) FILTER (WHERE target = 'home') AS DOUBLE) / COUNT(*) AS h,
             CAST(COUNT(*) FILTER (WHERE target = 'draw') AS DOUBLE) / COUNT(*) AS d,
             CAST(COUNT(*) FILTER (WHERE target = 'away') AS DOUBLE) / COUNT(*) AS a FROM t),
l AS (SELECT league_id, CAST(COUNT(*) FILTER (WHERE target = 'home') AS DOUBLE) / COUNT(*) AS h,
             CAST(COUNT(*) FILTER (WHERE target = 'draw') AS DOUBLE) / COUNT(*) AS d,
             CAST(COUNT(*) FILTER (WHERE target = 'away') AS DOUBLE) / COUNT(*) AS a
      FROM t WHERE league_id IS NOT NULL GROUP BY league_id),
p AS (
  SELECT 'uniform' AS baseline, target, {UNIFORM[0]} AS h, {UNIFORM[1]} AS d, {UNIFORM[2]} AS a FROM v
  UNION ALL SELECT 'global', target, g.h, g.d, g.a FROM v CROSS JOIN g
  UNION ALL SELECT 'league', v.target, COALESCE(l.h, {UNIFORM[0]}), CASE WHEN l.h IS NULL THEN {UNIFORM[1]} ELSE l.d END,
                   CASE WHEN l.h IS NULL THEN {UNIFORM[2]} ELSE l.a END
            FROM v LEFT JOIN l ON v.league_id = l.league_id
)
SELECT baseline,
       AVG(CASE WHEN (CASE WHEN h >= d AND h >= a THEN 'home' WHEN d >= a THEN 'draw' ELSE 'away' END) = target THEN 1.0 ELSE 0.0 END) AS accuracy,
       AVG(-ln(GREATEST(CASE target WHEN 'home' THEN h WHEN 'draw' THEN d ELSE a END, 1e-15))) AS log_loss
FROM p GROUP BY baseline
"""


def predicted_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's probability vector as named probabilities and the predicted result.

    The index follows the training label order (home 0, draw 1, away 2) whatever
    labels occur; a null vector gives nulls.
    """
    probas = read_match_probas(spark, folder)
    named = probas.select("id", "model_id", *[F.get(F.col("proba"), i).alias(lab) for i, lab in enumerate(LABELS)])
    pred = argmax_label(list(LABELS), LABELS)
    return named.withColumn("predicted", pred).withColumn(
        "predicted_index", (F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("predicted")) - 1).cast("int")
    )


PREDICTED_OUTCOMES_SQL = """
WITH p AS (SELECT id, model_id, proba[1] AS home, proba[2] AS draw, proba[3] AS away FROM match_probas)
SELECT id, model_id, home, draw, away,
       CASE WHEN home IS NULL THEN NULL WHEN home >= draw AND home >= away THEN 'home' WHEN draw >= away THEN 'draw' ELSE 'away' END,
       CASE WHEN home IS NULL THEN NULL WHEN home >= draw AND home >= away THEN 0 WHEN draw >= away THEN 1 ELSE 2 END
FROM p
"""


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, log loss, per-class precision and recall of each model on matches with
    a known result."""
    probas = read_match_probas(spark, folder).where(F.col("proba").isNotNull())
    named = probas.select("id", "model_id", *[F.get(F.col("proba"), i).alias(lab) for i, lab in enumerate(LABELS)])
    known = distinct_by_id(finished_rows(spark, folder, ["target"])).where(F.col("target").isNotNull())
    rows = named.join(known, "id", "inner")
    return classification_metrics(rows, ["model_id"])


MODEL_METRICS_SQL = """
WITH p AS (
  SELECT p.model_id, m.target, p.proba[1] AS h, p.proba[2] AS d, p.proba[3] AS a
  FROM match_probas p JOIN (SELECT DISTINCT id, target FROM match_history WHERE target IS NOT NULL) m ON p.id = m.id
  WHERE p.proba IS NOT NULL
), q AS (
  SELECT *, CASE WHEN h >= d AND h >= a THEN 'home' WHEN d >= a THEN 'draw' ELSE 'away' END AS pred FROM p
)
SELECT model_id, COUNT(*) AS n, AVG(CASE WHEN pred = target THEN 1.0 ELSE 0.0 END) AS accuracy,
       AVG(-ln(GREATEST(CASE target WHEN 'home' THEN h WHEN 'draw' THEN d ELSE a END, 1e-15))) AS log_loss,
       COALESCE(CAST(COUNT(*) FILTER (WHERE pred = 'home' AND target = 'home') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE pred = 'home'), 0), 0.0),
       COALESCE(CAST(COUNT(*) FILTER (WHERE pred = 'draw' AND target = 'draw') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE pred = 'draw'), 0), 0.0),
       COALESCE(CAST(COUNT(*) FILTER (WHERE pred = 'away' AND target = 'away') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE pred = 'away'), 0), 0.0),
       COALESCE(CAST(COUNT(*) FILTER (WHERE pred = 'home' AND target = 'home') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE target = 'home'), 0), 0.0),
       COALESCE(CAST(COUNT(*) FILTER (WHERE pred = 'draw' AND target = 'draw') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE target = 'draw'), 0), 0.0),
       COALESCE(CAST(COUNT(*) FILTER (WHERE pred = 'away' AND target = 'away') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE target = 'away'), 0), 0.0)
FROM q GROUP BY model_id
"""


def fill_missing_probas(spark: SparkSession, folder: str) -> DataFrame:
    """Every model probability row with no null: the model's own vector when present,
    else the league prior of the match's league, else the uniform prior."""
    probas = read_match_probas(spark, folder)
    leagues = distinct_by_id(finished_rows(spark, folder, ["league_id"])).unionByName(
        distinct_by_id(upcoming_rows(spark, folder, ["league_id"]))
    )
    priors = league_priors(spark, folder).where(F.col("league_id").isNotNull())
    priors = priors.select("league_id", *[F.col(lab).alias(f"_l_{lab}") for lab in LABELS])
    missing = probas.where(F.col("proba").isNull()).join(leagues, "id", "left")
    missing = join_lookup(missing, priors, "league_id", priors.count())
    has_league = F.col(f"_l_{LABELS[0]}").isNotNull()
    filled = missing.select(
        "id", "model_id",
        *[F.when(has_league, F.col(f"_l_{lab}")).otherwise(F.lit(u)).alias(lab) for lab, u in zip(LABELS, UNIFORM)],
        F.when(has_league, F.lit("league")).otherwise(F.lit("uniform")).alias("source"),
    )
    kept = probas.where(F.col("proba").isNotNull()).select(
        "id", "model_id", *[F.get(F.col("proba"), i).alias(lab) for i, lab in enumerate(LABELS)], F.lit("model").alias("source")
    )
    return kept.unionByName(filled)


FILL_MISSING_PROBAS_SQL = f"""
WITH lp AS (
  SELECT league_id,
         CAST(COUNT(*) FILTER (WHERE target = 'home') AS DOUBLE) / COUNT(*) AS h,
         CAST(COUNT(*) FILTER (WHERE target = 'draw') AS DOUBLE) / COUNT(*) AS d,
         CAST(COUNT(*) FILTER (WHERE target = 'away') AS DOUBLE) / COUNT(*) AS a
  FROM ({_SQL_TRAIN}) WHERE split = 'train' AND league_id IS NOT NULL GROUP BY league_id
),
lg AS (SELECT DISTINCT id, league_id FROM match_history UNION SELECT DISTINCT id, league_id FROM match_upcoming)
SELECT p.id, p.model_id,
       CASE WHEN p.proba IS NOT NULL THEN p.proba[1] WHEN lp.h IS NOT NULL THEN lp.h ELSE {UNIFORM[0]} END,
       CASE WHEN p.proba IS NOT NULL THEN p.proba[2] WHEN lp.h IS NOT NULL THEN lp.d ELSE {UNIFORM[1]} END,
       CASE WHEN p.proba IS NOT NULL THEN p.proba[3] WHEN lp.h IS NOT NULL THEN lp.a ELSE {UNIFORM[2]} END,
       CASE WHEN p.proba IS NOT NULL THEN 'model' WHEN lp.h IS NOT NULL THEN 'league' ELSE 'uniform' END
FROM match_probas p LEFT JOIN lg ON p.id = lg.id LEFT JOIN lp ON lg.league_id = lp.league_id
"""


def balanced_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Training matches cut to the smallest class's size per class, by seeded hash."""
    train = _labelled_split(spark, folder).where(F.col("split") == "train").select("id", "target")
    return balanced_by_class(train, "target", seed).select("id", "target")


BALANCED_SAMPLE_SQL = f"""
WITH t AS (SELECT DISTINCT id, target FROM ({_SQL_TRAIN}) WHERE split = 'train'),
h AS (SELECT id, target, row_number() OVER (PARTITION BY target
        ORDER BY CAST(('0x' || substr(md5('42:' || id), 1, 15)) AS UBIGINT), id) AS pos FROM t),
m AS (SELECT MIN(n) AS m FROM (SELECT COUNT(*) AS n FROM t GROUP BY target))
SELECT id, target FROM h CROSS JOIN m WHERE pos <= m.m
"""
