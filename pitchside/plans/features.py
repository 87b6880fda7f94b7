"""Per-match features and the league lookup, as queries over the match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import features as feat
from pitchside.operators.profile import frequency_pivot, grouped_frequency
from pitchside.plans.sqlgen import (
    SQL_MOOD_ROWS,
    sql_form_mean,
    sql_mood_category,
    sql_ratio_half_up,
)
from pitchside.sources.tables import distinct_by_id, finished_matches, finished_rows
from pitchside.schema import LABELS


def team_mood(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Each match's mean rating edge per side, the difference between sides and both moods."""
    rows = finished_rows(spark, folder, feat.mood_inputs())
    return distinct_by_id(feat.team_mood(rows, threshold), feat.MOOD_COLUMNS)


TEAM_MOOD_SQL = f"""
SELECT id, home_history_mood_mean, away_history_mood_mean,
       home_history_mood_mean - away_history_mood_mean AS home_mood_diff,
       -(home_history_mood_mean - away_history_mood_mean) AS away_mood_diff,
       {sql_mood_category('(home_history_mood_mean - away_history_mood_mean)')} AS home_mood,
       {sql_mood_category('(-(home_history_mood_mean - away_history_mood_mean))')} AS away_mood
FROM ({SQL_MOOD_ROWS})
"""


def team_result_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's recent results per side (win 1, draw or missing 0, loss -1) over ten slots."""
    rows = finished_rows(spark, folder, feat.form_inputs())
    return distinct_by_id(feat.team_result_form(rows), feat.FORM_COLUMNS)


TEAM_RESULT_FORM_SQL = f"""
SELECT id, {sql_form_mean('home')} AS home_result_history_mean,
       {sql_form_mean('away')} AS away_result_history_mean
FROM (SELECT DISTINCT * FROM match_history)
"""


def home_mood_frequency(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    rows = finished_rows(spark, folder, ["target", *feat.mood_inputs()])
    moods = distinct_by_id(feat.team_mood(rows, threshold), ["home_mood", "target"])
    return grouped_frequency(moods, ["home_mood"], "target", null_label="NULL")


def mood_outcome_table(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """How often each result follows each home mood: counts and shares within the mood.

    Null moods and null targets show as the text 'NULL'; shares count null targets
    in their denominator.
    """
    return home_mood_frequency(spark, folder, threshold).select("home_mood", "target", "Absolute", "Relative")


MOOD_OUTCOME_TABLE_SQL = f"""
WITH m AS (
  SELECT COALESCE({sql_mood_category('(home_history_mood_mean - away_history_mood_mean)')}, 'NULL') AS home_mood,
         COALESCE(target, 'NULL') AS target
  FROM ({SQL_MOOD_ROWS})
), c AS (SELECT home_mood, target, COUNT(*) AS Absolute FROM m GROUP BY 1, 2)
SELECT home_mood, target, Absolute,
       CAST(Absolute AS DOUBLE) / SUM(Absolute) OVER (PARTITION BY home_mood) AS Relative
FROM c
"""


def mood_outcome_pivot(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Crosstab of home mood against result as shares within each mood; absent pairs are null."""
    freq = home_mood_frequency(spark, folder, threshold)
    return frequency_pivot(freq, "home_mood", "target", LABELS).select("home_mood", *LABELS)


MOOD_OUTCOME_PIVOT_SQL = f"""
WITH t AS ({MOOD_OUTCOME_TABLE_SQL})
SELECT home_mood,
       MAX(CASE WHEN target = 'home' THEN Relative END) AS home,
       MAX(CASE WHEN target = 'draw' THEN Relative END) AS draw,
       MAX(CASE WHEN target = 'away' THEN Relative END) AS away
FROM t GROUP BY home_mood
"""


def league_factors(spark: SparkSession, folder: str, n_matches_min: int = 1) -> DataFrame:
    """Per league: matches and the shares won at home and drawn, for leagues of at least
    ``n_matches_min`` matches.

    The lookup is stored for reuse by later builds and returned from the store.
    """
    from pitchside.plans.build import run_key
    from pitchside.workspace import store_path

    rows = finished_matches(spark, folder, ["league_id", "target"])
    path = store_path(spark, "league_factors", run_key(folder, n_matches_min))
    feat.league_factors(rows, n_matches_min).write.mode("overwrite").parquet(path)
    return load_league_factors(spark, folder, n_matches_min)


def load_league_factors(spark: SparkSession, folder: str, n_matches_min: int = 1) -> DataFrame:
    """The league lookup that ``league_factors`` stored."""
    from pitchside.plans.build import run_key
    from pitchside.workspace import store_path

    return spark.read.parquet(store_path(spark, "league_factors", run_key(folder, n_matches_min)))


LEAGUE_FACTORS_SQL = f"""
WITH c AS (
  SELECT league_id, COUNT(*) AS n_matches,
         COUNT(*) FILTER (WHERE target = 'home') AS h,
         COUNT(*) FILTER (WHERE target = 'draw') AS d
  FROM (SELECT DISTINCT id, league_id, target FROM match_history)
  WHERE league_id IS NOT NULL GROUP BY league_id
)
SELECT league_id, n_matches,
       CASE WHEN h > 0 THEN {sql_ratio_half_up('h', 'n_matches')} END AS home_factor,
       CASE WHEN d > 0 THEN {sql_ratio_half_up('d', 'n_matches')} END AS draw_factor
FROM c WHERE n_matches >= 1
"""


def result_form_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each side's recent-form score per match result."""
    rows = finished_rows(spark, folder, ["target", *feat.form_inputs()])
    form = distinct_by_id(feat.team_result_form(rows), ["target", *feat.FORM_COLUMNS])
    form = form.where(F.col("target").isNotNull())
    return form.groupBy("target").agg(
        F.percentile_approx("home_result_history_mean", 0.5, accuracy).alias("home_median"),
        F.percentile_approx("away_result_history_mean", 0.5, accuracy).alias("away_median"),
    )


RESULT_FORM_MEDIANS_SQL = f"""
SELECT target, quantile_disc(h, 0.5) AS home_median, quantile_disc(a, 0.5) AS away_median
FROM (SELECT target, {sql_form_mean('home')} AS h, {sql_form_mean('away')} AS a
      FROM (SELECT DISTINCT * FROM match_history))
WHERE target IS NOT NULL GROUP BY target
"""
