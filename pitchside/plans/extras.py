"""Further analyses of the match data: model calibration, history depth and families,
and the cup effect on results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import parse_cup_flag
from pitchside.operators.frames import history_family_select
from pitchside.operators.profile import grouped_frequency
from pitchside.plans.sqlgen import sql_cup_flag
from pitchside.schema import HISTORY_SLOTS, LABELS, SIDES, history_col
from pitchside.sources.tables import distinct_by_id, finished_rows, read_match_history, read_match_probas, upcoming_rows

# Families of history columns and the fields that belong to them.
FAMILIES = {
    "rating": ["rating", "opponent_rating"],
    "goal": ["goal", "opponent_goal"],
    "date": ["match_date"],
    "coach": ["coach"],
    "played-at-home": ["is_play_home"],
    "cup": ["is_cup"],
    "league": ["league_id"],
}


def history_families(spark: SparkSession, folder: str, families: Sequence[str] = ("rating",), keep: bool = True) -> DataFrame:
    """Finished matches with whole families of history columns kept or dropped.

    Analyses of team form need a few of the 180 history columns; only those are read."""
    fields = [field for family in families for field in FAMILIES[family]]
    return history_family_select(read_match_history(spark, folder), fields, keep)


def model_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Reliability table per model and class: predicted probabilities in equal-width bins
    against how often that class happened.

    Rows are model probability vectors of matches with a known result. One row per
    (model, class, bin) that holds a prediction: ``n``, ``mean_predicted`` and
    ``observed`` (share of those matches whose result is the class).
    """
    probas = read_match_probas(spark, folder).where(F.col("proba").isNotNull())
    known = distinct_by_id(finished_rows(spark, folder, ["target"])).where(F.col("target").isNotNull())
    rows = probas.join(known, "id", "inner")
    per_class = rows.select(
        "model_id",
        "target",
        F.inline(F.array(*[F.struct(F.lit(lab).alias("label"), F.get(F.col("proba"), i).alias("p")) for i, lab in enumerate(LABELS)])),
    ).where(F.col("p").isNotNull())
    binned = per_class.withColumn("bin", F.least(F.floor(F.col("p") * bins).cast("int"), F.lit(bins - 1)))
    return binned.groupBy("model_id", "label", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_predicted"),
        F.avg(F.when(F.col("target") == F.col("label"), 1.0).otherwise(0.0)).alias("observed"),
    )


MODEL_CALIBRATION_SQL = """
WITH r AS (
  SELECT p.model_id, m.target, unnest([struct_pack(label := 'home', p := p.proba[1]),
                                       struct_pack(label := 'draw', p := p.proba[2]),
                                       struct_pack(label := 'away', p := p.proba[3])]) AS c
  FROM match_probas p JOIN (SELECT DISTINCT id, target FROM match_history WHERE target IS NOT NULL) m ON p.id = m.id
  WHERE p.proba IS NOT NULL
)
SELECT model_id, c.label, LEAST(CAST(floor(c.p * 10) AS INTEGER), 9) AS bin, COUNT(*), AVG(c.p),
       AVG(CASE WHEN target = c.label THEN 1.0 ELSE 0.0 END)
FROM r WHERE c.p IS NOT NULL GROUP BY 1, 2, 3
"""


def _depth(side: str) -> F.Column:
    filled = [F.when(F.col(history_col(side, "match_date", i)).isNotNull(), 1).otherwise(0) for i in range(1, HISTORY_SLOTS + 1)]
    return reduce(lambda a, b: a + b, filled)


def history_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How many earlier matches each side brings: matches per dataset, side and number
    of filled history slots (0 to 10), with the share of the dataset."""
    cols = [history_col(s, "match_date", i) for s in SIDES for i in range(1, HISTORY_SLOTS + 1)]
    parts = []
    for name, rows in (("history", finished_rows(spark, folder, cols)), ("upcoming", upcoming_rows(spark, folder, cols))):
        depths = rows.select("id", *[_depth(s).alias(s) for s in SIDES])
        parts.append(distinct_by_id(depths).withColumn("dataset", F.lit(name)))
    both = parts[0].unionByName(parts[1])
    long = both.select("dataset", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("slots")) for s in SIDES])))
    counts = long.groupBy("dataset", "side", "slots").agg(F.count(F.lit(1)).alias("n_matches"))
    from pyspark.sql import Window

    return counts.withColumn("share", F.col("n_matches") / F.sum("n_matches").over(Window.partitionBy("dataset", "side")))


def _sql_depth(side: str) -> str:
    return " + ".join(f"(CASE WHEN {side}_team_history_match_date_{i} IS NULL THEN 0 ELSE 1 END)" for i in range(1, HISTORY_SLOTS + 1))


HISTORY_DEPTH_SQL = f"""
WITH d AS (
  SELECT DISTINCT 'history' AS dataset, id, {_sql_depth('home')} AS home, {_sql_depth('away')} AS away FROM match_history
  UNION ALL
  SELECT DISTINCT 'upcoming', id, {_sql_depth('home')}, {_sql_depth('away')} FROM match_upcoming
), l AS (SELECT dataset, 'home' AS side, home AS slots FROM d UNION ALL SELECT dataset, 'away', away FROM d)
SELECT dataset, side, slots, COUNT(*) AS n_matches,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY dataset, side) AS share
FROM l GROUP BY 1, 2, 3
"""


def cup_result_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each result in cup and in league matches (cup flag 1 / 0;
    an unreadable flag shows as 'NULL')."""
    rows = distinct_by_id(finished_rows(spark, folder, ["is_cup", "target"]))
    parsed = rows.select(parse_cup_flag("is_cup").cast("string").alias("is_cup"), "target")
    return grouped_frequency(parsed, ["is_cup"], "target", "NULL").select("is_cup", "target", "Absolute", "Relative")


CUP_RESULT_SHARES_SQL = f"""
WITH c AS (
  SELECT COALESCE(CAST({sql_cup_flag()} AS VARCHAR), 'NULL') AS is_cup, COALESCE(target, 'NULL') AS target, COUNT(*) AS Absolute
  FROM (SELECT DISTINCT id, is_cup, target FROM match_history) GROUP BY 1, 2
)
SELECT is_cup, target, Absolute, CAST(Absolute AS DOUBLE) / SUM(Absolute) OVER (PARTITION BY is_cup) AS Relative FROM c
"""
