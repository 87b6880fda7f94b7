"""What a coach's earlier results say about a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.schema import SIDES
from pitchside.sources.tables import finished_matches, upcoming_matches

COACHES = {side: f"{side}_team_coach_id" for side in SIDES}


def coach_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """For every finished and upcoming match, each side's coach's matches before that day and the share won.

    A coach's record counts matches with a known result and date, on either side and with any
    team. Results of the same day or later never count. Both values are null where the coach or
    the match's date is unknown; the rate is also null for a coach without earlier matches.
    """
    columns = ["match_date", *COACHES.values()]
    finished = finished_matches(spark, folder, [*columns, "target"]).withColumn("dataset", F.lit("history"))
    upcoming = upcoming_matches(spark, folder, columns).withColumn("dataset", F.lit("upcoming"))
    matches = finished.unionByName(upcoming, allowMissingColumns=True)
    sides = matches.select(
        "dataset", "id", "match_date", "target",
        F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("coach")) for side, c in COACHES.items()])))
    known = F.col("coach").isNotNull() & F.col("match_date").isNotNull()

    # One row per coach and day, so a running total stays small however many matches there are.
    days = sides.where(known).groupBy("coach", "match_date").agg(
        F.count("target").alias("played"), F.count_if(F.col("target") == F.col("side")).alias("won"))
    earlier = Window.partitionBy("coach").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "coach", "match_date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("played", "won")])

    # Sides without a coach or date skip the join: their nulls would all meet in one task.
    rated = sides.where(known).join(before, ["coach", "match_date"]).select("dataset", "id", "side", "played", "won")
    unrated = sides.where(~known).select("dataset", "id", "side")
    of_side = {(side, c): F.max(F.when(F.col("side") == side, F.col(c))) for side in SIDES for c in ("played", "won")}
    return rated.unionByName(unrated, allowMissingColumns=True).groupBy("dataset", "id").agg(*[
        column.alias(name)
        for side in SIDES
        for name, column in (
            (f"{side}_coach_matches", of_side[side, "played"]),
            (f"{side}_coach_win_rate", F.try_divide(of_side[side, "won"], of_side[side, "played"])))])


def _sql_record(side: str) -> str:
    coach = f"m.{side}_team_coach_id"
    record = f"FROM r WHERE r.coach = {coach} AND r.match_date < m.match_date"
    return f"""CASE WHEN {coach} IS NOT NULL AND match_date IS NOT NULL THEN (SELECT COUNT(*) {record}) END AS {side}_coach_matches,
       (SELECT AVG(CASE WHEN won THEN 1.0 ELSE 0.0 END) {record}) AS {side}_coach_win_rate"""


COACH_WIN_RATE_SQL = f"""
WITH h AS (SELECT DISTINCT id, match_date, target, home_team_coach_id, away_team_coach_id FROM match_history),
r AS (SELECT home_team_coach_id AS coach, match_date, target = 'home' AS won FROM h WHERE target IS NOT NULL
      UNION ALL SELECT away_team_coach_id, match_date, target = 'away' FROM h WHERE target IS NOT NULL),
m AS (SELECT 'history' AS dataset, id, match_date, home_team_coach_id, away_team_coach_id FROM h
      UNION ALL SELECT DISTINCT 'upcoming', id, match_date, home_team_coach_id, away_team_coach_id FROM match_upcoming)
SELECT dataset, id, {_sql_record('home')}, {_sql_record('away')} FROM m
"""
