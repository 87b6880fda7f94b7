"""Team histories worked out from results instead of taken from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import parse_cup_flag, parse_score
from pitchside.plans.sqlgen import sql_cup_flag
from pitchside.schema import HISTORY_SLOTS, SIDES
from pitchside.sources.tables import distinct_by_id, finished_matches, read_match_scores, upcoming_matches

COLUMNS = ["match_date", "league_id", "is_cup", *[f"{s}_team_{c}" for s in SIDES for c in ("name", "coach_id")]]


def rebuild_team_history(spark: SparkSession, folder: str, slots: int = HISTORY_SLOTS) -> DataFrame:
    """For each finished and upcoming match and side, the team's ``slots`` latest matches before that day.

    Slot 1 is the latest; on equal dates the larger id comes first. New fixtures thus get a history
    without waiting for the feed. Matches of the same day or later never count, matches without a date
    neither get rows nor fill slots, and one that names a team on both sides counts once, as home.

    Each team's matches are numbered in order of date, so a slot is found by its number in a plain
    join and no task gathers a team's whole record. All joins are between tables that grow with the
    matches, so none is broadcast: compressed files look far smaller than the rows they hold.
    """
    dated = lambda rows, dataset: rows.where("match_date IS NOT NULL").withColumn("dataset", F.lit(dataset))
    matches = dated(finished_matches(spark, folder, COLUMNS), "history").unionByName(dated(upcoming_matches(spark, folder, COLUMNS), "upcoming"))
    sides = matches.select(
        "dataset", "id", "match_date", "league_id", "is_cup",
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("side"), F.col(f"{s}_team_name").alias("team"), F.col(f"{s}_team_coach_id").alias("coach")) for s in SIDES])),
        ((F.col("dataset") == "history") & (F.col("home_team_name") == F.col("away_team_name"))).alias("twice"))
    plays = (F.col("dataset") == "history") & ~(F.col("twice") & (F.col("side") == "away"))

    # One row per team and day, so the running total stays small however many matches there are.
    days = sides.groupBy("team", "match_date").agg(F.count_if(plays).alias("played"))
    earlier = Window.partitionBy("team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("team", "match_date", F.coalesce(F.sum("played").over(earlier), F.lit(0)).alias("before"))
    numbered = sides.join(days.hint("merge"), ["team", "match_date"])

    of_day = Window.partitionBy("team", "match_date").orderBy("id")
    is_home = F.col("side") == "home"
    goals = [F.col("score.home_goals"), F.col("score.away_goals")]
    scores = distinct_by_id(read_match_scores(spark, folder), ["score"]).select("id", parse_score("score").alias("score"))
    played = (
        numbered.where(plays).withColumn("number", F.col("before") + F.row_number().over(of_day)).join(scores.hint("merge"), "id", "left")
        .select(
            "team", "number", "match_date", is_home.cast("float").alias("is_play_home"), parse_cup_flag("is_cup").cast("float").alias("is_cup"),
            F.when(is_home, goals[0]).otherwise(goals[1]).cast("float").alias("goal"),
            F.when(is_home, goals[1]).otherwise(goals[0]).cast("float").alias("opponent_goal"), "coach", "league_id")
    )
    filled = F.sequence(F.lit(1), F.least(F.col("before"), F.lit(slots)).cast("int"))
    wanted = numbered.where("before > 0").select("dataset", "id", "side", "team", "before", F.explode(filled).alias("slot"))
    wanted = wanted.withColumn("number", F.col("before") - F.col("slot") + 1).drop("before")
    return wanted.join(played.hint("merge"), ["team", "number"]).drop("team", "number")


REBUILD_TEAM_HISTORY_SQL = f"""
WITH h AS (SELECT DISTINCT 'history' AS dataset, id, {", ".join(COLUMNS)} FROM match_history WHERE match_date IS NOT NULL),
u AS (SELECT DISTINCT 'upcoming' AS dataset, id, {", ".join(COLUMNS)} FROM match_upcoming WHERE match_date IS NOT NULL),
s AS (SELECT DISTINCT id, score,
             regexp_matches(score, '^\\s*[0-9]+\\s*-\\s*[0-9]+\\s*$') AS ok FROM match_scores),
g AS (SELECT id, CASE WHEN ok THEN TRY_CAST(trim(split_part(score, '-', 1)) AS INTEGER) END AS home_goals,
             CASE WHEN ok THEN TRY_CAST(trim(split_part(score, '-', 2)) AS INTEGER) END AS away_goals FROM s),
p AS (SELECT h.id, home_team_name AS team, match_date, 1.0 AS is_play_home, {sql_cup_flag()} AS is_cup,
             home_goals AS goal, away_goals AS opponent_goal, home_team_coach_id AS coach, league_id FROM h LEFT JOIN g USING (id)
      UNION ALL
      SELECT h.id, away_team_name, match_date, 0.0, {sql_cup_flag()}, away_goals, home_goals, away_team_coach_id, league_id
      FROM h LEFT JOIN g USING (id) WHERE home_team_name <> away_team_name),
m AS (SELECT dataset, id, 'home' AS side, home_team_name AS team, match_date FROM (FROM h UNION ALL FROM u)
      UNION ALL SELECT dataset, id, 'away', away_team_name, match_date FROM (FROM h UNION ALL FROM u)),
r AS (SELECT m.dataset, m.id, m.side,
             row_number() OVER (PARTITION BY m.dataset, m.id, m.side ORDER BY p.match_date DESC, p.id DESC) AS slot,
             p.match_date, p.is_play_home, p.is_cup, p.goal, p.opponent_goal, p.coach, p.league_id
      FROM m JOIN p ON p.team = m.team AND p.match_date < m.match_date)
SELECT dataset, id, side, slot, match_date, CAST(is_play_home AS FLOAT), CAST(is_cup AS FLOAT), CAST(goal AS FLOAT),
       CAST(opponent_goal AS FLOAT), coach, league_id
FROM r WHERE slot <= {HISTORY_SLOTS}
"""
