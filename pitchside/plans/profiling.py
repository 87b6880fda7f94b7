"""Profiling queries over the finished and upcoming match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import parse_score, ratio_half_up, seeded_hash
from pitchside.operators import features as feat
from pitchside.operators.profile import (
    frequency,
    grouped_frequency,
    grouped_histogram,
    key_overlap,
)
from pitchside.operators.sampling import hash_sample
from pitchside.operators.split import cumulative_share, period_counts
from pitchside.plans.sqlgen import SQL_MOOD_ROWS, sql_ratio_half_up
from pitchside.schema import HISTORY_FIELD_NAMES, HISTORY_SLOTS, SIDES, history_col
from pitchside.sources.tables import (
    distinct_by_id,
    finished_rows,
    read_match_history,
    read_match_scores,
    read_match_upcoming,
    upcoming_rows,
)


def score_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Parses each distinct score row into home goals, away goals and the outcome."""
    scores = distinct_by_id(read_match_scores(spark, folder), ["score"])
    return scores.select("id", "score", parse_score("score").alias("p")).select(
        "id", "score", "p.home_goals", "p.away_goals", "p.outcome"
    )


SCORE_OUTCOME_SQL = """
WITH s AS (SELECT DISTINCT id, score FROM match_scores),
p AS (
  SELECT id, score, regexp_matches(score, '^\\s*[0-9]+\\s*-\\s*[0-9]+\\s*$') AS ok,
         TRY_CAST(trim(split_part(score, '-', 1)) AS INTEGER) AS h,
         TRY_CAST(trim(split_part(score, '-', 2)) AS INTEGER) AS a
  FROM s
)
SELECT id, score,
       CASE WHEN ok THEN h END AS home_goals,
       CASE WHEN ok THEN a END AS away_goals,
       CASE WHEN NOT ok OR ok IS NULL THEN NULL WHEN h > a THEN 'HOME' WHEN h < a THEN 'AWAY' ELSE 'DRAW' END AS outcome
FROM p
"""


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each finished match that has a score row, with its stored score text."""
    matches = distinct_by_id(finished_rows(spark, folder, ["match_date", "league_id", "target"]))
    scores = distinct_by_id(read_match_scores(spark, folder), ["score"])
    return matches.join(scores, "id", "inner").select("id", "match_date", "league_id", "target", "score")


ATTACH_SCORES_SQL = """
SELECT m.id, m.match_date, m.league_id, m.target, s.score
FROM (SELECT DISTINCT id, match_date, league_id, target FROM match_history) m
JOIN (SELECT DISTINCT id, score FROM match_scores) s ON m.id = s.id
"""


def weekly_match_share(spark: SparkSession, folder: str) -> DataFrame:
    """Dated finished matches per Monday-start week, with running totals and running share."""
    matches = distinct_by_id(finished_rows(spark, folder, ["match_date"]))
    weekly = cumulative_share(period_counts(matches, "match_date", "week"), "week", "matches")
    return weekly.select("week", "matches", "cumsum_abs", "cumsum_rel")


WEEKLY_MATCH_SHARE_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', match_date) AS DATE) AS week, COUNT(*) AS matches
  FROM (SELECT DISTINCT id, match_date FROM match_history) WHERE match_date IS NOT NULL GROUP BY 1
)
SELECT week, matches,
       CAST(SUM(matches) OVER (ORDER BY week) AS BIGINT) AS cumsum_abs,
       CAST(SUM(matches) OVER (ORDER BY week) AS DOUBLE) / SUM(matches) OVER () AS cumsum_rel
FROM w
"""


def date_extent(spark: SparkSession, folder: str) -> DataFrame:
    """First and last match date, distinct matches and undated matches per dataset."""
    history = distinct_by_id(finished_rows(spark, folder, ["match_date"])).withColumn("dataset", F.lit("history"))
    upcoming = distinct_by_id(upcoming_rows(spark, folder, ["match_date"])).withColumn("dataset", F.lit("upcoming"))
    both = history.unionByName(upcoming)
    return both.groupBy("dataset").agg(
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_matches"),
        F.count_if(F.col("match_date").isNull()).alias("n_null_dates"),
    )


DATE_EXTENT_SQL = """
SELECT 'history' AS dataset, MIN(match_date) AS first_date, MAX(match_date) AS last_date,
       COUNT(*) AS n_matches, COUNT(*) FILTER (WHERE match_date IS NULL) AS n_null_dates
FROM (SELECT DISTINCT id, match_date FROM match_history)
UNION ALL
SELECT 'upcoming', MIN(match_date), MAX(match_date), COUNT(*), COUNT(*) FILTER (WHERE match_date IS NULL)
FROM (SELECT DISTINCT id, match_date FROM match_upcoming)
"""


def target_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each result over all finished matches; null is its own value."""
    matches = distinct_by_id(finished_rows(spark, folder, ["target"]))
    return frequency(matches, "target").select("target", "Absolute", "Relative")


TARGET_FREQUENCY_SQL = """
SELECT target, COUNT(*) AS Absolute, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS Relative
FROM (SELECT DISTINCT id, target FROM match_history) GROUP BY target
"""


def league_target_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each result within each league; nulls show as 'NULL'."""
    matches = distinct_by_id(finished_rows(spark, folder, ["league_id", "target"]))
    return grouped_frequency(matches, ["league_id"], "target", "NULL").select(
        "league_id", "target", "Absolute", "Relative"
    )


LEAGUE_TARGET_FREQUENCY_SQL = """
WITH c AS (
  SELECT COALESCE(league_id, 'NULL') AS league_id, COALESCE(target, 'NULL') AS target, COUNT(*) AS Absolute
  FROM (SELECT DISTINCT id, league_id, target FROM match_history) GROUP BY 1, 2
)
SELECT league_id, target, Absolute,
       CAST(Absolute AS DOUBLE) / SUM(Absolute) OVER (PARTITION BY league_id) AS Relative
FROM c
"""


def top_leagues(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` leagues with the most finished matches, largest first, ties by league id.

    The ranking runs over one row per league; only the top ``k`` leave each task.
    """
    matches = distinct_by_id(finished_rows(spark, folder, ["league_id"]))
    sizes = matches.where(F.col("league_id").isNotNull()).groupBy("league_id").agg(
        F.count(F.lit(1)).alias("n_matches")
    )
    top = sizes.orderBy(F.desc("n_matches"), F.asc("league_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_matches"), F.asc("league_id")))
    return top.select(rank.cast("int").alias("rank"), "league_id", "n_matches")


TOP_LEAGUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_matches DESC, league_id) AS INTEGER) AS rank, league_id, n_matches
FROM (SELECT league_id, COUNT(*) AS n_matches FROM (SELECT DISTINCT id, league_id FROM match_history)
      WHERE league_id IS NOT NULL GROUP BY league_id)
QUALIFY rank <= 10
"""


def coach_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per coach on each side, and how many coaches on that side share the count.

    A null coach is one group of its own.
    """
    matches = distinct_by_id(finished_rows(spark, folder, ["home_team_coach_id", "away_team_coach_id"]))
    sides = matches.select(
        F.inline(
            F.array(
                F.struct(F.lit("home").alias("side"), F.col("home_team_coach_id").alias("coach_id")),
                F.struct(F.lit("away").alias("side"), F.col("away_team_coach_id").alias("coach_id")),
            )
        )
    )
    per_coach = sides.groupBy("side", "coach_id").agg(F.count(F.lit(1)).alias("n_matches"))
    # Most coaches share a small match count, so a window over (side, n_matches)
    # would put them all in one task; the count table has one row per distinct
    # count and is broadcast instead.
    same_count = per_coach.groupBy("side", "n_matches").agg(F.count(F.lit(1)).alias("coaches_with_count"))
    return per_coach.join(F.broadcast(same_count), ["side", "n_matches"]).select(
        "side", "coach_id", "n_matches", "coaches_with_count"
    )


COACH_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT id, home_team_coach_id, away_team_coach_id FROM match_history),
c AS (
  SELECT 'home' AS side, home_team_coach_id AS coach_id, COUNT(*) AS n_matches FROM m GROUP BY 2
  UNION ALL
  SELECT 'away', away_team_coach_id, COUNT(*) FROM m GROUP BY 2
)
SELECT side, coach_id, n_matches, COUNT(*) OVER (PARTITION BY side, n_matches) AS coaches_with_count FROM c
"""


def coach_club_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct team names per coach and distinct coaches per team name."""
    rows = read_match_history(spark, folder)
    pairs = rows.select(
        F.inline(
            F.array(
                F.struct(F.col("home_team_coach_id").alias("coach"), F.col("home_team_name").alias("club")),
                F.struct(F.col("away_team_coach_id").alias("coach"), F.col("away_team_name").alias("club")),
            )
        )
    ).where(F.col("coach").isNotNull()).distinct()
    coaches = pairs.groupBy(F.col("coach").alias("name")).agg(F.count(F.lit(1)).alias("n_partners"))
    clubs = pairs.groupBy(F.col("club").alias("name")).agg(F.count(F.lit(1)).alias("n_partners"))
    return coaches.select(F.lit("coach").alias("kind"), "name", "n_partners").unionByName(
        clubs.select(F.lit("club").alias("kind"), "name", "n_partners")
    )


COACH_CLUB_PARTNERS_SQL = """
WITH p AS (
  SELECT DISTINCT coach, club FROM (
    SELECT home_team_coach_id AS coach, home_team_name AS club FROM match_history
    UNION ALL SELECT away_team_coach_id, away_team_name FROM match_history)
  WHERE coach IS NOT NULL
)
SELECT 'coach' AS kind, coach AS name, COUNT(*) AS n_partners FROM p GROUP BY coach
UNION ALL
SELECT 'club', club, COUNT(*) FROM p GROUP BY club
"""


def _team_names(df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array("home_team_name", "away_team_name")).alias("team"))


def team_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Team names only in finished matches, in both, or only in upcoming matches."""
    left = _team_names(read_match_history(spark, folder))
    right = _team_names(read_match_upcoming(spark, folder))
    return key_overlap(left, right, "team")


TEAM_OVERLAP_SQL = f"""
WITH l AS (SELECT DISTINCT t FROM (SELECT home_team_name AS t FROM match_history UNION ALL SELECT away_team_name FROM match_history)),
r AS (SELECT DISTINCT t FROM (SELECT home_team_name AS t FROM match_upcoming UNION ALL SELECT away_team_name FROM match_upcoming)),
k AS (
  SELECT t, MAX(l) AS l, MAX(r) AS r FROM (SELECT t, 1 AS l, 0 AS r FROM l UNION ALL SELECT t, 0, 1 FROM r) GROUP BY t
),
c AS (
  SELECT COUNT(*) FILTER (WHERE l = 1 AND r = 0) AS lo, COUNT(*) FILTER (WHERE l = 1 AND r = 1) AS b,
         COUNT(*) FILTER (WHERE l = 0 AND r = 1) AS ro, COUNT(*) AS n FROM k
)
SELECT 'left_only' AS region, lo AS n, {sql_ratio_half_up('lo', 'n')} AS share FROM c
UNION ALL SELECT 'both', b, {sql_ratio_half_up('b', 'n')} FROM c
UNION ALL SELECT 'right_only', ro, {sql_ratio_half_up('ro', 'n')} FROM c
"""


def most_active_team(spark: SparkSession, folder: str) -> str | None:
    """The team name on the most finished matches (ties by name), as a default subject."""
    rows = distinct_by_id(finished_rows(spark, folder, ["home_team_name", "away_team_name"]))
    top = (
        _team_names(rows)
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("team"))
        .limit(1)
        .collect()
    )
    return top[0]["team"] if top else None


def team_recent_matches(
    spark: SparkSession,
    folder: str,
    team: str | None = None,
    league_id: str | None = None,
    n: int = 10,
) -> DataFrame:
    """A team's ``n`` latest dated matches on either side, optionally in one league.

    Ties on date go to the larger id. Without ``team``, the most active team is used.
    The filters reach the parquet scan; only the top ``n`` leave each task.
    """
    if team is None:
        team = most_active_team(spark, folder)
    cols = ["match_date", "home_team_name", "away_team_name", "league_id", "target"]
    rows = finished_rows(spark, folder, cols)
    cond = F.col("match_date").isNotNull() & (
        (F.col("home_team_name") == F.lit(team)) | (F.col("away_team_name") == F.lit(team))
    )
    if league_id is not None:
        cond = cond & (F.col("league_id") == F.lit(league_id))
    hits = distinct_by_id(rows.where(cond))
    is_home = F.col("home_team_name") == F.lit(team)
    shaped = hits.select(
        "id",
        "match_date",
        F.when(is_home, F.lit("home")).otherwise(F.lit("away")).alias("side"),
        F.when(is_home, F.col("away_team_name")).otherwise(F.col("home_team_name")).alias("opponent"),
        "league_id",
        "target",
    )
    return shaped.orderBy(F.desc("match_date"), F.desc("id")).limit(n)


TEAM_RECENT_MATCHES_SQL = """
WITH m AS (SELECT DISTINCT id, match_date, home_team_name, away_team_name, league_id, target FROM match_history),
t AS (SELECT team FROM (SELECT home_team_name AS team FROM m UNION ALL SELECT away_team_name FROM m)
      GROUP BY team ORDER BY COUNT(*) DESC, team LIMIT 1)
SELECT id, match_date, CASE WHEN home_team_name = t.team THEN 'home' ELSE 'away' END,
       CASE WHEN home_team_name = t.team THEN away_team_name ELSE home_team_name END, league_id, target
FROM m CROSS JOIN t
WHERE match_date IS NOT NULL AND (home_team_name = t.team OR away_team_name = t.team)
ORDER BY match_date DESC, id DESC LIMIT 10
"""


# Null flags of the history columns are packed this many to a long.
FLAGS_PER_WORD = 60


def history_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and rate of every raw history column, per dataset, side, field and slot.

    Each row's 360 null flags are packed into six longs before de-duplication, so
    the shuffle moves seven columns instead of 360.
    """
    cols = [history_col(s, f, i) for s in SIDES for f in HISTORY_FIELD_NAMES for i in range(1, HISTORY_SLOTS + 1)]
    words = [cols[k : k + FLAGS_PER_WORD] for k in range(0, len(cols), FLAGS_PER_WORD)]

    def packed(df: DataFrame) -> DataFrame:
        bits = [
            sum((F.when(F.col(c).isNull(), F.lit(1 << j)).otherwise(F.lit(0)).cast("long") for j, c in enumerate(w)), F.lit(0).cast("long")).alias(f"_w{k}")
            for k, w in enumerate(words)
        ]
        return distinct_by_id(df.select("id", *bits))

    history = packed(read_match_history(spark, folder)).withColumn("dataset", F.lit("history"))
    upcoming = packed(read_match_upcoming(spark, folder)).withColumn("dataset", F.lit("upcoming"))
    both = history.unionByName(upcoming)
    counts = [
        F.count_if(F.shiftright(F.col(f"_w{k}"), j).bitwiseAND(F.lit(1)) == 1).alias(c)
        for k, w in enumerate(words)
        for j, c in enumerate(w)
    ]
    wide = both.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("side"), F.lit(f).alias("field"), F.lit(i).alias("slot"),
                F.col(history_col(s, f, i)).alias("n_null"),
            )
            for s in SIDES
            for f in HISTORY_FIELD_NAMES
            for i in range(1, HISTORY_SLOTS + 1)
        ]
    )
    long = wide.select("dataset", "n_rows", F.inline(entries))
    return long.select(
        "dataset", "side", "field", "slot", "n_rows", "n_null",
        ratio_half_up("n_null", "n_rows", 4).alias("null_rate"),
    )


def _sql_null_rows(table: str, dataset: str) -> str:
    entries = ", ".join(
        f"struct_pack(side := '{sd}', field := '{f}', slot := {j}, miss := {history_col(sd, f, j)} IS NULL)"
        for sd in SIDES
        for f in HISTORY_FIELD_NAMES
        for j in range(1, HISTORY_SLOTS + 1)
    )
    return f"SELECT '{dataset}' AS dataset, unnest([{entries}]) AS e FROM (SELECT DISTINCT * FROM {table})"


HISTORY_NULL_PROFILE_SQL = f"""
WITH l AS ({_sql_null_rows('match_history', 'history')} UNION ALL {_sql_null_rows('match_upcoming', 'upcoming')})
SELECT dataset, e.side, e.field, CAST(e.slot AS INTEGER), COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE e.miss) AS n_null,
       {sql_ratio_half_up('COUNT(*) FILTER (WHERE e.miss)', 'COUNT(*)')} AS null_rate
FROM l GROUP BY dataset, e.side, e.field, e.slot
"""


def sample_matches(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """The ``n`` distinct finished matches with the smallest seeded hash of their id.

    The hash depends only on id and seed, so the sample does not change with row
    order or partitioning.
    """
    matches = distinct_by_id(finished_rows(spark, folder, ["match_date", "league_id", "target"]))
    return hash_sample(matches, n, seed).select("id", "match_date", "league_id", "target")


SAMPLE_MATCHES_SQL = """
SELECT id, match_date, league_id, target FROM (SELECT DISTINCT id, match_date, league_id, target FROM match_history)
ORDER BY CAST(('0x' || substr(md5('42:' || id), 1, 15)) AS UBIGINT), id LIMIT 1000
"""


def random_split(spark: SparkSession, folder: str, seed: int = 42, share_a: int = 80) -> DataFrame:
    """Seeded, repeatable split of finished matches: part 'a' when the hash mod 100 is
    below ``share_a``, else 'b'."""
    matches = distinct_by_id(finished_rows(spark, folder, []))
    part = F.when(F.pmod(seeded_hash("id", seed), F.lit(100)) < share_a, F.lit("a")).otherwise(F.lit("b"))
    return matches.select("id", part.alias("part"))


RANDOM_SPLIT_SQL = """
SELECT id, CASE WHEN CAST(('0x' || substr(md5('42:' || id), 1, 15)) AS UBIGINT) % 100 < 80 THEN 'a' ELSE 'b' END AS part
FROM (SELECT DISTINCT id FROM match_history)
"""


def mood_histograms_by_outcome(spark: SparkSession, folder: str, bins: int = 10, limit: float = 15.0) -> DataFrame:
    """Per result, an equal-width histogram of the home mood difference with its own edges.

    Values with |x| < ``limit`` are kept and truncated toward zero first.
    """
    rows = finished_rows(spark, folder, ["target", *feat.mood_inputs()])
    moods = distinct_by_id(feat.team_mood(rows), ["target", "home_mood_diff"])
    x = F.col("home_mood_diff")
    kept = moods.where(F.col("target").isNotNull() & (F.abs(x) < limit)).select(
        "target", F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double").alias("x")
    )
    return grouped_histogram(kept, ["target"], "x", bins)


MOOD_HISTOGRAMS_BY_OUTCOME_SQL = f"""
WITH v AS (
  SELECT target, CAST(trunc(home_history_mood_mean - away_history_mood_mean) AS DOUBLE) AS x
  FROM ({SQL_MOOD_ROWS})
  WHERE target IS NOT NULL AND ABS(home_history_mood_mean - away_history_mood_mean) < 15
), b AS (SELECT target, MIN(x) AS lo, MAX(x) AS hi FROM v GROUP BY target),
j AS (
  SELECT v.target, lo, hi, (hi - lo) / 10.0 AS w,
         CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(floor((x - lo) / ((hi - lo) / 10.0)) AS INTEGER) + 1, 10) END AS bin
  FROM v JOIN b ON v.target = b.target
)
SELECT target, bin, lo + (bin - 1) * w AS low, lo + (bin - 1) * w + w AS high, COUNT(*) AS count
FROM j GROUP BY target, bin, lo, w
"""
