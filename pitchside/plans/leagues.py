"""League-level queries: home-win rates, their trends and their stability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import period_start, ratio_half_up
from pitchside.operators import features as feat
from pitchside.plans.matches import split_matches
from pitchside.plans.sqlgen import SQL_SPLIT, sql_ratio_half_up
from pitchside.sources.tables import distinct_by_id, finished_rows


def league_home_rate(spark: SparkSession, folder: str, min_matches: int = 200) -> DataFrame:
    """Home-win rate per league name (as stored) for leagues with at least ``min_matches``
    matches and at least one home win."""
    matches = distinct_by_id(finished_rows(spark, folder, ["league_name", "target"]))
    per_league = (
        matches.where(F.col("league_name").isNotNull())
        .groupBy("league_name")
        .agg(F.count(F.lit(1)).alias("n_matches"), F.count_if(F.col("target") == "home").alias("_home"))
        .where((F.col("n_matches") >= min_matches) & (F.col("_home") > 0))
    )
    return per_league.select("league_name", "n_matches", ratio_half_up("_home", "n_matches", 4).alias("home_rate"))


LEAGUE_HOME_RATE_SQL = f"""
SELECT league_name, n_matches, {sql_ratio_half_up('h', 'n_matches')} AS home_rate
FROM (SELECT league_name, COUNT(*) AS n_matches, COUNT(*) FILTER (WHERE target = 'home') AS h
      FROM (SELECT DISTINCT id, league_name, target FROM match_history)
      WHERE league_name IS NOT NULL GROUP BY league_name)
WHERE n_matches >= 200 AND h > 0
"""


def _rate_over_time(matches: DataFrame, unit: str) -> DataFrame:
    return (
        matches.where(F.col("match_date").isNotNull())
        .groupBy(
            F.coalesce(F.col("league_id"), F.lit("NULL")).alias("league_id"),
            period_start("match_date", unit).alias("period"),
        )
        .agg(F.count(F.lit(1)).alias("n_matches"), F.count_if(F.col("target") == "home").alias("_home"))
        .where(F.col("_home") > 0)
        .select("league_id", "period", "n_matches", ratio_half_up("_home", "n_matches", 4).alias("home_rate"))
    )


def league_rate_over_time(spark: SparkSession, folder: str, unit: str = "month") -> DataFrame:
    """Home-win rate and matches per league and calendar period, for periods with a home win.

    Matches without a league form one group shown as 'NULL'.
    """
    matches = distinct_by_id(finished_rows(spark, folder, ["league_id", "match_date", "target"]))
    return _rate_over_time(matches, unit)


LEAGUE_RATE_OVER_TIME_SQL = f"""
SELECT league_id, period, n_matches, {sql_ratio_half_up('h', 'n_matches')} AS home_rate
FROM (SELECT COALESCE(league_id, 'NULL') AS league_id, CAST(date_trunc('month', match_date) AS DATE) AS period,
             COUNT(*) AS n_matches, COUNT(*) FILTER (WHERE target = 'home') AS h
      FROM (SELECT DISTINCT id, league_id, match_date, target FROM match_history)
      WHERE match_date IS NOT NULL GROUP BY 1, 2)
WHERE h > 0
"""


def ranked_league_trend(
    spark: SparkSession,
    folder: str,
    min_matches: int = 200,
    ranks: Sequence[int] = (1, 2, 3, -3, -2, -1),
    unit: str = "month",
) -> DataFrame:
    """Monthly home-win trend of the leagues at chosen ranks of overall home-win rate.

    Rank 1 is the lowest rate (ties by league id); negative ranks count from the top,
    so -1 is the highest. The ranking window runs over one row per league.
    """
    matches = distinct_by_id(finished_rows(spark, folder, ["league_id", "match_date", "target"]))
    overall = (
        matches.where(F.col("league_id").isNotNull())
        .groupBy("league_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("target") == "home").alias("_home"))
        .where((F.col("_n") >= min_matches) & (F.col("_home") > 0))
        .select("league_id", ratio_half_up("_home", "_n", 4).alias("overall_rate"))
    )
    ranked = overall.select(
        "league_id",
        "overall_rate",
        F.row_number().over(Window.orderBy("overall_rate", "league_id")).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_leagues"),
    )
    wanted_low = [r for r in ranks if r > 0]
    wanted_high = [-r for r in ranks if r < 0]
    from_top = F.col("_leagues") - F.col("rank") + 1
    chosen = ranked.where(F.col("rank").isin(wanted_low) | from_top.isin(wanted_high)).select(
        F.col("rank").cast("int").alias("rank"), "league_id", "overall_rate"
    )
    monthly = _rate_over_time(matches.where(F.col("league_id").isNotNull()), unit)
    return monthly.join(chosen, "league_id", "inner").select(
        "rank",
        "league_id",
        "period",
        F.col("home_rate").alias("month_rate"),
        F.col("n_matches").alias("month_matches"),
        "overall_rate",
    )


RANKED_LEAGUE_TREND_SQL = f"""
WITH m AS (SELECT DISTINCT id, league_id, match_date, target FROM match_history),
o AS (
  SELECT league_id, {sql_ratio_half_up('h', 'n')} AS overall_rate
  FROM (SELECT league_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE target = 'home') AS h FROM m
        WHERE league_id IS NOT NULL GROUP BY league_id)
  WHERE n >= 200 AND h > 0
),
r AS (SELECT league_id, overall_rate, row_number() OVER (ORDER BY overall_rate, league_id) AS rank,
             COUNT(*) OVER () AS total FROM o),
c AS (SELECT CAST(rank AS INTEGER) AS rank, league_id, overall_rate FROM r
      WHERE rank IN (1, 2, 3) OR total - rank + 1 IN (1, 2, 3)),
t AS (
  SELECT league_id, CAST(date_trunc('month', match_date) AS DATE) AS period, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE target = 'home') AS h
  FROM m WHERE match_date IS NOT NULL AND league_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.rank, t.league_id, t.period, {sql_ratio_half_up('t.h', 't.n')} AS month_rate, t.n AS month_matches, c.overall_rate
FROM t JOIN c ON t.league_id = c.league_id WHERE t.h > 0
"""


def paired_league_factors(spark: SparkSession, folder: str, min_matches: int = 10) -> DataFrame:
    """League factors of the training and the validation period side by side.

    Only leagues with ``min_matches`` in each period and no null factor are kept.
    """
    rows = split_matches(spark, folder, ("league_id", "target"))
    train = feat.league_factors(rows.where(F.col("split") == "train"), min_matches)
    valid = feat.league_factors(rows.where(F.col("split") == "valid"), min_matches)
    tt = train.select("league_id", *[F.col(c).alias(f"{c}_tt") for c in ("n_matches", "home_factor", "draw_factor")])
    tv = valid.select("league_id", *[F.col(c).alias(f"{c}_tv") for c in ("n_matches", "home_factor", "draw_factor")])
    return tt.join(tv, "league_id", "inner").dropna(
        subset=["home_factor_tt", "draw_factor_tt", "home_factor_tv", "draw_factor_tv"]
    )


def _sql_period_factors(split: str) -> str:
    return f"""
  SELECT league_id, n AS n_matches,
         CASE WHEN h > 0 THEN {sql_ratio_half_up('h', 'n')} END AS home_factor,
         CASE WHEN d > 0 THEN {sql_ratio_half_up('d', 'n')} END AS draw_factor
  FROM (SELECT m.league_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE m.target = 'home') AS h,
               COUNT(*) FILTER (WHERE m.target = 'draw') AS d
        FROM (SELECT DISTINCT id, league_id, target FROM match_history) m JOIN ({SQL_SPLIT}) s ON m.id = s.id
        WHERE s.split = '{split}' AND m.league_id IS NOT NULL GROUP BY m.league_id)
  WHERE n >= 10"""


PAIRED_LEAGUE_FACTORS_SQL = f"""
SELECT t.league_id, t.n_matches, t.home_factor, t.draw_factor, v.n_matches, v.home_factor, v.draw_factor
FROM ({_sql_period_factors('train')}) t JOIN ({_sql_period_factors('valid')}) v ON t.league_id = v.league_id
WHERE t.home_factor IS NOT NULL AND t.draw_factor IS NOT NULL AND v.home_factor IS NOT NULL AND v.draw_factor IS NOT NULL
"""
